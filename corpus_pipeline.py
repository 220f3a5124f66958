"""Pipeline that converts the ``documents`` table of a dataset directory into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the cluster's shared storage and read
back as the next stage's ``docs``, so losing an executor requires recomputing at most part of one stage.

Every stage except the last returns only the ``documents`` columns and drops any others. Nulls pass through unless a
stage documents otherwise, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.decontamination import to_completion_items, find_leaks
from marketloom.llm.jaccard_join import JaccardJoin
from marketloom.llm.language_id import LanguageIdentifier
from marketloom.llm.personal_data import find_personal_data
from marketloom.llm.queries import PIECE_MODEL_FILE, read_table
from marketloom.llm.sentence_pieces import PieceTokenizer
from marketloom.llm.spans import redact
from marketloom.session import new_work_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as null texts, and fill in missing ``lang`` values.

    The model is trained on the documents that have a language label. If none do, only texts with no letters are dropped.
    """
    model = LanguageIdentifier.fit(docs.select("text", F.col("lang").alias("label")))
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    identified_df = model.identify(docs).filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group.

    Rows with a null ID or no words are kept.
    """
    return JaccardJoin(docs.select(*DOCUMENT_COLUMNS)).one_of_each()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the dataset's ``benchmark`` table. Null and empty texts are kept."""
    benchmark_items = to_completion_items(read_table(spark, sf_dir, "benchmark"))
    return (
        find_leaks(docs, benchmark_items)
        .filter("NOT contaminated")
        .select(*DOCUMENT_COLUMNS)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a type placeholder, such as ``<EMAIL>``, and recompute ``n_chars`` for the redacted texts."""
    masked_df = find_personal_data(docs).withColumn(
        "text", redact(F.col("text"), F.col("spans"))
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether they decode back to its text. Null texts have no tokens."""
    tokenized_df = PieceTokenizer.load(PIECE_MODEL_FILE).round_trip(docs)
    round_trips = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias(
        "round_trips"
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return tokenized_df.select("doc_id", "lang", "source", n_tokens, "ids", round_trips)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table and return the final output, read back from Parquet."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs
