"""Predefined jobs that apply each corpus operator to a directory of tables. Each takes ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url)
and ``benchmark`` (item_id, text). Jobs that train a model exclude one fold of the documents from training and flag it
as ``held_out``, so accuracy can be evaluated from the output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import line_quality, spans, toxicity
from marketloom.llm.decontamination import to_completion_items, find_leaks
from marketloom.llm.identifiers import IDENTIFIER_KINDS
from marketloom.llm.jaccard_join import JaccardJoin
from marketloom.llm.language_id import LanguageIdentifier
from marketloom.llm.personal_data import find_personal_data
from marketloom.llm.quality_rules import apply_quality_rules, build_language_references
from marketloom.llm.sampling import sample_labelled_texts
from marketloom.llm.secret_scan import GENERIC_RULES, scan_secrets
from marketloom.llm.sentence_pieces import PieceTokenizer
from marketloom.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. Scores of 0.5 or more are predicted toxic."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.ToxicityModel.fit(
        sample_labelled_texts(documents, labels, "toxic", toxicity.SAMPLE_SIZE.texts)
    )
    return _select_predictions(model.score(documents), held_out, threshold=0.5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to templates learned from them."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and whether it passes the rules."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return apply_quality_rules(documents, build_language_references(documents)).drop(
        "text", "lang"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the fraction of its text in high-quality lines. 0.7 or more is predicted high quality."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    examples = sample_labelled_texts(
        documents, labels, "quality", line_quality.SAMPLE_SIZE.texts
    )
    return _select_predictions(
        line_quality.LineQualityModel.fit(examples).score(documents),
        held_out,
        threshold=0.7,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language family, with a confidence score."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = LanguageIdentifier.fit(
        documents.filter(~held_out).select("text", F.col("lang").alias("label"))
    )
    return model.identify(documents).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = PieceTokenizer.load(PIECE_MODEL_FILE, tokenizer_dir).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linking documents at 5-word shingle Jaccard >= 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item ids and the maximum score and overlaps."""
    items = to_completion_items(read_table(spark, data_dir, "benchmark"))
    max_scores = {
        name: F.array_max(f"leaks.{name}")
        for name in ("score", "question_overlap", "answer_overlap")
    }
    return find_leaks(read_table(spark, data_dir, "documents"), items).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            F.coalesce(value, F.lit(0.0)).alias(name)
            for name, value in max_scores.items()
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those detected by format alone."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(detections, F.col("base_spans"), IDENTIFIER_KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those matched by the generic rules."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    detections = scan_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        detections, spans.filter_spans_by_kind(F.col("spans"), kinds), kinds
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given ``fold`` out of ``of`` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    return detections.select(
        "doc_id",
        *(
            F.size(spans.filter_spans_by_kind(base_spans, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        url_verdicts,
        quality_verdicts,
        quality_scores,
        language_predictions,
        token_digests,
        near_duplicate_groups,
        benchmark_leaks,
        personal_data_spans,
        secret_spans,
    )
}
