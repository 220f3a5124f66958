"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, Row

from marketloom.llm.reference_sql import load_reference_sql
from tests.builders import assert_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EXAMPLES_SCHEMA = "text string, label int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "...",
    "12 34",
    "a\x00b \u00a0 c\u2028d\x85e",
    "ÉCOLE école İ ß 日本語のテキスト 😀 𝔘",
    "one\r\ntwo\n\n\none\r\n",
    "\ufeffmarked ▁ text\ufffd",
]
STOP_WORDS = ("the", "of", "and", "to", "a", "in", "is", "that")
SYLLABLES = (
    "ba",
    "ker",
    "min",
    "or",
    "tu",
    "sel",
    "va",
    "ing",
    "pro",
    "den",
    "li",
    "fa",
    "wen",
    "cho",
)


def words(
    count: int,
    seed: int,
    syllables: Sequence[str] = SYLLABLES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> list[str]:
    """Generate random words, about a third of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(count: int, seed: int, **vocabulary: Sequence[str]) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    tokens = words(count, seed, **vocabulary)
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def collect_sorted_by_id(result: DataFrame) -> list[Row]:
    """Collect the rows, sorted by the first column."""
    return sorted(result.collect(), key=lambda row: row[0])


def assert_columns_match_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the named reference query on the columns that query returns."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        expected = connection.sql(load_reference_sql(query_name))
        assert_rows(result.select(expected.columns), expected.fetchall())
