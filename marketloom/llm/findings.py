"""Joins findings from a separate pass back to the source rows by text hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.expressions import with_lookup_columns
from marketloom.operators.skew import MAX_BROADCAST_ROWS, aggregate_for_skew_join
from marketloom.session import checkpoint_to_storage


def text_key(text: Column) -> Column:
    """Return the SHA-256 hash of ``text``, used as the join key because ids may be null or duplicated."""
    return F.unhex(F.sha2(text, 256)).alias("text_key")


def with_findings(
    documents: DataFrame, text: Column, findings: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of the distinct ``findings`` whose ``text_key`` matches each row's ``text``.

    Each finding is a struct of the non-key columns. A small set of findings is broadcast to avoid shuffling the corpus.
    """
    findings = checkpoint_to_storage(findings.distinct())
    findings_array = F.collect_list(F.struct(*findings.drop("text_key").columns)).alias(
        output_col
    )
    findings_by_text = aggregate_for_skew_join(findings, "text_key", findings_array)
    if findings.count() <= MAX_BROADCAST_ROWS:
        findings_by_text = F.broadcast(findings_by_text)
    return with_lookup_columns(documents, text_key(text), findings_by_text).withColumn(
        output_col, F.coalesce(output_col, F.array())
    )
