"""Bounded samples of labelled texts for training classifiers, regardless of corpus size."""

from collections import defaultdict
from collections.abc import Hashable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

STRATA_PER_HALVING = 16
MAX_LABELS = 256


@dataclass(frozen=True)
class SampleSize:
    """A sample's maximum text and character counts, split evenly among the ``MAX_LABELS`` most frequent labels."""

    texts: int
    characters: int


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    per_label: int,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the ``text`` and ``label`` of up to ``per_label`` documents for each of the labels 0 and 1.

    Ids are sampled by hash and broadcast to avoid shuffling the corpus. Other labels are ignored.
    """
    label_df = labels.select(id_col, F.col(label_col).cast("int").alias("label"))
    zeros, ones = (
        label_df.filter(F.col("label") == n)
        .orderBy(F.xxhash64(id_col))
        .limit(per_label)
        for n in (0, 1)
    )
    return (
        documents.select(id_col, "text")
        .join(F.broadcast(zeros.union(ones)), id_col)
        .select("text", "label")
    )


def draw_stratified_sample(
    examples: DataFrame, size: SampleSize
) -> dict[Hashable, list[str]]:
    """Sample distinct, non-empty, untruncated texts per label from the ``text`` and ``label`` of ``examples``.

    Each text is hashed into one of about a thousand strata of geometrically decreasing size. One pass measures the
    strata and a second collects those within budget, so the sample is independent of row order and partitioning.
    """
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    valid = examples.filter(F.col("label").isNotNull() & (F.col("text") != ""))
    stratified = valid.select(
        "label",
        "text",
        F.floor(F.log2(text_hash + 1.0) * STRATA_PER_HALVING).alias("stratum"),
    )
    deduplicated = stratified.select(
        "label", "stratum", text_hash, F.length("text").alias("length")
    ).distinct()
    strata = deduplicated.groupBy("label", "stratum").agg(
        F.count("*").alias("texts"), F.sum("length").alias("length")
    )
    sorted_strata = F.sort_array(F.collect_list(F.struct("stratum", "texts", "length")))
    sizes = strata.groupBy("label").agg(
        F.sum("texts").alias("texts"), sorted_strata.alias("strata")
    )
    by_label = sizes.orderBy(F.desc("texts"), "label").limit(MAX_LABELS).collect()

    is_selected = F.concat_ws(" ", "stratum", "label").isin(
        list(_select_strata_within_budget(by_label, size))
    )
    sample = defaultdict(list)
    for label, _, text in sorted(
        stratified.filter(is_selected)
        .select("label", text_hash, "text")
        .distinct()
        .collect()
    ):
        sample[label].append(text)
    return dict(sample)


def _select_strata_within_budget(
    by_label: list[Row], size: SampleSize
) -> Iterator[str]:
    """Yield a "<stratum> <label>" key for each stratum that fits the budget.

    Labels are processed rarest first, and any unused budget carries over to the remaining labels.
    """
    remaining = np.array([size.texts, size.characters])
    for rank, row in reversed(list(enumerate(by_label))):
        reserved = remaining * rank // (rank + 1)
        for stratum, *cost in row.strata:
            if (remaining - cost >= reserved).all():
                remaining -= cost
                yield f"{stratum} {row.label}"
