"""Detect personal data (PII) by format and then by context, using only Spark expressions and joins.

Identifiers with a known format are the seeds. The words around them form lexical patterns, such as "reach me at _".
Every candidate token is an instance, and patterns and instances form a bipartite graph over the whole corpus. Mutual
bootstrapping (Riloff and Jones, 1999) alternates between scoring patterns from their instances and instances from
their patterns. Reliable patterns can therefore discover identifiers in unlisted formats.

The graph's edges are deduplicated, so duplicate texts do not inflate a pattern's confidence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm import spans
from marketloom.llm.expressions import let, text_or_empty
from marketloom.llm.findings import text_key, with_findings
from marketloom.llm.identifiers import (
    IDENTIFIER_KINDS,
    classify_by_format,
    find_embedded_spans,
    find_spans_by_format,
)
from marketloom.operators.skew import aggregate_for_skew_join
from marketloom.session import checkpoint_to_storage

# Match a number written in digit groups, or a token of five or more characters with a digit, underscore or at sign.
TOKEN, TELLING = "[A-Za-z0-9_@.%+-]", "[0-9_@]"
CANDIDATE_PATTERN = rf"(?<!{TOKEN})(?:[+(]?[0-9][0-9\x20().-]{{4,30}}[0-9](?![\w@])|(?={TOKEN}*?{TELLING})[\w@]{TOKEN}{{3,}}\w)"
CONTEXT_CHARACTERS = 60
# Context window of each pattern, as (words before, words after) the instance.
PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how identifier kinds propagate from the seeds.

    A pattern's confidence in a kind is the summed confidence of its instances of that kind, divided by the sum of its
    total instance count and ``smoothing``. It needs at least ``min_confidence`` and ``min_instances`` such instances
    to be used. An instance's confidence is ``decay`` times the probability that at least one of its patterns is
    correct (noisy-OR), so confidence decreases with distance from the seeds.
    """

    iterations: int = 3
    min_instances: int = 5
    min_confidence: float = 0.65
    smoothing: float = 2.0
    decay: float = 0.9


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``base_spans``, detected by format, and ``spans``, which also includes those detected by context.

    ``spans`` also includes card and phone numbers that run into an adjacent number, so that these are masked too.

    ``seeds`` may supply additional known identifiers as ``value`` and ``kind``. Spans are sorted by start offset and
    may overlap. Every occurrence of a discovered identifier is marked; if kinds tie, the one that sorts last is used.
    Texts are never truncated. A null or empty text has no spans, and duplicate rows get the same spans.
    """
    text = text_or_empty(text_col)
    mentions = checkpoint_to_storage(
        _extract_mentions(documents.select(text.alias("text")))
    )
    identifiers = discover_identifiers(mentions, seeds, settings or BootstrapConfig())
    context_matches = (
        mentions.filter("form IS NULL")
        .join(identifiers, "value")
        .select("text_key", "kind", "start", "end")
    )
    annotated = with_findings(documents, text, context_matches, "spans").withColumn(
        "base_spans", find_spans_by_format(text)
    )
    return annotated.withColumn(
        "spans",
        spans.sort_distinct_spans(
            F.concat("base_spans", "spans", find_embedded_spans(text)), IDENTIFIER_KINDS
        ),
    )


def discover_identifiers(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Return the ``value``, ``kind`` and ``confidence`` of the seeds and all identifiers bootstrapped from them."""
    raw_seeds = mentions.select("value", F.col("form").alias("kind"))
    raw_seeds = (
        raw_seeds
        if seeds is None
        else raw_seeds.unionByName(seeds.select("value", "kind"))
    )
    unique_seeds = (
        raw_seeds.dropna()
        .groupBy("value")
        .agg(F.max("kind").alias("kind"))
        .withColumn("confidence", F.lit(1.0))
    )
    identifiers = unique_seeds = checkpoint_to_storage(unique_seeds)
    edges = checkpoint_to_storage(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    n_discovered = 0
    for _ in range(settings.iterations):
        discovered = _score_instances(
            edges, _score_patterns(edges, identifiers, settings), settings
        )
        discovered = checkpoint_to_storage(
            discovered.join(unique_seeds, "value", "left_anti")
        )
        identifiers = unique_seeds.unionByName(discovered)
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return identifiers


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per candidate match, with its offsets, its ``form`` if recognised, and its ``patterns``."""
    text = F.col("text")
    keyed = texts.filter(text.rlike(TELLING)).select(text_key(text), "text")
    matches = keyed.select(
        "text_key", F.inline(spans.find_matches(text, CANDIDATE_PATTERN))
    )
    form = classify_by_format(F.col("value"))
    patterns = _extract_context_patterns(F.col("before"), F.col("after"))
    return matches.select(
        "text_key",
        "value",
        "start",
        "end",
        form.alias("form"),
        patterns.alias("patterns"),
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Build lowercase patterns from the surrounding words on the same line, skipping windows with too few words."""

    def tokenize(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"[\p{L}\p{M}]+"), 0)

    def build_patterns(left: Column, right: Column) -> Column:
        patterns = [
            F.when(
                (F.size(left) >= n_left) & (F.size(right) >= n_right),
                F.concat_ws(
                    " ",
                    F.slice(left, -max(n_left, 1), n_left),
                    F.lit("_"),
                    F.slice(right, 1, n_right),
                ),
            )
            for n_left, n_right in PATTERN_SHAPES
        ]
        return F.array_compact(F.array(*patterns))

    max_chars = F.lit(CONTEXT_CHARACTERS)
    left_context = F.substring_index(F.right(before, max_chars), "\n", -1)
    right_context = F.substring_index(F.left(after, max_chars), "\n", 1)
    return let(
        tokenize(left_context),
        lambda left: let(
            tokenize(right_context), lambda right: build_patterns(left, right)
        ),
    )


def _score_patterns(
    edges: DataFrame, identifiers: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the reliable patterns, each with its most likely ``kind`` and the ``confidence`` for that kind."""
    by_kind = edges.join(identifiers, "value", "left").groupBy("pattern", "kind")
    by_kind = by_kind.agg(
        F.count("*").alias("instances"), F.sum("confidence").alias("mass")
    )
    best = F.max(F.struct("mass", "kind", "instances")).alias("best")
    total_instances = F.sum("instances").alias("reach")
    scored = aggregate_for_skew_join(by_kind, "pattern", best, total_instances)
    confidence = F.col("best.mass") / (F.col("reach") + settings.smoothing)
    is_reliable = (F.col("best.instances") >= settings.min_instances) & (
        confidence >= settings.min_confidence
    )
    return scored.filter(is_reliable).select(
        "pattern", "best.kind", confidence.alias("confidence")
    )


def _score_instances(
    edges: DataFrame, patterns: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the instances of reliable patterns, each with its most likely ``kind`` and its ``confidence``."""
    confidence = F.round(settings.decay * (1 - F.product(1 - F.col("confidence"))), 9)
    by_kind = (
        edges.join(patterns, "pattern")
        .groupBy("value", "kind")
        .agg(confidence.alias("confidence"))
    )
    best = by_kind.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")
