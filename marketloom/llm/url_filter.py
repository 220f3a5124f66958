"""URL filtering with explicit allow/block rules and a learned tree of path templates, using only Spark expressions.

Each host has a tree with one level per path segment. Numbers and opaque ids in a segment become placeholders, and a
segment becomes the wildcard ``*`` if it is rare or its label distribution is similar to its siblings'. A template's
purity is the fraction of its labelled URLs that are bad, smoothed towards its parent's purity. URLs that match a
high-purity template are blocked.

The tree is stored as a table that grows with the corpus. It is built from counts using aggregations and equi-joins.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.expressions import with_lookup_columns, text_or_empty
from marketloom.operators.skew import aggregate_for_skew_join
from marketloom.session import checkpoint_to_storage

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
OPAQUE_ID_PATTERN = (
    r"(?<![^/])(?=[A-Fa-f-]*[0-9])(?=[0-9-]*[A-Fa-f])[0-9A-Fa-f-]{8,}+(?![^/.])"
)
COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and applying the template tree.

    A segment becomes a wildcard if it has fewer than ``min_urls`` URLs, or if its bad-label rate is within ``max_z``
    standard errors of its siblings'. A parent's purity counts as ``smoothing`` pseudo-labels for its children, and
    ``prior`` replaces the parent purity for a host. Segments deeper than ``levels`` collapse into a final ``**``.
    """

    min_urls: int = 3
    max_z: float = 1.96
    smoothing: float = 2.0
    prior: float = 0.1
    min_purity: float = 0.8
    levels: int = 6


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings | None = None,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace ``host``, ``path``, the matching ``rule``, the ``template``, its ``purity`` and the ``verdict``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, the URL is blocked
    when its purity is at least ``min_purity``. The tree is trained on ``is_bad``, falling back to the rule verdict
    where that is null.

    A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows are each counted and classified.
    """
    settings = settings or TreeSettings()
    url = text_or_empty(url_col)
    parsed_df = pages.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    matched_rule = _longest_matching_rule(rules)
    with_rules_df = parsed_df.withColumns(
        {"rule": matched_rule["rule"], "verdict": matched_rule["verdict"]}
    )

    explicit_label = (F.lit(None) if is_bad is None else is_bad).cast("boolean")
    labelled_df = pages.select(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        explicit_label.alias("given"),
    )
    label = F.coalesce("given", matched_rule["verdict"] == BLOCK)
    url_counts = labelled_df.groupBy(_normalize_url(settings).alias("shape")).agg(
        F.count("*").alias("urls"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("bad"),
    )
    tree_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    scored_df = with_lookup_columns(
        with_rules_df, _normalize_url(settings), _assign_templates(url_counts, settings)
    )
    return scored_df.withColumn("verdict", F.coalesce("verdict", tree_verdict))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = F.concat(F.lit("."), F.col("host"))
    path = F.col("path")
    rule_matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule:string,verdict:string>")
    )


def _normalize_url(settings: TreeSettings) -> Column:
    """Concatenate the host and the depth-limited path, replacing opaque ids and numbers in the path with placeholders."""
    truncated_path = F.regexp_replace(
        "path", rf"(?s)^((?:/[^/]*+){{{settings.levels}}})/.*", "$1/**"
    )
    return F.concat(
        "host",
        F.regexp_replace(
            F.regexp_replace(truncated_path, OPAQUE_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
        ),
    )


def _assign_templates(url_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each normalized URL to its ``template`` and ``purity``, traversing the tree level by level from the host."""
    segments = F.split("shape", "/")
    url_counts = checkpoint_to_storage(
        url_counts.withColumns({"node": segments[0], "prior": F.lit(settings.prior)})
    )
    for level in range(1, url_counts.agg(F.max(F.size(segments))).first()[0] or 0):
        url_counts = url_counts.withColumn(
            "branch", F.concat_ws("/", "node", F.get(segments, level))
        )
        transitions = _build_transitions(url_counts, settings)
        url_counts = checkpoint_to_storage(
            url_counts.drop("node", "prior").join(transitions, "branch").drop("branch")
        )
    leaves = url_counts.join(_aggregate_nodes(url_counts, settings), "node")
    return leaves.select(
        "shape", F.col("node").alias("template"), F.round("purity", 6).alias("purity")
    )


def _aggregate_nodes(df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the label totals and smoothed purity of each node."""
    purity = (F.sum("bad") + settings.smoothing * F.max("prior")) / (
        F.sum("labelled") + settings.smoothing
    )
    aggregates = (
        F.sum("labelled").alias("all_labelled"),
        F.sum("bad").alias("all_bad"),
        purity.alias("purity"),
    )
    return aggregate_for_skew_join(df, "node", *aggregates)


def _build_transitions(url_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each branch to its next ``node`` and that node's ``prior``. Paths with no more segments keep their node."""
    sums = (F.sum(column).alias(column) for column in COUNT_COLUMNS)
    branches = url_counts.groupBy("node", "branch").agg(
        F.max("prior").alias("prior"), *sums
    )
    is_terminal = F.col("branch") == F.col("node")
    is_rare = F.col("urls") < settings.min_urls
    is_wildcard = ~is_terminal & (is_rare | _is_similar_to_siblings(settings.max_z))
    return branches.join(_aggregate_nodes(branches, settings), "node").select(
        "branch",
        F.when(is_wildcard, F.concat("node", F.lit("/*")))
        .otherwise(F.col("branch"))
        .alias("node"),
        F.when(is_terminal, F.col("prior")).otherwise(F.col("purity")).alias("prior"),
    )


def _is_similar_to_siblings(max_z: float) -> Column:
    """Compare a branch with its siblings using a two-proportion z-test. Null unless both sides have labels."""
    n_branch = F.col("labelled")
    n_siblings = F.col("all_labelled") - F.col("labelled")
    difference = F.try_divide("bad", n_branch) - F.try_divide(
        F.col("all_bad") - F.col("bad"), n_siblings
    )
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), n_branch) + F.try_divide(F.lit(1), n_siblings))
    )
    return difference * difference <= max_z**2 * variance
