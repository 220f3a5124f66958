"""Document quality filters based on per-language reference distributions, using only native Spark expressions.

A language reference consists of two histograms over all its documents: character classes, and the most frequent words
plus one bin for all other words. Menus, markup, all-caps text and keyword lists have a high Jensen-Shannon distance
from them. Character class proportions are medians, so low-quality documents do not skew the reference.
"""

import json
import math
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from marketloom.llm import text_counts
from marketloom.llm.expressions import let, text_or_empty, with_struct_fields

REFERENCES_SCHEMA = "array<struct<lang:string,characters:array<double>,words:array<string>,word_shares:array<double>>>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LETTERS_ONLY_PATTERN = r"^\p{L}*\z"
# These two settings only affect performance. A language's most frequent words are mostly short and each makes up over
# 0.1% of its text, so a bucket of long words rarely reaches their counts.
SHORT_WORD_CHARS = 5
WORD_BUCKETS = 1024


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and word distributions. The last word bin covers everything not in ``words``."""

    lang: str | None
    characters: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them are in repeated n-grams. The character and word histograms are only checked for texts with at least
    ``min_characters`` characters and ``min_histogram_words`` words, respectively. The maximum distances apply to very
    long texts; shorter ones get an extra tolerance of ``noise_factor`` times the divergence due to sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_characters: int = 100
    min_histogram_words: int = 30
    max_character_distance: float = 0.15
    max_word_distance: float = 0.2
    noise_factor: float = 1.5


def build_language_references(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    n_common_words: int = 16,
    max_languages: int = 256,
) -> list[LanguageReference]:
    """Build references from all ``documents`` for the ``max_languages`` languages with the most text.

    The null language only gets a reference if no document has a language. Ties are broken lexicographically.
    """
    texts = documents.select(
        F.col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    languages = (
        _character_distributions(texts)
        .orderBy(F.desc("size"), "lang")
        .limit(max_languages)
        .collect()
    )
    languages = [
        language for language in languages if language.lang is not None
    ] or languages
    is_selected = F.exists(
        F.lit([language.lang for language in languages]),
        lambda x: x.eqNullSafe(F.col("lang")),
    )
    words = _find_common_words(texts.filter(is_selected), n_common_words)
    return [
        LanguageReference(
            lang,
            [share / (sum(shares) or 1) for share in shares],
            *words.get(lang, ([], [1.0])),
        )
        for lang, _, shares in languages
    ]


def apply_quality_rules(
    documents: DataFrame,
    references: list[LanguageReference],
    thresholds: QualityThresholds | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add or replace the count and distance columns, ``base_failed`` and ``kept``, computed over each full text.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    ``character_distance`` and ``word_distance`` range from 0 to 1, and are null if the text is too short or there are
    no references. A document whose language is null or has no reference is compared with the nearest reference.
    Null text is treated as empty and fails the base rules. A distance equal to its threshold passes. Duplicate rows
    get identical results.
    """
    text, thresholds = text_or_empty(text_col), thresholds or QualityThresholds()
    all_refs = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])),
        REFERENCES_SCHEMA,
    )
    matching_refs = F.filter(
        all_refs, lambda ref: ref["lang"] == F.col(lang_col).cast("string")
    )
    candidates = F.when(F.size(matching_refs) > 0, matching_refs).otherwise(all_refs)
    common_words = sorted(
        {word for reference in references for word in reference.words}
    )

    def compute_counts(words: Column, unusual: Column) -> Column:
        word_chars = F.length(F.concat_ws("", words))
        return F.struct(
            F.length(text).alias("n_characters"),
            F.size(words).alias("n_words"),
            word_chars.alias("word_chars"),
            text_counts.count_characters(unusual, text_counts.SYMBOLS).alias(
                "n_symbols"
            ),
            text_counts.count_duplicate_lines(text).alias("n_dup_lines"),
            text_counts.count_repeated_words(words).alias("n_repeat_words"),
            _character_histogram(text, word_chars, unusual).alias("characters"),
            F.filter(words, lambda word: word.isin(common_words)).alias("common"),
        )

    def evaluate_rules(counts: Column) -> Column:
        nearest = F.array_min(
            F.transform(
                candidates, lambda ref: _reference_distances(counts, ref, thresholds)
            )
        )
        return let(
            nearest,
            lambda distances: _build_quality_result(counts, distances, thresholds),
        )

    unusual = text_counts.strip_plain_characters(text)
    metrics = let(
        text_counts.words_of(text),
        lambda words: let(unusual, lambda chars: compute_counts(words, chars)),
    )
    return with_struct_fields(documents, let(metrics, evaluate_rules))


def jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between ``counts / total`` and the reference ``shares``."""

    def bin_divergence(p: Column, q: Column) -> Column:
        return (
            sum(F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0) for x in (p, q))
            / 2
        )

    terms = F.zip_with(
        counts, shares, lambda count, share: bin_divergence(count / total, share)
    )
    return F.sqrt(
        F.greatest(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x), F.lit(0.0))
    )


def _character_distributions(texts: DataFrame) -> DataFrame:
    """Return each language's ``size`` and median character class ``shares``, weighted by text length.

    Shares are rounded before grouping, which reduces each language to a few thousand rows.
    """
    text = F.col("text")
    word_chars = F.length(
        F.regexp_replace(F.replace(text, F.lit(" ")), r"[\x09-\x0D]", "")
    )
    histogram = let(
        text_counts.strip_plain_characters(text),
        partial(_character_histogram, text, word_chars),
    )
    # Explode the expression directly: Spark would evaluate a named column twice more to filter out empty arrays.
    counts = F.posexplode(histogram).alias("class", "n")
    by_class = (
        texts.filter(text != "")
        .select("lang", F.length(text).alias("length"), "text")
        .select("*", counts)
    )
    share = F.round(F.col("n") / F.col("length"), 4).alias("share")
    by_share = by_class.groupBy("lang", "class", share).agg(
        F.sum("length").alias("size")
    )
    median = F.percentile("share", 0.5, F.col("size")).alias("share")
    medians = by_share.groupBy("lang", "class").agg(F.sum("size").alias("size"), median)
    ordered_shares = F.sort_array(F.collect_list(F.struct("class", "share")))["share"]
    return medians.groupBy("lang").agg(
        F.max("size").alias("size"), ordered_shares.alias("shares")
    )


def _character_histogram(text: Column, word_chars: Column, unusual: Column) -> Column:
    return let(
        word_chars,
        lambda n_word_chars: text_counts.character_histogram(
            F.length(text), n_word_chars, unusual
        ),
    )


def _find_common_words(
    texts: DataFrame, n_words: int
) -> dict[str | None, tuple[list[str], list[float]]]:
    """Return each language's most frequent alphabetic words and their shares, plus one share for all other words.

    Most of a vocabulary is long, rare words, so long words are first counted by hash bucket. A bucket's count is an
    upper bound for each word in it, so only buckets that reach the top short words' counts need an exact second pass.
    """
    bucketed = _explode_bucketed_words(texts).withColumn(
        "word", F.when(F.isnull("bucket"), F.col("word"))
    )
    languages = _top_words_and_candidate_buckets(bucketed, n_words).collect()
    result = {}
    candidates = [
        {"lang": row.lang, "buckets": row.rivals} for row in languages if row.rivals
    ]
    long_words = _top_words_in_buckets(texts, candidates, n_words) if candidates else {}
    for lang, (total, *short_words), _ in languages:
        words = sorted(
            short_words + long_words.get(lang, []), key=lambda row: (-row.n, row.word)
        )[:n_words]
        counts = [row.n for row in words]
        result[lang] = [row.word for row in words], [
            n / total.n for n in (*counts, total.n - sum(counts))
        ]
    return result


def _explode_bucketed_words(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per ``word``, with a hash ``bucket`` for long words."""
    bucket = F.when(
        F.length("word") > SHORT_WORD_CHARS, F.pmod(F.hash("word"), F.lit(WORD_BUCKETS))
    )
    return texts.withColumn(
        "word", F.explode(text_counts.words_of(F.col("text")))
    ).withColumn("bucket", bucket)


def _top_words_and_candidate_buckets(words: DataFrame, n_words: int) -> DataFrame:
    """Return each language's ``counts`` (the total, then the top words) and candidate buckets (``rivals``).

    Each input row has either a ``word`` or a ``bucket``. A bucket is a candidate if its count is at least that of the
    word ranked ``n_words``.
    """
    counts = words.groupBy("lang", "bucket", "word").count()
    # Emit each count a second time with an empty word, so the same aggregation also computes the language total.
    entries = counts.selectExpr(
        "lang", "stack(2, bucket, word, NULL, '') AS (bucket, word)", "count"
    )
    is_bucket = F.isnotnull("bucket")
    eligible = entries.filter(is_bucket | F.col("word").rlike(LETTERS_ONLY_PATTERN))
    totals = eligible.groupBy("lang", "bucket", "word").agg(F.sum("count").alias("n"))
    rank = F.row_number().over(
        Window.partitionBy("lang", "bucket").orderBy(F.desc("n"), "word")
    )
    top = totals.withColumn("place", rank).filter(F.col("place") <= n_words + 1)
    by_lang = top.groupBy("lang").agg(
        F.sort_array(
            F.collect_list(F.when(~is_bucket, F.struct("place", "word", "n")))
        ).alias("counts"),
        F.collect_list(F.when(is_bucket, F.struct("bucket", "n"))).alias("buckets"),
    )
    cutoff = F.zeroifnull(F.get("counts", n_words)["n"])
    return by_lang.select(
        "lang",
        "counts",
        F.filter("buckets", lambda x: x["n"] >= cutoff)["bucket"].alias("rivals"),
    )


def _top_words_in_buckets(
    texts: DataFrame, candidates: list[dict], n_words: int
) -> dict[str | None, list[Row]]:
    """Return the counts of the most frequent words in each language's candidate buckets."""
    lookup = F.from_json(
        F.lit(json.dumps(candidates)), "array<struct<lang:string,buckets:array<int>>>"
    )
    lang_buckets = F.get(
        F.filter(lookup, lambda entry: entry["lang"].eqNullSafe(F.col("lang"))), 0
    )["buckets"]
    words = _explode_bucketed_words(
        texts.withColumn("rivals", lang_buckets).filter(F.isnotnull("rivals"))
    )
    words = words.filter(
        F.array_contains("rivals", F.col("bucket"))
        & F.col("word").rlike(LETTERS_ONLY_PATTERN)
    )
    top_words = _top_words_and_candidate_buckets(
        words.withColumn("bucket", F.lit(None).cast("int")), n_words
    )
    return {row.lang: row.counts[1:] for row in top_words.collect()}


def _reference_distances(
    counts: Column, reference: Column, thresholds: QualityThresholds
) -> Column:
    """Return a struct of ``excess`` and the character and word distances from one reference.

    ``excess`` is the larger amount by which a squared distance exceeds its limit. It comes first as the sort key.
    """
    n_characters = counts["n_characters"]
    n_words = counts["n_words"]
    word_counts = text_counts.word_histogram(
        n_words, counts["common"], reference["words"]
    )
    character_distance = jensen_shannon_distance(
        counts["characters"], n_characters, reference["characters"]
    )
    word_distance = jensen_shannon_distance(
        word_counts, n_words, reference["word_shares"]
    )
    nullable_distances = F.array(
        F.when(n_characters >= max(thresholds.min_characters, 1), character_distance),
        F.when(n_words >= max(thresholds.min_histogram_words, 1), word_distance),
    )

    def compute_excess(distance: Column, max_distance: float, shares: Column) -> Column:
        # A sample of size n from a k-bin distribution diverges from it by about (k - 1) / (8 n ln 2) bits. Characters
        # are effectively sampled one word at a time, so n is the word count for both histograms.
        sampling_noise = F.try_divide(F.size(shares) - 1, 8 * math.log(2) * n_words)
        return (
            distance * distance
            - max_distance**2
            - thresholds.noise_factor * sampling_noise
        )

    def with_excess(distances: Column) -> Column:
        max_excess = F.greatest(
            compute_excess(
                distances[0], thresholds.max_character_distance, reference["characters"]
            ),
            compute_excess(
                distances[1], thresholds.max_word_distance, reference["word_shares"]
            ),
        )
        return F.struct(
            max_excess.alias("excess"),
            distances[0].alias("characters"),
            distances[1].alias("words"),
        )

    return let(nullable_distances, with_excess)


def _build_quality_result(
    counts: Column, distances: Column, thresholds: QualityThresholds
) -> Column:
    count_cols = {name: counts[name].cast("long") for name in COUNT_COLUMNS}
    is_repetitive = (
        100 * count_cols["n_repeat_words"]
        > thresholds.max_repeat_percent * count_cols["n_words"]
    )
    base_failed = (count_cols["n_words"] < thresholds.min_words) | is_repetitive
    return F.struct(
        *(count.alias(name) for name, count in count_cols.items()),
        base_failed.alias("base_failed"),
        (~base_failed & F.coalesce(distances["excess"] <= 0, F.lit(True))).alias(
            "kept"
        ),
        F.round(distances["characters"], 6).alias("character_distance"),
        F.round(distances["words"], 6).alias("word_distance"),
    )
