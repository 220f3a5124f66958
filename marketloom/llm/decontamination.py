"""Detects training documents that are contaminated with benchmark items.

Items are split into short entries and indexed with BM25. Every passage of every document queries the index, and each
retrieved item is then verified: the document must contain either enough of its question or answer verbatim, or one
long n-gram from anywhere in the item. Case, punctuation and line breaks are ignored throughout.

The items are sent to the executors, so the corpus is not shuffled. A benchmark too large for that is split into
size-limited shards, and the corpus is scanned once per shard.
"""

from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketloom.llm.arrays import (
    distinct,
    distinct_pairs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_indices,
    concat_ranges,
    hash_spans,
    find_true_runs,
    hash_windows,
)
from marketloom.llm.batches import Columns, add_text_kernel_columns
from marketloom.llm.bm25 import Bm25Index, split_evenly, passage_bounds
from marketloom.llm.characters import (
    DIGIT,
    FlatText,
    classify_code_points,
    to_lower_case,
)
from marketloom.llm.expressions import unique_column_name, text_or_empty
from marketloom.llm.findings import text_key, with_findings
from marketloom.session import checkpoint_to_storage

LEAKS_SCHEMA = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"
# Passages overlap by the maximum entry length, so every occurrence of an entry fits entirely within one passage.
ENTRY_WORDS, PASSAGE_WORDS = 24, 64
SHARD_CHARACTERS = 4_000_000
# An index stores a block maximum for every term and block, so each shard is split across several indexes.
MAX_INDEX_ENTRIES = 2048
SEARCH_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    A passage must score at least ``min_score`` of the BM25 weight of one of the item's entries. Then ``min_overlap`` of
    the question or answer must be covered by shared n-grams of ``run_words`` words, and the qualifying parts must total
    ``min_words`` matching words, unless they make up the whole item. A short answer therefore counts only together with
    its question. A match of ``quote_words`` consecutive words is always a leak, however small a fraction of the item it
    is, even if it spans the boundary between question and answer.
    """

    min_score: float = 0.6
    run_words: int = 5
    min_overlap: float = 0.6
    min_words: int = 8
    quote_words: int = 13

    def __post_init__(self) -> None:
        min_word_count = min(self.run_words, self.min_words, self.quote_words)
        if not (
            0 < self.min_score <= 1 and 0 < self.min_overlap <= 1 and min_word_count > 0
        ):
            raise ValueError(
                "Shares lie above 0 and at most at 1, and numbers of words are positive."
            )


def to_completion_items(
    benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Split each text into a question and an answer, after the last question mark or else after half of the words."""
    text = text_or_empty(text_col)
    half_word_count = (F.regexp_count(text, F.lit(" ")) / 2 + 1).cast("int")
    midpoint = F.length(
        F.call_function("substring_index", text, F.lit(" "), half_word_count)
    )
    split_pos = F.when(
        text.contains("?"), F.length(text) - F.length(F.substring_index(text, "?", -1))
    ).otherwise(midpoint)
    question = F.left(text, split_pos)
    answer = F.substr(text, split_pos + 1)
    return benchmark.select(
        F.col(id_col).alias("item_id"),
        question.alias("question"),
        answer.alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule | None = None,
    text_col: str = "text",
    shard_characters: int = SHARD_CHARACTERS,
) -> DataFrame:
    """Add or replace ``leaks`` (the items found anywhere in each text, sorted by id) and the ``contaminated`` flag.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``, all nullable. Duplicate items count once,
    tied items are all listed, and items without words never match. Null or empty texts are never flagged, and nothing
    is flagged if there are no items.
    """

    def search_shard(df: DataFrame, shard: DataFrame) -> DataFrame:
        search = partial(_search, _BenchmarkShard(shard.collect(), rule or LeakRule()))
        return add_text_kernel_columns(
            df, text_col, search, f"leaks {LEAKS_SCHEMA}", SEARCH_SLICE_BYTES
        )

    first_shard, *other_shards = _shard_items(items, shard_characters)
    annotated = search_shard(documents, first_shard)
    text = text_or_empty(text_col)
    if other_shards:
        hits = (
            checkpoint_to_storage(
                search_shard(documents, shard).select(text_key(text), F.inline("leaks"))
            )
            for shard in other_shards
        )
        extra_leaks_col = unique_column_name(annotated, "_more")
        annotated = with_findings(
            annotated, text, reduce(DataFrame.union, hits), extra_leaks_col
        )
        annotated = annotated.withColumn(
            "leaks", F.concat("leaks", extra_leaks_col)
        ).drop(extra_leaks_col)
    return annotated.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def _shard_items(items: DataFrame, max_characters: int) -> list[DataFrame]:
    """Deduplicate and hash-partition the items into shards. Only a single-item shard may exceed ``max_characters``."""
    parts = [text_or_empty(part).alias(part) for part in ("question", "answer")]
    items = items.select(
        F.col("item_id").cast("long").alias("item_id"), *parts
    ).distinct()
    shard_size = F.sum(F.length("question") + F.length("answer") + ENTRY_WORDS)
    n_shards = 1
    while True:
        shard_key = F.pmod(F.xxhash64(*items.columns), F.lit(n_shards))
        shard_stats = items.groupBy(shard_key).agg(F.count("*"), shard_size).collect()
        largest_size = max(
            (n_characters for _, n_items, n_characters in shard_stats if n_items > 1),
            default=0,
        )
        if largest_size <= max_characters:
            return [
                items.filter(shard_key == shard_id)
                for shard_id, _, _ in sorted(shard_stats)
            ] or [items]
        n_shards = int(n_shards * 1.1 * largest_size / max_characters) + 1


class _HashedWords:
    """The word hashes of a batch of texts, stored in one flat array."""

    def __init__(self, texts: list[str]) -> None:
        flat = FlatText.of_code_points(texts)
        starts, ends = find_true_runs(classify_code_points(flat.units) <= DIGIT)
        self.hashes = hash_spans(to_lower_case(flat.units), starts, ends)
        self.counts = flat.count_per_text(starts)
        self.offsets = lengths_to_offsets(self.counts)

    def of(self, texts: np.ndarray) -> np.ndarray:
        """Return the concatenated word hashes of the texts at the given indices."""
        return self.hashes[concat_ranges(self.offsets[texts], self.counts[texts])]


class _BenchmarkShard:
    """One shard of benchmark items. Part ``2 * i`` is the question of item ``i`` and part ``2 * i + 1`` its answer."""

    def __init__(self, items: list[Row], rule: LeakRule) -> None:
        items = sorted(items, key=lambda item: (item.question, item.answer))
        self.rule = rule
        self.ids = [item.item_id for item in items]
        self.parts = _HashedWords(
            [part for item in items for part in (item.question, item.answer)]
        )

    @cached_property
    def indexes(self) -> list[tuple[Bm25Index, np.ndarray, float]]:
        """The BM25 indexes, each with its entry-to-item mapping and score threshold. Built lazily on the executors."""
        entries, quote_entries = [], []
        for item in range(len(self.ids)):
            start, answer_start, end = self.parts.offsets[2 * item : 2 * item + 3]
            item_words, index_separately = (
                self.parts.hashes[start:end],
                min(answer_start - start, end - answer_start) >= self.rule.min_words,
            )
            for words in np.split(
                item_words, [answer_start - start] if index_separately else []
            ):
                entries += [(entry, item) for entry in split_evenly(words, ENTRY_WORDS)]
            quote_entries += [
                (entry, item)
                for entry in _build_quote_entries(item_words, self.rule.quote_words)
            ]
        # A quote always contains a complete quote entry, so only full-score matches need to be retrieved.
        return [
            *_build_indexes(entries, self.rule.min_score),
            *_build_indexes(quote_entries, 1.0),
        ]


def _build_quote_entries(words: np.ndarray, quote_words: int) -> list[np.ndarray]:
    """Return sliding windows over ``words``, spaced so that any ``quote_words`` consecutive words contain one."""
    length = min(quote_words - quote_words // 4, ENTRY_WORDS)
    stride = quote_words - length + 1
    return [
        words[start : start + length]
        for start in range(stride - 1, len(words) - length + 1, stride)
    ]


def _build_indexes(
    entries: list[tuple[np.ndarray, int]], min_score: float
) -> list[tuple[Bm25Index, np.ndarray, float]]:
    # Entries of similar length have similar impact scores, so sorting by length keeps the block-max bounds tight.
    entries = sorted(entries, key=lambda pair: len(pair[0]))
    chunks = (
        zip(*entries[n : n + MAX_INDEX_ENTRIES], strict=True)
        for n in range(0, len(entries), MAX_INDEX_ENTRIES)
    )
    return [
        (Bm25Index(chunk_entries), np.array(items), min_score)
        for chunk_entries, items in chunks
    ]


def _search(benchmark: _BenchmarkShard, texts: list[str]) -> Columns:
    words = _HashedWords(texts)
    leaks = [[] for _ in texts]
    for text_index, scores in _retrieve_candidates(benchmark, words).items():
        items = np.array(list(scores))
        overlaps, is_leak = _verify_candidates(
            benchmark, items, words.of(np.array([text_index]))
        )
        matches = zip(items[is_leak], overlaps[is_leak].round(4), strict=True)
        leaks[text_index] = [
            (benchmark.ids[item], round(scores[item], 4), *overlap)
            for item, overlap in matches
        ]
    return [leaks]


def _retrieve_candidates(
    benchmark: _BenchmarkShard, words: _HashedWords
) -> dict[int, dict[int, float]]:
    """Return the best score of each retrieved item across a text's passages, keyed by text index and item index."""
    best_scores: dict[int, dict[int, float]] = {}
    text_indices, starts, lengths = passage_bounds(
        words.counts, PASSAGE_WORDS, ENTRY_WORDS
    )
    positions = concat_ranges(starts, lengths)
    passage_ids = lengths_to_segment_ids(lengths)
    for index, items, min_score in benchmark.indexes:
        terms = lookup_indices(words.hashes, index.vocabulary)[positions]
        queries = distinct_pairs(passage_ids[terms >= 0], terms[terms >= 0])
        for passages, entries, scores in index.retrieve(*queries, min_score):
            for text_index, item, score in zip(
                text_indices[passages], items[entries], scores, strict=True
            ):
                item_scores = best_scores.setdefault(text_index, {})
                item_scores[item] = max(score, item_scores.get(item, 0))
    return best_scores


def _verify_candidates(
    benchmark: _BenchmarkShard, items: np.ndarray, document: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each item's question and answer found in ``document``, and whether the item leaked."""
    rule = benchmark.rule
    parts = (2 * items[:, None] + [0, 1]).ravel()
    n_words = benchmark.parts.counts[parts]
    n_matched = np.zeros(len(parts))
    ngram_sizes = np.minimum(n_words, rule.run_words)
    for ngram_size in distinct(ngram_sizes[ngram_sizes > 0]):
        mask = ngram_sizes == ngram_size
        n_matched[mask] = _count_shared_ngram_words(
            benchmark.parts.of(parts[mask]), n_words[mask], document, ngram_size
        )
    n_words = n_words.reshape(-1, 2)
    n_matched = n_matched.reshape(-1, 2)
    overlaps = n_matched / np.maximum(n_words, 1)
    n_qualifying = (n_matched * (overlaps >= rule.min_overlap)).sum(axis=1)
    lengths = n_words.sum(axis=1)
    is_leak = n_qualifying >= np.minimum(lengths, rule.min_words)
    if (needs_quote_check := ~is_leak & (lengths >= rule.quote_words)).any():
        item_words = benchmark.parts.of(parts[np.repeat(needs_quote_check, 2)])
        is_leak[needs_quote_check] = (
            _count_shared_ngram_words(
                item_words, lengths[needs_quote_check], document, rule.quote_words
            )
            > 0
        )
    return overlaps, is_leak


def _count_shared_ngram_words(
    words: np.ndarray, n_words: np.ndarray, document: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the words of each part that are covered by an n-gram that also occurs in ``document``."""
    starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_words - ngram_size + 1)
    document_ngrams = hash_windows(document, ngram_size)[
        : max(len(document) - ngram_size + 1, 0)
    ]
    is_covered = np.zeros(len(words), dtype=bool)
    is_covered[
        starts[np.isin(hash_windows(words, ngram_size)[starts], document_ngrams), None]
        + np.arange(ngram_size)
    ] = True
    return np.bincount(lengths_to_segment_ids(n_words), is_covered)
