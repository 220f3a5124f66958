"""Score documents by the fraction of their text that is in good-quality lines.

A conditional random field (CRF) labels each line good or bad from its own features and those of the adjacent lines.
A document's score is the length-weighted mean of its lines' probabilities of being good.

Training labels are per document, and each line inherits its document's label. Sequences with a constant label would
teach the CRF that a line never differs from its neighbours, so training sequences are spliced from both classes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from marketloom.llm.arrays import (
    distinct_pairs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    hash_spans,
    find_true_runs,
)
from marketloom.llm.batches import (
    Columns,
    add_text_kernel_columns,
    to_list_array,
    slice_by_size,
)
from marketloom.llm.characters import (
    LINE_FEED,
    MARK,
    N_CLASSES,
    SPACE,
    STOP,
    UPPER,
    FlatText,
    classify_code_points,
)
from marketloom.llm.crf import ChainField
from marketloom.llm.sampling import SampleSize, draw_stratified_sample

SAMPLE_SIZE = SampleSize(texts=3000, characters=8_000_000)
MAX_TRAINING_LINES = 50_000
RUN_LINES, CHAIN_LINES = 16, 64
SHORT_WORD, LONG_WORD = 3, 15


@dataclass(frozen=True)
class LineQualityModel:
    """A fitted linear-chain CRF in which state 1 denotes a good line."""

    field: ChainField

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        sample_size: SampleSize = SAMPLE_SIZE,
        max_lines: int = MAX_TRAINING_LINES,
    ) -> "LineQualityModel":
        """Train on ``examples``, which have a ``text`` and a ``label`` of 1 for good or 0 for bad.

        Uses at most ``max_lines`` lines from a sample of ``sample_size``. Rows with a null label or empty text are
        ignored. With no training data, every line gets a probability of 0.5.
        """
        runs = []
        for label, texts in draw_stratified_sample(
            examples.filter("label IN (0, 1)"), sample_size
        ).items():
            for text in texts:
                lines = [line for line in text.split("\n") if line.strip()]
                runs += [
                    (label, lines[start : start + RUN_LINES])
                    for start in range(0, len(lines), RUN_LINES)
                ]
        order = np.random.default_rng(0).permutation(len(runs))
        labelled_lines = [
            (runs[run][0], line) for run in order for line in runs[run][1]
        ][:max_lines]
        sequences = [
            labelled_lines[start : start + CHAIN_LINES]
            for start in range(0, len(labelled_lines) + 1, CHAIN_LINES)
        ]
        texts = ["\n".join(line for _, line in sequence) for sequence in sequences]
        feature_batches = [
            extract_line_features(texts[batch])
            for batch in slice_by_size(np.array([len(text) for text in texts]))
        ]
        features, _, n_lines = map(np.concatenate, zip(*feature_batches, strict=True))
        return cls(
            ChainField.fit(
                features,
                np.array([label for label, _ in labelled_lines], dtype=np.int64),
                n_lines,
            )
        )

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score``, from 0 to 1, and ``line_scores``, with one entry per non-blank line.

        Texts are never truncated. A null or blank text scores 0. Duplicate rows get the same score.
        """
        return add_text_kernel_columns(
            documents, text_col, self.predict, "score double, line_scores array<double>"
        )

    def predict(self, texts: list[str]) -> Columns:
        """Return the document score and line scores of each text."""
        features, lengths, n_lines = extract_line_features(texts)
        probs = self.field.marginals(features, n_lines)
        text_ids = lengths_to_segment_ids(n_lines)
        good_chars, total_chars = (
            np.bincount(text_ids, weights, minlength=len(texts))
            for weights in (probs * lengths, lengths)
        )
        return (good_chars / np.maximum(total_chars, 1)).round(6), to_list_array(
            probs.round(6), n_lines
        )


def extract_line_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of each non-blank line, and the number of such lines in each text.

    Each row concatenates the features of the line, the previous line and the next line. A missing neighbour is
    filled in with the line's own features.
    """
    flat = FlatText.of_code_points(texts)
    char_classes = classify_code_points(flat.units)
    word_starts, word_ends = find_true_runs(char_classes != SPACE)
    n_words = np.diff(
        np.searchsorted(word_starts, np.flatnonzero(flat.units == LINE_FEED)), prepend=0
    )
    n_words = n_words[n_words > 0]
    word_offsets = lengths_to_offsets(n_words)
    line_starts = word_starts[word_offsets[:-1]]
    line_ends = word_ends[word_offsets[1:] - 1]
    n_lines = flat.count_per_text(line_starts)
    lengths = line_ends - line_starts
    word_hashes = hash_spans(flat.units, word_starts, word_ends)
    text_ids = lengths_to_segment_ids(n_lines)

    word_fractions = _word_fractions(
        word_hashes, word_ends - word_starts, char_classes[word_ends - 1], n_words
    )
    fractions = np.sqrt(
        np.hstack(
            [_char_class_fractions(char_classes, line_starts, lengths), word_fractions]
        )
    )
    log_length = np.log(lengths) / 5
    features = np.column_stack(
        [
            np.ones(len(lengths)),
            log_length,
            char_classes[line_starts] == UPPER,
            char_classes[line_ends - 1] == STOP,
            _flag_duplicates(
                np.add.reduceat(word_hashes, word_offsets[:-1])
                + text_ids.astype(np.uint64)
            ),
            fractions,
            # Interaction terms: the same fractions are stronger evidence in a long line than in a short one.
            fractions * log_length[:, None] ** 2,
        ]
    )
    prev_features = features.copy()
    next_features = features.copy()
    lines_with_next = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    prev_features[lines_with_next + 1], next_features[lines_with_next] = (
        features[lines_with_next],
        features[lines_with_next + 1],
    )
    return np.hstack([features, prev_features, next_features]), lengths, n_lines


def _char_class_fractions(
    char_classes: np.ndarray, line_starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    bin_ids = (
        np.repeat(np.arange(len(lengths)) * N_CLASSES, lengths)
        + char_classes[concat_ranges(line_starts, lengths)]
    )
    return (
        np.bincount(bin_ids, minlength=len(lengths) * N_CLASSES).reshape(-1, N_CLASSES)
        / lengths[:, None]
    )


def _word_fractions(
    hashes: np.ndarray,
    lengths: np.ndarray,
    last_char_classes: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    """Return per-line fractions of words that are short, long, end in a letter, or repeat the previous or any word."""
    line_ids = lengths_to_segment_ids(n_words)
    repeats_previous = np.zeros(len(line_ids), dtype=bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (line_ids[1:] == line_ids[:-1])
    masks = (
        lengths <= SHORT_WORD,
        lengths >= LONG_WORD,
        last_char_classes <= MARK,
        repeats_previous,
    )
    n_distinct = np.bincount(distinct_pairs(line_ids, hashes.astype(np.uint32))[0])
    return (
        np.column_stack(
            [*(np.bincount(line_ids, mask) for mask in masks), n_words - n_distinct]
        )
        / n_words[:, None]
    )


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(keys), dtype=bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate
