"""Toxicity scoring with a sentence-level, string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of a subsequence kernel over their word pairs, so an insult is still
recognised when letters are inserted or deleted. The SVM is fitted in the span of a few hundred landmark words.

Labels may be document-level. Every sentence of a clean document is then labelled clean, and the sentences of toxic
documents are labelled by the marker words that distinguish those documents. A labelled sentence is simply a
one-sentence document. A text's score is derived from its sentence margins: the maximum, and the total and density of
the positive margins.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from marketloom.llm.arrays import (
    distinct_pairs,
    deduplicate_sequences,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from marketloom.llm.batches import add_text_kernel_columns
from marketloom.llm.learning import Hyperplane, fit_logistic, fit_svm, sigmoid
from marketloom.llm.sampling import SampleSize, draw_stratified_sample
from marketloom.llm.sentences import Sentences
from marketloom.llm.string_kernel import Landmarks, Words

SAMPLE_SIZE = SampleSize(texts=4000, characters=12_000_000)
SCORING_SLICE_BYTES = 1 << 22
MAX_MARKERS = 256
MAX_TOXIC_LANDMARKS = 256
MAX_CLEAN_LANDMARKS = 256
STEM_LENGTHS = (5, 7)
MIN_PRECISION, MIN_GAIN = 0.8, 0.4
SENTENCES_PER_KIND, MINING_PASSES = 2000, 2
SENTENCE_BATCH_SIZE = 16
SVM_COST = 5.0
DENSITY_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM (``machine``) over the kernel values of ``landmarks``, with a ``calibration`` from margins to log odds."""

    landmarks: Landmarks
    machine: Hyperplane
    calibration: Hyperplane

    @classmethod
    def fit(
        cls, examples: DataFrame, sample_size: SampleSize = SAMPLE_SIZE
    ) -> "ToxicityModel":
        """Fit on at most ``sample_size`` of ``examples``, which has ``text`` and ``label`` (1 for toxic) columns.

        Rows with a null label or empty text are ignored. Without any toxic examples, every text scores as clean.
        """
        sample = draw_stratified_sample(examples, sample_size)
        return cls.fit_texts(sample.get(1, []), sample.get(0, []))

    @classmethod
    def fit_texts(
        cls, toxic_texts: list[str], clean_texts: list[str]
    ) -> "ToxicityModel":
        """Fit on in-memory texts. The empty string is always added as a clean example."""
        sentences = Sentences.of([*toxic_texts, *clean_texts, ""])
        is_toxic = np.arange(len(sentences.n_sentences)) < len(toxic_texts)
        in_toxic_text = np.repeat(is_toxic, sentences.n_sentences)
        is_marker = _select_marker_words(sentences, is_toxic)
        positives = np.flatnonzero(in_toxic_text & (sentences.totals(is_marker) > 0))
        negatives = np.flatnonzero(~in_toxic_text)
        landmarks, initial_margins = _choose_landmarks(
            sentences, is_marker, positives, negatives
        )
        svm, margins = _fit_svm(
            sentences, landmarks, initial_margins, positives, negatives
        )
        return cls(
            landmarks,
            svm,
            fit_logistic(
                _aggregate_text_features(sentences, margins), is_toxic, SVM_COST
            ),
        )

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace a ``score`` column from 0 to 1, computed over all sentences regardless of text length.

        Texts that are null or have no words score 0. Duplicate rows get the same score.
        """
        return add_text_kernel_columns(
            documents,
            text_col,
            lambda texts: [self.predict(texts)],
            "score double",
            SCORING_SLICE_BYTES,
        )

    def predict(self, texts: list[str]) -> np.ndarray:
        """Return the toxicity score of each text."""
        sentences = Sentences.of(texts)
        features = _aggregate_text_features(
            sentences, _compute_margins(sentences, self.landmarks, self.machine)
        )
        return np.where(
            sentences.n_sentences > 0, sigmoid(self.calibration.margins(features)), 0
        ).round(6)


def _compute_margins(
    sentences: Sentences, landmarks: Landmarks, svm: Hyperplane
) -> np.ndarray:
    """Compute each sentence's SVM margin. The kernel is a sum over words, so each distinct word is evaluated once."""
    return (
        sentences.totals(landmarks.expand(sentences.vocabulary, svm.weights)) + svm.bias
    )


def _aggregate_text_features(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Aggregate sentence margins into per-text features: maximum margin, estimated insult count and insult density."""
    text_ids = lengths_to_segment_ids(sentences.n_sentences)
    n_texts = len(sentences.n_sentences)
    max_margins = np.full(n_texts, -1.0)
    np.maximum.at(max_margins, text_ids, np.minimum(margins, 1))
    insult_counts = np.bincount(text_ids, np.maximum(margins, 0), minlength=n_texts)
    n_words = np.bincount(text_ids, sentences.n_words, minlength=n_texts)
    return np.column_stack(
        [
            max_margins,
            np.log1p(insult_counts),
            np.log1p(insult_counts / (1 + n_words / DENSITY_WORDS)),
        ]
    )


def _select_marker_words(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the words that predict toxicity, by greedy set cover of the toxic texts with words and stems.

    A text's weight is halved for each selected marker it contains, so its other rare words soon fall below ``MIN_GAIN``.
    """
    vocabulary = sentences.vocabulary
    text_ids, word_ids = distinct_pairs(
        np.repeat(lengths_to_segment_ids(sentences.n_sentences), sentences.n_words),
        sentences.words,
    )
    stem_maps = [
        _stem_ids(vocabulary, max_length) + n * len(vocabulary)
        for n, max_length in enumerate((None, *STEM_LENGTHS))
    ]
    occurrences = [
        _find_discriminative_stems(text_ids, word_to_stem[word_ids], is_toxic)
        for word_to_stem in stem_maps
    ]
    text_ids, stem_ids, scores = map(np.concatenate, zip(*occurrences, strict=True))
    candidates, stem_ids = np.unique(stem_ids, return_inverse=True)
    weights, markers = np.ones(len(is_toxic)), []
    while len(markers) < MAX_MARKERS:
        gains = np.bincount(stem_ids, scores * weights[text_ids], minlength=1)
        if gains.max() < MIN_GAIN:
            break
        markers.append(candidates[gains.argmax()])
        weights[text_ids[stem_ids == gains.argmax()]] /= 2
        scores[stem_ids == gains.argmax()] = 0
    return np.any(
        [np.isin(word_to_stem, markers) for word_to_stem in stem_maps], axis=0
    )


def _stem_ids(vocabulary: Words, max_length: int | None) -> np.ndarray:
    stems = vocabulary.take(np.arange(len(vocabulary)), max_length)
    return deduplicate_sequences(stems.letters, stems.offsets)[2]


def _find_discriminative_stems(
    text_ids: np.ndarray, stem_ids: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the (toxic text, stem) pairs whose stem is rare in clean texts, with the stem's smoothed precision."""
    text_ids, stem_ids = distinct_pairs(text_ids, stem_ids)
    n_toxic = np.bincount(stem_ids, is_toxic[text_ids])
    n_total = np.bincount(stem_ids)
    # Reweight the clean counts to correct for class imbalance.
    n_clean = (n_total - n_toxic) * is_toxic.sum() / (~is_toxic).sum()
    is_discriminative = (
        is_toxic[text_ids] & (n_toxic >= MIN_PRECISION * (n_toxic + n_clean))[stem_ids]
    )
    return (
        text_ids[is_discriminative],
        stem_ids[is_discriminative],
        (n_toxic / (n_total + 1))[stem_ids[is_discriminative]],
    )


def _choose_landmarks(
    sentences: Sentences,
    is_marker: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
) -> tuple[Landmarks, np.ndarray]:
    """Select the most frequent markers and the clean words most similar to them as landmarks.

    Also returns each sentence's similarity to the selected markers.
    """
    vocabulary = sentences.vocabulary
    toxic_counts, clean_counts = (
        np.bincount(sentences.words_of(sentence_ids), minlength=len(vocabulary))
        for sentence_ids in (positives, negatives)
    )
    toxic_ids = _top_positive_indices(toxic_counts * is_marker, MAX_TOXIC_LANDMARKS)
    similarity = Landmarks(vocabulary.take(toxic_ids)).expand(
        vocabulary, np.ones(len(toxic_ids))
    )
    clean_ids = _top_positive_indices(
        similarity * np.log1p(clean_counts) * ~is_marker, MAX_CLEAN_LANDMARKS
    )
    return Landmarks(
        vocabulary.take(np.concatenate([toxic_ids, clean_ids]))
    ), sentences.totals(similarity)


def _fit_svm(
    sentences: Sentences,
    landmarks: Landmarks,
    margins: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
) -> tuple[Hyperplane, np.ndarray]:
    """Fit the SVM on Nystroem features with hard negative mining, adding the top-scoring clean sentences each pass.

    The toxic sentences are augmented with a perturbed copy, which widens the margin around an insult as far as
    similar clean words allow.
    """
    rng = np.random.default_rng(0)
    whitening = landmarks.whitening()

    def compute_features(sentence_ids: np.ndarray, perturb: bool = False) -> np.ndarray:
        word_ids = sentences.words_of(sentence_ids)
        offsets = lengths_to_offsets(sentences.n_words[sentence_ids])
        features = np.empty((len(sentence_ids), whitening.shape[1]), dtype=np.float32)
        for start in range(0, len(sentence_ids), SENTENCE_BATCH_SIZE):
            bounds = offsets[start : start + SENTENCE_BATCH_SIZE + 1]
            words = sentences.vocabulary.take(word_ids[bounds[0] : bounds[-1]])
            kernel = landmarks.kernel(words.disguised(rng) if perturb else words)
            features[start : start + SENTENCE_BATCH_SIZE] = (
                np.add.reduceat(kernel, bounds[:-1] - bounds[0]) @ whitening
            )
        return features

    toxic_ids, clean_ids = (
        rng.permutation(ids)[:SENTENCES_PER_KIND] for ids in (positives, negatives)
    )
    features = np.concatenate(
        [
            compute_features(toxic_ids),
            compute_features(toxic_ids, perturb=True),
            compute_features(clean_ids),
        ]
    )
    for _ in range(MINING_PASSES):
        hard_negatives = negatives[
            np.argsort(-margins[negatives], kind="stable")[:SENTENCES_PER_KIND]
        ]
        features, clean_ids = np.concatenate(
            [features, compute_features(np.setdiff1d(hard_negatives, clean_ids))]
        ), np.union1d(clean_ids, hard_negatives)
        whitened_svm = fit_svm(
            features, np.arange(len(features)) < 2 * len(toxic_ids), SVM_COST
        )
        svm = Hyperplane(whitening @ whitened_svm.weights, whitened_svm.bias)
        margins = _compute_margins(sentences, landmarks, svm)
    return svm, margins


def _top_positive_indices(values: np.ndarray, limit: int) -> np.ndarray:
    order = np.argsort(-values, kind="stable")[:limit]
    return order[values[order] > 0]
