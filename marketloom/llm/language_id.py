"""Hierarchical language identification: predict the language family, then the language within it.

Features are the square roots of hashed character n-gram frequencies. A one-vs-rest linear SVM per family selects the
family. Within that family, one-vs-one SVMs vote on the language, so closely related languages are distinguished
using only the features that separate each pair.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from marketloom.llm.arrays import lengths_to_segment_ids
from marketloom.llm.batches import Columns, add_text_kernel_columns, slice_by_size
from marketloom.llm.characters import (
    CASELESS,
    MARK,
    FlatText,
    classify_code_points,
    to_lower_case,
)
from marketloom.llm.learning import Hyperplane, fit_svm, sigmoid
from marketloom.llm.sampling import SampleSize, draw_stratified_sample

UNDETERMINED = "und"
# ISO 639-1 codes grouped by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}
SAMPLE_SIZE = SampleSize(texts=1600, characters=8_000_000)
FEATURE_BITS, LONGEST_GRAM = 12, 3
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_SNIPPET_WORDS = 6
SVM_COST = 2.0
# Scale factor that converts an SVM margin to log odds.
MARGIN_SCALE = 4.0


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related languages, with its one-vs-rest classifier and a one-vs-one classifier per language pair."""

    name: str
    languages: tuple[str, ...]
    against_rest: Hyperplane
    duels: Mapping[tuple[int, int], Hyperplane]

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted language and its lowest pairwise probability, which also breaks tied votes."""
        pairwise_probs = np.ones(
            (len(features), len(self.languages), len(self.languages))
        )
        for (first, second), classifier in self.duels.items():
            pairwise_probs[:, first, second] = sigmoid(
                MARGIN_SCALE * classifier.margins(features)
            )
            pairwise_probs[:, second, first] = 1 - pairwise_probs[:, first, second]
        min_probs = pairwise_probs.min(axis=2)
        winners = ((pairwise_probs > 0.5).sum(axis=2) + min_probs).argmax(axis=1)
        return (
            np.array(self.languages, dtype=object)[winners],
            min_probs[np.arange(len(features)), winners],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with fitted families sorted by name. Exact ties go to the first family and language."""

    families: tuple[LanguageFamily, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        sample_size: SampleSize = SAMPLE_SIZE,
    ) -> "LanguageIdentifier":
        """Train on at most ``sample_size`` of ``examples``, which have a ``text`` and its language as ``label``.

        Rows with a null label or no letters are ignored. Each text is augmented with a snippet of a few words, so
        that the model handles short texts as well as long ones.
        """
        rng = np.random.default_rng(0)
        rows = [
            (language, variant)
            for language, texts in draw_stratified_sample(examples, sample_size).items()
            for text in texts
            for variant in (text, _sample_snippet(text, rng))
            if any(map(str.isalpha, variant))
        ]
        labels = np.array([language for language, _ in rows], dtype=object)
        texts = [text for _, text in rows]
        features = np.empty((len(texts), 1 << FEATURE_BITS), dtype=np.float32)
        for batch in slice_by_size(np.array([len(text) for text in texts])):
            features[batch] = _extract_ngram_features(texts[batch])[0]

        family_by_language = {
            language: name
            for name, languages in families.items()
            for language in languages
        }
        languages_by_family: dict[str, list[str]] = {}
        for language in sorted(set(labels)):
            languages_by_family.setdefault(
                family_by_language.get(language, language), []
            ).append(language)
        return cls(
            tuple(
                _fit_family(name, languages_by_family[name], features, labels)
                for name in sorted(languages_by_family)
            )
        )

    def identify(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``lang_pred``, ``family`` and a ``score`` from 0 to 1. Texts are never truncated.

        A text that is null or has no letters gets ``und``, a null family and a score of 0, as does every text if the
        model had no training data. Duplicate rows get the same prediction.
        """
        return add_text_kernel_columns(
            documents,
            text_col,
            self.predict,
            "lang_pred string, family string, score double",
        )

    def predict(self, texts: list[str]) -> Columns:
        """Return the language, family and score of each text."""
        languages = np.full(len(texts), UNDETERMINED, dtype=object)
        family_names = np.full(len(texts), None, dtype=object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, family_names, scores
        features, has_letter = _extract_ngram_features(texts)
        margins = np.column_stack(
            [family.against_rest.margins(features) for family in self.families]
        )
        family_probs = 1 / np.exp(
            MARGIN_SCALE / 2 * (margins - margins.max(axis=1, keepdims=True))
        ).sum(axis=1)
        for index, family in enumerate(self.families):
            in_family = has_letter & (margins.argmax(axis=1) == index)
            languages[in_family], language_probs = family.vote(features[in_family])
            family_names[in_family], scores[in_family] = (
                family.name,
                family_probs[in_family] * language_probs,
            )
        return languages, family_names, scores.round(6)


def _fit_family(
    name: str, languages: list[str], features: np.ndarray, labels: np.ndarray
) -> LanguageFamily:
    pairwise_svms = {}
    for first, second in combinations(range(len(languages)), 2):
        in_pair = (labels == languages[first]) | (labels == languages[second])
        pairwise_svms[first, second] = fit_svm(
            features[in_pair], labels[in_pair] == languages[first], SVM_COST
        )
    return LanguageFamily(
        name,
        tuple(languages),
        fit_svm(features, np.isin(labels, languages), SVM_COST),
        pairwise_svms,
    )


def _sample_snippet(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(max(len(words), 1))
    return " ".join(words[start : start + rng.integers(1, MAX_SNIPPET_WORDS + 1)])


def _extract_ngram_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return unit-norm n-gram vectors and a mask of the texts that contain a letter. Non-letters count as spaces."""
    # Pad each text with spaces so that n-grams do not cross text boundaries.
    flat = FlatText.of_code_points([text + " " * LONGEST_GRAM for text in texts])
    char_classes = classify_code_points(flat.units)
    letters = to_lower_case(flat.units) * (char_classes <= MARK)
    row_offsets = lengths_to_segment_ids(np.diff(flat.offsets)) << FEATURE_BITS
    counts = np.zeros(len(texts) << FEATURE_BITS)
    ngram_hashes = np.zeros_like(letters)
    for _ in range(LONGEST_GRAM):
        ngram_hashes = (np.roll(ngram_hashes, 1) + letters) * NGRAM_HASH_MULTIPLIER
        counts += np.bincount(
            row_offsets + (ngram_hashes >> np.uint32(32 - FEATURE_BITS)),
            minlength=len(counts),
        )
    counts = counts.reshape(len(texts), -1)
    # N-grams of only spaces hash to bucket 0 and carry no language signal.
    counts[:, 0] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts), np.logical_or.reduceat(
        char_classes <= CASELESS, flat.offsets[:-1]
    )
