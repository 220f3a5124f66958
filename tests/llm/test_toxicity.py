"""Test the string kernel against a reference implementation, and the classifier on synthetic insults."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marketloom.llm.sentences import MAX_SENTENCE_WORDS, Sentences
from marketloom.llm.string_kernel import DECAY, KERNEL_DEGREE, MAX_GAP, Landmarks
from marketloom.llm.toxicity import ToxicityModel
from tests.llm.corpora import generate_prose, words

INSULTS = ("numbskull", "dimwit", "blockhead", "nincompoop")


def make_sentence(seed, *extra_words):
    return " ".join([*words(4, seed), *extra_words, *words(4, -seed - 1)]) + "."


def reference_subsequence_weights(word):
    weights, padded = Counter(), f"^{word}$"
    for indices in combinations(range(len(padded)), 3):
        if (gap := indices[2] - indices[0] - 2) <= MAX_GAP:
            weights["".join(padded[i] for i in indices)] += DECAY**gap
    return {
        subseq: weight / math.hypot(*weights.values())
        for subseq, weight in weights.items()
    }


def decode_word_sets(sentences):
    vocabulary = sentences.vocabulary
    texts = [
        part.tobytes().decode("utf-32-le")
        for part in np.split(vocabulary.letters, vocabulary.offsets[1:-1])
    ]
    return [
        {texts[word_id] for word_id in sentences.words_of(np.array([n]))}
        for n in range(len(sentences.n_words))
    ]


def test_kernel_matches_gapped_subsequence_cosine_similarity():
    tokens = [
        "a",
        "ab",
        "banana",
        "bandana",
        "dimwit",
        "diimwit",
        "dimxwit",
        "ñandú",
        "aaaaaaaa",
    ]
    vocabulary = Sentences.of([" ".join(tokens)]).vocabulary
    weights = [reference_subsequence_weights(word) for word in tokens]
    expected = [
        [
            sum(x * b.get(subseq, 0) for subseq, x in a.items()) ** KERNEL_DEGREE
            for b in weights
        ]
        for a in weights
    ]
    landmarks = Landmarks(vocabulary)
    assert landmarks.kernel(vocabulary) == pytest.approx(np.array(expected))
    features = landmarks.kernel(vocabulary) @ landmarks.whitening()
    assert features @ features.T == pytest.approx(np.array(expected))


def test_sentences_split_on_punctuation_and_newlines_without_dropping_words():
    sentences = Sentences.of(
        [
            "You D-i.m*wit, you! So 42\nd i m w i t",
            "",
            "am i a",
            "so " * MAX_SENTENCE_WORDS + "end",
        ]
    )
    assert sentences.n_sentences.tolist() == [3, 0, 1, 2]
    assert decode_word_sets(sentences) == [
        {"you", "dimwit"},
        {"so"},
        {"dimwit"},
        {"am", "i", "a"},
        {"so"},
        {"end"},
    ]


def test_model_learns_toxic_sentences_from_document_labels():
    toxic = [
        f"{generate_prose(60, seed)} {make_sentence(seed, INSULTS[seed % 4])} {generate_prose(60, -seed)}"
        for seed in range(1, 41)
    ]
    model = ToxicityModel.fit_texts(
        toxic, [generate_prose(130, seed) for seed in range(100, 200)]
    )
    assert (model.predict(["You dimwit.", generate_prose(60, 7)]) > 0.5).tolist() == [
        True,
        False,
    ]
