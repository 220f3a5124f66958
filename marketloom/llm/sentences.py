"""Splits texts into sentences, each represented as a set of words normalized to undo common obfuscations."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from marketloom.llm.arrays import (
    distinct_pairs,
    deduplicate_sequences,
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_true_runs,
)
from marketloom.llm.batches import slice_by_size
from marketloom.llm.characters import (
    LINE_FEED,
    MARK,
    SPACE,
    STOP,
    FlatText,
    classify_code_points,
    to_lower_case,
)
from marketloom.llm.string_kernel import Words

MAX_SENTENCE_WORDS = 32
MIN_SPELLED_LETTERS = 3


@dataclass(frozen=True)
class Sentences:
    """Tokenized texts: ``n_sentences`` per text, each with ``n_words`` distinct ``words`` as ``vocabulary`` indices.

    Words are split on whitespace, lowercased and stripped of non-letters, so "I.d.i.o.t" is one word. Runs of single
    letters are joined. A sentence ends at a line break or a full stop, and longer ones are split every
    ``MAX_SENTENCE_WORDS`` words.
    """

    vocabulary: Words
    words: np.ndarray
    n_words: np.ndarray
    n_sentences: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Sentences":
        """Split ``texts`` into sentences. Requires at least one text."""
        parts = [
            _split_sentences(texts[chunk])
            for chunk in slice_by_size(np.array([len(text) for text in texts]))
        ]
        if len(parts) == 1:
            return parts[0]
        all_letters = np.concatenate([part.vocabulary.letters for part in parts])
        all_lengths = np.concatenate(
            [np.diff(part.vocabulary.offsets) for part in parts]
        )
        letters, lengths, word_ids = deduplicate_sequences(
            all_letters, lengths_to_offsets(all_lengths)
        )
        id_maps = np.split(
            word_ids, np.cumsum([len(part.vocabulary) for part in parts[:-1]])
        )
        return cls(
            Words(letters, lengths_to_offsets(lengths)),
            np.concatenate(
                [
                    id_map[part.words]
                    for id_map, part in zip(id_maps, parts, strict=True)
                ]
            ),
            np.concatenate([part.n_words for part in parts]),
            np.concatenate([part.n_sentences for part in parts]),
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by vocabulary id, over the words of each sentence."""
        return np.add.reduceat(
            word_values[self.words],
            lengths_to_offsets(self.n_words)[:-1],
            dtype=np.float64,
        )

    def words_of(self, sentence_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated word ids of the given sentences."""
        return self.words[
            concat_ranges(
                lengths_to_offsets(self.n_words)[sentence_ids],
                self.n_words[sentence_ids],
            )
        ]


def _split_sentences(texts: Sequence[str]) -> Sentences:
    flat = FlatText.of_code_points(texts)
    classes = classify_code_points(flat.units)
    starts, ends = find_true_runs(classes != SPACE)
    is_clause_start = np.zeros(len(starts) + 1, dtype=bool)
    is_clause_start[1:] = classes[ends - 1] == STOP
    is_clause_start[
        np.searchsorted(starts, np.flatnonzero(flat.units == LINE_FEED))
    ] = True
    clause_ids = is_clause_start.cumsum()[:-1]
    text_ids = lengths_to_segment_ids(flat.count_per_text(starts))

    is_letter = classes <= MARK
    lengths = np.add.reduceat(is_letter, starts, dtype=np.int64)
    clause_ids = clause_ids[lengths > 0]
    text_ids = text_ids[lengths > 0]
    lengths = lengths[lengths > 0]
    is_word_start = ~_spelled_word_continuation_mask(lengths, clause_ids)
    offsets = lengths_to_offsets(lengths)[np.append(is_word_start, True)]
    letters, word_lengths, word_ids = deduplicate_sequences(
        to_lower_case(flat.units[is_letter]), offsets
    )

    _, clause_lengths = find_equal_runs(clause_ids[is_word_start])
    is_sentence_start = (
        concat_ranges(np.zeros_like(clause_lengths), clause_lengths)
        % MAX_SENTENCE_WORDS
        == 0
    )
    sentence_ids, word_ids = distinct_pairs(is_sentence_start.cumsum(), word_ids)
    n_sentences = np.bincount(
        text_ids[is_word_start][is_sentence_start], minlength=len(texts)
    )
    vocabulary = Words(letters, lengths_to_offsets(word_lengths))
    return Sentences(
        vocabulary,
        word_ids.astype(np.int32),
        find_equal_runs(sentence_ids)[1],
        n_sentences,
    )


def _spelled_word_continuation_mask(
    lengths: np.ndarray, clause_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens that continue a spelled-out word, such as all but the first in "i d i o t"."""
    starts, counts = find_equal_runs(np.where(lengths == 1, clause_ids, -1))
    is_spelled = (lengths[starts] == 1) & (counts >= MIN_SPELLED_LETTERS)
    is_continuation = np.zeros(len(lengths), dtype=bool)
    is_continuation[concat_ranges(starts[is_spelled] + 1, counts[is_spelled] - 1)] = (
        True
    )
    return is_continuation
