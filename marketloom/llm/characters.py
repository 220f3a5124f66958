"""Flat array representation of text batches, and vectorised character classification."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from marketloom.llm.arrays import lengths_to_offsets

# Order matters: ``<= CASELESS`` selects letters, ``<= MARK`` adds combining marks and ``<= DIGIT`` all word characters.
LOWER, UPPER, CASELESS, MARK, DIGIT, SPACE, STOP, PUNCTUATION, SYMBOL = range(9)
N_CLASSES = SYMBOL + 1
LINE_FEED = ord("\n")
# Sentence terminators, and characters that Unicode classifies as punctuation but that are rare in prose.
STOPS, SIGNS = ".!?。！？", "#%&*/@\\_"
# Unicode has no letters or digits beyond the first four planes.
TABLE_SIZE = 0x40000


@dataclass(frozen=True)
class FlatText:
    """Concatenated texts, each terminated by a line feed so that no word or line spans two texts."""

    units: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_code_points(cls, texts: Sequence[str]) -> "FlatText":
        """Flatten strings into one array element per code point."""
        units = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), dtype="<u4")
        return cls(
            units, lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        )

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> "FlatText":
        """Flatten byte strings into one array element per byte."""
        units = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        return cls(
            units, lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        )

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` that fall within each text. They must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    return _build_class_table().take(code_points, mode="clip")


def to_lower_case(code_points: np.ndarray) -> np.ndarray:
    """Convert each code point to lower case."""
    return _build_lower_case_table().take(code_points, mode="clip")


@cache
def _build_class_table() -> np.ndarray:
    by_category = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER}
    by_major_category = {
        "L": CASELESS,
        "M": MARK,
        "N": DIGIT,
        "Z": SPACE,
        "P": PUNCTUATION,
    }
    categories = map(unicodedata.category, map(chr, range(TABLE_SIZE)))
    table = np.fromiter(
        (by_category.get(c, by_major_category.get(c[0], SYMBOL)) for c in categories),
        np.uint8,
    )
    for characters, char_class in (
        ("\t\n\v\f\r", SPACE),
        (STOPS, STOP),
        (SIGNS, SYMBOL),
    ):
        table[[ord(character) for character in characters]] = char_class
    return table


@cache
def _build_lower_case_table() -> np.ndarray:
    table = np.arange(TABLE_SIZE, dtype=np.uint32)
    upper_code_points = np.flatnonzero(_build_class_table() == UPPER)
    table[upper_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in upper_code_points
    ]
    return table
