"""Per-text word, character and line counts, implemented as Spark expressions that need no shuffle."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.llm.expressions import let

# In Java regexes, whitespace is the space character and the range from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
POSITION_MASK = 2**31 - 1
# Other letters, uppercase letters, digits and prose punctuation. Histograms also count a-z, whitespace and a catch-all.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lm}\p{Lo}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    ".,;:'\"()\\-",
    "!?",
)


def words_of(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def strip_plain_characters(text: Column) -> Column:
    """Remove a-z and whitespace. This strips most of typical prose, so the other characters are fast to count."""
    return F.regexp_replace(text, r"[a-z\s]+", "")


def count_characters(text: Column, character_class: str) -> Column:
    """Count the characters that match ``character_class``, a regex character class without its brackets."""
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def character_histogram(
    length: Column, word_chars: Column, stripped_text: Column
) -> Column:
    """Count characters by class from a text's length, its word character count and its non-plain characters."""
    plain_counts = F.array(word_chars - F.length(stripped_text), length - word_chars)
    class_counts = F.array(
        *(
            count_characters(stripped_text, character_class)
            for character_class in CHARACTER_CLASSES
        )
    )
    return let(
        class_counts,
        lambda counts: F.concat(
            plain_counts, counts, F.array(F.length(stripped_text) - total(counts))
        ),
    )


def word_histogram(n_words: Column, words: Column, vocabulary: Column) -> Column:
    """Count each ``vocabulary`` word in ``words``, then append the remainder of ``n_words`` as a final bucket."""
    counts = F.transform(
        vocabulary, lambda word: F.size(words) - F.size(F.array_remove(words, word))
    )
    return let(
        counts,
        lambda word_counts: F.array_append(word_counts, n_words - total(word_counts)),
    )


def total(counts: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``WINDOW_WORDS`` words that occurs more than once in the text.

    Each n-gram is packed into an integer key of a short hash and its position. Sorting these keys rules out most
    n-grams cheaply. The remaining candidates are then compared by their words, so the count is exact.
    """

    def build_ngram_keys(hashes: Column) -> Column:
        def pack_key(first_hash: Column, start: Column) -> Column:
            shifted_hashes = [
                F.shiftright(hashes[start + offset], 11 * offset)
                for offset in range(1, WINDOW_WORDS)
            ]
            return F.shiftleft(
                reduce(lambda a, b: a.bitwiseXOR(b), shifted_hashes, first_hash), 31
            ).bitwiseOR(start)

        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - WINDOW_WORDS + 1, F.lit(0))),
            pack_key,
        )

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    keys = let(F.transform(words, lambda word: F.xxhash64(word)), build_ngram_keys)
    candidate_keys = _filter_duplicates_by_key(keys, lambda key: F.shiftright(key, 31))
    positions = F.transform(
        candidate_keys, lambda key: key.bitwiseAND(POSITION_MASK).cast("int")
    )
    ngrams = F.transform(
        positions,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    duplicate_starts = _filter_duplicates_by_key(ngrams, lambda ngram: ngram["words"])[
        "start"
    ]

    def count_newly_covered(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )

    return total(let(F.sort_array(duplicate_starts), count_newly_covered))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` occurs more than once. Sorting the values must make equal keys adjacent."""

    def keep_adjacent_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda x, i: key(x).isin(
                key(F.get(items, i - 1)), key(F.get(items, i + 1))
            ),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
