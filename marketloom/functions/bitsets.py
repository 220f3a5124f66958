"""Exact distinct counts of ids and dates, using bitsets that pack 64 consecutive integers into each word.

Grouping by a value's ``word_index`` instead of the value itself lets a task pre-aggregate up to 64 distinct values
into one row before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions import ColumnOrName, as_column


def word_index(value: ColumnOrName) -> Column:
    """Return the index of the 64-bit word that contains the value's bit."""
    return F.shiftright(value, 6)


def bit_mask(value: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the value's bit set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        as_column(value).bitwiseAND(63).cast("int"),
    )


def count_distinct_in_word(value: ColumnOrName) -> Column:
    """Count the distinct values in a group. All of them must have the same ``word_index``."""
    return F.zeroifnull(F.bit_count(F.bit_or(bit_mask(value))))
