"""Formatting of numbers and names for messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketloom.functions import ColumnOrName, as_column
from marketloom.functions.numeric import round_to_type

NOT_AVAILABLE = "N/A"
# Escape the ampersand first, since the other two replacements contain one.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def or_not_available(text: ColumnOrName) -> Column:
    """Replace null with ``N/A``."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount as ``$1,234.50``, ``$-0.25`` or ``N/A``."""
    return or_not_available(
        F.concat(
            F.lit("$"),
            _sign_prefix(amount),
            F.format_number(_round_abs_to_two_places(amount), 2),
        )
    )


def format_percent(pct: ColumnOrName, plus: str = "") -> Column:
    """Format a percentage as ``4.58%``, ``-0.31%`` or ``N/A``. Non-negative values are prefixed with ``plus``."""
    return or_not_available(
        F.concat(
            _sign_prefix(pct, plus),
            _round_abs_to_two_places(pct).cast("string"),
            F.lit("%"),
        )
    )


def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use between HTML tags."""
    text = as_column(text)
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _sign_prefix(number: ColumnOrName, plus: str = "") -> Column:
    """Return the sign of the unrounded value, so a loss that rounds to zero keeps its minus sign."""
    return F.when(as_column(number) < 0, "-").otherwise(plus)


def _round_abs_to_two_places(number: ColumnOrName) -> Column:
    return round_to_type(F.abs(number), DecimalType(38, 2))
