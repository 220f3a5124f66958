"""Text spans, stored as arrays of ``(kind, start, end)`` structs with code point offsets and an exclusive end."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.llm.expressions import let, prefix_scan

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex ``pattern``, which must not match the empty string.

    Each match is a struct of its ``value``, ``start`` and ``end``, plus the text ``before`` and ``after`` it up to the
    adjacent matches.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda acc, length: acc + length),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: build_match_structs(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span(kind: Column, start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def sort_distinct_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Deduplicate spans and sort them by start offset, then in the order of ``kinds``. Unlisted kinds sort last."""

    def with_sort_key(item: Column) -> Column:
        precedence = -F.array_position(F.lit(list(reversed(kinds))), item["kind"])
        return F.struct(
            item["start"].alias("start"),
            precedence.alias("precedence"),
            item.alias("span"),
        )

    sorted_spans = F.sort_array(F.transform(spans, with_sort_key))["span"]
    return let(
        sorted_spans,
        lambda items: F.filter(
            items, lambda item, i: ~item.eqNullSafe(F.get(items, i - 1))
        ),
    )


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda item: item["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda item: F.concat_ws(":", item["kind"], item["start"], item["end"]),
        ),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the kind of the first. Null text stays null.
    """

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def redact_segment(item: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(
                _utf32_substring(utf32, previous_end, item["start"]),
                F.lit("<"),
                F.upper(item["kind"]),
                F.lit(">"),
            )
            return F.when(item["start"] >= previous_end, segment)

        suffix = _utf32_substring(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    # UTF-32 is fixed-width, so taking a substring does not scan the text from the start.
    redacted_text = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            prefix_scan(spans["end"], F.greatest),
            lambda ends: replace_spans(utf32, ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)


def _utf32_substring(utf32: Column, start: Column, end: Column) -> Column:
    return F.decode(
        F.concat(
            F.lit(BYTE_ORDER_MARK), F.substring(utf32, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )
