"""Helpers for text span columns: arrays of ``kind``, ``start``, ``end`` structs with 0-based code point offsets.

All helpers use built-in, row-level Spark expressions and run in roughly linear time in text length and span count.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. In an array function, Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(items))) - 1), items, scan_step
        )

    return bind_once(values, scan)


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset, with the longest first on ties."""
    return F.array_sort(
        spans,
        lambda a, b: F.when(a.start == b.start, b.end - a.end).otherwise(
            a.start - b.start
        ),
    )


def running_max_ends(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end of the spans before each one, then the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind, aliased as ``n_<kind>``."""
    return (
        F.size(F.filter(spans, lambda span: span.kind == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind, such as ``[EMAIL]``. Overlapping spans are merged."""

    def replace_spans(
        utf32_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the text.
            chunk = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_ORDER_MARK), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], span.start),
                F.lit("["),
                F.upper(span.kind),
                F.lit("]"),
            )
            return F.when(span.start >= max_ends[i], segment)

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        inputs = F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            running_max_ends(sorted_spans).alias("reach"),
        )
        return bind_once(
            inputs, lambda bound: replace_spans(bound.wide, sorted_spans, bound.reach)
        )

    return F.when(
        F.size(spans) > 0, bind_once(sort_by_start(spans), redact_sorted)
    ).otherwise(text)
