"""Column expressions for spans within a text. They run in O(n log n) for n spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride at each step."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            totals,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return bind_once(values, scan)


def merge_spans(spans: Column) -> Column:
    """Sort half-open ``[start, end)`` spans and merge those that overlap or are adjacent."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (span.start > F.get(max_ends, i - 1)),
        )
        merged_ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(
                F.get(sorted_spans, i + 1).start > end, F.lit(True)
            ),
        )
        return F.zip_with(
            first_spans,
            merged_ends,
            lambda span, end: F.struct(span.start.alias("start"), end.alias("end")),
        )

    return bind_once(
        F.sort_array(spans),
        lambda sorted_spans: bind_once(
            prefix_scan(sorted_spans.end, F.greatest),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )


def replace_spans(content: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the merged byte ``spans`` in binary ``content`` with ``replacement``."""

    def apply_replacements(data: Column, ranges: Column) -> Column:
        def slice_before_span(i: Column) -> Column:
            start = F.coalesce(F.get(ranges, i - 1).end, F.lit(0))
            end = F.coalesce(F.get(ranges, i).start, F.length(data))
            # The cast only reinterprets the bytes, so splitting a multibyte character is safe.
            return data.substr(start + 1, end - start).cast("string")

        parts = F.transform(F.sequence(F.lit(0), F.size(ranges)), slice_before_span)
        return F.array_join(parts, replacement).cast("binary")

    return bind_once(
        content,
        lambda data: bind_once(spans, lambda ranges: apply_replacements(data, ranges)),
    )
