"""Column expressions for finding and formatting text spans, evaluated entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array lambdas reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column, count: Column) -> Column:
    """Return the prefix sums of an array of ``count`` numbers.

    Appending to an array copies it, so a plain fold would be quadratic. This uses a Hillis-Steele
    scan instead: each of log2(count) passes adds an earlier element, doubling the offset each time.
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - offset)))

    steps = F.sequence(F.lit(0), F.log2(F.greatest(count, F.lit(1))).cast("int"))
    return F.aggregate(steps, numbers, apply_scan_step)


def find_all(
    text: Column, pattern: Column, measure: Callable[[Column], Column] = F.length
) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost non-overlapping regex match.

    Offsets are zero-based, in the units of ``measure`` (code points by default), and the end is
    exclusive. ``pattern`` must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        count = F.size(matches)
        gaps = F.when(count > 0, F.slice(F.split(text, pattern), 1, count)).otherwise(
            matches
        )
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: measure(gap) + measure(value)
        )
        return F.zip_with(
            matches,
            prefix_sums(segment_lengths, count),
            lambda value, end: F.struct(
                (end - measure(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, pattern, 0), build_spans)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as ``kind:start:end,kind:start:end``."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")
