"""Unit conversion, rounding and formatting of numbers."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")

# How far summation order can move a floating-point mean away from its exact value.
_ABSOLUTE_TOLERANCE = 1e-9
_RELATIVE_TOLERANCE = 1e-14


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def constant(values: Sequence, kind: str) -> Column:
    """Numbers as one array literal of type ``kind``.

    Single numbers are compiled into a query's code. An array is not, so the passes of an iterative
    fit reuse the same code with new values.
    """
    return F.from_json(F.lit(json.dumps(values)), kind)


def from_tenths(value: Column | str) -> Column:
    """A stored measure in its everyday unit."""
    return _to_column(value) / 10.0


def to_tenths(value: Column | str) -> Column:
    """Undo :func:`from_tenths`. Sums of whole tenths are exact in any order of addition."""
    return F.rint(_to_column(value) * 10.0).cast("long")


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round to ``decimals`` places, with exact halves going to the even neighbour.

    A mean that is exactly a half, such as 12.345, arrives as a double slightly above or below it,
    depending on how the rows were partitioned. Such values are moved back onto the half first, so
    that the result is the same on every cluster.
    """
    factor = 10.0**decimals
    scaled = _to_column(value) * factor
    nearest_half = F.rint(scaled * 2.0) / 2.0
    noise = F.abs(scaled) * _RELATIVE_TOLERANCE + _ABSOLUTE_TOLERANCE
    settled = F.when(F.abs(scaled - nearest_half) <= noise, nearest_half).otherwise(
        scaled
    )
    # Adding zero turns -0.0 into 0.0.
    return F.rint(settled) / factor + 0.0


def decade_of(year: Column | str) -> Column:
    """A year rounded down to a multiple of ten."""
    return _to_column(year) - F.pmod(_to_column(year), F.lit(10))


def readable_size(size: Column | str) -> Column:
    """A byte count as text, such as ``1.50 MiB``, in the largest unit that keeps it at least 1."""
    size = _to_column(size)
    text = F.format_string(f"%.2f {SIZE_UNITS[0]}", size.cast("double"))
    for power, unit in enumerate(SIZE_UNITS[1:], start=1):
        in_unit = F.format_string(
            f"%.2f {unit}", round_half_even(size / 1024**power, 2)
        )
        text = F.when(size >= 1024**power, in_unit).otherwise(text)
    return text
