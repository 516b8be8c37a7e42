"""Gap detection in long integer sequences, such as offsets or epoch timestamps.

Values are first pre-aggregated, before any shuffle, into spans with columns ``first`` and ``last``.
Gaps are then detected between the spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WORD_BITS = 64


def fixed_width_spans(df: DataFrame, value: Column, width: int) -> DataFrame:
    """Return the min and max value per bucket of size ``width``; only narrower gaps are hidden."""
    bucket = (value - F.pmod(value, F.lit(width))).alias("stretch")
    spans = df.groupBy(bucket).agg(
        F.min(value).alias("first"), F.max(value).alias("last")
    )
    return spans.drop("stretch")


def contiguous_spans(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return spans of consecutive integers that cover exactly the values in ``value_col``.

    Values are packed into 64-bit bitmaps, so a dense sequence shuffles only 1/64 of its rows.
    """
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))
    bitmaps = (
        df.withColumn("_bit", F.pmod(value_col, F.lit(_WORD_BITS)).cast("int"))
        .groupBy(*within, (F.col(value_col) - F.col("_bit")).alias("base"))
        .agg(F.bit_or(bit_mask).alias("word"))
    )
    bitmap = F.col("word")
    boundaries = bitmaps.select(
        *within,
        "base",
        bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1))).alias("starts"),
        bitmap.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bitmap, 1))).alias("ends"),
    )
    runs = F.arrays_zip(
        _set_bit_positions("starts").alias("start"),
        _set_bit_positions("ends").alias("end"),
    )
    return boundaries.select(*within, "base", F.inline(runs)).select(
        *within,
        (F.col("base") + F.col("start")).alias("first"),
        (F.col("base") + F.col("end")).alias("last"),
    )


def find_gaps(
    spans: DataFrame, wider_than: int, block: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return adjacent values ``before`` and ``after`` that are more than ``wider_than`` apart.

    To avoid sorting a whole group in one task, spans are compared within blocks of ``block``
    values. Each block is then aggregated to one span and compared with the previous block.
    """
    blocks = spans.withColumn("block", F.col("first") - F.pmod("first", F.lit(block)))
    block_bounds = blocks.groupBy(*within, "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )

    def pair_adjacent(df: DataFrame, *partition_cols: str) -> DataFrame:
        previous_end = F.lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("first")
        )
        return df.select(
            *within, previous_end.alias("before"), F.col("first").alias("after")
        )

    pairs = pair_adjacent(blocks, *within, "block").unionByName(
        pair_adjacent(block_bounds, *within)
    )
    return pairs.filter(F.col("after") - F.col("before") > wider_than)


def _set_bit_positions(bitmap_col: str) -> Column:
    positions = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))
    return F.filter(
        positions, lambda position: F.getbit(F.col(bitmap_col), position) == 1
    )
