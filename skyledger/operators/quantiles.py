"""Exact quantiles, computed from histograms so that no task has to hold an entire group."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_SHIFT = 12


def low_cardinality_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    within: Sequence[str],
) -> DataFrame:
    """Compute ``row_count`` and the named nearest-rank quantiles of ``value_col`` for each group.

    Intended for low-cardinality columns, such as temperatures in tenths of a degree: a task sorts
    one row per distinct value in a group, regardless of the group's size.
    """
    group_window = Window.partitionBy(*within)
    ranked_df = (
        df.groupBy(*within, value_col)
        .count()
        .withColumn("rank", F.sum("count").over(group_window.orderBy(value_col)))
        .withColumn("row_count", F.sum("count").over(group_window))
    )
    quantile_exprs = (
        _quantile_value(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked_df.groupBy(*within, "row_count").agg(*quantile_exprs)


def exact_quantile(df: DataFrame, value_col: str, probability: float) -> DataFrame:
    """Return one row with the nearest-rank ``quantile`` of an integer column, or null if empty.

    Works for any value range: a coarse histogram locates the block of 4,096 values that contains
    the target rank, and only the values in that block are sorted.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .count()
        .withColumn("block", F.shiftright(value_col, _BLOCK_SHIFT))
    )
    target_block = (
        value_counts.groupBy("block")
        .agg(F.sum("count").alias("size"))
        .withColumn("rank", F.sum("size").over(Window.orderBy("block")))
        .withColumn("row_count", F.sum("size").over(Window.partitionBy()))
        .filter(_reaches_quantile_rank(probability))
        .orderBy("block")
        .limit(1)
        .select(
            "block", "row_count", (F.col("rank") - F.col("size")).alias("rows_before")
        )
    )
    rank_in_block = F.sum("count").over(Window.partitionBy("block").orderBy(value_col))
    return (
        value_counts.join(F.broadcast(target_block), "block")
        .withColumn("rank", F.col("rows_before") + rank_in_block)
        .agg(_quantile_value(value_col, probability).alias("quantile"))
    )


def _reaches_quantile_rank(probability: float) -> Column:
    # Use Decimal: in floating point, 0.07 * 100 exceeds 7 and the rank would be off by one.
    return F.col("rank") >= F.col("row_count") * F.lit(Decimal(str(probability)))


def _quantile_value(value_col: str, probability: float) -> Column:
    return F.min(F.when(_reaches_quantile_rank(probability), F.col(value_col)))
