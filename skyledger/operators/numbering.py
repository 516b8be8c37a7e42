"""Distributed row numbering for groups that are too large for a single task."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.frames import broadcast_if_small, checkpoint

_IDS_PER_PARTITION = 2**33
_UNSTABLE_PARTITIONING_PATTERN = re.compile(
    "Exchange|Limit|TakeOrdered|Coalesce|LocalTableScan"
)


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number, ordered by ``order_by``, within each of a few large groups.

    ``row_number`` would sort each group in a single task. Instead, rows are range-partitioned
    evenly, numbered within each partition, and offset by the row count of the preceding partitions.
    Without ``order_by``, the input partitions are used as is and no rows are shuffled. The
    ``within`` columns must not be null.
    """
    sort_keys = [*within, *order_by]
    partitioned_df = df
    if order_by:
        # Break ties by input partition ID so that rows with a hot key can span several partitions.
        partitioned_df = df.withColumn(
            "_tie", F.spark_partition_id()
        ).repartitionByRange(*sort_keys, "_tie")
    # Checkpoint because the result is read twice and recomputing it could change the partitioning.
    numbered_df = checkpoint(
        (
            partitioned_df.sortWithinPartitions(*sort_keys)
            if sort_keys
            else partitioned_df
        ).select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    offsets = broadcast_if_small(checkpoint(_partition_id_offsets(numbered_df, within)))
    return numbered_df.join(offsets, [*within, "_range"]).select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def with_stable_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` unless its partitioning is already deterministic, as in a plain scan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return checkpoint(df) if _UNSTABLE_PARTITIONING_PATTERN.search(plan) else df


def number_counted_rows(
    df: DataFrame,
    counts_df: DataFrame,
    output_col: str,
    group_col: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number per group, in task order, without persisting or shuffling ``df``.

    ``counts_df`` holds the ``row_count`` per group and ``task``, from an earlier pass over fewer
    columns. The job fails if the partitioning no longer matches those counts.
    """

    def preceding_row_count(partition_col: str, order_col: str) -> Column:
        return F.sum("row_count").over(
            Window.partitionBy(partition_col).orderBy(order_col)
        ) - F.col("row_count")

    offsets = checkpoint(
        counts_df.select(
            F.col("task").alias("_task"),
            group_col,
            F.col("row_count").alias("_size"),
            preceding_row_count("task", group_col).alias("_in_task"),
            preceding_row_count(group_col, "task").alias("_in_group"),
        )
    )
    offsets = broadcast_if_small(offsets)
    indexed_df = df.sortWithinPartitions(group_col, *order_by).withColumns(
        {
            "_task": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id() % _IDS_PER_PARTITION,
        }
    )
    rank = F.col("_row") - F.col("_in_task")
    row_number = F.when(
        rank.between(0, F.col("_size") - 1), F.col("_in_group") + rank
    ).otherwise(
        F.raise_error(
            "the rows changed their tasks between two passes; checkpoint them first"
        )
    )
    return indexed_df.join(offsets, ["_task", group_col], "left").select(
        *df.columns, row_number.alias(output_col)
    )


def distributed_limit(
    df: DataFrame, num_rows: int, order_by: Sequence[str]
) -> DataFrame:
    """Return the first ``num_rows`` rows without moving them to one partition as ``limit`` does."""
    return (
        number_rows(df, "_place", order_by)
        .filter(F.col("_place") < num_rows)
        .drop("_place")
    )


def _partition_id_offsets(numbered_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute the offset that converts IDs to row numbers, per group and partition."""
    partition_stats = numbered_df.groupBy(*within, "_range").agg(
        F.count("*").alias("_size"), F.min("_id").alias("_first_id")
    )
    cumulative_window = Window.partitionBy(*within).orderBy("_range")
    preceding_row_count = F.sum("_size").over(cumulative_window) - F.col("_size")
    return partition_stats.select(
        *within, "_range", (preceding_row_count - F.col("_first_id")).alias("_shift")
    )
