"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.sources.folders import get_shared_folder

PYTHON_BATCH_BYTES = 4 * 1024**2

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a byte limit.

    Each batch is copied several times, off-heap and in the Python worker, and Spark's default of
    10,000 rows assumes small rows. The setting is not restored, since results are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, PYTHON_BATCH_BYTES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder for the lifetime of the application.

    Like a reliable checkpoint it survives executor loss, but it also supports column pruning.
    """
    spark = df.sparkSession
    path = get_shared_folder(spark).application_child("corpus").child("rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def content_key(*cols: Column | str) -> Column:
    """Return a 128-bit hash to use as a join or grouping key in place of large values."""
    hashes = (F.xxhash64(F.lit(seed), *cols) for seed in (1, 2))
    # Match Parquet's nullable fields; otherwise a join would cast the key and shuffle again.
    return F.struct(*hashes).cast("struct<high long, low long>")


def running_total(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col``, scaling to groups of any size.

    Rows are range-partitioned evenly and summed within each partition. Only the partition totals
    are combined in a single task. The ``within`` columns must not be null.
    """
    # Break ties by input partition id, so a run of equal sort keys can be split across partitions.
    partitioned_df = df.withColumn("_tie", F.spark_partition_id())
    partitioned_df = partitioned_df.repartitionByRange(*within, *order_by, "_tie")
    partitioned_df = checkpoint_to_parquet(
        partitioned_df.select(*df.columns, F.spark_partition_id().alias("_range"))
    )

    partition_cols = [*within, "_range"]
    totals = partitioned_df.groupBy(*partition_cols).agg(
        F.sum(value_col).alias("_total")
    )
    preceding_total = F.sum("_total").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("_total")
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(
        totals.select(*partition_cols, preceding_total.alias("_before")), partition_cols
    ).select(
        *df.columns,
        (F.col("_before") + F.sum(value_col).over(running_window)).alias(output_col),
    )


def with_duplicate_classes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Cluster distinct contents (``node``, ``key``, ``first_id``) connected by edges ``a``-``b``.

    Adds ``class_id``, the smallest id in the cluster, and ``leads``, which flags one representative
    node with that id.
    """
    components = connected_components(edges)
    sort_key = F.struct(F.isnull("first_id"), "first_id", "key", "node")
    representatives = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"))
    )
    assignments = lookup_join(components, representatives, ["component"]).select(
        "node",
        F.col("leader.first_id").alias("class_id"),
        (F.col("leader.node") == F.col("node")).alias("leads"),
    )
    return nodes.join(assignments, "node", "left").withColumns(
        {
            "class_id": F.coalesce("class_id", "first_id"),
            "leads": F.coalesce("leads", F.lit(True)),
        }
    )
