"""Storage statistics: files per partition, bytes per table and compression per column."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.numbers import readable_size, round_half_even
from skyledger.operators.frames import (
    checkpoint,
    map_concurrently,
    create_local_frame,
    union_all,
    union_labelled,
)
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.files import list_files, read_files
from skyledger.sources.folders import get_shared_folder
from skyledger.sources.footers import read_column_sizes
from skyledger.sources.layout import Layout
from skyledger.sources.tables import Table

# Parquet writer options for each setting to compare. With dictionary encoding disabled, Parquet v2
# uses delta encoding for integers and prefix encoding for strings.
CODEC_SETTINGS = {
    "uncompressed": {"compression": "none"},
    "lz4": {"compression": "lz4_raw"},
    "zstd": {"compression": "zstd"},
    "delta_zstd": {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
    },
}


def partition_files(table: Table) -> DataFrame:
    """Return ``file_count`` and ``total_bytes`` per ``partition``, using only the file listing."""
    partition = (
        F.regexp_extract("path", r"=(-?\d+)/[^/]+$", 1).cast("int").alias("partition")
    )
    return (
        list_files(table.spark, table.data_path)
        .groupBy(partition)
        .agg(F.count("*").alias("file_count"), F.sum("length").alias("total_bytes"))
    )


def partition_rows(table: Table, *extra_aggs: Column) -> DataFrame:
    """Return ``row_count`` and any ``extra_aggs`` per ``partition``."""
    partition = (
        F.col(table.definition().layout.partition_column).cast("int").alias("partition")
    )
    return (
        table.scan()
        .groupBy(partition)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
    )


def partition_stats(table: Table) -> DataFrame:
    """Return the row count, file count and size of each partition."""
    return (
        partition_rows(table)
        .join(partition_files(table), "partition")
        .withColumn(
            "bytes_per_row",
            round_half_even(F.col("total_bytes") / F.col("row_count"), 1),
        )
        .withColumn("disk_size", readable_size("total_bytes"))
        .withColumnRenamed("partition", table.definition().layout.partition_column)
    )


def table_inventory(warehouse: Warehouse, table_layers: Mapping[str, str]) -> DataFrame:
    """Return row counts and sizes of stored or source tables, given a name-to-layer mapping."""

    def get_table_stats(name: str, layer: str) -> DataFrame:
        files = list_files(warehouse.spark, warehouse.data_path(name))
        return (
            warehouse.read(name)
            .agg(F.count("*").alias("row_count"))
            .select(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                "row_count",
                files.agg(F.coalesce(F.sum("length"), F.lit(0)))
                .scalar()
                .alias("total_bytes"),
            )
        )

    return union_all(
        get_table_stats(name, layer) for name, layer in table_layers.items()
    )


def column_compression(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return size and compression per top-level column of the Parquet files at ``path``."""
    sizes = (
        read_column_sizes(list_files(spark, path))
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.concat_ws("+", F.array_sort(F.collect_set("codec_name"))).alias(
                "codec_name"
            ),
            *_compression_metrics(),
        )
    )
    types = [(field.name, field.dataType.simpleString()) for field in schema]
    columns = create_local_frame(spark, types, "column_name string, column_type string")
    defaults = {
        "row_count": 0,
        "codec_name": "",
        "compressed_bytes": 0,
        "uncompressed_bytes": 0,
    }
    return columns.join(sizes, "column_name", "left").fillna(defaults)


def table_compression(column_stats: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`column_compression` into one row of table totals."""
    return column_stats.agg(
        F.max("row_count").alias("total_rows"), *_compression_metrics()
    )


def codec_comparison(
    df: DataFrame,
    layout: Layout,
    settings: Mapping[str, Mapping[str, str]] = CODEC_SETTINGS,
) -> DataFrame:
    """Compare each column's size across compression settings and flag the smallest.

    All rows are written in the table's sort order, since ordering affects compression. They are
    shuffled and sorted once; the other copies re-encode the first. All are deleted afterwards.
    """
    spark = df.sparkSession
    first_setting, *other_settings = settings
    with get_shared_folder(spark).working_child("codecs") as temp_dir:

        def write(source: DataFrame, setting: str) -> None:
            source.write.options(**settings[setting]).parquet(
                f"{temp_dir.path}/{setting}"
            )

        write(layout.arrange(df).select(*df.columns), first_setting)
        sorted_df = read_files(spark, f"{temp_dir.path}/{first_setting}", df.schema)
        map_concurrently(
            spark, lambda setting: write(sorted_df, setting), other_settings
        )

        footers = {
            setting: read_column_sizes(list_files(spark, f"{temp_dir.path}/{setting}"))
            for setting in settings
        }
        sizes = checkpoint(
            union_labelled(footers, "setting")
            .groupBy("column_name", "setting")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("compressed_bytes").alias("compressed_bytes"),
            )
        )
    # Each window partition has only one row per setting.
    window = Window.partitionBy("column_name")
    size_rank = F.row_number().over(window.orderBy("compressed_bytes", "setting"))
    relative_size = F.col("compressed_bytes") / F.min("compressed_bytes").over(window)
    return sizes.withColumns(
        {
            "times_smallest": round_half_even(relative_size, 2),
            "is_smallest": size_rank == 1,
        }
    )


def _compression_metrics() -> list[Column]:
    compressed = F.sum("compressed_bytes")
    uncompressed = F.sum("uncompressed_bytes")
    return [
        compressed.alias("compressed_bytes"),
        uncompressed.alias("uncompressed_bytes"),
        round_half_even(F.try_divide(uncompressed, compressed), 2).alias(
            "compression_ratio"
        ),
    ]
