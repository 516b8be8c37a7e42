"""Helpers for combining, ranking and materializing DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.operators.task_sizes import small_tasks
from skyledger.sources.folders import get_shared_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
MAX_BROADCAST_ROWS = 1_000_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def union_labelled(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in frames.items()
    )


def top_n(rows: DataFrame, limit: int | None, *order: Column | str) -> DataFrame:
    """Return the first ``limit`` rows in the given order, or all rows if ``limit`` is ``None``."""
    ordered = rows.orderBy(*order)
    return ordered if limit is None else ordered.limit(limit)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as compressed Parquet using small tasks, and read the result back.

    Use instead of :func:`checkpoint` for large data. The files are kept until the application ends.
    """
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark).application_child('materialized').path}/rows"
    with small_tasks(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if the row count is within the limit.

    Only the row count is checked, so ``df`` should have just a few numeric columns.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def create_local_frame(
    spark: SparkSession, rows: Sequence[Sequence], columns: str
) -> DataFrame:
    """Create a local relation from a few rows, such as one per table, without Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Each call needs its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
