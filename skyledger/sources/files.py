"""Batch and streaming readers for a Parquet file or a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_BATCH_BYTES_PER_CORE = 128 * 1024**2

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "365000d"


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files with an explicit schema. Missing columns are read as null."""
    return spark.read.schema(schema).parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream.

    Micro-batches are limited by ``files_per_batch`` if set, and otherwise by bytes per core.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    if path.endswith(".parquet"):
        # File streams only accept folders and globs. This glob matches either a file or a folder.
        path = path.removesuffix("parquet") + "{parquet}"
    return reader.parquet(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each data file without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).select("path", "length")
