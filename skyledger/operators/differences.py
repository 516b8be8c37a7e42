"""Checksum-based comparison of two large tables that are expected to be equal."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skyledger.operators.frames import materialize
from skyledger.operators.joins import split_by_keys

_BUCKETS = 1024


class Difference(NamedTuple):
    """Row counts of two tables and of their symmetric difference, including duplicates."""

    left_rows: int
    right_rows: int
    mismatched_rows: int


def count_differences(left: DataFrame, right: DataFrame) -> Difference:
    """Compare two tables on all columns, using null-safe equality and counting duplicates.

    A row-by-row comparison would shuffle both tables. Instead, rows are hashed into buckets, and a
    bucket is treated as equal if its row counts and sums of 64-bit hashes match (collision
    probability about 2^-54). Only rows in mismatched buckets are shuffled and compared by value.
    """
    columns = left.columns
    sign = F.col("_sign")
    signed_rows = _signed_union(left, right).withColumn(
        "_bucket", F.pmod("_hash", F.lit(_BUCKETS))
    )
    buckets = (
        signed_rows.groupBy("_bucket")
        .agg(
            F.count_if(sign > 0).alias("left"),
            F.count_if(sign < 0).alias("right"),
            _signed_hash_sum(),
        )
        .collect()
    )

    mismatch_count = 0
    if mismatched_buckets := [
        row["_bucket"] for row in buckets if row.balance or row.left != row.right
    ]:
        count_deltas = (
            signed_rows.filter(F.col("_bucket").isin(mismatched_buckets))
            .groupBy(*columns)
            .agg(F.sum(sign))
        )
        mismatch_count = count_deltas.agg(F.sum(F.abs(count_deltas[-1]))).first()[0]
    return Difference(
        sum(b.left for b in buckets), sum(b.right for b in buckets), mismatch_count
    )


def missing_rows(expected: DataFrame, actual: DataFrame, *keys: str) -> DataFrame:
    """Compute ``expected.exceptAll(actual)`` for large tables that differ in only a few keys.

    Only rows with mismatched keys, plus any false positives from the key filter, are shuffled.
    """
    checksums = (
        _signed_union(expected, actual)
        .groupBy(*keys)
        .agg(_signed_hash_sum(), F.max("_sign").alias("_sign"))
    )
    mismatched_keys = materialize(
        checksums.filter((F.col("balance") != 0) & (F.col("_sign") > 0)).select(*keys)
    )
    left, right = (split_by_keys(df, mismatched_keys)[0] for df in (expected, actual))
    return left.select(*expected.columns).exceptAll(right.select(*expected.columns))


def _signed_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both tables, adding a row ``_hash`` and a ``_sign`` of 1 (left) or -1 (right)."""
    return (
        left.withColumn("_sign", F.lit(1))
        .unionByName(right.withColumn("_sign", F.lit(-1)))
        .withColumn(
            "_hash",
            F.xxhash64(*_flatten_with_null_flags(F.struct(*left.columns), left.schema)),
        )
    )


def _signed_hash_sum() -> Column:
    return F.sum(F.col("_hash").cast("decimal(20)") * F.col("_sign")).alias("balance")


def _flatten_with_null_flags(value: Column, data_type: DataType) -> Iterator[Column]:
    """Flatten a value into hash inputs with null flags, since Spark's hash skips nulls."""
    yield value.isNull()
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_with_null_flags(value[field.name], field.dataType)
    elif isinstance(data_type, ArrayType):
        yield F.to_json(value)
    else:
        yield value
