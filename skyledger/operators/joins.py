"""Joins between large, skewed tables and lookup tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# Maximum size of the Bloom filter in 64-bit words, stored one per row.
FILTER_WORDS = 2**19


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str] | Column, how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` with a lookup table that has few rows per join key.

    No broadcast is forced: Spark broadcasts the lookup if it is under the session's threshold.
    Otherwise it is shuffled, and adaptive query execution (AQE) splits the skewed partitions.
    AQE only does so when both sides come directly from a shuffle, which is not the case for a
    lookup that was just aggregated by the join key. The rebalance hint restores that plan shape.
    """
    condition = on if isinstance(on, Column) else list(on)
    return rows.join(lookup_df.hint("rebalance"), condition, how)


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``keys_df`` and those that definitely do not.

    The keys are broadcast as a bounded-size Bloom filter, so ``rows`` is not shuffled. Dates are
    truncated to the month before hashing, since days of the same month tend to occur together. A
    saturated filter only adds false positives to the first result. Rows with equal keys, including
    null keys, always end up in the same result.
    """

    def normalize_key(col_name: str) -> Column:
        data_type = rows.schema[col_name].dataType
        value = F.col(col_name).try_cast(data_type)
        return F.trunc(value, "month") if data_type == DateType() else value

    key_hash = F.xxhash64(*map(normalize_key, keys_df.columns))

    def bit_mask(shift: int) -> Column:
        position = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    mask = bit_mask(46).bitwiseOR(bit_mask(52)).bitwiseOR(bit_mask(58))
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )
