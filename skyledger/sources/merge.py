"""Upsert rows into a table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import materialize
from skyledger.operators.joins import split_by_keys
from skyledger.sources.tables import Table

# Up to this row count, existing rows are shuffled with the updates to produce fewer files.
MAX_REGROUPED_ROWS = 1_000_000


def upsert(table: Table, updates_df: DataFrame, key: Sequence[str]) -> None:
    """Replace all existing rows that match an update's key, and insert unmatched updates.

    ``updates_df`` must have one row per key. It is read more than once, so cache or checkpoint it.
    The key must determine the partition; partitions without updates are not rewritten.
    """
    table.create(updates_df.schema)
    table.recover()
    _merge(table, updates_df, key, table.partitions_of(updates_df))


def upsert_with_log(
    table: Table, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert, and return each merged key with its ``merge_action``: 'updated' or 'inserted'."""
    table.create(updates_df.schema)
    table.recover()
    updates_df = materialize(updates_df)
    keys_df = updates_df.select(*key)
    partitions = table.partitions_of(updates_df)
    lookup_keys_df = _get_keys_in_existing_partitions(table, updates_df, key)
    candidates_df, _ = split_by_keys(
        table.read(partitions).select(*key), lookup_keys_df
    )
    matched_df = _sort_merge_join(candidates_df, lookup_keys_df, key, "left_semi")
    # Deduplicate on a struct. Grouping by the join keys would reuse the join's partitioning and
    # prevent skewed keys from being split across tasks.
    updated_keys_df = (
        matched_df.select(F.struct(*key).alias("key")).distinct().select("key.*")
    )
    actions_df = keys_df.join(
        updated_keys_df.withColumn("merge_action", F.lit("updated")), list(key), "left"
    )
    log_df = materialize(actions_df.fillna({"merge_action": "inserted"}))
    _merge(table, updates_df, key, partitions)
    return log_df


def with_merge_action(
    rows: DataFrame, log_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``merge_action`` from the merge log to ``rows``. Rows not in the log are marked 'kept'."""
    candidates_df, unmatched_df = split_by_keys(rows, log_df.select(*key))
    labelled_df = _sort_merge_join(candidates_df, log_df, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return labelled_df.fillna({"merge_action": "kept"}).select(
        *rows.columns, "merge_action"
    )


def _merge(
    table: Table, updates_df: DataFrame, key: Sequence[str], partitions: Sequence[int]
) -> None:
    """Rewrite ``partitions`` with the updates applied. Rows that cannot match bypass the join."""
    if not partitions:
        return
    definition = table.definition()
    existing_df = table.read(partitions)
    keys_df = _get_keys_in_existing_partitions(table, updates_df, key)
    candidates_df, unmatched_df = split_by_keys(existing_df, keys_df)
    merged_df = _sort_merge_join(candidates_df, keys_df, key, "left_anti").unionByName(
        definition.conform(updates_df)
    )
    should_shuffle = existing_df.count() <= MAX_REGROUPED_ROWS
    rows = unmatched_df.unionByName(
        merged_df if should_shuffle else definition.layout.gather(merged_df)
    )
    table.rewrite_partitions(rows, partitions, shuffle=should_shuffle)


def _get_keys_in_existing_partitions(
    table: Table, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    layout = table.definition().layout
    partition_exists = F.col(layout.partition_column).isin(table.partitions())
    return layout.with_partition(updates_df).filter(partition_exists).select(*key)


def _sort_merge_join(
    rows: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    # Keys compress so well that Spark would underestimate their size and broadcast millions of them.
    return rows.join(right_df.hint("merge"), list(key), how)
