"""Tests that merging into a large table shuffles only candidate matches, in small tasks."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.lifecycle.merges import upsert_observations
from skyledger.operators import joins
from skyledger.plans.registry import HISTORY
from skyledger.schemas import LANDED_OBSERVATION, OBSERVATION, STATION_DAY
from skyledger.sources import merge
from skyledger.sources.layout import Layout
from skyledger.sources.tables import Table
from tests.support.compare import bag, settings, count_shuffled_rows
from tests.support.faults import stopping
from tests.support.rows import DAY, date_range, make_df, landed, observation


def test_upsert_shuffles_only_candidate_rows(spark, warehouse, monkeypatch):
    existing = [
        observation(f"AS{n:03d}", day)
        for n in range(100)
        for day in date_range(DAY, 20)
    ]
    history = warehouse.table(HISTORY)
    history.overwrite(make_df(spark, existing * 2, OBSERVATION))
    updates = [
        landed(0, temp_avg=7),
        landed(1, "B", temp_avg=8),
        landed(2, "", date(2020, 1, 1)),
    ]
    original_arrange = Layout.arrange
    shuffle_counts = []

    def arrange_spy(layout, df, **kwargs):
        shuffle_counts.append(
            count_shuffled_rows(original_arrange(layout, df, **kwargs))
        )
        return original_arrange(layout, df, **kwargs)

    monkeypatch.setattr(Layout, "arrange", arrange_spy)
    monkeypatch.setattr(merge, "MAX_REGROUPED_ROWS", 1000, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge_log = upsert_observations(
            history, make_df(spark, updates, LANDED_OBSERVATION)
        )
        merged_df = merge.with_merge_action(history.read(), merge_log, STATION_DAY)
        shuffle_counts.append(count_shuffled_rows(merged_df))

    assert max(shuffle_counts) < 100
    expected = {
        ("kept", 0): 3998,
        ("updated", 7): 1,
        ("inserted", 8): 1,
        ("inserted", 0): 1,
    }
    assert bag(merged_df, "merge_action", "temp_avg") == expected


@pytest.mark.parametrize("words", [1, 16, 2**19])
def test_split_by_keys_has_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(2000).select(F.nullif(F.col("id") % 1000, F.lit(0)).alias("id"))
    keys_df = df.filter("id IS NULL OR id % 5 = 0").select(F.col("id").cast("int"))
    candidates, unmatched = map(bag, joins.split_by_keys(df, keys_df))
    assert candidates + unmatched == bag(df)
    assert candidates >= bag(keys_df)


def test_interrupted_rewrite_restores_session_config(spark, warehouse):
    history = warehouse.table(HISTORY)
    history.overwrite(make_df(spark, [observation()], OBSERVATION))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g"}):
        original_conf = spark.conf.getAll
        with stopping(Table, "_write"):
            history.rewrite_partitions(history.read(), history.partitions())
        assert spark.conf.getAll == original_conf
