"""Boundary tests for monitoring thresholds."""

import math
from datetime import timedelta

import pytest

from skyledger.monitoring import deliveries, ingestion, queries, sql
from skyledger.operators.frames import create_local_frame
from skyledger.schemas import LANDED_OBSERVATION, MESSAGE
from tests.support.compare import bag, sql_rows
from tests.support.rows import NOW, ago, make_df, landed, message


def test_latency_p95_rank_error_is_within_one_percent(spark, delivery):
    durations = sorted(
        row[0] / 1000 for row in sql_rows(delivery, sql.MART_QUERY_DURATIONS)
    )
    count, p95, meets_slo = queries.latency_p95(spark, delivery).first()
    assert count == len(durations)
    if durations:
        min_rank = max(math.floor(0.94 * count), 1)
        max_rank = math.ceil(0.96 * count)
        assert durations[min_rank - 1] <= p95 <= durations[max_rank - 1]
        assert meets_slo == (p95 <= 5)
    else:
        assert (p95, meets_slo) == (None, None)


@pytest.mark.parametrize(
    ("ages", "expected"),
    [
        ((3600, 7200), (7200, "OK", 3600, False)),
        ((3601, 7201), (7201, "ALERT", 3601, True)),
        ((-5, -9), (0, "OK", -9, False)),
        ((10, None), (None, "ALERT", 10, False)),
    ],
)
def test_freshness_alert_uses_stalest_source_and_slo_uses_freshest(
    spark, ages, expected
):
    rows = [("source", 1, age and NOW - timedelta(seconds=age)) for age in ages]
    metrics_df = create_local_frame(
        spark, rows, "source_type string, total_rows long, updated_at timestamp"
    )
    assert tuple(ingestion.freshness_alert(metrics_df, NOW).first()) == expected


@pytest.mark.parametrize(
    ("seconds_ago", "expected"),
    [
        ([300, 600], []),
        ([301], [(301, True)]),
        ([0, 301], [(301, False)]),
        ([-900], []),
    ],
)
def test_stall_is_detected_after_five_minutes_and_ends_on_next_row(
    spark, seconds_ago, expected
):
    rows = [landed(ingested_at=ago(seconds=seconds)) for seconds in seconds_ago]
    stalls_df = ingestion.ingestion_stalls(
        make_df(spark, rows, LANDED_OBSERVATION), NOW
    )
    assert list(bag(stalls_df, "stall_seconds", "ongoing").elements()) == expected


@pytest.mark.parametrize(("alert_above", "alert"), [(7, False), (6, True)])
def test_lag_is_zero_for_partitions_unconsumed_or_past_end_offset(
    spark, alert_above, alert
):
    messages_df = make_df(
        spark,
        [message(9, topic_partition=partition) for partition in range(3)],
        MESSAGE,
    )
    rows = [
        landed(2, topic_partition=0),
        landed(50, topic_partition=1),
        landed(topic_partition=8),
    ]
    lag_df = deliveries.consumer_lag(
        messages_df, make_df(spark, rows, LANDED_OBSERVATION), alert_above
    )
    assert sorted(bag(lag_df)) == [
        (0, 10, 3, 7, 7, alert),
        (1, 10, 51, 0, 7, alert),
        (2, 10, None, 0, 7, alert),
    ]


def test_alerts_require_only_landing_table_and_topic_end_offsets(spark, warehouse):
    warehouse.store(
        "observations_streaming", make_df(spark, [landed(2)], LANDED_OBSERVATION)
    )
    end_offsets = {0: 2_000_003}
    assert queries.freshness_alert(spark, warehouse).first().stalest_seconds == 3 * 3600
    assert (
        queries.consumer_lag(spark, warehouse, end_offsets).first().total_lag
        == 2_000_000
    )
    firing_df = queries.alert_status(spark, warehouse, end_offsets=end_offsets).filter(
        "firing"
    )
    assert set(bag(firing_df, "alert")) == {"ingestion_stalled", "consumer_lag_high"}
