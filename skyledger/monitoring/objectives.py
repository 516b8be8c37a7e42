"""The four service level objectives (SLOs) and their early-warning alerts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    timestamp_literal,
    seconds_between,
    utc_day,
    within_last,
)
from skyledger.monitoring.deliveries import (
    LAG_ALERT_MESSAGES,
    consumer_lag,
    delivery_facts,
    match_deliveries,
)
from skyledger.monitoring.ingestion import (
    FRESHNESS_ALERT_SEC,
    FRESHNESS_OBJECTIVE_SEC,
    STALL_THRESHOLD,
    freshness_alert,
)
from skyledger.operators.frames import union_labelled
from skyledger.operators.quantiles import exact_quantile

AVAILABILITY_OBJECTIVE = 0.99
AVAILABILITY_DAYS = 7
COMPLETENESS_OBJECTIVE = 0.99
LATENCY_OBJECTIVE_SEC = 5
LATENCY_QUANTILE = 0.95


def mart_queries(requests: DataFrame, now: datetime) -> DataFrame:
    """Return the last day's finished queries that read only the marts."""
    return requests.filter(
        (F.col("event_kind") == "QueryFinish")
        & (F.col("database_names") == F.lit(["marts"]))
        & within_last("event_time", timedelta(days=1), now)
    )


def latency_p95(requests: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the approximate p95 mart query latency (rank error up to 0.01%)."""
    p95 = F.percentile_approx("query_duration_ms", LATENCY_QUANTILE, 10_000) / 1000
    return mart_queries(requests, now).agg(
        F.count("*").alias("request_count"),
        p95.alias("p95_sec"),
        (p95 <= LATENCY_OBJECTIVE_SEC).alias("meets_slo"),
    )


def insert_activity(
    requests: DataFrame, now: datetime, lookback: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return one row with the count and mean duration of recent insert log entries."""
    is_recent_insert = (F.col("query_kind") == "Insert") & within_last(
        "event_time", lookback, now
    )
    return requests.filter(is_recent_insert).agg(
        F.count("*").alias("insert_count"),
        F.avg("query_duration_ms").alias("avg_duration_ms"),
    )


def message_completeness(reports: DataFrame, landed: DataFrame) -> DataFrame:
    """Count on-time, late and missing messages by the UTC day they were produced."""
    is_on_time = F.col("on_time")
    is_missing = F.isnull("landed_at")
    return (
        match_deliveries(delivery_facts(reports, landed))
        .groupBy(utc_day("produced_at").alias("produced_on"))
        .agg(
            F.count("*").alias("produced_count"),
            F.count_if(is_on_time).alias("on_time_count"),
            F.count_if(~is_on_time & ~is_missing).alias("late_count"),
            F.count_if(is_missing).alias("missing_count"),
            _fraction_where(is_on_time).alias("on_time_share"),
        )
        .withColumn("meets_slo", F.col("on_time_share") >= COMPLETENESS_OBJECTIVE)
    )


def run_availability(runs: DataFrame) -> DataFrame:
    """Compute the trailing seven-day success rate for each UTC day that has runs."""
    # The unpartitioned window is small: one row per calendar day.
    rolling_window = Window.orderBy(F.unix_date("run_day")).rangeBetween(
        1 - AVAILABILITY_DAYS, 0
    )
    return (
        runs.filter(F.col("started_at").isNotNull())
        .groupBy(utc_day("started_at").alias("run_day"))
        .agg(F.count("*").alias("runs"), F.count_if(_succeeded()).alias("successes"))
        .select(
            "run_day",
            F.sum("runs").over(rolling_window).alias("total_runs"),
            F.sum("successes").over(rolling_window).alias("success_count"),
        )
        .withColumn("success_share", F.col("success_count") / F.col("total_runs"))
        .withColumn("meets_slo", F.col("success_share") >= AVAILABILITY_OBJECTIVE)
    )


def slo_report(
    landed: DataFrame,
    runs: DataFrame,
    reports: DataFrame,
    requests: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return one row per SLO. An SLO with no data is reported as not met."""
    recent_runs = runs.filter(
        within_last("started_at", timedelta(days=AVAILABILITY_DAYS), now)
    )
    due_messages = match_deliveries(delivery_facts(reports, landed)).filter(
        F.col("deadline") <= timestamp_literal(now)
    )
    p95_ms = exact_quantile(
        mart_queries(requests, now), "query_duration_ms", LATENCY_QUANTILE
    )
    objectives = {
        "freshness": _check_at_most(
            _idle_seconds(landed, now), FRESHNESS_OBJECTIVE_SEC
        ),
        "availability": _check_at_least(
            recent_runs.agg(_fraction_where(_succeeded())), AVAILABILITY_OBJECTIVE
        ),
        "completeness": _check_at_least(
            due_messages.agg(_fraction_where(F.col("on_time"))), COMPLETENESS_OBJECTIVE
        ),
        "latency": _check_at_most(
            p95_ms.select(F.col("quantile") / 1000), LATENCY_OBJECTIVE_SEC
        ),
    }
    return union_labelled(objectives, "objective")


def alert_status(
    messages: DataFrame, landed: DataFrame, metrics: DataFrame, now: datetime
) -> DataFrame:
    """Return one row per alert rule with its measured value. A null value fires the alert."""
    lag = consumer_lag(messages, landed).agg(
        F.coalesce(F.sum("partition_lag"), F.lit(0))
    )
    staleness = freshness_alert(metrics, now).select("stalest_seconds")
    rules = {
        "ingestion_stalled": _check_at_most(
            _idle_seconds(landed, now), STALL_THRESHOLD.total_seconds()
        ),
        "consumer_lag_high": _check_at_most(lag, LAG_ALERT_MESSAGES),
        "data_stale": _check_at_most(staleness, FRESHNESS_ALERT_SEC),
    }
    return union_labelled(rules, "alert").select(
        "alert",
        "measured",
        F.col("target").alias("threshold"),
        (~F.col("met")).alias("firing"),
    )


def _succeeded() -> Column:
    return F.col("run_status") == "SUCCESS"


def _fraction_where(condition: Column) -> Column:
    return F.try_divide(F.count_if(condition), F.count("*"))


def _idle_seconds(landed: DataFrame, now: datetime) -> DataFrame:
    return landed.agg(seconds_between(F.max("ingested_at"), timestamp_literal(now)))


def _check_at_most(metric: DataFrame, target: float) -> DataFrame:
    return _evaluate_objective(metric, target, F.col("measured") <= target)


def _check_at_least(metric: DataFrame, target: float) -> DataFrame:
    return _evaluate_objective(metric, target, F.col("measured") >= target)


def _evaluate_objective(metric: DataFrame, target: float, is_met: Column) -> DataFrame:
    return metric.toDF("measured").select(
        F.col("measured").cast("double"),
        F.lit(float(target)).alias("target"),
        F.coalesce(is_met, F.lit(False)).alias("met"),
    )
