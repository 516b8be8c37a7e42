"""Idempotent merges of newly ingested rows into stored tables."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.functions.clock import timestamp_literal
from skyledger.ingest.normalize import in_years
from skyledger.models.marts import extreme_events
from skyledger.models.staging import (
    enrich_observations,
    to_history_schema,
    stage_landed,
    stage_observations,
)
from skyledger.models.station_years import (
    STATION_YEAR_KEY,
    combine_station_years,
    station_yearly,
)
from skyledger.models.stations import (
    ATTRIBUTES,
    deduplicate_snapshots,
    station_versions,
)
from skyledger.operators.differences import missing_rows
from skyledger.operators.frames import checkpoint, materialize
from skyledger.operators.joins import lookup_join
from skyledger.schemas import MESSAGE_ID, MESSAGE_READING, STATION_DAY
from skyledger.sources.merge import upsert_with_log
from skyledger.sources.tables import Table

# Latest ingestion time merged into a station-year, in microseconds since the epoch.
MERGED_THROUGH = "merged_through"
# Number of a station-year's readings that came from the landing table.
LANDED_DAYS = "landed_days"
WATERMARK_COLUMNS = (MERGED_THROUGH, LANDED_DAYS)
_HISTORY_ONLY_WATERMARK = 0
_UNKNOWN_WATERMARK = -1

_ARRIVAL_ORDER = ("ingested_at", *MESSAGE_ID)


class ConflictingDumpError(ValueError):
    """An older dump conflicts with the stored station version that covers its snapshot date."""


def get_earliest_records(landed: DataFrame) -> DataFrame:
    """Return the earliest landed row per station and day, with the key's row count as ``copies``.

    Uses an aggregate instead of a ranking window so duplicates are reduced before the shuffle.
    """
    return (
        landed.groupBy(*STATION_DAY)
        .agg(
            F.min(_arrival_order_struct(landed)).alias("row"),
            F.count("*").alias("copies"),
        )
        .select(*STATION_DAY, "row.*", "copies")
        .select(*MESSAGE_READING.names, *MESSAGE_ID, "ingested_at", "copies")
    )


def get_latest_records(landed: DataFrame) -> DataFrame:
    """Return the latest landed row per station and day, which holds the most recent correction."""
    latest = landed.groupBy(*STATION_DAY).agg(
        F.max(_arrival_order_struct(landed)).alias("row")
    )
    return latest.select(*STATION_DAY, "row.*")


def upsert_observations(history: Table, landed: DataFrame) -> DataFrame:
    """Upsert the latest landed row per station and day, replacing all history rows for that key.

    Returns the merged keys with their ``merge_action``.
    """
    return upsert_with_log(
        history, to_history_schema(get_latest_records(landed)), STATION_DAY
    )


def refresh_station_years(
    table: Table,
    history: DataFrame,
    landed: DataFrame,
    as_of: date,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the station-year aggregates with rows landed since the last refresh.

    To avoid double counting, each station-year stores a watermark: the latest ingestion time and
    the number of landed readings it includes. It is recomputed if more readings appear at or before
    the watermark, which happens when a batch was still being written or the readings were
    future-dated at the last refresh. A table without watermarks is rebuilt in full.

    Returns the merged keys with their ``merge_action``.
    """
    if landed_before:
        landed = landed.filter(F.col("ingested_at") < timestamp_literal(landed_before))
    landed = landed.withColumn(MERGED_THROUGH, F.unix_micros("ingested_at"))
    history = history.withColumn(
        MERGED_THROUGH, F.lit(_HISTORY_ONLY_WATERMARK).cast("long")
    )
    max_time = F.max(MERGED_THROUGH).alias(MERGED_THROUGH)
    key = list(STATION_YEAR_KEY)

    def aggregate(df: DataFrame) -> DataFrame:
        landed_days = F.count_if(F.col("source_type") == "streaming").alias(LANDED_DAYS)
        return station_yearly(
            enrich_observations(df, [MERGED_THROUGH]), [max_time, landed_days]
        )

    watermark = _get_watermark(table)
    if watermark is None:
        _rebuild(
            table,
            aggregate(stage_observations(history, landed, as_of, [MERGED_THROUGH])),
        )
        return table.read().select(
            *STATION_YEAR_KEY, F.lit("inserted").alias("merge_action")
        )

    is_new = F.col("ingested_at") > F.timestamp_micros(F.lit(watermark))
    updates = checkpoint(
        aggregate(stage_landed(landed.filter(is_new), as_of, [MERGED_THROUGH]))
    )
    existing = table.read(table.partitions_of(updates)).join(updates, key, "left_semi")
    landed_days = F.sum(LANDED_DAYS).alias(LANDED_DAYS)
    updates = combine_station_years(
        updates.unionByName(existing), [max_time, landed_days]
    )

    expected = aggregate(stage_landed(landed.filter(~is_new), as_of, [MERGED_THROUGH]))
    stale = checkpoint(_find_stale_keys(table, expected))
    if years := {row.year for row in stale.select("year").distinct().collect()}:
        staged = stage_observations(history, landed, as_of, [MERGED_THROUGH]).filter(
            in_years(years)
        )
        staged = lookup_join(
            staged, stale.select("station_id"), ["station_id"], "left_semi"
        )
        recomputed = aggregate(staged).join(stale, key, "left_semi")
        updates = updates.join(stale, key, "left_anti").unionByName(recomputed)
    return upsert_with_log(table, updates, key)


def refresh_readings(
    enriched: Table, events: Table, landed: DataFrame, as_of: date
) -> None:
    """Append the landed readings missing from ``enriched``, and their extreme events to ``events``.

    New readings are found by comparing rows, so out-of-order arrivals are never missed. Events are
    written first and also compared, so a retry after a failure between writes adds no duplicates.
    """
    enriched.recover()
    events.recover()
    existing = enriched.read().filter(F.col("source_type") == "streaming")
    incoming = enrich_observations(stage_landed(landed, as_of))
    # Compare by station-month: few have late readings, whereas across stations almost every day does.
    new_rows = materialize(
        missing_rows(incoming, existing, "station_id", "year", "month")
    )

    if days := [
        row[0]
        for row in extreme_events(new_rows).select("obs_date").distinct().collect()
    ]:
        date_filter = F.col("obs_date").isin(days)
        years = {day.year for day in days}
        expected = extreme_events(
            enriched.read(years).filter(date_filter).unionByName(new_rows)
        )
        events.append(expected.exceptAll(events.read().filter(date_filter)))
    enriched.append(new_rows)


def merge_station_dumps(versions: Table, snapshots: DataFrame) -> None:
    """Merge station dumps into the SCD Type 2 history: close changed versions and add new ones.

    Earlier dumps are not needed, since each stored version records its first and last seen dates.
    """
    records = snapshots.select("station_id", "snapshot_date", *ATTRIBUTES)
    versions.recover()
    if versions.partitions():
        existing = versions.read()
        _raise_on_conflicts(existing, snapshots)
        snapshot_date = F.explode(F.array("valid_from", "last_seen")).alias(
            "snapshot_date"
        )
        records = records.unionByName(
            existing.select("station_id", snapshot_date, *ATTRIBUTES)
        )
    merged = station_versions(records)
    versions.create(merged.schema)
    versions.rewrite_partitions(merged, versions.partitions())


def _arrival_order_struct(landed: DataFrame) -> Column:
    value_columns = (
        name for name in landed.columns if name not in (*STATION_DAY, *_ARRIVAL_ORDER)
    )
    return F.struct(*_ARRIVAL_ORDER, *value_columns)


def _find_stale_keys(table: Table, expected: DataFrame) -> DataFrame:
    """Return the station-year keys with fewer landed readings in ``table`` than in ``expected``."""
    existing = table.read().select(
        *STATION_YEAR_KEY, F.col(LANDED_DAYS).alias("included")
    )
    joined = expected.join(
        existing.filter(F.col("included") > 0), list(STATION_YEAR_KEY), "left"
    )
    return joined.filter(F.col(LANDED_DAYS) > F.zeroifnull("included")).select(
        *STATION_YEAR_KEY
    )


def _get_watermark(table: Table) -> int | None:
    """Return the table's high watermark, or ``None`` if it needs a full rebuild."""
    table.recover()
    if not table.partitions() or LANDED_DAYS not in table.definition().schema.names:
        return None
    min_landed_days, watermark = (
        table.read().agg(F.min(LANDED_DAYS), F.max(MERGED_THROUGH)).first()
    )
    return None if min_landed_days == _UNKNOWN_WATERMARK else watermark


def _rebuild(table: Table, station_years: DataFrame) -> None:
    schema = table.create(station_years.schema).schema
    missing = [
        StructField(c, LongType()) for c in WATERMARK_COLUMNS if c not in schema.names
    ]
    table.evolve(
        StructType([*schema, *missing]),
        dict.fromkeys(WATERMARK_COLUMNS, _UNKNOWN_WATERMARK),
    )
    # A partially built table would look complete, so this write must be recoverable.
    table.rewrite_partitions(station_years, table.partitions())


def _raise_on_conflicts(existing: DataFrame, snapshots: DataFrame) -> None:
    periods = existing.select(
        "station_id",
        "valid_from",
        "last_seen",
        F.struct(*ATTRIBUTES).alias("on_record"),
    )
    conflict = (
        deduplicate_snapshots(snapshots)
        .join(periods, "station_id")
        .filter(F.col("snapshot_date").between(F.col("valid_from"), F.col("last_seen")))
        .filter(~F.struct(*ATTRIBUTES).eqNullSafe(F.col("on_record")))
        .first()
    )
    if conflict:
        raise ConflictingDumpError(
            f"the dump of {conflict.snapshot_date} contradicts the history of"
            f" {conflict.station_id}; build a new history from all dumps"
        )
