"""Named maintenance jobs. Writes go to sandbox copies, so ``folder`` is never modified."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DEFAULT_LAST_BUILD,
    DEFAULT_NOW,
    timestamp_literal,
    run_date,
)
from skyledger.ingest.backfill import rows_per_year
from skyledger.lifecycle import backup, maintenance, merges, redrive, storage
from skyledger.models.staging import flatten_location
from skyledger.models.station_years import STATION_YEAR_KEY
from skyledger.operators.frames import create_local_frame, union_all
from skyledger.plans.build import build_models
from skyledger.plans.registry import HISTORY, LANDED, TABLES
from skyledger.plans.warehouse import Location, Warehouse
from skyledger.schemas import MESSAGE_ID, MESSAGE_READING, STATION_DAY
from skyledger.sources.files import list_files
from skyledger.sources.merge import with_merge_action

_RAW_TABLES = (HISTORY, LANDED, "dead_letters", "stations_source")
_KEY_MODELS = ("station_yearly", "global_temperature_yearly")

# Times of the backups (the first is full) and the partition drop, in hours before ``now``.
_BACKUP_HOURS = (21, 18, 12, 6, 0)
_DROP_HOUR = 9


def retention_cleanup(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Expire landed rows after 90 days and dead letters after 30, and report what is retained."""
    return maintenance.apply_retention(Warehouse.sandbox(spark, folder, now))


def drop_partition(
    spark: SparkSession, folder: Location, year: int = 2011
) -> DataFrame:
    """Drop one year partition from the landing table and summarise the remaining years."""
    landed = Warehouse.sandbox(spark, folder).ensure_stored(LANDED)
    maintenance.drop_year(landed, year)
    return rows_per_year(landed.read())


def reclaim_disk_space(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    capacity: int | None = None,
) -> DataFrame:
    """Clean the landing table, drop its oldest years to fit ``capacity`` and report freed space."""
    landed = Warehouse.sandbox(spark, folder).ensure_stored(LANDED)
    return maintenance.reclaim_space(landed, now, capacity)


def redrive_dead_letters(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Retry dead letters with lenient parsing and return each outcome with any recovered row."""
    sandbox = Warehouse.sandbox(spark, folder)
    id_cols = list(MESSAGE_ID)
    landed = sandbox.ensure_stored(LANDED)
    outcomes = redrive.redrive(sandbox.ensure_stored("dead_letters"), landed, now)
    recovered = landed.read().filter(F.col("ingested_at") == timestamp_literal(now))
    recovered = recovered.withColumn("outcome", F.lit(redrive.RECOVERED))
    return outcomes.join(recovered, [*id_cols, "outcome"], "left").select(
        *id_cols, "outcome", *MESSAGE_READING.names, "ingested_at"
    )


def deduplicate_observations(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the earliest landed row per station and day."""
    return merges.get_earliest_records(Warehouse(spark, folder).read(LANDED))


def upsert_observations(spark: SparkSession, folder: Location) -> DataFrame:
    """Upsert the landed readings by station and day and return the updated history."""
    sandbox = Warehouse.sandbox(spark, folder)
    history = sandbox.ensure_stored(HISTORY)
    merge_log = merges.upsert_observations(history, sandbox.read(LANDED))
    return flatten_location(with_merge_action(history.read(), merge_log, STATION_DAY))


def incremental_refresh(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    built_at: datetime = DEFAULT_LAST_BUILD,
) -> DataFrame:
    """Build the station-years as of ``built_at``, then refresh them with the rows landed since."""
    sandbox = Warehouse.sandbox(spark, folder, now)
    table = sandbox.table("station_yearly")
    history = sandbox.read(HISTORY)
    landed = sandbox.read(LANDED)
    merges.refresh_station_years(
        table, history, landed, run_date(now), landed_before=built_at
    )
    merge_log = merges.refresh_station_years(table, history, landed, run_date(now))
    return with_merge_action(
        table.read().drop(*merges.WATERMARK_COLUMNS), merge_log, STATION_YEAR_KEY
    )


def station_history(spark: SparkSession, folder: Location) -> DataFrame:
    """Build the SCD Type 2 history of station attributes from the station dumps."""
    sandbox = Warehouse.sandbox(spark, folder)
    versions = sandbox.table("station_history")
    merges.merge_station_dumps(versions, sandbox.read("station_snapshots"))
    return versions.read().drop("last_seen")


def backup_and_restore(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run a restore drill: back up six tables, restore them elsewhere and reconcile every row."""
    sandbox = Warehouse.sandbox(spark, folder, now)
    build_models(sandbox, _KEY_MODELS)
    tables = (*_RAW_TABLES, *_KEY_MODELS)
    backups = backup.BackupStore(spark, f"{sandbox.root}/backups")
    backups.create("drill", sandbox, tables)
    restored = Warehouse(spark, f"{sandbox.root}/restored")
    backups.restore("drill", restored)
    counts = list(backups.row_counts("drill").items())
    backup_counts = create_local_frame(
        spark, counts, "table_name string, rows_backed_up long"
    )
    reconciliation = backup.reconcile(sandbox, restored, tables).drop("original_rows")
    return backup_counts.join(reconciliation, "table_name")


def incremental_backup(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    dropped_year: int = 2011,
) -> DataFrame:
    """Simulate a day of ingestion with a full backup, four incrementals and a partition drop."""
    live = Warehouse.sandbox(spark, folder)
    stream_tables = (LANDED, "dead_letters")
    backups = backup.BackupStore(spark, f"{live.root}/backups")
    live.ensure_stored(HISTORY)
    backup_times, already_landed = {}, F.lit(False)
    for hours_ago in sorted({*_BACKUP_HOURS, _DROP_HOUR}, reverse=True):
        live.now = now - timedelta(hours=hours_ago)
        within_cutoff = F.col("ingested_at") <= timestamp_literal(live.now)
        for table in stream_tables:
            live.table(table).append(
                live.base.read(table).filter(within_cutoff & ~already_landed)
            )
        already_landed = within_cutoff
        if hours_ago == _DROP_HOUR:
            maintenance.drop_year(live.table(LANDED), dropped_year)
        else:
            name = f"{live.now:%Y%m%dT%H%M}"
            backups.create(name, live, since=max(backup_times, default=None))
            backup_times[name] = live.now
    restored = Warehouse(spark, f"{live.root}/restored")
    backups.restore(max(backup_times), restored)

    def get_backup_stats(name: str, table: str) -> DataFrame:
        df = (
            restored.read(table)
            if name == max(backup_times)
            else backups.read(name, table)
        )
        landed_at = (
            F.col("ingested_at")
            if table in stream_tables
            else F.lit(None).cast("timestamp")
        )
        files = list_files(spark, backups.open(name).data_path(table))
        metrics = F.count("*").alias("rows_restored"), F.max(landed_at).alias(
            "last_ingested_at"
        )
        return df.agg(*metrics).select(
            timestamp_literal(backup_times[name]).alias("backup_time"),
            F.lit(table).alias("table_name"),
            F.lit("full" if name == min(backup_times) else "incremental").alias(
                "backup_kind"
            ),
            "*",
            files.agg(F.zeroifnull(F.sum("length"))).scalar().alias("bytes_added"),
        )

    return union_all(
        get_backup_stats(name, table)
        for name in backup_times
        for table in (HISTORY, *stream_tables)
    )


def partition_stats(
    spark: SparkSession, folder: Location, table: str = HISTORY
) -> DataFrame:
    """Return rows, files and size per partition, loading the table from source if not stored."""
    stored = Warehouse(spark, folder).find_stored(table)
    return storage.partition_stats(
        stored or Warehouse.sandbox(spark, folder).ensure_stored(table)
    )


def table_inventory(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return row counts and sizes of the raw tables, the station-years and the global mart."""
    sandbox = Warehouse.sandbox(spark, folder, now)
    build_models(sandbox, _KEY_MODELS)
    layers = {name: TABLES[name].namespace for name in (*_RAW_TABLES, *_KEY_MODELS)}
    return storage.table_inventory(sandbox, layers)


def column_compression(
    spark: SparkSession, folder: Location, table: str = HISTORY
) -> DataFrame:
    """Return per-column size and compression statistics for a table (the history by default)."""
    warehouse = Warehouse(spark, folder)
    path = warehouse.data_path(table)
    return storage.column_compression(spark, path, warehouse.read(table).schema)


def table_compression(
    spark: SparkSession, folder: Location, table: str = HISTORY
) -> DataFrame:
    """Return a table's row count and its compressed and uncompressed size."""
    totals = storage.table_compression(column_compression(spark, folder, table))
    return totals.select(F.lit(table).alias("table_name"), "*")


def codec_comparison(spark: SparkSession, folder: Location) -> DataFrame:
    """Compare each history column's size under four compression settings and flag the smallest."""
    return storage.codec_comparison(
        Warehouse(spark, folder).read(HISTORY), TABLES[HISTORY].layout
    )
