"""Model builds and the end-to-end pipeline from source files to marts."""

import logging
from collections.abc import Collection
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_literal, run_date
from skyledger.functions.numbers import to_tenths
from skyledger.ingest.backfill import backfill, load_stations, verify_backfill
from skyledger.lifecycle.merges import refresh_readings, refresh_station_years
from skyledger.models.marts import ingestion_metrics
from skyledger.operators.frames import map_concurrently, union_labelled
from skyledger.plans.registry import HISTORY, LANDED, MODELS, MODEL_LAYERS, TABLES
from skyledger.plans.streams import run_stream
from skyledger.plans.warehouse import Warehouse
from skyledger.quality.census import RawDataProfile
from skyledger.quality.suite import QualityReport, model_checks, run_checks

log = logging.getLogger(__name__)

RAW_TABLES = (HISTORY, LANDED, "dead_letters", "stations")
OBSERVATION_MODELS = ("enrich_observations", "extreme_events")
STATION_YEAR_MARTS = (
    "global_temperature_yearly",
    "precipitation_by_country",
    "station_records",
)


def get_models_in_layers(*layers: str) -> list[str]:
    """Return the models in the given layers, in dependency order."""
    if unknown_layers := set(layers).difference(MODEL_LAYERS):
        raise ValueError(f"unknown layers: {', '.join(sorted(unknown_layers))}")
    return [name for name in MODELS if TABLES[name].layer in layers]


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create any missing raw tables as empty tables."""
    for name in RAW_TABLES:
        warehouse.table(name).create(TABLES[name].schema)


def build_models(warehouse: Warehouse, models: Collection[str] = MODELS) -> None:
    """Build ``models`` in dependency order, overwriting tables and registering views as temp views.

    An unselected dependency is read from its last build, or computed on the fly if never built.
    """
    if unknown_models := set(models).difference(MODELS):
        raise ValueError(f"unknown models: {', '.join(sorted(unknown_models))}")

    # List each input's files only once, which also gives all models the same raw data snapshot.
    @cache
    def read_full_table(name: str) -> DataFrame:
        if name in MODELS and not warehouse.table(name).exists():
            return TABLES[name].derive(read, warehouse.now)
        return warehouse.read(name)

    def read(name: str, _years: Collection[int] | None = None) -> DataFrame:
        return read_full_table(name)

    def build_model(name: str) -> None:
        spec = TABLES[name]
        if spec.layout:
            input_tables = [
                warehouse.find_stored(table) for table in spec.partitioned_like
            ]
            model_df = spec.derive(read, warehouse.now)
            warehouse.table(name).overwrite(
                model_df, shuffle=not (input_tables and all(input_tables))
            )
        else:
            read(name).createOrReplaceTempView(name)
        log.info("built %s", name)

    for name in get_models_in_layers("staging", "intermediate"):
        if name in models:
            build_model(name)
    # Marts do not depend on each other, so they can be built concurrently.
    map_concurrently(
        warehouse.spark,
        build_model,
        set(get_models_in_layers("marts")).intersection(models),
    )


def build_and_test(
    warehouse: Warehouse, models: Collection[str] = MODELS
) -> tuple[DataFrame, QualityReport]:
    """Build and test ``models``, and return their row counts and the quality report.

    The raw observations are scanned twice: once for enrichment, and once for a data profile that
    all remaining steps share.
    """
    build_models(warehouse, set(models) - {"ingestion_metrics"})
    profile = None
    if {"stage_observations", "ingestion_metrics"}.intersection(models):
        profile = RawDataProfile(warehouse, model_checks(warehouse))
    if "ingestion_metrics" in models:
        warehouse.store("ingestion_metrics", profile.ingestion_metrics())
    return model_row_counts(warehouse, models, profile), run_checks(
        warehouse, models, profile
    )


def refresh_models(
    warehouse: Warehouse, landed_before: datetime | None = None
) -> DataFrame:
    """Refresh every stored model from the landing table, building any missing model in full.

    Large models are updated incrementally, and small marts are rebuilt from the station-years.
    Ingestion metrics are written last, so they never report a stale model as fresh. Rows deleted
    from the landing table remain in the models until the next full build. Returns the keys of the
    merged station-years with their ``merge_action``.
    """
    history_df = warehouse.read(HISTORY)
    landed_df = warehouse.read(LANDED)
    as_of = run_date(warehouse.now)
    if landed_before:
        landed_df = landed_df.filter(
            F.col("ingested_at") < timestamp_literal(landed_before)
        )
    enriched_table, events_table = map(warehouse.table, OBSERVATION_MODELS)
    is_initial_build = not enriched_table.exists()
    build_models(
        warehouse,
        [name for name in OBSERVATION_MODELS if not warehouse.table(name).exists()],
    )
    if not is_initial_build:
        refresh_readings(enriched_table, events_table, landed_df, as_of)

    merged_keys = refresh_station_years(
        warehouse.table("station_yearly"), history_df, landed_df, as_of
    )
    build_models(warehouse, STATION_YEAR_MARTS)
    warehouse.store(
        "ingestion_metrics", ingestion_metrics(history_df, landed_df, warehouse.now)
    )
    return merged_keys


def model_row_counts(
    warehouse: Warehouse,
    models: Collection[str] = MODELS,
    profile: RawDataProfile | None = None,
) -> DataFrame:
    """Return each ``model`` with its ``layer`` and ``row_count``, as read from the warehouse."""

    def count_rows(name: str) -> DataFrame:
        if profile and name == "stage_observations":
            return profile.staged_stations().agg(
                F.zeroifnull(F.sum("row_count")).alias("row_count")
            )
        return warehouse.read(name).agg(F.count("*").alias("row_count"))

    counts = {
        name: count_rows(name).select(
            F.lit(TABLES[name].layer).alias("layer"), "row_count"
        )
        for name in MODELS
        if name in models
    }
    return union_labelled(counts, "model")


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute a row count and control total per stored model and year, for reconciling builds.

    Models without a ``year`` column are reported under year 0.
    """
    measures = {
        "enrich_observations": to_tenths("temp_max_c"),
        "extreme_events": to_tenths("temp_max_c"),
        "station_yearly": "observation_days",
        "global_temperature_yearly": "total_observations",
        "precipitation_by_country": "country_total_precipitation_mm",
        "station_records": "years_of_data",
        "ingestion_metrics": "total_rows",
    }

    def select_measure(name: str) -> DataFrame:
        df = warehouse.read(name)
        year = F.col("year") if "year" in df.columns else F.lit(0)
        return df.select(year.alias("year"), measures[name]).toDF("year", "figure")

    return (
        union_labelled({name: select_measure(name) for name in measures}, "model")
        .groupBy("model", "year")
        .agg(F.count("*").alias("row_count"), F.sum("figure").alias("control_total"))
    )


def smoke_test(warehouse: Warehouse) -> list[str]:
    """Return the problems that would break dashboards: missing tables and empty marts."""
    problems = []
    for name in (*RAW_TABLES, *get_models_in_layers("intermediate", "marts")):
        table = warehouse.table(name)
        if not table.exists():
            problems.append(f"{name} is missing")
        elif TABLES[name].layer == "marts" and not table.partitions():
            problems.append(f"{name} is empty")
    return problems


def run_pipeline(
    warehouse: Warehouse,
    source: DataFrame,
    stations: DataFrame | None = None,
    messages: DataFrame | None = None,
) -> list[str]:
    """Backfill ``source``, ingest the message log or the ``messages`` stream, and build all models.

    Each step is idempotent, skipping or overwriting earlier output, so an interrupted run can
    simply be restarted. Returns the problems found by the validation checks.
    """
    create_raw_tables(warehouse)
    backfill(source, warehouse.table(HISTORY))
    if stations is not None:
        load_stations(stations, warehouse.table("stations"), warehouse.now)
    verification = verify_backfill(
        warehouse.read(HISTORY), warehouse.read("stations")
    ).first()
    log.info("backfill verification: %s", verification.asDict())
    problems = [f"{HISTORY} is empty"] if verification.status == "fail" else []

    run_stream(warehouse, "landing", messages=messages)
    build_models(warehouse)

    problems += smoke_test(warehouse)
    for problem in problems:
        log.warning(problem)
    return problems
