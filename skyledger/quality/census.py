"""Compute all raw observation statistics that a build needs in one column-pruned scan.

The staged, enriched and extreme rows are successively filtered subsets of the raw rows. A single
aggregation by station and year can therefore check the unmaterialized models, list the stations,
count the rows of the staging view and produce the ingestion metrics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import run_date
from skyledger.functions.weather import event_type, is_plausible_temperature
from skyledger.models.marts import table_stats_to_metrics
from skyledger.models.staging import (
    convert_units,
    is_in_staging_range,
    tag_observations,
)
from skyledger.operators.frames import checkpoint
from skyledger.plans.registry import HISTORY, LANDED
from skyledger.plans.warehouse import Warehouse
from skyledger.quality.checks import Check

# Each model is a row-level transformation of the previous one.
ROW_LEVEL_MODELS = ("stage_observations", "enrich_observations", "extreme_events")


def get_unmaterialized_row_models(warehouse: Warehouse) -> list[str]:
    """Return the row-level models that would be computed from the raw tables on read."""
    stored = [warehouse.table(model).exists() for model in ROW_LEVEL_MODELS]
    return [
        model for i, model in enumerate(ROW_LEVEL_MODELS) if not any(stored[: i + 1])
    ]


class RawDataProfile:
    """Raw row counts, plus flags for the ``checks`` that may fail on the models in ``covers``."""

    def __init__(
        self, warehouse: Warehouse, checks: Mapping[str, Sequence[Check]]
    ) -> None:
        self.covers = [
            model
            for model in get_unmaterialized_row_models(warehouse)
            if model in checks
        ]
        self._now = warehouse.now

        is_staged = is_in_staging_range(run_date(warehouse.now))
        is_enriched = is_staged & is_plausible_temperature("temp_max")
        is_extreme = is_enriched & F.col("event_type").isNotNull()
        filters = dict(
            zip(ROW_LEVEL_MODELS, (is_staged, is_enriched, is_extreme), strict=True)
        )
        may_fail_flags = (
            F.array(*(check.may_fail(filters[model]) for check in checks[model])).alias(
                model
            )
            for model in self.covers
        )

        history = warehouse.read(HISTORY).withColumn(
            "ingested_at", F.lit(None).cast("timestamp")
        )
        tagged = tag_observations(history, warehouse.read(LANDED), ["ingested_at"])
        self._rows = checkpoint(
            convert_units(tagged, ["temp_max", "ingested_at"])
            .withColumn("event_type", event_type())
            .groupBy("source_type", "station_id", "year")
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_if(is_staged).alias("row_count"),
                F.min("obs_date").alias("earliest_date"),
                F.max("obs_date").alias("latest_date"),
                F.max("ingested_at").alias("ingested_at"),
                *may_fail_flags,
            )
        )

    def may_fail(self, model: str, num_checks: int) -> Sequence[bool | None]:
        """Return, for each check of a covered model, whether it must still run on the full data."""
        return self._rows.agg(
            *(F.bool_or(F.col(model)[i]) for i in range(num_checks))
        ).first()

    def staged_stations(self) -> DataFrame:
        """Return ``station_id`` and staged ``row_count``; a station can have multiple rows."""
        return self._rows.filter(F.col("row_count") > 0).select(
            "station_id", "row_count"
        )

    def ingestion_metrics(self) -> DataFrame:
        """Compute the ``ingestion_metrics`` mart."""

        def summarize_source(source: str, *extra_aggs: Column) -> DataFrame:
            return self._rows.filter(F.col("source_type") == source).agg(
                F.zeroifnull(F.sum("raw_rows")).alias("total_rows"),
                F.min("earliest_date").alias("earliest_date"),
                F.max("latest_date").alias("latest_date"),
                F.count_distinct("year").alias("year_count"),
                *extra_aggs,
            )

        streaming_stats = summarize_source(
            "streaming", F.max("ingested_at").alias("updated_at")
        )
        return table_stats_to_metrics(
            summarize_source("historical"), streaming_stats, self._now
        )
