"""Registry of warehouse tables: their layer, storage layout and, for models, transformation."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.clock import run_date
from skyledger.ingest.normalize import normalize_stations
from skyledger.models import marts, staging
from skyledger.models.station_years import station_yearly
from skyledger.schemas import MESSAGE_ID, STATION_DAY
from skyledger.sources.layout import Layout

# Takes a table name and, optionally, the years to read.
TableReader = Callable[..., DataFrame]

SOURCE = "observations_source"
MESSAGES = "observation_messages"
HISTORY = "observations_historical"
LANDED = "observations_streaming"

NAMESPACES = ("raw", "staging", "marts", "ops")
MODEL_LAYERS = ("staging", "intermediate", "marts")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Ingested tables declare ``schema``; computed tables declare ``derive``.

    A table without a ``layout`` is a view and is never materialized. A model that is a row-wise
    transformation of its ``partitioned_like`` tables is written without a shuffle, provided those
    tables are stored. ``followed`` marks tables over which streams maintain running totals.
    """

    layer: str
    layout: Layout | None = None
    schema: StructType | None = None
    derive: Callable[[TableReader, datetime], DataFrame] | None = None
    partitioned_like: tuple[str, ...] = ()
    followed: bool = False

    @property
    def namespace(self) -> str:
        """The table's warehouse directory; intermediate tables are stored under staging."""
        return "staging" if self.layer == "intermediate" else self.layer


def _partition_by_decade(*sort_by: str) -> Layout:
    return Layout(sort_by, "decade", "year - year % 10")


def _partition_by_days(timestamp_col: str, days: int, *sort_by: str) -> Layout:
    period_expr = f"cast(unix_seconds({timestamp_col}) div {days * 86_400} as int)"
    return Layout(sort_by, "period", period_expr)


def _build_staged_observations(read: TableReader, now: datetime) -> DataFrame:
    years = range(staging.FIRST_STAGED_DAY.year, run_date(now).year + 1)
    return staging.stage_observations(
        read(HISTORY, years), read(LANDED, years), run_date(now)
    )


_BY_YEAR = Layout(STATION_DAY, "year", "year(obs_date)")
_BY_TOPIC_PARTITION = Layout(("topic_offset",), "topic_partition", "topic_partition")

# Models are listed in dependency order, after their upstream tables.
TABLES = {
    SOURCE: TableSpec("raw", _BY_YEAR, schemas.OBSERVATION),
    "stations_source": TableSpec(
        "raw", Layout(("station_id",)), schemas.LISTED_STATION
    ),
    "station_snapshots": TableSpec(
        "raw", Layout(("station_id",)), schemas.STATION_SNAPSHOT
    ),
    "countries": TableSpec("raw", Layout(("country_code",)), schemas.COUNTRY),
    MESSAGES: TableSpec("raw", _BY_TOPIC_PARTITION, schemas.MESSAGE, followed=True),
    "unique_messages": TableSpec("raw", Layout(("msg_key",)), schemas.MESSAGE),
    "unkeyed_messages": TableSpec("raw", Layout(MESSAGE_ID), schemas.MESSAGE),
    HISTORY: TableSpec("raw", _BY_YEAR, schemas.OBSERVATION),
    LANDED: TableSpec("raw", _BY_YEAR, schemas.LANDED_OBSERVATION, followed=True),
    "dead_letters": TableSpec(
        "raw", Layout(("ingested_at", *MESSAGE_ID)), schemas.DEAD_LETTER
    ),
    "stations": TableSpec(
        "raw",
        Layout(("id",)),
        schemas.LOADED_STATION,
        derive=lambda read, now: normalize_stations(read("stations_source"), now),
    ),
    "observations_all": TableSpec(
        "raw",
        derive=lambda read, now: staging.observations_all(read(HISTORY), read(LANDED)),
    ),
    "stage_observations": TableSpec("staging", derive=_build_staged_observations),
    "stage_stations": TableSpec(
        "staging", derive=lambda read, now: staging.stage_stations(read("stations"))
    ),
    "enrich_observations": TableSpec(
        "intermediate",
        _BY_YEAR,
        derive=lambda read, now: staging.enrich_observations(
            read("stage_observations")
        ),
        partitioned_like=(HISTORY, LANDED),
    ),
    "station_yearly": TableSpec(
        "intermediate",
        _partition_by_decade("station_id", "year"),
        derive=lambda read, now: station_yearly(read("enrich_observations")),
    ),
    "clean_observations": TableSpec("intermediate", _BY_YEAR),
    "quarantined_observations": TableSpec("intermediate", Layout(STATION_DAY)),
    "station_history": TableSpec("intermediate", Layout(("station_id", "valid_from"))),
    "live_station_yearly": TableSpec(
        "intermediate", Layout(("station_id",), "year", "year")
    ),
    "global_temperature_yearly": TableSpec(
        "marts",
        Layout(("year",)),
        derive=lambda read, now: marts.global_temperature_yearly(
            read("station_yearly"), now
        ),
    ),
    "extreme_events": TableSpec(
        "marts",
        _partition_by_decade("obs_date", "station_id"),
        derive=lambda read, now: marts.extreme_events(read("enrich_observations")),
    ),
    "precipitation_by_country": TableSpec(
        "marts",
        Layout(("country_code", "year")),
        derive=lambda read, now: marts.precipitation_by_country(read("station_yearly")),
    ),
    "station_records": TableSpec(
        "marts",
        Layout(("station_id",)),
        derive=lambda read, now: marts.station_records(read("station_yearly")),
    ),
    "ingestion_metrics": TableSpec(
        "marts",
        Layout(("source_type",)),
        derive=lambda read, now: marts.ingestion_metrics(
            read(HISTORY), read(LANDED), now
        ),
    ),
    "extreme_alerts": TableSpec("marts", Layout(MESSAGE_ID)),
    "delivery_reports": TableSpec("ops", _BY_TOPIC_PARTITION, schemas.DELIVERY_REPORT),
    "request_log": TableSpec(
        "ops", _partition_by_days("event_time", 1, "event_time"), schemas.REQUEST
    ),
    "job_runs": TableSpec("ops", Layout(("started_at",)), schemas.JOB_RUN),
    "message_throughput": TableSpec(
        "ops", _partition_by_days("window_start", 1, "window_start")
    ),
    "missed_deadlines": TableSpec(
        "ops", _partition_by_days("deadline", 30, *MESSAGE_ID)
    ),
    "open_deadlines": TableSpec("ops", Layout(MESSAGE_ID)),
}

# Default spec for reports and stored test failures, which are not registered individually.
OPS_TABLE = TableSpec("ops", Layout())

MODELS = tuple(
    name for name, spec in TABLES.items() if spec.derive and spec.layer in MODEL_LAYERS
)
