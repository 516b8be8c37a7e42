"""Test data builders with defaults, so each test specifies only the relevant values."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.models.staging import enrich_observations, stage_observations
from skyledger.plans.registry import TABLES

Record = dict[str, Any]

NOW = datetime(2025, 1, 1, tzinfo=UTC)
DAY = date(2000, 6, 1)

INPUT_TABLES = (
    "observations_source",
    "observations_historical",
    "observations_streaming",
    "observation_messages",
    "dead_letters",
    "delivery_reports",
    "stations_source",
    "station_snapshots",
    "countries",
    "request_log",
    "job_runs",
)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def date_range(start: date, count: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(count)]


def observation(
    station_id: str | None = "AS001", obs_date: date | None = DAY, **values
) -> Record:
    location = {"lon": values.pop("lon", 10.0), "lat": values.pop("lat", 20.0)}
    return {
        "station_id": station_id,
        "obs_date": obs_date,
        **dict.fromkeys(schemas.MEASURES, 0),
        "location": location,
        "elevation": 5.0,
        "name": "HILL",
        **values,
    }


def landed(
    offset: int = 0, station_id: str = "AS001", obs_date: date = DAY, **values
) -> Record:
    row = observation(station_id, obs_date, **values)
    metadata = {
        "topic_offset": offset,
        "topic_partition": 0,
        "ingested_at": ago(hours=1),
    }
    return metadata | row.pop("location") | row


def payload(**fields) -> str:
    return json.dumps({"station_id": "AS001", "date": "2020-01-01", **fields})


def message(offset: int, value: str | None = None, **values) -> Record:
    return {
        "topic_offset": offset,
        "topic_partition": 0,
        "msg_key": f"key-{offset}",
        "msg_value": value,
        "produced_at": ago(hours=1),
        **values,
    }


def dead_letter(offset: int, **values) -> Record:
    metadata = {
        "topic_offset": offset,
        "topic_partition": 0,
        "ingested_at": ago(hours=1),
    }
    return {"raw_message": "", "error_text": "empty", **metadata, **values}


def delivery_report(offset: int, produced_at: datetime, partition: int = 0) -> Record:
    return {
        "topic_offset": offset,
        "topic_partition": partition,
        "produced_at": produced_at,
    }


def station(station_id: str | None, latitude=None, longitude=None, **values) -> Record:
    return {
        "station_id": station_id,
        "latitude": latitude,
        "longitude": longitude,
        **values,
    }


def snapshot(station_id: str | None, year: int, **values) -> Record:
    return {"station_id": station_id, "snapshot_date": date(year, 1, 1), **values}


def request(duration_ms: int, **values) -> Record:
    return {
        "event_time": ago(hours=1),
        "query_duration_ms": duration_ms,
        "event_kind": "QueryFinish",
        "query_kind": "Select",
        "database_names": ["marts"],
        **values,
    }


def job_run(run_id: int, status: str, started_at: datetime | None) -> Record:
    return {
        "run_id": run_id,
        "job_name": "build",
        "run_status": status,
        "started_at": started_at,
    }


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def readings(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    """Build an enriched observations DataFrame from the given rows."""
    history_df = make_df(spark, rows, schemas.OBSERVATION)
    empty_landed_df = make_df(spark, [], schemas.LANDED_OBSERVATION)
    return enrich_observations(
        stage_observations(history_df, empty_landed_df, NOW.date())
    )


def make_large_history(spark: SparkSession) -> DataFrame:
    """Build 20,000 observations for one day, with long synthetic names (about 20 MB on disk)."""
    digests = (F.sha2(F.concat_ws("-", "id", F.lit(salt)), 512) for salt in range(16))
    template_df = make_df(spark, [observation()], schemas.OBSERVATION)
    df = spark.range(20_000, numPartitions=8).crossJoin(template_df)
    values = {"station_id": F.col("id").cast("string"), "name": F.concat(*digests)}
    return df.withColumns(values).drop("id")


def write_file(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def write_dataset(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write every input table as Parquet; omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_file(
            data_dir / f"{name}.parquet", tables.get(name, []), TABLES[name].schema
        )
    return str(data_dir)


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
