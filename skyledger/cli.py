"""The command line: one subcommand per job, for a scheduler or an operator to call.

A command exits with status 1 if what it checks is not in order, and with 2 if it is refused.
"""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from skyledger.catalog import get_all_queries
from skyledger.ingest import backfill, publisher
from skyledger.ingest.normalize import read_source_observations
from skyledger.lifecycle import maintenance, merges, redrive, storage
from skyledger.lifecycle.backup import BackupError, BackupStore
from skyledger.plans import adhoc, build, custom
from skyledger.plans.registry import (
    HISTORY,
    LANDED,
    MESSAGES,
    MODEL_LAYERS,
    MODELS,
    SOURCE,
    TABLES,
)
from skyledger.plans.streams import STREAMS, run_stream
from skyledger.plans.warehouse import Warehouse
from skyledger.quality import audits, checks, screening
from skyledger.quality.suite import QualityReport, run_checks
from skyledger.session import build_session
from skyledger.sources.files import read_files
from skyledger.sources.kafka import KafkaTopic
from skyledger.sources.tables import Table
from skyledger.streaming.landing import add_message_field

# A handler returns False to exit with status 1.
Handler = Callable[[Warehouse, Namespace], bool | None]
Option = tuple[str, dict[str, Any]]

_USER_ERRORS = (
    ValueError,
    FileExistsError,
    FileNotFoundError,
    AnalysisException,
    BackupError,
)
_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def _option(name: str, help_text: str, **settings: Any) -> Option:
    return name, {"help": help_text, **settings}


def _command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _parse_kafka_topic(text: str) -> KafkaTopic:
    servers, topic, *partitions = text.split("/", 2)
    return KafkaTopic(servers, topic, *map(int, partitions))


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ASSIGNMENT_SETTINGS = {
    "type": _parse_assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_SOURCE_OPTION = _option(
    "--source", "Parquet files to read instead of the delivered ones"
)
_FORCE_OPTION = _option(
    "--force", "replace what is loaded already", action="store_true"
)
_KAFKA_OPTION = _option(
    "--kafka", "SERVERS/TOPIC[/PARTITIONS], not the stored log", type=_parse_kafka_topic
)
_LAYERS_OPTION = _option(
    "--layers", "only these", nargs="+", choices=MODEL_LAYERS, default=MODEL_LAYERS
)
_MODELS_OPTION = _option(
    "--models", "only these, whatever their layer", nargs="+", choices=MODELS
)
_TABLE_OPTION = _option("table", "name of a stored table")
_BACKUPS_OPTION = _option("backups", "folder that holds the snapshots")
_SNAPSHOT_OPTION = _option("snapshot", "name of the snapshot")
_TABLES_OPTION = _option("--tables", "only these tables", nargs="+", default=())


@_command("init")
def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the raw tables that are missing."""
    build.create_raw_tables(warehouse)


@_command(
    "backfill",
    _SOURCE_OPTION,
    _option(
        "--start-year", "first year to load", type=int, default=backfill.FIRST_YEAR
    ),
    _option("--end-year", "last year to load", type=int, default=backfill.LAST_YEAR),
    _FORCE_OPTION,
)
def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load the years that the history lacks."""
    source = _read_input(warehouse, SOURCE, args.source)
    history = warehouse.table(HISTORY)
    print(
        backfill.backfill(
            source, history, args.start_year, args.end_year, force=args.force
        )
    )


@_command("load-stations", _SOURCE_OPTION, _FORCE_OPTION)
def _load_stations(warehouse: Warehouse, args: Namespace) -> None:
    """Load the station list."""
    source = _read_input(warehouse, "stations_source", args.source)
    table = warehouse.table("stations")
    print(backfill.load_stations(source, table, warehouse.now, force=args.force))


@_command("verify")
def _verify(warehouse: Warehouse, args: Namespace) -> bool:
    """Report the history's extent; fails if it is empty."""
    history = warehouse.read_or_empty(HISTORY)
    _show(backfill.rows_per_year(history).orderBy("year"), args)
    summary = backfill.verify_backfill(
        history, warehouse.read_or_empty("stations")
    ).first()
    print(*(f"{name}: {value}" for name, value in summary.asDict().items()), sep="\n")
    return summary.status != "fail"


@_command(
    "publish",
    _SOURCE_OPTION,
    _option("--from-history", "replay the stored history instead", action="store_true"),
    _option(
        "--years",
        "from the lowest through the highest",
        type=int,
        nargs="+",
        default=(),
    ),
    _option("--max-rows", "only this many rows, the earliest", type=int),
    _option("--dry-run", "validate and count, but send nothing", action="store_true"),
    _KAFKA_OPTION,
)
def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Validate observations and publish them as messages."""
    if args.from_history:
        observations = warehouse.read_history(args.years)
    else:
        observations = _read_input(warehouse, SOURCE, args.source)
    if args.dry_run:
        result = publisher.dry_run(observations, args.years, args.max_rows)
    else:
        result = publisher.publish(
            observations,
            args.kafka or warehouse.table(MESSAGES),
            warehouse.now,
            args.years,
            args.max_rows,
            in_date_order=args.from_history,
        )
    _show(result.outcomes.orderBy("year", "outcome"), args)
    print(f"sent: {result.sent}, rejected: {result.rejected}")


@_command(
    "stream",
    _option("name", "the stream to run", choices=STREAMS),
    _option(
        "--every", "keep running, with a batch at this interval, such as '10 seconds'"
    ),
    _option(
        "--batch-size",
        "at most this many files, or Kafka messages, per batch",
        type=int,
    ),
    _option(
        "--remember-for",
        "let deduplication forget a key after this long, such as '7 days'",
    ),
    _KAFKA_OPTION,
)
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job from where it last stopped."""
    messages = (
        args.kafka.stream(warehouse.spark, args.batch_size) if args.kafka else None
    )
    run_stream(
        warehouse,
        args.name,
        messages=messages,
        every=args.every,
        files_per_batch=args.batch_size,
        remember_for=args.remember_for,
    )


@_command(
    "add-field",
    _option(
        "column", "new column, such as quality_flag for the message field qualityFlag"
    ),
    _option(
        "--type",
        "its Spark type",
        choices=("string", "int", "double"),
        default="string",
    ),
    _option(
        "--default", "its value in old rows and in messages without it", required=True
    ),
)
def _add_field(warehouse: Warehouse, args: Namespace) -> None:
    """Add a message field to the landing table."""
    default = {"string": str, "int": int, "double": float}[args.type](args.default)
    add_message_field(
        warehouse.table(LANDED), args.column, DataType.fromDDL(args.type), default
    )


@_command("build", _LAYERS_OPTION, _MODELS_OPTION)
def _build(warehouse: Warehouse, args: Namespace) -> bool:
    """Build the models and test them; fails if a test does."""
    models = args.models or build.get_models_in_layers(*args.layers)
    row_counts, report = build.build_and_test(warehouse, models)
    _show(row_counts, args)
    return _show_report(report, args)


@_command(
    "model",
    _option("name", "name of the mart"),
    _option("text", "its query, over the tables and models"),
    _option("--not-null", "columns that must not be null", nargs="+", default=()),
    _option("--unique", "columns whose values must not repeat", nargs="+", default=()),
    _option(
        "--test",
        "a test's name, and a query that returns its failures",
        **_ASSIGNMENT_SETTINGS,
    ),
)
def _model(warehouse: Warehouse, args: Namespace) -> bool:
    """Build a mart of your own from SQL and test it; fails if a test does."""
    tests = [
        *map(checks.not_null, args.not_null),
        *map(checks.unique, args.unique),
        *(custom.sql_check(warehouse, *test) for test in args.test),
    ]
    return _show_report(
        custom.build_custom_model(warehouse, args.name, args.text, tests), args
    )


@_command("test", _LAYERS_OPTION, _MODELS_OPTION)
def _test(warehouse: Warehouse, args: Namespace) -> bool:
    """Run the data tests and store their failures; fails if any test does."""
    return _show_report(
        run_checks(warehouse, args.models or build.get_models_in_layers(*args.layers)),
        args,
    )


@_command("screen")
def _screen(warehouse: Warehouse, args: Namespace) -> None:
    """Split the staged observations into a clean table and a quarantine."""
    print(screening.screen(warehouse))


@_command("audit")
def _audit(warehouse: Warehouse, args: Namespace) -> bool:
    """Test the raw inputs and store the failures; fails if any audit does."""
    results = []
    for audit in audits.AUDITS:
        findings = audit(warehouse)
        print(audit.__doc__)
        _show(findings, args)
        results.append(audits.passed(findings))
    return all(results)


@_command(
    "pipeline",
    _SOURCE_OPTION,
    _option("--stations", "Parquet files of the station list"),
    _KAFKA_OPTION,
)
def _pipeline(warehouse: Warehouse, args: Namespace) -> bool:
    """Backfill, land the waiting messages and build the marts; fails if any ends up empty."""
    source = _read_input(warehouse, SOURCE, args.source)
    if args.stations:
        stations = _read_input(warehouse, "stations_source", args.stations)
    else:
        stations = warehouse.read_or_empty("stations_source")
    messages = args.kafka.stream(warehouse.spark) if args.kafka else None
    return not build.run_pipeline(warehouse, source, stations, messages)


@_command(
    "query",
    _option("name", "one of: %(choices)s", choices=get_all_queries(), metavar="name"),
    _option(
        "--set", "a whole-number or text parameter of the query", **_ASSIGNMENT_SETTINGS
    ),
    _option("--output", "write the whole result to this new folder, as Parquet"),
    _KAFKA_OPTION,
)
def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a named query."""
    query = get_all_queries()[args.name]
    accepted_params = inspect.signature(query).parameters
    params = {
        name: int(value) if value.isdigit() else value for name, value in args.set
    }
    if args.kafka:
        params["end_offsets"] = args.kafka.end_offsets(warehouse.spark)
    if unknown_params := params.keys() - accepted_params.keys():
        raise ValueError(
            f"{args.name} has no parameter {', '.join(sorted(unknown_params))}"
        )
    if "now" in accepted_params:
        params["now"] = warehouse.now
    result = query(warehouse.spark, warehouse, **params)
    if args.output:
        result.write.parquet(args.output, mode="errorifexists")
    else:
        _show(result, args)


@_command(
    "sql",
    _option("text", "a query over the tables and models, by their names"),
    _option("--max-rows", "cut the result here", type=int, default=adhoc.MAX_ROWS),
)
def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run read-only SQL."""
    adhoc.run_sql(warehouse, args.text, args.max_rows).show(
        args.max_rows, truncate=False
    )


@_command("upsert")
def _upsert(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the landed readings into the history by station and day."""
    merged = merges.upsert_observations(
        _stored(warehouse, HISTORY), warehouse.read(LANDED)
    )
    _show(merged.groupBy("merge_action").count(), args)


@_command(
    "refresh",
    _option("--landed-before", "leave later rows", type=datetime.fromisoformat),
)
def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Bring every stored model up to date with the newly landed rows."""
    _show(
        build.refresh_models(warehouse, args.landed_before)
        .groupBy("merge_action")
        .count(),
        args,
    )


@_command("merge-stations", _SOURCE_OPTION)
def _merge_stations(warehouse: Warehouse, args: Namespace) -> None:
    """Merge dumps of the station list into the station history."""
    snapshots = _read_input(warehouse, "station_snapshots", args.source)
    merges.merge_station_dumps(warehouse.table("station_history"), snapshots)


@_command("retention")
def _retention(warehouse: Warehouse, args: Namespace) -> None:
    """Expire old landed rows and dead letters, and compact both tables."""
    _show(
        maintenance.apply_retention(warehouse).orderBy("table_name", "partition_name"),
        args,
    )


@_command(
    "reclaim", _option("capacity", "bytes that the landing table may take", type=int)
)
def _reclaim(warehouse: Warehouse, args: Namespace) -> None:
    """Clean the landing table, then drop its oldest years until a fifth of the room is free."""
    _show(
        maintenance.reclaim_space(
            _stored(warehouse, LANDED), warehouse.now, args.capacity
        ),
        args,
    )


@_command("redrive")
def _redrive(warehouse: Warehouse, args: Namespace) -> None:
    """Land the dead letters that can be repaired."""
    tables = _stored(warehouse, "dead_letters"), _stored(warehouse, LANDED)
    _show(redrive.redrive(*tables, warehouse.now).groupBy("outcome").count(), args)


@_command("compact", _TABLE_OPTION)
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a table's small files."""
    _show(
        maintenance.compact(_stored(warehouse, args.table)).orderBy("partition"), args
    )


@_command(
    "drop-partition", _TABLE_OPTION, _option("year", "the year to drop", type=int)
)
def _drop_partition(warehouse: Warehouse, args: Namespace) -> None:
    """Drop one year of a table."""
    maintenance.drop_year(_stored(warehouse, args.table), args.year)


@_command("tables")
def _tables(warehouse: Warehouse, args: Namespace) -> None:
    """List the stored tables with their rows and bytes."""
    if stored_tables := warehouse.stored_tables():
        _show(storage.table_inventory(warehouse, stored_tables), args)


@_command(
    "backup",
    _BACKUPS_OPTION,
    _SNAPSHOT_OPTION,
    _TABLES_OPTION,
    _option("--since", "only changes since this one"),
)
def _backup(warehouse: Warehouse, args: Namespace) -> None:
    """Copy the stored tables to a new snapshot."""
    BackupStore(warehouse.spark, args.backups).create(
        args.snapshot, warehouse, args.tables, args.since
    )


@_command("snapshots", _BACKUPS_OPTION)
def _snapshots(warehouse: Warehouse, args: Namespace) -> None:
    """List the snapshots that can be restored."""
    _show(BackupStore(warehouse.spark, args.backups).snapshots(), args)


@_command("restore", _BACKUPS_OPTION, _SNAPSHOT_OPTION, _TABLES_OPTION)
def _restore(warehouse: Warehouse, args: Namespace) -> None:
    """Replace tables by those of a snapshot, and verify their row counts."""
    print(
        BackupStore(warehouse.spark, args.backups).restore(
            args.snapshot, warehouse, args.tables
        )
    )


def _read_input(warehouse: Warehouse, name: str, path: str | None) -> DataFrame:
    if not path:
        return warehouse.read(name)
    if name == SOURCE:
        return read_source_observations(warehouse.spark, path)
    return read_files(warehouse.spark, path, TABLES[name].schema)


def _stored(warehouse: Warehouse, name: str) -> Table:
    table = warehouse.table(name)
    if not table.exists():
        raise FileNotFoundError(f"there is no stored table {name} in {warehouse.root}")
    return table


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.show, truncate=False)


def _show_report(report: QualityReport, args: Namespace) -> bool:
    _show(report.outcomes.orderBy("passed", "model", "check_name", "column_name"), args)
    return report.passed


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--base", help="folder to read the raw tables from that it lacks"
    )
    parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the run's clock, in UTC"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf", help="a Spark setting that replaces a default", **_ASSIGNMENT_SETTINGS
    )
    parser.add_argument(
        "--show", type=int, default=500, help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, settings in options:
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    spark = spark or build_session(args.master, dict(args.conf))
    base = Warehouse(spark, args.base, args.now) if args.base else None
    try:
        succeeded = args.handler(Warehouse(spark, args.warehouse, args.now, base), args)
    except _USER_ERRORS as error:
        print(f"skyledger: {error}", file=sys.stderr)
        return 2
    return 1 if succeeded is False else 0
