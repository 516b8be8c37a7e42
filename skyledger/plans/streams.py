"""Streaming jobs wired to a warehouse's source and sink tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import wall_clock
from skyledger.plans.registry import LANDED, MESSAGES
from skyledger.plans.warehouse import Warehouse
from skyledger.streaming.aggregates import start_station_years, start_throughput
from skyledger.streaming.alerts import start_alerts
from skyledger.streaming.deadlines import DeadlineMonitor
from skyledger.streaming.deduplication import start_deduplication
from skyledger.streaming.landing import start_landing
from skyledger.streaming.runs import StreamRunner, await_all

STREAMS = (
    "landing",
    "deduplication",
    "throughput",
    "alerts",
    "station_years",
    "deadlines",
)


def start_stream(
    warehouse: Warehouse,
    name: str,
    *,
    messages: DataFrame | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    remember_for: str | None = None,
) -> list[StreamingQuery]:
    """Start the stream ``name`` from its checkpoint in the warehouse.

    If ``every`` sets a trigger interval, such as ``"10 seconds"``, the stream runs on wall-clock
    time until stopped. Otherwise it processes the available data as of the warehouse's ``now`` and
    terminates. ``messages`` is a streaming DataFrame that overrides the stored message log.
    ``remember_for`` applies only to deduplication.
    """
    clock = wall_clock if every else lambda: warehouse.now
    runner = StreamRunner(warehouse.checkpoint_path(name), every, clock)
    table = warehouse.table

    def read_stream(source: str) -> DataFrame:
        if source == MESSAGES and messages is not None:
            return messages
        return warehouse.stream(source, files_per_batch)

    def get_counting_runner(source: str) -> StreamRunner:
        source_table = warehouse.find_stored(source)
        return runner.counting(source_table) if source_table else runner

    match name:
        case "landing":
            return [
                start_landing(
                    read_stream(MESSAGES), table(LANDED), table("dead_letters"), runner
                )
            ]
        case "deduplication":
            unique = table("unique_messages")
            unkeyed = table("unkeyed_messages")
            return start_deduplication(
                read_stream(MESSAGES), unique, unkeyed, runner, remember_for
            )
        case "throughput":
            counting_runner = (
                get_counting_runner(MESSAGES) if messages is None else runner
            )
            return [
                start_throughput(
                    read_stream(MESSAGES), table("message_throughput"), counting_runner
                )
            ]
        case "alerts":
            countries = warehouse.read("countries")
            return [
                start_alerts(
                    read_stream(MESSAGES), countries, table("extreme_alerts"), runner
                )
            ]
        case "station_years":
            counting_runner = get_counting_runner(LANDED)
            return [
                start_station_years(
                    read_stream(LANDED), table("live_station_yearly"), counting_runner
                )
            ]
        case "deadlines":
            pending = table("open_deadlines")
            missed = table("missed_deadlines")
            monitor = DeadlineMonitor(
                lambda: warehouse.read(LANDED), pending, missed, runner
            )
            return [monitor.start(read_stream("delivery_reports"), read_stream(LANDED))]
    raise ValueError(f"unknown stream {name}; there are {', '.join(STREAMS)}")


def run_stream(warehouse: Warehouse, name: str, **options) -> None:
    """Call :func:`start_stream` and block until the stream terminates."""
    await_all(start_stream(warehouse, name, **options))
