"""End-to-end CLI tests that run operator workflows starting from an empty warehouse."""

import shlex
from datetime import date

import pytest

from skyledger.cli import main
from skyledger.plans.registry import HISTORY, LANDED
from tests.support.compare import bag
from tests.support.rows import date_range, observation, snapshot, station, write_dataset


@pytest.fixture
def files(tmp_path):
    days = [*date_range(date(2010, 1, 1), 100), date(2011, 1, 1), date(2012, 1, 1)]
    return write_dataset(
        tmp_path / "delivery",
        observations_source=[
            observation(obs_date=day, temp_max=460, temp_avg=215) for day in days
        ],
        stations_source=[station("AS001")],
        station_snapshots=[
            snapshot("AS001", 2011, name="OLD"),
            snapshot("AS001", 2012),
        ],
    )


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(command_line, status=0, now="2025-01-01"):
        argv = ["--warehouse", warehouse.root, "--now", now, *shlex.split(command_line)]
        assert main(argv, spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_load_stream_build_and_maintenance_commands(run, files, warehouse, tmp_path):
    source_arg = f"--source {files}/observations_source.parquet"
    assert "status: fail" in run("verify", status=1)
    run("init")
    assert "loaded" in run(f"backfill {source_arg}")
    assert "skipped" in run(f"backfill {source_arg}")
    assert "status: warn" in run("verify")
    run(f"load-stations --source {files}/stations_source.parquet")
    run(f"--base {files} merge-stations")
    assert "status: pass" in run("verify")

    assert "sent: 102, rejected: 0" in run(f"publish {source_arg} --dry-run")
    assert not warehouse.table("observation_messages").exists()
    run(f"publish {source_arg} --years 2011")
    run("add-field quality_flag --default unknown")
    run("stream landing")
    run("build")
    assert "|2011|21.5" in run("query warmest_years")
    assert "AS001" in run("query hottest_in_country")
    assert "AS001" not in run("query hottest_in_country --set country_code=PO")
    assert "2011" not in run("query extreme_event_counts --set limit=1")
    assert "station_yearly" not in run("build --models station_records")
    run(f"query heat_waves --output {tmp_path}/waves")
    assert bag(warehouse.spark.read.parquet(f"{tmp_path}/waves"), "day_count") == {
        100: 1
    }

    run("refresh")
    run(f"publish {source_arg} --years 2012")
    run("publish --from-history --max-rows 1")
    run("stream landing --batch-size 1", now="2025-03-01")
    assert "inserted" in run("refresh", now="2025-03-01")
    assert "|103" in run(
        "sql 'SELECT sum(total_observations) FROM global_temperature_yearly'"
    )

    run(f"backup {tmp_path}/backups first --tables {LANDED}")
    assert "first" in run(f"snapshots {tmp_path}/backups")
    run(f"backup {tmp_path}/backups second --since first --tables {LANDED}")
    assert "'clean': 103" in run("screen")
    run("redrive")
    assert "dropped" not in run("reclaim 1000000")
    run("upsert")
    run(f"compact {LANDED}")
    run(f"drop-partition {LANDED} 2012")
    run("retention", now="2025-04-01")
    assert bag(warehouse.read(LANDED), "obs_date") == {date(2010, 1, 1): 1}
    run(f"restore {tmp_path}/backups first")
    assert bag(warehouse.read(LANDED), "quality_flag") == {"unknown": 3}
    assert warehouse.read(HISTORY).count() == 102
    assert "station_history" in run("tables")


def test_pipeline_populates_empty_warehouse_and_failed_checks_exit_nonzero(
    run, files, warehouse
):
    run(f"--base {files} pipeline")
    run("test --layers staging")
    assert "wmo_id" in run(f"--base {files} audit", status=1)
    assert warehouse.read("failures_raw_not_null_stations_source").count() == 1
    stations = warehouse.table("stations")
    stations.append(stations.read())
    assert "unique" in run("test --layers staging", status=1)


def test_queries_and_custom_models_fall_back_to_base_dataset(run, files):
    assert "data_stale" in run(f"--base {files} query alert_status")
    model_cmd = (
        f"--base {files} model listed 'SELECT id, wmo_id FROM raw.stations' --unique id"
    )
    run(model_cmd)
    run(
        f"{model_cmd} --not-null wmo_id --test 'is_empty=SELECT * FROM marts.listed'",
        status=1,
    )
    assert "AS001" in run("sql 'SELECT id FROM marts.listed'")
    assert "AS001" in run("sql 'SELECT id FROM ops.failures_listed_is_empty_rows'")


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("backfill --start-year 2000 --end-year 1999", "after the end year"),
        ("sql 'DROP TABLE stations'", "only a single"),
        ("query row_counts --set limit=1", "no parameter limit"),
        ("sql 'SELECT misspelt FROM stations'", "cannot be resolved"),
        ("model stations 'SELECT 1 AS id'", "own tables"),
        ("compact misspelt", "no stored table"),
        ("restore /nowhere monday", "no complete snapshot"),
    ],
)
def test_invalid_commands_exit_with_error_message(run, files, line, reason):
    assert reason in run(f"--base {files} {line}", status=2)
