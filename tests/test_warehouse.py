"""Tests for warehouse builds, queries and their physical plans."""

import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.classic.dataframe import DataFrame

from skyledger.analytics import queries as analytics
from skyledger.analytics import sql as analytics_sql
from skyledger.catalog import get_all_queries
from skyledger.plans import sql
from skyledger.plans import warehouse as warehouse_module
from skyledger.plans.adhoc import NotAQueryError, run_sql
from skyledger.plans.build import (
    build_models,
    create_raw_tables,
    model_row_counts,
    get_models_in_layers,
    run_pipeline,
)
from skyledger.plans.registry import HISTORY, LANDED
from skyledger.plans.warehouse import Warehouse
from skyledger.schemas import STATION_DAY
from skyledger.sources.tables import Table
from tests.support.compare import (
    assert_matches_sql,
    data_files,
    get_executed_plan,
    settings,
)
from tests.support.faults import stopping
from tests.support.rows import NOW, make_large_history, write_dataset


@pytest.fixture(scope="module")
def built(spark, sample):
    warehouse = Warehouse.sandbox(spark, sample, NOW)
    for name in (HISTORY, LANDED, "stations"):
        warehouse.ensure_stored(name)
    build_models(warehouse)
    return warehouse


def count_shuffles(plan):
    return len(re.findall(r"(?<!Reused)(?<!Broadcast)Exchange", plan))


def test_rebuild_overwrites_tables(built, sample):
    build_models(built)
    assert_matches_sql(model_row_counts(built), sample, sql.BUILD_WAREHOUSE)


def test_enriching_stored_tables_writes_sorted_files_without_shuffle(built):
    with patch.object(DataFrame, "hint", side_effect=AssertionError("shuffled")):
        build_models(built, ["enrich_observations"])
    for file in data_files(built.table("enrich_observations")):
        rows = pq.ParquetFile(file).read(list(STATION_DAY))
        assert rows == rows.sort_by([(column, "ascending") for column in STATION_DAY])


def test_layers_can_be_built_independently(spark, sample):
    warehouse = Warehouse.sandbox(spark, sample, NOW)
    build_models(warehouse, get_models_in_layers("staging"))
    assert not warehouse.stored_tables()
    assert spark.catalog.tableExists("stage_stations")
    build_models(warehouse, get_models_in_layers("marts"))
    assert set(warehouse.stored_tables()) == set(get_models_in_layers("marts"))


def test_named_queries_read_materialized_marts(spark, built, sample):
    result_df = analytics.warmest_years(spark, built.root)
    assert all(
        "/marts/global_temperature_yearly/" in file for file in result_df.inputFiles()
    )
    assert_matches_sql(result_df, sample, analytics_sql.WARMEST_YEARS)


def test_interrupted_pipeline_completes_on_rerun(spark, sample):
    warehouse = Warehouse.sandbox(spark, sample, NOW)
    source_df = warehouse.read("observations_source")
    with stopping(Table, "append", after=True):
        run_pipeline(warehouse, source_df)

    issues = run_pipeline(warehouse, source_df)

    assert not [issue for issue in issues if "missing" in issue]
    mart_df = warehouse.read("global_temperature_yearly").drop("updated_at")
    assert_matches_sql(mart_df, sample, sql.SOURCE_TO_MARTS)


def test_pipeline_without_data_reports_empty_tables(spark, tmp_path):
    warehouse = Warehouse.sandbox(spark, write_dataset(tmp_path), NOW)
    issues = run_pipeline(warehouse, warehouse.read("observations_source"))
    # ingestion_metrics has one row per source even when there is no data.
    empty_tables = [
        HISTORY,
        *(
            name
            for name in get_models_in_layers("marts")
            if name != "ingestion_metrics"
        ),
    ]
    assert issues == [f"{name} is empty" for name in empty_tables]


def test_sandbox_does_not_modify_source_directory(spark, built):
    files_before = set(Path(built.root).rglob("*"))
    get_all_queries()["drop_partition"](spark, built.root)
    assert set(Path(built.root).rglob("*")) == files_before


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in get_all_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_empty_root_path_is_rejected(spark):
    with pytest.raises(ValueError, match="needs a path"):
        Warehouse(spark, "")


def test_path_traversal_in_table_name_is_rejected(warehouse):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.table("../../elsewhere")


def test_sql_queries_all_layers_and_applies_row_limit(built):
    query = """
        WITH raw AS (SELECT DISTINCT year(obs_date) AS year FROM observations_all)
        SELECT DISTINCT year
        FROM raw JOIN STATION_YEARLY USING (year) JOIN global_temperature_yearly USING (year)
        WHERE station_id IN (SELECT station_id FROM stage_stations) -- not station_history
        ORDER BY year DESC;
    """
    years = [row.year for row in run_sql(built, query).collect()]
    assert len(years) > 3
    assert [row.year for row in run_sql(built, query, 3).collect()] == sorted(years)[
        :-4:-1
    ]


def test_sql_resolves_layer_qualified_names_and_preserves_string_literals(built):
    query = (
        "SELECT 'raw.stations' FROM Staging.station_yearly, `marts`.`ingestion_metrics`"
    )
    assert run_sql(built, query).first()[0] == "raw.stations"
    with pytest.raises(AnalysisException):
        run_sql(built, "SELECT * FROM marts.station_yearly")


def test_layer_qualified_name_is_not_shadowed_by_cte(spark, sample):
    warehouse = Warehouse(spark, sample, NOW)
    query = f"""
        WITH {HISTORY} AS (SELECT * FROM raw.{HISTORY} LIMIT 1)
        SELECT (SELECT count(*) FROM {HISTORY}), (SELECT count(*) FROM raw.{HISTORY})
    """
    assert tuple(run_sql(warehouse, query).first()) == (
        1,
        warehouse.read(HISTORY).count(),
    )


@pytest.mark.parametrize(
    ("condition", "years_read"),
    [
        ("obs_date BETWEEN DATE '1985-03-01' AND DATE '1986-01-01'", {1985, 1986}),
        ("year(obs_date) IN (1955, 2005) AND temp_max > 0", {1955, 2005}),
        ("obs_date = DATE '1985-03-01' OR temp_max > 300", None),
        (
            f"year(obs_date) = 1985 AND temp_max > (SELECT avg(temp_max) FROM {HISTORY})",
            None,
        ),
    ],
)
def test_sql_date_filters_prune_year_partitions(built, sample, condition, years_read):
    query = f"SELECT count(*) AS row_count FROM {HISTORY} WHERE {condition}"
    with patch.object(
        warehouse_module, "of_years", wraps=warehouse_module.of_years
    ) as spy:
        assert_matches_sql(run_sql(built, query), sample, query)
    assert (spy.call_args and spy.call_args.args[1]) == years_read


def test_sql_preserves_braces_and_does_not_leak_temp_views(spark, built):
    views_before = spark.catalog.listTables()
    assert run_sql(built, "SELECT '{a}'").first()[0] == "{a}"
    assert run_sql(built, "SELECT '{a}' FROM station_yearly").first()[0] == "{a}"
    assert spark.catalog.listTables() == views_before


@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW station_yearly",
        "INSERT INTO station_yearly SELECT * FROM station_yearly",
        "WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{path}' USING parquet SELECT * FROM t",
        "FROM station_yearly INSERT OVERWRITE DIRECTORY '{path}' USING parquet SELECT year",
        "CREATE TABLE copy USING parquet LOCATION '{path}' AS SELECT 1",
        "SELECT 1); DROP VIEW station_yearly; (SELECT 1",
        "EXECUTE IMMEDIATE 'DROP VIEW station_yearly'",
        "BEGIN DROP VIEW station_yearly; END",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT TRANSFORM(id) USING 'touch {path}' AS (x) FROM range(1)",
        "SELECT (SELECT max(x) FROM (SELECT TRANSFORM(1) USING 'touch {path}' AS (x)))",
        "SELECT year, reflect('java.lang.System', 'gc') FROM station_yearly",
        "SELECT try_reflect('java.lang.System', 'gc')",
        "WITH t AS (SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'gc')) TABLE t",
    ],
)
def test_sql_with_side_effects_is_rejected(built, tmp_path, text):
    with pytest.raises(NotAQueryError):
        run_sql(built, text.format(path=tmp_path / "written"))
    assert not (tmp_path / "written").exists()


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("stage_observations", 0),
        ("decode_messages", 0),
        ("highest_temperatures", 0),
        ("hottest_in_country", 1),
        ("sql_over_views", 1),
        ("deduplicate_observations", 1),
        ("missing_value_bias", 1),
        ("hottest_stations", 2),
        ("message_completeness", 2),
        ("heat_waves", 2),
        ("temperature_anomalies", 2),
    ],
)
def test_plans_limit_shuffles_and_avoid_python_udfs_and_cross_joins(
    spark, sample, name, most_shuffles
):
    plan = get_executed_plan(get_all_queries()[name](spark, sample))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    analytics.heat_waves(spark, sample).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("GreaterThanOrEqual(obs_date,1900-01-01)") == 2
    assert (
        plan.count("ReadSchema: struct<station_id:string,obs_date:date,temp_max:int>")
        == 2
    )


def test_filters_do_not_reparse_full_messages(spark, sample, capsys):
    get_all_queries()["decode_messages"](spark, sample).explain("formatted")
    assert capsys.readouterr().out.count("from_json(StructField(_objects") == 1


def test_reading_selected_years_prunes_partitions(built, capsys):
    built.table(HISTORY).read([1985]).explain("formatted")
    assert re.search(r"PartitionFilters: .*year#\d+ = 1985", capsys.readouterr().out)


def test_year_filters_prune_stored_table_partitions(spark, built, sample, capsys):
    raw_only = Warehouse.sandbox(spark, built, NOW)
    date_filter_sql = "SELECT * FROM stage_observations WHERE obs_date >= '2005-07-01'"
    for df, expected_filter in (
        (built.read("stage_observations"), r"year#\d+ >= 1900"),
        (analytics.decade_comparison(spark, built), r"decade#\d+ >= 1950"),
        (analytics.decade_comparison(spark, raw_only), r"year#\d+ <= 1959"),
        (analytics.warming_map(spark, built), r"year#\d+ >= 2010"),
        (analytics.country_precipitation_series(spark, raw_only), r"year#\d+ >= 1970"),
        (run_sql(built, date_filter_sql), r"year#\d+ >= 2005"),
    ):
        df.explain("formatted")
        assert re.search(
            f"PartitionFilters: .*{expected_filter}", capsys.readouterr().out
        )
    pruned_df = analytics.decade_comparison(spark, built)
    assert_matches_sql(pruned_df, sample, analytics_sql.DECADE_COMPARISON)


def test_year_and_country_filters_are_pushed_down_to_source_files(
    spark, sample, capsys
):
    analytics.decade_comparison(spark, sample).explain("formatted")
    analytics.country_precipitation_series(spark, sample).explain("formatted")
    plans = capsys.readouterr().out
    for predicate in (
        "(obs_date,1959-12-31)",
        "(obs_date,1970-01-01)",
        "StartsWith(station_id,FR)",
    ):
        assert plans.count(predicate) == 2


@pytest.mark.parametrize("name", ["build_warehouse", "quality_report"])
def test_build_and_quality_report_scan_history_at_most_twice(spark, sample, name):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Warehouse.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def instrumented_read(self, table, years=None):
        df = original_read(self, table, years)
        return (
            df.mapInArrow(count_rows, df.schema)
            if table == HISTORY and not self.base
            else df
        )

    with patch.object(Warehouse, "read", instrumented_read):
        get_all_queries()[name](spark, sample).collect()
    assert (
        0
        < rows_read.value
        <= 2 * pq.read_metadata(f"{sample}/{HISTORY}.parquet").num_rows
    )


def test_large_history_is_enriched_by_multiple_tasks_on_single_core(spark, warehouse):
    warehouse.table(HISTORY).append(make_large_history(spark), shuffle=False)
    create_raw_tables(warehouse)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        build_models(warehouse, ["enrich_observations"])
    files = data_files(warehouse.table("enrich_observations"))
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 20_000
    assert max(row_counts) <= 10_000
