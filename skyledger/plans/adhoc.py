"""Ad hoc SQL queries against the warehouse."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import suppress
from datetime import date
from typing import Any

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.registry import NAMESPACES, TABLES
from skyledger.plans.warehouse import Warehouse, intersect_year_filters
from skyledger.sources.tables import Table

MAX_ROWS = 10_000

# Plan nodes that let a query run a shell command or call a Java method.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"org\.apache\.spark\.sql\.catalyst\.[\w.]+'
    r'\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)

# Match string literals and comments first so that table names inside them are skipped.
_QUALIFIED_NAME = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
    rf"|(?<![\w.`])(`?)(?P<layer>{'|'.join(NAMESPACES)})\1\s*\.\s*(`?)(?P<table>\w+)\3",
    re.IGNORECASE | re.DOTALL,
)

# Matches a possible CTE name: an identifier followed by a column list or a query.
_DEFINED_NAME = re.compile(r"\b(\w+)`?(?:\s|--[^\n]*+|/\*.*?\*/|\bas\b)*+\(", re.DOTALL)


class NotAQueryError(ValueError):
    """Raised when the SQL text is not a single read-only query."""


def run_sql(
    warehouse: Warehouse, sql_text: str, max_rows: int | None = MAX_ROWS
) -> DataFrame:
    """Run a query and return its first ``max_rows`` rows, or all rows if ``None``.

    Table and model names may be qualified with their layer, as in ``marts.extreme_events``.
    Filters on ``obs_date`` prune the year partitions of stored tables.

    Statements that modify data or settings, and queries that run scripts or Java methods, are
    rejected. This does not restrict users to the warehouse, since Spark SQL can read any path the
    session has access to.
    """
    layers = {name: spec.namespace for name, spec in TABLES.items()} | _stored_layers(
        warehouse
    )
    # A qualified name refers to the warehouse table, even if a CTE has the same name.
    shadowed_tables = layers.keys() & set(_DEFINED_NAME.findall(sql_text.lower()))
    aliases = {name: f"_{layers[name]}_{name}" for name in shadowed_tables}

    def resolve_qualified_name(match: re.Match) -> str:
        is_known_table = (
            match["table"]
            and layers.get(match["table"].lower()) == match["layer"].lower()
        )
        return (
            aliases.get(match["table"].lower(), match["table"])
            if is_known_table
            else match[0]
        )

    sql_text = _QUALIFIED_NAME.sub(resolve_qualified_name, sql_text)
    # File listing is slow for large tables, so only open those whose names appear in the query.
    referenced_tables = sorted(
        layers.keys() & set(re.findall(r"\w+", sql_text.lower()))
    )
    result_df = _plan_query(warehouse, sql_text, referenced_tables, aliases)
    if _CODE_EXECUTION_PATTERN.search(
        result_df._jdf.queryExecution().analyzed().toJSON()
    ):
        raise NotAQueryError("a query may not run scripts or call Java methods")
    if years := _get_required_years(warehouse, result_df):
        result_df = _plan_query(
            _YearFilteredWarehouse(warehouse, years),
            sql_text,
            referenced_tables,
            aliases,
        )
    return result_df if max_rows is None else result_df.limit(max_rows)


class _YearFilteredWarehouse(Warehouse):
    """A warehouse that applies per-table year filters on read."""

    def __init__(self, base: Warehouse, years: Mapping[str, Collection[int]]) -> None:
        super().__init__(base.spark, base, base.now)
        self._years = years

    def read(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        return super().read(name, intersect_year_filters(years, self._years.get(name)))


def _stored_layers(warehouse: Warehouse | None) -> dict[str, str]:
    return (
        _stored_layers(warehouse.base) | warehouse.stored_tables() if warehouse else {}
    )


def _plan_query(
    warehouse: Warehouse,
    sql_text: str,
    table_names: Collection[str],
    aliases: Mapping[str, str],
) -> DataFrame:
    tables = {}
    for name in table_names:
        # The name may just be an alias. If not, Spark reports the missing table.
        with suppress(FileNotFoundError):
            tables[name] = tables[aliases.get(name, name)] = warehouse.read(name)
    # Spark's grammar only allows queries in parentheses, so any other statement fails to parse.
    query = f"(\n{sql_text.strip().rstrip(';')}\n)"
    if tables:
        # CTE names are scoped to this query, so users sharing a session do not conflict.
        ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
        query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
    try:
        return warehouse.spark.sql(query, **tables)
    except ParseException as error:
        raise NotAQueryError(
            f"only a single, well-formed query can be run: {error}"
        ) from None


def _get_required_years(warehouse: Warehouse, df: DataFrame) -> dict[str, set[int]]:
    """Return the years a query needs from each year-partitioned table that can be pruned.

    Spark pushes date filters down to the scans, but does not know that the partitions are derived
    from the date.
    """
    filters_by_table = defaultdict(list)
    for path, condition in _extract_date_filters(
        df._jdf.queryExecution().optimizedPlan()
    ):
        filters_by_table[path.removesuffix("/data").rpartition("/")[2]].append(
            condition
        )

    required_years = {}
    for name in filters_by_table.keys() & TABLES.keys():
        table = warehouse.find_stored(name) if all(filters_by_table[name]) else None
        if table and table.definition().layout.partition_value == "year(obs_date)":
            # Skip pruning if the predicate cannot be evaluated on its own.
            with suppress(PySparkException, ValueError):
                required_years[name] = _get_matching_years(
                    table, " OR ".join(filters_by_table[name])
                )
    return required_years


def _extract_date_filters(
    node: Any, condition: Any = None
) -> Iterator[tuple[str, str]]:
    """Yield each scan's root path and, as SQL, its predicates that reference only ``obs_date``."""
    if node.nodeName() == "LogicalRelation":
        date_predicates = _extract_date_predicates(condition) if condition else ()
        yield node.relation().location().rootPaths().head().toString(), " AND ".join(
            date_predicates
        )
    for child in _iter_scala_collection(node.children()):
        yield from _extract_date_filters(
            child, node.condition() if node.nodeName() == "Filter" else None
        )
    for subquery in _iter_scala_collection(node.subqueries()):
        yield from _extract_date_filters(subquery)


def _extract_date_predicates(condition: Any) -> Iterator[str]:
    columns = {
        column.name() for column in _iter_scala_collection(condition.references())
    }
    if condition.nodeName() == "And":
        for operand in _iter_scala_collection(condition.children()):
            yield from _extract_date_predicates(operand)
    elif columns == {"obs_date"} and condition.deterministic():
        yield re.sub(r"(?:\w+\.)+obs_date\b", "obs_date", condition.sql())


def _iter_scala_collection(collection: Any) -> Iterator[Any]:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def _get_matching_years(table: Table, condition: str) -> set[int]:
    """Return the years in the table's range where any date satisfies the ``obs_date`` predicate."""
    stored_years = table.partitions()
    days = F.sequence(
        F.lit(date(min(stored_years), 1, 1)), F.lit(date(max(stored_years), 12, 31))
    )
    calendar_df = table.spark.range(1, numPartitions=1).select(
        F.explode(days).alias("obs_date")
    )
    return set(
        calendar_df.filter(condition).agg(F.collect_set(F.year("obs_date"))).first()[0]
    )
