"""User-defined SQL marts and their data quality checks."""

from collections.abc import Sequence

from skyledger.plans.adhoc import run_sql
from skyledger.plans.registry import TABLES
from skyledger.plans.warehouse import Warehouse
from skyledger.quality.checks import Check
from skyledger.quality.suite import QualityReport, run_model_checks


def build_custom_model(
    warehouse: Warehouse, name: str, sql_text: str, checks: Sequence[Check] = ()
) -> QualityReport:
    """Create or overwrite ``marts.<name>`` with the full query result, then run ``checks`` on it.

    Check failures are reported and stored, but no rows are removed.
    """
    name = name.lower().removeprefix("marts.")
    if name in TABLES or warehouse.stored_tables().get(name, "marts") != "marts":
        raise ValueError(f"{name} is one of the warehouse's own tables")
    warehouse.table(name, custom_mart=True).overwrite(
        run_sql(warehouse, sql_text, max_rows=None)
    )
    return run_model_checks(warehouse, {name: checks}, f"quality_report_{name}")


def sql_check(warehouse: Warehouse, name: str, sql_text: str) -> Check:
    """Create a check from a query that returns failing rows and may reference the model by name."""
    return Check(name, "rows", lambda _: run_sql(warehouse, sql_text, max_rows=None))
