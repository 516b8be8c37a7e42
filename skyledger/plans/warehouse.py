"""A warehouse of named tables under one root folder."""

from collections.abc import Collection
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import wall_clock
from skyledger.ingest.normalize import of_years, read_source_observations, year_range
from skyledger.plans.registry import HISTORY, NAMESPACES, OPS_TABLE, SOURCE, TABLES
from skyledger.sources.files import read_files, stream_files
from skyledger.sources.folders import Folder, get_shared_folder
from skyledger.sources.tables import Table


class Warehouse:
    """Resolves table names to stored tables, derived models or source files.

    A name is resolved in this order:

    1. the stored table ``<root>/<namespace>/<name>``;
    2. for a model, the result of computing it from its upstream tables, as of ``now``;
    3. the read-only ``base`` warehouse;
    4. the source Parquet file or folder ``<root>/<name>.parquet``.

    The same query therefore runs on materialized marts and on a plain folder of source files.
    Passing another warehouse as ``root`` gives access to the same tables with a separate ``now``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Self,
        now: datetime | None = None,
        base: Self | None = None,
    ) -> None:
        if isinstance(root, Warehouse):
            root, base = root.root, base or root.base
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self.now = now or wall_clock()
        self.base = base

    @classmethod
    def sandbox(
        cls, spark: SparkSession, folder: str | Self, now: datetime | None = None
    ) -> Self:
        """Create a warehouse that reads from ``folder`` and writes to an isolated location.

        The sandbox is kept in the cluster's shared folder for the lifetime of the application.
        """
        root = get_shared_folder(spark).application_child("sandbox")
        return cls(spark, root.path, now, base=cls(spark, folder, now))

    def table(self, name: str, *, custom_mart: bool = False) -> Table:
        """Return a handle to the stored table ``name``, which need not exist yet.

        An unregistered name is treated as a report, unless ``custom_mart`` is set or a mart with
        that name already exists.
        """
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name")
        spec = TABLES.get(name, OPS_TABLE)
        namespace = spec.namespace
        if name not in TABLES and (
            custom_mart or self._folder.contains(f"marts/{name}")
        ):
            namespace = "marts"
        return Table(
            self.spark, f"{self.root}/{namespace}/{name}", spec.layout, spec.followed
        )

    def find_stored(self, name: str) -> Table | None:
        """Return the stored table ``name``, falling back to the base, or ``None`` if not found."""
        table = self.table(name)
        if table.exists():
            return table
        return self.base.find_stored(name) if self.base else None

    def stored_tables(self) -> dict[str, str]:
        """Map the name of every stored table to its namespace."""
        return {
            name: namespace
            for namespace in NAMESPACES
            for name in sorted(self._folder.names(namespace))
            if name.isidentifier() and self.table(name).exists()
        }

    def read(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        """Read a table or model.

        If each row belongs to a single year, the ``years`` filter is pushed down to the underlying
        partitions or source files, so other years are not scanned.
        """
        table = self.table(name)
        spec = TABLES.get(name, OPS_TABLE)
        if table.exists():
            if years is None:
                return table.read()
            return of_years(table.scan(), years).select(
                *table.definition().schema.names
            )
        if self.base and (spec.schema or not spec.derive):
            return self.base.read(name, years)
        if spec.derive:
            return self.derive(name, years)
        if name == SOURCE:
            df = read_source_observations(self.spark, self.data_path(name))
        else:
            df = read_files(self.spark, self.data_path(name), spec.schema)
        return df if years is None else of_years(df, years)

    def read_history(self, years: Collection[int] = ()) -> DataFrame:
        """Read the history from ``min(years)`` through ``max(years)``, or all of it by default."""
        return self.read(HISTORY, year_range(min(years), max(years)) if years else None)

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a raw table, or return an empty DataFrame if no table or source file exists."""
        try:
            return self.read(name)
        except FileNotFoundError:
            return self.spark.createDataFrame([], TABLES[name].schema)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an append-only table as a streaming DataFrame."""
        table = self.table(name)
        if table.exists():
            return table.stream(files_per_batch)
        if self.base:
            return self.base.stream(name, files_per_batch)
        return stream_files(
            self.spark, self.data_path(name), TABLES[name].schema, files_per_batch
        )

    def derive(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        """Recompute a model, even if materialized, optionally filtering its inputs to ``years``."""

        def read_upstream(
            source: str, required_years: Collection[int] | None = None
        ) -> DataFrame:
            return self.read(source, intersect_year_filters(years, required_years))

        return TABLES[name].derive(read_upstream, self.now)

    def store(self, name: str, rows: DataFrame, *, shuffle: bool = True) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and read it back."""
        table = self.table(name)
        table.overwrite(rows, shuffle=shuffle)
        return table.read()

    def ensure_stored(self, name: str) -> Table:
        """Return this warehouse's own table, copying it from the base or source files if absent."""
        table = self.table(name)
        if not table.exists():
            self.copy_into(name, table)
        return table

    def copy_into(self, name: str, target: Table) -> None:
        """Overwrite ``target`` with the table ``name``, including its definition if stored."""
        if source_table := self.find_stored(name):
            target.copy_from(source_table)
        else:
            target.overwrite(self.read(name))

    def data_path(self, name: str) -> str:
        """Return the path to the Parquet files of a stored or source table."""
        table = self.table(name)
        if table.exists():
            return table.data_path
        if self.base:
            return self.base.data_path(name)
        file_name = f"{name}.parquet"
        if not TABLES.get(name, OPS_TABLE).schema or not self._folder.contains(
            file_name
        ):
            raise FileNotFoundError(f"there is no table {name} in {self.root}")
        return f"{self.root}/{file_name}"

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for ``stream_name``."""
        return f"{self.root}/checkpoints/{stream_name}"


# The root path or warehouse from which a named query reads its tables.
Location = str | Warehouse


def intersect_year_filters(*filters: Collection[int] | None) -> set[int] | None:
    """Return the intersection of the year filters, where ``None`` allows every year."""
    year_sets = [set(years) for years in filters if years is not None]
    return set.intersection(*year_sets) if year_sets else None
