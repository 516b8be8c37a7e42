"""Partitioned Parquet tables, written only through Spark's native writer.

A table's folder contains ``data/``, which any Parquet reader can open, and versioned metadata in
``definitions/``. Writes use dynamic partition overwrite, so a failed job leaves the existing rows
in place. Concurrent writers are not supported.
"""

import secrets
from collections.abc import Collection, Iterator, Mapping
from contextlib import nullcontext
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.task_sizes import SPLIT_BYTES, small_tasks
from skyledger.sources.files import read_files, stream_files
from skyledger.sources.folders import Folder
from skyledger.sources.layout import TableDefinition, Layout, SchemaChangeError

COMPRESSION = "zstd"

_DATA_DIR = "data"
_DEFINITIONS_DIR = "definitions"
_REWRITE_DIR = "rewrite"
_PENDING_FILE = "pending.json"
_CLEARED_FILE = "cleared.json"
_APPLIED_FILE = "applied.json"
_STAGING_DIR = "rows"
_GENERATIONS_DIR = "generations"


class Table:
    """A Parquet table at ``path``.

    ``layout`` only applies at creation; afterwards the stored definition takes precedence.
    Set ``followed`` on a table used as a streaming source to track its :meth:`generation`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        followed: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.data_path = f"{self.folder.path}/{_DATA_DIR}"
        self._initial_layout = layout or Layout()
        self._followed = followed

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return any(self.folder.names(_DEFINITIONS_DIR))

    def definition(self) -> TableDefinition:
        """Load the table's current schema and layout."""
        latest_file = max(self.folder.names(_DEFINITIONS_DIR), default=None)
        if not latest_file:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return TableDefinition.from_json(
            self.folder.read_json(f"{_DEFINITIONS_DIR}/{latest_file}")
        )

    def create(self, schema: StructType) -> TableDefinition:
        """Create the table if it does not exist, and return its definition."""
        if not self.exists():
            self._claim_folder()
            self._define(TableDefinition(schema.toNullable(), self._initial_layout))
        return self.definition()

    def evolve(self, schema: StructType, defaults: Mapping[str, Any]) -> None:
        """Add columns without rewriting data. Existing rows get the ``defaults`` on read."""
        self._define(self.definition().evolved(schema, defaults))

    def partitions(self) -> list[int]:
        """Return the non-empty partitions."""
        return sorted(self._first_files())

    def files(self) -> dict[int, list[str]]:
        """Return the data file paths of each non-empty partition, relative to ``data_path``."""
        files_by_partition = {
            partition: sorted(files) for partition, files in self._file_listings()
        }
        return {
            partition: files for partition, files in files_by_partition.items() if files
        }

    def generation(self) -> int:
        """Return how many times data files were replaced or deleted. Appends are not counted."""
        return len(list(self.folder.names(_GENERATIONS_DIR)))

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the partitions that ``rows`` would be written to."""
        layout = self.definition().layout
        partitions_df = (
            layout.with_partition(rows).select(layout.partition_column).distinct()
        )
        return sorted(row[0] for row in partitions_df.collect())

    def scan(self) -> DataFrame:
        """Read all rows, including the partition column to allow partition pruning."""
        definition = self.definition()
        return definition.filled(
            read_files(self.spark, self.data_path, definition.stored_schema)
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``partitions``."""
        definition = self.definition()
        rows = self.scan()
        if partitions is not None:
            rows = rows.filter(
                F.col(definition.layout.partition_column).isin(*partitions)
            )
        return rows.select(*definition.schema.names)

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read a subset of the table's :meth:`files`."""
        definition = self.definition()
        if not files:
            return self.spark.createDataFrame([], definition.schema).limit(0)
        reader = self.spark.read.schema(definition.stored_schema).option(
            "basePath", self.data_path
        )
        rows = reader.parquet(*(f"{self.data_path}/{file}" for file in files))
        return definition.filled(rows).select(*definition.schema.names)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream. A new :meth:`generation` redelivers the rewritten rows."""
        definition = self.definition()
        rows = stream_files(
            self.spark, self.data_path, definition.stored_schema, files_per_batch
        )
        return definition.filled(rows).select(*definition.schema.names)

    def append(self, rows: DataFrame, *, shuffle: bool = True) -> None:
        """Append rows. Pass ``shuffle=False`` if they are already clustered by partition."""
        self.recover()
        # Preserve the task boundaries of pre-clustered rows, since the caller may have counted or
        # numbered rows per task.
        with small_tasks(self.spark) if shuffle else nullcontext():
            self._write(self.create(rows.schema), rows, "append", shuffle=shuffle)

    def overwrite(self, rows: DataFrame, *, shuffle: bool = True) -> None:
        """Overwrite the table's data and schema. ``rows`` must not be derived from this table."""
        layout = self.definition().layout if self.exists() else self._initial_layout
        self._become(
            TableDefinition(rows.schema.toNullable(), layout), rows, shuffle=shuffle
        )

    def copy_from(self, source: Self, rows: DataFrame | None = None) -> None:
        """Overwrite this table with the definition of ``source`` and its data, or ``rows`` if given.

        No shuffle is performed, so ``rows`` should already be clustered by the source's partitions.
        """
        definition = source.definition()
        if self.exists() and self.definition().layout != definition.layout:
            raise SchemaChangeError(
                f"{self.folder.path} has another layout than the table to copy"
            )
        self._become(definition, source.read() if rows is None else rows, shuffle=False)

    def replace_partitions(self, rows: DataFrame, partitions: Collection[int]) -> None:
        """Overwrite ``partitions`` with ``rows``, which must not be derived from this table."""
        self.recover()
        self._replace(self.create(rows.schema), rows, partitions)

    def clear_partitions(self, partitions: Collection[int]) -> None:
        """Truncate ``partitions``, leaving all other partitions unchanged."""
        layout = self.definition().layout
        self.recover()
        self._discard(layout, partitions)

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[int],
        file_counts: Mapping[int, int] | None = None,
        *,
        shuffle: bool = True,
    ) -> None:
        """Replace ``partitions`` with rows derived from them, optionally capping their file counts.

        Spark swaps partitions one at a time, so an interruption could lose the only copy of some
        rows. The new files are therefore written once to a staging folder in their final layout,
        then moved into place. :meth:`recover` completes an interrupted move; call it before reading
        the existing rows.
        """
        with self.folder.working_child(_REWRITE_DIR) as rewrite_dir, small_tasks(
            self.spark
        ):
            staging_path = f"{rewrite_dir.path}/{_STAGING_DIR}"
            layout_options = {"shuffle": shuffle, "file_counts": file_counts}
            self._write(
                self.definition(), rows, "append", staging_path, **layout_options
            )
            rewrite_dir.write_json(_PENDING_FILE, {"partitions": list(partitions)})
            self._apply(rewrite_dir)

    def recover(self) -> None:
        """Complete any interrupted rewrite."""
        for name in self.unfinished_rewrites():
            self._apply(self.folder.child(name))

    def unfinished_rewrites(self) -> list[str]:
        """List the folders of running or interrupted rewrites. If any exist, rows may be missing."""
        rewrites = (
            name for name in self.folder.names() if name.startswith(_REWRITE_DIR)
        )
        return [
            name for name in rewrites if self.folder.contains(f"{name}/{_PENDING_FILE}")
        ]

    def _claim_folder(self) -> None:
        if not self.folder.contains(_DEFINITIONS_DIR) and any(self.folder.names()):
            raise FileExistsError(
                f"{self.folder.path} holds files that are not a table"
            )
        self.folder.make_child(_DEFINITIONS_DIR)
        self.folder.make_child(_DATA_DIR)

    def _define(self, definition: TableDefinition) -> None:
        version = len(list(self.folder.names(_DEFINITIONS_DIR)))
        if not version or definition != self.definition():
            self.folder.write_json(
                f"{_DEFINITIONS_DIR}/{version + 1:05d}.json", definition.to_json()
            )

    def _file_listings(self) -> Iterator[tuple[int, Iterator[str]]]:
        for name in self.folder.names(_DATA_DIR):
            files = self.folder.names(f"{_DATA_DIR}/{name}")
            yield int(name.rpartition("=")[2]), (f"{name}/{file}" for file in files)

    def _first_files(self) -> dict[int, str]:
        """Return the relative path of one data file per non-empty partition."""
        first_files = (
            (partition, next(files, None)) for partition, files in self._file_listings()
        )
        return {
            partition: f"{_DATA_DIR}/{file}" for partition, file in first_files if file
        }

    def _apply(self, rewrite_dir: Folder) -> None:
        if not rewrite_dir.contains(_CLEARED_FILE):
            self._discard(
                self.definition().layout,
                rewrite_dir.read_json(_PENDING_FILE)["partitions"],
            )
            rewrite_dir.write_json(_CLEARED_FILE, {})
        staging_path = f"{rewrite_dir.path.rpartition('/')[2]}/{_STAGING_DIR}"
        for name in self.folder.names(staging_path):
            self.folder.make_child(f"{_DATA_DIR}/{name}")
            for file in self.folder.names(f"{staging_path}/{name}"):
                self.folder.rename(
                    f"{staging_path}/{name}/{file}", f"{_DATA_DIR}/{name}/{file}"
                )
        rewrite_dir.rename(_PENDING_FILE, _APPLIED_FILE)

    def _become(
        self, definition: TableDefinition, rows: DataFrame, **layout_options: Any
    ) -> None:
        self._claim_folder()
        self.recover()
        self._replace(definition, rows, self.partitions(), **layout_options)
        # Write the definition last so that a failed initial build does not look like an empty table.
        self._define(definition)

    def _replace(
        self,
        definition: TableDefinition,
        rows: DataFrame,
        partitions: Collection[int],
        **layout_options: Any,
    ) -> None:
        old_files = self._first_files()
        if old_files:
            self._next_generation()
        with small_tasks(self.spark):
            self._write(definition, rows, "overwrite", **layout_options)
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        target_partitions = old_files.keys() & set(partitions)
        stale_partitions = [
            p for p in target_partitions if self.folder.contains(old_files[p])
        ]
        self._discard(definition.layout, stale_partitions)

    def _write(
        self,
        definition: TableDefinition,
        rows: DataFrame,
        mode: str,
        path: str = "",
        **layout_options: Any,
    ) -> None:
        (
            definition.layout.arrange(definition.conform(rows), **layout_options)
            .write.option("partitionOverwriteMode", "dynamic")
            # The default attempt ID would also commit task output left behind by a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            # A row group is the smallest unit of a large file that a task can read.
            .option("parquet.block.size", SPLIT_BYTES)
            .parquet(
                path or self.data_path,
                mode,
                definition.layout.partition_column,
                COMPRESSION,
            )
        )

    def _discard(self, layout: Layout, partitions: Collection[int]) -> None:
        """Truncate partitions in one Spark job by overwriting each with a hidden marker file."""
        column = layout.partition_column
        non_empty_partitions = [
            p for p in partitions if any(self.folder.names(f"{_DATA_DIR}/{column}={p}"))
        ]
        if not non_empty_partitions:
            return
        self._next_generation()
        markers_df = self.spark.range(1, numPartitions=1).select(
            F.lit("").alias("note"),
            F.explode(F.lit(non_empty_partitions)).alias(column),
        )
        (
            markers_df.write.option("partitionOverwriteMode", "dynamic")
            .option("mapreduce.output.basename", "_cleared")
            .save(self.data_path, "text", "overwrite", column)
        )

    def _next_generation(self) -> None:
        if self._followed:
            self.folder.make_child(_GENERATIONS_DIR)
            self.folder.write_json(
                f"{_GENERATIONS_DIR}/{self.generation() + 1:05d}.json", {}
            )
