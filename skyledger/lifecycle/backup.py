"""Named snapshots of warehouse tables, full or incremental, copied by the executors.

Data files are immutable, so a snapshot's manifest lists them by partition. An incremental snapshot
copies only the files added since its base snapshot, or the whole partition if any of its files
were removed, and records which snapshots are needed to restore each partition.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import as_utc
from skyledger.operators.differences import count_differences
from skyledger.operators.frames import map_concurrently, create_local_frame, union_all
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.folders import Folder
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)

_MANIFEST_FILE = "manifest.json"
_SNAPSHOTS_SCHEMA = (
    "snapshot string, created_at string, since string, table_count int, row_count long"
)


class BackupError(RuntimeError):
    """Raised when a snapshot cannot be created or restored."""


class BackupStore:
    """A folder of snapshots. Each is a separate warehouse, complete once it has a manifest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def create(
        self,
        name: str,
        warehouse: Warehouse,
        tables: Collection[str] = (),
        since: str | None = None,
    ) -> None:
        """Copy ``tables`` (all stored tables by default) and their schemas into a new snapshot.

        If ``since`` names a base snapshot, only later changes are stored. The snapshot is marked
        complete only if its row counts match the source tables.
        """
        folder = self._folder_of(name)
        if folder.contains(_MANIFEST_FILE):
            raise BackupError(f"the snapshot {name} already exists")
        base_partitions = self._manifest(since).get("partitions", {}) if since else {}
        row_counts, partitions = {}, {}

        def back_up_table(table: str) -> None:
            source = warehouse.find_stored(table)
            target = self._table(name, table)
            if source and source.unfinished_rewrites():
                raise BackupError(
                    f"{table} is in the middle of a rewrite; let that finish first"
                )
            if source:
                files = source.files()
                source_df = source.read_files(
                    [
                        file
                        for partition_files in files.values()
                        for file in partition_files
                    ]
                )
                partitions[table], files_to_copy = _diff_partitions(
                    files, base_partitions.get(table, {}), name
                )
                target.copy_from(source, source.read_files(files_to_copy))
            else:
                source_df = warehouse.read(table)
                target.overwrite(source_df)
            row_counts[table] = source_df.count()
            snapshot_row_count = self._assemble(
                name, table, partitions.get(table)
            ).count()
            _verify_row_counts(
                {table: snapshot_row_count},
                {table: row_counts[table]},
                f"in the snapshot {name}",
            )

        map_concurrently(self.spark, back_up_table, tables or warehouse.stored_tables())
        manifest = {"created_at": as_utc(warehouse.now).isoformat(), "since": since}
        manifest |= {"row_counts": row_counts, "partitions": partitions}
        folder.write_json(_MANIFEST_FILE, manifest)
        log.info("snapshot %s holds %s", name, row_counts)

    def snapshots(self) -> DataFrame:
        """List the complete snapshots, oldest first."""
        rows = []
        for name in self.folder.names():
            if self.folder.contains(f"{name}/{_MANIFEST_FILE}"):
                manifest = self._manifest(name)
                counts = manifest["row_counts"]
                totals = len(counts), sum(counts.values())
                rows.append(
                    (name, manifest["created_at"], manifest.get("since"), *totals)
                )
        snapshots_df = create_local_frame(self.spark, rows, _SNAPSHOTS_SCHEMA)
        return snapshots_df.withColumn(
            "created_at", F.to_timestamp("created_at")
        ).orderBy("created_at")

    def open(self, name: str) -> Warehouse:
        """Open a complete snapshot as a warehouse. Incremental snapshots contain only changes."""
        self._manifest(name)
        return Warehouse(self.spark, self._folder_of(name).path)

    def read(self, name: str, table: str) -> DataFrame:
        """Read a table as of the given snapshot."""
        return self._assemble(
            name, table, self._manifest(name).get("partitions", {}).get(table)
        )

    def row_counts(self, name: str) -> dict[str, int]:
        """Return the per-table row counts recorded when the snapshot was created."""
        return self._manifest(name)["row_counts"]

    def restore(
        self, name: str, warehouse: Warehouse, tables: Collection[str] = ()
    ) -> dict[str, int]:
        """Overwrite ``tables`` (default: all in the snapshot) and return verified row counts."""
        manifest_counts = self.row_counts(name)
        if missing_tables := set(tables).difference(manifest_counts):
            raise BackupError(
                f"the snapshot {name} does not hold {', '.join(sorted(missing_tables))}"
            )
        expected_counts = {
            table: manifest_counts[table] for table in tables or manifest_counts
        }

        def restore_table(table: str) -> int:
            warehouse.table(table).copy_from(
                self._table(name, table), self.read(name, table)
            )
            return warehouse.read(table).count()

        # Detect a corrupt snapshot before overwriting any table.
        snapshot_counts = map_concurrently(
            self.spark, lambda table: self.read(name, table).count(), expected_counts
        )
        _verify_row_counts(
            dict(zip(expected_counts, snapshot_counts, strict=True)),
            expected_counts,
            f"in the snapshot {name}",
        )
        restored_counts = dict(
            zip(
                expected_counts,
                map_concurrently(self.spark, restore_table, expected_counts),
                strict=True,
            )
        )
        _verify_row_counts(restored_counts, expected_counts, "after the restore")
        return restored_counts

    def _table(self, name: str, table: str) -> Table:
        return Warehouse(self.spark, self._folder_of(name).path).table(table)

    def _assemble(self, name: str, table: str, partitions: dict | None) -> DataFrame:
        """Union a snapshot's own rows with the partition data inherited from earlier snapshots."""
        snapshot_table = self._table(name, table)
        inherited_partitions = defaultdict(list)
        for partition, entry in (partitions or {}).items():
            for ancestor in set(entry["held_by"]) - {name}:
                inherited_partitions[ancestor].append(int(partition))
        inherited_dfs = (
            self._table(ancestor, table).read(partition_values)
            for ancestor, partition_values in inherited_partitions.items()
        )
        return union_all(
            [
                snapshot_table.read(),
                *map(snapshot_table.definition().conform, inherited_dfs),
            ]
        )

    def _folder_of(self, name: str) -> Folder:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise BackupError(f"{name!r} is not a snapshot name")
        return self.folder.child(name)

    def _manifest(self, name: str) -> dict:
        folder = self._folder_of(name)
        if not folder.contains(_MANIFEST_FILE):
            raise BackupError(
                f"there is no complete snapshot {name} in {self.folder.path}"
            )
        return folder.read_json(_MANIFEST_FILE)


def reconcile(
    original: Warehouse, restored: Warehouse, tables: Collection[str]
) -> DataFrame:
    """Return original, restored and mismatched row counts per table, comparing all columns."""

    def compare_table(name: str) -> tuple:
        return name, *count_differences(original.read(name), restored.read(name))

    schema = "table_name string, original_rows long, rows_restored long, mismatched_rows long"
    return create_local_frame(
        original.spark, map_concurrently(original.spark, compare_table, tables), schema
    )


def _diff_partitions(
    files: dict[int, list[str]], base_partitions: dict, snapshot: str
) -> tuple[dict, list[str]]:
    """Return the manifest entry for each partition and the files that ``snapshot`` must copy."""
    entries, files_to_copy = {}, []
    for partition, current_files in files.items():
        base_entry = base_partitions.get(str(partition))
        if not base_entry or not set(base_entry["files"]).issubset(current_files):
            base_entry = {"files": [], "held_by": []}
        new_files = sorted(set(current_files).difference(base_entry["files"]))
        snapshot_chain = (
            [*base_entry["held_by"], snapshot] if new_files else base_entry["held_by"]
        )
        entries[str(partition)] = {"files": current_files, "held_by": snapshot_chain}
        files_to_copy += new_files
    return entries, files_to_copy


def _verify_row_counts(
    actual: dict[str, int], expected: dict[str, int], context: str
) -> None:
    for name, count in expected.items():
        if actual[name] != count:
            raise BackupError(
                f"{name} has {actual[name]} rows {context}, and should have {count}"
            )
