"""Table metadata: schema, partitioning and sort order."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaChangeError(ValueError):
    """Raised when a schema change is incompatible with a table's existing data or readers."""


@dataclass(frozen=True)
class Layout:
    """The partitioning and sort order of a table.

    ``partition_value`` is a SQL expression that computes each row's integer partition value. Small
    tables use the default single partition, so they are overwritten as safely as partitioned ones.
    """

    sort_by: tuple[str, ...] = ()
    partition_column: str = "part"
    partition_value: str = "0"

    @property
    def is_partitioned(self) -> bool:
        """Whether the table can have more than one partition."""
        return not self.partition_value.isdigit()

    def with_partition(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows``, mapping null partition values to -1."""
        partition_expr = F.coalesce(F.expr(self.partition_value), F.lit(-1))
        return rows.withColumn(self.partition_column, partition_expr)

    def arrange(
        self,
        rows: DataFrame,
        *,
        shuffle: bool = True,
        file_counts: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Partition and sort ``rows`` for writing, to improve compression and data skipping.

        By default, Spark rebalances by partition, coalescing small partitions and splitting large
        ones. Pass ``file_counts`` to set the maximum number of files per partition instead.
        """
        rows = self.with_partition(rows)
        if file_counts:
            rows = self._dealt(rows, file_counts)
        elif shuffle:
            rows = self._rebalanced(rows)
        return rows.sortWithinPartitions(self.partition_column, *self.sort_by)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by partition so that :meth:`arrange` needs no further shuffle."""
        return self._rebalanced(self.with_partition(rows)).select(*rows.columns)

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        keys = [self.partition_column] if self.is_partitioned else []
        return rows.hint("rebalance", *keys)

    def _dealt(self, rows: DataFrame, file_counts: Mapping[int, int]) -> DataFrame:
        file_count_map = F.create_map(
            *(F.lit(value) for pair in file_counts.items() for value in pair)
        )
        # Include the Spark partition ID in the salt so that even duplicate rows are distributed.
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *rows.columns),
            file_count_map[F.col(self.partition_column)],
        )
        num_split_files = sum(count for count in file_counts.values() if count > 1)
        num_tasks = num_split_files + rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(num_tasks, self.partition_column, salt)


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema and layout, plus ``defaults`` for columns added by schema evolution."""

    schema: StructType
    layout: Layout
    defaults: Mapping[str, Any] = field(default_factory=dict)

    @property
    def stored_schema(self) -> StructType:
        """The schema that Spark reads from disk, with the partition column last."""
        name = self.layout.partition_column
        dtype = self.schema[name].dataType if name in self.schema.names else "integer"
        return StructType(
            [column for column in self.schema if column.name != name]
        ).add(name, dtype)

    def filled(self, stored_df: DataFrame) -> DataFrame:
        """Fill nulls with the defaults for added columns, which older files do not contain."""
        return stored_df.fillna(dict(self.defaults)) if self.defaults else stored_df

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast ``rows`` to the table schema. Only columns with a default may be missing."""
        missing_columns = {
            name: F.lit(value)
            for name, value in self.defaults.items()
            if name not in rows.columns
        }
        return rows.withColumns(missing_columns).select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )

    def evolved(self, schema: StructType, defaults: Mapping[str, Any]) -> Self:
        """Return a definition with the new ``schema``, which may only add columns with defaults."""
        new_types = {column.name: column.dataType.simpleString() for column in schema}
        for column in self.schema:
            if new_types.get(column.name) != column.dataType.simpleString():
                raise SchemaChangeError(
                    f"{column.name} cannot be dropped, renamed or retyped"
                )
        added_columns = [name for name in schema.names if name not in self.schema.names]
        if missing_defaults := [
            name for name in added_columns if defaults.get(name) is None
        ]:
            raise SchemaChangeError(
                f"new columns need a default: {', '.join(missing_defaults)}"
            )
        new_defaults = {name: defaults[name] for name in added_columns}
        return replace(self, schema=schema, defaults={**self.defaults, **new_defaults})

    def to_json(self) -> dict[str, Any]:
        """Serialize the definition to a JSON-compatible dict."""
        return {
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
            "defaults": dict(self.defaults),
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Self:
        """Deserialize a definition produced by :meth:`to_json`."""
        layout = {**data["layout"], "sort_by": tuple(data["layout"]["sort_by"])}
        return cls(
            StructType.fromJson(data["schema"]), Layout(**layout), data["defaults"]
        )
