"""Read column size metadata from Parquet footers on the executors."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

_COLUMN_SIZES_SCHEMA = (
    "path string, column_name string, codec_name string, row_count long,"
    " compressed_bytes long, uncompressed_bytes long"
)


def read_column_sizes(files_df: DataFrame) -> DataFrame:
    """Return one row of sizes per top-level column of each file in ``files_df.path``.

    Nested fields are summed into their top-level column. Only footers are read, so the cost scales
    with the number of files rather than their size.
    """

    # Nested so that it is pickled by value and executors do not need the package installed.
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            uri = quote(path, safe="/:@=").replace("s3a://", "s3://", 1)
            file_system, file_path = FileSystem.from_uri(uri)
            footer = pq.read_metadata(file_path, filesystem=file_system)
            sizes_by_column: dict[str, dict] = {}
            for row_group in map(footer.row_group, range(footer.num_row_groups)):
                for chunk in map(row_group.column, range(row_group.num_columns)):
                    name = chunk.path_in_schema.partition(".")[0]
                    sizes = sizes_by_column.setdefault(
                        name,
                        {
                            "path": path,
                            "column_name": name,
                            "codec_name": chunk.compression,
                            "row_count": footer.num_rows,
                            "compressed_bytes": 0,
                            "uncompressed_bytes": 0,
                        },
                    )
                    sizes["compressed_bytes"] += chunk.total_compressed_size
                    sizes["uncompressed_bytes"] += chunk.total_uncompressed_size
            if sizes_by_column:
                yield pa.RecordBatch.from_pylist(list(sizes_by_column.values()))

    return files_df.select("path").mapInArrow(read_footers, _COLUMN_SIZES_SCHEMA)
