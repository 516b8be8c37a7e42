"""Utilities for folders and small metadata files on any file system that Spark supports."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        if not self.path:
            raise ValueError("a folder needs a path below the file system's root")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str = "") -> Any:
        return self._path_class(f"{self.path}/{name}")

    def child(self, name: str) -> Self:
        """Return the subfolder ``name``."""
        return type(self)(self.spark, f"{self.path}/{name}")

    def make_child(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        if not self.contains(name):
            self._files.mkdirs(self._entry(name))

    def contains(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path ``name``."""
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str = "") -> Iterator[str]:
        """Yield entry names in this folder or ``subfolder``, except those Spark treats as hidden."""
        hadoop_path = self._entry(subfolder)
        if self._files.exists(hadoop_path):
            for status in self._files.listStatus(hadoop_path):
                name = status.getPath().getName()
                if not name.startswith((".", "_")):
                    yield name

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically, failing if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.contains(new_name):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {self.path}/{name} to {new_name}")

    @contextmanager
    def working_child(self, prefix: str) -> Iterator[Self]:
        """Yield a unique temporary subfolder that is deleted when the block succeeds.

        On error, the folder is retained so that its contents can be inspected or the work resumed.
        """
        child = self._new_child(prefix)
        yield child
        self._files.delete(child._entry(), True)

    def application_child(self, prefix: str) -> Self:
        """Create a unique temporary subfolder that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._files.deleteOnExit(child._entry())
        return child

    def _new_child(self, prefix: str) -> Self:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make_child(name)
        return self.child(name)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder for intermediate results, which all executors can access.

    ``spark.checkpoint.dir`` is required on a cluster. Local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)
