"""Numbered directories that are written to a staging path and committed by an atomic rename.

This requires a file system with atomic directory renames, such as HDFS or an object store with
a hierarchical namespace.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rootline.plans.threads import run_concurrently

# A DataFrame to be written as Parquet, or a function that writes to the path it is given.
Output = DataFrame | Callable[[str], None]


class FileSystem:
    """Hadoop FileSystem wrapper for file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        ]

    def bytes_in(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._files.getContentSummary(self._path(directory)).getLength()

    def remove_folder(self, path: str) -> None:
        """Recursively delete a temporary directory created by this run."""
        self._files.delete(self._path(path), True)

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path(path), False).close()

    def move_into_place(self, staging_path: str, target_path: str) -> None:
        """Rename a staging directory to its target path, failing if the target already exists."""
        if self.exists(target_path):
            raise FileExistsError(f"{target_path} was written by another run")
        if not self._files.rename(self._path(staging_path), self._path(target_path)):
            raise OSError(f"Could not rename {staging_path} to {target_path}")
        # If a concurrent writer has just created the target, the rename moves the source inside it.
        if self.exists(f"{target_path}/{staging_path.rpartition('/')[2]}"):
            raise FileExistsError(f"{target_path} was written by another run")


class NumberedDirectories:
    """The directories ``<root>/<label>=0``, ``<root>/<label>=1`` and so on. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, label: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._prefix = f"{label}="

    def numbers(self) -> list[int]:
        """Return the numbers of the committed directories in ascending order."""
        names = self.files.names_in(self.root)
        return sorted(
            int(name.removeprefix(self._prefix))
            for name in names
            if name.startswith(self._prefix)
        )

    def count(self, lower_bound: int = 0) -> int:
        """Count the directories by exponential search to avoid a listing. Assumes consecutive numbering."""
        stride = 1
        while self.files.exists(self.path(lower_bound + stride - 1)):
            lower_bound = lower_bound + stride
            stride = 2 * stride
        candidates = range(lower_bound, lower_bound + stride - 1)
        return lower_bound + bisect_left(
            candidates,
            True,
            key=lambda number: not self.files.exists(self.path(number)),
        )

    def path(self, number: int) -> str:
        """Return the path of the directory with the given number."""
        return f"{self.root}/{self._prefix}{number}"

    def write(self, number: int, outputs: Mapping[str, Output]) -> None:
        """Write the named outputs to a staging directory as concurrent jobs, then commit them atomically.

        A failed attempt leaves only a directory whose name starts with ``_``, which readers ignore.
        """
        staging_path = f"{self.root}/_staging-{uuid.uuid4().hex}"

        def write_output(name: str) -> None:
            output = outputs[name]
            write_fn = output.write.parquet if isinstance(output, DataFrame) else output
            write_fn(f"{staging_path}/{name}")

        run_concurrently(self.spark, *(partial(write_output, name) for name in outputs))
        self.files.move_into_place(staging_path, self.path(number))
