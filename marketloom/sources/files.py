"""Small-file utilities for any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


class SharedFiles:
    """Read and write small text files in one shared storage folder through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._path(self._folder, name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in the folder that match a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._fs.globStatus(self._path(self._folder, pattern))
        ]

    def last_number(self, name_format: str) -> int:
        """Count files numbered consecutively from 1, using exponential search instead of listing the folder."""
        upper_bound = 1
        while self.exists(name_format.format(upper_bound)):
            upper_bound *= 2
        candidates = range(1, upper_bound)
        return bisect_left(
            candidates,
            True,
            lo=upper_bound // 2,
            key=lambda n: not self.exists(name_format.format(n)),
        )

    def read(self, name: str) -> str:
        """Return the contents of a file as text."""
        stream = self._fs.open(self._path(self._folder, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it. The target must not exist."""
        temp_path = self._path(self._folder, f"_draft-{uuid.uuid4().hex}")
        target_path = self._path(self._folder, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path} was published by another writer; run this job again."
            )


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` after checking that it is safe to overwrite: either new or the output of an earlier run.

    A hidden marker file next to it records ownership, so that a mistyped path cannot overwrite unrelated data.
    """
    parent, _, name = path.rpartition("/")
    files = SharedFiles(spark, parent)
    marker = f".{name}.marketloom"
    if not files.exists(marker):
        if files.exists(name):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run. Choose another folder."
            )
        files.publish(marker, "A rerun replaces this table.\n")
    return path
