"""Directory and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from quotelake.sources.rows import empty_dataframe


class Folder:
    """A directory whose entries are created atomically and never overwritten.

    Each entry is staged under an underscore-prefixed name, which Spark's readers ignore, and is
    then committed by renaming it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._fs.makeQualified(self._entry()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of committed entries. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._entry())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, without fetching the others."""
        matches = self._fs.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read(self, schema: str, file_format: str = "parquet") -> DataFrame:
        """Read all committed entries. Return an empty DataFrame if the directory is missing."""
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.load(
            self.path, file_format, schema, recursiveFileLookup=True
        )

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        target = self._entry(new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._entry(name), target):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def add(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Call `write_fn` on a staging path and commit it as `name`. Return False if it exists."""
        if self.exists(name):
            return False
        staging_name = f"_pending-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_name}")
        self.rename(staging_name, name)
        return True

    def add_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""

        def write_text(path: str) -> None:
            stream = self._fs.create(self._hadoop_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        return self.add(name, write_text)


class DataFolder(Folder):
    """A directory of Parquet files. Each instance tracks the files it wrote and deletes only those."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own_files: set[str] = set()

    def files(self, name: str = "") -> list[str]:
        """List the files under `name` as relative paths of the form `write/chunk/file`."""
        paths = (
            Folder(self.spark, f"{self.path}/{name}").read("unused int").inputFiles()
        )
        return sorted("/".join(path.split("/")[-3:]) for path in paths)

    def sizes(self, files: Collection[str]) -> DataFrame:
        """Return `file` and `length` for each of `files`, without reading their contents."""
        if not files:
            return empty_dataframe(self.spark, "file string, length bigint")
        files_df = self.spark.read.load(
            [f"{self.path}/{file}" for file in files], "binaryFile"
        )
        return files_df.select(substring_index("path", "/", -3).alias("file"), "length")

    def write_files(self, prefix: str, write_fn: Callable[[str], None]) -> list[str]:
        """Call `write_fn` on a new subdirectory named with `prefix` and return the files written."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        write_fn(f"{self.path}/{name}")
        files = self.files(name)
        self._own_files.update(files)
        return files

    def remove_own_files(self, should_delete: Callable[[str], bool]) -> None:
        """Delete matching files written by this instance, and any chunk directories left empty."""
        files_to_delete = list(filter(should_delete, self._own_files.copy()))
        for file in files_to_delete:
            self._fs.delete(self._entry(file), False)
            self._own_files.remove(file)
        for chunk_dir in {file.rpartition("/")[0] for file in files_to_delete}:
            if self.exists(chunk_dir) and not len(
                self._fs.listStatus(self._entry(chunk_dir))
            ):
                self._fs.delete(self._entry(chunk_dir), False)
