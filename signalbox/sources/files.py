"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters, because Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a DataFrame, fetched from the JVM in bulk instead of per file."""
    spark = df.sparkSession
    # The paths are URL-encoded, so a space is a safe delimiter.
    paths = (
        getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")
        .join(" ", df._jdf.inputFiles())
        .split(" ")
    )
    return spark.createDataFrame(pa.table({"path": paths})).filter("path != ''")


class HadoopFolder:
    """A folder on a Hadoop file system. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(location))
        self._file_system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._file_system.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _resolve(self, name: str):
        return self._new_path(self.path(name))

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._resolve(name))

    def subfolders(self, name: str = "") -> list[str]:
        entries = self._file_system.listStatus(self._resolve(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        io_utils = getattr(self._jvm, "org.apache.commons.io.IOUtils")
        with closing(self._file_system.open(self._resolve(name))) as stream:
            return io_utils.toString(stream, "UTF-8")

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. An existing file is never overwritten."""
        with closing(self._file_system.create(self._resolve(name), False)) as stream:
            stream.write(text.encode())

    def rename(self, name: str, new_name: str) -> None:
        self._file_system.rename(self._resolve(name), self._resolve(new_name))

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted when the Spark application exits."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        folder = self._resolve(name)
        self._file_system.mkdirs(folder)
        self._file_system.deleteOnExit(folder)
        return self.path(name)
