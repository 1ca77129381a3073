"""Helpers for Hadoop-compatible file systems and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A thin Hadoop FileSystem wrapper for operations other than table reads and writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entries(self) -> Sequence:
        return (
            self._files.listStatus(self._root) if self._files.exists(self._root) else ()
        )

    def size(self) -> int:
        """Return the number of entries. This is much cheaper than fetching their names."""
        return len(self._entries())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._files.exists(self._to_path(self._root, name))

    def holds(self, path: str) -> bool:
        """Return whether ``path`` is this folder or is under it, comparing qualified paths."""
        other = self._to_path(path)
        qualified = (
            other.getFileSystem(self._files.getConf()).makeQualified(other).toString()
        )
        return f"{qualified}/".startswith(
            f"{self._files.makeQualified(self._root).toString()}/"
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file to atomically record a completed step."""
        self._files.create(self._to_path(self._root, name), True).close()

    def write(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_name = f"_{uuid.uuid4().hex}"
        with closing(
            self._files.create(self._to_path(self._root, temp_name))
        ) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def read(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._to_path(self._root, name))) as stream:
            return stream.readAllBytes().decode()

    def bytes(self) -> int:
        """Return the size in bytes of the file at this path, or of all files under it."""
        return self._files.getContentSummary(self._root).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this folder."""
        src, dst = (
            self._to_path(self._root, entry_name) for entry_name in (name, new_name)
        )
        if not self._files.rename(src, dst):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")


def validate_output_path(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if overwriting the output folder would delete the job's input."""
    if Folder(spark, output_path).holds(input_path):
        raise ValueError(
            f"the output {output_path} would replace the input {input_path}"
        )


def input_size_exceeds(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files of ``df`` total over ``max_bytes``, using metadata only."""
    file_sizes = (
        Folder(df.sparkSession, unquote(uri)).bytes() for uri in df.inputFiles()
    )
    return any(total > max_bytes for total in accumulate(file_sizes))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark).rstrip('/')}/digitlens-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    # toDF assigns new expression IDs, so the result can be joined back to its source unambiguously.
    return df.toDF(*df.columns).checkpoint()
