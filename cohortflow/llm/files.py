"""Binary files that tasks write to, and read from, a shared store."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession

from cohortflow.session import work_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for the files of one run under the shared checkpoint folder."""
    return work_folder(spark, name)


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """Open a new file with a name of its own.

    Repeated attempts of a task never share a file; readers learn the names
    that count from the rows that the finished tasks return.
    """
    path = posixpath.join(folder, uuid.uuid4().hex + suffix)
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(posixpath.dirname(inner), recursive=True)
    return path, store.open_output_stream(inner, compression=None)


def open_file(path: str) -> NativeFile:
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def one_task_each(manifest: DataFrame) -> DataFrame:
    """The rows of a file list dealt out so that each file is read by a task of its own."""
    return manifest.repartition(max(1, manifest.count()))
