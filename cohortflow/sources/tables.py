"""Result tables that reruns and updates replace without touching what is there.

A table is a folder of numbered versions. A version counts once Spark has put
its ``_SUCCESS`` marker beside the data, and readers take the highest one that
counts: a write that breaks off leaves the version before in force, and
nothing that someone may still be reading is deleted or overwritten.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Version numbers under ``root``; with ``complete=False`` also those whose writing broke off."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and (not complete or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version:08d}")


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the version in force, None if no write has finished yet."""
    versions = _versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def replace_table(df: DataFrame, root: str) -> str:
    """Write ``df`` whole as the next version of the table ``root``; returns the version's folder.

    Of two writers at the same time, one fails: they never share a version.
    """
    path = version_path(root, max(_versions(df.sparkSession, root, complete=False), default=0) + 1)
    df.write.parquet(path)
    return path


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """``rows``, and an observation that holds their number as ``rows`` once they are written."""
    number = Observation()
    return rows.observe(number, F.count(F.lit(1)).alias("rows")), number


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The version in force of a table written by ``replace_table``."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"{root} holds no finished version")
    return spark.read.parquet(path)


class KeyedTable:
    """A Parquet table with a key, updated by merging batches into new versions."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str):
        self.spark, self.root, self.keys, self.schema = spark, root, list(keys), schema

    def read(self) -> DataFrame:
        path = current_path(self.spark, self.root)
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def upsert(self, updates: DataFrame) -> None:
        """Replace rows whose key appears in ``updates`` and add new keys.

        ``updates`` must hold at most one row per key.
        """
        kept = _anti_null_safe(self.read(), updates.select(*self.keys), self.keys)
        cols = [c.split()[0] for c in self.schema.split(", ")]
        replace_table(kept.select(*cols).unionByName(updates.select(*cols)), self.root)


def _anti_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (null equal to null) is not in ``right``."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")
