"""Tables written once to the shared work folder and read by several later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortflow.session import work_folder


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The steps that produced it run once, later passes read single columns, and
    a lost executor reads files again instead of repeating the work before.
    The files stay until the owner of the checkpoint folder clears it.
    """
    path = work_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
