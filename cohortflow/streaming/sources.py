"""Stream sources over landing folders of extract files.

Files are picked up in name/modification order, which for these extracts is
arrival (documentation) order, so late-documented transfusions arrive in
later micro-batches than the rows they precede in time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.extracts import SCHEMAS
from cohortflow.sources.tables import is_folder


#: Files in one micro-batch, so that a long backlog is taken in steps.
FILES_PER_TRIGGER = 500


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_glob: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """A streaming DataFrame over ``folder`` with the table's declared schema.

    ``file_glob`` limits the files read (such as ``transfusions.parquet`` in a
    folder holding every extract). An extract of that name that is itself a
    folder of part files is streamed from there. ``files_per_trigger`` limits
    each micro-batch; the rest follows in the next.
    """
    if file_glob and is_folder(spark, os.path.join(folder, file_glob)):
        folder, file_glob = os.path.join(folder, file_glob), None
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
