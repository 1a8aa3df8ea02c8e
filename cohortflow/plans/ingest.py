"""Ingestion of the raw extracts into typed tables with quarantine side tables.

Each ``ingest_*`` function returns ``(typed, quarantine)``: the typed table
and the rows or values set aside. Nothing here collects data; the writes
happen in ``write_ingested``.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.labels import finding_label
from cohortflow.functions.times import is_missing_text, parse_text_date, parse_text_time
from cohortflow.plans.markers import flag_violations, long_reviews
from cohortflow.plans.prepare import typed_admissions, typed_screens
from cohortflow.sources.extracts import TIME_COLUMNS
from cohortflow.sources.tables import replace_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ingested:
    """A typed table and its side table of rejected rows or values."""

    typed: DataFrame
    quarantine: DataFrame


def bad_time_values(df: DataFrame, table: str, columns, parse) -> DataFrame:
    """Non-missing text times that fail to parse: (table_name, column_name, raw_text)."""
    # Parsed in a projection, which matches each text once; a filter would match it anew for every field.
    parsed = df.select(*columns, *[parse(c).isNull().alias(f"{c}_failed") for c in columns])
    cells = parsed.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"), F.col(f"{c}_failed").alias("failed")) for c in columns
    ])))
    bad = cells.where(F.col("failed") & ~is_missing_text("raw_text"))
    return bad.select(F.lit(table).alias("table_name"), "column_name", "raw_text")


def ingest_admissions(admissions: DataFrame) -> Ingested:
    return Ingested(
        typed_admissions(admissions),
        bad_time_values(admissions, "admissions", TIME_COLUMNS["admissions"], parse_text_time),
    )


def ingest_screen_orders(screen_orders: DataFrame) -> Ingested:
    return Ingested(
        typed_screens(screen_orders),
        bad_time_values(screen_orders, "screen_orders", TIME_COLUMNS["screen_orders"], parse_text_time),
    )


def ingest_transfusions(transfusions: DataFrame) -> Ingested:
    usable = F.col("content").isNotNull() & F.col("ts").isNotNull()
    return Ingested(transfusions.where(usable), transfusions.where(~usable))


def ingest_antibody_reviews(antibody_reviews: DataFrame, antigens: DataFrame) -> Ingested:
    """Long review table; the side table lists flag cells outside 0, 1 and null."""
    return Ingested(long_reviews(antibody_reviews, antigens), flag_violations(antibody_reviews))


def ingest_antibody_findings(findings: DataFrame) -> Ingested:
    typed = findings.where(F.col("mrn").isNotNull()).select(
        "mrn", "description",
        finding_label("description").alias("label"),
        parse_text_date("result_dt").alias("result_date"),
        "comment",
    )
    return Ingested(typed, findings.where(F.col("mrn").isNull()))


@dataclass(frozen=True)
class WrittenPaths:
    """Where a typed table and its side table were written."""

    typed: str
    quarantine: str


def write_ingested(ingested: Ingested, out_dir: str, name: str) -> WrittenPaths:
    """Write the typed table and its quarantine as new versions under ``out_dir``."""
    root = os.path.join(out_dir, name)
    return WrittenPaths(replace_table(ingested.typed, root), replace_table(ingested.quarantine, f"{root}_quarantine"))


class InvalidFlags(ValueError):
    """Review flag cells hold something other than 0, 1 or nothing."""


def report_flag_cells(quarantine: DataFrame, strict: bool = False) -> int:
    """Log how many flag cells are outside 0, 1 and null; with ``strict`` that is an error."""
    cells = quarantine.count()
    if cells:
        message = f"{cells} antibody review flag cells are outside 0, 1 and null"
        if strict:
            raise InvalidFlags(message)
        logger.warning(message)
    return cells
