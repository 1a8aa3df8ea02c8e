"""Typed views of the raw extracts, shared by every analysis.

Each function is a pure projection of one extract (no shuffle), so Catalyst
fuses it into the scan: only the columns an analysis reads are loaded and
its filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import parse_text_date, parse_text_time

# The four blood products the study counts, as they appear in the content column.
RBC = "RBC"
PLASMA = "SPEC PLASMA-MOD"
CRYO = "CRYO-TH"
PP = "PP"
PRODUCTS = {"rbc": RBC, "plasma": PLASMA, "cryo": CRYO, "pp": PP}


def typed_admissions(admissions: DataFrame) -> DataFrame:
    """Admissions with the three text times parsed (admit_ts, discharge_ts, death_ts).

    A table that is already typed (it has ``admit_ts``) is returned as it is.
    """
    if "admit_ts" in admissions.columns:
        return admissions
    return admissions.select(
        "mrn", "frn", "gender", "race", "age", "event", "weight", "blood_type",
        "pregnancy_status",
        parse_text_time("admit_dt").alias("admit_ts"),
        parse_text_time("discharge_dt").alias("discharge_ts"),
        parse_text_time("death_date").alias("death_ts"),
        "encounter_key",
    )


def typed_screens(screen_orders: DataFrame) -> DataFrame:
    """Screen orders with ord_ts, cancel_ts and complete_ts parsed.

    A table that is already typed (it has ``ord_ts``) is returned as it is.
    """
    if "ord_ts" in screen_orders.columns:
        return screen_orders
    return screen_orders.select(
        "mrn", "ord",
        parse_text_time("ord_dt").alias("ord_ts"),
        parse_text_time("cancel_dt").alias("cancel_ts"),
        "cancel_r", "cancel_p",
        parse_text_time("complete_dt").alias("complete_ts"),
        "status",
    )


def ordered_screens(screen_orders: DataFrame) -> DataFrame:
    """Screen orders whose order time parses: (mrn, ord_ts, status, complete_ts)."""
    return typed_screens(screen_orders).where(F.col("ord_ts").isNotNull()).select(
        "mrn", "ord", "ord_ts", "status", "complete_ts"
    )


def usable_transfusions(transfusions: DataFrame) -> DataFrame:
    """Transfusion rows with both a product and a time."""
    return transfusions.where(F.col("content").isNotNull() & F.col("ts").isNotNull())


def rbc_units(transfusions: DataFrame) -> DataFrame:
    """Red-cell units with a time: content exactly 'RBC' (no trimming or recasing)."""
    return transfusions.where((F.col("content") == RBC) & F.col("ts").isNotNull()).select(
        "mrn", "ts"
    )


def onset_dates(antibody_reviews: DataFrame) -> DataFrame:
    """Review rows with their first onset date parsed (onset_1), which released reviews already have."""
    if "onset_1" in antibody_reviews.columns:
        return antibody_reviews
    return antibody_reviews.withColumn("onset_1", parse_text_date("devo_date_1"))
