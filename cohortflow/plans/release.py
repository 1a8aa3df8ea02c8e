"""Extracts prepared for sharing: study ids in place of patient numbers, and moved dates.

Both come from a secret key. The same key gives the same ids and shifts in
every run, and without it neither can be computed from a patient number. The
key is a one-row frame, so it shows in no plan or log, and it is stored apart
from what is released.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.times import days_between, parse_text_date
from cohortflow.operators.relational import attach_global
from cohortflow.operators.slices import slice_count
from cohortflow.operators.timeline import time_bucket
from cohortflow.plans.followup import subject_timeline
from cohortflow.plans.onsets import first_onset
from cohortflow.plans.prepare import typed_admissions, typed_screens
from cohortflow.sources.extracts import flag_columns

#: Dates move back by at least one day and at most this many.
MOST_DAYS = 730


def new_key(spark: SparkSession) -> DataFrame:
    """A fresh random key."""
    return spark.createDataFrame([(secrets.token_hex(32),)], "_key string")


def _keyed(purpose: str, value: Column) -> Column:
    """A digest of ``value`` that only the holder of the key can compute; null stays null."""
    inner = F.sha2(F.concat(F.col("_key"), F.lit(f"|{purpose}|"), value.cast("string")), 256)
    return F.sha2(F.concat(F.col("_key"), inner), 256)


def _released(rows: DataFrame, key: DataFrame, times: dict[str, Column], keep: list[str], ids: dict[str, str]) -> DataFrame:
    """``study_id``, the columns to ``keep``, digests of other ``ids`` and the patient's moved ``times``."""
    patient = F.coalesce(F.col("mrn").cast("string"), F.lit(""))
    days = 1 + F.conv(F.substring(_keyed("days", patient), 1, 8), 16, 10).cast("long") % MOST_DAYS
    moved = attach_global(rows, key).withColumn("_days", days)
    return moved.select(
        _keyed("patient", F.col("mrn")).alias("study_id"),
        *[_keyed(name, F.col(name)).alias(new) for name, new in ids.items()],
        *keep,
        *[F.timestamp_add("DAY", -F.col("_days"), at).alias(name) for name, at in times.items()],
    )


def released_extracts(extracts: dict[str, DataFrame], key: DataFrame) -> dict[str, DataFrame]:
    """The five patient tables without patient, stay and unit numbers.

    All times of a patient move by the same number of days. Text times that do
    not parse become null. Free text and staff codes, which may name people
    or dates, are left out.
    """
    stays, screens = typed_admissions(extracts["admissions"]), typed_screens(extracts["screen_orders"])
    onset_dates = {f"onset_{i}": parse_text_date(f"devo_date_{i}") for i in (1, 2, 3)}

    def columns(*names: str) -> dict[str, Column]:
        return {name: F.col(name) for name in names}

    return {
        "admissions": _released(
            stays, key, columns("admit_ts", "discharge_ts", "death_ts"),
            ["gender", "race", "age", "event", "weight", "blood_type", "pregnancy_status"],
            {"frn": "study_record_id", "encounter_key": "study_stay_id"},
        ),
        "transfusions": _released(
            extracts["transfusions"], key, columns("ts", "recorded_ts"), ["content", "volume_ml", "location"],
            {"unit_no": "study_unit_id"},
        ),
        "screen_orders": _released(
            screens, key, columns("ord_ts", "cancel_ts", "complete_ts"), ["ord", "status"], {}
        ),
        "antibody_reviews": _released(
            extracts["antibody_reviews"], key, onset_dates, ["dev", *flag_columns("pre"), "during_flag", *flag_columns("during")], {}
        ),
        "antibody_findings": _released(
            extracts["antibody_findings"], key, {"result_date": parse_text_date("result_dt")}, ["description"], {}
        ),
    }


def released_timeline(released: dict[str, DataFrame], rows: int | None = None) -> DataFrame:
    """Screens, transfusions and onsets of the released tables, with days since the patient's first event.

    ``rows`` is the number of rows in the tables; without it the events are counted.
    """
    by_patient = {name: rows.withColumnRenamed("study_id", "mrn") for name, rows in released.items()}
    events = subject_timeline(
        by_patient["screen_orders"], by_patient["transfusions"], first_onset(by_patient["antibody_reviews"])
    ).select(
        # Study ids are digests, so an empty one can stand for null and joins like any other.
        F.coalesce("mrn", F.lit("")).alias("_id"), "event_ts", "kind", time_bucket(F.col("event_ts"), 24.0 * 7).alias("_week")
    )
    # Joined by patient and week, so that a busy patient's events spread over many tasks.
    weeks = events.groupBy("_id", "_week").agg(F.min("event_ts").alias("_start"))
    first = weeks.select("_id", "_week", F.min("_start").over(Window.partitionBy("_id")).alias("_first"))
    tasks = slice_count(events if rows is None else rows)
    return events.repartition(tasks, "_id", "_week").join(first.repartition(tasks, "_id", "_week"), ["_id", "_week"]).select(
        F.nullif("_id", F.lit("")).alias("study_id"), "event_ts", "kind", days_between("event_ts", "_first").alias("days_since_first")
    )
