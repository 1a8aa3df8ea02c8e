"""Antibody onsets, exposure-to-onset times and Table 4 profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import days_between, shift_hours
from cohortflow.operators import stats
from cohortflow.operators.intervals import LAST, interval_join
from cohortflow.operators.timeline import count_and_latest_before
from cohortflow.plans.prepare import onset_dates, rbc_units
from cohortflow.sources.extracts import flag_columns

# Minimum hours between a red-cell unit and the onset it may explain.
ONSET_GAP_HOURS = 12.0

# Table 4 rows: measure name, order, and the column of the source table.
TIMING_MEASURES = (
    ("exposure_to_onset", 1),
    ("exposure_to_first_screen", 2),
    ("exposure_to_second_screen", 3),
    ("first_to_second_screen", 4),
)


def any_flag_set(columns: list[str]):
    """True when some flag column equals 1 (null is not 1)."""
    cond = None
    for c in columns:
        e = F.coalesce(F.col(c) == 1, F.lit(False))
        cond = e if cond is None else cond | e
    return cond


def first_onset(antibody_reviews: DataFrame) -> DataFrame:
    """Earliest parseable first onset date per patient, from review rows with a
    new antibody (dev > 0) and at least one antigen marked during the stay."""
    qualifying = onset_dates(antibody_reviews).where(
        (F.col("dev") > 0) & any_flag_set(flag_columns("during"))
    )
    return (
        qualifying.where(F.col("onset_1").isNotNull())
        .groupBy("mrn")
        .agg(F.min("onset_1").alias("onset_ts"))
    )


def _in_some_stay(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Events (mrn, ts, ...) inside the last window of a cohort stay, once per such stay.

    Matching by (patient, time bucket) spreads a busy patient over many tasks.
    """
    stays = cohort.select("mrn", "admit_ts", "discharge_ts", "last_ts").distinct()
    return interval_join(events, stays, {"_inside": LAST}).select(*events.columns)


def last_exposure(cohort: DataFrame, transfusions: DataFrame) -> DataFrame:
    """Latest red-cell unit per patient inside the last window of one of its stays."""
    inside = _in_some_stay(rbc_units(transfusions), cohort)
    return inside.groupBy("mrn").agg(F.max("ts").alias("last_rbc_ts"))


def time_to_onset(cohort: DataFrame, transfusions: DataFrame, onsets: DataFrame, gap_hours: float = ONSET_GAP_HOURS) -> DataFrame:
    """Days from the latest in-window red-cell unit given more than ``gap_hours``
    before a patient's onset to that onset (patients with no such unit are absent)."""
    # Onsets join the stays, of which a patient has few; the many units meet these by patient and time bucket.
    stays = cohort.select("mrn", "admit_ts", "discharge_ts", "last_ts").distinct().join(onsets.select("mrn", "onset_ts"), "mrn")
    inside = interval_join(rbc_units(transfusions), stays, {"_inside": LAST}).where(
        F.col("ts") < shift_hours(F.col("onset_ts"), -gap_hours)
    )
    latest = inside.groupBy("mrn", "onset_ts").agg(F.max("ts").alias("exposure_ts"))
    return latest.select(
        "mrn",
        days_between("onset_ts", "exposure_ts").alias("days"),
        "exposure_ts",
        "onset_ts",
    )


def rbc_units_before_onset(transfusions: DataFrame, onsets: DataFrame) -> DataFrame:
    """Red-cell units before each onset and in total, per onset patient (0 when none)."""
    rbc = rbc_units(transfusions).join(onsets.select("mrn"), "mrn", "left_semi")
    before = count_and_latest_before(onsets.select("mrn", "onset_ts"), rbc, 0.0, target_ts="onset_ts")
    totals = rbc.groupBy("mrn").agg(F.count(F.lit(1)).alias("rbc_total"))
    return before.join(totals, "mrn", "left").select(
        "mrn", "onset_ts", F.col("n_before").alias("rbc_before"), F.coalesce("rbc_total", F.lit(0)).alias("rbc_total")
    )


def duration_describe(onset_times: DataFrame) -> DataFrame:
    """Extended description of time_to_onset days."""
    return stats.describe_extended(onset_times, "days")


def _timing_long(onset_times: DataFrame, intervals: DataFrame) -> DataFrame:
    """(measure, value) rows: one per onset time and three per interval match,
    read from each source in a single pass."""
    gaps = [
        ("exposure_to_first_screen", "days_to_first"),
        ("exposure_to_second_screen", "days_to_second"),
        ("first_to_second_screen", "days_between"),
    ]
    per_match = intervals.select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("measure"), F.col(col).alias("value")) for name, col in gaps
        ]))
    )
    first = onset_times.select(F.lit("exposure_to_onset").alias("measure"), F.col("days").alias("value"))
    return first.unionByName(per_match)


def _measures(spark) -> DataFrame:
    return spark.createDataFrame(list(TIMING_MEASURES), "measure string, ordinal int")


def timing_summary(onset_times: DataFrame, intervals: DataFrame) -> DataFrame:
    """Table 4: mean, exact quartiles, max, min and n for the four timing measures."""
    long = _timing_long(onset_times, intervals)
    prof = stats.profile(long, "value", ["measure"], with_range=False)
    out = _measures(long.sparkSession).join(prof, "measure", "left")
    return out.select(
        "measure", "ordinal", "mean", "q1", "median", "q3", "max", "min",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def timing_summary_approx(onset_times: DataFrame, intervals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Table 4 with approximate quartiles (values taken from the data, rank
    error about 1/accuracy); mean, max, min and n are exact."""
    long = _timing_long(onset_times, intervals)
    agg = long.groupBy("measure").agg(
        F.avg("value").alias("mean"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"),
        F.min("value").alias("min"),
        F.count(F.lit(1)).alias("n"),
    )
    out = _measures(long.sparkSession).join(agg, "measure", "left")
    return out.select(
        "measure", "ordinal", "mean",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
        "max", "min",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
