"""Follow-up screening after red-cell transfusion.

The questions here are per patient timelines: how many screens came more
than 12 hours after a red-cell unit, which unit preceded each screen, and
where a transfusion is followed directly by two well-spaced screens. All of
them run on the timeline operators, which cut a busy patient's events into
slices for many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import days_between, shift_hours
from cohortflow.operators.slices import slice_count
from cohortflow.operators.timeline import (
    TimelineSource,
    count_and_latest_before,
    count_pairs_before,
    event_timeline,
    next_events,
)
from cohortflow.plans.cohort import positive_patients
from cohortflow.plans.prepare import ordered_screens, rbc_units
from cohortflow.session import materialize

SCREEN_GAP_HOURS = 12.0

# Timeline kinds and their order at equal times.
SCREEN, TRANSFUSION, ONSET = "screen", "transfusion", "onset"
KIND_RANKS = {SCREEN: 1, TRANSFUSION: 2, ONSET: 3}

NEGATIVE_ARM, POSITIVE_ARM = "negative", "positive"


def screen_rbc_pairs(screen_orders: DataFrame, transfusions: DataFrame,
                     gap_hours: float = SCREEN_GAP_HOURS, slices: int | None = None) -> DataFrame:
    """Per patient, (screen, red-cell unit) pairs with the screen more than
    ``gap_hours`` after the unit, counted by running sums rather than pairs."""
    screens = ordered_screens(screen_orders).select("mrn", "ord_ts")
    counted = count_pairs_before(screens, rbc_units(transfusions), gap_hours, slices=slices)
    return counted.where(F.col("pairs") >= 1)


def study_arms(cohort: DataFrame, antibody_reviews: DataFrame) -> DataFrame:
    """Rows (mrn, positive) for every patient of the two arms.

    Positive arm: every patient with a new antibody, who has a row with
    ``positive`` true; negative arm: cohort patients without such a row. A
    patient can have several rows.
    """
    members = cohort.where(F.col("mrn").isNotNull()).select("mrn", F.lit(False).alias("positive"))
    return members.unionByName(positive_patients(antibody_reviews).withColumn("positive", F.lit(True)))


def followup_eligible(cohort: DataFrame, antibody_reviews: DataFrame, screen_orders: DataFrame,
                      transfusions: DataFrame, slices: int | None = None) -> DataFrame:
    """Arm patients with more than one screen-after-unit pair.

    Arms and pairs are stacked and grouped once, in parts whose number follows
    the rows: joins would keep several sorted copies of a task's patients, and
    patient numbers compress so well that few tasks would share all of them.
    Without ``slices`` the rows are counted for that.
    """
    pairs = screen_rbc_pairs(screen_orders, transfusions, slices=slices).where(F.col("pairs") > 1)
    parts = slices or slice_count(cohort.select("mrn").unionByName(screen_orders.select("mrn")))
    return (
        study_arms(cohort, antibody_reviews)
        .unionByName(pairs, allowMissingColumns=True)
        .repartition(parts, "mrn")
        .groupBy("mrn")
        .agg(F.max("positive").alias("positive"), F.max("pairs").alias("pairs"))
        .where(F.col("positive").isNotNull() & F.col("pairs").isNotNull())
        .select("mrn", F.when(F.col("positive"), POSITIVE_ARM).otherwise(NEGATIVE_ARM).alias("arm"), "pairs")
    )


def subject_timeline(screen_orders: DataFrame, transfusions: DataFrame, onsets: DataFrame) -> DataFrame:
    """Screens, transfusions (any product) and onsets as one event table."""
    return event_timeline([
        TimelineSource(ordered_screens(screen_orders), SCREEN, KIND_RANKS[SCREEN], "ord_ts"),
        TimelineSource(transfusions, TRANSFUSION, KIND_RANKS[TRANSFUSION], "ts"),
        TimelineSource(onsets, ONSET, KIND_RANKS[ONSET], "onset_ts"),
    ])


def timeline_next_events(timeline: DataFrame) -> DataFrame:
    """Each event with the kind and time of the patient's next two events."""
    out = next_events(timeline, ["kind", "event_ts"], steps=2, prefix=["next", "second"])
    return out.select(
        "mrn", "event_ts", "kind",
        "next_kind", F.col("next_event_ts").alias("next_ts"),
        "second_kind", F.col("second_event_ts").alias("second_ts"),
    )


def screen_intervals(
    eligible: DataFrame,
    screen_orders: DataFrame,
    transfusions: DataFrame,
    onsets: DataFrame,
    censor_at_onset: bool = False,
    gap_hours: float = SCREEN_GAP_HOURS,
    slices: int | None = None,
) -> DataFrame:
    """Transfusions directly followed by two screens, each step more than
    ``gap_hours``, on the timelines of follow-up patients.

    Positive-arm timelines include the onset, which breaks a run. With
    ``censor_at_onset`` runs that end after a patient's onset do not count.

    Patients are selected by their matches, of which there are few: a join of
    all events on the patient would bring a busy patient's events into one task.
    """
    # Two passes read the eligible patients; write them once.
    arms = materialize(eligible.select("mrn", "arm"))
    pos_onsets = onsets.join(arms.where(F.col("arm") == POSITIVE_ARM), "mrn", "left_semi")
    nxt = next_events(subject_timeline(screen_orders, transfusions, pos_onsets), ["kind", "event_ts"], steps=2, slices=slices)
    match = nxt.where(
        (F.col("kind") == TRANSFUSION)
        & (F.col("next1_kind") == SCREEN)
        & (F.col("next2_kind") == SCREEN)
        & (F.col("next1_event_ts") > shift_hours(F.col("event_ts"), gap_hours))
        & (F.col("next2_event_ts") > shift_hours(F.col("next1_event_ts"), gap_hours))
    )
    if censor_at_onset:
        cut = onsets.select("mrn", F.col("onset_ts").alias("_cut"))
        match = match.join(cut, "mrn", "left").where(F.col("_cut").isNull() | (F.col("next2_event_ts") <= F.col("_cut")))
    return match.join(arms, "mrn").select(
        "mrn", "arm",
        F.col("event_ts").alias("exposure_ts"),
        F.col("next1_event_ts").alias("first_screen_ts"),
        F.col("next2_event_ts").alias("second_screen_ts"),
        days_between("next1_event_ts", "event_ts").alias("days_to_first"),
        days_between("next2_event_ts", "event_ts").alias("days_to_second"),
        days_between("next2_event_ts", "next1_event_ts").alias("days_between"),
    )


def prior_rbc_before_screen(screen_orders: DataFrame, transfusions: DataFrame,
                            gap_hours: float = SCREEN_GAP_HOURS) -> DataFrame:
    """For each screen, the latest red-cell unit more than ``gap_hours`` before it."""
    screens = ordered_screens(screen_orders).select("mrn", "ord_ts", "status")
    found = count_and_latest_before(screens, rbc_units(transfusions), gap_hours)
    return found.select(
        "mrn", "ord_ts", "status",
        F.col("latest_before").alias("exposure_ts"),
        days_between("ord_ts", "latest_before").alias("days"),
    )


FOLLOWUP_DAYS = (1, 3, 7)


def screen_followup_completion(screen_orders: DataFrame, transfusions: DataFrame,
                               days: tuple[int, ...] = FOLLOWUP_DAYS) -> DataFrame:
    """Per transfusion location, red-cell units followed by a completed screen.

    A unit is followed within N days when the same patient has a screen with
    a completion time ordered at or after the unit and at most N days later.
    Returns location, units, followed_{N}d per N, and share_{max N}d.
    Repeated unit rows count once each; a unit without a patient is never
    followed.
    """
    units = (
        transfusions.where((F.col("content") == "RBC") & F.col("ts").isNotNull())
        .groupBy("mrn", "location", "ts")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    done = ordered_screens(screen_orders).where(F.col("complete_ts").isNotNull() & F.col("mrn").isNotNull())
    # On a mirrored clock the next screen is the latest one before, so each unit
    # looks up one screen; the microsecond lets a screen at the unit's own time count.
    mirror = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")

    def flipped(ts: Column) -> Column:
        return mirror + (mirror - ts)

    looked_up = count_and_latest_before(
        units.withColumn("_at", flipped(F.col("ts")) + F.expr("INTERVAL '0.000001' SECOND")),
        done.select("mrn", flipped(F.col("ord_ts")).alias("_done")),
        0.0, target_ts="_at", event_ts="_done",
    )
    per_unit = looked_up.withColumn("_first", flipped(F.col("latest_before"))).withColumn(
        "_days", days_between("_first", "ts")
    )
    counts = [
        F.sum(F.when(F.col("_days") <= n, F.col("_n")).otherwise(0)).cast("long").alias(f"followed_{n}d")
        for n in days
    ]
    out = per_unit.groupBy("location").agg(F.sum("_n").cast("long").alias("units"), *counts)
    return out.withColumn(f"share_{max(days)}d", F.col(f"followed_{max(days)}d") / F.col("units"))
