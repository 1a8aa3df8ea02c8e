"""Cohort selection, the per-stay feature table and per-stay window counts.

The feature table follows one of two rule sets:

* ``REPORT_RULES`` (the default): red cells, plasma and cryo counted in the
  strict stay window, PP in the discharge window, and a patient positive
  when any review shows at least one new antibody;
* ``SCRIPT_RULES``: all four products in the last window, and positive only
  for exactly one new antibody.

Counts are per patient: every (transfusion, cohort row) pair in a window
counts toward the patient's total, and the total is copied to each of the
patient's rows. Repeated cohort rows are collapsed to distinct stays with a
multiplicity before the join, so they cost nothing extra in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.labels import two_level_race
from cohortflow.functions.times import days_between, hours_between, later_of
from cohortflow.operators.intervals import DISCHARGE, LAST, STRICT, StayWindow, interval_join
from cohortflow.operators.relational import any_true, join_null_safe
from cohortflow.operators.timeline import time_bucket
from cohortflow.plans.prepare import PRODUCTS, ordered_screens, rbc_units, typed_admissions

STAY_KEY = ["mrn", "encounter_key", "admit_ts", "discharge_ts"]
OVERLAP_BUCKET_HOURS = 24.0 * 7


@dataclass(frozen=True)
class FeatureRules:
    """Which window counts each product, and what makes a patient positive."""

    windows: dict[str, StayWindow] = field(default_factory=dict)
    positive_exactly_one: bool = False

    def is_positive(self, dev: Column) -> Column:
        return dev == 1 if self.positive_exactly_one else dev >= 1


REPORT_RULES = FeatureRules(
    windows={"rbc": STRICT, "plasma": STRICT, "cryo": STRICT, "pp": DISCHARGE},
    positive_exactly_one=False,
)
SCRIPT_RULES = FeatureRules(
    windows={"rbc": LAST, "plasma": LAST, "cryo": LAST, "pp": LAST},
    positive_exactly_one=True,
)


def study_cohort(admissions: DataFrame) -> DataFrame:
    """Stays with an age, a parseable discharge and a gender that is present
    and not exactly 'U'. Repeated rows and a patient's several stays remain."""
    return select_cohort(typed_admissions(admissions))


def cohort_rows(typed: DataFrame) -> DataFrame:
    """The rows of typed admissions that belong to the cohort, with all their columns."""
    return typed.where(
        F.col("age").isNotNull()
        & F.col("discharge_ts").isNotNull()
        & F.col("gender").isNotNull()
        & (F.col("gender") != "U")
    )


def select_cohort(typed: DataFrame) -> DataFrame:
    """``study_cohort`` over admissions whose times are already parsed."""
    return cohort_rows(typed).select(
        "mrn", "encounter_key", "age", "gender", "race", "admit_ts", "discharge_ts", "death_ts",
        F.col("death_ts").isNotNull().cast("int").alias("death"),
        later_of("death_ts", "discharge_ts").alias("last_ts"),
    )


def positive_patients(antibody_reviews: DataFrame, exactly_one: bool = False) -> DataFrame:
    """Distinct mrn with a review row showing a new antibody (dev >= 1, or == 1)."""
    dev = F.col("dev")
    cond = dev == 1 if exactly_one else dev >= 1
    return antibody_reviews.where(cond & F.col("mrn").isNotNull()).select("mrn").distinct()


def patient_window_counts(cohort: DataFrame, transfusions: DataFrame, rules: FeatureRules) -> DataFrame:
    """Per patient, in-window counts of each product under ``rules``."""
    stays = cohort.groupBy("mrn", "admit_ts", "discharge_ts", "last_ts").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    wanted = {name: PRODUCTS[name] for name in rules.windows}
    tx = transfusions.where(
        F.col("ts").isNotNull() & F.col("content").isin(*wanted.values())
    ).select("mrn", "content", "ts")
    kinds = {w.kind: w for w in rules.windows.values()}
    pairs = interval_join(tx, stays, {f"_in_{k}": w for k, w in kinds.items()})
    aggs = []
    for name, product in wanted.items():
        hit = (F.col("content") == product) & F.col(f"_in_{rules.windows[name].kind}")
        aggs.append(F.sum(F.when(hit, F.col("_rows")).otherwise(0)).cast("long").alias(name))
    return pairs.groupBy("mrn").agg(*aggs)


def cohort_features(
    cohort: DataFrame,
    transfusions: DataFrame,
    screen_orders: DataFrame,
    antibody_reviews: DataFrame,
    rules: FeatureRules = REPORT_RULES,
) -> DataFrame:
    """One row per cohort row with its patient's product counts, screen count,
    stay length, two-level race and antibody group."""
    counts = patient_window_counts(cohort, transfusions, rules)
    screens = (
        screen_orders.where(F.col("status").isNotNull())
        .groupBy("mrn")
        .agg(F.count(F.lit(1)).alias("n_screens"))
    )
    positive = (
        antibody_reviews.groupBy("mrn")
        .agg(any_true(rules.is_positive(F.col("dev"))).alias("_pos"))
    )
    out = (
        cohort.join(counts, "mrn", "left")
        .join(screens, "mrn", "left")
        .join(positive, "mrn", "left")
    )
    names = list(PRODUCTS)
    return out.select(
        "mrn", "encounter_key", "age", "gender",
        two_level_race("race").alias("race2"),
        "death",
        days_between("discharge_ts", "admit_ts").alias("los_days"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names],
        F.coalesce(F.col("n_screens"), F.lit(0)).cast("long").alias("n_screens"),
        F.when(F.coalesce(F.col("_pos"), F.lit(False)), "Anti+").otherwise("Anti-").alias("antibody"),
    )


def distinct_stays(cohort: DataFrame, with_last: bool = False) -> DataFrame:
    cols = STAY_KEY + (["last_ts"] if with_last else [])
    return cohort.select(*cols).distinct()


def encounter_exposure_counts(cohort: DataFrame, transfusions: DataFrame, rules: FeatureRules = REPORT_RULES) -> DataFrame:
    """Per distinct stay, counts of the four products inside that stay's own window."""
    stays = distinct_stays(cohort)
    tx = transfusions.where(
        F.col("ts").isNotNull() & F.col("content").isin(*PRODUCTS.values())
    ).select("mrn", "content", "ts")
    kinds = {w.kind: w for w in rules.windows.values()}
    pairs = interval_join(tx, stays, {f"_in_{k}": w for k, w in kinds.items()}, last=None)
    aggs = [
        F.count_if((F.col("content") == PRODUCTS[name]) & F.col(f"_in_{w.kind}")).alias(name)
        for name, w in rules.windows.items()
    ]
    counts = pairs.groupBy(*STAY_KEY).agg(*aggs)
    out = join_null_safe(stays, counts, STAY_KEY, "left")
    return out.select(*STAY_KEY, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in PRODUCTS])


def stay_dose_features(cohort: DataFrame, transfusions: DataFrame, antibody_reviews: DataFrame,
                       rules: FeatureRules = REPORT_RULES) -> DataFrame:
    """Per distinct stay, red-cell units inside that stay's own window and the
    patient's antibody group: the input of a stay-level dose-response table.

    Patient-level counts credit every stay of a patient with units from all
    of its stays; here each stay carries only its own exposure.
    """
    counts = encounter_exposure_counts(cohort, transfusions, rules)
    positive = antibody_reviews.groupBy("mrn").agg(any_true(rules.is_positive(F.col("dev"))).alias("_pos"))
    return counts.join(positive, "mrn", "left").select(
        *STAY_KEY, "rbc",
        F.when(F.coalesce(F.col("_pos"), F.lit(False)), "Anti+").otherwise("Anti-").alias("antibody"),
    )


def encounter_screen_counts(cohort: DataFrame, screen_orders: DataFrame, window: StayWindow = STRICT) -> DataFrame:
    """Per distinct stay, screens ordered inside the stay window, all and completed."""
    stays = distinct_stays(cohort)
    screens = ordered_screens(screen_orders).select("mrn", "ord_ts", "complete_ts")
    pairs = interval_join(screens, stays, {"_in": window}, ts="ord_ts", last=None)
    counts = pairs.groupBy(*STAY_KEY).agg(
        F.count(F.lit(1)).alias("screens"),
        F.count_if(F.col("complete_ts").isNotNull()).alias("completed"),
    )
    out = join_null_safe(stays, counts, STAY_KEY, "left")
    return out.select(
        *STAY_KEY,
        F.coalesce(F.col("screens"), F.lit(0)).cast("long").alias("screens"),
        F.coalesce(F.col("completed"), F.lit(0)).cast("long").alias("completed"),
    )


def stay_transfusion_matches(cohort: DataFrame, transfusions: DataFrame) -> DataFrame:
    """Every (stay, transfusion) pair of a patient inside any of the three windows."""
    stays = distinct_stays(cohort, with_last=True)
    tx = transfusions.where(F.col("ts").isNotNull() & F.col("content").isNotNull()).select(
        "mrn", "unit_no", "content", "ts"
    )
    pairs = interval_join(tx, stays, {"in_last": LAST, "in_strict": STRICT, "in_discharge": DISCHARGE})
    return pairs.select(
        "mrn", "encounter_key", "admit_ts", "discharge_ts", "last_ts", "unit_no", "content", "ts",
        "in_last", "in_strict", "in_discharge",
    )


def transfused_stays_without_screen(cohort: DataFrame, transfusions: DataFrame, screen_orders: DataFrame) -> DataFrame:
    """Stays with red cells in their window but no screen ordered in the strict window."""
    exposure = encounter_exposure_counts(cohort, transfusions).where(F.col("rbc") >= 1)
    screens = encounter_screen_counts(cohort, screen_orders).where(F.col("screens") > 0).select(*STAY_KEY)
    renamed = screens
    for k in STAY_KEY:
        renamed = renamed.withColumnRenamed(k, f"_s_{k}")
    cond = None
    for k in STAY_KEY:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    return exposure.join(renamed, cond, "left_anti").select(*STAY_KEY, "rbc")


def global_latest_end(cohort: DataFrame) -> DataFrame:
    """Latest of all discharge and death times of cohort rows; null if any is null."""
    return cohort.agg(
        F.when(
            F.count_if(F.col("discharge_ts").isNull() | F.col("death_ts").isNull()) == 0,
            F.greatest(F.max("discharge_ts"), F.max("death_ts")),
        ).alias("latest_end")
    )


def positive_rate_by_stay_count(cohort: DataFrame, antibody_reviews: DataFrame) -> DataFrame:
    """Share of cohort patients with a new antibody by number of distinct stays."""
    per_patient = cohort.groupBy("mrn").agg(F.count_distinct("encounter_key").alias("stays"))
    pos = positive_patients(antibody_reviews).withColumn("_pos", F.lit(True))
    grouped = (
        per_patient.join(pos, "mrn", "left")
        .withColumn(
            "stays_group",
            F.when(F.col("stays") <= 1, "1").when(F.col("stays") == 2, "2").otherwise("3+"),
        )
        .groupBy("stays_group")
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.count_if(F.coalesce(F.col("_pos"), F.lit(False))).alias("positive"),
        )
    )
    return grouped.select(
        "stays_group",
        F.col("patients").cast("long").alias("patients"),
        F.col("positive").cast("long").alias("positive"),
        (F.lit(100.0) * F.col("positive") / F.col("patients")).alias("pct"),
    )


def exposure_free_positives(cohort: DataFrame, transfusions: DataFrame, antibody_reviews: DataFrame) -> DataFrame:
    """Positive patients with no red-cell unit on record, flagged if in the cohort."""
    rbc = transfusions.where((F.col("content") == PRODUCTS["rbc"]) & F.col("ts").isNotNull()).select("mrn")
    pos = positive_patients(antibody_reviews).join(rbc, "mrn", "left_anti")
    in_cohort = cohort.select("mrn").distinct().withColumn("in_cohort", F.lit(True))
    return pos.join(in_cohort, "mrn", "left").select(
        "mrn", F.coalesce(F.col("in_cohort"), F.lit(False)).alias("in_cohort")
    )


def overlapping_stays(admissions: DataFrame, bucket_hours: float = OVERLAP_BUCKET_HOURS) -> DataFrame:
    """Pairs of different stays of a patient whose closed intervals share an instant.

    Each stay is listed under every time bucket it covers and the self-join is
    on (patient, bucket), so a patient with very many stays is compared only
    bucket by bucket. A pair is kept only in the bucket holding the start of
    its overlap, which both stays cover, so each pair appears once.
    """
    typed = typed_admissions(admissions).where(
        F.col("admit_ts").isNotNull() & F.col("discharge_ts").isNotNull()
        & (F.col("admit_ts") <= F.col("discharge_ts"))
    )
    stays = typed.select(*STAY_KEY).distinct().withColumn(
        "_b",
        F.explode(F.sequence(time_bucket(F.col("admit_ts"), bucket_hours), time_bucket(F.col("discharge_ts"), bucket_hours))),
    )
    a, b = stays.alias("a"), stays.alias("b")
    start = F.greatest("a.admit_ts", "b.admit_ts")
    cond = (
        (F.col("a.mrn") == F.col("b.mrn"))
        & (F.col("a._b") == F.col("b._b"))
        & (F.col("a.encounter_key") < F.col("b.encounter_key"))
        & (F.col("a.admit_ts") <= F.col("b.discharge_ts"))
        & (F.col("b.admit_ts") <= F.col("a.discharge_ts"))
        & (time_bucket(start, bucket_hours) == F.col("a._b"))
    )
    return a.join(b, cond).select(
        F.col("a.mrn").alias("mrn"),
        F.col("a.encounter_key").alias("encounter_a"),
        F.col("b.encounter_key").alias("encounter_b"),
        hours_between(F.least("a.discharge_ts", "b.discharge_ts"), start).alias("overlap_hours"),
    )


def antibody_rate_by_blood_type(admissions: DataFrame, transfusions: DataFrame, antibody_reviews: DataFrame) -> DataFrame:
    """New-antibody rate and red-cell units per blood type and pregnancy status.

    A cohort patient counts once in every pair that one of their stays holds.
    A unit counts for its patient if it lies in the strict window of any of
    their stays, once however many hold it; repeated unit rows each count.
    """
    rows = cohort_rows(typed_admissions(admissions))
    patients = rows.select("mrn", "blood_type", "pregnancy_status").distinct()
    stays = rows.select("mrn", "admit_ts", "discharge_ts").distinct()
    units = rbc_units(transfusions).groupBy("mrn", "ts").agg(F.count(F.lit(1)).alias("_n"))
    inside = interval_join(units, stays, {"_in": STRICT}, last=None).select("mrn", "ts", "_n").distinct()
    given = inside.groupBy("mrn").agg(F.sum("_n").alias("_units"))
    positive = positive_patients(antibody_reviews).withColumn("_positive", F.lit(1))
    joined = patients.join(given, "mrn", "left").join(positive, "mrn", "left")
    counts = joined.groupBy("blood_type", "pregnancy_status").agg(
        F.count_distinct("mrn").alias("patients"),
        F.count("_positive").alias("positive"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("rbc_units"),
    )
    pct = 100 * F.col("positive") / F.nullif(F.col("patients"), F.lit(0))
    return counts.select("blood_type", "pregnancy_status", "patients", "positive", pct.alias("pct"), "rbc_units")

