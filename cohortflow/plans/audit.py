"""Data checks over the raw extracts: counts, repeats and parse failures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.times import hours_between, is_missing_text, parse_text_date, parse_text_time, shift_hours
from cohortflow.operators import stats
from cohortflow.plans.prepare import RBC, ordered_screens, typed_admissions, typed_screens
from cohortflow.session import materialize
from cohortflow.sources.extracts import DATE_COLUMNS, EXTRACT_TABLES, TIME_COLUMNS, flag_columns

# Relative standard deviation asked of the distinct-patient sketch.
APPROX_DISTINCT_RSD = 0.005


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_audit(
    admissions: DataFrame,
    screen_orders: DataFrame,
    transfusions: DataFrame,
    onsets: DataFrame,
    onset_times: DataFrame,
) -> DataFrame:
    """The study's checks by eye, as (check, mrn, n) rows."""
    # Rows, patients and repeats all come from the stay rows per patient, counted once.
    per_patient = materialize(admissions.groupBy("mrn").agg(F.count(F.lit(1)).alias("_rows")))
    totals = per_patient.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("stay_rows"), F.count(F.lit(1)).alias("stay_patients"))
    totals = totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.lit(None).cast("long").alias("mrn"), F.col(name).alias("n"))
        for name in ("stay_rows", "stay_patients")
    ])))
    repeats = per_patient.where(F.col("_rows") > 1).select(
        F.lit("repeat_stay_rows").alias("check"), "mrn", (F.col("_rows") - 1).alias("n")
    )
    completed = (
        screen_orders.where(~is_missing_text("complete_dt"))
        .groupBy("mrn").agg(F.count(F.lit(1)).cast("long").alias("n"))
        .select(F.lit("completed_screens").alias("check"), "mrn", "n")
    )
    rbc = (
        transfusions.where(F.col("content") == RBC)
        .groupBy("mrn").agg(F.count(F.lit(1)).cast("long").alias("n"))
        .select(F.lit("rbc_units").alias("check"), "mrn", "n")
    )
    unmatched = (
        onsets.select("mrn").join(onset_times.select("mrn"), "mrn", "left_anti")
        .select(F.lit("onset_unmatched").alias("check"), "mrn", F.lit(1).cast("long").alias("n"))
    )
    return _union([totals, repeats, completed, rbc, unmatched])


def repeated_admissions(admissions: DataFrame) -> DataFrame:
    """Patients with several stay rows: rows, distinct full rows, distinct stays."""
    distinct_rows = admissions.groupBy(*admissions.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (
        distinct_rows.groupBy("mrn")
        .agg(
            F.sum("_c").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.count_distinct("encounter_key").cast("long").alias("distinct_encounters"),
        )
        .where(F.col("rows") > 1)
    )


def repeat_stay_rows(admissions: DataFrame) -> DataFrame:
    """The second and later stay rows of each patient, by admit time, with all their columns.

    ``repeat_no`` is the row's place; ``exact_repeat`` marks rows equal to an
    earlier one in every column. Ties in time are ordered by the columns from
    left to right, so equal rows stand next to each other.
    """
    columns = admissions.columns
    order = [F.asc_nulls_last(parse_text_time("admit_dt")), *map(F.asc_nulls_last, columns)]
    by_time = Window.partitionBy("mrn").orderBy(*order)
    row = F.struct(*columns)
    numbered = admissions.select(
        "mrn",
        F.row_number().over(by_time).alias("repeat_no"),
        F.lag(row).over(by_time).eqNullSafe(row).alias("exact_repeat"),
        *[c for c in columns if c != "mrn"],
    )
    return numbered.where(F.col("repeat_no") > 1)


def distinct_subject_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct patients (a null mrn counting as one value) per extract."""
    parts = []
    for name in EXTRACT_TABLES:
        df = tables[name]
        parts.append(df.agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            (F.count_distinct("mrn") + F.coalesce(F.max(F.col("mrn").isNull().cast("int")), F.lit(0)))
            .cast("long").alias("n_patients"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_patients"))
    return _union(parts)


def distinct_subjects_approx(tables: Mapping[str, DataFrame], rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct non-null patients per extract."""
    parts = []
    for name in EXTRACT_TABLES:
        df = tables[name]
        parts.append(df.agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.approx_count_distinct("mrn", rsd).cast("double").alias("n_patients_est"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_patients_est"))
    return _union(parts)


def unparseable_times_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per text time column: rows, missing, parsed and failed values."""
    parts = []
    for table, columns, parse in (
        *[(t, c, parse_text_time) for t, c in TIME_COLUMNS.items()],
        *[(t, c, parse_text_date) for t, c in DATE_COLUMNS.items()],
    ):
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in columns:
            aggs.append(F.count_if(is_missing_text(c)).alias(f"{c}__missing"))
            aggs.append(F.count_if(parse(c).isNotNull()).alias(f"{c}__parsed"))
        wide = df.agg(*aggs)
        for c in columns:
            parts.append(wide.select(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("_rows").cast("long").alias("n_rows"),
                F.col(f"{c}__missing").cast("long").alias("n_missing"),
                F.col(f"{c}__parsed").cast("long").alias("n_parsed"),
                (F.col("_rows") - F.col(f"{c}__missing") - F.col(f"{c}__parsed")).cast("long").alias("n_bad"),
            ))
    return _union(parts)


def findings_without_review(findings: DataFrame, antibody_reviews: DataFrame) -> DataFrame:
    """Patients with findings but no review row, with their number of findings."""
    return (
        findings.where(F.col("mrn").isNotNull())
        .join(antibody_reviews.select("mrn"), "mrn", "left_anti")
        .groupBy("mrn")
        .agg(F.count(F.lit(1)).cast("long").alias("n_findings"))
    )


def monthly_transfusion_units(transfusions: DataFrame) -> DataFrame:
    """Units and distinct patients per calendar month and product (exact content)."""
    return (
        transfusions.where(F.col("ts").isNotNull())
        .groupBy(F.date_format("ts", "yyyy-MM").alias("month"), "content")
        .agg(
            F.count(F.lit(1)).cast("long").alias("units"),
            F.count_distinct("mrn").cast("long").alias("patients"),
        )
    )


def screen_turnaround_profile(screen_orders: DataFrame) -> DataFrame:
    """Per order name, the profile of hours from order to completion."""
    done = ordered_screens(screen_orders).where(F.col("complete_ts").isNotNull()).select(
        "ord", hours_between("complete_ts", "ord_ts").alias("hours")
    )
    prof = stats.profile(done, "hours", ["ord"], with_range=False)
    return prof.select("ord", "mean", "q1", "median", "q3", "min", "max", "n")


def _shared_units(transfusions: DataFrame) -> DataFrame:
    """Rows (mrn, rows) that add up to each patient's transfusion rows whose unit and product another patient has too.

    They are all rows of the patient less those of units that nobody else has.
    So each unit is grouped once, and no join brings the units together again.
    Rows without a patient count where the unit has two patients or more.
    """
    units = transfusions.where(F.col("unit_no").isNotNull() & F.col("content").isNotNull())
    holders = units.groupBy("unit_no", "content").agg(
        F.min("mrn").alias("first"), F.max("mrn").alias("last"),
        F.count("mrn").alias("known"), F.count_if(F.col("mrn").isNull()).alias("unknown"),
    )
    corrections = holders.select(
        F.when(F.col("first") == F.col("last"), F.col("first")).alias("mrn"),
        F.when(F.col("first") < F.col("last"), F.col("unknown")).otherwise(-F.col("known")).alias("rows"),
    )
    return units.where(F.col("mrn").isNotNull()).select("mrn", F.lit(1).alias("rows")).unionByName(corrections)


def record_contradictions(
    admissions: DataFrame, transfusions: DataFrame, screen_orders: DataFrame, antibody_reviews: DataFrame
) -> DataFrame:
    """Per rule and patient, the rows that contradict another record or cannot be true.

    A missing or unreadable value breaks no rule. A patient's death is the
    earliest on any of the stay rows, and units given up to 12 hours after it are
    taken for late notes.
    """
    stays = typed_admissions(admissions).select(
        "mrn", "admit_ts", "discharge_ts", "death_ts", F.nullif(F.upper(F.regexp_replace("blood_type", r"\s+", "")), F.lit("")).alias("type")
    )
    patients = materialize(stays.groupBy("mrn").agg(F.min("death_ts").alias("death"), (F.min("type") < F.max("type")).alias("differs")))
    deaths = patients.where(F.col("death").isNotNull()).select("mrn", "death")
    formed = sum(((F.col(c) == 1).cast("int") for c in flag_columns("during")), F.lit(0))
    one = F.lit(1).alias("rows")
    broken = {
        "discharged_before_admitted": stays.where("discharge_ts < admit_ts").select("mrn", one),
        "admitted_after_death": stays.join(deaths, "mrn").where("admit_ts > death").select("mrn", one),
        "transfused_after_death": transfusions.join(deaths, "mrn").where(F.col("ts") > shift_hours("death", 12)).select("mrn", one),
        "completed_before_ordered": typed_screens(screen_orders).where("complete_ts < ord_ts").select("mrn", one),
        "blood_type_differs": stays.where("type IS NOT NULL").join(patients.where("differs"), "mrn", "left_semi").select("mrn", one),
        "unit_shared": _shared_units(transfusions),
        "count_differs": antibody_reviews.where(F.col("dev") != formed).select("mrn", one),
    }
    return _union([
        rows.groupBy("mrn").agg(F.sum("rows").alias("n")).where("n > 0").select(F.lit(rule).alias("rule"), "mrn", "n")
        for rule, rows in broken.items()
    ])
