"""Runnable jobs: each takes a session and the folder holding the extracts.

These are the entry points a scheduler or notebook calls. Every job reads
only the extracts it needs, with their declared schemas, and returns a lazy
DataFrame; jobs that maintain tables (ingestion, study runs, registry,
streams) write under the session's shared checkpoint folder and return the
written result.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.slices import slice_count
from cohortflow.plans import audit, cohort, exposure, followup, ingest, markers, onsets, release, tables, trace
from cohortflow.plans.cohort import REPORT_RULES, SCRIPT_RULES
from cohortflow.session import work_folder
from cohortflow.sources.csv_files import column_report, read_csv_extract
from cohortflow.sources.extracts import EXTRACT_TABLES, extract_path, load_extracts
from cohortflow.sources.tables import KeyedTable, counted, current_path, read_table, replace_table
from cohortflow.streaming import jobs as streams
from cohortflow.streaming.sources import read_stream


def _load(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return load_extracts(spark, data_dir, names)


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.study_cohort(_load(spark, data_dir, "admissions")["admissions"])


def _features(spark: SparkSession, data_dir: str, rules=REPORT_RULES) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions", "screen_orders", "antibody_reviews")
    return cohort.cohort_features(
        cohort.study_cohort(t["admissions"]), t["transfusions"], t["screen_orders"], t["antibody_reviews"], rules
    )


def _onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return onsets.first_onset(_load(spark, data_dir, "antibody_reviews")["antibody_reviews"])


def _time_to_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions", "antibody_reviews")
    return onsets.time_to_onset(
        cohort.study_cohort(t["admissions"]), t["transfusions"], onsets.first_onset(t["antibody_reviews"])
    )


def _eligible(t: dict[str, DataFrame]) -> DataFrame:
    return followup.followup_eligible(
        cohort.study_cohort(t["admissions"]), t["antibody_reviews"], t["screen_orders"], t["transfusions"]
    )


def _intervals(spark: SparkSession, data_dir: str, censor: bool = False) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions", "screen_orders", "antibody_reviews")
    return followup.screen_intervals(
        _eligible(t), t["screen_orders"], t["transfusions"], onsets.first_onset(t["antibody_reviews"]),
        censor_at_onset=censor,
    )


# Cohort and feature tables

def study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir)


def cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, REPORT_RULES)


def cohort_features_script_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, SCRIPT_RULES)


def encounter_exposure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions")
    return cohort.encounter_exposure_counts(cohort.study_cohort(t["admissions"]), t["transfusions"])


def encounter_screen_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "screen_orders")
    return cohort.encounter_screen_counts(cohort.study_cohort(t["admissions"]), t["screen_orders"])


def stay_transfusion_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions")
    return cohort.stay_transfusion_matches(cohort.study_cohort(t["admissions"]), t["transfusions"])


def transfused_stays_without_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions", "screen_orders")
    return cohort.transfused_stays_without_screen(
        cohort.study_cohort(t["admissions"]), t["transfusions"], t["screen_orders"]
    )


def global_latest_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.global_latest_end(_cohort(spark, data_dir))


def positive_rate_by_stay_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "antibody_reviews")
    return cohort.positive_rate_by_stay_count(cohort.study_cohort(t["admissions"]), t["antibody_reviews"])


def exposure_free_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions", "antibody_reviews")
    return cohort.exposure_free_positives(
        cohort.study_cohort(t["admissions"]), t["transfusions"], t["antibody_reviews"]
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.overlapping_stays(_load(spark, data_dir, "admissions")["admissions"])


# Tables 1 and 3

def baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.baseline_table(_features(spark, data_dir))


def printed_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.printed_baseline_table(tables.baseline_table(_features(spark, data_dir)))


def dose_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.dose_response(_features(spark, data_dir))


def dose_response_by_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 3 with stays as the unit: each stay's own in-window red-cell units."""
    t = _load(spark, data_dir, "admissions", "transfusions", "antibody_reviews")
    stays = cohort.stay_dose_features(cohort.study_cohort(t["admissions"]), t["transfusions"], t["antibody_reviews"])
    return tables.dose_response(stays)


def dose_response_script_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.dose_response(_features(spark, data_dir, SCRIPT_RULES))


def dose_response_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.dose_response(_features(spark, data_dir), by=["gender"])


def dose_response_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.dose_response_chi_square(tables.dose_response(_features(spark, data_dir)))


def cohort_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.cohort_numeric_profile(_features(spark, data_dir))


# Onsets and Table 4

def first_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    return _onsets(spark, data_dir)


def time_to_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    return _time_to_onset(spark, data_dir)


def last_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions")
    return onsets.last_exposure(cohort.study_cohort(t["admissions"]), t["transfusions"])


def rbc_units_before_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "transfusions", "antibody_reviews")
    return onsets.rbc_units_before_onset(t["transfusions"], onsets.first_onset(t["antibody_reviews"]))


def duration_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return onsets.duration_describe(_time_to_onset(spark, data_dir))


def timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return onsets.timing_summary(_time_to_onset(spark, data_dir), _intervals(spark, data_dir))


def timing_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return onsets.timing_summary_approx(_time_to_onset(spark, data_dir), _intervals(spark, data_dir))


# Follow-up screening

def screen_rbc_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "transfusions", "screen_orders")
    return followup.screen_rbc_pairs(t["screen_orders"], t["transfusions"])


def followup_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return _eligible(_load(spark, data_dir, "admissions", "transfusions", "screen_orders", "antibody_reviews"))


def negative_screen_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intervals(spark, data_dir)


def screen_intervals_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intervals(spark, data_dir, censor=True)


def screen_followup_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red-cell units followed by a completed screen within 1, 3 and 7 days, per location."""
    t = _load(spark, data_dir, "screen_orders", "transfusions")
    return followup.screen_followup_completion(t["screen_orders"], t["transfusions"])


def prior_rbc_before_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "transfusions", "screen_orders")
    return followup.prior_rbc_before_screen(t["screen_orders"], t["transfusions"])


def subject_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "transfusions", "screen_orders", "antibody_reviews")
    return followup.subject_timeline(
        t["screen_orders"], t["transfusions"], onsets.first_onset(t["antibody_reviews"])
    )


def timeline_next_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return followup.timeline_next_events(subject_timeline(spark, data_dir))


def subject_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follow-up interval, transfusion, review and screen order of the patients in ``trace_requests``."""
    names = ("admissions", "transfusions", "screen_orders", "antibody_reviews")
    t = _load(spark, data_dir, "trace_requests", *names)
    # All four are per patient, so the others can go before any matching.
    mine = {name: trace.requested_rows(t[name], t["trace_requests"]) for name in names}
    intervals = followup.screen_intervals(
        _eligible(mine), mine["screen_orders"], mine["transfusions"], onsets.first_onset(mine["antibody_reviews"])
    )
    return trace.subject_trace(intervals, mine["transfusions"], mine["antibody_reviews"], mine["screen_orders"])


# Antibody reviews and findings

def outcome_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    return markers.outcome_burden(_load(spark, data_dir, "antibody_reviews")["antibody_reviews"])


def prior_history_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return markers.prior_history_count(_load(spark, data_dir, "antibody_reviews")["antibody_reviews"])


def marker_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "antibody_reviews", "antigens")
    return markers.marker_frequencies(t["antibody_reviews"], t["antigens"])


def marker_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "antibody_reviews", "antigens")
    return markers.marker_cooccurrence(t["antibody_reviews"], t["antigens"])


def subject_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "antibody_reviews", "antigens")
    return markers.subject_markers(cohort.study_cohort(t["admissions"]), t["antibody_reviews"], t["antigens"])


def markers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "antibody_findings")
    return markers.markers_by_gender(t["admissions"], t["antibody_findings"])


def markers_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "antibody_findings")
    return markers.markers_by_race(t["admissions"], t["antibody_findings"])


REGISTRY_DDL = "mrn bigint, antigen string, history boolean, formed boolean, first_formed timestamp_ntz"


def antibody_registry_upsert(spark: SparkSession, data_dir: str, registry_root: str | None = None) -> DataFrame:
    """Merge the registry computed from the reviews into a keyed registry table.

    What is known stays known: flags only turn on, and the earliest date wins.
    """
    t = _load(spark, data_dir, "antibody_reviews", "antigens")
    root = registry_root or work_folder(spark, "antibody_registry")
    table = KeyedTable(spark, root, ["mrn", "antigen"], REGISTRY_DDL)
    found = markers.antibody_registry(t["antibody_reviews"], t["antigens"])
    table.upsert(markers.merge_registries(table.read(), found))
    return table.read()


def antibody_source_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Antibodies in typed findings against reviews; findings that name none go to a table of their own."""
    t = _load(spark, data_dir, "antibody_findings", "antibody_reviews", "antigens")
    root = out_dir or work_folder(spark, "source_reconciliation")
    named = markers.named_findings(t["antibody_findings"], t["antigens"])
    replace_table(named.where(F.col("marker").isNull()), os.path.join(root, "findings_without_marker"))
    return markers.source_reconciliation(named, t["antibody_reviews"], t["antigens"])


# Exposure and outcome

def massive_transfusions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "transfusions", "antibody_reviews")
    return exposure.massive_transfusions(t["transfusions"], t["antibody_reviews"])


def _followed(t: dict[str, DataFrame]) -> DataFrame:
    first = onsets.first_onset(t["antibody_reviews"])
    return exposure.followed_patients(t["transfusions"], t["screen_orders"], t["antibody_reviews"], first)


def antibody_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.antibody_free_survival(_followed(_load(spark, data_dir, "transfusions", "screen_orders", "antibody_reviews")))


def antibody_incidence_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "transfusions", "screen_orders", "antibody_reviews")
    return exposure.antibody_incidence_by_units(_followed(t), t["transfusions"])


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.matched_controls(_features(spark, data_dir))


def antibody_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.antibody_risk_model(_features(spark, data_dir))


# Audits

def data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions", "screen_orders", "antibody_reviews")
    first = onsets.first_onset(t["antibody_reviews"])
    tto = onsets.time_to_onset(cohort.study_cohort(t["admissions"]), t["transfusions"], first)
    return audit.data_audit(t["admissions"], t["screen_orders"], t["transfusions"], first, tto)


def record_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions", "screen_orders", "antibody_reviews")
    return audit.record_contradictions(t["admissions"], t["transfusions"], t["screen_orders"], t["antibody_reviews"])


def repeated_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.repeated_admissions(_load(spark, data_dir, "admissions")["admissions"])


def repeat_stay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.repeat_stay_rows(_load(spark, data_dir, "admissions")["admissions"])


def antibody_rate_by_blood_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "admissions", "transfusions", "antibody_reviews")
    return cohort.antibody_rate_by_blood_type(t["admissions"], t["transfusions"], t["antibody_reviews"])


def distinct_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.distinct_subject_counts(_load(spark, data_dir, *EXTRACT_TABLES))


def distinct_subjects_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.distinct_subjects_approx(_load(spark, data_dir, *EXTRACT_TABLES))


def unparseable_times_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unparseable_times_report(
        _load(spark, data_dir, "admissions", "screen_orders", "antibody_reviews", "antibody_findings")
    )


def findings_without_review(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _load(spark, data_dir, "antibody_reviews", "antibody_findings")
    return audit.findings_without_review(t["antibody_findings"], t["antibody_reviews"])


def monthly_transfusion_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.monthly_transfusion_units(_load(spark, data_dir, "transfusions")["transfusions"])


def screen_turnaround_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.screen_turnaround_profile(_load(spark, data_dir, "screen_orders")["screen_orders"])


# Ingestion: each writes the typed table and its quarantine, then reads it back

def _ingest(spark: SparkSession, name: str, ingested: ingest.Ingested, out_dir: str | None) -> DataFrame:
    root = out_dir or work_folder(spark, "ingest")
    return spark.read.parquet(ingest.write_ingested(ingested, root, name).typed)


def ingest_admissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = _load(spark, data_dir, "admissions")["admissions"]
    return _ingest(spark, "admissions", ingest.ingest_admissions(raw), out_dir)


def ingest_screen_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = _load(spark, data_dir, "screen_orders")["screen_orders"]
    return _ingest(spark, "screen_orders", ingest.ingest_screen_orders(raw), out_dir)


def ingest_transfusions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = _load(spark, data_dir, "transfusions")["transfusions"]
    return _ingest(spark, "transfusions", ingest.ingest_transfusions(raw), out_dir)


def _write_reviews(spark: SparkSession, t: dict[str, DataFrame], root: str, strict_flags: bool) -> str:
    """Write the long review table and report flag cells outside 0, 1 and null; returns the table's path."""
    written = ingest.write_ingested(
        ingest.ingest_antibody_reviews(t["antibody_reviews"], t["antigens"]), root, "antibody_reviews"
    )
    ingest.report_flag_cells(spark.read.parquet(written.quarantine), strict_flags)
    return written.typed


def ingest_antibody_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            strict_flags: bool = False) -> DataFrame:
    """Long review table. Bad flag cells are logged, or an error with ``strict_flags``."""
    t = _load(spark, data_dir, "antibody_reviews", "antigens")
    return spark.read.parquet(_write_reviews(spark, t, out_dir or work_folder(spark, "ingest"), strict_flags))


def ingest_antibody_findings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = _load(spark, data_dir, "antibody_findings")["antibody_findings"]
    return _ingest(spark, "antibody_findings", ingest.ingest_antibody_findings(raw), out_dir)


CSV_TABLES = ("admissions", "screen_orders", "antibody_reviews")


def csv_extracts_load(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the extracts that come as ``<name>.csv`` into typed tables and report what each column holds.

    Rows that do not fit the declared types go to ``<name>_quarantine``.
    """
    root = out_dir or work_folder(spark, "csv_extracts")
    reports = []
    for name in CSV_TABLES:
        read = read_csv_extract(spark, extract_path(csv_dir, name, "csv"), name)
        written = ingest.write_ingested(ingest.Ingested(read.typed, read.set_aside), root, name)
        reports.append(column_report(spark.read.parquet(written.typed), name))
    return functools.reduce(DataFrame.unionByName, reports)


# Study runs: raw extracts to written result tables. A rerun into the same
# folder replaces each output whole, also after a run that broke off.

def _written_counts(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("output"), "rows"
        )
        for name, path in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ingest_core(spark: SparkSession, data_dir: str, root: str, names) -> tuple[dict[str, DataFrame], int]:
    """Ingest the named extracts into ``root``; returns the written tables and how many rows they hold.

    Rows that ingestion set aside are under ``<name>_quarantine``.
    """
    raw = _load(spark, data_dir, *names)
    steps = {
        "admissions": lambda: ingest.ingest_admissions(raw["admissions"]),
        "screen_orders": lambda: ingest.ingest_screen_orders(raw["screen_orders"]),
        "transfusions": lambda: ingest.ingest_transfusions(raw["transfusions"]),
    }
    written, numbers = {}, []
    for name in names:
        if name in steps:
            ingested = steps[name]()
            typed, kept = counted(ingested.typed)
            quarantine, set_aside = counted(ingested.quarantine)
            paths = ingest.write_ingested(ingest.Ingested(typed, quarantine), root, name)
            numbers += [kept, set_aside]
            written[name] = spark.read.parquet(paths.typed)
            written[f"{name}_quarantine"] = spark.read.parquet(paths.quarantine)
        else:
            written[name] = raw[name]
    return written, sum(number.get["rows"] for number in numbers)


def tables_1_and_3_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw extracts to the cohort feature table, Table 1 and Table 3, each written."""
    root = out_dir or work_folder(spark, "tables_1_and_3")
    t, _ = _ingest_core(spark, data_dir, os.path.join(root, "typed"),
                        ["admissions", "screen_orders", "transfusions", "antibody_reviews"])
    cohort_rows = cohort.select_cohort(t["admissions"])
    feats_path = replace_table(
        cohort.cohort_features(cohort_rows, t["transfusions"], t["screen_orders"], t["antibody_reviews"]),
        os.path.join(root, "cohort_features"),
    )
    feats = spark.read.parquet(feats_path)
    outputs = {
        "cohort_features": feats_path,
        "baseline_table": replace_table(tables.baseline_table(feats), os.path.join(root, "baseline_table")),
        "dose_response": replace_table(tables.dose_response(feats), os.path.join(root, "dose_response")),
    }
    return _written_counts(spark, outputs)


def table_4_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw extracts to onsets, exposure-to-onset times, follow-up intervals and Table 4."""
    root = out_dir or work_folder(spark, "table_4")
    t, rows = _ingest_core(spark, data_dir, os.path.join(root, "typed"),
                           ["admissions", "screen_orders", "transfusions", "antibody_reviews"])
    # The steps below sort and group these rows, whose number is known from writing them.
    slices = slice_count(rows)
    cohort_rows = cohort.select_cohort(t["admissions"])
    outputs = {}
    outputs["first_onset"] = replace_table(onsets.first_onset(t["antibody_reviews"]), os.path.join(root, "first_onset"))
    first = spark.read.parquet(outputs["first_onset"])
    outputs["time_to_onset"] = replace_table(
        onsets.time_to_onset(cohort_rows, t["transfusions"], first), os.path.join(root, "time_to_onset")
    )
    outputs["followup_eligible"] = replace_table(
        followup.followup_eligible(cohort_rows, t["antibody_reviews"], t["screen_orders"], t["transfusions"], slices),
        os.path.join(root, "followup_eligible"),
    )
    eligible = spark.read.parquet(outputs["followup_eligible"])
    # The interval timeline holds every timed transfusion, including the rows
    # with no product that ingestion sets aside.
    timed = t["transfusions"].unionByName(t["transfusions_quarantine"].where(F.col("ts").isNotNull()))
    outputs["negative_screen_intervals"] = replace_table(
        followup.screen_intervals(eligible, t["screen_orders"], timed, first, slices=slices),
        os.path.join(root, "negative_screen_intervals"),
    )
    outputs["timing_summary"] = replace_table(
        onsets.timing_summary(
            spark.read.parquet(outputs["time_to_onset"]), spark.read.parquet(outputs["negative_screen_intervals"])
        ),
        os.path.join(root, "timing_summary"),
    )
    return _written_counts(spark, outputs)


def table_2_and_figures_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            strict_flags: bool = False) -> DataFrame:
    """Antibody reviews and findings to Table 2 and the two figure tables."""
    root = out_dir or work_folder(spark, "table_2_and_figures")
    raw = _load(spark, data_dir, "admissions", "antibody_reviews", "antibody_findings", "antigens")
    typed = os.path.join(root, "typed")
    _write_reviews(spark, raw, typed, strict_flags)
    found = ingest.write_ingested(ingest.ingest_antibody_findings(raw["antibody_findings"]), typed, "antibody_findings")
    findings = spark.read.parquet(found.typed)
    reviews = raw["antibody_reviews"]
    outputs = {
        "outcome_burden": replace_table(markers.outcome_burden(reviews), os.path.join(root, "outcome_burden")),
        "prior_history_count": replace_table(markers.prior_history_count(reviews), os.path.join(root, "prior_history_count")),
        "marker_frequencies": replace_table(
            markers.marker_frequencies(reviews, raw["antigens"]), os.path.join(root, "marker_frequencies")
        ),
        "markers_by_gender": replace_table(
            markers.markers_by_gender(raw["admissions"], findings), os.path.join(root, "markers_by_gender")
        ),
        "markers_by_race": replace_table(
            markers.markers_by_race(raw["admissions"], findings), os.path.join(root, "markers_by_race")
        ),
    }
    return _written_counts(spark, outputs)


def deidentified_release(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         key_dir: str | None = None) -> DataFrame:
    """Write the five patient tables for sharing and return their timeline.

    ``key_dir`` holds the secret key; it is made there if it has none yet and
    must not lie where the release goes.
    """
    root = out_dir or work_folder(spark, "release")
    key_dir = key_dir or work_folder(spark, "release_key")
    if current_path(spark, key_dir) is None:
        replace_table(release.new_key(spark), key_dir)
    tables_out = release.released_extracts(_load(spark, data_dir, *EXTRACT_TABLES), read_table(spark, key_dir))
    written, numbers = {}, []
    for name, rows in tables_out.items():
        rows, number = counted(rows)
        written[name] = spark.read.parquet(replace_table(rows, os.path.join(root, name)))
        numbers.append(number)
    return release.released_timeline(written, sum(number.get["rows"] for number in numbers))


# Streams over the extract folder (each file is one arrival)

def _stream_dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or work_folder(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def incremental_transfusion_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 file_glob: str | None = "transfusions.parquet") -> DataFrame:
    target, ck = _stream_dirs(spark, "incremental_transfusion_load", out_dir)
    table = streams.incremental_transfusion_load(read_stream(spark, data_dir, "transfusions", file_glob), target, ck)
    return table.read()


def streaming_daily_units(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          file_glob: str | None = "transfusions.parquet") -> DataFrame:
    target, ck = _stream_dirs(spark, "streaming_daily_units", out_dir)
    return streams.streaming_daily_units(read_stream(spark, data_dir, "transfusions", file_glob), target, ck).read()


def streaming_stay_exposure_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   file_glob: str | None = "transfusions.parquet",
                                   admissions_dir: str | None = None) -> DataFrame:
    target, ck = _stream_dirs(spark, "streaming_stay_exposure_counts", out_dir)
    cohort_rows = cohort.study_cohort(_load(spark, admissions_dir or data_dir, "admissions")["admissions"])
    table = streams.streaming_stay_exposure_counts(
        read_stream(spark, data_dir, "transfusions", file_glob), cohort_rows, target, ck
    )
    return streams.stay_counts_result(table, cohort_rows)


def streaming_screen_prior_exposure(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                    screen_glob: str | None = "screen_orders.parquet",
                                    transfusion_glob: str | None = "transfusions.parquet",
                                    screen_dir: str | None = None) -> DataFrame:
    root = out_dir or work_folder(spark, "streaming_screen_prior_exposure")
    return streams.streaming_screen_prior_exposure(
        read_stream(spark, screen_dir or data_dir, "screen_orders", screen_glob),
        read_stream(spark, data_dir, "transfusions", transfusion_glob),
        os.path.join(root, "log"), os.path.join(root, "results"), os.path.join(root, "checkpoint"),
    ).read()
