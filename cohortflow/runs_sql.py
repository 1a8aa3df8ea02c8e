"""Reference SQL (DuckDB) for the study runs in ``jobs.py``: rows per written output."""

from __future__ import annotations

from cohortflow.plans import cohort_sql, followup_sql, markers_sql, onsets_sql, tables_sql


def _counts(outputs: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output, CAST(count(*) AS BIGINT) AS rows FROM ({sql})" for name, sql in outputs.items()
    )


TABLES_1_AND_3_RUN_SQL = _counts({
    "cohort_features": cohort_sql.COHORT_FEATURES_SQL,
    "baseline_table": tables_sql.BASELINE_TABLE_SQL,
    "dose_response": tables_sql.DOSE_RESPONSE_SQL,
})

TABLE_4_RUN_SQL = _counts({
    "first_onset": onsets_sql.FIRST_ONSET_SQL,
    "time_to_onset": onsets_sql.TIME_TO_ONSET_SQL,
    "followup_eligible": followup_sql.FOLLOWUP_ELIGIBLE_SQL,
    "negative_screen_intervals": followup_sql.NEGATIVE_SCREEN_INTERVALS_SQL,
    "timing_summary": onsets_sql.TIMING_SUMMARY_SQL,
})

TABLE_2_AND_FIGURES_RUN_SQL = _counts({
    "outcome_burden": markers_sql.OUTCOME_BURDEN_SQL,
    "prior_history_count": markers_sql.PRIOR_HISTORY_COUNT_SQL,
    "marker_frequencies": markers_sql.MARKER_FREQUENCIES_SQL,
    "markers_by_gender": markers_sql.MARKERS_BY_GENDER_SQL,
    "markers_by_race": markers_sql.MARKERS_BY_RACE_SQL,
})
