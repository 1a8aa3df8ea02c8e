"""Reference SQL (DuckDB) for the audit queries in ``audit.py`` and the ingestion jobs in ``ingest.py``."""

from __future__ import annotations

from cohortflow.plans.sql_common import ADM, SCR, TTO_CTES, d, hours, missing, profile_select, t, with_

_EXTRACTS = ("admissions", "transfusions", "screen_orders", "antibody_reviews", "antibody_findings")

DATA_AUDIT_SQL = with_(TTO_CTES, f"""
SELECT 'stay_rows' AS "check", CAST(NULL AS BIGINT) AS mrn, CAST(count(*) AS BIGINT) AS n FROM admissions
UNION ALL
SELECT 'stay_patients', NULL, CAST(count(DISTINCT mrn) AS BIGINT) FROM admissions
UNION ALL
SELECT 'repeat_stay_rows', mrn, CAST(count(*) - 1 AS BIGINT) FROM admissions GROUP BY mrn HAVING count(*) > 1
UNION ALL
SELECT 'completed_screens', mrn, CAST(count(*) AS BIGINT) FROM screen_orders
WHERE NOT {missing('complete_dt')} GROUP BY mrn
UNION ALL
SELECT 'rbc_units', mrn, CAST(count(*) AS BIGINT) FROM transfusions WHERE content = 'RBC' GROUP BY mrn
UNION ALL
SELECT 'onset_unmatched', o.mrn, CAST(1 AS BIGINT) FROM onset o
WHERE NOT EXISTS (SELECT 1 FROM tto x WHERE x.mrn = o.mrn)""")

REPEATED_ADMISSIONS_SQL = """
SELECT mrn, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (frn, gender, race, age, event, weight, blood_type, pregnancy_status, admit_dt,
    discharge_dt, death_date, encounter_key)) AS BIGINT) AS distinct_rows,
  CAST(count(DISTINCT encounter_key) AS BIGINT) AS distinct_encounters
FROM admissions GROUP BY mrn HAVING count(*) > 1"""

DISTINCT_SUBJECT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(DISTINCT mrn) + max(CASE WHEN mrn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_patients FROM {n}"
    for n in _EXTRACTS
)

_TIME_COLUMNS = (
    ("admissions", "admit_dt", t), ("admissions", "discharge_dt", t), ("admissions", "death_date", t),
    ("screen_orders", "ord_dt", t), ("screen_orders", "cancel_dt", t), ("screen_orders", "complete_dt", t),
    ("antibody_reviews", "devo_date_1", d), ("antibody_reviews", "devo_date_2", d),
    ("antibody_reviews", "devo_date_3", d), ("antibody_findings", "result_dt", d),
)

UNPARSEABLE_TIMES_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT table_name, column_name, n_rows, n_missing, n_parsed, n_rows - n_missing - n_parsed AS n_bad FROM ("
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {missing(col)}) AS BIGINT) AS n_missing, "
    f"CAST(count({rule(col)}) AS BIGINT) AS n_parsed FROM {table})"
    for table, col, rule in _TIME_COLUMNS
)

FINDINGS_WITHOUT_REVIEW_SQL = """
SELECT f.mrn, CAST(count(*) AS BIGINT) AS n_findings FROM antibody_findings f
WHERE f.mrn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM antibody_reviews r WHERE r.mrn = f.mrn)
GROUP BY f.mrn"""

MONTHLY_TRANSFUSION_UNITS_SQL = """
SELECT strftime(ts, '%Y-%m') AS month, content, CAST(count(*) AS BIGINT) AS units,
  CAST(count(DISTINCT mrn) AS BIGINT) AS patients
FROM transfusions WHERE ts IS NOT NULL GROUP BY 1, 2"""

SCREEN_TURNAROUND_PROFILE_SQL = with_([SCR, ("h", f"""
SELECT ord, {hours('complete_ts', 'ord_ts')} AS hours FROM scr WHERE ord_ts IS NOT NULL AND complete_ts IS NOT NULL""")], f"""
SELECT ord, mean, q1, median, q3, min, max, CAST(n AS BIGINT) AS n
FROM ({profile_select('h', 'hours', 'ord', ', count(*) AS n')})""")

INGEST_ADMISSIONS_SQL = with_([ADM], "SELECT * FROM adm")

INGEST_SCREEN_ORDERS_SQL = f"""
SELECT mrn, ord, {t('ord_dt')} AS ord_ts, {t('cancel_dt')} AS cancel_ts, cancel_r, cancel_p,
  {t('complete_dt')} AS complete_ts, status
FROM screen_orders"""

INGEST_TRANSFUSIONS_SQL = "SELECT * FROM transfusions WHERE content IS NOT NULL AND ts IS NOT NULL"


_STAY_COLUMNS = (
    "frn", "gender", "race", "age", "event", "weight", "blood_type", "pregnancy_status",
    "admit_dt", "discharge_dt", "death_date", "encounter_key",
)

REPEAT_STAY_ROWS_SQL = f"""
SELECT mrn, CAST(repeat_no AS INTEGER) AS repeat_no,
  row_number() OVER (PARTITION BY mrn, {', '.join(_STAY_COLUMNS)} ORDER BY repeat_no) > 1 AS exact_repeat,
  {', '.join(_STAY_COLUMNS)}
FROM (SELECT *, row_number() OVER (PARTITION BY mrn ORDER BY {t('admit_dt')} NULLS LAST,
    {', '.join(f'{c} NULLS LAST' for c in _STAY_COLUMNS)}) AS repeat_no FROM admissions)
QUALIFY repeat_no > 1"""

_DURING = [f"during_{i:02d}" for i in range(1, 19)]
RECORD_CONTRADICTIONS_SQL = with_([ADM, ("dead", "SELECT mrn, min(death_ts) AS died FROM adm GROUP BY mrn"), ("typed", r"""
SELECT mrn, nullif(upper(regexp_replace(blood_type, '\s+', '', 'g')), '') AS type FROM admissions"""), ("broken", f"""
SELECT 'discharged_before_admitted' AS rule, mrn FROM adm WHERE discharge_ts < admit_ts
UNION ALL SELECT 'admitted_after_death', mrn FROM adm JOIN dead USING (mrn) WHERE admit_ts > died
UNION ALL SELECT 'transfused_after_death', mrn FROM transfusions JOIN dead USING (mrn) WHERE ts > died + INTERVAL 12 HOUR
UNION ALL SELECT 'completed_before_ordered', mrn FROM screen_orders WHERE {t('complete_dt')} < {t('ord_dt')}
UNION ALL SELECT 'blood_type_differs', mrn FROM typed
WHERE type IS NOT NULL AND mrn IN (SELECT mrn FROM typed GROUP BY mrn HAVING count(DISTINCT type) > 1)
UNION ALL SELECT 'unit_shared', mrn FROM transfusions x WHERE EXISTS (
  SELECT 1 FROM transfusions y WHERE y.unit_no = x.unit_no AND y.content = x.content AND y.mrn <> x.mrn)
UNION ALL SELECT 'count_differs', mrn FROM antibody_reviews
WHERE dev <> {' + '.join(f'CAST({c} = 1 AS INTEGER)' for c in _DURING)}""")], """
SELECT rule, mrn, count(*) AS n FROM broken GROUP BY rule, mrn""")
