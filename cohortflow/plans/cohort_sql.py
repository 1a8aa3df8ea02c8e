"""Reference SQL (DuckDB) for the cohort and per-stay queries in ``cohort.py``."""

from __future__ import annotations

from cohortflow.plans.sql_common import (
    ADM, COHORT_CTES, SCR, discharge, features_ctes, hours, last, strict, with_,
)

STUDY_COHORT_SQL = with_(COHORT_CTES, "SELECT * FROM cohort")

COHORT_FEATURES_SQL = with_(features_ctes(script=False), "SELECT * FROM features")

COHORT_FEATURES_SCRIPT_RULES_SQL = with_(features_ctes(script=True), "SELECT * FROM features")

_STAYS = ("stays", "SELECT DISTINCT mrn, encounter_key, admit_ts, discharge_ts FROM cohort")

STAY_EXPOSURE_CTES = COHORT_CTES + [_STAYS, ("stay_counts", f"""
SELECT s.mrn, s.encounter_key, s.admit_ts, s.discharge_ts,
  CAST(count(x.ts) FILTER (WHERE x.content = 'RBC' AND {strict('x.ts', 's')}) AS BIGINT) AS rbc,
  CAST(count(x.ts) FILTER (WHERE x.content = 'SPEC PLASMA-MOD' AND {strict('x.ts', 's')}) AS BIGINT) AS plasma,
  CAST(count(x.ts) FILTER (WHERE x.content = 'CRYO-TH' AND {strict('x.ts', 's')}) AS BIGINT) AS cryo,
  CAST(count(x.ts) FILTER (WHERE x.content = 'PP' AND {discharge('x.ts', 's')}) AS BIGINT) AS pp
FROM stays s LEFT JOIN transfusions x ON x.mrn = s.mrn AND x.ts IS NOT NULL
GROUP BY s.mrn, s.encounter_key, s.admit_ts, s.discharge_ts""")]

ENCOUNTER_EXPOSURE_COUNTS_SQL = with_(STAY_EXPOSURE_CTES, "SELECT * FROM stay_counts")

ENCOUNTER_SCREEN_COUNTS_SQL = with_(COHORT_CTES + [_STAYS, SCR], f"""
SELECT s.mrn, s.encounter_key, s.admit_ts, s.discharge_ts,
  CAST(count(o.ord_ts) FILTER (WHERE {strict('o.ord_ts', 's')}) AS BIGINT) AS screens,
  CAST(count(o.ord_ts) FILTER (WHERE {strict('o.ord_ts', 's')} AND o.complete_ts IS NOT NULL) AS BIGINT) AS completed
FROM stays s LEFT JOIN scr o ON o.mrn = s.mrn AND o.ord_ts IS NOT NULL
GROUP BY s.mrn, s.encounter_key, s.admit_ts, s.discharge_ts""")

STAY_TRANSFUSION_MATCHES_SQL = with_(COHORT_CTES + [
    ("stays5", "SELECT DISTINCT mrn, encounter_key, admit_ts, discharge_ts, last_ts FROM cohort"),
    ("flagged", f"""
SELECT s.mrn, s.encounter_key, s.admit_ts, s.discharge_ts, s.last_ts, x.unit_no, x.content, x.ts,
  {last('x.ts', 's')} AS in_last,
  coalesce({strict('x.ts', 's')}, false) AS in_strict,
  {discharge('x.ts', 's')} AS in_discharge
FROM stays5 s JOIN transfusions x ON x.mrn = s.mrn AND x.ts IS NOT NULL AND x.content IS NOT NULL"""),
], "SELECT * FROM flagged WHERE in_last OR in_strict OR in_discharge")

_RBC_PER_STAY = ("eec", f"""
SELECT s.mrn, s.encounter_key, s.admit_ts, s.discharge_ts,
  CAST(count(x.ts) FILTER (WHERE x.content = 'RBC' AND {strict('x.ts', 's')}) AS BIGINT) AS rbc
FROM stays s LEFT JOIN transfusions x ON x.mrn = s.mrn AND x.ts IS NOT NULL
GROUP BY s.mrn, s.encounter_key, s.admit_ts, s.discharge_ts""")

TRANSFUSED_STAYS_WITHOUT_SCREEN_SQL = with_(COHORT_CTES + [_STAYS, SCR, _RBC_PER_STAY], f"""
SELECT e.* FROM eec e
WHERE e.rbc >= 1 AND NOT EXISTS (
  SELECT 1 FROM scr o WHERE o.mrn = e.mrn AND o.ord_ts IS NOT NULL AND {strict('o.ord_ts', 'e')})""")

GLOBAL_LATEST_END_SQL = with_(COHORT_CTES, """
SELECT CASE WHEN count(*) FILTER (WHERE discharge_ts IS NULL OR death_ts IS NULL) = 0
  THEN greatest(max(discharge_ts), max(death_ts)) END AS latest_end
FROM cohort""")

POSITIVE_RATE_BY_STAY_COUNT_SQL = with_(COHORT_CTES + [("pp", """
SELECT c.mrn, count(DISTINCT c.encounter_key) AS stays,
  EXISTS (SELECT 1 FROM antibody_reviews r WHERE r.mrn = c.mrn AND r.dev >= 1) AS positive
FROM cohort c GROUP BY c.mrn""")], """
SELECT CASE WHEN stays <= 1 THEN '1' WHEN stays = 2 THEN '2' ELSE '3+' END AS stays_group,
  CAST(count(*) AS BIGINT) AS patients, CAST(count(*) FILTER (WHERE positive) AS BIGINT) AS positive,
  100.0 * count(*) FILTER (WHERE positive) / count(*) AS pct
FROM pp GROUP BY 1""")

EXPOSURE_FREE_POSITIVES_SQL = with_(COHORT_CTES, """
SELECT p.mrn, EXISTS (SELECT 1 FROM cohort c WHERE c.mrn = p.mrn) AS in_cohort
FROM (SELECT DISTINCT mrn FROM antibody_reviews WHERE dev >= 1) p
WHERE NOT EXISTS (SELECT 1 FROM transfusions x WHERE x.mrn = p.mrn AND x.content = 'RBC' AND x.ts IS NOT NULL)""")

OVERLAPPING_STAYS_SQL = with_([ADM, ("st", """
SELECT DISTINCT mrn, encounter_key, admit_ts, discharge_ts FROM adm
WHERE admit_ts IS NOT NULL AND discharge_ts IS NOT NULL""")], f"""
SELECT a.mrn, a.encounter_key AS encounter_a, b.encounter_key AS encounter_b,
  {hours('least(a.discharge_ts, b.discharge_ts)', 'greatest(a.admit_ts, b.admit_ts)')} AS overlap_hours
FROM st a JOIN st b ON a.mrn = b.mrn AND a.encounter_key < b.encounter_key
WHERE a.admit_ts <= b.discharge_ts AND b.admit_ts <= a.discharge_ts
  AND a.admit_ts <= a.discharge_ts AND b.admit_ts <= b.discharge_ts""")

ANTIBODY_RATE_BY_BLOOD_TYPE_SQL = with_([ADM, ("kept", """
SELECT * FROM adm WHERE age IS NOT NULL AND discharge_ts IS NOT NULL AND gender IS NOT NULL AND gender <> 'U'"""),
    ("people", "SELECT DISTINCT mrn, blood_type, pregnancy_status FROM kept"), ("given", f"""
SELECT x.mrn, count(*) AS units FROM transfusions x WHERE x.content = 'RBC' AND x.ts IS NOT NULL
  AND EXISTS (SELECT 1 FROM kept k WHERE k.mrn = x.mrn AND {strict('x.ts', 'k')}) GROUP BY x.mrn"""),
    ("pos", "SELECT DISTINCT mrn FROM antibody_reviews WHERE dev >= 1"),
], """
SELECT blood_type, pregnancy_status, CAST(count(p.mrn) AS BIGINT) AS patients,
  CAST(count(pos.mrn) AS BIGINT) AS positive, 100.0 * count(pos.mrn) / count(p.mrn) AS pct,
  CAST(coalesce(sum(units), 0) AS BIGINT) AS rbc_units
FROM people p LEFT JOIN given USING (mrn) LEFT JOIN pos USING (mrn) GROUP BY blood_type, pregnancy_status""")
