"""Reference SQL (DuckDB) for the exposure queries in ``exposure.py``."""

from __future__ import annotations

from cohortflow.plans.sql_common import ONSET, RBC, SCR, days, with_

MASSIVE_TRANSFUSIONS_SQL = """
WITH u AS (SELECT DISTINCT * FROM transfusions WHERE content = 'RBC' AND ts IS NOT NULL),
loads AS (
  SELECT mrn, ts, count(*) OVER (
    PARTITION BY mrn ORDER BY ts RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS load
  FROM u)
SELECT mrn, min(ts) AS reached_ts, CAST(max(load) AS BIGINT) AS peak_units,
  mrn IN (SELECT mrn FROM antibody_reviews WHERE dev >= 1) AS positive
FROM loads WHERE load >= 10 GROUP BY mrn"""

# Transfused patients with their first unit, onset, latest screen and whether a new antibody was found.
_FOLLOWED = [ONSET, RBC, SCR, ("p", """
SELECT r.mrn, min(r.ts) AS start_ts,
  (SELECT o.onset_ts FROM onset o WHERE o.mrn = r.mrn) AS onset_ts,
  (SELECT max(s.ord_ts) FROM scr s WHERE s.mrn = r.mrn) AS last_ts,
  r.mrn IN (SELECT mrn FROM antibody_reviews WHERE dev >= 1) AS positive
FROM rbc r GROUP BY r.mrn""")]

ANTIBODY_FREE_SURVIVAL_SQL = with_([*_FOLLOWED, ("e", f"""
SELECT CAST(floor({days('onset_ts', 'start_ts')}) AS BIGINT) AS day, 1 AS event FROM p
WHERE onset_ts > start_ts + INTERVAL 12 HOUR
UNION ALL
SELECT CAST(floor({days('last_ts', 'start_ts')}) AS BIGINT), 0 FROM p
WHERE onset_ts IS NULL AND NOT positive AND last_ts > start_ts"""), ("k", """
SELECT day, (SELECT count(*) FROM e x WHERE x.day >= e.day) AS at_risk, sum(event) AS events, sum(1 - event) AS censored
FROM e GROUP BY day""")], """
SELECT day, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events, CAST(censored AS BIGINT) AS censored,
  (SELECT product(1 - x.events / x.at_risk) FROM k x WHERE x.day <= k.day) AS survival
FROM k""")


# Every span between two units of a patient counts for the bin of the units given by its start.
ANTIBODY_INCIDENCE_BY_UNITS_SQL = with_([*_FOLLOWED, ("f", """
SELECT mrn, start_ts, onset_ts AS end_ts, true AS event FROM p WHERE onset_ts > start_ts + INTERVAL 12 HOUR
UNION ALL
SELECT mrn, start_ts, last_ts, false FROM p WHERE onset_ts IS NULL AND NOT positive AND last_ts > start_ts"""), ("u", """
SELECT mrn, ts, sum(count(*)) OVER (PARTITION BY mrn ORDER BY ts) AS units, lead(ts) OVER (PARTITION BY mrn ORDER BY ts) AS until
FROM (SELECT DISTINCT * FROM transfusions WHERE content = 'RBC' AND ts IS NOT NULL) GROUP BY mrn, ts"""), ("b", f"""
SELECT CASE WHEN units <= 5 THEN '1-5' WHEN units <= 10 THEN '6-10' WHEN units <= 20 THEN '11-20' ELSE '>20' END AS bin,
  {days('least(coalesce(until, end_ts), end_ts)', 'ts')} AS days, event AND (until IS NULL OR until > end_ts) AS onset
FROM f JOIN u USING (mrn) WHERE ts <= end_ts""")], """
SELECT k.bin, coalesce(sum(days), 0.0) AS patient_days, CAST(count(*) FILTER (WHERE onset) AS BIGINT) AS onsets,
  1000 * count(*) FILTER (WHERE onset) / nullif(sum(days), 0) AS rate
FROM (VALUES ('1-5'), ('6-10'), ('11-20'), ('>20')) k(bin) LEFT JOIN b ON b.bin = k.bin GROUP BY k.bin""")
