"""Reference SQL (DuckDB) for the onset and Table 4 queries in ``onsets.py``."""

from __future__ import annotations

from cohortflow.plans.sql_common import (
    COHORT_CTES, ONSET, RBC, TTO_CTES, intervals_ctes, last, profile_select, with_,
)

FIRST_ONSET_SQL = with_([ONSET], "SELECT mrn, onset_ts FROM onset")

TIME_TO_ONSET_SQL = with_(TTO_CTES, "SELECT mrn, days, exposure_ts, onset_ts FROM tto")

LAST_EXPOSURE_SQL = with_(COHORT_CTES + [RBC], f"""
SELECT r.mrn, max(r.ts) AS last_rbc_ts FROM rbc r
WHERE EXISTS (SELECT 1 FROM cohort c WHERE c.mrn = r.mrn AND {last('r.ts', 'c')})
GROUP BY r.mrn""")

RBC_UNITS_BEFORE_ONSET_SQL = with_([ONSET, RBC], """
SELECT o.mrn, o.onset_ts, CAST(count(r.ts) FILTER (WHERE r.ts < o.onset_ts) AS BIGINT) AS rbc_before,
  CAST(count(r.ts) AS BIGINT) AS rbc_total
FROM onset o LEFT JOIN rbc r ON r.mrn = o.mrn
GROUP BY o.mrn, o.onset_ts""")

DURATION_DESCRIBE_SQL = with_(TTO_CTES + [
    ("x", "SELECT days AS v FROM tto WHERE days IS NOT NULL"),
    ("m", """
SELECT count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd, quantile_cont(v, 0.5) AS median,
  min(v) AS mn, max(v) AS mx FROM x"""),
    ("ordered", "SELECT v, row_number() OVER (ORDER BY v) AS rn FROM x"),
    ("mom", "SELECT avg(power(v - m.mean, 3)) AS m3, avg(power(v - m.mean, 4)) AS m4 FROM x CROSS JOIN m"),
], """
SELECT CAST(m.n AS BIGINT) AS n, m.mean, m.sd, m.median,
  (SELECT avg(v) FROM ordered WHERE rn > floor(0.1 * m.n) AND rn <= m.n - floor(0.1 * m.n)) AS trimmed,
  1.4826 * (SELECT quantile_cont(abs(v - m.median), 0.5) FROM x) AS mad,
  m.mn AS min, m.mx AS max, m.mx - m.mn AS range,
  CASE WHEN m.n >= 2 THEN mom.m3 / NULLIF(power(m.sd, 3), 0) END AS skew,
  CASE WHEN m.n >= 2 THEN mom.m4 / NULLIF(power(m.sd, 4), 0) - 3 END AS kurtosis,
  CASE WHEN m.n >= 2 THEN m.sd / sqrt(m.n) END AS se
FROM m CROSS JOIN mom""")

_MEASURES = ("measures", """
SELECT * FROM (VALUES ('exposure_to_onset', 1), ('exposure_to_first_screen', 2),
  ('exposure_to_second_screen', 3), ('first_to_second_screen', 4)) AS t(measure, ordinal)""")

# The four Table 4 measures as (measure, v) rows, nulls included.
TIMING_VALUES_CTES = TTO_CTES + intervals_ctes(False) + [("vals", """
SELECT 'exposure_to_onset' AS measure, days AS v FROM tto
UNION ALL SELECT 'exposure_to_first_screen', days_to_first FROM nsi
UNION ALL SELECT 'exposure_to_second_screen', days_to_second FROM nsi
UNION ALL SELECT 'first_to_second_screen', days_between FROM nsi""")]

TIMING_SUMMARY_SQL = with_(TIMING_VALUES_CTES + [_MEASURES], f"""
SELECT m.measure, CAST(m.ordinal AS INTEGER) AS ordinal, p.mean, p.q1, p.median, p.q3, p.max, p.min,
  CAST(coalesce(p.n, 0) AS BIGINT) AS n
FROM measures m LEFT JOIN ({profile_select('vals', 'v', 'measure', ', count(*) AS n')}) p ON p.measure = m.measure""")
