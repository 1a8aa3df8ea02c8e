"""Reference SQL (DuckDB) for the follow-up screening and timeline queries in ``followup.py``."""

from __future__ import annotations

from cohortflow.plans.sql_common import ELIGIBLE_CTES, ONSET, PAIRS, RBC, SCR, days, intervals_ctes, with_

SCREEN_RBC_PAIRS_SQL = with_([RBC, SCR, PAIRS], "SELECT mrn, pairs FROM pairs")

FOLLOWUP_ELIGIBLE_SQL = with_(ELIGIBLE_CTES, "SELECT mrn, arm, pairs FROM elig")

NEGATIVE_SCREEN_INTERVALS_SQL = with_(intervals_ctes(censor=False), "SELECT * FROM nsi")

SCREEN_INTERVALS_CENSORED_SQL = with_(intervals_ctes(censor=True), "SELECT * FROM nsi")

PRIOR_RBC_BEFORE_SCREEN_SQL = with_([RBC, SCR, ("prior", """
SELECT s.mrn, s.ord_ts, s.status,
  (SELECT max(r.ts) FROM rbc r WHERE r.mrn = s.mrn AND r.ts < s.ord_ts - INTERVAL 12 HOUR) AS exposure_ts
FROM scr s WHERE s.ord_ts IS NOT NULL""")], f"""
SELECT mrn, ord_ts, status, exposure_ts, {days('ord_ts', 'exposure_ts')} AS days FROM prior""")

_TIMELINE = ("timeline", """
SELECT mrn, ord_ts AS event_ts, 'screen' AS kind, 1 AS kind_rank FROM scr WHERE ord_ts IS NOT NULL
UNION ALL
SELECT mrn, ts, 'transfusion', 2 FROM transfusions WHERE ts IS NOT NULL
UNION ALL
SELECT mrn, onset_ts, 'onset', 3 FROM onset""")

SUBJECT_TIMELINE_SQL = with_([SCR, ONSET, _TIMELINE], """
SELECT mrn, event_ts, kind, CAST(kind_rank AS INTEGER) AS kind_rank FROM timeline""")

TIMELINE_NEXT_EVENTS_SQL = with_([SCR, ONSET, _TIMELINE], """
SELECT mrn, event_ts, kind,
  lead(kind, 1) OVER w AS next_kind, lead(event_ts, 1) OVER w AS next_ts,
  lead(kind, 2) OVER w AS second_kind, lead(event_ts, 2) OVER w AS second_ts
FROM timeline WINDOW w AS (PARTITION BY mrn ORDER BY event_ts, kind_rank)""")

# Each red-cell unit row with its first completed screen ordered 0-7 days later.
SCREEN_FOLLOWUP_COMPLETION_SQL = with_([SCR, ("u", """
SELECT x.location, (
  SELECT min(s.ord_ts) FROM scr s
  WHERE s.mrn = x.mrn AND s.complete_ts IS NOT NULL AND s.ord_ts IS NOT NULL
    AND s.ord_ts >= x.ts AND s.ord_ts <= x.ts + INTERVAL 7 DAY) AS first_ts, x.ts
FROM transfusions x WHERE x.content = 'RBC' AND x.ts IS NOT NULL"""), ("d", """
SELECT location, date_diff('microsecond', ts, first_ts) / 86400000000.0 AS days FROM u""")], """
SELECT location, CAST(count(*) AS BIGINT) AS units,
  CAST(count(*) FILTER (WHERE days <= 1) AS BIGINT) AS followed_1d,
  CAST(count(*) FILTER (WHERE days <= 3) AS BIGINT) AS followed_3d,
  CAST(count(*) FILTER (WHERE days <= 7) AS BIGINT) AS followed_7d,
  count(*) FILTER (WHERE days <= 7) / count(*) AS share_7d
FROM d GROUP BY location""")
