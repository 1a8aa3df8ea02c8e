"""Reference SQL (DuckDB) for tracing patients in ``trace.py``."""

from __future__ import annotations

from cohortflow.plans.sql_common import d, intervals_ctes, t, with_

_ASKED = "WHERE mrn IN (SELECT mrn FROM trace_requests WHERE mrn IS NOT NULL)"

SUBJECT_TRACE_SQL = with_(intervals_ctes(censor=False), f"""
SELECT 'followup_intervals' AS source, exposure_ts AS at, * FROM nsi {_ASKED}
UNION ALL BY NAME
SELECT 'transfusions' AS source, ts AS at, * FROM transfusions {_ASKED}
UNION ALL BY NAME
SELECT 'antibody_reviews' AS source, {d('devo_date_1')} AS at, * FROM antibody_reviews {_ASKED}
UNION ALL BY NAME
SELECT 'screen_orders' AS source, {t('ord_dt')} AS at, * FROM screen_orders {_ASKED}""")
