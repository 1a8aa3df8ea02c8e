"""Reference SQL (DuckDB) for the streaming jobs: each final table equals a batch query."""

from __future__ import annotations

from cohortflow.plans.cohort_sql import ENCOUNTER_EXPOSURE_COUNTS_SQL
from cohortflow.plans.followup_sql import PRIOR_RBC_BEFORE_SCREEN_SQL

INCREMENTAL_TRANSFUSION_LOAD_SQL = "SELECT DISTINCT * FROM transfusions"

STREAMING_STAY_EXPOSURE_COUNTS_SQL = ENCOUNTER_EXPOSURE_COUNTS_SQL

STREAMING_SCREEN_PRIOR_EXPOSURE_SQL = PRIOR_RBC_BEFORE_SCREEN_SQL

STREAMING_DAILY_UNITS_SQL = """
SELECT CAST(ts AS DATE) AS day, content, CAST(count(*) AS BIGINT) AS units
FROM transfusions WHERE ts IS NOT NULL GROUP BY 1, 2"""
