"""Each job against its DuckDB reference SQL, over the sf0.01 extracts and the odd ones (nulls, repeats)."""

from __future__ import annotations

import pytest

from cohortflow import jobs, runs_sql
from cohortflow.plans import audit_sql, cohort_sql, exposure_sql, followup_sql, markers_sql, onsets_sql, tables_sql, trace_sql
from cohortflow.streaming import streaming_sql
from sqlcheck import assert_same, data_dir, duck

SQL_MODULES = (audit_sql, cohort_sql, exposure_sql, followup_sql, markers_sql, onsets_sql, tables_sql, trace_sql, runs_sql, streaming_sql)


def reference_sql() -> dict[str, str]:
    found = {}
    for mod in SQL_MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                found[attr[: -len("_SQL")].lower()] = getattr(mod, attr)
    return found


REFERENCE = reference_sql()
CHECKED = sorted(name for name in REFERENCE if hasattr(jobs, name))


SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(data_dir(scale))


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, con, scale, name):
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert_same(df, con, REFERENCE[name])
