"""Jobs whose output is not fixed exactly: approximate statistics and surrogate keys.

The approximate jobs are held to their error bounds against the exact
counterparts; the long review table is compared with its reference SQL apart
from review_id, whose values are open, and review_id is checked for grouping.
"""

from __future__ import annotations

import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans.markers_sql import LONG_REVIEW_CELLS_SQL
from cohortflow.plans.onsets_sql import TIMING_VALUES_CTES
from cohortflow.plans.sql_common import with_
from sqlcheck import data_dir, duck, rows_of

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


def folder(scale: str) -> str:
    return data_dir(scale)


def test_distinct_subjects_approx_within_two_percent(spark, scale):
    approx = {r["table_name"]: r for r in jobs.distinct_subjects_approx(spark, folder(scale)).collect()}
    exact = {r["table_name"]: r for r in jobs.distinct_subject_counts(spark, folder(scale)).collect()}
    assert set(approx) == set(exact)
    exact_cols = jobs.distinct_subject_counts(spark, folder(scale)).columns
    n_col = [c for c in exact_cols if c not in ("table_name", "n_rows")][0]
    for name, row in approx.items():
        assert row["n_rows"] == exact[name]["n_rows"]
        truth = exact[name][n_col]
        if truth == 0:
            assert row["n_patients_est"] == 0
        else:
            assert abs(row["n_patients_est"] - truth) <= 0.02 * truth, (name, row, truth)


def _rank_ok(values: list[float], v: float, p: float) -> bool:
    n = len(values)
    at_or_below = bisect.bisect_right(values, v) / n
    strictly_below = bisect.bisect_left(values, v) / n
    present = bisect.bisect_left(values, v) < n and values[bisect.bisect_left(values, v)] == v
    return present and at_or_below >= p - 0.01 and strictly_below <= p + 0.01


def test_timing_summary_approx_quartiles_within_rank_error(spark, scale):
    approx = {r["measure"]: r for r in jobs.timing_summary_approx(spark, folder(scale)).collect()}
    exact = {r["measure"]: r for r in jobs.timing_summary(spark, folder(scale)).collect()}
    assert set(approx) == set(exact)
    con = duck(folder(scale))
    values: dict[str, list[float]] = {}
    for measure, v in con.execute(
        with_(TIMING_VALUES_CTES, "SELECT measure, v FROM vals WHERE v IS NOT NULL")
    ).fetchall():
        values.setdefault(measure, []).append(float(v))
    for name, row in approx.items():
        want = exact[name]
        for col in ("ordinal", "max", "min", "n"):
            assert row[col] == want[col], (name, col)
        if want["mean"] is None:
            assert row["mean"] is None
        else:
            assert row["mean"] == pytest.approx(want["mean"], rel=1e-9)
        vals = sorted(values.get(name, []))
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            if not vals:
                assert row[col] is None
            else:
                assert _rank_ok(vals, row[col], p), (name, col, row[col])


def test_long_reviews_match_reference_sql_apart_from_review_id(spark, scale):
    out = jobs.ingest_antibody_reviews(spark, folder(scale))
    assert out.columns == [
        "review_id", "mrn", "dev", "antigen_pos", "antigen", "pre", "during", "onset_1", "onset_2", "onset_3",
    ]
    assert dict(out.dtypes)["review_id"] == "bigint"
    con = duck(folder(scale))
    got = rows_of(out.drop("review_id").collect(), 6)
    want = rows_of([r[1:] for r in con.execute(LONG_REVIEW_CELLS_SQL).fetchall()], 6)
    assert got == want

    n_reviews = con.execute("SELECT count(*) FROM antibody_reviews").fetchone()[0]
    groups = out.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.countDistinct("antigen_pos").alias("positions"),
        F.countDistinct(F.coalesce(F.col("mrn"), F.lit(-1))).alias("patients"),
    ).collect()
    assert len(groups) == n_reviews
    assert Counter((g["cells"], g["positions"], g["patients"]) for g in groups) == Counter({(18, 18, 1): n_reviews})
