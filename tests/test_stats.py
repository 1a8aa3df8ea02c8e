"""Tests and quantiles against brute-force computations on small made-up tables."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from cohortflow.operators.stats import chi_square_test, kruskal_test, profile, strata_ranks


def brute_chi_square(cells: dict[tuple[str, str], float], yates: bool) -> float | None:
    rows = sorted({r for r, _ in cells})
    cols = sorted({c for _, c in cells})
    if len(rows) < 2 or len(cols) < 2:
        return None
    total = sum(cells.values())
    rt = {r: sum(v for (a, _), v in cells.items() if a == r) for r in rows}
    ct = {c: sum(v for (_, b), v in cells.items() if b == c) for c in cols}
    stat = 0.0
    for r in rows:
        for c in cols:
            o = cells.get((r, c), 0.0)
            e = rt[r] * ct[c] / total
            diff = abs(o - e)
            if yates and len(rows) == 2 and len(cols) == 2:
                diff -= min(0.5, diff)
            stat += diff * diff / e
    return stat


# Made-up contingency counts for the test, with zero cells and odd shapes.
TABLES = {
    "two_by_two_full": {("a", "x"): 12, ("a", "y"): 5, ("b", "x"): 3, ("b", "y"): 9},
    "two_by_two_zero_cell": {("a", "x"): 7, ("a", "y"): 4, ("b", "x"): 6},
    "two_by_two_two_zeros": {("a", "x"): 7, ("b", "y"): 2},
    "three_by_two_missing": {("a", "x"): 3, ("b", "x"): 8, ("b", "y"): 1, ("c", "y"): 5},
    "three_by_three_sparse": {("a", "x"): 2, ("a", "z"): 9, ("b", "y"): 4, ("c", "x"): 1, ("c", "y"): 6},
    "one_row": {("a", "x"): 2, ("a", "y"): 3},
}


@pytest.mark.parametrize("yates", [True, False])
def test_chi_square_matches_full_grid(spark, yates):
    rows = [(name, r, c, float(n)) for name, cells in TABLES.items() for (r, c), n in cells.items()]
    df = spark.createDataFrame(rows, "table string, r string, c string, n double")
    got = {row["table"]: row["statistic"] for row in chi_square_test(df, "r", "c", "n", ["table"], yates).collect()}
    for name, cells in TABLES.items():
        want = brute_chi_square({k: float(v) for k, v in cells.items()}, yates)
        if want is None:
            assert got[name] is None, name
        else:
            assert got[name] == pytest.approx(want, rel=1e-9, abs=1e-12), name


def test_chi_square_without_groups(spark):
    cells = TABLES["two_by_two_zero_cell"]
    df = spark.createDataFrame([(r, c, float(n)) for (r, c), n in cells.items()], "r string, c string, n double")
    row = chi_square_test(df, "r", "c", "n").collect()[0]
    assert row["statistic"] == pytest.approx(brute_chi_square({k: float(v) for k, v in cells.items()}, True))
    assert row["df"] == 1.0


def test_chi_square_keeps_its_digits_at_large_counts(spark):
    cells = {("a", "x"): 10**15 + 3 * 10**7, ("a", "y"): 5 * 10**14, ("b", "x"): 10**15, ("b", "y"): 5 * 10**14, ("c", "y"): 7}
    total = sum(cells.values())
    want = Fraction(0)
    for r in "abc":
        for c in "xy":
            e = Fraction(sum(v for k, v in cells.items() if k[0] == r) * sum(v for k, v in cells.items() if k[1] == c), total)
            want += (cells.get((r, c), 0) - e) ** 2 / e
    df = spark.createDataFrame([(r, c, n) for (r, c), n in cells.items()], "r string, c string, n long")
    assert chi_square_test(df, "r", "c", "n").first()["statistic"] == pytest.approx(float(want), rel=1e-6)


@pytest.fixture
def many_slices(spark):
    """Keep small inputs in several slices, which adaptive execution would join."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def made_up_values(n: int) -> list[tuple]:
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.choice("xyz"), float(rng.choice([rng.randint(0, 9), rng.randint(0, 400)]))) for _ in range(n)]
    return [*rows, ("a", "x", None), ("a", None, 4.0), ("c", "x", 1.0)]


def test_quantiles_match_numpy_across_slices(spark, many_slices):
    rows = made_up_values(700)
    df = spark.createDataFrame(rows, "g string, s string, v double")
    for found, keys in ((profile(df, "v", ["g"]), ["g"]), (strata_ranks(df, "v", "s", ["g"]), ["g", "s"])):
        for row in found.collect():
            group = [v for g, s, v in rows if v is not None and [g, s][: len(keys)] == [row[k] for k in keys]]
            assert [row["q1"], row["median"], row["q3"]] == pytest.approx(np.quantile(group, [0.25, 0.5, 0.75]).tolist())


def test_rank_test_matches_its_definition_across_slices(spark, many_slices):
    rows = made_up_values(700)
    df = spark.createDataFrame(rows, "g string, s string, v double")
    got = {row["g"]: row["statistic"] for row in kruskal_test(df, "v", "s", ["g"]).collect()}
    assert got.pop("c") is None
    for group, found in got.items():
        values = [(s, v) for g, s, v in rows if g == group and s and v is not None]
        n = len(values)
        rank = {v: sum(w < v for _, w in values) + (sum(w == v for _, w in values) + 1) / 2 for _, v in values}
        sums = {s: [rank[v] for t, v in values if t == s] for s, _ in values}
        h = 12 / (n * (n + 1)) * sum(sum(r) ** 2 / len(r) for r in sums.values()) - 3 * (n + 1)
        ties = sum(t**3 - t for v in rank if (t := sum(w == v for _, w in values)))
        assert found == pytest.approx(h / (1 - ties / (n**3 - n)))
