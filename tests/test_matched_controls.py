"""Matched controls: who may serve a case, how many each gets, and that a rerun agrees."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cohortflow import jobs
from cohortflow.operators.slices import numbered
from sqlcheck import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cases_share_the_patients_like_them(spark, scale):
    people: dict = defaultdict(lambda: {"age": [], "gender": [], "race2": []})
    for r in jobs.cohort_features(spark, data_dir(scale)).collect():
        person = people[r["mrn"]]
        for name in ("age", "gender", "race2"):
            if r[name] is not None:
                person[name].append(r[name])
        person |= {"rbc": r["rbc"], "case": r["antibody"] == "Anti+"}
    kind = {m: (min(p["gender"], default=None), min(p["race2"], default=None), int(min(p["age"]))) for m, p in people.items()}
    cases = Counter(kind[m] for m, p in people.items() if p["case"])
    candidates = Counter(kind[m] for m, p in people.items() if not p["case"])

    found = jobs.matched_controls(spark, data_dir(scale)).collect()
    given = Counter()
    for r in found:
        assert (r["gender"], r["race2"], r["age"], r["rbc"]) == (*kind[r["mrn"]], people[r["mrn"]]["rbc"])
        if r["control_mrn"] is not None:
            given[r["mrn"]] += 1
            assert kind[r["control_mrn"]] == kind[r["mrn"]] and not people[r["control_mrn"]]["case"]
            assert r["control_rbc"] == people[r["control_mrn"]]["rbc"]
    used = [r["control_mrn"] for r in found if r["control_mrn"] is not None]
    assert len(used) == len(set(used)) and {r["mrn"] for r in found} == {m for m, p in people.items() if p["case"]}
    for k in cases:
        alike = sorted(m for m, p in people.items() if p["case"] and kind[m] == k)
        n = min(candidates[k], 4 * len(alike))
        assert [given[m] for m in alike] == [(n - i + len(alike) - 1) // len(alike) for i in range(len(alike))]
    assert sorted(found, key=str) == sorted(jobs.matched_controls(spark, data_dir(scale)).collect(), key=str)


@pytest.mark.parametrize("slices", [1, 9])
def test_numbers_run_on_across_slices(spark, slices):
    rows = [(None if i % 3 else "a", i * 37 % 101) for i in range(101)]
    got = numbered(spark.createDataFrame(rows, "g string, v long"), ["g"], ["v"], "at", slices).collect()
    for group in (None, "a"):
        assert [r["at"] for r in sorted(got, key=lambda r: r["v"]) if r["g"] == group] == list(range(sum(g == group for g, _ in rows)))
