"""Patients whose transfused units are also on record for somebody else."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortflow.plans import audit

# Made-up units: repeats, three patients with one unit, and rows without patient, unit or product.
UNITS = [
    (1, "u1", "RBC"), (1, "u1", "RBC"), (2, "u1", "RBC"), (3, "u1", "RBC"), (None, "u1", "RBC"), (None, "u1", "RBC"),
    (1, "u1", "PP"), (1, "u2", "RBC"), (1, "u2", "RBC"), (None, "u2", "RBC"), (None, "u3", "RBC"),
    (4, None, "RBC"), (5, None, "RBC"), (4, "u4", None), (5, "u4", None), (4, "u5", "RBC"), (5, "U5", "RBC"), (5, "u5 ", "RBC"),
    (2, "", "RBC"), (6, "", "RBC"),
]


def test_shared_units_are_counted_per_patient_without_a_join(spark):
    units = spark.createDataFrame(UNITS, "mrn long, unit_no string, content string")
    expected = {}
    for mrn, unit, content in UNITS:
        patients = {m for m, u, c in UNITS if (u, c) == (unit, content) and m is not None}
        if unit is not None and content is not None and len(patients) > 1:
            expected[mrn] = expected.get(mrn, 0) + 1
    assert expected == {1: 2, 2: 2, 3: 1, 6: 1, None: 2}

    shared = audit._shared_units(units).groupBy("mrn").agg(F.sum("rows").alias("n")).where("n > 0")
    assert {row["mrn"]: row["n"] for row in shared.collect()} == expected
    assert "Join" not in shared._jdf.queryExecution().optimizedPlan().toString()
