"""The antibody risk model against a dense fit; the patients are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from cohortflow.plans.exposure import antibody_risk_model

SCHEMA = "age double, gender string, race2 string, rbc long, antibody string"


def stays(n: int = 600):
    pick = np.random.default_rng(3)
    age, male, aa, rbc = pick.integers(18, 90, n), pick.integers(0, 2, n), pick.integers(0, 2, n), pick.poisson(4, n)
    odds = np.exp(-2 + 0.01 * age + 0.3 * male + 0.2 * rbc)
    y = pick.random(n) < odds / (1 + odds)
    return np.column_stack([np.ones(n), age, male, aa, rbc]).astype(float), y


def rows_of(x, y):
    return [
        (float(r[1]), "FM"[int(r[2])], ("Other", "African American")[int(r[3])], int(r[4]), "Anti+" if hit else "Anti-")
        for r, hit in zip(x, y)
    ]


def test_risk_model_matches_a_dense_fit(spark):
    x, y = stays()
    left_out = [(None, "F", "Other", 1, "Anti+"), (40.0, "f", "Other", 1, "Anti+"), (40.0, "M", None, 1, "Anti+")]
    found = {r.term: r for r in antibody_risk_model(spark.createDataFrame(rows_of(x, y) + left_out, SCHEMA)).collect()}
    b = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        hessian = (x * (p * (1 - p))[:, None]).T @ x
        b += np.linalg.solve(hessian, x.T @ (y - p))
    errors = np.sqrt(np.diag(np.linalg.inv(hessian)))
    for k, term in enumerate(("intercept", "age", "male", "african_american", "rbc")):
        assert found[term].coefficient == pytest.approx(b[k], rel=1e-6)
        assert found[term].std_error == pytest.approx(errors[k], rel=1e-6)
        assert found[term].ci_high == pytest.approx(np.exp(b[k] + 1.959964 * errors[k]), rel=1e-6)
        assert found[term].n == len(y)


def test_risk_model_without_a_finite_solution_is_null(spark):
    x, _ = stays(60)
    for outcome in (x[:, 4] > 4, np.zeros(60, bool)):  # separated by units; one outcome only
        found = antibody_risk_model(spark.createDataFrame(rows_of(x, outcome), SCHEMA)).collect()
        assert len(found) == 5 and all(r.coefficient is None and r.n == 60 for r in found)
    assert [r.n for r in antibody_risk_model(spark.createDataFrame([], SCHEMA)).collect()] == [0] * 5
