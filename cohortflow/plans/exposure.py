"""What red-cell exposure leads to: massive transfusions, antibody-free survival, incidence, risk model and matched controls."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.labels import RACE_LEVELS
from cohortflow.functions.times import MICROS_PER_DAY, days_between, shift_hours
from cohortflow.operators.relational import join_null_safe
from cohortflow.operators.slices import numbered
from cohortflow.plans.onsets import ONSET_GAP_HOURS
from cohortflow.plans.prepare import RBC, ordered_screens, rbc_units
from cohortflow.session import materialize

# Red-cell units within 24 hours that make a transfusion massive.
MASSIVE_UNITS = 10

# Bins of red-cell units received so far, with the unit that opens each.
UNIT_BINS = {"1-5": 1, "6-10": 6, "11-20": 11, ">20": 21}

RISK_TERMS = ("intercept", "age", "male", "african_american", "rbc")
RISK_SCHEMA = (
    "term string, coefficient double, std_error double, odds_ratio double, ci_low double, ci_high double, n long"
)
# Half width of a 95% normal interval in standard errors.
NORMAL_95 = 1.959964
NEWTON_STEPS = 40


def patients_with_new_antibody(antibody_reviews: DataFrame) -> DataFrame:
    """Patients with a review row that counts at least one new antibody."""
    return antibody_reviews.where(F.col("dev") >= 1).select("mrn").distinct()


def massive_transfusions(transfusions: DataFrame, antibody_reviews: DataFrame, units: int = MASSIVE_UNITS) -> DataFrame:
    """Patients given at least ``units`` red-cell units within 24 hours.

    A unit scanned twice (an exact repeat of its row) counts once. Returns when
    the patient first reached that load, the largest load, and whether a new
    antibody was found.
    """
    scanned = transfusions.where((F.col("content") == RBC) & F.col("ts").isNotNull()).distinct()
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    given = scanned.groupBy("mrn", "ts").agg(F.count(F.lit(1)).alias("units")).withColumn("at", micros)
    # 24 hours reach back into the day before at most, so each time is listed
    # under its own day and the next, and a busy patient is split by day.
    day = F.floor(F.col("at") / MICROS_PER_DAY)
    listed = given.select("*", F.explode(F.array(day, day + 1)).alias("day"), day.alias("own_day"))
    last_24_hours = Window.partitionBy("mrn", "day").orderBy("at").rangeBetween(-int(MICROS_PER_DAY), 0)
    loads = listed.withColumn("load", F.sum("units").over(last_24_hours)).where(F.col("day") == F.col("own_day"))
    reached = (
        loads.where(F.col("load") >= units)
        .groupBy("mrn")
        .agg(F.min("ts").alias("reached_ts"), F.max("load").alias("peak_units"))
    )
    positive = patients_with_new_antibody(antibody_reviews).withColumn("positive", F.lit(True))
    return reached.join(positive, "mrn", "left").select(
        "mrn", "reached_ts", "peak_units", F.coalesce("positive", F.lit(False)).alias("positive")
    )


def followed_patients(
    transfusions: DataFrame, screen_orders: DataFrame, antibody_reviews: DataFrame, onsets: DataFrame
) -> DataFrame:
    """Transfused patients as ``(mrn, start_ts, end_ts, event)``, from their first red-cell unit on.

    An onset more than 12 hours after that unit is an event. Patients without a
    new antibody are followed up to their latest screen order. An antibody
    without a usable date, or one found earlier, leaves the patient out.
    """
    starts = rbc_units(transfusions).groupBy("mrn").agg(F.min("ts").alias("start_ts"))
    undated = patients_with_new_antibody(antibody_reviews).join(onsets, "mrn", "left_anti")
    last_screen = ordered_screens(screen_orders).groupBy("mrn").agg(F.max("ord_ts").alias("last_ts"))
    followed = starts.join(undated, "mrn", "left_anti").join(onsets, "mrn", "left").join(last_screen, "mrn", "left")
    is_event = F.col("onset_ts").isNotNull()
    return followed.where(
        F.when(is_event, F.col("onset_ts") > shift_hours("start_ts", ONSET_GAP_HOURS)).otherwise(
            F.col("last_ts") > F.col("start_ts")
        )
    ).select("mrn", "start_ts", F.coalesce("onset_ts", "last_ts").alias("end_ts"), is_event.alias("event"))


def antibody_free_survival(followed: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of staying free of a new antibody after the first red-cell unit.

    One row per day on which anyone's follow-up ends.
    """
    ended = followed.select(F.floor(days_between("end_ts", "start_ts")).alias("day"), "event")
    days = ended.groupBy("day").agg(F.count_if("event").alias("events"), F.count_if(~F.col("event")).alias("censored"))
    # One row per day of follow-up, whatever the number of patients.
    from_here = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to_here = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.withColumn("at_risk", F.sum(F.col("events") + F.col("censored")).over(from_here))
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(up_to_here)
    return at_risk.select("day", "at_risk", "events", "censored", survival.alias("survival"))


def antibody_incidence_by_units(followed: DataFrame, transfusions: DataFrame) -> DataFrame:
    """New antibodies per 1,000 patient-days, by how many red-cell units a patient has had so far.

    A patient moves from bin to bin as units are given, so time before a unit
    never counts for the bin after it. Rows scanned twice count as one unit.
    """
    units = transfusions.where((F.col("content") == RBC) & F.col("ts").isNotNull()).distinct().select("mrn", "ts")
    # Only the units that open a bin matter; the limit on the number also holds before the shuffle.
    nth = F.row_number().over(Window.partitionBy("mrn").orderBy("ts"))
    opening = units.withColumn("nth", nth).where(F.col("nth") <= max(UNIT_BINS.values()))
    opened = opening.groupBy("mrn").agg(*[F.max(F.when(F.col("nth") == n, F.col("ts"))).alias(label) for label, n in UNIT_BINS.items()])
    spans = []
    for label, following in zip(UNIT_BINS, [*list(UNIT_BINS)[1:], None]):
        left = F.least("end_ts", F.col(f"`{following}`")) if following else F.col("end_ts")
        entered = F.col(f"`{label}`")
        days = F.when(entered < left, days_between(left, entered)).otherwise(0.0)
        here = F.col("event") & (entered <= F.col("end_ts"))
        if following:
            here = here & F.coalesce(F.col(f"`{following}`") > F.col("end_ts"), F.lit(True))
        spans.append(F.struct(F.lit(label).alias("bin"), days.alias("days"), here.alias("onset")))
    per_bin = followed.join(opened, "mrn").select(F.inline(F.array(*spans))).groupBy("bin").agg(
        F.sum("days").alias("patient_days"), F.count_if("onset").alias("onsets")
    )
    bins = followed.sparkSession.createDataFrame([(label,) for label in UNIT_BINS], "bin string")
    found = bins.join(per_bin, "bin", "left").fillna({"patient_days": 0.0, "onsets": 0})
    return found.withColumn("rate", 1000 * F.col("onsets") / F.nullif("patient_days", F.lit(0.0)))


def matched_controls(features: DataFrame, most: int = 4) -> DataFrame:
    """Each patient with a new antibody beside up to ``most`` without one of the same gender, race and age.

    Candidates stand in an order that only their ids decide. They are dealt out
    in rounds, one to each case, so every case has about as many as the others
    like it; a case that gets none keeps a row.
    """
    alike = ["gender", "race2", "age"]
    patients = materialize(features.groupBy("mrn").agg(
        F.min("gender").alias("gender"), F.min("race2").alias("race2"), F.floor(F.min("age")).cast("int").alias("age"),
        F.max("rbc").alias("rbc"), F.max(F.col("antibody") == "Anti+").alias("case"),
    ).withColumn("drawn", F.xxhash64("mrn")))
    cases = numbered(patients.where("case"), alike, ["mrn"], "number")
    candidates = numbered(patients.where(~F.col("case")), alike, ["drawn", "mrn"], "turn")
    per_kind = cases.groupBy(*alike).agg(F.count(F.lit(1)).alias("cases"))
    dealt = join_null_safe(candidates, per_kind, alike, "inner").where(F.col("turn") < most * F.col("cases")).select(
        *alike, (F.col("turn") % F.col("cases")).alias("number"),
        F.col("mrn").alias("control_mrn"), F.col("rbc").alias("control_rbc"),
    )
    return join_null_safe(cases, dealt, [*alike, "number"], "left").select(
        "mrn", "control_mrn", *alike, "rbc", "control_rbc"
    )


def antibody_risk_model(features: DataFrame) -> DataFrame:
    """Odds of a new antibody by red-cell units, adjusted for age, gender and race.

    An unpenalised logistic regression over the stays with known age and race
    and gender F or M. Equal observations are counted first; each Newton step
    is one aggregate over those counts and returns twenty sums. Without a
    unique finite solution all values but ``n`` are null.
    """
    observed = features.where(F.col("age").isNotNull() & F.col("race2").isNotNull() & F.col("gender").isin("F", "M"))
    counts = materialize(
        observed.groupBy(
            F.col("age").cast("double").alias("age"),
            (F.col("gender") == "M").cast("double").alias("male"),
            (F.col("race2") == RACE_LEVELS[0]).cast("double").alias("african_american"),
            F.col("rbc").cast("double").alias("rbc"),
        ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("antibody") == "Anti+").alias("positive"))
    )
    n, positive = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("positive"), F.lit(0))).first()
    fitted = _newton_fit(counts, RISK_TERMS[1:], n) if 0 < positive < n else None
    rows = []
    for k, term in enumerate(RISK_TERMS):
        if fitted is None:
            rows.append((term, None, None, None, None, None, n))
            continue
        b, error = float(fitted[0][k]), math.sqrt(fitted[1][k, k])
        low, high = b - NORMAL_95 * error, b + NORMAL_95 * error
        rows.append((term, b, error, *(float(np.exp(x)) for x in (b, low, high)), n))
    return features.sparkSession.createDataFrame(rows, RISK_SCHEMA)


def _newton_fit(counts: DataFrame, variables: tuple[str, ...], n: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and their covariance, or None if no unique finite maximum exists."""
    means = np.array(counts.agg(*[F.sum(F.col(v) * F.col("n")) / n for v in variables]).first(), float)
    spreads = counts.agg(*[F.sqrt(F.sum((F.col(v) - m) ** 2 * F.col("n")) / n) for v, m in zip(variables, means.tolist())])
    spreads = np.array(spreads.first(), float)
    if not (spreads > 0).all():
        return None
    x = [F.lit(1.0), *((F.col(v) - m) / s for v, m, s in zip(variables, means.tolist(), spreads.tolist()))]
    size = len(x)
    cells = [(i, j) for i in range(size) for j in range(i, size)]

    def at(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean log-likelihood, its slope and its negated curvature."""
        margin = sum((float(w) * c for w, c in zip(b[1:], x[1:])), F.lit(float(b[0])))
        rows = counts.select("n", "positive", margin.alias("m"), *[c.alias(f"x{i}") for i, c in enumerate(x)])
        rows = rows.withColumn("p", 1 / (1 + F.exp(-F.col("m"))))
        log_sum = F.greatest("m", F.lit(0.0)) + F.log1p(F.exp(-F.abs("m")))
        miss, weight = F.col("positive") - F.col("n") * F.col("p"), F.col("n") * F.col("p") * (1 - F.col("p"))
        sums = rows.agg(
            F.sum(F.col("positive") * F.col("m") - F.col("n") * log_sum),
            *[F.sum(miss * F.col(f"x{i}")) for i in range(size)],
            *[F.sum(weight * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in cells],
        ).first()
        sums = np.array(sums, float) / n
        curvature = np.zeros((size, size))
        for (i, j), value in zip(cells, sums[1 + size :]):
            curvature[i, j] = curvature[j, i] = value
        return sums[0], sums[1 : 1 + size], curvature

    b = np.zeros(size)
    value, slope, curvature = at(b)
    for _ in range(NEWTON_STEPS):
        if np.linalg.cond(curvature) > 1e12:
            return None
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < 1e-9:
            break
        new = at(b + step)
        while new[0] < value - 1e-12 and np.abs(step).max() > 1e-9:
            step = step / 2
            new = at(b + step)
        b, (value, slope, curvature) = b + step, new
    else:
        return None  # the weights keep growing: the variables separate the outcomes
    # Back from standardised variables to their own units.
    back = np.diag(np.r_[1.0, 1 / spreads])
    back[0, 1:] = -means / spreads
    return back @ b, back @ np.linalg.inv(curvature * n) @ back.T
