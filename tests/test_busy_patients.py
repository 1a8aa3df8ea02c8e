"""Neither one patient with most of the events nor very many patients may bring them all into one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import slices
from cohortflow.operators.timeline import count_and_latest_before, next_events
from cohortflow.plans import followup, onsets, release

EVENTS = 4000


@pytest.fixture
def plain_shuffles(spark):
    """Joins shuffle and keep their partitions, as they do on large tables."""
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def busy(spark, columns: str):
    """Events of patient 1, one every six hours."""
    at = "timestamp_ntz'2015-01-01 00:00:00' + make_dt_interval(0, 6 * CAST(id AS INT)) AS ts"
    return spark.range(0, EVENTS, 1, 8).selectExpr("1L AS mrn", at, columns)


def most_in_a_task(rows) -> int:
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_slices_follow_the_number_of_events(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", EVENTS // 40)
    events = busy(spark, "1 AS kind_rank")
    following = next_events(events, ["ts"], ts="ts")
    assert most_in_a_task(following) < EVENTS / 4
    assert following.where("next1_ts = ts + INTERVAL 6 HOURS AND next2_ts = ts + INTERVAL 12 HOURS").count() == EVENTS - 2
    found = count_and_latest_before(events.select("mrn", F.col("ts").alias("ord_ts")), events, 0.0)
    assert most_in_a_task(found) < EVENTS / 4
    assert found.agg(F.sum("n_before")).first()[0] == EVENTS * (EVENTS - 1) // 2


def test_units_before_an_onset_are_not_gathered_by_patient(spark, plain_shuffles, monkeypatch):
    seen, join = [], onsets.interval_join
    monkeypatch.setattr(onsets, "interval_join", lambda events, *a, **k: seen.append(events) or join(events, *a, **k))
    units = busy(spark, "'RBC' AS content")
    stay = "1L AS mrn, timestamp_ntz'2015-01-01 00:00:00' AS admit_ts, timestamp_ntz'2015-03-01 00:00:00' AS discharge_ts, timestamp_ntz'2015-03-01 00:00:00' AS last_ts"
    onset = spark.range(1).selectExpr("1L AS mrn", "timestamp_ntz'2015-02-01 00:00:00' AS onset_ts")
    found = onsets.time_to_onset(spark.range(1).selectExpr(*stay.split(", ")), units, onset)
    assert [row["days"] for row in found.collect()] == [0.75]
    assert most_in_a_task(seen[0]) < EVENTS / 4
def test_released_events_of_a_patient_meet_the_first_one_in_many_tasks(spark, monkeypatch, plain_shuffles):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", EVENTS // 40)
    units = busy(spark, "'p' AS study_id").drop("mrn")
    orders = units.select("study_id", F.lit("x").alias("ord"), F.col("ts").alias("ord_ts"), F.lit("x").alias("status"), F.col("ts").alias("complete_ts"))
    flags = ", ".join(f"during_{i:02d} int" for i in range(1, 19))
    reviews = spark.createDataFrame([], f"study_id string, dev int, onset_1 timestamp_ntz, {flags}")
    timeline = release.released_timeline({"transfusions": units, "screen_orders": orders, "antibody_reviews": reviews})
    assert most_in_a_task(timeline) < EVENTS / 4
    assert timeline.agg(F.min("days_since_first"), F.max("days_since_first"), F.count("*")).first() == (0.0, (EVENTS - 1) / 4, 2 * EVENTS)


def test_follow_up_timelines_are_not_gathered_by_patient(spark, plain_shuffles, monkeypatch):
    seen = []
    monkeypatch.setattr(followup, "next_events", lambda timeline, *a, **k: seen.append(timeline) or next_events(timeline, *a, **k))
    units = busy(spark, "'RBC' AS content")
    orders = spark.createDataFrame([(1, "TYPE AND SCREEN", "1/1/2025 5:00", None, None, None, None, "Completed"), (1, "TYPE AND SCREEN", "1/3/2025 5:00", None, None, None, None, "Completed")],
                                   "mrn long, ord string, ord_dt string, cancel_dt string, cancel_r string, cancel_p string, complete_dt string, status string")
    eligible = spark.createDataFrame([(1, "negative")], "mrn long, arm string")
    none = spark.createDataFrame([], "mrn long, onset_ts timestamp_ntz")
    assert followup.screen_intervals(eligible, orders, units, none).count() == 1
    assert most_in_a_task(seen[0]) < EVENTS / 4


def test_follow_up_patients_are_grouped_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", EVENTS // 20)
    patients = spark.range(1, EVENTS + 1, 1, 8).withColumnRenamed("id", "mrn")
    # Every patient has two units a day before the one screen, the last patient only one.
    units = patients.selectExpr("mrn", "explode(sequence(1, IF(mrn < 4000, 2, 1))) AS _i", "'RBC' AS content", "timestamp_ntz'2015-01-01 00:00:00' AS ts")
    at = "timestamp_ntz'2015-01-02 00:00:00'"
    orders = patients.selectExpr("mrn", "'TYPE AND SCREEN' AS ord", f"{at} AS ord_ts", "'Completed' AS status", f"{at} AS complete_ts")
    # Patient 1 is positive and in the cohort, 2 positive and outside it, 3 in neither arm; cohort stays repeat.
    stays = patients.where("mrn NOT IN (2, 3)")
    reviews = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (5, 0), (None, 1)], "mrn long, dev int")
    found = followup.followup_eligible(stays.unionByName(stays), reviews, orders, units)
    assert most_in_a_task(found) < EVENTS / 4
    rows = {row["mrn"]: (row["arm"], row["pairs"]) for row in found.collect()}
    assert found.count() == len(rows) == EVENTS - 2
    assert {mrn for mrn, (arm, _) in rows.items() if arm == "positive"} == {1, 2}
    assert 3 not in rows and EVENTS not in rows and {pairs for _, pairs in rows.values()} == {2}
