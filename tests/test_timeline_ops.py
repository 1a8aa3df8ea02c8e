"""Per-patient operators against brute-force pair loops on small made-up rows.

Tiny slices and buckets force the paths across their edges; the rows include equal times, null
keys and times, and one patient holding most of the events.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortflow.operators.intervals import DISCHARGE, LAST, STRICT, interval_join
from cohortflow.operators.slices import sliced
from cohortflow.operators.timeline import count_and_latest_before, count_pairs_before, next_events

BASE = dt.datetime(2017, 1, 1)


def ts(hours: float | None):
    return None if hours is None else BASE + dt.timedelta(hours=hours)


def made_up_events(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rng.choice([1, 1, 1, 1, 2, 3, None])
        hours = rng.choice([None] + [float(rng.randint(0, 400)) for _ in range(12)])
        rows.append((key, ts(hours)))
    # Equal times across the two sides, exactly 12 hours apart.
    rows += [(1, ts(100.0)), (1, ts(112.0)), (2, ts(50.0))]
    return rows


SLICES = [1, 7, 60]


@pytest.mark.parametrize("slices", SLICES)
def test_count_pairs_before_matches_brute_force(spark, slices):
    events = made_up_events(1, 60)
    targets = made_up_events(2, 40)
    ev = spark.createDataFrame(events, "mrn long, ts timestamp_ntz")
    tg = spark.createDataFrame(targets, "mrn long, ord_ts timestamp_ntz")
    got = {r["mrn"]: r["pairs"] for r in count_pairs_before(tg, ev, 12.0, slices=slices).collect()}
    want: dict[int, int] = {}
    for k, t in targets:
        for k2, e in events:
            if k is not None and k == k2 and t is not None and e is not None and e + dt.timedelta(hours=12) < t:
                want[k] = want.get(k, 0) + 1
    keys_with_both = {k for k, t in targets if k is not None and t is not None} & {
        k for k, e in events if k is not None and e is not None
    }
    assert set(got) == keys_with_both
    assert {k: v for k, v in got.items() if v} == want


def brute_windows(t, admit, discharge, last, g=12.0):
    gap = dt.timedelta(hours=g)
    out = {}
    out["strict"] = t is not None and admit is not None and discharge is not None and admit <= t <= discharge + gap
    for name, end in (("last", last), ("discharge", discharge)):
        ok = False
        if t is not None and end is not None and t <= end + gap:
            ok = (admit is not None and t >= admit) or t >= end - gap
        out[name] = ok
    return out


@pytest.mark.parametrize("bucket_hours", [2.0, 24.0 * 7])
def test_interval_join_matches_brute_force(spark, bucket_hours):
    rng = random.Random(7)
    stays = []
    for i in range(25):
        key = rng.choice([1, 1, 1, 2, 3, None])
        admit = rng.choice([None, float(rng.randint(0, 300))])
        length = rng.choice([0.0, 5.0, 30.0, 200.0])
        disc = None if rng.random() < 0.1 else (admit or 100.0) + length
        last = None if disc is None else disc + rng.choice([0.0, 48.0])
        stays.append((key, f"s{i}", ts(admit), ts(disc), ts(last)))
    events = [(k, f"u{i}", t) for i, (k, t) in enumerate(made_up_events(3, 80))]
    sdf = spark.createDataFrame(stays, "mrn long, stay string, admit_ts timestamp_ntz, discharge_ts timestamp_ntz, last_ts timestamp_ntz")
    edf = spark.createDataFrame(events, "mrn long, unit string, ts timestamp_ntz")
    windows = {"in_strict": STRICT, "in_last": LAST, "in_discharge": DISCHARGE}
    got = sorted(
        (r["unit"], r["stay"], r["in_strict"], r["in_last"], r["in_discharge"])
        for r in interval_join(edf, sdf, windows, bucket_hours=bucket_hours).collect()
    )
    want = []
    for k, unit, t in events:
        for k2, stay, admit, disc, last in stays:
            if k is None or k != k2:
                continue
            f = brute_windows(t, admit, disc, last)
            if any(f.values()):
                want.append((unit, stay, f["strict"], f["last"], f["discharge"]))
    assert got == sorted(want)


@pytest.mark.parametrize("slices", SLICES)
def test_latest_before_matches_brute_force(spark, slices):
    events, targets = made_up_events(4, 60), made_up_events(5, 40)
    ev = spark.createDataFrame(events, "mrn long, ts timestamp_ntz")
    tg = spark.createDataFrame(targets, "mrn long, ord_ts timestamp_ntz")
    got = sorted(map(tuple, count_and_latest_before(tg, ev, 12.0, slices=slices).collect()), key=str)
    want = []
    for k, t in targets:
        before = [e for k2, e in events if k == k2 and t is not None and e is not None and e + dt.timedelta(hours=12) < t]
        want.append((k, t, len(before), max(before, default=None)))
    assert got == sorted(want, key=str)


def test_a_busy_week_of_one_patient_is_cut_into_equal_slices(spark):
    week = [(1, ts(i / 60)) for i in range(9000)] + [(k, ts(5.0)) for k in range(2, 1000)]
    rows = sliced(spark.createDataFrame(week, "mrn long, ts timestamp_ntz"), ["mrn", "ts"], 10)
    largest = rows.groupBy("mrn", "_slice").count().agg({"count": "max"}).first()[0]
    assert largest < 2 * len(week) / 10


@pytest.mark.parametrize("slices", SLICES)
def test_next_events_matches_brute_force(spark, slices):
    rng = random.Random(11)
    rows, seen = [], set()
    for i in range(120):
        key = rng.choice([1, 1, 1, 1, 2, 3, None])
        # Sparse times, so that slices cover very different spans.
        hours = rng.choice([None, float(rng.randint(0, 40)), float(rng.randint(0, 40) * 7)])
        rank = rng.randint(1, 3)
        # Equal (time, rank) pairs have no defined order; keep the order total.
        if hours is not None and (key, hours, rank) in seen:
            continue
        seen.add((key, hours, rank))
        rows.append((key, f"e{i}", ts(hours), rank))
    df = spark.createDataFrame(rows, "mrn long, name string, event_ts timestamp_ntz, kind_rank int")
    timeline = df.where("event_ts IS NOT NULL")
    out = next_events(timeline, ["name", "event_ts"], steps=2, slices=slices)
    got = {r["name"]: (r["next1_event_ts"], r["next2_event_ts"], r["next1_name"], r["next2_name"]) for r in out.collect()}

    by_key: dict = {}
    for key, name, t, rank in rows:
        if t is not None:
            by_key.setdefault(key, []).append((t, rank, name))
    for key, events in by_key.items():
        events.sort(key=lambda e: (e[0], e[1]))
        for i, (t, rank, name) in enumerate(events):
            nxt = events[i + 1: i + 3]
            want_ts = [e[0] for e in nxt] + [None] * (2 - len(nxt))
            g = got[name]
            want_names = [e[2] for e in nxt] + [None] * (2 - len(nxt))
            assert (g[0], g[1], g[2], g[3]) == (*want_ts, *want_names), (key, name)
