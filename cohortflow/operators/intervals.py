"""Stay windows and interval joins between events and stays.

A stay has an admit time and an end (discharge, or the later of death and
discharge). The study accepts an event into a stay through one of three
windows, all inclusive and all with a grace period ``g`` (12 hours):

* ``strict``:    admit <= ts <= discharge + g
* ``last``:      ts <= last + g and (ts >= admit or ts >= last - g)
* ``discharge``: the ``last`` window with discharge as the end

In ``last`` and ``discharge`` the lower grace hangs off the end of the stay,
so it matters only for short stays or stays with no admit time. A comparison
with a null admit time is false.

The join is an equi-join on (patient, time bucket) with the window as a
residual condition. Each event falls in one fixed-width bucket; each stay is
listed under every bucket its widest window touches. A patient with very
many events and stays is then compared bucket by bucket, not all events
against all stays, and each (event, stay) pair meets in exactly one bucket
(the event's), so no pair repeats. Adaptive execution can still split a
crowded (patient, bucket) partition on the event side (skew join).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import shift_hours
from cohortflow.operators.timeline import time_bucket

GRACE_HOURS = 12.0
JOIN_BUCKET_HOURS = 24.0 * 7


@dataclass(frozen=True)
class StayWindow:
    """A window rule: ``kind`` is 'strict', 'last' or 'discharge'."""

    kind: str
    grace_hours: float = GRACE_HOURS

    def contains(self, ts: Column, admit: Column, discharge: Column, last: Column | None = None) -> Column:
        g = self.grace_hours
        if self.kind == "strict":
            return (ts >= admit) & (ts <= shift_hours(discharge, g))
        end = discharge if self.kind == "discharge" else last
        if end is None:
            raise ValueError("the 'last' window needs the last_ts column")
        lower = (ts >= admit) | (ts >= shift_hours(end, -g))
        # A null admit makes one side of the OR unknown; treat unknown as false.
        return F.coalesce(lower & (ts <= shift_hours(end, g)), F.lit(False))


STRICT = StayWindow("strict")
LAST = StayWindow("last")
DISCHARGE = StayWindow("discharge")


def window_bounds(window: StayWindow, admit: Column, discharge: Column, last: Column | None) -> tuple[Column, Column]:
    """Inclusive [low, high] that contains every accepted ts (a cheap prefilter)."""
    g = window.grace_hours
    if window.kind == "strict":
        return admit, shift_hours(discharge, g)
    end = discharge if window.kind == "discharge" else last
    return F.least(admit, shift_hours(end, -g)), shift_hours(end, g)


def interval_join(
    events: DataFrame,
    stays: DataFrame,
    windows: Mapping[str, StayWindow],
    key: str = "mrn",
    ts: str = "ts",
    admit: str = "admit_ts",
    discharge: str = "discharge_ts",
    last: str | None = "last_ts",
    keep_unmatched: bool = False,
    bucket_hours: float = JOIN_BUCKET_HOURS,
) -> DataFrame:
    """Pair each event with every stay of the same key whose window holds it.

    ``windows`` maps output flag names to window rules; one boolean column per
    entry says which windows accept the pair, and a pair is kept when at least
    one does. Events and stays keep all their columns; shared names other
    than the key are an error. Null keys never match.
    """
    clash = (set(events.columns) & set(stays.columns)) - {key}
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    lows, highs = [], []
    for w in windows.values():
        lo, hi = window_bounds(w, F.col(admit), F.col(discharge), F.col(last) if last else None)
        lows.append(lo)
        highs.append(hi)
    lo = F.least(*lows) if len(lows) > 1 else lows[0]
    hi = F.greatest(*highs) if len(highs) > 1 else highs[0]
    b_lo, b_hi = time_bucket(lo, bucket_hours), time_bucket(hi, bucket_hours)
    covered = F.when(b_lo <= b_hi, F.sequence(b_lo, b_hi))
    listed = stays.withColumn("_jb", F.explode(covered))
    e = events.withColumn("_jb", time_bucket(F.col(ts), bucket_hours)).alias("e")
    s = listed.alias("s")
    t = F.col(f"e.{ts}")
    a, d = F.col(f"s.{admit}"), F.col(f"s.{discharge}")
    l_ = F.col(f"s.{last}") if last else None
    flags = {name: w.contains(t, a, d, l_) for name, w in windows.items()}
    any_flag = None
    for c in flags.values():
        any_flag = c if any_flag is None else (any_flag | c)
    cond = (F.col(f"e.{key}") == F.col(f"s.{key}")) & (F.col("e._jb") == F.col("s._jb")) & any_flag
    joined = e.join(s, cond, "left" if keep_unmatched else "inner")
    cols = [F.col(f"e.{key}").alias(key)]
    cols += [F.col(f"e.{c}") for c in events.columns if c != key]
    cols += [F.col(f"s.{c}") for c in stays.columns if c != key]
    cols += [F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()]
    return joined.select(*cols)


def distinct_stays(cohort: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct stays with the number of cohort rows behind each (``n_rows``)."""
    return cohort.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))
