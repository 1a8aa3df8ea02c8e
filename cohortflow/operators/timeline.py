"""Per-patient event timelines: merging, next events, running counts, as-of.

One patient can hold a large share of all events, so no operator here puts a
patient's whole timeline into one window partition. The events of all patients
are sorted by patient and time and cut into slices of about equal count,
windows run per (patient, slice), and what crosses a slice's edge is added to
the slice as a few rows of its own, so no second join of all events is needed:

* ``next_events``: the first events of the patient's following slices;
* ``count_and_latest_before``: one row that stands for the events of the
  patient's earlier slices;
* ``count_pairs_before``: totals per slice, combined afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.times import shift_hours
from cohortflow.operators.slices import slice_count, sliced


def time_bucket(ts: Column, bucket_hours: float) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    width = int(bucket_hours * 3_600_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MICROSECOND", epoch, ts) / F.lit(width)).cast("long")


@dataclass(frozen=True)
class TimelineSource:
    """One event table feeding a timeline.

    ``kind`` names the events and ``rank`` breaks ties at equal times (lower
    first). ``ts`` is the event time column; ``carry`` lists extra columns
    to keep (missing ones are null in the other sources).
    """

    df: DataFrame
    kind: str
    rank: int
    ts: str
    key: str = "mrn"
    carry: tuple[str, ...] = ()


def event_timeline(sources: Sequence[TimelineSource], key: str = "mrn") -> DataFrame:
    """Stack event tables into (key, event_ts, kind, kind_rank, carried...).

    Rows with a null time are left out. Repeated source rows stay repeated.
    """
    carried = []
    for s in sources:
        for c in s.carry:
            if c not in carried:
                carried.append(c)
    parts = []
    for s in sources:
        types = dict(s.df.dtypes)
        cols = [
            F.col(s.key).alias(key),
            F.col(s.ts).alias("event_ts"),
            F.lit(s.kind).alias("kind"),
            F.lit(s.rank).alias("kind_rank"),
        ]
        for c in carried:
            cols.append(F.col(c) if c in types else F.lit(None).alias(c))
        parts.append(s.df.where(F.col(s.ts).isNotNull()).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def next_events(
    timeline: DataFrame,
    payload: Sequence[str],
    steps: int = 2,
    key: str = "mrn",
    ts: str = "event_ts",
    order: Sequence[str] = ("kind_rank",),
    prefix: Sequence[str] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add the ``payload`` of each event's next ``steps`` events per key.

    Events are ordered by ``ts`` and then ``order``. Output columns are
    ``{prefix[i]}_{col}`` (default ``next{i+1}``), null when the key has no
    such event. Ties in the full order are broken arbitrarily.
    """
    prefix = list(prefix or [f"next{i}" for i in range(1, steps + 1)])
    slices = slices or slice_count(timeline)
    rows = sliced(timeline, [key, ts, *order], slices)
    w = Window.partitionBy(key, "_slice").orderBy(ts, *order)
    heads = (
        rows.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= steps)
        .groupBy(key, "_slice")
        .agg(F.sort_array(F.collect_list(F.struct("_rn", F.struct(*timeline.columns).alias("_event")))).alias("_heads"))
    )
    later = Window.partitionBy(key).orderBy("_slice")
    following = F.flatten(F.array_compact(F.array(*[F.lead("_heads", k).over(later) for k in range(1, steps + 1)])))
    borrowed = heads.select("_slice", F.slice(following, 1, steps).alias("_next")).select("_slice", F.explode("_next").alias("_head"))
    both = rows.withColumn("_own", F.lit(True)).unionByName(borrowed.select("_head._event.*", "_slice", F.lit(False).alias("_own")))
    chained = [F.lead(c, i).over(w).alias(f"{p}_{c}") for i, p in enumerate(prefix, 1) for c in payload]
    out = both.repartition(slices, key, "_slice").select(*timeline.columns, "_own", *chained)
    return out.where("_own").drop("_own")


def _events_and_targets(
    targets: DataFrame, events: DataFrame, gap_hours: float, key: str, target_ts: str, event_ts: str
) -> DataFrame:
    """Both tables as rows ``(_k, _t, _rank, _ets, _row)``, events moved ``gap_hours`` later.

    On equal times a target (rank 0) sorts before events (rank 1), so equal is
    not "before".
    """
    row = F.struct(*targets.columns)
    moved = events.where(F.col(event_ts).isNotNull()).select(
        F.col(key).alias("_k"), shift_hours(F.col(event_ts), gap_hours).alias("_t"), F.lit(1).alias("_rank"),
        F.col(event_ts).alias("_ets"),
    )
    return targets.select(
        F.col(key).alias("_k"), F.col(target_ts).alias("_t"), F.lit(0).alias("_rank"),
        F.lit(None).cast("timestamp_ntz").alias("_ets"), row.alias("_row"),
    ).unionByName(moved, allowMissingColumns=True)


def count_and_latest_before(
    targets: DataFrame,
    events: DataFrame,
    gap_hours: float,
    key: str = "mrn",
    target_ts: str = "ord_ts",
    event_ts: str = "ts",
    slices: int | None = None,
) -> DataFrame:
    """For each target row, count and latest time of events of the same key
    with ``event_ts + gap < target_ts`` (strictly), at any distance.

    Adds ``n_before`` (0 when none) and ``latest_before`` (null when none) to
    every target row; repeated target rows stay repeated. Targets with a null
    time get 0 and null.
    """
    stacked = _events_and_targets(targets, events, gap_hours, key, target_ts, event_ts)
    slices = slices or slice_count(stacked)
    rows = sliced(stacked, ["_k", "_t", "_rank"], slices)
    earlier = Window.partitionBy("_k").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Sorts before all other rows of its slice: its time is null and its rank the lowest.
    carried = rows.groupBy("_k", "_slice").agg(F.count("_ets").alias("_ne"), F.max("_ets").alias("_last")).select(
        "_k", "_slice", F.lit(-1).alias("_rank"), F.sum("_ne").over(earlier).alias("_n"), F.max("_last").over(earlier).alias("_ets")
    ).where(F.col("_n") > 0)
    counted = rows.withColumn("_n", F.when(F.col("_ets").isNotNull(), F.lit(1)).otherwise(0).cast("long"))
    w = Window.partitionBy("_k", "_slice").orderBy("_t", "_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted.unionByName(carried, allowMissingColumns=True).repartition(slices, "_k", "_slice").select(
        "_rank", "_row", F.sum("_n").over(w).alias("_before"), F.max("_ets").over(w).alias("_latest")
    )
    return running.where(F.col("_rank") == 0).select(
        *[F.col("_row")[c].alias(c) for c in targets.columns],
        F.col("_before").alias("n_before"),
        F.col("_latest").alias("latest_before"),
    )


def count_pairs_before(
    targets: DataFrame,
    events: DataFrame,
    gap_hours: float,
    key: str = "mrn",
    target_ts: str = "ord_ts",
    event_ts: str = "ts",
    slices: int | None = None,
) -> DataFrame:
    """Per key, the number of (target, event) pairs with ``event_ts + gap < target_ts``.

    Returns (key, pairs) for keys with at least one target and one event.
    Pairs are counted, never formed: a running count of events gives each
    target those before it in its slice, and a slice's targets times the
    events of all earlier slices are added from the per-slice totals. Null
    keys and times take no part.
    """
    timed = targets.where(F.col(target_ts).isNotNull() & F.col(key).isNotNull()).select(key, target_ts)
    known = events.where(F.col(key).isNotNull())
    stacked = _events_and_targets(timed, known, gap_hours, key, target_ts, event_ts).drop("_row")
    slices = slices or slice_count(stacked)
    both = sliced(stacked, ["_k", "_t", "_rank"], slices).repartition(slices, "_k", "_slice")
    w = Window.partitionBy("_k", "_slice").orderBy("_t", "_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_slice = both.withColumn("_run", F.count("_ets").over(w)).groupBy("_k", "_slice").agg(
        F.sum(F.when(F.col("_rank") == 0, F.col("_run")).otherwise(0)).alias("_inside"),
        F.count_if(F.col("_rank") == 0).alias("_nt"),
        F.count("_ets").alias("_ne"),
    ).repartition(slices, "_k")
    earlier = Window.partitionBy("_k").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum("_ne").over(earlier), F.lit(0))
    return (
        per_slice.withColumn("_pairs", F.col("_inside") + F.col("_nt") * prior)
        .groupBy("_k")
        .agg(F.sum("_pairs").alias("pairs"), F.sum("_nt").alias("_nt"), F.sum("_ne").alias("_ne"))
        .where((F.col("_nt") > 0) & (F.col("_ne") > 0))
        .select(F.col("_k").alias(key), "pairs")
    )
