"""Streaming maintenance of transfusion tables and in-window counts.

Every job writes through ``foreachBatch`` into a table that is safe to replay:
a micro-batch replayed after a restart rewrites exactly what its first run
wrote, and the checkpoint (offsets plus aggregation state) ensures no input
file is skipped or counted twice. Late rows are never dropped: there is no
watermark on event time, and the state that is kept is bounded by the
number of stays or (day, product) cells, not by the number of rows. A batch
writes the rows it changes and leaves the rest of its table alone.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.times import days_between, parse_text_time
from cohortflow.operators.intervals import interval_join
from cohortflow.operators.relational import join_null_safe
from cohortflow.operators.timeline import count_and_latest_before
from cohortflow.plans.cohort import REPORT_RULES, STAY_KEY, FeatureRules, distinct_stays
from cohortflow.plans.followup import SCREEN_GAP_HOURS
from cohortflow.plans.prepare import PRODUCTS, rbc_units
from cohortflow.sources.extracts import TRANSFUSIONS

_BATCH = re.compile(r"^batch=(\d+)-(\d+)$")

TRANSFUSION_COLUMNS = [f.name for f in TRANSFUSIONS.fields]
TRANSFUSION_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSFUSIONS.fields)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


class BatchTable:
    """An append-only Parquet table of one folder per attempt at a micro-batch.

    A replayed batch gets a folder of its own and readers take each batch's
    last finished one, so a replay is harmless and nothing is ever replaced.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, schema

    def _attempts(self, complete: bool) -> list[tuple[int, int, str]]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for st in fs.listStatus(path):
            m = _BATCH.match(st.getPath().getName())
            if m and (not complete or fs.exists(st.getPath().suffix("/_SUCCESS"))):
                found.append((int(m.group(1)), int(m.group(2)), os.path.join(self.root, m.group(0))))
        return sorted(found)

    def batches(self, below: int | None = None, after: int = -1) -> dict[int, str]:
        """Each batch's folder: of repeated attempts, the last one that was written in full."""
        last = {batch: path for batch, _, path in self._attempts(complete=True)}
        return {batch: path for batch, path in last.items() if batch > after and (below is None or batch < below)}

    def read(self, below: int | None = None) -> DataFrame:
        return self._read(self.batches(below))

    def _read(self, batches: dict[int, str]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*batches.values())

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = sum(batch == batch_id for batch, _, _ in self._attempts(complete=False))
        df.write.parquet(os.path.join(self.root, f"batch={batch_id}-{attempt}"))


class LatestTable:
    """A table of which each micro-batch replaces the keys that it brings anew.

    A batch writes only its own rows; readers take each key's rows from the
    last batch that had the key. Now and then a batch also writes all current
    rows together, so that readers start from there.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, merge_every: int = 50):
        self.keys, self.merge_every = keys, merge_every
        self.columns = [c.split()[0] for c in schema.split(", ")]
        self.changes = BatchTable(spark, os.path.join(root, "changes"), schema + ", batch_id bigint")
        self.merged = BatchTable(spark, os.path.join(root, "merged"), schema + ", batch_id bigint")

    def _current(self) -> DataFrame:
        merged = self.merged.batches()
        last = max(merged, default=-1)
        rows = self.merged._read({k: v for k, v in merged.items() if k == last}).unionByName(
            self.changes._read(self.changes.batches(after=last))
        )
        latest = rows.groupBy(*self.keys).agg(F.max("batch_id").alias("_latest"))
        return join_null_safe(rows, latest, self.keys, "inner").where(F.col("batch_id") == F.col("_latest")).drop("_latest")

    def read(self) -> DataFrame:
        return self._current().select(*self.columns)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.changes.write(df.select(*self.columns, F.lit(batch_id).cast("long").alias("batch_id")), batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self.merged.write(self._current(), batch_id)


def new_rows_only(batch: DataFrame, existing: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct batch rows that are not already in ``existing`` (null equals null).

    The existing table is first reduced to the rows that match the batch (a
    semi join, for which the planner can broadcast the small batch), then the
    batch is anti-joined against that small remainder.
    """
    distinct = batch.select(*columns).distinct()
    probe = distinct.select(*[F.col(c).alias(f"_b_{c}") for c in columns])
    cond = None
    for c in columns:
        e = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        cond = e if cond is None else cond & e
    present = existing.join(probe, cond, "left_semi")
    back = present.select(*[F.col(c).alias(f"_p_{c}") for c in columns])
    cond2 = None
    for c in columns:
        e = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        cond2 = e if cond2 is None else cond2 & e
    return distinct.join(back, cond2, "left_anti")


def incremental_transfusion_load(stream: DataFrame, target_root: str, checkpoint: str, available_now: bool = True) -> BatchTable:
    """Merge each micro-batch of transfusion rows into a table without repeats.

    Equal rows were documented at the same time, so a batch is compared only
    with rows of its own span of ``recorded_ts``. Rows arrive in about that
    order, which lets the Parquet reader pass over nearly all of the table.
    """
    spark = stream.sparkSession
    table = BatchTable(spark, target_root, TRANSFUSION_DDL)

    def merge(batch: DataFrame, batch_id: int) -> None:
        recorded = F.col("recorded_ts")
        first, last = batch.agg(F.min(recorded), F.max(recorded)).first()
        # As text, the times have no zone to be converted from.
        span = recorded.between(*[F.lit(None if at is None else str(at)).cast("timestamp_ntz") for at in (first, last)])
        near = table.read(below=batch_id).where(span | recorded.isNull())
        table.write(new_rows_only(batch, near, TRANSFUSION_COLUMNS), batch_id)

    _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)
    return table


DAILY_UNITS_DDL = "day date, content string, units bigint"


def streaming_daily_units(stream: DataFrame, target_root: str, checkpoint: str, available_now: bool = True) -> LatestTable:
    """Units per (calendar day of ts, exact content), late rows in their own day."""
    spark = stream.sparkSession
    table = LatestTable(spark, target_root, ["day", "content"], DAILY_UNITS_DDL)
    counts = (
        stream.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"), "content")
        .agg(F.count(F.lit(1)).alias("units"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)
    return table


STAY_COUNTS_DDL = (
    "mrn bigint, encounter_key string, admit_ts timestamp_ntz, discharge_ts timestamp_ntz, "
    "rbc bigint, plasma bigint, cryo bigint, pp bigint"
)


def streaming_stay_exposure_counts(
    stream: DataFrame, cohort: DataFrame, target_root: str, checkpoint: str,
    rules: FeatureRules = REPORT_RULES, available_now: bool = True,
) -> LatestTable:
    """Per-stay in-window product counts kept current as transfusions arrive.

    The stream is joined to the static stays (a stream-static join on the
    patient key with the window as a residual condition) and counted per
    stay; updated counts replace the stay's row in the table.
    """
    spark = stream.sparkSession
    table = LatestTable(spark, target_root, STAY_KEY, STAY_COUNTS_DDL)
    stays = distinct_stays(cohort)
    tx = stream.where(F.col("ts").isNotNull() & F.col("content").isin(*PRODUCTS.values())).select(
        "mrn", "content", "ts"
    )
    kinds = {w.kind: w for w in rules.windows.values()}
    pairs = interval_join(tx, stays, {f"_in_{k}": w for k, w in kinds.items()}, last=None)
    counts = pairs.groupBy(*STAY_KEY).agg(*[
        F.count_if((F.col("content") == PRODUCTS[name]) & F.col(f"_in_{w.kind}")).cast("long").alias(name)
        for name, w in rules.windows.items()
    ])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)
    return table


def stay_counts_result(table: LatestTable, cohort: DataFrame) -> DataFrame:
    """Every distinct stay with its maintained counts, 0 where none arrived."""
    out = join_null_safe(distinct_stays(cohort), table.read(), STAY_KEY, "left")
    return out.select(*STAY_KEY, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in PRODUCTS])


PRIOR_DDL = "mrn bigint, ord_ts timestamp_ntz, status string, exposure_ts timestamp_ntz, days double"
EVENT_DDL = "mrn bigint, kind string, ord_ts timestamp_ntz, status string, content string, ts timestamp_ntz"


def streaming_screen_prior_exposure(
    screens: DataFrame, transfusions: DataFrame, log_root: str, result_root: str, checkpoint: str,
    available_now: bool = True,
) -> LatestTable:
    """Latest red-cell unit more than 12 h before each screen, over two streams.

    Both streams are stacked into one event log (one folder per micro-batch).
    Each batch recomputes the answers of the patients it touched from their
    whole log, which replace the patients' earlier answers. A late transfusion
    therefore revises the screens it precedes.
    """
    spark = screens.sparkSession
    log = BatchTable(spark, log_root, EVENT_DDL)
    results = LatestTable(spark, result_root, ["mrn"], PRIOR_DDL)
    s = screens.select(
        "mrn", F.lit("screen").alias("kind"), parse_text_time("ord_dt").alias("ord_ts"), "status",
        F.lit(None).cast("string").alias("content"), F.lit(None).cast("timestamp_ntz").alias("ts"),
    ).where(F.col("ord_ts").isNotNull())
    t = transfusions.select(
        "mrn", F.lit("transfusion").alias("kind"), F.lit(None).cast("timestamp_ntz").alias("ord_ts"),
        F.lit(None).cast("string").alias("status"), "content", "ts",
    )
    events = s.unionByName(t)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        everything = log.read(below=batch_id + 1)
        touched = batch.select("mrn").distinct()
        mine = everything.join(touched, "mrn", "left_semi")
        sc = mine.where(F.col("kind") == "screen").select(
            "mrn", F.lit(None).cast("string").alias("ord"), F.lit(None).cast("string").alias("ord_dt"),
            "ord_ts", "status",
        )
        tx = mine.where(F.col("kind") == "transfusion").select("mrn", "content", "ts")
        results.write(_prior_from_typed(sc, tx), batch_id)

    _run(events.writeStream.foreachBatch(refresh), checkpoint, available_now)
    return results


def _prior_from_typed(screens: DataFrame, transfusions: DataFrame) -> DataFrame:
    found = count_and_latest_before(screens.select("mrn", "ord_ts", "status"), rbc_units(transfusions), SCREEN_GAP_HOURS)
    return found.select(
        "mrn", "ord_ts", "status", F.col("latest_before").alias("exposure_ts"),
        days_between("ord_ts", "latest_before").alias("days"),
    )
