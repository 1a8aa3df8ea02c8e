"""Streams over extracts stored as folders of part files, and merges that keep what is known."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans import markers
from cohortflow.sources.tables import KeyedTable
from cohortflow.streaming.jobs import BatchTable, LatestTable
from sqlcheck import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streams_read_extracts_stored_as_folders(spark, tmp_path):
    source = data_dir("odd")
    for name in ("transfusions", "screen_orders", "admissions"):
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (
        jobs.incremental_transfusion_load,
        jobs.streaming_daily_units,
        jobs.streaming_stay_exposure_counts,
        jobs.streaming_screen_prior_exposure,
    ):
        expected = rows(job(spark, source))
        assert expected and rows(job(spark, str(tmp_path))) == expected, job.__name__


def test_a_later_partial_extract_never_clears_a_known_antibody(spark):
    schema = "mrn long, antigen string, history boolean, formed boolean, first_formed timestamp_ntz"
    day = F.lit("2015-01-02 00:00:00").cast("timestamp_ntz")
    known = spark.createDataFrame([(1, "E", True, False, None), (2, "K", False, True, None)], schema)
    found = spark.createDataFrame([(1, "E", False, True, None)], schema).withColumn("first_formed", day)
    merged = {(r.mrn, r.antigen): (r.history, r.formed, str(r.first_formed)) for r in markers.merge_registries(known, found).collect()}
    assert merged == {(1, "E"): (True, True, "2015-01-02 00:00:00"), (2, "K"): (False, True, "None")}


def test_repeated_and_broken_writes_leave_one_full_copy(spark, tmp_path):
    one, two = (spark.createDataFrame([(k,)], "k long") for k in (1, 2))
    batches = BatchTable(spark, str(tmp_path / "batches"), "k long")
    batches.write(one, 0)
    batches.write(one, 0)
    batches.write(two, 10)
    (tmp_path / "batches" / "batch=0-2").mkdir()  # a write that broke off
    assert rows(batches.read()) == [(1,), (2,)] and rows(batches.read(below=10)) == [(1,)]

    table = KeyedTable(spark, str(tmp_path / "keyed"), ["k"], "k long")
    table.upsert(one)
    (tmp_path / "keyed" / "v=00000002").mkdir()
    table.upsert(two)
    assert rows(table.read()) == [(1,), (2,)]


def test_a_stream_takes_up_new_files_where_it_stopped(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    table = spark.read.parquet(os.path.join(data_dir("odd"), "transfusions.parquet"))
    early = F.pmod(F.xxhash64("unit_no"), F.lit(2)) == 0
    for part in (early, ~early):
        table.where(part).coalesce(1).write.mode("append").parquet(f"{source}/transfusions.parquet")
        loaded = jobs.incremental_transfusion_load(spark, source, out)
        found = rows(loaded)
    assert found == rows(jobs.incremental_transfusion_load(spark, data_dir("odd")))


def test_a_batch_writes_only_what_it_changes(spark, tmp_path):
    table = LatestTable(spark, str(tmp_path), ["k"], "k long, v string", merge_every=3)
    expected: dict = {}
    for batch, changed in enumerate([{k: "a" for k in range(500)}, {3: "b", None: "b"}, {3: "c"}, {7: "d"}, {3: "e"}]):
        expected |= changed
        table.write(spark.createDataFrame(list(changed.items()), "k long, v string"), batch)
        assert spark.read.parquet(table.changes.batches()[batch]).count() == len(changed)
        assert rows(table.read()) == sorted(expected.items(), key=str)
    assert list(table.merged.batches()) == [2]
    # A batch that is replayed after a restart changes nothing.
    table.write(spark.createDataFrame([(3, "e")], "k long, v string"), 4)
    assert rows(table.read()) == sorted(expected.items(), key=str)
