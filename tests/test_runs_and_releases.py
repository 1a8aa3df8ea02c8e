"""Study runs repeated into one folder, CSV extracts, patient traces and the deidentified release."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cohortflow import jobs
from cohortflow.functions.times import parse_text_time
from cohortflow.plans import ingest, trace
from cohortflow.sources.csv_files import column_report, read_csv_extract
from cohortflow.sources.extracts import EXTRACT_TABLES, SchemaMismatch
from cohortflow.sources.tables import read_table
from sqlcheck import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("run, output", [
    (jobs.tables_1_and_3_run, "dose_response"),
    (jobs.table_4_run, "followup_eligible"),
    (jobs.table_2_and_figures_run, "markers_by_race"),
])
def test_a_rerun_replaces_each_output_after_a_broken_one(spark, tmp_path, run, output):
    first = rows(run(spark, data_dir("odd"), str(tmp_path)))
    before = rows(read_table(spark, str(tmp_path / output)))
    # A second run that stopped while it wrote one output.
    broken = tmp_path / output / "v=00000002"
    broken.mkdir()
    (broken / "part-00000.parquet").write_bytes(b"half a file")
    assert rows(read_table(spark, str(tmp_path / output))) == before
    assert rows(run(spark, data_dir("odd"), str(tmp_path))) == first
    assert rows(read_table(spark, str(tmp_path / output))) == before
    assert (tmp_path / output / "v=00000003" / "_SUCCESS").exists()


@pytest.mark.parametrize("run", [jobs.table_4_run, jobs.deidentified_release])
def test_rows_are_not_read_only_to_count_them(spark, monkeypatch, run):
    monkeypatch.setattr(DataFrame, "count", lambda rows: pytest.fail("the rows are read to count them"))
    assert run(spark, data_dir("odd")).collect()


def test_empty_extracts_give_empty_results(spark, tmp_path):
    for name in EXTRACT_TABLES:
        spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    written = {row["output"]: row["rows"] for row in jobs.table_4_run(spark, str(tmp_path)).collect()}
    assert written.pop("timing_summary") == 4 and set(written.values()) == {0}
    assert jobs.deidentified_release(spark, str(tmp_path)).count() == 0


def test_texts_that_are_no_times_are_set_aside(spark):
    # Made-up texts: a time, no value (three ways), and three that cannot be read.
    texts = ["1/2/2015 3:04", None, " NA ", "", "2/30/2016 1:00", "soon", "2015-01-02"]
    orders = spark.createDataFrame([(text, "soon") for text in texts], "ord_dt string, cancel_dt string")
    bad = ingest.bad_time_values(orders, "orders", ("ord_dt", "cancel_dt"), parse_text_time)
    assert rows(bad) == sorted(
        [("orders", "ord_dt", text) for text in texts[-3:]] + [("orders", "cancel_dt", "soon")] * len(texts), key=str
    )
    filters = [line for line in bad._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("regexp" in line for line in filters)


def test_bad_flag_cells_are_reported(spark, caplog):
    one = spark.createDataFrame([("pre_01", 7)], "column_name string, value int")
    assert ingest.report_flag_cells(one) == 1 and "1 antibody review flag" in caplog.text
    assert ingest.report_flag_cells(one.limit(0), strict=True) == 0
    with pytest.raises(ingest.InvalidFlags):
        ingest.report_flag_cells(one, strict=True)


HEADER = "mrn,ord,ord_dt,cancel_dt,cancel_r,cancel_p,complete_dt,status"
# Made-up orders: quotes, commas, line breaks and outer spaces are text; the last three do not fit.
CSV_ROWS = """
1,ABO,1/2/2015 3:04,NA,"said ""no"", then
 yes",,NA, Final
2,NA ,,,"",x,NA,"NA"
x9,ABO,NA,NA,NA,NA,NA,Sent
3,ABO,NA
4,ABO,NA,NA,NA,NA,NA,Sent,more
"""


def test_csv_rows_that_do_not_fit_are_set_aside(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(HEADER + CSV_ROWS)
    read = read_csv_extract(spark, str(tmp_path / "orders.csv"), "screen_orders")
    assert rows(read.typed) == [
        (1, "ABO", "1/2/2015 3:04", None, 'said "no", then\n yes', None, None, " Final"),
        (2, "NA ", None, None, None, "x", None, None),
    ]
    aside = {tuple(row["misfits"]): row["record"] for row in read.set_aside.collect()}
    assert set(aside) == {("mrn",), ("number of fields",)} and "x9" in aside[("mrn",)]
    assert read.set_aside.count() == 3
    report = {row["column_name"]: (row["n_rows"], row["n_missing"], row["n_distinct"]) for row in column_report(read.typed, "t").collect()}
    assert report["mrn"] == (2, 0, 2) and report["status"] == (2, 1, 1) and report["cancel_dt"] == (2, 2, 0)
    assert {row["n_rows"] for row in column_report(read.typed.limit(0), "t").collect()} == {0}


@pytest.mark.parametrize("header", [HEADER + ",more", HEADER.replace("ord_dt", "when"), HEADER.replace(",status", "")])
def test_csv_with_other_columns_is_refused(spark, tmp_path, header):
    (tmp_path / "orders.csv").write_text(header + CSV_ROWS)
    with pytest.raises(SchemaMismatch):
        read_csv_extract(spark, str(tmp_path / "orders.csv"), "screen_orders")


def test_a_trace_lists_each_row_of_requested_patients_once(spark):
    asked = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (8, None), (None, "c")], "mrn long, reason string")
    units = spark.createDataFrame([(1, "u1"), (1, "u1"), (2, "u2"), (None, "u3")], "mrn long, unit_no string")
    units = units.selectExpr("*", "timestamp_ntz'2015-01-02 03:00:00' AS ts")
    orders = spark.createDataFrame([(1, "1/1/2015 5:00"), (2, "1/1/2015 6:00")], "mrn long, ord_dt string")
    reviews = spark.createDataFrame([(1, 2, "1/3/2015")], "mrn long, dev int, devo_date_1 string")
    spans = units.limit(0).selectExpr("mrn", "ts AS exposure_ts")
    mine = [trace.requested_rows(t, asked) for t in (spans, units, reviews, orders)]
    found = trace.subject_trace(*mine)
    assert [(r["source"], str(r["at"]), r["mrn"], r["unit_no"], r["dev"]) for r in found.orderBy("at").collect()] == [
        ("screen_orders", "2015-01-01 05:00:00", 1, None, None),
        ("transfusions", "2015-01-02 03:00:00", 1, "u1", None),
        ("transfusions", "2015-01-02 03:00:00", 1, "u1", None),
        ("antibody_reviews", "2015-01-03 00:00:00", 1, None, 2),
    ]


def test_a_release_keeps_intervals_and_hides_patients(spark, tmp_path):
    out, key = str(tmp_path / "out"), str(tmp_path / "key")
    released = jobs.deidentified_release(spark, data_dir("odd"), out, key)
    plain = jobs.subject_timeline(spark, data_dir("odd")).select("mrn", "kind", "event_ts").collect()

    first, expected, given = {}, defaultdict(Counter), defaultdict(Counter)
    for mrn, _, at in plain:
        first[mrn] = min(first.get(mrn, at), at)
    for mrn, kind, at in plain:
        expected[mrn][kind, round((at - first[mrn]).total_seconds() / 86400, 6)] += 1
    moved = {}
    for row in released.collect():
        given[row["study_id"]][row["kind"], round(row["days_since_first"], 6)] += 1
        moved[row["study_id"]] = min(moved.get(row["study_id"], row["event_ts"]), row["event_ts"])
    assert Counter(map(str, map(sorted, map(Counter.items, expected.values())))) == Counter(
        map(str, map(sorted, map(Counter.items, given.values())))
    )
    assert {(a.hour, a.minute) for a in moved.values()} == {(a.hour, a.minute) for a in first.values()}
    assert not set(moved.values()) <= set(first.values())

    names = {"admissions", "transfusions", "screen_orders", "antibody_reviews", "antibody_findings"}
    assert set(os.listdir(out)) == names
    for name in names:
        table, source = read_table(spark, f"{out}/{name}"), spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))
        assert table.count() == source.count()
        assert not {"mrn", "frn", "encounter_key", "unit_no"} & set(table.columns)
    assert rows(jobs.deidentified_release(spark, data_dir("odd"), out, key)) == rows(released)
    assert rows(jobs.deidentified_release(spark, data_dir("odd"))) != rows(released)
