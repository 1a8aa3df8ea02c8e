"""All records of patients that someone asked to trace."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import parse_text_date, parse_text_time


def requested_rows(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of requested patients, each once however often its patient was asked for."""
    return rows.join(requests.select("mrn").where(F.col("mrn").isNotNull()).distinct(), "mrn", "left_semi")


def subject_trace(intervals: DataFrame, transfusions: DataFrame, antibody_reviews: DataFrame, screen_orders: DataFrame) -> DataFrame:
    """Follow-up intervals, transfusions, reviews and screen orders in one table.

    ``source`` names the table a row comes from and ``at`` its main time: the
    transfusion, the first onset date or the order. The columns of all four
    tables follow, null where a row's table has none; repeated rows stay repeated.
    """
    parts = {
        "followup_intervals": (intervals, F.col("exposure_ts")),
        "transfusions": (transfusions, F.col("ts")),
        "antibody_reviews": (antibody_reviews, parse_text_date("devo_date_1")),
        "screen_orders": (screen_orders, parse_text_time("ord_dt")),
    }
    tagged = [rows.select(F.lit(source).alias("source"), at.alias("at"), "*") for source, (rows, at) in parts.items()]
    return functools.reduce(functools.partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
