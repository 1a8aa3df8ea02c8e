"""Sorted rows cut into slices of about equal count.

What needs an order over a large group (next events, running counts, ranks)
runs per (group, slice) and carries a small summary per slice over its edges,
so that no task holds a whole group, however many rows it has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.relational import join_null_safe
from cohortflow.session import materialize


#: Most rows a slice of events holds on average, so that a task's memory does not follow the input.
ROWS_PER_SLICE = 200_000


def slice_count(rows: DataFrame | int) -> int:
    """How many slices keep ``rows``, given as such or by their known number, at ``ROWS_PER_SLICE`` each.

    Partition sizes in bytes say little here: sorted events compress so well
    that a partition of moderate size can hold many millions of them.
    """
    number = rows if isinstance(rows, int) else rows.count()
    return max(1, math.ceil(number / ROWS_PER_SLICE))


def sliced(rows: DataFrame, order: Sequence[str], slices: int | None = None) -> DataFrame:
    """``rows`` with a column ``_slice`` that cuts them, sorted by ``order``, into runs of about equal count.

    Rows that are equal in all of ``order`` share a slice. Without ``slices``
    their number follows the session's shuffle settings. The rows are written
    once, because a second sort of the same rows could cut them elsewhere.
    """
    parts = [slices] if slices else []
    return materialize(rows.repartitionByRange(*parts, *order).withColumn("_slice", F.spark_partition_id()))


def numbered(rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str, slices: int | None = None) -> DataFrame:
    """``rows`` with their place ``name`` (from 0) in each group by ``order``, which must tell them apart. Null groups are equal."""
    groups = list(groups)
    cut = sliced(rows, [*groups, *order], slices)
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*groups, "_slice").count().select(*groups, "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    inside = cut.withColumn("_place", F.row_number().over(Window.partitionBy(*groups, "_slice").orderBy(*order)) - 1)
    placed = join_null_safe(inside, starts, [*groups, "_slice"], "inner")
    return placed.select(*rows.columns, (F.col("_start") + F.col("_place")).alias(name))
