"""Small relational helpers: null-safe joins, count attachment, existence flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null (``<=>``), keeping one copy of each key.

    This is still an equi-join for the planner (sort-merge or hash), not a
    nested loop.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def attach_counts(rows: DataFrame, counts: DataFrame, keys: Sequence[str], count_cols: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left-join per-key counts to rows and turn missing counts into 0."""
    joined = join_null_safe(rows, counts, keys) if null_safe else rows.join(counts, list(keys), "left")
    return joined.fillna(0, subset=list(count_cols))


def key_flag(rows: DataFrame, keys_df: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean column that is true when the row's key is in ``keys_df``.

    ``keys_df`` is reduced to its distinct keys first, so duplicate keys never
    multiply rows. A null key is never in the set.
    """
    distinct = keys_df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return rows.join(distinct, key, "left").fillna(False, subset=[flag])


def any_true(c: Column) -> Column:
    """Aggregate: true when some row is true, false otherwise (nulls are not true)."""
    return F.coalesce(F.max(F.coalesce(c, F.lit(False))), F.lit(False))


def attach_global(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of an ungrouped aggregate (exactly one row) to every row.

    The one-row side is broadcast, so each row meets one partner and nothing
    is shuffled; this is the only product of frames the library forms.
    """
    return rows.crossJoin(F.broadcast(one_row))
