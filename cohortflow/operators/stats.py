"""Descriptive statistics and hypothesis tests built from aggregates.

Exact quantiles, trimmed means, MADs and Kruskal-Wallis mid-ranks all need
the rank of each value inside its group. Values are first reduced to (value,
count), sorted and cut into slices of about equal count, ranked inside each
(group, slice) and offset by the running totals of the small per-slice table.
Slices follow the data, so one huge group spreads over as many tasks as it
needs.

Quantiles interpolate linearly between order statistics (Hyndman and Fan
type 7). Tests return null when fewer than two groups or levels remain or a
denominator is zero. Tail probabilities call the Commons Math library that
ships with Spark through ``try_reflect`` on the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.relational import attach_global
from cohortflow.operators.slices import sliced
from cohortflow.session import materialize

QUARTILES = (0.25, 0.5, 0.75)
# Scale factor that makes the MAD consistent with the normal sd.
MAD_SCALE = 1.4826
TRIM_FRACTION = 0.1


def _join_groups(left: DataFrame, right: DataFrame, groups: Sequence[str]) -> DataFrame:
    if groups:
        return left.join(right, list(groups))
    return attach_global(left, right)


def value_counts(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values per group with their multiplicity ``cnt``."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def value_ranks(rows: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``below`` (values strictly smaller in the group) and ``n`` (group size).

    ``rows`` holds distinct (groups, value) rows with a count ``cnt``, sliced by
    groups and value.
    """
    groups = list(groups)
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = rows.groupBy(*groups, "_slice").agg(F.sum("cnt").alias("_in_slice")).select(
        *groups, "_slice",
        F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_in_slice").over(Window.partitionBy(*groups)).alias("n"),
    )
    inner = Window.partitionBy(*groups, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_before", F.coalesce(F.sum("cnt").over(inner), F.lit(0)))
    return (
        ranked.join(per_slice, [*groups, "_slice"])
        .withColumn("below", F.col("_offset") + F.col("_before"))
        .drop("_slice", "_offset", "_before")
    )


def _at_index(index: Column, value: str) -> Column:
    """The value whose rank span [below, below + cnt) holds a 0-based index."""
    hit = (F.col("below") <= index) & (index < F.col("below") + F.col("cnt"))
    return F.max(F.when(hit, F.col(value)))


def quantiles_from_ranks(ranked: DataFrame, value: str, groups: Sequence[str], probs: Sequence[float],
                         names: Sequence[str], also: dict[str, Column] | None = None) -> DataFrame:
    """Type-7 quantiles per group from ranked values, and ``also`` other aggregates of the same rows by name."""
    also = also or {}
    h = {p: (F.col("n") - 1) * F.lit(p) for p in probs}
    aggs = []
    for p, name in zip(probs, names):
        lo = F.floor(h[p])
        hi = F.least(lo + 1, F.col("n") - 1)
        aggs += [
            _at_index(lo, value).alias(f"_{name}_lo"),
            _at_index(hi, value).alias(f"_{name}_hi"),
            F.first(h[p] - lo).alias(f"_{name}_frac"),
        ]
    out = ranked.groupBy(*groups).agg(*aggs, *[agg.alias(name) for name, agg in also.items()])
    cols = [*groups, *also]
    for name in names:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo.cast("double") + frac * (hi.cast("double") - lo.cast("double"))).alias(name))
    return out.select(*cols)


def profile(df: DataFrame, value: str, groups: Sequence[str] = (), with_range: bool = True) -> DataFrame:
    """mean, q1, median, q3, max, min, (range) over non-null values and
    ``n`` = all rows including nulls, per group.

    The input is reduced once to (groups, value, count), nulls included, and
    that table is written in slices, which the moment and rank passes read. Groups with no non-null value keep a row with
    null statistics.
    """
    groups = list(groups)
    counts = sliced(df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt")), [*groups, value])
    v = F.col(value).cast("double")
    moments = counts.groupBy(*groups).agg(
        (F.sum(v * F.col("cnt")) / F.sum(F.when(v.isNotNull(), F.col("cnt")))).alias("mean"),
        F.max(v).alias("max"),
        F.min(v).alias("min"),
        F.sum("cnt").cast("long").alias("n"),
    )
    present = counts.where(F.col(value).isNotNull())
    quant = quantiles_from_ranks(value_ranks(present, value, groups), value, groups, QUARTILES, ("q1", "median", "q3"))
    # Without groups both sides are global aggregates of exactly one row.
    out = moments.join(quant, groups, "left") if groups else attach_global(moments, quant)
    cols = [*groups, "mean", "q1", "median", "q3", "max", "min"]
    if with_range:
        out = out.withColumn("range", F.col("max") - F.col("min"))
        cols.append("range")
    return out.select(*cols, "n")


def describe_extended(df: DataFrame, value: str) -> DataFrame:
    """One-row extended description of a column (nulls skipped, n = non-null).

    mean, sample sd, median, 10% trimmed mean, MAD (scaled by 1.4826), min,
    max, range, skew = m3/s^3, kurtosis = m4/s^4 - 3 (central moments with
    divisor n, s the sample sd) and se = s/sqrt(n).

    Every pass reads one written table of (value, count), so the input runs
    once and no pass holds the values in one task.
    """
    x = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("x"))
    counts = sliced(value_counts(x, "x"), ["x"])
    c = F.col("cnt")
    first = counts.agg(
        F.sum(c).alias("n"),
        (F.sum(F.col("x") * c) / F.sum(c)).alias("mean"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    dev = F.col("x") - F.col("mean")
    central = attach_global(counts, first.select("mean")).agg(
        F.sum(c * F.pow(dev, 2)).alias("_s2"),
        F.sum(c * F.pow(dev, 3)).alias("_s3"),
        F.sum(c * F.pow(dev, 4)).alias("_s4"),
    )
    ranked = value_ranks(counts, "x")
    median = quantiles_from_ranks(ranked, "x", (), [0.5], ["median"])
    k = F.floor(F.col("n") * F.lit(TRIM_FRACTION))
    keep_hi = F.col("n") - k
    overlap = F.greatest(F.least(F.col("below") + F.col("cnt"), keep_hi) - F.greatest(F.col("below"), k), F.lit(0))
    trimmed = ranked.agg(
        (F.sum(F.col("x") * overlap) / F.sum(overlap)).alias("trimmed")
    )
    deviations = (
        attach_global(counts, median)
        .withColumn("dev", F.abs(F.col("x") - F.col("median")))
        .groupBy("dev")
        .agg(F.sum("cnt").alias("cnt"))
    )
    mad = quantiles_from_ranks(value_ranks(sliced(deviations, ["dev"]), "dev"), "dev", (), [0.5], ["_mad"])
    out = first
    for part in (central, median, trimmed, mad):
        out = attach_global(out, part)
    nn = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    two = nn >= 2
    sd = F.sqrt(F.col("_s2") / (nn - 1))
    m3, m4 = F.col("_s3") / nn, F.col("_s4") / nn
    shaped = two & (F.col("_s2") > 0)
    return out.select(
        nn.cast("long").alias("n"),
        F.when(nn > 0, F.col("mean")).alias("mean"),
        F.when(two, sd).alias("sd"),
        "median",
        "trimmed",
        (F.col("_mad") * F.lit(MAD_SCALE)).alias("mad"),
        "min",
        "max",
        (F.col("max") - F.col("min")).alias("range"),
        F.when(shaped, m3 / F.pow(sd, 3)).alias("skew"),
        F.when(shaped, m4 / F.pow(sd, 4) - 3).alias("kurtosis"),
        F.when(two, sd / F.sqrt(nn)).alias("se"),
    )


def chi_square_upper_tail(statistic: Column, df: Column) -> Column:
    """P(X >= statistic) for a chi-square with ``df`` degrees of freedom."""
    q = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (df.cast("double") / 2),
        (statistic.cast("double") / 2),
    ).cast("double")
    return F.when(statistic <= 0, F.lit(1.0)).otherwise(q)


def f_upper_tail(f_stat: Column, d1: Column, d2: Column) -> Column:
    """P(X >= f_stat) for an F distribution with (d1, d2) degrees of freedom."""
    d1, d2 = d1.cast("double"), d2.cast("double")
    x = d2 / (d2 + d1 * f_stat)
    p = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        d2 / 2,
        d1 / 2,
    ).cast("double")
    return F.when(f_stat <= 0, F.lit(1.0)).otherwise(p)


def anova_test(df: DataFrame, value: str, stratum: str, groups: Sequence[str] = ()) -> DataFrame:
    """One-way equal-variance ANOVA of ``value`` across ``stratum`` per group.

    Returns groups, statistic, df1, df2, p_value.
    """
    groups = list(groups)
    per = (
        df.where(F.col(value).isNotNull() & F.col(stratum).isNotNull())
        .groupBy(*groups, stratum)
        .agg(
            F.count(F.lit(1)).alias("_ng"),
            F.avg(F.col(value).cast("double")).alias("_mean"),
            F.var_pop(F.col(value).cast("double")).alias("_var"),
        )
    )
    total = per.groupBy(*groups).agg(
        F.sum("_ng").alias("_total"),
        F.count(F.lit(1)).alias("_k"),
        (F.sum(F.col("_ng") * F.col("_mean")) / F.sum("_ng")).alias("_grand"),
    )
    joined = _join_groups(per, total, groups)
    parts = joined.groupBy(*groups).agg(
        F.first("_total").alias("_total"),
        F.first("_k").alias("_k"),
        F.sum(F.col("_ng") * F.pow(F.col("_mean") - F.col("_grand"), 2)).alias("_ssb"),
        F.sum(F.col("_ng") * F.col("_var")).alias("_ssw"),
    )
    d1 = (F.col("_k") - 1).cast("double")
    d2 = (F.col("_total") - F.col("_k")).cast("double")
    ok = (F.col("_k") >= 2) & (d2 > 0) & (F.col("_ssw") > 0)
    stat = F.when(ok, (F.col("_ssb") / d1) / (F.col("_ssw") / d2))
    return parts.select(
        *groups,
        stat.alias("statistic"),
        F.when(ok, d1).alias("df1"),
        F.when(ok, d2).alias("df2"),
        F.when(ok, f_upper_tail(stat, d1, d2)).alias("p_value"),
    )


def strata_ranks(df: DataFrame, value: str, stratum: str, groups: Sequence[str] = (),
                 probs: Sequence[float] = QUARTILES, names: Sequence[str] = ("q1", "median", "q3")) -> DataFrame:
    """Per group and stratum, quantiles of ``value`` and what the rank test needs, from one rank table.

    Returns groups, stratum, ``_ng`` (values), ``_ranks`` (sum of their
    mid-ranks in the whole group), ``_ties`` and the quantiles. Null values and
    strata take no part.
    """
    groups = list(groups)
    clean = df.where(F.col(value).isNotNull() & F.col(stratum).isNotNull())
    # Equal values share a slice whatever their stratum, so ties are complete there.
    rows = sliced(clean.groupBy(*groups, stratum, value).agg(F.count(F.lit(1)).alias("cnt")), [*groups, value])

    def offsets(keys: list[str], prefix: str) -> list[Column]:
        earlier = Window.partitionBy(*keys).orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
        return [
            F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0)).alias(f"{prefix}offset"),
            F.sum("_in_slice").over(Window.partitionBy(*keys)).alias(f"{prefix}n"),
        ]

    per_slice = rows.groupBy(*groups, stratum, "_slice").agg(F.sum("cnt").alias("_in_slice")).select(
        *groups, stratum, "_slice", *offsets([*groups, stratum], ""), *offsets(groups, "_all_")
    )
    own = Window.partitionBy(*groups, "_slice", stratum).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    equal = F.sum("cnt").over(Window.partitionBy(*groups, "_slice", value))
    upto = F.sum("cnt").over(Window.partitionBy(*groups, "_slice").orderBy(value))
    ranked = (
        rows.select("*", F.coalesce(F.sum("cnt").over(own), F.lit(0)).alias("_before"), equal.alias("_equal"), upto.alias("_upto"))
        .join(per_slice, [*groups, stratum, "_slice"])
        .withColumn("below", F.col("offset") + F.col("_before"))
    )
    tied = F.col("_equal").cast("double")
    midrank = F.col("_all_offset") + F.col("_upto") - (tied - 1) / 2
    return quantiles_from_ranks(ranked, value, [*groups, stratum], probs, names, also={
        "_ng": F.sum("cnt"),
        "_ranks": F.sum(F.col("cnt") * midrank),
        "_ties": F.sum(F.col("cnt") * (tied * tied - 1)),
    })


def kruskal_from_ranks(ranks: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The Kruskal-Wallis test from ``strata_ranks``: groups, statistic, df, p_value."""
    parts = ranks.groupBy(*groups).agg(
        F.sum(F.pow("_ranks", 2) / F.col("_ng")).alias("_sr"),
        F.count(F.lit(1)).alias("_k"),
        F.sum("_ng").cast("double").alias("_total"),
        F.sum("_ties").alias("_ties"),
    )
    n = F.col("_total")
    correction = 1 - F.col("_ties") / (F.pow(n, 3) - n)
    ok = (F.col("_k") >= 2) & (n > 1) & (correction > 0)
    h = F.when(ok, (F.lit(12.0) / (n * (n + 1)) * F.col("_sr") - 3 * (n + 1)) / correction)
    dof = (F.col("_k") - 1).cast("double")
    return parts.select(
        *groups,
        h.alias("statistic"),
        F.when(ok, dof).alias("df"),
        F.when(ok, chi_square_upper_tail(h, dof)).alias("p_value"),
    )


def kruskal_test(df: DataFrame, value: str, stratum: str, groups: Sequence[str] = ()) -> DataFrame:
    """Tie-corrected Kruskal-Wallis test of ``value`` across ``stratum`` per group.

    Returns groups, statistic, df, p_value.
    """
    return kruskal_from_ranks(strata_ranks(df, value, stratum, groups, (), ()), groups)


def chi_square_test(cells: DataFrame, row: str, column: str, count: str = "n", groups: Sequence[str] = (), yates: bool = True) -> DataFrame:
    """Pearson chi-square over a contingency table given as counted cells.

    ``cells`` has one row per observed (groups, row, column) with its count;
    absent cells are zeros. With ``yates`` a 2x2 table uses the continuity
    correction min(0.5, |O - E|). Returns groups, statistic, df, p_value.

    Observed cells add (O - E)^2 / E each. No grid of all levels is built for
    the absent ones: a row's absent cells add their expected counts, which
    follow from the column totals that the row does not reach. Totals are whole
    numbers up to that point, so no digits cancel at large counts.
    """
    groups = list(groups)
    obs = materialize(cells.groupBy(*groups, row, column).agg(F.sum(count).cast("long").alias("_o")))
    rows = obs.groupBy(*groups, row).agg(F.sum("_o").alias("_rt"))
    cols = obs.groupBy(*groups, column).agg(F.sum("_o").alias("_ct"))
    row_dims = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_r"), F.sum("_rt").alias("_total"))
    col_dims = cols.groupBy(*groups).agg(F.count(F.lit(1)).alias("_c"))
    dims = _join_groups(row_dims, col_dims, groups)
    full = _join_groups(obs.join(rows, [*groups, row]).join(cols, [*groups, column]), dims, groups)
    two_by_two = F.lit(yates) & (F.col("_r") == 2) & (F.col("_c") == 2)
    shape = ["_r", "_c", "_total", "_rt"]

    def part(difference: Column, expected: Column) -> Column:
        """(O - E)^2 / E from |O - E|, corrected in a 2x2 table."""
        corrected = F.when(two_by_two, difference - F.least(F.lit(0.5), difference)).otherwise(difference)
        return corrected * corrected / expected

    share = F.col("_rt") / F.col("_total")
    expected = share * F.col("_ct")
    per_row = full.groupBy(*groups, row, *shape).agg(
        F.sum(part(F.abs(F.col("_o") - expected), expected)).alias("_seen"),
        (F.col("_total") - F.sum("_ct")).alias("_unreached"),
    )
    # In a 2x2 table a row misses one column at most, so its correction applies to that cell.
    absent = share * F.col("_unreached")
    value = F.col("_seen") + F.when(F.col("_unreached") > 0, part(absent, absent)).otherwise(0.0)
    stat = per_row.withColumn("_value", value).groupBy(*groups).agg(
        F.sum("_value").alias("_stat"), F.first("_r").alias("_r"), F.first("_c").alias("_c")
    )
    ok = (F.col("_r") >= 2) & (F.col("_c") >= 2)
    dof = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("double")
    s = F.when(ok, F.col("_stat"))
    return stat.select(
        *groups,
        s.alias("statistic"),
        F.when(ok, dof).alias("df"),
        F.when(ok, chi_square_upper_tail(s, dof)).alias("p_value"),
    )
