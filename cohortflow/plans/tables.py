"""Table 1 (baseline comparison), Table 3 (dose response) and feature profiles.

All of these read the cohort feature table. Grids of levels (red-cell bins,
genders, strata) are completed with a join against the level lists, so
empty cells show up as zeros rather than missing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import stats
from cohortflow.operators.relational import attach_global
from cohortflow.session import materialize

# Red-cell unit bins of Table 3: upper edges and labels, in table order.
RBC_BIN_EDGES = (0, 5, 10, 20)
RBC_BIN_LABELS = ("0", "1-5", "6-10", "11-20", ">20")

POSITIVE, NEGATIVE = "Anti+", "Anti-"
STRATA = (POSITIVE, NEGATIVE)

# Table 1 variables by how they are summarised.
NORMAL_VARS = ("age",)
CATEGORICAL_VARS = ("gender", "race2", "death")
NONNORMAL_VARS = ("los_days", "rbc", "plasma", "cryo", "pp", "n_screens")
NUMERIC_FEATURES = ("age", "los_days", "rbc", "plasma", "cryo", "pp", "n_screens")

TABLE1_SCHEMA = (
    "variable string, level string, stratum string, n bigint, pct double, mean double, "
    "sd double, median double, q1 double, q3 double, p_value double"
)


def bin_rows(edges: Sequence[int] = RBC_BIN_EDGES, labels: Sequence[str] = RBC_BIN_LABELS) -> list[tuple]:
    """The fixed bins as (ordinal, bin, low, high) with inclusive bounds (None is open)."""
    rows, low = [], None
    for i, label in enumerate(labels):
        high = edges[i] if i < len(edges) else None
        rows.append((i + 1, label, low, high))
        low = high + 1 if high is not None else None
    return rows


def bins_frame(spark: SparkSession, edges: Sequence[int] = RBC_BIN_EDGES, labels: Sequence[str] = RBC_BIN_LABELS) -> DataFrame:
    """The fixed list of bins with their table order and inclusive bounds."""
    return spark.createDataFrame(bin_rows(edges, labels), "ordinal int, bin string, low long, high long")


def _binned(features: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """Attach each row's bin ordinal by a CASE over the fixed bounds (no join)."""
    ordinal = None
    for number, _label, low, high in rows:
        hit = F.lit(True)
        if low is not None:
            hit = hit & (F.col("rbc") >= low)
        if high is not None:
            hit = hit & (F.col("rbc") <= high)
        ordinal = F.when(hit, F.lit(number)) if ordinal is None else ordinal.when(hit, F.lit(number))
    return features.withColumn("ordinal", ordinal).where(F.col("ordinal").isNotNull())


def dose_response(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Anti+ and Anti- rows and percent Anti+ per red-cell bin (all bins present).

    With ``by`` (such as gender) the table is repeated for each value present.
    """
    spark = features.sparkSession
    rows = bin_rows()
    counted = (
        _binned(features.where(F.col("rbc").isNotNull()), rows)
        .groupBy(*by, "ordinal")
        .agg(
            F.count_if(F.col("antibody") == POSITIVE).alias("positive"),
            F.count_if(F.col("antibody") == NEGATIVE).alias("negative"),
        )
    )
    grid = bins_frame(spark).drop("low", "high")
    if by:
        # Every stratum present gets all bins: one row per stratum and bin.
        fixed = F.array(*[F.struct(F.lit(o).alias("ordinal"), F.lit(b).alias("bin")) for o, b, _, _ in rows])
        grid = features.select(*by).distinct().select(*by, F.inline(fixed))
    out = grid.join(counted, [*by, "ordinal"], "left") if by else grid.join(counted, "ordinal", "left")
    pos = F.coalesce(F.col("positive"), F.lit(0)).cast("long")
    neg = F.coalesce(F.col("negative"), F.lit(0)).cast("long")
    return out.select(
        *by,
        "ordinal", "bin",
        pos.alias("positive"),
        neg.alias("negative"),
        F.try_divide(F.lit(100.0) * pos, pos + neg).alias("pct"),
    )


def dose_response_chi_square(table3: DataFrame) -> DataFrame:
    """Pearson chi-square of antibody group against red-cell bin (empty bins dropped)."""
    cells = table3.select(
        "bin",
        F.explode(F.array(
            F.struct(F.lit(POSITIVE).alias("group"), F.col("positive").alias("n")),
            F.struct(F.lit(NEGATIVE).alias("group"), F.col("negative").alias("n")),
        )).alias("c"),
    ).select("bin", "c.group", "c.n").where(F.col("n") > 0)
    test = stats.chi_square_test(cells, "bin", "group", "n")
    # A global aggregate row always exists, even when no cell survives.
    one = table3.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return one.join(test.withColumn("_one", F.lit(1)), "_one", "left").select(
        F.col("statistic").cast("double").alias("statistic"),
        F.col("df").cast("int").alias("df"),
        F.col("p_value").cast("double").alias("p_value"),
    )


def _long_numeric(features: DataFrame, variables: Sequence[str], stratum: str | None) -> DataFrame:
    ids = [stratum] if stratum else []
    return features.select(
        *ids, *[F.col(v).cast("double").alias(v) for v in variables]
    ).unpivot(ids, list(variables), "variable", "value")


def cohort_numeric_profile(features: DataFrame, variables: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """mean, quartiles, max, min, range over non-null values and n = all rows, per variable."""
    long = _long_numeric(features, variables, None)
    return stats.profile(long, "value", ["variable"]).select(
        "variable", "mean", "q1", "median", "q3", "max", "min", "range", "n"
    )


def baseline_table(features: DataFrame, stratum: str = "antibody") -> DataFrame:
    """Table 1: one row per variable, level and stratum with its statistics and p-value."""
    spark = features.sparkSession
    s = F.col(stratum)
    # A dozen passes read the feature rows; write them once.
    base = materialize(features.where(s.isNotNull()))

    sizes = base.groupBy(stratum).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("n").alias("variable"), F.lit("all").alias("level"), s.alias("stratum"),
        F.col("n").cast("long").alias("n"),
    )

    # Counted before nulls go, so a stratum without values still has its row with n = 0.
    normal_all = _long_numeric(base, NORMAL_VARS, stratum)
    normal_long = normal_all.where(F.col("value").isNotNull())
    normal = normal_all.groupBy("variable", stratum).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )
    normal_p = stats.anova_test(normal_long, "value", stratum, ["variable"]).select("variable", "p_value")
    normal = normal.join(normal_p, "variable", "left").select(
        "variable", F.lit("all").alias("level"), s.alias("stratum"), F.col("n").cast("long").alias("n"),
        "mean", "sd", "p_value",
    )

    skewed_all = _long_numeric(base, NONNORMAL_VARS, stratum)
    skewed_n = skewed_all.groupBy("variable", stratum).agg(F.count("value").alias("n"))
    ranks = materialize(stats.strata_ranks(skewed_all, "value", stratum, ["variable"]))
    skewed_q = ranks.select("variable", stratum, "median", "q1", "q3")
    skewed_p = stats.kruskal_from_ranks(ranks, ["variable"]).select("variable", "p_value")
    skewed = (
        skewed_n.join(skewed_q, ["variable", stratum], "left")
        .join(skewed_p, "variable", "left")
        .select(
            "variable", F.lit("all").alias("level"), s.alias("stratum"),
            F.col("n").cast("long").alias("n"), "median", "q1", "q3", "p_value",
        )
    )

    cat_long = base.select(
        stratum, *[F.col(v).cast("string").alias(v) for v in CATEGORICAL_VARS]
    ).unpivot([stratum], list(CATEGORICAL_VARS), "variable", "level").where(F.col("level").isNotNull())
    cells = cat_long.groupBy("variable", "level", stratum).agg(F.count(F.lit(1)).alias("n"))
    levels = cells.select("variable", "level").distinct()
    # The strata are the table's columns: a handful of values, held in one row.
    strata = base.agg(F.collect_set(stratum).alias("_strata"))
    grid = attach_global(levels, strata).select("variable", "level", F.explode("_strata").alias(stratum))
    counted = grid.join(cells, ["variable", "level", stratum], "left").fillna(0, subset=["n"])
    denominators = cells.groupBy("variable", stratum).agg(F.sum("n").alias("_den"))
    cat_p = stats.chi_square_test(cells, "level", stratum, "n", ["variable"]).select("variable", "p_value")
    categorical = (
        counted.join(denominators, ["variable", stratum], "left")
        .join(cat_p, "variable", "left")
        .select(
            "variable", "level", s.alias("stratum"), F.col("n").cast("long").alias("n"),
            F.coalesce(F.try_divide(F.lit(100.0) * F.col("n"), F.col("_den")), F.lit(0.0)).alias("pct"),
            "p_value",
        )
    )

    empty = spark.createDataFrame([], TABLE1_SCHEMA)
    out = empty
    for part in (sizes, normal, skewed, categorical):
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*[c.split()[0] for c in TABLE1_SCHEMA.split(", ")])


PRINTED_LABELS = {
    "age": "Age (years)",
    "gender": "Gender",
    "race2": "Ethnicity",
    "death": "Mortality",
    "los_days": "Median length of admission",
    "rbc": "Median RBC transfusion",
    "n_screens": "Median number of type and screen tests performed",
}


def _printed(value: str, decimals: int):
    """A number as text with fixed decimals, halves away from zero; null stays null."""
    return F.col(value).cast(f"decimal(38,{decimals})").cast("string")


def printed_baseline_table(table: DataFrame) -> DataFrame:
    """Table 1 as printed: a label and one text cell per antibody group, from ``baseline_table`` rows."""
    variable = F.col("variable")
    cell = (
        F.when(variable == "n", F.concat(F.lit("(n = "), F.col("n").cast("string"), F.lit(")")))
        .when(variable.isin(*NORMAL_VARS), F.concat(_printed("mean", 2), F.lit(" ("), _printed("sd", 2), F.lit(")")))
        .when(variable.isin(*CATEGORICAL_VARS), F.concat(F.col("n").cast("string"), F.lit(" ("), _printed("pct", 1), F.lit(")")))
        .otherwise(F.concat(
            _printed("median", 2), F.lit(" ["), _printed("q1", 2), F.lit(", "), _printed("q3", 2), F.lit("]")
        ))
    )
    labels = F.create_map(*[F.lit(x) for pair in PRINTED_LABELS.items() for x in pair])
    p = F.when(F.col("p_value") < 0.001, "<0.001").otherwise(_printed("p_value", 3))
    rows = table.select("variable", "level", "stratum", cell.alias("cell"), p.alias("p"))
    return rows.groupBy("variable", "level").agg(
        F.max(F.when(F.col("stratum") == "Anti-", F.col("cell"))).alias("negative"),
        F.max(F.when(F.col("stratum") == "Anti+", F.col("cell"))).alias("positive"),
        F.max("p").alias("p"),
    ).select("variable", "level", F.coalesce(labels[variable], variable).alias("label"), "negative", "positive", "p")
