"""Antibody review tables (Table 2), finding labels and the figure tables.

The review extract is wide: one 0/1 column per antigen position, before
(``pre_NN``) and during (``during_NN``) the stay. Antigen names come from the
``antigens`` lookup as values, never from column names, because names such
as ``C`` and ``c`` differ only by case. The lookup is small, and the joins
leave it to the planner's size check to broadcast it.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.labels import GENDER_NAMES, RACE_LEVELS, finding_label, gender_name, two_level_race
from cohortflow.functions.times import parse_text_date
from cohortflow.operators import stats
from cohortflow.operators.relational import join_null_safe, key_flag
from cohortflow.plans.prepare import typed_admissions
from cohortflow.sources.extracts import ANTIGEN_POSITIONS, flag_columns

# Positions 1-16 are summed as prior history (antigens.in_history_sum).
HISTORY_POSITIONS = tuple(range(1, 17))
BURDEN_SEGMENTS = ("all", "with_history", "without_history", "any_new")


def history_sum():
    """Sum of pre_01..pre_16; one null flag makes it null."""
    return reduce(add, [F.col(f"pre_{i:02d}") for i in HISTORY_POSITIONS])


def has_history():
    """True when the prior-history sum is above 0 (null counts as no)."""
    return F.coalesce(history_sum() > 0, F.lit(False))


def long_reviews(antibody_reviews: DataFrame, antigens: DataFrame) -> DataFrame:
    """One row per review row and antigen position, with names as values.

    review_id is the same on the 18 rows of one review row and differs between
    rows, repeated rows included.
    """
    with_id = antibody_reviews.withColumn("review_id", F.monotonically_increasing_id())
    cells = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("antigen_pos"),
            F.col(f"pre_{i:02d}").alias("pre"),
            F.col(f"during_{i:02d}").alias("during"),
        )
        for i in range(1, ANTIGEN_POSITIONS + 1)
    ])).alias("cell")
    long = with_id.select(
        "review_id", "mrn", "dev", cells,
        parse_text_date("devo_date_1").alias("onset_1"),
        parse_text_date("devo_date_2").alias("onset_2"),
        parse_text_date("devo_date_3").alias("onset_3"),
    ).select("review_id", "mrn", "dev", "cell.*", "onset_1", "onset_2", "onset_3")
    names = antigens.select("antigen_pos", "antigen")
    return long.join(names, "antigen_pos", "left").select(
        "review_id", "mrn", "dev", "antigen_pos", "antigen", "pre", "during", "onset_1", "onset_2", "onset_3"
    )


def flag_violations(antibody_reviews: DataFrame) -> DataFrame:
    """Flag cells holding anything but 0, 1 or null: (mrn, column_name, value)."""
    cols = flag_columns("pre") + ["during_flag"] + flag_columns("during")
    cells = antibody_reviews.select(
        "mrn",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
        ])).alias("c"),
    ).select("mrn", "c.column_name", "c.value")
    return cells.where(F.col("value").isNotNull() & ~F.col("value").isin(0, 1))


def prior_history_count(antibody_reviews: DataFrame) -> DataFrame:
    """Review rows whose prior-history sum is above 0."""
    return antibody_reviews.agg(F.count_if(has_history()).cast("long").alias("n"))


def outcome_burden(antibody_reviews: DataFrame) -> DataFrame:
    """Table 2A: totals and profiles of new antibodies in four overlapping segments."""
    rows = antibody_reviews.select("mrn", "dev", has_history().alias("_hist"))
    history_patients = rows.where(F.col("_hist") & (F.col("dev") > 0)).select("mrn")
    rows = key_flag(rows, history_patients, "mrn", "_in_h")
    new = F.coalesce(F.col("dev") > 0, F.lit(False))
    totals = rows.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("_hist")).alias("with_history"),
        F.count_if(~F.col("_in_h")).alias("without_history"),
        F.count_if(new).alias("any_new"),
    ).unpivot([], list(BURDEN_SEGMENTS), "segment", "total")
    segments = F.filter(
        F.array(
            F.lit("all"),
            F.when(F.col("_in_h"), F.lit("with_history")),
            F.when(~F.col("_in_h") & new, F.lit("without_history")),
            F.when(new, F.lit("any_new")),
        ),
        lambda s: s.isNotNull(),
    )
    profiled = rows.select(F.explode(segments).alias("segment"), F.col("dev").cast("double").alias("dev"))
    prof = stats.profile(profiled, "dev", ["segment"])
    order = rows.sparkSession.createDataFrame(list(enumerate(BURDEN_SEGMENTS)), "_o int, segment string")
    out = order.join(totals, "segment", "left").join(prof, "segment", "left")
    return out.orderBy("_o").select(
        "segment", F.col("total").cast("long").alias("total"),
        "mean", "q1", "median", "q3", "max", "min", "range",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def marker_frequencies(antibody_reviews: DataFrame, antigens: DataFrame) -> DataFrame:
    """Table 2B: per antigen, pre flags set among rows with history and during
    flags set among rows with a new antibody."""
    rows = antibody_reviews.select(
        "*", has_history().alias("_hist"), F.coalesce(F.col("dev") >= 1, F.lit(False)).alias("_new")
    )
    aggs = []
    for i in range(1, ANTIGEN_POSITIONS + 1):
        aggs.append(F.count_if(F.col("_hist") & (F.col(f"pre_{i:02d}") == 1)).alias(f"pre_{i}"))
        aggs.append(F.count_if(F.col("_new") & (F.col(f"during_{i:02d}") == 1)).alias(f"post_{i}"))
    wide = rows.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("antigen_pos"), F.col(f"pre_{i}").alias("pre"), F.col(f"post_{i}").alias("post"))
        for i in range(1, ANTIGEN_POSITIONS + 1)
    ])).alias("c")).select("c.*")
    named = long.join(antigens.select("antigen_pos", "antigen"), "antigen_pos")
    return (
        named.groupBy("antigen")
        .agg(F.sum("pre").cast("long").alias("pre"), F.sum("post").cast("long").alias("post"))
        .where((F.col("pre") > 0) | (F.col("post") > 0))
    )


def marker_cooccurrence(antibody_reviews: DataFrame, antigens: DataFrame) -> DataFrame:
    """Rows with a new antibody where two antigens are both marked during the stay.

    The 153 position pairs are counted in one pass over the wide rows (a global
    aggregate with map-side combining), so no row is ever paired with another.
    """
    rows = antibody_reviews.where(F.col("dev") >= 1)
    pairs = list(combinations(range(1, ANTIGEN_POSITIONS + 1), 2))
    wide = rows.agg(*[
        F.count_if((F.col(f"during_{a:02d}") == 1) & (F.col(f"during_{b:02d}") == 1)).alias(f"p_{a}_{b}")
        for a, b in pairs
    ])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("pos_a"), F.lit(b).alias("pos_b"), F.col(f"p_{a}_{b}").alias("rows"))
        for a, b in pairs
    ])).alias("c")).select("c.*").where(F.col("rows") >= 1)
    names = antigens.select("antigen_pos", "antigen")
    na = names.select(F.col("antigen_pos").alias("pos_a"), F.col("antigen").alias("antigen_a"))
    nb = names.select(F.col("antigen_pos").alias("pos_b"), F.col("antigen").alias("antigen_b"))
    return long.join(na, "pos_a").join(nb, "pos_b").select(
        "antigen_a", "antigen_b", F.col("rows").cast("long").alias("rows")
    )


def subject_markers(cohort: DataFrame, antibody_reviews: DataFrame, antigens: DataFrame) -> DataFrame:
    """Cohort rows with the upper-cased names of antigens their patient formed
    antibodies to (rows with exactly one new antibody), and how many names merged."""
    formed = (
        long_reviews(antibody_reviews.where(F.col("dev") == 1), antigens)
        .where(F.col("during") == 1)
        .select("mrn", "antigen")
    )
    markers = formed.groupBy("mrn", F.upper("antigen").alias("marker")).agg(
        F.count_distinct("antigen").cast("long").alias("n")
    )
    return cohort.select("mrn", "encounter_key").join(markers, "mrn", "left").select(
        "mrn", "encounter_key", "marker", "n"
    )


def antibody_registry(antibody_reviews: DataFrame, antigens: DataFrame) -> DataFrame:
    """Per (patient, antigen): antibody known from history, formed in hospital,
    and the earliest onset date among rows that formed it."""
    long = long_reviews(antibody_reviews, antigens)
    agg = long.groupBy("mrn", "antigen").agg(
        F.coalesce(F.max(F.col("pre") == 1), F.lit(False)).alias("history"),
        F.coalesce(F.max(F.col("during") == 1), F.lit(False)).alias("formed"),
        F.min(F.when(F.col("during") == 1, F.col("onset_1"))).alias("first_formed"),
    )
    return agg.where(F.col("history") | F.col("formed"))


def merge_registries(known: DataFrame, found: DataFrame) -> DataFrame:
    """One registry from two: an antibody in either is kept, with its earliest onset date."""
    return known.unionByName(found).groupBy("mrn", "antigen").agg(
        F.max("history").alias("history"), F.max("formed").alias("formed"), F.min("first_formed").alias("first_formed")
    )


def _figure_pairs(admissions: DataFrame, findings: DataFrame) -> DataFrame:
    """(label, gender, race, weight): joined (stay, finding) pairs, pre-aggregated.

    Both sides are reduced per patient before the join (findings by label,
    stays by gender and race), and a joined row stands for ``weight`` pairs,
    so a patient with many stays and findings never expands into all pairs.
    """
    stays = (
        typed_admissions(admissions)
        .where(F.col("age").isNotNull() & F.col("discharge_ts").isNotNull() & F.col("gender").isin(*GENDER_NAMES))
        .groupBy("mrn", "gender", "race")
        .agg(F.count(F.lit(1)).alias("_stays"))
    )
    found = (
        findings.where(F.col("mrn").isNotNull())
        .groupBy("mrn", finding_label("description").alias("label"))
        .agg(F.count(F.lit(1)).alias("_found"))
    )
    return found.join(stays, "mrn").select(
        "label", "gender", "race", (F.col("_found") * F.col("_stays")).alias("weight")
    )


def _figure_counts(pairs: DataFrame, group_col, group_name: str, levels) -> DataFrame:
    counted = (
        pairs.where(group_col.isNotNull())
        .groupBy("label", group_col.alias(group_name))
        .agg(F.sum("weight").alias("n"))
    )
    # Every label gets a row for each of the fixed levels.
    grid = pairs.select("label").distinct().select(
        "label", F.explode(F.array(*[F.lit(v) for v in levels])).alias(group_name)
    )
    return join_null_safe(grid, counted, ["label", group_name], "left").select(
        "label", group_name, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def markers_by_gender(admissions: DataFrame, findings: DataFrame) -> DataFrame:
    """Finding labels by gender over stays joined to findings, zeros included."""
    pairs = _figure_pairs(admissions, findings)
    return _figure_counts(pairs, gender_name("gender"), "gender", list(GENDER_NAMES.values()))


def markers_by_race(admissions: DataFrame, findings: DataFrame) -> DataFrame:
    """Finding labels by two-level race over the same pairs, zeros included."""
    pairs = _figure_pairs(admissions, findings)
    return _figure_counts(pairs, two_level_race("race"), "race2", list(RACE_LEVELS))


# A letter and its full-width form are this far apart.
_WIDE = 0xFEE0
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_FINDING_NAME = r"^[\s\p{Z}]*(?:ANTI[\s\p{Z}\-\x{2010}\x{2011}]*)?([A-Z]*)"


def named_findings(antibody_findings: DataFrame, antigens: DataFrame) -> DataFrame:
    """Findings with a patient: (mrn, description, marker), marker null where none is named.

    A marker is an upper-cased antigen name. The description may hold
    full-width letters, a leading "Anti" with spaces or hyphens, and a remark
    after the name.
    """
    ascii_text = F.translate("description", "".join(chr(ord(c) + _WIDE) for c in _LETTERS), _LETTERS)
    known = antigens.select(F.upper("antigen").alias("marker")).distinct()
    read = antibody_findings.where(F.col("mrn").isNotNull()).select(
        "mrn", "description", F.regexp_extract(F.upper(ascii_text), _FINDING_NAME, 1).alias("_name")
    )
    return read.join(known, F.col("_name") == F.col("marker"), "left").select("mrn", "description", "marker")


def source_reconciliation(named: DataFrame, antibody_reviews: DataFrame, antigens: DataFrame) -> DataFrame:
    """Which antibodies of a patient are in the typed findings, the reviews or both.

    ``named`` comes from ``named_findings``. A review holds an antibody known
    before the stay or formed during it.
    """
    found = named.where(F.col("marker").isNotNull()).groupBy("mrn", "marker").agg(F.count(F.lit(1)).alias("n_findings"))
    held = F.array(*[
        F.when((F.col(f"pre_{i:02d}") == 1) | (F.col(f"during_{i:02d}") == 1), F.lit(i))
        for i in range(1, ANTIGEN_POSITIONS + 1)
    ])
    reviewed = (
        antibody_reviews.select("mrn", F.explode(F.array_compact(held)).alias("antigen_pos"))
        .join(antigens, "antigen_pos")
        .select("mrn", F.upper("antigen").alias("marker"))
        .distinct()
        .withColumn("_reviewed", F.lit(True))
    )
    status = F.when(F.col("n_findings").isNull(), "review_only").when(F.col("_reviewed"), "both").otherwise("finding_only")
    return found.join(reviewed, ["mrn", "marker"], "full").select(
        "mrn", "marker", F.coalesce("n_findings", F.lit(0)).alias("n_findings"), status.alias("status")
    )
