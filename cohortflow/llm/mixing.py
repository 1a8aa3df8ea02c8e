"""Mixing sources to target weights by Pareto order sampling.

Every document first gets the whole copies that its expected number of copies
allots for certain. What is left of each source's target is filled by a
fixed-size sample with unequal probabilities: documents are ranked by the odds
of a random number divided by the odds of their inclusion, and the lowest
ranks are taken until the source's words are reached.

What is drawn comes down to a few rules per source, such as the last rank that
fits. A document's copies follow from its own row and its source's rules, so
texts are never moved to be mixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.staging import staged
from cohortflow.llm.words import WORD

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
#: Ranks are cut into this many slices per source, so a large source is summed by many tasks.
SLICES = 4096
#: A source is filled once less than this share of its target is missing.
CLOSE_ENOUGH = 0.001

RULES = "array<struct<most: bigint, first: {place}, last: {place}>>"


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def length_preference(text: Column) -> Column:
    """A preference by which longer texts are somewhat likelier to get the copy beyond the certain ones."""
    return F.log2(F.char_length(F.coalesce(text, F.lit(""))) + 2)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, max_copies: float = MAX_COPIES
) -> DataFrame:
    """Rows ``(source, source_size, target)`` from rows ``(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all sizes. A target stops at ``max_copies`` times its
    source's size and the excess goes to the others by weight. With the
    sources sorted by size per weight, those that fill up first are a prefix,
    so one running sum finds the level at which the rest share.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.get(F.array(*map(F.lit, map(float, weights))), turn % len(weights))
    full = (max_copies * F.col("source_size")).cast("double")
    by_fill = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("full", full)
        .withColumn("budget", F.least(share * F.sum("source_size").over(everything), F.sum("full").over(everything)))
        .withColumn("filled", F.coalesce(F.sum("full").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("filled")) / F.col("open"))
        .withColumn("stays", F.col("level") * F.col("weight") < F.col("full"))
    )
    level = F.min(F.when(F.col("stays"), F.struct(F.col("full") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.select(
        "source", "source_size", F.least("full", F.coalesce(level * F.col("weight"), F.col("full"))).alias("target")
    )


def same_source(name: str) -> Column:
    return F.col("source").eqNullSafe(F.col(name))


def draw_plan(sized: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Per source: ``p_source, source_size, target, usual`` (mean preference), ``certain`` copies and the words to draw."""
    usual = sized.groupBy("source").agg(F.avg("preference").alias("usual"))
    share = F.col("target") / F.nullif(F.col("source_size"), F.lit(0)) + 1e-12
    certain = F.least(F.coalesce(F.floor(share), F.lit(0)), F.lit(max_copies))
    plan = targets.withColumnRenamed("source", "p_source").join(usual, same_source("p_source")).drop("source")
    left = F.greatest(F.round(F.col("target") - F.col("certain") * F.col("source_size")).cast("long"), F.lit(0))
    return plan.withColumn("certain", certain.cast("int")).withColumn("rest", left)


def place(seed: int) -> Column:
    """Where a document stands in its source's draw: ``(rank, doc_id, size)``.

    Inclusion odds are in proportion to the preference, so their common factor
    does not change the order within a source. A document without an id goes
    by its size.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(2**52)) + 0.5) / 2.0**52
    preferred = F.greatest(F.col("preference") / F.nullif(F.col("usual"), F.lit(0.0)), F.lit(1e-12))
    rank = F.log(u / (1 - u)) - F.log(F.coalesce(preferred, F.lit(1.0)))
    return F.struct(rank.alias("rank"), "doc_id", "size")


def drawn(rules: Column) -> Column:
    """Whether one of a source's rules takes the row."""
    at = F.col("place")
    return F.exists(rules, lambda r: (F.col("size") <= r["most"]) & (at <= r["last"]) & (at >= F.coalesce(r["first"], at)))


def last_that_fit(open_rows: DataFrame) -> DataFrame:
    """Per source of rows ``(source, slice, place, size, gap)``: the ``last`` place up to which all fit into the gap, and their words.

    Slices are summed first, and only the one in which a source's gap is
    reached is put in order.
    """
    slices = open_rows.groupBy("source", "slice", "gap").agg(F.sum("size").alias("words"), F.max("place").alias("top"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    whole = slices.where(F.col("start") + F.col("words") <= F.col("gap")).select("source", F.col("top").alias("place"), F.col("start") + F.col("words"))
    reached = slices.where((F.col("start") <= F.col("gap")) & (F.col("start") + F.col("words") > F.col("gap")))
    reached = reached.select(F.col("source").alias("r_source"), F.col("slice").alias("r_slice"), "start")
    upto = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = open_rows.join(reached, same_source("r_source") & (F.col("slice") == F.col("r_slice")))
    inside = inside.withColumn("upto", F.col("start") + F.sum("size").over(upto)).where(F.col("upto") <= F.col("gap"))
    fit = whole.union(inside.select("source", "place", "upto")).toDF("source", "place", "words")
    return fit.groupBy("source").agg(F.max("place").alias("last"), F.max("words").alias("words"))


def draw_rules(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``plan`` with ``rules``, which take documents of each source until its words are reached.

    The first rule takes ranks up to the first document that does not fit. The
    next ones go on with smaller documents, until none fits or hardly a word is
    missing. A last document may go beyond the target where that is nearer.
    """
    drawing = plan.where((F.col("rest") > 0) & (F.col("source_size") > 0))
    ranked = sized.join(drawing.select("p_source", "usual"), same_source("p_source")).withColumn("place", place(seed))
    # The rank's distribution is close to logistic, so this maps it evenly onto the slices in order.
    spread = F.floor(SLICES / (1 + F.exp(-F.col("place.rank")))).cast("int")
    ranked = staged(ranked.where("size > 0").select("source", "size", "place", spread.alias("slice")))
    rules_type = RULES.format(place=ranked.schema["place"].dataType.simpleString())
    state = staged(plan.withColumn("gap", F.col("rest")).withColumn("rules", F.array().cast(rules_type)))

    def with_rule(found: DataFrame, first: Column) -> DataFrame:
        rule = F.struct(F.col("most"), first.alias("first"), F.col("last"))
        found = found.withColumnRenamed("source", "f_source").withColumnRenamed("words", "f_words")
        joined = state.join(found, F.col("p_source").eqNullSafe(F.col("f_source")), "left")
        has = F.col("last").isNotNull()
        return staged(joined.select(
            *[c for c in state.columns if c not in ("gap", "rules")],
            F.when(has, F.col("gap") - F.col("f_words")).otherwise(F.col("gap")).alias("gap"),
            F.when(has, F.concat("rules", F.array(rule).cast(rules_type))).otherwise(F.col("rules")).alias("rules"),
        ))

    def open_rows() -> DataFrame:
        missing = state.where(F.col("gap") > CLOSE_ENOUGH * F.col("target")).select("p_source", "gap", "rules")
        return ranked.join(missing, same_source("p_source")).where(~drawn(F.col("rules"))).drop("p_source", "rules")

    while True:
        found = staged(last_that_fit(open_rows().where(F.col("size") <= F.col("gap"))))
        if found.isEmpty():
            break
        gaps = state.select("p_source", F.col("gap").alias("most"))
        state = with_rule(found.join(gaps, same_source("p_source")).drop("p_source"), F.lit(None))
    misses = F.abs(F.col("size") - F.col("gap"))
    nearest = open_rows().where(misses < F.col("gap")).groupBy("source").agg(F.min(F.struct(misses, "place")).alias("best"))
    nearest = nearest.select("source", F.col("best.place").alias("last"), F.col("best.place.size").alias("most"))
    return with_rule(nearest.withColumn("words", F.col("most")), F.col("last")).drop("gap")


def mix_rules(
    docs: DataFrame, weights: tuple[float, ...], share: float, max_copies: int, preference: Column | None, seed: int
) -> tuple[DataFrame, DataFrame]:
    """``docs`` with size and preference, and the plan with rules for their sources."""
    weight = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(0.0))
    names = {"size": word_count(F.col("text")), "preference": weight}
    sized = staged(docs.select("doc_id", "source", *[c.alias(name) for name, c in names.items()]))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = staged(draw_plan(sized, source_targets(sources, weights, share, max_copies), max_copies))
    return sized, draw_rules(sized, plan, seed)


def with_copies(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``rows`` (doc_id, source, size, preference, ...) joined to their source's plan, with ``copies``."""
    placed = rows.join(plan, same_source("p_source")).withColumn("place", place(seed))
    return placed.withColumn("copies", F.col("certain") + drawn(F.col("rules")).cast("int"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Sizes are words; a null text has none. ``preference`` scales a document's
    odds of the copy beyond the certain ones against others of its source. Very
    long texts count whole. Rows that repeat each take part on their own, and
    equal ones have equal copies. The same rows and seed give the same mix.
    """
    sized, plan = mix_rules(docs, weights, share, max_copies, preference, seed)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return with_copies(sized, plan, seed).select("doc_id", "source", "size", "source_size", "target", "copies", taken)


def repeat_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` as ``mix`` takes them: each row as often as it has copies, all columns kept."""
    _, plan = mix_rules(docs, weights, share, max_copies, preference, seed)
    weight = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(0.0))
    whole = docs.select(
        F.struct(*docs.columns).alias("_row"), "doc_id", "source", word_count(F.col("text")).alias("size"), weight.alias("preference")
    )
    copies = with_copies(whole, plan, seed).where("copies > 0")
    return copies.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
