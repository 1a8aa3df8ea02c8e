"""Quality rules: a threshold table compiled into one projection.

Every measure is a built-in column expression over the whole text, so the
rules run inside the scan stage without a shuffle or a user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import WORD, let, words_of

#: Frequent function words: English, French, Spanish, German.
STOP_WORDS = (
    "the of and to in that is was for it with as be by on are this from a or not at an "
    "de la le les et des en un une du que est pour dans qui par sur pas au il elle ne "
    "el los las y una por con para su es no se lo del como más "
    "der die und den von zu mit sich das auf für ist im dem nicht ein eine als auch"
).split()

#: Language codes that the list covers, and letters of scripts that none of its words is written in.
STOP_WORD_LANGUAGES = "en eng fr fra fre es spa de deu ger".split()
OTHER_SCRIPTS = r"[\p{L}\p{M}&&[^\p{IsLatin}\p{IsInherited}]]"

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8


class Threshold(NamedTuple):
    """A document passes while ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


#: Base rules: enough words, and few of them in passages that the text repeats.
BASE_RULES = (
    Threshold("n_words", 20, None),
    Threshold("repeat_word_percent", None, 30),
)

QUALITY_RULES = (
    Threshold("mean_word_chars", 2, 12),
    Threshold("symbols_per_word", None, 0.1),
    Threshold("stop_word_ratio", 0.02, None),
    Threshold("dup_line_ratio", None, 0.5),
)


def run_hashes(words: Column, width: int) -> Column:
    """A hash for each run of ``width`` words; ``width`` is a power of two.

    Runs of two, four, ... words are hashed from pairs of shorter runs, so a
    word costs one hash per doubling.
    """

    def doubled(hashes: Column, done: int) -> Column:
        if done == width:
            return F.slice(hashes, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
        ahead = F.slice(hashes, done + 1, F.greatest(F.size(words), F.lit(1)))
        return let(F.zip_with(hashes, ahead, lambda a, b: F.xxhash64(a, b)), lambda longer: doubled(longer, 2 * done))

    return doubled(words, 1)


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words lie in a run of ``width`` words that the array holds twice or more.

    The first occurrence counts too. Runs are compared by a 64-bit hash, and
    only texts with a repeated run are sorted.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return let(ordered, lambda runs: let(repeated_starts(runs), spanned))

    def repeated_starts(runs: Column) -> Column:
        def again(run: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(runs, i - 1)["h"])
            after = F.get(runs, i + 1)["h"]
            return before.eqNullSafe(run["h"]) | after.eqNullSafe(run["h"])

        return F.sort_array(F.transform(F.filter(runs, again), lambda run: run["at"]))

    def spanned(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(width)), F.lit(width))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(
        run_hashes(words, width),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    )


def language(docs: DataFrame) -> Column:
    """The language code of each document, without a region; null where ``docs`` has none."""
    if "lang" not in docs.columns:
        return F.lit(None).cast("string")
    return F.nullif(F.lower(F.regexp_extract(docs["lang"], "^[A-Za-z]*", 0)), F.lit(""))


def text_counts(text: Column, lang: Column) -> Column:
    """Struct of the counts that the measures are made of; all zero for a null text.

    ``has_stop_list`` tells whether stop words can be expected: the text is mostly
    in Latin script, and its language is one of the list's or unknown.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))

    listed = F.coalesce(lang.isin(STOP_WORD_LANGUAGES), F.lit(True))

    def counts(words: Column) -> Column:
        other_script = 2 * F.regexp_count(whole, F.lit(OTHER_SCRIPTS)) > F.char_length(F.array_join(words, ""))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            let(lines, F.size).cast("long").alias("n_lines"),
            (listed & ~other_script).alias("has_stop_list"),
        )

    return let(words_of(text), counts)


def measures(counts: Column) -> dict[str, Column]:
    """The measures that thresholds may name; a ratio over nothing, or of stop words without a list, is null."""
    words = F.nullif(counts["n_words"], F.lit(0))
    return {
        "n_words": counts["n_words"],
        "repeat_word_percent": 100 * counts["n_repeat_words"] / words,
        "mean_word_chars": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "stop_word_ratio": F.when(counts["has_stop_list"], counts["n_stop_words"] / words),
        "dup_line_ratio": counts["n_dup_lines"] / F.nullif(counts["n_lines"], F.lit(0)),
    }


def passes(counts: Column, rules: tuple[Threshold, ...]) -> Column:
    """True if every measure lies inside its thresholds; a null measure breaks no rule."""
    named = measures(counts)
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict &= F.coalesce(named[rule.measure] >= rule.low, F.lit(True))
        if rule.high is not None:
            verdict &= F.coalesce(named[rule.measure] <= rule.high, F.lit(True))
    return verdict


def quality_verdicts(
    docs: DataFrame,
    rules: tuple[Threshold, ...] = QUALITY_RULES,
    base_rules: tuple[Threshold, ...] = BASE_RULES,
) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rules. Repeated rows
    each get their own verdict; of the other columns of ``docs`` only ``lang`` is
    read, if there is one.
    """
    counted = docs.select("doc_id", text_counts(F.col("text"), language(docs)).alias("counts"))
    return counted.select(
        "doc_id",
        "counts.*",
        (~passes(F.col("counts"), base_rules)).alias("base_failed"),
        passes(F.col("counts"), (*base_rules, *rules)).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: tuple[Threshold, ...] = QUALITY_RULES,
    base_rules: tuple[Threshold, ...] = BASE_RULES,
) -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    return docs.where(let(text_counts(F.col("text"), language(docs)), lambda c: passes(c, (*base_rules, *rules))))
