"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes.

The features of a text are which character n-grams it holds. Each is scaled by
its naive Bayes log-count ratio, the log of how much more often toxic texts
hold it than others, and logistic regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.staging import staged

ORDERS = (3, 4, 5)
HASH_BITS = 22
#: The model is fitted on at most this many labelled texts, chosen by a hash of their ids.
MAX_EXAMPLES = 20_000
#: Kept n-grams: those in enough texts, whose ratio is large and this many standard errors from zero.
#: N-grams that long texts merely hold more often have small ratios.
MIN_TEXTS = 3
MIN_RATIO = 1.0
MIN_ERRORS = 3.0
MAX_FEATURES = 1 << 14

THRESHOLD = 0.7
PENALTY = 0.5
STEPS = 300


class Model(NamedTuple):
    """Sorted feature numbers with their ratio times weight, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def ngrams(text: str | None) -> list[np.ndarray]:
    """Feature numbers of all character n-grams of the lower-cased text, one array per order."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found, hashes = [], chars + np.uint32(1)
    for order in range(2, max(ORDERS) + 1):
        if len(hashes) < 2:
            break
        hashes = hashes[:-1] * np.uint32(0x01000193) + chars[order - 1 :]
        if order in ORDERS:
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * order)
            found.append(mixed >> np.uint32(32 - HASH_BITS))
    return found


def held(text: str | None, wanted: np.ndarray) -> np.ndarray:
    """The distinct features of a text that the boolean table ``wanted`` marks."""
    hits = [grams[wanted[grams]] for grams in ngrams(text)]
    return np.unique(np.concatenate(hits)) if hits else np.empty(0, np.uint32)


def class_counts(examples: DataFrame) -> DataFrame:
    """Rows ``(feature, toxic, clean)``: how many texts of each class hold a feature."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                present = np.concatenate([np.empty(0, np.uint32), *ngrams(text)])
                counts[int(toxic), np.unique(present)] += 1
        features = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"feature": features, "toxic": counts[1, features], "clean": counts[0, features]})

    parts = examples.select("text", "toxic").mapInPandas(count, "feature long, toxic long, clean long")
    return parts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def log_count_ratios(counts: DataFrame, toxic: int, clean: int, most: int) -> DataFrame:
    """Rows ``(feature, ratio)`` of the ``most`` n-grams that tell the classes apart best."""
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    return (
        counts.where(F.col("toxic") + F.col("clean") >= MIN_TEXTS)
        .select("feature", ratio.alias("ratio"), F.abs(ratio / error).alias("errors"))
        .where((F.col("errors") >= MIN_ERRORS) & (F.abs("ratio") >= MIN_RATIO))
        .orderBy(F.desc("errors"), "feature")
        .limit(most)
        .select("feature", "ratio")
    )


def logistic_weights(
    column: np.ndarray, row: np.ndarray, scale: np.ndarray, toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Weights of scaled binary features by accelerated gradient descent with an L2 penalty.

    Entry ``k`` says that text ``row[k]`` holds feature ``column[k]``.
    """
    n, value = len(toxic), scale[column]
    weights, ahead = np.zeros(len(scale)), np.zeros(len(scale))
    prior = (toxic.sum() + 1) / (n + 2)
    intercept = ahead_intercept = float(np.log(prior / (1 - prior)))
    if not n:
        return weights, intercept
    # The curvature is at most a quarter of the largest squared row norm.
    step = 4 / (1 + np.bincount(row, value * value, n).max(initial=0))
    for k in range(STEPS):
        margin = np.bincount(row, value * ahead[column], n) + ahead_intercept
        miss = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - toxic
        slope = np.bincount(column, value * miss[row], len(scale)) / n + PENALTY / n * ahead
        new, new_intercept = ahead - step * slope, ahead_intercept - step * miss.mean()
        push = k / (k + 3)
        ahead, weights = new + push * (new - weights), new
        ahead_intercept, intercept = new_intercept + push * (new_intercept - intercept), new_intercept
    return weights, intercept


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_features: int = MAX_FEATURES) -> Model:
    """Fit on ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text).

    The model learns from at most ``max_examples`` labelled texts, chosen by a
    hash of their ids, and holds the ``max_features`` n-grams whose ratios are
    surest. The driver gathers the n-grams that these texts hold of them.
    Null labels are skipped; a document with several labels is toxic if one
    says so. Without any labels the model has no features and scores 0.5.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    # At most max_examples rows of two numbers, so every task may hold them.
    examples = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    ratios = log_count_ratios(class_counts(examples), toxic, total - toxic, max_features).toPandas().sort_values("feature")
    features, scale = ratios["feature"].to_numpy(np.int64), ratios["ratio"].to_numpy(float)
    wanted = np.zeros(1 << HASH_BITS, bool)
    wanted[features] = True

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [held(text, wanted).astype("<u4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"held": rows, "toxic": batch["toxic"]})

    rows = examples.mapInPandas(present, "held binary, toxic int").toPandas()
    rows = rows.sort_values(["toxic", "held"])
    lists = [np.frombuffer(bytes(x), "<u4") for x in rows["held"]]
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    column = np.searchsorted(features, np.concatenate([np.empty(0, "<u4"), *lists]))
    weights, intercept = logistic_weights(column, row, scale, rows["toxic"].to_numpy(float))
    return Model(features, weights * scale, intercept)


def toxicity_scores(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Rows ``(doc_id, score, predicted)``, one per row of ``docs``.

    The score is the model's probability for the whole text. Null and empty
    texts hold no n-gram and score the base rate.
    """
    wanted = np.zeros(1 << HASH_BITS, bool)
    wanted[model.features] = True

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums = [model.weights[np.searchsorted(model.features, held(text, wanted))].sum() for text in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.intercept, -40, 40))))

    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
