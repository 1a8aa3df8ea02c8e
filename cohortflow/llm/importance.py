"""Importance resampling: draw the documents whose n-grams look most like a target text set.

Texts are reduced to word n-grams hashed into buckets. A bucket's gain is the
log ratio of its smoothed share in the target texts to that in the corpus; a
document weighs the mean gain of its n-grams, and random noise on the weights
turns taking the highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.staging import staged

#: For each byte of UTF-8: A-Z in lower case; digits, a-z and all bytes of
#: characters beyond ASCII as they are; a space for everything else.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

BUCKETS = 10_000


def ngram_counts(text: bytes, longest: int) -> tuple[int, Counter[int]]:
    """The number of words, and how often each hash of 1 to ``longest`` consecutive words occurs.

    A hash is the CRC-32 of the words joined by one space. A longer run
    continues from the hash of the run that is one word shorter.
    """
    words = text.translate(WORD_BYTES).split()
    runs = list(map(zlib.crc32, words))
    counts = Counter(runs)
    for n in range(1, longest):
        runs = [zlib.crc32(word, zlib.crc32(b" ", run)) for run, word in zip(runs, words[n:])]
        counts.update(runs)
    return len(words), counts


def bucket_counts(table: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of the whole texts of ``table`` fall into each bucket.

    Tasks add up their own texts, so at most ``buckets`` numbers leave a task
    and reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, "int64")
        for batch in batches:
            for text in batch["text"]:
                _, counts = ngram_counts(text, longest)
                for run, n in counts.items():
                    total[run % buckets] += n
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    texts = table.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    result = np.zeros(buckets, "int64")
    for row in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Per bucket, 1000 times the log ratio of target to corpus share, one added to each count, rounded down."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum()) + buckets, float(target.sum()) + buckets
    return [
        math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ]


def weigh(docs: DataFrame, gains: list[int], longest: int) -> DataFrame:
    """Rows ``(doc_id, n_words, n_features, weight)``: the mean gain of each document's n-grams, rounded down."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weights(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                n_words, counts = ngram_counts(text, longest)
                n = counts.total()
                rows.append((n_words, n, sum(gains[run % len(gains)] * k for run, k in counts.items()) // n if n else 0))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", weights(text).alias("w")).select("doc_id", "w.*")


def with_noise(weighted: DataFrame, seed: str) -> DataFrame:
    """Add ``score``: the weight plus noise that depends on the seed and the document's id alone.

    The noise has a Gumbel distribution, which makes the highest scores a draw
    without replacement with odds that grow with the exponential of the weight.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    return weighted.withColumn("score", F.col("weight") + noise)


def draw_highest(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add ``rank`` (1, 2, 3, ...) to the highest scores, null elsewhere.

    Ranks come from the number of documents per score, which the driver adds
    up: scores are whole numbers within about 100,000 of each other, however
    many documents there are. Only documents of equal score are sorted
    together, and the noise spreads even equal texts over thousands of scores.
    """
    eligible = F.col("n_words") >= min_words
    per_score = scored.where(eligible).groupBy("score").count().orderBy(F.desc("score")).collect()
    wanted = percent * sum(row["count"] for row in per_score) // 100
    ahead = [0, *accumulate(row["count"] for row in per_score)]
    starts = [(row["score"], n) for row, n in zip(per_score, ahead) if n < wanted]
    if not starts:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    reached = eligible & (F.col("score") >= starts[-1][0])
    ahead_of = scored.sparkSession.createDataFrame(starts, "score long, _ahead long")
    equal = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "n_features", "n_words")
    place = F.row_number().over(equal) + F.col("_ahead")
    drawn = scored.where(reached).join(ahead_of, "score").withColumn("rank", place)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).select(*scored.columns, "rank")
    return drawn.unionByName(scored.where(~reached), allowMissingColumns=True)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = BUCKETS,
    min_words: int = 20,
    seed: str = "2024",
) -> DataFrame:
    """Rows ``(doc_id, n_words, n_features, weight, score, rank)``, one per row of ``docs``.

    ``target`` has a column ``text`` with texts of the wanted kind. Of the
    documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn and ranked by score, equal scores by the smaller ``doc_id``; the
    others have a null rank. Features are all runs of 1 to ``longest`` words.

    A null or empty text has no words and weight 0. Very long texts count
    whole; one text at a time is split into words. Repeated rows keep a row
    each. An empty ``target`` is smoothed like any other, an empty ``docs``
    gives no rows, and extra columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    return draw_highest(staged(with_noise(weigh(docs, gains, longest), seed)), percent, min_words)
