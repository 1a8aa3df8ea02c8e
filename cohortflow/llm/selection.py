"""Keep or leave out documents by id without moving their texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.staging import staged

#: Size of the filter over the ids to leave out, the same however many there are, and its hashes per id.
FILTER_BITS = 1 << 26
HASHES = 3


def _positions(doc_id: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(k), doc_id), F.lit(FILTER_BITS)) for k in range(HASHES)]


def keep_decided(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (doc_id, keep) keeps, with all columns.

    ``decisions`` has each id once. The ids to leave out go into a Bloom filter
    of eight megabytes, which every task holds, so nearly all rows are decided
    where they are. Ids that are kept but hit the filter are listed and joined:
    a few until there are millions to leave out, and more and more of them
    beyond, when the texts are shuffled as in any large join.
    """
    spark = docs.sparkSession
    out = decisions.where(~F.col("keep")).select(F.explode(F.array(*_positions(F.col("doc_id")))).alias("at"))
    words = out.groupBy(F.shiftright("at", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1, CAST(at & 31 AS INT))")).alias("bits"))
    found = words.toArrow()
    table = np.zeros(FILTER_BITS // 32, "int32")
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    held = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def in_filter(*positions: pd.Series) -> pd.Series:
        hit = np.ones(len(positions[0]), bool)
        for column in positions:
            at = column.to_numpy()
            hit &= (held.value[at >> 5] >> (at & 31)) & 1 == 1
        return pd.Series(hit)

    kept = decisions.where("keep").select(F.col("doc_id").alias("_kept_id"))
    mistaken = staged(kept.where(in_filter(*_positions(F.col("_kept_id")))).withColumn("_mistaken", F.lit(True)))
    hits = in_filter(*_positions(docs["doc_id"]))
    if mistaken.isEmpty():
        return docs.where(~hits)
    joined = docs.join(mistaken, docs["doc_id"].eqNullSafe(mistaken["_kept_id"]), "left")
    return joined.where(F.col("_mistaken").isNotNull() | ~hits).select(*[docs[c] for c in docs.columns])
