"""Benchmark decontamination: MinHash containment search for short items in long documents.

A long document and a short item have almost no Jaccard similarity even when
the document holds the whole item, so the search is one-sided. Items are
partitioned by their number of shingles. Every partition keeps the bottom-k
MinHash sketch of its items with k taken from the partition's largest size, so
that a document that holds the wanted share of an item must hold one of its
sketched shingles. A document's own sketch is what lies below the items'
highest sketched hash. Pairs that share a sketched shingle are then checked by
exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.staging import staged
from cohortflow.llm.words import shingle_rows, words_of

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Items of fewer words are common phrases, whose occurrence inside a text shows nothing.
SHORTEST = 3


def item_shingles(items: DataFrame, width: int) -> DataFrame:
    """Rows ``(item_id, shingle, n_shingles)``, each distinct shingle of an item once."""
    distinct = shingle_rows(items.where(F.col("item_id").isNotNull()), "item_id", "text", width).distinct()
    sizes = distinct.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    return distinct.join(sizes, "item_id")


def item_sketches(shingles: DataFrame, containment: float) -> DataFrame:
    """Rows ``(item_id, shingle)``: the k lowest shingle hashes of each item.

    Size partitions are powers of two. An item of n shingles in a partition up
    to size u keeps k = floor((1 - containment) * u) + 1 of them: a document
    that misses at most (1 - containment) * n shingles cannot miss all k.
    """
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    length = F.floor((1 - containment) * largest + 1e-9) + 1
    by_hash = Window.partitionBy("item_id").orderBy("shingle")
    ranked = shingles.withColumn("rank", F.row_number().over(by_hash))
    return ranked.where(F.col("rank") <= length).select("item_id", "shingle")


def short_widths(items: DataFrame, width: int, shortest: int) -> tuple[int, ...]:
    """The numbers of words, from ``shortest`` up to below ``width``, that some item has."""
    n = F.size(words_of(F.col("text")))
    found = items.select(n.alias("n")).where(F.col("n").between(shortest, width - 1)).distinct().collect()
    return tuple(sorted(row["n"] for row in found))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    width: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
    shortest: int = SHORTEST,
) -> DataFrame:
    """Rows ``(doc_id, item_id, n_shared, n_shingles, containment)`` for every item found.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are not read. Words are compared in lower case. An item shorter
    than ``width`` words is found where all its words follow each other, and one
    shorter than ``shortest`` only in a document that is equal to it. Null and
    empty texts match nothing, items without an id are skipped, and rows that
    share an id count as one text. Very long texts are searched whole.
    """
    wanted = staged(item_shingles(items, width))
    sketches = staged(item_sketches(wanted, containment))
    found = shingle_rows(docs, "doc_id", "text", width, short_widths(items, width, shortest))

    highest = sketches.agg(F.max("shingle")).scalar()
    doc_sketches = found.where(F.col("shingle") <= highest)
    candidates = staged(doc_sketches.join(sketches, "shingle").select("doc_id", "item_id").distinct())

    searched = wanted.join(candidates.select("item_id").distinct(), "item_id", "left_semi")
    shared = (
        found.join(searched, "shingle")
        .groupBy("doc_id", "item_id", "n_shingles", "shingle")
        .agg(F.lit(1).alias("seen"))
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
    )
    pairs = candidates.withColumnsRenamed({"doc_id": "c_doc", "item_id": "c_item"})
    same = F.col("doc_id").eqNullSafe(F.col("c_doc")) & (F.col("item_id") == F.col("c_item"))
    share = F.col("n_shared") / F.col("n_shingles")
    return (
        shared.join(pairs, same, "left_semi")
        .select("doc_id", "item_id", "n_shared", "n_shingles", share.alias("containment"))
        .where(F.col("containment") >= containment)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **search) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = staged(contained_items(docs, items, **search).select(F.col("doc_id").alias("_leak_id")).distinct())
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_leak_id"]), "left_anti")
