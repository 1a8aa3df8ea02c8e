"""SimHash near-duplicate detection with vantage-point trees.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits differ in at
most ``max_bits // 2`` bits in one of their halves. So each half gets its own
vantage-point tree with that smaller search radius: a node splits the points
by their Hamming distance to a vantage point, and the triangle inequality says
which sides a search ball can reach. The top of each tree, built from a
bounded sample, deals all fingerprints to shards; a fingerprint whose ball
crosses a boundary is sent to every shard it reaches. Each shard continues
with a tree of its own and compares whole fingerprints in the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.components import connected_components
from cohortflow.llm.selection import keep_decided
from cohortflow.llm.staging import staged

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: Fingerprints that choose the vantage points and radii of the shards.
SAMPLE_POINTS = 50_000
SHARD_POINTS = 8_192
LEAF_POINTS = 256


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(width)), strict=False) if len(words) >= width else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Rows ``(doc_id, print)``; ``print`` holds the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", prints("text").alias("print"))


def _distance(points: np.ndarray, vantage: np.integer) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).astype(np.int16)


class VantageTree:
    """Vantage points and radii; ``leaf_size`` bounds the sample points in a leaf.

    Inner nodes are ``(vantage, radius, inside, outside)``, leaves are numbers.
    A region whose points cannot be separated by distance stays one leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, seed: int = SEED):
        self.leaves = 0
        self._random = np.random.default_rng(seed)
        self.root = self._grow(points, leaf_size)

    def _grow(self, points: np.ndarray, leaf_size: int):
        if len(points) > leaf_size:
            best = None
            for vantage in self._random.choice(points, 4):
                away = _distance(points, vantage)
                for radius in (int(np.median(away)), int(np.median(away)) - 1):
                    inside = int((away <= radius).sum())
                    crossing = int(((away == radius) | (away == radius + 1)).sum())
                    cost = max(inside, len(points) - inside) + crossing
                    if 0 < inside < len(points) and (best is None or cost < best[0]):
                        best = (cost, vantage, radius, away <= radius)
            if best is not None:
                _, vantage, radius, inside = best
                return vantage, radius, self._grow(points[inside], leaf_size), self._grow(points[~inside], leaf_size)
        self.leaves += 1
        return self.leaves - 1

    def place(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each leaf: the points whose ball of radius ``reach`` meets it, and which of them live there."""
        pending = [(self.root, np.arange(len(points)), np.ones(len(points), bool))]
        while pending:
            node, index, home = pending.pop()
            if isinstance(node, int):
                yield node, index, home
                continue
            vantage, radius, inside, outside = node
            away = _distance(points[index], vantage)
            for child, near, lives in (
                (inside, away - reach <= radius, away <= radius),
                (outside, away + reach > radius, away > radius),
            ):
                if near.any():
                    pending.append((child, index[near], (home & lives)[near]))


def _halves(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = prints.astype(np.int64).view(np.uint64)
    return (bits & np.uint64(0xFFFFFFFF)).astype(np.uint32), (bits >> np.uint64(32)).astype(np.uint32)


def _labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of ``size`` points linked by the pairs ``a``, ``b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new[label]


def shard_links(prints: np.ndarray, home: np.ndarray, half: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near pairs of a shard: at most one per point and leaf.

    Points that live in a leaf are compared with every point that reaches it.
    """
    points, bits = _halves(prints)[half], prints.astype(np.int64).view(np.uint64)
    tree, from_, to = VantageTree(points, LEAF_POINTS), [], []
    for _, index, lives in tree.place(points, max_bits // 2):
        mine = np.flatnonzero(lives & home[index])
        found = []
        for part in np.array_split(mine, len(mine) * len(index) // 4_000_000 + 1):
            near = np.bitwise_count(bits[index[part]][:, None] ^ bits[index][None, :]) <= max_bits
            near[np.arange(len(part)), part] = False
            a, b = np.nonzero(near)
            label = _labels(len(index), part[a], b)
            moved = np.flatnonzero(label != np.arange(len(index)))
            found.append((moved, label[moved]))
        label = _labels(len(index), *map(np.concatenate, zip(*found, strict=True)))
        moved = np.flatnonzero(label != np.arange(len(index)))
        from_.append(prints[index[moved]])
        to.append(prints[index[label[moved]]])
    return np.concatenate(from_), np.concatenate(to)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``print`` values within ``max_bits`` bits of each other.

    They connect exactly what the near pairs connect, without listing every
    pair of a large group.
    """
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("print"), "print").limit(SAMPLE_POINTS)
    chosen = np.array([row["print"] for row in sample.collect()], np.int64)
    leaf_size = max(16, SHARD_POINTS * len(chosen) // max(total, 1))
    trees = [VantageTree(half, leaf_size) for half in _halves(chosen)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for half, (tree, points) in enumerate(zip(trees, _halves(values), strict=True)):
                for shard, index, home in tree.place(points, max_bits // 2):
                    yield pd.DataFrame({"half": half, "shard": shard, "print": values[index], "home": home})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = shard_links(
            shard["print"].to_numpy(), shard["home"].to_numpy(), int(shard["half"].iloc[0]), max_bits
        )
        return pd.DataFrame({"a": a, "b": b})

    dealt = prints.select("print").mapInPandas(deal, "half int, shard int, print long, home boolean")
    return dealt.groupBy("half", "shard").applyInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows ``(doc_id, fingerprint, component_id)``, one per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_bits`` bits reach, the row's own included; null ids are passed over
    and leave it null only where a component has no other. Null and empty
    texts have fingerprint zero, which links like any other. Very long texts
    count whole.
    """
    rows = staged(fingerprints(docs, width))
    distinct = staged(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    members = staged(connected_components(near_links(distinct, max_bits)))
    grouped = distinct.join(members, distinct["print"] == members["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "component").select("print", "component_id")
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The smallest ``doc_id`` of a group stays (null in a group without ids). Of
    rows that share both that id and the text, one stays.
    """
    leads = F.col("doc_id").eqNullSafe(F.col("component_id"))
    found = near_duplicates(docs, width, max_bits)
    per_id = staged(found.groupBy("doc_id").agg(F.max(leads).alias("leads"), F.count("*").alias("n")))
    single = keep_decided(docs, per_id.select("doc_id", (F.col("leads") & (F.col("n") == 1)).alias("keep")))
    repeated = staged(per_id.where("leads AND n > 1").select(F.col("doc_id").alias("_kept_id")))
    if repeated.isEmpty():
        return single
    again = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["_kept_id"]), "left_semi")
    return single.union(again.dropDuplicates(["doc_id", "text"]))
