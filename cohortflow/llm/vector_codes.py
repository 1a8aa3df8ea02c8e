"""Product quantisation of vectors: one small codebook per part, fitted by Lloyd's rounds over cover trees.

Each task builds cover trees of its own vectors' parts once. A round then
compares codebook entries with whole subtrees: where the triangle inequality
settles the nearest entry for all points of a subtree, cumulative sums give
the subtree's share of the new entry in one step, and only undecided subtrees
are entered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.staging import staged

#: Vectors that share a set of trees, and points below which a node is not divided further.
BLOCK_VECTORS = 4096
LEAF_POINTS = 16
#: Components are held to this many units, within which squared distances fit 64 bits.
LARGEST = 1 << 27

TREES = (
    "vec_id array<long>, label array<{label}>, points array<int>, row array<int>, "
    "radius array<double>, first array<int>, stop array<int>, child array<int>, last_child array<int>"
)
CODES = "vec_id long, label {label}, code string, error long"


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All integers from each start up to its stop, one range after the other."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def cover_trees(points: np.ndarray, parts: int, leaf: int = LEAF_POINTS) -> dict[str, np.ndarray]:
    """One cover tree for each of ``parts`` equal runs of ``points``, as arrays over all nodes.

    ``row`` lists the points in tree order, in which every node holds those from
    ``first`` to ``stop``, its centre first, all within ``radius``. A node's
    children have half its radius at most, and their centres are further apart
    than that. The nodes of a level are divided at once, one new centre each.
    """
    row, size = np.arange(len(points)), len(points) // parts
    first = np.arange(parts) * size
    levels, stop, made = [], first + size, 0
    while len(first):
        owner = np.repeat(np.arange(len(first)), stop - first)
        place = ranges(first, stop)
        away = distances(points[row[place]], points[row[np.repeat(first, stop - first)]])
        radius = np.maximum.reduceat(away, np.cumsum(stop - first) - (stop - first))
        split = (radius > 0) & (stop - first > leaf)
        kept = split[owner]
        owner, place = owner[kept], place[kept]
        # The next child that takes each point; a node's first point is its first child's centre.
        child, left, turn = np.zeros(len(place), "int64"), np.arange(len(place)), 0
        while len(left):
            new = np.flatnonzero(np.diff(owner[left], prepend=-1))
            centre = np.repeat(left[new], np.diff(np.append(new, len(left))))
            near = 4 * distances(points[row[place[left]]], points[row[place[centre]]]) <= radius[owner[left]]
            child[left[near]] = turn
            left, turn = left[~near], turn + 1
        order = np.lexsort((child, owner))
        row[place] = row[place[order]]
        owner, child = owner[order], child[order]
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(child, prepend=-1) != 0))
        sizes = np.diff(np.append(new, len(owner)))
        children = np.bincount(owner[new], minlength=len(first))
        begin = made + len(first) + np.cumsum(children) - children
        levels.append((np.sqrt(radius), first, stop, begin, begin + children))
        made += len(first)
        first = place[new]
        stop = first + sizes
    names = ("radius", "first", "stop", "child", "last_child")
    return {"row": row} | {name: np.concatenate(column) for name, column in zip(names, zip(*levels))}


def nearest(points: np.ndarray, trees: dict[str, np.ndarray], books: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs ``(entry, first, stop)`` of points in tree order with the same nearest entry of their part's codebook.

    ``books`` has a codebook per part. Equal distances go to the lower entry.
    """
    size, found = len(points) // len(books), []

    def compare(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = distances(points[at][:, None], books[at // size])
        return gaps, gaps.argmin(axis=1)

    nodes = np.arange(len(books))
    while len(nodes):
        first, stop, radius = trees["first"][nodes], trees["stop"][nodes], trees["radius"][nodes]
        gaps, entry = compare(first)
        if gaps.shape[1] > 1:
            two = np.sqrt(np.partition(gaps, 1, axis=1)[:, :2])
            # A little more than the bound asks for, so that rounding never decides.
            settled = (radius == 0) | (two[:, 1] - two[:, 0] > 2 * radius * (1 + 1e-9) + 1e-3)
        else:
            settled = np.ones(len(nodes), bool)
        found.append((entry[settled], first[settled], stop[settled]))
        nodes = nodes[~settled]
        begin, end = trees["child"][nodes], trees["last_child"][nodes]
        leaf = begin == end
        single = ranges(trees["first"][nodes[leaf]], trees["stop"][nodes[leaf]])
        found.append((compare(single)[1], single, single + 1))
        nodes = ranges(begin[~leaf], end[~leaf])
    return tuple(map(np.concatenate, zip(*found)))


def entry_sums(points: np.ndarray, trees: dict[str, np.ndarray], books: np.ndarray) -> np.ndarray:
    """For each part and entry, the sum of the points nearest to it and, last, their number."""
    parts, entries, width = books.shape
    entry, first, stop = nearest(points, trees, books)
    before = np.concatenate([np.zeros((1, width), "int64"), np.cumsum(points, axis=0)])
    sums = np.zeros((parts * entries, width + 1), "int64")
    slot = first // (len(points) // parts) * entries + entry
    np.add.at(sums, slot, np.column_stack([before[stop] - before[first], stop - first]))
    return sums


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most ``BLOCK_VECTORS`` rows with their vectors as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_VECTORS):
            block = batch.slice(at, BLOCK_VECTORS)
            yield block, block["vector"].flatten().to_numpy(zero_copy_only=False).astype("int64").reshape(-1, width)


def quantised(vectors: DataFrame, scale: int, parts: int) -> tuple[DataFrame, int]:
    """Rows ``(vec_id, label, vector)`` with whole-number components, and the vectors' length.

    The smallest ``vec_id`` sets the length; it is filled up with zeros to a
    multiple of ``parts``.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = vectors.where(value.isNotNull() & finite & (F.size(value) > 0))
    shortest = kept.select("vec_id", F.size(value).alias("n")).orderBy("vec_id", "n").first()
    length = shortest["n"] if shortest else 0
    width = -(-length // parts) * parts
    units = F.transform(value, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    filled = F.concat(units, F.array_repeat(F.lit(0), width - length))
    rows = kept.where(F.size(value) == length).select(F.col("vec_id").cast("long"), "label", filled.alias("vector"))
    return rows, width


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Rows ``(vec_id, code, error, label_error, codebooks_sha256)``, one per usable row of ``vectors``.

    ``vectors`` has columns ``vec_id``, ``embedding`` and ``label``. Components
    become whole numbers, ``scale`` to one, rounded down. Each of ``parts``
    equal parts gets a codebook of ``entries`` (256 at most) that starts from
    the smallest ids. ``code`` names the nearest entry of each part in two hex
    digits, ``error`` is the squared distance to them and ``label_error`` its
    sum over rows of the same label. All of it is exact.

    Rows are left out if the vector is null, empty or has a null or non-finite
    component, or if its length differs from that of the smallest ``vec_id``.
    Components are held within 2^27 units. Repeated rows keep a row each; with
    fewer rows than entries, the codebooks are smaller. Null labels count as
    equal. Extra columns are ignored, and an empty table gives no rows.

    The driver holds codebooks and their sums only. Tasks write their trees to
    the shared folder once; every round reads them again.
    """
    rows, width = quantised(vectors, scale, parts)
    label = vectors.schema["label"].dataType.simpleString()
    starts = rows.orderBy("vec_id", "vector").limit(entries).collect()
    if not starts:
        empty = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        return vectors.sparkSession.createDataFrame([], empty)
    books = np.array([row["vector"] for row in starts], "int64").reshape(len(starts), parts, -1).transpose(1, 0, 2)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, matrix in blocks(batches, width):
            points = np.concatenate(np.split(matrix, parts, axis=1))
            trees = cover_trees(points, parts)
            columns = {"points": points[trees["row"]].ravel().astype("int32")} | trees
            arrays = {name: pa.array(c, pa.float64() if name == "radius" else pa.int32()) for name, c in columns.items()}
            arrays = {name: block[name] for name in ("vec_id", "label")} | arrays
            yield pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()})

    forest = staged(rows.mapInArrow(build, TREES.format(label=label)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, dict[str, np.ndarray]]]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1)
                trees = {name: block[name].flatten().to_numpy() for name in ("row", "radius", "first", "stop", "child", "last_child")}
                yield block, block["points"].flatten().to_numpy().astype("int64").reshape(-1, width // parts), trees

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = sum((entry_sums(points, trees, books) for _, points, trees in read(batches)), np.zeros((1, 1), "int64"))
            used = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_pydict({"slot": pa.array(used), "sums": pa.array(list(total[used]), pa.list_(pa.int64()))})

        sums = forest.drop("vec_id", "label").mapInArrow(add_up, "slot long, sums array<long>")
        added = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width // parts + 1)]
        books = books.copy()
        for slot, *total, count in sums.groupBy("slot").agg(*added).collect():
            books[divmod(slot, books.shape[1])] = np.array(total) // count

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, points, trees in read(batches):
            entry, first, stop = nearest(points, trees, books)
            places, n = ranges(first, stop), len(points) // parts
            chosen = np.empty(len(points), "int64")
            chosen[places] = np.repeat(entry, stop - first)
            # From tree order back to one row per vector and one column per part.
            codes, errors = np.empty((2, len(points)), "int64")
            codes[trees["row"]] = chosen
            errors[trees["row"]] = distances(points, books[np.arange(len(points)) // n, chosen])
            codes = codes.reshape(parts, n).T
            yield pa.RecordBatch.from_pydict({
                "vec_id": block["vec_id"].flatten(),
                "label": block["label"].flatten(),
                "code": pa.array([row.tobytes().hex() for row in codes.astype("uint8")]),
                "error": pa.array(errors.reshape(parts, n).sum(axis=0)),
            })

    coded = staged(forest.mapInArrow(encode, CODES.format(label=label)))
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
