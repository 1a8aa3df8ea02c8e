"""Exact repeated passages across documents, found by sorting suffixes.

Every 50-byte string of the corpus that also starts in a document with a
smaller id is removed. Sorting all suffixes of a corpus would move each byte
many times, so strings are first sorted out by an anchor: of the 20-byte grams
in a string, the one with the lowest hash. Equal strings have equal anchors,
and neighbouring strings mostly share one, so a run of strings travels as one
short piece of text, and only where its anchor occurs more than once.

Documents are stored in blocks. Blocks exchange the hashes of their anchors,
then the pieces around repeated ones, each distinct piece once per block. The
suffixes of the pieces are put in order deep-shallow: a multikey sort of their
first bytes, then blind tries for the groups that share those.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.files import create, new_folder, one_task_each, open_file
from cohortflow.llm.staging import staged

LENGTH = 50
GRAM = 20
#: Bytes of text in a block, and bytes of all texts for each group of anchors.
BLOCK_BYTES = 12 << 20
GROUP_BYTES = 4 << 20
#: Bytes whose anchors are sought at once; positions in them fit ``POSITION_BITS``.
SLAB_BYTES = 1 << 18
POSITION_BITS = 20
#: A group's pieces are compared in this many steps, each of neighbouring anchors.
STEPS = 8
#: Leading words of eight bytes that the multikey sort looks at.
SHALLOW_WORDS = 2


def words_at(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on as one number, without a copy for each position."""
    return np.ndarray(max(len(data) - 7, 0), kind, np.ascontiguousarray(data), strides=(1,))


def mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


def anchor_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor hash, first start, number of starts)`` of each run of strings with one anchor.

    ``ends`` holds for each document where it ends in ``data``. Strings do not
    cross documents.
    """
    found = []
    grams_in_string = LENGTH - GRAM + 1
    for slab in range(0, max(len(data) - LENGTH + 1, 0), SLAB_BYTES):
        part = data[slab : slab + SLAB_BYTES + LENGTH - 1]
        n = len(part) - GRAM + 1
        head, middle, tail = (words_at(part)[at : at + n].astype(np.uint64) for at in (0, 8, GRAM - 8))
        grams = mixed(mixed(mixed(head) ^ middle) ^ tail)
        low = (grams & ~np.uint64((1 << POSITION_BITS) - 1)) | np.arange(n, dtype=np.uint64)
        width = 1
        while width < grams_in_string:
            step = min(width, grams_in_string - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        anchor = (low & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        starts = np.arange(slab, slab + len(anchor))
        inside = starts + LENGTH <= ends[np.searchsorted(ends, starts, side="right")]
        starts, anchor = starts[inside], anchor[inside]
        if not len(starts):
            continue
        new = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)])
        # Lowest hashes crowd at the low end; mixed once more, they spread evenly over the groups.
        found.append((mixed(grams[anchor[new]]), starts[new], np.diff(np.r_[new, len(starts)])))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def deep_shallow_order(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the ``LENGTH``-byte strings at ``starts`` and where each group of equal ones begins in it.

    Strings are read in words of eight bytes. A multikey sort orders them by
    the first words. The groups left then share a long prefix; a blind trie
    orders each of them: it looks for the first word in which the group
    differs, skips all before it, and branches on that word alone. The tries
    of all groups grow together, one branching at a time.
    """
    word = words_at(data, ">u8")
    offsets = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    order = np.lexsort([word[starts + at] for at in reversed(offsets[:SHALLOW_WORDS])])
    first = np.zeros(len(starts), bool)
    first[:1] = True
    for at in offsets[:SHALLOW_WORDS]:
        column = word[starts[order] + at]
        first[1:] |= column[1:] != column[:-1]
    active = np.arange(len(starts))
    while True:
        # Groups of one string, and those found equal in every word, are finished.
        heads = np.flatnonzero(first[active])
        sizes = np.diff(np.r_[heads, len(active)])
        keep = np.repeat(sizes > 1, sizes)
        active = active[keep]
        if not len(active):
            break
        heads = np.flatnonzero(first[active])
        sizes = np.diff(np.r_[heads, len(active)])
        branch = np.full(len(heads), -1)
        for k in range(len(offsets) - 1, SHALLOW_WORDS - 1, -1):
            column = word[starts[order[active]] + offsets[k]]
            branch[np.minimum.reduceat(column, heads) != np.maximum.reduceat(column, heads)] = k
        differs = np.repeat(branch >= 0, sizes)
        active = active[differs]
        if not len(active):
            break
        group = np.repeat(np.arange(len(heads)), sizes)[differs]
        symbol = word[starts[order[active]] + np.array(offsets)[branch[group]]]
        moved = np.lexsort([symbol, group])
        order[active] = order[active][moved]
        symbol = symbol[moved]
        first[active[1:]] |= (symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1])
    return order, np.flatnonzero(first)


def smaller_elsewhere(pieces: np.ndarray, lengths: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each string of each piece, whether a piece of a smaller owner holds it too.

    The strings of a piece are those that start in it and fit; the answers
    follow each other piece by piece.
    """
    strings = lengths - LENGTH + 1
    starts = ranges(np.cumsum(lengths) - lengths, strings)
    owner = np.repeat(owners, strings)
    order, heads = deep_shallow_order(pieces, starts)
    lowest = np.minimum.reduceat(owner[order], heads)
    found = np.empty(len(starts), bool)
    found[order] = np.repeat(lowest, np.diff(np.r_[heads, len(order)])) < owner[order]
    return found


class Block:
    """Documents of one stored block: ids, ends and bytes. A missing id is larger than any other."""

    NO_ID = np.iinfo(np.int64).max

    def __init__(self, path: str):
        with open_file(path) as stream:
            stored = np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(stream.read())))
        self.ids, self.known, self.ends, self.data = (stored[k] for k in ("ids", "known", "ends", "data"))
        self.hashes, self.starts, self.strings = anchor_runs(self.data, self.ends)
        self.anchors, self.anchor, self.times = np.unique(self.hashes, return_inverse=True, return_counts=True)

    def by_group(self, hashes: np.ndarray, groups: int) -> np.ndarray:
        """Where each group's part of sorted ``hashes`` begins; the last entry is the end."""
        edges = [(g << 64) // groups for g in range(1, groups)]
        return np.r_[0, np.searchsorted(hashes, np.array(edges, np.uint64)), len(hashes)]

    def repeated_pieces(self, elsewhere: np.ndarray) -> dict[str, np.ndarray]:
        """Runs whose anchor occurs again, here or ``elsewhere``, and their distinct pieces.

        ``piece`` numbers the piece of each run, ``leads`` marks the runs of its
        smallest document here. Pieces are sorted by anchor.
        """
        run = np.flatnonzero((elsewhere | (self.times > 1))[self.anchor])
        run = run[np.argsort(self.anchor[run], kind="stable")]
        starts, lengths = self.starts[run], self.strings[run] + LENGTH - 1
        owners = np.where(self.known, self.ids, self.NO_ID)[np.searchsorted(self.ends, starts, side="right")]
        word, content = words_at(self.data), lengths.astype(np.uint64)
        for at in range(0, int(lengths.max(initial=0)), 8):
            # The last word of a piece is read from its end, so nothing after it counts.
            here = word[np.minimum(starts + at, starts + lengths - 8)].astype(np.uint64)
            content = np.where(at < lengths, mixed(content ^ here), content)
        order = np.lexsort([owners, content, self.anchor[run]])
        run, content, owners = run[order], content[order], owners[order]
        anchor = self.anchor[run]
        new = np.r_[True, (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])][: len(run)]
        piece, first = np.cumsum(new) - 1, np.flatnonzero(new)
        return {"run": run, "piece": piece, "leads": owners == owners[first][piece], "first": first, "owners": owners[first]}


def store_blocks(docs: DataFrame) -> DataFrame:
    """Write ``docs`` (doc_id, text) in blocks and list them: ``(path, n_bytes)``."""
    folder = new_folder(docs.sparkSession, "text-blocks")

    def stored(rows: list[tuple[int, bool, bytes]]) -> pd.DataFrame:
        ids, known, texts = zip(*rows, strict=True)
        data = np.frombuffer(b"".join(texts), np.uint8)
        held = io.BytesIO()
        np.savez(held, ids=np.array(ids, np.int64), known=np.array(known), ends=np.cumsum([len(t) for t in texts]), data=data)
        path, stream = create(folder, ".block")
        with stream:
            stream.write(zstandard.ZstdCompressor().compress(held.getvalue()))
        return pd.DataFrame({"path": [path], "n_bytes": [len(data)]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, known, text in zip(batch["doc_id"].tolist(), batch["known"].tolist(), batch["text"], strict=True):
                rows.append((doc_id, known, bytes(text)))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield stored(rows)
                    rows, size = [], 0
        if rows:
            yield stored(rows)

    rows = docs.select(
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.col("doc_id").isNotNull().alias("known"),
        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"),
    )
    return staged(rows.mapInPandas(write, "path string, n_bytes long"))


def packed_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def unpacked_bits(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=count).astype(bool)


def repeated_anchors(blocks: DataFrame, groups: int) -> DataFrame:
    """Rows ``(path, part, bits)``: which of a block's anchors in a group other blocks have too."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                block = Block(path)
                edges = block.by_group(block.anchors, groups)
                # A block sends rows for the groups that it has, and for the first, so that none is lost.
                held = np.union1d([0], np.flatnonzero(np.diff(edges)))
                parts = [block.anchors[edges[part] : edges[part + 1]].tobytes() for part in held]
                yield pd.DataFrame({"path": path, "part": held, "anchors": parts})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [np.frombuffer(x, np.uint64) for x in rows["anchors"]]
        hashes = np.concatenate(lists)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(hashes), bool)
        again[order] = np.r_[False, same][: len(order)] | np.r_[same, False][: len(order)]
        ends = np.cumsum([len(x) for x in lists])
        bits = [packed_bits(again[end - len(x) : end]) for x, end in zip(lists, ends, strict=True)]
        return pd.DataFrame({"path": rows["path"], "part": rows["part"], "bits": bits})

    sent = one_task_each(blocks).mapInPandas(send, "path string, part int, anchors binary")
    return sent.groupBy("part").applyInPandas(compare, "path string, part int, bits binary")


def repeated_strings(anchors: DataFrame, groups: int, folder: str) -> DataFrame:
    """Rows ``(path, notes, part, bits)``: which strings of a block's pieces start in a smaller document.

    ``notes`` is a file with the block's repeated runs, kept for ``removals``.
    """

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        path = rows["path"].iloc[0]
        block, rows = Block(path), rows.sort_values("part")
        sizes = np.diff(block.by_group(block.anchors, groups))[rows["part"]]
        bits = [unpacked_bits(x, n) for x, n in zip(rows["bits"], sizes, strict=True)]
        found = block.repeated_pieces(np.concatenate(bits))
        run = found["run"][found["first"]]
        starts, strings = block.starts[run], block.strings[run]
        edges = block.by_group(block.hashes[run], groups * STEPS)
        held = io.BytesIO()
        np.savez(
            held, starts=block.starts[found["run"]], strings=block.strings[found["run"]],
            piece=found["piece"], leads=found["leads"], piece_strings=strings, edges=edges[::STEPS],
        )
        notes, stream = create(folder, ".notes")
        with stream:
            stream.write(zstandard.ZstdCompressor().compress(held.getvalue()))
        parts = []
        for part in np.union1d([0], np.flatnonzero(np.diff(edges[::STEPS]))).tolist():
            steps = edges[part * STEPS : (part + 1) * STEPS + 1]
            mine = slice(steps[0], steps[-1])
            lengths = strings[mine] + LENGTH - 1
            text = block.data[ranges(starts[mine], lengths)]
            arrays = found["owners"][mine], lengths.astype(np.uint8), text, steps - steps[0]
            parts.append((path, notes, part, *(x.tobytes() for x in arrays)))
        return pd.DataFrame(parts, columns=["path", "notes", "part", "owners", "lengths", "pieces", "steps"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sent = [
            (np.frombuffer(owners, np.int64), np.frombuffer(lengths, np.uint8).astype(np.int64), np.frombuffer(pieces, np.uint8))
            for owners, lengths, pieces in zip(rows["owners"], rows["lengths"], rows["pieces"], strict=True)
        ]
        steps = [np.frombuffer(x, np.int64) for x in rows["steps"]]
        ends = [np.r_[0, np.cumsum(lengths)] for _, lengths, _ in sent]
        answers: list[list[np.ndarray]] = [[] for _ in sent]
        for k in range(STEPS):
            now = [
                (owners[at[k] : at[k + 1]], lengths[at[k] : at[k + 1]], pieces[end[at[k]] : end[at[k + 1]]])
                for (owners, lengths, pieces), at, end in zip(sent, steps, ends, strict=True)
            ]
            owners, lengths, pieces = map(np.concatenate, zip(*now, strict=True))
            if not len(owners):
                continue
            found = smaller_elsewhere(pieces, lengths, owners)
            last = np.cumsum([int((x - LENGTH + 1).sum()) for _, x, _ in now])
            for answer, part in zip(answers, np.split(found, last[:-1]), strict=True):
                answer.append(part)
        bits = [packed_bits(np.concatenate([np.empty(0, bool), *answer])) for answer in answers]
        return pd.DataFrame({"path": rows["path"], "notes": rows["notes"], "part": rows["part"], "bits": bits})

    schema = "path string, notes string, part int, owners binary, lengths binary, pieces binary, steps binary"
    # A task for each block: its input is small, but what it sends is not.
    blocks = anchors.select("path").distinct().count()
    sent = anchors.repartition(max(1, blocks), "path").groupBy("path").applyInPandas(send, schema)
    return sent.groupBy("part").applyInPandas(compare, "path string, notes string, part int, bits binary")


def spans_of_documents(ends: np.ndarray, most: int = SLAB_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive documents ``(first, stop)`` of at least ``most`` bytes together."""
    first = 0
    while first < len(ends):
        begin = ends[first - 1] if first else 0
        stop = min(int(np.searchsorted(ends, begin + most)) + 1, len(ends))
        yield first, stop
        first = stop


def removals(strings: DataFrame) -> DataFrame:
    """Rows ``(doc_id, n_bytes, n_removed, n_spans, kept)``; ``kept`` is the text that stays, as bytes."""

    def load(path: str):
        with open_file(path) as stream:
            return np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(stream.read())))

    def remove(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        block, notes = load(rows["path"].iloc[0]), load(rows["notes"].iloc[0])
        data, ends, before = block["data"], block["ends"], np.r_[0, np.cumsum(notes["piece_strings"])]
        sizes = np.diff(before[notes["edges"]])[rows["part"]]
        bits = np.concatenate([unpacked_bits(x, n) for x, n in zip(rows["bits"], sizes, strict=True)])
        order = np.argsort(notes["starts"])
        starts, strings, piece, leads = (notes[name][order] for name in ("starts", "strings", "piece", "leads"))
        ids, known = block["ids"].tolist(), block["known"].tolist()
        found, start = [], 0
        # A few documents at a time: the positions of a block's strings take many times its bytes.
        for first, stop in spans_of_documents(ends):
            base, end = start, int(ends[stop - 1])
            runs = slice(*np.searchsorted(starts, [base, end]))
            at, count, lead = starts[runs] - base, strings[runs], leads[runs]
            # A run of a later document repeats its piece's smallest one in full.
            repeated = bits[ranges(before[piece[runs][lead]], count[lead])]
            begin = ranges(at[lead], count[lead])[repeated]
            opened = np.bincount(np.r_[at[~lead], begin], minlength=end - base + 1)
            closed = np.bincount(np.r_[at[~lead] + count[~lead] + LENGTH - 1, begin + LENGTH], minlength=end - base + 1)
            gone = np.cumsum(opened - closed)[:-1] > 0
            for doc in range(first, stop):
                cut, text = gone[start - base : ends[doc] - base], data[start : ends[doc]]
                spans = int(np.count_nonzero(cut[1:] & ~cut[:-1])) + int(cut[:1].sum())
                kept = text[~cut] if spans else text
                found.append((ids[doc] if known[doc] else None, len(text), len(text) - len(kept), spans, kept.tobytes()))
                start = int(ends[doc])
        columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        return pd.DataFrame(found, columns=columns).astype({"doc_id": "Int64"})

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return strings.groupBy("path").applyInPandas(remove, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What stays of each text of ``docs`` (doc_id, text) once repeated passages are removed.

    A byte goes if a ``LENGTH``-byte string that covers it also starts in a
    document with a smaller ``doc_id``; strings are judged on the texts as
    given. Returns ``(doc_id, n_bytes, n_removed, n_spans, kept)`` with one row
    per row of ``docs``. A null text is empty. Rows that share an id do not
    repeat each other, and rows without an id come after all others. Very long
    texts lie in one block whole.
    """
    blocks = store_blocks(docs)
    total = blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    groups = total // GROUP_BYTES + 1
    anchors = staged(repeated_anchors(blocks, groups))
    strings = staged(repeated_strings(anchors, groups, new_folder(docs.sparkSession, "repeated-runs")))
    return removals(strings)
