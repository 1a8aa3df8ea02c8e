"""Token ids in fixed-width bit packing.

A file holds the ids of its documents one after another, each in as many bits
as the vocabulary needs::

    magic "IDPACK01" | blocks | documents | block offsets | footer

A block packs ``BLOCK_IDS`` ids and starts on a byte, so any range of ids is
read by seeking to its blocks and unpacking them with numpy. ``documents``
holds (doc_id, id present, first id in the file, number of ids) per document.
The footer holds the bits per id and the number of ids, documents and blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.files import create, new_folder, one_task_each, open_file
from cohortflow.llm.staging import staged
from cohortflow.llm.tokens import encoder_for

MAGIC = b"IDPACK01"
BLOCK_IDS = 1 << 16
DOCUMENT = np.dtype([("doc_id", "<i8"), ("present", "<i8"), ("start", "<i8"), ("n_ids", "<i8")])
FOOTER = struct.Struct("<4q8s")


def bits_for(vocabulary: int) -> int:
    """Least number of bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids as big-endian numbers of ``bits`` bits, filled up to a whole byte."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    digits = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(digits[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", count).astype("<u4")
    digits = np.zeros((count, 32), np.uint8)
    digits[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(digits).view(">u4").astype("<u4")


class PackWriter:
    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.documents, self.offsets, self.waiting = [], [], []
        self.n_ids = self.n_waiting = 0
        stream.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, doc_id is not None, self.n_ids, len(ids)))
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._flush(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, "<u4")
        for at in range(0, count, BLOCK_IDS):
            self.offsets.append(self.stream.tell())
            self.stream.write(pack(ids[at : min(at + BLOCK_IDS, count)], self.bits))
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self.n_waiting)
        self.stream.write(np.array(self.documents, DOCUMENT).tobytes())
        self.stream.write(np.array(self.offsets, "<i8").tobytes())
        self.stream.write(FOOTER.pack(self.bits, self.n_ids, len(self.documents), len(self.offsets), MAGIC))
        self.stream.close()


class PackReader:
    """Random access to the ids of one file."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        self.bits, self.n_ids, n_documents, n_blocks, magic = FOOTER.unpack(self._at(size - FOOTER.size, FOOTER.size))
        if magic != MAGIC or self._at(0, len(MAGIC)) != MAGIC:
            raise ValueError("not a file of packed token ids")
        self.blocks_end = size - FOOTER.size - 8 * n_blocks - DOCUMENT.itemsize * n_documents
        if n_blocks != -(-self.n_ids // BLOCK_IDS) or self.blocks_end < len(MAGIC):
            raise ValueError("the file's tables do not fit its length")
        index = self._at(self.blocks_end, size - FOOTER.size - self.blocks_end)
        self.documents = np.frombuffer(index, DOCUMENT, n_documents)
        self.offsets = np.frombuffer(index, "<i8", n_blocks, DOCUMENT.itemsize * n_documents)

    def _at(self, offset: int, length: int) -> bytes:
        self.stream.seek(offset)
        data = self.stream.read(length)
        if len(data) != length:
            raise ValueError("the file is cut off")
        return data

    def block(self, number: int) -> np.ndarray:
        count = min(BLOCK_IDS, self.n_ids - number * BLOCK_IDS)
        return unpack(self._at(int(self.offsets[number]), -(-count * self.bits // 8)), self.bits, count)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only their blocks are read."""
        if start >= stop:
            return np.empty(0, "<u4")
        first = start // BLOCK_IDS
        blocks = [self.block(n) for n in range(first, (stop - 1) // BLOCK_IDS + 1)]
        return np.concatenate(blocks)[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]

    def each(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``(doc_id, start, ids)`` per document in order, each block unpacked once."""
        number, block = -1, np.empty(0, "<u4")
        for doc_id, present, start, count in self.documents.tolist():
            parts, at = [], start
            while at < start + count:
                if at // BLOCK_IDS != number:
                    number = at // BLOCK_IDS
                    block = self.block(number)
                parts.append(block[at - number * BLOCK_IDS : start + count - number * BLOCK_IDS])
                at += len(parts[-1])
            yield (doc_id if present else None), start, np.concatenate(parts) if parts else block[:0]


def write_packed(docs: DataFrame, tokenizer_path: str, vocabulary: int, end_id: int) -> DataFrame:
    """Encode ``docs`` into packed files and list them: ``(part, path, n_docs, n_ids)``.

    Documents are in ascending ``doc_id`` order, nulls last, rows that share an
    id by text; ``part`` orders the files. ``end_id`` follows each document and
    is all that an empty or null text has. Very long texts are encoded whole.
    """
    folder, bits = new_folder(docs.sparkSession, "token-ids"), bits_for(vocabulary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(tokenizer_path, id_bytes)
        writer, end = None, id_bytes([end_id])
        for batch in batches:
            if writer is None and len(batch):
                path, stream = create(folder, ".ids")
                writer = PackWriter(stream, bits)
            known = batch["known"].tolist()
            for doc_id, has_id, parts in zip(batch["doc_id"].tolist(), known, encoder(batch["text"].tolist()), strict=True):
                writer.add(doc_id if has_id else None, np.frombuffer(b"".join(parts) + end, "<u4"))
        if writer is not None:
            writer.close()
            part = TaskContext.get().partitionId()
            yield pd.DataFrame({"part": [part], "path": [path], "n_docs": [len(writer.documents)], "n_ids": [writer.n_ids]})

    order = F.asc_nulls_last("doc_id")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(order)
    rows = rows.sortWithinPartitions(order, "text")
    rows = rows.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("known"), "text")
    return staged(rows.mapInPandas(write, "part int, path string, n_docs long, n_ids long"))


def read_packed(files: DataFrame) -> DataFrame:
    """Per document of the listed files: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it over all files;
    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["base"], strict=True):
                with open_file(path) as stream:
                    rows = [(d, base + start, len(ids), zlib.crc32(ids.tobytes())) for d, start, ids in PackReader(stream).each()]
                frame = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield frame.astype({"doc_id": "Int64"})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return one_task_each(staged(based)).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_and_read_back(docs: DataFrame, tokenizer_path: str, vocabulary: int = 50_257, end_id: int = 2) -> DataFrame:
    """Write the ids of ``docs`` to packed files and return what the files hold per document."""
    return read_packed(write_packed(docs, tokenizer_path, vocabulary, end_id))
