"""SentencePiece ids of whole texts, each with the bytes of the text that it stands for."""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.tokens import groups_by_size

#: How sentencepiece writes a space inside pieces.
SPACE = "▁"
#: A space after another character and before the next word.
GAP = re.compile(f"(?<=[^ {SPACE}]) (?=.)", re.DOTALL)

#: Words that a task remembers, and rows whose texts it holds at a time.
CACHED_WORDS = 250_000
BLOCK_ROWS = 500

SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>"


class PieceEncoder:
    """Encodes texts with the ``sentencepiece`` library and keeps the origin of every piece.

    The library normalises a text by the longest matching prefixes of the
    model's compiled character map and reports which source character each
    normalised one comes from. Pieces cut up the normalised text, so their
    lengths lead back to bytes of the original.

    Where no piece of the model goes on after a word's end, a text is the
    sequence of its words, and each distinct word is encoded once. Models with
    other rules get whole texts.
    """

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules, trained = proto.normalizer_spec, proto.trainer_spec
        self.end_id, self.unknown_id = self.model.eos_id(), self.model.unk_id()
        self.sizes = [len(p.piece) for p in proto.pieces]
        self.bytes = {i: int(p.piece[1:-1], 16) for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.by_word = (
            trained.model_type == trained.BPE
            and rules.add_dummy_prefix
            and rules.escape_whitespaces
            and not (rules.remove_extra_whitespaces or rules.precompiled_charsmap or trained.treat_whitespace_as_suffix)
            and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
            and not any(p.type == kinds.USER_DEFINED for p in proto.pieces)
        )
        self.cache: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The parts of a text that no piece reaches across."""
        if not self.by_word:
            return [text]
        plain = not (text[:1] == " " or text[-1:] == " " or "  " in text or SPACE in text)
        return text.split(" ") if plain else GAP.split(text)

    def lengths(self, part: str, ids: list[int]) -> list[int]:
        """How many normalised characters each piece covers; of the bytes of a character, the last covers it."""
        if self.unknown_id in ids:
            found = list(map(len, self.model.encode(part, out_type=str)))
        else:
            found = [self.sizes[i] for i in ids]
        if not self.bytes.keys().isdisjoint(ids):
            for i, piece in enumerate(ids):
                if piece in self.bytes:
                    follows = self.bytes.get(ids[i + 1], 0) if i + 1 < len(ids) else 0
                    found[i] = 0 if 0x80 <= follows < 0xC0 else 1
        return found

    def align(self, part: str, ids: list[int]) -> bytes:
        """Per piece its id, its first byte in the part and its end, as 32-bit integers."""
        if not ids:
            return b""
        # With an empty character map only the space before the text has no character of its own.
        source = [0, *range(len(part) + 1)] if self.by_word else self.model.normalize(part, with_offsets=True)[1]
        at = range(len(part) + 1) if part.isascii() else [0, *accumulate(len(c.encode()) for c in part)]
        edges = [at[source[n]] for n in accumulate(self.lengths(part, ids), initial=0)]
        return array("i", chain.from_iterable(zip(ids, edges, edges[1:]))).tobytes()

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, rows of id, first byte and end for its pieces and the end id."""
        for group in groups_by_size(texts):
            parts = list(map(self.words, group))
            if len(self.cache) > CACHED_WORDS:
                self.cache.clear()
            new = list(set().union(*parts).difference(self.cache))
            found = dict(zip(new, map(self.align, new, self.model.encode(new, num_threads=1)), strict=True))
            # Long parts rarely come again; only short ones are worth the memory.
            self.cache.update((p, v) for p, v in found.items() if len(p) <= 64)
            for text, words in zip(group, parts, strict=True):
                try:
                    rows = list(map(self.cache.__getitem__, words))
                except KeyError:
                    rows = [self.cache[w] if w in self.cache else found[w] for w in words]
                yield self.joined(rows, len(text.encode()))

    def joined(self, words: list[bytes], size: int) -> np.ndarray:
        """The pieces of a text of ``size`` bytes from those of its words, and the end id after them."""
        end = array("i", (self.end_id, size, size)).tobytes()
        pieces = np.frombuffer(b"".join([*words, end]), "int32").reshape(-1, 3).copy()
        if len(words) > 1:
            stops = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) // 12)
            # A space, which the text was cut at, lies between two words and belongs to the later one's first piece.
            bases = np.cumsum(pieces[stops[:-1] - 1, 2] + 1)
            pieces[stops[0] : -1, 1:] += np.repeat(bases, np.diff(stops))[:, None]
            pieces[stops[:-1], 1] -= 1
        return pieces


@functools.cache
def encoder_for(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, so they share the words it has seen."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Rows ``(doc_id, ids, starts, ends)``, one per row of ``docs``.

    ``ids`` are those of the sentencepiece library for the whole text, with an
    end id. Bytes ``starts[i]`` to ``ends[i]`` of the text in UTF-8 became piece
    ``i``; the spans follow each other and only the end id and all but the last
    of a character's byte pieces have empty ones. With ``decode``, a column
    ``decoded`` holds the text that the library makes of the ids again.

    A null text counts as empty and has the end id alone. Very long texts are
    encoded whole, and results leave a task in groups of about a megabyte of
    text. Repeated rows keep a row each, an empty table gives no rows, and extra
    columns are ignored. ``model_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model_path)
        for batch in batches:
            for block in (batch.slice(at, BLOCK_ROWS) for at in range(0, batch.num_rows, BLOCK_ROWS)):
                at = 0
                for group in groups_by_size(block.column(1).to_pylist()):
                    pieces = list(encoder(group))
                    edges = pa.array(np.cumsum([0, *map(len, pieces)]), pa.int32())
                    columns = [pa.ListArray.from_arrays(edges, column) for column in np.concatenate(pieces).T.copy()]
                    if decode:
                        columns.append(pa.array([encoder.model.decode(found[:, 0].tolist()) for found in pieces], pa.string()))
                    yield pa.RecordBatch.from_arrays([block.column(0).slice(at, len(group)), *columns], names)
                    at += len(group)

    schema = SCHEMA + ", decoded string" if decode else SCHEMA
    names = [column.split()[0] for column in schema.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, schema)
