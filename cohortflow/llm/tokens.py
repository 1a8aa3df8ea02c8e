"""Token counts of whole texts, encoded in batches by a public tokenizer's library."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The letters, numbers and white space of Latin-1.
LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
SPACES = "\t\n\x0b\f\r \x85\xa0"
#: Byte-level BPE never merges across these pieces of a text: contractions,
#: letters, numbers and other signs, each with a space before, and white space.
PIECE = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
#: In any script, a single space between two other characters starts a new piece.
GAP = re.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")

GROUP_BYTES = 1 << 20
LONG_CHARS = 1 << 16
CACHED_PIECES = 1_000_000


def groups_by_size(texts: list[str], most: int = GROUP_BYTES) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``most`` characters, a longer text alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def cut_at_gaps(text: str, most: int = LONG_CHARS) -> list[str]:
    """``text`` in parts of at least ``most`` characters that end where a new piece starts."""
    parts, start = [], 0
    while len(text) - start > most and (gap := GAP.search(text, start + most)):
        parts.append(text[start : gap.start()])
        start = gap.start()
    parts.append(text[start:])
    return parts


class TextEncoder:
    """Encodes texts with the ``tokenizers`` or ``sentencepiece`` library.

    ``keep`` turns the ids of a piece into the value that is wanted of it.
    With byte-level BPE a text is the sequence of its pieces, so each distinct
    piece is encoded once and its value is kept; other tokenizers get whole
    texts. Special strings inside texts are handled as the library does by default.
    """

    def __init__(self, path: str, keep: Callable[[list[int]], Any]):
        self.keep, self.cache, self.specials, self.pieces = keep, {}, None, False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            return
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        config = json.loads(tokenizer.to_str())
        pre = config["pre_tokenizer"] or {}
        self.pieces = (
            pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True)
            and not pre["add_prefix_space"]
            and config["normalizer"] is None
        )
        if config["added_tokens"]:
            self.specials = re.compile("|".join(re.escape(t["content"]) for t in config["added_tokens"]))

    def split(self, text: str) -> list[str]:
        if not self.pieces or (self.specials and self.specials.search(text)):
            return [text]
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return cut_at_gaps(text)
        return PIECE.findall(text)

    def __call__(self, texts: list[str]) -> Iterator[list[Any]]:
        """For each text, the values of its parts in order."""
        for group in groups_by_size(texts):
            parts = [self.split(text) for text in group]
            if len(self.cache) > CACHED_PIECES:
                self.cache.clear()
            new = list(set().union(*parts).difference(self.cache))
            values = {}
            for batch in groups_by_size(new):
                values.update(zip(batch, map(self.keep, self.encode(batch)), strict=True))
            # Long parts rarely come again; only short ones are worth the memory.
            self.cache.update((p, v) for p, v in values.items() if len(p) <= 64)
            long = {p: v for p, v in values.items() if len(p) > 64}
            for pieces in parts:
                try:
                    yield list(map(self.cache.__getitem__, pieces))
                except KeyError:
                    yield [self.cache[p] if p in self.cache else long[p] for p in pieces]


@functools.cache
def encoder_for(path: str, keep: Callable[[list[int]], Any]) -> TextEncoder:
    """One encoder for all tasks of a worker process, so they share the pieces it has seen.

    It keeps to the one core that Spark gives a task. ``keep`` must be a
    function of a module, which is the same object in every task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path, keep)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Rows ``(doc_id, n_bytes, n_tokens, over_limit)``, one per row of ``docs``.

    No begin, end or other special token is added and nothing is cut off. A
    null text counts as empty. ``tokenizer_path`` must be readable on every
    executor.
    """

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_for(tokenizer_path, len)
        for texts in batches:
            yield pd.Series([sum(parts) for parts in encoder(texts.tolist())], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), lengths(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
