"""One text of several megabytes among short ones, which every operator must take whole. The text is made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import importance, mixing, packing, pieces, quality, repeats, simhash, tokens, warc

WORDS = 600_000
TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    long = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(WORDS)), lambda i: F.concat(F.lit("w"), i % 997)), " ")
    return spark.range(3).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 1, long).otherwise("a b").alias("text"), F.lit("s").alias("source"))


def of_long(df, *columns):
    return tuple(df.where("doc_id = 1").select(*columns).first())


def test_counts_cover_the_whole_text(docs):
    n_bytes = docs.where("doc_id = 1").select(F.octet_length("text")).first()[0]
    assert of_long(quality.quality_verdicts(docs), "n_words") == (WORDS,)
    assert of_long(mixing.mix(docs), "size") == (WORDS,)
    assert of_long(importance.resample(docs, docs), "n_words") == (WORDS,)
    assert of_long(repeats.remove_repeats(docs), "n_bytes") == (n_bytes,)
    counted, n_tokens = of_long(tokens.token_counts(docs, f"{TOKENIZERS}/byte_bpe_50k.json"), "n_bytes", "n_tokens")
    assert counted == n_bytes and of_long(packing.encode_and_read_back(docs, f"{TOKENIZERS}/byte_bpe_50k.json"), "n_tokens") == (n_tokens + 1,)
    found = pieces.encode_pieces(docs, f"{TOKENIZERS}/piece_bpe_32k.model", decode=True)
    assert of_long(found, F.element_at("ends", -1), F.octet_length("decoded")) == (n_bytes, n_bytes)
    assert simhash.near_duplicates(docs).count() == 3


def test_archives_hold_the_whole_page(docs):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://h.example/").alias("url"), F.col("text").alias("html"))
    found = {r["page_id"]: r["payload_bytes"] for r in warc.read_pages(warc.write_pages(pages)).collect()}
    assert found == {r["doc_id"]: r["n"] for r in docs.select("doc_id", F.octet_length("text").alias("n")).collect()}
