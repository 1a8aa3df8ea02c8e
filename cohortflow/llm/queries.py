"""The operators applied to whole tables: each query takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (
    decontamination, importance, mixing, packing, page_text, pieces, quality, repeats, simhash, tokens, toxicity,
    vector_codes, warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC and return what reading the archives back gives."""
    return warc.read_pages(warc.write_pages(table(spark, data_dir, "pages")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes.

    Longer documents are somewhat likelier to get the copy beyond the certain ones.
    """
    return mixing.mix(table(spark, data_dir, "documents"), preference=mixing.length_preference(F.col("text")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds at least 0.8 of a benchmark item's five-word shingles."""
    return decontamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into packed id files and return what the files hold."""
    return packing.encode_and_read_back(table(spark, data_dir, "documents"), tokenizer_file())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_verdicts(table(spark, data_dir, "documents")).drop("n_stop_words", "n_lines", "has_stop_list")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.token_counts(table(spark, data_dir, "documents"), tokenizer_file())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out third."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of 50 bytes that an earlier document holds does to every document."""
    kept = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all documents that a draw towards the words of the benchmark texts takes, and every score."""
    return importance.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("n_words")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text that they decode to, as digests."""
    encoded = pieces.encode_pieces(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of every usable embedding, with their errors."""
    return vector_codes.vector_codes(table(spark, data_dir, "embeddings"))
