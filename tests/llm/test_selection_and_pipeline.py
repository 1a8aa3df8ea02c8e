"""Keeping documents by id, the mix against its definition, and what each pipeline stage leaves.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortflow.llm import mixing, selection

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("bits", [selection.FILTER_BITS, 64])
def test_exactly_the_decided_rows_stay(spark, monkeypatch, bits):
    """A tiny filter is hit by kept ids too, which must stay all the same."""
    monkeypatch.setattr(selection, "FILTER_BITS", bits)
    ids = [*range(300), None, 7, 8]
    docs = spark.createDataFrame([(i, f"t{k}", "x") for k, i in enumerate(ids)], "doc_id long, text string, keep string")
    decisions = spark.createDataFrame([(i, i is None or i % 3 > 0) for i in [*range(300), None]], "doc_id long, keep boolean")
    found = selection.keep_decided(docs, decisions)
    assert found.columns == docs.columns
    assert Counter(r["text"] for r in found.collect()) == Counter(f"t{k}" for k, i in enumerate(ids) if i is None or i % 3)
    assert selection.keep_decided(docs, decisions.limit(0)).count() == len(ids)


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    """Hand out the words by weight, fix every source that is over its limit, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    left, open_, fixed = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return fixed | {s: level * weight[s] for s in open_}
        fixed |= {s: most * sizes[s] for s in full}
        left, open_ = left - sum(most * sizes[s] for s in full), open_ - full
    return fixed


def test_sources_reach_targets_as_defined(spark):
    rng = random.Random(4)
    # Small sources of few long documents beside large ones, and one without a name.
    rows = [(k, "w " * rng.choice([3, 40, 900]), "en", f"s{k % 7}" if k % 50 else None, 0) for k in range(1500)]
    rows += [(2000 + k, "w " * size, "en", "tiny", 0) for k, size in enumerate([3000, 900, 500, 70, 8, 0])]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes = Counter()
    for r in mixed:
        sizes[r.source] += r.size
    want = plain_targets(sizes)
    for source in sizes:
        mine = [r for r in mixed if r.source == source]
        assert mine[0].target == pytest.approx(want[source]) and mine[0].source_size == sizes[source]
        assert max(r.copies for r in mine) <= 2 and {r.taken == r.copies * r.size for r in mine} == {True}
        smallest_left = min((r.size for r in mine if r.size and r.copies < 2), default=0)
        missing = want[source] - sum(r.taken for r in mine)
        assert missing <= max(smallest_left, 0.001 * want[source] + 1) and -missing <= 0.02 * want[source] + 8


def test_the_mix_moves_no_text(spark, tmp_path):
    spark.createDataFrame([(k, "w " * 9, "en", f"s{k % 4}", 0) for k in range(200)], SCHEMA).write.parquet(str(tmp_path / "d"))
    plan = mixing.repeat_documents(spark.read.parquet(str(tmp_path / "d")))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("the of and to in is was river stone bright walk cloud green".split()) + pick.choice("abcdefgh") * pick.randint(0, 3) for _ in range(n))


def test_each_stage_leaves_the_expected_documents(spark, tmp_path):
    item = "what is the longest river that flows through the green stone valley of the north"
    texts = {k: words(k, 120) for k in range(40)}
    texts |= {100: texts[3], 101: texts[3], 102: words(102, 60) + " " + item + " " + words(103, 60), 104: "# $ % " * 50, 105: "short"}
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        result.write.parquet(str(tmp_path / name))
        columns, docs = docs.columns, spark.read.parquet(str(tmp_path / name))
        assert name == "token_ids" or docs.columns == columns
        kept[name] = Counter(r["doc_id"] for r in docs.select("doc_id").collect())
    clean = set(range(40))
    assert set(kept["quality_rules"]) == clean | {100, 101, 102}
    assert set(kept["near_duplicates"]) == clean | {102}
    assert set(kept["decontamination"]) == clean
    assert set(kept["source_mix"]) <= clean and max(kept["source_mix"].values()) == 2
    assert kept["token_ids"] == kept["source_mix"]
    assert docs.agg(F.max("start")).first()[0] > 0
