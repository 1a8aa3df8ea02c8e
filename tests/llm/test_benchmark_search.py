"""The benchmark search against comparing every item with every document. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from cohortflow.llm import decontamination


def found_plainly(docs: dict, items: dict, width: int = 5, shortest: int = 3) -> dict:
    """Shares of the items' distinct runs of words that each document holds."""

    def runs(text: str, n: int) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)} - {()}

    found = {}
    for i, item in items.items():
        n = len(item.split())
        for d, text in docs.items():
            wanted = runs(item, width)
            held = runs(text, n if shortest <= n < width else width)
            share = len(wanted & held) / len(wanted) if wanted else 0
            if share >= 0.8:
                found[d, i] = pytest.approx(share)
    return found


@pytest.mark.parametrize("short", [True, False])
def test_items_are_found_as_by_comparing_everything(spark, short):
    rng = random.Random(8)

    def some(n: int) -> str:
        return " ".join(rng.choice(["river", "Stone", "cloud", "the", "of", "green", "x" + str(rng.randint(0, 60))]) for _ in range(n))

    items = {i: some(rng.randint(5, 60)) for i in range(40)}
    if short:
        items |= {100: "Seven bright Clouds pass", 101: "green x7 tea", 102: "the of", 103: "lonely", 104: ""}
    docs = {d: some(rng.randint(0, 300)) for d in range(150)}
    for d in range(0, 150, 3):
        item = rng.choice(list(items.values())).split()
        if len(item) > 10 and d % 2:
            item[rng.randrange(len(item))] = "changed"
        docs[d] = f"{docs[d]} {' '.join(item)}\n{some(50)}"
    docs |= {500: "lonely", 501: "so lonely here", 502: "", 503: "word " * 30_000 + "seven bright clouds pass"}
    got = decontamination.contained_items(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    )
    want = found_plainly(docs, items)
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in got.collect()} == want
    assert not short or ((503, 100) in want and (500, 103) in want and (501, 103) not in want)
