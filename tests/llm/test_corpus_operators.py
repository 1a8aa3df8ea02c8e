"""Corpus operators against brute-force versions on small rows with nulls, ties and repeats.

All texts are made up for these tests.
"""

from __future__ import annotations

import io
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortflow.llm import (
    components, decontamination, mixing, packing, page_text, quality, repeats, simhash, tokens, toxicity, warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = "the of and river stone bright walk seven cloud of the to window green carry".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) + pick.choice(["", "", "s", "ed"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    return [
        (5, base), (9, base), (2, base + " end"), (7, prose(2, 400)), (8, "word " * 60), (3, None), (4, ""),
        (6, " \t\n"), (11, "é" * 60 + " ß " + base[:200]), (12, prose(3, 30) + "\n" + prose(3, 30)), (12, prose(4, 40)),
        (None, prose(2, 400)), (13, "a b"), (14, "<|endoftext|> it's 12 你好 \U0001f600  x"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if k % 5 == 4 else f"s{k % 3}", 0) for k, (i, t) in enumerate(texts)]
    # Extra columns named like the operators' own results must do no harm.
    return spark.createDataFrame(rows, SCHEMA).withColumns({"size": F.lit("x"), "n": F.lit(1), "print": F.lit("y"), "copies": F.lit(0)})


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_plain_python(docs, texts):
    def plain(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs, covered = {}, set()
        for i in range(len(words) - 7):
            runs.setdefault(tuple(words[i : i + 8]), []).append(i)
        for starts in runs.values():
            if len(starts) > 1:
                covered.update(i + k for i in starts for k in range(8))
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)

    found = quality.quality_verdicts(docs).collect()
    got = [(r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in found]
    assert sorted(got, key=str) == sorted([(i, plain(t)) for i, t in texts], key=str)
    assert {r.doc_id for r in found if r.kept} == {r.doc_id for r in quality.drop_low_quality(docs).collect()}
    assert not any(r.kept and r.base_failed for r in found)


def test_stop_words_are_expected_only_where_there_is_a_list(spark):
    russian = "Утром старый мост над рекой был закрыт туманом и люди долго ждали пока солнце поднимется выше чтобы спокойно перейти на другой берег"
    greek = "Το πρωί η παλιά γέφυρα ήταν κλειστή από την ομίχλη και οι άνθρωποι περίμεναν πολλή ώρα μέχρι να ανέβει ψηλά ο ήλιος"
    hindi = "सुबह पुराना पुल कोहरे से ढका था और लोग देर तक इंतजार करते रहे कि सूरज ऊपर आए ताकि वे आराम से नदी पार कर सकें"
    polish = "Rano stary most nad rzeką był zamknięty przez mgłę i ludzie długo czekali aż słońce wzejdzie wyżej żeby spokojnie przejść na drugi brzeg"
    list_only = " ".join(f"stone{i} river" for i in range(20))
    rows = [(1, russian, "ru"), (2, russian, None), (3, greek, "en"), (4, hindi, None), (5, polish, "pl"), (6, list_only, "en-GB"), (7, list_only, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.quality_verdicts(frame).collect() if r.kept} == {1, 2, 3, 4, 5}
    assert {r.doc_id for r in quality.drop_low_quality(frame.where("doc_id != 5").drop("lang")).collect()} == {1, 2, 3, 4}


def test_benchmark_search_finds_exactly_the_contained_items(spark, docs):
    wanted = [(1, " ".join(prose(2, 400).split()[50:80])), (2, prose(99, 30)), (3, "A b"), (4, None), (None, prose(1, 120))]
    items = spark.createDataFrame(wanted, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.containment) for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(7, 1, 1.0), (None, 1, 1.0), (13, 3, 1.0)}
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and {7, None, 13}.isdisjoint(r.doc_id for r in left.collect())


def test_simhash_groups_match_all_pairs(spark):
    pick = np.random.default_rng(0)
    centres = pick.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << pick.integers(0, 64, (300, 3), dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, centres ^ flips[:, 0], centres ^ flips[:, 1] ^ flips[:, 2]])).view(np.int64)
    frame = spark.createDataFrame([(int(p),) for p in prints], "print long")
    linked = components.connected_components(simhash.near_links(frame)).collect()
    label = {int(p): int(p) for p in prints} | {r.node: r.component for r in linked}
    bits = prints.view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= simhash.MAX_BITS)
    expected = simhash._labels(len(prints), a, b)
    assert [label[int(p)] for p in prints] == [int(prints[expected == k].min()) for k in expected]


def test_near_duplicates_keep_one_of_each_group(docs):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(2, 2), (5, 2), (9, 2), (None, 7), (3, 3), (4, 3), (6, 3)} <= groups
    kept = sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect())
    assert {2, 7, 3} <= set(kept) and not {5, 9, 4, 6} & set(kept) and kept.count(12) == 2


def test_mix_meets_targets_and_repeats(docs, spark):
    sizes = [(i, prose(i, 5 + i * 7 % 90), "en", f"s{i % 4}", 0) for i in range(400)]
    frame = spark.createDataFrame(sizes, SCHEMA)
    mixed = mixing.mix(frame).collect()
    assert sorted(mixed) == sorted(mixing.mix(frame).collect())
    for source in ("s0", "s1", "s2", "s3"):
        rows = [r for r in mixed if r.source == source]
        assert rows[0].source_size == sum(r.size for r in rows)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 0.02 * rows[0].target
    assert max(r.copies for r in mixed) <= 2
    assert mixing.mix(docs).count() == docs.count()
    assert mixing.repeat_documents(frame).count() == sum(r.copies for r in mixed)


def test_a_source_taken_in_full_is_not_ranked(spark, monkeypatch):
    tables, staged = [], mixing.staged
    monkeypatch.setattr(mixing, "staged", lambda df: tables.append(staged(df)) or tables[-1])
    frame = spark.createDataFrame([(i, "w " * 10, "en", f"s{i % 3}", 0) for i in range(900)], SCHEMA)
    mixed = mixing.mix(frame).collect()
    assert len(mixed) == 900 and {r.copies for r in mixed if r.source == "s0"} == {2}
    ranked = next(t for t in tables if "slice" in t.columns)
    assert ranked.groupBy("source", "slice").count().agg(F.max("count")).first()[0] < 30


def test_preferred_documents_are_drawn_more_often(spark):
    rows = [(i, "w " * 10, "en", "s", i % 2) for i in range(2000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    drawn = mixing.mix(frame, share=0.3, preference=1 + 4 * F.col("n_chars")).where("copies > 0")
    odd = drawn.where("doc_id % 2 = 1").count()
    assert drawn.count() == 600 and odd > 450


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 3 * packing.BLOCK_IDS // 2, dtype=np.uint64).astype("<u4")

    class Stream(io.BytesIO):
        def close(self):
            pass

        def size(self):
            return len(self.getvalue())

    stream = Stream()
    writer = packing.PackWriter(stream, bits)
    for k, part in enumerate(np.split(ids, [5, 5, 70_000])):
        writer.add(k or None, part)
    writer.close()
    reader = packing.PackReader(stream)
    assert (reader.ids(65_000, 66_000) == ids[65_000:66_000]).all()
    assert [d for d, _, _ in reader.each()] == [None, 1, 2, 3]
    assert (np.concatenate([x for _, _, x in reader.each()]) == ids).all()


def test_token_ids_and_counts_match_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    lengths = sorted([(i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts], key=str)
    assert sorted([(r.doc_id, r.n_tokens) for r in tokens.token_counts(docs, path).collect()], key=str) == lengths
    packed = packing.encode_and_read_back(docs, path).collect()
    assert sorted([(r.doc_id, r.n_tokens - 1) for r in packed], key=str) == lengths
    packed.sort(key=lambda r: r.start)
    assert [r.start for r in packed] == list(np.cumsum([0, *(r.n_tokens for r in packed)])[:-1])
    assert packed[-1].doc_id is None


def test_archives_round_trip_and_reject_damage(spark):
    pages = [(i, f"http://h/{i}", "<p>" + prose(i % 40, 200)) for i in range(300)] + [(900, None, None), (901, "u", "")]
    read = {r.page_id: r for r in warc.read_pages(warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()}
    assert len(read) == len(pages)
    for i in range(300):
        assert (read[i].record_type, read[i].refers_to) == (("response", None) if i < 40 else ("revisit", i % 40))
        assert read[i].payload_digest == warc.digest_of(pages[i][2].encode())
    assert read[901].refers_to == 900 and read[901].payload_bytes == 0
    record = warc.page_record(1, "u", b"body", None, False)
    assert warc.parse_record(record).headers["warc-type"] == "response"
    for damaged in (record[:-1], record.replace(b"Content-Length: ", b"Content-Length: 1", 1), record[9:]):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


@pytest.mark.parametrize("block_bytes, group_bytes", [(repeats.BLOCK_BYTES, repeats.GROUP_BYTES), (2000, 150)])
def test_repeated_passages_match_all_windows(docs, texts, spark, monkeypatch, block_bytes, group_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    known = sorted({i: (t or "") for i, t in texts if i not in (None, 12)}.items())
    frame = spark.createDataFrame(known, "doc_id long, text string")
    found, first = {r.doc_id: r for r in repeats.remove_repeats(frame).collect()}, {}
    for i, text in known:
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = True
        assert bytes(found[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert found[i].n_removed == gone.sum()
    assert repeats.remove_repeats(docs).count() == docs.count()


def test_anchors_spread_evenly_over_groups():
    data = np.random.default_rng(2).integers(97, 123, 200_000, dtype=np.uint8)
    hashes, _, _ = repeats.anchor_runs(data, np.array([len(data)]))
    sizes = np.bincount((hashes >> np.uint64(58)).astype(int), minlength=64)
    assert sizes.max() < 1.5 * sizes.mean()


def test_documents_are_taken_together_up_to_a_size():
    ends = np.array([0, 10, 10, 500, 501, 501])
    assert list(repeats.spans_of_documents(ends, 11)) == [(0, 4), (4, 6)]
    assert list(repeats.spans_of_documents(np.array([0, 0]), 11)) == [(0, 2)]


def test_deep_shallow_order_is_the_sorted_order():
    data = np.random.default_rng(1).integers(97, 99, 3000, dtype=np.uint8)
    data[1000:2000] = data[:1000]
    starts = np.arange(len(data) - 49)
    order, heads = repeats.deep_shallow_order(data, starts)
    strings = [data[s : s + 50].tobytes() for s in starts[order]]
    assert strings == sorted(strings) and len(heads) == len(set(strings))


def test_page_text_keeps_the_article_and_drops_what_a_site_repeats(spark):
    marked = (
        "<nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<br>four"
        "<div id='comments'><p>first!</p></div><script>x='</p>'</script></article><footer>end</footer>"
    )
    assert page_text.main_text(marked) == "A & B\n\none two three four"
    plain = [(i, f"http://h.example/{i}", f"<body><div class=x1>Same line on all pages</div><div class=y>{prose(i, 30)}</div>") for i in range(20)]
    frame = spark.createDataFrame([*plain, (50, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(frame).collect()}
    assert found == {i: prose(i, 30) for i in range(20)} | {50: ""}


@pytest.mark.parametrize(
    "html",
    [
        "<div class='has-sidebar'><article><h1>A</h1><p>{}</p></article><div class='sidebar'>Links</div></div>",
        "<article><header class='entry-header'><h1>A</h1></header><p>{}</p><div class='share'>Share</div></article>",
        "<form><nav>Menu</nav><div><h1>A</h1><p>{}</p></div></form>",
        "<div id='with-banner'><h1>A</h1><p>{}</p></div><footer>end</footer>",
        "<head><meta charset=utf-8><title>T</title><body><h1>A</h1><p>{} <span class='ad'>Buy</span></p>",
        "<main><div class='no-ads'><article><h1>A</h1><p>{}</p></article></div><div class='comments'><article>first!</article></div></main>",
    ],
)
def test_names_do_not_hide_what_holds_the_article_or_most_of_the_text(html):
    assert page_text.main_text(html.format(prose(1, 30))) == f"A\n\n{prose(1, 30)}"
    assert page_text.main_text("<article>Short</article><footer>A longer line below it</footer>") == "Short"


@pytest.mark.parametrize("tag", ["article", "main"])
def test_parts_that_a_site_repeats_inside_its_articles_are_dropped(spark, tag):
    def page(i):
        return f"<body><{tag}><h1>Title {i}</h1><div class=x1>Same line on all pages</div><p>{prose(i, 30)}</p></{tag}>"

    # Twenty more addresses show the first page again; that makes its article no repeated part.
    rows = [(i, f"http://h.example/{i}", page(i if i < 20 else 0)) for i in range(40)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(frame).collect()}
    assert found == {i: f"Title {k}\n\n{prose(k, 30)}" for i in range(40) for k in [i if i < 20 else 0]}


def test_pages_of_large_and_small_hosts_get_their_own_branches(spark):
    rows = [(i, "big", i) for i in range(900)] + [(1000 + i, f"h{i}", i) for i in range(600)] + [(None, "", 0)]
    frame = spark.createDataFrame(rows, "page_id long, host string, page long")
    trees = frame.select("host", "page", F.array(*map(F.lit, [1, 1, 2, 3, 4])).cast("array<long>").alias("branch"))
    dropped = spark.createDataFrame([("big", 1), ("big", 2), ("big", 9), ("h5", 3)], "host string, branch long")
    found = page_text.with_dropped(frame, trees, dropped).collect()
    assert len(found) == len(rows)
    assert {r.page_id: sorted(r.dropped) for r in found if r.dropped} == {i: [1, 2] for i in range(900)} | {1005: [3]}


def test_a_part_on_few_pages_of_a_large_host_is_dropped(spark):
    def page(i):
        part = "<div class=x2>Same line in this section</div>" if i < 20 else ""
        # Few layouts for so many pages make no text unimportant that differs from page to page.
        items = "<p></p>" * (i % 20 if i % 3 == 0 else 0)
        return f"<body>{part}<div class=y>{prose(i, 30)}{items}</div><div class=z>{i}</div>"

    rows = [(i, f"http://h.example/{i}", page(i)) for i in range(600)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(frame).collect()}
    assert found == {i: f"{prose(i, 30)}\n\n{i}" for i in range(600)}


def test_toxicity_tells_held_out_texts_apart(spark):
    rows = [(i, prose(i, 40) + (" you blorfig " if i % 4 == 0 else " ") + prose(i + 1, 20), "en", "s", 0) for i in range(400)]
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None)], "doc_id long, toxic int")
    scores = toxicity.toxicity_scores(frame, toxicity.fit(frame, labels)).where("doc_id >= 300").collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in scores)
    empty = toxicity.toxicity_scores(frame, toxicity.fit(frame, labels.limit(0)))
    assert {r.score for r in empty.collect()} == {0.5}


def test_empty_tables(spark, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        quality.quality_verdicts(nothing), decontamination.contained_items(nothing, items), simhash.keep_one_of_each(nothing),
        mixing.repeat_documents(nothing), tokens.token_counts(nothing, path), packing.encode_and_read_back(nothing, path),
        repeats.remove_repeats(nothing), page_text.extract_text(pages), warc.read_pages(warc.write_pages(pages)),
    ):
        assert result.count() == 0


def test_pipeline_prefers_longer_documents_in_the_mix(spark):
    # Half of the documents are a thousand times as long; at even odds about as many of either kind get a second copy.
    frame = spark.createDataFrame([(i, "w" * (1 if i % 2 else 1000), "en", "s", 0) for i in range(2000)], SCHEMA)
    copies = corpus_pipeline.mix_sources(spark, frame, "").groupBy("doc_id").count().where("count = 2")
    assert copies.count() == 1000 and copies.where("doc_id % 2 = 0").count() > 650


def test_pipeline_runs_over_a_folder_of_tables(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(99, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
