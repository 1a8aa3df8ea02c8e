"""Importance draws, piece ids and vector codes against brute-force versions.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import importance, pieces, vector_codes

SCHEMA = "doc_id long, text string, lang string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = [
    None, "", " ", "  ", "a", "a ", " a  b ", "▁ x▁ ▁", "\U00012000b 𒀀 \x00", "</s> <s>a <0x41>", "\n\n a\n b",
    "é 日本 語", "x\t y ", "ÀÉ Éa-b_c'd 12", "word " * 9000 + "end",
]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["river", "Stone", "bright,", "seven", "été", "is", "12"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    made = [(i, prose(i, 5 + i)) for i in range(60)]
    return [*made, *((100 + i, t) for i, t in enumerate(ODD_TEXTS)), (7, prose(7, 12)), (None, prose(3, 40))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns named like the operators' own results must do no harm.
    rows = spark.createDataFrame([(i, t, "en") for i, t in texts], SCHEMA)
    return rows.withColumns({"ids": F.lit("x"), "score": F.lit(1), "rank": F.lit(2), "n_words": F.lit("y")})


def drawn_plainly(texts, target, percent, longest, buckets, min_words, seed):
    """The definition of the draw, one document after the other."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    s, t = [0] * buckets, [0] * buckets
    found = [(i, *features(text)) for i, text in texts]
    for _, _, runs in found:
        for b in runs:
            s[b] += 1
    for text in target:
        for b in features(text)[1]:
            t[b] += 1
    rows = []
    for i, n_words, runs in found:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in runs]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, n_words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    ranks = {id(r): k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return [(*r, ranks.get(id(r))) for r in rows]


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 60)])
def test_draw_matches_its_definition(spark, docs, texts, longest, percent):
    target = ["seven river", "", None, "bright été 12 seven"]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(docs, frame, percent=percent, longest=longest, buckets=50)
    want = drawn_plainly(texts, target, percent, longest, 50, 20, "2024")
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_draw_prefers_texts_like_the_target(spark):
    rows = [(i, ("seven river " if i % 4 == 0 else "stone bright ") * 20, "en") for i in range(2000)]
    target = spark.createDataFrame([("seven river " * 20_000,)], "text string")
    got = importance.resample(spark.createDataFrame(rows, SCHEMA), target)
    drawn = got.where("rank is not null").select("doc_id").toPandas()["doc_id"]
    assert len(drawn) == 200 and (drawn % 4 == 0).mean() > 0.9


def test_draw_without_documents_or_target(spark, docs, texts):
    nothing = spark.createDataFrame([], SCHEMA)
    assert importance.resample(nothing, docs).count() == 0
    assert importance.resample(docs, nothing).count() == len(texts)


def test_piece_ids_spans_and_decoding_match_the_library(docs, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = sorted((list(row) for row in pieces.encode_pieces(docs, MODEL, decode=True).collect()), key=str)
    want = []
    for i, text in texts:
        text, ids = text or "", model.encode(text or "", add_eos=True)
        found = model.encode(text, return_type="proto").pieces
        size = len(text.encode())
        want.append([i, ids, [p.begin for p in found] + [size], [p.end for p in found] + [size], model.decode(ids)])
    assert got == sorted(want, key=str)


def test_spans_under_a_character_map(tmp_path):
    """A copy of the model with compatibility normalisation, which maps several characters to one and one to several."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as messages

    with open(MODEL, "rb") as file:
        proto = messages.ModelProto.FromString(file.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    proto.normalizer_spec.precompiled_charsmap = messages.NormalizerSpec.FromString(rules).precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "mapped.model"
    path.write_bytes(proto.SerializeToString())
    encoder = pieces.PieceEncoder(str(path))
    assert not encoder.by_word
    texts = ["ﬁ  ①é 𒀀é ㍿x  ", "  a\tb​ c ", "　é ﬁ", "  ", "", "plain words"]
    for text, got in zip(texts, encoder(texts), strict=True):
        found = encoder.model.encode(text, return_type="proto").pieces
        size = len(text.encode())
        assert got.tolist() == [[p.id, p.begin, p.end] for p in found] + [[encoder.end_id, size, size]]


def test_pieces_of_an_empty_table(spark):
    assert pieces.encode_pieces(spark.createDataFrame([], SCHEMA), MODEL).count() == 0


def coded_plainly(rows, parts, entries, rounds):
    """Lloyd's rounds over all points and entries."""
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    units = np.array([[math.floor(4096 * x) for x in np.float32(r[1]).tolist()] for r in kept])
    order = sorted(range(len(kept)), key=lambda k: (kept[k][0], units[k].tolist()))[:entries]
    codes, errors, books = [], [], []
    for part in np.split(units, parts, axis=1):
        book = part[order].copy()
        for turn in range(rounds + 1):
            gaps = ((part[:, None] - book) ** 2).sum(-1)
            best = gaps.argmin(1)
            if turn < rounds:
                for k in set(best.tolist()):
                    book[k] = part[best == k].sum(0) // (best == k).sum()
        codes.append(best)
        errors.append(gaps.min(1))
        books += book.ravel().tolist()
    errors = np.sum(errors, axis=0).tolist()
    per_label = {}
    for row, error in zip(kept, errors):
        per_label[row[2]] = per_label.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return [
        (row[0], "".join(f"{c:02x}" for c in code), error, per_label[row[2]], digest)
        for row, code, error in zip(kept, np.transpose(codes).tolist(), errors)
    ]


VECTORS = "vec_id long, embedding array<float>, label int"


def made_vectors(n: int) -> list[tuple]:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 8))
    near = centres[rng.integers(0, 9, n)] + rng.normal(scale=0.01, size=(n, 8))
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(near)]
    rows += [(n + i, rows[3][1], 1) for i in range(400)]  # one very common vector
    rows += [(3, rows[3][1], 2), (n + 400, None, 1), (n + 401, [None, *rows[0][1][1:]], 1), (n + 402, [], 1)]
    rows += [(n + 403, [math.nan, *rows[0][1][1:]], 1), (n + 404, [math.inf, *rows[0][1][1:]], 1), (n + 405, [0.0] * 8, 0)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("parts, entries", [(2, 16), (4, 7)])
def test_codes_match_comparing_everything(spark, parts, entries):
    rows = made_vectors(3000)
    frame = spark.createDataFrame(rows, VECTORS).withColumns({"code": F.lit("x"), "error": F.lit(0)})
    got = vector_codes.vector_codes(frame, parts=parts, entries=entries, rounds=3)
    assert sorted(map(tuple, got.collect())) == sorted(coded_plainly(rows, parts, entries, 3))


def test_whole_subtrees_are_settled_at_once():
    points = np.floor(4096 * np.array([v for _, v, _ in made_vectors(3000) if v and None not in v and np.isfinite(v).all()]))
    points = points.astype("int64")
    trees = vector_codes.cover_trees(points, 1)
    points = points[trees["row"]]
    centres = np.floor(4096 * np.random.default_rng(5).normal(size=(1, 9, 8))).astype("int64")
    entry, first, stop = vector_codes.nearest(points, trees, centres)
    assert (stop - first).sum() == len(points) and len(entry) < len(points) / 10


def test_fewer_vectors_than_entries_and_none(spark):
    rows = [(2, [0.5, 1.0, 0.25], None), (1, [0.5, 1.0, -0.25], 4), (9, [1.0, 2.0], 4)]
    got = vector_codes.vector_codes(spark.createDataFrame(rows, VECTORS), parts=2).collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got) == [(1, "0000", 0), (2, "0001", 0)]
    assert vector_codes.vector_codes(spark.createDataFrame([], VECTORS)).count() == 0
