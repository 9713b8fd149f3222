"""Resampling, test-set passages and vector codes against plain Python on small, odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import contamination
from cardwatch.llm.contamination import find_test_passages, remove_passages
from cardwatch.llm.resampling import resample
from cardwatch.llm.vector_codes import compress

LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up test items: one with a passage of the texts, short, repeated, empty and null ones.
ITEMS = [("a", "Seven wise OWLS watch from an old oak tree and more, word1 word2!"), ("b", "bien"), ("b", "word word word"),
         ("c", ""), ("d", None), (None, "word7 word8 word9 word10 word11 word12 word13 word14 word15 word16 word17"),
         ("e", "word3 word5 word7 word9 word11 word13 word15 word17 word19 word21")]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="session")
def more_texts(texts):
    """Also a very long text, and long words, one of them without an end in sight."""
    return texts | {20: "Seven wise owls watch " + "from an old oak tree. " * 9000, 21: "ab" * 50 + " cd" + " é" * 90 + "x" * 70_000}


@pytest.fixture(scope="session")
def more_docs(spark, docs, more_texts):
    new = spark.createDataFrame([(k, more_texts[k], "x") for k in (20, 21)], "doc_id long, text string, items string")
    return docs.unionByName(new, allowMissingColumns=True)


@pytest.mark.parametrize("block_bytes", [60, 8 << 20])
def test_test_passages_match_a_window_scan(spark, more_docs, more_texts, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    windows = {}
    for name, text in ITEMS:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(name or "")
    rows = find_test_passages(more_docs, spark.createDataFrame(ITEMS, "item_id string, text string")).collect()
    assert len(rows) == more_docs.count()
    for row in rows:
        own, hit, items = words(more_texts[row.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if names := windows.get(tuple(own[k:k + size])):
                    hit |= set(range(k, k + size))
                    items |= names
        assert (row.n_words, row["items"]) == (len(own), sorted(items))
        assert {k for s in row.spans for k in range(s.start, s.end)} == hit
        assert sum(s.end - s.start for s in row.spans) == len(hit)


def test_found_passages_are_cut(spark, docs, texts):
    tests = spark.createDataFrame([(1, "the lazy dog"), (2, "va")], "item_id long, text string")
    rows = {r.doc_id: r for r in remove_passages(find_test_passages(docs, tests)).collect()}
    assert rows[5].text == ("Quite another start: the quick brown fox jumps over while seven wise owls watch "
                            "from an old oak tree")
    assert rows[11].text == texts[11].replace("va ", "") and rows[6].text is None and rows[5].shard == 5


def test_resampling_matches_plain_counts(spark, more_docs, more_texts):
    def buckets(text):
        own = words(text)
        return [zlib.crc32(x.encode()) % 50 for x in own + [f"{a} {b}" for a, b in zip(own, own[1:])]]

    drawn = resample(more_docs, spark.createDataFrame(ITEMS, "item_id string, text string"), 50, 5, buckets=50)
    rows = drawn.collect()
    features = {k: buckets(t) for k, t in more_texts.items()}
    docs = Counter(b for r in rows for b in features[r.doc_id])
    target = Counter(b for _, text in ITEMS for b in buckets(text))
    gains = [math.floor(1000 * math.log((target[b] + 1) * (docs.total() + 50) / ((docs[b] + 1) * (target.total() + 50))))
             for b in range(50)]
    scores = []
    for row in rows:
        own = features[row.doc_id]
        weight = sum(gains[b] for b in own) // len(own) if own else 0
        draw = int(hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))
        assert (row.n_features, row.weight, row.score) == (len(own), weight, score)
        scores += [(-score, row.doc_id)] * (len(words(more_texts[row.doc_id])) >= 5)
    best = [k for _, k in sorted(scores)[:len(scores) // 2]]
    assert [r.doc_id for r in sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])] == best


def test_codes_match_plain_rounds(spark):
    random.seed(5)
    nan, inf = float("nan"), float("inf")
    vectors = [[random.gauss(k % 3, 0.2) for _ in range(7)] for k in range(400)] + [[0.5] * 7] * 60 + [[9000.0, 70000.0] + [-1.0] * 5]
    odd = [None, [], [1.0], [nan] * 7, [inf] + [0.0] * 6, [None] + [0.0] * 6]
    rows = [(k, v, None if k % 4 == 0 else "x") for k, v in enumerate(vectors + odd)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label string, error int")
    codes, books = compress(table.repartition(3), entries=16, parts=2, rounds=3)
    found = {r.vec_id: (r.code, r.error) for r in codes.collect()}

    whole = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64).clip(-(1 << 26), 1 << 26)
    parts = np.pad(whole, ((0, 0), (0, 1))).reshape(-1, 2, 4)
    expected = parts[:16].copy()
    for step in range(4):
        gaps = ((parts[:, None] - expected) ** 2).sum(axis=3)
        best = gaps.argmin(axis=1)
        for part in range(2):
            for entry in set(best[:, part].tolist()) if step < 3 else ():
                own = parts[best[:, part] == entry, part]
                expected[entry, part] = own.sum(axis=0) // len(own)
    assert (books == expected.swapaxes(0, 1)).all()
    assert found == {k: (bytes(b.tolist()).hex(), int(g.min(axis=0).sum())) for k, (b, g) in enumerate(zip(best, gaps))}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_test_passages(none, items).count() == resample(none, items).count() == 0
    assert not find_test_passages(docs, items).where(F.size("spans") > 0).count()
    assert resample(docs, items).count() == docs.count()
    vectors = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert compress(vectors)[0].count() == compress(vectors.limit(0))[0].count() == 0
