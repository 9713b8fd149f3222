"""Text queries over a whole table against plain Python: mixed scripts, copies, empty, null
and very long texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardwatch.llm import fingerprints, maxent, packing, privacy, quality, sharding

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made up for the test: personal data in valid and invalid forms.
PERSONAL = ["jo@site.org", "a.b+c@x-y.co.uk.", "@no.one", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "+1 (202) 555-0100", "+49 30 1234", "+12345678901234567", "é+44 20 7946 0000\U0001f600"]
WORDS = ["the", "The", "fox", "FOX", "Straße", "ÉCOLE", "école", "a#b", "$5", "100%", "<p>", "\U0001f600", "x y", " ", "z\x1f"]


@pytest.fixture(scope="module")
def table():
    rnd = random.Random(5)

    def text(size):
        return "".join(rnd.choice(WORDS + PERSONAL) + rnd.choice([" ", " ", "  ", "\n", "\t", "\r\n", "\x0b"]) for _ in range(size))

    texts = [text(rnd.randint(1, 120)) for _ in range(60)]
    texts += [None, "", " \n\t", "One", text(8_000), "same line\n" * 40, *texts[:5]]
    return {(k * 37) % 1009 - 3: t for k, t in enumerate(texts)} | {10**12: "an outlying id"}


@pytest.fixture(scope="module")
def folder(spark, table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, f"s{k % 3}") for k, t in table.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    return path


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_edited_texts_borrow_from_the_next_document(spark, table, folder):
    order = sorted(table, reverse=True)
    expected = {}
    for key, after in zip(order, order[1:] + order[:1]):
        text, other = table[key] or "", table[after] or ""
        half = len(text) // 2
        expected[key] = (len(text), sha(text[:len(text) - half] + other[:half]))
    rows = fingerprints.document_fingerprints(spark, folder).collect()
    assert len(rows) == len(table) and {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == expected
    own = defaultdict(set)
    for row in rows:
        own[table[row.doc_id] or ""].add(row.fingerprint)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert all(len(prints) == 1 for prints in own.values())


def test_base_scores_are_smoothed_word_frequencies(spark, table, folder):
    lower = {chr(c): chr(c + 32) for c in range(65, 91)}
    tokens = {k: [w.translate(str.maketrans(lower)) for w in words(t)] + [""] for k, t in table.items()}
    held_out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in table}
    counts = Counter(w for k, own in tokens.items() if not held_out[k] for w in own)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in maxent.scored_documents(spark, folder).collect()}
    assert set(rows) == set(table)
    for key, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        row = rows[key]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[key], len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base, rel=1e-9) and -math.inf < row.score < 0


def _is_personal(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_matches_its_patterns(spark, table, folder):
    rows = {r.doc_id: r for r in privacy.personal_data(spark, folder).collect()}
    assert set(rows) == set(table)
    for key, text in table.items():
        spans = [(m.start(), number, kind, m.end()) for number, (kind, pattern) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, text or "") if _is_personal(kind, m[0])]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        counts = Counter(kind for _, _, kind, _ in spans)
        row = rows[key]
        assert [row[f"n_{kind}"] for kind in KINDS] == [counts[kind] for kind in KINDS]
        assert row.base_sha256 == sha(",".join(listed)) and set(listed) <= {*row.spans.split(","), ""}


def test_quality_measures_count_symbols_lines_and_windows(spark, table, folder):
    rows = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    assert set(rows) == set(table)
    for key, text in table.items():
        own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = Counter(zip(own, own[1:], own[2:]))
        repeated = {k + i for k, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for i in range(3)}
        row = rows[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
        assert not (row.base_failed and row.kept)


def test_shards_hold_near_equal_bytes(spark, tmp_path):
    rnd = random.Random(3)
    texts = {k: "é" * rnd.randint(0, 300) + str(k) for k in range(5000)} | {5000: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows, total = sharding.sharded_documents(spark, str(tmp_path)).collect(), Counter()
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert row.size == len(data) + 8 and (texts[row.doc_id] is None or row.text_crc32 == zlib.crc32(data))
        total[row.shard] += row.size
    mean = sum(total.values()) / 24
    assert len(rows) == len(texts) and len(total) == 24
    assert max(abs(size - mean) for size in total.values()) < 0.03 * mean


def test_packed_ids_are_those_of_the_tokenizer(spark, table, folder, tokenizers_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizers_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = defaultdict(list)
    for row in packing.pack_documents(docs, path, size=512).collect():
        pieces[row.doc_id].append((row.start, row.ids))
    for key, text in table.items():
        ids = np.frombuffer(b"".join(part for _, part in sorted(pieces[key])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
