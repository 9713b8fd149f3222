"""Text operators against plain Python on small, odd rows."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardwatch.llm import parcels
from cardwatch.llm.fingerprints import fingerprint_parts, likeness
from cardwatch.llm.language_id import detect_languages, learn_languages
from cardwatch.llm.maxent import _return_counts, score_texts
from cardwatch.llm.packing import Schedule, pack_documents
from cardwatch.llm.parcels import pack
from cardwatch.llm.privacy import sanitise, span_list
from cardwatch.llm.quality import measure_texts, score_quality
from cardwatch.llm.repeated_passages import cut_repeats
from cardwatch.llm.sentence_pieces import decode_ids, encode_texts
from cardwatch.llm.sharding import shard_documents
from cardwatch.llm.similarity_join import link_similar


def words(text):
    return (text or "").encode().split()


def test_similar_documents_match_all_pairs(docs, texts):
    sets = {}
    for key, text in texts.items():
        own = [w.lower() for w in words(text)]
        sets[key] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    least = {k: min(j for j in sets if j == k or sets[k] and sets[j]
                    and 100 * len(sets[j] & sets[k]) >= 80 * len(sets[j] | sets[k])) for k in sets}
    rows = link_similar(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), least[k]) for k in sets}


@pytest.mark.parametrize("shard_docs", [1, 2048])
def test_repeats_match_a_window_scan(docs, texts, monkeypatch, shard_docs):
    monkeypatch.setattr(parcels, "SHARD_DOCS", shard_docs)
    seen, expected = {}, {}
    for key in sorted(texts):
        own = words(texts[key])
        windows = [tuple(own[k:k + 13]) for k in range(len(own) - 12)]
        gone = {j for k, w in enumerate(windows) if seen.get(w, key) < key for j in range(k, k + 13)}
        expected[key] = (len(own), len(gone), [w for k, w in enumerate(own) if k not in gone])
        for window in windows:
            seen.setdefault(window, key)
    rows = cut_repeats(docs).collect()
    assert len(rows) == docs.count() and rows[0].shard == 5
    assert {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in rows} == expected


def test_packing_fills_every_sequence_and_loses_no_token(docs, tokenizers_dir):
    pieces = pack_documents(docs, f"{tokenizers_dir}/word_bpe_49k.json", size=64).collect()
    sequences, tokens = defaultdict(list), Counter()
    for row in pieces:
        assert len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
        tokens[row.doc_id] += row.length
    for parts in sequences.values():
        assert min(parts)[0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(sorted(parts)))
    sizes = [sum(n for _, n in sequences[k]) for k in sorted(sequences)]
    assert sizes[:-1] == [64] * (len(sizes) - 1)
    whole = {r.doc_id: r.doc_tokens for r in pieces}
    assert tokens == {k: n * (2 if k == 4 else 1) for k, n in whole.items()}


def test_schedule_keeps_target_proportions():
    plan = Schedule.plan([10_000, 3_000, 50], [1.0, 3.0, 0.01], 100)
    begin, end, _ = zip(*(plan.stretches[0].part(k, 0, 1000) for k in range(3)))
    assert begin == (0, 0, 0) and end == pytest.approx([249, 748, 2.5], abs=2)


@pytest.mark.parametrize(("totals", "weights", "size"), [
    ([10_000, 3_000, 50, 0, 1, 777], [1.0, 3.0, 0.01, 1.0, 0.0, 0.0], 100), ([40_000, 3, 9_000, 70], [0.0] * 4, 512),
    ([5_000, 31, 12_345], [0.2, 0.3, 0.5], 256), ([17], [0.0], 4096), ([7] * 700, [0.0] * 700, 256)])
def test_schedule_places_every_token_once(totals, weights, size):
    plan, rnd = Schedule.plan(totals, weights, size), random.Random(1)
    filled = []
    for queue, total in enumerate(totals):
        at = 0
        while at < total:
            length, done = min(rnd.randint(1, 900), total - at), 0
            for start, count, sequence, offset in plan.pieces(queue, at, length):
                assert start == done and count > 0 and 0 <= offset <= size - count
                filled += range(sequence * size + offset, sequence * size + offset + count)
                done += count
            assert done == length
            at += length
    assert sorted(filled) == list(range(sum(totals)))


def test_small_sources_last_to_the_end():
    totals = [1_000, 10_000_000] + [2_000] * 5_000
    plan = Schedule.plan(totals, [0.0] * len(totals), 4096)
    last = sum(totals) // 4096
    for queue in (0, 1, 2, 2_500, 5_001):
        used = [p[2] for p in plan.pieces(queue, 0, totals[queue])]
        gaps = [b - a for a, b in pairwise([0, *used, last])]
        assert max(gaps) <= 3 * 16 * sum(totals) / totals[queue] / 4096 + 1


def test_pieces_decode_to_the_text(docs, tokenizers_dir):
    with open(f"{tokenizers_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    rows = decode_ids(encode_texts(docs, model, restored_col="lang"), model).collect()
    assert len(rows) == docs.count() and all(r.lang and r.decoded == (r.text or "") for r in rows)


def test_languages_and_mixtures(spark):
    # Made-up sentences for the test.
    english, french = "the cat and the other thing with that", "le chat et la chose avec les autres"
    known = spark.createDataFrame([(k, (english, french)[k % 2], ("en", "fr")[k % 2]) for k in range(20)],
                                  "doc_id long, text string, lang string")
    new = spark.createDataFrame([(1, f"{english} " * 20 + f"{french} " * 10), (2, "12 !"), (3, None)],
                                "doc_id long, text string")
    found = {r.doc_id: r for r in detect_languages(new, *learn_languages(known)).collect()}
    assert found[1].lang_pred == "en" and found[1].lang_shares["fr"] == pytest.approx(1 / 3, abs=0.1)
    assert [(found[k].lang_pred, found[k].score) for k in (2, 3)] == [("und", 0.0)] * 2


def test_model_scores_count_tokens(docs, texts):
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") != 2).collect()}
    assert {k: r.n_tokens for k, r in rows.items()} == {k: len(words(t)) + 1 for k, t in texts.items()}
    assert rows[2].n_known == rows[2].n_tokens and rows[6].base_score == rows[7].base_score < 0
    assert all(r.score < 0 for r in rows.values())


def test_counts_come_back_without_their_tokens():
    # Two shards share the token 5; each gets its counts in the order of its own tokens.
    sent = [pack(pa.table({"shard": [shard]}), np.array(tokens, np.uint64), np.array(counts), 1)
            for shard, tokens, counts in ((0, [3, 5], [1, 2]), (1, [4, 5, 9], [1, 1, 0]))]
    rows = _return_counts(np.zeros(1 << 16, int))(pa.concat_tables(sent)).to_pylist()
    assert {r["shard"]: np.frombuffer(r["numbers"], np.int64).tolist() for r in rows if r["numbers"]} == {
        0: [1, 3], 1: [1, 3, 0]}
    assert all(len(r["numbers"] or b"") == sum(isinstance(x, bytes) and len(x) for x in r.values()) for r in rows)


def test_personal_data_is_replaced(docs):
    rows = {r.doc_id: r for r in sanitise(docs).withColumn("spans", span_list(F.col("personal"))).collect()}
    assert rows[13].text == "Mail [EMAIL]. or [PHONE]" and rows[13].spans == "email:5:16,phone:21:38"
    assert rows[6].text is None and rows[4].spans == ""


def test_two_letter_names_disclose_too(spark):
    # Made-up names and addresses for the test.
    texts = [f"{start} Wu w@x.org or the office" for start in ("Ask", "Tell", "Call")] \
        + [f"Write to y{k}@x.org or the office" for k in range(50)] + [f"plain{k} or text" for k in range(300)]
    rows = sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.text for r in rows if r.terms) == [f"{start}  [EMAIL] or the office" for start in ("Ask", "Call", "Tell")]
    assert sum("or the office" in r.text for r in rows) == 53


def test_disclosing_words_go_from_all_texts(spark):
    # Made-up names and addresses for the test.
    filler = [(k, f"plain{k} text about nothing") for k in range(100, 400)]
    texts = [(1, "Wachtmeister: w@x.org"), (2, "Ask Wachtmeister (w@x.org) first. " + "Later on " * 20 + "WACHTMEISTER left."),
             (3, "Write to Wachtmeister, w@x.org, today"), (4, "Only Wachtmeister knows, not Wachtmeisters.")]
    rows = {r.doc_id: r for r in sanitise(spark.createDataFrame(texts + filler, "doc_id long, text string")).collect()}
    assert rows[1].text == "[WORD]: [EMAIL]" and rows[4].text == "Only [WORD] knows, not Wachtmeisters."
    assert "wachtmeister" not in rows[2].text.lower() and len(rows[2].terms) == 2
    assert all(rows[k].text == text for k, text in filler)


def test_copies_do_not_hide_disclosing_words(spark):
    # Made-up names and addresses for the test: copied texts, and one signature line in many texts.
    signature = "\nyours sincerely from the old office, Oberkofler o@x.org, second floor of the left wing, Graz"
    texts = [f"{start} Wachtmeister w@x.org" for start in ("Ask", "Tell", "Call")] * 50 \
        + [f"unlike{k} opening of a letter that is long enough{signature}" for k in range(5)] \
        + [f"plain{k} text about nothing" for k in range(500)]
    rows = sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    assert not [r.text for r in rows if "Wachtmeister" in r.text or "Oberkofler" in r.text]


def test_quality_measures(docs, texts):
    rows = {r.doc_id: r for r in score_quality(measure_texts(docs)).collect()}
    for key, text in texts.items():
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        assert (rows[key].n_words, rows[key].word_chars) == (len(own), sum(map(len, own)))
    assert rows[12].n_repeat_words == 300 and rows[1].n_repeat_words == 0
    assert rows[1].quality > rows[12].quality


def test_fingerprints_see_small_edits(docs):
    parts = {r.doc_id: r.parts for r in docs.select("doc_id", fingerprint_parts(F.col("text"), []).alias("parts")).collect()}
    assert parts[1] == parts[2] and parts[6] == parts[7] == parts[8]
    rows = docs.sparkSession.createDataFrame([(parts[1], parts[3], parts[12])], "a array<string>, b array<string>, c array<string>")
    near, far = rows.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert near > 0.9 > 0.1 > far


def test_shards_hold_every_row_once(docs):
    rows = shard_documents(docs, 4).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == docs.count() and set(slots) <= set(range(4))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("operator", [
    link_similar, cut_repeats, sanitise, shard_documents, lambda d: score_quality(measure_texts(d)),
    lambda d: detect_languages(d, *learn_languages(d)), lambda d: score_texts(d, F.lit(True))])
def test_empty_tables_give_no_rows(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_packing_an_empty_table(docs, tokenizers_dir):
    assert pack_documents(docs.limit(0), f"{tokenizers_dir}/word_bpe_49k.json").count() == 0


def test_pipeline_keeps_mixed_and_unlabelled_texts(spark):
    # Made-up sentences for the test.
    parts = {"en": "the cat and the other thing with that", "fr": "le chat est une belle chose pour nous",
             "de": "der hund und die katze sind nicht hier"}
    mixed = " ".join([parts["en"]] * 8 + [parts["fr"]] * 7 + [parts["de"]] * 5)
    rows = [(k, text, lang) for k, (lang, text) in enumerate(list(parts.items()) * 10)] \
        + [(100, mixed, None), (101, "12 !", None), (102, "qzxj wvkq xxzq jjqx", None), (103, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(30), 100}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {*range(30), 100, 102}


def test_pipeline_keeps_one_row_of_each_group(spark, docs):
    rows = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(r.doc_id for r in rows) == [1, 4, 5, 6, 7, 8, 9, 11, 12, 13]


def test_words_inside_personal_values_stay_with_them(spark):
    # Made-up names and addresses for the test.
    texts = [f"{start} Oberkofler oberkofler@x.org, then\nOberkofler" for start in ("Ask", "Tell", "Call")] \
        + [f"plain{k} text, then more" for k in range(300)]
    rows = sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.text: [(t.start, t.end) for t in r.terms] for r in rows if r.terms}
    assert found == {f"{start}  [EMAIL], then\n": [(len(start) + 1, len(start) + 11), (len(start) + 35, len(start) + 45)]
                     for start in ("Ask", "Tell", "Call")}
