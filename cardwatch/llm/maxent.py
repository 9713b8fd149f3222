"""Language-model scores of whole texts from a hashed maximum-entropy model.

The probability of a word is that of its class given the words before it, times that of the
word in its class. Classes group hashed words that follow similar words. The class factor is
a maximum-entropy softmax over hashed features: the word before, the pair before, and the
words two and three back. Its gradient, observed minus expected feature counts, is summed
over all executors; every pass takes its own part of the training texts, so that together
they use all of them. Word counts are exact and exchanged between document shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.parcels import PARCELS, pack, shard_count, unpack
from cardwatch.llm.words import BASE, mix, read_words, slices
from cardwatch.session import new_work_dir

CLASSES = 16
WORD_SLOTS = 1 << 16
PROFILE = 32
FEATURES = 4
FEATURE_SLOTS = 1 << 13
PASSES = 3
SMOOTHING = 20.0
TABLE_PARTS = 16
COUNTS = "shard long, hash_range long, numbers binary, words array<long>, tokens array<long>"
TEXT_END = np.uint64(0x656E64)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts (A-Z folded), each closed by an end token, and row offsets."""
    words = read_words(column, lower=True)
    return np.insert(words.hashes, words.rows[1:], TEXT_END), words.rows + np.arange(len(words.rows))


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(WORD_SLOTS)).astype(np.int64)


def _before(tokens: np.ndarray, rows: np.ndarray, steps: int) -> np.ndarray:
    """The token ``steps`` back in the same text, or 0."""
    place = np.arange(len(tokens)) - np.repeat(rows[:-1], np.diff(rows))
    return np.where(place >= steps, np.roll(tokens, steps), np.uint64(0))


def _features(tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Table rows of the features that are active before each token."""
    one, two, three = (_before(tokens, rows, k) for k in (1, 2, 3))
    names = [one, one * np.uint64(BASE) + two, two, three]
    return np.stack([(mix(name + np.uint64(k)) % np.uint64(FEATURE_SLOTS)).astype(np.int64) + k * FEATURE_SLOTS
                     for k, name in enumerate(names)])


def _class_odds(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Probability of every class before each token."""
    odds = weights[-1] + weights[features[0]]
    for row in features[1:]:
        odds += weights[row]
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    return odds / odds.sum(axis=1, keepdims=True)


def _sum_tables(texts: DataFrame, measure, size: int) -> np.ndarray:
    """Sum ``measure(tokens, rows)``, a flat table of ``size`` numbers, over all texts. Parts
    of the tables are summed apart, and only the sum comes to the driver."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.float32)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            total += measure(*_tokens(batch.column("text")))
        parts = [p.tobytes() for p in np.array_split(total, TABLE_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(TABLE_PARTS), pa.int64()), pa.array(parts, pa.binary())],
                                         ["part", "numbers"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in table["numbers"])
        return pa.table({"part": table["part"][:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    kind = "part long, numbers binary"
    rows = texts.select("text").mapInArrow(local, kind).groupBy("part").applyInArrow(merge, kind).collect()
    return np.concatenate([np.frombuffer(r.numbers, np.float64) for r in sorted(rows, key=lambda r: r.part)]
                          or [np.zeros(size)])


def _learn_classes(texts: DataFrame) -> np.ndarray:
    """Class of each hashed word, by k-means over the words that stand before it."""
    def profile(tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        before = (_before(tokens, rows, 1) % np.uint64(PROFILE)).astype(np.int64)
        return np.bincount(_slot(tokens) * PROFILE + before, minlength=WORD_SLOTS * PROFILE)

    counts = _sum_tables(texts, profile, WORD_SLOTS * PROFILE).reshape(WORD_SLOTS, PROFILE)
    weight = counts.sum(axis=1)
    mean = (counts.sum(axis=0) + 1) / (weight.sum() + PROFILE)
    points = np.sqrt((counts + 10 * mean) / (weight[:, None] + 10)) - np.sqrt(mean)
    centres = points[np.argsort(-weight, kind="stable")[:CLASSES]]
    for _ in range(15):
        classes = (points @ centres.T * 2 - (centres ** 2).sum(axis=1)).argmax(axis=1)
        sums = np.stack([np.bincount(classes, weight * p, CLASSES) for p in points.T], axis=1)
        full = np.bincount(classes, weight, CLASSES)
        centres = np.where(full[:, None] > 0, sums / np.maximum(full, 1)[:, None], centres)
    return classes


def _learn_weights(texts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Feature weights of the classes; the last row holds what is true before any word."""
    shape = (FEATURES * FEATURE_SLOTS + 1, CLASSES)
    weights = np.zeros(shape, np.float32)

    def gradient_parts(tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        features = _features(tokens, rows)
        chances, own = _class_odds(weights, features), classes[_slot(tokens)]
        observed, expected = np.zeros(shape), np.zeros(shape)
        observed[-1], expected[-1] = np.bincount(own, minlength=CLASSES), chances.sum(axis=0)
        for k, row in enumerate(features):
            span, local = slice(k * FEATURE_SLOTS, (k + 1) * FEATURE_SLOTS), row - k * FEATURE_SLOTS
            observed[span] = np.bincount(local * CLASSES + own, minlength=FEATURE_SLOTS * CLASSES).reshape(-1, CLASSES)
            for c in range(CLASSES):
                expected[span, c] = np.bincount(local, chances[:, c], FEATURE_SLOTS)
        return np.stack([observed - expected, expected]).reshape(-1)

    for number in range(PASSES):
        part = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(PASSES)) == number)
        gradient, expected = _sum_tables(part, gradient_parts, 2 * weights.size).reshape(2, *shape)
        step = np.log1p(np.maximum(gradient / (expected + SMOOTHING), -0.95))
        step[:-1] /= FEATURES - 1 if number else FEATURES / 2
        weights = weights + step.astype(np.float32)
    return weights


def _send_counts(ranges: int):
    """Distinct tokens of a shard and how often its training texts hold each."""
    def send(table: pa.Table) -> pa.Table:
        parts = [_tokens(s.column("text")) for s in slices(table.select(["text"]), "text")]
        used = np.repeat(table["training"].to_numpy(), np.concatenate([np.diff(rows) for _, rows in parts]))
        tokens, place = np.unique(np.concatenate([t for t, _ in parts]), return_inverse=True)
        return pack(table, tokens, np.bincount(place, used, len(tokens)).astype(np.int64), ranges)
    return send


def _return_counts(classes: np.ndarray):
    """Counts over all shards of a hash range's tokens, sent to each shard that holds them in
    the order of its own sorted tokens, which are not sent back; one more row, without a
    shard, has the distinct and all training tokens of each class."""
    def send_back(table: pa.Table) -> pa.Table:
        hashes, counts, sizes = unpack(table)
        tokens, place = np.unique(hashes, return_inverse=True)
        totals = np.bincount(place, counts, len(tokens)).astype(np.int64)
        shards = np.repeat(table["shard"].to_numpy(), sizes)
        order = np.argsort(shards, kind="stable")
        owners, first = np.unique(shards[order], return_index=True)
        parts, own = np.split(place[order], first[1:]), classes[_slot(tokens)]
        none = [None] * len(parts)
        return pa.table({
            "shard": pa.array([*owners.tolist(), None], pa.int64()),
            "hash_range": pa.array([table["hash_range"][0].as_py()] * (len(parts) + 1), pa.int64()),
            "numbers": pa.array([*(totals[p].tobytes() for p in parts), None], pa.binary()),
            "words": pa.array([*none, np.bincount(own, totals > 0, CLASSES).astype(np.int64)], pa.list_(pa.int64())),
            "tokens": pa.array([*none, np.bincount(own, totals, CLASSES).astype(np.int64)], pa.list_(pa.int64())),
        })
    return send_back


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of those texts for which ``training`` holds.

    Returns the id, ``training``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies) and ``score`` (that of the maximum-entropy model). Both models keep a share
    for unknown words, the latter one in each class. Null and blank texts are their end
    token. Without training texts all words are unknown. Other columns are ignored.
    """
    shards, ranges = shard_count(docs)
    texts = docs.select(F.pmod(F.xxhash64(F.col(id_col)), F.lit(shards)).alias("shard"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.where("training")
    classes = _learn_classes(learned)
    weights = _learn_weights(learned, classes)

    folder = new_work_dir(docs.sparkSession, "word-counts")
    texts.groupBy("shard").applyInArrow(_send_counts(ranges), PARCELS) \
        .groupBy("hash_range").applyInArrow(_return_counts(classes), COUNTS) \
        .write.option("compression", "zstd").parquet(folder)
    stored = docs.sparkSession.read.schema(COUNTS).parquet(folder)
    sizes = np.zeros((2, CLASSES), np.int64)
    for row in stored.where("shard is null").select(F.posexplode(F.arrays_zip("words", "tokens"))) \
            .groupBy("pos").agg(F.sum("col.words").alias("words"), F.sum("col.tokens").alias("tokens")).collect():
        sizes[:, row.pos] = row.words, row.tokens

    counts = stored.where("shard is not null").select("shard", "hash_range", "numbers")
    kind = texts.select("id", "training")
    scored = texts.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(
        _scorer(classes, weights, sizes), kind.selectExpr(
            "*", "0L as n_tokens", "0L as n_known", "0L as train_tokens", "0D as base_score", "0D as score").schema)
    return scored.withColumnRenamed("id", id_col)


def _scorer(classes: np.ndarray, weights: np.ndarray, sizes: np.ndarray):
    words, total = int(sizes[0].sum()), int(sizes[1].sum())
    in_class = np.log10(sizes.sum(axis=0) + 1)

    def score(table: pa.Table, counted: pa.Table) -> pa.Table:
        parts = [_tokens(part.column("text")) for part in slices(table.select(["text"]), "text")]
        known = np.unique(np.concatenate([tokens for tokens, _ in parts]))
        numbers = np.concatenate([np.frombuffer(x.as_buffer(), np.int64)
                                  for x in counted.sort_by("hash_range")["numbers"]])
        columns = []
        for tokens, rows in parts:
            count, own = numbers[np.searchsorted(known, tokens)], classes[_slot(tokens)]
            chance = _class_odds(weights, _features(tokens, rows))[np.arange(len(tokens)), own]
            base = np.log10(count + 1) - np.log10(total + words + 1)
            model = np.log10(np.maximum(chance, 1e-30)) + np.log10(count + 1) - in_class[own]
            columns.append([np.diff(rows), *(np.add.reduceat(x, rows[:-1]) for x in (
                (count > 0).astype(np.int64), base, model))])
        tokens, seen, base, model = (np.concatenate(x) for x in zip(*columns))
        return pa.table({
            "id": table["id"], "training": table["training"], "n_tokens": tokens, "n_known": seen,
            "train_tokens": np.full(len(tokens), total), "base_score": base, "score": model})
    return score


def scored_documents(spark, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that learns from six sevenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return score_texts(docs.select("doc_id", "text"), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
