"""Near-duplicate documents by Jaccard similarity of word shingles, with signature trees.

Documents with equal shingle sets are one set from the start. Sets meet in buckets of
equal minimum-hash pairs; sixteen such pairs miss a link of similarity 0.85 once in 800
million, of 0.8 once in ten million. Inside a bucket a signature tree holds the OR of its
sets' bitmaps and their size range in every node; walking the tree against itself skips
node pairs whose largest possible overlap is too small, or whose sets are linked already,
and the rest is compared shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.words import BASE, mix, read_words, shingles, slices, split_rows
from cardwatch.session import new_work_dir

BANDS = 16
SEEDS = mix(np.arange(1, 4 * BANDS + 1, dtype=np.uint64))
LEAF = 8
BUCKET_PART = 2048
GROUP_ROWS = 4096
SIGNATURE_BITS = 1024


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents link when ``100 * shared >= percent * union`` of their distinct
    ``width``-word shingles (A-Z folded; a shorter text is one shingle). Returns one row
    per input row: the id, ``n_shingles`` and ``component_id``, the least id reachable.
    Null and blank texts have no shingles and stand alone; a null id stays null. Other
    columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    folder = new_work_dir(spark, "similarity-join")
    texts.mapInArrow(_profiler(width), "id long, size long, content long, bands array<long>") \
        .write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    sets = profiles.where("size > 0").groupBy("content", "size").agg(F.min("id").alias("first"))

    firsts = profiles.join(sets.select(F.col("first").alias("id")), "id", "left_semi")
    _bucket_members(firsts).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    groups = max(1, math.ceil(members.count() / GROUP_ROWS))
    homes = members.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    edges = (
        texts.join(homes.hint("merge"), "id")
        .mapInArrow(_set_sender(width), "bucket long, id long, shingles binary")
        .groupBy(F.pmod(F.xxhash64("bucket"), F.lit(groups)).alias("group"))
        .applyInArrow(_linker(percent), "a long, b long")
    )
    linked = connected_components(edges)
    sets = sets.join(linked, F.col("first") == F.col("vertex"), "left").select(
        "content", "size", F.coalesce("component", "first").alias("component_id"))
    return profiles.join(sets, ["content", "size"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def _bucket_members(profiles: DataFrame) -> DataFrame:
    """(bucket, id) of every bucket with several sets. Buckets with the same members count
    once, and a large bucket is compared in pairs of its parts."""
    rows = profiles.select("id", F.explode("bands").alias("band"))
    same = ["members", "lo", "hi", "content"]
    buckets = (
        rows.groupBy("band")
        .agg(F.count("*").alias("members"), F.min("id").alias("lo"), F.max("id").alias("hi"),
             F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("content"))
        .where("members > 1").groupBy(*same).agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("members") / BUCKET_PART).alias("parts"))
    )
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    return (
        rows.join(buckets, "band")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("id", _pair_key(own, F.col("other")).alias("bucket"))
    )


def _pair_key(own: Column, other: Column) -> Column:
    return F.xxhash64("band", F.least(own, other), F.greatest(own, other))


def _profiler(width: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            values, offsets = shingles(read_words(batch.column("text"), lower=True), width)
            sizes, content = np.zeros((2, batch.num_rows), np.int64)
            for row, own in enumerate(split_rows(values, offsets)):
                own = np.unique(own)
                sizes[row], content[row] = len(own), mix(own).sum().astype(np.int64)
            bands = np.zeros((batch.num_rows, BANDS), np.uint64)
            full = np.flatnonzero(sizes)
            if len(full):
                for k in range(2 * BANDS):
                    ranks = (values ^ SEEDS[k]) * (SEEDS[k + 2 * BANDS] | np.uint64(1))
                    least = np.minimum.reduceat(ranks, offsets[full])
                    bands[full, k // 2] = mix(bands[full, k // 2] * np.uint64(BASE) + least
                                              + np.uint64(k + 1))
            ends = np.arange(0, BANDS * batch.num_rows + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(sizes), pa.array(content),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64))),
            ], ["id", "size", "content", "bands"])
    return profile


def _set_sender(width: int):
    """Send the shingle set of a document to each of its buckets."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            values, offsets = shingles(read_words(batch.column("text"), lower=True), width)
            sets = [np.unique(own).tobytes() for own in split_rows(values, offsets)]
            for row, buckets in enumerate(batch.column("buckets").to_pylist()):
                yield pa.RecordBatch.from_arrays([
                    pa.array(buckets, pa.int64()),
                    pa.array([batch.column("id")[row].as_py()] * len(buckets), pa.int64()),
                    pa.array([sets[row]] * len(buckets), pa.binary()),
                ], ["bucket", "id", "shingles"])
    return send


def _linker(percent: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("id", "ascending")])
        buckets, ids = table["bucket"].to_numpy(), table["id"].to_numpy()
        sets = table["shingles"].combine_chunks()
        borders = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1, append=buckets[-1:] + 1))
        pairs = []
        for start, end in zip(borders[:-1], borders[1:]):
            own = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets[int(start):int(end)]]
            roots = SignatureTree(own, percent).components()
            moved = np.flatnonzero(roots != np.arange(len(own)))
            pairs += [(ids[start + roots[k]], ids[start + k]) for k in moved]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return link


class SignatureTree:
    """A binary tree over sorted shingle sets. A node knows the OR of its sets' bitmaps,
    their least and largest size, and how many shingles at most share bits in one set."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = sorted(range(len(sets)), key=lambda k: (sets[k][0], len(sets[k]), k))
        self.sets = [sets[k] for k in self.order]
        sizes = np.array([len(s) for s in self.sets])
        bits = np.zeros((len(sets), SIGNATURE_BITS), bool)
        for row, own in enumerate(self.sets):
            bits[row, (own % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        hidden = sizes - bits.sum(axis=1)
        starts = np.arange(0, len(sets), LEAF)
        self.levels = [(np.bitwise_or.reduceat(packed, starts), np.minimum.reduceat(sizes, starts),
                        np.maximum.reduceat(sizes, starts), np.maximum.reduceat(hidden, starts))]
        while len(self.levels[-1][0]) > 1:
            masks, least, most, shared = self.levels[-1]
            starts = np.arange(0, len(masks), 2)
            self.levels.append((
                np.bitwise_or.reduceat(masks, starts), np.minimum.reduceat(least, starts),
                np.maximum.reduceat(most, starts), np.maximum.reduceat(shared, starts)))
        self.roots = np.arange(len(sets))

    def components(self) -> np.ndarray:
        """For each set in the order given, the first set it is linked with."""
        self._walk(len(self.levels) - 1, 0, 0)
        first = {}
        roots = np.empty(len(self.sets), np.int64)
        for place in np.argsort(self.order):
            own = self.order[place]
            roots[own] = first.setdefault(self.roots[place], own)
        return roots

    def _walk(self, level: int, i: int, j: int) -> None:
        if i != j and (not self._may_link(level, i, j)) or self._one_component(level, i, j):
            return
        if level == 0:
            self._compare(i, j)
            return
        count = len(self.levels[level - 1][0])
        left, right = ([k for k in (2 * n, 2 * n + 1) if k < count] for n in (i, j))
        for a in left:
            if i == j:
                self._walk(level - 1, a, a)
        for a in left:
            for b in right:
                if a < b:
                    self._walk(level - 1, a, b)

    def _may_link(self, level: int, i: int, j: int) -> bool:
        masks, least, most, shared = self.levels[level]
        overlap = int(np.bitwise_count(masks[i] & masks[j]).sum()) + min(shared[i], shared[j])
        return self._enough(min(overlap, most[i], most[j]), least[i] + least[j])

    def _one_component(self, level: int, i: int, j: int) -> bool:
        span = LEAF << level
        left, right = self.roots[i * span:(i + 1) * span], self.roots[j * span:(j + 1) * span]
        return bool((left == left[0]).all() and (right == left[0]).all())

    def _enough(self, shared: int, sizes: int) -> bool:
        return (100 + self.percent) * int(shared) >= self.percent * int(sizes)

    def _compare(self, i: int, j: int) -> None:
        for a in range(i * LEAF, min((i + 1) * LEAF, len(self.sets))):
            for b in range(max(a + 1, j * LEAF), min((j + 1) * LEAF, len(self.sets))):
                if self.roots[a] == self.roots[b]:
                    continue
                x, y = self.sets[a], self.sets[b]
                if not self._enough(min(len(x), len(y)), len(x) + len(y)):
                    continue
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                if self._enough(np.count_nonzero(y[at] == x), len(x) + len(y)):
                    self.roots[self.roots == self.roots[b]] = self.roots[a]


def similar_documents(spark, tables_dir: str) -> DataFrame:
    """Documents linked by at least 85% shared four-word shingles, with their component."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return link_similar(docs, width=4, percent=85)
