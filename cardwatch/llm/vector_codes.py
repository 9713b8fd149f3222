"""Compress vectors into short codes: one codebook entry for each part of a vector.

Lloyd's rounds run on cover trees. Blocks of vectors are indexed once, one tree per part,
and stored. A node knows how far its points lie from its first one, and running sums over
the points' order give the total of any subtree. By the triangle inequality a subtree goes
to one entry as a whole if no other can be nearer to any of its points; only the other
nodes are opened, down to single points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import new_work_dir

SCALE = 1024
LARGEST = 1 << 26
BLOCK_VECTORS = 2048
BROADCAST_LABELS = 100_000
TREE = pa.struct([(name, pa.binary()) for name in ("points", "counts", "nodes", "places")])


def whole_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as whole numbers, cut into equal parts: [part, vector, place]. Zeros fill up
    a length that ``parts`` does not divide."""
    whole = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, whole.shape[1] // parts).swapaxes(0, 1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points on the left to all on the right."""
    largest = max(np.abs(left).max(initial=0), np.abs(right).max(initial=0))
    if 4 * left.shape[1] * int(largest) ** 2 < 1 << 53:  # every sum is exact as a double
        a, b = left.astype(np.float64), right.astype(np.float64)
        return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return sum((x[:, None] - y) ** 2 for x, y in zip(left.T, right.T))


class CoverTree:
    """Distinct points in depth-first order, how often each occurs, and nodes by columns:
    first and last point, squared radius, first and last child. A node's first point is its
    centre, also of its first child; children lie within half their parent's radius."""

    def __init__(self, points: np.ndarray, counts: np.ndarray, nodes: np.ndarray):
        self.points, self.nodes = points, nodes
        self.counts = np.concatenate([[0], np.cumsum(counts)])
        self.sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points * counts[:, None], axis=0)])

    @staticmethod
    def build(points: np.ndarray) -> dict[str, bytes]:
        """Arrays of the tree of some points, and the place of each given point in it."""
        points, place, counts = np.unique(points, axis=0, return_inverse=True, return_counts=True)
        gaps, order = squared_distances(points, points), np.arange(len(points))
        spans, rest_of_nodes = [(0, len(points))], []
        for start, end in spans:  # grows while it is read: nodes come level by level
            own = order[start:end]
            radius, child = gaps[own[0], own].max(), len(spans)
            rest = own.copy() if radius else own[:0]
            while len(rest):
                near = gaps[rest[0], rest] * 4 <= radius
                size = int(near.sum())
                order[start:start + size] = rest[near]
                spans.append((start, start + size))
                start, rest = start + size, rest[~near]
            rest_of_nodes.append((radius, child, len(spans)))
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        nodes = np.concatenate([np.array(spans, np.int64), np.array(rest_of_nodes).astype(np.int64)], axis=1)
        return {"points": points[order].astype(np.int32).tobytes(), "counts": counts[order].astype(np.int32).tobytes(),
                "nodes": nodes.tobytes(), "places": back[place.reshape(-1)].astype(np.int32).tobytes()}

    @classmethod
    def load(cls, stored: dict[str, bytes], size: int) -> CoverTree:
        return cls(np.frombuffer(stored["points"], np.int32).reshape(-1, size).astype(np.int64),
                   np.frombuffer(stored["counts"], np.int32).astype(np.int64),
                   np.frombuffer(stored["nodes"], np.int64).reshape(-1, 5))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Subtrees that share their nearest entry: first point, last point and entry; of
        equally near entries the first."""
        settled, level = [], self.nodes[:1]
        while len(level):
            gaps = squared_distances(self.points[level[:, 0]], entries)
            best = gaps.argmin(axis=1)
            near = np.sqrt(gaps[np.arange(len(best)), best])
            gaps[np.arange(len(best)), best] = np.iinfo(np.int64).max
            clear = near + 2 * np.sqrt(level[:, 2]) < np.sqrt(gaps.min(axis=1)) * (1 - 1e-9)
            done = clear | (level[:, 2] == 0)
            settled.append(np.column_stack([level[done, :2], best[done]]))
            first, last = level[~done, 3], level[~done, 4]
            ends = np.cumsum(last - first)
            level = self.nodes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(last - ends, last - first)]
        return tuple(np.concatenate(settled).T)


def _grow_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """(ids, labels, trees): blocks of vectors, and the tree of each part of them."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(at, BLOCK_VECTORS)
                cut = whole_parts(block.column("vector").flatten().to_numpy().reshape(block.num_rows, -1), parts)
                ends = pa.array([0, block.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.concat_arrays([block.column(c)])) for c in ("id", "label")]
                    + [pa.array([[CoverTree.build(p) for p in cut]], pa.list_(TREE))], ["ids", "labels", "trees"])

    kind = vectors.select(F.array("id").alias("ids"), F.array("label").alias("labels"), F.array(F.struct(*[F.lit(b"").alias(f.name) for f in TREE])).alias("trees"))
    return vectors.mapInArrow(grow, kind.schema)


def _sum_entries(trees: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the parts nearest to each entry: one row per entry from each task."""
    parts, entries, size = books.shape
    names = ["slot", "count", *(f"sum{k}" for k in range(size))]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, size + 1), np.int64)
        for batch in batches:
            for stored in batch.column("trees"):
                for k, part in enumerate(stored.as_py()):
                    tree = CoverTree.load(part, size)
                    first, last, entry = tree.nearest(books[k])
                    np.add.at(total, k * entries + entry, np.column_stack(
                        [tree.counts[last] - tree.counts[first], tree.sums[last] - tree.sums[first]]))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], names)

    counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, size), np.int64)
    for row in trees.select("trees").mapInArrow(assign, ", ".join(f"{c} long" for c in names)) \
            .groupBy("slot").agg(*[F.sum(c).alias(c) for c in names[1:]]).collect():
        counts[row["slot"]], sums[row["slot"]] = row["count"], row[2:]
    return counts.reshape(parts, entries), sums.reshape(books.shape)


def _encode(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """(id, label, code, error) of every vector."""
    size = books.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, stored in zip(*(batch.column(c) for c in ("ids", "labels", "trees"))):
                codes, errors = [], 0
                for k, part in enumerate(stored.as_py()):
                    tree, place = CoverTree.load(part, size), np.frombuffer(part["places"], np.int32)
                    first, last, entry = tree.nearest(books[k])
                    order = np.argsort(first)
                    code = np.repeat(entry[order], (last - first)[order])
                    codes.append(code[place].astype(np.uint8))
                    errors = errors + ((tree.points - books[k][code]) ** 2).sum(axis=1)[place]
                texts = [row.tobytes().hex() for row in np.column_stack(codes)]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array(texts), pa.array(errors)], ["id", "label", "code", "error"])

    kind = trees.select(F.col("ids")[0].alias("id"), F.col("labels")[0].alias("label"),
                        F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return trees.mapInArrow(encode, kind)


def compress(vectors: DataFrame, entries: int = 256, parts: int = 4, rounds: int = 4, id_col: str = "vec_id",
             vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks [part, entry, place] that they refer to.

    Components are rounded down to 1/1024; those beyond 65,536 count as that. The vectors of
    the smallest ids are the first entries (at most 256); the codebooks are then improved in
    ``rounds`` rounds. The codes have the id, the label, ``code`` (two hex digits for each
    part) and ``error`` (squared distance to the coded vector). Rows whose vector is null or
    empty, holds null or non-finite components, or has another length than most have no code.
    Repeated rows each get one. Other columns are ignored; an empty table gives no rows.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-codes")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")) \
        .where(usable & (F.size("vector") > 0))
    length = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = length["length"] if length else parts
    kept = kept.where(F.size("vector") == length)
    first = [row.vector for row in kept.orderBy("id", "vector").limit(entries).collect()]
    books = whole_parts(np.array(first, np.float64).reshape(-1, length), parts).copy()
    _grow_trees(kept, parts).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    for _ in range(rounds if first else 0):
        counts, sums = _sum_entries(trees, books)
        books = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
    _encode(trees, books).write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes").withColumnsRenamed({"id": id_col, "label": label_col}), books


def coded_vectors(spark, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each label and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    labels = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
