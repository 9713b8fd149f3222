"""Deal documents into shards of near equal bytes with a k-d tree over their metadata.

The tree splits the widest dimension of a node at its weighted median, in proportion to the
shards on either side, until each leaf is one shard. Medians come from distributed
histograms that are refined where the median lies. Equal texts share every dimension and
stay together, unless their group alone has over a tenth of a shard's bytes and lies on a
border; then it is split by id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import new_work_dir

TOLERANCE = 0.002
WHOLE_GROUP = 0.1
BIN_BITS = 12
LEVEL_BITS = 15
TEXT_BITS = 33
ROW_BITS = 12
KEY_BITS = LEVEL_BITS + TEXT_BITS + ROW_BITS
BLOCK_ROWS = 100_000


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every row a shard from 0 to ``shards - 1`` and a slot in it.

    The dimensions are the length of a text, its number of lines and its mean bytes per
    character, each cut into 32768 levels. Returns the id, ``size`` (UTF-8 bytes plus 8; a
    null text has none), ``text_crc32``, ``shard`` and ``slot`` (gapless from 0). Repeated
    rows each get a slot; other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "sharding")
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    tail = (F.pmod(F.xxhash64(text), F.lit(1 << TEXT_BITS)) * (1 << ROW_BITS)
            + F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << ROW_BITS)))
    docs.select(
        F.col(id_col).alias("id"), size.alias("size"), F.crc32(text).alias("text_crc32"), tail.alias("tail"),
        *[c.alias(f"level{k}") for k, c in enumerate(_dimensions(text))],
    ).write.parquet(folder)
    rows = spark.read.parquet(folder)
    placed = rows.withColumn("node", _leaf(_grow(rows, shards)))
    return _slots(placed).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("node").cast("int").alias("shard"), "slot")


def _dimensions(text: Column) -> list[Column]:
    """Metadata of a text on comparable scales from 0 to 32767."""
    top = (1 << LEVEL_BITS) - 1
    chars, size = F.length(text), F.octet_length(text)
    lines = size - F.octet_length(F.translate(text, "\n", ""))
    scaled = [F.log2(chars + 1) / 32, F.log2(lines + 1) / 32, (size / F.greatest(chars, F.lit(1)) - 1) / 3]
    return [F.least(F.floor(x * top), F.lit(top)).cast("long") for x in scaled]


def _key(dimension: int) -> Column:
    """Sort key of a row in a dimension: its level, then its text, then its id."""
    return F.col(f"level{dimension}") * (1 << (TEXT_BITS + ROW_BITS)) + F.col("tail")


def _grow(rows: DataFrame, shards: int) -> dict[int, tuple[int, int, int, int]]:
    """Inner nodes of the tree by number, the first shard below them plus ``shards`` times
    their depth: (dimension, border key, left child, right child)."""
    tree, open_nodes = {}, {0: (0, shards)}
    while any(count > 1 for _, count in open_nodes.values()):
        inside = rows.withColumn("node", _leaf(tree))
        spans = [F.struct((F.max(f"level{k}") - F.min(f"level{k}")).alias("span"), F.lit(k).alias("k"))
                 for k in range(3)]
        widest = {r.node: (r.widest.k, r.size) for r in inside.groupBy("node").agg(
            F.greatest(*spans).alias("widest"), F.sum("size").alias("size")).collect()}
        split = {n: widest.get(n, (0, 0)) for n, (_, count) in open_nodes.items() if count > 1}
        goals = {n: w * (open_nodes[n][1] // 2) / open_nodes[n][1] for n, (_, w) in split.items()}
        borders = _weighted_borders(inside, {n: k for n, (k, _) in split.items()}, goals,
                                    TOLERANCE * sum(w for _, w in widest.values()) / shards)
        following = {}
        for node, (first, count) in open_nodes.items():
            if count == 1:
                following[node] = (first, count)
                continue
            base = (max(n for n in [*tree, *open_nodes]) // shards + 1) * shards
            left, right = base + first, base + first + count // 2
            following[left], following[right] = (first, count // 2), (first + count // 2, count - count // 2)
            tree[node] = (split[node][0], borders[node], left, right)
        open_nodes = following
    return tree | {n: first for n, (first, _) in open_nodes.items()}


def _leaf(tree: dict, node: int = 0) -> Column:
    """Node that a row reaches in the tree; finished leaves give their shard."""
    if node not in tree:
        return F.lit(node)
    if isinstance(tree[node], int):
        return F.lit(tree[node])
    dimension, border, left, right = tree[node]
    return F.when(_key(dimension) < border, _leaf(tree, left)).otherwise(_leaf(tree, right))


def _weighted_borders(rows: DataFrame, dimensions: dict[int, int], goals: dict[int, float],
                      tolerance: float) -> dict[int, int]:
    """For each node the key below which ``goals`` bytes lie, to within ``tolerance``.

    Each pass counts bytes in at most 4096 bins per node and looks closer at the bin that
    holds the border, so a pass returns a bounded number of rows.
    """
    low, below, shift = dict.fromkeys(goals, 0), dict.fromkeys(goals, 0.0), KEY_BITS
    searching = {n for n in goals if goals[n] > 0}
    while searching and shift:
        width, shift = shift, max(0, shift - BIN_BITS)
        key = F.lit(None).cast("long")
        for n in searching:
            own = _key(dimensions[n]) - low[n]
            key = F.when((F.col("node") == n) & own.between(0, (1 << width) - 1),
                         F.shiftright(own, shift)).otherwise(key)
        bins = rows.withColumn("bin", key).where("bin is not null").groupBy("node", "bin") \
            .agg(F.sum("size").alias("size")).collect()
        for n in list(searching):
            total = below[n]
            for row in sorted((r for r in bins if r.node == n), key=lambda r: r.bin):
                if total + row.size >= goals[n]:
                    break
                total += row.size
            start = low[n] + (row.bin << shift)
            below[n], low[n] = total, start
            group = shift == ROW_BITS and row.size * TOLERANCE <= tolerance * WHOLE_GROUP
            if row.size <= tolerance or group or not shift:
                searching.discard(n)
                if goals[n] - total > row.size / 2:
                    low[n] = start + (1 << shift)
    return low


def _slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, in blocks of about ``BLOCK_ROWS`` rows."""
    counts = placed.groupBy("node").count().collect()
    parts = max([1, *(math.ceil(r["count"] / BLOCK_ROWS) for r in counts)])
    blocks = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(parts)))
    before = Window.partitionBy("node").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("node", "block").count().select(
        "node", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("node", "block").orderBy("id", "tail"))
    return blocks.withColumn("place", inside).join(starts, ["node", "block"]).withColumn(
        "slot", F.col("start") + F.col("place") - 1)


def sharded_documents(spark, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
