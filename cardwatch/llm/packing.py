"""Pack tokenised documents into training sequences of a fixed source mixture.

Each source is a queue of tokens. Every stretch of the packed tokens earns each queue a credit,
its target share; whole grains of a few tokens are sent and the rest is carried as a deficit. The
credits so far say where any token goes, so deficits carry over sequences and partitions without
passing through them one by one. Two queues split their tokens exactly, so more are split in
halves, again and again: a source of a few tokens in a million is spread as evenly as a large
one. When a queue runs dry the others share its part from there on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.encoder import WordEncoder
from cardwatch.llm.words import read_words, slices
from cardwatch.session import new_work_dir

GRAINS = 256
SHARE_UNITS = 1 << 50
BROADCAST_OFFSETS = 100_000
LINE_WORDS = 64


@dataclass
class Stretch:
    """Packed tokens between two moments at which a queue runs dry.

    ``begin`` tokens, and ``sent`` of each queue, are packed before. ``shares`` are the running
    sums of the queues' whole-numbered shares. Tokens are dealt in grains of ``grain``.
    """

    begin: int
    sent: list[int]
    shares: list[int]
    grain: int
    count: int = 0

    def _halves(self, queue: int) -> Iterator[tuple[bool, int, int]]:
        """From all queues down to one: is it in the first half, and the shares of both halves."""
        low, high = 0, len(self.shares) - 1
        while high - low > 1:
            middle = (low + high) // 2
            first, second = self.shares[middle] - self.shares[low], self.shares[high] - self.shares[middle]
            yield queue < middle, first, second
            low, high = (low, middle) if queue < middle else (middle, high)

    def find(self, queue: int, token: int) -> int:
        """Where in the stretch the grain with a token of the queue stands at the earliest."""
        place = token // self.grain
        for in_first, first, second in reversed(list(self._halves(queue))):
            place = ((place + 1) * (first + second) - 1) // first if in_first else place * (first + second) // second
        return place * self.grain

    def part(self, queue: int, begin: int, end: int) -> tuple[int, int, int]:
        """First and last token (exclusive) that a queue has between two places of the stretch,
        and how many tokens of the queues before it are there."""
        begin, end, before = begin // self.grain, end // self.grain, 0
        for in_first, first, second in self._halves(queue):
            low, high = (x * first // max(1, first + second) for x in (begin, end))
            if in_first:
                begin, end = low, high
            else:
                begin, end, before = begin - low, end - high, before + high - low
        return begin * self.grain, end * self.grain, before * self.grain


@dataclass
class Schedule:
    """Which sequence takes which tokens of every queue."""

    size: int
    stretches: list[Stretch] = field(default_factory=list)

    @classmethod
    def plan(cls, totals: list[int], weights: list[float], size: int) -> Schedule:
        """Queues hold ``totals`` tokens; ``weights`` are their target proportions. Queues of
        weight 0 follow once the others are dry, in proportion to their tokens."""
        plan, left, begin = cls(size), list(totals), 0
        while any(left):
            grain = size // GRAINS if size % GRAINS == 0 and max(left) >= size // GRAINS else 1
            grains = [n // grain for n in left]
            stretch = Stretch(begin, [t - n for t, n in zip(totals, left)],
                              [0, *accumulate(_shares(grains, weights))], grain)
            stretch.count = min(sum(grains) * grain, *(
                stretch.find(k, n * grain) for k, n in enumerate(grains) if stretch.shares[k] < stretch.shares[k + 1]))
            plan.stretches.append(stretch)
            left = [n - stretch.part(k, 0, stretch.count)[1] for k, n in enumerate(left)]
            begin += stretch.count
        return plan

    def pieces(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of each piece of a document whose tokens lie at
        ``start`` in its queue."""
        done = 0
        while done < length:
            stretch = next(s for s in reversed(self.stretches) if s.sent[queue] <= start + done)
            at = start + done - stretch.sent[queue]
            sequence = (stretch.begin + stretch.find(queue, at)) // self.size
            begin = max(sequence * self.size - stretch.begin, 0)
            end = min((sequence + 1) * self.size - stretch.begin, stretch.count)
            first, last, before = stretch.part(queue, begin, end)
            size = min(last - at, length - done)
            yield done, size, sequence, (stretch.begin + begin) % self.size + before + at - first
            done += size


def _shares(left: list[int], weights: list[float]) -> list[int]:
    """Whole-numbered shares of the queues that still hold something."""
    total = sum(w for w, n in zip(weights, left) if n)
    if not total:
        return left
    return [max(1, int(w / total * SHARE_UNITS)) if w and n else 0 for w, n in zip(weights, left)]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = 4096,
                   weights: dict[str, float] | None = None, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Cut the token ids of all documents into pieces that fill sequences of ``size``.

    ``tokenizer`` is the path of a tokenizers file; ``end_id`` follows each document.
    ``weights`` gives each source's proportion of every sequence; sources without a weight
    follow once the others are used up. By default the proportion is the source's share of all
    tokens, so all sources last to the end. Returns one row per piece:
    the id, ``start`` in the document, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``source``, ``sequence_id`` and ``offset`` in the sequence. Only a last
    sequence can be short. A null or empty text is its end id alone, a null source a queue
    of its own, equal rows are packed each; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                F.concat(F.lit("="), F.col(source_col)).alias("queue")) \
        .select("id", "text", F.coalesce("queue", F.lit("")).alias("queue")) \
        .mapInArrow(_tokenise(tokenizer, end_id), "part long, queue string, id long, start long, ids binary") \
        .write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    parts = tokens.groupBy("part", "queue").agg(
        (F.sum(F.length("ids")) / 4).cast("long").alias("tokens"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    totals = parts.groupBy("queue").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("parts")) \
        .orderBy("queue").collect()
    names = [r.queue for r in totals]
    share = {f"={name}": w for name, w in (weights or {}).items()}
    plan = Schedule.plan([r.tokens for r in totals], [
        share.get(r.queue, 0.0) for r in totals], size)
    if sum(r.parts for r in totals) <= BROADCAST_OFFSETS:
        parts = F.broadcast(parts)
    pieces = tokens.join(parts.select("part", "queue", "before"), ["part", "queue"]).select(
        "id", "queue", (F.col("start") + F.col("before")).alias("start"), "ids")
    return pieces.mapInArrow(
        _cut(plan, names), "id long, start long, length long, ids binary, doc_tokens long, "
        "source string, sequence_id long, offset long").withColumnRenamed("id", id_col)


@cache
def _word_encoder(path: str) -> WordEncoder:
    """Encoder for tokenizers that split at white space and drop it. Its words are kept from
    one task to the next in the same Python process."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)

    def tokenise(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Lines of words are read faster than single words; an id's place in its line says
        which word it belongs to."""
        lines = [words[k:k + LINE_WORDS] for k in range(0, len(words), LINE_WORDS)]
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for line, found in zip(lines, tokenizer.encode_batch(
                [" ".join(line) for line in lines], add_special_tokens=False)):
            ends = np.cumsum([len(word) + 1 for word in line])
            begins = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found))
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(np.searchsorted(ends, begins, "right"), minlength=len(line)))
        return np.concatenate(ids), np.concatenate(counts)

    return WordEncoder(read_words, tokenise)


def _tokenise(path: str, end_id: int):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, sent = _word_encoder(path), TaskContext.get().partitionId(), {}
        for batch in (p for whole in batches for p in slices(whole, "text")):
            starts, queues = [], batch.column("queue").to_pylist()
            ids, offsets = encoder.encode(batch.column("text"), [end_id])
            for queue, length in zip(queues, np.diff(offsets).tolist()):
                starts.append(sent.get(queue, 0))
                sent[queue] = starts[-1] + length
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * len(queues), pa.int64()), batch.column("queue"), batch.column("id"),
                pa.array(starts, pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(queues), [
                    None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]),
            ], ["part", "queue", "id", "start", "ids"])
    return tokenise


def _cut(plan: Schedule, names: list[str]):
    number = {name: k for k, name in enumerate(names)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                count, ids = len(row["ids"]) // 4, row["ids"]
                rows += [
                    (row["id"], at, size, ids[4 * at:4 * (at + size)], count, row["queue"][1:] or None, seq, offset)
                    for at, size, seq, offset in plan.pieces(number[row["queue"]], row["start"], count)]
            columns = list(zip(*rows)) or [()] * 8
            kinds = [pa.int64()] * 3 + [pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["id", "start", "length", "ids", "doc_tokens", "source", "sequence_id", "offset"])
    return cut


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens in the sources' own proportions."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "source")
