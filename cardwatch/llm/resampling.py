"""Draw the documents that best resemble a target collection, by importance resampling.

Texts are split into words by an untrained tokenizers pre-tokeniser. Single words and pairs
of neighbours are features, which CRC-32 deals into buckets. A bucket's gain is the log
ratio of its share in the target to its share in the documents; a document's weight is the
mean gain of its features. Gumbel noise, fixed by the document id, turns the highest scores
into a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.words import LOWER, slices, translate_bytes
from cardwatch.session import new_work_dir

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PIECE_CHARS = 2_000
TABLE_BYTES = 64
KNOWN_WORDS = 200_000


def _shift_table() -> np.ndarray:
    """What each byte of a CRC-32 becomes when up to ``TABLE_BYTES`` bytes follow, so that
    the CRC of two joined parts comes from those of the parts."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    rows = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(TABLE_BYTES):
        rows.append((rows[-1] >> np.uint32(8)) ^ step[rows[-1] & 255])
    return np.stack(rows)


class _WordSums(dict):
    """CRC-32 of words, with their bytes in the upper half. Long words are not remembered."""

    def __missing__(self, word: str) -> int:
        data = word.encode()
        value = len(data) << 32 | zlib.crc32(data)
        if len(data) <= TABLE_BYTES:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = value
        return value


class FeatureReader:
    """Buckets of all features of texts: CRC-32 of each word, and of each word with the one
    before it and a space between them."""

    def __init__(self, buckets: int):
        from tokenizers import Regex, pre_tokenizers

        self.split = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
        self.buckets, self.sums, self.shifts = buckets, _WordSums(), _shift_table()

    def words(self, text: str) -> Iterator[tuple[str, tuple[int, int]]]:
        """Words of a text with their offsets. The pre-tokeniser slows down on long texts,
        so they are handed over in pieces that end at a space."""
        start = 0
        while start < len(text):
            end = text.find(" ", start + PIECE_CHARS)
            end = len(text) if end < 0 else end
            for word, (first, last) in self.split.pre_tokenize_str(text[start:end]):
                yield word, (start + first, start + last)
            start = end

    def _after(self, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What CRC sums become when as many bytes follow as ``sizes`` says."""
        table, left = self.shifts, np.arange(len(sums))
        while len(left):
            own, step = sums[left], np.minimum(sizes[left], TABLE_BYTES)
            sums[left] = (table[step, 0, own & 255] ^ table[step, 1, own >> 8 & 255]
                          ^ table[step, 2, own >> 16 & 255] ^ table[step, 3, own >> 24])
            sizes = sizes - TABLE_BYTES
            left = left[sizes[left] > 0]
        return sums

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of words of each text, the buckets of its words, and those of its pairs,
        each pair at the place of its second word (what stands at a first word is no pair)."""
        found = [[self.sums[w] for w, _ in self.words(t)] for t in translate_bytes(column, LOWER).to_pylist()]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        values = np.fromiter(chain.from_iterable(found), np.int64, counts.sum())
        sums, sizes = values & 0xFFFFFFFF, values >> 32
        pairs = np.zeros_like(sums)
        spaced = self._after(sums[:-1].copy(), np.ones_like(sums[:-1])) ^ zlib.crc32(b" ")
        pairs[1:] = self._after(spaced, sizes[1:]) ^ sums[1:]
        return counts, sums % self.buckets, pairs % self.buckets


def _read_features(docs: DataFrame, id_col: str, text_col: str, buckets: int) -> DataFrame:
    """(id, n_words, features): the buckets of each whole text, packed as small integers."""
    size = np.min_scalar_type(buckets - 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(buckets)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            counts, words, pairs = reader.read(batch.column("text"))
            ends = np.cumsum(counts)
            features = [np.concatenate([words[a:b], pairs[a + 1:b]]).astype(size).tobytes()
                        for a, b in zip((ends - counts).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts), pa.array(features, pa.binary())], ["id", "n_words", "features"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.select("id").withColumn("n_words", F.lit(0).cast("long")).withColumn("features", F.lit(b"")).schema
    return rows.mapInArrow(read, kind)


def _count_buckets(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds over all rows: one sum per task and bucket, and
    one per bucket on the driver."""
    size = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column("features"):
                total += np.bincount(np.frombuffer(row.as_buffer(), size), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "count"])

    counts = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, count long") \
            .groupBy("bucket").agg(F.sum("count").alias("count")).collect():
        counts[row["bucket"]] = row["count"]
    return counts


def _gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed shares, rounded down."""
    buckets, all_docs, all_target = len(docs), float(docs.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_docs + buckets) / ((s + 1.0) * (all_target + buckets))))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def _weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """(id, n_words, n_features, weight): the mean gain of each row's features, rounded down."""
    size = np.min_scalar_type(len(gains) - 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(row.as_buffer(), size) for row in batch.column("features")]
            counts = np.fromiter(map(len, parts), np.int64, len(parts))
            sums = np.fromiter((gains[p].sum() for p in parts), np.int64, len(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array(counts), pa.array(sums // np.maximum(counts, 1))],
                ["id", "n_words", "n_features", "weight"])

    kind = features.select("id", "n_words", F.col("n_words").alias("n_features"), F.col("n_words").alias("weight")).schema
    return features.mapInArrow(weigh, kind)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
             seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words or more.

    Returns the id, ``n_features``, ``weight``, ``score`` and ``rank`` of every row: 1 for the
    highest score, null if not drawn; ties go to the smaller id, a null id last. ``target``
    needs only the text column. Null and empty texts have no features, weight 0 and no rank.
    Rows of equal id share their noise and are drawn one by one. Without a target text,
    rarer words weigh more. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "resampling")
    _read_features(docs, id_col, text_col, buckets).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    wanted = _read_features(target.withColumn(id_col, F.lit(None).cast("long")), id_col, text_col, buckets)
    gains = _gains(_count_buckets(features, buckets), _count_buckets(wanted, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit(""))),
                                     256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    _weigh(features, gains).withColumn("score", F.col("weight") + noise).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores").withColumn("eligible", F.col("n_words") >= least_words)
    return _rank(scores, percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def _rank(scores: DataFrame, percent: int) -> DataFrame:
    """Number the drawn rows by descending score.

    Scores are whole numbers from a range that does not grow with the rows (under 100,000
    values), so their counts fit on the driver; the noise spreads rows over them, at most
    about one in 2,700 on each. Rows are only sorted within a score.
    """
    counts = scores.where("eligible").groupBy("score").count().orderBy(F.desc("score")).collect()
    draws = sum(r["count"] for r in counts) * percent // 100
    before, starts = 0, []
    for row in counts:
        if before < draws:
            starts.append((row["score"], before, True))
        before += row["count"]
    table = scores.sparkSession.createDataFrame(starts, "score long, before long, eligible boolean")
    place = F.row_number().over(Window.partitionBy("score", "eligible").orderBy(F.col("id").asc_nulls_last()))
    rank = F.col("before") + F.col("place")
    return scores.withColumn("place", place).join(F.broadcast(table), ["score", "eligible"], "left").withColumn(
        "rank", F.when(rank <= draws, rank))


def resampled_documents(spark, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return resample(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("text"))
