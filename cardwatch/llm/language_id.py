"""Language of a text as a mixture: how much of it each language explains.

Every word is scored under each language by its letter trigrams. Expectation-maximisation
then estimates the language shares of each document, for the most likely one language, two
languages and so on, and a likelihood penalised by the number of languages picks the set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cardwatch.llm.words import BLANK, LOWER, read_words, slices, text_bytes

SLOTS = 1 << 16
TRAINING_TEXTS = 4000
PENALTY = 3.0
PASSES = 6
NOISE = 1e-3
UNKNOWN = "und"


def trigram_slots(column: pa.Array) -> np.ndarray:
    """Table slot of the letter trigram around each byte of the texts, case folded."""
    data = LOWER[text_bytes(column)[0]].astype(np.uint32)
    data[BLANK[data]] = 32
    codes = data * np.uint32(256)
    codes[1:] += data[:-1] * np.uint32(65536)
    codes[:-1] += data[1:]
    codes *= np.uint32(0x9E3779B1)
    return codes >> np.uint32(16)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log probabilities, a table of fixed size.

    Learns from about ``TRAINING_TEXTS`` labelled texts of each language, chosen by a hash
    of the id, or all if there are fewer. Null labels are left out.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    counts = np.ones((len(languages), SLOTS))
    if languages:
        share = F.create_map(*[F.lit(x) for name in languages for x in
                               (name, min(1.0, TRAINING_TEXTS / sizes[name]))])[F.col(lang_col)]
        sample = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20))
        rows = sample.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
            .repartition(8).mapInArrow(_count_trigrams, "lang string, counts binary").collect()
        for row in rows:
            counts[languages.index(row.lang)] += np.frombuffer(row.counts, np.int64)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in (part for whole in batches for part in slices(whole, "text")):
        slots, offsets = trigram_slots(batch.column("text")), text_bytes(batch.column("text"))[1]
        names = batch.column("lang").dictionary_encode()
        label = np.repeat(names.indices.to_numpy(), np.diff(offsets))
        for k, name in enumerate(names.dictionary.to_pylist()):
            totals[name] = totals.get(name, 0) + np.bincount(slots[label == k], minlength=SLOTS)
    yield pa.RecordBatch.from_arrays([
        pa.array(list(totals), pa.string()),
        pa.array([t.astype(np.int64).tobytes() for t in totals.values()], pa.binary()),
    ], ["lang", "counts"])


def detect_languages(docs: DataFrame, languages: list[str], model: np.ndarray,
                     text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, ``lang_shares`` and ``explained`` to every row of ``docs``.

    ``lang_pred`` is the language with the largest share of the words and ``score`` that
    share; ``lang_shares`` maps the chosen languages to their shares. ``explained`` is the
    share of the words with letters that some language makes likelier than random letters
    do, whatever the mixture. A null text, one without a letter, or any text when nothing
    was learned gives ``und`` with score and ``explained`` 0.
    Columns of those names are replaced, others kept.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_shares", "explained")]
    rows = docs.select(F.col(text_col).alias("text"), F.struct(*kept).alias("row"))
    kind = rows.select("row").schema
    kind.add("lang_pred", "string").add("score", "double").add("shares", ArrayType(DoubleType())).add("explained", "double")
    found = rows.mapInArrow(_detector(languages, model), kind)
    names = F.array(*[F.lit(x) for x in languages]).cast("array<string>")
    return found.select(
        *[F.col("row")[c].alias(c) for c in kept], "lang_pred", "score",
        F.map_filter(F.map_from_arrays(names, "shares"), lambda _, v: v > 0).alias("lang_shares"), "explained")


def _detector(languages: list[str], model: np.ndarray):
    names = np.array([*languages, UNKNOWN], object)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            shares, explained = np.zeros((batch.num_rows, len(languages))), np.zeros(batch.num_rows)
            spoken = _has_letter(batch.column("text"))
            if languages and spoken.any():
                odds, rows, likely = _word_odds(batch.column("text"), model)
                shares, explained = _shares(odds, rows) * spoken[:, None], _share_of(likely, rows) * spoken
            top = shares.argmax(axis=1) if languages else np.zeros(batch.num_rows, int)
            score = shares.max(axis=1, initial=0)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(languages)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(names[np.where(score > 0, top, -1)], pa.string()),
                pa.array(score), pa.ListArray.from_arrays(pa.array(ends), pa.array(shares.reshape(-1))),
                pa.array(explained),
            ], ["row", "lang_pred", "score", "shares", "explained"])
    return detect


def _has_letter(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    plain = np.concatenate([[0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))])
    found = plain[offsets[1:]] > plain[offsets[:-1]]
    for row in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[row] = any(c.isalpha() for c in column[int(row)].as_py())
    return found


def _word_odds(column: pa.Array, model: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Likelihood of each word under each language, 1 for the best one; row offsets; and
    whether the best one beats random letters (1 or 0, NaN for a word without letters)."""
    words, slots = read_words(column), trigram_slots(column)
    odds = np.empty((len(model), len(words.starts)), np.float32)
    total = np.zeros(len(slots) + 1)
    for k, table in enumerate(model):
        np.cumsum(table[slots], out=total[1:], dtype=np.float64)
        odds[k] = total[words.ends] - total[words.starts]
    best = odds.max(axis=0, initial=-np.inf)
    data = LOWER[text_bytes(column)[0]]
    letters = np.concatenate([[0], np.cumsum((data >= 128) | (data >= 97) & (data <= 122), dtype=np.int32)])
    likely = np.where(letters[words.ends] > letters[words.starts],
                      best > (words.starts - words.ends) * np.log(SLOTS), np.nan)
    return np.exp(odds - best) + np.float32(NOISE), words.rows, likely


def _share_of(likely: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mean of the numbers of each row, without NaN; 0 if there are none."""
    sums, counts = (np.concatenate([[0], np.cumsum(x)]) for x in (np.nan_to_num(likely), ~np.isnan(likely)))
    return (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(counts[rows[1:]] - counts[rows[:-1]], 1)


def _shares(odds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Language shares of each document after choosing its set of languages."""
    sizes = np.diff(rows)
    full = np.flatnonzero(sizes)
    starts, sizes = rows[full], sizes[full]

    def fit(shares: np.ndarray, passes: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(passes + 1):
            mixed = np.repeat(shares, sizes, axis=1) * odds
            total = mixed.sum(axis=0)
            likely = np.add.reduceat(np.log(total), starts)
            last, shares = shares, np.add.reduceat(mixed / total, starts, axis=1) / sizes
        return last, likely

    every, _ = fit(np.full((len(odds), len(full)), 1 / len(odds), np.float32), PASSES)
    rank = np.argsort(np.argsort(-every, axis=0, kind="stable"), axis=0)
    best, chosen = np.full(len(full), -np.inf), every
    for count in range(1, len(odds) + 1):
        start = np.where(rank < count, every + np.float32(1e-6), 0)
        shares, likely = fit(start / start.sum(axis=0), 0 if count == 1 else PASSES // 2)
        likely = likely - PENALTY * (count - 1) * np.log(sizes + 1)
        chosen = np.where(likely > best, shares, chosen)
        best = np.maximum(best, likely)
    result = np.zeros((len(rows) - 1, len(odds)))
    result[full] = chosen.T
    return result


def held_out(id_col: str, parts: int) -> Column:
    """True for the documents kept out of training: one hash part in ``parts``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(parts)) == 2


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    languages, model = learn_languages(docs.where(~held_out("doc_id", 4)))
    return detect_languages(docs.select("doc_id", "text"), languages, model).select(
        "doc_id", held_out("doc_id", 4).alias("held_out"), "lang_pred", "score", "lang_shares")
