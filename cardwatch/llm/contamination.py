"""Find passages of test sets in training texts with full-text (FM) indexes of their words.

Texts are indexed in shards of some megabytes, each inside one task. The index keeps the
words before the sorted suffixes in a wavelet tree, whose ranks search a phrase from its
last word to its first, and the text positions of some suffixes, from which occurrences
are located. Overlapping occurrences are merged into spans of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.words import LOWER, read_words, shingles, slices, text_bytes, translate_bytes

WORD_BYTES = LOWER.copy()
WORD_BYTES[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20
SAMPLE_EVERY = 16
BLOCK_BYTES = 8 << 20
SPANS = "array<struct<start:int,end:int>>"


class WaveletTree:
    """Ranks of whole numbers in a sequence: a level per bit, on each of which the numbers
    with a 0 move before those with a 1."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels, values = [], values.astype(np.int32)
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = values >> bit & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self.levels.append((bit, before, len(values) - before[-1]))
            values = np.concatenate([values[ones == 0], values[ones == 1]])
        self.first = np.zeros(symbols, np.int64)
        self.first[values[::-1]] = np.arange(len(values))[::-1]

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        for bit, before, zeros in self.levels:
            ones = before[places]
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places - self.first[symbols]

    def read(self, places: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        symbols = np.zeros(len(places), np.int64)
        for _, before, zeros in self.levels:
            ones = before[places]
            one = before[places + 1] - ones
            symbols = symbols * 2 + one
            places = np.where(one, zeros + ones, places - ones)
        return symbols


def sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order. Zeros end the texts and differ from each other,
    so no suffix is compared beyond its text. What is equal so far is told apart by the order
    of what follows, over twice as many words each time."""
    size, ends = len(codes), codes == 0
    symbols = np.where(ends, np.cumsum(ends) - 1, codes + ends.sum() - 1)
    bits = int(symbols.max(initial=0)).bit_length() or 1
    width = min(63 // bits, size)
    padded, key = np.concatenate([symbols, np.zeros(width, np.int64)]), np.zeros(size, np.int64)
    for k in range(width):
        key = key << bits | padded[k:k + size]
    order = np.argsort(key)
    rank, slots = np.empty(size, np.int64), np.arange(size)
    key = key[order]
    while len(slots):
        fresh = np.diff(key, prepend=key[0] - 1) != 0
        begins = np.flatnonzero(fresh)
        rank[order[slots]] = np.repeat(slots[begins], np.diff(begins, append=len(slots)))
        tied = ~fresh | ~np.append(fresh[1:], True)
        slots = slots[tied]
        own = order[slots]
        key = rank[own] * size + rank[np.minimum(own + width, size - 1)]
        inner = np.argsort(key)
        order[slots], key, width = own[inner], key[inner], width * 2
    return order


class FullTextIndex:
    """Searchable words of several texts; text i has the words ``rows[i]`` to ``rows[i + 1]``."""

    def __init__(self, hashes: np.ndarray, rows: np.ndarray):
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        text = np.insert(codes + 1, rows[1:], 0)
        order = sort_suffixes(text)
        counts = np.bincount(text, minlength=len(self.vocabulary) + 1)
        self.starts, self.size = np.cumsum(counts) - counts, len(text)
        before = text[order - 1]
        self.before = WaveletTree(before, len(counts))
        self.sampled = np.flatnonzero((order % SAMPLE_EVERY == 0) | (before == 0))
        self.positions = order[self.sampled]

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words in this index, 0 for words it does not hold."""
        place = np.searchsorted(self.vocabulary, hashes)
        known = place < len(self.vocabulary)
        known[known] = self.vocabulary[place[known]] == hashes[known]
        return np.where(known, place + 1, 0)

    def search(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find phrases, given as parts of a sequence of word hashes: the phrase and the
        position of each occurrence, counting one more position after each text."""
        codes = self.codes(words)
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        found = np.arange(len(starts))
        for k in range(lengths.max(initial=0)):
            own = found[lengths[found] > k]
            word = codes[starts[own] + lengths[own] - 1 - k]
            low[own] = np.where(word, self.starts[word] + self.before.rank(word, low[own]), 0)
            high[own] = np.where(word, self.starts[word] + self.before.rank(word, high[own]), 0)
            found = found[low[found] < high[found]]
        counts = high[found] - low[found]
        ends = np.cumsum(counts)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(high[found] - ends, counts)
        return np.repeat(found, counts), self._locate(places)

    def _locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes: step back word by word to a known position."""
        positions, left = np.zeros(len(places), np.int64), np.arange(len(places))
        for steps in range(SAMPLE_EVERY):
            at = np.searchsorted(self.sampled, places)
            known = at < len(self.sampled)
            known[known] = self.sampled[at[known]] == places[known]
            positions[left[known]] = self.positions[at[known]] + steps
            left, places = left[~known], places[~known]
            if not len(left):
                break
            word = self.before.read(places)
            places = self.starts[word] + self.before.rank(word, places)
        return positions


@dataclass
class Phrases:
    """Distinct windows of test items, as parts of their word hashes, and the items of each:
    those of window i are ``owners[ends[i - 1]:ends[i]]``."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    ends: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, names: pa.Array, texts: pa.Array, width: int) -> Phrases:
        words = read_words(translate_bytes(texts, WORD_BYTES))
        values, offsets = shingles(words, width)
        item = np.repeat(np.arange(len(texts)), np.diff(offsets))
        _, first, place = np.unique(values, return_index=True, return_inverse=True)
        starts = words.rows[item] + np.arange(len(values)) - offsets[item]
        lengths = np.minimum(np.diff(words.rows), width)[item]
        return cls(words.hashes, starts[first], lengths[first], item[np.argsort(place, kind="stable")],
                   np.cumsum(np.bincount(place, minlength=len(first))), np.array(names.to_pylist(), object))

    def items(self, phrases: np.ndarray) -> list[str]:
        """Names of the items that hold any of the phrases."""
        owners = [self.owners[self.ends[p - 1] if p else 0:self.ends[p]] for p in phrases.tolist()]
        return sorted(set(self.names[np.concatenate(owners)].tolist()))


def _searcher(phrases: Phrases):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = read_words(translate_bytes(batch.column("text"), WORD_BYTES))
            phrase, place = FullTextIndex(words.hashes, words.rows).search(phrases.words, phrases.starts, phrases.lengths)
            row = np.searchsorted(words.rows[1:] + np.arange(1, batch.num_rows + 1), place, "right")
            items = batch.column("items").to_pylist()
            pairs = np.unique(np.column_stack([row, phrase]), axis=0)
            for own in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1) if len(pairs) else []:
                items[own[0, 0]] = sorted({*items[own[0, 0]], *phrases.items(own[:, 1])})
            begins = place - row
            known, counts = batch.column("spans").flatten(), pc.list_value_length(batch.column("spans")).to_numpy()
            shift = np.repeat(words.rows[:-1], counts)
            spans = _merge_spans(
                np.concatenate([begins, known.field("start").to_numpy() + shift]),
                np.concatenate([begins + phrases.lengths[phrase], known.field("end").to_numpy() + shift]), words.rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(np.diff(words.rows)), spans,
                 pa.array(items, pa.list_(pa.string()))], ["row", "text", "n_words", "spans", "items"])
    return search


def _merge_spans(begins: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> pa.ListArray:
    """Overlapping and touching spans of each text as one, counted from its first word."""
    edges = np.bincount(begins, minlength=rows[-1] + 1) - np.bincount(ends, minlength=rows[-1] + 1)
    covered = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    cut = np.zeros(rows[-1] + 1, bool)
    cut[rows] = True
    starts = np.flatnonzero(covered[1:] & (~covered[:-1] | cut))
    stops = np.flatnonzero(covered[:-1] & (~covered[1:] | cut))
    row = np.searchsorted(rows, starts, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array((x - rows[row]).astype(np.int32)) for x in (starts, stops)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, rows).astype(np.int32)), spans)


def find_test_passages(docs: DataFrame, tests: DataFrame, width: int = 10, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Mark every word of ``docs`` that lies in ``width`` consecutive words of a test item.

    Words are runs of letters and digits (all characters beyond ASCII count as such), A-Z
    folded. An item with fewer words is looked for as a whole; one without words never
    occurs. Adds ``n_words``, ``spans`` (words found: first and end, end exclusive) and
    ``items`` (ids of the items found, sorted as text), which replace columns of those names.
    Null and empty texts have no words; repeated rows are treated alike; items of equal id
    count as one and those without an id as the empty one. Test sets of more than eight
    megabytes are searched for in several passes.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    items = tests.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"), F.col(item_text_col).alias("text"))
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    found = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for k in range(max(1, blocks)):
        block = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(max(1, blocks))) == k).toArrow().combine_chunks()
        names, texts = (pa.concat_arrays([*block[c].chunks, pa.array([], pa.string())]) for c in ("name", "text"))
        found = found.mapInArrow(_searcher(Phrases.of(names, texts, width)), found.schema)
    return found.select(*[F.col("row")[c].alias(c) for c in kept], "n_words", "spans", "items")


def remove_passages(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the marked words out of the texts, each with what follows it up to the next word.
    Null texts stay null; all columns are kept."""
    rows = found.select(F.struct(*found.columns).alias("row"), F.col(text_col).alias("text"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = batch.column("text").to_pylist()
            for k, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    own = pa.array([texts[k]], pa.string())
                    data, starts = text_bytes(own)[0], read_words(translate_bytes(own, WORD_BYTES)).starts
                    starts, keep = np.append(starts, len(data)), np.ones(len(data), bool)
                    for span in spans:
                        keep[starts[span["start"]]:starts[span["end"]]] = False
                    texts[k] = data[keep].tobytes().decode()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(cut, rows.select("row", "text").schema).select(
        *[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in found.columns])


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """Per document, how many words it shares with benchmark items and which items those are."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return find_test_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
