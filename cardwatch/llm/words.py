"""Words of whole texts as numpy arrays, read straight from Arrow string buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words are known by 64-bit hashes; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 2 << 20

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[name] = np.multiply.accumulate(table)
    return _powers[name]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a string column and the offsets of each text."""
    column = column.cast(pa.string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets * 0
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def translate_bytes(column: pa.Array, table: np.ndarray) -> pa.Array:
    """Texts with every byte replaced by its entry in ``table``, which may only change ASCII
    characters into others; null texts become empty."""
    data, offsets = text_bytes(column)
    return pa.StringArray.from_buffers(
        len(column), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(table[data]))


@dataclass
class Words:
    """Words of consecutive texts: those of text i are numbers rows[i] to rows[i + 1]."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_words(column: pa.Array, lower: bool = False) -> Words:
    """Split every text of a string column into words; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(column) + 1, np.int64), none, none)
    blank = BLANK[data]
    begins, closes = ~blank, ~blank
    begins[1:] &= blank[:-1]
    closes[:-1] &= blank[1:]
    full = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[full] = ~blank[full]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    closes[last] = ~blank[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    hashes = hash_spans(LOWER[data] if lower else data, starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of parts of a byte array."""
    up = _power_table("up", BASE, len(data) + 1)
    down = _power_table("down", pow(BASE, -1, 1 << 64), len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    scaled = data.astype(np.uint64)
    scaled += np.uint64(1)
    scaled *= up[:len(data)]
    np.cumsum(scaled, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def read_spaced_words(column: pa.Array) -> Words:
    """Split every text before each run of spaces, which stays with what follows it."""
    data, offsets = text_bytes(column)
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    full = offsets[1:] > offsets[:-1]
    begins[offsets[:-1][full]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends)


def slices(batch: pa.RecordBatch | pa.Table, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about two million text bytes, one row at least."""
    parts = batch.to_batches() if isinstance(batch, pa.Table) else [batch]
    for part in parts:
        _, offsets = text_bytes(part.column(part.schema.get_field_index(text)))
        at = 0
        while at < part.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
            end = max(end, at + 1)
            yield part.slice(at, end - at)
            at = end


def join_words(parts: list[Words]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and row offsets of several consecutive parts."""
    hashes = np.concatenate([p.hashes for p in parts] or [np.zeros(0, np.uint64)])
    counts = np.concatenate([np.diff(p.rows) for p in parts] or [np.zeros(0, np.int64)])
    return hashes, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that start at each position, across text borders."""
    size = max(0, len(hashes) - width + 1)
    total = np.zeros(size, np.uint64)
    for k in range(width):
        total *= np.uint64(BASE)
        total += hashes[k:k + size]
    return mix(total)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width``-word shingles of each text and their row offsets; a text
    with fewer words has one shingle of all its words, a text without words none."""
    counts = np.diff(words.rows)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    first = np.repeat(words.rows[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])
    every = runs(words.hashes, width)
    values = every[np.minimum(first, max(0, len(every) - 1))] if len(every) else (
        np.zeros(offsets[-1], np.uint64))
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = words.hashes[words.rows[row]:words.rows[row + 1]]
        values[offsets[row]] = runs(own, len(own))[0] + np.uint64(len(own))
    return values, offsets


def split_rows(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The values of each row."""
    for k in range(len(offsets) - 1):
        yield values[offsets[k]:offsets[k + 1]]
