"""Cut passages that an earlier document already holds, located by phrase automata.

A window is ``width`` consecutive words. Documents are dealt into shards. First the shards
exchange one anchor per window, the least hash of its six-word runs, so that only windows
with an anchor seen elsewhere need comparing. Those confirm the recurring windows and the
least document id of each. Every shard then compiles the passages it has to look for into
Aho-Corasick automata over word codes and streams its documents through them.

Hashes travel in sorted arrays, one row per shard and hash range, each hash once per
shard, so a passage in a third of all documents costs one entry per shard.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.parcels import PARCELS, pack, shard_count, unpack
from cardwatch.llm.words import join_words, read_words, runs, slices, text_bytes

ANCHOR_WORDS = 6
AUTOMATON_PHRASES = 50_000
LAST_ID = np.iinfo(np.int64).max


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                width: int = 13) -> DataFrame:
    """Remove every word covered by a window that also starts in a document of smaller id.

    Windows are judged on the input texts. Returns the columns of ``docs`` with the text
    cut (each removed word goes with the white space after it) and ``n_words`` and
    ``n_removed``, which replace columns of those names. Texts with fewer words, blank and
    null ones are returned unchanged; rows of equal id never cut each other; a null id
    counts as larger than all others.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    shards, ranges = shard_count(docs)
    sharded = docs.select(
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(shards)).alias("shard"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST_ID))).alias("id"),
        F.col(text_col).alias("text"), F.struct(*others).alias("others"),
    ).groupBy("shard")

    anchors = sharded.applyInArrow(_send_anchors(width, ranges), PARCELS)
    windows = sharded.cogroup(_recurring(anchors)).applyInArrow(_send_windows(width, ranges), PARCELS)
    kind = docs.select(F.struct(*others).alias("others")).schema
    kind.add("text", "string").add("n_words", "long").add("n_removed", "long")
    cut = sharded.cogroup(_recurring(windows)).applyInArrow(_cutter(width), kind)
    return cut.select(*[
        F.col("text").alias(c) if c == text_col else F.col("others")[c].alias(c)
        for c in docs.columns if c not in ("n_words", "n_removed")
    ], "n_words", "n_removed")


def _recurring(parcels: DataFrame):
    """Tell every shard which of its hashes other shards hold too, with their least id."""
    return parcels.groupBy("hash_range").applyInArrow(
        _match, "shard long, hashes binary, numbers binary").groupBy("shard")


def _match(table: pa.Table) -> pa.Table:
    hashes, ids, sizes = unpack(table)
    shards = np.repeat(table["shard"].to_numpy(), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, ids, shards = hashes[order], ids[order], shards[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    counts = np.diff(starts, append=len(hashes))
    least = np.repeat(np.minimum.reduceat(ids, starts), counts)
    shared = np.flatnonzero(np.repeat(counts > 1, counts))
    shared = shared[np.argsort(shards[shared], kind="stable")]
    owners, first = np.unique(shards[shared], return_index=True)
    parts = np.split(shared, first[1:]) if len(owners) else []
    return pa.table({
        "shard": pa.array(owners, pa.int64()),
        "hashes": pa.array([hashes[p].tobytes() for p in parts], pa.binary()),
        "numbers": pa.array([least[p].tobytes() for p in parts], pa.binary()),
    })


def _windows(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and row offsets of a shard, and the start and row of each window."""
    hashes, rows = join_words([read_words(s.column("text")) for s in slices(table.select(["text"]), "text")])
    sizes = np.maximum(np.diff(rows) - width + 1, 0)
    row = np.repeat(np.arange(table.num_rows), sizes)
    before = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    return hashes, rows, np.arange(sizes.sum()) + (rows[:-1] - before)[row], row


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    short = min(ANCHOR_WORDS, width)
    values = runs(hashes, short)
    size = max(0, len(hashes) - width + 1)
    least = values[:size].copy()
    for k in range(1, width - short + 1):
        np.minimum(least, values[k:k + size], out=least)
    return least


def _send_anchors(width: int, ranges: int):
    def send(table: pa.Table) -> pa.Table:
        hashes, _, starts, _ = _windows(table, width)
        anchors = np.unique(_anchors(hashes, width)[starts])
        return pack(table, anchors, np.zeros(len(anchors), np.int64), ranges)
    return send


def _send_windows(width: int, ranges: int):
    def send(table: pa.Table, shared: pa.Table) -> pa.Table:
        hashes, _, starts, row = _windows(table, width)
        known = np.isin(_anchors(hashes, width)[starts], unpack(shared)[0])
        windows, least = _least_ids(runs(hashes, width)[starts[known]], table["id"].to_numpy()[row[known]])
        return pack(table, windows, least, ranges)
    return send


def _least_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and the least id of each."""
    if not len(hashes):
        return hashes, ids
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    return hashes[order[starts]], np.minimum.reduceat(ids[order], starts)


def _cutter(width: int):
    def cut(table: pa.Table, shared: pa.Table) -> pa.Table:
        hashes, rows, starts, row = _windows(table, width)
        ids = table["id"].to_numpy()
        windows = runs(hashes, width)[starts]
        known, known_ids, _ = unpack(shared)
        own, own_ids = _least_ids(windows, ids[row])
        known, least = _least_ids(np.concatenate([known, own]), np.concatenate([known_ids, own_ids]))
        first = least[np.searchsorted(known, windows)]
        phrases = _phrases(first < ids[row], row, width)
        covered = _covered(hashes, rows, ids, starts[phrases], first[phrases], width)
        removed = np.add.reduceat(np.append(covered, False), rows[:-1], dtype=np.int64)
        removed[np.diff(rows) == 0] = 0
        return pa.table({
            "others": table["others"], "text": _cut_texts(table["text"], covered, rows, removed),
            "n_words": np.diff(rows), "n_removed": removed,
        })
    return cut


def _phrases(repeated: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """Windows that together cover each run of recurring windows: every ``width``-th one
    and the last."""
    at = np.flatnonzero(repeated)
    fresh = np.diff(at, prepend=-2) > 1
    fresh[1:] |= row[at[1:]] != row[at[:-1]]
    begin = np.flatnonzero(fresh)
    place = np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))
    last = np.append(fresh[1:], True)[:len(at)]
    return at[(place % width == 0) | last]


def _covered(hashes: np.ndarray, rows: np.ndarray, ids: np.ndarray, phrases: np.ndarray,
             first: np.ndarray, width: int) -> np.ndarray:
    """Words of a shard that lie in a phrase first seen in a document of smaller id."""
    edges = np.zeros(len(hashes) + 1, np.int64)
    _, distinct = np.unique(runs(hashes, width)[phrases], return_index=True)
    for at in range(0, len(distinct), AUTOMATON_PHRASES):
        part = distinct[at:at + AUTOMATON_PHRASES]
        text = _encode(hashes, phrases[part], width)
        automaton = ahocorasick.Automaton()
        for k in part.tolist():
            automaton.add_word(text[phrases[k]:phrases[k] + width], k)
        automaton.make_automaton()
        ends, found = np.array(list(automaton.iter(text)), np.int64).reshape(-1, 2).T
        begins = ends - width + 1
        row = np.searchsorted(rows, begins, "right") - 1
        hit = (ends < rows[row + 1]) & (first[found] < ids[row])
        np.add.at(edges, begins[hit], 1)
        np.add.at(edges, ends[hit] + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _encode(hashes: np.ndarray, phrases: np.ndarray, width: int) -> str:
    """The shard as a string with one character per word; all words outside the phrases
    share one. Surrogates, which no string may hold, are skipped."""
    known = np.unique(hashes[(phrases[:, None] + np.arange(width)).reshape(-1)])
    code = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    code = np.where(known[code] == hashes, code + 1, 0)
    code[code >= 0xD800] += 0x800
    return code.astype("<u4").tobytes().decode("utf-32-le")


def _cut_texts(column: pa.ChunkedArray, covered: np.ndarray, rows: np.ndarray,
               removed: np.ndarray) -> pa.Array:
    """Texts without their covered words and the white space after each."""
    texts = column.to_pylist()
    for row in np.flatnonzero(removed):
        own = pa.array([texts[row]], pa.string())
        data, words = text_bytes(own)[0], read_words(own)
        keep = np.repeat(~covered[rows[row]:rows[row + 1]], np.diff(words.starts, append=len(data)))
        texts[row] = data[np.append(np.ones(words.starts[0], bool), keep)].tobytes().decode()
    return pa.array(texts, pa.string())


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """Per document, how many words recur from earlier documents and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
