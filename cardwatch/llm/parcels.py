"""Exchange of hashes between shards of documents.

A shard sends each of its distinct hashes once, in sorted arrays: one row per range of the
hash space. Whoever groups the rows by range sees all shards that hold a hash.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHARD_DOCS = 2048
SHARDS_PER_RANGE = 4
PARCELS = "hash_range long, shard long, hashes binary, numbers binary"


def shard_count(docs: DataFrame) -> tuple[int, int]:
    """Numbers of document shards and of hash ranges for a table."""
    shards = max(1, math.ceil(docs.count() / SHARD_DOCS))
    return shards, math.ceil(shards / SHARDS_PER_RANGE)


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
    numbers = [np.frombuffer(x.as_buffer(), np.int64) for x in table["numbers"]]
    return (np.concatenate(hashes or [np.zeros(0, np.uint64)]),
            np.concatenate(numbers or [np.zeros(0, np.int64)]), np.array([len(h) for h in hashes], int))


def pack(table: pa.Table, hashes: np.ndarray, numbers: np.ndarray, ranges: int) -> pa.Table:
    """Sorted hashes and their numbers, cut into equal ranges of the hash space."""
    borders = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    cuts = np.searchsorted(hashes, borders)
    parts = list(zip(np.split(hashes, cuts), np.split(numbers, cuts)))
    full = [k for k, (part, _) in enumerate(parts) if len(part)]
    return pa.table({
        "hash_range": pa.array(full, pa.int64()),
        "shard": pa.array([table["shard"][0].as_py()] * len(full), pa.int64()),
        "hashes": pa.array([parts[k][0].tobytes() for k in full], pa.binary()),
        "numbers": pa.array([parts[k][1].tobytes() for k in full], pa.binary()),
    })
