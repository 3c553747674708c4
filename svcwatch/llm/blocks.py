"""Blocks of documents that ask shards of keys what other blocks hold.

Documents are hashed into blocks of some megabytes. A block sends each shard
the keys that fall to it, one small row for each pair of block and shard, and
gets an answer for each. So a key that half of all documents have reaches its
shard once from each block, and no task holds more than a block or a shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcwatch.llm.arrays import mix, offsets_of
from svcwatch.llm.id_order import id_key

BLOCK_BYTES = 8_000_000
ASKED = "shard int, block int, keys binary, counts binary"
ANSWERED = "block int, shard int, levels binary"


def in_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``key`` (the id to order by), ``text``, the other columns as ``rest`` and each row's ``block``; and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    block = F.pmod(F.xxhash64("doc_id", text), F.lit(n)).cast("int")
    return docs.select(id_key("doc_id").alias("key"), F.col(text).alias("text"), rest.alias("rest"), block.alias("block")), n


def in_order(block: pa.Table) -> pa.Table:
    """The rows of a block in the same order in every pass."""
    return block.sort_by([("key", "ascending"), ("text", "ascending")])


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys shard by shard, and where each shard begins."""
    shard = (mix(keys) % np.uint64(shards)).astype(np.int64)
    return np.argsort(shard, kind="stable"), offsets_of(np.bincount(shard, minlength=shards))


def ask_counts(block: int, keys: np.ndarray, shards: int) -> pa.Table:
    """A block's keys for each shard, 32 bits of each, with how often the block has them."""
    names, counts = np.unique(keys, return_counts=True)
    order, at = by_shard(names, shards)
    short, counts = (names >> np.uint64(32)).astype("<u4")[order], np.minimum(counts, 65535).astype("<u2")[order]
    full = np.flatnonzero(np.diff(at))
    return pa.table(
        {
            "shard": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), block), pa.int32()),
            "keys": pa.array([short[at[s] : at[s + 1]].tobytes() for s in full], pa.binary()),
            "counts": pa.array([counts[at[s] : at[s + 1]].tobytes() for s in full], pa.binary()),
        }
    )


def answer_counts(asked: pa.Table) -> pa.Table:
    """For each key that a block asked one shard about, the binary logarithm of its count over all blocks, rounded up; 0: once.

    Two keys that agree in the 32 bits are counted together, so a count can
    be too high but never too low.
    """
    keys = np.concatenate([np.frombuffer(k.as_buffer(), "<u4") for k in asked["keys"]])
    counts = np.concatenate([np.frombuffer(k.as_buffer(), "<u2") for k in asked["counts"]])
    lengths = np.array([len(k.as_buffer()) // 4 for k in asked["keys"]])
    _, which = np.unique(keys, return_inverse=True)
    level = np.ceil(np.log2(np.bincount(which, counts))).astype(np.uint8)[which]
    at = offsets_of(lengths)
    return pa.table({"block": asked["block"], "shard": asked["shard"], "levels": pa.array([level[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())})


def read_levels(keys: np.ndarray, answers: pa.Table, shards: int) -> np.ndarray:
    """The level of each key that this block has asked about, from all shards' answers."""
    names = np.unique(keys)
    if not len(names):
        return np.zeros(0, np.uint8)
    order, _ = by_shard(names, shards)
    levels = np.zeros(len(names), np.uint8)
    levels[order] = np.frombuffer(b"".join(x.as_py() for x in answers.sort_by("shard")["levels"]), np.uint8)
    return levels[np.searchsorted(names, keys)]
