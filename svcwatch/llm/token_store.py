"""Token ids in word-aligned binary blocks.

Simple-8b coding packs 1 to 60 ids into each 64-bit word: four bits select how
many there are and how wide, and the other 60 hold them. A block is one row of
a Parquet table, so it is written and read in any store that Spark knows.

Columns of a stored block: ``part`` and ``block`` give its place in the order
of ids, ``doc_ids`` the documents, ``counts`` their token counts, ``offsets``
each document's first word, ``words`` the packed words and ``escapes`` the ids
too wide for one, both little-endian.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcwatch.llm.arrays import offsets_of, slices, text_bytes
from svcwatch.llm.id_order import first_ids, id_key, range_of
from svcwatch.llm.word_codes import text_encoder
from svcwatch.session import new_work_dir
from svcwatch.sources.tables import read_table

#: Values in a word for each selector, and the bits of one; selector 14 is an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = 14
BLOCK = "part int, block int, n_ids long, doc_ids array<long>, counts array<long>, offsets array<long>, words binary, escapes binary"


def pack(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each row and the end, and escaped ids. Each row starts a word."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    selector = np.where(ids < (1 << 60), ESCAPE - 1, ESCAPE).astype(np.uint8)
    largest, reach = ids, 1  # largest[i]: the largest of ids[i : i + reach]
    for s in range(ESCAPE - 2, -1, -1):
        count, limit = int(COUNTS[s]), 1 << int(WIDTHS[s])
        if count > n:
            break
        largest = np.maximum(largest[: n - count + 1], largest[count - reach :])
        reach = count
        selector[: n - count + 1][(largest < limit) & (left[: n - count + 1] >= count)] = s
    steps = COUNTS[selector].astype(np.uint8).tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    at = np.array(starts)
    chosen = selector[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    wide = ids.astype(np.uint64)
    for s in range(ESCAPE):
        of = np.flatnonzero(chosen == s)
        for k in range(int(COUNTS[s]) if len(of) else 0):
            words[of] |= wide[at[of] + k] << np.uint64(k * int(WIDTHS[s]))
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(at, offsets), wide[at[escaped]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of packed words, in order."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    at = offsets_of(COUNTS[selector])
    ids = np.zeros(at[-1], np.uint64)
    for s in range(ESCAPE):
        of = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(int(COUNTS[s]) if len(of) else 0):
            ids[at[of] + k] = (words[of] >> np.uint64(k * int(WIDTHS[s]))) & mask
    of = np.flatnonzero(selector == ESCAPE)
    ids[at[of]] = escapes[(words[of] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode each text, append ``end_id``, and write all ids to ``path`` in ascending ``doc_id`` order.

    Null texts are empty and have the end id alone. Rows without an id come
    last, and rows of one id follow in the order of a hash of their texts.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = first_ids(docs, "doc_id", parts) or [0]
    rows = docs.select("doc_id", "text", range_of("doc_id", firsts).alias("part"))
    ordered = rows.repartitionById(len(firsts), "part").sortWithinPartitions("part", id_key("doc_id"), F.xxhash64("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for number, batch in enumerate(slices(batches, "text")):
            encoder = encoder or text_encoder(tokenizer)
            ids, offsets = encoder.encode(*text_bytes(batch["text"]))
            with_end = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            words, first, escapes = pack(with_end, offsets)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([batch["part"][0].as_py()], pa.int32()),
                    "block": pa.array([number], pa.int32()),
                    "n_ids": pa.array([len(with_end)], pa.int64()),
                    "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "counts": pa.array([np.diff(offsets)], pa.list_(pa.int64())),
                    "offsets": pa.array([first], pa.list_(pa.int64())),
                    "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    "escapes": pa.array([escapes.astype("<u8").tobytes()], pa.binary()),
                }
            )

    ordered.mapInArrow(encode, BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place and ids: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    Sums of ids over blocks, one row each, give the starts; ranges of ids are
    summed apart, and only their totals, one row for each partition that was
    written, are ordered in one place.
    """
    blocks = spark.read.parquet(path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, escapes = (np.frombuffer(batch[c][row].as_buffer(), "<u8") for c in ("words", "escapes"))
                ids = unpack(words, escapes).astype("<u4")
                docs, counts = batch["doc_ids"][row].values, batch["counts"][row].values.to_numpy()
                at = offsets_of(counts)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
                place = [pa.array(np.full(len(docs), batch[c][row].as_py(), np.int32)) for c in ("part", "block")]
                yield pa.RecordBatch.from_arrays([*place, docs, pa.array(at[:-1]), pa.array(counts), pa.array(crcs, pa.int64())], ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    docs = blocks.select("part", "block", "doc_ids", "counts", "words", "escapes").mapInArrow(decode, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    sums = blocks.select("part", "block", "n_ids")
    before = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = sums.groupBy("part").agg(F.sum("n_ids").alias("total"))
    parts = totals.select("part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    places = sums.withColumn("before", before).join(parts, "part").select("part", "block", (F.col("base") + F.col("before")).alias("first"))
    return docs.join(places, ["part", "block"]).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def store_tokens_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents in id order, and return each document's place and checksum from the files."""
    path = new_work_dir(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path, tokenizer)
    return read_tokens(spark, path)
