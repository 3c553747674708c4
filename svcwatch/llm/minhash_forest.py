"""Near duplicates found with a forest of sorted MinHash signatures.

A text is the set of its word shingles, and its signature holds the smallest
of their values under many hash functions. Each tree of the forest sorts the
signatures in an order of its own. Texts with a long common prefix there are
neighbours: likely to be alike, and candidates. How long a prefix must be
depends on the region: four values usually do, and where many texts still
share those, as copies of one template do, longer prefixes divide them.

Neighbours with similar signatures form clusters. Every distinct set goes once
to its cluster's task, where similarities are computed in full. Clusters too
large for a task are compared region by region instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.llm.arrays import mix, offsets_of, slices
from svcwatch.llm.components import components, first_documents
from svcwatch.llm.shingle_join import link_clusters, shingle_sets
from svcwatch.session import materialize
from svcwatch.sources.tables import read_table

SHINGLE, PERCENT = 3, 85
TREES, DEPTHS = 16, (4, 8, 16, 32, 64)  # values of a prefix, from the shortest to the whole signature
VALUES = DEPTHS[-1]
ALIKE = 0.6  # share of equal values from which neighbours are candidates; matches fall below once in 10^7
REGION = 8192  # texts compared with each other in one region
CLUSTER = 8192  # sets that one task compares
SETS = "doc_id long, n_shingles long, digest long, signature binary, shingles binary"
PLACES = "digest long, tree int, prefixes array<long>, sketch binary"

_factors = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_shifts = mix(np.arange(VALUES + 1, 2 * VALUES + 1, dtype=np.uint64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each set, none of them empty, under each hash function."""
    if not sets:
        return np.zeros((0, VALUES), np.uint32)
    shingles, at = np.concatenate(sets), offsets_of(np.array([len(s) for s in sets]))[:-1]
    columns = [np.minimum.reduceat((shingles * a + b) >> np.uint64(32), at) for a, b in zip(_factors, _shifts)]
    return np.stack(columns, axis=1).astype("<u4")


def prefix_keys(values: np.ndarray) -> np.ndarray:
    """For each signature and tree, a key of the prefix of each depth. A tree reads the values from a place of its own."""
    out = np.zeros((len(values), TREES, len(DEPTHS)), np.uint64)
    for tree in range(TREES):
        key = np.full(len(values), tree, np.uint64)
        for i in range(VALUES):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, (tree * VALUES // TREES + i) % VALUES])
            if i + 1 in DEPTHS:
                out[:, tree, DEPTHS.index(i + 1)] = key
    return out


def document_sets(docs: DataFrame, length: int) -> DataFrame:
    """Each document's shingles, their signature, and a digest that equal sets share."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            sets = shingle_sets(pa.Table.from_batches([batch]), length)
            full = np.array([len(s) > 0 for s in sets])
            signed = iter(signatures([s for s in sets if len(s)]))
            digests = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
            columns = [
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64()),
                pa.array([next(signed).tobytes() if f else None for f in full], pa.binary()), pa.array([s.tobytes() if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "signature", "shingles"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SETS)


def forest(distinct: DataFrame) -> DataFrame:
    """A row for each distinct set and tree: its prefixes, and a byte of each value to compare signatures by."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2000):
                part = batch.slice(a, 2000)
                values = np.frombuffer(b"".join(part["signature"].to_pylist()), "<u4").reshape(-1, VALUES)
                keys = prefix_keys(values.astype(np.uint64)).view(np.int64)
                sketches = [row.tobytes() for row in values.astype(np.uint8)]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) * TREES + 1, dtype=np.int32) * len(DEPTHS)), pa.array(keys.ravel()))
                digests = np.repeat(part["digest"].to_numpy(), TREES)
                yield pa.record_batch(
                    [pa.array(digests), pa.array(np.tile(np.arange(TREES, dtype=np.int32), len(values))), lists, pa.array([s for s in sketches for _ in range(TREES)], pa.binary())],
                    ["digest", "tree", "prefixes", "sketch"],
                )

    return distinct.mapInArrow(run, PLACES)


def regions(places: DataFrame, most: int = REGION) -> DataFrame:
    """``tree``, ``region``, ``part``, ``digest`` and ``sketch`` of the sets to compare with each other, about ``most`` in each part.

    A region is a prefix that sets share in one tree. One with too many sets is
    divided by longer prefixes, and of each division the first set stays, to
    meet those of the others: so a text that departs early from its many
    neighbours still has the nearest of them beside it. If there are too many
    divisions, they are cut into parts that all hold the first set of the
    largest one.
    """
    columns = ["tree", "region", "part", "digest", "sketch"]
    found = None
    for level in range(len(DEPTHS)):
        keyed = places.withColumns({"region": F.col("prefixes")[level], "part": F.lit(0)})
        crowded = materialize(keyed.groupBy("region").count().where(F.col("count") > most), "crowded-regions")
        dense = crowded.limit(1).count() > 0
        settled = keyed.join(crowded, "region", "left_anti") if dense else keyed
        found = settled.select(columns) if found is None else found.union(settled.select(columns))
        if not dense:
            break
        places = materialize(keyed.join(crowded, "region", "left_semi"), "crowded-places")
        division = F.col("prefixes")[level + 1] if level + 1 < len(DEPTHS) else F.col("digest")
        first = places.groupBy("tree", "region", division.alias("division")).agg(F.min(F.struct("digest", "sketch")).alias("set"), F.count("*").alias("sets"))
        first = first.select("tree", "region", "set.*", "sets")
        middle = first.groupBy("region").agg(F.max(F.struct("sets", "digest")).alias("largest"), F.ceil(F.count("*") / most).cast("int").alias("parts"))
        own = F.array(F.pmod(F.xxhash64("digest"), "parts").cast("int"))
        part = F.when(F.col("digest") == F.col("largest.digest"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)
        found = found.union(first.join(middle, "region").withColumn("part", F.explode(part)).select(columns))
    return found


def neighbours(placed: DataFrame, shards: int) -> DataFrame:
    """Links between sets with similar signatures in one region, enough to connect all of them."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("region", "ascending"), ("part", "ascending"), ("digest", "ascending")])
        region, part, digest = (table[c].to_numpy() for c in ("region", "part", "digest"))
        at = np.flatnonzero(np.append(True, (region[1:] != region[:-1]) | (part[1:] != part[:-1])))
        ends = np.append(at[1:], len(region))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, VALUES)
        left, right = [], []
        for a, b in zip(at[ends - at > 1], ends[ends - at > 1]):
            open_, reached = np.arange(a + 1, b), [a]
            while len(open_):
                if not reached:
                    reached, open_ = [open_[0]], open_[1:]
                    continue
                i = reached.pop()
                near = (sketches[open_] == sketches[i]).sum(axis=1) >= ALIKE * VALUES
                left += [digest[i]] * int(near.sum())
                right += digest[open_[near]].tolist()
                reached += open_[near].tolist()
                open_ = open_[~near]
        return pa.table({"digest": pa.array(left, pa.int64()), "other": pa.array(right, pa.int64())})

    shard = F.pmod(F.xxhash64("region", "part"), F.lit(shards)).cast("int")
    return placed.select(shard.alias("shard"), "region", "part", "digest", "sketch").groupBy("shard").applyInArrow(link, "digest long, other long")


def _roots(links: DataFrame) -> DataFrame:
    """``digest`` and ``root`` for every linked set, roots included."""
    found = components(links).select(F.col("node").alias("digest"), "root")
    return found.union(found.select("root", "root").distinct())


def compare_regions(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that match, among those that share a region.

    The first tree connects most of them. The others then compare only regions
    whose sets are still apart.
    """
    rows = placed.select("tree", F.col("region").alias("cluster"), "part", "digest")
    links = materialize(link_clusters(rows.where("tree = 0").join(sets, "digest"), percent), "first-matches")
    rest = rows.where("tree > 0").join(_roots(links), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    apart = rest.groupBy("cluster", "part").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("cluster", "part")
    return links.union(materialize(link_clusters(rest.join(apart, ["cluster", "part"]).join(sets, "digest"), percent), "more-matches"))


def near_duplicates(
    docs: DataFrame, percent: int = PERCENT, length: int = SHINGLE, region_size: int = REGION, cluster_size: int = CLUSTER
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept``: whether a document is the first of those that matches connect it with.

    Two texts match if the Jaccard similarity of their shingles of ``length``
    words is ``percent`` or more in a hundred; every match is computed on
    the full sets. A pair just at 85 is overlooked about once in 10^5 cases,
    more similar ones far less often. Among more than ``region_size``
    different texts that are all alike, a text meets only the nearest ones, so
    one whose single match is far from these can be overlooked. Texts without
    words match none.
    Repeated rows match each other. Rows without an id count as the largest id,
    and are kept only when no row with an id matches them. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(8, 2 * size // 8_000_000)
    found = materialize(document_sets(docs, length), "signatures")
    full = found.where("n_shingles > 0")
    distinct = materialize(full.groupBy("digest").agg(F.first("signature").alias("signature")), "distinct-signatures")
    placed = regions(forest(distinct), region_size)
    near = _roots(materialize(neighbours(placed, shards), "neighbours")).withColumnRenamed("root", "cluster")
    large = near.groupBy("cluster").count().where(F.col("count") > cluster_size).select("cluster", F.lit(True).alias("large"))
    near = materialize(near.join(large, "cluster", "left"), "clusters")
    sets = full.select("digest", "shingles").join(near.select("digest"), "digest", "left_semi").dropDuplicates(["digest"])
    matches = link_clusters(near.where("large is null").select("cluster", F.lit(0).alias("part"), "digest").join(sets, "digest"), percent)
    groups = materialize(matches, "matches")
    crowd = near.where("large").select("digest")
    if crowd.limit(1).count():
        groups = groups.union(_roots(compare_regions(placed.join(crowd, "digest", "left_semi"), sets, percent)))
    return first_documents(found, groups).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one to keep of each."""
    return near_duplicates(read_table(spark, folder, "documents"))
