"""Near-duplicate documents by Jaccard similarity of word shingles, through R-trees of count vectors.

A document is the set of its four-word shingles. Sets of one size and
similarity must share some of their smallest shingles, so a first exchange
tells which documents have enough of those in common with others. Only these
take part further. Their links over shared shingles, the most frequent ones
left out as far as no match can depend on them, give small clusters, and each
set is sent once, to its cluster.

Within a cluster, shingles are hashed into groups, and a set is the point of
its counts per group. An R-tree over the points bounds the overlap with
everything below a node by the sum of coordinate minima. Pairs that survive
are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcwatch.llm.arrays import chain_keys, lower_ascii, offsets_of, slices, span_keys, text_bytes, word_spans
from svcwatch.llm.blocks import ANSWERED, ASKED, answer_counts, ask_counts, in_blocks, in_order, read_levels
from svcwatch.llm.components import components, first_documents
from svcwatch.session import materialize
from svcwatch.sources.tables import read_table

SHINGLE, PERCENT = 4, 85
GROUPS, LEAF = 256, 32
CLUSTER = 4096  # sets that one task compares; larger clusters are split
SETS = "doc_id long, key long, n_shingles long, digest long, keys array<long>, shingles binary"


def shingle_sets(block: pa.Table, length: int = SHINGLE) -> list[np.ndarray]:
    """Each row's distinct shingles as sorted 64-bit keys. A text of fewer words is one shingle, one without words none."""
    sets = []
    for batch in slices(block.combine_chunks().to_batches(), "text", 2_000_000):
        data, offsets = text_bytes(batch["text"])
        data = lower_ascii(data)
        starts, ends, counts = word_spans(data, offsets)
        words = span_keys(data, starts, ends)
        runs, at = chain_keys(words, length), offsets_of(counts)
        for a, b in zip(at[:-1], at[1:]):
            sets.append(np.unique(runs[a : b - length + 1]) if b - a >= length else chain_keys(np.append(words[a:b], np.uint64(b - a)), b - a + 1) if b > a else words[:0])
    return sets


def least_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of its ``n`` shingles a set shares at least with one that it matches."""
    return -(-n * percent // 100)


def spare(n: int, percent: int) -> int:
    """How many of its shared smallest shingles a set can ignore: a match of any allowed size shares more."""
    return 3 * n * percent // 1000


def first_shingles(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The smallest shingles, enough for any match to have more than ``spare`` of them in common."""
    n = len(shingles)
    return shingles[: n - least_overlap(n, percent) + 1 + 3 * n // 10]


class CountTree:
    """An R-tree of count vectors, packed by sorting on the set size and the first coordinates."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.lexsort((*points[:, :3].T, points.sum(axis=1)))
        top, self.levels = points[self.order], []
        while len(top) > 1 or not self.levels:
            top = np.maximum.reduceat(top, np.arange(0, len(top), LEAF))
            self.levels.append(top)

    def overlapping(self, point: np.ndarray, least: int, skip: np.ndarray) -> np.ndarray:
        """Points that may share ``least`` shingles or more, without those marked in ``skip``."""
        nodes = np.zeros(1, np.int64)
        for below in [*self.levels[-2::-1], None]:
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
            nodes = nodes[nodes < (len(self.points) if below is None else len(below))]
            if below is None:
                nodes = self.order[nodes]
                nodes = nodes[~skip[nodes]]
            boxes = self.points if below is None else below
            nodes = nodes[np.minimum(boxes[nodes], point).sum(axis=1) >= least]
        return nodes


def connect_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set of a cluster, the first one that any chain of matches connects it with."""
    n = len(sets)
    group = np.arange(n)
    size = np.array([len(s) for s in sets])

    def match(i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that set ``i`` matches."""
        others = others[100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i])]
        if not len(others):
            return others
        shingles = np.concatenate([sets[j] for j in others])
        at = np.minimum(np.searchsorted(sets[i], shingles), size[i] - 1)
        common = np.add.reduceat((sets[i][at] == shingles).astype(np.int64), offsets_of(size[others])[:-1])
        return others[100 * common >= percent * (size[i] + size[others] - common)]

    def join(i: int, others: np.ndarray) -> None:
        joined = np.isin(group, np.append(group[others], group[i]))
        group[joined] = group[joined].min()

    # Copies of one text mostly match the first of them.
    join(0, match(0, np.arange(1, n)))
    if not group.any():
        return group
    points = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)
    tree = CountTree(points)

    def visit(i: int) -> None:
        """Join set ``i`` with all that it matches."""
        others = tree.overlapping(points[i], -(-size[i] * percent // 100), group == group[i])
        while len(others):
            join(i, match(i, others[:64]))
            others = others[64:][group[others[64:]] != group[i]]

    waiting = []
    for i in range(n):
        # Sets of the largest group wait, as most of them stay connected with each other.
        if i % 64 == 0:
            largest = np.bincount(group).argmax()
        if group[i] == largest:
            waiting.append(i)
        else:
            visit(i)
    # Another group may have become the largest meanwhile. Only sets of a single group can do without a visit: any other pair has a visited set.
    bulk = np.bincount(group[waiting]).argmax() if waiting else 0
    for i in waiting:
        if group[i] != group[bulk]:
            visit(i)
    return group


def sharing(shared: DataFrame) -> DataFrame:
    """``digest`` and ``cluster`` of the sets that any chain of shared keys ``k`` connects."""
    hubs = shared.groupBy("k").agg(F.min("digest").alias("hub"), F.max("digest").alias("other")).where("hub != other")
    near = components(shared.join(hubs, "k").where("digest != hub").select("digest", "hub"))
    cluster = near.select(F.col("node").alias("digest"), F.col("root").alias("cluster"))
    return cluster.union(cluster.select("cluster", "cluster").distinct())


def in_parts(cluster: DataFrame, cluster_size: int) -> DataFrame:
    """Deal the sets of each cluster to as many ``parts`` as its size asks for."""
    parts = F.ceil(F.col("count") / cluster_size).cast("int")
    sizes = cluster.groupBy("cluster").count().select("cluster", parts.alias("parts"))
    return materialize(cluster.join(sizes, "cluster").withColumn("part", F.pmod(F.xxhash64("digest"), "parts").cast("int")), "clusters")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``digest`` and ``k``: of each set's shingles the rarest, so many that a match must share one of them.

    Pages of one template share most shingles without matching. What tells them
    apart is rare, so they have none of these in common, and a cluster of such
    pages falls apart before any two are compared.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                n = pc.binary_length(part["shingles"]).to_numpy().astype(np.int64) // 8
                k = np.frombuffer(b"".join(part["shingles"].to_pylist()), np.int64)
                yield pa.record_batch({"digest": np.repeat(part["digest"].to_numpy(), n), "n": np.repeat(n, n), "k": k})

    rows = materialize(sets.select("digest", "shingles").mapInArrow(each, "digest long, n long, k long"), "cluster-shingles")
    order = Window.partitionBy("digest").orderBy("count", "k")
    placed = rows.join(rows.groupBy("k").count(), "k").withColumn("place", F.row_number().over(order))
    return placed.where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("count") > 1)).select("digest", "k")


def link_clusters(rows: DataFrame, percent: int) -> DataFrame:
    """``digest`` and the smallest one that matches connect it with, as ``root``, within each ``cluster`` and ``part`` of ``rows``."""
    shards = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("part", "ascending"), ("digest", "ascending")])
        cluster, part, digest = (table[c].to_numpy() for c in ("cluster", "part", "digest"))
        new = np.append(True, (cluster[1:] != cluster[:-1]) | (part[1:] != part[:-1]) | (digest[1:] != digest[:-1]))
        table, cluster, part, digest = table.filter(pa.array(new)), cluster[new], part[new], digest[new]
        sets = [np.frombuffer(x.as_buffer(), "<u8") for x in table["shingles"]]
        at = np.flatnonzero(np.append(True, (cluster[1:] != cluster[:-1]) | (part[1:] != part[:-1])))
        roots = [a + connect_sets(sets[a:b], percent) for a, b in zip(at, np.append(at[1:], len(sets)))]
        return pa.table({"digest": digest, "root": digest[np.concatenate(roots)]})

    shard = F.pmod(F.xxhash64("cluster", "part"), F.lit(shards)).cast("int")
    return rows.select(shard.alias("shard"), "cluster", "part", "digest", "shingles").groupBy("shard").applyInArrow(link, "digest long, root long")


def shingle_components(docs: DataFrame, percent: int = PERCENT, length: int = SHINGLE, cluster_size: int = CLUSTER) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that matches connect a document with.

    Two texts match if the Jaccard similarity of their shingles of ``length``
    words is ``percent`` or more in a hundred. Documents without words match none and keep their own
    id, as do those without a match. Rows without an id count as the largest
    id and have a null component when alone. Rows of one id are judged by
    their own texts. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    blocks, n = in_blocks(docs.select("doc_id", "text"))
    shards = 2 * n
    grouped = blocks.groupBy("block")

    def distinct(block: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """All sets, their digests, and the first row of each digest."""
        sets = shingle_sets(block, length)
        digests = np.array([int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets], np.int64)
        _, first = np.unique(digests, return_index=True)
        return sets, digests, np.array([i for i in first if len(sets[i])], np.int64)

    def ask(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        sets, _, first = distinct(in_order(block))
        return ask_counts(key[0].as_py(), np.concatenate([np.zeros(0, np.uint64), *(first_shingles(sets[i], percent) for i in first)]), shards)

    def choose(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = in_order(block)
        sets, digests, first = distinct(block)
        heads = [first_shingles(sets[i], percent) for i in first]
        levels = read_levels(np.concatenate([np.zeros(0, np.uint64), *heads]), answers, shards)
        keys: list[np.ndarray | None] = [None] * len(sets)
        at = offsets_of(np.array([len(h) for h in heads]))
        for i, head, a in zip(first, heads, at):
            level = levels[a : a + len(head)]
            shared, level = head[level > 0], level[level > 0]
            ignored = spare(len(sets[i]), percent)
            if len(shared) > ignored:  # the rarest; ties go by key, so all documents ignore the same ones first
                keys[i] = shared[np.lexsort((shared, level))][: len(shared) - ignored].astype(np.int64)
        return pa.table(
            {
                "doc_id": block["rest"].combine_chunks().field("doc_id"),
                "key": block["key"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array(digests),
                "keys": pa.array(keys, pa.list_(pa.int64())),
                "shingles": pa.array([None if k is None else s.tobytes() for s, k in zip(sets, keys)], pa.binary()),
            }
        )

    answers = grouped.applyInArrow(ask, ASKED).groupBy("shard").applyInArrow(answer_counts, ANSWERED)
    found = materialize(grouped.cogroup(answers.groupBy("block")).applyInArrow(choose, SETS), "shingle-sets")

    sets = found.where(F.col("shingles").isNotNull()).select("digest", "shingles")
    cluster = in_parts(sharing(found.select("digest", F.explode("keys").alias("k"))), cluster_size)
    large = cluster.where("parts > 1").select("digest")
    if large.limit(1).count():
        smaller = sharing(rarest_shingles(large.join(sets.dropDuplicates(["digest"]), "digest"), percent))
        cluster = in_parts(cluster.where("parts = 1").select("digest", "cluster").union(smaller), cluster_size)
    rows = cluster.join(sets, "digest")
    groups = materialize(link_clusters(rows, percent), "shingle-groups")
    split = cluster.where("parts > 1")
    if split.limit(1).count():
        links = groups.join(split.select("digest"), "digest")
        joined = components(links.union(link_parts(split, sets, links, percent))).select(F.col("node").alias("digest"), "root")
        groups = groups.join(split.select("digest"), "digest", "left_anti").union(joined)
    return first_documents(found, groups)


def link_parts(cluster: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between the parts of clusters that were split.

    The first sets of each component in a part are compared first, which
    joins nearly all. Of what is still apart, everything but a cluster's
    largest component then visits all parts of the cluster, so each pair of
    components is compared in full and the bulk of a huge one never moves.
    """

    def with_roots(links: DataFrame) -> DataFrame:
        roots = components(links).select(F.col("node").alias("digest"), "root")
        return cluster.join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))

    first = with_roots(links).groupBy("cluster", "part", "root").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    first = first.select("cluster", F.lit(-1).alias("part"), F.explode(F.array_distinct(F.array("low", "high"))).alias("digest"))
    tied = materialize(link_clusters(first.join(sets, "digest"), percent), "shingle-ties")
    placed = materialize(with_roots(links.union(tied)), "cluster-roots")
    bulk = placed.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", "count").alias("bulk"), F.count("*").alias("n"))
    open_ = placed.join(bulk.where("n > 1"), "cluster")
    visits = F.when(F.col("root") == F.col("bulk"), F.array("part")).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = open_.select("digest", "cluster", F.explode(visits).alias("part")).join(sets, "digest")
    return tied.union(materialize(link_clusters(rows, percent), "shingle-visits"))


def link_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return shingle_components(read_table(spark, folder, "documents"))
