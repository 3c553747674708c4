"""Ranked lexical search of many items at once, with a tree over the items and trees over the documents.

A document's score for an item is an inner product over terms: the item's term
weights times how strongly the document has each term. Both sides are grouped
into trees, and a node holds the greatest value of each coordinate below it.
The product of two nodes then bounds every score between them. A task keeps
each item's best documents so far; where a bound is below the weakest k-th
score of a node's items, all those items and documents are done with at once.
Nothing is approximate: what is pruned couldn't have been among the best.

Items are searched in packs of bounded text, each of which passes over the
documents once. Documents keep only the terms of the pack.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcwatch.llm.arrays import lower_ascii, offsets_of, slices, span_keys, take_rows, text_bytes, word_spans
from svcwatch.session import materialize
from svcwatch.sources.tables import read_table

BEST = 20
PACK_BYTES = 250_000  # of item text that is searched in one pass
LEAF_ITEMS, LEAF_DOCS, FANOUT = 16, 64, 8
BLOCK = 4096  # documents in one tree
FIRST_SHARE = 32  # one document in so many is searched first, to start with good lower bounds
VECTORS = "doc_id long, n long, terms binary, counts binary"
_TERM = np.full(256, 32, np.uint8)
_TERM[[c for c in range(256) if c >= 128 or chr(c).isalnum()]] = [c for c in range(256) if c >= 128 or chr(c).isalnum()]

REFERENCE_SQL = r"""
WITH terms AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS ts FROM documents
),
sizes AS (SELECT doc_id, len(ts)::BIGINT AS n FROM terms WHERE len(ts) > 0),
totals AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS words FROM sizes),
tf AS (SELECT doc_id, t, count(*)::BIGINT AS tf FROM (SELECT doc_id, unnest(ts) AS t FROM terms) GROUP BY ALL),
weights AS (SELECT t, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)::DOUBLE))::BIGINT AS w FROM tf, totals GROUP BY t, docs),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS t FROM benchmark
),
scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words))))::BIGINT AS score
  FROM asked JOIN weights USING (t) JOIN tf USING (t) JOIN sizes USING (doc_id), totals GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20"""


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for each term, runs of ASCII letters, digits and all other characters beyond ASCII, and the terms of each row."""
    data, offsets = text_bytes(column)
    plain = _TERM[lower_ascii(data)]
    starts, ends, counts = word_spans(plain, offsets)
    return span_keys(plain, starts, ends), counts


def _counted(rows: np.ndarray, terms: np.ndarray, width: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms and counts of a sparse matrix of ``n`` rows, row by row, and where each row starts."""
    cells, counts = np.unique(rows.astype(np.int64) * width + terms, return_counts=True)
    return cells % width, counts, np.searchsorted(cells, np.arange(n + 1) * width)


def document_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Every document's number of terms, and the terms of the sorted ``vocabulary`` that it has, with counts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2_000_000):
            keys, sizes = text_terms(batch["text"])
            at = np.minimum(np.searchsorted(vocabulary, keys), max(len(vocabulary) - 1, 0))
            known = vocabulary[at] == keys if len(vocabulary) else np.zeros(len(keys), bool)
            rows = np.repeat(np.arange(len(sizes)), sizes)[known]
            terms, counts, starts = _counted(rows, at[known], max(len(vocabulary), 1), len(sizes))
            packed = [[x.astype("<i4")[a:b].tobytes() for a, b in zip(starts, starts[1:])] for x in (terms, counts)]
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), *(pa.array(p, pa.binary()) for p in packed)]
            yield pa.record_batch(columns, ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, VECTORS)


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return np.frombuffer(data.tobytes(), "<i4"), offsets // 4


def document_frequency(vectors: DataFrame, width: int) -> np.ndarray:
    """How many documents have each of the vocabulary's ``width`` terms."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(_read(batch["terms"])[0], minlength=width)
        yield pa.record_batch({"term": pa.array(np.flatnonzero(total)), "df": pa.array(total[total > 0])})

    out = np.zeros(width, np.int64)
    for r in vectors.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[r.term] = r.df
    return out


def node_maxima(leaves: np.ndarray) -> list[np.ndarray]:
    """The coordinate maxima of each level of a tree, from its leaves up to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))
    return levels


class ItemTree:
    """Items as rows of term weights, those with similar strongest terms together, and the best documents found for each."""

    def __init__(self, weights: np.ndarray, least: np.ndarray, best: int):
        self.order = np.lexsort((weights.max(axis=1, initial=0), weights.argmax(axis=1)))
        self.weights = weights[self.order]
        self.levels = node_maxima(np.maximum.reduceat(self.weights, np.arange(0, len(weights), LEAF_ITEMS)))
        self.least = least[self.order]  # scores that a document must reach, known from elsewhere
        self.scores = np.zeros((len(weights), best))
        self.docs = np.full((len(weights), best), np.iinfo(np.int64).max)

    def needed(self) -> np.ndarray:
        """The score that a document must reach for each item; 1 while there are fewer than enough."""
        return np.maximum(np.maximum(self.scores[:, -1], self.least), 1)

    def offer(self, items: slice, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take the documents that are among the best so far; equal scores go by id."""
        good = np.flatnonzero((scores >= self.needed()[items, None]).any(axis=0))
        if not len(good):
            return
        all_scores = np.hstack((self.scores[items], scores[:, good]))
        all_docs = np.hstack((self.docs[items], np.broadcast_to(docs[good], (len(all_scores), len(good)))))
        first = np.lexsort((all_docs, -all_scores), axis=-1)[:, : self.scores.shape[1]]
        self.scores[items] = np.take_along_axis(all_scores, first, axis=1)
        self.docs[items] = np.take_along_axis(all_docs, first, axis=1)

    def search(self, docs: np.ndarray, terms: np.ndarray, values: np.ndarray, starts: np.ndarray) -> None:
        """Compare all items with a block of documents, given as rows of a sparse matrix, by descending both trees."""
        width = self.weights.shape[1]
        full = np.diff(starts) > 0
        if not full.any():
            return
        # Documents that are strong in the same term share a leaf, which keeps its maxima low.
        appeal = values * self.levels[-1][0][terms]
        rows = np.repeat(np.arange(len(docs)), np.diff(starts))
        by_appeal = np.lexsort((appeal, rows))
        order = np.flatnonzero(full)[np.argsort(terms[by_appeal[starts[1:][full] - 1]], kind="stable")]
        place = offsets_of(np.diff(starts)[order])
        terms, _ = take_rows(terms, starts, order)
        values, _ = take_rows(values, starts, order)
        docs = docs[order]
        leaf = np.repeat(np.arange(len(docs)) // LEAF_DOCS, np.diff(place))
        leaves = np.zeros((leaf[-1] + 1, width))
        np.maximum.at(leaves, (leaf, terms), values)
        levels = node_maxima(leaves)
        depth = max(len(levels), len(self.levels))
        pairs = np.zeros((1, 2), np.int64)
        for step in range(depth - 1, -1, -1):
            mine, theirs = min(step, len(self.levels) - 1), min(step, len(levels) - 1)
            needed = self.needed()
            weakest = np.minimum.reduceat(needed, np.arange(0, len(needed), LEAF_ITEMS * FANOUT**mine))
            bounds = np.zeros(len(pairs))
            for node in np.unique(pairs[:, 0]):
                at = pairs[:, 0] == node
                bounds[at] = levels[theirs][pairs[at, 1]] @ self.levels[mine][node]
            open_ = bounds >= weakest[pairs[:, 0]]
            pairs, bounds = pairs[open_], bounds[open_]
            if step:
                mine_below = _children(pairs[:, 0], len(self.levels[step - 1]) if step < len(self.levels) else 0)
                pairs = _cross(pairs, mine_below, _children(pairs[:, 1], len(levels[step - 1]) if step < len(levels) else 0))
        # The most promising pairs first, so that the others are more likely to be pruned.
        for node, there in pairs[np.argsort(-bounds, kind="stable")]:
            items = slice(node * LEAF_ITEMS, min((node + 1) * LEAF_ITEMS, len(self.weights)))
            if leaves[there] @ self.levels[0][node] < self.needed()[items].min():
                continue
            a, b = there * LEAF_DOCS, min((there + 1) * LEAF_DOCS, len(docs))
            dense = np.zeros((b - a, width))
            dense[np.repeat(np.arange(b - a), np.diff(place[a : b + 1])), terms[place[a] : place[b]]] = values[place[a] : place[b]]
            self.offer(items, docs[a:b], self.weights[items] @ dense.T)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item numbers, documents and scores."""
        has = self.scores > 0
        return self.order[np.nonzero(has)[0]], self.docs[has], self.scores[has].astype(np.int64)


def _children(nodes: np.ndarray, below: int) -> np.ndarray:
    """The children of each node on a level of ``below`` nodes, -1 beyond its end; the node itself where its tree isn't deep enough."""
    if not below:
        return nodes[:, None]
    found = nodes[:, None] * FANOUT + np.arange(FANOUT)
    return np.where(found < below, found, -1)


def _cross(pairs: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All pairs of a child of one node and a child of the other, for each pair of nodes."""
    both = np.stack(np.broadcast_arrays(left[:, :, None], right[:, None, :]), axis=-1).reshape(-1, 2)
    return both[(both >= 0).all(axis=1)]


def search_pack(spark: SparkSession, docs: DataFrame, texts: list[str | None], best: int) -> DataFrame:
    """``item`` (place in ``texts``), ``doc_id`` and ``score`` of documents among which are the ``best`` ones of each text."""
    keys, sizes = text_terms(pa.array(texts, pa.string()))
    vocabulary, at = np.unique(keys, return_inverse=True)
    width = max(len(vocabulary), 1)
    vectors = materialize(document_vectors(docs, vocabulary), "document-terms")
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = document_frequency(vectors, width)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.float64)
    weights = np.zeros((len(texts), width))
    np.add.at(weights, (np.repeat(np.arange(len(texts)), sizes), at), 1)
    weights *= weight

    def search(vectors: DataFrame, least: np.ndarray) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = ItemTree(weights, least, best)
            for batch in batches:
                for a in range(0, batch.num_rows, BLOCK):
                    part = batch.slice(a, BLOCK)
                    terms, starts = _read(part["terms"])
                    tf = _read(part["counts"])[0].astype(np.int64)
                    length = 75 + 25 * part["n"].to_numpy() * n_docs // max(n_terms, 1)
                    values = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(length, np.diff(starts)))
                    tree.search(part["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(), terms, values.astype(np.float64), starts)
            item, doc, score = tree.found()
            yield pa.record_batch({"item": pa.array(item), "doc_id": pa.array(doc), "score": pa.array(score)})

        return vectors.where(F.octet_length("terms") > 0).mapInArrow(run, "item long, doc_id long, score long")

    least = np.zeros(len(texts))
    first = search(vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0), least)
    for r in _ranked(first, "item", best).where(F.col("rank") == best).collect():
        least[r["item"]] = r.score
    return search(vectors, least)


def _ranked(found: DataFrame, item: str, best: int) -> DataFrame:
    order = Window.partitionBy(item).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``best`` documents with a score above 0.

    Equal scores rank by ascending ``doc_id``; documents without an id come
    last, as the largest id. Null and empty texts have no terms, so they find
    and are nothing. Repeated documents take a rank each. Rows of one item and
    text are searched once; items without an id share null. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where(F.length("text") > 0).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs = max(1, math.ceil(size / pack_bytes))
    pack = F.pmod(F.xxhash64("item_id", "text"), F.lit(packs))
    found = []
    for p in range(packs):
        rows = items.where(pack == p).orderBy("item_id", "text").collect()  # about pack_bytes of text
        if rows:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            best_ones = _ranked(search_pack(spark, docs, [r.text for r in rows], best), "item", best)
            found.append(best_ones.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    empty = spark.createDataFrame([], items.select("item_id").schema).selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    return reduce(DataFrame.union, found) if found else empty


def search_benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, a lead to texts that contain it."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
