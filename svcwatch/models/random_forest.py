"""Supervised detector: a random forest over one-hot categories and measures.

Rows carry the numbers of their categories instead of one-hot vectors, which
MLlib's forest would unfold to one number per category and row. Training rows
are packed into blocks once. Then all trees grow level by level, each level in
one pass over the blocks: a task counts, for every open node and each feature
that the node draws, how many of its rows have which value. These counts are
added up by tree, and the best split of each node follows from them. Counts
are whole numbers and draws are hashes of a row's key, so the same rows give
the same trees however they are partitioned.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcwatch.models.features import class_counts, class_weights, with_category_text
from svcwatch.models.trees import NODE_SCHEMA, PackedTrees, read_nodes
from svcwatch.session import materialize

# A task has rows for some seconds of counting at least, and no more than fit its memory.
FEW_ROWS, MANY_ROWS = 20_000, 1_500_000

BLOCK = "labels binary, draws binary, codes binary"
SPLITS = "tree int, node int, feature int, split int, left_0 long, left_1 long, right_0 long, right_1 long"

#: How often a row is drawn for a tree, by the first 12 bits of its hash: on average once, as when drawing with replacement.
DRAWN = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(7)]), (np.arange(4096) + 0.5) / 4096).astype(float)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings: 300 trees, depth at most 10, at least 2 rows per leaf."""

    num_trees: int = 300
    max_depth: int = 10
    min_rows_per_leaf: int = 2
    max_bins: int = 64
    seed: int = 42


class RandomForestModel:
    """Fitted trees, whose leaves hold the probability of class 1."""

    def __init__(self, nodes: pd.DataFrame, categories: tuple[int, ...], settings: ForestSettings):
        self.nodes, self.settings = nodes, settings
        self.trees = PackedTrees(nodes, tuple(categories))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``: category numbers, then measures."""
        return self.trees.mean_path(x, self.settings.max_depth)


def draw_features(seed: int, tree: int, nodes: np.ndarray, total: int, size: int) -> np.ndarray:
    """``size`` different features out of ``total`` for each of a tree's ``nodes``."""
    rng = np.random.default_rng([seed, tree, int(nodes[0])])
    drawn = np.full((len(nodes), size), -1)
    for i, last in enumerate(range(total - size, total)):
        pick = rng.integers(0, last + 1, len(nodes))
        drawn[:, i] = np.where((drawn == pick[:, None]).any(axis=1), last, pick)
    return drawn


class OpenNodes:
    """The nodes of one tree that may still split, and where the counts of their features are.

    Counts are pairs, one number per class: first one pair for each node and
    drawn category, then a pair per bin for each drawn measure, then one for
    all rows of each node.
    """

    def __init__(self, tree: int, nodes: np.ndarray, categories: tuple[int, ...], numeric: int, settings: ForestSettings):
        self.tree, self.nodes, self.bins, self.hot = tree, nodes, settings.max_bins, sum(categories)
        total = self.hot + numeric
        self.features = draw_features(settings.seed, tree, nodes, total, math.ceil(math.sqrt(total)))
        self.measured = np.nonzero(self.features >= self.hot)
        self.first_bin = self.features.size + self.bins * np.arange(len(self.measured[0]))
        self.whole = self.features.size + self.bins * len(self.measured[0])
        self.columns = len(categories)

    def count(self, trees: PackedTrees, depth: int, blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """The counts over ``blocks`` of labels, draws and, column by column, codes."""
        n, width = len(self.nodes), self.hot + 1
        local = np.full(trees.path.shape[1], -1)
        local[self.nodes] = np.arange(n)
        place = np.full((n, width), -1, np.int32)
        node, i = np.nonzero(self.features < self.hot)
        place[node, self.features[node, i] + 1] = node * self.features.shape[1] + i
        place = place.ravel()
        bins = defaultdict(lambda: np.full(n, -1))
        for node, i, first in zip(*self.measured, self.first_bin):
            bins[self.features[node, i] - self.hot + self.columns][node] = first
        factor = np.random.default_rng([self.tree, 1]).integers(0, 1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        out = np.zeros(2 * (self.whole + n))
        for labels, draws, codes in blocks:
            times = DRAWN.take(((draws * factor) >> np.uint64(52)).view(np.int64))
            rows = np.flatnonzero(times > 0)
            at = local.take(trees.reached(self.tree, codes.ravel(), rows, depth, len(labels)))
            if at.min(initial=0) < 0:
                inside = np.flatnonzero(at >= 0)
                rows, at = rows.take(inside), at.take(inside)
            times, labels = times.take(rows), labels.take(rows)
            pairs, weights = [2 * (self.whole + at) + labels], [times]

            def add(found: np.ndarray, column: np.ndarray | None = None) -> None:
                kept = np.flatnonzero(found >= 0)
                found = found.take(kept) if column is None else found.take(kept) + column.take(rows.take(kept))
                pairs.append(2 * found.astype(np.int64) + labels.take(kept))
                weights.append(times.take(kept))

            begin = at * width + 1
            for column in codes[: self.columns]:
                add(place.take(begin + column.take(rows)))
            for column, first in bins.items():
                add(first.take(at), codes[column])
            out += np.bincount(np.concatenate(pairs), np.concatenate(weights), len(out))
        return out.astype(np.int32)

    def split(self, counts: np.ndarray, weights: np.ndarray, least: int) -> pa.Table:
        """The split of each node that lowers the weighted Gini impurity most; its feature is -1 where none does."""
        counts = counts.reshape(-1, 2)
        whole, n = counts[self.whole :], np.arange(len(self.nodes))
        right, split = counts[: self.features.size].reshape(*self.features.shape, 2).copy(), np.zeros(self.features.shape, np.int64)

        def purity(c: np.ndarray) -> np.ndarray:
            c = c * weights
            return (c**2).sum(axis=-1) / np.maximum(c.sum(axis=-1), 1e-300)

        def gain(right: np.ndarray, whole: np.ndarray) -> np.ndarray:
            left = whole - right
            enough = np.minimum(left.sum(axis=-1), right.sum(axis=-1)) >= max(least, 1)
            return np.where(enough, purity(left) + purity(right) - purity(whole), 0.0)

        if len(self.first_bin):
            total = whole[self.measured[0]][:, None]
            above = total - counts[self.features.size : self.whole].reshape(-1, self.bins, 2).cumsum(axis=1)
            best = gain(above, total).argmax(axis=1)
            split[self.measured], right[self.measured] = best, above[np.arange(len(best)), best]
        gains = gain(right, whole[:, None])
        i = gains.argmax(axis=1)
        found = gains[n, i] > 1e-9 * (whole * weights).sum(axis=1)
        right = right[n, i]
        feature = np.where(found, self.features[n, i], -1)
        columns = [np.full(len(n), self.tree), self.nodes, feature, split[n, i], *(whole - right).T, *right.T]
        types = [pa.int32()] * 4 + [pa.int64()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in SPLITS.split(", ")])


def _bounds(rows: DataFrame, features_col: str, first: int, numeric: int, label_col: str, bins: int) -> list[np.ndarray]:
    """Values at which each measure may be split: quantiles within each class, as both weigh the same."""
    at = [(i + 1) / (bins // 2) for i in range(bins // 2 - 1)]
    values = [F.col(features_col)[first + j] for j in range(numeric)]
    found = rows.groupBy(label_col).agg(*[F.percentile_approx(F.when(~F.isnan(v), v), at, 10000).alias(f"q{j}") for j, v in enumerate(values)]).collect()
    return [np.unique([q for row in found for q in row[f"q{j}"] or []]) for j in range(numeric)]


def fit_random_forest(
    rows: DataFrame, features_col: str, numeric: int, label_col: str, key_cols, settings: ForestSettings = ForestSettings(), categories: tuple[int, ...] = ()
) -> RandomForestModel:
    """Fit a forest on ``rows[features_col]``: numbers of ``categories``, then ``numeric`` measures.

    Classes weigh the same in total. Each node draws as many features as the
    square root of their number. Without rows of both classes, all scores are 0.
    """
    spark = rows.sparkSession
    counts = class_counts(rows, label_col)
    if len(counts) < 2:
        leaves = pd.DataFrame([(t, 0, -1, 0.0, -1, -1, 0.0) for t in range(settings.num_trees)], columns=NODE_SCHEMA.names)
        return RandomForestModel(leaves, categories, settings)
    weights = np.array([class_weights(counts)[y] for y in (0, 1)])
    first, n = len(categories), sum(counts.values())
    bounds = _bounds(rows, features_col, first, numeric, label_col, settings.max_bins)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                codes = np.vstack([x[:, :first].T, *(np.searchsorted(b, v) for b, v in zip(bounds, x[:, first:].T))]).astype(np.int32)
                yield pa.record_batch([[a.tobytes()] for a in (batch["label"].to_numpy().astype(np.uint8), batch["draw"].to_numpy(), codes)], ["labels", "draws", "codes"])

    # With few rows, tasks share the trees instead of the rows.
    tasks = 2 * spark.sparkContext.defaultParallelism
    parts = max(min(tasks, -(-n // FEW_ROWS)), -(-n // MANY_ROWS))
    shares = min(-(-tasks // parts), settings.num_trees)
    draw = F.xxhash64(F.lit(settings.seed), *key_cols)
    plain = rows.select(draw.alias("draw"), F.col(label_col).cast("int").alias("label"), F.col(features_col).alias("x"))
    blocks = plain.repartition(parts, "draw").mapInArrow(pack, BLOCK).withColumn("part", F.spark_partition_id())
    blocks = blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    if shares > 1:
        blocks = blocks.repartitionByRange(parts * shares, "part", "share")
    blocks = materialize(blocks, "training-blocks")

    nodes = pd.DataFrame({c: pd.Series(dtype=float if c in ("split", "path") else int) for c in NODE_SCHEMA.names})
    open_, following = {t: np.zeros(1, np.int64) for t in range(settings.num_trees)}, np.ones(settings.num_trees, np.int64)
    for depth in range(settings.max_depth):
        if not open_:
            break
        splits = _level(blocks, PackedTrees(nodes, categories, settings.num_trees, np.int32), open_, depth, shares, categories, numeric, weights, settings)
        nodes, open_ = _grown(nodes, splits, following, weights, settings, depth + 1 == settings.max_depth)
    measured = nodes["feature"] >= sum(categories)
    nodes.loc[measured, "split"] = [bounds[f - sum(categories)][int(b)] for f, b in zip(nodes["feature"][measured], nodes["split"][measured])]
    return RandomForestModel(nodes, categories, settings)


def _level(blocks: DataFrame, trees: PackedTrees, open_: dict, depth: int, shares: int, categories, numeric: int, weights: np.ndarray, settings) -> pd.DataFrame:
    """The best splits of all open nodes."""
    shipped = blocks.sparkSession.sparkContext.broadcast((trees, open_))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = defaultdict(list)
        for batch in batches:
            for share, *parts in zip(*(batch[c].to_pylist() for c in ("share", "labels", "draws", "codes"))):
                labels, draws, codes = (np.frombuffer(part, kind) for part, kind in zip(parts, (np.uint8, np.uint64, np.int32)))
                own[share].append((labels.astype(np.int64), draws, codes.reshape(-1, len(labels))))
        trees, open_ = shipped.value
        for share, found in own.items():
            for tree in range(share, settings.num_trees, shares):
                if tree in open_:
                    counts = OpenNodes(tree, open_[tree], categories, numeric, settings).count(trees, depth, found)
                    yield pa.record_batch([pa.array([tree], pa.int32()), [counts.tobytes()]], ["tree", "counts"])

    def choose(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        counts = sum(np.frombuffer(c.as_buffer(), np.int32).astype(np.int64) for c in table["counts"])
        return OpenNodes(tree, shipped.value[1][tree], categories, numeric, settings).split(counts, weights, settings.min_rows_per_leaf)

    counted = blocks.select("share", "labels", "draws", "codes").mapInArrow(count, "tree int, counts binary")
    splits = read_nodes(counted.groupBy("tree").applyInArrow(choose, SPLITS))
    shipped.destroy()
    return splits.sort_values(["tree", "node"], ignore_index=True)


def _grown(nodes: pd.DataFrame, splits: pd.DataFrame, following: np.ndarray, weights: np.ndarray, settings, last: bool) -> tuple[pd.DataFrame, dict]:
    """``nodes`` with those of a level and their closed children, and the open children by tree; ``following`` are the trees' next free numbers."""
    sides = {side: splits[[f"{side}_0", f"{side}_1"]].to_numpy() for side in ("left", "right")}

    def rows(tree, node, counts: np.ndarray, **inner) -> pd.DataFrame:
        weight = counts * weights
        leaf = {"feature": -1, "split": 0.0, "left": -1, "right": -1, "path": weight[:, 1] / np.maximum(weight.sum(axis=1), 1e-300)}
        return pd.DataFrame({"tree_id": tree, "node_id": node} | leaf | inner)

    inner, tree = (splits["feature"] >= 0).to_numpy(), splits["tree"].to_numpy()
    earlier = pd.Series(inner.astype(int)).groupby(tree).cumsum().to_numpy() - 1
    left = np.where(inner, following[tree] + 2 * earlier, -1)
    np.add.at(following, tree[inner], 2)
    found = [nodes, rows(tree, splits["node"], sides["left"] + sides["right"], feature=splits["feature"], split=splits["split"].astype(float), left=left, right=np.where(inner, left + 1, -1))]
    open_ = defaultdict(list)
    for i, counts in enumerate(sides.values()):
        closed = (counts.min(axis=1) == 0) | (counts.sum(axis=1) < 2 * settings.min_rows_per_leaf) | last
        found.append(rows(tree[inner & closed], left[inner & closed] + i, counts[inner & closed]))
        for t, node in zip(tree[inner & ~closed], left[inner & ~closed] + i):
            open_[t].append(node)
    found = [f for f in found if len(f)]
    return pd.concat(found, ignore_index=True), {int(t): np.sort(own) for t, own in open_.items()}


def score_with_pipeline(model: PipelineModel, rows: DataFrame, categorical) -> DataFrame:
    """Add ``anomaly_score`` by an MLlib forest: the probability of class 1, 0 when the forest saw one class."""
    scored = model.transform(with_category_text(rows, list(categorical)))
    proba = vector_to_array(F.col("probability"))
    score = F.coalesce(F.try_element_at(proba, F.lit(2)), F.lit(0.0))
    drop = [c for c in scored.columns if c.endswith(("_text", "_idx", "_vec")) or c in ("features", "rawPrediction", "probability", "prediction")]
    return scored.withColumn("anomaly_score", score).drop(*drop)
