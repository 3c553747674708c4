"""Unsupervised detector: an isolation forest (Liu, Ting and Zhou, 2008).

MLlib has no isolation forest, so it is built from Spark steps:

1. Each tree gets ``psi = min(256, n)`` fit rows drawn without replacement from
   all of them. Rows are numbered within slices of a seeded hash, and the drawn
   numbers are joined to the rows.
2. Trees grow on executors, one ``applyInPandas`` group per tree of at most
   ``psi`` rows: a random non-constant feature is split at a uniform point,
   down to depth ``ceil(log2 psi)``.
3. A row's path length in a tree is its leaf depth plus ``c(leaf size)``; the
   raw score is ``2 ** (-mean path / c(psi))``.
4. Scores are shifted by their ``1 - contamination`` quantile over the fit
   rows, so higher is more anomalous and about that share of fit rows score
   above 0.

Trees see each category as a feature of its own, 1 for rows of that category
and 0 for others. Rows only carry the category's number, so they stay as short
with thousands of services as with ten.

The fitted trees are small (at most ``trees * (2 * psi - 1)`` nodes) and are
shipped to scoring tasks as one broadcast variable.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svcwatch.models.trees import NODE_SCHEMA, PackedTrees, read_nodes, score_column

EULER_GAMMA = 0.5772156649015329

SLICES = 1024  # parts in which fit rows are numbered


def average_path_length(m) -> np.ndarray:
    """``c(m)``: mean path length of an unsuccessful search in a tree of ``m`` rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


@dataclass(frozen=True)
class IsolationSettings:
    """300 trees, at most 256 rows per tree, contamination 0.05."""

    num_trees: int = 300
    max_samples: int = 256
    contamination: float = 0.05
    seed: int = 42


def one_hot_features(x: np.ndarray, categories: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Few rows with a column for each category among them, and the number of each column's feature."""
    k = len(categories)
    seen = [np.unique(codes[codes >= 0]) for codes in x[:, :k].T]
    hot = [(codes[:, None] == own).astype(float) for codes, own in zip(x[:, :k].T, seen)]
    return np.hstack([*hot, x[:, k:]]), np.concatenate([*seen, sum(categories) + np.arange(x.shape[1] - k)]).astype(np.int64)


def _grow(seed: int, max_depth: int, categories: tuple[int, ...]):
    def grow(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(key[0])
        x, names = one_hot_features(np.stack(pdf.sort_values("pos")["x"].to_numpy()).astype(float), categories)
        rng = np.random.default_rng([seed, tree_id])
        rows = []
        # Breadth-first: (node_id, row indices, depth).
        queue = [(0, np.arange(len(x)), 0)]
        next_id = 1
        while queue:
            node, idx, depth = queue.pop(0)
            part = x[idx]
            size = len(idx)
            spread = part.max(axis=0) - part.min(axis=0) if size > 1 else np.zeros(x.shape[1])
            candidates = np.flatnonzero(spread > 0)
            if depth >= max_depth or size <= 1 or len(candidates) == 0:
                rows.append((tree_id, node, -1, 0.0, -1, -1, float(depth + average_path_length([size])[0])))
                continue
            f = int(rng.choice(candidates))
            lo, hi = part[:, f].min(), part[:, f].max()
            split = float(rng.uniform(lo, hi))
            go_left = part[:, f] <= split
            if go_left.all() or not go_left.any():
                split = float((lo + hi) / 2.0)
                go_left = part[:, f] <= split
            left, right = next_id, next_id + 1
            next_id += 2
            rows.append((tree_id, node, int(names[f]), split, left, right, 0.0))
            queue.append((left, idx[go_left], depth + 1))
            queue.append((right, idx[~go_left], depth + 1))
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    return grow


class IsolationForestModel:
    """Fitted trees, the sample size and the score offset.

    Rows to score begin with the numbers of their categories, of which the
    columns have as many as ``categories`` says.
    """

    def __init__(self, nodes: pd.DataFrame, psi: int, offset: float, settings: IsolationSettings, categories: tuple[int, ...] = ()):
        self.nodes = nodes
        self.psi = int(psi)
        self.offset = float(offset)
        self.settings = settings
        self.categories = tuple(categories)
        self.trees = PackedTrees(nodes, self.categories)
        self.max_depth = max(1, math.ceil(math.log2(max(self.psi, 2))))

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        """``2 ** (-mean path / c(psi))`` for each row of ``x``."""
        return np.power(2.0, -self.trees.mean_path(x, self.max_depth) / average_path_length([self.psi])[0])

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Raw scores minus the offset (higher is more anomalous)."""
        return self.raw_scores(x) - self.offset


def fit_isolation_forest(fit_rows: DataFrame, features_col: str, key_cols, settings: IsolationSettings = IsolationSettings(), categories: tuple[int, ...] = ()) -> IsolationForestModel:
    """Fit an isolation forest on ``fit_rows[features_col]``, an array of doubles that begins with numbers of ``categories``, if any."""
    spark = fit_rows.sparkSession
    n = fit_rows.count()
    if n == 0:
        raise ValueError("no rows to fit the isolation forest on")
    psi = min(settings.max_samples, n)
    keyed = fit_rows.select(F.xxhash64(F.lit(settings.seed), *[F.col(c) for c in key_cols]).alias("_h"), *key_cols, F.col(features_col).alias("x"))
    # Each tree draws from all rows. Rows are numbered within slices of their hash, and
    # only the slices' sizes reach the driver, which turns a drawn number into a place.
    keyed = keyed.withColumn("slice", F.pmod("_h", F.lit(SLICES)).cast("int"))
    sizes = np.zeros(SLICES, np.int64)
    for row in keyed.groupBy("slice").count().collect():
        sizes[row["slice"]] = row["count"]
    ends = np.cumsum(sizes)
    numbered = keyed.withColumn("pos", F.row_number().over(Window.partitionBy("slice").orderBy("_h", *key_cols))).select("slice", "pos", "x")
    rng = np.random.default_rng(settings.seed)
    picks = []
    for t in range(settings.num_trees):
        drawn = rng.choice(n, size=psi, replace=False)
        at = np.searchsorted(ends, drawn, side="right")
        picks += [(t, int(s), int(p)) for s, p in zip(at, drawn - ends[at] + sizes[at] + 1)]
    # The drawn places are few whatever the table's size, so they go to the rows and not the rows to them.
    places = F.broadcast(spark.createDataFrame(picks, "tree_id int, slice int, pos int"))
    samples = numbered.join(places, ["slice", "pos"]).select("tree_id", (F.col("slice") * F.lit(1 << 32) + F.col("pos")).alias("pos"), "x")
    max_depth = max(1, math.ceil(math.log2(max(psi, 2))))
    nodes = read_nodes(samples.groupBy("tree_id").applyInPandas(_grow(settings.seed, max_depth, categories), NODE_SCHEMA))
    model = IsolationForestModel(nodes, psi, 0.0, settings, categories)
    raw = fit_rows.select(score_column(spark, model, features_col).alias("s"))
    q = raw.agg(F.percentile_approx("s", 1.0 - settings.contamination, 100000)).first()[0]
    return IsolationForestModel(nodes, psi, float(q), settings, categories)
