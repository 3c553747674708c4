"""Fitted decision trees as arrays, and the way of rows through them.

Rows begin with the numbers of their categories; numbers go on from one
category column to the next, and -1 is an unseen category. Trees see each
category as a feature of its own, 1 for rows of that category and 0 for
others, while rows stay as short with thousands of categories as with ten.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ``path`` is what a leaf says of its rows.
NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("split", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("path", T.DoubleType()),
    ]
)



def read_nodes(nodes: DataFrame) -> pd.DataFrame:
    """``nodes`` on the driver, column by column: hundreds of thousands of rows take a few bytes a value instead of an object each."""
    return nodes.toArrow().to_pandas()


def node_table(spark: SparkSession, nodes: pd.DataFrame) -> DataFrame:
    """``nodes`` as a Spark table, sent column by column as well."""
    return spark.createDataFrame(pa.Table.from_pandas(nodes, preserve_index=False))


class PackedTrees:
    """Arrays with a row per tree and a column per node. Nodes that ``nodes`` doesn't list yet are leaves."""

    def __init__(self, nodes: pd.DataFrame, categories: tuple[int, ...], trees: int = 0, dtype: type = float):
        trees = max(trees, int(nodes["tree_id"].max()) + 1 if len(nodes) else 0)
        width = int(nodes[["node_id", "right"]].max(axis=None)) + 1 if len(nodes) else 1
        t, n, feature, split = (nodes[c].to_numpy() for c in ("tree_id", "node_id", "feature", "split"))
        inner, hot = feature >= 0, (feature >= 0) & (feature < sum(categories))
        # A row goes right if its value lies above ``low`` and not above ``high``; leaves lead to themselves.
        most = np.inf if dtype is float else np.iinfo(dtype).max
        self.column, self.low, self.high = np.zeros((trees, width), np.int64), np.zeros((trees, width), dtype), np.full((trees, width), most, dtype)
        self.path, self.child = np.zeros((trees, width)), np.tile(np.repeat(np.arange(width), 2), (trees, 1))
        column = np.searchsorted(np.cumsum(categories), feature, side="right") if categories else np.zeros(len(feature), np.int64)
        self.column[t, n] = np.where(hot, column, np.where(inner, feature - sum(categories) + len(categories), 0))
        self.low[t, n] = np.where(hot, feature - 1, split)
        self.high[t, n] = np.where(hot, feature, most)
        self.child[t, 2 * n] = np.where(inner, nodes["right"], n)
        self.child[t, 2 * n + 1] = np.where(inner, nodes["left"], n)
        self.path[t, n] = nodes["path"].to_numpy()

    def reached(self, tree: int, flat: np.ndarray, rows: np.ndarray, steps: int, apart: int = 1) -> np.ndarray:
        """The node of ``tree`` that each row reaches in ``steps``.

        ``rows`` are the places in ``flat`` where rows begin; a row's values are ``apart`` places from each other.
        """
        column, low, high, child = self.column[tree] * apart, self.low[tree], self.high[tree], self.child[tree]
        node = np.zeros(len(rows), dtype=np.int64)
        for _ in range(steps):
            value = flat.take(rows + column.take(node))
            left = (value <= low.take(node)) | (value > high.take(node))
            node = child.take(2 * node + left)
        return node

    def mean_path(self, x: np.ndarray, steps: int) -> np.ndarray:
        """What the leaves of all trees say of each row of ``x``, on average."""
        n, width = x.shape
        total = np.zeros(n)
        flat, rows = np.ascontiguousarray(x).ravel(), np.arange(n) * width
        for tree, path in enumerate(self.path):
            total += path.take(self.reached(tree, flat, rows, steps))
        return total / max(len(self.path), 1)


def score_column(spark: SparkSession, model, features_col: str) -> Column:
    """``model.scores`` of the rows in ``features_col``, an array of doubles. The model is shipped once to each executor."""
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=float)
        return pd.Series(shipped.value.scores(np.stack(xs.to_numpy()).astype(float)))

    return score(F.col(features_col))
