"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcwatch.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it reaches, as ``root``, for every linked node but the roots.

    ``links`` has two columns of node numbers. Each round first joins a
    node's larger neighbours to its smallest one, then the smaller ones, until
    every component is a star; that takes about the logarithm of its size.
    Links stay as many as they were or fewer, and none reaches the driver.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    pairs = materialize(pairs, "links")
    while not _only_stars(pairs):
        both = pairs.union(pairs.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("m"))
        smaller = larger.join(least, "node")
        pairs = smaller.select("node", F.col("m").alias("root")).union(smaller.where("root != m").select("root", "m")).distinct()
        pairs = materialize(pairs, "links")
    return pairs


def _only_stars(pairs: DataFrame) -> bool:
    """Whether each node has one root and no root is a node."""
    ends = pairs.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).union(pairs.select("root", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("below").alias("below"), F.sum("above").alias("above"))
    return not counts.where("below > 1 or (below = 1 and above > 0)").limit(1).count()


def first_documents(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of a document's group.

    ``documents`` have the ``digest`` of their set, ``groups`` the ``root`` of
    each digest that others match. Documents of one set, then sets of one
    group, are reduced to their first id before anything is joined, and only
    those that share a set or group take part. All others keep their own id.
    """
    first = documents.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    first = first.join(groups, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    least = first.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("sets"))
    names = first.join(least, "root").where("copies > 1 or sets > 1").select("digest", "component_id")
    # Sets without words have a key of their own each, so that they don't all meet in one task.
    digest = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(F.xxhash64("doc_id"))
    named = documents.select("doc_id", "n_shingles", digest.alias("digest")).join(names, "digest", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
