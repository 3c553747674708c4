"""Mix sources to target weights with nested hash thresholds.

Every document has a fixed hash. A source takes the documents below a
threshold, found from sums of words per hash bucket: the bucket in which the
budget runs out is the only one looked into further. Nothing is sorted, and
each round moves one row per source and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcwatch.session import materialize
from svcwatch.sources.tables import read_table

BITS, ROUNDS = 12, 3  # 4096 buckets a round; after three, a bucket is one document in 69 billion


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null texts have none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(totals: DataFrame, limit: float = 3.0) -> DataFrame:
    """Add ``target``: shares of all words by weight, none above ``limit`` times the source's size.

    ``totals`` has ``weight`` and ``source_size``. A target is
    ``least(limit * source_size, level * weight)``. The level is raised until
    the targets use up all words; each round caps at least one source more,
    and only three sums reach the driver.
    """
    cap = limit * F.col("source_size")
    level = 0.0
    while True:
        free = ~(cap <= level * F.col("weight"))
        words, capped, weight = totals.agg(F.sum("source_size"), F.sum(F.when(~free, cap)), F.sum(F.when(free, F.col("weight")))).first()
        raised = ((words or 0) - (capped or 0)) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            return totals.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))
        level = raised


def mix_sources(sizes: DataFrame, weights: DataFrame, limit: int = 3) -> DataFrame:
    """How often the mix takes each document: adds ``source_size``, ``target`` and ``copies``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``weights`` has one row
    for each source with its ``weight``. A source whose target is above its
    size is taken whole as often as it fits, and the documents below its
    threshold once more. Null is a source like any other. Documents of size 0
    go with their neighbours by hash. Repeated rows share a hash, so they are
    taken together. The same rows give the same mix on every run. ``sizes``
    is read once for each round, so pass a stored table. The source totals
    take one row for each source.
    """
    sizes = sizes.withColumn("place", F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("mix")), 64 - BITS * ROUNDS))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.withColumnRenamed("source", "weighed")
    totals = materialize(totals.join(w, F.col("source").eqNullSafe(F.col("weighed"))).drop("weighed"), "source-totals")
    # A target within a billionth of a whole number of copies is that number, as divisions leave such rests.
    share = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    whole = F.least(F.floor(share + 1e-9), F.lit(limit)).cast("int")
    targets = materialize(source_targets(totals, limit).withColumn("whole", whole), "source-targets")
    rest = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    edge = targets.select(F.col("source").alias("edge_source"), F.lit(0).cast("long").alias("bucket"), rest.alias("budget"))
    by_source = Window.partitionBy("source").orderBy("next")
    for k in range(ROUNDS):
        inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("edge_source")))
        if k:
            inside = inside.where(F.shiftright("place", BITS * (ROUNDS - k)) == F.col("bucket"))
        sums = inside.groupBy("source", "budget", F.shiftright("place", BITS * (ROUNDS - k - 1)).alias("next")).agg(F.sum("size").alias("words"))
        sums = sums.withColumn("upto", F.sum("words").over(by_source))
        over = sums.where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("words") <= F.col("budget")))
        edge = over.select(F.col("source").alias("edge_source"), F.col("next").alias("bucket"), (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"), F.col("words").alias("edge_words"))
        edge = materialize(edge, "mix-edge")
    # The last bucket is a single document; it goes in if that comes nearer to the target.
    edge = edge.select("edge_source", (F.col("bucket") + (2 * F.col("budget") > F.col("edge_words")).cast("long")).alias("threshold"))
    t = targets.select(F.col("source").alias("aimed"), "source_size", "target", "whole").join(edge, F.col("aimed").eqNullSafe(F.col("edge_source")), "left")
    out = sizes.join(t, F.col("source").eqNullSafe(F.col("aimed")))
    copies = F.col("whole") + F.coalesce((F.col("place") < F.col("threshold")).cast("int"), F.lit(0))
    return out.withColumn("copies", copies).drop("aimed", "edge_source", "threshold", "whole", "place")


def cycled_weights(sizes: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources by code point, null last; one row for each source."""
    names = sizes.select("source").distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return names.select("source", ((rank - 1) % 3 + 1).alias("weight"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Sizes, targets and copies of ``docs`` (``doc_id``, ``text``, ``source``) under cycled weights."""
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix_sources(sizes, cycled_weights(sizes))


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes from each, with its source's size and target."""
    mixed = mix_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
