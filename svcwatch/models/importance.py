"""How much a detector relies on each feature: what it loses when the feature's values are dealt out anew."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcwatch.models.detector import Detector
from svcwatch.operators.evaluation import average_precision
from svcwatch.operators.ordered import running_sums
from svcwatch.session import materialize

REPEATS = 5


def _deals(n: int, features: list[str], repeats: int, seed: int) -> list[tuple[int, str, int, int]]:
    """For each feature and repeat a step and a shift: row ``i`` gets the value of row ``(step i + shift) mod n``, so each is used once."""
    draw = random.Random(seed)
    out = []
    for feature in features:
        for _ in range(repeats):
            step = draw.randrange(1, max(n, 2))
            while math.gcd(step, n) > 1:
                step = step % n + 1
            out.append((len(out) + 1, feature, step, draw.randrange(max(n, 1))))
    return out


def feature_importance(detectors: dict[str, Detector], windows: DataFrame, repeats: int = REPEATS, seed: int = 42) -> DataFrame:
    """One row per detector and feature: average precision as it is, with the feature dealt anew, and the difference.

    ``windows`` are labelled. They are put in a random order by a hash of their
    keys, in which each deal is a rotation with a step of its own; so values
    are exchanged by one join, whatever the number of features and repeats, and
    each detector scores all deals at once. The detectors aren't fitted.
    """
    spark = windows.sparkSession
    features = sorted({f for d in detectors.values() for f in d.features})
    order = [F.xxhash64(F.lit(seed), "window_start", "service"), F.col("window_start"), F.col("service")]
    kept = windows.select("window_start", *features, "anomaly_label").withColumn("one", F.lit(1))
    placed = materialize(running_sums(kept, [], order, ["one"]).withColumn("place", F.col("run_one") - 1).drop("one", "run_one"), "placed-windows")
    n = placed.count()
    deals = _deals(n, features, repeats, seed)
    table = spark.createDataFrame([(0, None, 0, 0), *deals], "run_id long, dealt string, step long, shift long")
    donor = F.when(F.col("dealt").isNotNull(), F.pmod(F.col("step") * F.col("place") + F.col("shift"), F.lit(max(n, 1))))
    donors = placed.select(F.col("place").alias("donor"), F.struct(*features).alias("given"))
    rows = placed.join(F.broadcast(table)).withColumn("donor", donor).join(donors, "donor", "left")
    rows = rows.withColumns({f: F.when(F.col("dealt") == f, F.col("given")[f]).otherwise(F.col(f)) for f in features})
    rows = materialize(rows.select("run_id", "window_start", *features, "anomaly_label", F.lit("test").alias("split")), "dealt-windows")

    found = None
    for model, detector in detectors.items():
        precision = average_precision(materialize(detector.score(rows), "dealt-scores"), table)
        part = table.where("run_id > 0").join(precision, "run_id").groupBy(F.col("dealt").alias("feature")).agg(F.avg("pr_auc").alias("shuffled_pr_auc"))
        part = part.where(F.col("feature").isin(detector.features)).join(F.broadcast(precision.where("run_id = 0").select("pr_auc")))
        part = part.select(F.lit(model).alias("model"), "feature", "pr_auc", "shuffled_pr_auc", (F.col("pr_auc") - F.col("shuffled_pr_auc")).alias("importance"))
        found = part if found is None else found.union(part)
    return found
