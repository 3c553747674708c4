"""Fitted detectors: fit, score, save, load and describe.

A detector directory holds ``meta`` (one JSON record: kind, threshold, feature
lists, window length, scaling and forest settings), ``pipeline`` (the category
encoders, an MLlib ``PipelineModel``) and ``trees`` (the nodes as Parquet).
Random forests that were saved without ``trees`` are MLlib pipelines as a
whole and are scored as such. Everything is written with Spark, so any shared
file system works.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcwatch.models.features import category_numbers, fit_categories, measures, standard_scaling, standardized, vocabulary_sizes
from svcwatch.models.isolation_forest import IsolationForestModel, IsolationSettings, fit_isolation_forest
from svcwatch.models.random_forest import ForestSettings, RandomForestModel, fit_random_forest, score_with_pipeline
from svcwatch.models.trees import node_table, read_nodes, score_column
from svcwatch.operators.windows import check_features
from svcwatch.session import read_if_present

RANDOM_FOREST = "random_forest"
ISOLATION_FOREST = "isolation_forest"


class MissingDetectorError(FileNotFoundError):
    """No detector is stored at the given path."""


@dataclass
class Detector:
    kind: str
    categorical: tuple
    numeric: tuple
    window_seconds: int | None
    pipeline: PipelineModel
    threshold: float | None = None
    scaling: dict | None = None
    forest: IsolationForestModel | RandomForestModel | None = None
    settings: dict = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return list(self.categorical) + list(self.numeric)

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``anomaly_score`` added; higher is more anomalous."""
        if self.forest is None:
            return score_with_pipeline(self.pipeline, rows, self.categorical)
        encoded, numbers, _ = category_numbers(self.pipeline, rows, self.categorical)
        x = F.concat(F.array(*numbers), measures(self.numeric) if self.scaling is None else standardized(self.scaling))
        encoded = encoded.withColumn("_x", x).drop(*[c for c in encoded.columns if c.endswith(("_text", "_idx"))])
        return encoded.withColumn("anomaly_score", score_column(rows.sparkSession, self.forest, "_x")).drop("_x")

    def with_threshold(self, threshold: float) -> "Detector":
        self.threshold = float(threshold)
        return self

    def describe(self) -> dict:
        return {
            "kind": self.kind,
            "threshold": self.threshold,
            "features": self.features,
            "window_seconds": self.window_seconds,
        }

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {
            **self.describe(),
            "categorical": list(self.categorical),
            "numeric": list(self.numeric),
            "scaling": self.scaling,
            "settings": self.settings,
            "psi": self.forest.psi if self.kind == ISOLATION_FOREST else None,
            "offset": self.forest.offset if self.kind == ISOLATION_FOREST else None,
        }
        _write_meta(spark, path, meta)
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        if self.forest is not None:
            node_table(spark, self.forest.nodes).write.mode("overwrite").parquet(f"{path}/trees")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Detector":
        stored = read_if_present(spark, f"{path}/meta", "text")
        if stored is None:
            raise MissingDetectorError(f"no detector stored at {path}")
        meta = json.loads(stored.first()[0])
        pipeline = PipelineModel.load(f"{path}/pipeline")
        trees, sizes, forest = read_if_present(spark, f"{path}/trees"), vocabulary_sizes(pipeline), None
        if meta["kind"] == ISOLATION_FOREST:
            forest = IsolationForestModel(read_nodes(trees), meta["psi"], meta["offset"], IsolationSettings(**meta["settings"]), sizes)
        elif trees is not None:
            forest = RandomForestModel(read_nodes(trees), sizes, ForestSettings(**meta["settings"]))
        return Detector(
            kind=meta["kind"],
            categorical=tuple(meta["categorical"]),
            numeric=tuple(meta["numeric"]),
            window_seconds=meta["window_seconds"],
            pipeline=pipeline,
            threshold=meta["threshold"],
            scaling=meta["scaling"],
            forest=forest,
            settings=meta["settings"],
        )


def _write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def set_threshold(spark: SparkSession, path: str, threshold: float) -> None:
    """Give the detector saved at ``path`` its threshold, without reading its trees."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    _write_meta(spark, path, {**meta, "threshold": float(threshold)})


def deploy(spark: SparkSession, detector: Detector, store: str) -> None:
    """Save ``detector`` in a new folder of ``store``, then enter it as the deployed one; earlier ones stay."""
    path = f"{store}/detectors/{uuid.uuid4().hex}"
    detector.save(spark, path)
    entry = spark.createDataFrame([(path,)], "path string").withColumn("deployed_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{store}/deployments")


def deployed_detector(spark: SparkSession, store: str) -> Detector | None:
    """The detector that was deployed last in ``store``, or None where there is none yet."""
    entries = read_if_present(spark, f"{store}/deployments")
    return None if entries is None else Detector.load(spark, entries.agg(F.max_by("path", "deployed_at")).first()[0])


def fit_forest_detector(train: DataFrame, categorical, numeric, label_col: str, key_cols, window_seconds, settings: ForestSettings = ForestSettings()) -> Detector:
    """Fit the supervised detector on training rows."""
    check_features(list(categorical) + list(numeric))
    encoders = fit_categories(train, categorical)
    encoded, numbers, sizes = category_numbers(encoders, train, categorical)
    prepared = encoded.select(*key_cols, F.col(label_col).alias("_label"), F.concat(F.array(*numbers), measures(numeric)).alias("_x"))
    forest = fit_random_forest(prepared, "_x", len(numeric), "_label", key_cols, settings, sizes)
    return Detector(RANDOM_FOREST, tuple(categorical), tuple(numeric), window_seconds, encoders, forest=forest, settings=settings.__dict__)


def fit_isolation_detector(
    train: DataFrame, fit_rows: DataFrame, categorical, numeric, key_cols, window_seconds, settings: IsolationSettings = IsolationSettings()
) -> Detector:
    """Fit the isolation detector: encoders on ``train``, scaling and trees on ``fit_rows``."""
    check_features(list(categorical) + list(numeric))
    encoders = fit_categories(train, categorical)
    scaling = standard_scaling(fit_rows, numeric)
    encoded, numbers, sizes = category_numbers(encoders, fit_rows, categorical)
    prepared = encoded.select(*key_cols, F.concat(F.array(*numbers), standardized(scaling)).alias("_x"))
    forest = fit_isolation_forest(prepared, "_x", key_cols, settings, sizes)
    return Detector(ISOLATION_FOREST, tuple(categorical), tuple(numeric), window_seconds, encoders, scaling=scaling, forest=forest, settings=settings.__dict__)
