"""Model inputs: one-hot categories, standardised measures and class weights.

Category vocabularies and scaling statistics are fitted on training rows only,
so validation and test rows never influence the encoding.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_stages(columns, prefix: str = "") -> list:
    """Indexers and one encoder for ``columns``; unseen values encode as all zeros.

    Vocabularies are sorted ascending by exact string. The indexer's
    ``handleInvalid='keep'`` gives unseen values the extra last index, and the
    encoder's ``dropLast`` removes that slot, so an unseen value becomes a
    vector of zeros.
    """
    columns = list(columns)
    indexers = [
        StringIndexer(inputCol=f"{prefix}{c}_text", outputCol=f"{prefix}{c}_idx", stringOrderType="alphabetAsc", handleInvalid="keep")
        for c in columns
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{prefix}{c}_idx" for c in columns],
        outputCols=[f"{prefix}{c}_vec" for c in columns],
        dropLast=True,
    )
    return indexers + [encoder]


def with_category_text(df: DataFrame, columns) -> DataFrame:
    """Categories as text columns (status codes are categories for event models)."""
    return df.withColumns({f"{c}_text": F.col(c).cast("string") for c in columns})


def vocabulary_sizes(encoders: PipelineModel) -> tuple[int, ...]:
    return tuple(len(stage.labels) for stage in encoders.stages if isinstance(stage, StringIndexerModel))


def category_numbers(encoders: PipelineModel, rows: DataFrame, columns) -> tuple[DataFrame, list[Column], tuple[int, ...]]:
    """Each category as the place of its 1 in the one-hot vectors of all ``columns`` end to end, -1 if unseen.

    Returns ``rows`` with helper columns, the numbers as doubles, and the
    vocabularies' sizes. No vector is built, so a row's size doesn't follow
    the number of categories.
    """
    indexers = [stage for stage in encoders.stages if isinstance(stage, StringIndexerModel)]
    sizes = vocabulary_sizes(encoders)
    indexed = PipelineModel(indexers).transform(with_category_text(rows, columns))
    index = [F.col(f"{c}_idx").cast("int") for c in columns]
    numbers = [F.when(i < size, i + sum(sizes[:k])).otherwise(-1).cast("double") for k, (i, size) in enumerate(zip(index, sizes))]
    return indexed, numbers, sizes


def encode_categories(split_rows: DataFrame, column: str = "service") -> DataFrame:
    """One-hot encode ``column`` with the vocabulary of the training rows."""
    prepared = with_category_text(split_rows, [column])
    model = Pipeline(stages=category_stages([column])).fit(prepared.filter(F.col("split") == "train"))
    size = len(model.stages[0].labels)
    out = model.transform(prepared)
    idx = F.col(f"{column}_idx")
    return out.withColumns(
        {
            f"{column}_index": F.when(idx < size, idx.cast("int")),
            "encoded": vector_to_array(F.col(f"{column}_vec")),
        }
    )


def standard_scaling(fit_rows: DataFrame, measures) -> dict[str, tuple[float, float]]:
    """Mean and population SD of each measure over ``fit_rows``; an SD of 0 becomes 1."""
    measures = list(measures)
    row = fit_rows.agg(
        *[F.avg(F.col(m).cast("double")).alias(f"m_{m}") for m in measures],
        *[F.stddev_pop(F.col(m).cast("double")).alias(f"s_{m}") for m in measures],
    ).first()
    stats = {}
    for m in measures:
        mean = row[f"m_{m}"] if row[f"m_{m}"] is not None else 0.0
        sd = row[f"s_{m}"]
        stats[m] = (float(mean), 1.0 if sd is None or sd == 0 else float(sd))
    return stats


def standardized(stats: dict[str, tuple[float, float]]) -> Column:
    """The array of z-scores in the order of ``stats``."""
    return F.array(*[(F.col(m).cast("double") - F.lit(mu)) / F.lit(sd) for m, (mu, sd) in stats.items()])


def measures(numeric) -> Column:
    """The array of measures as they are; missing ones are NaN."""
    return F.array(*[F.coalesce(F.col(m).cast("double"), F.lit(float("nan"))) for m in numeric])


def class_counts(train: DataFrame, label_col: str) -> dict[int, int]:
    return {r[0]: r[1] for r in train.groupBy(label_col).count().collect()}


def class_weights(counts: dict[int, int]) -> dict[int, float]:
    """Balanced weights ``n / (classes * n_y)`` from class counts."""
    n = sum(counts.values())
    c = len(counts)
    return {int(y): n / (c * k) for y, k in counts.items()}


def weight_column(weights: dict[int, float], label_col: str) -> Column:
    expr = None
    for y, w in weights.items():
        expr = (F.when(F.col(label_col) == y, F.lit(w))) if expr is None else expr.when(F.col(label_col) == y, F.lit(w))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(1.0)


def balanced_weights(train: DataFrame, label_col: str = "anomaly_label") -> DataFrame:
    """Training rows with a ``weight`` column that balances the classes."""
    return train.withColumn("weight", weight_column(class_weights(class_counts(train, label_col)), label_col))


def fit_categories(train: DataFrame, categorical) -> PipelineModel:
    """The vocabularies of ``categorical``, for ``category_numbers``."""
    indexers = [stage for stage in category_stages(categorical) if isinstance(stage, StringIndexer)]
    return Pipeline(stages=indexers).fit(with_category_text(train, categorical))
