"""Reference SQL (DuckDB dialect) for the exact model-input jobs."""

from svcwatch.plans.telemetry_sql import _split
from svcwatch.schemas import WINDOW_MEASURES

_SPLIT = "WITH " + _split(60)

ENCODE_CATEGORIES_SQL = _SPLIT + """,
vocab AS (SELECT service, row_number() OVER (ORDER BY service) - 1 AS idx FROM (SELECT DISTINCT service FROM split WHERE split = 'train')),
size AS (SELECT count(*) AS k FROM vocab)
SELECT s.window_start, s.service, s.split, v.idx::INTEGER AS service_index,
       list_transform(range(size.k), lambda i: CASE WHEN i = v.idx THEN 1.0 ELSE 0.0 END) AS encoded
FROM split s LEFT JOIN vocab v USING (service) CROSS JOIN size"""

_STATS = ", ".join(f"avg({m}) AS m_{m}, stddev_pop({m}) AS s_{m}" for m in WINDOW_MEASURES)
_Z = ", ".join(f"({m} - m_{m}) / CASE WHEN s_{m} IS NULL OR s_{m} = 0 THEN 1.0 ELSE s_{m} END" for m in WINDOW_MEASURES)

STANDARDIZE_SQL = _SPLIT + f""",
stats AS (SELECT {_STATS} FROM split WHERE split = 'train' AND anomaly_label = 0)
SELECT window_start, service, split, [{_Z}] AS z FROM split CROSS JOIN stats"""

BALANCED_WEIGHTS_SQL = _SPLIT + """,
train AS (SELECT * FROM split WHERE split = 'train'),
per_class AS (SELECT anomaly_label, count(*) AS n_y FROM train GROUP BY anomaly_label),
totals AS (SELECT sum(n_y) AS n, count(*) AS c FROM per_class)
SELECT t.window_start, t.service, t.anomaly_label, totals.n::DOUBLE / (totals.c * p.n_y) AS weight
FROM train t JOIN per_class p USING (anomaly_label) CROSS JOIN totals"""
