"""Reference SQL (DuckDB dialect) for the telemetry jobs.

Each constant states, over tables registered as views under their own names,
what the job of the same name returns. The test suite runs these and compares
them with the Spark jobs.
"""

from svcwatch.schemas import WINDOW_MEASURES

# Every telemetry row with the sorted names of the rules it breaks.
_ERRORS = """
errs AS (
  SELECT *, list_filter([
    CASE WHEN cpu_usage IS NULL OR isnan(cpu_usage) OR cpu_usage < 0 OR cpu_usage > 100 THEN 'cpu_usage' END,
    CASE WHEN event_type IS NULL OR length(event_type) = 0 THEN 'event_type' END,
    CASE WHEN log_level IS NULL OR log_level NOT IN ('INFO', 'WARN', 'ERROR') THEN 'log_level' END,
    CASE WHEN memory_usage IS NULL OR isnan(memory_usage) OR memory_usage < 0 OR memory_usage > 100 THEN 'memory_usage' END,
    CASE WHEN response_time_ms IS NULL OR isnan(response_time_ms) OR response_time_ms < 0 THEN 'response_time_ms' END,
    CASE WHEN service IS NULL OR length(service) = 0 THEN 'service' END,
    CASE WHEN status_code IS NULL OR status_code < 100 OR status_code > 599 THEN 'status_code' END,
    CASE WHEN "timestamp" IS NULL THEN 'timestamp' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM {source}
)"""

# Typed events, one per event_seq, first received.
_LOADED = """
loaded AS (
  SELECT event_seq, "timestamp", service, event_type,
         CASE WHEN isnan(response_time_ms) THEN NULL ELSE response_time_ms END AS response_time_ms,
         CASE WHEN isnan(cpu_usage) THEN NULL ELSE cpu_usage END AS cpu_usage,
         CASE WHEN isnan(memory_usage) THEN NULL ELSE memory_usage END AS memory_usage,
         status_code, log_level
  FROM telemetry
  WHERE "timestamp" IS NOT NULL AND service IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY received_at) = 1
)"""

_VALID = _LOADED + "," + _ERRORS.format(source="loaded") + """,
valid AS (SELECT * EXCLUDE (errors) FROM errs WHERE len(errors) = 0)"""

_MANIFEST = """
manifest AS (
  SELECT DISTINCT incident_id, service, anomaly_type, start_time, end_time, severity
  FROM incidents
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time
)"""

_LABELLED = _VALID + "," + _MANIFEST + """,
labelled AS (
  SELECT v.*,
         CASE WHEN m.incident_id IS NULL THEN 0 ELSE 1 END::INTEGER AS label,
         m.incident_id,
         CASE WHEN m.incident_id IS NULL THEN 'normal' ELSE m.anomaly_type END AS anomaly_type,
         m.severity
  FROM valid v
  LEFT JOIN manifest m
    ON v.service = m.service AND m.start_time <= v."timestamp" AND v."timestamp" < m.end_time
  QUALIFY row_number() OVER (PARTITION BY v.event_seq ORDER BY m.start_time DESC NULLS LAST, m.incident_id DESC NULLS LAST) = 1
)"""


def _window_start(seconds: int, col: str = '"timestamp"') -> str:
    d = int(seconds) * 1_000_000
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(epoch_us({col}) - (((epoch_us({col}) % {d}) + {d}) % {d})))"


def _features(seconds: int) -> str:
    return f"""
  {_window_start(seconds)} AS window_start,
  service,
  avg(response_time_ms) AS avg_response_time, max(response_time_ms) AS max_response_time,
  avg(cpu_usage) AS avg_cpu_usage, max(cpu_usage) AS max_cpu_usage,
  avg(memory_usage) AS avg_memory_usage, max(memory_usage) AS max_memory_usage,
  count_if(status_code >= 500)::DOUBLE / count(*) AS error_rate,
  count_if(log_level = 'WARN')::DOUBLE / count(*) AS warn_rate,
  count_if(log_level = 'ERROR')::DOUBLE / count(*) AS error_log_rate,
  count(*)::BIGINT AS log_count"""


def _labelled_windows(seconds: int) -> str:
    return _LABELLED + f""",
lw AS (
  SELECT {_features(seconds)},
    max(label)::INTEGER AS anomaly_label,
    first(incident_id ORDER BY "timestamp", event_seq) FILTER (WHERE incident_id IS NOT NULL) AS incident_id,
    coalesce(first(anomaly_type ORDER BY "timestamp", event_seq) FILTER (WHERE anomaly_type <> 'normal'), 'normal') AS anomaly_type,
    {_window_start(seconds)} + INTERVAL {int(seconds)} SECOND AS window_end
  FROM labelled GROUP BY 1, 2
)"""


def _split(seconds: int, f: float = 0.6, v: float = 0.2) -> str:
    return _labelled_windows(seconds) + f""",
starts AS (SELECT window_start, row_number() OVER (ORDER BY window_start) - 1 AS r, count(*) OVER () AS n
           FROM (SELECT DISTINCT window_start FROM lw)),
cuts AS (
  SELECT window_start, r,
         greatest(1, floor(n * {f}::DOUBLE)) AS a,
         least(greatest(greatest(1, floor(n * {f}::DOUBLE)) + 1, floor(n * ({f}::DOUBLE + {v}::DOUBLE))), n - 1) AS b
  FROM starts
),
split AS (
  SELECT lw.*, CASE WHEN c.r < c.a THEN 'train' WHEN c.r < c.b THEN 'validation' ELSE 'test' END AS split
  FROM lw JOIN cuts c USING (window_start)
)"""


LOAD_TELEMETRY_SQL = "WITH " + _LOADED + " SELECT * FROM loaded"

VALIDATE_EVENTS_SQL = "WITH " + _ERRORS.format(source="telemetry") + " SELECT event_seq, received_at, errors FROM errs"

QUARANTINE_SUMMARY_SQL = "WITH " + _ERRORS.format(source="telemetry") + """,
totals AS (SELECT service, count(*)::BIGINT AS total_rows FROM errs GROUP BY service),
rules AS (SELECT service, unnest(errors) AS rule FROM errs)
SELECT r.service, r.rule, count(*)::BIGINT AS rejected_rows, t.total_rows
FROM rules r JOIN totals t ON r.service IS NOT DISTINCT FROM t.service
GROUP BY r.service, r.rule, t.total_rows"""

CLIP_MEASUREMENTS_SQL = "WITH " + _LOADED + """
SELECT event_seq,
  CASE WHEN response_time_ms IS NOT NULL THEN round(least(greatest(response_time_ms, 40.0), 2000.0), 3) END AS response_time_ms,
  CASE WHEN cpu_usage IS NOT NULL THEN round(least(greatest(cpu_usage, 1.0), 100.0), 3) END AS cpu_usage,
  CASE WHEN memory_usage IS NOT NULL THEN round(least(greatest(memory_usage, 5.0), 100.0), 3) END AS memory_usage
FROM loaded"""

LABEL_INCIDENTS_SQL = "WITH " + _LABELLED + """
SELECT event_seq, "timestamp", service, label, incident_id, anomaly_type, severity FROM labelled"""

WINDOW_FEATURES_SQL = "WITH " + _VALID + f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, * EXCLUDE (window_start)
FROM (SELECT {_features(60)} FROM valid GROUP BY 1, 2)"""

WINDOW_TRUTH_SQL = "WITH " + _labelled_windows(60) + """
SELECT window_start, service, anomaly_label, incident_id, anomaly_type FROM lw"""

BUILD_LABELLED_WINDOWS_SQL = "WITH " + _labelled_windows(60) + " SELECT * FROM lw"

EVENTS_AS_WINDOWS_SQL = "WITH " + _LABELLED + """
SELECT event_seq, "timestamp" AS window_start, "timestamp" AS window_end, service, label AS anomaly_label, incident_id, anomaly_type
FROM labelled"""

SELECT_FEATURES_SQL = "WITH " + _labelled_windows(60) + """
SELECT window_start, service, avg_response_time, max_response_time, avg_cpu_usage, max_cpu_usage,
       avg_memory_usage, max_memory_usage, error_rate, warn_rate, error_log_rate, log_count FROM lw"""

TEMPORAL_SPLIT_SQL = "WITH " + _split(60) + " SELECT window_start, service, split FROM split"

NORMAL_TRAINING_ROWS_SQL = "WITH " + _split(60) + " SELECT * EXCLUDE (split) FROM split WHERE split = 'train' AND anomaly_label = 0"

EVENT_SPLIT_SQL = "WITH " + _LABELLED + """,
times AS (SELECT "timestamp", row_number() OVER (ORDER BY "timestamp") - 1 AS r, count(*) OVER () AS n
          FROM (SELECT DISTINCT "timestamp" FROM labelled))
SELECT l.event_seq, l."timestamp",
       CASE WHEN t.r < floor(t.n * 0.6::DOUBLE) THEN 'train'
            WHEN t.r < floor(t.n * (0.6::DOUBLE + 0.2::DOUBLE)) THEN 'validation' ELSE 'test' END AS split
FROM labelled l JOIN times t USING ("timestamp")"""

INCIDENT_CONFLICTS_SQL = "WITH " + _MANIFEST + """
SELECT a.incident_id AS incident_id_a, b.incident_id AS incident_id_b, a.service,
       (a.start_time < b.end_time AND a.end_time > b.start_time) AS overlap,
       (epoch_us(greatest(a.start_time, b.start_time)) - epoch_us(least(a.end_time, b.end_time)))::DOUBLE / 1e6 AS gap_between_seconds
FROM manifest a JOIN manifest b
  ON a.service = b.service AND a.incident_id < b.incident_id
 AND a.start_time < b.end_time + INTERVAL 60 SECOND AND a.end_time > b.start_time - INTERVAL 60 SECOND"""

INCIDENT_SPLIT_AUDIT_SQL = "WITH " + _split(60) + """,
c AS (SELECT min(window_start) FILTER (WHERE split = 'validation') AS cut1,
             min(window_start) FILTER (WHERE split = 'test') AS cut2 FROM split)
SELECT CASE WHEN start_time < cut1 THEN 'train' WHEN start_time < cut2 THEN 'validation' ELSE 'test' END AS split,
       anomaly_type, count(*)::BIGINT AS incidents,
       count_if((start_time < cut1 AND cut1 < end_time) OR (start_time < cut2 AND cut2 < end_time))::BIGINT AS crossing
FROM manifest, c GROUP BY 1, 2"""

_FEED_FIELDS = """
  TRY_CAST(json_extract_string(payload, '$.event_seq') AS BIGINT) AS event_seq,
  TRY_CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS "timestamp",
  json_extract_string(payload, '$.service') AS service,
  json_extract_string(payload, '$.event_type') AS event_type,
  TRY_CAST(json_extract_string(payload, '$.response_time_ms') AS DOUBLE) AS response_time_ms,
  TRY_CAST(json_extract_string(payload, '$.cpu_usage') AS DOUBLE) AS cpu_usage,
  TRY_CAST(json_extract_string(payload, '$.memory_usage') AS DOUBLE) AS memory_usage,
  TRY_CAST(json_extract_string(payload, '$.status_code') AS INTEGER) AS status_code,
  json_extract_string(payload, '$.log_level') AS log_level"""

_PARSED = f"""
obj AS (SELECT feed_offset, received_at,
               CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload
        FROM telemetry_feed),
parsed AS (SELECT feed_offset, received_at, {_FEED_FIELDS} FROM obj)"""

PARSE_JSON_EVENTS_SQL = "WITH " + _PARSED + " SELECT * FROM parsed"

DEFAULT_TRUTH_SQL = "WITH " + _PARSED + "," + _ERRORS.format(source="parsed") + """
SELECT feed_offset, event_seq, "timestamp", service, event_type, response_time_ms, cpu_usage, memory_usage,
       status_code, log_level, 0::INTEGER AS label, NULL::VARCHAR AS incident_id, 'normal' AS anomaly_type
FROM errs WHERE len(errors) = 0"""

CATALOG_COVERAGE_SQL = """
WITH t AS (SELECT service, count(*)::BIGINT AS telemetry_rows FROM telemetry WHERE service IS NOT NULL GROUP BY service),
     i AS (SELECT service, count(*)::BIGINT AS incident_rows FROM incidents WHERE service IS NOT NULL GROUP BY service),
     u AS (SELECT coalesce(t.service, i.service) AS service, coalesce(telemetry_rows, 0)::BIGINT AS telemetry_rows,
                  coalesce(incident_rows, 0)::BIGINT AS incident_rows
           FROM t FULL OUTER JOIN i ON t.service = i.service)
SELECT u.*, u.service IN (SELECT service FROM services WHERE service IS NOT NULL) AS in_catalog FROM u"""

INCIDENT_COVERAGE_SQL = "WITH " + _LABELLED + """,
per AS (
  SELECT incident_id, count(*) AS events,
         count(DISTINCT epoch_us("timestamp") - (((epoch_us("timestamp") % 60000000) + 60000000) % 60000000)) AS windows
  FROM labelled WHERE label = 1 GROUP BY incident_id
)
SELECT m.incident_id, m.service, m.anomaly_type, m.start_time, m.end_time,
       coalesce(p.events, 0)::BIGINT AS events, coalesce(p.windows, 0)::BIGINT AS windows
FROM manifest m LEFT JOIN per p USING (incident_id)"""

INCIDENT_IMPACT_SQL = "WITH " + _LABELLED + """,
periods AS (
  SELECT incident_id, service, FALSE AS before, start_time AS since, end_time AS until FROM manifest
  UNION ALL SELECT incident_id, service, TRUE, start_time - (end_time - start_time), start_time FROM manifest
),
per AS (
  SELECT p.incident_id, p.before, count(*) AS events, median(l.response_time_ms) AS median_response_time,
         avg(l.cpu_usage) AS avg_cpu_usage, avg(l.memory_usage) AS avg_memory_usage,
         avg((l.status_code >= 500)::INTEGER) AS error_rate, avg((l.log_level = 'ERROR')::INTEGER) AS error_log_rate
  FROM periods p JOIN labelled l ON l.service = p.service AND l."timestamp" >= p.since AND l."timestamp" < p.until
  WHERE NOT p.before OR l.label = 0
  GROUP BY 1, 2
)
SELECT m.incident_id, m.service, m.anomaly_type, coalesce(d.events, 0) AS events, coalesce(b.events, 0) AS events_before,
       d.median_response_time, b.median_response_time AS median_response_time_before,
       d.avg_cpu_usage, b.avg_cpu_usage AS avg_cpu_usage_before, d.avg_memory_usage, b.avg_memory_usage AS avg_memory_usage_before,
       d.error_rate, b.error_rate AS error_rate_before, d.error_log_rate, b.error_log_rate AS error_log_rate_before
FROM manifest m LEFT JOIN per d ON d.incident_id = m.incident_id AND NOT d.before
LEFT JOIN per b ON b.incident_id = m.incident_id AND b.before"""

_MEASURES_LONG = " UNION ALL ".join(f"SELECT service, split, anomaly_label, '{m}' AS measure, {m}::DOUBLE AS v FROM split" for m in WINDOW_MEASURES)

FEATURE_DRIFT_SQL = "WITH " + _split(60) + f""",
long AS ({_MEASURES_LONG}),
normal AS (
  SELECT service, measure, count(*) AS n, quantile_cont(v, 0.01) AS low, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.99) AS high
  FROM long WHERE split = 'train' AND anomaly_label = 0 GROUP BY 1, 2
),
recent AS (
  SELECT l.service, l.measure, count(*) AS n, quantile_cont(v, 0.5) AS median, avg((v < low - 1e-9 OR v > high + 1e-9)::INTEGER) AS outside_share
  FROM long l LEFT JOIN normal r ON r.service = l.service AND r.measure = l.measure WHERE split = 'test' GROUP BY 1, 2
)
SELECT service, measure, coalesce(r.n, 0) AS reference_windows, coalesce(t.n, 0) AS recent_windows, r.low AS reference_low,
       r.median AS reference_median, r.high AS reference_high, t.median AS recent_median, t.outside_share
FROM normal r FULL JOIN recent t USING (service, measure)"""

INCIDENT_LOG_PATTERNS_SQL = "WITH " + _LABELLED + """,
messages AS (
  SELECT event_seq, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern FROM telemetry
  WHERE "timestamp" IS NOT NULL AND service IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY received_at) = 1
)
SELECT pattern, count(*)::BIGINT AS events, count(DISTINCT service)::BIGINT AS services, count_if(label = 1)::BIGINT AS incident_events,
       (count_if(label = 1) / count(*)) / nullif((SELECT count_if(label = 1) / count(*) FROM labelled), 0) AS lift
FROM labelled JOIN messages USING (event_seq) GROUP BY pattern"""
