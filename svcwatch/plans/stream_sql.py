"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A finished stream plus its flush must equal the same computation in batch
over the counted rows: valid rows whose event time is within 6 hours of their
arrival, one per ``event_seq`` (the first arrival among them).
"""

from svcwatch.plans.telemetry_sql import _ERRORS, _MANIFEST, _features, _window_start

_LATENESS_US = 6 * 3600 * 1_000_000

_COUNTED = """
typed AS (
  SELECT event_seq, "timestamp", received_at, service, instance, event_type,
         CASE WHEN isnan(response_time_ms) THEN NULL ELSE response_time_ms END AS response_time_ms,
         CASE WHEN isnan(cpu_usage) THEN NULL ELSE cpu_usage END AS cpu_usage,
         CASE WHEN isnan(memory_usage) THEN NULL ELSE memory_usage END AS memory_usage,
         status_code, log_level
  FROM telemetry
),""" + _ERRORS.format(source="typed") + f""",
counted AS (
  SELECT * EXCLUDE (errors) FROM errs
  WHERE len(errors) = 0 AND received_at IS NOT NULL
    AND abs(epoch_us("timestamp") - epoch_us(received_at)) <= {_LATENESS_US}
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY received_at) = 1
)"""

_COUNTED_WINDOWS = "WITH " + _COUNTED + f""",
cw AS (
  SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, * EXCLUDE (window_start)
  FROM (SELECT {_features(60)} FROM counted GROUP BY 1, 2)
)"""

STREAM_WINDOW_FEATURES_SQL = _COUNTED_WINDOWS + " SELECT * FROM cw"

STREAM_FLUSH_SQL = _COUNTED_WINDOWS + f"""
SELECT window_start, window_end, service, log_count FROM cw
WHERE window_end > (SELECT max("timestamp") FROM counted) - INTERVAL {6 * 3600} SECOND"""

STREAM_WINDOWS_SQL = "WITH " + _COUNTED + "," + _MANIFEST + f""",
labelled AS (
  SELECT c.*, CASE WHEN m.incident_id IS NULL THEN 0 ELSE 1 END::INTEGER AS label, m.incident_id,
         CASE WHEN m.incident_id IS NULL THEN 'normal' ELSE m.anomaly_type END AS anomaly_type
  FROM counted c LEFT JOIN manifest m
    ON c.service = m.service AND m.start_time <= c."timestamp" AND c."timestamp" < m.end_time
  QUALIFY row_number() OVER (PARTITION BY c.event_seq ORDER BY m.start_time DESC NULLS LAST, m.incident_id DESC NULLS LAST) = 1
)
SELECT {_window_start(60)} AS window_start, {_window_start(60)} + INTERVAL 60 SECOND AS window_end, service,
       count(*)::BIGINT AS log_count, avg(response_time_ms) AS avg_response_time,
       count_if(status_code >= 500)::DOUBLE / count(*) AS error_rate,
       max(label)::INTEGER AS anomaly_label,
       first(incident_id ORDER BY "timestamp", event_seq) FILTER (WHERE incident_id IS NOT NULL) AS incident_id,
       coalesce(first(anomaly_type ORDER BY "timestamp", event_seq) FILTER (WHERE anomaly_type <> 'normal'), 'normal') AS anomaly_type
FROM labelled GROUP BY 1, 2, 3"""

SILENCE_ALERTS_SQL = "WITH " + _COUNTED + """,
seen AS (
  SELECT service, instance, epoch_us("timestamp") AS t FROM counted WHERE service IN (SELECT service FROM services)
  UNION SELECT service, NULL, epoch_us("timestamp") FROM counted WHERE service IN (SELECT service FROM services)
),
gaps AS (SELECT service, instance, t AS a, lead(t) OVER (PARTITION BY service, instance ORDER BY t) AS b, (SELECT max(t) FROM seen) AS latest FROM seen)
SELECT service, instance, make_timestamp(a) AS silence_start, make_timestamp(b) AS silence_end, (coalesce(b, latest) - a) / 1e6 AS silent_seconds
FROM gaps WHERE coalesce(b, latest) - a > 1800000000
UNION ALL SELECT DISTINCT service, NULL, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::DOUBLE FROM services WHERE service NOT IN (SELECT service FROM seen)"""

_FEED = """
obj AS (
  SELECT feed_offset, received_at, payload AS raw,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload
  FROM telemetry_feed
),
parsed AS (
  SELECT feed_offset, received_at, raw,
    TRY_CAST(json_extract_string(payload, '$.event_seq') AS BIGINT) AS event_seq,
    TRY_CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS "timestamp",
    json_extract_string(payload, '$.service') AS service,
    json_extract_string(payload, '$.event_type') AS event_type,
    TRY_CAST(json_extract_string(payload, '$.response_time_ms') AS DOUBLE) AS response_time_ms,
    TRY_CAST(json_extract_string(payload, '$.cpu_usage') AS DOUBLE) AS cpu_usage,
    TRY_CAST(json_extract_string(payload, '$.memory_usage') AS DOUBLE) AS memory_usage,
    TRY_CAST(json_extract_string(payload, '$.status_code') AS INTEGER) AS status_code,
    json_extract_string(payload, '$.log_level') AS log_level,
    payload IS NULL AS not_object
  FROM obj
),""" + _ERRORS.format(source="parsed")

INGEST_TELEMETRY_FEED_SQL = "WITH " + _FEED + """
SELECT feed_offset, event_seq,
       len(list_sort(list_distinct(list_concat(errors, CASE WHEN not_object OR "timestamp" IS NULL THEN ['unparsable'] ELSE [] END)))) = 0 AS accepted,
       list_sort(list_distinct(list_concat(errors, CASE WHEN not_object OR "timestamp" IS NULL THEN ['unparsable'] ELSE [] END))) AS errors
FROM errs"""

OUTAGE_SESSIONS_SQL = "WITH " + _FEED + "," + _MANIFEST + f""",
failures AS (
  SELECT service, epoch_us("timestamp") AS t FROM errs
  WHERE len(errors) = 0 AND NOT not_object AND abs(epoch_us("timestamp") - epoch_us(received_at)) <= {_LATENESS_US} AND status_code >= 500
  QUALIFY row_number() OVER (PARTITION BY coalesce(event_seq, -1 - feed_offset) ORDER BY received_at) = 1
),
marked AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY service ORDER BY t) > 60000000, true)::INTEGER AS first FROM failures),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY service ORDER BY t) AS outage FROM marked),
outages AS (SELECT service, min(t) AS a, max(t) AS b, count(*)::BIGINT AS failures FROM numbered GROUP BY service, outage)
SELECT service, make_timestamp(a) AS outage_start, make_timestamp(b) AS outage_end, failures,
       (SELECT count(DISTINCT incident_id) FROM manifest m WHERE m.service = o.service AND epoch_us(start_time) <= b AND epoch_us(end_time) > a)::BIGINT AS incidents
FROM outages o"""
