"""Reference SQL (DuckDB dialect) for the jobs over saved detector runs.

These are brute-force statements of what each job returns: thresholds try
every candidate against every validation row, and the signed-rank p-value
enumerates every subset of ranks. The test suite compares them with the
Spark jobs on small tables.
"""

_PROBABILITIES = "[" + ", ".join(repr(0.01 + i * (0.98 / 198)) for i in range(198)) + ", 0.99]"

_KEPT = """
kept AS (
  SELECT * FROM experiment_runs WHERE status = 'succeeded'
  QUALIFY row_number() OVER (PARTITION BY study_id, representation, window_seconds, seed, model
                             ORDER BY started_at DESC NULLS LAST, run_id DESC) = 1
),
rows AS (
  SELECT DISTINCT run_id, split, window_start, window_end, service, incident_id, anomaly_type, anomaly_label, anomaly_score
  FROM detector_scores
  WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score) AND run_id IN (SELECT run_id FROM kept)
)"""

_CANDIDATES = _KEPT + f""",
cand AS (
  SELECT DISTINCT run_id, unnest(quantile_cont(anomaly_score, {_PROBABILITIES})) AS threshold
  FROM rows WHERE split = 'validation' GROUP BY run_id
)"""

_THRESHOLDS = _CANDIDATES + """,
tried AS (
  SELECT c.run_id, c.threshold,
         count_if(r.anomaly_score >= c.threshold AND r.anomaly_label = 1) AS tp,
         count_if(r.anomaly_score >= c.threshold AND r.anomaly_label <> 1) AS fp,
         count_if(r.anomaly_score < c.threshold AND r.anomaly_label = 1) AS fn
  FROM cand c JOIN rows r ON r.run_id = c.run_id AND r.split = 'validation'
  GROUP BY c.run_id, c.threshold
),
best AS (
  SELECT run_id, threshold,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS validation_f1
  FROM tried
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY validation_f1 DESC, threshold ASC) = 1
),
thr AS (
  SELECT k.run_id, coalesce(b.threshold, 0.5) AS threshold, coalesce(b.validation_f1, 0.0) AS validation_f1
  FROM kept k LEFT JOIN best b USING (run_id)
),
pred AS (
  SELECT r.run_id, r.window_start, r.window_end, r.service, r.incident_id, r.anomaly_type, r.anomaly_label,
         k.model, r.anomaly_score, (r.anomaly_score >= t.threshold)::INTEGER AS prediction, t.threshold
  FROM rows r JOIN thr t USING (run_id) JOIN kept k USING (run_id)
  WHERE r.split = 'test'
)"""

_METRICS = _THRESHOLDS + """,
cls AS (
  SELECT t.run_id, t.threshold,
         count(p.run_id)::BIGINT AS test_windows,
         count_if(p.anomaly_label = 1)::BIGINT AS anomalous_windows,
         count_if(p.prediction = 0 AND p.anomaly_label <> 1)::BIGINT AS true_negatives,
         count_if(p.prediction = 1 AND p.anomaly_label <> 1)::BIGINT AS false_positives,
         count_if(p.prediction = 0 AND p.anomaly_label = 1)::BIGINT AS false_negatives,
         count_if(p.prediction = 1 AND p.anomaly_label = 1)::BIGINT AS true_positives
  FROM thr t LEFT JOIN pred p USING (run_id)
  GROUP BY t.run_id, t.threshold
),
cls2 AS (
  SELECT *,
    CASE WHEN true_positives + false_positives = 0 THEN 0.0 ELSE true_positives::DOUBLE / (true_positives + false_positives) END AS precision,
    CASE WHEN true_positives + false_negatives = 0 THEN 0.0 ELSE true_positives::DOUBLE / (true_positives + false_negatives) END AS recall,
    CASE WHEN 2 * true_positives + false_positives + false_negatives = 0 THEN 0.0
         ELSE 2.0 * true_positives / (2 * true_positives + false_positives + false_negatives) END AS f1,
    CASE WHEN false_positives + true_negatives = 0 THEN 0.0 ELSE false_positives::DOUBLE / (false_positives + true_negatives) END AS false_positive_rate
  FROM cls
),
sc AS (
  SELECT run_id, anomaly_score, count_if(anomaly_label = 1) AS pos, count_if(anomaly_label <> 1) AS neg
  FROM rows WHERE split = 'test' GROUP BY run_id, anomaly_score
),
cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
  FROM sc WINDOW w AS (PARTITION BY run_id ORDER BY anomaly_score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ap AS (
  SELECT k.run_id,
         CASE WHEN sum(c.pos) > 0 AND sum(c.neg) > 0 THEN sum(c.pos * c.tp / (c.tp + c.fp)) / sum(c.pos) ELSE 0.0 END AS pr_auc
  FROM kept k LEFT JOIN cum c USING (run_id) GROUP BY k.run_id
),
det AS (
  SELECT run_id, incident_id, min(window_start) AS first_window_start, bool_or(prediction = 1) AS detected,
         (epoch_us(min(window_end) FILTER (WHERE prediction = 1)) - epoch_us(min(window_start)))::DOUBLE / 1e6 AS delay_seconds
  FROM pred WHERE incident_id IS NOT NULL GROUP BY run_id, incident_id
),
im AS (
  SELECT k.run_id, count(d.incident_id)::BIGINT AS incident_count, count_if(d.detected)::BIGINT AS detected_incidents,
         CASE WHEN count(d.incident_id) = 0 THEN 0.0 ELSE count_if(d.detected)::DOUBLE / count(d.incident_id) END AS incident_recall,
         avg(d.delay_seconds) AS mean_detection_delay_seconds
  FROM kept k LEFT JOIN det d USING (run_id) GROUP BY k.run_id
),
ev AS (
  SELECT c.run_id, c.threshold, c.test_windows, c.anomalous_windows, c.true_negatives, c.false_positives, c.false_negatives,
         c.true_positives, c.precision, c.recall, c.f1, c.false_positive_rate, a.pr_auc, i.incident_count, i.detected_incidents,
         i.incident_recall, i.mean_detection_delay_seconds
  FROM cls2 c JOIN ap a USING (run_id) JOIN im i USING (run_id)
),
metrics AS (
  SELECT k.run_id, k.study_id, k.representation, k.window_seconds, k.seed, k.model, ev.* EXCLUDE (run_id)
  FROM kept k JOIN ev USING (run_id)
)"""

_SUMMARY_AGGS = """
  count(*)::BIGINT AS runs,
  avg(precision) AS precision_mean, stddev_samp(precision) AS precision_std,
  avg(recall) AS recall_mean, stddev_samp(recall) AS recall_std,
  avg(f1) AS f1_mean, stddev_samp(f1) AS f1_std,
  avg(false_positive_rate) AS fpr_mean, stddev_samp(false_positive_rate) AS fpr_std,
  avg(pr_auc) AS pr_auc_mean, stddev_samp(pr_auc) AS pr_auc_std,
  avg(incident_recall) AS incident_recall_mean, avg(mean_detection_delay_seconds) AS detection_delay_mean"""

_SUMMARIES = _METRICS + f""",
wsum AS (SELECT study_id, window_seconds, model, {_SUMMARY_AGGS} FROM metrics WHERE representation = 'service_window' GROUP BY ALL),
esum AS (SELECT study_id, representation, model, {_SUMMARY_AGGS} FROM metrics WHERE representation = 'individual_event' GROUP BY ALL)"""

_PAIRS = _METRICS + """,
firsts AS (
  SELECT c.comparison, m.study_id, m.seed, m.f1 AS first_f1 FROM comparisons c JOIN metrics m
    ON m.representation = c.first_representation AND m.window_seconds IS NOT DISTINCT FROM c.first_window_seconds AND m.model = c.first_model
),
seconds AS (
  SELECT c.comparison, m.study_id, m.seed, m.f1 AS second_f1 FROM comparisons c JOIN metrics m
    ON m.representation = c.second_representation AND m.window_seconds IS NOT DISTINCT FROM c.second_window_seconds AND m.model = c.second_model
),
pairs AS (
  SELECT coalesce(f.comparison, s.comparison) AS comparison, coalesce(f.study_id, s.study_id) AS study_id,
         coalesce(f.seed, s.seed) AS seed, f.first_f1, s.second_f1, f.first_f1 - s.second_f1 AS difference
  FROM firsts f FULL OUTER JOIN seconds s USING (comparison, study_id, seed)
),
both_sides AS (SELECT * FROM pairs WHERE first_f1 IS NOT NULL AND second_f1 IS NOT NULL),
pdiff AS (
  SELECT comparison, study_id, count(*)::BIGINT AS pairs, avg(first_f1) AS first_mean, avg(second_f1) AS second_mean,
         avg(difference) AS mean_paired_difference, median(difference) AS median_paired_difference
  FROM both_sides GROUP BY ALL
),
nz AS (
  SELECT comparison, study_id, difference AS d,
         rank() OVER (PARTITION BY comparison, study_id ORDER BY abs(difference))
           + (count(*) OVER (PARTITION BY comparison, study_id, abs(difference)) - 1) / 2.0 AS r
  FROM both_sides WHERE difference <> 0
),
w AS (
  SELECT comparison, study_id, count(*) AS m,
         least(sum(CASE WHEN d > 0 THEN r ELSE 0 END), sum(CASE WHEN d < 0 THEN r ELSE 0 END)) AS w
  FROM nz GROUP BY ALL
),
masks AS (
  SELECT w.comparison, w.study_id, w.m, w.w,
         list_sum(list_transform(range(w.m), lambda k: CASE WHEN (mask.range >> k) & 1 = 1 THEN k + 1 ELSE 0 END)) AS t
  FROM w, range(0, 1 << 20) AS mask WHERE mask.range < (1 << w.m)
),
pw AS (
  SELECT comparison, study_id, any_value(w) AS w,
         least(1.0, 2.0 * count_if(t <= ceil(w)) / count(*)) AS p
  FROM masks GROUP BY ALL
),
srt AS (
  SELECT b.comparison, b.study_id,
         CASE WHEN max(abs(b.difference)) <= 1e-8 THEN 0.0 ELSE any_value(pw.w) END AS wilcoxon_statistic,
         CASE WHEN max(abs(b.difference)) <= 1e-8 THEN 1.0 ELSE any_value(pw.p) END AS p_value_two_sided
  FROM both_sides b LEFT JOIN pw USING (comparison, study_id) GROUP BY ALL
)"""

THRESHOLD_CANDIDATES_SQL = "WITH " + _CANDIDATES + " SELECT run_id, threshold FROM cand"

SELECT_THRESHOLD_SQL = "WITH " + _THRESHOLDS + " SELECT run_id, threshold, validation_f1 FROM thr"

APPLY_THRESHOLD_SQL = "WITH " + _THRESHOLDS + """
SELECT run_id, window_start, window_end, service, incident_id, anomaly_type, anomaly_label, model, anomaly_score, prediction FROM pred"""

CLASSIFICATION_METRICS_SQL = "WITH " + _METRICS + " SELECT * FROM cls2"

AVERAGE_PRECISION_SQL = "WITH " + _METRICS + " SELECT run_id, pr_auc FROM ap"

INCIDENT_DETECTIONS_SQL = "WITH " + _METRICS + " SELECT * FROM det"

INCIDENT_METRICS_SQL = "WITH " + _METRICS + " SELECT * FROM im"

EVALUATE_RUNS_SQL = "WITH " + _METRICS + " SELECT * FROM ev"

REFRESH_STUDY_METRICS_SQL = "WITH " + _METRICS + " SELECT * FROM metrics"

ALERT_KPIS_SQL = "WITH " + _METRICS + """
SELECT k.run_id, count(p.run_id)::BIGINT AS completed_windows, count_if(p.prediction = 1)::BIGINT AS alerts,
       count(DISTINCT p.incident_id) FILTER (WHERE p.prediction = 1)::BIGINT AS incidents_alerted,
       count_if(p.anomaly_label = 1)::BIGINT AS anomalous_windows
FROM kept k LEFT JOIN pred p USING (run_id) GROUP BY k.run_id"""

SERVICE_TIER_ALERTS_SQL = "WITH " + _THRESHOLDS + """,
cat AS (
  SELECT service, min(tier) AS tier, min(owner_team) AS owner_team
  FROM services WHERE service IS NOT NULL GROUP BY service
),
placed AS (
  SELECT p.*, c.tier, c.owner_team, c.service IS NOT NULL AS catalogued
  FROM pred p LEFT JOIN cat c ON p.service = c.service
)
SELECT run_id, tier, owner_team, catalogued, count(DISTINCT service)::BIGINT AS services,
       count(*)::BIGINT AS completed_windows, count_if(prediction = 1)::BIGINT AS alerts,
       count_if(anomaly_label = 1)::BIGINT AS anomalous_windows,
       count(DISTINCT incident_id) FILTER (WHERE prediction = 1)::BIGINT AS incidents_alerted
FROM placed GROUP BY run_id, tier, owner_team, catalogued"""

TIER_INCIDENT_RECALL_SQL = "WITH " + _THRESHOLDS + """,
inc AS (
  SELECT run_id, incident_id, min(service) AS service, bool_or(prediction = 1) AS detected,
         (epoch_us(min(window_end) FILTER (WHERE prediction = 1)) - epoch_us(min(window_start)))::DOUBLE / 1e6 AS delay_seconds
  FROM pred WHERE incident_id IS NOT NULL GROUP BY run_id, incident_id
),
cat AS (SELECT service, min(tier) AS tier FROM services WHERE service IS NOT NULL GROUP BY service)
SELECT i.run_id, c.tier, c.service IS NOT NULL AS catalogued, count(*)::BIGINT AS incident_count,
       count_if(i.detected)::BIGINT AS detected_incidents, count_if(i.detected)::DOUBLE / count(*) AS incident_recall,
       avg(i.delay_seconds) AS mean_detection_delay_seconds
FROM inc i LEFT JOIN cat c ON i.service = c.service
GROUP BY i.run_id, c.tier, c.service IS NOT NULL"""

PUBLIC_ALERTS_SQL = "WITH " + _THRESHOLDS + """
SELECT run_id, window_start, window_end, service, model, anomaly_score, threshold, prediction,
       CASE WHEN prediction = 1 THEN 'ANOMALOUS' ELSE 'NORMAL' END AS label
FROM pred"""

ALERT_FEED_SQL = "WITH " + _THRESHOLDS + """
SELECT window_start, window_end, service, model, anomaly_score, threshold, prediction,
       CASE WHEN prediction = 1 THEN 'ANOMALOUS' ELSE 'NORMAL' END AS label
FROM pred WHERE run_id = (SELECT min(run_id) FROM kept)
ORDER BY window_end DESC, service ASC"""

STACK_RUNS_SQL = """
SELECT s.run_id, r.study_id, r.representation, r.window_seconds, r.seed, r.model, r.status, s.split, s.window_start, s.service, s.anomaly_score
FROM detector_scores s LEFT JOIN experiment_runs r USING (run_id)"""

READ_SAVED_RESULTS_SQL = STACK_RUNS_SQL

WINDOW_STUDY_SUMMARY_SQL = "WITH " + _SUMMARIES + " SELECT * FROM wsum"

EVENT_STUDY_SUMMARY_SQL = "WITH " + _SUMMARIES + " SELECT * FROM esum"

RECALL_BY_TYPE_SQL = "WITH " + _METRICS + """
SELECT p.run_id, k.study_id, k.window_seconds, k.seed, k.model, p.anomaly_type,
       count(*)::BIGINT AS anomalous_windows, count_if(p.prediction = 1)::BIGINT AS detected_windows,
       count_if(p.prediction = 1)::DOUBLE / count(*) AS recall
FROM pred p JOIN kept k USING (run_id)
WHERE k.representation = 'service_window' AND p.anomaly_label = 1
GROUP BY p.run_id, k.study_id, k.window_seconds, k.seed, k.model, p.anomaly_type"""

RECALL_BY_TYPE_SUMMARY_SQL = "WITH per_type AS (" + RECALL_BY_TYPE_SQL + """)
SELECT study_id, window_seconds, model, anomaly_type, count(*)::BIGINT AS runs_present,
       sum(anomalous_windows)::BIGINT AS anomalous_windows, sum(detected_windows)::BIGINT AS detected_windows,
       avg(recall) AS recall_mean, stddev_samp(recall) AS recall_std
FROM per_type GROUP BY ALL"""

METRIC_BY_WINDOW_SQL = "WITH " + _METRICS + """
SELECT study_id, model, seed,
       max(f1) FILTER (WHERE window_seconds = 15) AS f1_15,
       max(f1) FILTER (WHERE window_seconds = 30) AS f1_30,
       max(f1) FILTER (WHERE window_seconds = 60) AS f1_60
FROM metrics WHERE representation = 'service_window' AND window_seconds IN (15, 30, 60)
GROUP BY ALL"""

BEST_CONFIGURATION_SQL = "WITH " + _SUMMARIES + """
SELECT study_id, window_seconds, model, f1_mean FROM wsum
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY f1_mean DESC NULLS LAST, window_seconds ASC, model ASC) = 1"""

DELAY_TRADEOFF_SQL = "WITH " + _SUMMARIES + """
SELECT study_id, window_seconds, f1_mean, detection_delay_mean FROM wsum WHERE model = 'random_forest'"""

REPRESENTATION_COMPARISON_SQL = "WITH " + _SUMMARIES + """
SELECT study_id, model, 'Individual events' AS representation_label, f1_mean, f1_std FROM esum
UNION ALL
SELECT study_id, model, printf('%d s windows', window_seconds) AS representation_label, f1_mean, f1_std FROM wsum"""

_DISPLAY = "CASE model WHEN 'random_forest' THEN 'Random Forest' WHEN 'isolation_forest' THEN 'Isolation Forest' ELSE model END"

REPORT_TABLES_SQL = "WITH " + _SUMMARIES + f"""
SELECT study_id, printf('%d s windows', window_seconds) AS configuration, {_DISPLAY} AS model_name, NULL::BIGINT AS runs,
       * EXCLUDE (study_id, window_seconds, model, runs) FROM wsum
UNION ALL
SELECT study_id, 'Individual events' AS configuration, {_DISPLAY} AS model_name, runs,
       * EXCLUDE (study_id, representation, model, runs) FROM esum"""

PAIR_RUNS_SQL = "WITH " + _PAIRS + " SELECT * FROM pairs"

PAIRED_DIFFERENCES_SQL = "WITH " + _PAIRS + " SELECT * FROM pdiff"

SIGNED_RANK_TEST_SQL = "WITH " + _PAIRS + " SELECT * FROM srt"

COMPARISON_SUITE_SQL = "WITH " + _PAIRS + """,
um AS (SELECT comparison, study_id, count_if(first_f1 IS NULL OR second_f1 IS NULL)::BIGINT AS unmatched_seeds FROM pairs GROUP BY ALL)
SELECT d.comparison, d.study_id, d.pairs, u.unmatched_seeds, d.first_mean, d.second_mean, d.mean_paired_difference,
       d.median_paired_difference, s.wilcoxon_statistic, s.p_value_two_sided
FROM pdiff d JOIN um u USING (comparison, study_id) JOIN srt s USING (comparison, study_id)"""

SCAN_STUDY_SQL = "WITH " + _METRICS + """
SELECT representation, window_seconds, seed, model, study_id, f1, incident_recall FROM metrics"""

VALIDATE_RUN_CONFIGS_SQL = """
WITH cfg AS (
  SELECT run_id,
         TRY_CAST(json_extract_string(config_json, '$.duration_seconds') AS DOUBLE) AS duration,
         TRY_CAST(json_extract_string(config_json, '$.tick_seconds') AS DOUBLE) AS tick,
         TRY_CAST(json_extract_string(config_json, '$.window_seconds') AS DOUBLE) AS win,
         TRY_CAST(json_extract_string(config_json, '$.train_fraction') AS DOUBLE) AS f,
         TRY_CAST(json_extract_string(config_json, '$.validation_fraction') AS DOUBLE) AS v
  FROM experiment_runs
),
e AS (
  SELECT run_id, list_sort(list_distinct(list_filter([
    CASE WHEN duration <= 0 OR tick <= 0 THEN 'durations' END,
    CASE WHEN tick > 0 AND duration - tick * floor(duration / tick) <> 0 THEN 'duration_tick' END,
    CASE WHEN tick > 0 AND win - tick * floor(win / tick) <> 0 THEN 'window_tick' END,
    CASE WHEN NOT (f > 0 AND f < 1) THEN 'train_fraction' END,
    CASE WHEN NOT (v > 0 AND v < 1) THEN 'validation_fraction' END,
    CASE WHEN f + v >= 1 THEN 'test_partition' END,
    CASE WHEN duration IS NULL OR tick IS NULL OR win IS NULL OR f IS NULL OR v IS NULL THEN 'unparsable' END
  ], lambda x: x IS NOT NULL))) AS errors
  FROM cfg
)
SELECT run_id, len(errors) = 0 AS valid, errors FROM e"""

ALERT_EPISODES_SQL = "WITH " + _THRESHOLDS + """,
marked AS (
  SELECT *, coalesce(window_start > max(window_end) OVER (PARTITION BY run_id, service ORDER BY window_start
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 300 SECOND, TRUE) AS apart
  FROM pred WHERE prediction = 1
),
numbered AS (SELECT *, sum(apart::INTEGER) OVER (PARTITION BY run_id, service ORDER BY window_start) AS episode FROM marked)
SELECT run_id, service, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS alerts,
       max(anomaly_score) AS peak_score, count(DISTINCT incident_id) AS incidents
FROM numbered GROUP BY run_id, service, episode"""
