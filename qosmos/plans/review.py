"""Jobs that judge forecasts, service levels and migrations by past telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qosmos.operators import review
from qosmos.sources.tables import read_table


def proactive_decision_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Were the migrations that published forecasts called for right?"""
    return review.decision_review(*(read_table(spark, tables_dir, t) for t in ("forecast_output", "telemetry", "sites")))


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do published forecasts beat repeating the last latency seen?"""
    return review.forecast_skill(read_table(spark, tables_dir, "forecast_output"), read_table(spark, tables_dir, "telemetry"))


def latency_incidents(spark: SparkSession, tables_dir: str, limit: float = 0.1) -> DataFrame:
    """When did a cluster's latency stay above the service limit, and how bad was it?"""
    return review.latency_incidents(read_table(spark, tables_dir, "telemetry"), limit)


def migration_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Would following the migration rule have lowered the latency, from each worker site on?"""
    return review.migration_replay(read_table(spark, tables_dir, "telemetry"), read_table(spark, tables_dir, "sites"))


# Reference SQL (DuckDB dialect) over the tables as views, used to test the jobs above.

_RULE = "coalesce(CASE {site} WHEN 'edge' THEN {qos} > 0.2 WHEN 'cloud' THEN {qos} < 0.045 ELSE false END, false)"
_LATENCY = "pipelines_status_realtime_pipeline_latency"
# NaN with a sign counts as NaN too, which isnan() misses.
_IS_NUMBER = f"CAST({{}}{_LATENCY} AS VARCHAR) NOT ILIKE '%nan'"

PROACTIVE_DECISION_REVIEW_SQL = f"""
WITH f AS (
  SELECT source_file, cluster, min(timestamp) AS from_ts, max(timestamp) AS to_ts, avg({_LATENCY}) AS forecast_qos
  FROM forecast_output WHERE cluster IS NOT NULL AND {_IS_NUMBER.format('')} GROUP BY ALL
), o AS (
  SELECT f.source_file, f.cluster, avg(t.{_LATENCY}) AS observed_qos
  FROM f JOIN telemetry t ON t.cluster = f.cluster AND epoch(t.timestamp) BETWEEN from_ts AND to_ts
  WHERE {_IS_NUMBER.format('t.')} GROUP BY ALL
)
SELECT source_file, f.cluster, from_ts, to_ts, site_type, forecast_qos, observed_qos,
  {_RULE.format(site='site_type', qos='forecast_qos')} AS forecast_migrate,
  CASE WHEN observed_qos IS NOT NULL THEN {_RULE.format(site='site_type', qos='observed_qos')} END AS observed_migrate
FROM f LEFT JOIN o USING (source_file, cluster) LEFT JOIN sites ON site_id = f.cluster
"""

FORECAST_SKILL_SQL = f"""
WITH o AS (
  SELECT cluster, epoch(timestamp)::BIGINT AS ts, avg({_LATENCY}) AS latency FROM telemetry
  WHERE cluster IS NOT NULL AND {_IS_NUMBER.format('')} GROUP BY ALL
), f AS (
  SELECT *, dense_rank() OVER (PARTITION BY source_file, cluster ORDER BY timestamp)::INTEGER AS step,
    min(timestamp) OVER (PARTITION BY source_file, cluster) AS first_ts
  FROM forecast_output WHERE cluster IS NOT NULL
), p AS (
  SELECT f.cluster, step, {_LATENCY} AS forecast, t.latency AS truth, s.latency AS seen
  FROM (SELECT * FROM f WHERE {_IS_NUMBER.format('')}) f JOIN o t ON t.cluster = f.cluster AND t.ts = f.timestamp
  ASOF JOIN o s ON s.cluster = f.cluster AND f.first_ts > s.ts
)
SELECT cluster, step, count(*) AS pairs, avg((forecast - truth) ** 2) AS mse, avg((seen - truth) ** 2) AS seen_mse,
  CASE WHEN avg((seen - truth) ** 2) <> 0 THEN avg((forecast - truth) ** 2) / avg((seen - truth) ** 2) END AS ratio
FROM p GROUP BY ALL
"""

LATENCY_INCIDENTS_SQL = f"""
WITH r AS (
  SELECT coalesce(cluster, 'no_cluster') AS cluster, timestamp, {_LATENCY} AS latency, time_bucket(INTERVAL 5 MINUTE, timestamp) AS w
  FROM telemetry WHERE {_IS_NUMBER.format('')}
), bad AS (
  SELECT cluster, w, w - row_number() OVER (PARTITION BY cluster ORDER BY w) * INTERVAL 5 MINUTE AS run
  FROM (SELECT cluster, w FROM r GROUP BY ALL HAVING avg(latency) > 0.1)
)
SELECT cluster, min(w) AS start_ts, max(w) + INTERVAL 5 MINUTE AS end_ts, count(DISTINCT w) AS windows, count(*) AS rows,
  avg(latency) AS mean_latency, max(latency) AS peak_latency, arg_max(timestamp, (latency, -epoch_us(timestamp))) AS peak_ts
FROM bad JOIN r USING (cluster, w) GROUP BY cluster, run
"""

MIGRATION_REPLAY_SQL = f"""
WITH RECURSIVE worker AS (
  SELECT site_id, site_type, row_number() OVER (ORDER BY position) - 1 AS k, count(*) OVER () AS n
  FROM sites WHERE starts_with(description, 'Worker cluster')
), plan AS (SELECT a.site_id, a.site_type, b.site_id AS next FROM worker a JOIN worker b ON b.k = (a.k + 1) % a.n),
q AS (
  SELECT site_id, site_type, next, epoch(time_bucket(INTERVAL 5 MINUTE, timestamp))::BIGINT // 300 AS w, avg({_LATENCY}) AS qos
  FROM telemetry JOIN plan ON site_id = cluster WHERE {_IS_NUMBER.format('')} GROUP BY ALL
), times AS (SELECT w, row_number() OVER (ORDER BY w) AS i FROM (SELECT DISTINCT w FROM q)),
walk(start_site, i, site, moves, windows, total) AS (
  SELECT site_id, 0::BIGINT, site_id, 0::BIGINT, 0::BIGINT, 0.0::DOUBLE FROM plan
  UNION ALL
  SELECT start_site, walk.i + 1, CASE WHEN m THEN q.next ELSE site END, moves + m::INT, windows + (q.qos IS NOT NULL)::INT, total + coalesce(q.qos, 0)
  FROM walk JOIN times t ON t.i = walk.i + 1 LEFT JOIN q ON q.site_id = site AND q.w = t.w,
  LATERAL (SELECT {_RULE.format(site='q.site_type', qos='q.qos')} AS m)
), stay AS (SELECT site_id, count(*) AS n, avg(qos) AS qos FROM q GROUP BY ALL)
SELECT start_site, moves, site AS end_site, windows, CASE WHEN windows > 0 THEN total / windows END AS qos,
  coalesce(stay.n, 0) AS stay_windows, stay.qos AS stay_qos
FROM walk LEFT JOIN stay ON stay.site_id = start_site WHERE i = (SELECT count(*) FROM times)
"""
