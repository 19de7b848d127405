"""Jobs over raw metric samples: selection, grid alignment, rates and the five telemetry queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qosmos.operators import metrics as mx
from qosmos.sources.tables import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def metric_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.metric_select(_samples(spark, tables_dir), labels=mx.STATUS_LABELS)


def metric_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.metric_align(_samples(spark, tables_dir))


def metric_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.metric_rate(_samples(spark, tables_dir))


def query_status_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.query_status_metrics(_samples(spark, tables_dir))


def query_node_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.query_node_cpu(_samples(spark, tables_dir))


def query_node_mem(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.query_node_mem(_samples(spark, tables_dir))


def query_server_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.query_server_cpu(_samples(spark, tables_dir))


def query_server_mem(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.query_server_mem(_samples(spark, tables_dir))


def metric_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All metrics, one column each (mean over series), per instant and cluster."""
    samples = _samples(spark, tables_dir)
    names = [r["name"] for r in samples.select("name").distinct().orderBy("name").collect()]
    return mx.metric_pivot(mx.metric_align(samples), names, ("ts", "cluster"))


def telemetry_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.telemetry_export(_samples(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables as views, used to test the jobs above.

_CLEAN = """
s AS (
  SELECT name, list_sort(map_entries(labels)) AS lk, ts, any_value(labels) AS labels, max(value) AS value
  FROM metric_samples WHERE NOT (isnan(value) OR CAST(value AS VARCHAR) ILIKE '%nan') {where}
  GROUP BY name, lk, ts
),
grid AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-09 00:00:00+00',
                                       INTERVAL 30 SECOND)) AS t)
"""

_ALIGN = """
, j AS (
  SELECT g.t AS ts, s.name, s.lk, s.labels, s.value, s.ts AS sts
  FROM grid g JOIN s ON g.t >= s.ts AND g.t < s.ts + INTERVAL 300 SECOND
),
a AS (
  SELECT ts, name, arg_max(labels, sts) AS labels, arg_max(value, sts) AS value, max(sts) AS sts
  FROM j GROUP BY ts, name, lk
)
"""

_RATE = """
, j AS (SELECT g.t, s.* FROM grid g JOIN s ON s.ts > g.t - INTERVAL 60 SECOND AND s.ts <= g.t),
l AS (SELECT *, lag(value) OVER (PARTITION BY name, lk, t ORDER BY ts) AS pv FROM j),
r AS (
  SELECT t AS ts, name, any_value(labels) AS labels,
    CASE WHEN count(*) >= 2 THEN sum(CASE WHEN pv IS NULL THEN 0 WHEN value >= pv THEN value - pv ELSE value END)
         / ((epoch_us(max(l.ts)) - epoch_us(min(l.ts))) / 1000000.0) END AS rate
  FROM l GROUP BY t, name, lk
)
"""

METRIC_SELECT_SQL = """
SELECT ts, name, labels, value FROM metric_samples
WHERE ts BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-09 00:00:00+00'
  AND regexp_full_match(name, 'pipelines_status_.*') AND coalesce(labels['pipeline_state'] = 'RUNNING', false)
"""

METRIC_ALIGN_SQL = "WITH " + _CLEAN.format(where="") + _ALIGN + """
SELECT ts, name, labels, value FROM a WHERE sts > ts - INTERVAL 300 SECOND
"""

METRIC_RATE_SQL = "WITH " + _CLEAN.format(where="AND ends_with(name, '_total')") + _RATE + \
    "SELECT ts, name, labels, rate FROM r"

QUERY_STATUS_METRICS_SQL = "WITH " + _CLEAN.format(
    where="AND regexp_full_match(name, 'pipelines_status_.*') AND coalesce(labels['pipeline_state'] = 'RUNNING', false)"
) + _ALIGN + """
SELECT ts, name, labels['cluster'] AS cluster, labels['pipeline_id'] AS pipeline_id, labels, value
FROM a WHERE sts > ts - INTERVAL 300 SECOND
"""

QUERY_NODE_CPU_SQL = "WITH " + _CLEAN.format(
    where="AND name = 'node_cpu_seconds_total' AND coalesce(labels['mode'] = 'user', false)") + _RATE + """
SELECT ts, labels['cluster'] AS cluster, sum(rate) AS node_cpu_usage FROM r WHERE rate IS NOT NULL GROUP BY 1, 2
"""

QUERY_SERVER_CPU_SQL = "WITH " + _CLEAN.format(
    where="AND name = 'container_cpu_usage_seconds_total' AND coalesce(labels['container'] = "
          "'dlstreamer-pipeline-server', false) AND coalesce(labels['service'] = 'monitoring-prometheus-kubelet', false)"
) + _RATE + """
SELECT ts, labels['cluster'] AS cluster, avg(rate) AS pipelines_server_cpu_usage FROM r WHERE rate IS NOT NULL
GROUP BY 1, 2
"""

QUERY_SERVER_MEM_SQL = "WITH " + _CLEAN.format(
    where="AND name = 'container_memory_working_set_bytes' AND coalesce(labels['container'] = "
          "'dlstreamer-pipeline-server', false) AND coalesce(labels['service'] = 'monitoring-prometheus-kubelet', false)"
) + _ALIGN + """
SELECT ts, labels['cluster'] AS cluster, avg(value) AS pipelines_server_mem_usage
FROM a WHERE sts > ts - INTERVAL 300 SECOND GROUP BY 1, 2
"""

QUERY_NODE_MEM_SQL = "WITH " + _CLEAN.format(
    where="AND name IN ('node_memory_MemTotal_bytes', 'node_memory_MemFree_bytes', 'node_memory_Buffers_bytes', "
          "'node_memory_Cached_bytes', 'node_memory_SReclaimable_bytes')") + _ALIGN + """
, v AS (SELECT * FROM a WHERE sts > ts - INTERVAL 300 SECOND)
SELECT ts, any_value(labels) AS labels, any_value(labels)['cluster'] AS cluster,
  max(value) FILTER (WHERE name = 'node_memory_MemTotal_bytes') - max(value) FILTER (WHERE name = 'node_memory_MemFree_bytes')
  - max(value) FILTER (WHERE name = 'node_memory_Buffers_bytes') - max(value) FILTER (WHERE name = 'node_memory_Cached_bytes')
  - max(value) FILTER (WHERE name = 'node_memory_SReclaimable_bytes') AS node_mem_usage
FROM v GROUP BY ts, list_sort(map_entries(labels))
HAVING count(DISTINCT name) = 5
"""
