"""Jobs over the telemetry export table, the sites and the services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qosmos.operators import aggregate as agg
from qosmos.operators import clean, decide, series, windows
from qosmos.sources.sinks import delivered
from qosmos.sources.tables import output_dir, read_table


def _telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "telemetry")


def coerce_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.coerce_latency(_telemetry(spark, tables_dir))


def qos_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.qos_summary(_telemetry(spark, tables_dir))


def pipeline_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse indicators of cluster and pipeline for each pipeline row, numbered by the first 80 % of the covered time."""
    rows = _telemetry(spark, tables_dir).where("pipeline_id is not null").select("timestamp", "cluster", "pipeline_id")
    first, last = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    fit = F.unix_micros("timestamp") < F.unix_micros(F.lit(first)) + 0.8 * (F.unix_micros(F.lit(last)) - F.unix_micros(F.lit(first)))
    cols = ["cluster", "pipeline_id"]
    return windows.one_hot_sparse(rows, cols, windows.category_places(rows, cols, fit))


def dedup_ordered(spark: SparkSession, tables_dir: str, keep: str = "last") -> DataFrame:
    return clean.dedup_ordered(_telemetry(spark, tables_dir), keep=keep)


def _gated(rows: DataFrame, report: DataFrame, out_dir: str) -> DataFrame:
    """Writes the gate's report and the rows of the clusters that pass; returns the report."""
    report = delivered(report, f"{out_dir}/report")
    clean.drop_gated(rows, report).write.parquet(f"{out_dir}/rows")
    return report


def gate_nulls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """NULL counts per cluster; the rows of clusters without any go to ``rows`` in ``out_dir`` (a new folder by default)."""
    rows = _telemetry(spark, tables_dir)
    return _gated(rows, clean.gate_nulls_report(rows), out_dir or output_dir(spark, "gate-nulls"))


def gate_complete(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Length of each cluster's series; the rows of long enough ones go to ``rows`` in ``out_dir`` (a new folder by default)."""
    rows = _telemetry(spark, tables_dir)
    return _gated(rows, clean.gate_complete_report(rows), out_dir or output_dir(spark, "gate-complete"))


def interpolate_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.interpolate_forward(_telemetry(spark, tables_dir))


def interpolate_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.interpolate_fill(_telemetry(spark, tables_dir))


def frame_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.frame_rate(_telemetry(spark, tables_dir))


def qos_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.qos_rows(_telemetry(spark, tables_dir))


def aggregate_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.aggregate_cluster(_telemetry(spark, tables_dir))


def resample_mean(spark: SparkSession, tables_dir: str, width_s: float = 15.0) -> DataFrame:
    return agg.resample_mean(_telemetry(spark, tables_dir), width_s)


def split_chrono(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.split_chrono(agg.aggregate_cluster(_telemetry(spark, tables_dir)))


def chain_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.chain_series_plan(_telemetry(spark, tables_dir))


def rebase_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.rebase_sessions_plan(_telemetry(spark, tables_dir))


def _sites(spark, tables_dir):
    return read_table(spark, tables_dir, "sites")


def _services(spark, tables_dir):
    return read_table(spark, tables_dir, "services")


def join_placements(spark: SparkSession, tables_dir: str, app: str = decide.DEFAULT_APP) -> DataFrame:
    return decide.join_placements(_telemetry(spark, tables_dir), _sites(spark, tables_dir),
                                  _services(spark, tables_dir), app)


def migration_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    qos = agg.cluster_latency(_telemetry(spark, tables_dir), "avg")
    return decide.migration_rule(qos, _sites(spark, tables_dir))


def migration_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decide.migration_plan(_sites(spark, tables_dir))


def worst_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decide.worst_cluster(agg.cluster_latency(_telemetry(spark, tables_dir), "avg"))


def sla_breach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decide.sla_breach(decide.worst_cluster(agg.cluster_latency(_telemetry(spark, tables_dir), "avg")))


def reactive_migration(spark: SparkSession, tables_dir: str, agg_name: str = "avg",
                       app: str = decide.DEFAULT_APP, out_dir: str | None = None) -> DataFrame:
    """Which clusters should give up the app, and where it should go: the flagship decision.

    The decisions and their report are published in ``out_dir`` (a new folder by default).
    """
    decisions = decide.reactive_decision(_telemetry(spark, tables_dir), _sites(spark, tables_dir),
                                         _services(spark, tables_dir), agg_name, app)
    return publish_decisions(decisions, out_dir or output_dir(spark, "reactive-decisions"), app)


def publish_decisions(decisions: DataFrame, out_dir: str, app: str = decide.DEFAULT_APP) -> DataFrame:
    """Writes the decision table (Parquet) and a JSON report line per service (text); returns the stored table."""
    decisions = delivered(decisions, f"{out_dir}/decisions")
    report = decisions.select(
        F.to_json(F.struct(
            F.concat(F.lit(f"{app} - "), F.col("display_name")).alias("service"),
            "qos", "migrate", F.col("destination_site_id").alias("destination"),
        )).alias("value")
    )
    report.write.text(f"{out_dir}/report")
    return decisions


# Reference SQL (DuckDB dialect) over the tables as views, used to test the jobs above.

COERCE_LATENCY_SQL = """
SELECT coalesce(cluster, 'no_cluster') AS cluster, pipelines_status_realtime_pipeline_latency
FROM telemetry
WHERE pipelines_status_realtime_pipeline_latency IS NOT NULL
  AND NOT (isnan(pipelines_status_realtime_pipeline_latency) OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan')
"""

QOS_SUMMARY_SQL = """
SELECT coalesce(cluster, 'no_cluster') AS cluster,
       avg(pipelines_status_realtime_pipeline_latency) AS avg,
       max(pipelines_status_realtime_pipeline_latency) AS max,
       count(*) AS n
FROM telemetry
WHERE pipelines_status_realtime_pipeline_latency IS NOT NULL
  AND NOT (isnan(pipelines_status_realtime_pipeline_latency) OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan')
GROUP BY 1
"""

GATE_NULLS_SQL = """
WITH c AS (
  SELECT cluster,
    count_if(CASE WHEN (isnan(pipelines_status_avg_fps) OR CAST(pipelines_status_avg_fps AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_avg_fps END IS NULL) AS pipelines_status_avg_fps,
    count_if(CASE WHEN (isnan(pipelines_status_avg_pipeline_latency) OR CAST(pipelines_status_avg_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_avg_pipeline_latency END IS NULL) AS pipelines_status_avg_pipeline_latency,
    count_if(CASE WHEN (isnan(pipelines_status_count_pipeline_latency) OR CAST(pipelines_status_count_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_count_pipeline_latency END IS NULL) AS pipelines_status_count_pipeline_latency,
    count_if(CASE WHEN (isnan(pipelines_status_elapsed_time) OR CAST(pipelines_status_elapsed_time AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_elapsed_time END IS NULL) AS pipelines_status_elapsed_time,
    count_if(CASE WHEN (isnan(pipelines_status_frame_count) OR CAST(pipelines_status_frame_count AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_frame_count END IS NULL) AS pipelines_status_frame_count,
    count_if(CASE WHEN (isnan(pipelines_status_realtime_pipeline_latency) OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_realtime_pipeline_latency END IS NULL) AS pipelines_status_realtime_pipeline_latency,
    count_if(CASE WHEN (isnan(pipelines_status_sum_pipeline_latency) OR CAST(pipelines_status_sum_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_sum_pipeline_latency END IS NULL) AS pipelines_status_sum_pipeline_latency,
    count_if(CASE WHEN (isnan(pipelines_status_idelta_fps) OR CAST(pipelines_status_idelta_fps AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_idelta_fps END IS NULL) AS pipelines_status_idelta_fps
  FROM telemetry WHERE pipeline_id IS NOT NULL AND cluster IS NOT NULL GROUP BY cluster
), u AS (
  UNPIVOT c ON COLUMNS(* EXCLUDE (cluster)) INTO NAME "column" VALUE nulls
)
SELECT cluster, "column", nulls::BIGINT AS nulls, sum(nulls) OVER (PARTITION BY cluster) = 0 AS kept FROM u
"""

GATE_COMPLETE_SQL = """
SELECT cluster, count(DISTINCT "timestamp")::BIGINT AS rows,
       (epoch(max("timestamp")) - epoch(min("timestamp")))::BIGINT AS span_s,
       (epoch(max("timestamp")) - epoch(min("timestamp"))) >= 270 AND count(DISTINCT "timestamp") >= 10 AS kept
FROM telemetry WHERE cluster IS NOT NULL GROUP BY cluster
"""

AGGREGATE_CLUSTER_SQL = """
SELECT "timestamp", cluster,
  avg(CASE WHEN (isnan(pipelines_status_avg_fps) OR CAST(pipelines_status_avg_fps AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_avg_fps END) AS pipelines_status_avg_fps,
  avg(CASE WHEN (isnan(pipelines_status_avg_pipeline_latency) OR CAST(pipelines_status_avg_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_avg_pipeline_latency END) AS pipelines_status_avg_pipeline_latency,
  avg(CASE WHEN (isnan(node_cpu_usage) OR CAST(node_cpu_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE node_cpu_usage END) AS node_cpu_usage,
  avg(CASE WHEN (isnan(node_mem_usage) OR CAST(node_mem_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE node_mem_usage END) AS node_mem_usage,
  avg(CASE WHEN (isnan(pipelines_server_cpu_usage) OR CAST(pipelines_server_cpu_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_server_cpu_usage END) AS pipelines_server_cpu_usage,
  avg(CASE WHEN (isnan(pipelines_server_mem_usage) OR CAST(pipelines_server_mem_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_server_mem_usage END) AS pipelines_server_mem_usage,
  count(pipeline_id) AS number_pipelines,
  avg(CASE WHEN (isnan(pipelines_status_realtime_pipeline_latency) OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_realtime_pipeline_latency END) AS pipelines_status_realtime_pipeline_latency
FROM telemetry WHERE cluster IS NOT NULL GROUP BY "timestamp", cluster
"""

RESAMPLE_MEAN_SQL = """
SELECT to_timestamp(floor(epoch("timestamp") / 15) * 15) AS bucket_start, cluster,
  avg(CASE WHEN (isnan(node_cpu_usage) OR CAST(node_cpu_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE node_cpu_usage END) AS node_cpu_usage,
  avg(CASE WHEN (isnan(node_mem_usage) OR CAST(node_mem_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE node_mem_usage END) AS node_mem_usage,
  avg(CASE WHEN (isnan(pipelines_server_cpu_usage) OR CAST(pipelines_server_cpu_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_server_cpu_usage END) AS pipelines_server_cpu_usage,
  avg(CASE WHEN (isnan(pipelines_server_mem_usage) OR CAST(pipelines_server_mem_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_server_mem_usage END) AS pipelines_server_mem_usage,
  count(*) AS rows
FROM telemetry WHERE cluster IS NOT NULL GROUP BY 1, 2
"""

QOS_SCORE_SQL = """
WITH p AS (
  SELECT "timestamp", cluster, pipeline_id, source_file,
         CASE WHEN (isnan(pipelines_status_avg_fps) OR CAST(pipelines_status_avg_fps AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_avg_fps END AS f,
         CASE WHEN (isnan(pipelines_status_realtime_pipeline_latency) OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_realtime_pipeline_latency END AS l
  FROM telemetry WHERE pipeline_id IS NOT NULL
)
SELECT "timestamp", cluster, pipeline_id, source_file,
  CASE WHEN f IS NULL OR l IS NULL THEN NULL
       WHEN f < 20 OR f > 30 OR l < 0.001 OR l > 0.2 THEN 0.0
       ELSE 0.5 * least(greatest((f - 20) / 10, 0), 1) + 0.5 * (1 - least(greatest((l - 0.001) / 0.199, 0), 1))
  END AS "QoS"
FROM p
"""

PLACEMENT_CTES = """
q AS (
  SELECT coalesce(cluster, 'no_cluster') AS cluster, avg(pipelines_status_realtime_pipeline_latency) AS qos
  FROM telemetry
  WHERE pipelines_status_realtime_pipeline_latency IS NOT NULL
    AND NOT (isnan(pipelines_status_realtime_pipeline_latency) OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan')
  GROUP BY 1
),
ws AS (SELECT * FROM sites WHERE starts_with(description, 'Worker cluster')),
svc AS (
  SELECT site_id, service_id FROM (
    SELECT s.site_id, s.service_id,
           row_number() OVER (PARTITION BY s.site_id ORDER BY s.deployed_at, s.service_id) AS r
    FROM services s JOIN ws ON s.site_id = ws.site_id
    WHERE s.name = 'video-analytics - ' || ws.display_name
  ) WHERE r = 1
),
plan AS (
  SELECT site_id, position,
    coalesce(lead(site_id) OVER (ORDER BY position),
             first_value(site_id) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS next_site_id,
    coalesce(lead(display_name) OVER (ORDER BY position),
             first_value(display_name) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS next_display_name
  FROM ws
)
"""

JOIN_PLACEMENTS_SQL = "WITH " + PLACEMENT_CTES + """
SELECT q.cluster, ws.display_name, ws.site_type, ws.position, svc.service_id, q.qos
FROM q JOIN ws ON q.cluster = ws.site_id JOIN svc ON svc.site_id = q.cluster
"""

MIGRATION_PLAN_SQL = "WITH " + PLACEMENT_CTES + """
SELECT site_id, position, next_site_id, next_display_name FROM plan
"""

MIGRATION_RULE_SQL = "WITH " + PLACEMENT_CTES + """
SELECT q.cluster, s.site_type, q.qos,
  CASE WHEN s.site_type = 'edge' THEN q.qos > 0.2 WHEN s.site_type = 'cloud' THEN q.qos < 0.045 ELSE false END AS migrate
FROM q LEFT JOIN sites s ON s.site_id = q.cluster
"""

REACTIVE_MIGRATION_SQL = "WITH " + PLACEMENT_CTES + """
, d AS (
  SELECT q.cluster, ws.display_name, ws.site_type, q.qos,
    coalesce(CASE WHEN ws.site_type = 'edge' THEN q.qos > 0.2 WHEN ws.site_type = 'cloud' THEN q.qos < 0.045 END, false) AS migrate,
    plan.next_site_id
  FROM q JOIN ws ON q.cluster = ws.site_id JOIN svc ON svc.site_id = q.cluster JOIN plan ON plan.site_id = q.cluster
)
SELECT cluster, display_name, site_type, qos, migrate, CASE WHEN migrate THEN next_site_id END AS destination_site_id FROM d
"""

_WORST_CTE = """
WITH q AS (
  SELECT coalesce(cluster, 'no_cluster') AS cluster, avg(pipelines_status_realtime_pipeline_latency) AS qos
  FROM telemetry
  WHERE pipelines_status_realtime_pipeline_latency IS NOT NULL
    AND NOT (isnan(pipelines_status_realtime_pipeline_latency) OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan')
  GROUP BY 1
), r AS (SELECT cluster, qos, (row_number() OVER (ORDER BY cluster) - 1)::INTEGER AS idx FROM q),
b AS (SELECT cluster, qos, idx FROM r WHERE qos > 0 ORDER BY qos DESC, idx ASC LIMIT 1),
w AS (SELECT * FROM b UNION ALL SELECT 'None', 0.0, -1 WHERE NOT EXISTS (SELECT 1 FROM b))
"""

WORST_CLUSTER_SQL = _WORST_CTE + "SELECT cluster, qos, idx FROM w"

SLA_BREACH_SQL = _WORST_CTE + """
SELECT cluster, qos, CASE WHEN qos > 0.1 THEN 'migrate' WHEN qos < 0 THEN 'no_data' ELSE 'stay' END AS verdict FROM w
"""

_ORDER_REST = """cluster NULLS FIRST, pipeline_id NULLS FIRST,
  CASE WHEN (isnan(pipelines_status_avg_fps) OR CAST(pipelines_status_avg_fps AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_avg_fps END NULLS FIRST,
  CASE WHEN (isnan(pipelines_status_avg_pipeline_latency) OR CAST(pipelines_status_avg_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_avg_pipeline_latency END NULLS FIRST,
  CASE WHEN (isnan(pipelines_status_count_pipeline_latency) OR CAST(pipelines_status_count_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_count_pipeline_latency END NULLS FIRST,
  CASE WHEN (isnan(pipelines_status_elapsed_time) OR CAST(pipelines_status_elapsed_time AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_elapsed_time END NULLS FIRST,
  CASE WHEN (isnan(pipelines_status_frame_count) OR CAST(pipelines_status_frame_count AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_frame_count END NULLS FIRST,
  CASE WHEN (isnan(pipelines_status_realtime_pipeline_latency) OR CAST(pipelines_status_realtime_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_realtime_pipeline_latency END NULLS FIRST,
  pipelines_status_start_time NULLS FIRST,
  CASE WHEN (isnan(pipelines_status_sum_pipeline_latency) OR CAST(pipelines_status_sum_pipeline_latency AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_sum_pipeline_latency END NULLS FIRST,
  CASE WHEN (isnan(pipelines_status_idelta_fps) OR CAST(pipelines_status_idelta_fps AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_idelta_fps END NULLS FIRST,
  CASE WHEN (isnan(node_cpu_usage) OR CAST(node_cpu_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE node_cpu_usage END NULLS FIRST,
  CASE WHEN (isnan(node_mem_usage) OR CAST(node_mem_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE node_mem_usage END NULLS FIRST,
  CASE WHEN (isnan(pipelines_server_cpu_usage) OR CAST(pipelines_server_cpu_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_server_cpu_usage END NULLS FIRST,
  CASE WHEN (isnan(pipelines_server_mem_usage) OR CAST(pipelines_server_mem_usage AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_server_mem_usage END NULLS FIRST"""

TELEMETRY_ORDER_SQL = '"timestamp", exported_at, source_file NULLS FIRST, ' + _ORDER_REST

DEDUP_ORDERED_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY "timestamp", cluster ORDER BY """ + TELEMETRY_ORDER_SQL.replace(
    "NULLS FIRST", "DESC NULLS LAST").replace('"timestamp", exported_at,', '"timestamp" DESC, exported_at DESC,') + """) AS r
  FROM telemetry
) WHERE r = 1
"""

FRAME_RATE_SQL = """
WITH p AS (
  SELECT *, CASE WHEN (isnan(pipelines_status_frame_count) OR CAST(pipelines_status_frame_count AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_frame_count END AS f,
         CASE WHEN (isnan(pipelines_status_elapsed_time) OR CAST(pipelines_status_elapsed_time AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pipelines_status_elapsed_time END AS e
  FROM telemetry WHERE pipeline_id IS NOT NULL AND cluster IS NOT NULL
), l AS (
  SELECT *, lag(f) OVER w AS pf, lag(e) OVER w AS pe
  FROM p WINDOW w AS (PARTITION BY cluster, pipeline_id ORDER BY """ + TELEMETRY_ORDER_SQL + """)
)
SELECT "timestamp", cluster, pipeline_id, exported_at, source_file,
       coalesce(CASE WHEN e - pe <> 0 THEN (f - pf) / (e - pe) END, 0.0) AS fps
FROM l
"""

SPLIT_CHRONO_SQL = """
WITH a AS (SELECT DISTINCT "timestamp", cluster FROM telemetry WHERE cluster IS NOT NULL),
r AS (
  SELECT "timestamp", cluster, (row_number() OVER (PARTITION BY cluster ORDER BY "timestamp") - 1)::BIGINT AS row,
         count(*) OVER (PARTITION BY cluster) AS n
  FROM a
), t AS (SELECT *, floor(n * 0.8::DOUBLE) AS t FROM r)
SELECT "timestamp", cluster, row,
  CASE WHEN row < floor(t * 0.9::DOUBLE) THEN 'train' WHEN row < t THEN 'validation' ELSE 'test' END AS split
FROM t
"""

REBASE_SESSIONS_SQL = """
WITH f AS (SELECT source_file, min("timestamp") AS start FROM telemetry GROUP BY source_file),
r AS (SELECT *, (row_number() OVER (ORDER BY start, source_file) - 1)::BIGINT AS file_rank FROM f),
d AS (SELECT *, floor(epoch(min(start) OVER ()) / 86400) AS d0 FROM r)
SELECT source_file, file_rank, start,
       to_timestamp((d0 + file_rank) * 86400 + 32400) AS new_start,
       ((d0 + file_rank) * 86400 + 32400 - epoch(start))::BIGINT AS offset_s
FROM d
"""

CHAIN_SERIES_SQL = """
WITH s AS (SELECT cluster, min("timestamp") AS first_ts, max("timestamp") AS last_ts
           FROM telemetry WHERE cluster IS NOT NULL GROUP BY cluster),
r AS (SELECT *, (row_number() OVER (ORDER BY cluster) - 1)::BIGINT AS position,
             epoch(last_ts) - epoch(first_ts) AS len FROM s),
i AS (SELECT *, CASE WHEN position >= 1 THEN floor((32400 + len) / 86400) + 1 ELSE 0 END AS inc,
             floor(epoch(first_value(last_ts) OVER (ORDER BY position)) / 86400) + 1 AS d1 FROM r),
c AS (SELECT *, coalesce(sum(inc) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS days FROM i),
n AS (SELECT *, CASE WHEN position = 0 THEN epoch(first_ts) ELSE (d1 + days) * 86400 + 32400 END AS nf FROM c)
SELECT cluster, position, first_ts, to_timestamp(nf) AS new_first_ts, to_timestamp(nf + len) AS new_last_ts,
       (nf - epoch(first_ts))::BIGINT AS offset_s
FROM n
"""

_NS = ["node_cpu_usage", "node_mem_usage", "pipelines_server_cpu_usage", "pipelines_server_mem_usage"]


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR CAST({c} AS VARCHAR) ILIKE '%nan' THEN NULL ELSE {c} END"


def _interpolation_sql(backfill: bool) -> str:
    cols = ", ".join(f"{_clean(c)} AS {c}" for c in _NS)
    any_ns = " OR ".join(f"{c} IS NOT NULL" for c in _NS)
    nb = []
    for c in _NS:
        nb.append(f"last_value(CASE WHEN {c} IS NOT NULL THEN r END IGNORE NULLS) OVER up AS pr_{c}")
        nb.append(f"last_value({c} IGNORE NULLS) OVER up AS pv_{c}")
        nb.append(f"first_value(CASE WHEN {c} IS NOT NULL THEN r END IGNORE NULLS) OVER dn AS nr_{c}")
        nb.append(f"first_value({c} IGNORE NULLS) OVER dn AS nv_{c}")
    fills = []
    for c in _NS:
        e = (f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN pv_{c} IS NOT NULL AND nv_{c} IS NOT NULL "
             f"THEN pv_{c} + (nv_{c} - pv_{c}) * (r - pr_{c}) / (nr_{c} - pr_{c}) WHEN pv_{c} IS NOT NULL THEN pv_{c}")
        e += f" WHEN nv_{c} IS NOT NULL THEN nv_{c} END" if backfill else " END"
        fills.append(f"{e} AS {c}")
    keep = "" if backfill else " WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _NS)
    return f"""
WITH d AS (
  SELECT * REPLACE ({cols}) FROM telemetry WHERE pipeline_id IS NULL AND cluster IS NOT NULL
), t AS (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY {TELEMETRY_ORDER_SQL}) AS r FROM d WHERE {any_ns}
), n AS (
  SELECT *, {", ".join(nb)} FROM t
  WINDOW up AS (PARTITION BY cluster ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         dn AS (PARTITION BY cluster ORDER BY r ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), f AS (SELECT "timestamp", cluster, exported_at, source_file, {", ".join(fills)} FROM n)
SELECT * FROM f{keep}
"""


INTERPOLATE_FORWARD_SQL = _interpolation_sql(backfill=False)
INTERPOLATE_FILL_SQL = _interpolation_sql(backfill=True)

PIPELINE_INDICATORS_SQL = """
WITH d AS (SELECT timestamp, cluster, pipeline_id FROM telemetry WHERE pipeline_id IS NOT NULL),
cut AS (SELECT epoch_us(min(timestamp)) + 0.8 * (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) AS t FROM d),
fit AS (SELECT d.* FROM d, cut WHERE epoch_us(timestamp) < t),
v AS (SELECT 'cluster' AS c, cluster AS v FROM fit WHERE cluster IS NOT NULL UNION SELECT 'pipeline_id', pipeline_id FROM fit),
p AS (SELECT c, v, row_number() OVER (ORDER BY c, v) - 1 AS place FROM v)
SELECT timestamp, cluster, pipeline_id, list_filter([a.place, b.place], lambda x: x IS NOT NULL) AS active
FROM d LEFT JOIN p a ON a.c = 'cluster' AND a.v = cluster LEFT JOIN p b ON b.c = 'pipeline_id' AND b.v = pipeline_id
"""
