"""Jobs over raw export lines: header checks and typed parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qosmos.sources import export as ex
from qosmos.sources.tables import output_dir, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def header_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The header check of every file; lines of rejected files go to ``quarantine_dir`` (a new folder by default)."""
    lines = _lines(spark, tables_dir)
    checked = ex.header_validation(lines).select("file_path", "status", "fields")
    ex.quarantine_rejected(lines, checked, quarantine_dir or output_dir(spark, "quarantine"))
    return checked


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.csv_scan(_lines(spark, tables_dir))


def project_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of all files that name their columns, whatever the order or number of these."""
    return ex.declared_rows(_lines(spark, tables_dir))


def latest_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.latest_file_scan(_lines(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables as views, used to test the jobs above.

_FULL_HEADER = ("['timestamp', 'cluster', 'pipeline_id', 'pipelines_status_avg_fps', "
                "'pipelines_status_avg_pipeline_latency', 'pipelines_status_count_pipeline_latency', "
                "'pipelines_status_elapsed_time', 'pipelines_status_frame_count', "
                "'pipelines_status_realtime_pipeline_latency', 'pipelines_status_start_time', "
                "'pipelines_status_sum_pipeline_latency', 'pipelines_status_idelta_fps', 'node_cpu_usage', "
                "'node_mem_usage', 'pipelines_server_cpu_usage', 'pipelines_server_mem_usage']")
_TELEMETRY_HEADER = ("['timestamp', 'cluster', 'node_cpu_usage', 'node_mem_usage', 'pipelines_server_cpu_usage', "
                     "'pipelines_server_mem_usage']")

_HEADERS = f"""
f AS (SELECT DISTINCT file_path FROM lines WHERE ends_with(file_path, '.csv')),
h AS (SELECT file_path, string_split(regexp_replace(line, '\\r$', ''), ';') AS header
      FROM lines WHERE line_no = 1 AND ends_with(file_path, '.csv')),
hv AS (
  SELECT f.file_path, h.header,
    CASE WHEN h.header = {_FULL_HEADER} THEN 'full' WHEN h.header = {_TELEMETRY_HEADER} THEN 'telemetry_only'
         ELSE 'rejected' END AS status,
    coalesce(len(h.header), 0)::INTEGER AS fields
  FROM f LEFT JOIN h USING (file_path)
)
"""

HEADER_VALIDATION_SQL = "WITH lines AS (SELECT * FROM export_lines), " + _HEADERS + \
    "SELECT file_path, status, fields FROM hv"


def _num(col: str) -> str:
    v = f"TRY_CAST(c.f[list_position(c.header, '{col}')] AS DOUBLE)"
    return f"CASE WHEN isnan({v}) OR CAST({v} AS VARCHAR) ILIKE '%nan' THEN NULL ELSE {v} END AS {col}"


def _ts(col: str) -> str:
    return f"try_strptime(c.f[list_position(c.header, '{col}')], '%Y-%m-%d %H:%M:%S') AS {col}"


def _str(col: str) -> str:
    return f"nullif(c.f[list_position(c.header, '{col}')], '') AS {col}"


_KINDS = {"timestamp": _ts, "pipelines_status_start_time": _ts, "cluster": _str, "pipeline_id": _str}
_COLS = [c.strip().strip("'") for c in _FULL_HEADER.strip("[]").split(",")]
_PARSED = ", ".join(_KINDS.get(c, _num)(c) for c in _COLS)

_DECLARED = ", ".join(_KINDS.get(c, _num)(c) for c in _COLS if c != "pipelines_status_idelta_fps")

PROJECT_DECLARED_SQL = """
WITH h AS (
  SELECT DISTINCT file_path, string_split(regexp_replace(line, '\\r$', ''), ';') AS header
  FROM export_lines WHERE line_no = 1 AND ends_with(file_path, '.csv')
), c AS (
  SELECT l.file_path, l.line_no, string_split(regexp_replace(l.line, '\\r$', ''), ';') AS f, h.header
  FROM export_lines l JOIN h USING (file_path)
  WHERE list_contains(h.header, 'timestamp') AND list_contains(h.header, 'cluster')
    AND l.line_no > 1 AND regexp_replace(l.line, '\\r$', '') <> ''
)
SELECT """ + _DECLARED + ", file_path, line_no FROM c WHERE len(f) = len(header)"

_PARSE = """
, body AS (
  SELECT l.file_path, l.line_no, string_split(regexp_replace(l.line, '\\r$', ''), ';') AS f, hv.header
  FROM lines l JOIN hv USING (file_path)
  WHERE hv.status <> 'rejected' AND l.line_no > 1 AND regexp_replace(l.line, '\\r$', '') <> ''
), c AS (SELECT * FROM body WHERE len(f) = len(header))
SELECT """ + _PARSED + ", c.file_path, c.line_no FROM c"

CSV_SCAN_SQL = "WITH lines AS (SELECT * FROM export_lines), " + _HEADERS + _PARSE

LATEST_FILE_SCAN_SQL = """WITH newest AS (
  SELECT file_path FROM export_lines WHERE ends_with(file_path, '.csv') ORDER BY modified DESC, file_path DESC LIMIT 1
), lines AS (SELECT e.* FROM export_lines e JOIN newest USING (file_path)), """ + _HEADERS + _PARSE
