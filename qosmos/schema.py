"""Column groups of the telemetry export and related tables."""

from __future__ import annotations

TS = "timestamp"
CLUSTER = "cluster"
PIPELINE_ID = "pipeline_id"
LATENCY = "pipelines_status_realtime_pipeline_latency"
FPS = "pipelines_status_avg_fps"
FRAMES = "pipelines_status_frame_count"
ELAPSED = "pipelines_status_elapsed_time"
START_TIME = "pipelines_status_start_time"
IDELTA_FPS = "pipelines_status_idelta_fps"

# The eight pipeline status doubles, in export order.
PIPELINE_DOUBLES = [
    "pipelines_status_avg_fps",
    "pipelines_status_avg_pipeline_latency",
    "pipelines_status_count_pipeline_latency",
    "pipelines_status_elapsed_time",
    "pipelines_status_frame_count",
    "pipelines_status_realtime_pipeline_latency",
    "pipelines_status_sum_pipeline_latency",
    "pipelines_status_idelta_fps",
]

# Node and pipeline-server resource metrics.
NODE_SERVER = [
    "node_cpu_usage",
    "node_mem_usage",
    "pipelines_server_cpu_usage",
    "pipelines_server_mem_usage",
]

# The sixteen columns of a full export file header, in file order.
EXPORT_COLUMNS = [
    "timestamp",
    "cluster",
    "pipeline_id",
    "pipelines_status_avg_fps",
    "pipelines_status_avg_pipeline_latency",
    "pipelines_status_count_pipeline_latency",
    "pipelines_status_elapsed_time",
    "pipelines_status_frame_count",
    "pipelines_status_realtime_pipeline_latency",
    "pipelines_status_start_time",
    "pipelines_status_sum_pipeline_latency",
    "pipelines_status_idelta_fps",
    "node_cpu_usage",
    "node_mem_usage",
    "pipelines_server_cpu_usage",
    "pipelines_server_mem_usage",
]

# Columns read by name from files whatever their header's order; the frame rate is derived anew.
DECLARED_COLUMNS = [c for c in EXPORT_COLUMNS if c != IDELTA_FPS]

# Header of a file that carries node and server metrics only.
TELEMETRY_ONLY_COLUMNS = ["timestamp", "cluster", *NODE_SERVER]

# Telemetry table: the export columns plus file provenance.
TELEMETRY_COLUMNS = [*EXPORT_COLUMNS, "source_file", "exported_at"]

TIMESTAMP_COLUMNS = {"timestamp", "pipelines_status_start_time", "exported_at"}
STRING_COLUMNS = {"cluster", "pipeline_id", "source_file"}
DOUBLE_COLUMNS = [c for c in EXPORT_COLUMNS if c not in TIMESTAMP_COLUMNS | STRING_COLUMNS]

# Per-timestamp cluster aggregate of the inference series, latency last.
INFERENCE_COLUMNS = [
    "timestamp",
    "cluster",
    "pipelines_status_avg_fps",
    "pipelines_status_avg_pipeline_latency",
    *NODE_SERVER,
    "number_pipelines",
    "pipelines_status_realtime_pipeline_latency",
]

# Load benchmark channels: six loads then the target.
LOAD_FEATURES = ["hufl", "hull", "mufl", "mull", "lufl", "lull"]
LOAD_TARGET = "ot"
LOAD_CHANNELS = [*LOAD_FEATURES, LOAD_TARGET]

NO_CLUSTER = "no_cluster"
DEFAULT_APP = "video-analytics"
WORKER_PREFIX = "Worker cluster"
