"""Operators on raw metric samples ``(ts, name, labels map, value)``.

A series is one (name, label map). Alignment and rates carry a 128-bit hash of it instead,
so a sample takes a few numbers in shuffles and sorts; names and labels, which take many
times that, come back from a table with one row for each series. Alignment to the evaluation grid is an as-of join written
as validity intervals: each sample is valid from its time until the next sample of its
series or the look-back limit, whichever comes first, and is exploded onto the (at most
look-back / step) grid instants inside that interval. Rates pair each sample with its
predecessor and explode onto the (at most range / step + 1) instants whose range holds
it. Both stay linear in the number of samples and parallel inside one series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qosmos.operators import sequence as seq

GRID_START = dt.datetime(2026, 3, 2, 0, 0, 0)
GRID_END = dt.datetime(2026, 3, 9, 0, 0, 0)
STEP_S = 30
LOOKBACK_S = 300
RATE_RANGE_S = 60

SERIES = ["_s1", "_s2"]
#: Samples of one series within an hour are few, so longer blocks than those of telemetry keep block summaries small.
SERIES_BLOCK_S = 3600

# Node memory in use = total minus each of the other four operands.
MEM_TOTAL = "node_memory_MemTotal_bytes"
MEM_SUBTRACT = [
    "node_memory_MemFree_bytes",
    "node_memory_Buffers_bytes",
    "node_memory_Cached_bytes",
    "node_memory_SReclaimable_bytes",
]
NODE_CPU = "node_cpu_seconds_total"
SERVER_CPU = "container_cpu_usage_seconds_total"
SERVER_MEM = "container_memory_working_set_bytes"
SERVER_LABELS = {"container": "dlstreamer-pipeline-server", "service": "monitoring-prometheus-kubelet"}
STATUS_PATTERN = "pipelines_status_.*"
STATUS_LABELS = {"pipeline_state": "RUNNING"}


def _lit_ts(t: dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session time zone."""
    return F.timestamp_micros(F.lit(_grid_us(t)))


def metric_select(samples: DataFrame, start: dt.datetime | None = GRID_START, end: dt.datetime | None = GRID_END,
                  pattern: str | None = STATUS_PATTERN, labels: Mapping[str, str] | None = None) -> DataFrame:
    """Samples in [start, end] whose name matches ``pattern`` in full and whose labels equal ``labels``.

    A missing label never equals. Rows return unchanged; repeats and NaN stay.
    """
    d = samples
    if start is not None:
        d = d.filter(F.col("ts") >= _lit_ts(start))
    if end is not None:
        d = d.filter(F.col("ts") <= _lit_ts(end))
    if pattern is not None:
        d = d.filter(F.col("name").rlike(f"^(?:{pattern})$"))
    for k, v in (labels or {}).items():
        d = d.filter(F.coalesce(F.col("labels")[k] == F.lit(v), F.lit(False)))
    return d


def with_series_key(samples: DataFrame) -> DataFrame:
    return samples.withColumn("_lk", F.array_sort(F.map_entries("labels")))


def with_series_hash(samples: DataFrame) -> DataFrame:
    """Adds the sorted label entries ``_lk`` and the two halves of the series' hash."""
    return with_series_key(samples).withColumns({c: F.xxhash64(F.lit(c), "name", "_lk") for c in SERIES})


def clean_samples(samples: DataFrame) -> DataFrame:
    """``(_s1, _s2, ts, value)``: NaN samples dropped, one sample per series and time (repeats carry one value)."""
    d = with_series_hash(samples.filter(~F.isnan("value"))).select(*SERIES, "ts", "value")
    # A task that scans the table would hold all its samples while grouping; dealt out anew, they come in parts of bounded size.
    d = d.hint("rebalance", "ts", "value")
    return d.groupBy(*SERIES, "ts").agg(F.max("value").alias("value"))


def with_labels(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Adds ``name`` and ``labels`` of each row's series, in an order of keys that ``samples`` has."""
    # The least of some arrays needs a sort. The count keeps Spark from merging both groupings, which would sort all samples.
    spellings = (with_series_hash(samples).groupBy(*SERIES, "name", F.map_entries("labels").alias("_entries"))
                 .agg(F.count(F.lit(1)).alias("_samples")).filter("_samples > 0"))
    series = spellings.groupBy(*SERIES, "name").agg(F.min("_entries").alias("_entries"))
    return rows.join(series, SERIES).withColumn("labels", F.map_from_entries("_entries"))


def _us(c: Column) -> Column:
    return F.unix_micros(c)


def _grid_us(t: dt.datetime) -> int:
    return int((t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t).timestamp() * 1_000_000)


def _between(after_us: int, to_us: int) -> Column:
    """``after < ts <= to`` against literals, which the Parquet scan can use to skip row groups."""
    return (F.col("ts") > F.timestamp_micros(F.lit(after_us))) & (F.col("ts") <= F.timestamp_micros(F.lit(to_us)))


def _ceil_div(a: Column, b: int) -> Column:
    return F.ceil(a.cast("double") / F.lit(float(b))).cast("long")


def metric_align(samples: DataFrame, start: dt.datetime = GRID_START, end: dt.datetime = GRID_END,
                 step_s: int = STEP_S, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Each series' latest sample within the look-back at every grid instant it covers."""
    s0, s1, step, lb = _grid_us(start), _grid_us(end), step_s * 1_000_000, lookback_s * 1_000_000
    # Keep the samples that can reach the grid: valid at some instant in [start, end].
    near = samples.filter(_between(s0 - lb, s1))
    d = seq.scan(clean_samples(near), SERIES, [F.col("ts").asc()], seq.time_block("ts", SERIES_BLOCK_S), lead=["ts"])
    t_us = _us(F.col("ts"))
    until = F.when(F.col("_next_exists"), F.least(_us(F.col("_next_ts")), t_us + F.lit(lb))).otherwise(t_us + F.lit(lb))
    k_lo = F.greatest(_ceil_div(t_us - F.lit(s0), step), F.lit(0))
    k_hi = F.least(_ceil_div(until - F.lit(s0), step) - 1, F.lit((s1 - s0) // step))
    d = d.filter(k_lo <= k_hi).select(*SERIES, "value", k_lo.alias("_lo"), k_hi.alias("_hi"))
    d = with_labels(d, near).withColumn("_k", F.explode(F.sequence("_lo", "_hi")))
    return d.select(
        F.timestamp_micros(F.lit(s0) + F.col("_k") * F.lit(step)).alias("ts"),
        "name",
        "labels",
        "value",
    )


def metric_rate(samples: DataFrame, start: dt.datetime = GRID_START, end: dt.datetime = GRID_END,
                step_s: int = STEP_S, range_s: int = RATE_RANGE_S, counters_only: bool = True) -> DataFrame:
    """Per-second increase over a trailing range at each grid instant, corrected for resets.

    increase = Σ over consecutive pairs inside (t − range, t] of the difference, or of the
    new value after a reset; rate = increase / (last − first sample time). One sample
    gives NULL.
    """
    s0, s1, step, rg = _grid_us(start), _grid_us(end), step_s * 1_000_000, range_s * 1_000_000
    d = samples.filter(F.col("name").endswith("_total")) if counters_only else samples
    near = d.filter(_between(s0 - rg, s1))
    d = seq.scan(clean_samples(near), SERIES, [F.col("ts").asc()], seq.time_block("ts", SERIES_BLOCK_S), lag=["ts", "value"])
    t_us = _us(F.col("ts"))
    delta = F.when(F.col("_prev_exists"),
                   F.when(F.col("value") >= F.col("_prev_value"), F.col("value") - F.col("_prev_value"))
                   .otherwise(F.col("value")))
    # Instants t with ts <= t < ts + range.
    k_lo = F.greatest(_ceil_div(t_us - F.lit(s0), step), F.lit(0))
    k_hi = F.least(_ceil_div(t_us + F.lit(rg) - F.lit(s0), step) - 1, F.lit((s1 - s0) // step))
    d = d.withColumn("_delta", delta).filter(k_lo <= k_hi).withColumn("_k", F.explode(F.sequence(k_lo, k_hi)))
    t_grid = F.lit(s0) + F.col("_k") * F.lit(step)
    pair_in = F.col("_prev_exists") & (_us(F.col("_prev_ts")) > t_grid - F.lit(rg))
    g = d.groupBy(*SERIES, "_k").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.sum(F.when(pair_in, F.col("_delta")).otherwise(F.lit(0.0))).alias("_inc"),
    )
    span = (_us(F.col("_last")) - _us(F.col("_first"))).cast("double") / F.lit(1_000_000.0)
    rate = F.when(F.col("_n") >= 2, F.col("_inc") / span)
    return with_labels(g.select(*SERIES, "_k", rate.alias("rate")), near).select(
        F.timestamp_micros(F.lit(s0) + F.col("_k") * F.lit(step)).alias("ts"), "name", "labels", "rate"
    )


def _label_filter(d: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    for k, v in labels.items():
        d = d.filter(F.coalesce(F.col("labels")[k] == F.lit(v), F.lit(False)))
    return d


def query_status_metrics(samples: DataFrame, start: dt.datetime = GRID_START, end: dt.datetime = GRID_END) -> DataFrame:
    d = metric_select(samples, None, None, STATUS_PATTERN, STATUS_LABELS)
    a = metric_align(d, start, end)
    return a.select("ts", "name", F.col("labels")["cluster"].alias("cluster"),
                    F.col("labels")["pipeline_id"].alias("pipeline_id"), "labels", "value")


def query_node_cpu(samples: DataFrame, start: dt.datetime = GRID_START, end: dt.datetime = GRID_END) -> DataFrame:
    """sum by cluster of the one-minute rate of user-mode CPU counters."""
    d = _label_filter(samples.filter(F.col("name") == NODE_CPU), {"mode": "user"})
    r = metric_rate(d, start, end).filter(F.col("rate").isNotNull())
    return r.groupBy("ts", F.col("labels")["cluster"].alias("cluster")).agg(F.sum("rate").alias("node_cpu_usage"))


def query_node_mem(samples: DataFrame, start: dt.datetime = GRID_START, end: dt.datetime = GRID_END) -> DataFrame:
    """Total minus free, buffers, cached and reclaimable, matched on the full label map."""
    names = [MEM_TOTAL, *MEM_SUBTRACT]
    a = metric_align(samples.filter(F.col("name").isin(names)), start, end)
    a = with_series_key(a)
    g = a.groupBy("ts", "_lk").agg(
        F.first("labels").alias("labels"),
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(f"_v{i}") for i, n in enumerate(names)],
    )
    present = F.lit(True)
    for i in range(len(names)):
        present = present & F.col(f"_v{i}").isNotNull()
    used = F.col("_v0")
    for i in range(1, len(names)):
        used = used - F.col(f"_v{i}")
    return g.filter(present).select("ts", "labels", F.col("labels")["cluster"].alias("cluster"),
                                    used.alias("node_mem_usage"))


def query_server_cpu(samples: DataFrame, start: dt.datetime = GRID_START, end: dt.datetime = GRID_END) -> DataFrame:
    d = _label_filter(samples.filter(F.col("name") == SERVER_CPU), SERVER_LABELS)
    r = metric_rate(d, start, end).filter(F.col("rate").isNotNull())
    return r.groupBy("ts", F.col("labels")["cluster"].alias("cluster")).agg(
        F.avg("rate").alias("pipelines_server_cpu_usage"))


def query_server_mem(samples: DataFrame, start: dt.datetime = GRID_START, end: dt.datetime = GRID_END) -> DataFrame:
    d = _label_filter(samples.filter(F.col("name") == SERVER_MEM), SERVER_LABELS)
    a = metric_align(d, start, end)
    return a.groupBy("ts", F.col("labels")["cluster"].alias("cluster")).agg(
        F.avg("value").alias("pipelines_server_mem_usage"))


def metric_sum_by(df: DataFrame, label: str, value: str = "value", out: str = "value") -> DataFrame:
    return df.groupBy("ts", F.col("labels")[label].alias(label)).agg(F.sum(value).alias(out))


def metric_avg_by(df: DataFrame, label: str, value: str = "value", out: str = "value") -> DataFrame:
    return df.groupBy("ts", F.col("labels")[label].alias(label)).agg(F.avg(value).alias(out))


def metric_pivot(aligned: DataFrame, names: Sequence[str], index: Sequence[str] = ("ts", "cluster")) -> DataFrame:
    """Long to wide: one column per metric name (mean over series), one row per index value.

    The names are given, so the pivot needs no extra pass to discover them.
    """
    d = aligned
    if "cluster" in index and "cluster" not in d.columns:
        d = d.withColumn("cluster", F.col("labels")["cluster"])
    return d.groupBy(*index).pivot("name", list(names)).agg(F.avg("value"))


STATUS_EXPORT = [
    "pipelines_status_avg_fps",
    "pipelines_status_realtime_pipeline_latency",
    "pipelines_status_frame_count",
    "pipelines_status_elapsed_time",
]


def _has_labels(labels: Mapping[str, str]) -> Column:
    found = F.lit(True)
    for k, v in labels.items():
        found = found & F.coalesce(F.col("labels")[k] == F.lit(v), F.lit(False))
    return found


def telemetry_export(samples: DataFrame, start: dt.datetime = GRID_START, end: dt.datetime = GRID_END) -> DataFrame:
    """Wide telemetry rows from raw samples: node/server rows per (timestamp, cluster) and
    pipeline rows per (timestamp, cluster, pipeline id), in export column order.

    All gauges are aligned in one pass and all counters rated in another.
    """
    from qosmos.schema import EXPORT_COLUMNS

    memory = [MEM_TOTAL, *MEM_SUBTRACT]
    name = F.col("name")
    is_status, on_server = name.isin(STATUS_EXPORT), _has_labels(SERVER_LABELS)
    key = [F.col("labels")["cluster"].alias("cluster"),
           F.when(is_status, F.col("labels")["pipeline_id"]).alias("pipeline_id"), is_status.alias("_status")]

    gauges = samples.filter(name.isin(memory) | ((name == SERVER_MEM) & on_server) | (is_status & _has_labels(STATUS_LABELS)))
    aligned = with_series_key(metric_align(gauges, start, end)).select("ts", "_lk", "name", "value", *key)
    used = F.max(F.when(name == MEM_TOTAL, F.col("value")))
    for operand in MEM_SUBTRACT:  # NULL unless the series has all operands
        used = used - F.max(F.when(name == operand, F.col("value")))
    series = aligned.groupBy("ts", "_lk", "cluster", "pipeline_id", "_status").agg(
        used.alias("node_mem_usage"),
        *[F.max(F.when(name == n, F.col("value"))).alias(c)
          for n, c in [(SERVER_MEM, "pipelines_server_mem_usage"), *zip(STATUS_EXPORT, STATUS_EXPORT, strict=True)]])
    levels = series.groupBy("ts", "cluster", "pipeline_id", "_status").agg(
        F.sum("node_mem_usage").alias("node_mem_usage"),
        *[F.avg(c).alias(c) for c in ("pipelines_server_mem_usage", *STATUS_EXPORT)])

    counters = samples.filter(((name == NODE_CPU) & _has_labels({"mode": "user"})) | ((name == SERVER_CPU) & on_server))
    rates = metric_rate(counters, start, end).groupBy("ts", *key).agg(
        F.sum(F.when(name == NODE_CPU, F.col("rate"))).alias("node_cpu_usage"),
        F.avg(F.when(name == SERVER_CPU, F.col("rate"))).alias("pipelines_server_cpu_usage"))

    both = levels.unionByName(rates, allowMissingColumns=True)
    values = [c for c in both.columns if c not in ("ts", "cluster", "pipeline_id", "_status")]
    rows = both.groupBy("ts", "cluster", "pipeline_id", "_status").agg(*[F.max(c).alias(c) for c in values])
    rows = rows.filter(F.coalesce(*values).isNotNull()).withColumnRenamed("ts", "timestamp")
    return rows.select(*[
        F.col(c) if c in rows.columns else F.lit(None).cast("timestamp" if c == "pipelines_status_start_time" else "double").alias(c)
        for c in EXPORT_COLUMNS
    ])


def write_export(rows: DataFrame, out_dir: str) -> None:
    """Writes export rows as `;`-separated CSV with a header, timestamps as 'yyyy-MM-dd HH:mm:ss'."""
    (rows.write.option("sep", ";").option("header", "true")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(out_dir))
