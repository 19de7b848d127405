"""Grouped aggregates over telemetry: latency summaries, per-timestamp cluster rows, buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qosmos.functions.scalar import nan_to_null
from qosmos.operators import sequence as seq
from qosmos.operators.clean import coerce_latency
from qosmos.schema import CLUSTER, FPS, LATENCY, NODE_SERVER, PIPELINE_ID, TS


def qos_summary(df: DataFrame) -> DataFrame:
    """Mean and maximum realtime latency and row count per cluster (partial aggregation map-side)."""
    rows = coerce_latency(df)
    return rows.groupBy(CLUSTER).agg(
        F.avg(LATENCY).alias("avg"), F.max(LATENCY).alias("max"), F.count(F.lit(1)).alias("n")
    )


def cluster_latency(df: DataFrame, agg: str = "avg") -> DataFrame:
    """``(cluster, qos)``: the mean (or max) observed realtime latency per cluster."""
    if agg not in ("avg", "max"):
        raise ValueError("agg must be 'avg' or 'max'")
    return qos_summary(df).select(CLUSTER, F.col(agg).alias("qos"))


def string_rank(df: DataFrame, col: str, out: str = "idx", prefix_len: int = 2) -> DataFrame:
    """0-based rank of distinct values of ``col`` in ascending binary order.

    Ranks are computed per block of the value's first characters, so no single task
    sorts the whole key set.
    """
    return (
        seq.with_position(df, [], [F.col(col).asc()], F.substring(F.col(col), 1, prefix_len), out="_rank")
        .withColumn(out, F.col("_rank").cast("int"))
        .drop("_rank", seq.BLOCK)
    )


def aggregate_cluster(df: DataFrame) -> DataFrame:
    """One row per (timestamp, cluster): metrics averaged, pipelines counted, latency last.

    Counters (counts, elapsed time, frame count, latency sums, start time, idelta) drop.
    NaN counts as NULL; NULL-cluster rows drop.
    """
    rows = df.filter(F.col(CLUSTER).isNotNull())
    means = [FPS, "pipelines_status_avg_pipeline_latency", *NODE_SERVER]
    return rows.groupBy(TS, CLUSTER).agg(
        *[F.avg(nan_to_null(c)).alias(c) for c in means],
        F.count(PIPELINE_ID).alias("number_pipelines"),
        F.avg(nan_to_null(LATENCY)).alias(LATENCY),
    )


def bucket_start(ts: Column, width_s: float) -> Column:
    """Start of the epoch-aligned bucket of ``width_s`` seconds holding ``ts``."""
    width_us = int(round(width_s * 1_000_000))
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width_us)) * F.lit(width_us))


def resample_mean(df: DataFrame, width_s: float = 15.0, cols: list[str] | None = None) -> DataFrame:
    """Mean per cluster and fixed time bucket; empty buckets are absent."""
    cols = cols or NODE_SERVER
    rows = df.filter(F.col(CLUSTER).isNotNull())
    return rows.groupBy(bucket_start(F.col(TS), width_s).alias("bucket_start"), CLUSTER).agg(
        *[F.avg(nan_to_null(c)).alias(c) for c in cols], F.count(F.lit(1)).alias("rows")
    )
