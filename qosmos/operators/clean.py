"""Cleaning of telemetry rows: labels, dedup, gates, gap filling, frame rate, QoS."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qosmos.functions.scalar import nan_to_null, nans_to_nulls, qos_score, telemetry_order, telemetry_order_struct
from qosmos.operators import sequence as seq
from qosmos.schema import (
    CLUSTER,
    ELAPSED,
    FRAMES,
    FPS,
    LATENCY,
    NO_CLUSTER,
    NODE_SERVER,
    PIPELINE_DOUBLES,
    PIPELINE_ID,
    TS,
)


def time_block(ts: str = TS) -> Column:
    """Default series block: the minute of the timestamp (monotone in time order)."""
    return seq.time_block(ts)


def coerce_latency(df: DataFrame, latency: str = LATENCY) -> DataFrame:
    """Rows safe to summarise: NULL cluster labelled, NULL/NaN latency dropped.

    Without a latency column every row is kept with latency 0.0.
    """
    cluster = F.coalesce(F.col(CLUSTER), F.lit(NO_CLUSTER)).alias(CLUSTER)
    if latency not in df.columns:
        return df.select(cluster, F.lit(0.0).alias(latency))
    lat = nan_to_null(latency)
    return df.select(cluster, lat.alias(latency)).filter(F.col(latency).isNotNull())


def split_row_kinds(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pipeline rows (id set) and telemetry rows (any node/server value)."""
    pipeline = df.filter(F.col(PIPELINE_ID).isNotNull())
    any_ns = F.lit(False)
    for c in NODE_SERVER:
        any_ns = any_ns | nan_to_null(c).isNotNull()
    return pipeline, df.filter(any_ns)


def is_telemetry_row() -> Column:
    e = F.lit(False)
    for c in NODE_SERVER:
        e = e | F.col(c).isNotNull()
    return e


def dedup_ordered(df: DataFrame, keys: Sequence[str] = (TS, CLUSTER), keep: str = "last") -> DataFrame:
    """One row per key: the greatest (last) or least (first) by the telemetry order.

    A grouped ``max_by``/``min_by`` combines partially before the shuffle, so repeated
    keys collapse map-side. NULL keys form one group.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    order = telemetry_order_struct(df)
    pick = F.max_by if keep == "last" else F.min_by
    out = df.groupBy(*keys).agg(pick(row, order).alias("_row"))
    return out.select(*[F.col("_row")[c].alias(c) for c in cols])


def gate_nulls_report(df: DataFrame, cols: Sequence[str] = PIPELINE_DOUBLES) -> DataFrame:
    """NULL/NaN counts per cluster and column over pipeline rows; ``kept`` when a cluster has none."""
    rows = df.filter(F.col(PIPELINE_ID).isNotNull() & F.col(CLUSTER).isNotNull())
    counts = rows.groupBy(CLUSTER).agg(
        *[F.count_if(nan_to_null(c).isNull()).alias(c) for c in cols]
    )
    total = sum((F.col(c) for c in cols), F.lit(0))
    counts = counts.withColumn("kept", total == 0)
    return counts.unpivot([CLUSTER, "kept"], list(cols), "column", "nulls").select(
        CLUSTER, "column", F.col("nulls").cast("long").alias("nulls"), "kept"
    )


def gate_complete_report(df: DataFrame, min_rows: int = 10, min_span_s: int = 270) -> DataFrame:
    """Per cluster: distinct timestamps, span in seconds and whether the series is long enough."""
    rows = df.filter(F.col(CLUSTER).isNotNull())
    out = rows.groupBy(CLUSTER).agg(
        F.count_distinct(TS).alias("rows"),
        (F.unix_seconds(F.max(TS)) - F.unix_seconds(F.min(TS))).alias("span_s"),
    )
    return out.select(
        CLUSTER,
        F.col("rows").cast("long"),
        F.col("span_s").cast("long"),
        ((F.col("span_s") >= min_span_s) & (F.col("rows") >= min_rows)).alias("kept"),
    )


def drop_gated(df: DataFrame, report: DataFrame) -> DataFrame:
    """Keeps only rows of clusters the report marks ``kept``."""
    keep = report.filter(F.col("kept")).select(CLUSTER).distinct()
    return df.join(keep, CLUSTER, "left_semi")


def telemetry_rows(df: DataFrame) -> DataFrame:
    """Rows without a pipeline id carrying any node/server value; NaN as NULL; NULL cluster dropped."""
    d = nans_to_nulls(df, NODE_SERVER)
    return d.filter(F.col(PIPELINE_ID).isNull() & F.col(CLUSTER).isNotNull() & is_telemetry_row())


def interpolate_series(
    df: DataFrame,
    cols: Sequence[str] = NODE_SERVER,
    keys: Sequence[str] = (CLUSTER,),
    order: Sequence[Column] | None = None,
    block: Column | None = None,
    backfill: bool = False,
    drop_incomplete: bool = True,
) -> DataFrame:
    """Linear interpolation by row position per series; trailing gaps hold the last value.

    Leading gaps back-fill when ``backfill``; otherwise rows still NULL drop when
    ``drop_incomplete``. Positions are computed per time block, so a hot series is
    spread over many tasks.
    """
    order = order if order is not None else telemetry_order(df)
    block = block if block is not None else time_block()
    d = seq.scan(df, keys, order, block, fill=cols)
    d = d.withColumns({c: seq.interpolated(c, backfill=backfill) for c in cols})
    if drop_incomplete and not backfill:
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        d = d.filter(cond)
    return seq.drop_scan_columns(d)


def interpolate_forward(df: DataFrame) -> DataFrame:
    """Telemetry rows with node/server gaps filled forward by linear interpolation."""
    rows = telemetry_rows(df)
    out = interpolate_series(rows, backfill=False)
    return out.select(TS, CLUSTER, "exported_at", "source_file", *NODE_SERVER)


def interpolate_fill(df: DataFrame) -> DataFrame:
    """Telemetry rows with node/server gaps interpolated, then back- and forward-filled."""
    rows = telemetry_rows(df)
    out = interpolate_series(rows, backfill=True, drop_incomplete=False)
    return out.select(TS, CLUSTER, "exported_at", "source_file", *NODE_SERVER)


def frame_rate(df: DataFrame, keys: Sequence[str] = (CLUSTER, PIPELINE_ID)) -> DataFrame:
    """Frames per second from consecutive frame-counter and elapsed-time readings.

    0 on a series' first row, when a reading is NULL, or when elapsed time does not move;
    negative values (counter restarts) stay.
    """
    rows = df.filter(F.col(PIPELINE_ID).isNotNull() & F.col(CLUSTER).isNotNull())
    rows = nans_to_nulls(rows, [FRAMES, ELAPSED])
    d = seq.scan(rows, keys, telemetry_order(rows), time_block(), lag=[FRAMES, ELAPSED])
    df_ = F.col(FRAMES) - F.col(f"_prev_{FRAMES}")
    de = F.col(ELAPSED) - F.col(f"_prev_{ELAPSED}")
    fps = F.coalesce(F.when(de != 0, df_ / de), F.lit(0.0))
    return d.select(TS, CLUSTER, PIPELINE_ID, "exported_at", "source_file", fps.alias("fps"))


def with_qos(df: DataFrame, fps: str = FPS, latency: str = LATENCY, out: str = "QoS") -> DataFrame:
    return df.withColumn(out, qos_score(F.col(fps), F.col(latency)))


def qos_rows(df: DataFrame) -> DataFrame:
    """QoS score of every pipeline row."""
    rows = df.filter(F.col(PIPELINE_ID).isNotNull())
    return rows.select(TS, CLUSTER, PIPELINE_ID, "source_file", qos_score(F.col(FPS), F.col(LATENCY)).alias("QoS"))
