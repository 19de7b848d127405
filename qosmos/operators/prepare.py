"""Preparation pipelines: training set, inference set, model windows, scoring."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from qosmos.functions.scalar import clip, nans_to_nulls, qos_score, telemetry_order_struct
from qosmos.operators import sequence as seq
from qosmos.operators.aggregate import bucket_start
from qosmos.operators.clean import dedup_ordered, is_telemetry_row, time_block
from qosmos.operators.series import chain_offsets, shift_rows, split_name
from qosmos.sources.tables import materialize
from qosmos.schema import (
    CLUSTER,
    ELAPSED,
    EXPORT_COLUMNS,
    FPS,
    FRAMES,
    IDELTA_FPS,
    INFERENCE_COLUMNS,
    LATENCY,
    NODE_SERVER,
    PIPELINE_ID,
    START_TIME,
    TS,
)

FEATURE_COLUMNS = [c for c in EXPORT_COLUMNS if c not in NODE_SERVER]
TRAINING_COLUMNS = [*EXPORT_COLUMNS, "QoS"]


def training_set(telemetry: DataFrame) -> DataFrame:
    """One QoS-scored row per (timestamp, cluster), cleaned for model training.

    Feature rows (last per key) are joined with telemetry rows (first per key); idle keys
    (no pipeline) get zero pipeline values and zero server load; node/server gaps are
    interpolated per cluster; frame rate, clipped latency and QoS are derived.
    """
    d = nans_to_nulls(telemetry).filter(F.col(CLUSTER).isNotNull())
    # (1) and (2) in one grouped aggregation per key: the last row's feature columns, and
    # the node/server values of the first row that carries any (NULL ordering skips others).
    order = telemetry_order_struct(d)
    keyed = d.groupBy(TS, CLUSTER).agg(
        F.max_by(F.struct(*[F.col(c) for c in FEATURE_COLUMNS if c not in (TS, CLUSTER)]), order).alias("_f"),
        F.min_by(F.struct(*[F.col(c) for c in NODE_SERVER]), F.when(is_telemetry_row(), order)).alias("_t"),
    )
    feat = fill_idle(keyed.select(TS, CLUSTER, "_t", *[F.col("_f")[c].alias(c) for c in FEATURE_COLUMNS
                                                       if c not in (TS, CLUSTER)]))
    # (3) Keys with both parts (the inner join); idle keys carry no server load.
    j = feat.filter(F.col("_t").isNotNull()).select(*FEATURE_COLUMNS, "_idle",
                                                    *[F.col("_t")[c].alias(c) for c in NODE_SERVER])
    j = zero_idle_servers(j)
    # (4) Interpolate node/server gaps per cluster by position; rows before a column's
    # first value stay NULL and drop, so the kept rows are the positions from the
    # greatest first position on. One scan also yields each row's predecessor.
    j = seq.scan(j, [CLUSTER], [F.col(TS).asc()], time_block(), fill=NODE_SERVER, lag=[FRAMES, ELAPSED])
    j = j.withColumns({c: seq.interpolated(c) for c in NODE_SERVER})
    ok = F.lit(True)
    for c in NODE_SERVER:
        ok = ok & F.col(c).isNotNull()
    j = j.filter(ok)
    # (5) Frame rate against the previous kept row: none for the first kept row.
    first_kept = F.greatest(*[F.col(f"_first_{c}") for c in NODE_SERVER])
    has_prev = F.col("_prev_exists") & (F.col(seq.RN) - 1 >= first_kept)
    dfr = F.col(FRAMES) - F.col(f"_prev_{FRAMES}")
    de = F.col(ELAPSED) - F.col(f"_prev_{ELAPSED}")
    j = j.withColumn(IDELTA_FPS, F.when(has_prev, F.coalesce(F.when(de != 0, dfr / de), F.lit(0.0)))
                     .otherwise(F.lit(0.0)))
    # (6) Latency clipped to [0, 1]; (7) QoS.
    j = j.withColumn(LATENCY, clip(F.col(LATENCY), 0.0, 1.0))
    j = j.withColumn("QoS", qos_score(F.col(IDELTA_FPS), F.col(LATENCY)))
    return j.select(*TRAINING_COLUMNS)


def fill_idle(feat: DataFrame) -> DataFrame:
    """Rows without a pipeline are idle: their numbers become 0, start time the epoch and
    the id '0'; an ``_idle`` flag records it. Rows still holding a NULL drop."""
    idle = F.col(PIPELINE_ID).isNull()
    fills = {}
    for c in FEATURE_COLUMNS:
        if c in (TS, CLUSTER):
            continue
        if c == PIPELINE_ID:
            fills[c] = F.coalesce(F.col(c), F.lit("0"))
        elif c == START_TIME:
            fills[c] = F.when(idle, F.coalesce(F.col(c), F.timestamp_seconds(F.lit(0)))).otherwise(F.col(c))
        else:
            fills[c] = F.when(idle, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c))
    out = feat.withColumn("_idle", idle).withColumns(fills)
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return out.filter(complete)


def zero_idle_servers(joined: DataFrame) -> DataFrame:
    """On idle keys (flagged by ``fill_idle``) the pipeline server carries no load."""
    return joined.withColumns({
        c: F.when(F.col("_idle"), F.lit(0.0)).otherwise(F.col(c))
        for c in ("pipelines_server_cpu_usage", "pipelines_server_mem_usage")
    }).drop("_idle")


def first_telemetry_per_key(rows: DataFrame) -> DataFrame:
    """Node/server values of the first telemetry row of each (timestamp, cluster)."""
    t = rows.filter(is_telemetry_row())
    order = telemetry_order_struct(t, first=("exported_at", "source_file"))
    vals = F.struct(*[F.col(c) for c in NODE_SERVER])
    g = t.groupBy(TS, CLUSTER).agg(F.min_by(vals, order).alias("_v"))
    return g.select(TS, CLUSTER, *[F.col("_v")[c].alias(c) for c in NODE_SERVER])


def inference_series(telemetry: DataFrame) -> DataFrame:
    """One row per (timestamp, cluster): means over its pipeline rows, and their number; stored.

    Node/server gaps are filled by the position of pipeline rows. All rows of a timestamp and
    cluster have the same node/server values or the same gap, so they are combined first and
    filled together.
    """
    d = nans_to_nulls(telemetry).filter(F.col(CLUSTER).isNotNull())
    means = d.filter(F.col(PIPELINE_ID).isNotNull()).groupBy(TS, CLUSTER).agg(
        *[F.avg(c).alias(c) for c in (FPS, "pipelines_status_avg_pipeline_latency", LATENCY)], F.count(F.lit(1)).alias("number_pipelines"))
    j = means.join(first_telemetry_per_key(d), [TS, CLUSTER], "left")
    j = seq.scan(j, [CLUSTER], [F.col(TS).asc()], time_block(), fill=NODE_SERVER, weight="number_pipelines")
    j = j.withColumns({c: seq.interpolated(c, backfill=True, weight="number_pipelines") for c in NODE_SERVER})
    return materialize(j.select(*INFERENCE_COLUMNS))


def latency_training_set(telemetry: DataFrame, test_size: float = 0.2, val_size: float = 0.1) -> DataFrame:
    """The series of all clusters on one timeline (``date``), each split in time order for a latency forecaster.

    Clusters follow each other in ascending order, every one from 09:00 on the day after the
    one before; distances in time within a cluster stay.
    """
    rows = inference_series(telemetry)
    placed = seq.with_position(rows, [CLUSTER], [F.col(TS).asc()], time_block(), out="_row", length=True)
    chained = shift_rows(placed.withColumn("date", F.col(TS)), chain_offsets(rows), CLUSTER, ts="date")
    return chained.select("date", CLUSTER, TS, *[c for c in INFERENCE_COLUMNS if c not in (TS, CLUSTER)],
                          split_name(F.col("_row"), F.col("_n"), test_size, val_size).alias("split"))


def inference_set(telemetry: DataFrame, min_rows: int = 10, min_span_s: int = 270) -> tuple[DataFrame, DataFrame]:
    """Complete per-cluster inference series and the NULL report taken before gating.

    The gates and the series both read the aggregated rows, so these are computed once.
    """
    agg = inference_series(telemetry)
    value_cols = [c for c in INFERENCE_COLUMNS if c not in (TS, CLUSTER)]
    # One row per (timestamp, cluster), so one per-cluster aggregation yields the NULL
    # report and both gates (row count = distinct timestamps).
    stats = agg.groupBy(CLUSTER).agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.unix_seconds(F.max(TS)) - F.unix_seconds(F.min(TS))).alias("_span"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in value_cols],
    )
    report = stats.unpivot([CLUSTER], value_cols, "column", "nulls")
    no_nulls = F.lit(True)
    for c in value_cols:
        no_nulls = no_nulls & (F.col(c) == 0)
    keep = stats.filter(no_nulls & (F.col("_rows") >= min_rows) & (F.col("_span") >= min_span_s)).select(CLUSTER)
    return agg.join(keep, CLUSTER, "left_semi").select(*INFERENCE_COLUMNS), report


def naive_forecast(series: DataFrame, horizon: int = 10, step_s: int = 30, output_len: int | None = None,
                   with_step: bool = False) -> DataFrame:
    """Per cluster, ``horizon`` steps after its latest timestamp, each repeating the latest latency.

    Only the last ``output_len`` steps are kept; step s is stamped latest + step_s·s seconds.
    """
    output_len = horizon if output_len is None else output_len
    if not 1 <= output_len <= horizon:
        raise ValueError("output_len must be between 1 and the horizon")
    latest = series.filter(F.col(LATENCY).isNotNull()).groupBy(CLUSTER).agg(
        F.max(F.struct(TS, LATENCY)).alias("_l")
    )
    steps = F.sequence(F.lit(horizon - output_len + 1), F.lit(horizon))
    d = latest.select(CLUSTER, "_l", F.explode(steps).alias("step"))
    cols = [
        (F.unix_seconds(F.col("_l")[TS]) + F.col("step") * F.lit(step_s)).cast("long").alias("timestamp"),
        F.col(CLUSTER),
    ]
    if with_step:
        cols.append(F.col("step").cast("int").alias("step"))
    cols.append(F.col("_l")[LATENCY].alias(LATENCY))
    return d.select(*cols)


def forecast_qos(forecast: DataFrame, agg: str = "avg") -> DataFrame:
    """(cluster, qos): mean or max of each cluster's forecast steps."""
    f = F.avg if agg == "avg" else F.max
    return forecast.groupBy(CLUSTER).agg(f(LATENCY).alias("qos"))


# Model windows for the per-cluster QoS predictor ----------------------------------------

LSTM_INPUTS = [*NODE_SERVER, LATENCY, IDELTA_FPS]
LSTM_VALUES = [*LSTM_INPUTS, "QoS"]


def resample_training(train: DataFrame, width_s: float = 15.0) -> DataFrame:
    """Means of the model inputs and QoS per cluster and epoch-aligned bucket."""
    return train.groupBy(CLUSTER, bucket_start(F.col(TS), width_s).alias("bucket")).agg(
        *[F.avg(c).alias(c) for c in LSTM_VALUES]
    )


def minmax_by_cluster(buckets: DataFrame) -> DataFrame:
    """Scaler parameters: per cluster, min and max of each model value (long form)."""
    wide = buckets.groupBy(CLUSTER).agg(*[F.struct(F.min(c).alias("min"), F.max(c).alias("max")).alias(c)
                                          for c in LSTM_VALUES])
    return wide.unpivot([CLUSTER], LSTM_VALUES, "feature", "_p").select(
        CLUSTER, "feature", F.col("_p")["min"].alias("min"), F.col("_p")["max"].alias("max"))


def apply_cluster_minmax(buckets: DataFrame, params: DataFrame, require: bool = True) -> DataFrame:
    """Scales each model value by its cluster's stored min and max (constant gives 0)."""
    wide = params.groupBy(CLUSTER).agg(*[
        F.max(F.when(F.col("feature") == c, F.struct("min", "max"))).alias(f"_p_{c}") for c in LSTM_VALUES
    ])
    d = buckets.join(wide, CLUSTER, "left")
    if require:
        missing = F.lit(False)
        for c in LSTM_VALUES:
            missing = missing | F.col(f"_p_{c}").isNull()
        d = d.withColumn("_check", F.when(missing, F.raise_error(F.concat(
            F.lit("no stored scaler parameters for cluster "), F.col(CLUSTER)))).otherwise(F.lit(True)))
        d = d.filter(F.col("_check")).drop("_check")
    out = {}
    for c in LSTM_VALUES:
        lo, hi = F.col(f"_p_{c}")["min"], F.col(f"_p_{c}")["max"]
        out[c] = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
    return d.withColumns(out)


def cluster_windows(scaled: DataFrame, seq_len: int = 10, train_frac: float = 0.8) -> DataFrame:
    """Windows of ``seq_len`` buckets per cluster with the next bucket's QoS as target."""
    d = seq.with_position(scaled, [CLUSTER], [F.col("bucket").asc()], seq.time_block("bucket"), length=True)
    w = seq.sliding_windows(d, [CLUSTER], seq_len + 1, ["bucket", *LSTM_VALUES, "_n"], start="window")
    w = w.withColumn("_n", F.element_at("_w", 1)["_n"])
    cut = F.floor((F.col("_n") - F.lit(seq_len)).cast("double") * F.lit(train_frac))
    last = F.element_at("_w", seq_len + 1)
    xs = [F.slice(seq.field_array("_w", c), 1, seq_len).alias(f"x_{c}") for c in LSTM_INPUTS]
    return w.select(
        CLUSTER,
        F.col("window").cast("long"),
        last["bucket"].alias("target_ts"),
        *xs,
        last["QoS"].alias("y"),
        F.when(F.col("window") < cut, "train").otherwise("validation").alias("split"),
    )


def lstm_training_set(telemetry: DataFrame, seq_len: int = 10,
                      buckets: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scaled ten-step windows of the resampled training set, and the scaler table.

    The bucketed set feeds both the scaler fit and the windows, so it is materialised
    once (see ``materialize``) unless the caller passes it.
    """
    if buckets is None:
        buckets = materialize(resample_training(training_set(telemetry)))
    params = minmax_by_cluster(buckets)
    scaled = apply_cluster_minmax(buckets, params, require=False)
    return cluster_windows(scaled, seq_len), params


def is_fitted_on() -> Column:
    """Training windows; a first window belongs to them unless it is its cluster's only one."""
    return (F.col("split") == "train") | (F.col("window") == 0)


def fit_window_models(windows: DataFrame, ridge: float = 1e-3) -> DataFrame:
    """Per cluster linear model on the flattened window inputs (ridge least squares).

    A cluster with a single window has no training split; its model is fitted on that window.
    """
    from qosmos.operators.forecast import fit_linear

    feats = F.flatten(F.array(*[F.col(f"x_{c}") for c in LSTM_INPUTS]))
    d = windows.filter(is_fitted_on()).withColumn("_f", feats).withColumn("_t", F.array("y"))
    n = 10 * len(LSTM_INPUTS)
    p = fit_linear(d.withColumnRenamed(CLUSTER, "series_id"), "_f", "_t", n, 1, ridge=ridge)
    return p.withColumnRenamed("series_id", CLUSTER)


def score_windows(windows: DataFrame, params: DataFrame, models: DataFrame | Callable) -> DataFrame:
    """Applies each cluster's model to its windows; returns unscaled QoS and a count per cluster.

    ``models`` is a table of linear weights per cluster ``(cluster, W, b)``, evaluated as a
    JVM expression, or a Python callable ``f(cluster, X) -> predictions`` run through
    ``mapInPandas`` on Arrow batches. A cluster without a model is an error.
    """
    feats = F.flatten(F.array(*[F.col(f"x_{c}") for c in LSTM_INPUTS]))
    d = windows.withColumn("_f", feats)
    if isinstance(models, DataFrame):
        d = d.join(models, CLUSTER, "left")
        d = d.withColumn("_check", F.when(F.col("W").isNull(), F.raise_error(F.concat(
            F.lit("no model for cluster "), F.col(CLUSTER)))).otherwise(F.lit(True))).filter("_check")
        from qosmos.operators.forecast import linear_yhat

        d = d.withColumn("_s", F.element_at(linear_yhat("_f"), 1))
    else:
        fn = models

        def run(batches):
            for pdf in batches:
                out = np.empty(len(pdf))
                for cl, idx in pdf.groupby(CLUSTER).groups.items():
                    x = np.stack(pdf.loc[idx, "_f"].to_numpy())
                    out[pdf.index.get_indexer(idx)] = np.asarray(fn(cl, x), dtype=float).reshape(-1)
                yield pdf.assign(_s=out)

        schema = StructType([*d.schema.fields, StructField("_s", DoubleType())])
        d = d.mapInPandas(run, schema)
    qp = params.filter(F.col("feature") == "QoS").select(CLUSTER, F.col("min").alias("_lo"), F.col("max").alias("_hi"))
    d = d.join(qp, CLUSTER, "left")
    d = d.withColumn("_check", F.when(F.col("_lo").isNull(), F.raise_error(F.concat(
        F.lit("no stored scaler parameters for cluster "), F.col(CLUSTER)))).otherwise(F.lit(True))).filter("_check")
    pred = F.col("_lo") + F.col("_s") * (F.col("_hi") - F.col("_lo"))
    cnt = windows.groupBy(CLUSTER).agg(F.count(F.lit(1)).alias("predictions"))
    return d.select(CLUSTER, "window", "target_ts", pred.alias("pred")).join(cnt, CLUSTER)


def save_predictor(path: str, scalers: DataFrame, models: DataFrame) -> None:
    """Stores one model version: the scaler parameters and the model of every cluster.

    ``path`` is the version's folder, as a model registry names it; an existing one is refused.
    """
    scalers.write.parquet(f"{path}/scalers")
    models.write.parquet(f"{path}/models")


def load_predictor(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(scalers, models)`` of a stored model version."""
    return spark.read.parquet(f"{path}/scalers"), spark.read.parquet(f"{path}/models")


def batch_scoring(telemetry: DataFrame, params: DataFrame, models: DataFrame | Callable,
                  buckets: DataFrame | None = None) -> DataFrame:
    """Windows scaled with stored parameters (not refitted), scored per cluster."""
    if buckets is None:
        buckets = resample_training(training_set(telemetry))
    scaled = apply_cluster_minmax(buckets, params, require=True)
    return score_windows(cluster_windows(scaled), params, models)


__all__ = [
    "batch_scoring",
    "first_telemetry_per_key",
    "fit_window_models",
    "forecast_qos",
    "inference_set",
    "is_fitted_on",
    "load_predictor",
    "lstm_training_set",
    "naive_forecast",
    "save_predictor",
    "score_windows",
    "training_set",
]

