"""Forecast evaluation: error metrics, correlation scores, losses, model comparison.

Metrics are single grouped aggregations (sums combine map-side), except where a
statistic needs group means first (RSE, R², correlation): those use a second pass
joined on the small per-group means table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qosmos.functions.scalar import nan_to_null
from qosmos.schema import CLUSTER, LATENCY, TS


def forecast_pairs(forecasts: DataFrame, telemetry: DataFrame) -> DataFrame:
    """(cluster, p, t): logged forecasts matched to the observed mean latency at their second.

    Truth is the mean realtime latency (NULL/NaN ignored) of telemetry rows with the same
    cluster and epoch second; unmatched forecasts drop; repeated forecasts count each time.
    """
    truth = (
        telemetry.filter(F.col(CLUSTER).isNotNull())
        .groupBy(CLUSTER, F.unix_seconds(TS).alias("_sec"))
        .agg(F.avg(nan_to_null(LATENCY)).alias("t"))
        .filter(F.col("t").isNotNull())
    )
    fc = forecasts.filter(F.col(CLUSTER).isNotNull() & ~F.isnan(LATENCY)).select(
        CLUSTER, F.col(TS).alias("_sec"), F.col(LATENCY).alias("p")
    )
    return fc.join(truth, [CLUSTER, "_sec"]).select(CLUSTER, "p", "t")


def squares(value: str) -> Column:
    """Sum of squared deviations from the mean; exactly 0 for equal values, where rounding would leave a rest."""
    return F.when(F.min(value) == F.max(value), F.lit(0.0)).otherwise(F.var_pop(value) * F.count(value))


def error_metrics(pairs: DataFrame, keys: Sequence[str], p: str = "p", t: str = "t",
                  count_name: str = "pairs") -> DataFrame:
    """MAE, MSE, RMSE, MAPE, MSPE (fractions, over t ≠ 0) and RSE per group."""
    keys = list(keys)
    e = F.col(p) - F.col(t)
    rel = F.when(F.col(t) != 0, e / F.col(t))
    base = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(rel)).alias("mape"),
        F.avg(rel * rel).alias("mspe"),
        F.sum(e * e).alias("_sse"),
        squares(t).alias("_sst"),
    )
    rse = F.when(F.col("_sst") != 0, F.sqrt("_sse") / F.sqrt("_sst"))
    return base.select(*keys, F.col(count_name).cast("long"), "mae", "mse", F.sqrt("mse").alias("rmse"),
                      "mape", "mspe", rse.alias("rse"))


def r2_residuals(pairs: DataFrame, keys: Sequence[str] = (CLUSTER,)) -> DataFrame:
    """MAE, MSE, R² = 1 − SSE/SST (NULL when SST is 0) and mean residual (t − p)."""
    keys = list(keys)
    e = F.col("t") - F.col("p")
    base = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("_sse"),
        squares("t").alias("_sst"),
        F.avg(e).alias("mean_residual"),
    )
    r2 = F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return base.select(*keys, F.col("pairs").cast("long"), "mae", "mse", r2.alias("r2"), "mean_residual")


def loss_metrics(pairs: DataFrame, keys: Sequence[str] = (CLUSTER,)) -> DataFrame:
    """L1, L2, their even mix and smooth L1 of d = p − t."""
    keys = list(keys)
    d = F.col("p") - F.col("t")
    smooth = F.when(F.abs(d) < 1, F.lit(0.5) * d * d).otherwise(F.abs(d) - F.lit(0.5))
    out = pairs.groupBy(*keys).agg(
        F.avg(F.abs(d)).alias("l1"), F.avg(d * d).alias("l2"), F.avg(smooth).alias("smooth_l1")
    )
    return out.select(*keys, "l1", "l2", (F.lit(0.5) * F.col("l1") + F.lit(0.5) * F.col("l2")).alias("mix"),
                      "smooth_l1")


def backtest(rows: DataFrame) -> DataFrame:
    """Per window and step: truth, forecast, error and absolute error."""
    err = F.col("yhat") - F.col("y")
    return rows.select("series_id", "start", "step", "y", "yhat", err.alias("error"), F.abs(err).alias("abs_error"))


def corr_metric(rows: DataFrame, eps: float = 0.0, scale: float = 1.0) -> DataFrame:
    """Per series and step: Σ dt·dp / √Σ(dt²·dp²), with Pearson alongside.

    ``eps`` is added to the divisor and ``scale`` multiplies the score (both off by default).
    """
    keys = ["series_id", "step"]
    means = rows.groupBy(*keys).agg(F.avg("y").alias("_ym"), F.avg("yhat").alias("_pm"))
    d = rows.join(means, keys)
    dt = F.col("y") - F.col("_ym")
    dp = F.col("yhat") - F.col("_pm")
    s = d.groupBy(*keys).agg(
        F.sum(dt * dp).alias("_num"),
        F.sum(dt * dt * dp * dp).alias("_d4"),
        F.sum(dt * dt).alias("_tt"),
        F.sum(dp * dp).alias("_pp"),
        ((F.min("y") == F.max("y")) | (F.min("yhat") == F.max("yhat"))).alias("_constant"),
    )
    div = F.sqrt("_d4") + F.lit(eps)
    corr = F.when((div != 0) & ~F.col("_constant"), F.lit(scale) * F.col("_num") / div)
    pdiv = F.sqrt(F.col("_tt") * F.col("_pp"))
    pearson = F.when((pdiv != 0) & ~F.col("_constant"), F.col("_num") / pdiv)
    return s.select("series_id", F.col("step").cast("int"), corr.alias("corr"), pearson.alias("pearson"))


def series_errors(rows: DataFrame) -> DataFrame:
    """Per series: windows and the standard error metrics over all (window, step) pairs."""
    pairs = rows.select("series_id", "start", F.col("yhat").alias("p"), F.col("y").alias("t"))
    m = error_metrics(pairs, ["series_id"], count_name="_pairs")
    w = rows.groupBy("series_id").agg(F.count_distinct("start").alias("windows"))
    return m.join(w, "series_id").select("series_id", F.col("windows").cast("long"), "mae", "mse", "rmse",
                                         "mape", "mspe", "rse")


def compare_models(rows_by_model: dict[str, DataFrame]) -> DataFrame:
    """Per series and model: MSE and MAE; ``best`` marks the least MSE, ties to the earlier model."""
    parts = []
    for i, (name, rows) in enumerate(rows_by_model.items()):
        e = F.col("yhat") - F.col("y")
        parts.append(rows.groupBy("series_id").agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"))
                     .withColumn("model", F.lit(name)).withColumn("_ord", F.lit(i)))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    best = u.groupBy("series_id").agg(F.min(F.struct("mse", "_ord"))["_ord"].alias("_best"))
    return u.join(best, "series_id").select(
        "series_id", "model", "mse", "mae", (F.col("_ord") == F.col("_best")).alias("best")
    )


def select_best(candidates: DataFrame, group: str = "experiment", loss: str = "val_loss") -> DataFrame:
    """Per group, the candidate with the least loss; ties to the later created, then greater run_id."""
    pick = F.max(F.struct((-F.col(loss)).alias("_nl"), F.col("created"), F.col("run_id"), F.col("model")))
    out = candidates.groupBy(group).agg(pick.alias("_b"))
    return out.select(group, F.col("_b")["run_id"].alias("run_id"), F.col("_b")["model"].alias("model"),
                      (-F.col("_b")["_nl"]).alias(loss))
