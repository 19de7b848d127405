"""Forecasters over sliding windows of each series.

Windows come from ``windows.windows`` (one row per window, split membership by row
ranges). Linear models are fitted from sufficient statistics: each window contributes
its Gram products, summed per series by a grouped aggregation that combines map-side,
so a series of any length reduces to a (L+1)² table before anything leaves the task.
Only that small table per series reaches the NumPy solve. Forecasts are array
expressions evaluated JVM-side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qosmos.operators import windows as win
from qosmos.schema import LOAD_CHANNELS, LOAD_TARGET

KEY = win.KEY
DATE = win.DATE


def forecast_windows(df: DataFrame, seq_len: int = 10, pred_len: int = 3, target: str = LOAD_TARGET,
                     splits: Sequence[str] = ("test",)) -> DataFrame:
    """Windows with inputs x (seq_len), truth y (pred_len) and target dates, per split.

    A window belongs to a split when all its rows do; windows touching a NULL drop.
    """
    size = seq_len + pred_len
    w = win.windows(df, size, [target])
    vals = win.seq.field_array("_w", target)
    w = w.filter(F.forall(vals, lambda v: v.isNotNull()))
    bounds = win.overlap_bounds(F.col("_n"), seq_len)
    tags = [
        F.when((F.col("start") >= a) & (F.col("start") + F.lit(size) <= b), F.lit(name))
        for name, (a, b) in bounds.items()
        if name in splits
    ]
    w = w.withColumn("split", F.explode(F.filter(F.array(*tags), lambda s: s.isNotNull())))
    return w.select(
        KEY,
        "start",
        "split",
        F.slice(vals, 1, seq_len).alias("x"),
        F.slice(vals, seq_len + 1, pred_len).alias("y"),
        F.slice(win.seq.field_array("_w", DATE), seq_len + 1, pred_len).alias("dates"),
    )


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, v: acc + v)


def forecast_rows(w: DataFrame, yhat: Column) -> DataFrame:
    """One row per window and step: date, truth and forecast (``yhat`` is an array column)."""
    d = w.withColumn("_yhat", yhat)
    z = F.arrays_zip(F.col("dates").alias("date"), F.col("y").alias("y"), F.col("_yhat").alias("yhat"))
    out = d.select(KEY, "start", F.posexplode(z).alias("_i", "_r"))
    return out.select(
        KEY,
        F.col("start").cast("long").alias("start"),
        (F.col("_i") + 1).cast("int").alias("step"),
        F.col("_r")["date"].alias("date"),
        F.col("_r")["y"].alias("y"),
        F.col("_r")["yhat"].alias("yhat"),
    )


def naive_yhat(pred_len: int) -> Column:
    return F.array_repeat(F.element_at("x", -1), pred_len)


def forecast_naive(df: DataFrame, seq_len: int = 10, pred_len: int = 3) -> DataFrame:
    w = forecast_windows(df, seq_len, pred_len)
    return forecast_rows(w, naive_yhat(pred_len))


# Least squares -----------------------------------------------------------------------

def _partial_gram(feats: str, targets: str, nf: int, nt: int) -> Callable:
    """Per task and series: Z'Z (upper triangle), Z'T and the row count, Z = [features, 1]."""
    iu = np.triu_indices(nf + 1)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            rows = []
            for key, g in pdf.groupby(KEY, sort=False):
                z = np.column_stack([np.stack(g[feats].to_numpy()), np.ones(len(g))])
                t = np.stack(g[targets].to_numpy())
                vals = np.concatenate([(z.T @ z)[iu], (z.T @ t).ravel(), [float(len(g))]])
                rows.append((key, vals))
            yield pd.DataFrame({KEY: [r[0] for r in rows], "_v": [r[1] for r in rows]})

    return run


def gram_table(train: DataFrame, feats: str, targets: str, nf: int, nt: int) -> DataFrame:
    """Sufficient statistics of least squares per series: ``(series_id, g array<double>)``.

    Each task reduces its windows to one vector per series with NumPy; Spark then sums
    the vectors entry by entry (a grouped sum on (series, entry)), so the shuffle carries
    model-sized partial sums, never windows.
    """
    part = train.select(KEY, F.col(feats).alias("_f"), F.col(targets).alias("_t")).mapInPandas(
        _partial_gram("_f", "_t", nf, nt), f"{KEY} string, _v array<double>")
    cells = part.select(KEY, F.posexplode("_v").alias("_i", "_x"))
    sums = cells.groupBy(KEY, "_i").agg(F.sum("_x").alias("_x"))
    return sums.groupBy(KEY).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_x"))), lambda e: e["_x"]).alias("g"))


def _solve(nf: int, nt: int, ridge: float) -> Callable:
    iu = np.triu_indices(nf + 1)
    ng = len(iu[0])

    def solve(batches):
        for pdf in batches:
            out_w, out_b = [], []
            for v in pdf["g"]:
                v = np.asarray(v, dtype=float)
                g = np.zeros((nf + 1, nf + 1))
                g[iu] = v[:ng]
                g = g + np.triu(g, 1).T
                c = v[ng:ng + (nf + 1) * nt].reshape(nf + 1, nt)
                if ridge > 0:
                    scale = np.trace(g[:nf, :nf]) / max(nf, 1)
                    g[:nf, :nf] += ridge * max(scale, 1e-12) * np.eye(nf)
                sol = np.linalg.pinv(g, rcond=1e-12, hermitian=True) @ c  # (nf+1) x nt
                out_w.append([sol[:nf, h].tolist() for h in range(nt)])
                out_b.append(sol[nf, :].tolist())
            yield pd.DataFrame({KEY: pdf[KEY].to_numpy(), "W": out_w, "b": out_b})

    return solve


def solve_gram(gram: DataFrame, nf: int, nt: int, ridge: float = 0.0) -> DataFrame:
    """Minimum-norm (or ridge) solution per series from its Gram table."""
    return gram.mapInPandas(_solve(nf, nt, ridge), f"{KEY} string, W array<array<double>>, b array<double>")


def fit_linear(train: DataFrame, feats: str, targets: str, nf: int, nt: int, ridge: float = 0.0) -> DataFrame:
    """Minimum-norm least squares per series: ``(series_id, W array<array<double>>, b array<double>)``.

    ``W`` is nt × nf (one row per output step). Each series' solve sees only its summed
    Gram matrix, never its windows.
    """
    return solve_gram(gram_table(train, feats, targets, nf, nt), nf, nt, ridge)


def linear_yhat(feats: str, params_w: str = "W", params_b: str = "b") -> Column:
    return F.zip_with(F.col(params_w), F.col(params_b), lambda wrow, b: b + _dot(wrow, F.col(feats)))


def _relative(x: Column, y: Column | None = None):
    last = F.element_at(x, -1)
    z = F.transform(x, lambda v: v - last)
    t = None if y is None else F.transform(y, lambda v: v - last)
    return z, t, last


def forecast_linear(df: DataFrame, seq_len: int = 10, pred_len: int = 3, relative: bool = False) -> DataFrame:
    """Affine map from the last seq_len values to the next pred_len, least squares per series.

    With ``relative`` the map works on values minus the window's last value (NLinear).
    """
    w = forecast_windows(df, seq_len, pred_len, splits=("train", "test"))
    if relative:
        z, t, last = _relative(F.col("x"), F.col("y"))
        w = w.withColumn("_f", z).withColumn("_t", t).withColumn("_last", last)
    else:
        w = w.withColumn("_f", F.col("x")).withColumn("_t", F.col("y")).withColumn("_last", F.lit(0.0))
    params = fit_linear(w.filter(F.col("split") == "train"), "_f", "_t", seq_len, pred_len)
    test = w.filter(F.col("split") == "test").join(params, KEY)
    yhat = F.transform(linear_yhat("_f"), lambda v: v + F.col("_last"))
    return forecast_rows(test, yhat)


def forecast_all_channels(df: DataFrame, seq_len: int = 10, pred_len: int = 3, mode: str = "M") -> DataFrame:
    """One affine map per series, shared by its standardised channels, from their last values to the next ones.

    In mode ``M`` all channels are fitted and forecast, in mode ``MS`` only the target. The
    map is solved from products summed over all train windows and channels. A window with a
    NULL in any channel drops. Returns one row per test window, step and channel, in the
    channel's own units.
    """
    if mode not in ("M", "MS"):
        raise ValueError("mode must be 'M' or 'MS'")
    channels = LOAD_CHANNELS if mode == "M" else [LOAD_TARGET]
    size = seq_len + pred_len
    w = win.windows(df, size, LOAD_CHANNELS).filter(
        F.forall("_w", lambda r: reduce(and_, (r[c].isNotNull() for c in LOAD_CHANNELS))))
    bounds = win.overlap_bounds(F.col("_n"), seq_len)
    tags = [F.when((F.col("start") >= a) & (F.col("start") + size <= b), F.lit(name)) for name, (a, b) in bounds.items() if name != "validation"]
    w = w.withColumn("split", F.explode(F.filter(F.array(*tags), lambda s: s.isNotNull())))
    scales = win.standard_params(df, channels).groupBy(KEY).agg(F.map_from_entries(F.collect_list(
        F.struct("channel", F.struct("mean", F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("sd"))))).alias("_scales"))
    each = w.join(scales, KEY).withColumn("_c", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), win.seq.field_array("_w", c).alias("own")) for c in channels])))
    each = each.withColumn("_s", F.col("_scales")[F.col("_c")["channel"]])
    scaled = F.transform(F.col("_c")["own"], lambda v: (v - F.col("_s")["mean"]) / F.col("_s")["sd"])
    each = each.select(
        KEY, "start", "split", F.col("_c")["channel"].alias("channel"), "_s", F.slice(scaled, 1, seq_len).alias("x"), F.slice(scaled, seq_len + 1, pred_len).alias("_t"),
        F.slice(F.col("_c")["own"], seq_len + 1, pred_len).alias("y"), F.slice(win.seq.field_array("_w", DATE), seq_len + 1, pred_len).alias("dates"))
    params = fit_linear(each.filter(F.col("split") == "train"), "x", "_t", seq_len, pred_len)
    test = each.filter(F.col("split") == "test").join(params, KEY)
    yhat = F.transform(linear_yhat("x"), lambda v: v * F.col("_s")["sd"] + F.col("_s")["mean"])
    rows = test.select(KEY, "start", "channel", F.posexplode(F.arrays_zip("dates", "y", yhat.alias("yhat"))).alias("_i", "_r"))
    return rows.select(KEY, F.col("start").cast("long").alias("start"), (F.col("_i") + 1).cast("int").alias("step"), "channel",
                       F.col("_r")["dates"].alias("date"), F.col("_r")["y"].alias("y"), F.col("_r")["yhat"].alias("yhat"))


def moving_trend(x: Column, length: int, kernel: int = 25) -> Column:
    """Centred moving average inside one window, padded with copies of its first/last value."""
    p = (kernel - 1) // 2

    def at(j):
        idx = F.sequence(j - p, j + p)
        vals = F.transform(idx, lambda m: F.element_at(x, F.least(F.greatest(m, F.lit(0)), F.lit(length - 1)) + 1))
        return F.aggregate(vals, F.lit(0.0), lambda a, v: a + v) / F.lit(kernel)

    return F.transform(F.sequence(F.lit(0), F.lit(length - 1)), at)


def forecast_dlinear(df: DataFrame, seq_len: int = 10, pred_len: int = 3, kernel: int = 25,
                     ridge: float = 1e-6) -> DataFrame:
    """Linear map of the in-window trend plus a linear map of the seasonal rest.

    Trend and seasonal parts together are collinear, so a small ridge term picks one
    of the equivalent weight sets.
    """
    w = forecast_windows(df, seq_len, pred_len, splits=("train", "test"))
    trend = moving_trend(F.col("x"), seq_len, kernel)
    w = w.withColumn("_trend", trend)
    w = w.withColumn("_f", F.concat("_trend", F.zip_with("x", "_trend", lambda a, b: a - b)))
    params = fit_linear(w.filter(F.col("split") == "train"), "_f", "y", 2 * seq_len, pred_len, ridge=ridge)
    test = w.filter(F.col("split") == "test").join(params, KEY)
    return forecast_rows(test, linear_yhat("_f"))


def ets_yhat(alpha: float, beta: float | None, pred_len: int) -> Column:
    """Simple or Holt exponential smoothing folded over each window's inputs."""
    x = F.col("x")
    if beta is None:
        level = F.aggregate(F.slice(x, 2, F.size(x) - 1), F.element_at(x, 1),
                            lambda lv, v: F.lit(alpha) * v + F.lit(1 - alpha) * lv)
        return F.array_repeat(level, pred_len)

    def step(acc, v):
        lv = F.lit(alpha) * v + F.lit(1 - alpha) * (acc["l"] + acc["b"])
        return F.struct(lv.alias("l"), (F.lit(beta) * (lv - acc["l"]) + F.lit(1 - beta) * acc["b"]).alias("b"))

    # j = 0 gives l0 = x0, b0 = x1 - x0; j = 1 is the first update.
    first = F.struct(F.element_at(x, 1).alias("l"), (F.element_at(x, 2) - F.element_at(x, 1)).alias("b"))
    state = F.aggregate(F.slice(x, 2, F.size(x) - 1), first, step)
    return F.transform(F.sequence(F.lit(1), F.lit(pred_len)), lambda h: state["l"] + h.cast("double") * state["b"])


def forecast_ets(df: DataFrame, alpha: float = 0.5, beta: float | None = None, seq_len: int = 10,
                 pred_len: int = 3) -> DataFrame:
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    w = forecast_windows(df, seq_len, pred_len)
    return forecast_rows(w, ets_yhat(alpha, beta, pred_len))


# Autoregression on differences ---------------------------------------------------------

MAX_AR = 5


def _ar_select(batches):
    for pdf in batches:
        rows = []
        for _, r in pdf.iterrows():
            k = MAX_AR + 2  # intercept, lags 1..5, target
            g = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    g[i, j] = g[j, i] = r[f"g_{i}_{j}"]
            m = r["m"]
            best = None
            for p in range(MAX_AR + 1):
                idx = list(range(p + 1))
                a = g[np.ix_(idx, idx)]
                c = g[idx, k - 1]
                coef = np.linalg.pinv(a, rcond=1e-12, hermitian=True) @ c
                sse = max(g[k - 1, k - 1] - coef @ c, 1e-300)
                aic = m * np.log(sse / m) + 2 * (p + 1)
                if best is None or aic < best[0] - 1e-12:
                    best = (aic, p, coef)
            _, p, coef = best
            phi = list(coef[1:]) + [0.0] * (MAX_AR - p)
            rows.append((r[KEY], float(coef[0]), phi, int(p)))
        yield pd.DataFrame(rows, columns=[KEY, "c", "phi", "order"])


def fit_autoreg(df: DataFrame, target: str = LOAD_TARGET, season: int = 1) -> DataFrame:
    """Per series: AR order 0..5 on the train rows' differences from the value ``season`` rows before, chosen by AIC."""
    size = MAX_AR + 1 + season  # values giving MAX_AR + 1 differences
    w = win.windows(df, size, [target])
    vals = win.seq.field_array("_w", target)
    tr = F.floor(F.col("_n").cast("double") * F.lit(0.7))
    w = w.filter((F.col("start") + F.lit(size) <= tr) & F.forall(vals, lambda v: v.isNotNull()))
    diffs = F.transform(F.sequence(F.lit(season + 1), F.lit(size)), lambda i: F.element_at(vals, i) - F.element_at(vals, i - season))
    # z = [1, d_{t-1}, ..., d_{t-5}, d_t]
    z = F.concat(F.array(F.lit(1.0)), F.reverse(F.slice(diffs, 1, MAX_AR)), F.slice(diffs, MAX_AR + 1, 1))
    d = w.withColumn("_z", z)
    k = MAX_AR + 2
    exprs = [F.sum(F.col("_z")[i] * F.col("_z")[j]).alias(f"g_{i}_{j}") for i in range(k) for j in range(i, k)]
    g = d.groupBy(KEY).agg(*exprs, F.count(F.lit(1)).alias("m"))
    return g.mapInPandas(_ar_select, f"{KEY} string, c double, phi array<double>, order int")


def autoreg_yhat(pred_len: int, season: int = 1) -> Column:
    """Continues x step by step: the value ``season`` steps before plus the difference that the model expects."""
    def step(acc, _h):
        def difference(k):
            return F.coalesce(F.try_element_at(acc, -k) - F.try_element_at(acc, -k - season), F.lit(0.0))

        expected = sum((F.element_at("phi", k) * difference(F.lit(k)) for k in range(1, MAX_AR + 1)), F.col("c"))
        return F.concat(acc, F.array(F.element_at(acc, -season) + expected))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(pred_len)), F.col("x"), step)
    return F.slice(path, -pred_len, pred_len)


def forecast_autoreg(df: DataFrame, seq_len: int = 10, pred_len: int = 3, season: int = 1) -> DataFrame:
    """Autoregression on differences; with a ``season`` above 1, windows need that many values and MAX_AR more."""
    if season > 1 and seq_len < season + MAX_AR:
        raise ValueError("windows are too short for the season")
    params = fit_autoreg(df, season=season)
    test = forecast_windows(df, seq_len, pred_len).join(params, KEY)
    return forecast_rows(test, autoreg_yhat(pred_len, season))


# Tree ensembles (MLlib) ----------------------------------------------------------------

#: Each partition sends statistics of all tree nodes, so partitions shouldn't be smaller than the cores need.
ROWS_PER_PARTITION = 4_000_000


def _step_rows(w: DataFrame, seq_len: int, pred_len: int) -> DataFrame:
    """One row per window and step with last-value-relative lags, the step and the label."""
    last = F.element_at("x", -1)
    rel = F.transform("x", lambda v: v - last)
    z = F.arrays_zip(F.col("dates").alias("date"), F.col("y").alias("y"))
    d = w.select(KEY, "start", "split", "x", rel.alias("_rel"), last.alias("_last"),
                 F.posexplode(z).alias("_i", "_r"))
    return d.select(
        KEY, "start", "split", "_rel", "_last",
        (F.col("_i") + 1).alias("step"),
        F.col("_r")["date"].alias("date"),
        F.col("_r")["y"].alias("y"),
        (F.col("_r")["y"] - F.col("_last")).alias("label"),
    )


def spread_windows(windows: DataFrame, rows: int) -> DataFrame:
    """Deals windows evenly over all cores for training that reads them many times.

    Shuffled windows are few bytes but much work, so partitions made by size would leave
    most cores idle. ``rows`` is about the number of training rows; a partition gets up to
    ROWS_PER_PARTITION of them.
    """
    parts = max(windows.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))
    return windows.repartition(parts, KEY, "start")


def forecast_trees(df: DataFrame, model: str = "gbt", seq_len: int = 10, pred_len: int = 3,
                   num_trees: int = 100, max_depth: int = 10, max_iter: int = 50, seed: int = 7) -> DataFrame:
    """Tree ensembles on lag features and the step, trained with MLlib on train windows.

    One distributed ensemble serves all series: features are the window's values relative
    to its last value plus the step, and the label is the change from the last value, so
    series at different levels share one model.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

    w = spread_windows(forecast_windows(df, seq_len, pred_len, splits=("train", "test")), df.count() * pred_len)
    rows = _step_rows(w, seq_len, pred_len)
    rows = rows.withColumn("_lags", array_to_vector("_rel")).withColumn("_step", F.col("step").cast("double"))
    feats = VectorAssembler(inputCols=["_lags", "_step"], outputCol="features").transform(rows)
    train = feats.filter(F.col("split") == "train")
    if model == "gbt":
        est = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=5, seed=seed)
    else:
        est = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed)
    fitted = est.fit(train)
    test = fitted.transform(feats.filter(F.col("split") == "test"))
    return test.select(
        KEY,
        F.col("start").cast("long"),
        F.col("step").cast("int"),
        "date",
        "y",
        (F.col("_last") + F.col("prediction")).alias("yhat"),
    )


# Per-series fitting with losses, and regression on step features -------------------------

def _mse(pred: Column, truth: Column) -> Column:
    errs = F.zip_with(pred, truth, lambda p, t: (p - t) * (p - t))
    return F.aggregate(errs, F.lit(0.0), lambda a, v: a + v)


def fit_per_series(df: DataFrame, seq_len: int = 10, pred_len: int = 3,
                   estimator: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One model per series with train and validation loss.

    ``estimator`` maps the train windows ``(series_id, x, y)`` to ``(series_id, W, b)``;
    the default is minimum-norm least squares. Losses are mean squared errors over the
    windows and steps of each split (NULL without validation windows).
    """
    w = forecast_windows(df, seq_len, pred_len, splits=("train", "validation"))
    train = w.filter(F.col("split") == "train")
    if estimator is None:
        params = fit_linear(train, "x", "y", seq_len, pred_len)
    else:
        params = estimator(train.select(KEY, "x", "y"))
    scored = w.join(params, KEY).withColumn("_se", _mse(linear_yhat("x"), F.col("y")))
    losses = scored.groupBy(KEY).agg(
        (F.sum(F.when(F.col("split") == "train", F.col("_se"))) /
         (F.count_if(F.col("split") == "train") * F.lit(pred_len))).alias("train_loss"),
        (F.sum(F.when(F.col("split") == "validation", F.col("_se"))) /
         (F.count_if(F.col("split") == "validation") * F.lit(pred_len))).alias("val_loss"),
    )
    return params.join(losses, KEY).select(
        KEY, F.flatten("W").alias("weights"), F.col("b").alias("bias"), "train_loss", "val_loss"
    )


def forecast_regression(df: DataFrame, seq_len: int = 10, ridge: float = 1e-8) -> DataFrame:
    """Per series regression from the window's lags to the next target, on held-out windows.

    Fitted from per-series Gram sums like ``forecast_linear``, with one output step.
    """
    w = forecast_windows(df, seq_len, 1, splits=("train", "test"))
    params = fit_linear(w.filter(F.col("split") == "train"), "x", "y", seq_len, 1, ridge=ridge)
    test = w.filter(F.col("split") == "test").join(params, KEY)
    return forecast_rows(test, linear_yhat("x"))
