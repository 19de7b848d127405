"""Jobs over the hourly load benchmark: splits, windows, scalers, forecasters, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qosmos.functions.scalar import calendar_fields as cal_fields
from qosmos.functions.scalar import calendar_scaled as cal_scaled
from qosmos.operators import evaluate as ev
from qosmos.operators import forecast as fc
from qosmos.operators import series as sr
from qosmos.operators import windows as wn
from qosmos.sources.sinks import delivered, save_params
from qosmos.sources.tables import output_dir, read_table


def _load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_series")


def calendar_fields(spark: SparkSession, tables_dir: str, freq: str = "h") -> DataFrame:
    d = _load(spark, tables_dir)
    f = cal_fields(F.col("date"), freq)
    return d.select("series_id", "date", *[f[k].alias(k) for k in ("month", "day", "weekday", "hour", "minute")])


def calendar_scaled(spark: SparkSession, tables_dir: str, freq: str = "h") -> DataFrame:
    d = _load(spark, tables_dir)
    f = cal_scaled(F.col("date"), freq)
    names = ("second", "minute", "hour", "weekday", "day", "yearday", "month", "week")
    return d.select("series_id", "date", *[f[k].alias(k) for k in names])


def select_features(spark: SparkSession, tables_dir: str, mode: str = "M") -> DataFrame:
    return wn.select_features(_load(spark, tables_dir), mode)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series indicators (vocabulary from training rows) placed before the load columns."""
    d = wn.positions(_load(spark, tables_dir))
    out = wn.one_hot(d, ["series_id"], fit=wn.fit_rows(0.7))
    return out.drop("_rn", "_n")


def split_overlap(spark: SparkSession, tables_dir: str, seq_len: int = 10) -> DataFrame:
    return wn.split_overlap(_load(spark, tables_dir), seq_len)


def split_fixed(spark: SparkSession, tables_dir: str, seq_len: int = 10) -> DataFrame:
    return wn.split_fixed(_load(spark, tables_dir), seq_len)


def windows_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wn.windows_next(_load(spark, tables_dir))


def windows_seq2seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wn.windows_seq2seq(_load(spark, tables_dir))


def window_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wn.window_latest(_load(spark, tables_dir))


def patchify(spark: SparkSession, tables_dir: str, patch_len: int = 16, stride: int = 8) -> DataFrame:
    return wn.patchify(wn.windows_seq2seq(_load(spark, tables_dir)), patch_len, stride)


def scale_minmax(spark: SparkSession, tables_dir: str, scaler_dir: str | None = None) -> DataFrame:
    """Channels scaled by their range, which is stored in ``scaler_dir`` (a new folder by default)."""
    d = _load(spark, tables_dir)
    params = delivered(wn.minmax_params(d), scaler_dir or output_dir(spark, "minmax-scalers"))
    return wn.apply_minmax(d, params).select(d.columns)


def scale_standard(spark: SparkSession, tables_dir: str, scaler_dir: str | None = None) -> DataFrame:
    """Channels scaled by mean and deviation, which are stored in ``scaler_dir`` (a new folder by default)."""
    d = _load(spark, tables_dir)
    params = delivered(wn.standard_params(d), scaler_dir or output_dir(spark, "standard-scalers"))
    return wn.apply_standard(d, params).select(d.columns)


def normalize_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wn.normalize_window(wn.windows_seq2seq(_load(spark, tables_dir)))


def decompose(spark: SparkSession, tables_dir: str, kernel: int = 25) -> DataFrame:
    return sr.decompose(_load(spark, tables_dir), [kernel])


def decompose_multi(spark: SparkSession, tables_dir: str, kernels: tuple[int, ...] = (13, 25, 49)) -> DataFrame:
    return sr.decompose(_load(spark, tables_dir), list(kernels))


def top_periods(spark: SparkSession, tables_dir: str, factor: float = 1.0) -> DataFrame:
    return sr.top_periods(_load(spark, tables_dir), factor)


def forecast_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_naive(_load(spark, tables_dir))


def forecast_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_linear(_load(spark, tables_dir))


def forecast_nlinear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_linear(_load(spark, tables_dir), relative=True)


def forecast_all_channels(spark: SparkSession, tables_dir: str, mode: str = "M") -> DataFrame:
    """Forecasts of all loads and the oil temperature by one map per station."""
    return fc.forecast_all_channels(_load(spark, tables_dir), mode=mode)


def forecast_dlinear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_dlinear(_load(spark, tables_dir))


def forecast_ets(spark: SparkSession, tables_dir: str, alpha: float = 0.5, beta: float | None = None) -> DataFrame:
    return fc.forecast_ets(_load(spark, tables_dir), alpha, beta)


def forecast_autoreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_autoreg(_load(spark, tables_dir))


def forecast_seasonal_autoreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of the oil temperature from its differences to the same hour of the day before."""
    return fc.forecast_autoreg(_load(spark, tables_dir), seq_len=36, season=24)


def forecast_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_trees(_load(spark, tables_dir), "gbt")


def forecast_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_trees(_load(spark, tables_dir), "forest", seq_len=10, pred_len=10)


def forecast_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear regression from the window's lags and the step to the target at that step."""
    return fc.forecast_regression(_load(spark, tables_dir))


def backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.backtest(fc.forecast_naive(_load(spark, tables_dir)))


def corr_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.corr_metric(fc.forecast_naive(_load(spark, tables_dir)))


def forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.series_errors(fc.forecast_naive(_load(spark, tables_dir)))


def forecaster_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _load(spark, tables_dir)
    return ev.compare_models({
        "naive": fc.forecast_naive(d),
        "linear": fc.forecast_linear(d),
        "nlinear": fc.forecast_linear(d, relative=True),
        "ets": fc.forecast_ets(d, 0.5),
    })


def fit_per_series(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """One model per series, stored in ``model_dir`` (a new folder by default)."""
    return delivered(fc.fit_per_series(_load(spark, tables_dir)), model_dir or output_dir(spark, "series-models"))


def seq2seq_training_set(spark: SparkSession, tables_dir: str, scaler_dir: str | None = None) -> DataFrame:
    """Scaled windows with their calendar marks; the scalers are stored in ``scaler_dir`` (a new folder by default)."""
    windows, scalers = wn.seq2seq_training_set(_load(spark, tables_dir))
    save_params(scalers, scaler_dir or output_dir(spark, "seq2seq-scalers"))
    return windows


# Reference SQL (DuckDB dialect) over the tables as views, used to test the jobs above.

CALENDAR_FIELDS_SQL = """
WITH d AS (SELECT series_id, date, date AT TIME ZONE 'UTC' AS u FROM load_series)
SELECT series_id, date, month(u)::INTEGER AS month, day(u)::INTEGER AS day, (isodow(u) - 1)::INTEGER AS weekday,
       hour(u)::INTEGER AS hour, NULL::INTEGER AS minute
FROM d
"""

CALENDAR_SCALED_SQL = """
WITH d AS (SELECT series_id, date, date AT TIME ZONE 'UTC' AS u FROM load_series)
SELECT series_id, date, NULL::DOUBLE AS second, NULL::DOUBLE AS minute, hour(u) / 23.0 - 0.5 AS hour,
       (isodow(u) - 1) / 6.0 - 0.5 AS weekday, (day(u) - 1) / 30.0 - 0.5 AS day,
       (dayofyear(u) - 1) / 365.0 - 0.5 AS yearday, NULL::DOUBLE AS month, NULL::DOUBLE AS week
FROM d
"""

SELECT_FEATURES_SQL = "SELECT series_id, date, hufl, hull, mufl, mull, lufl, lull, ot FROM load_series"

_POSITIONS = """
p AS (
  SELECT *, (row_number() OVER (PARTITION BY series_id ORDER BY date) - 1)::BIGINT AS r,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM load_series
)
"""

SPLIT_OVERLAP_SQL = "WITH " + _POSITIONS + """
SELECT series_id, date, r AS row, 'train' AS split FROM p WHERE r < floor(0.7::DOUBLE * n)
UNION ALL
SELECT series_id, date, r, 'validation' FROM p WHERE r >= floor(0.7::DOUBLE * n) - 10 AND r < n - floor(0.2::DOUBLE * n)
UNION ALL
SELECT series_id, date, r, 'test' FROM p WHERE r >= n - floor(0.2::DOUBLE * n) - 10
"""

SPLIT_FIXED_SQL = "WITH " + _POSITIONS + """
SELECT series_id, date, r AS row, 'train' AS split FROM p WHERE r < 12 * 720
UNION ALL
SELECT series_id, date, r, 'validation' FROM p WHERE r >= 12 * 720 - 10 AND r < 16 * 720
UNION ALL
SELECT series_id, date, r, 'test' FROM p WHERE r >= 16 * 720 - 10 AND r < 20 * 720
"""

_TEST_WINDOWS = """
b AS (
  SELECT series_id, date, ot,
    (row_number() OVER w - 1)::BIGINT AS i, count(*) OVER (PARTITION BY series_id) AS n,
    count(ot) OVER (w ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS c13,
    count(*) OVER (w ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS r13,
    ot AS x0, lead(ot, 1) OVER w AS x1, lead(ot, 2) OVER w AS x2, lead(ot, 3) OVER w AS x3,
    lead(ot, 4) OVER w AS x4, lead(ot, 5) OVER w AS x5, lead(ot, 6) OVER w AS x6, lead(ot, 7) OVER w AS x7,
    lead(ot, 8) OVER w AS x8, lead(ot, 9) OVER w AS x9,
    lead(ot, 10) OVER w AS y1, lead(ot, 11) OVER w AS y2, lead(ot, 12) OVER w AS y3,
    lead(date, 10) OVER w AS d1, lead(date, 11) OVER w AS d2, lead(date, 12) OVER w AS d3
  FROM load_series WINDOW w AS (PARTITION BY series_id ORDER BY date)
),
t AS (SELECT * FROM b WHERE r13 = 13 AND c13 = 13 AND i >= n - floor(0.2::DOUBLE * n) - 10),
s AS (
  SELECT series_id, i AS start, k.step::INTEGER AS step,
    CASE k.step WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END AS date,
    CASE k.step WHEN 1 THEN y1 WHEN 2 THEN y2 ELSE y3 END AS y,
    x9 AS naive,
    0.5 * x9 + 0.25 * x8 + 0.125 * x7 + 0.0625 * x6 + 0.03125 * x5 + 0.015625 * x4 + 0.0078125 * x3
      + 0.00390625 * x2 + 0.001953125 * x1 + 0.001953125 * x0 AS ets
  FROM t CROSS JOIN (VALUES (1), (2), (3)) k(step)
)
"""

FORECAST_NAIVE_SQL = "WITH " + _TEST_WINDOWS + "SELECT series_id, start, step, date, y, naive AS yhat FROM s"

FORECAST_ETS_SQL = "WITH " + _TEST_WINDOWS + "SELECT series_id, start, step, date, y, ets AS yhat FROM s"

BACKTEST_SQL = "WITH " + _TEST_WINDOWS + """
SELECT series_id, start, step, y, naive AS yhat, naive - y AS error, abs(naive - y) AS abs_error FROM s
"""

FORECAST_EVALUATION_SQL = "WITH " + _TEST_WINDOWS + """
, m AS (SELECT *, avg(y) OVER (PARTITION BY series_id) AS ym FROM s)
SELECT series_id, count(DISTINCT start)::BIGINT AS windows,
  avg(abs(naive - y)) AS mae, avg((naive - y) ^ 2) AS mse, sqrt(avg((naive - y) ^ 2)) AS rmse,
  avg(CASE WHEN y <> 0 THEN abs((naive - y) / y) END) AS mape,
  avg(CASE WHEN y <> 0 THEN ((naive - y) / y) ^ 2 END) AS mspe,
  CASE WHEN sum((y - ym) ^ 2) <> 0 THEN sqrt(sum((y - naive) ^ 2)) / sqrt(sum((y - ym) ^ 2)) END AS rse
FROM m GROUP BY series_id
"""

CORR_METRIC_SQL = "WITH " + _TEST_WINDOWS + """
, m AS (SELECT *, y - avg(y) OVER (PARTITION BY series_id, step) AS dt,
               naive - avg(naive) OVER (PARTITION BY series_id, step) AS dp FROM s),
g AS (SELECT series_id, step, sum(dt * dp) AS num, sum(dt * dt * dp * dp) AS d4, sum(dt * dt) AS tt, sum(dp * dp) AS pp
      FROM m GROUP BY series_id, step)
SELECT series_id, step, CASE WHEN sqrt(d4) <> 0 THEN num / sqrt(d4) END AS corr,
       CASE WHEN sqrt(tt * pp) <> 0 THEN num / sqrt(tt * pp) END AS pearson
FROM g
"""

WINDOWS_SEQ2SEQ_SQL = """
WITH b AS (
  SELECT series_id, (row_number() OVER w - 1)::BIGINT AS start,
    count(*) OVER (w ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS r13,
    list(ot) OVER (w ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS x,
    list(ot) OVER (w ROWS BETWEEN 4 FOLLOWING AND 12 FOLLOWING) AS y,
    list(date) OVER (w ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS x_dates,
    list(date) OVER (w ROWS BETWEEN 4 FOLLOWING AND 12 FOLLOWING) AS y_dates
  FROM load_series WINDOW w AS (PARTITION BY series_id ORDER BY date)
)
SELECT series_id, start, x, y, x_dates, y_dates FROM b WHERE r13 = 13
"""

WINDOW_LATEST_SQL = "WITH " + _POSITIONS + """
SELECT series_id, list(ot ORDER BY date) AS x, max(date) AS last_date,
       [max(date) + INTERVAL 1 HOUR, max(date) + INTERVAL 2 HOUR, max(date) + INTERVAL 3 HOUR] AS future
FROM p WHERE r >= n - 10 GROUP BY series_id
"""

DECOMPOSE_SQL = """
WITH b AS (
  SELECT series_id, date, ot AS x, (row_number() OVER w - 1) AS r,
    sum(ot) OVER (w ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS s,
    count(*) OVER (w ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS c,
    first_value(ot) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fv,
    last_value(ot) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lv
  FROM load_series WHERE ot IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY date)
), t AS (
  SELECT *, (s + greatest(12 - r, 0) * fv + (25 - c - greatest(12 - r, 0)) * lv) / 25.0 AS trend FROM b
)
SELECT series_id, date, x, trend, x - trend AS seasonal FROM t
"""


def _scale_sql(kind: str) -> str:
    chans = ["hufl", "hull", "mufl", "mull", "lufl", "lull", "ot"]
    if kind == "minmax":
        stats = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in chans)
        cols = ", ".join(
            f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
            for c in chans)
    else:
        stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in chans)
        cols = ", ".join(
            f"CASE WHEN s_{c} = 0 THEN {c} - m_{c} ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in chans)
    return ("WITH " + _POSITIONS + f", f AS (SELECT series_id, {stats} FROM p WHERE r < floor(0.7::DOUBLE * n) "
            f"GROUP BY series_id) SELECT p.series_id, p.date, {cols} FROM p LEFT JOIN f USING (series_id)")


SCALE_MINMAX_SQL = _scale_sql("minmax")
SCALE_STANDARD_SQL = _scale_sql("standard")

WINDOWS_NEXT_SQL = """
WITH b AS (
  SELECT series_id, (row_number() OVER w - 1)::BIGINT AS "window", count(*) OVER (PARTITION BY series_id) AS n,
    count(*) OVER (w ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING) AS r11,
    lead(date, 10) OVER w AS target_date,
    list([hufl, hull, mufl, mull, lufl, lull]) OVER (w ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS x,
    lead(ot, 10) OVER w AS y
  FROM load_series WINDOW w AS (PARTITION BY series_id ORDER BY date)
)
SELECT series_id, "window", target_date, x, y,
       CASE WHEN "window" < floor((n - 10) * 0.8::DOUBLE) THEN 'train' ELSE 'validation' END AS split
FROM b WHERE r11 = 11
"""

_SEQ_X = """
b AS (
  SELECT series_id, (row_number() OVER w - 1)::BIGINT AS start,
    count(*) OVER (w ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS r13,
    list(ot) OVER (w ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS x
  FROM load_series WINDOW w AS (PARTITION BY series_id ORDER BY date)
), xw AS (SELECT series_id, start, x FROM b WHERE r13 = 13)
"""

PATCHIFY_SQL = "WITH " + _SEQ_X + """
SELECT series_id, start, 0 AS patch, list_slice(x || list_transform(range(8), lambda i: x[10]), 1, 16) AS "values"
FROM xw
"""

NORMALIZE_WINDOW_SQL = "WITH " + _SEQ_X + """
, ok AS (SELECT * FROM xw WHERE list_count(x) = 10),
st AS (SELECT *, list_avg(x) AS centre, sqrt(list_aggregate(x, 'var_pop') + 1e-5) AS scale FROM ok)
SELECT series_id, start, list_transform(x, lambda v: (v - centre) / scale) AS x_norm, centre, scale FROM st
"""


def _trend(p: int) -> str:
    k = 2 * p + 1
    return (f"(sum(ot) OVER (w ROWS BETWEEN {p} PRECEDING AND {p} FOLLOWING) "
            f"+ greatest({p} - r, 0) * fv + ({k} - count(*) OVER (w ROWS BETWEEN {p} PRECEDING AND {p} FOLLOWING) "
            f"- greatest({p} - r, 0)) * lv) / {k}.0")


DECOMPOSE_MULTI_SQL = f"""
WITH b AS (
  SELECT series_id, date, ot, row_number() OVER (PARTITION BY series_id ORDER BY date) - 1 AS r,
    first_value(ot) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fv,
    last_value(ot) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lv
  FROM load_series WHERE ot IS NOT NULL
), t AS (
  SELECT series_id, date, ot AS x, ({_trend(6)} + {_trend(12)} + {_trend(24)}) / 3.0 AS trend
  FROM b WINDOW w AS (PARTITION BY series_id ORDER BY date)
)
SELECT series_id, date, x, trend, x - trend AS seasonal FROM t
"""

TOP_PERIODS_SQL = """
WITH x AS (
  SELECT series_id, ot AS v, row_number() OVER (PARTITION BY series_id ORDER BY date) - 1 AS t,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM load_series WHERE ot IS NOT NULL
), r AS (
  SELECT a.series_id, (b.t - a.t + a.n) % a.n AS lag, round(sum(a.v * b.v), 6) AS corr, any_value(a.n) AS n
  FROM x a JOIN x b ON a.series_id = b.series_id GROUP BY a.series_id, (b.t - a.t + a.n) % a.n
), k AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY corr DESC, lag) AS rank,
         greatest(floor(ln(n)), 1) AS kk FROM r
), top AS (SELECT *, exp(corr - max(corr) OVER (PARTITION BY series_id)) AS e FROM k WHERE rank <= kk)
SELECT series_id, rank::INTEGER AS rank, lag::BIGINT AS lag, corr, e / sum(e) OVER (PARTITION BY series_id) AS weight
FROM top
"""
