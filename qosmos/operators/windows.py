"""Splits, sliding windows, scalers and per-window normalisation for forecasting tables.

Row positions within a series come from ``sequence.with_position`` (blocked by month
of the date), and windows from ``sequence.sliding_windows`` (blocked by position with
a halo), so a long series never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qosmos.functions.scalar import calendar_scaled
from qosmos.operators import sequence as seq
from qosmos.schema import LOAD_CHANNELS, LOAD_FEATURES, LOAD_TARGET
from qosmos.sources.tables import materialize

KEY = "series_id"
DATE = "date"


def positions(df: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Adds ``_rn`` (0-based position by date) and ``_n`` (series length) to every row."""
    return seq.with_position(df, [key], [F.col(date).asc()], F.date_trunc(seq.DATE_BLOCK, F.col(date)),
                             length=True).drop(seq.BLOCK)


def overlap_bounds(n: Column, seq_len: int, train: float = 0.7, test: float = 0.2) -> dict[str, tuple[Column, Column]]:
    """Row ranges [a, b) of the train / validation / test splits; later splits start seq_len early."""
    tr = F.floor(n.cast("double") * F.lit(train))
    te = F.floor(n.cast("double") * F.lit(test))
    return {
        "train": (F.lit(0), tr),
        "validation": (tr - F.lit(seq_len), n - te),
        "test": (n - te - F.lit(seq_len), n),
    }


def fixed_bounds(seq_len: int, month_rows: int = 30 * 24) -> dict[str, tuple[Column, Column]]:
    """12 / 4 / 4 months of ``month_rows`` rows; later splits start seq_len early."""
    m = month_rows
    return {
        "train": (F.lit(0), F.lit(12 * m)),
        "validation": (F.lit(12 * m - seq_len), F.lit(16 * m)),
        "test": (F.lit(16 * m - seq_len), F.lit(20 * m)),
    }


def _memberships(d: DataFrame, bounds: dict[str, tuple[Column, Column]], key: str, date: str) -> DataFrame:
    r = F.col(seq.RN)
    tags = [F.when((r >= a) & (r < b), F.lit(name)) for name, (a, b) in bounds.items()]
    d = d.withColumn("_splits", F.filter(F.array(*tags), lambda s: s.isNotNull()))
    return d.select(key, date, F.col(seq.RN).cast("long").alias("row"), F.explode("_splits").alias("split"))


def split_overlap(df: DataFrame, seq_len: int = 10, key: str = KEY, date: str = DATE) -> DataFrame:
    d = positions(df, key, date)
    return _memberships(d, overlap_bounds(F.col("_n"), seq_len), key, date)


def split_fixed(df: DataFrame, seq_len: int = 10, month_rows: int = 30 * 24, key: str = KEY,
                date: str = DATE) -> DataFrame:
    d = positions(df, key, date)
    return _memberships(d, fixed_bounds(seq_len, month_rows), key, date)


def windows(df: DataFrame, size: int, cols: Sequence[str], key: str = KEY, date: str = DATE) -> DataFrame:
    """All complete windows of ``size`` rows: key, start, ``_n`` and ``_w`` (array of row structs)."""
    d = positions(df, key, date)
    w = seq.sliding_windows(d, [key], size, [date, *cols, "_n"])
    return w.withColumn("_n", F.element_at("_w", 1)["_n"])


def _field(name: str) -> Column:
    return seq.field_array("_w", name)


def windows_next(df: DataFrame, seq_len: int = 10, features: Sequence[str] = LOAD_FEATURES,
                 target: str = LOAD_TARGET, train_frac: float = 0.8) -> DataFrame:
    """Windows of ``seq_len`` feature rows followed by the next target value."""
    w = windows(df, seq_len + 1, [*features, target])
    x = F.transform(F.slice("_w", 1, seq_len), lambda s: F.array(*[s[c] for c in features]))
    last = F.element_at("_w", seq_len + 1)
    cut = F.floor((F.col("_n") - F.lit(seq_len)).cast("double") * F.lit(train_frac))
    return w.select(
        KEY,
        F.col("start").alias("window"),
        last[DATE].alias("target_date"),
        x.alias("x"),
        last[target].alias("y"),
        F.when(F.col("start") < cut, "train").otherwise("validation").alias("split"),
    )


def windows_seq2seq(df: DataFrame, seq_len: int = 10, label_len: int = 6, pred_len: int = 3,
                    target: str = LOAD_TARGET) -> DataFrame:
    """Encoder inputs of ``seq_len`` rows and decoder targets overlapping the last ``label_len``."""
    w = windows(df, seq_len + pred_len, [target])
    ys = seq_len - label_len + 1
    return w.select(
        KEY,
        "start",
        F.slice(_field(target), 1, seq_len).alias("x"),
        F.slice(_field(target), ys, label_len + pred_len).alias("y"),
        F.slice(_field(DATE), 1, seq_len).alias("x_dates"),
        F.slice(_field(DATE), ys, label_len + pred_len).alias("y_dates"),
    )


def window_latest(df: DataFrame, seq_len: int = 10, pred_len: int = 3, target: str = LOAD_TARGET,
                  step_hours: int = 1) -> DataFrame:
    """Last ``seq_len`` target values per series and the ``pred_len`` future timestamps."""
    d = positions(df)
    tail = d.filter(F.col(seq.RN) >= F.col("_n") - F.lit(seq_len))
    g = tail.groupBy(KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col(seq.RN).alias("r"), F.col(target).alias("v")))).alias("_t"),
        F.max(DATE).alias("last_date"),
    )
    future = F.transform(
        F.sequence(F.lit(1), F.lit(pred_len)),
        lambda h: F.col("last_date") + F.make_dt_interval(hours=h * F.lit(step_hours)),
    )
    return g.select(KEY, F.transform("_t", lambda s: s["v"]).alias("x"), "last_date", future.alias("future"))


def patchify(win: DataFrame, patch_len: int = 16, stride: int = 8, col: str = "x") -> DataFrame:
    """Pads each window with ``stride`` copies of its last value and cuts overlapping patches."""
    padded = F.concat(F.col(col), F.array_repeat(F.element_at(F.col(col), -1), stride))
    total = F.size(padded)
    count = F.floor((total - F.lit(patch_len)) / F.lit(stride)) + 1
    patches = F.when(
        count > 0,
        F.transform(F.sequence(F.lit(0), count - 1), lambda j: F.slice(padded, j * stride + 1, patch_len)),
    ).otherwise(F.array().cast("array<array<double>>"))
    out = win.select(KEY, "start", F.posexplode(patches).alias("patch", "values"))
    return out.withColumn("patch", F.col("patch").cast("int"))


def _all_present(s: Column, cols: Sequence[str]) -> Column:
    e = F.lit(True)
    for c in cols:
        e = e & s[c].isNotNull()
    return e


def fit_rows(frac: float = 0.7) -> Column:
    return F.col(seq.RN) < F.floor(F.col("_n").cast("double") * F.lit(frac))


def minmax_params(df: DataFrame, channels: Sequence[str] = LOAD_CHANNELS, frac: float = 0.7) -> DataFrame:
    """Per series and channel: lo and hi over the fit rows' non-NULL values."""
    d = positions(df).filter(fit_rows(frac))
    wide = d.groupBy(KEY).agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in channels])
    return wide.unpivot([KEY], list(channels), "channel", "_p").select(
        KEY, "channel", F.col("_p")["lo"].alias("lo"), F.col("_p")["hi"].alias("hi")
    )


def standard_params(df: DataFrame, channels: Sequence[str] = LOAD_CHANNELS, frac: float = 0.7) -> DataFrame:
    """Per series and channel: mean and population deviation over the fit rows."""
    d = positions(df).filter(fit_rows(frac))
    wide = d.groupBy(KEY).agg(
        *[F.struct(F.avg(c).alias("mean"), F.when(F.min(c) == F.max(c), F.lit(0.0)).otherwise(F.stddev_pop(c)).alias("sd")).alias(c) for c in channels]
    )
    return wide.unpivot([KEY], list(channels), "channel", "_p").select(
        KEY, "channel", F.col("_p")["mean"].alias("mean"), F.col("_p")["sd"].alias("sd")
    )


def _wide(params: DataFrame, fields: Sequence[str], channels: Sequence[str]) -> DataFrame:
    """Params (key, channel, fields...) to one row per key with a struct column per channel."""
    g = params.groupBy(KEY).agg(
        *[F.max(F.when(F.col("channel") == c, F.struct(*fields))).alias(f"_p_{c}") for c in channels]
    )
    return g


def apply_minmax(df: DataFrame, params: DataFrame, channels: Sequence[str] = LOAD_CHANNELS) -> DataFrame:
    d = df.join(_wide(params, ["lo", "hi"], channels), KEY, "left")
    out = {}
    for c in channels:
        lo, hi = F.col(f"_p_{c}")["lo"], F.col(f"_p_{c}")["hi"]
        out[c] = F.when(F.col(c).isNull(), None).when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
    return d.withColumns(out).drop(*[f"_p_{c}" for c in channels])


def apply_standard(df: DataFrame, params: DataFrame, channels: Sequence[str] = LOAD_CHANNELS,
                   inverse: bool = False) -> DataFrame:
    """z = (v − mean) / sd (v − mean when sd is 0); with ``inverse``, v = z·sd + mean."""
    d = df.join(_wide(params, ["mean", "sd"], channels), KEY, "left")
    out = {}
    for c in channels:
        m, s = F.col(f"_p_{c}")["mean"], F.col(f"_p_{c}")["sd"]
        if inverse:
            out[c] = F.when(s == 0, F.col(c) + m).otherwise(F.col(c) * s + m)
        else:
            out[c] = F.when(s == 0, F.col(c) - m).otherwise((F.col(c) - m) / s)
    return d.withColumns(out).drop(*[f"_p_{c}" for c in channels])


def normalize_window(win: DataFrame, subtract_last: bool = False, eps: float = 1e-5, weight: float = 1.0,
                     bias: float = 0.0, col: str = "x") -> DataFrame:
    """Instance normalisation of each window on its own mean (or last value) and deviation."""
    x = F.col(col)
    ok = win.filter(F.forall(x, lambda v: v.isNotNull()))
    n = F.size(x).cast("double")
    mean = F.aggregate(x, F.lit(0.0), lambda a, v: a + v) / n
    var = F.aggregate(x, F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean)) / n
    centre = F.element_at(x, -1) if subtract_last else mean
    d = ok.withColumn("centre", centre).withColumn("scale", F.sqrt(var + F.lit(eps)))
    norm = F.transform(x, lambda v: (v - F.col("centre")) / F.col("scale") * F.lit(weight) + F.lit(bias))
    return d.select(KEY, "start", norm.alias("x_norm"), "centre", "scale")


def denormalize_window(norm: DataFrame, weight: float = 1.0, bias: float = 0.0) -> DataFrame:
    """Inverse of ``normalize_window``: x = (x_norm − b) / a · scale + centre."""
    x = F.transform("x_norm", lambda v: (v - F.lit(bias)) / F.lit(weight) * F.col("scale") + F.col("centre"))
    return norm.select(KEY, "start", x.alias("x"))


def one_hot(df: DataFrame, cols: Sequence[str], fit: Column | None = None) -> DataFrame:
    """0/1 indicator columns for each category seen in the fit rows, placed first.

    The vocabulary is the distinct values of the fit rows (a small dimension, gathered
    once like an index fit); unseen values give all zeros and no category is dropped.
    """
    fit_df = df if fit is None else df.filter(fit)
    new_cols = []
    for c in cols:
        vocab = [r[0] for r in fit_df.select(c).where(F.col(c).isNotNull()).distinct().orderBy(c).collect()]
        for v in vocab:
            new_cols.append(F.when(F.col(c) == F.lit(v), 1).otherwise(0).cast("int").alias(f"{c}_{v}"))
    return df.select(*new_cols, *df.columns)


def category_places(df: DataFrame, cols: Sequence[str], fit: Column | None = None) -> DataFrame:
    """Numbers the distinct values of text columns in the fit rows: ``(column, value, n, place)``.

    Places count from 0 by column, then value. The table may be as large as the data:
    sorted parts number their own rows, and only the sizes of the parts meet in one task.
    """
    rows = df if fit is None else df.filter(fit)
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("_v")).select("_v.*")
    counted = values.where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n"))
    ordered = materialize(counted.orderBy("column", "value").withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    starts = F.broadcast(sizes.select("_part", before.alias("_before")))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(starts, part == F.col("_part")).select("column", "value", "n", place.alias("place"))


def one_hot_sparse(df: DataFrame, cols: Sequence[str], places: DataFrame, common_share: float = 1e-5) -> DataFrame:
    """Adds ``active``: the places of the indicators that are 1 in each row, in the order of ``cols``.

    For columns with too many categories for a column each. NULL and values that ``places``
    lacks have no indicator. Values with ``common_share`` of all rows (at most its inverse
    for each column) are broadcast, so that no frequent value meets in one task.
    """
    out, found = df, []
    for i, c in enumerate(cols):
        own = places.where(F.col("column") == c)
        least = common_share * (own.agg(F.sum("n")).first()[0] or 0)
        common = own.where(F.col("n") >= least).select(F.col("value").alias("_value"), F.col("place").alias(f"_common{i}"))
        rare = own.where(F.col("n") < least).select(F.col("value").alias("_value"), F.lit(0).alias("_lot"), F.col("place").alias(f"_rare{i}"))
        out = out.join(F.broadcast(common), F.col(c) == F.col("_value"), "left").drop("_value")
        # Rows without a rare value are spread by hash; no row of the table is in their lots.
        settled = F.col(f"_common{i}").isNotNull() | F.col(c).isNull()
        out = out.withColumn("_key", F.when(settled, "").otherwise(F.col(c)))
        out = out.withColumn("_own_lot", F.when(settled, 1 + F.pmod(F.xxhash64(*df.columns), F.lit(10_000))).otherwise(0))
        out = out.join(rare, (F.col("_key") == F.col("_value")) & (F.col("_own_lot") == F.col("_lot")), "left").drop("_value", "_lot", "_key", "_own_lot")
        found.append(F.coalesce(f"_common{i}", f"_rare{i}"))
    return out.select(*df.columns, F.array_compact(F.array(*found)).alias("active"))


def select_features(df: DataFrame, mode: str = "M", features: Sequence[str] = LOAD_FEATURES,
                    target: str = LOAD_TARGET) -> DataFrame:
    """date, feature channels, then target; mode S keeps the target only."""
    if mode not in ("M", "MS", "S"):
        raise ValueError("mode must be M, MS or S")
    chans = [target] if mode == "S" else [*features, target]
    return df.select(KEY, DATE, *chans)


def seq2seq_training_set(df: DataFrame, seq_len: int = 10, label_len: int = 6, pred_len: int = 3,
                         channels: Sequence[str] = LOAD_CHANNELS) -> tuple[DataFrame, DataFrame]:
    """Standardised, calendar-marked encoder/decoder windows per split, and the scaler table."""
    params = standard_params(df, channels)
    scaled = apply_standard(df, params, channels)
    marks = calendar_scaled(F.col(DATE), "h")
    mark_fields = ["hour", "weekday", "day", "yearday"]
    scaled = scaled.withColumn("_mark", F.array(*[marks[f] for f in mark_fields]))
    size = seq_len + pred_len
    w = windows(scaled, size, [*channels, "_mark"])
    w = w.filter(F.forall("_w", lambda s: _all_present(s, channels)))
    bounds = overlap_bounds(F.col("_n"), seq_len)
    tags = [F.when((F.col("start") >= a) & (F.col("start") + F.lit(size) <= b), F.lit(name))
            for name, (a, b) in bounds.items()]
    w = w.withColumn("split", F.explode(F.filter(F.array(*tags), lambda s: s.isNotNull())))

    def row(s):
        return F.array(*[s[c] for c in channels])

    ys = seq_len - label_len + 1
    out = w.select(
        KEY,
        "split",
        "start",
        F.transform(F.slice("_w", 1, seq_len), row).alias("x"),
        F.transform(F.slice("_w", ys, label_len + pred_len), row).alias("y"),
        F.transform(F.slice("_w", 1, seq_len), lambda s: s["_mark"]).alias("x_mark"),
        F.transform(F.slice("_w", ys, label_len + pred_len), lambda s: s["_mark"]).alias("y_mark"),
    )
    return out, params
