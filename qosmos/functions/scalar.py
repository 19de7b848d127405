"""Scalar column expressions. All stay JVM-side, inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from qosmos.schema import TELEMETRY_COLUMNS


def null_double() -> Column:
    """A typed NULL double literal (built per call, so no Spark context is needed at import)."""
    return F.lit(None).cast("double")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, null_double())


def nans_to_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turns NaN into NULL in every double column (or the given ones)."""
    doubles = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType)) and (cols is None or f.name in cols)
    ]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def clip(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clips to [lo, hi]; NULL stays NULL (least/greatest would skip it)."""
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def minmax_normalize(c: Column, lo: float, hi: float) -> Column:
    """(x - lo) / (hi - lo)."""
    return (c - F.lit(lo)) / F.lit(hi - lo)


def qos_score(
    fps: Column,
    latency: Column,
    min_fps: float = 20.0,
    max_fps: float = 30.0,
    min_latency: float = 0.001,
    max_latency: float = 0.2,
    w_fps: float = 0.5,
    w_latency: float = 0.5,
) -> Column:
    """QoS in [0, 1] from frame rate and latency; 0 when either leaves its inclusive band.

    NULL when either input is NULL (NaN counts as NULL).
    """
    f = nan_to_null(fps)
    lat = nan_to_null(latency)
    nf = clip(minmax_normalize(f, min_fps, max_fps), 0.0, 1.0)
    nl = clip(minmax_normalize(lat, min_latency, max_latency), 0.0, 1.0)
    score = F.lit(w_fps) * nf + F.lit(w_latency) * (F.lit(1.0) - nl)
    outside = (f < min_fps) | (f > max_fps) | (lat < min_latency) | (lat > max_latency)
    return (
        F.when(f.isNull() | lat.isNull(), null_double())
        .when(outside, F.lit(0.0))
        .otherwise(score)
    )


def telemetry_order(df: DataFrame, first: tuple[str, ...] = ("timestamp", "exported_at", "source_file")) -> list[Column]:
    """Total row order of telemetry: the given columns, then the rest in table order.

    NULL sorts lowest and NaN sorts with NULL, so the order is the same as a
    NaN-as-missing engine would give.
    """
    cols = [c for c in first if c in df.columns]
    cols += [c for c in TELEMETRY_COLUMNS if c in df.columns and c not in cols]
    cols += [c for c in df.columns if c not in cols and not c.startswith("_")]
    types = dict(df.dtypes)
    out = []
    for c in cols:
        e = nan_to_null(c) if types[c] in ("double", "float") else F.col(c)
        out.append(e.asc_nulls_first())
    return out


def telemetry_order_struct(df: DataFrame, first: tuple[str, ...] = ("timestamp", "exported_at", "source_file")) -> Column:
    """The telemetry order as one comparable struct (NULL fields compare lowest)."""
    cols = [c for c in first if c in df.columns]
    cols += [c for c in TELEMETRY_COLUMNS if c in df.columns and c not in cols]
    cols += [c for c in df.columns if c not in cols and not c.startswith("_")]
    types = dict(df.dtypes)
    fields = []
    for i, c in enumerate(cols):
        e = nan_to_null(c) if types[c] in ("double", "float") else F.col(c)
        fields.append(e.alias(f"o{i:02d}"))
    return F.struct(*fields)


# Integer calendar fields chosen per data frequency (the time-feature encoding 0 scheme).
CALENDAR_FIELDS_BY_FREQ = {
    "y": [],
    "m": ["month"],
    "w": ["month"],
    "d": ["month", "day", "weekday"],
    "b": ["month", "day", "weekday"],
    "h": ["month", "day", "weekday", "hour"],
    "t": ["month", "day", "weekday", "hour", "minute"],
}


def calendar_fields(ts: Column, freq: str = "h") -> dict[str, Column]:
    """Integer calendar fields; fields the frequency does not use are NULL."""
    key = freq.lower()
    if key not in CALENDAR_FIELDS_BY_FREQ:
        raise ValueError(f"unsupported frequency {freq!r}")
    chosen = CALENDAR_FIELDS_BY_FREQ[key]
    exprs = {
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "weekday": F.weekday(ts),
        "hour": F.hour(ts),
        "minute": F.floor(F.minute(ts) / 15).cast("int"),
    }
    return {k: (v if k in chosen else F.lit(None)).cast("int") for k, v in exprs.items()}


# Scaled calendar features chosen per data frequency, each in [-0.5, 0.5].
CALENDAR_SCALED_BY_FREQ = {
    "y": [],
    "q": ["month"],
    "m": ["month"],
    "w": ["day", "week"],
    "d": ["weekday", "day", "yearday"],
    "b": ["weekday", "day", "yearday"],
    "h": ["hour", "weekday", "day", "yearday"],
    "t": ["minute", "hour", "weekday", "day", "yearday"],
    "s": ["second", "minute", "hour", "weekday", "day", "yearday"],
}


def calendar_scaled(ts: Column, freq: str = "h") -> dict[str, Column]:
    """Calendar features scaled to [-0.5, 0.5]; unused ones are NULL; unknown freq raises."""
    key = freq.lower()
    if key not in CALENDAR_SCALED_BY_FREQ:
        raise ValueError(f"unsupported frequency {freq!r}")
    chosen = CALENDAR_SCALED_BY_FREQ[key]
    half = F.lit(0.5)
    exprs = {
        "second": F.second(ts) / 59.0 - half,
        "minute": F.minute(ts) / 59.0 - half,
        "hour": F.hour(ts) / 23.0 - half,
        "weekday": F.weekday(ts) / 6.0 - half,
        "day": (F.dayofmonth(ts) - 1) / 30.0 - half,
        "yearday": (F.dayofyear(ts) - 1) / 365.0 - half,
        "month": (F.month(ts) - 1) / 11.0 - half,
        "week": (F.weekofyear(ts) - 1) / 52.0 - half,
    }
    return {k: (v if k in chosen else F.lit(None)).cast("double") for k, v in exprs.items()}
