"""Order-dependent operations on keyed series that stay parallel inside one hot key.

A window partitioned by series key alone puts a whole series into one task, and one
cluster may hold a third of all rows. Every helper here splits a series into *blocks*
(an expression monotone in the series order, such as the hour of the timestamp, or a
fixed number of rows), works inside ``(keys, block)`` partitions, and stitches the
blocks together through a small per-block summary table (one row per key and block).
The summary's window runs over blocks, not rows, so it stays tiny at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
RN = "_rn"

# Default block widths. A minute of one cluster's telemetry stays a few GB even when that
# cluster holds a third of 100 TB over a week, while a week of minutes keeps the per-block
# summary at about ten thousand rows per series.
TIME_BLOCK_SECONDS = 60
DATE_BLOCK = "day"


def time_block(ts: str | Column, seconds: int = TIME_BLOCK_SECONDS) -> Column:
    """Block of a timestamp: epoch-aligned intervals of ``seconds`` (monotone in time)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000))


def _key_window(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal columns where NULL equals NULL, keeping one copy of each column."""
    cols = list(cols)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block: Column,
    fill: Sequence[str] = (),
    lag: Sequence[str] = (),
    lead: Sequence[str] = (),
    length: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """One pass over each series in order, parallel over ``(keys, block)`` partitions.

    ``block`` must be monotone in ``order``. Adds:

    * ``_rn``: 0-based position of the row within its key;
    * for each column c of ``fill``: ``_pv_c``/``_pr_c`` (nearest non-NULL value at or
      before the row, and its position), ``_nv_c``/``_nr_c`` (at or after), and
      ``_first_c`` (position of the key's first non-NULL value);
    * for ``lag`` columns: ``_prev_exists`` and ``_prev_c`` (the previous row's values);
    * for ``lead`` columns: ``_next_exists`` and ``_next_c`` (the next row's values);
    * with ``length``: ``_n``, the number of rows of the key.

    A row may stand for several neighbouring ones that are alike: ``weight`` names the column
    with their number (at least 1). Positions then count them all; ``_rn``, ``_nr_c`` and
    ``_first_c`` are that of the first one, ``_pr_c`` is that of the last one.

    Rows see their own block through window functions; other blocks reach them through
    a per-block summary (one row per key and block), whose windows run over blocks only.
    The input is read by one window pass and one aggregation, joined once.
    """
    keys = list(keys)
    part = [*keys, BLOCK]
    d = df.withColumn(BLOCK, block)
    w = Window.partitionBy(*part).orderBy(*order)
    if weight is None:
        d, last = d.withColumn("_lr", F.row_number().over(w) - F.lit(1)), F.col("_lr")
    else:
        d = d.withColumn("_lr", F.coalesce(F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        last = F.col("_lr") + F.col(weight) - F.lit(1)
    w_up = Window.partitionBy(*part).orderBy(F.col("_lr").asc()).rowsBetween(Window.unboundedPreceding, 0)
    w_dn = Window.partitionBy(*part).orderBy(F.col("_lr").desc()).rowsBetween(Window.unboundedPreceding, 0)
    w_lr = Window.partitionBy(*part).orderBy("_lr")
    cols = {}
    aggs = [(F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("_cnt")]
    # Block summaries use max/min and max_by/min_by on plain columns (not on structs), so
    # they run as hash aggregations without sorting the rows.
    post = {}
    for c in fill:
        for name, place, side in ((f"_ip_{c}", last, w_up), (f"_in_{c}", F.col("_lr"), w_dn)):
            tagged = F.when(F.col(c).isNotNull(), F.struct(place.alias("r"), F.col(c).alias("v")))
            cols[name] = F.last(tagged, ignorenulls=True).over(side)
        at = F.when(F.col(c).isNotNull(), F.col("_lr"))
        aggs += [F.max(F.when(F.col(c).isNotNull(), last)).alias(f"_blr_{c}"), F.max_by(c, at).alias(f"_blv_{c}"),
                 F.min(at).alias(f"_bfr_{c}"), F.min_by(c, at).alias(f"_bfv_{c}")]
        post[f"_bl_{c}"] = F.when(F.col(f"_blr_{c}").isNotNull(), F.struct(
            F.col(f"_blr_{c}").alias("r"), F.col(f"_blv_{c}").alias("v")))
        post[f"_bf_{c}"] = F.when(F.col(f"_bfr_{c}").isNotNull(), F.struct(
            F.col(f"_bfr_{c}").alias("r"), F.col(f"_bfv_{c}").alias("v")))
    if lag:
        row = F.struct(*[F.col(c).alias(c) for c in lag])
        cols["_ilag"] = F.lag(row).over(w_lr)
        cols["_ihas_prev"] = F.lag(F.lit(True)).over(w_lr)
        aggs += [F.max_by(c, "_lr").alias(f"_bll_{c}") for c in lag]
        post["_blast"] = F.struct(F.struct(*[F.col(f"_bll_{c}").alias(c) for c in lag]).alias("row"))
    if lead:
        row = F.struct(*[F.col(c).alias(c) for c in lead])
        cols["_ilead"] = F.lead(row).over(w_lr)
        cols["_ihas_next"] = F.lead(F.lit(True)).over(w_lr)
        aggs += [F.min_by(c, "_lr").alias(f"_bfl_{c}") for c in lead]
        post["_bfirst"] = F.struct(F.struct(*[F.col(f"_bfl_{c}").alias(c) for c in lead]).alias("row"))
    summary = d.groupBy(*part).agg(*aggs).withColumns(post)
    d = d.withColumns(cols)

    wk = _key_window(keys).orderBy(BLOCK)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    glob = {}
    for c in fill:
        glob[f"_gl_{c}"] = F.when(F.col(f"_bl_{c}").isNotNull(), F.struct(
            (F.col("_off") + F.col(f"_bl_{c}")["r"]).alias("r"), F.col(f"_bl_{c}")["v"].alias("v")))
        glob[f"_gf_{c}"] = F.when(F.col(f"_bf_{c}").isNotNull(), F.struct(
            (F.col("_off") + F.col(f"_bf_{c}")["r"]).alias("r"), F.col(f"_bf_{c}")["v"].alias("v")))
    summary = summary.withColumns(glob)
    wk_dn = _key_window(keys).orderBy(F.col(BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = _key_window(keys)
    carry = [*part, "_off"]
    out = summary.select(
        *carry,
        *[F.last(f"_gl_{c}", ignorenulls=True).over(before).alias(f"_cp_{c}") for c in fill],
        *[F.last(f"_gf_{c}", ignorenulls=True).over(wk_dn).alias(f"_cn_{c}") for c in fill],
        *[F.min(F.col(f"_gf_{c}")["r"]).over(whole).alias(f"_first_{c}") for c in fill],
        *([F.lag(F.col("_blast")["row"]).over(wk).alias("_clag"), F.lag(F.lit(True)).over(wk).alias("_chas_prev")]
          if lag else []),
        *([F.lead(F.col("_bfirst")["row"]).over(wk).alias("_clead"), F.lead(F.lit(True)).over(wk).alias("_chas_next")]
          if lead else []),
        *([F.sum("_cnt").over(whole).alias("_n")] if length else []),
    )
    d = _join_on(d, out, part)
    res = {RN: F.col("_off") + F.col("_lr")}
    drop = ["_off", "_lr"]
    for c in fill:
        ip, inn = F.col(f"_ip_{c}"), F.col(f"_in_{c}")
        p = F.when(ip.isNotNull(), F.struct((F.col("_off") + ip["r"]).alias("r"), ip["v"].alias("v"))).otherwise(
            F.col(f"_cp_{c}"))
        n = F.when(inn.isNotNull(), F.struct((F.col("_off") + inn["r"]).alias("r"), inn["v"].alias("v"))).otherwise(
            F.col(f"_cn_{c}"))
        res[f"_pv_{c}"] = p["v"]
        res[f"_pr_{c}"] = p["r"]
        res[f"_nv_{c}"] = n["v"]
        res[f"_nr_{c}"] = n["r"]
        drop += [f"_ip_{c}", f"_in_{c}", f"_cp_{c}", f"_cn_{c}"]
    if lag:
        prev = F.when(F.col("_ihas_prev"), F.col("_ilag")).otherwise(F.col("_clag"))
        res["_prev_exists"] = F.coalesce(F.col("_ihas_prev"), F.col("_chas_prev"), F.lit(False))
        for c in lag:
            res[f"_prev_{c}"] = prev[c]
        drop += ["_ilag", "_ihas_prev", "_clag", "_chas_prev"]
    if lead:
        nxt = F.when(F.col("_ihas_next"), F.col("_ilead")).otherwise(F.col("_clead"))
        res["_next_exists"] = F.coalesce(F.col("_ihas_next"), F.col("_chas_next"), F.lit(False))
        for c in lead:
            res[f"_next_{c}"] = nxt[c]
        drop += ["_ilead", "_ihas_next", "_clead", "_chas_next"]
    return d.withColumns(res).drop(*drop)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block: Column,
    out: str = RN,
    length: bool = False,
) -> DataFrame:
    """Adds the 0-based position of each row within its key by ``order`` (and ``_n``)."""
    d = scan(df, keys, order, block, length=length)
    return d if out == RN else d.withColumnRenamed(RN, out)


def latest_before(asks: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, block: Column, strict: bool = False) -> DataFrame:
    """As-of join: each row of ``asks`` with the latest row of ``facts`` that has the same keys, as the struct ``latest``.

    Both have the columns ``keys`` and ``at``; facts of the same time are ordered by their
    other columns, and the greatest counts. A fact at the very time of the question counts
    unless ``strict``. Without an earlier fact ``latest`` is NULL. Both sides are merged into
    one series, so work grows with their rows, not with pairs.
    """
    own, known = ([c for c in d.columns if c not in (*keys, at)] for d in (asks, facts))
    merged = asks.withColumn("_side", F.lit(0 if strict else 2)).unionByName(
        facts.select(*keys, at, F.struct(*known).alias("_fact"), F.lit(1).alias("_side")), allowMissingColumns=True)
    d = scan(merged, keys, [F.col(at).asc(), F.col("_side").asc(), F.col("_fact").asc()], block, fill=["_fact"])
    return d.filter(F.col("_side") != 1).select(*keys, at, *own, F.col("_pv__fact").alias("latest"))


def interpolated(c: str, backfill: bool = False, forwardfill: bool = True, weight: str | None = None) -> Column:
    """Linear interpolation by position between the neighbours found by ``scan(fill=...)``.

    For a row that stands for several (``weight``) it is the mean over them.

    Gaps after the last value take it when ``forwardfill``; gaps before the first value
    take the first when ``backfill``, else stay NULL.
    """
    pv, pr, nv, nr = (F.col(f"_{k}_{c}") for k in ("pv", "pr", "nv", "nr"))
    at = F.col(RN) if weight is None else F.col(RN) + (F.col(weight) - F.lit(1)) / F.lit(2.0)
    between = pv + (nv - pv) * (at - pr).cast("double") / (nr - pr).cast("double")
    e = F.when(F.col(c).isNotNull(), F.col(c)).when(pv.isNotNull() & nv.isNotNull(), between)
    if forwardfill:
        e = e.when(pv.isNotNull(), pv)
    if backfill:
        e = e.when(nv.isNotNull(), nv)
    return e


def drop_scan_columns(df: DataFrame) -> DataFrame:
    """Removes the helper columns ``scan`` adds (all start with an underscore)."""
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block: Column,
    value: Column,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Running sum of ``value`` within each key in ``order`` (inclusive or exclusive)."""
    keys = list(keys)
    d = df.withColumn(BLOCK, block).withColumn("_val", value)
    hi = Window.currentRow if inclusive else -1
    wb = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, hi)
    d = d.withColumn("_run", F.coalesce(F.sum("_val").over(wb), F.lit(0)))
    sums = d.groupBy(*keys, BLOCK).agg(F.sum("_val").alias("_bsum"))
    w = _key_window(keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, BLOCK, F.coalesce(F.sum("_bsum").over(w), F.lit(0)).alias("_off"))
    d = _join_on(d, offsets, [*keys, BLOCK])
    return d.withColumn(out, F.col("_off") + F.col("_run")).drop("_off", "_val", "_run")


def sliding_windows(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    cols: Sequence[str],
    rn: str = RN,
    block_rows: int = 4096,
    start: str = "start",
) -> DataFrame:
    """One row per complete window of ``size`` consecutive rows, starting at each position.

    Output: keys, ``start`` (position of the first row) and ``_w``, an array of ``size``
    structs holding ``cols`` in position order (NULL values kept). Rows are cut into
    blocks of ``block_rows`` positions; the first ``size - 1`` rows of each block are
    copied into the block before it, so every window lies inside one block partition.
    """
    keys = list(keys)
    if size < 1:
        raise ValueError("window size must be positive")
    block_rows = max(block_rows, size)
    base = df.select(*keys, F.col(rn).alias("_pos"), *[F.col(c) for c in cols])
    b = F.floor(F.col("_pos") / block_rows)
    # Each row goes to its own block and, when among its block's first size - 1 rows, also
    # to the block before: one explode, so the input is read once.
    targets = F.array(
        F.struct(b.alias("wb"), F.lit(True).alias("own")),
        F.when((F.col("_pos") % block_rows < size - 1) & (b > 0), F.struct((b - 1).alias("wb"), F.lit(False).alias("own"))),
    )
    u = base.select("*", F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("_t"))
    u = u.select(*keys, "_pos", *cols, F.col("_t")["wb"].alias("_wb"), F.col("_t")["own"].alias("_own"))
    w = Window.partitionBy(*keys, "_wb").orderBy("_pos").rowsBetween(0, size - 1)
    item = F.struct(F.col("_pos").alias("_pos"), *[F.col(c).alias(c) for c in cols])
    out = u.withColumn("_w", F.collect_list(item).over(w)).filter(F.col("_own"))
    out = out.filter(
        (F.size("_w") == size) & (F.element_at("_w", size)["_pos"] == F.col("_pos") + F.lit(size - 1))
    )
    return out.select(*keys, F.col("_pos").alias(start), "_w")


def field_array(w: str | Column, field: str) -> Column:
    """Pulls one field out of a window's struct array, keeping NULLs in place."""
    col = F.col(w) if isinstance(w, str) else w
    return F.transform(col, lambda s: s[field])


def with_halo(
    df: DataFrame,
    keys: Sequence[str],
    before: int,
    after: int,
    rn: str = RN,
    block_rows: int = 4096,
) -> DataFrame:
    """Row blocks of ``block_rows`` positions, each extended by neighbour rows.

    Every row appears in its own block (``_own`` true) and, as a copy, in the block
    before it when it lies in its first ``after`` positions, and in the block after it
    when it lies in its last ``before`` positions. Any window frame within
    ``[-before, after]`` over ``partitionBy(keys, "_wb").orderBy(rn)`` is then exact
    for the own rows; filter ``_own`` afterwards.
    """
    block_rows = max(block_rows, before + 1, after + 1)
    b = F.floor(F.col(rn) / block_rows)
    off = F.col(rn) % block_rows
    targets = [F.struct(b.alias("wb"), F.lit(True).alias("own"))]
    if after > 0:
        targets.append(F.when((off < after) & (b > 0), F.struct((b - 1).alias("wb"), F.lit(False).alias("own"))))
    if before > 0:
        targets.append(F.when(off >= block_rows - before, F.struct((b + 1).alias("wb"), F.lit(False).alias("own"))))
    cols = df.columns
    u = df.select("*", F.explode(F.filter(F.array(*targets), lambda t: t.isNotNull())).alias("_t"))
    return u.select(*cols, F.col("_t")["wb"].alias("_wb"), F.col("_t")["own"].alias("_own"))
