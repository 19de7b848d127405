"""Looking back: published forecasts against what telemetry then showed, latency incidents, and replayed migrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qosmos.functions.scalar import nan_to_null
from qosmos.operators import sequence as seq
from qosmos.operators.decide import migrate_flag, migration_plan, worker_sites
from qosmos.schema import CLUSTER, LATENCY, NO_CLUSTER, TS
from qosmos.sources.tables import materialize

#: Length of a service window in seconds.
WINDOW_S = 300
#: Width of the time bins through which intervals meet observations, in seconds.
BIN_S = 3_600


def observed_latency(telemetry: DataFrame) -> DataFrame:
    """``(cluster, ts, total, n)``: sum and number of the latencies of a cluster at an epoch second."""
    rows = telemetry.select(CLUSTER, F.unix_seconds(TS).alias("ts"), nan_to_null(LATENCY).alias("_l"))
    return rows.filter(F.col(CLUSTER).isNotNull() & F.col("_l").isNotNull()).groupBy(CLUSTER, "ts").agg(
        F.sum("_l").alias("total"), F.count(F.lit(1)).alias("n"))


def interval_latency(spans: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Adds ``observed_qos``, the mean latency of a cluster from ``from_ts`` to ``to_ts``, to each row of ``spans``.

    Intervals meet observations through time bins of an hour. A bin that lies inside an
    interval counts with its sum; only bins at the ends are compared row by row, so a long
    interval doesn't meet all rows of its cluster.
    """
    seen = materialize(observed_latency(telemetry).withColumn("bin", F.floor(F.col("ts") / BIN_S)))
    numbered = materialize(spans.withColumn("_span", F.monotonically_increasing_id()))
    bins = numbered.select("_span", CLUSTER, "from_ts", "to_ts", F.explode(
        F.sequence(F.floor(F.col("from_ts") / BIN_S), F.floor(F.col("to_ts") / BIN_S))).alias("bin"))
    inside = (F.col("bin") * BIN_S >= F.col("from_ts")) & ((F.col("bin") + 1) * BIN_S - 1 <= F.col("to_ts"))
    sums = seen.groupBy(CLUSTER, "bin").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    whole = bins.filter(inside).join(sums, [CLUSTER, "bin"])
    ends = bins.filter(~inside).join(seen, [CLUSTER, "bin"]).filter(F.col("ts").between(F.col("from_ts"), F.col("to_ts")))
    found = whole.select("_span", "total", "n").unionByName(ends.select("_span", "total", "n")).groupBy("_span").agg(
        (F.sum("total") / F.sum("n")).alias("observed_qos"))
    return numbered.join(found, "_span", "left").drop("_span")


def decision_review(forecasts: DataFrame, telemetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Per forecast file and cluster, the migration decision by the forecast and by the latency observed in its time span."""
    rows = forecasts.select("source_file", CLUSTER, F.col(TS).alias("ts"), nan_to_null(LATENCY).alias("_l"))
    spans = rows.filter(F.col(CLUSTER).isNotNull() & F.col("_l").isNotNull()).groupBy("source_file", CLUSTER).agg(
        F.min("ts").alias("from_ts"), F.max("ts").alias("to_ts"), F.avg("_l").alias("forecast_qos"))
    judged = interval_latency(spans, telemetry).join(sites.select(F.col("site_id").alias(CLUSTER), "site_type"), CLUSTER, "left")
    site = F.col("site_type")
    return judged.select(
        "source_file", CLUSTER, "from_ts", "to_ts", "site_type", "forecast_qos", "observed_qos",
        migrate_flag(site, F.col("forecast_qos")).alias("forecast_migrate"),
        F.when(F.col("observed_qos").isNotNull(), migrate_flag(site, F.col("observed_qos"))).alias("observed_migrate"))


def forecast_steps(forecasts: DataFrame) -> DataFrame:
    """Adds ``step``: the rank of a row's time among the distinct times of its file and cluster (a file holds a few steps)."""
    return forecasts.withColumn("step", F.dense_rank().over(Window.partitionBy("source_file", CLUSTER).orderBy(TS)).cast("int"))


def forecast_skill(forecasts: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per cluster and lead step, squared errors of the forecasts and of repeating the last latency seen before them.

    ``ratio`` is below 1 where the forecasts are better, and NULL where repeating is exact.
    """
    seen = materialize(observed_latency(telemetry).select(CLUSTER, "ts", (F.col("total") / F.col("n")).alias("latency")))
    rows = materialize(forecast_steps(forecasts.filter(F.col(CLUSTER).isNotNull())).select(
        "source_file", CLUSTER, F.col(TS).alias("ts"), "step", nan_to_null(LATENCY).alias("forecast")))
    files = rows.groupBy("source_file", CLUSTER).agg(F.min("ts").alias("ts"))
    block = F.floor(F.col("ts") / seq.TIME_BLOCK_SECONDS)
    before = seq.latest_before(files, seen, [CLUSTER], "ts", block, strict=True).select(
        "source_file", CLUSTER, F.col("latest")["latency"].alias("before"))
    pairs = (rows.filter(F.col("forecast").isNotNull()).join(seen, [CLUSTER, "ts"])
             .join(before.filter(F.col("before").isNotNull()), ["source_file", CLUSTER]))
    error = lambda c: F.avg((F.col(c) - F.col("latency")) * (F.col(c) - F.col("latency")))
    scores = pairs.groupBy(CLUSTER, "step").agg(F.count(F.lit(1)).alias("pairs"), error("forecast").alias("mse"), error("before").alias("seen_mse"))
    return scores.withColumn("ratio", F.when(F.col("seen_mse") != 0, F.col("mse") / F.col("seen_mse")))


def service_windows(telemetry: DataFrame) -> DataFrame:
    """Latencies per cluster and window of five minutes: ``total``, ``n``, the greatest (``peak``) and when it first occurred (``peak_ts``)."""
    rows = telemetry.select(F.coalesce(CLUSTER, F.lit(NO_CLUSTER)).alias(CLUSTER), TS, nan_to_null(LATENCY).alias("_l")).filter(F.col("_l").isNotNull())
    best = F.max(F.struct("_l", (-F.unix_micros(TS)).alias("_at")))
    return rows.groupBy(CLUSTER, F.floor(F.unix_seconds(TS) / WINDOW_S).alias("window")).agg(
        F.sum("_l").alias("total"), F.count(F.lit(1)).alias("n"), best.alias("peak"))


def latency_incidents(telemetry: DataFrame, limit: float = 0.1) -> DataFrame:
    """Longest runs of consecutive five-minute windows in which a cluster's mean latency exceeds ``limit``.

    Rows shrink to one per window before they meet by cluster; windows of a run share the
    difference between their number and their rank.
    """
    bad = service_windows(telemetry).filter(F.col("total") / F.col("n") > limit)
    run = F.col("window") - F.row_number().over(Window.partitionBy(CLUSTER).orderBy("window"))
    found = bad.withColumn("_run", run).groupBy(CLUSTER, "_run").agg(
        F.min("window").alias("_a"), F.max("window").alias("_b"), F.count(F.lit(1)).alias("windows"),
        F.sum("n").alias("rows"), F.sum("total").alias("_total"), F.max("peak").alias("_peak"))
    return found.select(
        CLUSTER, F.timestamp_seconds(F.col("_a") * WINDOW_S).alias("start_ts"), F.timestamp_seconds((F.col("_b") + 1) * WINDOW_S).alias("end_ts"),
        "windows", "rows", (F.col("_total") / F.col("rows")).alias("mean_latency"), F.col("_peak")["_l"].alias("peak_latency"),
        F.timestamp_micros(-F.col("_peak")["_at"]).alias("peak_ts"))


def migration_replay(telemetry: DataFrame, sites: DataFrame) -> DataFrame:
    """What an app would have met from each worker site on, had it followed the migration rule, and had it stayed.

    Between two moves the app's latencies are a stretch of one site's series, read off
    running sums. Each stay leads to the next one; the chains of stays are added up by
    doubling: every step joins each stay with the one its chain has reached, so a chain of
    a thousand moves takes ten joins and no task walks through time.
    """
    types = worker_sites(sites).select(F.col("site_id").alias("site"), "site_type")
    after = migration_plan(sites).select(F.col("site_id").alias("site"), F.col("next_site_id").alias("next"))
    seen = service_windows(telemetry).join(types, F.col(CLUSTER) == F.col("site")).withColumn("qos", F.col("total") / F.col("n"))
    so_far = Window.partitionBy("site").orderBy("window").rowsBetween(Window.unboundedPreceding, 0)
    series = materialize(seen.select(
        "site", "window", F.count(F.lit(1)).over(so_far).alias("count"), F.sum("qos").over(so_far).alias("sum"),
        F.when(migrate_flag(F.col("site_type"), F.col("qos")), F.col("window")).alias("leave")))
    whole = series.groupBy("site").agg(F.max("count").alias("all_count"), F.max_by("sum", "window").alias("all_sum"))
    # A stay is named by the site and window that the app left before it, or by its start.
    starts = types.select("site", F.lit(-1).cast("long").alias("window"), F.col("site").alias("from_site"))
    moved = series.filter("leave is not null").join(after, "site").select(F.col("next").alias("site"), "window", F.col("site").alias("from_site"))
    facts = series.select("site", "window", F.lit(0).alias("_side"), F.struct("count", "sum").alias("base"),
                          F.when(F.col("leave").isNotNull(), F.struct("leave", "count", "sum")).alias("end"))
    merged = facts.unionByName(starts.unionByName(moved).withColumn("_side", F.lit(1)), allowMissingColumns=True)
    # Arrivals sort behind the window that caused them: the base lies before them, the end after.
    d = seq.scan(merged, ["site"], [F.col("window").asc(), F.col("_side").asc(), F.col("from_site").asc()], F.floor(F.col("window") / 288), fill=["base", "end"])
    stays = d.filter("_side = 1").join(whole, "site", "left").select(
        "from_site", "window", F.col("site"), F.col("_pv_base").alias("base"), F.col("_nv_end").alias("end"), "all_count", "all_sum")
    reached = lambda end, total, base: F.coalesce(end, total, F.lit(0)) - F.coalesce(base, F.lit(0))
    chain = materialize(stays.select(
        "from_site", "window", F.when(F.col("end").isNotNull(), F.col("site")).alias("to_site"), F.col("end")["leave"].alias("to_window"),
        F.col("end").isNotNull().cast("long").alias("moves"), F.when(F.col("end").isNull(), F.col("site")).alias("end_site"),
        reached(F.col("end")["count"], F.col("all_count"), F.col("base")["count"]).alias("windows"),
        reached(F.col("end")["sum"], F.col("all_sum"), F.col("base")["sum"]).cast("double").alias("total")))
    while not chain.filter("to_window is not null").isEmpty():
        ahead = chain.select(*(F.col(c).alias(f"_{c}") for c in chain.columns))
        joined = chain.join(ahead, (F.col("to_site") == F.col("_from_site")) & (F.col("to_window") == F.col("_window")), "left")
        plus = lambda c: (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c)
        chain = materialize(joined.select(
            "from_site", "window", F.col("_to_site").alias("to_site"), F.col("_to_window").alias("to_window"),
            plus("moves"), F.coalesce("end_site", "_end_site").alias("end_site"), plus("windows"), plus("total")))
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total) / F.col(n))
    return chain.filter("window = -1").withColumnRenamed("from_site", "start_site").join(whole, F.col("start_site") == F.col("site"), "left").select(
        "start_site", "moves", "end_site", "windows", mean("total", "windows").alias("qos"),
        F.coalesce("all_count", F.lit(0)).cast("long").alias("stay_windows"), mean("all_sum", "all_count").alias("stay_qos"))
