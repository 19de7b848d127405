"""Streaming telemetry jobs: ingest, tumbling QoS windows, live forecasts, placement, monitors.

Each job reads telemetry files from a landing folder with a file stream (the checkpoint
records which files were taken, so a restart reads no file twice and skips none) and
writes through ``foreachBatch`` sinks that are idempotent per batch id: re-running a
batch after a failure rewrites the same output instead of adding to it.

State that must survive restarts is either Spark's own (watermarked aggregations) or a
small versioned table next to the checkpoint (last rows per cluster, current site).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qosmos.functions.scalar import nan_to_null
from qosmos.operators import decide
from qosmos.schema import CLUSTER, LATENCY, NO_CLUSTER, PIPELINE_ID, TS

KEYS = [TS, CLUSTER, PIPELINE_ID]
#: The time of the row that ends an input.
END = "2200-01-01 00:00:00"


def telemetry_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 50,
                     clean_source: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Telemetry Parquet files under ``landing`` (any depth) as a stream, oldest file first.

    ``clean_source='archive'`` moves processed files to ``archive_dir`` (opt-in; the
    caller owns the landing folder).
    """
    r = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
         .option("maxFilesPerTrigger", files_per_batch))
    if clean_source:
        r = r.option("cleanSource", clean_source)
        if archive_dir:
            r = r.option("sourceArchiveDir", archive_dir)
    return r.parquet(landing)


def _exists(spark: SparkSession, path: str) -> bool:
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jp.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jp)


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_a_{k}") for k in keys])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"_a_{k}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left_anti")


def ingest_batch(batch: DataFrame, archive: str, spark: SparkSession, keys: list[str] = KEYS) -> None:
    """Appends the batch's rows whose key is not yet archived (NULL equal to NULL).

    The archive is partitioned by day, and the anti-join reads only the days the batch
    touches. Re-running a batch finds its rows archived and adds nothing.
    """
    b = batch.dropDuplicates(keys).withColumn("day", F.to_date(TS))
    if _exists(spark, archive):
        days = [r["day"] for r in b.select("day").distinct().collect()]  # days in one micro-batch
        old = spark.read.parquet(archive).filter(F.col("day").isin(days)).select(*keys, "day")
        b = _null_safe_anti(b, old, [*keys, "day"])
    b.write.mode("append").partitionBy("day").parquet(archive)


def stream_ingest(spark: SparkSession, landing: str, archive: str, checkpoint: str, schema: StructType,
                  files_per_batch: int = 50, available_now: bool = True, clean_source: str | None = None,
                  source_archive: str | None = None):
    """Starts the ingest stream; returns the query handle."""
    s = telemetry_stream(spark, landing, schema, files_per_batch, clean_source, source_archive)
    w = s.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: ingest_batch(df, archive, spark))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()


def qos_tumbling(stream: DataFrame, window: str = "5 minutes", delay: str = "3 hours") -> DataFrame:
    """Per (5-minute window, cluster): avg and max latency and rows, final once rows ``delay`` later have come."""
    rows = stream.select(TS, F.coalesce(F.col(CLUSTER), F.lit(NO_CLUSTER)).alias(CLUSTER), nan_to_null(LATENCY).alias(LATENCY))
    # Rows without a latency tell the time too; a filter on them would run before the watermark.
    g = rows.withWatermark(TS, delay).groupBy(F.window(TS, window).alias("w"), CLUSTER).agg(
        F.avg(LATENCY).alias("avg"), F.max(LATENCY).alias("max"), F.count(LATENCY).alias("n"))
    return g.filter("n > 0").select(F.col("w")["start"].alias("window_start"), CLUSTER, "avg", "max", "n")


def end_input(spark: SparkSession, landing: str, schema: StructType) -> None:
    """Lands a last file whose only row is far in the future and otherwise empty, so that jobs with a watermark close all windows.

    For input that ends, such as a replayed week; whatever lands afterwards is late.
    """
    row = spark.range(1).select(*[(F.lit(END).cast("timestamp") if f.name == TS else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema])
    row.write.mode("append").parquet(os.path.join(landing, "end-of-input"))


def qos_tumbling_sums(rows: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Latency sums and counts per window and cluster, which add up over batches."""
    latency = nan_to_null(LATENCY)
    return (rows.where(latency.isNotNull() & F.col(CLUSTER).isNotNull()).groupBy(F.window(TS, window).alias("w"), CLUSTER)
            .agg(F.sum(latency).alias("lat_sum"), F.count(F.lit(1)).alias("lat_n"))
            .select(F.col("w")["start"].alias("window_start"), CLUSTER, "lat_sum", "lat_n"))


def write_batches(result: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Writes what each micro-batch makes final to ``out/batch=<id>`` (rewritten if the batch reruns)."""
    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    w = result.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.option("basePath", out).parquet(out)


def stream_qos_tumbling(spark: SparkSession, landing: str, work: str, schema: StructType, files_per_batch: int = 50,
                        delay: str = "7 days", available_now: bool = True):
    """Per-cluster latency over five-minute windows; ``read_batches`` of ``work/out`` has each window once, when it is final.

    A window is final, and leaves the state, once a row ``delay`` later has been read; rows
    for it that land after that are too late. ``delay`` must cover the longest time between a
    row and its export. ``end_input`` makes the last windows final where the input ends.
    """
    s = telemetry_stream(spark, landing, schema, files_per_batch)
    return write_batches(qos_tumbling(s, delay=delay), os.path.join(work, "out"), os.path.join(work, "checkpoint"), available_now)


# Live naive forecast --------------------------------------------------------------------

STATE_SCHEMA = "cluster string, timestamp timestamp, lat_sum double, lat_n bigint"


def _latest_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """Path of the newest complete ``v=<batch id>`` folder (below ``before`` if given)."""
    if not _exists(spark, folder):
        return None
    jp = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jp.getFileSystem(spark._jsc.hadoopConfiguration())
    best = None
    for st in fs.listStatus(jp):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            v = int(name[2:])
            if (before is None or v < before) and (best is None or v > best[0]):
                best = (v, st.getPath().toString())
    return None if best is None else best[1]


def forecast_state_batch(batch: DataFrame, batch_id: int, spark: SparkSession, state_dir: str, out_dir: str,
                         seq_len: int = 10, horizon: int = 10, step_s: int = 30) -> None:
    """Merges a batch into the per-cluster state (newest ``seq_len`` timestamps with latency)
    and rewrites the naive forecast from each cluster's newest timestamp.

    Rows are pre-aggregated per (cluster, timestamp) before anything is grouped by cluster,
    so a hot cluster contributes one row per timestamp, and the state per cluster stays at
    ``seq_len`` rows.
    """
    lat = nan_to_null(LATENCY)
    part = batch.filter(F.col(CLUSTER).isNotNull()).groupBy(CLUSTER, TS).agg(
        F.sum(lat).alias("lat_sum"), F.count(lat).alias("lat_n"))
    prev_path = _latest_version(spark, state_dir, batch_id)
    merged = part if prev_path is None else spark.read.schema(STATE_SCHEMA).parquet(prev_path).unionByName(part)
    merged = merged.groupBy(CLUSTER, TS).agg(F.sum("lat_sum").alias("lat_sum"), F.sum("lat_n").alias("lat_n"))
    merged = merged.filter(F.col("lat_n") > 0)
    w = Window.partitionBy(CLUSTER).orderBy(F.col(TS).desc())
    state = merged.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= seq_len).drop("_r")
    state.write.mode("overwrite").parquet(os.path.join(state_dir, f"v={batch_id}"))
    saved = spark.read.schema(STATE_SCHEMA).parquet(os.path.join(state_dir, f"v={batch_id}"))
    newest = saved.groupBy(CLUSTER).agg(F.max(F.struct(TS, (F.col("lat_sum") / F.col("lat_n")).alias("v"))).alias("_l"))
    fc = newest.select(CLUSTER, "_l", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).select(
        (F.unix_seconds(F.col("_l")[TS]) + F.col("step") * step_s).cast("long").alias("timestamp"),
        CLUSTER, F.col("_l")["v"].alias(LATENCY))
    fc.write.mode("overwrite").parquet(os.path.join(out_dir, f"v={batch_id}"))


def stream_forecast(spark: SparkSession, landing: str, work: str, schema: StructType, files_per_batch: int = 50,
                    available_now: bool = True):
    """Keeps each cluster's naive latency forecast current; state survives restarts."""
    s = telemetry_stream(spark, landing, schema, files_per_batch)
    state_dir, out_dir = os.path.join(work, "state"), os.path.join(work, "forecast")
    w = s.writeStream.option("checkpointLocation", os.path.join(work, "checkpoint")).foreachBatch(
        lambda df, bid: forecast_state_batch(df, bid, spark, state_dir, out_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()


def latest_forecast(spark: SparkSession, work: str) -> DataFrame | None:
    path = _latest_version(spark, os.path.join(work, "forecast"))
    return None if path is None else spark.read.parquet(path)


# Placement walk ----------------------------------------------------------------------------

def placement_walk(window_qos: Iterable[tuple], start_site: str | None, plan: dict[str, str],
                   types: dict[str, str]) -> tuple[list[tuple], str | None]:
    """Walks ``(window_start, cluster, qos)`` in time order; returns the moves and the site reached.

    Only the current site's cluster is judged; a move takes effect from the next window.
    The rows are read one by one, so windows may come from an iterator of any length.
    """
    moves = []
    site = start_site
    for ws, cl, q in window_qos:
        if cl != site or site not in plan or moves and moves[-1][0] == ws:
            continue
        t = types.get(site)
        if (t == "edge" and q > decide.EDGE_MAX_LATENCY) or (t == "cloud" and q < decide.CLOUD_MIN_LATENCY):
            moves.append((ws, site, plan[site], float(q)))
            site = plan[site]
    return moves, site


def initial_site(sites: DataFrame, services: DataFrame, app: str = decide.DEFAULT_APP) -> DataFrame:
    """The worker site of the earliest deployed matching service (ties: smaller service id)."""
    ws = decide.worker_sites(sites).select("site_id", "display_name")
    named = services.join(ws, "site_id").filter(F.col("name") == F.concat(F.lit(f"{app} - "), F.col("display_name")))
    return named.groupBy().agg(F.min(F.struct("deployed_at", "service_id", "site_id"))["site_id"].alias("site_id"))


MOVES_SCHEMA = "window_start timestamp, from_site string, to_site string, qos double"
WINDOW_SUMS_SCHEMA = "window_start timestamp, cluster string, lat_sum double, lat_n bigint, batch bigint, day date"


def placement_batch(rows: DataFrame, batch_id: int, work: str, sites: DataFrame, start: str | None) -> None:
    """Adds a batch of telemetry to the window sums and brings the table of moves up to date.

    State is the table of moves, which says where the app is, and one row of sums per batch,
    window and cluster, so rows count however late they arrive and a batch that runs again
    replaces its own sums. Moves before the first window that the batch touches stand; from
    there on they are judged anew, reading the sums of those days only. Of these, the
    windows of worker sites that call for a move reach the driver, in time order and one
    partition at a time.
    """
    spark = rows.sparkSession
    own = os.path.join(work, "windows", f"batch={batch_id}")
    qos_tumbling_sums(rows).withColumn("day", F.to_date("window_start")).write.mode("overwrite").partitionBy("day").parquet(own)
    first = spark.read.schema(WINDOW_SUMS_SCHEMA).parquet(own).agg(F.min("window_start")).first()[0]
    before = _latest_version(spark, os.path.join(work, "moves"), batch_id)
    moves = spark.createDataFrame([], MOVES_SCHEMA) if before is None else spark.read.schema(MOVES_SCHEMA).parquet(before)
    if first is not None:
        moves = moves.where(F.col("window_start") < F.lit(first))
        last = moves.orderBy(F.desc("window_start")).select("to_site").first()
        targets = {r["site_id"]: r["next_site_id"] for r in decide.migration_plan(sites).select("site_id", "next_site_id").collect()}
        types = {r["site_id"]: r["site_type"] for r in decide.worker_sites(sites).select("site_id", "site_type").collect()}
        sums = spark.read.schema(WINDOW_SUMS_SCHEMA).parquet(os.path.join(work, "windows"))
        sums = sums.where((F.col("batch") <= batch_id) & (F.col("day") >= F.to_date(F.lit(first))) & (F.col("window_start") >= F.lit(first)))
        qos = sums.groupBy("window_start", CLUSTER).agg((F.sum("lat_sum") / F.sum("lat_n")).alias("qos"))
        judged = qos.join(decide.worker_sites(sites).select(F.col("site_id").alias(CLUSTER), "site_type"), CLUSTER)
        ordered = judged.where(decide.migrate_flag(F.col("site_type"), F.col("qos"))).select("window_start", CLUSTER, "qos").orderBy("window_start", CLUSTER)
        new, _ = placement_walk(ordered.toLocalIterator(), last["to_site"] if last else start, targets, types)
        moves = moves.unionByName(spark.createDataFrame(new, MOVES_SCHEMA))
    moves.write.mode("overwrite").parquet(os.path.join(work, "moves", f"v={batch_id}"))


def read_moves(spark: SparkSession, work: str) -> DataFrame:
    """The current table of moves, one row each; empty before the first batch."""
    path = _latest_version(spark, os.path.join(work, "moves"))
    return spark.createDataFrame([], MOVES_SCHEMA) if path is None else spark.read.schema(MOVES_SCHEMA).parquet(path)


def stream_placement(spark: SparkSession, landing: str, work: str, schema: StructType, sites: DataFrame,
                     services: DataFrame, app: str = decide.DEFAULT_APP, files_per_batch: int = 50,
                     available_now: bool = True):
    """Tracks the app's site across five-minute windows; ``read_moves`` has each move once.

    A run without new files changes nothing, and a restart goes on from the saved sums.
    """
    start_row = initial_site(sites, services, app).first()
    start = None if start_row is None else start_row["site_id"]
    w = telemetry_stream(spark, landing, schema, files_per_batch).writeStream.option(
        "checkpointLocation", os.path.join(work, "checkpoint")).foreachBatch(
        lambda df, bid: placement_batch(df, bid, work, sites, start))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()


# Monitor -----------------------------------------------------------------------------------

def default_rule(batch: DataFrame) -> DataFrame:
    """Worst-cluster latency verdict of the batch (the reactive SLA rule)."""
    from qosmos.operators.aggregate import cluster_latency

    return decide.sla_breach(decide.worst_cluster(cluster_latency(batch, "avg")))


def stream_monitor(spark: SparkSession, landing: str, log_dir: str, checkpoint: str, schema: StructType,
                   rule: Callable[[DataFrame], DataFrame] = default_rule, files_per_batch: int = 50,
                   available_now: bool = True):
    """Runs ``rule`` on each micro-batch and logs its outcome under ``log_dir/batch_id=<id>``."""
    def log(df: DataFrame, batch_id: int) -> None:
        counted = df.select(F.count(F.lit(1)).alias("rows"))
        out = rule(df).withColumn("batch_id", F.lit(batch_id).cast("long")).crossJoin(F.broadcast(counted))  # one row
        out.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))

    s = telemetry_stream(spark, landing, schema, files_per_batch)
    w = s.writeStream.option("checkpointLocation", checkpoint).foreachBatch(log)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()
