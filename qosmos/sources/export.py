"""Raw telemetry export files: `;`-separated text with a header line.

The operators take export *lines* as a DataFrame ``(file_path, modified, line_no, line)``
so they work the same on files read from storage (``read_export_lines``) and on lines
already landed in a table. Header checks and parsing are joins and column expressions;
no file is opened on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qosmos.functions.scalar import nan_to_null
from qosmos.schema import CLUSTER, DECLARED_COLUMNS, EXPORT_COLUMNS, STRING_COLUMNS, TELEMETRY_ONLY_COLUMNS, TIMESTAMP_COLUMNS, TS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_export_lines(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """Lists every file under ``folder`` at any depth and returns one row per text line.

    Each export file holds one session hour, so a file is read whole by one task and
    split into numbered lines there; files spread over all tasks.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("value"),
        )
    )
    lines = raw.select(
        "file_path", "modified", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("_i", "line")
    )
    return lines.select("file_path", "modified", (F.col("_i") + 1).cast("long").alias("line_no"), "line")


def read_latest_export(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """Typed rows of the newest export file at any depth of ``folder``.

    Names and times of all files are listed first; only the newest file is opened. Raises
    FileNotFoundError if there is none.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}").load(folder)
    newest = files.agg(F.max(F.struct("modificationTime", "path"))["path"]).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no {suffix} file in {folder}")
    lines = read_export_lines(spark, newest)
    return parse_export_lines(lines, header_validation(lines, suffix))


def _strip_cr(c):
    return F.regexp_replace(c, "\r$", "")


def header_validation(lines: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Classifies each export file by its header: full, telemetry_only or rejected.

    Names compare exactly (case, blanks, order). ``fields`` counts the header names.
    """
    csv = lines.filter(F.col("file_path").endswith(suffix))
    files = csv.select("file_path").distinct()
    heads = csv.filter(F.col("line_no") == 1).select(
        "file_path", F.split(_strip_cr(F.col("line")), ";", -1).alias("header")
    )
    # A repeated header line is a copy of the same line; keep one.
    heads = heads.groupBy("file_path").agg(F.first("header").alias("header"))
    full = F.array(*[F.lit(c) for c in EXPORT_COLUMNS])
    tele = F.array(*[F.lit(c) for c in TELEMETRY_ONLY_COLUMNS])
    out = files.join(heads, "file_path", "left").select(
        "file_path",
        F.when(F.col("header") == full, "full")
        .when(F.col("header") == tele, "telemetry_only")
        .otherwise("rejected")
        .alias("status"),
        F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("fields"),
        "header",
    )
    return out


def parse_export_lines(lines: DataFrame, headers: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Parses the data lines of accepted files into typed telemetry rows with ``columns``.

    Lines drop when empty or when their field count differs from the header's. Fields map
    to columns by header name; absent columns are NULL; unparsable values become NULL.
    """
    accepted = headers.filter(F.col("status") != "rejected").select("file_path", "header")
    body = lines.filter(F.col("line_no") > 1).select(
        "file_path", "line_no", _strip_cr(F.col("line")).alias("_line")
    )
    body = body.filter(F.col("_line") != "")
    d = body.join(accepted, "file_path").withColumn("_f", F.split("_line", ";", -1))
    d = d.filter(F.size("_f") == F.size("header"))
    cols = []
    for c in columns:
        idx = F.array_position(F.col("header"), F.lit(c)).cast("int")
        raw = F.when(idx > 0, F.element_at(F.col("_f"), F.greatest(idx, F.lit(1))))
        if c in TIMESTAMP_COLUMNS:
            v = F.try_to_timestamp(raw, F.lit(TIME_FORMAT))
        elif c in STRING_COLUMNS:
            v = F.when(raw != "", raw)
        else:
            v = nan_to_null(raw.try_cast("double"))
        cols.append(v.alias(c))
    return d.select(*cols, "file_path", "line_no")


def csv_scan(lines: DataFrame) -> DataFrame:
    """Typed rows of every accepted export file."""
    return parse_export_lines(lines, header_validation(lines))


def declared_rows(lines: DataFrame, columns: Sequence[str] = DECLARED_COLUMNS, needed: Sequence[str] = (TS, CLUSTER)) -> DataFrame:
    """Typed rows of every export file that names at least the ``needed`` columns, read by column name.

    A header may list columns in any order, lack some (they become NULL) and hold others
    (they are left out). Of a name that occurs twice, the first field counts.
    """
    headers = header_validation(lines)
    named = F.lit(True)
    for c in needed:
        named = named & F.array_contains("header", c)
    status = F.when(F.coalesce(named, F.lit(False)), "accepted").otherwise("rejected")
    return parse_export_lines(lines.filter(F.col("file_path").endswith(".csv")), headers.withColumn("status", status), columns)


def latest_file_scan(lines: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Typed rows of the newest export file only (greatest modified, then file_path)."""
    csv = lines.filter(F.col("file_path").endswith(suffix))
    newest = csv.groupBy().agg(
        F.max(F.struct("modified", "file_path")).alias("_m")
    ).select(F.col("_m")["file_path"].alias("file_path"))
    picked = lines.join(F.broadcast(newest), "file_path", "left_semi")
    return parse_export_lines(picked, header_validation(picked, suffix))


def quarantine_rejected(lines: DataFrame, headers: DataFrame, out_dir: str) -> DataFrame:
    """Copies the lines of rejected files into ``out_dir`` (Parquet, by file); inputs stay untouched."""
    rejected = headers.filter(F.col("status") == "rejected").select("file_path")
    bad = lines.join(rejected, "file_path", "left_semi")
    bad.write.parquet(out_dir)
    return bad
