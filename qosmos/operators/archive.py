"""An archive of telemetry that grows batch by batch and never rewrites what it holds.

Each append writes one numbered folder, split by day. Spark marks a folder as complete when
its job commits, and readers take complete folders only, so a failed append leaves the
archive as it was. Appends read and write only the days of their batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qosmos.functions.scalar import telemetry_order_struct
from qosmos.schema import CLUSTER, PIPELINE_ID, TS
from qosmos.sources.tables import materialize
from qosmos.sources.versions import numbered_folders

KEYS = (TS, CLUSTER, PIPELINE_ID)
BATCH, DAY = "archive_batch", "archive_day"


class ArchiveRefused(ValueError):
    """A batch that would not advance the archive, or does not match its columns."""


def one_per_key(rows: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The first row of each key by export time, file and values; NULL keys are equal."""
    order = telemetry_order_struct(rows, first=("exported_at", "source_file"))
    picked = rows.groupBy(*keys).agg(F.min_by(F.struct(*rows.columns), order).alias("_r"))
    return picked.select(*[F.col("_r")[c].alias(c) for c in rows.columns])


def batch_numbers(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """The numbers of the batches, oldest first; ``complete`` leaves out those whose append failed."""
    return numbered_folders(spark, path, BATCH, complete)


def _read(spark: SparkSession, path: str, numbers: Sequence[int]) -> DataFrame:
    return spark.read.option("basePath", path).parquet(*[f"{path}/{BATCH}={n}" for n in numbers])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived rows, in the columns of the batches."""
    return _read(spark, path, batch_numbers(spark, path)).drop(BATCH, DAY)


def archive_append(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Appends the keys of ``batch`` that the archive lacks and returns the archive.

    Refuses an empty batch, other columns or types than the archived ones, and a batch
    whose newest time is not later than the archive's. One job may append at a time.
    """
    numbers = batch_numbers(spark, path)
    archive = _read(spark, path, numbers) if numbers else None
    if archive is not None and archive.drop(BATCH, DAY).dtypes != batch.dtypes:
        raise ArchiveRefused("batch columns or types differ from the archive")
    new = materialize(one_per_key(batch, keys))
    facts = new.agg(F.count("*").alias("n"), F.max(TS).alias("newest"), F.collect_set(F.to_date(TS)).alias("days")).first()
    if facts["n"] == 0:
        raise ArchiveRefused("empty batch")
    if archive is not None:
        # Every batch is newer than those before, so the last one holds the newest time.
        newest = archive.where(F.col(BATCH) == numbers[-1]).agg(F.max(TS)).first()[0]
        if newest is not None and (facts["newest"] is None or facts["newest"] <= newest):
            raise ArchiveRefused("batch adds no newer timestamp")
        day = F.col(DAY).cast("date")
        held = archive.where(day.isin(facts["days"]) | day.isNull()).select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        new = new.join(held, same, "left_anti")
    number = max(batch_numbers(spark, path, complete=False), default=0) + 1
    new.withColumn(DAY, F.to_date(TS)).write.partitionBy(DAY).parquet(f"{path}/{BATCH}={number}")
    return read_archive(spark, path)
