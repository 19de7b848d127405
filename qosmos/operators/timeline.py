"""Merging forecast rows of many clusters into one timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.functions.scalar import nan_to_null
from qosmos.schema import CLUSTER, LATENCY


def merge_timeline(forecasts: DataFrame) -> DataFrame:
    """One row per forecast time: the greatest by written_at, source_file, cluster, latency."""
    order = F.struct("written_at", "source_file", CLUSTER, nan_to_null(LATENCY).alias("_l"))
    row = F.struct(CLUSTER, LATENCY)
    out = forecasts.groupBy("timestamp").agg(F.max_by(row, order).alias("_r"))
    return out.select("timestamp", F.col("_r")[CLUSTER].alias(CLUSTER), F.col("_r")[LATENCY].alias(LATENCY))
