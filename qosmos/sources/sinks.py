"""Writers for results and fitted parameters; output that replaces earlier output is in ``versions``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def delivered(df: DataFrame, path: str) -> DataFrame:
    """Writes a job's result as Parquet and reads it back, so it is computed once; an existing path is refused."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_params(params: DataFrame, path: str) -> None:
    """Stores fitted per-key state (scalers, weights) as a Parquet table."""
    params.write.parquet(path)


def load_params(spark: SparkSession, path: str, keys: DataFrame, key: str) -> DataFrame:
    """Reads stored state and joins it to the keys that need it; a key without state is an error."""
    params = spark.read.parquet(path)
    d = keys.select(key).distinct().join(params, key, "left")
    value_cols = [c for c in params.columns if c != key]
    missing = F.col(value_cols[0]).isNull() if value_cols else F.lit(False)
    checked = d.withColumn("_check", F.when(missing, F.raise_error(
        F.concat(F.lit("no stored parameters for "), F.col(key).cast("string")))).otherwise(F.lit(True)))
    return checked.filter("_check").drop("_check")


def union_sorted(frames: Sequence[DataFrame], order: str = "timestamp") -> DataFrame:
    """Unions batches by column name (missing columns become NULL) and sorts by time."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.orderBy(order)
