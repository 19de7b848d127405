"""Output that replaces earlier output: numbered versions, of which readers take the newest complete one.

A job writes a new folder and deletes nothing. Spark marks the folder when its last file is
in place; until then, and if the job fails, readers go on with the version before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"


def numbered_folders(spark: SparkSession, path: str, name: str, complete: bool = True) -> list[int]:
    """The numbers of the folders ``name=<number>`` in ``path``, ascending; ``complete`` leaves out those whose job failed or still runs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith(f"{name}=")]
    return sorted(int(p.getName().split("=")[1]) for p in found if not complete or fs.exists(p.suffix("/_SUCCESS")))


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version."""
    found = numbered_folders(spark, path, VERSION)
    if not found:
        raise FileNotFoundError(f"no complete version in {path}")
    return f"{path}/{VERSION}={found[-1]}"


def replace_output(df: DataFrame, path: str, key: str | None = None, fmt: str = "parquet") -> str:
    """Writes ``df`` as the next version of the output ``path`` and returns its folder.

    With ``key``, each value gets a folder of its own (``key=<value>/``). ``fmt`` is
    ``parquet`` or ``csv`` (with a header and ``;`` between fields).
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError("fmt must be 'parquet' or 'csv'")
    spark = df.sparkSession
    folder = f"{path}/{VERSION}={max(numbered_folders(spark, path, VERSION, complete=False), default=0) + 1}"
    writer = df.write.partitionBy(key) if key else df.write
    writer.options(**({"header": "true", "sep": ";"} if fmt == "csv" else {})).format(fmt).save(folder)
    return folder


def replaced(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as the next version of ``path`` and reads it back, so it is computed once."""
    return df.sparkSession.read.schema(df.schema).parquet(replace_output(df, path))
