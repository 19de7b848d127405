"""Readers and writers: Parquet tables, raw `;`-separated export files, sinks."""

from qosmos.sources.tables import read_table

__all__ = ["read_table"]
