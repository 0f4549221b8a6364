"""Reading the input tables of a job.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Reads
stay lazy so Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
