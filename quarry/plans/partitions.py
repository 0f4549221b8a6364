"""Partitioning jobs: column choice, cardinality profiles, month-partitioned
write and a partition-pruned read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import partitioning as pt
from quarry.plans import cdc
from quarry.session import new_work_dir
from quarry.sources.tables import load_table

PRUNE_LOW = dt.date(2026, 3, 10)
PRUNE_HIGH = dt.date(2026, 3, 16)


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "purchases")


def cardinality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _purchases(spark, tables_dir)
    return pt.exact_cardinality(df, pt.string_columns(df))


def approx_cardinality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _purchases(spark, tables_dir)
    return pt.approx_cardinality(df, pt.string_columns(df))


def partition_column_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition choice for purchases and every replica table.

    Replica tables are profiled without their audit columns, with columns in
    ascending name order.  The replicas share one persisted state, released
    at the end; the tables are profiled by concurrent Spark jobs, since each
    profile is a single small aggregation.
    """
    from concurrent.futures import ThreadPoolExecutor

    replicas, state = cdc.all_replicas_with_state(spark, tables_dir)
    tables = [("purchases", _purchases(spark, tables_dir))]
    for name, df in replicas.items():
        cols = sorted(c for c in df.columns if c not in ("_cdc_op", "_cdc_ts"))
        tables.append((name, df.select(*cols)))
    try:
        state.count()  # fill the cache once, before concurrent readers
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            rows = list(pool.map(lambda t: pt.choose_partition(t[1], t[0]), tables))
    finally:
        state.unpersist()
    return spark.createDataFrame(
        rows, "table_name string, column_name string, transform string, reason string")


def _write_month_partitioned(spark: SparkSession, tables_dir: str) -> str:
    path = f"{new_work_dir(spark, 'partitioned')}/purchases"
    pt.write_partitioned(_purchases(spark, tables_dir), path, "date_month", "date")
    return path


def partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_write_month_partitioned(spark, tables_dir))


def partition_pruned_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read only the month folders that can hold 2026-03-10..16.

    The base-column range is paired with the implied ``date_month`` range,
    which Spark applies as a partition filter before listing files.
    """
    path = _write_month_partitioned(spark, tables_dir)
    table = spark.read.parquet(path)
    wanted = table.where(pt.month_partition_filter("date_month", "date", PRUNE_LOW, PRUNE_HIGH))
    return wanted.drop("date_month")


# -- reference SQL (DuckDB, tables as views under their names) --------------------

CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(*) AS row_count,
       (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) / count(*) AS ratio
FROM purchases""" for c in ("product", "region", "customer_email", "note"))

PURCHASES_ROWS_SQL = "SELECT * FROM purchases"

PURCHASES_WITH_MONTH_SQL = """
SELECT *, CAST(date_trunc('month', date) AS DATE) AS date_month FROM purchases"""

PURCHASES_MARCH_10_16_SQL = """
SELECT * FROM purchases WHERE date >= DATE '2026-03-10' AND date <= DATE '2026-03-16'"""
