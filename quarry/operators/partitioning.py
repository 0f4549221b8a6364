"""Partition-column choice, cardinality profiles and partitioned writes.

Choice rule for a table:

1. temporal - among date/timestamp columns (epoch numbers are not
   temporal) the first present of ``TEMPORAL_PRIORITY``, else the first in
   table order; transform ``month``;
2. categorical - string columns whose distinct count (null counting as one
   value) is below ``MAX_CATEGORIES`` and below ``MAX_RATIO`` of the row
   count; the first qualifying of ``CATEGORICAL_PRIORITY``, else the first
   in table order; transform ``identity``;
3. otherwise no partitioning.

Cardinalities are measured in one aggregation pass: an approximate
(HyperLogLog sketch) count rules out clearly high-cardinality columns, and
exact distinct counts are taken only for the columns that could still
qualify, so the shuffle of distinct values never carries an e-mail or
free-text column of a large table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import session_setting

# Preferred temporal partition columns, in priority order.
TEMPORAL_PRIORITY = ["date", "event_date", "created_date", "transaction_date", "timestamp",
                     "created_at", "updated_at", "event_timestamp"]
# Preferred categorical partition columns, in priority order.
CATEGORICAL_PRIORITY = ["category", "region", "country", "product_type", "tenant_id", "user_type",
                        "status", "source", "environment"]
MAX_CATEGORIES = 1000
MAX_RATIO = 0.1
NO_CHOICE_REASON = "No temporal or categorical columns detected"
TARGET_FILE_BYTES = 128 * 1024 * 1024
HLL_LG_K = 16

_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _with_null(col: str) -> Column:
    return F.max(F.col(f"`{col}`").isNull().cast("int"))


def exact_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: distinct values compared exactly plus one if any null, rows, ratio."""
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, distinct_values bigint, row_count bigint, ratio double")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_distinct(F.col(f"`{c}`")).alias(f"_d{i}"), _with_null(c).alias(f"_n{i}")]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(f"_d{i}") + F.col(f"_n{i}")).cast("bigint").alias("distinct_values"))
        for i, c in enumerate(columns)]))
    return one.select(stack.alias("s"), F.col("_rows").cast("bigint").alias("row_count")).select(
        "s.column_name", "s.distinct_values", "row_count",
        (F.col("s.distinct_values") / F.col("row_count")).cast("double").alias("ratio"))


def approx_cardinality(df: DataFrame, columns: list[str], lg_k: int = HLL_LG_K) -> DataFrame:
    """Per column: HyperLogLog estimate of distinct non-null values and exact rows, one pass.

    Uses Spark's DataSketches HLL aggregate (``2**lg_k`` buckets; relative
    standard error about ``1.04 / sqrt(2**lg_k)``, 0.4% at the default).
    Its sketch is an object buffer merged once per task, so the cost is one
    scan with no per-query code-generation overhead.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(f"`{c}`"), lg_k)).alias(f"_a{i}")
        for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").cast("bigint").alias("distinct_estimate"))
        for i, c in enumerate(columns)]))
    return one.select(stack.alias("s"), F.col("_rows").cast("bigint").alias("row_count")).select(
        "s.column_name", "s.distinct_estimate", "row_count")


def choose_partition(df: DataFrame, table_name: str) -> tuple[str, str | None, str, str]:
    """(table_name, column, transform, reason) for one table."""
    temporal = [f.name for f in df.schema.fields if isinstance(f.dataType, _TEMPORAL)]
    if temporal:
        col = next((c for c in TEMPORAL_PRIORITY if c in temporal), temporal[0])
        return table_name, col, "month", "temporal"
    strings = string_columns(df)
    if strings:
        approx = {r["column_name"]: (r["distinct_estimate"], r["row_count"])
                  for r in approx_cardinality(df, strings).collect()}
        # The sketch's 0.4% standard error is far inside a 10% margin (25
        # standard errors); only columns near or below the limits get an
        # exact count.
        maybe = [c for c in strings
                 if approx[c][0] < MAX_CATEGORIES * 1.1 and approx[c][0] < MAX_RATIO * approx[c][1] * 1.1 + 1]
        qualified = set()
        if maybe:
            for r in exact_cardinality(df, maybe).collect():
                if r["distinct_values"] < MAX_CATEGORIES and r["distinct_values"] < MAX_RATIO * r["row_count"]:
                    qualified.add(r["column_name"])
        ordered = [c for c in strings if c in qualified]
        if ordered:
            col = next((c for c in CATEGORICAL_PRIORITY if c in qualified), ordered[0])
            return table_name, col, "identity", "categorical"
    return table_name, None, "none", NO_CHOICE_REASON


def month_of(col: str) -> Column:
    """First day of the month of a date/timestamp column (null stays null)."""
    return F.trunc(F.col(col), "month")


def write_partitioned(df: DataFrame, path: str, part_col: str, source_col: str,
                      target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Write ``df`` partitioned by ``part_col`` = month of ``source_col``, in files near ``target_bytes``.

    Spark brings each month's rows together and, by the bytes that it has
    then shuffled, splits a month that holds much of the data among many
    tasks and gives small months to few.
    """
    with session_setting(df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes)):
        (df.withColumn(part_col, month_of(source_col)).hint("rebalance", part_col)
         .write.mode("overwrite").partitionBy(part_col).parquet(path))


def month_partition_filter(part_col: str, source_col: str, low, high) -> Column:
    """Base-column range plus the implied month-partition range (prunes folders)."""
    base = (F.col(source_col) >= F.lit(low)) & (F.col(source_col) <= F.lit(high))
    implied = ((F.col(part_col) >= F.trunc(F.lit(low), "month"))
               & (F.col(part_col) <= F.trunc(F.lit(high), "month")))
    return base & implied

