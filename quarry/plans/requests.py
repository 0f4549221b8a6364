"""Structured requests against the ingested ``purchases`` table.

Each job states its request as data (the same JSON a client submits) and
runs it through ``quarry.operators.request.run_request``; the DataFrame plan
that comes back is what Spark executes.
"""

from __future__ import annotations

import itertools
import json
import logging
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import delivery
from quarry.operators.matching import count_groups, count_rows
from quarry.operators.request import (
    DELIVERY_BATCH_ROWS, INLINE_ROW_LIMIT, QueryRequest, RequestError,
    effective_limit, parse_request, run_request, validation_reason)
from quarry.session import new_work_dir, ship_library
from quarry.sources.tables import load_table, table_path

log = logging.getLogger(__name__)

SELECT_ALL_LIMIT = {"source": "proj_alpha.purchases", "select": [{"column": "*"}], "limit": 100}
PRICE_OVER_500_TOP50 = {
    "source": "proj_alpha.purchases", "select": [{"column": "*"}],
    "filters": [{"column": "price", "operator": ">", "value": 500}],
    "orderBy": [{"column": "price", "direction": "desc"}], "limit": 50}
PRODUCT_PRICE_SUMMARY = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "product"},
               {"column": "price", "aggregation": "avg", "as": "avg_price"},
               {"column": "quantity", "aggregation": "sum", "as": "total_qty"},
               {"column": "id", "aggregation": "count", "as": "row_count"}],
    "groupBy": ["product"], "orderBy": [{"column": "avg_price", "direction": "desc"}]}
REGION_QUANTITY_SUMMARY = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "region"},
               {"column": "price", "aggregation": "avg", "as": "avg_price"},
               {"column": "quantity", "aggregation": "sum", "as": "total_qty"},
               {"column": "id", "aggregation": "count", "as": "n"}],
    "groupBy": ["region"], "orderBy": [{"column": "total_qty", "direction": "desc"}]}
GLOBAL_PRICE_RANGE = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "price", "aggregation": "min", "as": "min_price"},
               {"column": "price", "aggregation": "max", "as": "max_price"},
               {"column": "price", "aggregation": "avg", "as": "avg_price"}]}
REGION_IN_PRICE_AT_LEAST_100 = {
    "source": "proj_alpha.purchases", "select": [{"column": "*"}],
    "filters": [{"column": "region", "operator": "IN", "value": ["EU", "US"]},
                {"column": "price", "operator": ">=", "value": 100}],
    "limit": 200}
PRODUCT_LIKE_PREFIX = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "id"}, {"column": "product"}, {"column": "price"}],
    "filters": [{"column": "product", "operator": "LIKE", "value": "Lap%"}]}
NULL_REGION_COUNT = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "*", "aggregation": "count", "as": "n"}],
    "filters": [{"column": "region", "operator": "IS NULL"}]}
FILLED_REGION_COUNT = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "*", "aggregation": "count", "as": "n"}],
    "filters": [{"column": "region", "operator": "IS NOT NULL"}]}
PRODUCT_NOT_LAPTOP_COUNT = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "*", "aggregation": "count", "as": "n"}],
    "filters": [{"column": "product", "operator": "!=", "value": "Laptop"}]}
QUANTITY_TEXT_COMPARISON = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "quantity"}, {"column": "*", "aggregation": "count", "as": "n"}],
    "filters": [{"column": "quantity", "operator": ">=", "value": "18"}],
    "groupBy": ["quantity"]}
PRICE_DISPERSION_BY_REGION = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "region"},
               {"column": "price", "aggregation": "stddev", "as": "price_sd"},
               {"column": "price", "aggregation": "variance", "as": "price_var"}],
    "groupBy": ["region"]}
DAILY_ROW_COUNTS = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "date"}, {"column": "*", "aggregation": "count", "as": "n"}],
    "groupBy": ["date"], "orderBy": [{"column": "date", "direction": "asc"}]}
PRODUCT_GROUP_RENAMED = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "product", "as": "item"},
               {"column": "quantity", "aggregation": "sum", "as": "units"}],
    "groupBy": ["product"]}
GROUP_WITHOUT_AGGREGATES = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "product"}, {"column": "region"}], "groupBy": ["product"]}
CHANNEL_SELECT = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "id"}, {"column": "meta.channel", "as": "channel"}, {"column": "price"}],
    "filters": [{"column": "price", "operator": ">", "value": 1000}]}
MULTI_KEY_SORT_TOP = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "id"}, {"column": "region"}, {"column": "price"}],
    "orderBy": [{"column": "region", "direction": "asc"}, {"column": "price", "direction": "desc"},
                {"column": "id", "direction": "asc"}],
    "limit": 1000}
UNALIASED_AGGREGATE_NAMES = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "price", "aggregation": "SUM"}, {"column": "quantity", "aggregation": "Max"}]}
UNLIMITED_LIMIT_ZERO = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "id"}, {"column": "quantity"}],
    "filters": [{"column": "quantity", "operator": "=", "value": 0}], "limit": 0}
SORTED_PRICE_OVER_500 = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "id"}, {"column": "price"}],
    "filters": [{"column": "price", "operator": ">", "value": 500}],
    "orderBy": [{"column": "price", "direction": "desc"}, {"column": "id", "direction": "asc"}]}
EXPORT_REQUEST = {
    "source": "proj_alpha.purchases",
    "select": [{"column": "id"}, {"column": "product"}, {"column": "price"}, {"column": "date"}],
    "filters": [{"column": "price", "operator": ">", "value": 1000}]}


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "purchases")


def _runner(request: dict):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return run_request(_purchases(spark, tables_dir), request)
    return job


select_all_limit = _runner(SELECT_ALL_LIMIT)
price_over_500_top50 = _runner(PRICE_OVER_500_TOP50)
product_price_summary = _runner(PRODUCT_PRICE_SUMMARY)
region_quantity_summary = _runner(REGION_QUANTITY_SUMMARY)
global_price_range = _runner(GLOBAL_PRICE_RANGE)
region_in_price_at_least_100 = _runner(REGION_IN_PRICE_AT_LEAST_100)
product_like_prefix = _runner(PRODUCT_LIKE_PREFIX)
null_region_count = _runner(NULL_REGION_COUNT)
filled_region_count = _runner(FILLED_REGION_COUNT)
product_not_laptop_count = _runner(PRODUCT_NOT_LAPTOP_COUNT)
quantity_text_comparison = _runner(QUANTITY_TEXT_COMPARISON)
price_dispersion_by_region = _runner(PRICE_DISPERSION_BY_REGION)
daily_row_counts = _runner(DAILY_ROW_COUNTS)
product_group_renamed = _runner(PRODUCT_GROUP_RENAMED)
group_without_aggregates = _runner(GROUP_WITHOUT_AGGREGATES)
channel_select = _runner(CHANNEL_SELECT)
multi_key_sort_top = _runner(MULTI_KEY_SORT_TOP)
unaliased_aggregate_names = _runner(UNALIASED_AGGREGATE_NAMES)
unlimited_limit_zero = _runner(UNLIMITED_LIMIT_ZERO)


# -- submitted requests --------------------------------------------------------

VALIDATION_SCHEMA = "request_id bigint, valid boolean, reason string"


def validate_requests(requests: DataFrame, table_schema: T.StructType) -> DataFrame:
    """Check every submitted request against the rules and the table schema.

    Runs as an Arrow-batched ``mapInPandas`` over the request rows; each row
    is parsed and checked by the same code that compiles requests, so a
    request passes validation exactly when it can be compiled.
    """
    schema_json = table_schema.json()
    ship_library()

    def check(batches):
        schema = T.StructType.fromJson(json.loads(schema_json))
        for pdf in batches:
            reasons = []
            for text in pdf["request"]:
                try:
                    reasons.append(validation_reason(parse_request(text), schema))
                except RequestError as exc:
                    reasons.append(exc.reason)
            yield pd.DataFrame({"request_id": pdf["request_id"],
                                "valid": [r is None for r in reasons],
                                "reason": reasons})

    return requests.select("request_id", "request").mapInPandas(check, VALIDATION_SCHEMA)


def query_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = load_table(spark, tables_dir, "query_requests")
    return validate_requests(requests, _purchases(spark, tables_dir).schema)


def valid_requests(requests: DataFrame, table: DataFrame, at_once: int) -> Iterator[list[tuple[int, QueryRequest]]]:
    """Every valid request with its id, parsed, in lists of at most ``at_once``."""
    valid = validate_requests(requests, table.schema).where("valid").select("request_id") \
        .join(requests.select("request_id", "request"), "request_id").distinct()
    rows = ((row.request_id, parse_request(row.request)) for row in valid.toLocalIterator())
    while block := list(itertools.islice(rows, at_once)):
        yield block


def count_results(table: DataFrame, block: list[tuple[int, QueryRequest]]) -> DataFrame:
    """request_id and total_rows of the requests in ``block``, from one scan of the table for grouped ones and one for the others."""
    grouped = {n: r for n, (_, r) in enumerate(block) if r.aggregates and r.group_by}
    plain = {n: r for n, (_, r) in enumerate(block) if not r.aggregates}
    counts = [count(table, own) for count, own in ((count_groups, grouped), (count_rows, plain)) if own]
    nothing = table.sparkSession.createDataFrame([], "request int, n long")
    wanted = table.sparkSession.createDataFrame([(n, request_id, bool(r.aggregates and not r.group_by), effective_limit(r)) for n, (request_id, r) in enumerate(block)],
                                                "request int, request_id long, one boolean, most long")
    total = F.when(F.col("one"), 1).otherwise(F.coalesce("n", F.lit(0)))
    return wanted.join(reduce(DataFrame.union, counts, nothing), "request", "left").select("request_id", F.least(total, "most").cast("long").alias("total_rows"))


def execute_requests(table: DataFrame, requests: DataFrame, at_once: int = 4000) -> DataFrame:
    """Result size and delivery mode of every valid request, ``at_once`` of them in each scan of the table."""
    nothing = table.sparkSession.createDataFrame([], "request_id long, total_rows long")
    sizes = reduce(DataFrame.union, (count_results(table, block) for block in valid_requests(requests, table, at_once)), nothing)
    batched = F.col("total_rows") > INLINE_ROW_LIMIT
    return sizes.select(
        "request_id", "total_rows",
        F.when(batched, F.lit("batched")).otherwise(F.lit("inline")).alias("delivery"),
        F.when(batched, F.ceil(F.col("total_rows") / DELIVERY_BATCH_ROWS).cast("int"))
        .alias("total_batches"))


def query_request_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return execute_requests(_purchases(spark, tables_dir),
                            load_table(spark, tables_dir, "query_requests"))


# -- delivery ---------------------------------------------------------------------

def deliver_requests(table: DataFrame, requests: DataFrame, path: str, at_once: int = 1000) -> DataFrame:
    """Deliver the rows of every valid request below ``path`` and read them back.

    Columns: request_id, position, batch_index, row.  ``at_once`` requests
    share the scans of the table.  Where that fails, each half is tried by
    itself, until the request at fault stands alone: it is logged and has no
    rows, and the others go on.
    """
    spark = table.sparkSession
    schema = "request_id long, position long, batch_index int, row string"
    places = itertools.count()

    def deliver(block: list[tuple[int, QueryRequest]]) -> bool:
        try:
            return delivery.deliver_results(table, block, path, next(places))
        except (RequestError, PySparkException, Py4JJavaError) as error:
            if len(block) == 1:
                log.warning("request %s failed: %s", block[0][0], error)
                return False
            return any([deliver(block[:len(block) // 2]), deliver(block[len(block) // 2:])])

    if not any([deliver(block) for block in valid_requests(requests, table, at_once)]):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/rows").select("request_id", "position", "batch_index", "row")


def request_result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of every valid submitted request, numbered in the request's order and batched when many."""
    return deliver_requests(_purchases(spark, tables_dir), load_table(spark, tables_dir, "query_requests"),
                            new_work_dir(spark, "results"))


def result_delivery_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted request result numbered globally and cut into 500-row batches."""
    req = parse_request(SORTED_PRICE_OVER_500)
    from quarry.operators.request import apply_filters, order_columns, shape_rows
    rows = shape_rows(apply_filters(_purchases(spark, tables_dir), req), req)
    numbered = delivery.number_rows(rows, order_columns(req))
    return delivery.with_batches(numbered).select("position", "batch_index", "id", "price")


def full_scan_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``select *`` delivered as events; batch payloads are written as JSON."""
    table = _purchases(spark, tables_dir)
    numbered = delivery.number_rows(table, [F.col("id").asc()])
    delivery.write_batches(numbered, new_work_dir(spark, "delivery"), table.columns)
    return delivery.delivery_events(numbered)


def result_export_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export one request result as JSON lines, CSV and Parquet; read back Parquet."""
    result = run_request(_purchases(spark, tables_dir), EXPORT_REQUEST)
    paths = delivery.export_copies(result, new_work_dir(spark, "export"))
    return spark.read.parquet(paths["parquet"])


# -- description ----------------------------------------------------------------

def describe_table(df: DataFrame) -> DataFrame:
    """Columns of ``df`` with short SQL type and nullability; reads no rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, nullable boolean")


def table_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_table(_purchases(spark, tables_dir))


def table_stats(spark: SparkSession, path: str) -> DataFrame:
    """Row count (from Parquet footers), column count and stored bytes of a table.

    Bytes come from a file listing (``binaryFile`` with only path and
    length selected, so file contents are not read).
    """
    df = spark.read.parquet(path)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select("length"))
    size = files.agg(F.sum("length").cast("bigint").alias("size_bytes"),
                     F.lit(0).alias("_one"))
    rows = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"),
                  F.lit(0).alias("_one"))
    return rows.join(size, "_one").select("row_count", "column_count", "size_bytes")


def table_row_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stats(spark, table_path(tables_dir, "purchases"))


# -- reference SQL (DuckDB, tables as views under their names) --------------------
# Each constant states the result of the job of the same theme independently
# of the request compiler; tests compare the two.

PRODUCT_PRICE_SUMMARY_SQL = """
SELECT product, avg(price) AS avg_price, sum(quantity) AS total_qty, count(id) AS row_count
FROM purchases GROUP BY product ORDER BY avg_price DESC NULLS LAST"""

REGION_QUANTITY_SUMMARY_SQL = """
SELECT region, avg(price) AS avg_price, sum(quantity) AS total_qty, count(id) AS n
FROM purchases GROUP BY region ORDER BY total_qty DESC NULLS LAST"""

GLOBAL_PRICE_RANGE_SQL = """
SELECT min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price FROM purchases"""

PRODUCT_LIKE_PREFIX_SQL = """
SELECT id, product, price FROM purchases WHERE product LIKE 'Lap%'"""

NULL_REGION_COUNT_SQL = "SELECT count(*) AS n FROM purchases WHERE region IS NULL"

FILLED_REGION_COUNT_SQL = "SELECT count(*) AS n FROM purchases WHERE region IS NOT NULL"

PRODUCT_NOT_LAPTOP_COUNT_SQL = "SELECT count(*) AS n FROM purchases WHERE product <> 'Laptop'"

QUANTITY_AT_LEAST_18_SQL = """
SELECT quantity, count(*) AS n FROM purchases WHERE quantity >= 18 GROUP BY quantity"""

PRICE_DISPERSION_BY_REGION_SQL = """
SELECT region, stddev_samp(price) AS price_sd, var_samp(price) AS price_var
FROM purchases GROUP BY region"""

DAILY_ROW_COUNTS_SQL = """
SELECT date, count(*) AS n FROM purchases GROUP BY date ORDER BY date NULLS FIRST"""

PRODUCT_UNITS_SQL = """
SELECT product AS item, sum(quantity) AS units FROM purchases GROUP BY product"""

PRODUCT_REGION_ROWS_SQL = "SELECT product, region FROM purchases"

CHANNEL_OVER_1000_SQL = """
SELECT id, meta.channel AS channel, price FROM purchases WHERE price > 1000"""

MULTI_KEY_SORT_TOP_SQL = """
SELECT id, region, price FROM purchases
ORDER BY region ASC NULLS FIRST, price DESC NULLS LAST, id ASC NULLS FIRST LIMIT 1000"""

UNALIASED_AGGREGATES_SQL = "SELECT sum(price) AS price, max(quantity) AS quantity FROM purchases"

ZERO_QUANTITY_ROWS_SQL = "SELECT id, quantity FROM purchases WHERE quantity = 0"

DELIVERY_BATCHES_SQL = """
WITH r AS (SELECT id, price FROM purchases WHERE price > 500),
     numbered AS (SELECT row_number() OVER (ORDER BY price DESC, id ASC) - 1 AS position, id, price FROM r),
     total AS (SELECT count(*) AS c FROM r)
SELECT position,
       CASE WHEN (SELECT c FROM total) > 1000 THEN CAST(position // 500 AS INTEGER) END AS batch_index,
       id, price
FROM numbered"""

FULL_SCAN_EVENTS_SQL = """
WITH n AS (SELECT count(*) AS c FROM purchases),
     b AS (SELECT range AS batch_index FROM range(0, (SELECT CAST(ceil(c / 500.0) AS BIGINT) FROM n)))
SELECT 'inline' AS event_type, CAST(NULL AS INTEGER) AS batch_index, CAST(c AS INTEGER) AS row_count,
       CAST(NULL AS INTEGER) AS total_batches, c AS total_rows FROM n WHERE c <= 1000
UNION ALL
SELECT 'metadata', NULL, NULL, NULL, NULL FROM n WHERE c > 1000
UNION ALL
SELECT 'batch', CAST(batch_index AS INTEGER), CAST(least(500, c - batch_index * 500) AS INTEGER), NULL, NULL
FROM b, n WHERE c > 1000
UNION ALL
SELECT 'complete', NULL, NULL, CAST(ceil(c / 500.0) AS INTEGER), c FROM n WHERE c > 1000"""

EXPORT_ROWS_SQL = "SELECT id, product, price, date FROM purchases WHERE price > 1000"
