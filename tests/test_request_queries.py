"""Request jobs over purchases against independent SQL at sf0.01 and on odd rows."""

from __future__ import annotations

import json

import pytest

from compare import assert_same, duck, spark_rows
from quarry.plans import requests as rq

CASES = [
    (rq.product_price_summary, rq.PRODUCT_PRICE_SUMMARY_SQL),
    (rq.region_quantity_summary, rq.REGION_QUANTITY_SUMMARY_SQL),
    (rq.global_price_range, rq.GLOBAL_PRICE_RANGE_SQL),
    (rq.product_like_prefix, rq.PRODUCT_LIKE_PREFIX_SQL),
    (rq.null_region_count, rq.NULL_REGION_COUNT_SQL),
    (rq.filled_region_count, rq.FILLED_REGION_COUNT_SQL),
    (rq.product_not_laptop_count, rq.PRODUCT_NOT_LAPTOP_COUNT_SQL),
    (rq.quantity_text_comparison, rq.QUANTITY_AT_LEAST_18_SQL),
    (rq.price_dispersion_by_region, rq.PRICE_DISPERSION_BY_REGION_SQL),
    (rq.daily_row_counts, rq.DAILY_ROW_COUNTS_SQL),
    (rq.product_group_renamed, rq.PRODUCT_UNITS_SQL),
    (rq.group_without_aggregates, rq.PRODUCT_REGION_ROWS_SQL),
    (rq.channel_select, rq.CHANNEL_OVER_1000_SQL),
    (rq.multi_key_sort_top, rq.MULTI_KEY_SORT_TOP_SQL),
    (rq.unaliased_aggregate_names, rq.UNALIASED_AGGREGATES_SQL),
    (rq.unlimited_limit_zero, rq.ZERO_QUANTITY_ROWS_SQL),
    (rq.result_delivery_batches, rq.DELIVERY_BATCHES_SQL),
    (rq.full_scan_delivery, rq.FULL_SCAN_EVENTS_SQL),
    (rq.result_export_formats, rq.EXPORT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ if hasattr(c[0], "__name__") else str(i)
                                                 for i, c in enumerate(CASES)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    from conftest import DATA_DIR
    tables = f"{DATA_DIR}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


ORDERED = [(rq.daily_row_counts, rq.DAILY_ROW_COUNTS_SQL), (rq.multi_key_sort_top, rq.MULTI_KEY_SORT_TOP_SQL)]


@pytest.mark.parametrize("job,sql", ORDERED)
def test_order_kept(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql, ordered=True)


def test_sorted_summaries_put_nulls_last(spark, sf001):
    for job, key in [(rq.product_price_summary, "avg_price"), (rq.region_quantity_summary, "total_qty")]:
        values = [r[key] for r in job(spark, sf001).collect()]
        present = [v for v in values if v is not None]
        assert present == sorted(present, reverse=True)
        assert all(v is None for v in values[len(present):])


def test_select_all_limit_is_a_sub_multiset(spark, sf001):
    from collections import Counter
    out = rq.select_all_limit(spark, sf001)
    cols, rows = spark_rows(out)
    _, all_rows = spark_rows(spark.read.parquet(f"{sf001}/purchases.parquet"))
    assert len(rows) == 100 and cols == spark.read.parquet(f"{sf001}/purchases.parquet").columns
    assert not Counter(rows) - Counter(all_rows)


def test_top50_prices_are_the_highest(spark, sf001):
    out = [r["price"] for r in rq.price_over_500_top50(spark, sf001).collect()]
    expected = duck(sf001).execute(
        "SELECT price FROM purchases WHERE price > 500 ORDER BY price DESC LIMIT 50").fetchall()
    assert out == [p for (p,) in expected]


def test_in_and_range_limit(spark, sf001):
    rows = rq.region_in_price_at_least_100(spark, sf001).collect()
    assert len(rows) == min(200, duck(sf001).execute(
        "SELECT count(*) FROM purchases WHERE region IN ('EU', 'US') AND price >= 100").fetchone()[0])
    assert all(r["region"] in ("EU", "US") and r["price"] >= 100 for r in rows)


def test_table_description_reads_no_rows(spark, sf001):
    rows = rq.table_description(spark, sf001).collect()
    assert [(r.ordinal, r.column_name, r.data_type, r.nullable) for r in rows][:3] == [
        (1, "id", "bigint", True), (2, "product", "string", True), (3, "price", "double", True)]
    assert rows[7].data_type == "struct<channel:string,coupon:string>"


def test_table_row_stats(spark, sf001):
    row = rq.table_row_stats(spark, sf001).first()
    assert row.row_count == duck(sf001).execute("SELECT count(*) FROM purchases").fetchone()[0]
    assert row.column_count == 9 and row.size_bytes > 0


def test_delivered_rows_follow_each_request(spark, tmp_path):
    table = spark.createDataFrame([(k, None if k % 5 == 0 else k % 7, "ab"[k % 2]) for k in range(1200)], "id int, size int, kind string")
    asked = {
        1: {"select": [{"column": "id"}], "filters": [{"column": "id", "operator": "<", "value": 12}],
            "orderBy": [{"column": "size", "direction": "DESC"}, {"column": "id"}]},
        2: {"select": [{"column": "id", "aggregation": "count", "as": "n"}, {"column": "kind", "as": "sort"}], "groupBy": ["kind"],
            "orderBy": [{"column": "kind", "direction": "desc"}, {"column": "size"}]},
        3: {"select": [{"column": "*"}], "orderBy": [{"column": "id", "direction": "desc"}], "limit": 1100},
        4: {"select": [{"column": "id"}], "filters": [{"column": "id", "operator": "<", "value": 0}]},
        5: {"select": [{"column": "id", "as": "size"}], "orderBy": [{"column": "size", "direction": "desc"}], "limit": 2},
        6: {"select": [{"column": "absent"}]},
    }
    requests = spark.createDataFrame([(k, json.dumps(r | {"source": "a.b"})) for k, r in asked.items()] * 2, "request_id bigint, request string")
    found = {}
    for row in rq.deliver_requests(table, requests, str(tmp_path)).orderBy("request_id", "position").collect():
        found.setdefault(row.request_id, []).append((row.position, row.batch_index, json.loads(row.row)))
    sizes = sorted(range(12), key=lambda k: (1, k) if k % 5 == 0 else (0, -(k % 7), k))  # nulls last
    assert found.pop(1) == [(at, None, {"id": k}) for at, k in enumerate(sizes)]
    assert found.pop(2) == [(0, None, {"sort": "b", "n": 600}), (1, None, {"sort": "a", "n": 600})]
    assert found.pop(3) == [(at, at // 500, {"id": k, "size": None if k % 5 == 0 else k % 7, "kind": "ab"[k % 2]})
                            for at, k in enumerate(range(1199, 99, -1))]
    assert found.pop(5) == [(0, None, {"size": 1199}), (1, None, {"size": 1198})]
    assert not found
    assert [tuple(r) for r in spark.read.json(f"{tmp_path}/complete").select("request_id", "total_rows", "total_batches").collect()] == [(3, 1100, 3)]


def test_one_failing_request_stops_no_other(spark, tmp_path):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id int, kind string")
    asked = [(1, {"select": [{"column": "kind", "aggregation": "sum"}]}), (2, {"select": [{"column": "id"}]}),  # letters have no sum
             (3, {"select": [{"column": "id", "aggregation": "sum"}]}), (4, {"select": [{"column": "*", "aggregation": "count", "as": "n"}],
                                                                              "filters": [{"column": "id", "operator": ">", "value": 2}]})]
    requests = spark.createDataFrame([(k, json.dumps(r)) for k, r in asked], "request_id bigint, request string")
    found = {(r.request_id, r.row) for r in rq.deliver_requests(table, requests, str(tmp_path)).collect()}
    assert found == {(2, '{"id":1}'), (2, '{"id":2}'), (3, '{"id":3}'), (4, '{"n":0}')}


def test_delivered_rows_are_as_many_as_requests_report(spark, sf001):
    delivered = {r.request_id: r["count"] for r in rq.request_result_rows(spark, sf001).groupBy("request_id").count().collect()}
    assert delivered == {r.request_id: r.total_rows for r in rq.query_request_execution(spark, sf001).collect() if r.total_rows}


def test_odd_comparisons_match_nothing_and_stop_no_other_request(spark, tmp_path):
    import datetime as dt

    table = spark.createDataFrame([(1, "true", dt.date(2026, 3, 1), True), (2, "5", None, False)], "id int, note string, day date, paid boolean")
    odd = [("note", "LIKE", None, 0), ("note", "=", True, 1), ("note", "!=", 5.5, 1), ("day", ">", 3, 0), ("day", "=", True, 0), ("paid", "=", 1, 0),
           ("id", "=", False, 0), ("id", "=", [1], 0), ("id", "!=", {"a": 1}, 0), ("paid", "=", "true", 1), ("day", "<=", "2026-03-01", 1), ("id", "<", None, 0)]
    asked = [(k, {"filters": [{"column": c, "operator": op, "value": v}]}) for k, (c, op, v, _) in enumerate(odd)]
    asked.append((99, {"select": [{"column": "id", "aggregation": "count"}]}))
    requests = spark.createDataFrame([(k, json.dumps(r)) for k, r in asked], "request_id bigint, request string")
    expected = {k: n for k, (*_, n) in enumerate(odd)} | {99: 1}
    assert {r.request_id: r.total_rows for r in rq.execute_requests(table, requests).collect()} == expected
    delivered = {r.request_id: r["count"] for r in rq.deliver_requests(table, requests, str(tmp_path)).groupBy("request_id").count().collect()}
    assert delivered == {k: n for k, n in expected.items() if n}
    none = {r.request_id: r.total_rows for r in rq.execute_requests(table.limit(0), requests).collect()}
    assert none == {k: int(k == 99) for k in expected}


def test_requests_are_counted_without_a_copy_of_the_rows_for_each(spark, capsys):
    table = spark.createDataFrame([(k, None if k % 5 == 0 else k % 7, "ab"[k % 2]) for k in range(600)], "id int, size int, kind string")
    groups = {(): 1, ("size",): 8, ("kind",): 2, ("kind", "size"): 16, ("id",): 600}
    asked, expected = [], {}
    for k in range(60):
        keys, least = list(groups)[k % 5], 600 if k % 11 == 0 else 0
        asked.append((k, json.dumps({"select": [{"column": "*", "aggregation": "count", "as": "n"}], "groupBy": keys,
                                     "filters": [{"column": "id", "operator": ">=", "value": least}]})))
        expected[k] = groups[keys] if not least or not keys else 0
        asked.append((k + 100, json.dumps({"select": [{"column": "id"}], "filters": [{"column": "id", "operator": "<", "value": str(k)}]})))
        expected[k + 100] = k
    sizes = rq.execute_requests(table, spark.createDataFrame(asked, "request_id bigint, request string"))
    assert {r.request_id: r.total_rows for r in sizes.collect()} == expected
    sizes.explain()
    assert "Generate" not in capsys.readouterr().out
