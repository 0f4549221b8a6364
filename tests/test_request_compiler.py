"""Request compiler rules on small hand-built tables, including odd values."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T
from quarry.operators.request import (RequestError, parse_request, run_request, validation_reason)
from quarry.plans.requests import execute_requests, validate_requests

SCHEMA = "id bigint, qty int, txt string, d date, price double, meta struct<channel:string,coupon:string>"


@pytest.fixture(scope="module")
def table(spark):
    import datetime as dt
    rows = [(1, 18, "5", dt.date(2024, 1, 1), 10.0, ("web", None)),
            (2, 3, "05", dt.date(2024, 1, 2), None, None),
            (3, None, "abc", None, 2.5, ("app", "C1")),
            (4, 20, None, dt.date(2024, 1, 1), -1.0, (None, None)),
            (4, 20, None, dt.date(2024, 1, 1), -1.0, (None, None))]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted(r["id"] for r in df.collect())


def run(table, **req):
    return run_request(table, {"select": [{"column": "*"}], **req})


def test_lenient_comparisons(table):
    assert ids(run(table, filters=[{"column": "qty", "operator": ">=", "value": "18"}])) == [1, 4, 4]
    assert ids(run(table, filters=[{"column": "qty", "operator": "=", "value": "abc"}])) == []
    assert ids(run(table, filters=[{"column": "txt", "operator": "=", "value": 5}])) == [1, 2]
    assert ids(run(table, filters=[{"column": "txt", "operator": "IN", "value": [5, "abc"]}])) == [1, 3]
    assert ids(run(table, filters=[{"column": "qty", "operator": "IN", "value": ["18", "x"]}])) == [1]
    assert ids(run(table, filters=[{"column": "d", "operator": "=", "value": "2024-01-01"}])) == [1, 4, 4]
    assert ids(run(table, filters=[{"column": "price", "operator": ">", "value": 0.5}])) == [1, 3]


def test_nulls_and_operators(table):
    assert ids(run(table, filters=[{"column": "qty", "operator": "=", "value": None}])) == []
    assert ids(run(table, filters=[{"column": "qty", "operator": "!=", "value": 3}])) == [1, 4, 4]
    assert ids(run(table, filters=[{"column": "txt", "operator": "IS NULL"}])) == [4, 4]
    assert ids(run(table, filters=[{"column": "txt", "operator": "LIKE", "value": "_5"}])) == [2]
    assert ids(run(table, filters=[{"column": "id", "operator": "IN", "value": []}])) == []
    assert ids(run(table, filters=[{"column": "id", "operator": "IN", "value": 2}])) == [2]
    with pytest.raises(RequestError):
        run(table, filters=[{"column": "id", "operator": "<>", "value": 2}])
    skipped = run_request(table, {"select": [{"column": "*"}],
                                  "filters": [{"column": "id", "operator": "like", "value": 2}]},
                          on_unknown="skip")
    assert skipped.count() == 5


def test_aggregation_shape_and_names(table):
    out = run_request(table, {"select": [{"column": "price", "aggregation": "SUM"},
                                         {"column": "d", "as": "day"},
                                         {"column": "qty", "aggregation": "Max"}],
                              "groupBy": ["d", "id"]})
    assert out.columns == ["day", "id", "price", "qty"]
    assert out.count() == 4
    with pytest.raises(RequestError):
        run_request(table, {"select": [{"column": "qty", "aggregation": "median"}]})
    with pytest.raises(RequestError):
        run_request(table, {"select": [{"column": "qty", "aggregation": "sum"},
                                       {"column": "qty", "aggregation": "max"}]})
    plain = run_request(table, {"select": [{"column": "id"}, {"column": "meta.channel", "as": "ch"}],
                                "groupBy": ["id"], "limit": -1})
    assert plain.count() == 5 and plain.columns == ["id", "ch"]
    glob = run_request(table, {"select": [{"column": "*", "aggregation": "count", "as": "n"},
                                          {"column": "price", "aggregation": "stddev", "as": "sd"}]}).first()
    assert glob.n == 5 and glob.sd is not None


def test_sort_and_limit(table):
    out = run_request(table, {"select": [{"column": "id"}, {"column": "price"}],
                              "orderBy": [{"column": "price", "direction": "DESC"},
                                          {"column": "id", "direction": "up"}], "limit": 3})
    assert [(r.id, r.price) for r in out.collect()] == [(1, 10.0), (3, 2.5), (4, -1.0)]
    asc = run_request(table, {"select": [{"column": "price"}], "orderBy": [{"column": "price"}]})
    assert asc.first().price is None


def test_validation_reasons(spark, table):
    schema = table.schema
    cases = {
        1: "{not json", 2: json.dumps([1]),
        3: json.dumps({"select": [{"column": "id"}], "filters": [{"column": "id", "operator": "<>", "value": 1}]}),
        4: json.dumps({"select": [{"column": "id", "aggregation": "median"}]}),
        5: json.dumps({"select": [{"column": "nope"}]}),
        6: json.dumps({"select": [{"column": "*", "aggregation": "sum"}]}),
        7: json.dumps({"select": [{"column": "id", "aggregation": "sum"}, {"column": "id", "aggregation": "max"}]}),
        8: json.dumps({"select": [{"column": "*", "aggregation": "count", "as": "n"}],
                       "orderBy": [{"column": "n", "direction": "sideways"}], "limit": 0}),
        9: json.dumps({"select": [{"column": "meta.channel"}, {"column": "id", "aggregation": "Avg"}],
                       "groupBy": ["meta.channel"], "orderBy": [{"column": "qty"}]}),
        10: json.dumps({"select": [{"column": "*"}, {"column": "id"}]}),
    }
    expected = {1: "malformed_json", 2: "malformed_json", 3: "unknown_operator", 4: "unknown_aggregation",
                5: "unknown_column", 6: "unknown_column", 7: "duplicate_output_name", 8: None, 9: None,
                10: "unknown_column"}
    requests = spark.createDataFrame(list(cases.items()), "request_id bigint, request string")
    got = {r.request_id: r.reason for r in validate_requests(requests, schema).collect()}
    assert got == expected
    assert validation_reason(parse_request(cases[8]), schema) is None


def test_execution_sizes(spark, table):
    requests = spark.createDataFrame([
        (1, json.dumps({"select": [{"column": "*"}], "limit": 2})),
        (2, json.dumps({"select": [{"column": "d"}, {"column": "id", "aggregation": "count"}],
                        "groupBy": ["d"]})),
        (3, json.dumps({"select": [{"column": "id"}], "filters": [{"column": "qty", "operator": ">=", "value": "18"}]})),
        (4, "{broken"),
    ], "request_id bigint, request string")
    got = {r.request_id: (r.total_rows, r.delivery, r.total_batches)
           for r in execute_requests(table, requests).collect()}
    assert got == {1: (2, "inline", None), 2: (3, "inline", None), 3: (3, "inline", None)}


def test_execution_sizes_equal_compiled_plans(spark, sf001):
    table = spark.read.parquet(f"{sf001}/purchases.parquet")
    requests = spark.read.parquet(f"{sf001}/query_requests.parquet")
    got = {r.request_id: r.total_rows for r in execute_requests(table, requests).collect()}
    valid = {r.request_id for r in validate_requests(requests, table.schema).collect() if r.valid}
    expected = {}
    for r in requests.collect():
        if r.request_id not in valid:
            continue
        req = parse_request(r.request)
        try:
            out = run_request(table, {"select": [{"column": s.column, "aggregation": s.aggregation,
                                                  "as": s.alias} for s in req.select],
                                      "filters": [{"column": f.column, "operator": f.operator,
                                                   "value": f.value} for f in req.filters],
                                      "groupBy": list(req.group_by), "limit": req.limit})
        except RequestError:
            continue
        expected[r.request_id] = out.count()
    assert got == expected and len(got) > 5
