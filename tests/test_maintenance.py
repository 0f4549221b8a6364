"""Inventory, compaction planning, tags, expiry, compaction and partitioning."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from quarry.operators import partitioning as pt
from quarry.operators.compaction import VersionedTable
from quarry.plans import partitions


@pytest.mark.parametrize("job,sql", [
    (partitions.cardinality_profile, partitions.CARDINALITY_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_sql(spark, job, sql, folder):
    from conftest import DATA_DIR
    tables = f"{DATA_DIR}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_compaction_rows_unchanged_and_fewer_files(spark, scratch, sf001):
    table = VersionedTable(spark, f"{scratch}/t")
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    table.create(purchases, 50)
    report = table.compact()
    assert report.files_before == 50 and report.files_after <= 25
    assert report.files_rewritten >= 2 and report.files_added >= 1
    assert table.read().exceptAll(purchases).count() == 0
    assert purchases.exceptAll(table.read()).count() == 0
    assert table.read(1).count() == purchases.count()
    assert table.read().schema == purchases.schema


def test_partitioned_write_and_pruned_read(spark, sf001):
    from pyspark.sql import DataFrame

    written = partitions.partitioned_write(spark, sf001)
    assert_same(written, duck(sf001), partitions.PURCHASES_WITH_MONTH_SQL)
    path = written.inputFiles()[0].split("/date_month=")[0]
    folders = {p for p in os.listdir(path.replace("file:", "")) if p.startswith("date_month=")}
    months = {r[0] for r in duck(sf001).execute(
        "SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) FROM purchases").fetchall()}
    assert len(folders) == len(months)
    pruned = partitions.partition_pruned_read(spark, sf001)
    assert_same(pruned, duck(sf001), partitions.PURCHASES_MARCH_10_16_SQL)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_month" in plan
    assert isinstance(pruned, DataFrame)


def test_partition_choice_rules(spark):
    def table(schema, rows):
        return spark.createDataFrame(rows, schema)

    n = 200
    orders = table("product_id bigint, customer_id bigint, order_amount double, order_date date, region string",
                   [(i, i, 1.0, dt.date(2026, 1, 1 + i % 28), ["EU", "US"][i % 2]) for i in range(n)])
    assert pt.choose_partition(orders, "o")[1:3] == ("order_date", "month")
    catalog = table("sku string, name string, category string, supplier string, color string, price double",
                    [(f"s{i}", f"n{i}", ["a", "b", "c"][i % 3], f"sup{i % 7}", ["red", "blue"][i % 2], 1.0)
                     for i in range(n)])
    assert pt.choose_partition(catalog, "c")[1:] == ("category", "identity", "categorical")
    payments = table("transaction_id string, payer_id string, payee_id string, amount double",
                     [(f"t{i}", f"p{i}", f"q{i}", 1.0) for i in range(n)])
    assert pt.choose_partition(payments, "p")[1:] == (None, "none", pt.NO_CHOICE_REASON)
    dated = table("created_date date, updated_date date, deleted_date date",
                  [(dt.date(2026, 1, 1), None, None)] * 5)
    assert pt.choose_partition(dated, "d")[1] == "created_date"
    text_date = table("date string, country string", [("2026-01-01", ["x", "y"][i % 2]) for i in range(n)])
    assert pt.choose_partition(text_date, "t")[1] == "country"
    with_nulls = table("region string, id string", [(None if i % 3 else "EU", f"i{i}") for i in range(n)])
    card = {r.column_name: r.distinct_values for r in pt.exact_cardinality(with_nulls, ["region"]).collect()}
    assert card["region"] == 2


def test_approx_cardinality_within_five_percent(spark, sf001):
    approx = {r.column_name: r.distinct_estimate for r in partitions.approx_cardinality_profile(spark, sf001).collect()}
    exact = dict(duck(sf001).execute("""
        SELECT 'product', count(DISTINCT product) FROM purchases UNION ALL
        SELECT 'region', count(DISTINCT region) FROM purchases UNION ALL
        SELECT 'customer_email', count(DISTINCT customer_email) FROM purchases UNION ALL
        SELECT 'note', count(DISTINCT note) FROM purchases""").fetchall())
    for col, n in exact.items():
        assert abs(approx[col] - n) <= 0.05 * n


def test_compaction_of_a_path_with_a_space_keeps_every_row(spark, scratch):
    from quarry.operators.compaction import VersionedTable

    table = VersionedTable(spark, f"{scratch}/a täble")
    table.create(spark.range(500).toDF("id"), 12)
    table.compact()
    assert sorted(r.id for r in table.read().collect()) == list(range(500))


def test_history_of_a_table_through_tags_compaction_and_expiry(spark, scratch):
    from quarry.plans.maintenance import main

    days = [dt.datetime(2026, 3, d) for d in range(1, 11)]
    table = VersionedTable(spark, f"{scratch}/ops/orders", "ops.orders")
    assert table.append(spark.createDataFrame([], "id int, day timestamp_ntz"), days[0]) == 1
    rows = spark.createDataFrame([(k, days[1 + k % 8]) for k in range(80)] + [(0, days[1])], "id int, day timestamp_ntz")
    assert table.append_each(rows.repartition(4), F.col("day")) == list(range(2, 10))
    assert [table.read(v).count() for v in (1, 2, 9)] == [0, 11, 81]
    assert table.tag("kept", requested_at=days[3]).version_id == 4
    assert table.tag("kept", 2).outcome == "exists" and table.tag("short-lived", 3, 1, days[3]).outcome == "created"
    assert table.tag("bad name!").outcome == "invalid_name" and table.tag("later", 99).outcome == "missing_version"
    main(["--warehouse", scratch, "--table", "ops.orders", "--compact", "--expire-snapshots", "--retention-days", "2", "--now", "2026-03-10T00:00:00"])
    left = {r.version_id for r in table.versions().collect()}
    assert left == {4, 8, 9, 10}  # a pin holds 4, 3's has ended
    for version in (1, 2, 3, 5, 6, 7, 11):
        with pytest.raises(ValueError, match="expired"):
            table.read(version)
    assert {v: table.read(v).count() for v in left} == {4: 31, 8: 71, 9: 81, 10: 81}
    assert table.read("kept").exceptAll(rows.where(F.col("day") <= days[3])).isEmpty()
    assert table.manifest().count() == 1 < table.manifest(9).count()
    assert table.unused_files().isEmpty()  # version 9 still reads every file
    assert table.expire(dt.datetime(2026, 6, 1)) == [8, 9]
    unused = {r.file_path for r in table.unused_files().collect()}
    assert unused and not unused & {r.file_path for v in (4, 10) for r in table.manifest(v).collect()}
    assert table.append(rows) == 11 and table.read().count() == 162 and table.read(10).count() == 81


def test_compaction_in_several_rounds_writes_one_file_for_each_group(spark, scratch, monkeypatch):
    from quarry.operators import compaction

    monkeypatch.setattr(compaction, "ROUND_GROUPS", 2)
    table = VersionedTable(spark, f"{scratch}/t")
    table.create(spark.range(3000).selectExpr("id", "cast(id as string) AS text"), 40)
    size = table.manifest().agg(F.max("size_bytes")).first()[0]
    report = table.compact(target_bytes=12 * size)
    assert report.files_added >= 5 and report.files_after == table.manifest().count() == 40 - report.files_rewritten + report.files_added
    assert sorted(r.id for r in table.read().collect()) == list(range(3000))
    assert table.compact(target_bytes=1).version == report.version


def test_large_months_are_split_and_small_ones_are_not(spark, scratch):
    rows = spark.range(200_000).selectExpr("id", "uuid() AS text", "date_add(date'2026-03-01', if(id % 50 = 0, -40, 0)) AS day")
    pt.write_partitioned(rows.repartition(8), f"{scratch}/months", "month", "day", target_bytes=2_000_000)
    files = {m: len([f for f in os.listdir(f"{scratch}/months/{m}") if f.endswith(".parquet")]) for m in os.listdir(f"{scratch}/months") if m.startswith("month=")}
    assert files["month=2026-01-01"] == 1 and 2 <= files["month=2026-03-01"] <= 8
    assert spark.read.parquet(f"{scratch}/months").count() == 200_000
