"""Maintenance jobs and their command line: compaction, tagging and version expiry.

On one table that ``quarry.operators.compaction.VersionedTable`` keeps, each
named step is applied, in the order compaction, tag, expiry::

    python -m quarry.plans.maintenance --warehouse DIR --table ops.orders
        [--compact] [--tag NAME [--version N] [--retain-days D]]
        [--expire-snapshots [--retention-days 7]] [--now 2026-04-01T00:00:00]

Over the inventory of a lake (``data_files``, ``table_versions``,
``version_tags`` under a folder) the same steps are planned and reported::

    python -m quarry.plans.maintenance --tables-dir DIR [--table NAME] [--now ...]
"""

from __future__ import annotations

import argparse
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import maintenance as mt
from quarry.operators.compaction import VersionedTable
from quarry.sources.tables import load_table

REPORT_SCHEMA = "table_name string, action string, items bigint"
DEFAULT_NOW = dt.datetime(2026, 4, 1)


def maintenance_report(spark: SparkSession, tables_dir: str, table: str | None = None,
                       compact: bool = True, tag: bool = True, expire: bool = True,
                       now: dt.datetime = DEFAULT_NOW,
                       retention_days: int = mt.RETENTION_DAYS) -> DataFrame:
    """Per table and step, how many items the step touches (one Spark plan per step)."""
    inventory = load_table(spark, tables_dir, "data_files")
    versions = load_table(spark, tables_dir, "table_versions")
    requests = load_table(spark, tables_dir, "version_tags")
    if table is not None:
        inventory = inventory.where(F.col("table_name") == table)
        versions = versions.where(F.col("table_name") == table)
        requests = requests.where(F.col("table_name") == table)
    parts: list[DataFrame] = []
    if compact:
        plan = mt.compaction_plan(inventory).where(F.col("group_id").isNotNull())
        parts.append(plan.groupBy("table_name").agg(F.count(F.lit(1)).alias("items"))
                     .select("table_name", F.lit("files_to_rewrite").alias("action"), "items"))
        parts.append(plan.groupBy("table_name").agg(F.count_distinct("group_id").alias("items"))
                     .select("table_name", F.lit("files_to_write").alias("action"), "items"))
    tags = mt.apply_tag_requests(requests, versions)
    if tag:
        parts.append(tags.groupBy("table_name", F.concat(F.lit("tag_"), F.col("outcome")).alias("action"))
                     .agg(F.count(F.lit(1)).alias("items")))
    if expire:
        expired = mt.expire_versions(versions, tags, now, retention_days)
        parts.append(expired.groupBy("table_name").agg(F.count(F.when(F.col("expired"), 1)).alias("items"))
                     .select("table_name", F.lit("versions_expired").alias("action"), "items"))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "action", F.col("items").cast("bigint"))


def maintenance_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every step over every table of the inventory."""
    return maintenance_report(spark, tables_dir)


def maintain_table(table: VersionedTable, compact: bool = False, tag: str | None = None, version: int | None = None,
                   retain_days: int | None = None, expire: bool = False, now: dt.datetime | None = None,
                   retention_days: int = mt.RETENTION_DAYS) -> list[tuple[str, str]]:
    """Apply the chosen steps to one table; (step, what it did) for each."""
    done = []
    if compact:
        report = table.compact(committed_at=now)
        done.append(("compact", f"version {report.version}: {report.files_rewritten} files rewritten, {report.files_added} added"))
    if tag is not None:
        row = table.tag(tag, version, retain_days, now)
        done.append(("tag", f"{row.outcome}: {tag}" + (f" at version {row.version_id}" if row.version_id else "")))
    if expire:
        gone = table.expire(now, retention_days)
        done.append(("expire-snapshots", f"{len(gone)} versions expired" + (f": {', '.join(map(str, gone))}" if gone else "")))
    return done


def version_totals(table: VersionedTable, column: str) -> DataFrame:
    """Every version left, read in full: version, tag (the first by name), row_count and quantity_total of ``column``."""
    tags = {r.version_id: r.tag_name for r in table.tags().orderBy(F.desc("tag_name")).collect()}
    parts = [table.read(r.version_id).agg(F.count(F.lit(1)).alias("row_count"), F.sum(column).cast("bigint").alias("quantity_total"))
             .select(F.lit(r.version_id).cast("int").alias("version"), F.lit(tags.get(r.version_id)).cast("string").alias("tag"), "row_count", "quantity_total")
             for r in table.versions().select("version_id").orderBy("version_id").collect()]
    return reduce(DataFrame.union, parts)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--warehouse")
    place.add_argument("--tables-dir")
    parser.add_argument("--table")
    parser.add_argument("--compact", action="store_true")
    parser.add_argument("--tag")
    parser.add_argument("--version", type=int)
    parser.add_argument("--retain-days", type=int)
    parser.add_argument("--expire-snapshots", action="store_true")
    parser.add_argument("--retention-days", type=int, default=mt.RETENTION_DAYS)
    parser.add_argument("--now", type=dt.datetime.fromisoformat)
    args = parser.parse_args(argv)
    if args.warehouse and not args.table:
        parser.error("--warehouse needs --table")
    spark = SparkSession.builder.appName("quarry-maintenance").getOrCreate()
    if args.warehouse:
        table = VersionedTable(spark, f"{args.warehouse.rstrip('/')}/{args.table.replace('.', '/')}", args.table)
        rows = maintain_table(table, args.compact, args.tag, args.version, args.retain_days, args.expire_snapshots, args.now, args.retention_days)
    else:
        report = maintenance_report(spark, args.tables_dir, args.table, now=args.now or DEFAULT_NOW, retention_days=args.retention_days)
        rows = report.orderBy("table_name", "action").toLocalIterator()
    for row in rows:
        print(*row, sep="\t")


if __name__ == "__main__":
    main()
