"""Parquet tables with a history: appends, bin-pack compaction, tags and expiry.

A ``VersionedTable`` never rewrites a data file.  Below its folder lie

* ``data/<write>/__version=<n>/`` - the files that version n added;
* ``files/<write>/`` - which files each version added, replaced or kept;
* ``commits/``, ``tags/``, ``expired/`` - one row for each version, pin and
  expired version.  Rows are only ever added.

A version exists from the moment its row is in ``commits``; what a crashed
write left behind is never read.  The files of a version are found by
following the changes from the last full list before it, so an expired
version's files stay in use for as long as a remaining version reaches them.
One writer at a time may change a table; readers need no lock.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.maintenance import (
    MIN_INPUT_FILES, RETENTION_DAYS, TARGET_FILE_BYTES, apply_tag_requests, expire_versions, plan_bins)

#: Files and groups of files that one job of a compaction rewrites at most, about.
ROUND_FILES, ROUND_GROUPS = 50_000, 512
ADDED, KEPT, REPLACED = 1, 0, -1

COMMIT_SCHEMA = ("version_id bigint, table_name string, parent_id bigint, committed_at timestamp_ntz, operation string, "
                 "added_files int, added_records bigint, total_records bigint, files string, schema string")
FILE_SCHEMA = "version_id bigint, file_path string, size_bytes bigint, record_count bigint, change int"
TAG_SCHEMA = "tag_name string, table_name string, requested_at timestamp_ntz, outcome string, version_id bigint, retain_days int"
EXPIRED_SCHEMA = "version_id bigint, expired_at timestamp_ntz"


@dataclass
class CompactionReport:
    version: int
    files_rewritten: int
    files_added: int
    files_before: int
    files_after: int


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class VersionedTable:
    """A table below ``root``; ``name`` is what its versions and tags are listed under."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.name = name or self.root.rsplit("/", 1)[-1]

    # -- history -----------------------------------------------------------------------

    def _log(self, part: str, schema: str) -> DataFrame:
        """The rows of one part of the history; none before its first write."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{part}")
        except PySparkException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _add(self, part: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{part}")

    def _commits(self) -> list[Row]:
        """Every version ever committed, in order; one short row each."""
        return self._log("commits", COMMIT_SCHEMA).orderBy("version_id").collect()

    def versions(self) -> DataFrame:
        """The versions that are left, as ``quarry.operators.maintenance`` reads them."""
        return self._log("commits", COMMIT_SCHEMA).join(self._log("expired", EXPIRED_SCHEMA), "version_id", "left_anti").drop("files", "schema")

    def tags(self) -> DataFrame:
        return self._log("tags", TAG_SCHEMA)

    def current_version(self) -> int | None:
        return self._log("commits", COMMIT_SCHEMA).agg(F.max("version_id")).first()[0]

    def _version(self, version: int | str | None) -> int:
        """The number of a version that is left, given by its number or tag; by default the current one."""
        if isinstance(version, str):
            row = self.tags().where(F.col("tag_name") == version).first()
            if row is None:
                raise ValueError(f"table {self.name} has no tag {version}")
            version = row.version_id
        wanted = self.current_version() if version is None else version
        if wanted is None or self.versions().where(F.col("version_id") == wanted).isEmpty():
            raise ValueError(f"version {wanted} of table {self.name} has expired or never existed")
        return wanted

    def manifest(self, version: int | str | None = None) -> DataFrame:
        """(file_path, size_bytes, record_count) of every file that a version reads; paths are relative to ``data``."""
        return self._files_of(self._version(version), self._commits())

    def _files_of(self, version: int, commits: list[Row]) -> DataFrame:
        upto = [c for c in commits if c.version_id <= version]
        first = max([c.version_id for c in upto if c.operation == "replace"], default=0)  # lists all files
        lists = sorted({c.files for c in upto if c.version_id >= first})
        if not lists:
            return self.spark.createDataFrame([], "file_path string, size_bytes bigint, record_count bigint")
        last = F.max_by(F.struct("size_bytes", "record_count", "change"), "version_id").alias("last")
        return (self.spark.read.schema(FILE_SCHEMA).parquet(*[f"{self.root}/files/{name}" for name in lists])
                .where(F.col("version_id").between(first, version)).groupBy("file_path").agg(last)
                .where(F.col("last.change") != REPLACED).select("file_path", "last.size_bytes", "last.record_count"))

    def read(self, version: int | str | None = None) -> DataFrame:
        """The rows of a version, given by its number or tag; an expired one raises ValueError."""
        number, commits = self._version(version), self._commits()
        schema = T.StructType.fromJson(json.loads(next(c.schema for c in commits if c.version_id == number)))
        # Spark's own reader holds the list of the files it reads as well
        paths = [f"{self.root}/data/{r.file_path}" for r in self._files_of(number, commits).select("file_path").toLocalIterator()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # -- writes ------------------------------------------------------------------------

    def _written(self, write: str, schema: T.StructType) -> DataFrame:
        """The files of one write with their rows, as entries of a file list."""
        data = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("__version", T.LongType())])).parquet(f"{self.root}/data/{write}")
        return (data.groupBy("__version", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size_bytes"))
                .agg(F.count(F.lit(1)).alias("record_count"))
                .select(F.col("__version").alias("version_id"), F.substring_index("path", "/", -3).alias("file_path"),
                        "size_bytes", "record_count", F.lit(ADDED).alias("change")))

    def _commit(self, entries: DataFrame, write: str, moments: list[tuple[int, dt.datetime]], operation: str,
                schema: T.StructType, total: int) -> None:
        """Write the file list, then the versions' rows, which make it count."""
        entries.write.parquet(f"{self.root}/files/{write}")
        new = {r.version_id: r for r in self.spark.read.schema(FILE_SCHEMA).parquet(f"{self.root}/files/{write}").where(F.col("change") == ADDED)
               .groupBy("version_id").agg(F.count(F.lit(1)).alias("files"), F.sum("record_count").alias("records")).collect()}
        rows = []
        for version, moment in moments:
            files, records = (new[version].files, new[version].records) if version in new else (0, 0)
            total += records if operation == "append" else 0
            rows.append((version, self.name, version - 1 if version > 1 else None, moment, operation, files, records, total, write, schema.json()))
        self._add("commits", rows, COMMIT_SCHEMA)

    def _last(self) -> tuple[int, int]:
        """Number of the last version and its rows."""
        row = self._log("commits", COMMIT_SCHEMA).agg(F.max(F.struct("version_id", "total_records"))).first()[0]
        return (row.version_id, row.total_records) if row else (0, 0)

    def create(self, df: DataFrame, files: int) -> int:
        """Append ``df`` as a version of ``files`` data files."""
        return self.append(df.repartition(files))

    def append(self, df: DataFrame, committed_at: dt.datetime | None = None) -> int:
        """Add rows as the next version and return its number."""
        (version, total), write = self._last(), uuid.uuid4().hex
        df.write.parquet(f"{self.root}/data/{write}/__version={version + 1}")
        self._commit(self._written(write, df.schema), write, [(version + 1, committed_at or utc_now())], "append", df.schema, total)
        return version + 1

    def append_each(self, df: DataFrame, committed_at: Column) -> list[int]:
        """Add rows as one version for each moment, in their order, in one write; rows without a moment are refused."""
        (version, total), write = self._last(), uuid.uuid4().hex
        rows = df.withColumn("__moment", committed_at.cast("timestamp_ntz"))
        moments = [r[0] for r in rows.select("__moment").distinct().orderBy("__moment").collect()]
        if None in moments:
            raise ValueError("rows without a moment can't be given to a version")
        if not moments:
            return []
        numbers = self.spark.createDataFrame([(m, version + k) for k, m in enumerate(moments, 1)], "__moment timestamp_ntz, __version bigint")
        # full files for each version, however many tasks read the rows
        rows.join(numbers, "__moment").drop("__moment").hint("rebalance", "__version") \
            .write.partitionBy("__version").parquet(f"{self.root}/data/{write}")
        self._commit(self._written(write, df.schema), write, [(version + k, m) for k, m in enumerate(moments, 1)], "append", df.schema, total)
        return [version + k for k in range(1, len(moments) + 1)]

    # -- maintenance -------------------------------------------------------------------

    def compact(self, target_bytes: int = TARGET_FILE_BYTES, min_files: int = MIN_INPUT_FILES,
                committed_at: dt.datetime | None = None) -> CompactionReport:
        """Rewrite each group of at least ``min_files`` small files into one file and commit the result as a version.

        Rows aren't sorted.  Replaced files stay where they are for older
        versions.  Many groups are rewritten in several jobs, so that the
        driver knows one round's files at a time.
        """
        version, commits, write = self._version(None), self._commits(), uuid.uuid4().hex
        schema = T.StructType.fromJson(json.loads(commits[-1].schema))
        plan_path = f"{self.root}/plans/{write}"
        plan_bins(self._files_of(version, commits).select("*", F.lit(self.name).alias("table_name"), F.lit(None).cast("string").alias("partition_value")),
                  target_bytes, min_files).select("file_path", "size_bytes", "record_count", "group_id").write.parquet(plan_path)
        plan = self.spark.read.schema("file_path string, size_bytes bigint, record_count bigint, group_id bigint").parquet(plan_path)
        found = plan.agg(F.count(F.lit(1)).alias("files"), F.count("group_id").alias("chosen"), F.count_distinct("group_id").alias("groups"),
                         F.coalesce(F.sum(F.when(F.col("group_id").isNotNull(), F.col("record_count"))), F.lit(0)).alias("records")).first()
        if not found.groups:
            return CompactionReport(version, 0, 0, found.files, found.files)
        rounds = max(-(-found.groups // ROUND_GROUPS), -(-found.chosen // ROUND_FILES))
        for number in range(rounds):
            self._rewrite(plan.where(F.pmod("group_id", F.lit(rounds)) == number), schema, f"{self.root}/data/{write}/__version={version + 1}")
        added = self._written(write, schema)
        written = added.agg(F.count(F.lit(1)).alias("files"), F.sum("record_count").alias("records")).first()
        if written.records != found.records:
            raise RuntimeError(f"compaction of {self.name} would turn {found.records} rows into {written.records}; nothing was committed")
        entries = plan.select(F.lit(version + 1).cast("bigint").alias("version_id"), "file_path", "size_bytes", "record_count",
                              F.when(F.col("group_id").isNull(), KEPT).otherwise(REPLACED).alias("change")).union(added)
        self._commit(entries, write, [(version + 1, committed_at or utc_now())], "replace", schema, commits[-1].total_records)
        return CompactionReport(version + 1, found.chosen, written.files, found.files, found.files - found.chosen + written.files)

    def _rewrite(self, chosen: DataFrame, schema: T.StructType, folder: str) -> None:
        """Write each group of files as one file."""
        files = chosen.select("file_path", "group_id").collect()  # one round's
        place = {group: k for k, group in enumerate(sorted({r.group_id for r in files}))}
        if not files:
            return
        groups = self.spark.createDataFrame([(r.file_path, place[r.group_id]) for r in files], "__file string, __group int")
        (self.spark.read.schema(schema).parquet(*[f"{self.root}/data/{r.file_path}" for r in files])
         .withColumn("__file", F.substring_index("_metadata.file_path", "/", -3))
         .join(F.broadcast(groups), "__file").repartitionById(len(place), "__group").drop("__file", "__group")
         .write.mode("append").parquet(folder))

    def tag(self, tag_name: str, version: int | None = None, retain_days: int | None = None,
            requested_at: dt.datetime | None = None) -> Row:
        """Pin a version under a name, for ``retain_days`` or for good; without a number the one current at ``requested_at``.

        Returns the request with its outcome: created, exists, missing_version or invalid_name.
        """
        request = self.spark.createDataFrame([(tag_name, self.name, version, retain_days, requested_at or utc_now())],
                                             "tag_name string, table_name string, version_id bigint, retain_days int, requested_at timestamp_ntz")
        row = apply_tag_requests(request, self.versions()).first()
        if row.outcome == "created" and not self.tags().where(F.col("tag_name") == tag_name).isEmpty():
            return Row(**{**row.asDict(), "outcome": "exists", "version_id": None})
        if row.outcome == "created":
            self._add("tags", [tuple(row[c.split()[0]] for c in TAG_SCHEMA.split(", "))], TAG_SCHEMA)
        return row

    def expire(self, now: dt.datetime | None = None, retention_days: int = RETENTION_DAYS) -> list[int]:
        """Take versions older than the retention time out of the history, but for the current and the pinned ones."""
        now = now or utc_now()
        gone = [r.version_id for r in expire_versions(self.versions(), self.tags(), now, retention_days).where("expired").select("version_id").collect()]
        if gone:
            self._add("expired", [(version, now) for version in gone], EXPIRED_SCHEMA)
        return sorted(gone)

    def unused_files(self) -> DataFrame:
        """(file_path, size_bytes) of files that no version left reads, for the storage's clean-up; nothing is deleted here."""
        left = F.array(*[F.lit(r.version_id) for r in self.versions().select("version_id").collect()])
        since = lambda change: F.min(F.when(F.col("change") == change, F.col("version_id")))
        spans = self._log("files/*", FILE_SCHEMA).groupBy("file_path") \
            .agg(F.max("size_bytes").alias("size_bytes"), since(ADDED).alias("first"), since(REPLACED).alias("end"))
        reads = lambda v: (v >= F.col("first")) & (F.col("end").isNull() | (v < F.col("end")))
        return spans.where(~F.exists(left, reads)).select("file_path", "size_bytes")
