"""Change-capture replication as a Structured Streaming job.

``ReplicationJob`` reads raw change records as a stream and maintains one
replica table per topic target in a ``ReplicaStore``:

* every micro-batch re-reads the topic registry, parses the envelopes,
  writes non-counting records to a quarantine, drops records of removed
  connections, and reduces the counting ones to latest entries per
  (topic, key, field) (``quarry.operators.replica.change_entries``);
* the entries are written to ``_log/part=<p>/batch_id=<n>/target=<table>`` with
  ``overwrite`` of that batch's own folder, so a batch that is re-run after a
  crash, or delivered twice, replaces exactly its earlier write;
* the checkpoint records source offsets; Spark re-runs an uncommitted batch
  with the same id and data after a restart.

Because entries combine by ``max`` over record positions, the order in which
batches are applied does not matter and replays are harmless.

Reading a replica merges its folded base with the log batches after it
(merge-on-read).  ``fold`` writes a new base into a new folder and then
switches the table's pointer, which names the base and the first part of the
log that is still needed, so readers never see a half-written base and never
open what is folded.  Later batches go to that new part.  Nothing is deleted:
parts that no table needs can be removed by the storage's retention policy.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import changes as ch
from quarry.operators import replica as rp
from quarry.session import session_setting

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
#: Change records of a batch that one task takes at most, on average: some 40 MB once they are parsed.
RECORDS_PER_TASK = 50_000
#: Log entries that one task of a fold or a read combines; a record has one for each field.
ENTRIES_PER_TASK = 500_000


class CheckpointMismatchError(RuntimeError):
    """The replica store belongs to a stream with another checkpoint."""


def _widen(old: str, new: str) -> str:
    if old == new:
        return old
    if {old, new} == {"bigint", "double"}:
        return "double"
    return "string"


class ReplicaStore:
    """Merge-on-read replica tables below ``top``.

    A rebuild numbers its batches from 0 again, so it writes into a folder
    of its own (``root``), and readers follow the owner entry to the latest.
    Tags belong to the tables of one build.
    """

    def __init__(self, spark: SparkSession, top: str):
        self.spark = spark
        self.top = top.rstrip("/")
        self._build: int | None = None
        self._metas: dict[str, dict] | None = None
        self._bases: dict[str, dict] | None = None

    @property
    def root(self) -> str:
        if self._build is None:
            self._build = (self._read_json(f"{self.top}/_owner") or {}).get("build", 0)
        return f"{self.top}/build-{self._build}"

    # -- small metadata rows (JSON text written with Spark) ------------------------
    def _read_json(self, path: str) -> dict | None:
        try:
            row = self.spark.read.text(path).first()
        except PySparkException:
            return None
        return json.loads(row[0]) if row else None

    def _write_json(self, path: str, value: dict) -> None:
        (self.spark.createDataFrame([(json.dumps(value),)], "value string").coalesce(1)
         .write.mode("overwrite").text(path))

    def table_dir(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def _read_all(self, name: str) -> list[dict]:
        """Every ``tables/*/<name>`` JSON row, in one read (the store has one writer)."""
        try:
            rows = self.spark.read.text(f"{self.root}/tables/*/{name}").collect()
        except PySparkException:
            return []
        return [json.loads(r[0]) for r in rows]

    def metas(self) -> dict[str, dict]:
        if self._metas is None:
            self._metas = {m["table"]: m for m in self._read_all("_meta")}
        return self._metas

    def meta(self, table: str) -> dict | None:
        return self.metas().get(table)

    def tables(self) -> list[str]:
        return sorted(self.metas())

    # -- ownership -------------------------------------------------------------------
    def claim(self, checkpoint: str, rebuild: bool = False) -> None:
        """Record the stream that writes this store; refuse a different one."""
        owner = self._read_json(f"{self.top}/_owner")
        if owner is not None and owner.get("checkpoint") != checkpoint and not rebuild:
            raise CheckpointMismatchError(
                f"replica store {self.top} is written by the stream with checkpoint "
                f"{owner.get('checkpoint')}; starting with {checkpoint} would replay or skip "
                "changes. Pass rebuild=True to rebuild it from the earliest offsets.")
        if owner is None or owner.get("checkpoint") != checkpoint:
            self._build = 0 if owner is None else owner["build"] + 1
            self._metas = self._bases = None
            self._write_json(f"{self.top}/_owner", {"checkpoint": checkpoint, "build": self._build})

    # -- writes ---------------------------------------------------------------------------
    def write_batch(self, entries: DataFrame, batch_id: int) -> None:
        """Entries with a ``target`` column; replaces this batch's earlier write.

        Every write task writes its own share of each table's entries, so a
        table holding most changes is still written in parallel.
        """
        part = None
        while part != self.log_part():  # a fold in the meantime has opened a new part; entries may lie in both
            part = self.log_part()
            (entries.write.mode("overwrite").partitionBy("target")
             .parquet(f"{self.root}/_log/part={part}/batch_id={batch_id}"))
            self._bases = None

    def write_quarantine(self, records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{self.root}/_quarantine/batch_id={batch_id}")

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/_quarantine")

    def ensure_tables(self, fields: list, targets: dict[str, tuple[str, str]], batch_id: int) -> None:
        """Create replica metadata on a table's first batch; add new columns later.

        ``fields``: rows of ``infer_fields``; ``targets``: topic -> (table, key).
        The key column is NOT NULL; audit columns _cdc_op and _cdc_ts follow
        the data columns.
        """
        by_table: dict[str, list] = {}
        for r in fields:
            if r["topic"] in targets:
                by_table.setdefault(targets[r["topic"]][0], []).append(r)
        writes: list[tuple[str, dict]] = []
        for table, rows in by_table.items():
            key = next(k for t, k in targets.values() if t == table)
            meta = self.meta(table)
            cols: list[list] = [] if meta is None else [list(c) for c in meta["columns"]]
            known = {c[0]: c for c in cols}
            changed = meta is None
            rows.sort(key=lambda r: (r["column_name"] != key, r["first_seen"], r["column_name"]))
            for r in rows:
                name, dtype = r["column_name"], r["data_type"]
                if name not in known:
                    known[name] = [name, dtype, name != key]
                    cols.append(known[name])
                    changed = True
                elif _widen(known[name][1], dtype) != known[name][1]:
                    known[name][1] = _widen(known[name][1], dtype)
                    changed = True
            if changed:
                new_meta = {"table": table, "key": key, "columns": cols,
                            "audit": [["_cdc_op", "string"], ["_cdc_ts", "bigint"]],
                            "created_batch": batch_id if meta is None else meta["created_batch"]}
                writes.append((table, new_meta))
        # Each table's metadata is its own small file: written by concurrent jobs.
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, min(8, len(writes)))) as pool:
            list(pool.map(lambda w: self._write_json(f"{self.table_dir(w[0])}/_meta", w[1]), writes))
        for table, new_meta in writes:
            self.metas()[table] = new_meta

    # -- reads ------------------------------------------------------------------------------
    def bases(self) -> dict[str, dict]:
        """Of each folded table: the version of its base, and the first part of the log after it."""
        if self._bases is None:
            self._bases = {b["table"]: b for b in self._read_all("_base")}
        return self._bases

    def base_version(self, table: str) -> int | None:
        return self.bases().get(table, {}).get("version")

    def log_part(self) -> int:
        """The part of the log that batches are written to."""
        return max([b["part"] for b in self.bases().values()], default=0)

    def log_entries(self, table: str | None = None) -> DataFrame | None:
        """The log entries that a table needs beside its base, or those of all tables without one; None if no batch has come since the fold."""
        first = self.bases()[table]["part"] if table in self.bases() else 0
        parts = []
        for part in range(first, self.log_part() + 1):
            try:
                parts.append(self.spark.read.parquet(f"{self.root}/_log/part={part}"))
            except PySparkException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
        own = F.col("target") == table if table is not None else ~F.col("target").isin(*self.bases()) if self.bases() else F.lit(True)
        return reduce(DataFrame.unionByName, parts).where(own) if parts else None

    def entries(self, table: str, as_of: int | None = None) -> DataFrame:
        """Entries visible at batch ``as_of`` (default: latest)."""
        cols = [*rp.ENTRY_KEY, "at", "last", "last_delete", *rp.KIND_FLAGS]
        base_v, log, parts = self.base_version(table), self.log_entries(table), []
        if log is not None and as_of is not None:
            log = log.where(F.col("batch_id") <= as_of)
        if base_v is not None:
            parts.append(self.spark.read.parquet(f"{self.table_dir(table)}/base/v={base_v}").select(*cols))
            log = log if log is None else log.where(F.col("batch_id") > base_v)  # a batch that came during the fold may lie in both
        return reduce(DataFrame.unionByName, [*parts, *([] if log is None else [log.select(*cols)])])

    def columns(self, table: str) -> list[tuple[str, str]]:
        meta = self.meta(table)
        return [(c[0], c[1]) for c in meta["columns"]]

    def read(self, table: str, as_of: int | None = None) -> DataFrame:
        """Typed replica rows (data columns, then _cdc_op, _cdc_ts)."""
        tag_dir = None
        if as_of is not None:
            base_v = self.base_version(table)
            if base_v is not None and as_of < base_v:
                tag_dir = f"{self.table_dir(table)}/frozen/v={as_of}"
        if tag_dir is not None:
            return self.spark.read.parquet(tag_dir)
        entries = self.entries(table, as_of)
        tasks = self.combining_tasks(entries)
        # a base alone is combined already
        combined = entries if table in self.bases() and self.log_entries(table) is None else rp.combine_entries(entries)
        # a key has one entry for each field now, so no task gets much more than others
        return rp.typed_rows(rp.entries_state(combined.repartition(tasks, "key")), self.columns(table))

    def combining_tasks(self, entries: DataFrame) -> int:
        """How many tasks combine ``entries``: they grow in number with the log, and not in size."""
        return max(int(self.spark.conf.get(SHUFFLE_PARTITIONS_CONF)), -(-entries.count() // ENTRIES_PER_TASK))

    def current_rows(self) -> DataFrame:
        """(target_table, key, _cdc_op, _cdc_ts) of every live replica row."""
        cols = ["target", *rp.ENTRY_KEY, "at", "last", "last_delete"]
        parts = [self.entries(t).withColumn("target", F.lit(t)).select(*cols) for t in self.bases()]
        if set(self.tables()) - set(self.bases()):
            parts.append(self.log_entries().select(*cols))
        entries = reduce(DataFrame.unionByName, parts)
        combined = (entries.groupBy("target", *rp.ENTRY_KEY)
                    .agg(F.max("at").alias("at"), F.max_by("last", "at").alias("last"),
                         F.max("last_delete").alias("last_delete")))
        winners = (combined.where(F.col("field").isNull())
                   .select("target", "key", F.col("last.op").alias("op"), F.col("last.ts").alias("ts")))
        return winners.where(F.col("op") != "d").select(
            F.col("target").alias("target_table"), "key", F.col("op").alias("_cdc_op"),
            F.col("ts").alias("_cdc_ts"))

    # -- maintenance -------------------------------------------------------------------------
    def latest_batch(self, table: str) -> int | None:
        log = self.log_entries(table)
        found = None if log is None else log.agg(F.max("batch_id")).first()[0]
        return self.base_version(table) if found is None else int(found)

    def tag(self, table: str, name: str, version: int | None = None) -> int:
        """Tag a version (default: latest batch) of a replica table."""
        version = self.latest_batch(table) if version is None else version
        tags = self._read_json(f"{self.table_dir(table)}/_tags") or {}
        if name not in tags:
            tags[name] = version
            self._write_json(f"{self.table_dir(table)}/_tags", tags)
        return tags[name]

    def read_tag(self, table: str, name: str) -> DataFrame:
        tags = self._read_json(f"{self.table_dir(table)}/_tags") or {}
        return self.read(table, as_of=tags[name])

    def fold(self, table: str) -> int:
        """Fold the log up to its latest batch into a new base; returns its version.

        Tagged versions older than the new base are first written out as
        frozen typed snapshots so they stay readable.  The base is written to
        a new folder before the pointer switches to it.
        """
        version = self.latest_batch(table)
        with session_setting(self.spark, SHUFFLE_PARTITIONS_CONF, str(self.combining_tasks(self.entries(table, as_of=version)))):
            return self.fold_to(table, version)

    def fold_to(self, table: str, version: int) -> int:
        tags = self._read_json(f"{self.table_dir(table)}/_tags") or {}
        for tagged in sorted(set(tags.values())):
            if tagged < version:
                frozen = f"{self.table_dir(table)}/frozen/v={tagged}"
                if self._read_json(f"{frozen}/_done") is None:
                    self.read(table, as_of=tagged).write.mode("overwrite").parquet(frozen)
                    self._write_json(f"{frozen}/_done", {"version": tagged})
        folded = rp.combine_entries(self.entries(table, as_of=version))
        folded.write.mode("overwrite").parquet(f"{self.table_dir(table)}/base/v={version}")
        pointer = {"table": table, "version": version, "part": self.log_part() + (self.base_version(table) != version)}
        self._write_json(f"{self.table_dir(table)}/_base", pointer)
        self._bases = {**self.bases(), table: pointer}
        return version


def change_record_schema(spark: SparkSession, sample_path: str) -> T.StructType:
    """Broker columns of the change records (read from a file footer)."""
    return spark.read.parquet(sample_path).schema


def file_change_stream(spark: SparkSession, folder: str, schema: T.StructType,
                       glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change records arriving as Parquet files in ``folder`` as a stream.

    ``broker_change_stream`` reads the same columns from a broker when the
    connector is installed; the replication job is the same for both.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


CHANGE_TOPIC_PATTERN = r"cdc\..*"


class MissingSourceError(RuntimeError):
    """The Spark session has no connector for a stream source."""


def broker_change_stream(spark: SparkSession, bootstrap_servers: str,
                         topic_pattern: str = CHANGE_TOPIC_PATTERN,
                         max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Change records from a Kafka-compatible broker as a stream.

    Subscribes by pattern, so topics created while the stream runs are
    picked up without a restart; starts from the earliest offsets and keeps
    going when old offsets were removed by retention.  The columns are the
    broker's (key, value, topic, partition, offset, timestamp,
    timestampType), the same as ``file_change_stream``.  Needs the
    ``spark-sql-kafka`` connector on the session's class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribePattern", topic_pattern)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    try:
        return reader.load()
    except PySparkException as exc:
        if "kafka" in str(exc).lower():
            raise MissingSourceError(
                "no Kafka source is installed in this Spark session (add the "
                "spark-sql-kafka package to read a broker); file_change_stream reads "
                "the same records from files") from None
        raise


class ReplicationJob:
    """foreachBatch writer maintaining every replica of a change stream."""

    def __init__(self, spark: SparkSession, store_root: str, registry_path: str):
        self.spark = spark
        self.store = ReplicaStore(spark, store_root)
        self.registry_path = registry_path

    def registry(self) -> DataFrame:
        """The topic registry, re-read for every batch (topics come and go)."""
        return self.spark.read.parquet(self.registry_path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        n_records = batch.count()
        if not n_records:
            return
        # tasks grow in number with the batch, and not in size
        session = batch.sparkSession
        tasks = max(int(session.conf.get(SHUFFLE_PARTITIONS_CONF)), -(-n_records // RECORDS_PER_TASK))
        with session_setting(session, SHUFFLE_PARTITIONS_CONF, str(tasks)):
            self.apply_batch(batch, batch_id)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # a batch can come as one large file: its records are spread over all tasks before they are parsed
        batch = batch.repartition(*ch.RECORD_KEY).persist()
        registry = self.registry().persist()
        parsed = ch.parse_changes(ch.registry_columns(batch, registry)).persist()
        self.store.write_quarantine(ch.quarantine(parsed), batch_id)
        counting = ch.counting_changes(ch.drop_removed(parsed))
        targets = ch.topic_targets(counting.select("topic").distinct(), registry).select(
            "topic", F.concat_ws(".", "target_namespace", "target_table").alias("target"),
            "primary_key")
        target_map = {r["topic"]: (r["target"], r["primary_key"]) for r in targets.collect()}
        if target_map:
            # one row per topic; joined by a shuffle, all entries of a topic would go to one task
            entries = rp.change_entries(counting).join(
                F.broadcast(targets.select("topic", "target")), "topic").persist()
            self.store.write_batch(entries, batch_id)
            self.store.ensure_tables(rp.entry_field_types(entries).collect(), target_map, batch_id)
            entries.unpersist()
        parsed.unpersist()
        registry.unpersist()
        batch.unpersist()

    def run(self, stream: DataFrame, checkpoint: str, rebuild: bool = False,
            processing_time: str | None = None):
        """Start the stream; ``processing_time=None`` processes what is available and stops."""
        self.store.claim(checkpoint, rebuild)
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        writer = (writer.trigger(processingTime=processing_time) if processing_time
                  else writer.trigger(availableNow=True))
        query = writer.start()
        if processing_time is None:
            query.awaitTermination()
        return query


def stop_if_active(query) -> None:
    if query is not None and query.isActive:
        query.stop()
