"""Streaming replication, replay, restart and landing on staged record files."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import assert_same, duck
from quarry.operators import changes
from quarry.plans import cdc
from quarry.session import session_setting
from quarry.streaming import replication
from quarry.streaming.landing import land_batch, land_records, read_landed
from quarry.streaming.replication import (
    CheckpointMismatchError, ReplicationJob, change_record_schema, file_change_stream)


def stage(spark, tables, folder, files=6):
    spark.read.parquet(f"{tables}/change_records.parquet").repartition(files).write.parquet(folder)


def stream(spark, tables, folder, per_trigger=2):
    schema = change_record_schema(spark, f"{tables}/change_records.parquet")
    return file_change_stream(spark, folder, schema, glob="*.parquet", max_files_per_trigger=per_trigger)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stream_equals_batch_rules(spark, scratch, folder_name):
    from conftest import DATA_DIR
    tables = f"{DATA_DIR}/{folder_name}"
    stage(spark, tables, f"{scratch}/src")
    job = ReplicationJob(spark, f"{scratch}/store", f"{tables}/connections.parquet")
    job.run(stream(spark, tables, f"{scratch}/src"), f"{scratch}/ck")
    assert_same(job.store.current_rows(), duck(tables), cdc.LIVE_REPLICA_KEYS_SQL)
    customers = job.store.read("crm.customers").select(*[c for c, _ in cdc.CUSTOMERS_COLUMNS],
                                                       "_cdc_op", "_cdc_ts")
    assert_same(customers, duck(tables), cdc.CUSTOMERS_REPLICA_SQL)
    meta = job.store.meta("crm.customers")
    assert meta["key"] == "id" and [c for c in meta["columns"] if c[0] == "id"][0][2] is False
    quarantined = job.store.quarantined().select("topic", "partition", "offset").distinct().count()
    assert quarantined == duck(tables).execute(f"SELECT count(*) FROM ({cdc.QUARANTINE_SQL})").fetchone()[0]


def test_replayed_batch_changes_nothing(spark, scratch, sf001):
    stage(spark, sf001, f"{scratch}/src", files=4)

    class Recording(ReplicationJob):
        def process_batch(self, batch, batch_id):
            batch.write.mode("overwrite").parquet(f"{scratch}/delivered/{batch_id}")
            super().process_batch(batch, batch_id)

    job = Recording(spark, f"{scratch}/store", f"{sf001}/connections.parquet")
    job.run(stream(spark, sf001, f"{scratch}/src", per_trigger=1), f"{scratch}/ck")
    before = sorted(job.store.current_rows().collect())
    for batch_id in (0, 2):
        ReplicationJob.process_batch(job, spark.read.parquet(f"{scratch}/delivered/{batch_id}"), batch_id)
    assert sorted(job.store.current_rows().collect()) == before
    assert_same(job.store.current_rows(), duck(sf001), cdc.LIVE_REPLICA_KEYS_SQL)


class Crash(RuntimeError):
    pass


def test_restart_after_crash_mid_batch(spark, scratch, sf001):
    stage(spark, sf001, f"{scratch}/src")
    registry = f"{sf001}/connections.parquet"

    class CrashOnce(ReplicationJob):
        crashed = False

        def process_batch(self, batch, batch_id):
            if batch_id == 1 and not CrashOnce.crashed:
                CrashOnce.crashed = True
                raise Crash("stop in the middle of a batch")
            super().process_batch(batch, batch_id)

    with pytest.raises(StreamingQueryException):
        CrashOnce(spark, f"{scratch}/store", registry).run(stream(spark, sf001, f"{scratch}/src"),
                                                          f"{scratch}/ck")
    with pytest.raises(CheckpointMismatchError):
        ReplicationJob(spark, f"{scratch}/store", registry).run(stream(spark, sf001, f"{scratch}/src"),
                                                                f"{scratch}/other")
    job = ReplicationJob(spark, f"{scratch}/store", registry)
    job.run(stream(spark, sf001, f"{scratch}/src"), f"{scratch}/ck")
    assert_same(job.store.current_rows(), duck(sf001), cdc.LIVE_REPLICA_KEYS_SQL)


def test_fold_keeps_rows_and_tagged_versions(spark, scratch, sf001):
    stage(spark, sf001, f"{scratch}/src", files=4)
    job = ReplicationJob(spark, f"{scratch}/store", f"{sf001}/connections.parquet")
    job.run(stream(spark, sf001, f"{scratch}/src", per_trigger=1), f"{scratch}/ck")
    store = job.store
    store.tag("crm.customers", "early", version=1)
    early = sorted(store.read("crm.customers", as_of=1).collect())
    current = sorted(store.read("crm.customers").collect())
    version = store.fold("crm.customers")
    assert version == 3 and store.base_version("crm.customers") == 3
    assert sorted(store.read("crm.customers").collect()) == current
    assert sorted(store.read_tag("crm.customers", "early").collect()) == early


def test_reads_after_a_fold_open_only_later_log_files(spark, scratch, sf0001):
    records = spark.read.parquet(f"{sf0001}/change_records.parquet")
    day = F.to_date("timestamp")
    records.where(day < "2026-03-15").repartition(2).write.parquet(f"{scratch}/src")
    store, registry = f"{scratch}/store", f"{sf0001}/connections.parquet"
    job = ReplicationJob(spark, store, registry)
    job.run(stream(spark, sf0001, f"{scratch}/src", per_trigger=1), f"{scratch}/ck")
    current = sorted(job.store.current_rows().collect())
    maintenance = ReplicationJob(spark, store, registry).store  # a fold by another job, which the stream must notice
    assert maintenance.fold("crm.customers") == 1 and maintenance.log_entries("crm.customers") is None
    assert sorted(maintenance.current_rows().collect()) == current
    assert not [f for f in maintenance.entries("crm.customers").inputFiles() if "/_log/" in f]
    records.where(day >= "2026-03-15").repartition(1).write.mode("append").parquet(f"{scratch}/src")
    job.run(stream(spark, sf0001, f"{scratch}/src", per_trigger=4), f"{scratch}/ck")
    for reader in (job.store, ReplicationJob(spark, store, registry).store):
        assert_same(reader.current_rows(), duck(sf0001), cdc.LIVE_REPLICA_KEYS_SQL)
        opened = {f.split("/_log/")[1].split("/")[0] for f in reader.entries("crm.customers").inputFiles() if "/_log/" in f}
        assert opened == {"part=1"}
    assert maintenance.fold("crm.customers") == 2 == maintenance.fold("crm.customers")


def test_records_of_one_file_are_parsed_by_all_tasks(spark, scratch, sf0001, monkeypatch):
    parse, partitions = changes.parse_changes, []
    monkeypatch.setattr(changes, "parse_changes", lambda records: partitions.append(records.rdd.getNumPartitions()) or parse(records))
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ReplicationJob(spark, f"{scratch}/store", f"{sf0001}/connections.parquet") \
            .process_batch(spark.read.parquet(f"{sf0001}/change_records.parquet").coalesce(1), 0)
    assert partitions == [8]


def test_rebuild_after_a_fold_sees_later_changes(spark, scratch, sf0001):
    records = spark.read.parquet(f"{sf0001}/change_records.parquet")
    day = F.to_date("timestamp") < "2026-03-20"
    records.where(day).repartition(3).write.parquet(f"{scratch}/src")
    store, registry = f"{scratch}/store", f"{sf0001}/connections.parquet"
    job = ReplicationJob(spark, store, registry)
    job.run(stream(spark, sf0001, f"{scratch}/src", per_trigger=1), f"{scratch}/ck")
    job.store.fold("crm.customers")
    records.where(~day).repartition(1).write.mode("append").parquet(f"{scratch}/src")
    rebuilt = ReplicationJob(spark, store, registry)
    rebuilt.run(stream(spark, sf0001, f"{scratch}/src", per_trigger=4), f"{scratch}/new-ck", rebuild=True)
    for reader in (rebuilt.store, ReplicationJob(spark, store, registry).store):
        assert_same(reader.current_rows(), duck(sf0001), cdc.LIVE_REPLICA_KEYS_SQL)


def test_landing_lands_each_record_once(spark, scratch, sf001):
    records = spark.read.parquet(f"{sf001}/change_records.parquet")
    records.repartition(3).write.parquet(f"{scratch}/src")
    # the same records delivered again in a later file
    records.limit(200).write.mode("append").parquet(f"{scratch}/src")
    schema = records.schema
    src = file_change_stream(spark, f"{scratch}/src", schema, glob="*.parquet", max_files_per_trigger=1)
    land_records(src, f"{scratch}/landed", f"{scratch}/ck")
    landed = read_landed(spark, f"{scratch}/landed")
    assert_same(landed, duck(sf001), cdc.LANDED_RECORDS_SQL)
    more = spark.read.parquet(f"{sf001}/change_records.parquet").limit(50)
    more.write.mode("append").parquet(f"{scratch}/src")
    src = file_change_stream(spark, f"{scratch}/src", schema, glob="*.parquet", max_files_per_trigger=1)
    land_records(src, f"{scratch}/landed", f"{scratch}/ck")
    again = read_landed(spark, f"{scratch}/landed")
    assert again.count() == landed.count()
    assert again.groupBy("topic", "partition", "offset").count().where(F.col("count") > 1).count() == 0


def test_landed_offsets_are_remembered_as_intervals(spark, scratch, monkeypatch):
    import random

    from quarry.streaming import landing

    monkeypatch.setattr(landing, "BUCKET", 64)
    random.seed(2)
    # made-up deliveries: offsets with a gap, in any order, many of them twice, one batch after a crash again
    offsets = [k for k in range(1000) if k // 10 != 33]
    random.shuffle(offsets)
    batches = [offsets[:300], offsets[200:650], [], offsets[600:] + offsets[:50]]
    for number in (0, 1, 1, 2, 3):
        rows = [(b"k", b"v%d" % k, topic, k % 2, k, None) for k in batches[number] for topic in ("a", "b")] * 2
        land_batch(spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"), number, scratch)
    found = read_landed(spark, scratch)
    assert sorted((r.topic, r.offset, r.value_text) for r in found.collect()) == [(t, k, f"v{k}") for t in "ab" for k in sorted(offsets)]
    every = spark.createDataFrame([("a", 0, k) for k in range(100_000) if k % 50_000], "topic string, partition int, offset bigint")
    assert landing.merged(landing.runs_of(every)).count() == 2


def test_broker_stream_without_connector_fails_clearly(spark):
    from quarry.streaming.replication import MissingSourceError, broker_change_stream
    try:
        stream = broker_change_stream(spark, "localhost:9092")
    except MissingSourceError as exc:
        assert "Kafka" in str(exc)
    else:
        assert stream.columns[:3] == ["key", "value", "topic"]


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch, sf0001):
    from quarry.plans.streams import change_record_landing

    records = spark.read.parquet(f"{sf0001}/change_records.parquet")
    records.repartition(3).write.parquet(f"{scratch}/change_records.parquet")
    assert change_record_landing(spark, scratch).count() == change_record_landing(spark, sf0001).count() > 0


def test_tasks_grow_in_number_with_a_batch(spark, scratch, sf001, monkeypatch):
    seen = []

    class Recording(ReplicationJob):
        def apply_batch(self, batch, batch_id):
            seen.append(int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")))
            super().apply_batch(batch, batch_id)

    records = spark.read.parquet(f"{sf001}/change_records.parquet")
    monkeypatch.setattr("quarry.streaming.replication.RECORDS_PER_TASK", records.count() // 20)
    before, job = spark.conf.get("spark.sql.shuffle.partitions"), Recording(spark, f"{scratch}/store", f"{sf001}/connections.parquet")
    job.process_batch(records, 0)
    job.process_batch(records.limit(10), 1)
    assert seen[0] >= 20 and seen[1] == int(before) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same(job.store.current_rows(), duck(sf001), cdc.LIVE_REPLICA_KEYS_SQL)


def test_tasks_of_folds_and_reads_grow_with_the_log(spark, scratch, sf0001, monkeypatch):
    stage(spark, sf0001, f"{scratch}/src", files=2)
    job = ReplicationJob(spark, f"{scratch}/store", f"{sf0001}/connections.parquet")
    job.run(stream(spark, sf0001, f"{scratch}/src"), f"{scratch}/ck")
    before = sorted(map(str, job.store.read("crm.customers").collect()))
    entries = job.store.entries("crm.customers").count()
    monkeypatch.setattr(replication, "ENTRIES_PER_TASK", entries // 20)
    job.store.fold("crm.customers")
    after = job.store.read("crm.customers")
    assert after.rdd.getNumPartitions() > 8 and sorted(map(str, after.collect())) == before
