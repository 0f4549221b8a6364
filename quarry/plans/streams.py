"""Streaming change-capture jobs over the change-record table.

The change records are read as a file stream (the same job reads a broker
topic pattern when the connector is installed); replicas live in a
``ReplicaStore`` under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.cdc import CUSTOMERS_COLUMNS
from quarry.session import new_work_dir
from quarry.sources.tables import table_path
from quarry.streaming.landing import land_records, read_landed
from quarry.streaming.replication import ReplicationJob, change_record_schema, file_change_stream

# A pattern, which a stream reads alike whether the table is one file or a folder of files.
CHANGE_RECORDS = "change_records.parque[t]"
CUSTOMERS_TABLE = "crm.customers"


def change_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = change_record_schema(spark, table_path(tables_dir, "change_records"))
    return file_change_stream(spark, f"{tables_dir}/{CHANGE_RECORDS}", schema,
                              max_files_per_trigger=max_files_per_trigger)


def replicate(spark: SparkSession, tables_dir: str) -> ReplicationJob:
    """Run the replication stream over all available change records."""
    root = new_work_dir(spark, "replicas")
    job = ReplicationJob(spark, f"{root}/store", table_path(tables_dir, "connections"))
    job.run(change_stream(spark, tables_dir), f"{root}/checkpoint")
    return job


def cdc_stream_replication(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replicate(spark, tables_dir).store.current_rows()


def cdc_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate, then deliver and apply one micro-batch a second time.

    The replayed batch rewrites only its own log folder, so every replica
    row, audit column and row count stays the same.
    """
    job = replicate(spark, tables_dir)
    # With one source file the first micro-batch holds every record.
    first_batch = spark.read.parquet(table_path(tables_dir, "change_records"))
    job.process_batch(first_batch, 0)
    return job.store.current_rows()


def log_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate, fold the customers log into a new base, read the replica."""
    job = replicate(spark, tables_dir)
    job.store.fold(CUSTOMERS_TABLE)
    return job.store.read(CUSTOMERS_TABLE).select(
        *[name for name, _ in CUSTOMERS_COLUMNS], "_cdc_op", "_cdc_ts")


def change_record_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "landing")
    land_records(change_stream(spark, tables_dir), f"{root}/landed", f"{root}/checkpoint")
    return read_landed(spark, f"{root}/landed")
