"""Landing raw change records into an append-only table of decoded text.

Each delivered record is landed once, however often it is delivered.  What
has landed is remembered as merged intervals of offsets for each topic and
partition, so a million records in a row are one interval.  Every
micro-batch writes its new records to a folder of its own, then the
intervals as they stand after it; run again after a crash it finds the
intervals from before and replaces both.  Malformed values are landed
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.changes import RECORD_KEY, decode_records

INTERVAL_SCHEMA = "topic string, partition int, first bigint, last bigint"
SOURCE = ["topic", "partition"]
#: Offsets that one task compares with the intervals, so that a busy partition is split.
BUCKET = 1 << 16


def not_in(records: DataFrame, intervals: DataFrame) -> DataFrame:
    """The records whose offset no interval covers; intervals of a partition don't overlap.

    Records and beginnings of intervals are read in order, bucket by bucket;
    the last end of the buckets before is carried forward.
    """
    bucket = F.floor(F.col("offset") / BUCKET).alias("__bucket")
    begins = intervals.select(*SOURCE, F.col("first").alias("offset"), F.col("last").alias("__end")).select("*", bucket)
    own = records.select("*", bucket)
    buckets = begins.select(*SOURCE, "__bucket", "__end").unionByName(own.select(*SOURCE, "__bucket"), allowMissingColumns=True) \
        .groupBy(*SOURCE, "__bucket").agg(F.max("__end").alias("__end"))
    before = Window.partitionBy(*SOURCE).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(*SOURCE, "__bucket", F.max("__end").over(before).alias("__before"))
    upto = Window.partitionBy(*SOURCE, "__bucket").orderBy("offset").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (own.withColumn("__record", F.lit(True)).unionByName(begins, allowMissingColumns=True)
            .withColumn("__end", F.max("__end").over(upto)).where("__record").join(carried, [*SOURCE, "__bucket"])
            .where(F.coalesce(F.greatest("__end", "__before") < F.col("offset"), F.lit(True))).select(*records.columns))


def merged(intervals: DataFrame) -> DataFrame:
    """Intervals that touch or overlap, joined."""
    order = Window.partitionBy(*SOURCE).orderBy("first", "last")
    apart = F.coalesce(F.col("first") > F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(True))
    return (intervals.withColumn("__apart", apart.cast("int")).withColumn("__group", F.sum("__apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*SOURCE, "__group").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("__group"))


def runs_of(records: DataFrame) -> DataFrame:
    """The intervals that the records' offsets fill, cut at the ends of buckets."""
    bucket = F.floor(F.col("offset") / BUCKET)
    place = F.row_number().over(Window.partitionBy(*SOURCE, bucket).orderBy("offset"))
    return records.select(*SOURCE, "offset", bucket.alias("__bucket"), (F.col("offset") - place).alias("__run")) \
        .groupBy(*SOURCE, "__bucket", "__run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).select(*SOURCE, "first", "last")


def land_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Write the records of one micro-batch that have not landed before, and the intervals after it."""
    spark, intervals = batch.sparkSession, f"{table_path}/_intervals/batch_id={batch_id}"
    landed = spark.read.schema(INTERVAL_SCHEMA).parquet(f"{table_path}/_intervals/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], INTERVAL_SCHEMA)
    rows = f"{table_path}/batch_id={batch_id}"
    new = decode_records(not_in(batch.dropDuplicates(RECORD_KEY), landed))
    new.write.mode("overwrite").parquet(rows)
    merged(landed.union(runs_of(spark.read.schema(new.schema).parquet(rows)))).write.mode("overwrite").parquet(intervals)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """All landed records."""
    return spark.read.parquet(table_path).drop("batch_id")


def land_records(stream: DataFrame, table_path: str, checkpoint: str,
                 processing_time: str | None = None):
    """Append decoded records to ``table_path``; returns the streaming query."""
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: land_batch(batch, batch_id, table_path))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    query = writer.start()
    if processing_time is None:
        query.awaitTermination()
    return query
