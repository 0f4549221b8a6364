"""Change-capture jobs over the raw change records and the topic registry.

Batch form of the replication pipeline: every job reads ``change_records``
(the broker's columns) and ``connections`` (the registry), parses each
envelope once (``quarry.operators.changes``) and either reports on the
records or builds replicas (``quarry.operators.replica``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators import changes as ch
from quarry.operators import replica as rp
from quarry.operators.request import run_request
from quarry.session import new_work_dir
from quarry.sources.tables import load_table

CUSTOMERS_TOPIC = "cdc.public.customers"
PRODUCTS_TOPIC = "cdc.public.products"
INVOICES_TOPIC = "cdc.billing.invoices"
ACCOUNTS_TOPIC = "cdc.legacy.accounts"
STOCK_LEVELS_TOPIC = "cdc.inventory.stock_levels"

# Published column layout of each replica (source column order, replica types).
CUSTOMERS_COLUMNS = [("id", "bigint"), ("name", "string"), ("email", "string"),
                     ("status", "string"), ("created_at", "bigint"), ("updated_at", "bigint"),
                     ("tier", "string")]
PRODUCTS_COLUMNS = [("id", "bigint"), ("title", "string"), ("price", "double"),
                    ("created", "bigint")]
INVOICES_COLUMNS = [("invoice_no", "string"), ("customer_id", "bigint"), ("amount", "double"),
                    ("currency", "string"), ("issued_at", "bigint"), ("paid", "boolean"),
                    ("lines", "string"), ("memo", "string")]
ACCOUNTS_COLUMNS = [("acct_no", "bigint"), ("owner", "string"), ("balance", "double"),
                    ("opened_at", "bigint")]
STOCK_LEVELS_COLUMNS = [("id", "bigint"), ("sku", "string"), ("warehouse", "string"),
                        ("on_hand", "bigint"), ("reserved", "bigint"), ("updated_at", "bigint")]

LATE_LAG_MS = 30_000
# Lag chunk of the running count behind the exact lag percentile.
LAG_CHUNK_MS = 4096
HOT_KEYS_PER_TOPIC = 5
AS_OF_TIME = dt.datetime(2026, 3, 15, 12, 0, 0)
MERGE_DAY = dt.datetime(2026, 3, 16)


def change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "change_records")


def connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "connections")


def parsed_changes(spark: SparkSession, tables_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Records with registry columns and parsed envelopes.

    Redeliveries are identical copies of a record, so they parse to
    identical rows.  Reports that count records once per (topic, partition,
    offset) therefore parse first, where the records lie, and drop copies
    after projecting the few columns they need: the shuffle never carries
    the raw envelopes.  Replica building needs no de-duplication at all: the
    latest-entry aggregation is idempotent.
    """
    recs = change_records(spark, tables_dir) if records is None else records
    return ch.parse_changes(ch.registry_columns(recs,
                                                connections(spark, tables_dir)))


def _once_per_record(df: DataFrame) -> DataFrame:
    """One row per record position (copies of a record are identical)."""
    return df.dropDuplicates(ch.RECORD_KEY)


# -- record-level reports --------------------------------------------------------

def change_envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = ch.counting_changes(parsed_changes(spark, tables_dir))
    return _once_per_record(parsed.select(
        "topic", "partition", "offset", "op", "key", "source_ts_ms",
        "event_ts_ms", F.size("image").cast("int").alias("image_fields")))


def cdc_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that can't be applied, with the reason, kept in a table of their own."""
    path = new_work_dir(spark, "quarantine")
    _once_per_record(ch.quarantine(parsed_changes(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path)


def cdc_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = rp.infer_fields(ch.counting_changes(parsed_changes(spark, tables_dir)))
    return fields.select("topic", "column_name", "data_type")


def latest_change_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    counting = ch.counting_changes(parsed_changes(spark, tables_dir))
    win = (counting.groupBy("topic", "key")
           .agg(F.max_by(F.struct("offset", "op", "event_ts_ms"),
                         F.struct("offset", "partition")).alias("w")))
    return win.select("topic", "key", "w.offset", "w.op", "w.event_ts_ms")


def topic_table_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    topics = change_records(spark, tables_dir).select("topic").distinct()
    return ch.topic_targets(topics, connections(spark, tables_dir)).select(
        "topic", "target_namespace", "target_table", "primary_key", "registered", "active")


def active_topic_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = ch.registry_columns(
        change_records(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
        .dropDuplicates(ch.RECORD_KEY),
        connections(spark, tables_dir))
    dropped = F.col("removed_at").isNotNull() & (F.col("timestamp") >= F.col("removed_at"))
    return (recs.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(dropped, 1)).alias("dropped"))
            .select("topic", "records", (F.col("records") - F.col("dropped")).alias("processed"),
                    "dropped"))


def cdc_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_changes(spark, tables_dir)
    return (parsed.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records_in"),
                 F.count(F.when(F.col("counts"), 1)).alias("valid_events"),
                 F.count_distinct(F.when(F.col("counts"), F.col("key"))).alias("unique_keys"))
            .withColumn("duplicates_removed", F.col("valid_events") - F.col("unique_keys")))


def cdc_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visibility delay per topic and day, with an exact 95th percentile.

    The percentile comes from a (topic, day, lag) histogram, which Spark
    pre-aggregates map-side, and a chunked running count over it: lags are
    grouped in chunks of ``LAG_CHUNK_MS``; a running sum over each day's
    chunk totals gives the count before every chunk, and a running sum
    inside each chunk completes the cumulative count.  No window ever holds
    more than one day's chunks or one chunk's distinct lags, however many
    records or distinct lags a day has.
    """
    counting = ch.counting_changes(parsed_changes(spark, tables_dir))
    ts_type = counting.schema["timestamp"].dataType
    lags = _once_per_record(counting.select(
        "topic", "partition", "offset", F.to_date("timestamp").alias("day"),
        (ch.epoch_millis("timestamp", ts_type) - F.col("event_ts_ms")).alias("lag_ms")))
    # A missing lag sorts before every other, as nulls do in the running count.
    chunk = F.coalesce(F.floor(F.col("lag_ms") / LAG_CHUNK_MS), F.lit(-(2 ** 63)))
    hist = (lags.groupBy("topic", "day", "lag_ms").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("chunk", chunk))
    day = Window.partitionBy("topic", "day")
    earlier = Window.partitionBy("topic", "day").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = (hist.groupBy("topic", "day", "chunk").agg(F.sum("n").alias("chunk_n"))
              .select("topic", "day", "chunk", F.sum("chunk_n").over(day).alias("total"),
                      F.coalesce(F.sum("chunk_n").over(earlier), F.lit(0)).alias("prior")))
    inside = Window.partitionBy("topic", "day", "chunk").orderBy("lag_ms").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.join(chunks, ["topic", "day", "chunk"])
            .withColumn("cum", F.col("prior") + F.sum("n").over(inside)))
    return (hist.groupBy("topic", "day")
            .agg(F.max("total").alias("records"),
                 F.max("lag_ms").alias("max_lag_ms"),
                 F.min(F.when(F.col("cum") * 100 >= F.col("total") * 95, F.col("lag_ms"))).alias("p95_lag_ms"),
                 F.sum(F.when(F.col("lag_ms") > LATE_LAG_MS, F.col("n")).otherwise(0))
                 .alias("late_records"))
            .select("topic", "day", F.col("records").cast("bigint"), "max_lag_ms", "p95_lag_ms",
                    F.col("late_records").cast("bigint")))


def hot_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    counting = ch.counting_changes(parsed_changes(spark, tables_dir))
    records = _once_per_record(counting.select("topic", "partition", "offset", "key"))
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("changes"))
    rank = Window.partitionBy("topic").orderBy(F.col("changes").desc(), F.col("key").asc())
    return (per_key.withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= HOT_KEYS_PER_TOPIC)
            .select("topic", F.col("rank").cast("int"), "key", "changes"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per topic, broker day and reason, with one example.

    Records are parsed where they lie; only quarantined ones are reduced to
    one row per record position (redeliveries are copies), so the shuffle
    carries the few bad records, never the whole change stream.  The
    example is the group's lowest (partition, offset), a record a producer
    team can fetch directly.
    """
    bad = _once_per_record(parsed_changes(spark, tables_dir).where(F.col("reason").isNotNull())
                           .select("topic", "partition", "offset", "timestamp", "reason"))
    return (bad.groupBy("topic", F.to_date("timestamp").alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min(F.struct("partition", "offset")).alias("ex"))
            .select("topic", "day", "reason", "records",
                    F.col("ex.partition").alias("example_partition"),
                    F.col("ex.offset").alias("example_offset")))


def schema_drift(counting: DataFrame) -> DataFrame:
    """Per topic and broker day, the replica columns that were added or re-typed.

    A column is ``added`` on the day it first carries a value after the
    topic's first day; it is ``retyped`` on a day its type as of that day
    differs from its type the day before (bigint widened to double, a mix
    falling back to string).  The initial schema is not drift.  Columns:
    topic, day, column_name, change, old_type, new_type.
    """
    daily = rp.daily_field_types(counting)
    change = (F.when(F.col("previous_type").isNull() & (F.col("day") > F.col("topic_first_day")), "added")
              .when(F.col("previous_type") != F.col("data_type"), "retyped"))
    return daily.select("topic", "day", "column_name", change.alias("change"),
                        F.col("previous_type").alias("old_type"),
                        F.col("data_type").alias("new_type")).where(F.col("change").isNotNull())


def replica_schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns each replica table gained or re-typed, per broker day.

    Uses the records replication applies (counting, not dropped by a
    removed connection) and the replica type rule of schema inference, so
    operators see drift before readers of the replicas do.
    """
    counting = ch.counting_changes(ch.drop_removed(parsed_changes(spark, tables_dir)))
    drift = schema_drift(counting)
    topics = change_records(spark, tables_dir).select("topic").distinct()
    targets = ch.topic_targets(topics, connections(spark, tables_dir))
    return (drift.join(targets, "topic")
            .select(F.concat_ws(".", "target_namespace", "target_table").alias("target_table"),
                    "day", "column_name", "change", "old_type", "new_type"))


# -- replicas ---------------------------------------------------------------------

def replica_state(spark: SparkSession, tables_dir: str, topic: str | None = None,
                  records: DataFrame | None = None, fill_absent: bool = True,
                  honor_removal: bool = True) -> DataFrame:
    """Latest state per (topic, key) of the counting records (optionally one topic)."""
    recs = change_records(spark, tables_dir) if records is None else records
    if topic is not None:
        recs = recs.where(F.col("topic") == topic)
    parsed = parsed_changes(spark, tables_dir, records=recs)
    if honor_removal:
        parsed = ch.drop_removed(parsed)
    return rp.latest_state(ch.counting_changes(parsed), fill_absent)


REPLICAS = {
    "customers_replica": (CUSTOMERS_TOPIC, CUSTOMERS_COLUMNS),
    "products_replica": (PRODUCTS_TOPIC, PRODUCTS_COLUMNS),
    "invoices_replica": (INVOICES_TOPIC, INVOICES_COLUMNS),
    "accounts_replica": (ACCOUNTS_TOPIC, ACCOUNTS_COLUMNS),
    "stock_levels_replica": (STOCK_LEVELS_TOPIC, STOCK_LEVELS_COLUMNS),
}


def all_replicas_with_state(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every published replica from one parse and one state aggregation.

    The state of all topics is persisted once and returned too, so the
    caller can release it; each replica is a filter and a typed projection
    of it.
    """
    state = replica_state(spark, tables_dir).persist()
    return ({name: rp.typed_rows(state.where(F.col("topic") == topic), columns)
             for name, (topic, columns) in REPLICAS.items()}, state)


def _replica(topic: str, columns: list[tuple[str, str]]):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return rp.typed_rows(replica_state(spark, tables_dir, topic), columns)
    return job


customers_replica = _replica(CUSTOMERS_TOPIC, CUSTOMERS_COLUMNS)
products_replica = _replica(PRODUCTS_TOPIC, PRODUCTS_COLUMNS)
invoices_replica = _replica(INVOICES_TOPIC, INVOICES_COLUMNS)
accounts_replica = _replica(ACCOUNTS_TOPIC, ACCOUNTS_COLUMNS)
stock_levels_replica = _replica(STOCK_LEVELS_TOPIC, STOCK_LEVELS_COLUMNS)


def customers_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial load from snapshot (``r``) records only; no fill from other images."""
    recs = change_records(spark, tables_dir).where(F.col("topic") == CUSTOMERS_TOPIC)
    parsed = parsed_changes(spark, tables_dir, records=recs).where(F.col("op") == "r")
    state = rp.latest_state(ch.counting_changes(parsed), fill_absent=False)
    return rp.typed_rows(state, CUSTOMERS_COLUMNS)


def replica_as_of_time(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF_TIME) -> DataFrame:
    """Customers replica as it stood at ``as_of`` (records at or before it)."""
    recs = change_records(spark, tables_dir).where(
        (F.col("topic") == CUSTOMERS_TOPIC) & (F.col("timestamp") <= F.lit(as_of).cast("timestamp_ntz")))
    return rp.typed_rows(replica_state(spark, tables_dir, records=recs), CUSTOMERS_COLUMNS)


def customers_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    request = {"source": "crm.customers",
               "select": [{"column": "status"},
                          {"column": "id", "aggregation": "count", "as": "customers"}],
               "groupBy": ["status"]}
    return run_request(customers_replica(spark, tables_dir), request)


def invoice_totals_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv = invoices_replica(spark, tables_dir)
    return inv.groupBy("currency").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("paid") == F.lit(False), F.col("amount"))), F.lit(0.0))
        .alias("unpaid_amount"))


def replica_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows, deleted keys and newest applied change time per replica table."""
    parsed = ch.counting_changes(ch.drop_removed(parsed_changes(spark, tables_dir)))
    winners = (parsed.groupBy("topic", "key")
               .agg(F.max_by(F.struct("op", "event_ts_ms"), F.struct("offset", "partition")).alias("w")))
    targets = ch.topic_targets(winners.select("topic").distinct(), connections(spark, tables_dir))
    live = F.col("w.op") != "d"
    per_topic = winners.groupBy("topic").agg(
        F.count(F.when(live, 1)).alias("live_rows"),
        F.count(F.when(~live, 1)).alias("deleted_keys"),
        F.max(F.when(live, F.col("w.event_ts_ms"))).alias("max_cdc_ts"))
    return (per_topic.join(targets, "topic")
            .groupBy(F.concat_ws(".", "target_namespace", "target_table").alias("target_table"))
            .agg(F.sum("live_rows").cast("bigint").alias("live_rows"),
                 F.sum("deleted_keys").cast("bigint").alias("deleted_keys"),
                 F.max("max_cdc_ts").alias("max_cdc_ts")))


def cdc_daily_batch_merge(spark: SparkSession, tables_dir: str, day: dt.datetime = MERGE_DAY) -> DataFrame:
    """Merge one day's customer changes into the replica built from earlier days.

    The earlier replica is written as a table, the day's changes are reduced
    to one winner per key and merged with ``apply_changes`` (broadcasting the
    batch when it is small), and the merged table is written as a new
    version and read back.
    """
    recs = change_records(spark, tables_dir).where(F.col("topic") == CUSTOMERS_TOPIC)
    start = F.lit(day).cast("timestamp_ntz")
    end = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    before = recs.where(F.col("timestamp") < start)
    batch = recs.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    work = new_work_dir(spark, "merge")
    # Target as it stood before the day; it never saw the later ``tier`` column.
    earlier = rp.typed_rows(replica_state(spark, tables_dir, records=before), CUSTOMERS_COLUMNS)
    earlier.write.mode("overwrite").parquet(f"{work}/v0")
    target = spark.read.parquet(f"{work}/v0")
    changes = replica_state(spark, tables_dir, records=batch)
    merged = rp.apply_changes(target, changes, "id", CUSTOMERS_COLUMNS)
    merged.write.mode("overwrite").parquet(f"{work}/v1")
    return spark.read.parquet(f"{work}/v1").select(
        *[name for name, _ in CUSTOMERS_COLUMNS], "_cdc_op", "_cdc_ts")


# -- reference SQL (DuckDB, tables as views under their names) --------------------
# An independent statement of the record rules: which records count, their key
# text and images, and the replica built from them.

COUNTING_RECORDS_CTES = """
WITH reg AS (
  SELECT topic, primary_key, CASE WHEN status = 'REMOVED' THEN removed_at END AS removed_at
  FROM connections),
raw AS (
  SELECT r.topic, r."partition", r."offset", r."timestamp", decode(r.value) AS v,
         coalesce(g.primary_key, 'id') AS kf, g.removed_at
  FROM change_records r LEFT JOIN reg g ON r.topic = g.topic
  WHERE r.value IS NOT NULL),
js AS (SELECT *, CASE WHEN json_valid(v) THEN CAST(v AS JSON) END AS j FROM raw),
env AS (
  SELECT *, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN NULL
                 WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload')
                 ELSE j END AS e
  FROM js),
ops AS (SELECT *, json_extract_string(e, '$.op') AS op FROM env),
imgs AS (
  SELECT *, CASE WHEN op = 'd' THEN json_extract(e, '$.before') ELSE json_extract(e, '$.after') END AS img0
  FROM ops),
keyed AS (
  SELECT *, CASE WHEN json_type(img0) = 'OBJECT' THEN img0 END AS img,
         CASE WHEN json_type(img0) = 'OBJECT'
              THEN json_extract_string(img0, '$."' || kf || '"') END AS key,
         CAST(json_extract(e, '$.ts_ms') AS BIGINT) AS event_ts_ms,
         CAST(json_extract(e, '$.source.ts_ms') AS BIGINT) AS source_ts_ms
  FROM imgs),
classified AS (
  SELECT *, CASE WHEN e IS NULL THEN 'malformed'
                 WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'unknown_op'
                 WHEN img IS NULL OR key IS NULL THEN 'missing_key' END AS reason
  FROM keyed),
counting AS (SELECT * FROM classified WHERE reason IS NULL)"""

COUNTING_RECORDS_SQL = COUNTING_RECORDS_CTES + """
SELECT DISTINCT topic, "partition", "offset", op, key, source_ts_ms, event_ts_ms,
       CAST(len(json_keys(img)) AS INTEGER) AS image_fields
FROM counting"""

QUARANTINE_SQL = COUNTING_RECORDS_CTES + """
SELECT DISTINCT topic, "partition", "offset", reason, v AS value_text
FROM classified WHERE reason IS NOT NULL"""

QUARANTINE_SUMMARY_SQL = COUNTING_RECORDS_CTES + """,
bad AS (
  SELECT DISTINCT topic, "partition", "offset", CAST("timestamp" AS DATE) AS day, reason
  FROM classified WHERE reason IS NOT NULL)
SELECT topic, day, reason, count(*) AS records,
       arg_min("partition", ("partition", "offset")) AS example_partition,
       arg_min("offset", ("partition", "offset")) AS example_offset
FROM bad GROUP BY topic, day, reason"""

LATEST_CHANGE_PER_KEY_SQL = COUNTING_RECORDS_CTES + """
SELECT topic, key, "offset", op, event_ts_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM counting) WHERE rn = 1"""

TOPIC_TABLE_MAPPING_SQL = """
SELECT t.topic,
       coalesce(c.target_namespace, 'cdc_namespace') AS target_namespace,
       coalesce(c.target_table, CASE WHEN len(string_split(t.topic, '.')) >= 3
                                     THEN string_split(t.topic, '.')[-1] ELSE t.topic END) AS target_table,
       coalesce(c.primary_key, 'id') AS primary_key,
       c.topic IS NOT NULL AS registered,
       coalesce(c.status <> 'REMOVED', true) AS active
FROM (SELECT DISTINCT topic FROM change_records) t LEFT JOIN connections c ON t.topic = c.topic"""

ACTIVE_TOPIC_FILTER_SQL = """
WITH recs AS (
  SELECT DISTINCT r.topic, r."partition", r."offset", r."timestamp",
         CASE WHEN c.status = 'REMOVED' THEN c.removed_at END AS removed_at
  FROM change_records r LEFT JOIN connections c ON r.topic = c.topic)
SELECT topic, count(*) AS records,
       count(*) - count(*) FILTER (WHERE removed_at IS NOT NULL AND "timestamp" >= removed_at) AS processed,
       count(*) FILTER (WHERE removed_at IS NOT NULL AND "timestamp" >= removed_at) AS dropped
FROM recs GROUP BY topic"""

BATCH_AUDIT_SQL = COUNTING_RECORDS_CTES + """
SELECT a.topic, a.records_in, coalesce(b.valid_events, 0) AS valid_events,
       coalesce(b.unique_keys, 0) AS unique_keys,
       coalesce(b.valid_events, 0) - coalesce(b.unique_keys, 0) AS duplicates_removed
FROM (SELECT topic, count(*) AS records_in FROM change_records GROUP BY topic) a
LEFT JOIN (SELECT topic, count(*) AS valid_events, count(DISTINCT key) AS unique_keys
           FROM counting GROUP BY topic) b ON a.topic = b.topic"""

LAG_PROFILE_SQL = COUNTING_RECORDS_CTES + """,
lags AS (
  SELECT DISTINCT topic, "partition", "offset", CAST("timestamp" AS DATE) AS day,
         epoch_us("timestamp") // 1000 - event_ts_ms AS lag_ms
  FROM counting),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY topic, day ORDER BY lag_ms
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
         count(*) OVER (PARTITION BY topic, day) AS total
  FROM lags)
SELECT topic, day, count(*) AS records, max(lag_ms) AS max_lag_ms,
       min(CASE WHEN at_or_below * 100 >= total * 95 THEN lag_ms END) AS p95_lag_ms,
       count(*) FILTER (WHERE lag_ms > 30000) AS late_records
FROM ranked GROUP BY topic, day"""

HOT_KEYS_SQL = COUNTING_RECORDS_CTES + """
SELECT topic, CAST(rnk AS INTEGER) AS rank, key, changes FROM (
  SELECT topic, key, count(*) AS changes,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, key ASC) AS rnk
  FROM (SELECT DISTINCT topic, "partition", "offset", key FROM counting)
  GROUP BY topic, key) WHERE rnk <= 5"""

_DUCK_TYPES = {"bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN", "string": "VARCHAR"}


def replica_sql(topic: str, columns: list[tuple[str, str]], record_filter: str = "TRUE",
                fill_absent: bool = True) -> str:
    """DuckDB SQL of one topic's replica: winner by highest offset, absent
    fields from the latest image since the last delete (or only the
    winner's image when ``fill_absent`` is false)."""
    names = ", ".join(f"('{name}')" for name, _ in columns)
    if fill_absent:
        source = """
  SELECT t.key, f.name, arg_max(json_extract(t.img, '$."' || f.name || '"'), (t."offset", t."partition")) AS val
  FROM t JOIN fields f ON json_extract(t.img, '$."' || f.name || '"') IS NOT NULL
  LEFT JOIN ld ON t.key = ld.key
  WHERE t.op <> 'd' AND (ld.ldo IS NULL OR t."offset" > ld.ldo)
  GROUP BY t.key, f.name"""
    else:
        source = """
  SELECT w.key, f.name, json_extract(w.img, '$."' || f.name || '"') AS val
  FROM win w JOIN fields f ON json_extract(w.img, '$."' || f.name || '"') IS NOT NULL"""
    picks = ",\n       ".join(
        f"TRY_CAST(json_extract_string(max(CASE WHEN v.name = '{name}' THEN v.val END), '$') "
        f"AS {_DUCK_TYPES[dtype]}) AS {name}" for name, dtype in columns)
    return COUNTING_RECORDS_CTES + f""",
t AS (SELECT * FROM counting
      WHERE topic = '{topic}' AND (removed_at IS NULL OR "timestamp" < removed_at) AND ({record_filter})),
win AS (SELECT key, op, event_ts_ms, img FROM (
          SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
          FROM t) WHERE rn = 1),
ld AS (SELECT key, max("offset") AS ldo FROM t WHERE op = 'd' GROUP BY key),
fields AS (SELECT * FROM (VALUES {names}) f(name)),
vals AS ({source})
SELECT {picks},
       w.op AS _cdc_op, w.event_ts_ms AS _cdc_ts
FROM win w JOIN vals v ON w.key = v.key
WHERE w.op <> 'd'
GROUP BY w.key, w.op, w.event_ts_ms"""


CUSTOMERS_REPLICA_SQL = replica_sql(CUSTOMERS_TOPIC, CUSTOMERS_COLUMNS)
PRODUCTS_REPLICA_SQL = replica_sql(PRODUCTS_TOPIC, PRODUCTS_COLUMNS)
INVOICES_REPLICA_SQL = replica_sql(INVOICES_TOPIC, INVOICES_COLUMNS)
ACCOUNTS_REPLICA_SQL = replica_sql(ACCOUNTS_TOPIC, ACCOUNTS_COLUMNS)
STOCK_LEVELS_REPLICA_SQL = replica_sql(STOCK_LEVELS_TOPIC, STOCK_LEVELS_COLUMNS)
CUSTOMERS_SNAPSHOT_SQL = replica_sql(CUSTOMERS_TOPIC, CUSTOMERS_COLUMNS, "op = 'r'", fill_absent=False)
CUSTOMERS_AS_OF_SQL = replica_sql(CUSTOMERS_TOPIC, CUSTOMERS_COLUMNS,
                                  "\"timestamp\" <= TIMESTAMP '2026-03-15 12:00:00'")
CUSTOMERS_BEFORE_MARCH_17_SQL = replica_sql(CUSTOMERS_TOPIC, CUSTOMERS_COLUMNS,
                                            "\"timestamp\" < TIMESTAMP '2026-03-17 00:00:00'")

CUSTOMER_STATUS_COUNTS_SQL = f"""
SELECT status, count(id) AS customers FROM ({CUSTOMERS_REPLICA_SQL}) GROUP BY status"""

INVOICE_TOTALS_SQL = f"""
SELECT currency, count(*) AS invoices, sum(amount) AS total_amount,
       coalesce(sum(amount) FILTER (WHERE paid = false), 0) AS unpaid_amount
FROM ({INVOICES_REPLICA_SQL}) GROUP BY currency"""

LIVE_WINNERS_CTES = COUNTING_RECORDS_CTES + """,
applied AS (SELECT * FROM counting WHERE removed_at IS NULL OR "timestamp" < removed_at),
winners AS (
  SELECT topic, key, op, event_ts_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM applied) WHERE rn = 1),
targets AS (
  SELECT t.topic,
         coalesce(c.target_namespace, 'cdc_namespace') || '.' ||
         coalesce(c.target_table, CASE WHEN len(string_split(t.topic, '.')) >= 3
                                       THEN string_split(t.topic, '.')[-1] ELSE t.topic END) AS target_table
  FROM (SELECT DISTINCT topic FROM winners) t LEFT JOIN connections c ON t.topic = c.topic)"""

REPLICA_ROW_COUNTS_SQL = LIVE_WINNERS_CTES + """
SELECT g.target_table, count(*) FILTER (WHERE w.op <> 'd') AS live_rows,
       count(*) FILTER (WHERE w.op = 'd') AS deleted_keys,
       max(CASE WHEN w.op <> 'd' THEN w.event_ts_ms END) AS max_cdc_ts
FROM winners w JOIN targets g ON w.topic = g.topic GROUP BY g.target_table"""

LIVE_REPLICA_KEYS_SQL = LIVE_WINNERS_CTES + """
SELECT g.target_table, w.key, w.op AS _cdc_op, w.event_ts_ms AS _cdc_ts
FROM winners w JOIN targets g ON w.topic = g.topic WHERE w.op <> 'd'"""

LANDED_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text
FROM change_records"""
