"""Change records: decoding, envelope parsing, routing and quarantine.

A raw change record has the columns a message broker delivers: ``key`` and
``value`` (bytes), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  ``value`` holds a JSON change envelope, either bare or
wrapped as ``{"payload": {...}}``::

    {"op": "c|u|d|r", "before": {...}|null, "after": {...}|null,
     "source": {..., "ts_ms": ...}, "ts_ms": ...}

A record *counts* (can be applied) when the value is valid JSON, the
envelope is an object, ``op`` is exactly one of ``c u d r`` and the chosen
image (``before`` for a delete, else ``after``) is an object whose key field
is not null.  Every other record with a value is quarantined with the first
failing reason: ``malformed``, ``unknown_op`` or ``missing_key``.  Null
values (tombstones) are neither applied nor quarantined.

The envelope is parsed once per record into a ``VARIANT`` and viewed as
``map<string, variant>``, so the key field can differ per topic (a column
from the registry) without per-topic plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Change operations that can be applied: create, update, delete, snapshot read.
VALID_OPS = ("c", "u", "d", "r")
FALLBACK_NAMESPACE = "cdc_namespace"
FALLBACK_KEY = "id"

RECORD_KEY = ["topic", "partition", "offset"]


def topic_targets(topics: DataFrame, connections: DataFrame) -> DataFrame:
    """Resolve topics to (namespace, table, key column, registered, active).

    ``topics`` has a ``topic`` column.  A registered topic uses its registry
    entry; any other topic goes to ``cdc_namespace.<last segment>`` (the whole
    topic when it has fewer than three dot-separated segments) with key
    ``id``.  A REMOVED connection is inactive.
    """
    reg = connections.select(
        "topic", F.col("target_namespace").alias("_ns"), F.col("target_table").alias("_tb"),
        F.col("primary_key").alias("_pk"), F.col("status").alias("_status"),
        F.col("removed_at").alias("removed_at"))
    segments = F.split(F.col("topic"), r"\.")
    fallback_table = F.when(F.size(segments) >= 3, F.element_at(segments, -1)).otherwise(F.col("topic"))
    registered = F.col("_ns").isNotNull()
    return (topics.join(reg, "topic", "left")
            .select("topic",
                    F.when(registered, F.col("_ns")).otherwise(F.lit(FALLBACK_NAMESPACE)).alias("target_namespace"),
                    F.when(registered, F.col("_tb")).otherwise(fallback_table).alias("target_table"),
                    F.when(registered, F.col("_pk")).otherwise(F.lit(FALLBACK_KEY)).alias("primary_key"),
                    registered.alias("registered"),
                    (~registered | (F.col("_status") != "REMOVED")).alias("active"),
                    F.when(registered & (F.col("_status") == "REMOVED"), F.col("removed_at")).alias("removed_at")))


def decode_records(records: DataFrame) -> DataFrame:
    """Broker record -> text: ``key_text`` and ``value_text`` as UTF-8, nulls kept."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"))


def registry_columns(records: DataFrame, connections: DataFrame) -> DataFrame:
    """Attach ``key_field`` and ``removed_at`` of each record's topic.

    Topics without an entry use key ``id`` and are never removed.
    """
    reg = connections.select(
        "topic", F.col("primary_key").alias("_pk"),
        F.when(F.col("status") == "REMOVED", F.col("removed_at")).alias("_removed_at"))
    return (records.join(reg, "topic", "left")
            .withColumn("key_field", F.coalesce(F.col("_pk"), F.lit(FALLBACK_KEY)))
            .withColumn("removed_at", F.col("_removed_at"))
            .drop("_pk", "_removed_at"))


def _map_of(expr: str) -> Column:
    return F.expr(f"try_variant_get({expr}, '$', 'map<string,variant>')")


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` through a one-row generator.

    Filters on the new columns cannot be pushed below a generator, so each
    expensive expression (the JSON parse above all) is evaluated once per
    record instead of once per reference in pushed-down predicates.
    """
    item = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(item)))


def parse_changes(records: DataFrame, key_field: Column | str = "key_field") -> DataFrame:
    """Parse envelopes and classify every record.

    ``records`` carries the broker columns (binary or text ``value``) and a
    key-field column (default ``key_field``, see ``registry_columns``).
    Adds: ``op``, ``key`` (key value as text: integers in decimal digits,
    strings as sent), ``event_ts_ms`` (top-level ``ts_ms``),
    ``source_ts_ms``, ``image`` (chosen image as ``map<string, variant>``),
    ``reason`` (null when the record counts or is a tombstone) and
    ``counts``.
    """
    kf = F.col(key_field) if isinstance(key_field, str) else key_field
    df = _once(records, _obj=_map_of("try_parse_json(cast(value AS string))"))
    df = _once(df, _env=F.coalesce(_map_of("_obj['payload']"), F.col("_obj"))).drop("_obj")
    df = _once(df,
               op=F.expr("try_variant_get(_env['op'], '$', 'string')"),
               event_ts_ms=F.expr("try_variant_get(_env['ts_ms'], '$', 'bigint')"),
               source_ts_ms=F.expr("try_variant_get(_env['source'], '$.ts_ms', 'bigint')"),
               _env_ok=F.col("_env").isNotNull(),
               _before=F.col("_env").getItem("before"),
               _after=F.col("_env").getItem("after")).drop("_env")
    df = _once(df, image=_map_of("CASE WHEN op = 'd' THEN _before ELSE _after END")).drop("_before", "_after")
    df = _once(df.drop("key"), key=F.try_variant_get(F.col("image")[kf], "$", "string"))
    value_text = F.col("value").isNotNull()
    valid_op = F.col("op").isin(*VALID_OPS)
    reason = (F.when(~value_text, F.lit(None).cast("string"))
              .when(~F.col("_env_ok"), F.lit("malformed"))
              .when(F.col("op").isNull() | ~valid_op, F.lit("unknown_op"))
              .when(F.col("image").isNull() | F.col("key").isNull(), F.lit("missing_key")))
    df = df.withColumn("reason", reason).drop("_env_ok")
    return df.withColumn("counts", value_text & F.col("reason").isNull())


def counting_changes(parsed: DataFrame) -> DataFrame:
    return parsed.where("counts")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Records with a value that cannot be applied, with their reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason",
                    F.col("value").cast("string").alias("value_text")))


def drop_removed(parsed: DataFrame) -> DataFrame:
    """Ignore records of a removed connection at or after its removal time."""
    return parsed.where(F.col("removed_at").isNull() | (F.col("timestamp") < F.col("removed_at")))


def epoch_millis(column: str, dtype: T.DataType) -> Column:
    """Epoch milliseconds (rounded down) of a timestamp column; wall clock as UTC."""
    if isinstance(dtype, T.TimestampNTZType):
        micros = F.expr(
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")
    else:
        micros = F.unix_micros(F.col(column))
    return F.floor(micros / 1000).cast("bigint")
