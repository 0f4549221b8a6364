"""Applying counting change records to keyed replica state.

Replica rules, per (topic, key):

* the counting record with the highest ``(offset, partition)`` wins;
  redeliveries are identical copies, so they never change the result;
* a key whose winner is a delete has no row;
* a live row takes the winner's after image; a field absent from it (absent,
  not null) takes the value of the latest earlier image since the key's last
  delete, else null.

Instead of a window over each key (which would put a hot key's whole history
into one task), the state is built by two aggregations that Spark
pre-aggregates map-side:

1. **entries**: one row per (topic, key, field) - the latest present value of
   that field among non-delete images and its position - plus one record-level
   row per (topic, key) (``field`` null) holding the winning op, its ``ts_ms``
   and the position of the last delete.  Every aggregate is a
   ``max``/``max_by`` over positions, so entries of several batches combine by
   the same aggregation (this is the change-log format of the streaming
   replicas).
2. **state**: entries grouped per (topic, key) - at most one row per field -
   give the winner and the visible field values: a field counts only when its
   position is after the last delete.

Field values stay ``VARIANT`` until the end; ``typed_rows`` casts them to the
replica's column types, so schema drift between batches costs nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY_KEY = ["topic", "key", "field"]

# Column types a replica column can take (see ``infer_fields``).
REPLICA_TYPES = ("bigint", "double", "boolean", "string")


def _position() -> Column:
    return F.struct(F.col("offset").alias("offset"), F.col("partition").alias("partition"))


KIND_FLAGS = ("has_int", "has_frac", "has_str", "has_bool", "has_nested", "has_value", "has_other")


def _kind_flags(value: Column) -> dict[str, Column]:
    """0/1 flags describing one variant value (see ``infer_fields``)."""
    t = F.schema_of_variant(value)
    known = (t.isin("VOID", "BIGINT", "STRING", "BOOLEAN", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
             | t.startswith("OBJECT") | t.startswith("ARRAY"))

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0)

    return {"has_int": flag(t == "BIGINT"),
            "has_frac": flag(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")),
            "has_str": flag(t == "STRING"),
            "has_bool": flag(t == "BOOLEAN"),
            "has_nested": flag(t.startswith("OBJECT") | t.startswith("ARRAY")),
            "has_value": flag(t != "VOID"),
            "has_other": flag(~known)}


def type_from_flags() -> Column:
    """Replica type from aggregated value-kind flags."""
    numeric_only = (F.col("has_str") + F.col("has_bool") + F.col("has_nested") + F.col("has_other")) == 0
    only_bool = (F.col("has_bool") == 1) & (F.col("has_int") + F.col("has_frac") + F.col("has_str")
                                            + F.col("has_nested") + F.col("has_other") == 0)
    return (F.when(F.col("has_value") == 0, "string")
            .when(numeric_only & (F.col("has_frac") == 1), "double")
            .when(numeric_only & (F.col("has_int") == 1), "bigint")
            .when(only_bool, "boolean")
            .otherwise("string"))


def change_entries(counting: DataFrame) -> DataFrame:
    """Level-1 entries from counting parsed changes (see module docstring).

    Columns: topic, key, field (null for the record-level entry), at
    (position struct), last (struct op, ts, value), last_delete (position),
    and the value-kind flags of every value seen for the field (so replica
    column types follow from the entries alone).
    """
    field_items = F.expr(
        "CASE WHEN op = 'd' THEN array() ELSE "
        "transform(map_entries(image), e -> named_struct('field', e.key, 'value', e.value)) END")
    record_item = F.array(F.struct(F.lit(None).cast("string").alias("field"),
                                   F.lit(None).cast("variant").alias("value")))
    exploded = counting.select(
        "topic", "key", "op", "event_ts_ms", _position().alias("pos"),
        F.explode(F.concat(record_item, field_items)).alias("item"))
    flags = _kind_flags(F.col("item.value"))
    return (exploded
            .groupBy("topic", "key", F.col("item.field").alias("field"))
            .agg(F.max("pos").alias("at"),
                 F.max_by(F.struct(F.col("op").alias("op"), F.col("event_ts_ms").alias("ts"),
                                   F.col("item.value").alias("value")), F.col("pos")).alias("last"),
                 F.max(F.when(F.col("op") == "d", F.col("pos"))).alias("last_delete"),
                 *[F.max(F.when(F.col("item.field").isNotNull(), expr)).alias(name)
                   for name, expr in flags.items()]))


def combine_entries(entries: DataFrame) -> DataFrame:
    """Merge entries of several batches (same aggregation as ``change_entries``)."""
    return (entries.groupBy(*ENTRY_KEY)
            .agg(F.max("at").alias("at"),
                 F.max_by("last", "at").alias("last"),
                 F.max("last_delete").alias("last_delete"),
                 *[F.max(name).alias(name) for name in KIND_FLAGS]))


def entry_field_types(entries: DataFrame) -> DataFrame:
    """Per (topic, field): replica type and first position, from entries."""
    fields = entries.where(F.col("field").isNotNull())
    return (fields.groupBy("topic", F.col("field").alias("column_name"))
            .agg(*[F.max(name).alias(name) for name in KIND_FLAGS], F.min("at").alias("first_seen"))
            .select("topic", "column_name", type_from_flags().alias("data_type"), "first_seen"))


def entries_state(entries: DataFrame, fill_absent: bool = True) -> DataFrame:
    """Per (topic, key): winner and visible field values.

    Columns: topic, key, op, cdc_ts, at (winner position), live (bool),
    ``values`` (map field -> variant of the live row; null for deleted keys).
    With ``fill_absent=False`` only the winner's own image is used.
    """
    is_record = F.col("field").isNull()
    grouped = (entries.groupBy("topic", "key")
               .agg(F.max(F.when(is_record, F.struct(F.col("at"), F.col("last.op").alias("op"),
                                                     F.col("last.ts").alias("ts")))).alias("win"),
                    F.max(F.when(is_record, F.col("last_delete"))).alias("last_delete"),
                    F.map_from_entries(F.collect_list(F.when(
                        ~is_record, F.struct(F.col("field"), F.struct(F.col("at"), F.col("last.value").alias("value"))))))
                    .alias("_fields")))
    if fill_absent:
        keep = "last_delete IS NULL OR v.at > last_delete"
    else:
        keep = "v.at = win.at"
    live = F.col("win.op") != "d"
    return grouped.select(
        "topic", "key", F.col("win.op").alias("op"), F.col("win.ts").alias("cdc_ts"),
        F.col("win.at").alias("at"), live.alias("live"),
        F.when(live, F.expr(f"transform_values(map_filter(_fields, (k, v) -> {keep}), (k, v) -> v.value)"))
        .alias("values"),
        F.col("last_delete"))


def latest_state(counting: DataFrame, fill_absent: bool = True) -> DataFrame:
    return entries_state(change_entries(counting), fill_absent)


def variant_as(value: Column, sql_type: str) -> Column:
    """Cast a variant field value to a replica column type.

    ``string`` keeps text as sent and renders objects and arrays as JSON.
    """
    return F.try_variant_get(value, "$", sql_type)


def typed_rows(state: DataFrame, columns: list[tuple[str, str]],
               audit: bool = True) -> DataFrame:
    """Live rows of ``state`` as a typed table with ``columns`` (name, type)."""
    cols = [variant_as(F.col("values").getItem(name), sql_type).alias(name)
            for name, sql_type in columns]
    if audit:
        cols += [F.col("op").alias("_cdc_op"), F.col("cdc_ts").alias("_cdc_ts")]
    return state.where("live").select(*cols)


def infer_fields(counting: DataFrame) -> DataFrame:
    """Per (topic, field): replica type from every non-null value of the field.

    Only integers -> bigint; numbers with any fraction -> double; only text ->
    string; only booleans -> boolean; objects or arrays -> string (JSON
    text); never non-null -> string; any other mix -> string.  The chosen
    image of every counting record votes (``before`` of deletes included).
    Columns: topic, column_name, data_type, first_seen (position of the
    field's first appearance, for column order).
    """
    kinds = counting.select(
        "topic", _position().alias("pos"), F.explode(F.map_entries("image")).alias("e"))
    flags = _kind_flags(F.col("e.value"))
    agg = (kinds.groupBy("topic", F.col("e.key").alias("column_name"))
           .agg(*[F.max(expr).alias(name) for name, expr in flags.items()], F.min("pos").alias("first_seen")))
    return agg.select("topic", "column_name", type_from_flags().alias("data_type"), "first_seen")


def daily_field_types(counting: DataFrame) -> DataFrame:
    """Per (topic, field, day): the field's replica type as of the end of the day.

    The value-kind flags of each field are aggregated per broker day (one row
    per topic, field and day after map-side pre-aggregation); a running max
    over each field's days gives the flags, hence the type (``infer_fields``
    rule), of everything seen up to that day.  Also returns the type as of
    the field's previous day with values (null on its first day) and the
    topic's first day.  Columns: topic, column_name, day, data_type,
    previous_type, topic_first_day.
    """
    from pyspark.sql.window import Window

    kinds = counting.select("topic", F.to_date("timestamp").alias("day"),
                            F.explode(F.map_entries("image")).alias("e"))
    flags = _kind_flags(F.col("e.value"))
    per_day = (kinds.groupBy("topic", F.col("e.key").alias("column_name"), "day")
               .agg(*[F.max(expr).alias(name) for name, expr in flags.items()]))
    upto = (Window.partitionBy("topic", "column_name").orderBy("day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # a day on which the field holds only nulls says nothing about its type
    per_day = per_day.where("has_value = 1")
    running = per_day.select("topic", "column_name", "day",
                             *[F.max(name).over(upto).alias(name) for name in KIND_FLAGS])
    typed = running.select("topic", "column_name", "day", type_from_flags().alias("data_type"))
    by_day = Window.partitionBy("topic", "column_name").orderBy("day")
    return typed.select(
        "topic", "column_name", "day", "data_type",
        F.lag("data_type").over(by_day).alias("previous_type"),
        F.min("day").over(Window.partitionBy("topic")).alias("topic_first_day"))


def replica_columns(fields: DataFrame, topic: str, key_field: str) -> list[tuple[str, str]]:
    """Ordered (name, type) columns of one topic's replica: key first, then by
    first appearance.  ``fields`` is the (small) output of ``infer_fields``."""
    rows = (fields.where(F.col("topic") == topic)
            .select("column_name", "data_type", "first_seen").collect())
    rows.sort(key=lambda r: (r["column_name"] != key_field, r["first_seen"], r["column_name"]))
    return [(r["column_name"], r["data_type"]) for r in rows]


def apply_changes(target: DataFrame, changes: DataFrame, key: str,
                  columns: list[tuple[str, str]]) -> DataFrame:
    """Merge one batch of changes into a typed replica table (batch upsert).

    ``changes`` is ``latest_state`` over the batch's counting records (one
    row per key, deletes included).  Per key: a delete removes a matching row
    (no-op for an unknown key); an insert/update replaces the columns present
    in the winning image, keeps the target's value for absent ones (unless
    the batch deleted the key earlier) and inserts unknown keys.  Columns new
    in the batch are added to the target, null for old rows.

    The target's rows are read once for kept and updated rows, and its keys
    once more for the inserts.  The batch state is checkpointed to the shared
    folder first, so both joins read it instead of recomputing it (and a lost
    executor does not send the merge back to the raw changes).
    """
    from quarry.session import cut_lineage

    key_type = dict(columns)[key]
    batch = changes.select(
        variant_as(F.col("values").getItem(key), key_type).alias("_k0"),
        F.col("key").alias("_key_text"), "op", "cdc_ts", "values",
        F.col("last_delete").isNotNull().alias("_reset"))
    batch = batch.withColumn(key, F.coalesce(F.col("_k0"), F.col("_key_text").cast(key_type))).drop("_k0", "_key_text")
    batch = cut_lineage(batch)
    target_cols = [c for c in target.columns if c not in ("_cdc_op", "_cdc_ts")]
    all_cols = target_cols + [name for name, _ in columns if name not in target_cols]
    types = dict(columns)
    for f in target.schema.fields:
        if f.name in target_cols and f.name not in types:
            types[f.name] = f.dataType.simpleString()

    def merged_value(name: str) -> Column:
        incoming = variant_as(F.col("values").getItem(name), types[name])
        present = F.map_contains_key(F.col("values"), F.lit(name))
        old = (F.col(f"t.`{name}`") if name in target_cols else F.lit(None)).cast(types[name])
        return F.when(present, incoming).when(F.col("_reset"), F.lit(None)).otherwise(old)

    t = target.alias("t")
    matched = t.join(batch.alias("b"), F.col(f"t.`{key}`") == F.col(f"b.`{key}`"), "left")
    # without a change in the batch, merged_value is the target's value
    unchanged = F.col("b.op").isNull()
    remaining = matched.where(unchanged | (F.col("b.op") != "d")).select(
        *[(F.col(f"t.`{key}`") if c == key else merged_value(c)).alias(c) for c in all_cols],
        F.when(unchanged, F.col("t._cdc_op")).otherwise(F.col("b.op")).alias("_cdc_op"),
        F.when(unchanged, F.col("t._cdc_ts")).otherwise(F.col("b.cdc_ts")).alias("_cdc_ts"))
    inserts = (batch.where(F.col("op") != "d")
               .join(target.select(F.col(key).alias("_ek")), F.col(key) == F.col("_ek"), "left_anti")
               .select(*[(F.col(f"`{key}`") if c == key else
                          variant_as(F.col("values").getItem(c), types[c])).alias(c) for c in all_cols],
                       F.col("op").alias("_cdc_op"), F.col("cdc_ts").alias("_cdc_ts")))
    return remaining.unionByName(inserts)
