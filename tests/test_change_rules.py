"""Change-record rules on small hand-built records, including odd ones.

All records here are made up for the test.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import changes as ch
from quarry.operators import replica as rp

RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp_ntz, timestampType int")
REGISTRY_SCHEMA = ("connection_id bigint, topic string, target_namespace string, target_table string, "
                   "primary_key string, source_table string, status string, registered_at timestamp_ntz, "
                   "removed_at timestamp_ntz")


def env(op, before=None, after=None, ts=1000, wrap=False):
    body = {"op": op, "before": before, "after": after, "source": {"ts_ms": ts - 1}, "ts_ms": ts}
    return json.dumps({"payload": body} if wrap else body)


def records(spark, rows):
    import datetime as dt
    data = [(None, v.encode() if v is not None else None, topic, part, off,
             dt.datetime(2026, 3, 1) + dt.timedelta(minutes=off), 0)
            for topic, part, off, v in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def registry(spark, rows=()):
    import datetime as dt
    return spark.createDataFrame(
        [(i, t, "ns", t.split(".")[-1], pk, t, status, dt.datetime(2026, 2, 1), removed)
         for i, (t, pk, status, removed) in enumerate(rows)], REGISTRY_SCHEMA)


def parsed(spark, rows, reg=()):
    return ch.parse_changes(ch.registry_columns(records(spark, rows), registry(spark, reg)))


def state_rows(spark, rows, columns, reg=()):
    counting = ch.counting_changes(ch.drop_removed(parsed(spark, rows, reg)))
    out = rp.typed_rows(rp.latest_state(counting), columns)
    return {r[columns[0][0]]: r.asDict() for r in out.collect()}


T = "cdc.public.items"
COLS = [("id", "bigint"), ("name", "string"), ("price", "double")]


def test_classification_and_key_text(spark):
    rows = [
        (T, 0, 1, env("c", after={"id": 7, "name": "a"})),
        (T, 0, 2, env("u", after={"id": 8, "name": "b"}, wrap=True)),
        (T, 0, 3, '{"op": "c", "after": {"id": 9'),            # truncated JSON
        (T, 0, 4, env("U", after={"id": 7})),                   # unknown op (case matters)
        (T, 0, 5, env("t", after={"id": 7})),
        (T, 0, 6, env("c", after={"id": None, "name": "x"})),   # null key
        (T, 0, 7, env("d", before=None, after={"id": 7})),      # delete without before image
        (T, 0, 8, None),                                        # tombstone
        (T, 0, 9, '[1, 2]'),                                    # not an object
        (T, 0, 10, json.dumps({"payload": "x", "op": "c", "after": {"id": 5}})),
    ]
    out = {r.offset: (r.reason, r.key, r.counts) for r in parsed(spark, rows).collect()}
    assert out[1] == (None, "7", True)
    assert out[2] == (None, "8", True)
    assert out[3][0] == "malformed"
    assert out[4][0] == "unknown_op" and out[5][0] == "unknown_op"
    assert out[6][0] == "missing_key" and out[7][0] == "missing_key"
    assert out[8] == (None, None, False)
    assert out[9][0] == "malformed"
    assert out[10] == (None, "5", True)


def test_registry_key_field_and_string_keys(spark):
    rows = [("cdc.billing.invoices", 0, 1, env("c", after={"invoice_no": "INV-1", "id": 3}))]
    reg = [("cdc.billing.invoices", "invoice_no", "ACTIVE", None)]
    assert parsed(spark, rows, reg).first().key == "INV-1"
    assert parsed(spark, rows).first().key == "3"


def test_latest_wins_and_absent_fields_fill_from_earlier_images(spark):
    rows = [
        (T, 0, 1, env("r", after={"id": 1, "name": "a", "price": 5})),
        (T, 1, 2, env("u", after={"id": 1, "price": 6.5})),            # name absent -> keeps "a"
        (T, 0, 3, env("u", after={"id": 1, "name": None})),             # explicit null stays null
        (T, 0, 3, env("u", after={"id": 1, "name": None})),             # redelivery
        (T, 0, 4, env("c", after={"id": 2, "name": "b", "price": 1})),
        (T, 0, 5, env("d", before={"id": 2})),
        (T, 0, 6, env("c", after={"id": 2, "price": 2})),               # re-insert after delete: no fill
        (T, 0, 7, env("d", before={"id": 3})),                          # delete of an unknown key
    ]
    out = state_rows(spark, rows, COLS)
    assert set(out) == {1, 2}
    assert out[1] == {"id": 1, "name": None, "price": 6.5, "_cdc_op": "u", "_cdc_ts": 1000}
    assert out[2]["name"] is None and out[2]["price"] == 2.0 and out[2]["_cdc_op"] == "c"


def test_order_of_arrival_does_not_matter(spark):
    rows = [(T, 0, i, env("u", after={"id": 1, "name": f"n{i}", "price": i})) for i in range(1, 30)]
    forward = state_rows(spark, rows, COLS)
    backward = state_rows(spark, list(reversed(rows)), COLS)
    assert forward == backward and forward[1]["name"] == "n29"


def test_hot_key_is_one_row(spark):
    rows = [(T, i % 3, i, env("u", after={"id": 7, "name": f"v{i}", "price": i})) for i in range(1, 3000)]
    rows += [(T, 0, 5000 + i, env("c", after={"id": 100 + i, "name": "x", "price": 1})) for i in range(50)]
    out = state_rows(spark, rows, COLS)
    assert len(out) == 51 and out[7]["name"] == "v2999"


def test_removed_connection_drops_later_records(spark):
    import datetime as dt
    rows = [(T, 0, 1, env("c", after={"id": 1, "name": "a"})),
            (T, 0, 100, env("u", after={"id": 1, "name": "late"}))]
    removed = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=50)
    out = state_rows(spark, rows, COLS, [(T, "id", "REMOVED", removed)])
    assert out[1]["name"] == "a"


def test_apply_changes_matches_full_rebuild(spark):
    early = [
        (T, 0, 1, env("r", after={"id": 1, "name": "a", "price": 1})),
        (T, 0, 2, env("r", after={"id": 2, "name": "b", "price": 2})),
        (T, 0, 3, env("r", after={"id": 3, "name": "c", "price": 3})),
    ]
    batch = [
        (T, 0, 4, env("u", after={"id": 1, "price": 10})),              # absent name keeps target value
        (T, 0, 5, env("d", before={"id": 2})),
        (T, 0, 6, env("d", before={"id": 3})),
        (T, 0, 7, env("c", after={"id": 3, "price": 30})),              # deleted then re-inserted in batch
        (T, 0, 8, env("c", after={"id": 4, "name": "d", "price": 4, "extra": "new"})),
        (T, 0, 9, env("d", before={"id": 99})),
    ]
    cols = COLS + [("extra", "string")]
    target = rp.typed_rows(rp.latest_state(ch.counting_changes(parsed(spark, early))), COLS)
    changes = rp.latest_state(ch.counting_changes(parsed(spark, batch)))
    merged = {r.id: r.asDict() for r in rp.apply_changes(target, changes, "id", cols).collect()}
    rebuilt = state_rows(spark, early + batch, cols)
    assert merged == rebuilt
    assert merged[1]["name"] == "a" and merged[3]["name"] is None and merged[4]["extra"] == "new"
    assert 2 not in merged


def test_schema_inference_rules(spark):
    rows = [
        (T, 0, 1, env("c", after={"id": 1, "i": 1, "f": 1, "s": "x", "b": True, "n": None,
                                  "o": {"k": 1}, "m": 1})),
        (T, 0, 2, env("c", after={"id": 2, "i": 2, "f": 2.5, "s": "y", "b": False, "n": None,
                                  "o": [1], "m": "one"})),
    ]
    counting = ch.counting_changes(parsed(spark, rows))
    types = {r.column_name: r.data_type for r in rp.infer_fields(counting).collect()}
    assert types == {"id": "bigint", "i": "bigint", "f": "double", "s": "string", "b": "boolean",
                     "n": "string", "o": "string", "m": "string"}


def test_nested_values_render_as_json(spark):
    rows = [(T, 0, 1, env("c", after={"id": 1, "name": [{"a": 1}, {"b": []}], "price": None}))]
    out = state_rows(spark, rows, COLS)
    assert json.loads(out[1]["name"]) == [{"a": 1}, {"b": []}]


def _kind(value) -> str:
    if value is None:
        return "void"
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, int):
        return "int"
    if isinstance(value, float):
        return "frac"
    if isinstance(value, str):
        return "str"
    return "nested"


def _type_of(kinds: set[str]) -> str:
    seen = kinds - {"void"}
    if not seen:
        return "string"
    if seen <= {"int", "frac"}:
        return "double" if "frac" in seen else "bigint"
    if seen == {"bool"}:
        return "boolean"
    return "string"


def brute_force_drift(rows, day_of):
    """Drift by replaying counting records day by day in plain Python."""
    images: dict[int, list[dict]] = {}
    for topic, _, off, value in rows:
        try:
            e = json.loads(value)
        except (TypeError, ValueError):
            continue
        e = e.get("payload", e) if isinstance(e, dict) else None
        if not isinstance(e, dict) or e.get("op") not in ("c", "u", "d", "r"):
            continue
        img = e.get("before") if e["op"] == "d" else e.get("after")
        if not isinstance(img, dict) or img.get("id") is None:
            continue
        images.setdefault(day_of(off), []).append(img)
    kinds: dict[str, set[str]] = {}
    out = set()
    for n, day in enumerate(sorted(images)):
        before = {f: _type_of(k) for f, k in kinds.items()}
        for img in images[day]:
            for f, v in img.items():
                if v is not None:  # a null says nothing about the type
                    kinds.setdefault(f, set()).add(_kind(v))
        for f, k in kinds.items():
            now = _type_of(k)
            if f not in before and n > 0:
                out.add((day, f, "added", None, now))
            elif f in before and before[f] != now:
                out.add((day, f, "retyped", before[f], now))
    return out


def test_schema_drift_matches_brute_force(spark):
    import datetime as dt

    from quarry.plans import cdc

    day = 24 * 60  # record offsets are minutes after 2026-03-01
    # Made-up change records; a few are malformed or lack a key on purpose.
    rows = [
        (T, 0, 1, env("c", after={"id": 1, "price": 5, "note": None})),
        (T, 0, 2, env("c", after={"id": 2, "price": 7})),
        (T, 0, day + 1, env("u", after={"id": 1, "price": 5.5, "color": "red"})),
        (T, 0, day + 2, '{"op": "c", "after": {"id": 3, "price": "x"'),
        (T, 0, day + 3, env("c", after={"id": None, "flag": True})),
        (T, 0, 2 * day + 1, env("u", after={"id": 2, "price": "n/a", "note": 3}, wrap=True)),
        (T, 0, 3 * day + 1, env("d", before={"id": 2, "flag": True})),
        (T, 0, 3 * day + 2, env("x", after={"id": 9, "other": 1})),
        (T, 0, 3 * day + 3, None),
    ]
    counting = ch.counting_changes(ch.drop_removed(parsed(spark, rows)))
    got = {(r.day, r.column_name, r.change, r.old_type, r.new_type)
           for r in cdc.schema_drift(counting).collect()}
    start = dt.date(2026, 3, 1)
    expected = brute_force_drift(rows, lambda off: start + dt.timedelta(days=off // day))
    assert got == expected
    assert (start + dt.timedelta(days=1), "price", "retyped", "bigint", "double") in got
    assert (start + dt.timedelta(days=2), "note", "added", None, "bigint") in got
    assert (start + dt.timedelta(days=3), "flag", "added", None, "boolean") in got
