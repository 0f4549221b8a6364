"""Structured single-table requests compiled to DataFrame plans.

A request is a JSON object::

    {"source": "project.table",
     "select":  [{"column": "product", "as": "item"},
                 {"column": "quantity", "aggregation": "sum", "as": "units"}],
     "filters": [{"column": "price", "operator": ">", "value": 500}],
     "groupBy": ["product"],
     "orderBy": [{"column": "units", "direction": "desc"}],
     "limit": 50}

Semantics:

* filters are applied first, in order, and combine with AND;
* with at least one aggregate the result has the group keys (in ``groupBy``
  order, renamed by a plain select entry's ``as``) followed by the
  aggregates in select order; plain columns outside the keys are dropped;
  without keys the aggregation is global (one row);
* without aggregates ``groupBy`` is ignored and the select is a projection;
  a single ``*`` keeps every column;
* an aggregate without ``as`` is named after its source column; two output
  columns with one name are rejected;
* ``desc`` (any case) sorts descending, anything else ascending; ascending
  puts nulls first and descending puts them last;
* a limit of zero or below (or none) means unlimited.

The compiled plan is an ordinary DataFrame, so Catalyst pushes the filters
into the scan, prunes columns, plans partial aggregation and turns
sort + limit into a top-k.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.lenient import coerce_pair, lenient_in

# Filter operators a request may use, spelled exactly as accepted.
OPERATORS = ("=", "!=", ">", ">=", "<", "<=", "LIKE", "IN", "IS NULL", "IS NOT NULL")
# Aggregations a request may use; names are matched ignoring case.
AGGREGATIONS = ("sum", "avg", "count", "min", "max", "stddev", "variance")

INLINE_ROW_LIMIT = 1000
DELIVERY_BATCH_ROWS = 500


class RequestError(ValueError):
    """A request that cannot be run; ``reason`` is a short machine code."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


@dataclass(frozen=True)
class SelectItem:
    column: str
    aggregation: str | None = None
    alias: str | None = None

    @property
    def output_name(self) -> str:
        if self.alias:
            return self.alias
        if self.aggregation:
            return self.column
        return self.column.split(".")[-1]


@dataclass(frozen=True)
class FilterItem:
    column: str
    operator: str
    value: Any = None


@dataclass(frozen=True)
class OrderItem:
    column: str
    direction: str | None = None

    @property
    def descending(self) -> bool:
        return (self.direction or "").lower() == "desc"


@dataclass(frozen=True)
class QueryRequest:
    source: str | None = None
    select: tuple[SelectItem, ...] = field(default_factory=tuple)
    filters: tuple[FilterItem, ...] = field(default_factory=tuple)
    group_by: tuple[str, ...] = field(default_factory=tuple)
    order_by: tuple[OrderItem, ...] = field(default_factory=tuple)
    limit: int | None = None

    @property
    def aggregates(self) -> list[SelectItem]:
        return [s for s in self.select if s.aggregation]

    @property
    def is_select_all(self) -> bool:
        return (not self.select) or (
            len(self.select) == 1 and self.select[0].column == "*"
            and not self.select[0].aggregation)

    def output_names(self) -> list[str]:
        """Output column names, in output order."""
        aggs = self.aggregates
        if aggs:
            return [self.key_name(k) for k in self.group_by] + [a.output_name for a in aggs]
        return [s.output_name for s in self.select]

    def key_name(self, key: str) -> str:
        for s in self.select:
            if not s.aggregation and s.column == key and s.alias:
                return s.alias
        return key.split(".")[-1]


def _text(value: Any) -> str | None:
    if value is None:
        return None
    return value if isinstance(value, str) else str(value)


def parse_request(raw: str | dict) -> QueryRequest:
    """Parse a request from JSON text or a decoded dict.

    Raises ``RequestError('malformed_json')`` when the input is not a JSON
    object of the request shape.
    """
    if isinstance(raw, str):
        try:
            raw = json.loads(raw)
        except (ValueError, TypeError) as exc:
            raise RequestError("malformed_json", f"request is not valid JSON: {exc}") from None
    if not isinstance(raw, dict):
        raise RequestError("malformed_json", "request is not a JSON object")
    try:
        select = tuple(
            SelectItem(str(s["column"]), _lower_or_none(s.get("aggregation")),
                       _text(s.get("as")) or None)
            for s in raw.get("select") or [])
        filters = tuple(
            FilterItem(str(f["column"]), _text(f.get("operator")) or "", f.get("value"))
            for f in raw.get("filters") or [])
        group_by = tuple(str(g) for g in raw.get("groupBy") or [])
        order_by = tuple(OrderItem(str(o["column"]), _text(o.get("direction")))
                         for o in raw.get("orderBy") or [])
        limit = raw.get("limit")
        limit = int(limit) if limit is not None else None
    except (KeyError, TypeError, ValueError, AttributeError) as exc:
        raise RequestError("malformed_json", f"request has an invalid shape: {exc}") from None
    return QueryRequest(_text(raw.get("source")), select, filters, group_by, order_by, limit)


def _lower_or_none(value: Any) -> str | None:
    if value is None or (isinstance(value, str) and not value.strip()):
        return None
    return str(value).lower()


def nested_column_names(schema: T.StructType) -> set[str]:
    """Top-level names plus dotted paths to fields of top-level structs."""
    names: set[str] = set()
    for f in schema.fields:
        names.add(f.name)
        if isinstance(f.dataType, T.StructType):
            names.update(f"{f.name}.{sub}" for sub in nested_column_names(f.dataType))
    return names


def validation_reason(req: QueryRequest, schema: T.StructType) -> str | None:
    """First rule the request breaks, or ``None`` when it is valid.

    Checks in order: unknown_operator, unknown_aggregation, unknown_column,
    duplicate_output_name.  (malformed_json is raised by ``parse_request``.)
    """
    if any(f.operator not in OPERATORS for f in req.filters):
        return "unknown_operator"
    if any(s.aggregation not in AGGREGATIONS for s in req.aggregates):
        return "unknown_aggregation"
    known = nested_column_names(schema)
    for s in req.select:
        if s.column == "*":
            if s.aggregation == "count" or (not s.aggregation and len(req.select) == 1):
                continue
            return "unknown_column"
        if s.column not in known:
            return "unknown_column"
    if any(f.column not in known for f in req.filters):
        return "unknown_column"
    if any(g not in known for g in req.group_by):
        return "unknown_column"
    outputs = req.output_names()
    visible = set(outputs) | known
    if req.is_select_all:
        visible |= {f.name for f in schema.fields}
    if any(o.column not in visible for o in req.order_by):
        return "unknown_column"
    if len(set(outputs)) != len(outputs):
        return "duplicate_output_name"
    return None


def column_types(schema: T.StructType, prefix: str = "") -> dict[str, T.DataType]:
    """Type of every top-level column and dotted struct-field path."""
    types: dict[str, T.DataType] = {}
    for f in schema.fields:
        types[prefix + f.name] = f.dataType
        if isinstance(f.dataType, T.StructType):
            types.update(column_types(f.dataType, f"{prefix}{f.name}."))
    return types


def filter_predicate(df: DataFrame, item: FilterItem,
                     types: dict[str, T.DataType] | None = None) -> Column:
    """Boolean column for one filter entry (see ``quarry.functions.lenient``)."""
    col = F.col(item.column)
    op = item.operator
    if op == "IS NULL":
        return col.isNull()
    if op == "IS NOT NULL":
        return col.isNotNull()
    types = types if types is not None else column_types(df.schema)
    dtype = types.get(item.column) or df.select(col).schema.fields[0].dataType
    if op == "LIKE":
        if item.value is None:
            return F.lit(False)
        text = col if isinstance(dtype, T.StringType) else col.cast("string")
        return text.like(str(item.value))
    if op == "IN":
        values = item.value if isinstance(item.value, list) else [item.value]
        return lenient_in(col, dtype, values)
    left, right = coerce_pair(col, dtype, item.value)
    if op == "=":
        return left == right
    if op == "!=":
        return left != right
    if op == ">":
        return left > right
    if op == ">=":
        return left >= right
    if op == "<":
        return left < right
    if op == "<=":
        return left <= right
    raise RequestError("unknown_operator", f"unknown filter operator {op!r}")


def aggregate_column(item: SelectItem) -> Column:
    target = F.lit(1) if item.column == "*" else F.col(item.column)
    agg = item.aggregation
    if agg == "sum":
        return F.sum(target)
    if agg == "avg":
        return F.avg(target)
    if agg == "count":
        return F.count(target)
    if agg == "min":
        return F.min(target)
    if agg == "max":
        return F.max(target)
    if agg == "stddev":
        return F.stddev_samp(target)
    if agg == "variance":
        return F.var_samp(target)
    raise RequestError("unknown_aggregation", f"unknown aggregation {agg!r}")


def combined_predicate(df: DataFrame, req: QueryRequest, on_unknown: str = "raise",
                       types: dict[str, T.DataType] | None = None) -> Column | None:
    """All filters of ``req`` as one AND-ed condition (None when there are none)."""
    types = types if types is not None else column_types(df.schema)
    cond = None
    for item in req.filters:
        if item.operator not in OPERATORS:
            if on_unknown == "skip":
                continue
            raise RequestError("unknown_operator", f"unknown filter operator {item.operator!r}")
        pred = filter_predicate(df, item, types)
        cond = pred if cond is None else cond & pred
    return cond


def apply_filters(df: DataFrame, req: QueryRequest, on_unknown: str = "raise") -> DataFrame:
    cond = combined_predicate(df, req, on_unknown)
    return df if cond is None else df.filter(cond)


def shape_rows(df: DataFrame, req: QueryRequest) -> DataFrame:
    """Select / aggregate step (after filters, before sort and limit)."""
    names = req.output_names()
    if len(set(names)) != len(names):
        raise RequestError("duplicate_output_name", f"duplicate output column in {names}")
    aggs = req.aggregates
    if aggs:
        exprs = [aggregate_column(a).alias(a.output_name) for a in aggs]
        if req.group_by:
            keys = [F.col(k).alias(req.key_name(k)) for k in req.group_by]
            return df.groupBy(*keys).agg(*exprs)
        return df.agg(*exprs)
    if req.is_select_all:
        return df
    return df.select(*[F.col(s.column).alias(s.output_name) for s in req.select])


def order_columns(req: QueryRequest) -> list[Column]:
    return [F.col(o.column).desc() if o.descending else F.col(o.column).asc()
            for o in req.order_by]


def effective_limit(req: QueryRequest, max_rows: int | None = None) -> int | None:
    limit = req.limit if req.limit is not None and req.limit > 0 else None
    if max_rows is not None:
        limit = max_rows if limit is None else min(limit, max_rows)
    return limit


def run_request(df: DataFrame, request: QueryRequest | dict | str, *,
                on_unknown: str = "raise", max_rows: int | None = None) -> DataFrame:
    """Compile ``request`` against ``df``: filter -> select/aggregate -> sort -> limit.

    ``on_unknown="skip"`` ignores filters with an unknown operator instead of
    raising; ``max_rows`` caps the result on top of the request's own limit.
    """
    req = request if isinstance(request, QueryRequest) else parse_request(request)
    if any(s.aggregation not in AGGREGATIONS for s in req.aggregates):
        bad = [s.aggregation for s in req.aggregates if s.aggregation not in AGGREGATIONS]
        raise RequestError("unknown_aggregation", f"unknown aggregation(s) {bad}")
    out = shape_rows(apply_filters(df, req, on_unknown), req)
    if req.order_by:
        out = out.orderBy(*order_columns(req))
    limit = effective_limit(req, max_rows)
    if limit is not None:
        out = out.limit(limit)
    return out


def result_size(df: DataFrame, req: QueryRequest) -> DataFrame:
    """One-row DataFrame ``total_rows`` for a request, without sorting.

    Ordering never changes the row count, so it is left out of the plan;
    the limit caps the count.
    """
    shaped = shape_rows(apply_filters(df, req), req)
    n = F.count(F.lit(1))
    limit = effective_limit(req)
    total = F.least(n, F.lit(limit)) if limit is not None else n
    return shaped.agg(total.cast("bigint").alias("total_rows"))
