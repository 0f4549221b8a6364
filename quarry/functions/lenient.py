"""Lenient comparison of a column with a request literal.

Requests carry JSON literals that need not match the column type (``"18"``
against an integer column, ``5`` against a text column).  Such comparisons
follow the permissive reading of the literal instead of failing:

* text literal against a non-text column: the literal is read as the
  column's type with ``try_cast``; an unreadable literal matches nothing;
* numeric or boolean literal against a text column: the column is read as
  the literal's type (``5`` matches ``'5'`` and ``'05'``);
* a literal that no value of the column can equal, such as a number against
  a date, a list or null, matches nothing;
* ``IN`` with mixed types compares both sides as text;
* numeric against numeric is left to Spark's own widening.

The cast is put on the literal wherever possible so the predicate still
reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def _is_number(value: Any) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _text_family(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def coerce_pair(column: Column, dtype: T.DataType, value: Any) -> tuple[Column, Column]:
    """Column and literal expressions to compare under the lenient rules; nulls where nothing can match."""
    nothing = F.lit(None).cast("string"), F.lit(None).cast("string")
    if value is None or isinstance(value, (list, dict)) or isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return nothing
    if isinstance(value, str):
        return column, F.lit(value) if _text_family(dtype) else F.lit(value).try_cast(dtype)
    kind, same = ("boolean", T.BooleanType) if isinstance(value, bool) else ("double", _NUMERIC)
    if _text_family(dtype):
        return column.try_cast(kind), F.lit(value)
    return (column, F.lit(value)) if isinstance(dtype, same) else nothing


def lenient_in(column: Column, dtype: T.DataType, values: list[Any]) -> Column:
    """``column IN values``; mixed column/literal types compare as text."""
    values = [v for v in values if v is not None]
    if not values:
        return F.lit(False)
    text_col = _text_family(dtype)
    same_kind = all(isinstance(v, str) for v in values) if text_col else (
        all(_is_number(v) for v in values) if isinstance(dtype, _NUMERIC)
        else all(isinstance(v, bool) for v in values) if isinstance(dtype, T.BooleanType)
        else False)
    if same_kind:
        return column.isin(*values)
    return column.cast("string").isin(*[_as_text(v) for v in values])


def _as_text(value: Any) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and value.is_integer():
        return str(value)
    return str(value)
