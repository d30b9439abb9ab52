"""Coercion of source columns to their declared types.

Each declared column is turned into a pair of expressions: the typed value,
and a flag that is true when the source held a real value that cannot be
represented in the declared type. Text sources (CSV) and typed sources
(Parquet) go through the same rules, so a file is typed identically whatever
its format. Missing-value tokens in text count as NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold import schemas as K
from marketfold.functions.text import MISSING_VALUE_TOKENS

_INT_RANGE = {K.INT: (-(2**31), 2**31 - 1), K.SMALLINT: (-(2**15), 2**15 - 1)}
#: Plain decimal notation. A cast to double also takes forms like 12f or 0x10p0.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_MONEY_LIMIT = 10**8  # decimal(10,2): at most eight digits before the point

BAD_PREFIX = "__bad__"
MISSING_PREFIX = "__missing__"


@dataclass(frozen=True)
class TypedColumn:
    value: Column
    present: Column
    violation: Column


def _source_value(df: DataFrame, name: str) -> tuple[Column, Column, T.DataType]:
    dtype = df.schema[name].dataType
    raw = F.col(name)
    if isinstance(dtype, T.StringType):
        present = raw.isNotNull() & ~raw.isin(*MISSING_VALUE_TOKENS)
        return F.when(present, raw), present, dtype
    return raw, raw.isNotNull(), dtype


def _as_double(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        raw = F.when(raw.rlike(_NUMBER), raw)
    return raw.try_cast("double")


def _as_whole_number(raw: Column, dtype: T.DataType, kind: str) -> tuple[Column, Column]:
    lo, hi = _INT_RANGE[kind]
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        ok = raw.between(lo, hi)
        return F.when(ok, raw.cast(K.SPARK_TYPES[kind])), ok
    d = _as_double(raw, dtype)
    ok = d.isNotNull() & ~F.isnan(d) & (d == F.floor(d)) & d.between(lo, hi)
    return F.when(ok, d.cast(K.SPARK_TYPES[kind])), ok


def type_column(df: DataFrame, name: str, kind: str) -> TypedColumn:
    """Typed value and violation flag for source column ``name``."""
    raw, present, dtype = _source_value(df, name)
    if kind == K.STRING:
        value, ok = raw.cast("string"), F.lit(True)
    elif kind == K.CHAR2:
        s = raw.cast("string")
        ok = F.length(F.rtrim(s)) <= 2
        value = F.when(ok, F.rpad(s, 2, " "))
    elif kind in (K.INT, K.SMALLINT):
        value, ok = _as_whole_number(raw, dtype, kind)
    elif kind == K.DOUBLE:
        d = _as_double(raw, dtype)
        ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
        value = F.when(ok, d)
    elif kind == K.MONEY:
        cents = raw.try_cast("decimal(38,2)")  # rounds once, half away from zero
        ok = cents.isNotNull() & (F.abs(cents) < _MONEY_LIMIT)
        value = F.when(ok, cents.cast(T.DecimalType(10, 2)))
    elif kind == K.TIMESTAMP:
        value = raw.try_cast("timestamp_ntz")
        ok = value.isNotNull()
    elif kind == K.DATE:
        if isinstance(dtype, T.DateType):
            value = raw
        else:
            value = F.coalesce(raw.try_cast("timestamp_ntz").cast("date"), raw.try_cast("date"))
        ok = value.isNotNull()
    else:
        raise ValueError(f"unknown declared type {kind}")
    violation = present & ~F.coalesce(ok, F.lit(False))
    return TypedColumn(value, present, violation)


def typed_with_flags(df: DataFrame, spec: K.TableSchema) -> DataFrame:
    """Typed columns in spec order, plus a violation flag and a missing
    flag per column (``__bad__<col>`` and ``__missing__<col>``)."""
    cols, flags = [], []
    for c in spec.columns:
        tc = type_column(df, c.name, c.kind)
        cols.append(tc.value.alias(c.name))
        flags.append(tc.violation.alias(BAD_PREFIX + c.name))
        flags.append((~tc.present).alias(MISSING_PREFIX + c.name))
    return df.select(*cols, *flags)


def typed(df: DataFrame, spec: K.TableSchema) -> DataFrame:
    """The source typed as its spec declares, without checks."""
    return df.select(*[type_column(df, c.name, c.kind).value.alias(c.name) for c in spec.columns])
