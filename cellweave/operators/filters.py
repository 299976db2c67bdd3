"""Increment filters: keep one increment of a source before it is loaded.

Both filters compare the column with a literal of the column's own type, so
Catalyst pushes them into the Parquet scan (``PushedFilters``) and prunes
partitions when the field is a partition column.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellweave.functions.text import quote_name, utc_instant

#: A date or timestamp value names a whole day at least: '2026' alone is not one.
_DAY = re.compile(r"\s*\d{4}-\d{2}-\d{2}")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _field_type(rows: DataFrame, field: str) -> T.DataType:
    return rows.select(F.expr(field)).schema.fields[0].dataType


def filter_incr_equals(rows: DataFrame, field: str, value: str) -> DataFrame:
    """Keep rows where ``field = value``; the value is text converted to the field's type.

    NULL never matches.  An empty field or value, or a value that cannot be
    converted to the field's type, raises ``ValueError`` before any data is read.
    """
    if field is None or field == "" or value is None or value == "":
        raise ValueError("an increment needs a field and a value")
    field_expr = F.expr(quote_name(field)) if field in rows.columns else F.expr(field)
    ftype = _field_type(rows, quote_name(field) if field in rows.columns else field)
    literal = _typed_literal(rows, value, ftype)
    return rows.where(field_expr == literal)


def _typed_literal(rows: DataFrame, value: str, ftype: T.DataType) -> Column:
    """The increment value as a literal of ``ftype``, checked on the Spark driver."""
    if isinstance(ftype, T.StringType):
        return F.lit(value)
    if isinstance(ftype, T.TimestampType | T.TimestampNTZType | T.DateType) and not _DAY.match(value):
        raise ValueError(f"increment value {value!r} does not start with a day as yyyy-MM-dd")
    if isinstance(ftype, T.TimestampType):
        micros = rows.sparkSession.range(1).select(F.unix_micros(utc_instant(F.lit(value)))).first()[0]
        if micros is None:
            raise ValueError(f"increment value {value!r} is not a timestamp")
        return F.timestamp_micros(F.lit(micros))
    probe = rows.sparkSession.range(1).select(F.lit(value).try_cast(ftype).alias("v")).first()
    if probe is None or probe["v"] is None:
        raise ValueError(f"increment value {value!r} cannot be converted to {ftype.simpleString()}")
    return F.lit(probe["v"]).cast(ftype)


def filter_incr_since(
    rows: DataFrame, field: str = "insert_time", cutoff: dt.datetime | dt.date | str | None = None
) -> DataFrame:
    """Keep rows whose ``field`` is strictly after ``cutoff``; NULL and exactly-at are excluded.

    ``cutoff`` defaults to the start of today in UTC.  Text, dates and naive
    ``datetime`` values, in the column or as the cutoff, are read as UTC whatever the
    session's zone.  A text column is converted to a timestamp first, so
    rows later on the cutoff day are not lost to a date comparison.
    """
    ftype = rows.schema[field].dataType if field in rows.columns else _field_type(rows, field)
    column = F.col(quote_name(field)) if field in rows.columns else F.expr(field)
    if cutoff is None:
        cutoff = dt.datetime.now(dt.timezone.utc).date()
    bound = _instant_literal(cutoff, ftype)
    if isinstance(ftype, T.StringType):
        column = utc_instant(column)
    return rows.where(column > bound)


def _instant_literal(cutoff, ftype: T.DataType) -> Column:
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    if isinstance(cutoff, dt.datetime):
        if cutoff.tzinfo is not None:
            cutoff = cutoff.astimezone(dt.timezone.utc)
        if isinstance(ftype, T.DateType):
            # A date is its first instant: after the cutoff means on a later day.
            return F.lit(cutoff.date())
        if isinstance(ftype, T.TimestampNTZType):
            return F.lit(cutoff.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
        if cutoff.tzinfo is None:
            cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
        micros = (cutoff - _EPOCH) // dt.timedelta(microseconds=1)
        return F.timestamp_micros(F.lit(micros))
    if isinstance(cutoff, dt.date):
        if isinstance(ftype, T.DateType):
            return F.lit(cutoff)
        return _instant_literal(dt.datetime(cutoff.year, cutoff.month, cutoff.day), ftype)
    raise ValueError(f"unsupported cutoff {cutoff!r}")
