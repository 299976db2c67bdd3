"""Value text: how a typed column becomes the text a cell stores.

Every rendering here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.

Rules, by source type:

* strings: unchanged, never trimmed;
* integers and booleans: plain text (``-7``, ``true``);
* doubles: the shortest text that reads back as the same value, in Java's
  layout, scientific below 0.001 and from ten million up (``1.0E7``,
  ``1.0E-4``, ``NaN``); floats as Spark prints them;
* decimals: plain, with every scale digit (``0.0000``);
* dates: ``yyyy-MM-dd``;
* timestamps: the instant in UTC as ``yyyy-MM-dd HH:mm:ss`` plus a fraction
  only when it is not zero, trailing zeros removed.  The text does not depend
  on the session time zone;
* timestamps without time zone: the same layout, as stored;
* binary: upper-case hex;
* arrays, maps and structs: JSON, with null fields written as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def quote_name(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col_of(name: str) -> Column:
    return F.col(quote_name(name))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant, counted in UTC."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, independent of the session zone."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_instant(text: Column) -> Column:
    """The instant that a text names, read as UTC unless it names a zone itself; NULL if it names none."""
    text = F.trim(text)
    return F.coalesce(
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
        F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"),
        text.try_cast("timestamp"),
    )


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fff]`` of an instant in UTC, trailing zeros trimmed."""
    micros = F.unix_micros(ts)
    tod = F.pmod(micros, F.lit(MICROS_PER_DAY))
    secs = (tod / F.lit(1_000_000)).cast("long")
    frac = F.pmod(tod, F.lit(1_000_000))
    frac_text = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", ""))
    )
    text = F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        _two((secs / 3600).cast("long")),
        F.lit(":"),
        _two(F.pmod(secs / 60, F.lit(60)).cast("long")),
        F.lit(":"),
        _two(F.pmod(secs, F.lit(60))),
        frac_text,
    )
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(text)


def _java_style(sci: Column) -> Column:
    """Turn ``%.Ne`` text (``-d.ddde+XX``) into Java's double layout with trailing zeros trimmed.

    Plain digits for magnitudes from 0.001 up to ten million, else ``d.dddEx``.
    """
    parts = F.split(sci, "e")
    mantissa = parts[0]
    exp = parts[1].cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"[-.]", ""), "0+$", "")
    lead = F.substring(digits, 1, 1)
    rest = F.substring(digits, 2, 400)
    frac = F.substring(digits, exp + 2, 400)
    plain_big = F.concat(sign, F.substring(F.rpad(digits, exp + 1, "0"), 1, exp + 1), F.lit("."),
                         F.when(F.length(frac) > 0, frac).otherwise(F.lit("0")))
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    scientific = F.concat(sign, lead, F.lit("."), F.when(F.length(rest) > 0, rest).otherwise(F.lit("0")),
                          F.lit("E"), exp.cast("string"))
    return F.when((exp >= 0) & (exp < 7), plain_big).when((exp < 0) & (exp >= -3), plain_small).otherwise(scientific)


def _shortest_of_long(x: Column) -> Column:
    """For a double whose Java text is long: the first of 15, 16, 17 digits that reads back."""
    java = x.cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(java, r"^-?([0-9.]+)", 1), r"\.", "")
    significant = F.length(F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+$", ""))
    fifteen = F.format_string("%.14e", x)
    sixteen = F.format_string("%.15e", x)
    seventeen = F.format_string("%.16e", x)
    chosen = (
        F.when(fifteen.try_cast("double") == x, fifteen)
        .when(sixteen.try_cast("double") == x, sixteen)
        .when(seventeen.try_cast("double") == x, seventeen)
    )
    return F.when(significant < 16, java).when(chosen.isNotNull(), _java_style(chosen)).otherwise(java)


def double_text(c: Column) -> Column:
    """Shortest text that reads back as the same double, in Java's layout.

    Spark's cast gives Java's ``Double.toString``, which on older JVMs can
    print more digits than needed (``1.9999999999999998E23`` for 2e23).  When
    that text has 16 or more significant digits, 15, 16 and then 17 digits
    are tried and the first that parses back to the same value is used.  That
    rare path sits inside a one-element ``transform`` so that it is evaluated
    only for the values that take it; every other value costs one cast.
    """
    java = c.cast("string")
    return F.when(F.length(java) < 17, java).otherwise(
        F.element_at(F.transform(F.array(c), _shortest_of_long), 1)
    )


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text of one value of type ``dtype``; NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, T.TimestampType):
        return utc_timestamp_text(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c, _JSON_OPTIONS)
    if isinstance(dtype, T.DoubleType):
        return double_text(c)
    return c.cast("string")


def column_text(df: DataFrame, name: str) -> Column:
    """Text of column ``name`` of ``df`` according to its type."""
    return value_text(col_of(name), df.schema[name].dataType)


def render_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Render every (or every listed) column as text, keeping names and row shape.

    Columns not listed pass through unchanged.  NULL stays NULL; turning it
    into an empty value is a later, separate step.
    """
    wanted = set(df.columns if columns is None else columns)
    return df.select(
        [column_text(df, c).alias(c) if c in wanted else col_of(c) for c in df.columns]
    )
