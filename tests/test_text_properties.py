"""Property checks of value text against plain Python renderings."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellweave.functions.text import utc_date, utc_timestamp_text, value_text
from cellweave.operators.current import utc_timestamp_from_text
from tests.brute import utc_text

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
MICROS = st.integers(min_value=-30_000_000_000_000_000, max_value=200_000_000_000_000_000)


@settings(max_examples=5, deadline=None)
@given(st.lists(MICROS, min_size=1, max_size=200))
def test_timestamp_text_and_parse_back(spark, micros):
    df = spark.createDataFrame([(m,) for m in micros], "m BIGINT").select(F.timestamp_micros("m").alias("t"), "m")
    out = df.select(
        "m",
        utc_timestamp_text(F.col("t")).alias("text"),
        utc_date(F.col("t")).alias("day"),
        F.unix_micros(utc_timestamp_from_text(utc_timestamp_text(F.col("t")))).alias("back"),
    ).collect()
    for r in out:
        instant = EPOCH + dt.timedelta(microseconds=r["m"])
        assert r["text"] == utc_text(instant)
        assert r["day"] == instant.date()
        assert r["back"] == r["m"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=-10**13, max_value=10**13, places=4, allow_nan=False), min_size=1, max_size=100))
def test_decimal_text_keeps_every_scale_digit(spark, values):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(v,) for v in values], "d DECIMAL(18,4)")
    got = [r[0] for r in df.select(value_text(F.col("d"), T.DecimalType(18, 4))).collect()]
    # Decimals carry no sign on zero.
    assert got == [f"{decimal.Decimal(v) + 0:.4f}" if v != 0 else "0.0000" for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True, width=64), min_size=1, max_size=300))
def test_double_text_reads_back_and_is_short(spark, values):
    from tests.brute import java_double

    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    for r in df.select("x", value_text(F.col("x"), df.schema["x"].dataType).alias("t")).collect():
        x, t = r["x"], r["t"]
        if x != x:
            assert t == "NaN"
            continue
        assert float(t.replace("Infinity", "inf")) == x
        # Never longer than the shortest round-trip text.
        assert len(t) <= len(java_double(x)) or x == 0
