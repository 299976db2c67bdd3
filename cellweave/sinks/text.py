"""Tab-separated text lines, one per cell, for inspection and hand-off.

Values are written exactly: leading and trailing white space is kept, and a
value holding a tab, a quote or a line break is quoted (quotes doubled) so it
reads back unchanged.  An empty value is written as ``""`` and a missing one
as nothing, so the two stay distinct.  Binary columns are written as
upper-case hex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
    "header": "false",
}

_READ_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "header": "false",
    "mode": "FAILFAST",
}


def _as_text_fields(cells: DataFrame) -> DataFrame:
    out = []
    for f in cells.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        out.append(c.alias(f.name))
    return cells.select(out)


def sink_text(cells: DataFrame, path: str, compression: str = "none") -> str:
    """Write cells as tab-separated lines under ``path`` (a new folder); return it.

    The caller decides the order of lines within each file by sorting first.
    """
    _as_text_fields(cells).write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path, compression=compression)
    return path


def read_text_cells(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read lines written by :func:`sink_text` back with ``schema`` (text fields).

    Empty and quoted-empty fields both read back as ``''`` for text columns.
    """
    df = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna("", subset=text_cols)
