"""Plain-Python renderings of values and cells, used as brute-force expectations."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math


def java_double(x: float) -> str:
    """Shortest round-trip text of a double, scientific below 1e-3 and from 1e7 up."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    r = repr(x)
    if 1e-3 <= abs(x) < 1e7:
        if "e" in r:
            r = format(decimal.Decimal(r), "f")
        return r if "." in r else r + ".0"
    sign = "-" if x < 0 else ""
    digits, exp = f"{abs(x):e}".split("e")
    m = decimal.Decimal(repr(abs(x)))
    t = m.as_tuple()
    ds = "".join(map(str, t.digits)).rstrip("0") or "0"
    e = len(t.digits) + t.exponent - 1
    frac = ds[1:] or "0"
    return f"{sign}{ds[0]}.{frac}E{e}"


def utc_text(v: dt.datetime) -> str:
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    s = v.strftime("%Y-%m-%d %H:%M:%S")
    if v.microsecond:
        s += "." + f"{v.microsecond:06d}".rstrip("0")
    return s


def _json_value(v):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return json.dumps(java_double(v))
        return java_double(v)
    if v is None:
        return "null"
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _json_value(x) for k, x in v.items()) + "}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_json_value(x) for x in v) + "]"
    return json.dumps(v, ensure_ascii=False)


def value_text(v, kind: str):
    """Text of value ``v`` whose source type is ``kind`` (a DuckDB type name)."""
    if v is None:
        return None
    if kind == "BOOLEAN":
        return "true" if v else "false"
    if kind == "DOUBLE":
        return java_double(v)
    if kind.startswith("DECIMAL"):
        scale = int(kind.split(",")[1].rstrip(")"))
        return f"{decimal.Decimal(v):.{scale}f}"
    if kind.startswith("TIMESTAMP"):
        return utc_text(v)
    if kind == "BLOB":
        return bytes(v).hex().upper()
    if kind.endswith("[]") or kind.startswith("STRUCT"):
        return _json_value(v)
    return str(v)
