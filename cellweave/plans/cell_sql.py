"""DuckDB SQL that states what a cell conversion returns, used by the tests as expected results.

The builders here produce plain SQL text over tables registered under their
own names: the text of each value by source type, the row key, and one cell
per column (NULL values kept as empty values), in text or stored byte form.
"""

from __future__ import annotations

def java_double_sql(x: str) -> str:
    """DuckDB expression giving the double ``x`` the text a cell stores: the shortest
    round-trip digits in Java's layout (plain from 0.001 up to ten million, else ``d.dddEx``)."""
    a = f"CAST(abs({x}) AS VARCHAR)"
    sci_e = f"split_part({a}, 'e', 1)"
    big_digits = f"rtrim(split_part({a}, '.', 1) || split_part({a}, '.', 2), '0')"
    small_frac = f"split_part({a}, '.', 2)"
    small_digits = f"rtrim(ltrim({small_frac}, '0'), '0')"

    def layout(digits: str, exp: str) -> str:
        return (f"left({digits}, 1) || '.' || CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END"
                f" || 'E' || CAST({exp} AS VARCHAR)")

    scientific = f"""CASE
      WHEN contains({a}, 'e') THEN
        CASE WHEN contains({sci_e}, '.') THEN {sci_e} ELSE {sci_e} || '.0' END
        || 'E' || CAST(CAST(split_part({a}, 'e', 2) AS INTEGER) AS VARCHAR)
      WHEN abs({x}) >= 1 THEN {layout(big_digits, f"length(split_part({a}, '.', 1)) - 1")}
      ELSE {layout(small_digits, f"-(length({small_frac}) - length(ltrim({small_frac}, '0')) + 1)")}
    END"""
    return f"""(CASE
      WHEN {x} IS NULL THEN NULL
      WHEN isnan({x}) THEN 'NaN'
      WHEN isinf({x}) THEN CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END
      WHEN {x} = 0 THEN CASE WHEN signbit({x}) THEN '-0.0' ELSE '0.0' END
      WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN
        CASE WHEN contains(CAST({x} AS VARCHAR), '.') THEN CAST({x} AS VARCHAR) ELSE CAST({x} AS VARCHAR) || '.0' END
      ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || {scientific}
    END)"""


def utc_text_sql(t: str) -> str:
    """DuckDB expression: a TIMESTAMPTZ as UTC ``yyyy-MM-dd HH:mm:ss`` plus a trimmed fraction."""
    frac = f"(epoch_us({t}) % 1000000 + 1000000) % 1000000"
    return (f"(CASE WHEN {t} IS NULL THEN NULL ELSE strftime(timezone('UTC', {t}), '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN {frac} = 0 THEN '' ELSE '.' || rtrim(lpad(CAST({frac} AS VARCHAR), 6, '0'), '0') END END)")



def ntz_text_sql(t: str) -> str:
    """DuckDB expression: a TIMESTAMP (no zone) as ``yyyy-MM-dd HH:mm:ss`` plus a trimmed fraction."""
    frac = f"(epoch_us({t}) % 1000000 + 1000000) % 1000000"
    return (f"(CASE WHEN {t} IS NULL THEN NULL ELSE strftime({t}, '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN {frac} = 0 THEN '' ELSE '.' || rtrim(lpad(CAST({frac} AS VARCHAR), 6, '0'), '0') END END)")


def text_sql(column: str, kind: str) -> str:
    """DuckDB expression for the stored text of ``column`` of source type ``kind``."""
    if kind == "string":
        return column
    if kind == "double":
        return java_double_sql(column)
    if kind == "timestamp":
        return utc_text_sql(column)
    if kind == "timestamp_ntz":
        return ntz_text_sql(column)
    if kind == "boolean":
        return f"(CASE WHEN {column} THEN 'true' WHEN NOT {column} THEN 'false' END)"
    if kind == "binary":
        return f"hex({column})"
    if kind == "json":
        return f"CAST(to_json({column}) AS VARCHAR)"
    return f"CAST({column} AS VARCHAR)"


SHARE_COLUMNS = [
    ("share_id", "bigint"), ("user_id", "bigint"), ("name", "string"), ("channel", "string"), ("dt", "int"),
    ("insert_time", "timestamp"), ("amount", "decimal"), ("score", "double"), ("is_valid", "boolean"),
    ("payload", "binary"), ("tags", "json"), ("geo", "json"),
]
ORDERS_COLUMNS = [
    ("o_orderkey", "bigint"), ("o_custkey", "bigint"), ("o_orderstatus", "string"), ("o_totalprice", "double"),
    ("o_orderdate", "timestamp_ntz"), ("o_orderpriority", "string"),
]
CUSTOMER_COLUMNS = [
    ("c_custkey", "bigint"), ("c_name", "string"), ("c_nationkey", "int"), ("c_acctbal", "double"),
    ("c_mktsegment", "string"),
]
LINEITEM_COLUMNS = [
    ("l_orderkey", "bigint"), ("l_partkey", "bigint"), ("l_suppkey", "bigint"), ("l_linenumber", "int"),
    ("l_quantity", "double"), ("l_extendedprice", "double"), ("l_discount", "double"), ("l_tax", "double"),
    ("l_returnflag", "string"), ("l_linestatus", "string"), ("l_shipdate", "timestamp_ntz"),
]
EVENTS_COLUMNS = [
    ("event_id", "bigint"), ("ts", "timestamp_ntz"), ("user_id", "bigint"), ("event_type", "string"),
    ("value", "double"), ("props", "string"),
]
PART_COLUMNS = [
    ("p_partkey", "bigint"), ("p_name", "string"), ("p_brand", "string"), ("p_type", "string"),
    ("p_size", "int"), ("p_retailprice", "double"),
]
REGION_COLUMNS = [("r_regionkey", "int"), ("r_name", "string")]
NATION_COLUMNS = [("n_nationkey", "int"), ("n_name", "string"), ("n_regionkey", "int")]
SUPPLIER_COLUMNS = [("s_suppkey", "bigint"), ("s_name", "string"), ("s_nationkey", "int"), ("s_acctbal", "double")]
DOCUMENTS_COLUMNS = [
    ("doc_id", "bigint"), ("text", "string"), ("lang", "string"), ("source", "string"), ("n_chars", "bigint"),
]


def cells_sql(
    relation: str,
    columns: list[tuple[str, str]],
    key: str,
    key_cell: bool = True,
    where: str = "TRUE",
    ts: str = "1700000000000",
    family: str = "c",
    load_id: int | None = None,
) -> str:
    """Cells of ``relation``: one per listed column (and the key cell), keyed by the SQL ``key``.

    Rows whose key is NULL or empty give no cells.  With ``load_id`` the cells
    come in stored form (key and value as UTF-8 bytes, plus the load id).
    """
    values = [f"{text_sql('src.' + c, t)} AS \"{c}\"" for c, t in columns]
    if key_cell:
        values.append(f"{key} AS \"rowkey\"")
    names = ", ".join(f'"{c}"' for c, _ in columns) + (', "rowkey"' if key_cell else "")
    inner = (
        f"SELECT {key} AS k, {ts}::BIGINT AS cell_ts, " + ", ".join(values)
        + f" FROM {relation} AS src WHERE ({where})"
    )
    body = (
        f"SELECT k, '{family}' AS family, qualifier, cell_ts AS ts, coalesce(value, '') AS value "
        f"FROM ({inner}) UNPIVOT INCLUDE NULLS (value FOR qualifier IN ({names})) "
        f"WHERE k IS NOT NULL AND k <> ''"
    )
    if load_id is None:
        return f"SELECT k AS rowkey, family, qualifier, ts, value FROM ({body})"
    return (f"SELECT encode(k) AS rowkey, family, qualifier, ts, encode(value) AS value, "
            f"{int(load_id)}::BIGINT AS load_id FROM ({body})")


def newest_per_cell_sql(cells: str) -> str:
    """The newest cell per key and qualifier of text cells: greatest ts, then greatest value bytes."""
    return (
        "SELECT rowkey, family, qualifier, ts, value FROM ("
        "SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier "
        f"ORDER BY ts DESC, encode(value) DESC) AS rn FROM ({cells})) WHERE rn = 1"
    )
