"""Load specification: what to read, how to key it and where to put the cells.

A :class:`LoadSpec` is checked in full by :meth:`LoadSpec.validate` before any
data is read or written.  Source, key and increment-field expressions are
trusted SQL; the increment value is data and is only ever used as a typed
literal, never spliced into SQL text.
"""

from __future__ import annotations

import dataclasses
import re

NAME_RULE = re.compile(r"[A-Za-z0-9_]+")

MODES = ("full", "incr", "since")
KEY_KINDS = ("concat", "column", "hex")


@dataclasses.dataclass(frozen=True)
class LoadSpec:
    """One load of a source into a target table of cells.

    * ``source``: a catalog table or view name, or any ``FROM`` item such as a
      parenthesised subquery; ignored when the caller passes a DataFrame.
    * ``namespace``, ``table``: the target's catalog database and table; names
      are limited to letters, digits and ``_``.
    * ``mode``: ``full`` (everything), ``incr`` (``incr_field = incr_value``) or
      ``since`` (``incr_field > incr_value``, a timestamp).
    * ``row_key``: with ``key_kind='concat'`` a comma list of columns, quoted
      literals or SQL expressions joined with no separator; with ``column`` one
      column whose text is the key; with ``hex`` one column of hex text that
      becomes raw key bytes.
    * ``pairs_column``: a list of ``(name, value)`` structs or a map; when set,
      each entry becomes a cell instead of each column.
    * ``family``, ``ts``: the family and version stamped on every cell.
    * ``load_id``: increasing number of this load; a load that is already
      attached is never written again.
    * ``num_files``: number of key ranges (files) to write; ``None`` lets their number
      follow the data.
    * ``range_bytes``: with ``num_files`` unset, one key range is planned for so much input
      (at least ``spark.sql.shuffle.partitions``); adaptive execution merges small ones.
    * ``key_filters``: write Bloom filters on row keys, for targets that are often read by single keys.
    * ``on_null``: ``empty`` stores NULL as an empty value, ``error`` fails.
    * ``on_bad_key``: ``drop`` removes rows whose key is NULL or empty,
      ``error`` fails, ``quarantine`` writes them to a side table and loads the rest.
    * ``base_dir``: root under which staging directories and tables live.
    """

    source: str | None
    namespace: str | None
    table: str | None
    row_key: str | None
    mode: str | None = "full"
    incr_field: str | None = None
    incr_value: str | None = None
    key_kind: str = "concat"
    pairs_column: str | None = None
    family: str = "c"
    ts: int | None = None
    load_id: int = 1
    num_files: int | None = None
    range_bytes: int = 4 << 20
    key_filters: bool = False
    on_null: str = "empty"
    on_bad_key: str = "drop"
    base_dir: str | None = None

    @property
    def effective_mode(self) -> str:
        return "full" if self.mode is None else self.mode

    @property
    def qualified_table(self) -> str:
        return f"{self.namespace}.{self.table}"

    def validate(self, needs_source: bool = True) -> "LoadSpec":
        """Raise ``ValueError`` naming the first rule the spec breaks."""
        if needs_source and not self.source:
            raise ValueError("missing source")
        if not self.namespace:
            raise ValueError("missing namespace")
        if not self.table:
            raise ValueError("missing target table")
        if not self.row_key:
            raise ValueError("missing row key")
        if self.effective_mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        if self.effective_mode == "incr" and (not self.incr_field or not self.incr_value):
            raise ValueError("mode 'incr' needs an increment field and value")
        for what, name in (("namespace", self.namespace), ("table", self.table)):
            if not NAME_RULE.fullmatch(name):
                raise ValueError(f"{what} {name!r} may hold only letters, digits and '_'")
        if self.key_kind not in KEY_KINDS:
            raise ValueError(f"key_kind must be one of {KEY_KINDS}, not {self.key_kind!r}")
        if self.on_null not in ("empty", "error"):
            raise ValueError(f"on_null must be 'empty' or 'error', not {self.on_null!r}")
        if self.on_bad_key not in ("drop", "error", "quarantine"):
            raise ValueError(f"on_bad_key must be 'drop', 'error' or 'quarantine', not {self.on_bad_key!r}")
        if self.num_files is not None and self.num_files < 1:
            raise ValueError("num_files must be positive")
        if self.range_bytes < 1:
            raise ValueError("range_bytes must be positive")
        return self
