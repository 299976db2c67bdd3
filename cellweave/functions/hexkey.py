"""Checks for row keys written as hex text.

A usable hex key is non-NULL, non-empty, of even length and made only of the
digits 0-9, a-f and A-F.  White space is never trimmed, so a padded key is
unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string match: \A and \z, because $ would also match before a final line break.
HEX_DIGITS = r"\A[0-9a-fA-F]*\z"


def hex_key_reason(c: Column) -> Column:
    """Why a hex key cannot become a row key, or NULL when it can.

    The first reason that applies wins: 'null', 'empty', 'odd_length', 'not_hex'.
    """
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.length(c) == 0, F.lit("empty"))
        .when(F.length(c) % 2 == 1, F.lit("odd_length"))
        .when(~c.rlike(HEX_DIGITS), F.lit("not_hex"))
    )


def is_usable_hex(c: Column) -> Column:
    """True exactly when ``c`` spells whole bytes in hex."""
    return c.isNotNull() & (F.length(c) > 0) & (F.length(c) % 2 == 0) & c.rlike(HEX_DIGITS)


def hex_key_bytes(c: Column) -> Column:
    """The bytes a usable hex key spells; NULL for an unusable one."""
    return F.when(is_usable_hex(c), F.unhex(c))
