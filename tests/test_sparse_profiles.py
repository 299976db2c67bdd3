"""Sparse profile jobs checked against DuckDB SQL."""

from __future__ import annotations

import pytest

from cellweave.plans import sparse_profiles as SP
from tests.oracle import assert_same

CASES = [
    (SP.sparse_profile_upsert, SP.SPARSE_PROFILE_UPSERT_SQL),
    (SP.sparse_profiles_wide, SP.SPARSE_PROFILES_WIDE_SQL),
    (SP.bad_rowkey_quarantine, SP.BAD_ROWKEY_QUARANTINE_SQL),
    (SP.sparse_hex_load, SP.SPARSE_HEX_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_bad_keys_fail_when_asked(spark, odd_dir):
    with pytest.raises(ValueError):
        SP.bad_rowkey_quarantine(spark, odd_dir, on_bad_key="error")
