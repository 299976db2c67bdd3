"""Load requests: validation order and the batch runner's behaviour."""

from __future__ import annotations

import re

import pytest
from cellweave.spec import LoadSpec


@pytest.mark.parametrize("writable", [True, False])
def test_events_logged_at_once_share_a_write(spark, tmp_path, writable):
    """While one write is under way, waiting events gather and are stored together; a failed write fails each of them."""
    import time
    from concurrent.futures import ThreadPoolExecutor

    from cellweave.sinks import journal

    (tmp_path / "file").write_text("not a folder")
    folder = str(tmp_path / ("journal" if writable else "file/journal"))
    specs = [LoadSpec("t", "ns", "cells", "id", load_id=n, ts=n) for n in range(6)]
    with ThreadPoolExecutor(len(specs)) as pool:
        with journal._writing:
            logged = [pool.submit(journal.log_event, spark, folder, spec, "started", "there") for spec in specs]
            end = time.time() + 30
            while len(journal._waiting.get(folder, [])) < len(specs) and time.time() < end:
                time.sleep(0.01)
        errors = [one.exception() for one in logged]
    if writable:
        assert errors == [None] * len(specs)
        assert sorted(r["load_id"] for r in journal.read_journal(spark, folder).collect()) == list(range(6))
        assert len(list((tmp_path / "journal").glob("*.parquet"))) == 1
    else:
        assert all(errors)


def test_rows_are_in_key_order_before_they_become_cells(spark):
    from cellweave.plans.loads import load_plan

    rows = spark.range(50).selectExpr("id % 7 AS k", "id AS v")
    ordered, _ = load_plan(rows, LoadSpec("t", "ns", "cells", "k", ts=1, num_files=1))
    plan = ordered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Sort [") < plan.index("Generate inline") < plan.rindex("Sort [")
    cells = [(bytes(r["rowkey"]), r["qualifier"]) for r in ordered.collect()]
    assert len(cells) == 150 and cells == sorted(cells)
