"""Loads split their input into key ranges whose cells a task can sort in memory."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from cellweave.plans import exports, migration
from cellweave.plans.loads import run_load
from cellweave.spec import LoadSpec


def _rows(spark):
    """About 40 MB of made-up text that hardly compresses, in one day."""
    text = F.concat(*[F.sha2(F.concat("share_id", F.lit(f"/{i}")), 512) for i in range(8)])
    return spark.range(40_000).select(F.col("id").alias("share_id"), F.lit(20261101).alias("dt"), text.alias("text"))


def _spec(tmp_path, namespace):
    return LoadSpec(source=None, namespace=namespace, table="t", row_key="share_id", ts=1, base_dir=str(tmp_path))


def test_load_splits_a_large_range(spark, tmp_path):
    path = run_load(spark, _spec(tmp_path, "ranges_load"), _rows(spark)).staging_path
    assert len(glob.glob(f"{path}/*.parquet")) > 1


def test_staged_files_split_a_large_range(spark, tmp_path):
    path = exports.stage_sorted_cells(_rows(spark), _spec(tmp_path, "ranges_files"))
    assert len(glob.glob(f"{path}/*.parquet")) > 1


def test_text_export_splits_and_compresses(spark, tmp_path, monkeypatch):
    _rows(spark).write.parquet(str(tmp_path / "share_history.parquet"))
    monkeypatch.setattr(exports, "run_dir", lambda *_: str(tmp_path / "out"))
    assert exports.share_cells_text_export(spark, str(tmp_path)).count() == 160_000
    assert len(glob.glob(f"{tmp_path}/out/*.csv.gz")) > 1


def test_migration_splits_the_largest_table(spark, tmp_path):
    sources = {"small": spark.range(5).withColumnRenamed("id", "share_id"), "large": _rows(spark)}
    migration.migrate_tables(spark, sources, dict.fromkeys(sources, "share_id"), "ranges_move", str(tmp_path))
    assert len(glob.glob(f"{tmp_path}/ranges_move/large/staging/**/*.parquet", recursive=True)) > 1
