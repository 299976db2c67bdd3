"""Loads of changes only: the whole source is compared with the target, and only what differs is written.

A source without a reliable increment column can only be read whole.  Storing it whole every time would
fill the target with equal versions; here a run over unchanged data writes no cell.

Source rows and stored rows meet in one range exchange on the row key.  They become cells after it, are compared
there, and the changed cells are written from the same key ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.text import col_of
from cellweave.operators.cells import STORED_SCHEMA, cells_null_as_empty, cells_stamp, cells_unpivot
from cellweave.operators.current import read_latest_cells
from cellweave.operators.keys import ROWKEY, filter_valid_rowkey
from cellweave.operators.ordering import neighbours_as_records
from cellweave.plans.loads import LoadResult, key_rows, run_cell_load
from cellweave.spec import LoadSpec

#: Columns beside those of the source: how new a row is; version and cells of a stored row.
AT, HELD, HELD_CELLS = "_at", "_held", "_held_cells"


def cells_by_newest_row(rows: DataFrame, spec: LoadSpec, newest: str) -> DataFrame:
    """The cells of a source in which several rows may share a key, still as rows, for :func:`load_changes`.

    Of rows that share a key the one with the greatest ``newest`` counts; NULL is the oldest.  If several rows
    are equally new, each column takes its greatest text in byte order, NULL counting as empty.
    """
    keyed = filter_valid_rowkey(key_rows(rows, spec))
    columns = [col_of(name) for name in keyed.columns if name != ROWKEY]
    return keyed.select(F.col(ROWKEY).cast("binary").alias(ROWKEY), *columns, col_of(newest).alias(AT))


def changed_cells(source: DataFrame, stored: DataFrame, spec: LoadSpec) -> DataFrame:
    """The cells of ``source`` that ``stored`` lacks or whose current value there is another, in key ranges."""
    lists = F.struct("qualifier", F.col("value").cast("array<string>").alias("value")).alias(HELD_CELLS)
    held = neighbours_as_records(stored).select(ROWKEY, F.struct("family", "ts", "load_id").alias(HELD), lists)
    together = source.unionByName(held, allowMissingColumns=True)
    ranged = together.repartitionByRange(*([spec.num_files] if spec.num_files else []), ROWKEY)
    # Two lists take less room in the exchange than one list of pairs.
    paired = ranged.withColumn(HELD_CELLS, F.arrays_zip(f"{HELD_CELLS}.qualifier", f"{HELD_CELLS}.value"))
    cells = cells_null_as_empty(cells_unpivot(paired, carry=(AT, HELD), ready=HELD_CELLS)).select(
        ROWKEY, F.coalesce(f"{HELD}.family", F.lit(spec.family)).alias("family"), "qualifier",
        f"{HELD}.ts", f"{HELD}.load_id", "value", AT,
    )
    # Cells of the source have no version yet, so any stored one is newer.
    wanted = F.max(F.when(F.col("load_id").isNull(), F.struct(AT, "value"))).alias("wanted")
    current = read_latest_cells(cells, also=(wanted,))
    differs = F.col("load_id").isNull() | (F.col("value") != F.col("wanted.value"))
    changed = current.where(F.col("wanted").isNotNull() & differs).select(ROWKEY, "qualifier", "wanted.value")
    return cells_stamp(changed, spec.family, spec.ts)


def load_changes(spark: SparkSession, source: DataFrame, spec: LoadSpec) -> LoadResult:
    """Attach the cells that differ from the target's current state as a new load; earlier loads stay as they are.

    ``source`` comes from :func:`cells_by_newest_row`.  A target that doesn't exist yet takes all its cells.
    """
    if spark.catalog.tableExists(spec.qualified_table):
        stored = spark.table(spec.qualified_table).where(F.col("load_id") < F.lit(int(spec.load_id)))
    else:
        stored = spark.createDataFrame([], STORED_SCHEMA)
    return run_cell_load(spark, changed_cells(source, stored, spec), spec, ranged=True)
