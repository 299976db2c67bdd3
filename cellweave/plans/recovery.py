"""Resuming loads after a stop, from the load journal.

For every load in the journal the recovery plan says what a restart does:

* ``none``: the load was attached at some point; it is never written again;
* ``attach``: its last event is ``staged``, so its files are complete; they are
  attached as they are, without writing them again;
* ``restage``: it never reached ``staged`` (or failed after); it is loaded
  again into a new attempt folder and attached.

Running the recovery twice changes nothing the second time: every load is
then attached, and attached loads are skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellweave.plans.journal import recovery_plan
from cellweave.plans.loads import run_load
from cellweave.sinks.journal import log_event, read_journal
from cellweave.sinks.table import attach_files, create_target_table, is_attached
from cellweave.spec import LoadSpec

SourceOf = Callable[[int], "tuple[LoadSpec, DataFrame | None]"]


def recover_loads(spark: SparkSession, journal: str, source_of: SourceOf) -> DataFrame:
    """Bring every journalled load to ``attached``; return the plan that was carried out.

    ``source_of(load_id)`` gives the spec (with its ``load_id``) and the rows of
    a load that must be staged again.  The plan has one row per load, so it is
    read on the Spark driver to run the steps one after another.
    """
    plan = recovery_plan(read_journal(spark, journal))
    steps = plan.orderBy("load_id").collect()
    for step in steps:
        if step["action"] == "none":
            continue
        spec, rows = source_of(int(step["load_id"]))
        qualified = create_target_table(spark, spec.base_dir, spec.namespace, spec.table)
        if step["action"] == "attach":
            if not is_attached(spark, qualified, spec.load_id):
                attach_files(spark, qualified, spec.load_id, step["staging_path"])
            log_event(spark, journal, spec, "attached", step["staging_path"])
        else:
            run_load(spark, spec, rows, journal=journal)
    return spark.createDataFrame(steps, plan.schema)
