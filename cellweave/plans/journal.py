"""Reports over the load journal, the load requests and the stored table.

The journal (``load_journal``) is an append-only log: several status events
per load (``started``, ``staged``, ``attached``, ``failed``), retries, and
repeated lines.  These jobs answer operational questions from it: how long
loads take, what to do after a stop, which staging folders can go, and
whether the journal and the stored table agree.

When events of one load share their latest time, the status that is further
along wins: attached, then staged, then failed, then started.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.operators.current import CELL_KEY, read_latest_cells
from cellweave.sources.tables import read_cell_table, read_parquet_table

STATUS_PRIORITY = {"started": 1, "failed": 2, "staged": 3, "attached": 4}


def status_priority(status: Column) -> Column:
    """Rank of a status among events at the same time; unknown statuses rank lowest."""
    expr = F.lit(0)
    for name, rank in STATUS_PRIORITY.items():
        expr = F.when(status == name, F.lit(rank)).otherwise(expr)
    return expr


def _journal(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "load_journal").dropDuplicates()


def latest_events(journal: DataFrame) -> DataFrame:
    """Per load: its latest event (time, then status priority), whether it was ever attached,
    and its distinct 'started' events."""
    latest = F.max(
        F.struct(
            F.col("event_time").alias("t"),
            status_priority(F.col("status")).alias("p"),
            F.col("status").alias("status"),
            F.col("staging_path").alias("staging_path"),
        )
    )
    return journal.groupBy("load_id").agg(
        latest.alias("_last"),
        F.max((F.col("status") == "attached").cast("int")).alias("_attached"),
        F.count_distinct(F.when(F.col("status") == "started", F.struct(*journal.columns))).alias("attempts"),
    )


def current_cell_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every current cell with the load and the request that wrote it, and since when readers could see it.

    A load counts as attached from its earliest such event.  Loads and requests are joined first: they are few, and one row
    for each load can't multiply cells.
    """
    attached = read_parquet_table(spark, folder, "load_journal").where(F.col("status") == "attached")
    first = attached.groupBy("load_id").agg(F.min(F.struct("event_time", "spec_id")).alias("first"))
    loads = first.select("load_id", F.col("first.event_time").alias("attached_at"), "first.spec_id")
    requests = read_parquet_table(spark, folder, "load_requests").select("spec_id", "source", "requested_at")
    cells = read_latest_cells(read_cell_table(spark, folder)).select(*CELL_KEY, "load_id")
    return cells.join(loads.join(requests, "spec_id", "left"), "load_id", "left").select(
        *CELL_KEY, "load_id", "attached_at", "spec_id", "source", "requested_at"
    )


CURRENT_CELL_LINEAGE_SQL = """
WITH cells AS (
  SELECT rowkey, family, qualifier, load_id FROM cell_store
  QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC, load_id DESC, value DESC) = 1),
attached AS (
  SELECT load_id, event_time AS attached_at, spec_id FROM load_journal WHERE status = 'attached'
  QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY event_time, spec_id) = 1)
SELECT rowkey, family, qualifier, cells.load_id, attached_at, attached.spec_id, source, requested_at
FROM cells LEFT JOIN attached USING (load_id) LEFT JOIN load_requests ON load_requests.spec_id = attached.spec_id
"""


def load_duration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: first start, first attach, whole seconds between them, and failures."""
    j = read_parquet_table(spark, folder, "load_journal")
    agg = j.groupBy("load_id").agg(
        F.min(F.when(F.col("status") == "started", F.col("event_time"))).alias("first_start"),
        F.min(F.when(F.col("status") == "attached", F.col("event_time"))).alias("attached_at"),
        F.count_distinct(F.when(F.col("status") == "failed", F.col("event_time"))).alias("failures"),
        F.min(F.struct("event_time", "mode")).alias("_m"),
        F.min(F.struct("event_time", "table_name")).alias("_t"),
    )
    micros = F.unix_micros("attached_at") - F.unix_micros("first_start")
    return agg.select(
        "load_id",
        F.col("_m.mode").alias("mode"),
        F.col("_t.table_name").alias("table_name"),
        "first_start",
        "attached_at",
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("seconds_to_attach"),
        "failures",
    )


def recovery_plan(journal: DataFrame) -> DataFrame:
    """Per load of a journal: last status and time, attempts, whether it was ever attached,
    the action a restart takes ('none', 'attach' or 'restage') and the folder of its last event.

    A load attached once is never staged again, whatever came later.  Exact
    repeated log lines count once.
    """
    ev = latest_events(journal.dropDuplicates())
    attached = F.col("_attached") == 1
    return ev.select(
        "load_id",
        F.col("_last.status").alias("last_status"),
        F.col("_last.t").alias("last_time"),
        "attempts",
        attached.alias("attached_before"),
        F.when(attached, "none")
        .when(F.col("_last.status") == "staged", "attach")
        .otherwise("restage")
        .alias("action"),
        F.col("_last.staging_path").alias("staging_path"),
    )


def load_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """After a stop: per load, its last status and whether to do nothing, attach or restage."""
    return recovery_plan(read_parquet_table(spark, folder, "load_journal")).drop("staging_path")


def staging_cleanup_list(spark: SparkSession, folder: str) -> DataFrame:
    """Staging folders of loads that failed last and were never attached: safe to remove."""
    ev = latest_events(_journal(spark, folder))
    return ev.where((F.col("_attached") == 0) & (F.col("_last.status") == "failed")).select(
        "load_id", F.col("_last.staging_path").alias("staging_path"), F.col("_last.t").alias("last_time")
    )


def journal_store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per load in the journal or the table: attached?, cells stored, and the verdict."""
    j = read_parquet_table(spark, folder, "load_journal").groupBy("load_id").agg(
        F.max((F.col("status") == "attached").cast("int")).alias("_att")
    )
    c = read_cell_table(spark, folder).groupBy("load_id").agg(F.count(F.lit(1)).alias("cells"))
    both = j.join(c, "load_id", "full_outer")
    attached = F.coalesce(F.col("_att"), F.lit(0)) == 1
    cells = F.coalesce(F.col("cells"), F.lit(0)).cast("long")
    return both.select(
        "load_id",
        attached.alias("attached"),
        cells.alias("cells"),
        F.when(attached & (cells > 0), "ok")
        .when(attached, "missing_cells")
        .when(cells > 0, "unlogged")
        .otherwise("pending")
        .alias("state"),
    )


def request_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per load request: how many loads it started, how many reached the table."""
    requests = read_parquet_table(spark, folder, "load_requests").select("spec_id")
    per_load = read_parquet_table(spark, folder, "load_journal").groupBy("spec_id", "load_id").agg(
        F.max((F.col("status") == "attached").cast("int")).alias("_att")
    )
    per_spec = per_load.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("loads"), F.sum("_att").cast("long").alias("attached_loads")
    )
    joined = requests.join(per_spec, "spec_id", "left")
    loads = F.coalesce(F.col("loads"), F.lit(0)).cast("long")
    attached = F.coalesce(F.col("attached_loads"), F.lit(0)).cast("long")
    return joined.select(
        "spec_id",
        loads.alias("loads"),
        attached.alias("attached_loads"),
        F.when(loads == 0, "never_run").when(attached > 0, "attached").otherwise("not_attached").alias("status"),
    )


def covered_days(journal: DataFrame) -> DataFrame:
    """Increment values of attached day loads (mode 'incr' on field 'dt'), as exact text."""
    attached = journal.where(F.col("status") == "attached").select("load_id").distinct()
    return (
        journal.where((F.col("mode") == "incr") & (F.col("incr_field") == "dt") & F.col("incr_value").isNotNull())
        .join(attached, "load_id", "left_semi")
        .select(F.col("incr_value").alias("day_text"))
        .distinct()
    )


def missing_increment_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of the source that no attached day load covers, with their row counts."""
    days = (
        read_parquet_table(spark, folder, "share_history")
        .where(F.col("dt").isNotNull())
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    covered = covered_days(read_parquet_table(spark, folder, "load_journal"))
    return days.join(covered, F.col("dt").cast("string") == F.col("day_text"), "left_anti").select("dt", "rows")


def late_rows_after_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Per attached day load: the day's source rows, and how many landed after it was attached.

    Those rows are missing from the target until the day is loaded again.
    Day loads are journal loads with mode 'incr' on field 'dt'; the attach time
    is the load's first 'attached' event.  Days compare as exact text.  The
    day loads are one row per load; after a size check they are broadcast to
    the source scan, so counting is one pass with partial aggregation per load
    and no shuffle of the source rows.
    """
    journal = read_parquet_table(spark, folder, "load_journal")
    loads = (
        journal.where((F.col("mode") == "incr") & (F.col("incr_field") == "dt"))
        .groupBy("load_id")
        .agg(
            F.min(F.when(F.col("status") == "attached", F.col("event_time"))).alias("attached_at"),
            F.max("incr_value").alias("day_text"),
        )
        .where(F.col("attached_at").isNotNull())
    )
    share = read_parquet_table(spark, folder, "share_history").where(F.col("dt").isNotNull())
    rows = share.select(F.col("dt").cast("string").alias("day_text"), "insert_time")
    hits = rows.join(loads, "day_text").groupBy("load_id").agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.sum((F.col("insert_time") > F.col("attached_at")).cast("long")).alias("landed_after_attach"),
    )
    return loads.join(hits, "load_id", "left").select(
        "load_id",
        F.col("day_text").alias("dt_text"),
        "attached_at",
        F.coalesce("day_rows", F.lit(0)).cast("long").alias("day_rows"),
        F.coalesce("landed_after_attach", F.lit(0)).cast("long").alias("landed_after_attach"),
    )


# DuckDB SQL stating what each report returns, used by the tests.

_LATEST_EVENTS = """
WITH j AS (SELECT DISTINCT * FROM load_journal),
r AS (SELECT *, CASE status WHEN 'attached' THEN 4 WHEN 'staged' THEN 3 WHEN 'failed' THEN 2
                            WHEN 'started' THEN 1 ELSE 0 END AS p FROM j),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY event_time DESC, p DESC,
                                                     status DESC, staging_path DESC) AS rn FROM r) WHERE rn = 1),
agg AS (SELECT load_id, bool_or(status = 'attached') AS attached_before,
               count(*) FILTER (WHERE status = 'started') AS attempts FROM j GROUP BY load_id)
"""

LOAD_RESTART_RECOVERY_SQL = _LATEST_EVENTS + """
SELECT l.load_id, l.status AS last_status, l.event_time AS last_time, a.attempts, a.attached_before,
       CASE WHEN a.attached_before THEN 'none' WHEN l.status = 'staged' THEN 'attach' ELSE 'restage' END AS action
FROM last l JOIN agg a USING (load_id)
"""

STAGING_CLEANUP_LIST_SQL = _LATEST_EVENTS + """
SELECT l.load_id, l.staging_path, l.event_time AS last_time
FROM last l JOIN agg a USING (load_id)
WHERE NOT a.attached_before AND l.status = 'failed'
"""

LOAD_DURATION_REPORT_SQL = """
SELECT load_id,
       arg_min(mode, (event_time, mode)) AS mode,
       arg_min(table_name, (event_time, table_name)) AS table_name,
       min(event_time) FILTER (WHERE status = 'started') AS first_start,
       min(event_time) FILTER (WHERE status = 'attached') AS attached_at,
       floor((epoch_us(min(event_time) FILTER (WHERE status = 'attached'))
              - epoch_us(min(event_time) FILTER (WHERE status = 'started'))) / 1000000)::BIGINT
         AS seconds_to_attach,
       count(DISTINCT event_time) FILTER (WHERE status = 'failed') AS failures
FROM load_journal GROUP BY load_id
"""

JOURNAL_STORE_RECONCILIATION_SQL = """
WITH j AS (SELECT load_id, bool_or(status = 'attached') AS attached FROM load_journal GROUP BY load_id),
c AS (SELECT load_id, count(*) AS cells FROM cell_store GROUP BY load_id)
SELECT coalesce(j.load_id, c.load_id) AS load_id, coalesce(j.attached, false) AS attached,
       coalesce(c.cells, 0) AS cells,
       CASE WHEN coalesce(j.attached, false) AND coalesce(c.cells, 0) > 0 THEN 'ok'
            WHEN coalesce(j.attached, false) THEN 'missing_cells'
            WHEN coalesce(c.cells, 0) > 0 THEN 'unlogged' ELSE 'pending' END AS state
FROM j FULL OUTER JOIN c ON j.load_id = c.load_id
"""

REQUEST_LOAD_STATUS_SQL = """
WITH per_load AS (SELECT spec_id, load_id, bool_or(status = 'attached') AS att
                  FROM load_journal GROUP BY spec_id, load_id),
per_spec AS (SELECT spec_id, count(*) AS loads, count(*) FILTER (WHERE att) AS attached_loads
             FROM per_load GROUP BY spec_id)
SELECT r.spec_id, coalesce(p.loads, 0) AS loads, coalesce(p.attached_loads, 0) AS attached_loads,
       CASE WHEN coalesce(p.loads, 0) = 0 THEN 'never_run'
            WHEN coalesce(p.attached_loads, 0) > 0 THEN 'attached' ELSE 'not_attached' END AS status
FROM load_requests r LEFT JOIN per_spec p USING (spec_id)
"""

MISSING_INCREMENT_DAYS_SQL = """
WITH covered AS (
  SELECT DISTINCT incr_value FROM load_journal
  WHERE mode = 'incr' AND incr_field = 'dt'
    AND load_id IN (SELECT load_id FROM load_journal WHERE status = 'attached'))
SELECT dt, count(*) AS rows FROM share_history
WHERE dt IS NOT NULL AND CAST(dt AS VARCHAR) NOT IN (SELECT incr_value FROM covered WHERE incr_value IS NOT NULL)
GROUP BY dt
"""

LATE_ROWS_AFTER_ATTACH_SQL = """
WITH loads AS (
  SELECT load_id, min(event_time) FILTER (WHERE status = 'attached') AS attached_at, max(incr_value) AS day_text
  FROM load_journal WHERE mode = 'incr' AND incr_field = 'dt' GROUP BY load_id)
SELECT l.load_id, l.day_text AS dt_text, l.attached_at,
       count(s.dt) AS day_rows,
       count(s.dt) FILTER (WHERE s.insert_time > l.attached_at) AS landed_after_attach
FROM loads l LEFT JOIN share_history s ON CAST(s.dt AS VARCHAR) = l.day_text
WHERE l.attached_at IS NOT NULL
GROUP BY l.load_id, l.day_text, l.attached_at
"""
