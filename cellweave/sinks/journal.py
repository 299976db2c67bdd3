"""The load journal: an append-only log of load events in small files.

A load records ``started`` before it writes, ``staged`` once its files are
complete (with their folder), ``attached`` once the table shows them, and
``failed`` with the error if it stops.  The log has the same columns as the
journal the reports read, so a team's own loads can be checked the same way,
and a restart can tell a load whose files are complete (attach them) from one
that must be staged again.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession

from cellweave.spec import LoadSpec

JOURNAL_SCHEMA = (
    "load_id BIGINT, spec_id BIGINT, namespace STRING, table_name STRING, family STRING, mode STRING, "
    "incr_field STRING, incr_value STRING, version_ts BIGINT, staging_path STRING, status STRING, "
    "event_time TIMESTAMP, message STRING"
)


#: Two writes into one folder at once would remove each other's unfinished files.
_writing = threading.Lock()
#: Events of each journal that no write has taken yet.
_waiting: dict[str, list[tuple]] = {}
_listing = threading.Lock()


def log_event(
    spark: SparkSession,
    journal: str,
    spec: LoadSpec,
    status: str,
    staging_path: str,
    message: str | None = None,
    spec_id: int = 0,
) -> None:
    """Append one event of ``spec``'s load to the journal folder; it is stored when this returns.

    Loads that run at once share writes: events that come while another write is under way are stored together
    by the next one.
    """
    row = (
        int(spec.load_id), int(spec_id), spec.namespace, spec.table, spec.family, spec.effective_mode,
        spec.incr_field, spec.incr_value, spec.ts, staging_path, status,
        dt.datetime.now(dt.timezone.utc), message,
    )
    with _listing:
        _waiting.setdefault(journal, []).append(row)
    with _writing:
        with _listing:
            if not any(event is row for event in _waiting.get(journal, [])):
                return
            events = _waiting.pop(journal)
        try:
            spark.createDataFrame(events, JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(journal)
        except BaseException:
            # The other events' loads still wait for the lock, and each tries again.
            with _listing:
                _waiting.setdefault(journal, []).extend(event for event in events if event is not row)
            raise


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    return spark.read.schema(JOURNAL_SCHEMA).parquet(journal)
