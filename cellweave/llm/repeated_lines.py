"""Lines that many documents hold, dropped everywhere but in one document.

An index keeps a 128-bit hash of every line with the number of documents that hold it and
the last of them.  It grows by sorted runs, in levels:

1. A batch of documents is reduced to its distinct lines.  A merge anti-join with each run
   leaves out lines that a run already knows to be in enough documents.
2. The rest becomes a new run.  When a level has ``FANOUT`` runs, they are merged into
   one run of the next level.

Runs are tables bucketed and sorted by hash, so a batch is shuffled to the runs and the runs
stay where they are.  Batches must come in descending order of document id: then the
first document seen with a line is the one that keeps it, and leaving out later ones is exact.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.llm.text import SPACES, lower_ascii
from cellweave.session import run_dir, run_suffix
from cellweave.sources.tables import read_parquet_table

#: Shortest line that counts, in characters without white space at both ends.
SHORTEST = 20
#: Number of documents from which a line counts as repeated.
FEWEST = 3
BATCHES = 4
FANOUT = 3

HASH = ["high", "low"]
RUN_SCHEMA = "high BIGINT, low BIGINT, n_docs BIGINT, last_doc BIGINT"
#: Stands for a missing document id: smaller than all others.
NO_ID = -(1 << 63)


@dataclasses.dataclass
class LineIndex:
    """Levelled runs of line hashes in the catalog database ``database``, with files under ``folder``."""

    spark: SparkSession
    database: str
    folder: str
    buckets: int
    fewest: int = FEWEST
    fanout: int = FANOUT
    levels: list[list[int]] = dataclasses.field(default_factory=lambda: [[]])
    written: int = 0

    def runs(self) -> list[DataFrame]:
        """All current runs: ``high, low, n_docs, last_doc``."""
        return [self.spark.table(self._name(number)) for level in self.levels for number in level]

    def _name(self, number: int) -> str:
        return f"`{self.database}`.`run_{number}`"

    def _path(self, number: int) -> str:
        return f"{self.folder}/run-{number}"

    def _write(self, entries: DataFrame, level: int) -> None:
        table = entries.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", self._path(self.written))
        table.saveAsTable(self._name(self.written))
        self.levels[level].append(self.written)
        self.written += 1

    def _merged(self, numbers: list[int]) -> DataFrame:
        """One entry for each hash of these runs.

        The runs are read as plain files: over a union of bucketed tables Spark may leave out the
        exchange that brings equal hashes together.
        """
        entries = self.spark.read.schema(RUN_SCHEMA).parquet(*map(self._path, numbers)).groupBy(*HASH)
        return entries.agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines ``doc, high, low``; its documents come before all earlier ones in order."""
        new = lines.groupBy(*HASH).agg(F.count_distinct("doc").alias("n_docs"), F.max("doc").alias("last_doc"))
        for run in self.runs():
            new = new.join(run.where(F.col("n_docs") >= self.fewest).hint("merge"), HASH, "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            if len(self.levels) == level + 1:
                self.levels.append([])
            self._write(merged, level + 1)
            self.levels[level] = []
            level += 1

    def repeated(self) -> DataFrame:
        """``high, low, last_doc`` of all lines that enough documents hold."""
        return self._merged(sum(self.levels, [])).where(F.col("n_docs") >= self.fewest).drop("n_docs")


def line_hashes(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc, content, line, high, low`` of every line that is long enough; ``content`` tells texts of one id apart.

    Lines are compared without white space at both ends and with A-Z in lower case.
    """
    lines = docs.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
        F.xxhash64("text").alias("content"),
        F.posexplode(F.split(lower_ascii(F.col("text")), "\n")).alias("line", "key"),
    ).withColumn("key", F.btrim("key", F.lit(SPACES)))
    return lines.where(F.char_length("key") >= shortest).select(
        "doc", "content", "line", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")
    )


def _without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines of these numbers."""

    @F.arrow_udf("string")
    def shortened(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, numbers in batches:
            kept = []
            for content, gone in zip(texts, numbers):
                lines = content.as_py().split("\n") if gone.is_valid else []
                for number in gone.as_py() or []:
                    lines[number] = None
                kept.append("\n".join(line for line in lines if line is not None))
            yield pa.array(kept, pa.string())

    return shortened(text, dropped)


def drop_repeated_lines(
    docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, batches: int = BATCHES
) -> DataFrame:
    """The documents with ``text`` shortened, and with ``n_lines`` before and ``n_dropped``.

    A line of at least ``shortest`` characters in at least ``fewest`` documents stays only in
    the document with the largest id.  Rows with the same id are one document; rows without
    an id are together one that comes before all others.  A NULL text becomes an empty one:
    one empty line.  Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeated-lines")
    steps = [number / batches for number in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("doc_id", steps)).first()[0] or []
    batch = sum((F.when(F.col("doc") <= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    line_hashes(docs, shortest).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    schema = "doc BIGINT, content BIGINT, line INT, high BIGINT, low BIGINT, batch INT"
    lines = spark.read.schema(schema).parquet(f"{folder}/lines")

    database = f"repeated_lines_{run_suffix()}"
    spark.sql(f"CREATE DATABASE `{database}`")
    index = LineIndex(spark, database, folder, int(spark.conf.get("spark.sql.shuffle.partitions")), fewest)
    for number in range(len(cuts) + 1):
        index.add(lines.where(F.col("batch") == number).select("doc", *HASH))

    elsewhere = lines.join(index.repeated(), HASH).where("doc <> last_doc")
    dropped = elsewhere.groupBy("doc", "content").agg(F.collect_set("line").alias("dropped"))
    own = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("own")
    keyed = docs.select(own, F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("content"))
    found = keyed.join(dropped, ["doc", "content"], "left")
    text = F.coalesce("own.text", F.lit(""))
    shortened = _without_lines(F.when(F.col("dropped").isNotNull(), text), F.col("dropped"))
    columns = [
        F.when(F.col("dropped").isNull(), text).otherwise(F.col("shortened")).alias("text") if name == "text"
        else F.col(f"own.`{name}`")
        for name in docs.columns if name not in ("n_lines", "n_dropped")
    ]
    return found.withColumn("shortened", shortened).select(
        *columns,
        (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"))) + 1).cast("bigint").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("bigint").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after lines of three or more documents are dropped: lines, dropped lines, digest of the rest."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, number, line,
         translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
               generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS number FROM documents)),
repeated AS (
  SELECT key, max(doc_id) AS last_doc FROM lines WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
  SELECT lines.*, last_doc IS NOT NULL AND doc_id <> last_doc AS gone FROM lines LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
