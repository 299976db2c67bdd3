"""Mix sources to target weights: whole documents, drawn without overlap, repeated at most as allowed.

1. Every source gets a target in words: total times its weight's share, stopped at a
   multiple of its own size, the excess shared out again (``source_targets``).
2. A hash puts each source's documents in a fixed random order, cut into
   ``BLOCKS`` blocks.  A target is met by whole passes over the source plus the
   leading blocks of one more pass; the last block is cut at the document where
   the target is reached.
3. A splitting tree deals each source's exact number of drawn blocks to the output
   shards: at every node the blocks of all sources are split between two halves by
   multivariate hypergeometric draws, as if all blocks had been shuffled together.
   Each shard then takes its own run of the source's blocks, so no two shards share a
   draw, and is shuffled on its own.

Only built-in functions are used.  Tables with a row per source, or per source and
block, are small whatever the number of documents; documents are never sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellweave.llm.text import word_count
from cellweave.session import run_dir
from cellweave.sources.tables import read_parquet_table

WEIGHTS = (3, 1, 2)
#: Words of the mix as a multiple of all words, and the most a source may be repeated.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0

BLOCK_BITS = 10
BLOCKS = 1 << BLOCK_BITS
PLACE_BITS = 40
#: The mix has two to this power output shards.
SHARD_LEVELS = 4


def _place(docs: DataFrame) -> Column:
    """The document's place in its source's random order; equal rows share one."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 64 - PLACE_BITS)


def _block(place: str = "place") -> Column:
    return F.shiftright(place, PLACE_BITS - BLOCK_BITS)


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` in words, and the document's ``place``."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _place(docs).alias("place"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: ``source, source_size, number, target``.

    Weights repeat over the sources in code point order, NULL last.  A target is
    ``level * weight`` or the source's limit, whichever is smaller.  With sources in the
    order in which they reach their limits, the level is the largest of the levels that
    follow from stopping the first 0, 1, 2, ... of them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(weight)) for weight in WEIGHTS])
    numbered = sources.withColumn("number", F.row_number().over(ordered)).select(
        "*",
        F.element_at(weights, (F.col("number") - 1) % len(WEIGHTS) + 1).alias("weight"),
        (F.col("source_size") * MOST_REPEATS).alias("limit"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy()
    stopped = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * TOTAL_SHARE
    levels = numbered.withColumn("level", (total - stopped) / still_open)
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least(level * F.col("weight"), "limit")).select(
        "source", "source_size", "number", "target"
    )


def source_draws(sizes: DataFrame) -> DataFrame:
    """What the mix takes of each source: ``passes`` over all of it, then documents placed before ``cut``.

    ``filler`` is the place of one more document, the one whose size is nearest to what is
    then still missing, if it brings the source closer to its target.  ``draws`` counts the
    blocks drawn, the cut one included.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes).withColumn("passes", whole)
    targets = targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    same = F.col("t.source").eqNullSafe(F.col("b.source"))

    blocks = sizes.groupBy("source", _block().alias("block")).agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("source").orderBy("block")
    blocks = blocks.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
    last_block = (
        blocks.alias("b")
        .join(targets.alias("t"), same)
        .where((F.col("rest") > F.col("before")) & (F.col("rest") <= F.col("before") + F.col("words")))
        .select("b.source", "block", (F.col("rest") - F.col("before")).alias("missing"))
    )
    near_cut = (
        sizes.withColumn("block", _block())
        .alias("t")
        .join(last_block.alias("b"), same & (F.col("t.block") == F.col("b.block")))
        .select("t.source", "place", "size", "b.block", "missing")
    )
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    fits = F.col("so_far") <= F.col("missing")
    cuts = (
        near_cut.withColumn("so_far", so_far)
        .groupBy("source", "block", "missing")
        .agg(F.max(F.when(fits, F.col("place"))).alias("last"), F.max(F.when(fits, F.col("so_far"))).alias("found"))
        .select(
            "source",
            "block",
            F.coalesce(F.col("last") + 1, F.shiftleft("block", PLACE_BITS - BLOCK_BITS)).alias("cut"),
            (F.col("missing") - F.coalesce("found", F.lit(0))).alias("gap"),
        )
    )
    off = F.abs(F.col("size") - F.col("gap"))
    fillers = (
        sizes.alias("t")
        .join(cuts.alias("b"), same & (F.col("place") >= F.col("cut")) & (off < F.col("gap")))
        .groupBy("t.source")
        .agg(F.min_by("place", F.struct(off, "place")).alias("filler"))
    )
    cuts = cuts.alias("t").join(fillers.alias("b"), same, "left").select("t.*", "filler")
    return (
        targets.alias("t")
        .join(cuts.alias("b"), same, "left")
        .select(
            "t.source", "source_size", "number", "target", "passes",
            F.coalesce("cut", F.lit(0)).alias("cut"), "filler",
            (F.col("passes") * BLOCKS + F.coalesce(F.col("block") + 1, F.lit(0))).alias("draws"),
        )
    )


def _log_factorial(count: Column) -> Column:
    """Natural logarithm of ``count!``, by Stirling's series seven steps up."""
    base = count.cast("double") + 1
    product = base
    for step in range(1, 7):
        product = product * (base + step)
    high = base + 7
    series = 1 / (12 * high) - 1 / (360 * high * high * high)
    return (high - 0.5) * F.log(high) - high + 0.9189385332046727 + series - F.log(product)


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items are marked, when ``marked`` of ``total`` are; ``chance`` is uniform in [0, 1)."""
    mean = marked * drawn / F.greatest(total, F.lit(1))
    spread = F.sqrt(mean * (total - marked) / F.greatest(total, F.lit(1))) * 10 + 2
    least = F.greatest(F.lit(0).cast("bigint"), drawn + marked - total, F.floor(mean - spread))
    most = F.least(marked, drawn, F.ceil(mean + spread))
    ways = (
        _log_factorial(marked) + _log_factorial(total - marked) + _log_factorial(drawn)
        + _log_factorial(total - drawn) - _log_factorial(total)
    )

    def probability(count: Column) -> Column:
        return F.exp(
            ways - _log_factorial(count) - _log_factorial(marked - count)
            - _log_factorial(drawn - count) - _log_factorial(total - marked - drawn + count)
        )

    def step(state: Column, count: Column) -> Column:
        further = F.struct((state["below"] + probability(count)).alias("below"), count.alias("count"))
        return F.when(state["below"] > chance, state).otherwise(further)

    start = F.struct(F.lit(0.0).alias("below"), least.alias("count"))
    return F.aggregate(F.sequence(least, most), start, step, lambda state: state["count"])


def _left_half(level: int) -> Column:
    """How many of each source's draws go to the left half of a node (columns ``shard, counts``)."""

    def deal(state: Column, count: Column) -> Column:
        seed = F.xxhash64(F.lit(level), F.col("shard"), F.size(state["left"]))
        chance = F.shiftrightunsigned(seed, 11) / float(1 << 53)
        part = hypergeometric(state["total"], count, state["room"], chance)
        return F.struct(
            (state["total"] - count).alias("total"),
            (state["room"] - part).alias("room"),
            F.concat(state["left"], F.array(part)).alias("left"),
        )

    everything = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, count: total + count)
    start = F.struct(
        everything.alias("total"),
        F.floor(everything / 2).alias("room"),
        F.array().cast("array<bigint>").alias("left"),
    )
    return F.aggregate("counts", start, deal, lambda state: state["left"])


def shard_quotas(draws: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """``number, ends``: for each source, where each shard's run of its draws ends, in shard order.

    The tree's root holds every source's number of draws.  Each level splits a node's
    draws in two equal halves, source after source, with the draws that are left.
    """
    root = F.transform(F.array_sort(F.collect_list(F.struct("number", "draws"))), lambda source: source["draws"])
    nodes = draws.agg(root.alias("counts")).select(F.lit(0).alias("shard"), "counts")
    for level in range(levels):
        right = F.zip_with("counts", "left", lambda count, part: count - part)
        halves = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("counts")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), right.alias("counts")),
        )
        nodes = nodes.withColumn("left", _left_half(level)).select(F.explode(halves).alias("half")).select("half.*")
    each = nodes.select("shard", F.posexplode("counts").alias("number", "count"))
    ends = F.sum("count").over(Window.partitionBy("number").orderBy("shard"))
    return (
        each.withColumn("end", ends)
        .groupBy((F.col("number") + 1).alias("number"))
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "end"))), lambda s: s["end"]).alias("ends"))
    )


def _times() -> Column:
    """How often the mix takes a document."""
    once_more = (F.col("place") < F.col("cut")) | F.coalesce(F.col("place") == F.col("filler"), F.lit(False))
    return F.col("passes") + F.when(once_more, 1).otherwise(0)


def saved_draws(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and the draws per source, written once to the shared folder and read back."""
    spark = docs.sparkSession
    folder = run_dir(spark, "mix")
    document_sizes(docs).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_draws(sizes).write.parquet(f"{folder}/draws")
    return sizes, spark.read.parquet(f"{folder}/draws")


def deal_draws(placed: DataFrame, draws: DataFrame) -> DataFrame:
    """Add ``shards`` to documents with ``source, place``: the shard that each of their draws is dealt to.

    The splitting tree gives every shard its share of a source's draws; the draws come in blocks in a random
    order, and each shard takes the next ones.  A document that the mix leaves out has no shards.
    Also adds the columns of ``draws``, with the source as ``of_source``.
    """
    folder = run_dir(placed.sparkSession, "mix-plan")
    draws.join(shard_quotas(draws), "number").withColumnRenamed("source", "of_source").write.parquet(folder)
    plan = placed.sparkSession.read.parquet(folder)

    def shard(copy: Column) -> Column:
        draw = (copy - 1) * BLOCKS + _block()
        return F.least(F.size(F.filter("ends", lambda end: end <= draw)), F.size("ends") - 1)

    copies = F.when(_times() > 0, F.sequence(F.lit(1), _times().cast("int"))).otherwise(F.array().cast("array<int>"))
    dealt = placed.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
    return dealt.withColumn("shards", F.transform(copies, shard))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents with their own columns, in shard order and shuffled within each shard.

    A document taken twice gives two rows.  Reruns over the same rows give the same mix.
    """
    _, draws = saved_draws(docs)
    own = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
    dealt = deal_draws(docs.select(own, "source", _place(docs).alias("place")), draws)
    copies = dealt.select("doc", "place", F.posexplode("shards").alias("copy", "shard"))
    return (
        copies.select("doc", "shard", F.xxhash64("place", F.col("copy") + 1).alias("order"))
        .repartitionByRange("shard", "order")
        .sortWithinPartitions("shard", "order")
        .select("doc.*")
    )


def mixed_document_words(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words that the mix takes of it, beside its size and its source's target.

    What a document gives follows from its dealt draws.
    """
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "source", "text")
    return deal_draws(*saved_draws(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards"
    )
