"""Near copies: documents linked by the Jaccard similarity of their word shingles, and their groups.

1. Every document keeps a bottom-k sketch: the k smallest values of one hash function
   over its distinct shingles.  Documents with the same set form one class, so a text
   with many copies goes on as a single member.
2. Inverted lists hold the classes that retain a value, or a run of neighbouring values.
   A class is paired with two leading members of each of its lists, not with every
   member: pairs grow with the lists' total length, not with its square.
3. The bottom-k sketch of two sets' union estimates their similarity; pairs well below
   the threshold go.
4. The full sets of the remaining pairs are compared exactly, and linked classes are joined.
5. Classes that had any close pair are searched once more through many more lists, for
   links between different groups.
6. These searches join most groups cheaply but can miss links, so a last one covers every
   other pair.  Each class is listed under its rarest shingles, so many that two sets which reach
   the threshold must share a list; members of a list from different groups are paired, unless
   bits that tell how often each part of the hashes occurs prove that the two sets differ too much.

Words are compared by 64-bit hashes after lower-casing A-Z.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellweave.llm.text import mix, slices, span_hashes, text_bytes, word_count, word_spans
from cellweave.session import run_dir
from cellweave.sources.tables import read_parquet_table

SKETCH_SIZE = 64
#: Inverted lists of a document: its smallest values, and runs of neighbours as (length, step).
FIRST_LISTS = (8, ((8, 6), (16, 6)))
#: The lists of the second search, among classes that already have a close pair.
MORE_LISTS = (0, ((16, 1), (20, 1), (28, 1)))
#: Standard deviations by which an estimate may fall short of the threshold.
MARGIN = 8

#: One text in so many is read to find common shingles; those in at least ``COMMON_FROM`` of these texts count.
SAMPLE_RATE = 32
COMMON_FROM = 3
#: Common shingles are remembered in a table of this many bytes, whatever the input's size.
COMMON_TABLE = 1 << 22

#: 64-bit words of the parity bits of a set.
ODD_WORDS = [f"odd_{number}" for number in range(4)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each document's distinct shingle hashes in ascending order, as positive 63-bit numbers."""
    data, bounds = text_bytes(texts)
    for first, last in slices(bounds):
        part = LOWER[data[bounds[first] : bounds[last]]]
        edges = bounds[first : last + 1] - bounds[first]
        starts, ends, _ = word_spans(part, edges)
        words = span_hashes(part, starts, ends)
        shingles = words
        for step in range(1, width):
            shingles = mix(shingles[:-1] * np.uint64(3) + words[step:]) if len(shingles) > 1 else shingles[:0]
        places = np.searchsorted(starts, edges)
        for begin, end in zip(places[:-1].tolist(), places[1:].tolist()):
            if end - begin >= width:
                found = shingles[begin : end - width + 1]
            elif end > begin:  # too short for a shingle: the whole text is one
                whole = np.uint64(end - begin)
                for word in words[begin:end]:
                    whole = mix(np.array([whole], np.uint64) * np.uint64(5) + word)[0]
                found = np.array([whole], np.uint64)
            else:
                found = shingles[:0]
            yield np.unique(found >> np.uint64(1)).astype(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.int64)]))


SKETCH = "struct<n_shingles: bigint, class: bigint, sketch: array<bigint>>"


def shingle_sketch(text: Column, width: int, size: int = SKETCH_SIZE) -> Column:
    """A text's number of distinct shingles, a hash of the whole set, and the set's smallest ``size`` values."""

    @F.arrow_udf(SKETCH)
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, classes, smallest = [], [], []
            for found in _shingle_sets(texts, width):
                counts.append(len(found))
                classes.append(_set_class(found))
                smallest.append(found[:size])
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(classes, pa.int64()), _lists(smallest)],
                ["n_shingles", "class", "sketch"],
            )

    return sketched.asNondeterministic()(text)


def _set_class(found: np.ndarray) -> int:
    """A hash of a whole set that doesn't depend on order."""
    return int(mix(found.view(np.uint64) * np.uint64(7) + np.uint64(1)).sum().view(np.int64))


def _full_set(text: Column, width: int) -> Column:
    """A text's whole shingle set with the class it belongs to."""

    @F.arrow_udf("struct<class: bigint, shingles: array<bigint>>")
    def full(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = list(_shingle_sets(texts, width))
            classes = pa.array([_set_class(each) for each in found], pa.int64())
            yield pa.StructArray.from_arrays([classes, _lists(found)], ["class", "shingles"])

    return full.asNondeterministic()(text)


def _list_keys(singles: int, runs: tuple[tuple[int, int], ...]) -> Column:
    """The inverted lists of a sketch: its smallest values, and runs of neighbouring values.

    A list of one value reaches every document with a common passage; a run is shared
    mostly by close copies, so its few members are worth comparing.
    """
    lists = [F.transform(F.slice("sketch", 1, singles), lambda value: F.xxhash64(value))]
    for length, step in runs:
        begins = F.when(
            F.size("sketch") >= length, F.sequence(F.lit(1), F.size("sketch") - length + 1, F.lit(step))
        ).otherwise(F.array().cast("array<int>"))
        lists.append(F.transform(begins, lambda begin: F.xxhash64(F.slice("sketch", begin, length))))
    return F.array_distinct(F.concat(*lists))


def candidate_pairs(classes: DataFrame, threshold: float, lists: tuple = FIRST_LISTS) -> DataFrame:
    """Pairs ``a, b`` of classes with different labels, one of which leads a list that both are in.

    Each list is led by the two members that come first and last in an order of its own, so
    close copies meet under many leaders.  Pairs whose sizes rule out the threshold are left out.
    """
    postings = classes.select("class", "label", "n_shingles", F.explode(_list_keys(*lists)).alias("list"))
    member = F.struct(F.xxhash64("list", "class"), "class", "label", "n_shingles")
    leaders = (
        postings.groupBy("list")
        .agg(F.min(member).alias("first"), F.max(member).alias("last"))
        .where("first.class <> last.class")
        .select("list", F.explode(F.array("first", "last")).alias("leader"))
    )
    sizes = F.col("m.n_shingles"), F.col("leader.n_shingles")
    near_in_size = F.least(*sizes) >= threshold * F.greatest(*sizes)
    apart = (F.col("m.label") != F.col("leader.label")) & near_in_size
    return (
        postings.alias("m")
        .join(leaders.alias("l"), (F.col("m.list") == F.col("l.list")) & apart)
        .select(F.least("m.class", "leader.class").alias("a"), F.greatest("m.class", "leader.class").alias("b"))
        .distinct()
    )


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """How common shingles are, as the logarithm of a count in a sample, by the last bits of their hash.

    The table only orders shingles.  One that is missing from the sample, or shares its place
    with another, makes lists longer but loses no pair.
    """
    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_RATE)) == 0).distinct()
    shingles = sample.select(F.explode(_full_set(F.col("text"), width)["shingles"]).alias("shingle"))
    counts = shingles.groupBy("shingle").count().where(F.col("count") >= COMMON_FROM)
    place = F.col("shingle").bitwiseAND(F.lit(COMMON_TABLE - 1)).cast("int").alias("place")
    found = counts.groupBy(place).agg(F.floor(F.log2(F.max("count"))).cast("int").alias("level")).toArrow()
    table = np.zeros(COMMON_TABLE, np.uint8)
    table[found["place"].to_numpy()] = found["level"].to_numpy()
    return table


def _parities(found: np.ndarray) -> np.ndarray:
    """For each value of the last hash bits, whether an odd number of shingles has it, packed into words."""
    counts = np.bincount(found & (64 * len(ODD_WORDS) - 1), minlength=64 * len(ODD_WORDS))
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def too_different(percent: int, one: str, other: str) -> Column:
    """True only if two sets cannot reach the threshold.

    Every parity that differs takes a shingle of its own that just one of the sets has.  Sets of sizes that
    add up to S reach ``percent`` if at most S * (100 - percent) / (100 + percent) shingles are in just one.
    """
    words = [F.bit_count(F.col(f"{one}.{word}").bitwiseXOR(F.col(f"{other}.{word}"))) for word in ODD_WORDS]
    sizes = F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles")
    return sum(words[1:], words[0]) * (100 + percent) > sizes * (100 - percent)


def rare_shingles(text: Column, width: int, percent: int, common: np.ndarray) -> Column:
    """A text's class, parity bits and rarest shingles: ``rare``, of which the first ``n_short`` do for a smaller set.

    With shingles in one order for all sets, two sets that share ``least`` shingles have one in
    common among the first ``size - least + 1`` of each.  At the threshold a set shares ``percent``
    of its shingles with any other, and more with one at least as large as itself.
    """

    @F.arrow_udf(f"struct<class: bigint, n_short: int, rare: array<bigint>, {', '.join(f'{w}: bigint' for w in ODD_WORDS)}>")
    def rarest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            classes, short, rare, odd = [], [], [], [np.zeros((0, len(ODD_WORDS)), np.int64)]
            for found in _shingle_sets(texts, width):
                size = len(found)
                odd.append(_parities(found)[None])
                in_order = found[np.argsort(common[found & (COMMON_TABLE - 1)], kind="stable")]
                classes.append(_set_class(found))
                short.append(size + 1 + -2 * percent * size // (100 + percent))
                rare.append(in_order[: size + 1 + -percent * size // 100])
            yield pa.StructArray.from_arrays(
                [pa.array(classes, pa.int64()), pa.array(short, pa.int32()), _lists(rare), *map(pa.array, np.vstack(odd).T)],
                ["class", "n_short", "rare", *ODD_WORDS],
            )

    return rarest.asNondeterministic()(text)


def remaining_pairs(docs: DataFrame, labelled: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """All pairs ``a, b`` of classes with different labels that can reach the threshold.

    ``labelled`` has ``class, label, n_shingles``.  Lists within one group are left out
    before any pairs are made.  Adaptive execution splits long lists over several tasks.
    """
    rare = rare_shingles(F.col("text"), width, percent, common_shingles(docs, width))
    by_class = (
        docs.select(rare.alias("found"))
        .select("found.*")
        .groupBy("class")
        .agg(F.first(F.struct("n_short", "rare", *ODD_WORDS)).alias("found"))
        .join(labelled, "class")
    )
    postings = by_class.select(
        "class", "label", "n_shingles", *[f"found.{word}" for word in ODD_WORDS], "found.n_short", F.posexplode("found.rare").alias("place", "shingle")
    ).select("shingle", "class", "label", "n_shingles", *ODD_WORDS, (F.col("place") < F.col("n_short")).alias("short"))
    same_list = Window.partitionBy("shingle")
    across = postings.withColumn("several", F.min("label").over(same_list) < F.max("label").over(same_list))
    across.where("several").drop("several").write.parquet(folder)
    shared = docs.sparkSession.read.parquet(folder)
    sizes = F.col("s.n_shingles"), F.col("l.n_shingles")
    in_order = (sizes[0] < sizes[1]) | ((sizes[0] == sizes[1]) & (F.col("s.class") < F.col("l.class")))
    near_in_size = 100 * sizes[0] >= percent * sizes[1]
    apart = F.col("s.label") != F.col("l.label")
    possible = ~too_different(percent, "s", "l")
    return (
        shared.where("short")
        .alias("s")
        .join(shared.alias("l"), (F.col("s.shingle") == F.col("l.shingle")) & apart & in_order & near_in_size & possible)
        .select(F.least("s.class", "l.class").alias("a"), F.greatest("s.class", "l.class").alias("b"))
        .distinct()
    )


def estimated_pairs(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose union sketch does not rule out the threshold."""
    sketches = classes.select("class", "sketch")
    both = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect("union", F.array_intersect("sketch_a", "sketch_b")))
    least = threshold - MARGIN * math.sqrt(threshold * (1 - threshold) / SKETCH_SIZE)
    return both.withColumn("union", union).where(shared >= least * F.size("union")).select("a", "b")


def exact_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold: 100 * shared >= percent * united."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    united = F.size("set_a") + F.size("set_b") - shared
    return both.where(100 * shared >= percent * united).select("a", "b").distinct()


def group_labels(links: DataFrame, folder: str) -> DataFrame:
    """``class, label`` of every linked class; classes have one label if links connect them.

    Each round replaces every class by the smallest neighbour of its smallest neighbour and
    keeps only links between different replacements, so large groups shrink to a few classes at
    once.  Rounds are written under ``folder``.
    """
    spark = links.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = saved(links.toDF("x", "y"), "edges-0")
    rounds: list[DataFrame] = []
    while not rounds or not edges.isEmpty():
        number = len(rounds)
        ends = edges.union(edges.select("y", "x")).toDF("class", "neighbour")
        lower = saved(
            ends.groupBy("class").agg(F.least("class", F.min("neighbour")).alias("lower")), f"lower-{number}"
        )
        parents = lower.join(lower.toDF("lower", "label"), "lower").select("class", "label")
        rounds.append(saved(parents, f"parents-{number}"))
        of_x, of_y = rounds[-1].toDF("x", "label_x"), rounds[-1].toDF("y", "label_y")
        left = edges.join(of_x, "x").join(of_y, "y").where("label_x <> label_y")
        left = left.select(F.least("label_x", "label_y").alias("x"), F.greatest("label_x", "label_y").alias("y"))
        edges = saved(left.distinct(), f"edges-{number + 1}")
    labels = rounds[0]
    for later in rounds[1:]:
        labels = labels.join(later.toDF("label", "next"), "label", "left").select(
            "class", F.coalesce("next", "label").alias("label")
        )
    return labels


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id among all documents that links connect.

    ``class`` and ``label`` tell apart sets and groups whose ids repeat.

    Documents without words are linked with nothing; those with fewer words than a shingle
    have their whole sequence as the only one.  NULL ids are never the smallest.  Stages
    are written to the shared folder, so a lost executor costs one stage at most.
    """
    spark, folder, threshold = docs.sparkSession, run_dir(docs.sparkSession, "near-copies"), percent / 100

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketch = shingle_sketch(F.col("text"), width).alias("sketch")
    sketches = saved(docs.select("doc_id", sketch).select("doc_id", "sketch.*"), "sketches")
    classes = saved(
        sketches.where("n_shingles > 0")
        .groupBy("class")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "classes",
    )
    alone = classes.withColumn("label", F.col("class"))
    pairs = saved(estimated_pairs(candidate_pairs(alone, threshold), classes, threshold), "pairs")
    close = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    close = saved(classes.join(close, "class"), "close")

    def full_sets(of: DataFrame) -> DataFrame:
        wanted = of.select("first_id", F.col("class").alias("wanted"))
        texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")))
        sets = texts.select("wanted", _full_set(F.col("text"), width).alias("full"))
        return sets.where("wanted = full.class").select("full.*")

    sets = saved(full_sets(close), "sets")
    links = saved(exact_links(pairs, sets, percent), "links")
    labels = group_labels(links, f"{folder}/first")
    labelled = close.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))
    more = candidate_pairs(labelled, threshold, MORE_LISTS)
    new_pairs = saved(estimated_pairs(more, close, threshold), "more-pairs")
    more_links = saved(exact_links(new_pairs, sets, percent), "more-links")
    links = links.union(more_links)
    labels = group_labels(links, f"{folder}/second")

    labelled = classes.select("class", "n_shingles").join(labels, "class", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "class"))
    rest = remaining_pairs(docs, labelled, width, percent, f"{folder}/shared-lists")
    rest = saved(estimated_pairs(rest, classes, threshold), "last-pairs")
    in_rest = rest.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    new_sets = saved(full_sets(classes.join(in_rest, "class").join(close, "class", "left_anti")), "last-sets")
    last_links = saved(exact_links(rest, sets.union(new_sets), percent), "last-links")
    labels = group_labels(links.union(last_links), f"{folder}/last")

    groups = classes.select("class", "first_id").join(labels, "class", "left").withColumn(
        "label", F.coalesce("label", "class")
    )
    smallest = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    by_class = groups.join(smallest, "label").select("class", "label", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.join(by_class, "class", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), "class", "label"
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, with the smallest id (NULL last), and all documents without words.

    Ids may repeat: a row is found by its id and its shingle set together.
    """
    groups = near_copy_groups(docs, width, percent).where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "class")).alias("first")
    kept = groups.groupBy("label").agg(first).select(F.col("first.doc_id").alias("kept_id"), "first.class")
    own = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
    wordless = word_count(F.col("text")) == 0
    rows = docs.where(~wordless).select(own, shingle_sketch(F.col("text"), width, 1)["class"].alias("class"))
    rows = rows.join(kept, "class").where(F.col("doc.doc_id").eqNullSafe(F.col("kept_id")))
    same_row = Window.partitionBy("class").orderBy("doc.text")
    one = rows.withColumn("row", F.row_number().over(same_row)).where("row = 1").select("doc.*")
    return one.union(docs.where(wordless))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 percent alike."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    groups = near_copy_groups(docs, width=3, percent=85).drop("class", "label")
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
