"""Word runs, repeated lines and token alignment against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cellweave.llm import bpe, repeated_lines, token_alignment, word_runs
from tests.oracle import assert_same


def runs_by_trying_all_periods(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        again = [words[n] == words[n + period] for n in range(len(words) - period)]
        at = 0
        for same, stretch in itertools.groupby(again):
            start, at = at, at + len(list(stretch))
            if same and at + period - start >= max(12, 2 * period):
                found.setdefault((start, at + period), period)
    return sorted((start, period, end - start) for (start, end), period in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(11)
    for _ in range(150):
        documents = []
        for _ in range(rng.randrange(1, 6)):
            letters, size = rng.choice([1, 2, 3, 5, 50]), rng.choice([0, 1, 5, 30, 80])
            documents.append([rng.randrange(letters) for _ in range(size)] * rng.choice([1, 1, 2, 3]))
        bounds = np.cumsum([0] + [len(each) for each in documents])
        found = word_runs.find_runs(np.array(sum(documents, []), np.int64), bounds)
        expected = [
            (int(begin) + start, int(begin) + start + length, period)
            for each, begin in zip(documents, bounds)
            for start, period, length in runs_by_trying_all_periods(each)
        ]
        assert list(zip(*(part.tolist() for part in found))) == expected


def test_runs_of_documents(odd_documents, no_documents, spark):
    found = {r["doc_id"]: r for r in word_runs.run_summary(odd_documents).collect()}
    assert found[8][1:6] == (1, 0, 40_000, 1, 40_000_000)
    assert found[8]["collapsed_sha256"] == hashlib.sha256(b"long").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    for number in (4, 5, 6):
        assert found[number][1:] == (0, None, None, None, None, empty, empty)
    assert word_runs.run_summary(no_documents).count() == 0
    lyrics = spark.createDataFrame([(1, "so on \tla li lu la li lu  la li lu la li lu end end")], "doc_id BIGINT, text STRING")
    runs = lyrics.select(word_runs.word_runs(F.col("text")).alias("found")).first()["found"]
    assert [tuple(r) for r in runs["runs"]] == [(1, 12, 3)] and runs["collapsed"] == "so on la li lu end end"


def lines_dropped_one_by_one(rows: list[tuple]) -> dict:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for number, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number)
    gone = {line: max(ids) for line, ids in holders.items() if len(ids) >= 3 and len(line) >= 20}
    return {
        number: [line for line in (text or "").split("\n") if gone.get(key(line), number) == number]
        for number, text in rows
    }


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_repeated_lines_stay_once(spark, batches):
    rng = random.Random(batches)
    pool = [f" Line number {n} of the pool\t" for n in range(25)] + ["short", "", "ÉCLAIR " * 4, "éclair " * 4]
    rows = [
        (n, "\n".join(rng.choice([str.upper, str])(rng.choice(pool)) for _ in range(rng.randrange(9)))) for n in range(60)
    ] + [(60, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = repeated_lines.drop_repeated_lines(docs, batches=batches).collect()
    expected = lines_dropped_one_by_one(rows)
    assert {r["doc_id"]: r["text"] for r in found} == {n: "\n".join(lines) for n, lines in expected.items()}
    texts = dict(rows)
    for row in found:
        n_lines = (texts[row["doc_id"]] or "").count("\n") + 1
        assert (row["n_lines"], row["n_dropped"]) == (n_lines, n_lines - len(expected[row["doc_id"]]))


def test_merged_runs_hold_each_line_once(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS merged_runs_ns")
    index = repeated_lines.LineIndex(spark, "merged_runs_ns", str(tmp_path), buckets=8, fewest=4, fanout=3)
    for number in range(4):
        lines = spark.range(1000).select(F.lit(9 - number).alias("doc"), F.col("id").alias("high"), F.col("id").alias("low"))
        index.add(lines)
    assert [run.count() for run in index.runs()] == [1000, 1000] and [len(level) for level in index.levels] == [1, 1]
    repeated = index.repeated()
    assert repeated.count() == 1000 and repeated.where("last_doc = 9").count() == 1000


def test_repeated_lines_of_odd_rows(odd_documents, no_documents):
    shortened = repeated_lines.drop_repeated_lines(odd_documents.withColumn("n_lines", F.lit("old")))
    assert shortened.columns == [*odd_documents.columns, "n_lines", "n_dropped"]
    assert shortened.count() == odd_documents.count() and shortened.agg(F.sum("n_dropped")).first()[0] == 0
    assert repeated_lines.drop_repeated_lines(no_documents).count() == 0


def test_repeated_lines_match_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same(repeated_lines.documents_without_repeated_lines(spark, folder), folder, repeated_lines.REPEATED_LINES_SQL)


def test_alignment_equals_whole_texts(spark, odd_documents, no_documents):
    letters_path, pieces_path = bpe.tokenizer_file("byte_bpe_50k.json"), bpe.tokenizer_file("piece_bpe_32k.model")
    letters, pieces = bpe.load_tokenizer(letters_path), SentencePieceProcessor(model_file=pieces_path)
    letters.encode_special_tokens = True
    bytes_a, bytes_b = bpe.token_bytes(letters).to_pylist(), token_alignment.piece_bytes(pieces)
    odd = [(20, "中文 \U0001d54f  x<|endoftext|> <s>　y\n\n z "), (21, "  two  spaces "), (22, "naïve café")]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id BIGINT, text STRING"))

    def aligned(text: str) -> tuple[str, list]:
        a, b = letters.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        ends = [list(itertools.accumulate(len(table[i]) for i in ids)) for table, ids in ((bytes_a, a), (bytes_b, b))]
        links, groups, first = [], [], (0, 0)
        for cut in sorted({*ends[0], *ends[1]}):
            i, j = (sum(end < cut for end in side) for side in ends)
            links.append((a[i], b[j]))
            if cut in ends[0] and cut in ends[1]:
                groups.append(",".join(map(str, a[first[0] : i + 1])) + "|" + ",".join(map(str, b[first[1] : j + 1])))
                first = i + 1, j + 1
        return ";".join(groups), links

    texts = [(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] != 8]
    expected = [(number, *(aligned(text) if text else ("", []))) for number, text in texts]
    held = Counter(pair for _, _, links in expected for pair in set(links))
    most = {first: max(n for (a, _), n in held.items() if a == first) for first, _ in held}
    column = token_alignment.aligned_tokens(spark, F.col("text"), letters_path, pieces_path)
    found = docs.where("doc_id IS NULL OR doc_id <> 8").select("doc_id", column.alias("found")).select("doc_id", "found.*")
    for frequent in (1, 50, 1 << 20):  # all, some and no pairs go through the join
        counted = token_alignment.with_pair_counts(found, pieces.get_piece_size(), frequent).collect()
        assert sorted([(r["doc_id"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in counted], key=repr) == sorted(
            [(n, text, len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links)) for n, text, links in expected],
            key=repr,
        )
    assert token_alignment.with_pair_counts(found.limit(0), 1).count() == 0
