"""Runs of repeated words against a plain search of every stretch."""

import hashlib
import random

import numpy as np
import pytest

from churnscope.llm import periodic_runs


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_runs(words, min_words=6, min_repeats=4):
    """Every maximal stretch of each period, kept where that period is its smallest."""
    n, found = len(words), {}
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, min_repeats * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_a_plain_search(letters):
    draw = random.Random(letters)
    for _ in range(150):
        words = [draw.randrange(letters) for _ in range(draw.randrange(120))]
        for _ in range(draw.randrange(3)):
            unit = [draw.randrange(letters) for _ in range(draw.randrange(1, 14))]
            at = draw.randrange(len(words) + 1)
            words[at:at] = (unit * 9)[:draw.randrange(1, 9 * len(unit))]
        got = periodic_runs.find_runs(np.array(words, dtype=np.int64))
        assert [(s, p, length) for s, length, p in got.tolist()] == plain_runs(words)


def test_squared_differences_are_exact():
    draw = np.random.default_rng(1)
    for n in (1, 2, 8, 64):
        blocks, windows = (draw.integers(0, 1000, (5, k)).astype(np.uint64) for k in (n, 2 * n))
        plain = [[int(((b.astype(int) - w[s:s + n].astype(int)) ** 2).sum()) for s in range(n)] for b, w in zip(blocks, windows)]
        assert periodic_runs.squared_differences(blocks, windows).tolist() == plain


def test_long_texts_of_one_word_take_little_work():
    assert periodic_runs.find_runs(np.zeros(300_000, dtype=np.int64)).tolist() == [[0, 300_000, 1]]


def test_documents_with_odd_rows(spark):
    stuck = "so it goes " * 5
    rows = [(1, None, "a"), (2, "", "b"), (3, "start " + stuck + "end", "c"), (3, "start " + stuck + "end", "c"), (None, "x " * 7, None), (4, "é é " * 6, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.with_periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted(((r.doc_id or 0, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()))
    assert got == [(0, [(0, 7, 1)], "x"), (1, [], ""), (2, [], ""), (3, [(1, 15, 3)], "start so it goes end"),
                   (3, [(1, 15, 3)], "start so it goes end"), (4, [(0, 6, 1)], "é é")]
    assert periodic_runs.with_periodic_runs(docs.limit(0)).count() == 0


def test_digests_name_the_strongest_run(spark):
    text = "a b " * 4 + "c " * 9 + "d e f " * 5
    docs = spark.createDataFrame([(1, text.strip()), (2, "none")], "doc_id long, text string")
    one, two = periodic_runs.run_digests(periodic_runs.with_periodic_runs(docs)).orderBy("doc_id").collect()
    assert tuple(one) == (1, 3, 8, 9, 1, 9000, sha256_hex("0,8,2\n8,9,1\n17,15,3\n"), sha256_hex("a b c d e f"))
    assert tuple(two) == (2, 0, None, None, None, None, sha256_hex(""), sha256_hex("none"))
