"""Fingerprints: the next document, edits, and phrases that do not depend on their place."""

import hashlib
import random

import numpy as np
import pytest

from churnscope.llm import fingerprint
from churnscope.llm.frames import read_documents


def words(draw, count):
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(count))


def test_equal_parts_share_names():
    """The likeness of two texts follows the share they have in common, wherever it stands."""
    draw = random.Random(1)
    for _ in range(20):
        same, one, other = words(draw, 900), words(draw, 100), words(draw, 100)
        a, b = fingerprint.fingerprint(one + same), fingerprint.fingerprint(same + other)
        assert fingerprint.likeness(a, b) > 0.55
        assert fingerprint.likeness(a, fingerprint.fingerprint(words(draw, 1000))) < 0.15


def test_parsing_is_local():
    draw = np.random.default_rng(2)
    row = draw.integers(0, 1 << 60, 5000).astype(np.uint64)
    names = fingerprint.parse(row)
    for shift in range(1, 40):
        assert np.isin(names[60:], fingerprint.parse(row[shift:])).all()
    assert 2 <= len(row) / len(names) <= 8


@pytest.mark.parametrize("range_rows", [20_000, 30])
def test_each_document_meets_the_next(spark, sf_small, monkeypatch, range_rows):
    monkeypatch.setattr(fingerprint, "RANGE_ROWS", range_rows)
    docs = read_documents(spark, sf_small)
    texts = {r.doc_id: r.text for r in docs.collect()}
    order = sorted(texts, reverse=True)
    expected = {}
    for i, doc_id in enumerate(order):
        text, following = texts[doc_id], texts[order[(i + 1) % len(order)]]
        half = len(text) // 2
        expected[doc_id] = hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    found = fingerprint.with_fingerprints(spark, docs).toPandas()
    assert dict(zip(found.doc_id, found.edited_sha256)) == expected
    assert found.near_edited.mean() > found.near_next.mean() + 0.2


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (2, "", 2), (None, "a" * 100_000, 3), (3, "é", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, range int")
    found = fingerprint.with_fingerprints(spark, docs).collect()
    assert len(found) == 5 and len({r.fingerprint for r in found if r.n_chars == 0}) == 1
    assert fingerprint.with_fingerprints(spark, docs.limit(0)).count() == 0
