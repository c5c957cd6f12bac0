"""Toxicity scores on held-out documents, and pairs of terms that only count together. All texts are made up for the test."""

import itertools
import os
import random

import numpy as np

from churnscope.llm import toxicity


def test_held_out_documents_are_told_apart(spark, data_dir):
    """About one toxic document in eight holds no toxic word at all, so no more can be found."""
    folder = os.path.join(data_dir, "sf0.1")
    found = toxicity.document_toxicity(spark, folder)
    rows = found.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert len(toxic) > 100 and sum(toxic) / len(toxic) > 0.8
    assert sum(clean) / len(clean) < 0.01


def test_pairs_count_beyond_single_terms():
    """Either term alone is harmless, both together are toxic."""
    draw = np.random.default_rng(2)
    x = (draw.random((4000, 6)) < 0.5).astype(np.float32)
    constant, weights, factors = toxicity.fit_machine(x, x[:, 0] * x[:, 1])
    odds = toxicity.margins(x, constant, weights, factors)
    assert ((odds > 0) == (x[:, 0] * x[:, 1] > 0)).mean() > 0.99
    assert factors[0] @ factors[1] > 1


def test_margins_sum_over_all_pairs():
    draw = np.random.default_rng(3)
    x, w, v = (draw.random((9, 5)) < 0.5).astype(float), draw.normal(size=5), draw.normal(size=(5, 3))
    slow = [0.5 + row @ w + sum(row[i] * row[j] * (v[i] @ v[j]) for i, j in itertools.combinations(range(5), 2)) for row in x]
    assert np.allclose(toxicity.margins(x, 0.5, w, v), slow)


def test_odd_rows(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(60)]
    texts = [" ".join(draw.choices(words, k=30)) + (" Grumblefish!" if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [
        (None, None, None), (900, "", "x"), (901, "grumblefishes " * 50_000, "x"), (0, texts[0], "x")], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, None), (5000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(spark, docs, labels)
    found = toxicity.with_toxicity(docs, model)
    assert found.columns == docs.columns and found.count() == 404
    scores = {r.doc_id: r.toxicity for r in found.collect()}
    assert all((scores[i] > 0.7) == (i % 4 == 0) for i in range(400)) and scores[901] > 0.7 and scores[900] == scores[None] < 0.5
    assert toxicity.with_toxicity(docs.limit(0), model).count() == 0
    unlabelled = toxicity.with_toxicity(docs, toxicity.fit(spark, docs, labels.limit(0)))
    assert unlabelled.select("toxicity").distinct().count() == 1
