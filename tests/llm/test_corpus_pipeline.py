"""The stages from raw documents to training sequences."""

import random

import corpus_pipeline


def test_different_texts_stay_whatever_their_ids(spark):
    """Of near-duplicates one row stays; a missing or repeated id makes no duplicate."""
    draw = random.Random(11)
    texts = [" ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(80)) for _ in range(12)]
    ids = [None] * 5 + [7] * 5 + [8, 9]
    rows = [*zip(ids, texts), (3, texts[11]), (None, texts[10]), (None, texts[0].upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text.lower() for r in found) == sorted(texts)
    assert {r.text: r.doc_id for r in found if r.text in texts[10:]} == {texts[10]: 8, texts[11]: 3}
