"""Exact copies against a plain grouping, with a text that makes up a third of all rows."""

import hashlib
from collections import defaultdict

from churnscope.llm import exact_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_groups_match_a_plain_grouping(spark):
    texts = ["Often Seen"] * 60 + [None, "", " ", "Ä b", "ä b", "Ä B", "x" * 200_000, "X" * 200_000] + [f"text {i % 70}" for i in range(110)]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, keep_id string")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").translate(LOWER)].append(i)
    wanted = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    found = exact_dedup.exact_groups(spark, docs.repartition(5)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == wanted


def test_repeated_rows_keep_one_and_an_empty_table_gives_none(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.exact_groups(spark, docs).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (3, False), (3, False), (3, True)]
    assert exact_dedup.exact_groups(spark, docs.limit(0)).count() == 0
