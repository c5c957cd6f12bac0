"""Source mix: targets against a plain calculation, and what is taken against the targets."""

import pytest

from churnscope.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    """Targets by sharing the excess again until no source is above its limit."""
    weight = {source: weights[i % len(weights)] for i, source in enumerate(sizes)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(repeats * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: repeats * sizes[s] if s in full else left * weight[s] / open_weight for s in sizes}
        above = {s for s in sizes if target[s] > repeats * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


def documents(spark):
    rows = [(i, ("word " * (i % 50)).strip(), ["a", "b", "b", "b", "É"][i % 5], "clash") for i in range(400)]
    rows += [(1000, None, "a", None), (1001, "", "empty", None), (1002, "one  two\nthree", None, None), (1003, "long " * 9000, "b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_taken_words_meet_the_targets(spark):
    docs = documents(spark)
    found = mixing.words_taken(spark, docs).toPandas()
    rows = {r.doc_id: r for r in docs.collect()}
    assert sorted(found.doc_id) == sorted(rows)
    assert all(r.size == len((rows[r.doc_id].text or "").split()) and 0 <= r.taken <= 2 * r.size for r in found.itertuples())
    found["source"] = [rows[i].source or "\uffff" for i in found.doc_id]
    sizes = found.groupby("source")["size"].sum().to_dict()
    wanted = plain_targets(dict(sorted(sizes.items())))
    for source, part in found.groupby("source"):
        assert part.target.iloc[0] == pytest.approx(wanted[source])
        assert abs(part.taken.sum() - wanted[source]) <= max(1, 0.02 * wanted[source])


def test_reruns_agree_and_an_empty_table_gives_none(spark):
    docs = documents(spark)
    first, second = (sorted(map(tuple, mixing.words_taken(spark, docs).collect())) for _ in range(2))
    assert first == second
    assert mixing.words_taken(spark, docs.limit(0)).count() == 0


def test_mixed_documents_hold_the_words_taken(spark):
    docs = documents(spark)
    mixed = mixing.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    taken = {r.doc_id: r.taken for r in mixing.words_taken(spark, docs).collect() if r.taken}
    held = {}
    for r in mixed.collect():
        held[r.doc_id] = held.get(r.doc_id, 0) + len((r.text or "").split())
    assert {i: n for i, n in held.items() if n} == taken


def test_sources_alternate_in_the_order_written(spark):
    """Three sources of equal size and weight: any third of the mix holds about a third of each."""
    docs = spark.createDataFrame([(i, "word " * 50, "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    mixed = [r.source for r in mixing.mixed_documents(spark, docs, weights=(1, 1, 1), block_words=100).collect()]
    for third in (mixed[:450], mixed[450:900], mixed[900:]):
        assert all(abs(third.count(s) - len(third) / 3) <= 6 for s in "abc")
    slots = {r.doc_id: r.first_slot for r in mixing.words_taken(spark, docs, weights=(1, 1, 1), block_words=100).collect()}
    first = [r.doc_id for r in mixing.mixed_documents(spark, docs, weights=(1, 1, 1), block_words=100).collect()]
    order = [slots[i] for i in dict.fromkeys(first)]
    assert order == sorted(order)
