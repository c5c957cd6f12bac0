"""Repeated passages: first occurrences stay, other text is left alone."""

import random

from pyspark.sql import functions as F

from churnscope.llm import line_dedup
from churnscope.llm.frames import read_documents


def sentences(draw, count):
    return ["".join(draw.choice("abcdefghij") for _ in range(4)).capitalize() + " "
            + " ".join("".join(draw.choices("klmnopqrst", k=5)) for _ in range(7)) + "." for _ in range(count)]


def test_passages_go_wherever_they_stand(spark):
    """A passage of 56 words, on a line of its own or inside one, stays in its first document only."""
    draw = random.Random(3)
    passages = [" ".join(sentences(draw, 7)) for _ in range(30)]
    own = {i: [" ".join(sentences(draw, 3)) for _ in range(2)] for i in range(90)}
    texts = {i: (own[i][0] + ("\n" if i < 60 else " ") + passages[i % 30] + ("\n" if i % 2 else " ") + own[i][1]) for i in own}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(spark, docs).collect()}
    assert all(found[i] == texts[i] for i in range(30))
    assert all(passages[i % 30] not in found[i] for i in range(30, 90))
    assert all(part in found[i] for i in own for part in own[i])
    assert all(len(found[i].split()) == 48 for i in range(30, 90))


def test_passages_go_from_the_middle_of_sentences(spark):
    """Two to four long sentences, with the words around them on the same line, go to the word."""
    draw = random.Random(5)
    long = [" ".join(" ".join(sentences(draw, 2)).replace(".", "").split()) + "." for _ in range(100)]
    passages = [" ".join(long[4 * i:4 * i + 2 + i % 3]) for i in range(25)]
    own = {i: [" ".join(sentences(draw, 3))[:-1], " ".join(sentences(draw, 3)).lower()] for i in range(50)}
    texts = {i: f"{own[i][0]} {passages[i % 25]} {own[i][1]}" for i in own}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(spark, docs).collect()}
    assert all(found[i] == f"{own[i][0]} {own[i][1]}" for i in range(25, 50))


def test_passages_of_short_lines_go_across_blank_ones(spark):
    """No paragraph is long enough to be a passage by itself."""
    draw = random.Random(7)
    verse = "\n\n".join(sentences(draw, 6))
    docs = spark.createDataFrame([(i, f"{sentences(draw, 1)[0]}\n\n{verse}\n\n{i} ends") for i in range(3)], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_words) for r in line_dedup.without_repeated_passages(spark, docs).collect()}
    assert verse in found[0][0]
    assert all(len(found[i][0].split()) == 10 and found[i][1] == 48 for i in (1, 2))


def test_bitmap_holds_every_hash(spark):
    chunks = spark.range(2000).select(F.xxhash64("id").alias("hash"), "id")
    some = chunks.where("id % 4 = 0")
    found = {r.id for r in line_dedup.may_repeat(chunks, line_dedup.repeated_map(some)).collect()}
    assert found >= set(range(0, 2000, 4)) and len(found) < 510


def test_words_join_up_to_the_text(spark, sf_small):
    docs = read_documents(spark, sf_small).select("text").union(spark.createDataFrame(
        [("",), ("\n\n",), ("a. b!? c\r\n\n d",), ("3.14 . .",), ("。x\u0001",), ("a. b。c! d? ",)], "text string"))
    assert docs.where(F.array_join(line_dedup.text_words(F.col("text")), "") != F.col("text")).count() == 0


def test_odd_rows(spark):
    long = "One two three four five six seven eight. " * 4
    rows = [(1, None, "a"), (2, "", "b"), (3, long, "c"), (3, long, "c"), (None, long, "d"), (4, long, None), (5, "x.\n" * 30000, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, document string")
    found = line_dedup.without_repeated_passages(spark, docs)
    assert found.columns == [*docs.columns, "removed_words"]
    assert found.count() == len(rows)
    assert found.where("doc_id = 1 AND text IS NULL").count() == 1
    assert line_dedup.documents_without_repeats(spark, docs).where("doc_id = 4").count() == 0
    assert line_dedup.without_repeated_passages(spark, docs.limit(0)).count() == 0


def test_neighbouring_phrases_of_different_places_stay(spark):
    """Two phrases of 12 words side by side, each of which occurs in another document, are no passage of 24."""
    draw = random.Random(11)
    phrases = [" ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(12)) for _ in range(60)]
    own = [" ".join("".join(draw.choices("klmnopqrst", k=5)) for _ in range(9)) for _ in range(90)]
    texts = [f"{own[i]} {phrases[i]}" for i in range(60)] + [f"{own[60 + i]} {phrases[2 * i]} {phrases[2 * i + 1]}" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert line_dedup.without_repeated_passages(spark, docs).where("removed_words > 0").count() == 0


def test_removed_words_repeat_and_no_long_passage_is_left(spark, sf_small):
    """Against all runs of words of the smallest documents table, by a plain search."""
    docs = read_documents(spark, sf_small).select("doc_id", "text")
    before = {r.doc_id: r.text.replace("\u3002", " ").split() for r in docs.collect()}
    found = {r.doc_id: (r.text.replace("\u3002", " ").split(), r.removed_words) for r in line_dedup.without_repeated_passages(spark, docs).collect()}

    def places(texts, size):
        out = {}
        for key, words in texts.items():
            for i in range(len(words) - size + 1):
                out.setdefault(tuple(words[i:i + size]), set()).add((key, i))
        return out

    shared = places(before, 16)
    for key, words in before.items():
        repeated = {j for i in range(len(words) - 15) if len(shared[tuple(words[i:i + 16])]) > 1 for j in range(i, i + 16)}
        assert len(words) - len(found[key][0]) == found[key][1] <= len(repeated)
        assert len(found[key][0]) >= len(words) - len(repeated)
    left = places({key: words for key, (words, _) in found.items()}, 50)
    assert not [at for at in left.values() if len({key for key, _ in at}) > 1]


def test_copies_leave_nothing_behind(spark):
    """Also where a copy begins with white space of its own."""
    draw = random.Random(13)
    text = " ".join(sentences(draw, 5))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "\n" + text), (3, "\n" + text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text, r.removed_words) for r in line_dedup.without_repeated_passages(spark, docs).collect()) == [
        (1, text, 0), (2, "", 40), (3, "", 40), (3, "", 40)]
