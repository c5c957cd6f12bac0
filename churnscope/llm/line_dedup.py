"""Removing passages that repeat across documents, by content-defined chunks of lines.

Texts are compared word by word, whatever white space, blank lines included,
stands between the words. A *line* is a short run of words that ends after a
word chosen by its hash. A rolling hash over neighbouring lines' hashes chooses
where a *chunk* of several lines begins. So the same passage is cut alike
wherever it stands, also in the middle of a sentence.

Of a chunk that occurs more than once the first occurrence stays. Another one is
removed once its words equal the first one's, with the equal words around it,
and if all of them in a row are long enough to be a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.frames import read_documents
from churnscope.plans.tables import stage_to_folder

# What stands between words: white space, and the full stop of scripts without spaces.
GAP = " \t\n\x0b\x0c\r\u3002"
# Repeated runs of fewer words stay: they are phrases, not passages.
MIN_WORDS = 16
# One word in so many ends a line.
LINE_SHARE = 2
# Words compared on either side of repeated chunks. A passage's first chunk begins well within them.
REACH = 32
# Bits of the map of repeated hashes, which is broadcast: 16 MB at most.
MAP_BITS = 1 << 27
SHARE_BITS = 1 << 15


def text_words(text: Column) -> Column:
    """The words of a text, each with the gap after it; they join up to the text. A gap at the start is a word of its own."""
    return F.split(F.coalesce(text, F.lit("")), f"(?<=[{GAP}])(?=[^{GAP}])")


def bare_words(text: Column) -> Column:
    """The same words without their gaps."""
    return F.split(F.rtrim(F.coalesce(text, F.lit("")), F.lit(GAP)), f"[{GAP}]+")


def document_key() -> Column:
    """What tells documents apart: their id and their text's hash."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    The optimizer may copy a column's expression into the functions that read
    it, which run once per word. It does not look through a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def chunks(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per chunk: document, first and last word (not included) and hash.

    Work grows with the number of words, however many one document has, and no text leaves this function.
    """
    df = computed_once(docs.select(document_key().alias("document"), "text"), words=bare_words(F.col("text"))).drop("text")
    # Lines begin at these words; the last edge ends the text.
    df = computed_once(df.where(F.size("words") >= min_words), edges=F.concat(
        F.array(F.lit(0)), F.filter(F.sequence(F.lit(1), F.size("words") - 1),
                                    lambda i: F.pmod(F.xxhash64(F.get("words", i - 1)), F.lit(LINE_SHARE)) == 0),
        F.array(F.size("words"))))
    df = computed_once(df, lines=F.transform(F.slice("edges", 1, F.size("edges") - 1), lambda edge, i: F.xxhash64(
        F.slice("words", edge + 1, F.get("edges", i + 1) - edge)))).drop("words")
    df = computed_once(df, rolling=F.transform("lines", lambda line, i: F.xxhash64(line, F.get("lines", i + 1))))
    # A chunk begins where the rolling hash is smaller than on both sides.
    df = computed_once(df, begins=F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (
        F.get("rolling", i) < F.get("rolling", i - 1)) & (F.get("rolling", i) <= F.get("rolling", i + 1)))).drop("rolling")
    found = F.transform("begins", lambda line, i: F.struct(
        F.get("edges", line).alias("first"), F.get("edges", F.get("begins", i + 1)).alias("last"),
        F.xxhash64(F.slice("lines", line + 1, F.coalesce(F.get("begins", i + 1) - line, F.lit(0)))).alias("hash")))
    return df.select("document", F.inline(found)).where("last IS NOT NULL")


def _bit(hash_: Column) -> tuple[Column, Column]:
    """The share of the map that a hash falls in, and its bit there."""
    place = F.pmod(hash_, F.lit(MAP_BITS))
    return F.floor(place / SHARE_BITS).cast("long"), F.pmod(place, F.lit(SHARE_BITS))


def repeated_map(repeated: DataFrame) -> DataFrame:
    """A bit map of hashes, in shares of 4 KB: share, bits. Its size has a fixed bound."""
    share, bit = _bit(F.col("hash"))
    return repeated.select(share.alias("share"), bit.alias("bit")).groupBy("share").agg(F.expr("bitmap_construct_agg(bit)").alias("bits"))


def with_map_flag(df: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Add ``in_map``: whether the row's hash is in the map. It is for all hashes put there, and for a few others."""
    share, bit = _bit(F.col("hash"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), F.pmod(bit, F.lit(8)).cast("int") + 1)
    return (df.withColumn("share", share).join(F.broadcast(bitmap), "share", "left")
            .withColumn("in_map", F.coalesce(byte.bitwiseAND(mask) != 0, F.lit(False))).drop("share", "bits"))


def may_repeat(chunks: DataFrame, bitmap: DataFrame) -> DataFrame:
    """The chunks whose hash is in the map: all that repeat, and a few more."""
    return with_map_flag(chunks, bitmap).where("in_map").drop("in_map")


def split_by_documents(spark: SparkSession, docs: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may belong to a document of ``found``, with its key as ``_document``, and those that surely don't.

    Only the first need to be joined with ``found``, which spares shuffling the other texts.
    """
    bitmap = stage_to_folder(spark, repeated_map(found.select(F.xxhash64("document").alias("hash"))), "document-map")
    flagged = with_map_flag(docs.select(F.struct("*").alias("row"), document_key().alias("_document"), F.xxhash64(document_key()).alias("hash")), bitmap)
    return flagged.where("in_map").select("row.*", "_document"), flagged.where("NOT in_map").select("row.*")


def equal_words(one: Column, other: Column) -> Column:
    """How many words two arrays of words have in common before they first differ."""
    equal = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b) & (a != ""))
    differs = F.array_position(equal, False).cast("int")
    return F.when(differs > 0, differs - 1).otherwise(F.size(equal))


def places_to_compare(found: DataFrame, min_words: int) -> DataFrame:
    """Where repeated chunks stand and where their first occurrence does, without text.

    One row per place: document, low, high, origin (document), shift (from the
    origin's word numbers to the document's) and side: 0 for a chunk, -1 and 1
    for the words before and after chunks that follow each other in both.
    Chunks in a row that hold less than half of ``min_words`` are phrases, and left out.
    """
    place = F.struct("document", "first")
    firsts = found.groupBy("hash").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    same = found.join(firsts, "hash").where(place != F.col("origin")).select(
        "document", "first", "last", F.col("origin.document").alias("origin"), (F.col("first") - F.col("origin.first")).alias("shift")).distinct()
    order = Window.partitionBy("document", "origin", "shift").orderBy("first")

    def side(number: int, low: Column, high: Column) -> Column:
        return F.struct(F.lit(number).alias("side"), low.alias("low"), high.alias("high"))

    first, last = F.col("first"), F.col("last")
    same = same.withColumn("follows", F.lag("last").over(order).eqNullSafe(first)).withColumn("goes_on", F.lead("first").over(order).eqNullSafe(last))
    row = Window.partitionBy("document", "origin", "shift", "row")
    same = same.withColumn("row", F.count_if(~F.col("follows")).over(order)).withColumn("row_words", F.sum(last - first).over(row))
    return same.where(F.col("row_words") >= min_words // 2).select("document", "origin", "shift", F.inline(F.array_compact(F.array(
        side(0, first, last), F.when(~F.col("follows"), side(-1, first - REACH, first)), F.when(~F.col("goes_on"), side(1, last, last + REACH))))))


def excerpts(spark: SparkSession, docs: DataFrame, places: DataFrame) -> DataFrame:
    """The words at each place (document, low, high), as a string. A document has about as many places as chunks."""
    wanted = places.distinct().groupBy("document").agg(F.collect_list(F.struct("low", "high")).alias("places"))
    wanted = stage_to_folder(spark, wanted, "places-by-document")
    texts = split_by_documents(spark, docs, wanted)[0].join(wanted, F.col("_document") == F.col("document"))
    words = computed_once(texts.select("document", "places", "text"), words=bare_words(F.col("text"))).drop("text")

    def excerpt(place: Column) -> Column:
        low = F.greatest(place["low"], F.lit(0))
        return F.concat_ws(" ", F.slice("words", low + 1, F.greatest(place["high"] - low, F.lit(0))))

    return words.select("document", F.inline(F.transform("places", lambda place: F.struct(
        place["low"].alias("low"), place["high"].alias("high"), excerpt(place).alias("excerpt")))))


def merged(ranges: DataFrame, *by: str) -> DataFrame:
    """Ranges with the same values of ``by`` that meet or overlap, joined to one."""
    before = Window.partitionBy(*by).orderBy("low", "high")
    reached = F.max("high").over(before.rowsBetween(Window.unboundedPreceding, -1))
    runs = ranges.withColumn("begins", (F.col("low") > F.coalesce(reached, F.lit(-1))).cast("int")).withColumn("run", F.sum("begins").over(before))
    return runs.groupBy(*by, "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run")


def repeated_runs(spark: SparkSession, docs: DataFrame, min_words: int) -> DataFrame:
    """The runs of at least ``min_words`` repeated words: document, low, high (not included) and words.

    Rows that repeat both id and text should be given once. Only hashes and places of chunks are counted and matched. Text is then read
    from the documents that hold a repeated chunk or its first occurrence, that
    of the smallest doc_id. A chunk found in a large share of all documents is
    counted before it is shuffled, and its comparison is a join with one row,
    which adaptive execution can split.
    """
    found = stage_to_folder(spark, chunks(docs, min_words), "chunks")
    counts = found.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    bitmap = stage_to_folder(spark, repeated_map(counts), "repeated-map")
    places = stage_to_folder(spark, places_to_compare(may_repeat(found, bitmap), min_words), "places")
    there = places.select(F.col("origin").alias("document"), (F.col("low") - F.col("shift")).alias("low"), (F.col("high") - F.col("shift")).alias("high"))
    texts = stage_to_folder(spark, excerpts(spark, docs, places.select("document", "low", "high").unionByName(there)), "excerpts")
    first = texts.select(F.col("document").alias("origin"), F.col("low").alias("_low"), F.col("high").alias("_high"), F.col("excerpt").alias("original"))
    pairs = places.withColumn("_low", F.col("low") - F.col("shift")).withColumn("_high", F.col("high") - F.col("shift")).join(
        first, ["origin", "_low", "_high"]).join(texts, ["document", "low", "high"])
    one, other = F.split("excerpt", " "), F.split("original", " ")
    same = F.when(F.col("side") == 0, F.when(F.col("excerpt") == F.col("original"), F.col("high") - F.col("low")).otherwise(0)).when(
        F.col("side") == 1, equal_words(one, other)).otherwise(equal_words(F.reverse(one), F.reverse(other)))
    ranges = computed_once(pairs.select("document", "origin", "shift", "side", "low", "high", same.alias("_same")), same=F.col("_same")).where("same > 0")
    ranges = ranges.select("document", "origin", "shift", F.when(F.col("side") == -1, F.col("high") - F.col("same")).otherwise(F.col("low")).alias("low"),
                           F.when(F.col("side") == 1, F.col("low") + F.col("same")).otherwise(F.col("high")).alias("high"))
    # Each match is a passage of its own, or else two phrases from different places could pass for one.
    ranges = merged(ranges, "document", "origin", "shift").where(F.col("high") - F.col("low") >= min_words)
    return merged(ranges, "document").withColumn("words", (F.col("high") - F.col("low")).cast("long"))


def copied_documents(docs: DataFrame, min_words: int) -> DataFrame:
    """The documents whose whole text occurs again: document, words and later, false for the one with the smallest doc_id.

    Texts are compared by 256-bit digests, so only these are shuffled.
    """
    texts = docs.where(F.col("text").isNotNull()).select(
        document_key().alias("document"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        F.size(bare_words(F.col("text"))).cast("long").alias("words")).where(F.col("words") >= min_words)
    firsts = texts.groupBy("digest").agg(F.min("document").alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    return texts.join(firsts, "digest").select("document", "words", (F.col("document") != F.col("origin")).alias("later")).distinct()


def without_repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated passages removed, and removed_words, the number of words taken out.

    All columns and rows stay. Every passage keeps its occurrence in the
    document with the smallest doc_id. A document that is a copy of an earlier
    one ends up empty. A passage of fewer than about 30 words may hold no whole
    chunk and then stays. Null and empty texts stay as they are. Rows that repeat
    both id and text count as one document and stay alike.
    """
    copied = stage_to_folder(spark, copied_documents(docs, min_words), "copied-documents")
    copies = copied.where("later").drop("later")
    unsure, others = split_by_documents(spark, docs.select("doc_id", "text"), copied)
    firsts = unsure.join(copies, F.col("_document") == F.col("document"), "left_anti").dropDuplicates(["_document"]).drop("_document")
    others = others.unionByName(firsts)
    runs = repeated_runs(spark, others, min_words)
    gap = F.col("low") - F.coalesce(F.lag("high").over(Window.partitionBy("document").orderBy("low")), F.lit(0))
    runs = runs.withColumn("gap", gap).groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("low", "gap", (F.col("high") - F.col("low")).alias("count")))).alias("_runs"),
        F.sum("words").alias("_words"))
    # One flag per word up to the last run: true where the word goes.
    flags = F.flatten(F.transform("_runs", lambda run: F.concat(
        F.array_repeat(F.lit(False), run["gap"]), F.array_repeat(F.lit(True), run["count"]))))
    runs = stage_to_folder(spark, runs.select("document", "_words", flags.alias("_gone")).unionByName(
        copies.withColumnRenamed("words", "_words"), allowMissingColumns=True), "repeated-runs")
    changed, same = split_by_documents(spark, docs, runs)
    runs = runs.withColumnRenamed("document", "_found")
    joined = changed.join(runs, F.col("_document") == F.col("_found"), "left")
    kept = F.array_join(F.filter(text_words(F.col("text")), lambda word, i: ~F.coalesce(F.get("_gone", i), F.lit(False))), "")
    text = (F.when(F.col("_found").isNull(), F.col("text")).when(F.col("_gone").isNull() | (F.btrim(kept, F.lit(GAP)) == ""), F.lit(""))
            .otherwise(kept).alias("text"))
    changed = joined.select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                            F.coalesce("_words", F.lit(0)).cast("long").alias("removed_words"))
    return changed.unionByName(same.withColumn("removed_words", F.lit(0).cast("long")))


def documents_without_repeats(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without repeated passages, less those of which nothing is left."""
    cleaned = without_repeated_passages(spark, docs, min_words)
    return cleaned.where((F.col("removed_words") == 0) | (F.trim("text") != "")).select(*docs.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's id, its text without repeated passages and the number of words removed."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return without_repeated_passages(spark, docs)
