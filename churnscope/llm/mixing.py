"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents, in a fixed shuffled order, form a line of words that
is cut into blocks of ``block_words``. Slot ``i`` of the mix takes the point
``frac(i * golden ratio)`` and belongs to the source in whose share of [0, 1)
the point falls, so sources alternate evenly at every length of the mix. The
slots of a source, ranked, take its blocks in order and start over after the
last one. A source's last block is cut where its target is met, and slots
beyond the target are dropped; blocks that the points left out follow at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.frames import WORD, read_documents, with_running_totals, word_count
from churnscope.plans.tables import stage_to_folder

GOLDEN = 0.6180339887498949
# Cells of [0, 1) by which points meet the shares they can fall in.
CELLS = 1024


def source_targets(spark: SparkSession, sized: DataFrame, weights: tuple[float, ...],
                   total_share: float, most_repeats: int) -> DataFrame:
    """One row per source: source, source_size, weight, target.

    Sources in code-point order, null last, take the weights in turn. They
    share ``total_share`` times all words by weight. A source's target stops
    at ``most_repeats`` times its size; the excess is shared again by weight.
    Sorted by the share at which each source reaches its limit, the first so
    many sources are at their limit; running totals give the level for the rest.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_running_totals(spark, sources, [F.col("source")], {})
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.get(turn, (F.col("position") % len(weights)).cast("int"))).drop("position")
    limit = F.col("source_size") * most_repeats
    ranked = ranked.withColumn("limit", limit.cast("double"))
    filling = with_running_totals(spark, ranked, [F.col("limit") / F.col("weight"), F.col("source")],
                                  {"limits_before": "limit", "weights_before": "weight"})
    filling = stage_to_folder(spark, filling, "sources")
    whole = filling.agg((F.sum("source_size") * total_share).alias("words"), F.sum("weight").alias("weights"))
    level = (F.col("words") - F.col("limits_before")) / (F.col("weights") - F.col("weights_before"))
    # The first source in this order that stays below its limit sets the level for all after it.
    common = (filling.crossJoin(F.broadcast(whole)).where(level * F.col("weight") <= F.col("limit"))
              .agg(F.min_by(level, F.struct(F.col("limit") / F.col("weight"), "position")).alias("level")))
    return filling.crossJoin(F.broadcast(common)).select(
        "source", "source_size", "weight",
        F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2),
                total_share: float = 1.5, most_repeats: int = 2, block_words: int = 4096,
                key: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents it draws on.

    Returns ``segments`` (slot, row, pass, first_word, words): the mix in the
    order of ``slot``, made of word ranges of documents; and ``rows``: each
    document's row number ``row``, doc_id, size, source, source_size and
    target, with the ``key`` columns of ``docs`` where named. ``pass`` counts the earlier uses of the document's source. A null
    text has no words and a null source is a source of its own. Repeated rows
    are documents of their own. The same table gives the same mix.
    """
    sized = stage_to_folder(spark, docs.select(*(key or []), "doc_id", "source", word_count(F.col("text")).alias("size"),
                                               F.xxhash64("text").alias("text_hash")), "sizes")
    targets = stage_to_folder(spark, source_targets(spark, sized, weights, total_share, most_repeats), "targets")
    shuffled = [F.col("source"), F.xxhash64("doc_id", "text_hash"), F.col("doc_id"), F.col("text_hash")]
    placed = with_running_totals(spark, sized, shuffled, {"words_before": "size"}).withColumnRenamed("position", "row")

    quota = F.floor(F.col("target") + 0.5).cast("long")
    slots_needed = F.ceil(F.col("quota") / block_words).cast("long")
    plan = targets.withColumn("quota", quota).withColumn("slots", slots_needed)
    plan = with_running_totals(spark, plan, [F.col("source")], {"source_start": "source_size", "slots_before": "slots"})
    plan = stage_to_folder(spark, plan, "mix-plan")
    slots = scheduled_slots(spark, plan)

    rows = placed.join(plan.select(F.col("source").alias("s"), "source_size", "source_start", "quota", "target"),
                       F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rows = stage_to_folder(spark, rows, "mix-rows")
    # A document's place in each pass over its source, cut at the target and at block borders.
    each = rows.where("size > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("pass"))
    each = each.withColumn("start", F.col("words_before") - F.col("source_start") + F.col("pass") * F.col("source_size"))
    each = each.withColumn("end", F.least(F.col("start") + F.col("size"), "quota")).where("start < end")
    cuts = each.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))))
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    cuts = cuts.select("source", "block", "row", "pass", (first - F.col("start")).alias("first_word"), (last - first).alias("words"))
    segments = cuts.join(slots.withColumnRenamed("source", "s"),
                         F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("rank")))
    return segments.select("slot", "row", "pass", "first_word", "words"), rows


def scheduled_slots(spark: SparkSession, plan: DataFrame) -> DataFrame:
    """One row per slot: slot, source and rank, the slot's place among those of its source."""
    total = plan.agg(F.sum("slots").alias("total"))
    count = total.first()["total"] or 0
    shares = plan.where("slots > 0").select(
        "source", "slots", (F.col("slots_before") / F.lit(max(count, 1))).alias("low"),
        ((F.col("slots_before") + F.col("slots")) / F.lit(max(count, 1))).alias("high"))
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    points = spark.range(count).select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1.0).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(cells, "cell").where("point >= low AND point < high").select("source", "slots", "slot")
    ranked = with_running_totals(spark, drawn, [F.col("source"), F.col("slot")], {})
    starts = ranked.groupBy("source").agg(F.min("position").alias("start"), F.count("*").alias("drawn"))
    starts = stage_to_folder(spark, starts, "slot-starts").withColumnRenamed("source", "s")
    same = F.col("source").eqNullSafe(F.col("s"))
    used = (ranked.join(starts, same).withColumn("rank", F.col("position") - F.col("start"))
            .where("rank < slots").select("slot", "source", "rank"))
    left_out = (plan.join(starts, same, "left").where("slots > coalesce(drawn, 0)")
                .select("source", F.explode(F.sequence(F.coalesce("drawn", F.lit(0)), F.col("slots") - 1)).alias("rank"))
                .select((F.lit(count) + F.col("rank")).alias("slot"), "source", "rank"))
    return used.unionByName(left_out)


def words_taken(spark: SparkSession, docs: DataFrame, **parameters) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken and first_slot.

    ``taken`` are the words the mix takes from it, ``first_slot`` is the place in the
    schedule where it first appears, null if it never does.
    """
    segments, rows = mix_sources(spark, docs, **parameters)
    taken = segments.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def mixed_documents(spark: SparkSession, docs: DataFrame, **parameters) -> DataFrame:
    """The documents as the mix takes them, with the columns they came with.

    A document appears once for each pass that takes it, and not at all when
    no pass does. Where a target ends inside a document, the words up to
    there are kept, joined by single spaces. Rows come in the order of the
    schedule, so sources alternate evenly when they are written.
    """
    keyed = stage_to_folder(spark, docs.withColumn("_key", F.monotonically_increasing_id()), "mix-documents")
    segments, rows = mix_sources(spark, keyed, key=["_key"], **parameters)
    taken = (segments.groupBy("row", "pass").agg(F.sum("words").alias("_taken"), F.min("slot").alias("_slot"))
             .join(rows.select("row", "_key", F.col("size").alias("_size")), "row")
             .select("_key", "_size", "_taken", F.struct("_slot", "pass", "row").alias("_place")))
    beginning = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("_taken").cast("int")), " ")
    return keyed.join(taken, "_key").withColumn(
        "text", F.when(F.col("_taken") < F.col("_size"), beginning).otherwise(F.col("text"))).orderBy("_place").select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a 3:1:2 mix of all sources takes from each document of the table."""
    return words_taken(spark, read_documents(spark, folder))
