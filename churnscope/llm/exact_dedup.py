"""Exact deduplication with a separate path for texts that occur very often.

Texts are compared by the SHA-256 of their text with A-Z lower-cased. A
frequent-items sketch (Misra-Gries) finds digests that may hold a large share
of all rows. Their exact counts and winners, at most ``HEAVY`` rows, are
broadcast, so their rows never meet in one task. All other digests are grouped
by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.frames import ascii_lower, read_documents
from churnscope.plans.tables import stage_to_folder

# Digests kept apart at most, and counters of the sketch that looks for them.
HEAVY, COUNTERS = 256, 4096


def exact_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Documents with equal texts form a group, of which the row with the largest
    doc_id is kept. A null text counts as empty. Of repeated rows with the
    same largest doc_id exactly one is kept; a null doc_id is smaller than any
    other. An empty table gives an empty result; other columns are ignored.
    """
    digests = stage_to_folder(spark, docs.select(
        "doc_id", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")), "digests")
    frequent = (digests.agg(F.expr(f"approx_top_k(text_sha256, {HEAVY}, {COUNTERS})").alias("top"), F.count("*").alias("n"))
                .select("n", F.explode("top").alias("top"))
                .where(F.col("top.count") > F.greatest(F.lit(1), F.col("n") / COUNTERS))
                .select(F.col("top.item").alias("text_sha256")))
    frequent = stage_to_folder(spark, frequent, "frequent-digests")
    winner = F.max(F.struct("doc_id", "row"))
    heavy = digests.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256").agg(
        winner.alias("winner"), F.count("*").alias("group_size"))
    heavy = stage_to_folder(spark, heavy, "frequent-winners")
    same = Window.partitionBy("text_sha256")
    rest = digests.join(F.broadcast(frequent), "text_sha256", "left_anti").select(
        "*", winner.over(same).alias("winner"), F.count("*").over(same).alias("group_size"))
    return digests.join(F.broadcast(heavy), "text_sha256").unionByName(rest).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy groups of the whole documents table."""
    return exact_groups(spark, read_documents(spark, folder))
