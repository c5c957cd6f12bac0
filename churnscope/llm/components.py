"""Connected components of links, computed with joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.plans.tables import stage_to_folder


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: tie neighbours of each node to the smallest among them and the node.

    With ``larger`` each node's larger neighbours are tied, otherwise the node
    itself and its smaller neighbours. Both keep the components as they are.
    """
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    tied = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return tied.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For each node of the links (a, b), the smallest node it is connected to: node, root.

    Alternates the two star steps until every node is tied to its root
    directly. Rounds grow with the logarithm of the number of nodes. Each
    round's links, never more than nodes and links before, are written to the
    shared folder, so a lost executor costs one round at most.
    """
    links = stage_to_folder(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        links = stage_to_folder(spark, _stars(_stars(links, larger=True), larger=False), "links")
        # In stars, each node has one link and no root has a link of its own. The fingerprint of the links then stays.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
