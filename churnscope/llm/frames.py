"""What the operators share: reading documents, text rules and distributed running totals."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.plans.tables import stage_to_folder

# A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Text with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_running_totals(spark: SparkSession, df: DataFrame, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add the totals of all rows before each row in a global order, without one task seeing every row.

    ``totals`` maps a new column to the column whose values it adds up; the
    new column ``position`` counts the rows before. The frame is sorted by
    range, which splits a frequent value over several partitions as long as
    later order columns differ, and written once. Each partition's totals (one
    row per partition) then shift the running sums inside the partitions.
    """
    keys = [f"_order{i}" for i in range(len(order))]
    ordered = df.select("*", *[c.alias(k) for c, k in zip(order, keys)], F.lit(1).alias("_one")).orderBy(
        *[F.col(k).asc_nulls_last() for k in keys])
    staged = stage_to_folder(spark, ordered.withColumn("_part", F.spark_partition_id()), "ordered")
    sums = {"position": "_one", **totals}
    parts = staged.groupBy("_part").agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in sums.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_base_{n}") for n in sums])
    inside = (Window.partitionBy("_part").orderBy(*[F.col(k).asc_nulls_last() for k in keys])
              .rowsBetween(Window.unboundedPreceding, -1))
    return staged.join(F.broadcast(parts), "_part").select(
        *df.columns,
        *[(F.col(f"_base_{n}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(n) for n, c in sums.items()])
