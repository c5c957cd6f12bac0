"""Readers for landed log lines.

A landed log is a folder of JSON-lines files. Every reader here returns the
same three columns, one row per line of a file:

    source_file STRING   file the line came from
    line_no     INT      1-based position of the line in its file
    raw         STRING   the line's text without its newline

``read_line_tables`` reads lines that were already catalogued as Parquet
tables; ``read_jsonl_folder`` reads the JSON-lines files themselves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from churnscope.plans.tables import stage_to_folder

LINE_COLUMNS = ("source_file", "line_no", "raw")
LINE_TABLES = ("activity_lines", "account_lines")
LISTING_TABLE = "log_files"


def read_line_tables(spark: SparkSession, folder: str,
                     tables: Iterable[str] = LINE_TABLES) -> DataFrame:
    """Union the Parquet line tables under ``folder`` into one lines frame."""
    frames = [spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
              .select(*LINE_COLUMNS) for name in tables]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_file_listing(spark: SparkSession, folder: str,
                      table: str = LISTING_TABLE) -> DataFrame:
    """The landing folder's listing: file_name, kind, landed_at."""
    return (spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
            .select("file_name", "kind", F.col("landed_at").cast("timestamp_ntz").alias("landed_at")))


def split_file_text(files: DataFrame, name_col: str = "source_file",
                    text_col: str = "value", kept: Iterable[str] = ()) -> DataFrame:
    """Split whole-file texts into numbered lines, with the ``kept`` columns of their file.

    A final newline ends the last line rather than starting an empty one, and
    a carriage return before a newline is not part of the line.
    """
    body = F.regexp_replace(F.col(text_col), r"\r?\n\z", "")
    lines = F.when(F.col(text_col) == "", F.array()).otherwise(F.split(body, r"\r?\n", -1))
    return (files
            .select(F.col(name_col).alias("source_file"), F.posexplode(lines).alias("pos", "raw"), *kept)
            .select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "raw", *kept))


def read_jsonl_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every file of a JSON-lines folder as numbered lines.

    Large files are split across tasks. A first pass counts the lines of each
    split, and the counts of the splits before it give a line's number in its
    file. These counts, one row per split, are written first: Spark then sees
    how small they are and need not shuffle the text to join them. Hidden files (``.`` or
    ``_`` prefix) are skipped, as Spark's file sources do.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), F.regexp_replace("value", r"\r\z", "").alias("raw"))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy(F.col("source_file").alias("_file"), F.col("split").alias("_split"))
              .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
              .withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    splits = stage_to_folder(spark, splits, "splits")
    return (lines.join(splits, (F.col("source_file") == F.col("_file")) & (F.col("split") == F.col("_split")))
            .select("source_file", (F.col("id") - F.col("first_id") + F.col("lines_before") + 1).cast("int").alias("line_no"), "raw"))


def list_jsonl_folder(spark: SparkSession, path: str) -> DataFrame:
    """The listing of a JSON-lines folder: file_name, kind (the name up to its first hyphen) and landed_at in UTC."""
    modified = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01T00:00:00Z").cast("timestamp"), F.col("modificationTime"))
    return (spark.read.format("binaryFile").load(path)
            .select(F.regexp_extract("path", r"[^/]+\z", 0).alias("file_name"), modified.alias("modified"))
            .select("file_name", F.substring_index("file_name", "-", 1).alias("kind"),
                    F.timestamp_add("MICROSECOND", F.col("modified"), F.lit("1970-01-01T00:00:00").cast("timestamp_ntz")).alias("landed_at")))


def read_json_events(spark: SparkSession, path: str, fields: Iterable[str] | None = None) -> DataFrame:
    """Read a JSON-lines folder with an inferred schema, merged by field name.

    Spark infers one schema for all files, so fields a file lacks come out
    NULL and repeated lines are kept. Inferred types are normalized to the
    text convention used elsewhere: numbers become their decimal text and
    objects their JSON text. ``date`` keeps its text; apply
    ``functions.timefmt.utc_time`` or ``wall_time`` to read it. Lines that
    are not JSON objects are dropped. ``fields`` limits the columns.
    """
    df = spark.read.option("mode", "DROPMALFORMED").json(path)
    df = df.select(F.col("_metadata.file_name").alias("source_file"), *df.columns)
    wanted = [c for c in df.columns if c != "source_file" and (fields is None or c in set(fields))]
    cols = []
    for name in wanted:
        dtype = df.schema[name].dataType
        if isinstance(dtype, (StructType, ArrayType, MapType)):
            cols.append(F.to_json(F.col(f"`{name}`")).alias(name))
        elif isinstance(dtype, StringType):
            cols.append(F.col(f"`{name}`"))
        else:
            cols.append(F.col(f"`{name}`").cast("string").alias(name))
    return df.select("source_file", *cols)
