"""Shared inputs of the jobs: lines, events and bronze tables of a landed log.

A job that reads its events once takes them from ``parsed`` and writes nothing.
A job that needs them in several branches (joins, the horizon) takes them from
``staged``, which parses the log once and writes only the event types and
fields that the job names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import bronze
from churnscope.plans.tables import stage_to_folder
from churnscope.sources.events import EVENT_TYPES, LOGIN, ingest, parse_lines
from churnscope.sources.lines import list_jsonl_folder, read_file_listing, read_jsonl_folder, read_line_tables

# Into how many partitions lines are dealt before they are parsed. Unset, they stay as the reader splits them.
# Set it for a log catalogued as a few files of one row group each, which the reader cannot split.
PARSE_PARTITIONS = "spark.churnscope.parsePartitions"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines: the folder's line tables, or else its JSON-lines files."""
    try:
        landed = read_line_tables(spark, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        landed = read_jsonl_folder(spark, folder)
    partitions = spark.conf.get(PARSE_PARTITIONS, None)
    return landed.repartition(int(partitions)) if partitions else landed


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder's listing: file name, kind and landing time."""
    try:
        return read_file_listing(spark, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return list_jsonl_folder(spark, folder)


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Lines holding one JSON object, unchanged (the raw logs rows)."""
    return ingest(lines(spark, folder))


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """The events (lines holding one JSON object) with typed fields, parsed when read."""
    return parse_lines(lines(spark, folder)).where(F.col("problem").isNull())


def staged(spark: SparkSession, folder: str, *fields: str, types: Iterable[str] | None = EVENT_TYPES) -> DataFrame:
    """The named fields of the events of some types (None: all), parsed once and written.

    The files are partitioned by event type, so that a branch reads its own.
    """
    chosen = parsed(spark, folder).select("log_type", *fields)
    if types is not None:
        chosen = chosen.where(F.col("log_type").isin(*types))
    return stage_to_folder(spark, chosen, "events", partition_by=["log_type"])


def signup(spark: SparkSession, folder: str) -> DataFrame:
    """The signup bronze rows of the log."""
    return bronze.signup(parsed(spark, folder))


def login(spark: SparkSession, folder: str) -> DataFrame:
    """The login bronze rows of the log."""
    return bronze.login(parsed(spark, folder))


def login_times(spark: SparkSession, folder: str) -> DataFrame:
    """Account and date of each login, written for use in several branches."""
    return bronze.login(staged(spark, folder, "account", "wall", types=[LOGIN]))


def plan_change(spark: SparkSession, folder: str) -> DataFrame:
    """The plan-change bronze rows of the log."""
    return bronze.plan_change(parsed(spark, folder))
