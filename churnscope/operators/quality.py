"""Data-quality reports: line validation, duplicates, file reconciliation,
late arrivals, time readings and checks of the analyses' assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.evaluation import computed_once
from churnscope.functions.timefmt import (
    DATE_PREFIX, add_days, exploration_month, hours_floored, utc_time, wall_time, warehouse_month)
from churnscope.sources.events import EVENT_TYPES, checked_lines, is_blank

# Text, ", ", text, ", ", two capitals, a space, letter digit letter, a space, digit letter digit.
ADDRESS_PATTERN = r"^.+, .+, [A-Z]{2} [A-Za-z][0-9][A-Za-z] [0-9][A-Za-z][0-9]$"


def line_validation(lines: DataFrame) -> DataFrame:
    """Every unusable or suspect line with the first reason that applies."""
    checked = checked_lines(lines, "log_type: string, date: string, account: string").withColumnRenamed("fields", "f")
    reason = (F.when(F.col("problem").isNotNull(), F.col("problem"))
              .when(F.col("f.log_type").isNull(), F.lit("no_log_type"))
              .when(~F.col("f.log_type").isin(*EVENT_TYPES), F.lit("unknown_log_type"))
              .when(F.col("f.date").isNull(), F.lit("no_date"))
              .when(~F.col("f.date").rlike(DATE_PREFIX), F.lit("bad_date"))
              .when(F.col("f.account").isNull(), F.lit("no_account")))
    return (checked.select("source_file", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Exact line texts that occur more than once, with copies and distinct files."""
    return (lines.where(~is_blank("raw"))
            .groupBy("raw").agg(F.count("*").alias("copies"), F.count_distinct("source_file").alias("files"))
            .where(F.col("copies") > 1))


def file_listing_check(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Per file in the listing or the lines: lines, events and event-time range."""
    ok = F.col("problem").isNull()
    checked = checked_lines(lines, "log_type: string, date: string").select(
        F.col("source_file").alias("file_name"), ok.alias("ok"), F.when(ok, utc_time(F.col("fields.date"))).alias("utc"))
    per_file = checked.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if("ok").alias("events"),
        F.min("utc").alias("first_event"), F.max("utc").alias("last_event"))
    return (listing.join(per_file, "file_name", "full")
            .select("file_name", "kind", "landed_at",
                    F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("events", F.lit(0)).alias("events"),
                    "first_event", "last_event"))


def late_lines(parsed: DataFrame, listing: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Events whose file landed more than ``threshold_days`` after the event (UTC)."""
    # The filters and the lateness all ask for the time, which is costly to read from text.
    events = computed_once(parsed.select("source_file", "line_no", "log_type", F.col("utc").alias("read")), utc=F.col("read"))
    files = listing.select(F.col("file_name").alias("source_file"), "landed_at")
    return (events.join(files, "source_file")
            .where(F.col("landed_at") > add_days("utc", threshold_days))
            .select("source_file", "line_no", "log_type", F.col("utc").alias("event_time"), "landed_at",
                    hours_floored("utc", "landed_at").alias("lateness_hours")))


def event_time_forms(events: DataFrame) -> DataFrame:
    """Each dated event's wall time, UTC reading and both month buckets."""
    d = F.from_json("raw", "date string")["date"]
    dated = events.select("source_file", "line_no", d.alias("d")).where(F.col("d").isNotNull())
    wall, utc = wall_time("d"), utc_time("d")
    return dated.select("source_file", "line_no", wall.alias("wall_time"), utc.alias("utc_time"),
                        warehouse_month(wall).alias("warehouse_month"),
                        exploration_month(utc).alias("exploration_month"))


def assumption_checks(signup: DataFrame, login: DataFrame, plan_change: DataFrame,
                      churn: DataFrame) -> DataFrame:
    """How often the data breaks each assumption; all six checks always appear."""
    differs = plan_change.agg(F.count_if(
        F.col("details_change_date").isNull() | F.col("date").isNull()
        | (F.col("details_change_date") != F.col("date"))).alias("v"))

    def accounts_with_several(df: DataFrame) -> DataFrame:
        return df.groupBy("account").agg(F.count("*").alias("n")).agg(F.count_if(F.col("n") >= 2).alias("v"))

    first_login = login.groupBy("account").agg(F.min("date").alias("fl"))
    first_signup = signup.groupBy("account").agg(F.min("date").alias("fs"))
    before = first_login.join(first_signup, "account").agg(F.count_if(F.col("fl") < F.col("fs")).alias("v"))
    last_login = login.groupBy("account").agg(F.max("date").alias("ll"))
    returned = (churn.groupBy("account").agg(F.min("churn_date").alias("fc"))
                .join(last_login, "account").agg(F.count_if(F.col("ll") > F.col("fc")).alias("v")))
    address = signup.agg(F.count_if(F.col("address").isNull()
                                    | ~F.col("address").rlike(ADDRESS_PATTERN)).alias("v"))
    checks = [("change_date_differs", differs), ("several_plan_changes", accounts_with_several(plan_change)),
              ("several_signups", accounts_with_several(signup)), ("login_before_signup", before),
              ("return_after_churn", returned), ("address_format", address)]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("v").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out
