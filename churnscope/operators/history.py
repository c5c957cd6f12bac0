"""Churn as it was reported over time, while files kept landing.

A report made at a month's end knows the files that had landed by then. Later files
can bring logins that disprove an earlier churn, older logins that
churned, and a later horizon that lets more logins be judged. Instead of running
churn once per report, each login is followed through all of them: it
appears with its file, it disappears with the first file that holds a login within
the gap after it, and in between it counts once the horizon is far enough away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.timefmt import MICROS_PER_DAY, EPOCH_TEXT, add_days, month_start, warehouse_month
from churnscope.operators.churn import DEFAULT_GAP_DAYS


def reports_of(listing: DataFrame) -> DataFrame:
    """One row per calendar month in which a file landed: report_month, and number in order of time."""
    months = listing.select(month_start("landed_at").alias("report_month")).where("report_month IS NOT NULL").distinct()
    return months.withColumn("number", F.row_number().over(Window.orderBy("report_month")))


def known_logins(login: DataFrame, listing: DataFrame, reports: DataFrame) -> DataFrame:
    """First and last login of each account and day among the files of each report month: account, date, since.

    ``login`` has account, date and source_file. ``since`` numbers the first
    report that knows the login. Logins of unlisted files are known to none.
    """
    files = (listing.select(F.col("file_name").alias("source_file"), month_start("landed_at").alias("report_month"))
             .join(F.broadcast(reports), "report_month").select("source_file", F.col("number").alias("since")))
    days = (login.where(F.col("date").isNotNull()).join(files, "source_file")
            .groupBy("account", F.to_date("date").alias("day"), "since").agg(F.min("date").alias("first"), F.max("date").alias("last")))
    return days.select("account", "since", F.explode(F.array_distinct(F.array("first", "last"))).alias("date"))


def churn_report_history(login: DataFrame, listing: DataFrame, gap_days: int = DEFAULT_GAP_DAYS) -> DataFrame:
    """Churned accounts per month in the report of each month's end, and the change since the report before.

    Only an account's first and last login of a day matter, so a window over an
    account holds a few rows a day however often it logs in. Reports number one
    per calendar month, which bounds every table that is broadcast.
    """
    reports = reports_of(listing)
    known = known_logins(login, listing, reports)
    time = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), F.col("date"))
    following = Window.partitionBy("account").orderBy("time").rangeBetween(1, gap_days * MICROS_PER_DAY)
    silent = (known.withColumn("time", time).withColumn("disproved", F.min("since").over(following))
              .where(F.col("disproved").isNull() | (F.col("disproved") > F.col("since")))
              .select("account", "date", "since", "disproved"))
    latest = known.groupBy("since").agg(F.max("date").alias("latest"))
    horizons = (reports.join(latest, reports["number"] == latest["since"], "left")
                .select("report_month", "number", F.max("latest").over(Window.orderBy("number")).alias("horizon")))
    counted = ((F.col("since") <= F.col("number")) & (F.col("disproved").isNull() | (F.col("disproved") > F.col("number")))
               & (F.col("horizon") > add_days("date", gap_days)))
    counts = (silent.join(F.broadcast(horizons), counted)
              .groupBy("report_month", "number", warehouse_month("date").alias("month"))
              .agg(F.count_distinct("account").alias("churned_accounts")))
    earlier = Window.partitionBy("month").orderBy("number")
    before = F.when(F.lag("number").over(earlier) == F.col("number") - 1, F.lag("churned_accounts").over(earlier))
    return counts.select("report_month", "month", "churned_accounts",
                         (F.col("churned_accounts") - F.coalesce(before, F.lit(0))).alias("change"))
