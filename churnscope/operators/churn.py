"""Inactivity churn: next logins, the horizon, churn events and churn reports.

Two definitions exist side by side:

* *warehouse*: a login churns when the account's next login is more than
  ``gap_days`` later (or never comes) and the latest login of the whole log
  (the horizon) is more than ``gap_days`` after it. Times are wall times and
  each distinct (account, time) gives at most one row.
* *exploration*: every login up to the cutoff (horizon minus ``gap_days``) is
  kept and flagged when its next login is ``gap_days`` or more away. Times
  are UTC readings.

The warehouse definition needs only an account's first and last login of each
day. The exploration needs each login's successor. A plain ``lead`` over the account would send
every login of an account to one task, and one service account alone holds
about a tenth of all logins. ``login_successors`` therefore orders logins
inside (account, hour) buckets and takes the successor of a bucket's last
login from the first login of the account's next non-empty bucket. The second
window runs over one row per bucket, so no task ever holds more than one hour
of one account's logins. The result is exact for any bucket no longer than the
churn gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.timefmt import (
    MICROS_PER_DAY, add_days, days_truncated, exploration_month, seconds_floored, time_bucket, warehouse_month)

DEFAULT_GAP_DAYS = 30
DEFAULT_BUCKET_SECONDS = 3600


def login_successors(logins: DataFrame, time_col: str = "date",
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every login row with the time of the account's following login.

    Input: ``account`` and ``time_col``; rows with a NULL time are dropped.
    Output: ``account``, ``date`` and ``next_date``. Logins at one instant
    are separate entries, so all but one of them get their own time as
    ``next_date``; the last login of an account gets NULL.
    """
    t = (logins.where(F.col(time_col).isNotNull())
         .select("account", F.col(time_col).alias("date"))
         .withColumn("bucket", time_bucket("date", bucket_seconds)))
    in_bucket = t.withColumn(
        "next_in_bucket",
        F.lead("date").over(Window.partitionBy("account", "bucket").orderBy("date")))
    firsts = (t.groupBy("account", "bucket").agg(F.min("date").alias("first_date"))
              .withColumn("next_bucket_first",
                          F.lead("first_date").over(Window.partitionBy("account").orderBy("bucket")))
              .select("account", "bucket", "next_bucket_first"))
    firsts = firsts.withColumnsRenamed({"account": "_account", "bucket": "_bucket"})
    same = F.col("account").eqNullSafe(F.col("_account")) & (F.col("bucket") == F.col("_bucket"))
    return (in_bucket.join(firsts, same, "left")
            .select("account", "date",
                    F.coalesce("next_in_bucket", "next_bucket_first").alias("next_date")))


def horizon(logins: DataFrame, time_col: str = "date") -> Column:
    """The latest login time, as a scalar subquery column."""
    return logins.agg(F.max(time_col)).scalar()


def next_login(login: DataFrame) -> DataFrame:
    """Each login (non-NULL date) with the same account's next login and the gap in seconds."""
    s = login_successors(login.select("account", "date"))
    return s.select("account", "date", F.col("next_date").alias("next_login"),
                    seconds_floored("date", "next_date").alias("gap_seconds"))


def login_horizon(parsed_logins: DataFrame) -> DataFrame:
    """One row: the latest login wall time and the latest UTC reading."""
    return parsed_logins.agg(F.max("wall").alias("horizon"), F.max("utc").alias("utc_horizon"))


def login_days(login: DataFrame) -> DataFrame:
    """One row per account and day with logins: ``first`` and ``last`` login time."""
    return (login.where(F.col("date").isNotNull()).groupBy("account", F.to_date("date").alias("day"))
            .agg(F.min("date").alias("first"), F.max("date").alias("last")))


def silences(days: DataFrame, end: Column, gap_days: int = DEFAULT_GAP_DAYS) -> DataFrame:
    """Logins followed by more than ``gap_days`` without one: account, churn_date and return_date.

    Takes ``login_days`` rows. With a gap of at least a day only the last login
    of a day can be followed by silence, so an account has one row per day here
    however often it logs in. ``end`` is the latest login of the whole log;
    logins within ``gap_days`` before it are not judged. ``return_date`` is the
    next login, or NULL. Logins without an account count as one account's.
    """
    following = F.lead("first").over(Window.partitionBy("account").orderBy("day"))
    limit = add_days("churn_date", gap_days)
    return (days.select("account", F.col("last").alias("churn_date"), following.alias("return_date"))
            .where((F.col("return_date").isNull() | (F.col("return_date") > limit)) & (end > limit)))


def churn_event(login: DataFrame, gap_days: int = DEFAULT_GAP_DAYS) -> DataFrame:
    """Warehouse churn: logins followed by more than ``gap_days`` without a login.

    Only logins more than ``gap_days`` before the horizon are judged, and
    ``churn_date`` is the login's own time. One row per distinct
    (account, time); an account may churn several times.
    """
    return silences(login_days(login), horizon(login), gap_days).select("account", "churn_date")


def reactivations(login: DataFrame, gap_days: int = DEFAULT_GAP_DAYS) -> DataFrame:
    """Churn rows followed by a later login: the return date and whole days away."""
    return (silences(login_days(login), horizon(login), gap_days)
            .where(F.col("return_date").isNotNull())
            .select("account", "churn_date", "return_date",
                    days_truncated("churn_date", "return_date").alias("gap_days")))


def threshold_returns(login: DataFrame, max_days: int = 90) -> DataFrame:
    """For 1 to ``max_days`` days: how many silences were longer, and how many of those accounts came back.

    A login followed by a gap counts for every number of days that is less than the gap and
    less than its distance from the horizon. One histogram of the largest such number, summed
    from its end, answers all thresholds at once. Only the last login of a day can be followed by
    more than a day of silence.
    """
    days = login_days(login.where(F.col("account").isNotNull()))
    end = login.where(F.col("account").isNotNull()).agg(F.max("date")).scalar()
    gaps = days.select(F.col("last").alias("date"), F.lead("first").over(Window.partitionBy("account").orderBy("day")).alias("next"))
    # A next login never lies beyond the horizon. A gap of exactly n days is longer than n - 1 days only.
    longest = F.floor((F.timestamp_diff("MICROSECOND", F.col("date"), F.coalesce("next", end)) - 1) / F.lit(MICROS_PER_DAY))
    histogram = (gaps.select(F.least(longest, F.lit(max_days)).cast("int").alias("days"), F.col("next").isNotNull().alias("back"))
                 .where("days >= 1").groupBy("days").agg(F.count("*").alias("n"), F.count_if("back").alias("back")))
    spine = login.sparkSession.range(1, max_days + 1).select(F.col("id").cast("int").alias("days"))
    longer = Window.orderBy(F.desc("days"))
    return (spine.join(histogram, "days", "left")
            .select("days", F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("silences"), F.coalesce(F.sum("back").over(longer), F.lit(0)).alias("returned"))
            .withColumn("return_share", F.try_divide(F.col("returned").cast("double"), F.col("silences").cast("double"))))


def login_churn_flags(parsed: DataFrame, gap_days: int = DEFAULT_GAP_DAYS) -> DataFrame:
    """Exploration churn flags over UTC login times.

    Every login up to the cutoff (latest login minus ``gap_days``, inclusive)
    is kept, repeats included; ``is_churn`` is true when the next login is
    ``gap_days`` or more away or never comes. Successors are computed over all
    logins before the cutoff is applied.
    """
    logins = (parsed.where((F.col("log_type") == "LOGIN") & F.col("utc").isNotNull())
              .select("account", F.col("utc").alias("date")))
    s = login_successors(logins)
    cutoff = add_days(horizon(logins), -gap_days)
    is_churn = F.col("next_date").isNull() | (F.col("next_date") >= add_days("date", gap_days))
    return s.where(F.col("date") <= cutoff).select("account", "date", is_churn.alias("is_churn"))


def churned_ever(flags: DataFrame) -> DataFrame:
    """Per flagged account: whether any of its judged logins churned."""
    return flags.groupBy("account").agg(F.bool_or("is_churn").alias("churned"))


def retained_logins(flags: DataFrame) -> DataFrame:
    """Flag rows of accounts never flagged as churned, copied unchanged.

    Retention is decided on distinct (account, day) keys, and the flag rows
    are then kept by a semi-join on (account, day), so a busy account's rows
    spread over many tasks instead of meeting in one.
    """
    churned = flags.where("is_churn").select("account").distinct()
    with_day = flags.withColumn("day", F.to_date("date"))
    kept_keys = with_day.select("account", "day").distinct().join(churned, "account", "left_anti")
    return with_day.join(kept_keys, ["account", "day"], "left_semi").select("account", "date", "is_churn")


def churn_variant_diff(churn: DataFrame, flags: DataFrame) -> DataFrame:
    """Accounts whose warehouse and exploration churn counts differ."""
    w = churn.groupBy("account").agg(F.count("*").alias("warehouse_churns"))
    e = flags.where("is_churn").groupBy("account").agg(F.count("*").alias("exploration_churns"))
    both = w.join(e, "account", "full").select(
        "account",
        F.coalesce("warehouse_churns", F.lit(0)).alias("warehouse_churns"),
        F.coalesce("exploration_churns", F.lit(0)).alias("exploration_churns"))
    return both.where(F.col("warehouse_churns") != F.col("exploration_churns"))


def monthly_churn_count(churn: DataFrame) -> DataFrame:
    """Distinct churned accounts per warehouse month; months without churn are absent."""
    return (churn.groupBy(warehouse_month("churn_date").alias("month"))
            .agg(F.count_distinct("account").alias("churned_accounts"))
            .orderBy(F.asc_nulls_last("month")))


def churn_reasons_by_level(login: DataFrame, churn: DataFrame) -> DataFrame:
    """Per warehouse month and log level: logins, accounts that churned after one, and the share of logins before churn.

    Logins are distinct (account, time) pairs; those without either are left
    out. An account with several levels at one instant counts under each.
    """
    pairs = login.where(F.col("account").isNotNull() & F.col("date").isNotNull()).select("account", "date", "level").distinct()
    left = churn.select("account", F.col("churn_date").alias("date"), F.lit(True).alias("churned"))
    return (pairs.join(left, ["account", "date"], "left")
            .groupBy(warehouse_month("date").alias("month"), "level")
            .agg(F.count("*").alias("logins"),
                 F.count_distinct(F.when(F.col("churned"), F.col("account"))).alias("churned_accounts"),
                 (F.count("churned") / F.count("*")).alias("churn_share")))


def monthly_active_accounts(login: DataFrame) -> DataFrame:
    """Distinct logged-in accounts per warehouse month (NULL dates form a NULL month)."""
    return (login.groupBy(warehouse_month("date").alias("month"))
            .agg(F.count_distinct("account").alias("accounts")))


def monthly_churn_rate(active: DataFrame, churned: DataFrame) -> DataFrame:
    """Distinct churned accounts over distinct active accounts, per month.

    Takes the outputs of ``monthly_active_accounts`` and
    ``monthly_churn_count``; both are aggregated before the join.
    """
    both = active.join(churned, "month", "full")
    rate = F.try_divide(F.coalesce("churned_accounts", F.lit(0)).cast("double"),
                        F.col("accounts").cast("double"))
    return (both.select("month", F.when(F.col("accounts") != 0, rate).alias("churn_rate"))
            .orderBy(F.asc_nulls_last("month")))


def month_spine(bounds: DataFrame, lo: str, hi: str, name: str = "month_first") -> DataFrame:
    """One row per calendar month from ``lo`` to ``hi`` (dates), from a one-row frame."""
    return bounds.where(F.col(lo).isNotNull()).select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 MONTH"))).alias(name))


def monthly_churn_dense(flags: DataFrame) -> DataFrame:
    """Gap-free monthly series over the flags, labelled by month end (EST months).

    Empty months between the first and last month give 0, 0 and a NULL rate.
    """
    m = flags.withColumn("month", exploration_month("date"))
    agg = m.groupBy("month").agg(
        F.count_if("is_churn").alias("churn_events"),
        F.count_distinct("account").alias("active_users"))
    bounds = agg.agg(F.min(F.trunc("month", "MM")).alias("lo"), F.max(F.trunc("month", "MM")).alias("hi"))
    spine = month_spine(bounds, "lo", "hi").select(F.last_day("month_first").alias("month"))
    out = spine.join(agg, "month", "left").select(
        "month",
        F.coalesce("churn_events", F.lit(0)).alias("churn_events"),
        F.coalesce("active_users", F.lit(0)).alias("active_users"))
    return (out.withColumn("churn_rate", F.try_divide(F.col("churn_events").cast("double"),
                                                      F.col("active_users").cast("double")))
            .orderBy("month"))
