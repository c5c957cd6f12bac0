"""Plan analyses: signup mix, transitions, and the plan in effect at a time.

The plan in effect for an account at time T is the latest of its signup rows
(value ``plan`` at ``date``) and plan changes (value ``details_to`` at
``details_change_date``, or ``date`` when that is NULL) with time <= T,
ignoring NULL values and NULL times. Ties go to a plan change over a signup,
then to the greater text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.timefmt import (
    EPOCH_TEXT, add_days, add_hours, days_floored, days_truncated, time_bucket, utc_time, warehouse_month)
from churnscope.sources.events import plan_details

SIGNUP_RANK, CHANGE_RANK = 0, 1
PLANS_BY_PRICE = ("TRIAL", "BASIC", "STANDARD", "PREMIUM", "ENTERPRISE")
DEFAULT_BUCKET_SECONDS = 86_400
WAREHOUSE_SHIFT_HOURS = 5


def share_percent(count_col: str, total: F.Column | None = None) -> F.Column:
    """100 * count / total, where total defaults to the sum over all (aggregated) rows."""
    denominator = total if total is not None else F.sum(count_col).over(Window.partitionBy())
    return F.try_divide(F.col(count_col).cast("double") * 100.0, denominator.cast("double"))


def plan_signups(signup: DataFrame) -> DataFrame:
    """Distinct accounts per exact signup plan and each plan's share of their sum."""
    agg = signup.groupBy("plan").agg(F.count_distinct("account").alias("signups"))
    return agg.select("plan", "signups", share_percent("signups").alias("percent"))


def _weighted_pairs(changes: DataFrame, signups: DataFrame) -> DataFrame:
    """Pair each change with each signup of its account, pre-aggregated.

    Identical rows on either side are counted first, so the join emits one
    row per distinct (change, signup time) pair carrying the multiplicity.
    """
    c = changes.groupBy(*changes.columns).agg(F.count("*").alias("change_rows"))
    s = signups.groupBy("account", "signup_date").agg(F.count("*").alias("signup_rows"))
    return (c.join(s, "account", "inner")
            .withColumn("weight", F.col("change_rows") * F.col("signup_rows")))


def plan_transitions(plan_change: DataFrame, signup: DataFrame) -> DataFrame:
    """Per 'X to Y': distinct customers and mean truncated days from signup to change."""
    changes = plan_change.select(
        "account", F.concat("details_from", F.lit(" to "), "details_to").alias("plan_change"),
        "details_change_date")
    signups = signup.select("account", F.col("date").alias("signup_date"))
    pairs = _weighted_pairs(changes, signups)
    days = days_truncated("signup_date", "details_change_date")
    w = F.when(days.isNotNull(), F.col("weight"))
    return (pairs.groupBy("plan_change").agg(
                F.count_distinct("account").alias("customers"),
                F.try_divide(F.sum(days * w).cast("double"), F.sum(w).cast("double"))
                .alias("avg_days_to_change"))
            .orderBy(F.asc_nulls_last("plan_change")))


def plan_signup_share(parsed: DataFrame) -> DataFrame:
    """Signup rows per non-NULL plan and their percentage of all signup rows."""
    rows = parsed.where(F.col("log_type") == "SIGN_UP")
    agg = rows.groupBy("plan").agg(F.count("*").alias("signups"))
    out = agg.select("plan", "signups", share_percent("signups").alias("percent"))
    return out.where(F.col("plan").isNotNull())


def plan_change_mean_days(parsed: DataFrame) -> DataFrame:
    """Mean floored days from signup to change per 'from-X-to-Y' (UTC readings)."""
    d = plan_details()
    changes = (parsed.where(F.col("log_type") == "PLAN_CHANGE")
               .select("account",
                       F.concat(F.lit("from-"), d["from"], F.lit("-to-"), d["to"]).alias("change_type"),
                       utc_time(d["change_date"]).alias("change_date"))
               .where(F.col("change_type").isNotNull()))
    signups = (parsed.where(F.col("log_type") == "SIGN_UP")
               .select("account", F.col("utc").alias("signup_date")))
    pairs = _weighted_pairs(changes, signups)
    days = days_floored("signup_date", "change_date")
    w = F.when(days.isNotNull(), F.col("weight"))
    return pairs.groupBy("change_type").agg(
        F.try_divide(F.sum(days * w).cast("double"), F.sum(w).cast("double")).alias("time_to_change"))


def plan_transition_matrix(plan_change: DataFrame) -> DataFrame:
    """Plan changes and distinct accounts per (from, to) pair, NULLs as values."""
    return (plan_change.groupBy(F.col("details_from").alias("from_plan"), F.col("details_to").alias("to_plan"))
            .agg(F.count("*").alias("changes"), F.count_distinct("account").alias("accounts")))


def plan_downgrades(plan_change: DataFrame, churn: DataFrame, plans: Sequence[str] = PLANS_BY_PRICE, days: int = 30) -> DataFrame:
    """Changes to a cheaper plan per warehouse month, and the accounts that churned within ``days`` after one.

    ``plans`` are ordered from cheapest to dearest; changes from or to others
    are left out. An account's churn events lie at least a churn gap apart, so
    the list of them is short.
    """
    order = F.array(*[F.lit(plan) for plan in plans])
    before, after = F.array_position(order, F.col("details_from")), F.array_position(order, F.col("details_to"))
    changes = plan_change.where((after > 0) & (after < before)).select(
        "account", F.coalesce("details_change_date", "date").alias("changed"))
    silences = churn.groupBy("account").agg(F.collect_list("churn_date").alias("churn_dates"))
    churned = F.exists("churn_dates", lambda date: date.between(F.col("changed"), add_days("changed", days)))
    return (changes.join(silences, "account", "left")
            .groupBy(warehouse_month("changed").alias("month"), "account")
            .agg(F.count("*").alias("changes"), F.max(F.coalesce(churned, F.lit(False))).alias("churned"))
            .groupBy("month").agg(F.sum("changes").alias("downgrades"), F.count("account").alias("accounts"),
                                  F.count_if(F.col("churned")).alias("churned_accounts")))


def signups_by_month(signup: DataFrame) -> DataFrame:
    """Signup rows and distinct accounts per warehouse month and exact plan."""
    return (signup.groupBy(warehouse_month("date").alias("month"), "plan")
            .agg(F.count("*").alias("signup_rows"), F.count_distinct("account").alias("accounts")))


def orphan_plan_changes(plan_change: DataFrame, signup: DataFrame) -> DataFrame:
    """Plan change rows of accounts that never signed up, unchanged."""
    return plan_change.join(signup.select("account").distinct(), "account", "left_anti").select(
        *plan_change.columns)


def plan_events(signup: DataFrame, plan_change: DataFrame) -> DataFrame:
    """Timed plan values of each account: account, at, rank, plan."""
    s = signup.select("account", F.col("date").alias("at"), F.lit(SIGNUP_RANK).alias("rank"), "plan")
    c = plan_change.select("account", F.coalesce("details_change_date", "date").alias("at"),
                           F.lit(CHANGE_RANK).alias("rank"), F.col("details_to").alias("plan"))
    return (s.unionByName(c)
            .where(F.col("account").isNotNull() & F.col("at").isNotNull() & F.col("plan").isNotNull()))


def latest_plan() -> F.Column:
    """Aggregate: the winning (at, rank, plan) struct among an account's plan events."""
    return F.max(F.struct("at", "rank", "plan"))


def plan_intervals(events: DataFrame) -> DataFrame:
    """Each account's plan timeline as [valid_from, valid_to) intervals.

    Events at one instant collapse to the winner first, so intervals never
    overlap; the last interval is open (``valid_to`` NULL).
    """
    per_instant = events.groupBy("account", "at").agg(F.max(F.struct("rank", "plan")).alias("w"))
    w = Window.partitionBy("account").orderBy("at")
    return per_instant.select("account", F.col("at").alias("valid_from"),
                              F.lead("at").over(w).alias("valid_to"), F.col("w.plan").alias("plan"))


def plan_history(signup: DataFrame, plan_change: DataFrame) -> DataFrame:
    """Every stretch of time an account spent on one plan, as [valid_from, valid_to).

    Neighbouring intervals with the same plan are merged: a stretch begins
    where the plan differs from the one before and ends where the next begins.
    """
    order = Window.partitionBy("account").orderBy("valid_from")
    starts = (plan_intervals(plan_events(signup, plan_change)).withColumn("before", F.lag("plan").over(order))
              .where(F.col("before").isNull() | (F.col("before") != F.col("plan"))))
    return starts.select("account", "plan", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def _latest_interval(points: DataFrame, intervals: DataFrame, *within: str) -> DataFrame:
    """Add ``_interval`` to each point: the last one of its ``within`` group that begins at or before ``_at``, or NULL.

    ``intervals`` has the ``within`` columns, ``_at`` and ``_interval``.
    """
    so_far = Window.partitionBy(*within).orderBy("_at", "_is_point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = points.withColumn("_is_point", F.lit(True)).unionByName(intervals.withColumn("_is_point", F.lit(False)), allowMissingColumns=True)
    return (both.withColumn("_interval", F.last("_interval", ignorenulls=True).over(so_far))
            .where("_is_point").select(*points.columns, "_interval"))


def _bucket_plans(points: DataFrame, intervals: DataFrame, time_col: str, bucket_seconds: int) -> tuple[DataFrame, DataFrame]:
    """The points with their time bucket and the last interval begun in it so far, and the intervals as ``_latest_interval`` takes them.

    Buckets begin at warehouse midnight, so one of a day or an even part of it lies in one warehouse month.
    """
    begun = intervals.select("account", F.col("valid_from").alias("_at"), F.struct("valid_to", "plan").alias("_interval"))
    bucket = time_bucket(add_hours("_at", WAREHOUSE_SHIFT_HOURS), bucket_seconds)
    timed = points.withColumn("_at", F.col(time_col)).where(F.col("_at").isNotNull()).withColumn("_bucket", bucket)
    return _latest_interval(timed, begun.withColumn("_bucket", bucket), "account", "_bucket"), begun


def _bucket_start(bucket_seconds: int) -> F.Column:
    start = F.timestamp_add("SECOND", F.col("_bucket") * bucket_seconds, F.lit(EPOCH_TEXT).cast("timestamp_ntz"))
    return add_hours(start, -WAREHOUSE_SHIFT_HOURS)


def plan_as_of(points: DataFrame, intervals: DataFrame, time_col: str,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Attach the plan in effect at each point's ``time_col`` (NULL if none).

    An as-of join that never gathers the raw points of an account. A point
    first looks for an interval begun in its own (account, day). Where there
    is none, it takes the one in effect when the day began, which is looked up
    once per account and day. A busy account's points are thus spread over all
    of its days.
    """
    placed, begun = _bucket_plans(points, intervals, time_col, bucket_seconds)
    days = points.select("account", time_bucket(add_hours(time_col, WAREHOUSE_SHIFT_HOURS), bucket_seconds).alias("_bucket")).distinct()
    before = (_latest_interval(days.withColumn("_at", _bucket_start(bucket_seconds)), begun, "account")
              .select("account", "_bucket", F.col("_interval").alias("_before")))
    interval = F.coalesce("_interval", "_before")
    in_effect = interval["valid_to"].isNull() | (F.col("_at") < interval["valid_to"])
    return placed.join(before, ["account", "_bucket"]).select(*points.columns, F.when(in_effect, interval["plan"]).alias("plan"))


def current_plan(signup: DataFrame, plan_change: DataFrame, as_of: F.Column) -> DataFrame:
    """Each account's plan in effect at ``as_of`` and the time it was set."""
    events = plan_events(signup, plan_change).where(F.col("at") <= as_of)
    accounts = signup.select("account").unionByName(plan_change.select("account")).distinct()
    latest = events.groupBy("account").agg(latest_plan().alias("w"))
    return (accounts.join(latest, "account", "left")
            .select("account", F.col("w.plan").alias("plan"), F.col("w.at").alias("since")))


def plan_at_churn(churn: DataFrame, signup: DataFrame, plan_change: DataFrame) -> DataFrame:
    """The plan each account was on at each of its churn events."""
    intervals = plan_intervals(plan_events(signup, plan_change))
    return plan_as_of(churn.select("account", "churn_date"), intervals, "churn_date")


def churn_by_plan(plan_churn: DataFrame) -> DataFrame:
    """Distinct churned accounts per warehouse month and plan at churn."""
    return (plan_churn.groupBy(warehouse_month("churn_date").alias("month"), "plan")
            .agg(F.count_distinct("account").alias("churned_accounts")))


def account_months_by_plan(login: DataFrame, signup: DataFrame, plan_change: DataFrame,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Account, warehouse month and plan in effect of every login, with few repeats.

    The logins of an account and day are reduced to one row, and one more for
    each plan begun that day and used. Only these rows look for the plan in
    effect when the day began, so an account has about one row per day there
    however often it logs in.
    """
    intervals = plan_intervals(plan_events(signup, plan_change))
    placed, begun = _bucket_plans(login.select("account", "date"), intervals, "date", bucket_seconds)
    used = (placed.select("account", "_bucket", F.col("_interval.plan").alias("_begun")).distinct()
            .select("account", "_bucket", "_begun", _bucket_start(bucket_seconds).alias("_at")))
    return _latest_interval(used, begun, "account").select(
        "account", warehouse_month("_at").alias("month"), F.coalesce("_begun", "_interval.plan").alias("plan"))


def plan_mix_monthly(login: DataFrame, signup: DataFrame, plan_change: DataFrame,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct active accounts per warehouse month and the plan in effect at each login."""
    return (account_months_by_plan(login, signup, plan_change, bucket_seconds)
            .groupBy("month", "plan").agg(F.count_distinct("account").alias("accounts")))
