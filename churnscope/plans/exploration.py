"""The exploratory analyses: UTC readings, inclusive 30-day bounds, row-based
plan shares and the two-character province rule.

``exploration_report`` reads the log once, writes the parsed wide event frame
as a table and computes every result from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import bronze, churn, geography, plan_mix, profiling
from churnscope.plans import inputs
from churnscope.plans.tables import STAGING_SUFFIX, TableStore
from churnscope.sources.events import LOGIN, PLAN_CHANGE, SIGN_UP, parse_lines
from churnscope.sources.lines import LINE_COLUMNS

EXPLORATION_RESULTS = ("log_types", "file_profile", "complete_columns_by_type", "monthly_churn_dense",
                       "plan_signup_share", "plan_change_mean_days", "province_signups",
                       "province_active_accounts")


def login_churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every login up to the cutoff, flagged when the next login is 30 or more days away (UTC readings)."""
    return churn.login_churn_flags(inputs.staged(spark, folder, "account", "utc", types=[LOGIN]))


def monthly_churn_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free monthly series of flagged logins, active accounts and their ratio, by month end."""
    return churn.monthly_churn_dense(churn.login_churn_flags(inputs.staged(spark, folder, "account", "utc", types=[LOGIN])))


def churned_ever(spark: SparkSession, folder: str) -> DataFrame:
    """Per flagged account: whether any of its judged logins churned."""
    return churn.churned_ever(churn.login_churn_flags(inputs.staged(spark, folder, "account", "utc", types=[LOGIN])))


def retained_logins(spark: SparkSession, folder: str) -> DataFrame:
    """The flag rows of accounts never flagged as churned."""
    return churn.retained_logins(churn.login_churn_flags(inputs.staged(spark, folder, "account", "utc", types=[LOGIN])))


def churn_variant_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose warehouse and exploration churn counts differ."""
    parsed = inputs.staged(spark, folder, "account", "wall", "utc", types=[LOGIN])
    return churn.churn_variant_diff(churn.churn_event(bronze.login(parsed)), churn.login_churn_flags(parsed))


def plan_signup_share(spark: SparkSession, folder: str) -> DataFrame:
    """Signup rows per plan and their share of all signup rows."""
    return plan_mix.plan_signup_share(inputs.parsed(spark, folder))


def plan_change_mean_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean floored days from signup to change per 'from-X-to-Y'."""
    return plan_mix.plan_change_mean_days(inputs.staged(
        spark, folder, "account", "utc", "details", "details_is_object", types=[SIGN_UP, PLAN_CHANGE]))


def province_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct signed-up accounts per province by the two-character rule."""
    return geography.province_signups(inputs.parsed(spark, folder))


def province_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct never-flagged signed-up accounts per province."""
    parsed = inputs.staged(spark, folder, "account", "utc", "address", types=[SIGN_UP, LOGIN])
    return geography.province_active_accounts(parsed, churn.retained_logins(churn.login_churn_flags(parsed)))


def exploration_results(parsed: DataFrame, flags: DataFrame | None = None, sets: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every exploration result over parsed events that keep their raw text.

    ``flags`` and ``sets`` may carry already computed churn flags and field sets of the same events.
    """
    flags = churn.login_churn_flags(parsed) if flags is None else flags
    sets = profiling.field_sets(parsed.select(*LINE_COLUMNS)) if sets is None else sets
    return {
        "log_types": profiling.log_types(parsed),
        "file_profile": profiling.filled_by_file(sets),
        "complete_columns_by_type": profiling.complete_by_type(sets),
        "monthly_churn_dense": churn.monthly_churn_dense(flags),
        "plan_signup_share": plan_mix.plan_signup_share(parsed),
        "plan_change_mean_days": plan_mix.plan_change_mean_days(parsed),
        "province_signups": geography.province_signups(parsed),
        "province_active_accounts": geography.province_active_accounts(parsed, churn.retained_logins(flags)),
    }


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the log and run the exploration analyses, saving each result as a table.

    The lines are read and parsed once into a staging events table;
    the churn flags are saved once as a table, and the sets of fields that
    events carry are counted once. Every result is computed from these. The
    staging tables of events and field sets, made by this run, are dropped at the end.
    """
    store = TableStore.fresh(spark, "exploration")
    every = store.stage("events", parse_lines(inputs.lines(spark, folder)))
    parsed = every.where(F.col("problem").isNull())
    shared = store.stage_many({"login_churn_flags": churn.login_churn_flags(parsed),
                               "field_sets": profiling.field_sets(parsed.select(*LINE_COLUMNS))})
    store.publish(["login_churn_flags"])
    store.replace_many(exploration_results(parsed, store.read("login_churn_flags"), shared["field_sets"]))
    for name in ("events", "field_sets"):
        store.drop(name + STAGING_SUFFIX)
    return store.row_counts(EXPLORATION_RESULTS, label="result")
