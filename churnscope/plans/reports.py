"""Report jobs over a landed log: each reads the line tables of ``folder`` and
returns its report as a DataFrame. Only reports that use the events in several
branches write the fields they need, once, to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.timefmt import warehouse_month
from churnscope.operators import activity, bronze, churn, geography, history, plan_mix, profiling, quality, risk
from churnscope.plans import inputs
from churnscope.plans.tables import stage_to_folder
from churnscope.sources.events import LOGIN, PLAN_CHANGE, SIGN_UP


# Churn and activity (warehouse definitions, wall times)

def next_login(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated login with the account's next login and the gap in seconds."""
    return churn.next_login(inputs.login_times(spark, folder))


def login_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """The latest login time, as written and as a UTC reading."""
    parsed = inputs.parsed(spark, folder)
    return churn.login_horizon(parsed.where(F.col("log_type") == LOGIN))


def monthly_churn_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct churned accounts per warehouse month."""
    return churn.monthly_churn_count(churn.churn_event(inputs.login_times(spark, folder)))


def monthly_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct logged-in accounts per warehouse month."""
    return churn.monthly_active_accounts(inputs.login(spark, folder))


def monthly_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Churned over active accounts per warehouse month."""
    login = inputs.login_times(spark, folder)
    return churn.monthly_churn_rate(churn.monthly_active_accounts(login),
                                    churn.monthly_churn_count(churn.churn_event(login)))


def churn_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly churn as the report of each month's end gave it, to see how late files revise published numbers."""
    logins = inputs.staged(spark, folder, "account", "wall", "source_file", types=[LOGIN])
    return history.churn_report_history(logins.withColumnRenamed("wall", "date"), inputs.listing(spark, folder))


def churn_threshold_returns(spark: SparkSession, folder: str, max_days: int = 90) -> DataFrame:
    """How many silent accounts come back after each length of silence, to test the rule that 30 days mean churn."""
    return churn.threshold_returns(inputs.login_times(spark, folder), max_days)


def churn_reasons_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Churn by the log level of the last login before it, to see whether service warnings drive accounts away."""
    login = bronze.login(inputs.staged(spark, folder, "account", "wall", "level", types=[LOGIN]))
    return churn.churn_reasons_by_level(login, churn.churn_event(login))


def reactivations(spark: SparkSession, folder: str) -> DataFrame:
    """Churn events followed by a later login: the return and the days away."""
    return churn.reactivations(inputs.login_times(spark, folder))


def daily_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Login rows and distinct accounts per day."""
    return activity.daily_active_accounts(inputs.login(spark, folder))


def rolling_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts active in the trailing 30 days, for every day."""
    return activity.rolling_active_accounts(inputs.login_times(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each signup-month cohort logging in each later month."""
    parsed = inputs.staged(spark, folder, "account", "wall", types=[SIGN_UP, LOGIN])
    return activity.cohort_retention(bronze.signup(parsed), bronze.login(parsed))


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of whole-day gaps between consecutive logins."""
    return activity.gap_histogram(churn.next_login(inputs.login_times(spark, folder)))


def time_to_first_login(spark: SparkSession, folder: str) -> DataFrame:
    """Per signed-up account: days from first signup to the first login after it."""
    parsed = inputs.staged(spark, folder, "account", "wall", types=[SIGN_UP, LOGIN])
    return activity.time_to_first_login(bronze.signup(parsed), bronze.login(parsed))


def busiest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 accounts with the most logins and their share of all logins."""
    return activity.busiest_accounts(inputs.login_times(spark, folder))


def survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier curve of days from first signup to first churn."""
    parsed = inputs.staged(spark, folder, "account", "wall", types=[SIGN_UP, LOGIN])
    login = bronze.login(parsed)
    return activity.survival_curve(bronze.signup(parsed), churn.churn_event(login), churn.horizon(login))


def signup_without_login(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-up accounts that never logged in."""
    parsed = inputs.staged(spark, folder, "account", "wall", types=[SIGN_UP, LOGIN])
    return activity.signup_without_login(bronze.signup(parsed), bronze.login(parsed))


def account_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per account: counts, first and last activity, churns."""
    parsed = inputs.staged(spark, folder, "account", "wall", "plan", "details", "details_is_object")
    login = bronze.login(parsed)
    return activity.account_lifecycle(bronze.signup(parsed), login, bronze.plan_change(parsed),
                                      churn.churn_event(login))


def monthly_active_accounts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active accounts per month from mergeable HLL sketches."""
    login = inputs.login(spark, folder)
    return (login.groupBy(warehouse_month("date").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("account", 14)).cast("double").alias("accounts")))


def login_gap_quantiles_approx(spark: SparkSession, folder: str,
                               quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of the days between consecutive logins."""
    gaps = churn.next_login(inputs.login_times(spark, folder)).where(F.col("next_login").isNotNull())
    qs = F.percentile_approx(F.col("gap_seconds") / 86400.0, list(quantiles), 10000)
    arr = gaps.agg(qs.alias("v"))
    return arr.select(F.posexplode("v").alias("i", "gap_days")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col("gap_days").cast("double"))


# Plans

def plan_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts per signup plan and each plan's share."""
    return plan_mix.plan_signups(inputs.signup(spark, folder))


def plan_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per 'X to Y': distinct customers and mean days from signup to the change."""
    parsed = inputs.staged(spark, folder, "account", "wall", "plan", "details", "details_is_object", types=[SIGN_UP, PLAN_CHANGE])
    return plan_mix.plan_transitions(bronze.plan_change(parsed), bronze.signup(parsed))


def plan_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan changes and distinct accounts per (from, to) pair."""
    return plan_mix.plan_transition_matrix(inputs.plan_change(spark, folder))


def signups_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Signup rows and distinct accounts per warehouse month and plan."""
    return plan_mix.signups_by_month(inputs.signup(spark, folder))


def plan_downgrades(spark: SparkSession, folder: str) -> DataFrame:
    """Changes to a cheaper plan per month, and how many of those accounts left soon after."""
    return plan_mix.plan_downgrades(inputs.plan_change(spark, folder), churn.churn_event(inputs.login_times(spark, folder)))


def orphan_plan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Plan changes of accounts that never signed up."""
    parsed = inputs.staged(spark, folder, "account", "level", "wall", "details", "details_is_object", types=[SIGN_UP, PLAN_CHANGE])
    return plan_mix.orphan_plan_changes(bronze.plan_change(parsed), bronze.signup(parsed))


def current_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's plan in effect at the end of the log and when it was set."""
    parsed = inputs.staged(spark, folder, "account", "wall", "plan", "details", "details_is_object", types=None)
    end = parsed.agg(F.max("wall")).scalar()
    return plan_mix.current_plan(bronze.signup(parsed), bronze.plan_change(parsed), end)


def plan_at_churn(spark: SparkSession, folder: str) -> DataFrame:
    """The plan each account was on at each of its churn events."""
    parsed = inputs.staged(spark, folder, "account", "wall", "plan", "details", "details_is_object")
    return plan_mix.plan_at_churn(churn.churn_event(bronze.login(parsed)), bronze.signup(parsed),
                                  bronze.plan_change(parsed))


def churn_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct churned accounts per warehouse month and plan at churn."""
    return plan_mix.churn_by_plan(plan_at_churn(spark, folder))


def plan_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active accounts per warehouse month and plan at their logins."""
    parsed = inputs.staged(spark, folder, "account", "wall", "plan", "details", "details_is_object")
    return plan_mix.plan_mix_monthly(bronze.login(parsed), bronze.signup(parsed), bronze.plan_change(parsed))


# Geography

def province_report(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Signups and never-churned accounts per province for one signup year."""
    parsed = inputs.staged(spark, folder, "account", "wall", "address", types=[SIGN_UP, LOGIN])
    by_year = geography.province_by_year(geography.user_location(bronze.signup(parsed)),
                                         churn.churn_event(bronze.login(parsed)))
    return geography.province_report(by_year, year)


def province_parse_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Each signup address with both province rules and whether they agree."""
    return geography.province_parse_compare(inputs.signup(spark, folder))


def churn_by_province_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct churned accounts per warehouse month and province of first signup."""
    parsed = inputs.staged(spark, folder, "account", "wall", "address", types=[SIGN_UP, LOGIN])
    return geography.churn_by_province_month(churn.churn_event(bronze.login(parsed)),
                                             geography.user_location(bronze.signup(parsed)))


# Profiles and data quality

def log_types(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct event types in the log."""
    return profiling.log_types(inputs.parsed(spark, folder))


def file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and top-level field: events carrying a non-null value."""
    return profiling.file_profile(inputs.lines(spark, folder))


def complete_columns_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type, the fields every event of the type carries."""
    return profiling.complete_columns_by_type(inputs.lines(spark, folder))


def drop_incomplete_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The wide event frame without the columns that hold any NULL; written once, as it is read twice."""
    return profiling.drop_incomplete_columns(stage_to_folder(spark, events_inferred(spark, folder), "events"))


def details_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type and kind of details: events and the longest text."""
    return profiling.details_shapes(inputs.events(spark, folder))


def events_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The wide event frame with UTC readings."""
    return profiling.events_inferred(inputs.parsed(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts delivered more than once, with copies and files."""
    return quality.duplicate_lines(inputs.lines(spark, folder))


def file_listing_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per file in the listing or the lines: lines, events and event-time range."""
    return quality.file_listing_check(inputs.lines(spark, folder), inputs.listing(spark, folder))


def late_lines(spark: SparkSession, folder: str, threshold_days: int = 7) -> DataFrame:
    """Events whose file landed more than the threshold after them."""
    return quality.late_lines(inputs.parsed(spark, folder), inputs.listing(spark, folder), threshold_days)


def event_time_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated event's time readings and month buckets."""
    return quality.event_time_forms(inputs.events(spark, folder))


def assumption_checks(spark: SparkSession, folder: str) -> DataFrame:
    """How often the data breaks each assumption of the analyses."""
    parsed = inputs.staged(spark, folder, "account", "wall", "address", "details", "details_is_object")
    login = bronze.login(parsed)
    return quality.assumption_checks(bronze.signup(parsed), login, bronze.plan_change(parsed),
                                     churn.churn_event(login))


def churn_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Churn risk of accounts active in the 90 days before the last judged month."""
    parsed = inputs.staged(spark, folder, "account", "wall", types=[SIGN_UP, LOGIN])
    return risk.churn_risk_scores(bronze.login(parsed), bronze.signup(parsed))


def login_client_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Logins and accounts per month by client, to watch producers and client changes."""
    return activity.login_client_mix(inputs.parsed(spark, folder))


def churn_by_cohort_month(spark: SparkSession, folder: str) -> DataFrame:
    """When each signup cohort churns: churned accounts by months since signup month."""
    parsed = inputs.staged(spark, folder, "account", "wall", types=[SIGN_UP, LOGIN])
    return activity.churn_by_cohort_month(bronze.signup(parsed), churn.churn_event(bronze.login(parsed)))
