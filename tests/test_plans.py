"""Physical plans stay on the JVM and shuffle where intended."""

import contextlib
import io

from pyspark.sql import functions as F

from churnscope.operators import bronze, churn, geography, plan_mix, quality
from churnscope.plans import inputs, reports
from tests.helpers import make_lines, parsed_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_core_plans_have_no_python(spark, sf_small):
    parsed = inputs.parsed(spark, sf_small)
    login, signup = bronze.login(parsed), bronze.signup(parsed)
    churn_events = churn.churn_event(login)
    for df in (churn_events, churn.login_churn_flags(parsed), churn.next_login(login),
               geography.province_by_year(geography.user_location(signup), churn_events)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_churn_windows_see_one_row_per_account_and_day(spark, sf_small):
    plan = _plan(churn.churn_event(bronze.login(inputs.parsed(spark, sf_small))))
    assert "Join" not in plan
    assert plan.index("partial_min(date") < plan.index("lead(first")


def test_single_branch_reports_parse_once_and_write_nothing(spark, sf_small, monkeypatch):
    monkeypatch.setattr(inputs, "stage_to_folder", None)
    for report in (reports.monthly_active_accounts, reports.daily_active_accounts, reports.log_types, reports.plan_signups,
                   reports.login_client_mix, reports.events_inferred, reports.signups_by_month):
        plan = _plan(report(spark, sf_small))
        operators = plan[plan.index("\n(1) "):]
        # One parse for each of the two line tables at most.
        assert 1 <= operators.count("from_json(ArrayType") <= 2


def test_staged_scans_hold_only_what_the_report_uses(spark, sf_small):
    plan = _plan(churn.churn_event(inputs.login_times(spark, sf_small)))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("raw" not in s and "details" not in s for s in schemas)
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert partition_filters and all("= LOGIN)" in line for line in partition_filters)


def _small_log(spark):
    return make_lines(spark, {"a.jsonl": ['{"log_type":"SIGN_UP","date":"2019-01-01T00:00:00Z","account":"a","plan":"BASIC"}',
                                          '{"log_type":"LOGIN","date":"2019-01-02T00:00:00Z","account":"a"}']})


def test_plan_mix_joins_no_logins(spark):
    parsed = parsed_events(_small_log(spark))
    plan = _plan(plan_mix.plan_mix_monthly(bronze.login(parsed), bronze.signup(parsed), bronze.plan_change(parsed)))
    assert "Join" not in plan


def test_late_lines_reads_each_time_once(spark):
    listing = spark.createDataFrame([("a.jsonl", "2019-02-01")], "file_name string, landed_at string")
    listing = listing.withColumn("landed_at", F.to_timestamp_ntz("landed_at"))
    plan = _plan(quality.late_lines(parsed_events(_small_log(spark)), listing))
    # One for the offset from UTC, one for the threshold.
    assert plan[plan.index("\n(1) "):].count("timestampadd") == 2
