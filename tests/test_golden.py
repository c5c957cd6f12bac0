"""A small hand-made log (all accounts, names and addresses are made up for the
test) whose results were worked out by hand, one account per edge case:

a1 out-of-order lines, last login near a month end, change after 9 d 23 h;
a2 a gap of exactly 30 days, city glued to the province, two plan changes;
a3 churns twice, a duplicate login, a change 12 h before signup;
a4 signs up and never logs in; a5 signs up on New Year's Eve (EST) with a
comma-glued address; a6 a -05:00 offset, a duplicate signup, a login exactly
on the cutoff; a7 no signup, sets the horizon, a LOGOUT that must not move it;
a8 retained under both definitions.
"""

import pytest
from pyspark.sql import functions as F

from churnscope.operators import bronze, churn, geography, plan_mix
from tests.helpers import make_lines, parsed_events, rows, ts

ACCOUNTS = [
    '{"log_type":"SIGN_UP","date":"2019-01-05T10:00:00Z","account":"a1","level":"INFO","plan":"X","firstname":"F1","lastname":"L1","address":"1 King St, Toronto, ON M5H 1A1"}',
    '{"log_type":"SIGN_UP","date":"2019-01-10T10:00:00Z","account":"a2","level":"INFO","plan":"Y","firstname":"F2","lastname":"L2","address":"2 Main St, Whitehorse,YT Y1A 2B3"}',
    '{"log_type":"SIGN_UP","date":"2019-01-15T10:00:00Z","account":"a3","level":"INFO","plan":"Y","firstname":"F3","lastname":"L3","address":"3 Elm Ave, Calgary, AB T2P 1J9"}',
    '{"log_type":"SIGN_UP","date":"2019-02-01T10:00:00Z","account":"a4","level":"INFO","plan":"X","firstname":"F4","lastname":"L4","address":"4 Bay St, Toronto, ON M5J 2N8"}',
    '{"log_type":"SIGN_UP","date":"2019-12-31T21:00:00Z","account":"a5","level":"INFO","plan":"Y","firstname":"F5","lastname":"L5","address":"5 Oak Rd,Halifax,NS B3H 1A1"}',
    '{"log_type":"SIGN_UP","date":"2019-03-01T10:00:00-05:00","account":"a6","level":"INFO","plan":"X","firstname":"F6","lastname":"L6","address":"6 O\'Neil Dr, Calgary, AB T2P 2M5"}',
    '{"log_type":"SIGN_UP","date":"2019-03-01T10:00:00-05:00","account":"a6","level":"INFO","plan":"X","firstname":"F6","lastname":"L6","address":"6 O\'Neil Dr, Calgary, AB T2P 2M5"}',
    '{"log_type":"SIGN_UP","date":"2019-05-20T08:00:00Z","account":"a8","level":"INFO","plan":"X","firstname":"F8","lastname":"L8","address":"8 Rue Peel, Montreal, QC H3A 1W9"}',
    '{"log_type":"PLAN_CHANGE","date":"2019-01-15T09:00:00Z","account":"a1","level":"INFO","details":{"change_date":"2019-01-15T09:00:00Z","from":"X","to":"Y"}}',
    '{"log_type":"PLAN_CHANGE","date":"2019-03-01T10:00:00Z","account":"a2","level":"INFO","details":{"change_date":"2019-03-01T10:00:00Z","from":"Y","to":"X"}}',
    '{"log_type":"PLAN_CHANGE","date":"2019-04-12T10:00:00Z","account":"a2","level":"INFO","details":{"change_date":"2019-04-10T10:00:00Z","from":"X","to":"Y"}}',
    '{"log_type":"PLAN_CHANGE","date":"2019-01-14T22:00:00Z","account":"a3","level":"INFO","details":{"change_date":"2019-01-14T22:00:00Z","from":"Y","to":"X"}}',
    '{"log_type":"PLAN_CHANGE","date":"2019-03-11T12:00:00Z","account":"a6","level":"INFO","details":{"change_date":"2019-03-11T12:00:00Z","from":"X","to":"Y"}}',
    '{"log_type":"PLAN_CHANGE","date":"2019-06-30T13:00:00Z","account":"a7","level":"INFO","details":{"change_date":"2019-06-30T13:00:00Z","from":"X","to":"Y"}}',
]
ACTIVITY = [
    '{"log_type":"LOGIN","date":"2019-01-31T21:00:00Z","account":"a1","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-01-05T10:00:00Z","account":"a1","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-03-02T12:00:00Z","account":"a2","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-04-01T12:00:00Z","account":"a2","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-04-20T12:00:00Z","account":"a2","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-05-15T12:00:00Z","account":"a2","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-06-10T12:00:00Z","account":"a2","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-01-15T10:00:00Z","account":"a3","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-03-01T02:00:00Z","account":"a3","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-03-01T02:00:00Z","account":"a3","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-05-31T12:00:00Z","account":"a6","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-06-30T12:00:00Z","account":"a7","level":"INFO"}',
    '{"log_type":"LOGIN","date":"2019-05-20T09:00:00Z","account":"a8","level":"INFO","details":"ok"}',
    '{"log_type":"LOGIN","date":"2019-06-05T09:00:00Z","account":"a8","level":"INFO","details":"ok"}',
    '{"log_type":"LOGOUT","date":"2019-08-30T12:00:00Z","account":"a7","level":"INFO"}',
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = make_lines(spark, {"accounts.log": ACCOUNTS, "activity.log": ACTIVITY})
    return parsed_events(lines).cache()


@pytest.fixture(scope="module")
def tables(parsed):
    login = bronze.login(parsed)
    return {"signup": bronze.signup(parsed), "login": login, "plan_change": bronze.plan_change(parsed),
            "churn": churn.churn_event(login), "flags": churn.login_churn_flags(parsed)}


def test_bronze_row_counts(parsed, tables):
    assert parsed.count() == 29
    assert tables["signup"].count() == 8
    assert tables["login"].count() == 14
    assert tables["plan_change"].count() == 6


def test_churn_event(tables):
    assert rows(tables["churn"]) == [("a1", ts("2019-01-31 21:00")), ("a3", ts("2019-01-15 10:00")),
                                     ("a3", ts("2019-03-01 02:00"))]


def test_monthly_churn_count_shifts_to_est(tables):
    assert rows(churn.monthly_churn_count(tables["churn"])) == [
        (ts("2019-01-01"), 1), (ts("2019-02-01"), 1), (ts("2019-03-01"), 1)]


def test_monthly_active_accounts(tables):
    assert rows(churn.monthly_active_accounts(tables["login"])) == [
        (ts("2019-01-01"), 2), (ts("2019-02-01"), 1), (ts("2019-03-01"), 2), (ts("2019-04-01"), 1),
        (ts("2019-05-01"), 3), (ts("2019-06-01"), 3)]


def test_monthly_churn_rate(tables):
    rate = churn.monthly_churn_rate(churn.monthly_active_accounts(tables["login"]),
                                    churn.monthly_churn_count(tables["churn"]))
    assert rows(rate) == [(ts("2019-01-01"), 0.5), (ts("2019-02-01"), 1.0), (ts("2019-03-01"), 0.5),
                          (ts("2019-04-01"), 0.0), (ts("2019-05-01"), 0.0), (ts("2019-06-01"), 0.0)]


def test_plan_signups_counts_distinct_accounts(tables):
    assert rows(plan_mix.plan_signups(tables["signup"])) == [("X", 4, 57.142857), ("Y", 3, 42.857143)]


def test_plan_transitions_truncates_days(tables):
    out = plan_mix.plan_transitions(tables["plan_change"], tables["signup"])
    assert rows(out) == [("X to Y", 3, 29.75), ("Y to X", 2, 25.0)]


def test_province_by_year_and_report(tables):
    location = geography.user_location(tables["signup"])
    by_year = geography.province_by_year(location, tables["churn"])
    assert rows(by_year) == [
        (ts("2019-01-01"), "AB", 2, 1), (ts("2019-01-01"), "ON", 2, 1), (ts("2019-01-01"), "QC", 1, 1),
        (ts("2019-01-01"), "YT", 1, 1), (ts("2020-01-01"), "Halifax", 1, 1)]
    assert rows(geography.province_report(by_year)) == [("AB", 2, 1), ("ON", 2, 1), ("QC", 1, 1), ("YT", 1, 1)]


def test_login_churn_flags(tables):
    flags = tables["flags"]
    assert flags.count() == 11
    assert flags.where("is_churn").count() == 5


def test_monthly_churn_dense(tables):
    assert rows(churn.monthly_churn_dense(tables["flags"])) == [
        ("2019-01-31", 2, 2, 1.0), ("2019-02-28", 1, 1, 1.0), ("2019-03-31", 1, 1, 1.0),
        ("2019-04-30", 0, 1, 0.0), ("2019-05-31", 1, 3, 0.333333)]


def test_plan_signup_share_counts_rows(parsed):
    assert rows(plan_mix.plan_signup_share(parsed)) == [("X", 5, 62.5), ("Y", 3, 37.5)]


def test_plan_change_mean_days_floors(parsed):
    assert rows(plan_mix.plan_change_mean_days(parsed)) == [("from-X-to-Y", 29.25), ("from-Y-to-X", 24.5)]


def test_province_signups_last_two_characters(parsed):
    assert rows(geography.province_signups(parsed)) == [("AB", 2), ("NS", 1), ("ON", 2), ("QC", 1), ("YT", 1)]


def test_retained_logins_and_active_provinces(parsed, tables):
    retained = churn.retained_logins(tables["flags"])
    assert rows(retained) == [("a8", ts("2019-05-20 09:00"), False)]
    assert rows(geography.province_active_accounts(parsed, retained)) == [("QC", 1)]


def test_user_location_rows(tables):
    assert geography.user_location(tables["signup"]).count() == 8
    assert tables["signup"].where(F.col("account") == "a6").select("date").first()[0].hour == 10
