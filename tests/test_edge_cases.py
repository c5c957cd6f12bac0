"""Odd lines and field forms. Every line here is made up for the test."""

import pytest
from pyspark.sql import functions as F

from churnscope.functions.address import exploration_province, warehouse_province
from churnscope.functions.timefmt import days_floored, days_truncated, utc_time, wall_time, warehouse_month
from churnscope.operators import bronze, churn, quality
from churnscope.plans import reports, warehouse
from churnscope.plans.tables import TableStore
from churnscope.plans.warehouse import write_events_by_type
from churnscope.session import new_work_location
from churnscope.sources.events import ingest, line_problem, parse_lines, quarantine
from tests.helpers import make_lines, parsed_events, rows, ts

ODD = [
    "",
    "   ",
    '{"log_t',
    "[1, 2]",
    '"just a string"',
    '{"log_type":"LOGIN","date":"2019-03-02T12:00:00.123Z","account":7,"level":null}',
    '  {"account": "b1", "log_type": "LOGIN", "date": "2019-03-02 12:00:00", "details": {"ip":"1.2.3.4","client":"web"}}  ',
    '{"log_type":"login","date":"2019-03-02T12:00:00Z","account":"b2"}',
    '{"log_type":"PLAN_CHANGE","date":"2019-03-02T12:00:00-05:00","account":"b3","details":"not an object"}',
    '{"log_type":"PLAN_CHANGE","date":"2019-03-02T12:00:00+00:00","account":"b3","details":{"change_date":"2019-03-01T00:00:00Z","from":null}}',
    '{"log_type":"LOGIN","account":"b4"}',
    '{"date":"Feb 1 2019","account":"b5"}',
]


def test_blank_lines_skipped_and_invalid_quarantined(spark):
    lines = make_lines(spark, {"f": ODD})
    assert sorted(r.line_no for r in ingest(lines).collect()) == list(range(6, 13))
    assert sorted(r.line_no for r in quarantine(lines).collect()) == [3, 4, 5]
    problems = {r.line_no: r.problem for r in parse_lines(lines).collect()}
    assert problems[1] == "blank" and problems[2] == "blank"
    assert [problems[i] for i in (3, 4, 5)] == ["not_json"] * 3
    assert all(problems[i] is None for i in range(6, 13))
    assert ingest(lines).where(F.col("line_no") == 7).first().raw == ODD[6]


def test_field_texts(spark):
    parsed = parsed_events(make_lines(spark, {"f": ODD}))
    login = {r.account: r for r in bronze.login(parsed).collect()}
    assert set(login) == {"7", "b1", "b4"}
    assert login["7"].date.isoformat(sep=" ") == "2019-03-02 12:00:00.123000" and login["7"].level is None
    assert login["b1"].details == '{"ip":"1.2.3.4","client":"web"}'
    assert login["b4"].date is None


def test_plan_change_details_only_from_objects(spark):
    parsed = parsed_events(make_lines(spark, {"f": ODD}))
    out = rows(bronze.plan_change(parsed).select("date", "details_change_date", "details_from", "details_to"))
    assert out == [(ts("2019-03-02 12:00"), ts("2019-03-01 00:00"), None, None),
                   (ts("2019-03-02 12:00"), None, None, None)]


def test_time_readings(spark):
    texts = ["2019-03-02T12:00:00Z", "2019-03-02T12:00:00.123Z", "2019-03-02T12:00:00+00:00",
             "2019-03-02T12:00:00-05:00", "2019-03-02 12:00:00", "Feb 1 2019", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = rows(df.select("d", wall_time("d").alias("w"), utc_time("d").alias("u")))
    expected = sorted([
        ("2019-03-02T12:00:00Z", ts("2019-03-02 12:00"), ts("2019-03-02 12:00")),
        ("2019-03-02T12:00:00.123Z", ts("2019-03-02 12:00:00.123"), ts("2019-03-02 12:00:00.123")),
        ("2019-03-02T12:00:00+00:00", ts("2019-03-02 12:00"), ts("2019-03-02 12:00")),
        ("2019-03-02T12:00:00-05:00", ts("2019-03-02 12:00"), ts("2019-03-02 17:00")),
        ("2019-03-02 12:00:00", ts("2019-03-02 12:00"), ts("2019-03-02 12:00")),
        ("Feb 1 2019", None, None), (None, None, None)], key=lambda r: tuple((v is None, str(v)) for v in r))
    assert got == expected


def test_day_counting_and_month_shift(spark):
    df = spark.createDataFrame([("2019-01-15 10:00:00", "2019-01-25 09:00:00"),
                                ("2019-01-15 10:00:00", "2019-01-14 22:00:00")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert rows(df.select(days_truncated("a", "b"), days_floored("a", "b"))) == [(0, -1), (9, 9)]
    m = spark.createDataFrame([("2019-01-31 21:00:00",)], "t string").select(
        warehouse_month(F.col("t").cast("timestamp_ntz")))
    assert m.first()[0].isoformat() == "2019-02-01T00:00:00"


def test_province_rules(spark):
    addresses = ["1 A St, Town, ON K1A 1A1", "2 B St, Town,YT Y1A 2B3", "5 C Rd,Town,NS B3H 1A1",
                 "1 A St, Ottawa, Ontario K1A 0B1", "1 A St, Ottawa, ON K1A0B1", "General Delivery", None,
                 "1 A St,  Town, on K1A 1A1"]
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    got = {r[0]: (r[1], r[2]) for r in
           df.select("address", warehouse_province("address"), exploration_province("address")).collect()}
    assert got["1 A St, Town, ON K1A 1A1"] == ("ON", "ON")
    assert got["2 B St, Town,YT Y1A 2B3"] == ("YT", "YT")
    assert got["5 C Rd,Town,NS B3H 1A1"] == ("Town", "NS")
    assert got["1 A St, Ottawa, Ontario K1A 0B1"] == ("", "io")
    assert got["1 A St, Ottawa, ON K1A0B1"] == ("", "a,")
    assert got["General Delivery"] == (None, None)
    assert got[None] == (None, None)
    assert got["1 A St,  Town, on K1A 1A1"] == ("on", "on")


def test_logins_spanning_under_gap_give_no_churn(spark):
    lines = make_lines(spark, {"f": [
        '{"log_type":"LOGIN","date":"2019-01-01T00:00:00Z","account":"c1"}',
        '{"log_type":"LOGIN","date":"2019-01-20T00:00:00Z","account":"c1"}']})
    parsed = parsed_events(lines)
    assert churn.churn_event(bronze.login(parsed)).count() == 0
    assert churn.login_churn_flags(parsed).count() == 0


def test_line_validation_reasons(spark):
    lines = make_lines(spark, {"f": ODD + ['{"log_type":"LOGIN","date":"2019-03-02T12:00:00Z"}']})
    got = {r.line_no: r.reason for r in quality.line_validation(lines).collect()}
    assert got == {1: "blank", 2: "blank", 3: "not_json", 4: "not_json", 5: "not_json",
                   8: "unknown_log_type", 11: "no_date", 12: "no_log_type", 13: "no_account"}


def test_results_do_not_depend_on_session_time_zone(spark):
    lines = make_lines(spark, {"f": [
        '{"log_type":"LOGIN","date":"2019-03-09T12:00:00-05:00","account":"z"}',
        '{"log_type":"LOGIN","date":"2019-03-10T12:00:00.5Z","account":"z"}',
        '{"log_type":"LOGIN","date":"2019-04-12 01:30:00","account":"z"}',
        '{"log_type":"LOGIN","date":"2019-11-03 01:30:00","account":"y"}',
        '{"log_type":"LOGIN","date":"2019-12-31T21:00:00Z","account":"y"}']})

    def results():
        parsed = parsed_events(lines)
        login = bronze.login(parsed)
        return (rows(churn.next_login(login)), rows(churn.churn_event(login)),
                rows(churn.monthly_active_accounts(login)), rows(churn.login_churn_flags(parsed)))

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = results()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert results() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_line_holds_exactly_one_json_object(spark):
    good = ['{"a":1}', "{}", ' {"a":"]x"} ', '{"a":{"b":[1]}}', '{"a":1,"a":2}']
    bad = ['{"a":1} {"b":2}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} x }', "{'a':1}", '{"a":NaN}', '{"a":1,}',
           "null", '{"a":1},null] }', "[ ]", '[{"a":1}]', "5", '"x"', '{"a":1']
    lines = make_lines(spark, {"f": good + bad})
    expected = [None] * len(good) + ["not_json"] * len(bad)
    assert [r.problem for r in parse_lines(lines).orderBy("line_no").collect()] == expected
    assert [r.p for r in lines.orderBy("line_no").select(line_problem("raw").alias("p")).collect()] == expected


def test_events_by_type_keeps_empty_types_and_keys_that_differ_in_case(spark):
    lines = make_lines(spark, {"f": ['{"log_type":"","Plan":"x","plan":"y"}', '{"a":1}', '{"log_type":"LOGIN"}']})
    path = new_work_location(spark, "test-types")
    assert rows(write_events_by_type(spark, lines, path)) == [("", 1), ("LOGIN", 1), (None, 1)]
    written = spark.read.parquet(path).where("log_type = ''").first()
    assert (written["Plan"], written["plan_2"]) == ("x", "y")


def test_logins_without_an_account_follow_each_other(spark):
    lines = make_lines(spark, {"f": [
        '{"log_type":"LOGIN","date":"2019-01-01T00:00:00Z"}', '{"log_type":"LOGIN","date":"2019-01-05T00:00:00Z"}',
        '{"log_type":"LOGIN","date":"2019-06-01T00:00:00Z","account":"a"}']})
    login = bronze.login(parsed_events(lines))
    assert rows(churn.churn_event(login)) == [(None, ts("2019-01-05 00:00"))]
    assert (None, ts("2019-01-01 00:00"), ts("2019-01-05 00:00"), 345600) in rows(churn.next_login(login))


def parses(df, name="from_json("):
    """How often the plan of ``df`` parses a line."""
    return df._jdf.queryExecution().optimizedPlan().toString().count(name)


def test_the_listing_check_parses_lines_once(spark):
    listing = spark.createDataFrame([("f", "k", None)], "file_name string, kind string, landed_at timestamp_ntz")
    assert parses(quality.file_listing_check(make_lines(spark, {"f": ["{}"]}), listing)) == 1


def test_line_validation_parses_lines_once(spark):
    assert parses(quality.line_validation(make_lines(spark, {"f": ["{}"]}))) == 1


def test_loading_parses_lines_once(spark):
    lines = make_lines(spark, {"f": ["{}"]})
    assert parses(ingest(lines)) == parses(quarantine(lines)) == 1


@pytest.fixture
def small_log(tmp_path):
    """A landing folder of one file with an event and a line that is none."""
    (tmp_path / "f.jsonl").write_text('{"log_type":"LOGIN","date":"2019-01-01T00:00:00Z","account":"1"}\n[1]\n')
    return str(tmp_path)


def parses_when_written(monkeypatch, method):
    """A list that gets, for each table written by this method of the store, how often its plan parses a line."""
    found, write = [], getattr(TableStore, method)

    def noting(store, name, df, *rest):
        found.append(parses(df))
        return write(store, name, df, *rest)

    monkeypatch.setattr(TableStore, method, noting)
    return found


def test_the_deduplicated_log_is_made_from_events_parsed_before(spark, small_log, monkeypatch):
    found = parses_when_written(monkeypatch, "replace_partitioned")
    warehouse.deduplicated_log(spark, small_log)
    assert found == [0]


def test_both_tables_of_a_load_are_made_from_lines_parsed_before(spark, small_log, monkeypatch):
    found = parses_when_written(monkeypatch, "stage")
    warehouse.log_ingest(spark, small_log)
    assert found == [0, 0]


def test_incomplete_columns_are_dropped_from_events_parsed_before(spark, small_log):
    assert parses(reports.drop_incomplete_columns(spark, small_log)) == 0
