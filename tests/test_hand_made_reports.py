"""Reports and tables with hand-made expected rows. All accounts, names and addresses are made up for the test."""

import hashlib
import hmac
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from churnscope.functions.pseudonym import pseudonym
from churnscope.operators import bronze, churn, geography, history, plan_mix, sharing, summary
from churnscope.plans import inputs, publishing
from churnscope.plans.tables import TableStore
from tests.helpers import make_lines, parsed_events, rows, ts


def login(account, date, **fields):
    return json.dumps({"log_type": "LOGIN", "date": date, "account": account, **fields})


def signup(account, date, plan, address="1 A St, Town, ON A1A 1A1"):
    return json.dumps({"log_type": "SIGN_UP", "date": date, "account": account, "plan": plan, "firstname": "F", "lastname": "L", "address": address})


def change(account, date, plan, change_date=None):
    return json.dumps({"log_type": "PLAN_CHANGE", "date": date, "account": account, "details": {"change_date": change_date, "from": "X", "to": plan}})


def listing(spark, files):
    return spark.createDataFrame(list(files.items()), "file_name string, landed string").select(
        "file_name", F.lit("activity").alias("kind"), F.col("landed").cast("timestamp_ntz").alias("landed_at"))


def test_churn_report_history_follows_late_files(spark):
    """a churns in January until a late file shows a login in February; b's churn appears only in a late file."""
    files = {"f1": [login("a", "2019-01-10T12:00:00Z"), login("z", "2019-02-20T12:00:00Z")], "f2": [login("z", "2019-03-25T12:00:00Z")],
             "f3": [login("a", "2019-02-01T12:00:00Z"), login("b", "2019-01-15T12:00:00Z")], "unlisted": [login("c", "2019-01-01T12:00:00Z")]}
    landed = listing(spark, {"f1": "2019-02-28T23:59:59", "f2": "2019-04-01T00:00:00", "f3": "2019-06-10T00:00:00", "empty": "2019-05-05T00:00:00"})
    logins = parsed_events(make_lines(spark, files)).select("account", F.col("wall").alias("date"), "source_file")
    jan, feb = ts("2019-01-01"), ts("2019-02-01")
    assert rows(history.churn_report_history(logins, landed)) == [
        (feb, jan, 1, 1),
        (ts("2019-04-01"), jan, 1, 0), (ts("2019-04-01"), feb, 1, 1),
        (ts("2019-05-01"), jan, 1, 0), (ts("2019-05-01"), feb, 1, 0),
        (ts("2019-06-01"), jan, 1, 0), (ts("2019-06-01"), feb, 2, 1)]


def test_last_report_equals_the_churn_of_all_files(spark, sf_small):
    logins = inputs.staged(spark, sf_small, "account", "wall", "source_file", types=["LOGIN"]).withColumnRenamed("wall", "date")
    files = inputs.listing(spark, sf_small)
    found = history.churn_report_history(logins, files)
    last = found.where(F.col("report_month") == found.agg(F.max("report_month")).scalar()).select("month", "churned_accounts")
    assert rows(last) == rows(churn.monthly_churn_count(churn.churn_event(logins.join(files, F.col("source_file") == F.col("file_name")))))


def test_plan_history_merges_equal_neighbours(spark):
    lines = [signup("a", "2019-01-01T00:00:00Z", "X"), signup("a", "2019-01-01T00:00:00Z", "X"), signup("a", "2019-01-05T00:00:00Z", "X"),
             change("a", "2019-02-01T00:00:00Z", "Y", "2019-01-20T00:00:00Z"), signup("a", "2019-01-20T00:00:00Z", "Z"),
             change("a", "2019-03-01T00:00:00Z", "x"), change("a", "2019-03-01T00:00:00Z", None), signup(None, "2019-01-01T00:00:00Z", "X")]
    parsed = parsed_events(make_lines(spark, {"f": lines}))
    assert rows(plan_mix.plan_history(bronze.signup(parsed), bronze.plan_change(parsed))) == [
        ("a", "X", ts("2019-01-01"), ts("2019-01-20")), ("a", "Y", ts("2019-01-20"), ts("2019-03-01")), ("a", "x", ts("2019-03-01"), None)]


def test_cube_counts_each_account_once_per_group(spark):
    """a changes its plan in February and churns then; b never signed up."""
    lines = [signup("a", "2019-01-01T00:00:00Z", "X"), change("a", "2019-02-10T00:00:00Z", "Y"), login("a", "2019-01-10T12:00:00Z"),
             login("a", "2019-02-01T12:00:00Z"), login("a", "2019-02-15T12:00:00Z"), login("a", "2019-02-15T12:00:00Z"),
             login("b", "2019-04-01T12:00:00Z"), login(None, "2019-04-01T12:00:00Z")]
    parsed = parsed_events(make_lines(spark, {"f": lines}))
    logins, signups = bronze.login(parsed), bronze.signup(parsed)
    cube = summary.bi_summary_cube(logins, signups, bronze.plan_change(parsed), churn.churn_event(logins), geography.user_location(signups))
    jan, feb, apr = ts("2019-01-01"), ts("2019-02-01"), ts("2019-04-01")
    assert rows(cube) == sorted([
        ("", None, None, None, 2, 1),
        ("month", jan, None, None, 1, 0), ("month", feb, None, None, 1, 1), ("month", apr, None, None, 1, 0),
        ("province", None, "ON", None, 1, 1), ("province", None, None, None, 1, 0),
        ("plan", None, None, "X", 1, 0), ("plan", None, None, "Y", 1, 1), ("plan", None, None, None, 1, 0),
        ("month,province", jan, "ON", None, 1, 0), ("month,province", feb, "ON", None, 1, 1), ("month,province", apr, None, None, 1, 0),
        ("month,plan", jan, None, "X", 1, 0), ("month,plan", feb, None, "X", 1, 0), ("month,plan", feb, None, "Y", 1, 1), ("month,plan", apr, None, None, 1, 0),
        ("province,plan", None, "ON", "X", 1, 0), ("province,plan", None, "ON", "Y", 1, 1), ("province,plan", None, None, None, 1, 0),
        ("month,province,plan", jan, "ON", "X", 1, 0), ("month,province,plan", feb, "ON", "X", 1, 0), ("month,province,plan", feb, "ON", "Y", 1, 1),
        ("month,province,plan", apr, None, None, 1, 0)], key=lambda r: tuple((v is None, str(v)) for v in r))


def test_threshold_returns_count_exact_gaps(spark):
    """Gaps of exactly 2 days, of 3.5 days, and a last login 4 days before the horizon."""
    dates = {"a": ["2019-01-01T00:00:00", "2019-01-03T00:00:00", "2019-01-03T00:00:00"], "b": ["2019-01-02T00:00:00", "2019-01-05T12:00:00"],
             "c": ["2019-01-07T00:00:00"]}
    parsed = parsed_events(make_lines(spark, {"f": [login(a, d) for a, own in dates.items() for d in own]}))
    found = rows(churn.threshold_returns(bronze.login(parsed), 5))
    assert found == [(1, 4, 2, 0.5), (2, 2, 1, 0.5), (3, 2, 1, 0.5), (4, 0, 0, None), (5, 0, 0, None)]


def test_thresholds_agree_with_churn_and_reactivations(spark, sf_small):
    logins = inputs.login_times(spark, sf_small)
    thirty = churn.threshold_returns(logins).where("days = 30").first()
    assert thirty.silences == churn.churn_event(logins).where("account IS NOT NULL").count()
    assert thirty.returned == churn.reactivations(logins).where("account IS NOT NULL").count()


def test_pseudonyms_are_standard_keyed_hashes(spark):
    accounts = ["300000000001", "", "é", None]
    df = spark.createDataFrame([(a,) for a in accounts], "account string")
    for secret in (b"made up", b"longer than a block " * 5):
        found = {r.account: r.p for r in df.select("account", pseudonym(F.col("account"), secret).alias("p")).collect()}
        assert found == {a: a if a is None else hmac.new(secret, a.encode(), hashlib.sha256).hexdigest() for a in accounts}


def test_shared_copy_gives_the_same_reports_without_personal_data(spark, sf_small):
    parsed = inputs.parsed(spark, sf_small)
    copy = sharing.shareable_events(parsed, b"made up")
    assert copy.count() == parsed.count()
    shared = copy.select("source_file", "line_no", F.to_json(F.struct("log_type", "date", "account", "level", "plan", F.when(
        F.col("log_type") == "PLAN_CHANGE", F.struct("change_date", F.col("from_plan").alias("from"), F.col("to_plan").alias("to"))).alias("details"))).alias("raw"))
    again = parsed_events(shared)

    def reports(events):
        logins = bronze.login(events)
        left = churn.churn_event(logins)
        return (rows(churn.monthly_churn_count(left)), rows(plan_mix.plan_signups(bronze.signup(events))),
                rows(plan_mix.churn_by_plan(plan_mix.plan_at_churn(left, bronze.signup(events), bronze.plan_change(events)))),
                rows(plan_mix.plan_transitions(bronze.plan_change(events), bronze.signup(events))))

    assert reports(again) == reports(parsed)
    odd = parsed_events(make_lines(spark, {"f": [signup("a", "2019-01-01T00:00:00Z", "X", "12 Long St, Town Ontario A1A 1A1"), login("a", "x", address="1 A St, Town, ON A1A 1A1")]}))
    assert [tuple(r) for r in sharing.shareable_events(odd, b"s").select("province", "change_date").collect()] == [(None, None)] * 2


def test_failed_text_keeps_the_old_table(spark):
    store = TableStore.fresh(spark, "texts")
    store.replace("numbers", spark.range(5))
    before = spark.catalog.currentDatabase()
    found = publishing.publish_texts(store, [
        ("doubled", "SELECT id * 2 AS id FROM numbers"), ("doubled", "SELECT missing FROM numbers"), ("doubled", "SELEC 1"),
        ("never", "SELECT * FROM nowhere"), ("doubled", "SELECT raise_error('stop') AS id FROM numbers"), ("few", "SELECT * FROM doubled WHERE id > 4")])
    assert rows(found.select("position", "table_name", "published", "row_count")) == [
        (1, "doubled", True, 5), (2, "doubled", False, 5), (3, "doubled", False, 5), (4, "never", False, None), (5, "doubled", False, 5), (6, "few", True, 2)]
    assert found.where("published = (error IS NULL)").count() == 6
    assert spark.catalog.currentDatabase() == before
    assert sorted(t.name for t in spark.catalog.listTables(store.database)) == ["doubled", "few", "numbers"]


def test_partitioned_table_is_swapped_whole(spark):
    store = TableStore.fresh(spark, "partitioned")
    first = store.replace_partitioned("t", spark.range(10).selectExpr("id", "id % 3 AS part"), ["part"])
    assert first.where("part = 1").count() == 3
    with pytest.raises(Exception, match="stop"):
        store.replace_partitioned("t", spark.range(4).selectExpr("id", "CAST(raise_error('stop') AS INT) AS part"), ["part"])
    assert store.read("t").count() == 10
    assert store.replace_partitioned("t", spark.range(4).selectExpr("id", "CAST(NULL AS INT) AS part"), ["part"]).count() == 4
    with pytest.raises(AnalysisException):
        store.read("missing")


@pytest.mark.parametrize("line, details, is_object", [
    ('{"x":{"details": {"q": 1}},"details":"web"}', "web", False),
    ('{"x":{"details": {"q": 1}},"details":null}', None, False),
    ('{"x":{"details": {"q": 1}}}', None, False),
    ('{"x":{"details": {"q": 1}},"details":{"a" : 1}}', '{"a" : 1}', True),
    ('{"details":{"a": 1},"x":{"details": {"q": 1}}}', '{"a": 1}', True),
    ('{"details": {"q": 1}, "details": {"z" : 2}}', '{"z" : 2}', True),
    ('{"details":"{\\"q\\":1}","x":{"details":{"q":1}}}', '{"q":1}', False),
])
def test_only_the_top_level_details_count(spark, line, details, is_object):
    parsed = parsed_events(make_lines(spark, {"f": [line]}))
    assert tuple(parsed.select("details", "details_is_object").first()) == (details, is_object)
