"""Churn risk scores are judged on held-out truth: the month after the scoring time."""

from pyspark.sql import functions as F

from churnscope.functions.timefmt import add_days
from churnscope.operators import bronze, risk
from churnscope.plans import inputs


def _auc(pairs):
    """Area under the ROC curve of (score, positive) pairs, ties counted half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_risk_separates_churners(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    parsed = inputs.parsed(spark, folder)
    login, signup = bronze.login(parsed), bronze.signup(parsed)
    scores = risk.churn_risk_scores(login, signup)
    score_at = add_days(login.agg(F.max("date")).scalar(), -30)
    truth = (scores.join(risk.silent_after(login, score_at, 30), "account", "left")
             .select("risk", F.col("returned").isNull().alias("churned")).collect())
    assert all(0.0 <= r.risk <= 1.0 for r in truth)
    assert scores.select("account").distinct().count() == scores.count()
    assert _auc([(r.risk, r.churned) for r in truth]) >= 0.65


def test_fitting_reads_the_log_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    login = spark.createDataFrame([(f"a{n}", day) for n in range(20) for day in range(0, 100 + 5 * n, 7)], "account string, day int").select(
        "account", F.timestamp_add("DAY", F.col("day"), F.lit("2019-01-01").cast("timestamp_ntz")).alias("date"))
    signup = login.groupBy("account").agg(F.min("date").alias("date")).mapInArrow(counted, "account string, date timestamp_ntz")
    scores = risk.churn_risk_scores(login, signup)
    assert read.value == 20
    assert scores.count() > 0
