"""Churn risk: score recently active accounts by their chance of going silent.

With H the horizon (latest login) and S = H - gap, the accounts scored are
those that logged in during the ``lookback_days`` up to S. Their features use
only events dated at or before S. The model is learned one gap earlier: the
accounts active in the lookback up to S - gap, labelled by whether they had no
login in (S - gap, S], with features as of S - gap. Everything is computed
with per-account aggregates and Spark ML, so it scales with the log.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.timefmt import MICROS_PER_DAY, add_days

FEATURES = ("days_since_last", "logins_7", "logins_30", "logins_90", "active_days_90", "mean_gap_days",
            "tenure_days", "has_signup")


def _days(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)


def features_as_of(login: DataFrame, signup: DataFrame, at: Column, lookback_days: int = 90) -> DataFrame:
    """Per account active in (at - lookback, at]: activity features from events up to ``at``."""
    logins = login.where(F.col("date").isNotNull() & (F.col("date") <= at)).select("account", "date")
    window_start = add_days(at, -lookback_days)
    recent = F.col("date") > window_start
    per_account = logins.groupBy("account").agg(
        F.max("date").alias("last_login"), F.min(F.when(recent, F.col("date"))).alias("first_login"),
        F.count_if(F.col("date") > add_days(at, -7)).alias("logins_7"),
        F.count_if(F.col("date") > add_days(at, -30)).alias("logins_30"),
        F.count_if(recent).alias("logins_90"),
        F.count_distinct(F.when(recent, F.to_date("date"))).alias("active_days_90"))
    active = per_account.where(F.col("last_login") > window_start)
    firsts = (signup.where(F.col("date").isNotNull() & (F.col("date") <= at))
              .groupBy("account").agg(F.min("date").alias("first_signup")))
    out = active.join(firsts, "account", "left")
    span = _days(F.col("first_login"), F.col("last_login"))
    return out.select(
        "account",
        _days(F.col("last_login"), at).alias("days_since_last"),
        F.col("logins_7").cast("double"), F.col("logins_30").cast("double"), F.col("logins_90").cast("double"),
        F.col("active_days_90").cast("double"),
        F.when(F.col("logins_90") > 1, span / (F.col("logins_90") - 1)).otherwise(F.lit(float(lookback_days)))
        .alias("mean_gap_days"),
        F.coalesce(_days(F.col("first_signup"), at), F.lit(0.0)).alias("tenure_days"),
        F.col("first_signup").isNotNull().cast("double").alias("has_signup"))


def silent_after(login: DataFrame, at: Column, gap_days: int) -> DataFrame:
    """Accounts with at least one login in (at, at + gap]: ``returned`` true."""
    return (login.where((F.col("date") > at) & (F.col("date") <= add_days(at, gap_days)))
            .select("account").distinct().withColumn("returned", F.lit(True)))


def churn_risk_scores(login: DataFrame, signup: DataFrame, gap_days: int = 30,
                      lookback_days: int = 90) -> DataFrame:
    """Risk in [0, 1] of no login in the ``gap_days`` after S, per account active before S."""
    horizon = login.agg(F.max("date")).scalar()
    score_at = add_days(horizon, -gap_days)
    train_at = add_days(score_at, -gap_days)
    train = (features_as_of(login, signup, train_at, lookback_days)
             .join(silent_after(login, train_at, gap_days), "account", "left")
             .withColumn("label", F.col("returned").isNull().cast("double"))
             # Fitting reads the features several times.
             .persist())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    train.unpersist()
    scored = model.transform(features_as_of(login, signup, score_at, lookback_days))
    return scored.select("account", vector_to_array("probability")[1].alias("risk"))
