"""One table of distinct accounts by month, province and plan, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.timefmt import warehouse_month
from churnscope.operators.geography import first_province
from churnscope.operators.plan_mix import account_months_by_plan, plan_at_churn


def bi_summary_cube(login: DataFrame, signup: DataFrame, plan_change: DataFrame, churn: DataFrame, location: DataFrame) -> DataFrame:
    """Active and churned accounts for all eight groupings of month, province and plan.

    Logins are first reduced to one row per account, month and plan, and those to one row per account
    and grouping of month and plan. An account has one province, so counts by province add
    up to those without it, and that half of the groupings is summed from the other.
    """
    active = account_months_by_plan(login.where(F.col("account").isNotNull()), signup, plan_change).withColumn("churned", F.lit(0))
    left = plan_at_churn(churn.where(F.col("account").isNotNull()), signup, plan_change).select(
        "account", warehouse_month("churn_date").alias("month"), "plan", F.lit(1).alias("churned"))
    facts = active.unionByName(left).groupBy("account", "month", "plan").agg(F.max("churned").alias("churned"))
    # The two low bits tell which of month (2) and plan (1) a row leaves out.
    sets = [["account", "month", "plan"], ["account", "month"], ["account", "plan"], ["account"]]
    per_account = (facts.groupingSets([[F.col(c) for c in s] for s in sets], "account", "month", "plan")
                   .agg(F.grouping_id().alias("left_out"), F.max("churned").alias("churned")))
    by_province = (per_account.join(first_province(location), "account", "left").groupBy("left_out", "month", "plan", "province")
                   .agg(F.count("*").alias("active_accounts"), F.sum("churned").alias("churned_accounts"))
                   .withColumn("by_province", F.lit(True)))
    overall = (by_province.groupBy("left_out", "month", "plan")
               .agg(F.sum("active_accounts").alias("active_accounts"), F.sum("churned_accounts").alias("churned_accounts"))
               .withColumns({"province": F.lit(None).cast("string"), "by_province": F.lit(False)}))
    grouped_by = F.concat_ws(",", F.when(F.col("left_out").bitwiseAND(2) == 0, "month"), F.when(F.col("by_province"), "province"),
                             F.when(F.col("left_out").bitwiseAND(1) == 0, "plan"))
    return by_province.unionByName(overall).select(grouped_by.alias("grouped_by"), "month", "province", "plan", "active_accounts", "churned_accounts")
