"""Geography: provinces parsed from signup addresses and reports by province."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.address import exploration_province, warehouse_province
from churnscope.functions.timefmt import warehouse_month, warehouse_year


def user_location(signup: DataFrame) -> DataFrame:
    """Each signup row with its province by the warehouse rule."""
    return signup.select("account", "date", "address", warehouse_province("address").alias("province"))


def province_by_year(location: DataFrame, churn: DataFrame) -> DataFrame:
    """Per signup year and province: distinct accounts and those that never churned.

    The year is the warehouse year (wall time read as UTC-5). Distinct
    (year, province, account) triples are formed before the join, so the join
    and the counts work on one row per account and group.
    """
    members = location.select(warehouse_year("date").alias("year"), "province", "account").distinct()
    churned = churn.select("account").distinct().withColumn("churned", F.lit(True))
    return (members.join(churned, "account", "left")
            .groupBy("year", "province")
            .agg(F.count("account").alias("signups"),
                 F.count(F.when(F.col("churned").isNull(), F.col("account"))).alias("active_users")))


def province_report(by_year: DataFrame, year: int = 2019) -> DataFrame:
    """One year of ``province_by_year``, by province."""
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (by_year.where(F.col("year") == start)
            .select("province", "signups", "active_users")
            .orderBy(F.asc_nulls_last("province")))


def province_parse_compare(signup: DataFrame) -> DataFrame:
    """Each signup address with both provinces and whether they agree."""
    w, e = warehouse_province("address"), exploration_province("address")
    return signup.select("account", "address", w.alias("warehouse_province"), e.alias("exploration_province"),
                         F.coalesce(w == e, F.lit(False)).alias("agree"))


def exploration_signups(parsed: DataFrame) -> DataFrame:
    """Signup events with the exploration province: account, province."""
    return (parsed.where(F.col("log_type") == "SIGN_UP")
            .select("account", exploration_province("address").alias("province")))


def province_signups(parsed: DataFrame) -> DataFrame:
    """Distinct signed-up accounts per non-NULL exploration province."""
    return (exploration_signups(parsed).where(F.col("province").isNotNull())
            .groupBy("province").agg(F.count_distinct("account").alias("accounts")))


def province_active_accounts(parsed: DataFrame, retained: DataFrame) -> DataFrame:
    """Distinct signed-up accounts per province among accounts with retained logins."""
    kept = retained.select("account").distinct()
    return (exploration_signups(parsed).where(F.col("province").isNotNull())
            .join(kept, "account", "left_semi")
            .groupBy("province").agg(F.count_distinct("account").alias("accounts")))


def first_province(location: DataFrame) -> DataFrame:
    """Each account's province from its earliest signup (ties: smaller province, NULLs last)."""
    first = F.min(F.struct(F.col("date").isNull(), F.col("date"),
                           F.col("province").isNull(), F.col("province")))
    return location.groupBy("account").agg(first.alias("f")).select("account", F.col("f.province").alias("province"))


def churn_by_province_month(churn: DataFrame, location: DataFrame) -> DataFrame:
    """Distinct churned accounts per warehouse month and province of first signup."""
    return (churn.join(first_province(location), "account", "left")
            .groupBy(warehouse_month("churn_date").alias("month"), "province")
            .agg(F.count_distinct("account").alias("churned_accounts")))
