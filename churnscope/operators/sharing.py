"""A copy of the log without personal data that gives the same churn and plan results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.address import warehouse_province
from churnscope.functions.pseudonym import pseudonym
from churnscope.functions.timefmt import wall_time
from churnscope.sources.events import PLAN_CHANGE, SIGN_UP, plan_details


def shareable_events(parsed: DataFrame, secret: bytes) -> DataFrame:
    """Every event with a pseudonym for its account and only the fields that churn and plan reports need.

    Names, addresses, network addresses and other details are left out. Of an
    address only a province of two letters remains; anything longer could be
    part of the address.
    """
    province, d = warehouse_province("address"), plan_details()
    signed_up, changed = F.col("log_type") == SIGN_UP, F.col("log_type") == PLAN_CHANGE
    return parsed.select(
        "source_file", "line_no", "log_type", "date", pseudonym(F.col("account"), secret).alias("account"), "level", "plan",
        F.when(signed_up & province.rlike(r"\A[A-Za-z]{2}\z"), province).alias("province"),
        F.when(changed & wall_time(d["change_date"]).isNotNull(), d["change_date"]).alias("change_date"),
        F.when(changed, d["from"]).alias("from_plan"), F.when(changed, d["to"]).alias("to_plan"))
