"""The approximate reports stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F

from churnscope.plans import reports


def test_monthly_active_accounts_approx(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r.month: r.accounts for r in reports.monthly_active_accounts(spark, folder).collect()}
    approx = {r.month: r.accounts for r in reports.monthly_active_accounts_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        if n < 100:
            assert approx[month] == n
        else:
            assert abs(approx[month] - n) <= 0.05 * n


def test_login_gap_quantiles_approx(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    gaps = sorted(r.g for r in reports.next_login(spark, folder).where(F.col("next_login").isNotNull())
                  .select((F.col("gap_seconds") / 86400.0).alias("g")).collect())

    def exact(q):
        return gaps[max(0, math.ceil(q * len(gaps)) - 1)]

    got = {r.quantile: r.gap_days for r in reports.login_gap_quantiles_approx(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        within = abs(value - exact(q)) <= 0.05 * abs(exact(q))
        between = exact(max(q - 0.01, 0)) <= value <= exact(min(q + 0.01, 1))
        assert within or between
