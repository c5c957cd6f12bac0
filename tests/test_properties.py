"""Laws the results obey, checked on generated logs and against brute force.

The generated accounts and times are made up for the test.
"""

import random

from pyspark.sql import functions as F

from churnscope.operators import bronze, churn, geography, plan_mix
from tests.helpers import make_lines, parsed_events, rows


def _random_log(seed, accounts=12, logins=400):
    rnd = random.Random(seed)
    lines = []
    for _ in range(logins):
        acct = "hot" if rnd.random() < 0.3 else f"a{rnd.randrange(accounts)}"
        day = rnd.choice([rnd.randrange(0, 200), 30 * rnd.randrange(0, 7)])
        lines.append('{"log_type":"LOGIN","date":"2019-%02d-%02dT%02d:00:00Z","account":"%s"}'
                     % (1 + day // 28, 1 + day % 28, rnd.choice([0, 0, 12, 23]), acct))
    for i in range(accounts):
        lines.append('{"log_type":"SIGN_UP","date":"2019-01-0%dT00:00:00Z","account":"a%d","plan":"%s",'
                     '"address":"1 A St, Town, %s K1A 1A1"}' % (1 + i % 9, i, rnd.choice("XY"), rnd.choice(["ON", "QC"])))
    return lines


def _brute_force_churn(login_rows, gap_days=30):
    import datetime
    gap = datetime.timedelta(days=gap_days)
    by_account = {}
    for acct, t in login_rows:
        by_account.setdefault(acct, []).append(t)
    horizon = max(t for _, t in login_rows)
    out = set()
    for acct, times in by_account.items():
        for t in times:
            if horizon - t > gap and not any(t < u <= t + gap for u in times):
                out.add((acct, t))
    return out


def test_churn_matches_brute_force_for_any_bucket(spark):
    for seed in range(3):
        parsed = parsed_events(make_lines(spark, {"f": _random_log(seed)}))
        login = bronze.login(parsed)
        expected = _brute_force_churn([(r.account, r.date) for r in login.collect()])
        for bucket_hours in (1, 24, 24 * 30):
            s = churn.login_successors(login.select("account", "date"), bucket_seconds=bucket_hours * 3600)
            limit = F.timestamp_add("DAY", F.lit(30), F.col("date"))
            h = churn.horizon(login)
            got = {(r.account, r.date) for r in
                   s.where((F.col("next_date").isNull() | (F.col("next_date") > limit)) & (h > limit)).collect()}
            assert got == expected
        assert {(r.account, r.churn_date) for r in churn.churn_event(login).collect()} == expected


def test_line_order_and_file_split_do_not_matter(spark):
    log = _random_log(7)
    shuffled = log[:]
    random.Random(1).shuffle(shuffled)
    one = parsed_events(make_lines(spark, {"f": log}))
    many = parsed_events(make_lines(spark, {"a": shuffled[:100], "b": shuffled[100:250], "c": shuffled[250:]}))
    for build in (lambda p: churn.churn_event(bronze.login(p)), churn.login_churn_flags,
                  lambda p: churn.next_login(bronze.login(p)).drop("next_login", "gap_seconds")):
        assert rows(build(one)) == rows(build(many))


def test_repeated_logins_leave_churn_unchanged(spark):
    log = _random_log(3)
    logins = [line for line in log if "LOGIN" in line]
    once = parsed_events(make_lines(spark, {"f": log}))
    twice = parsed_events(make_lines(spark, {"f": log, "g": logins}))
    assert rows(churn.churn_event(bronze.login(once))) == rows(churn.churn_event(bronze.login(twice)))


def test_bounds_and_shares(spark):
    parsed = parsed_events(make_lines(spark, {"f": _random_log(5)}))
    login, signup = bronze.login(parsed), bronze.signup(parsed)
    churn_events = churn.churn_event(login)
    by_year = geography.province_by_year(geography.user_location(signup), churn_events)
    assert all(0 <= r.active_users <= r.signups for r in by_year.collect())
    rates = churn.monthly_churn_rate(churn.monthly_active_accounts(login), churn.monthly_churn_count(churn_events))
    assert all(r.churn_rate is None or 0 <= r.churn_rate <= 1 for r in rates.collect())
    assert abs(sum(r.percent for r in plan_mix.plan_signups(signup).collect()) - 100) < 1e-9


def test_next_login_gives_all_but_one_tie_its_own_time(spark):
    lines = make_lines(spark, {"f": ['{"log_type":"LOGIN","date":"2019-01-01T00:00:00Z","account":"t"}'] * 3
                                  + ['{"log_type":"LOGIN","date":"2019-01-05T00:00:00Z","account":"t"}']})
    out = churn.next_login(bronze.login(parsed_events(lines))).collect()
    gaps = sorted(r.gap_seconds if r.gap_seconds is not None else -1 for r in out)
    assert gaps == [-1, 0, 0, 4 * 86400]


def test_plan_as_of_matches_brute_force(spark):
    import datetime

    rnd = random.Random(21)
    base = datetime.datetime(2019, 1, 1)
    signups, changes, points = [], [], []
    for a in range(6):
        acct = f"p{a}"
        for _ in range(rnd.randint(0, 2)):
            signups.append((base + datetime.timedelta(minutes=rnd.randrange(0, 60 * 24 * 40)), acct, rnd.choice("XYZ")))
        for _ in range(rnd.randint(0, 6)):
            at = base + datetime.timedelta(minutes=rnd.randrange(0, 60 * 24 * 40))
            changes.append((at, acct, at if rnd.random() < 0.8 else None, rnd.choice(["X", "Y", "Z", None])))
        for _ in range(rnd.randint(5, 40)):
            points.append((acct, base + datetime.timedelta(minutes=rnd.randrange(-600, 60 * 24 * 45))))
    # A boundary inside an hour that has points on both sides of it.
    signups.append((base + datetime.timedelta(hours=9), "q", "X"))
    changes.append((base + datetime.timedelta(hours=10, minutes=30), "q", None, "Y"))
    points += [("q", base + datetime.timedelta(hours=h, minutes=m)) for h, m in ((8, 0), (10, 10), (10, 50), (10, 30))]
    signup = spark.createDataFrame(signups, "date timestamp_ntz, account string, plan string")
    change = spark.createDataFrame(
        changes, "date timestamp_ntz, account string, details_change_date timestamp_ntz, details_to string")
    pts = spark.createDataFrame(points, "account string, t timestamp_ntz")
    got = sorted((r.account, r.t, r.plan) for r in plan_mix.plan_as_of(
        pts, plan_mix.plan_intervals(plan_mix.plan_events(signup, change)), "t").collect())

    def plan_at(acct, t):
        cands = [(d, 0, p) for d, a, p in signups if a == acct and p is not None and d <= t]
        cands += [((cd or d), 1, p) for d, a, cd, p in changes if a == acct and p is not None and (cd or d) <= t]
        return max(cands)[2] if cands else None

    expected = sorted((a, t, plan_at(a, t)) for a, t in points)
    assert got == expected


def test_plan_mix_monthly_matches_brute_force(spark):
    import datetime

    rnd = random.Random(5)
    base = datetime.datetime(2019, 1, 30)
    signups = [(base + datetime.timedelta(hours=9), "q", "X")]
    changes = [(base + datetime.timedelta(hours=10, minutes=30), "q", None, "Y")]
    logins = [("q", base + datetime.timedelta(hours=h, minutes=m)) for h, m in ((8, 0), (10, 10), (10, 50))]
    for a in range(5):
        acct = f"m{a}"
        for _ in range(rnd.randint(1, 2)):
            signups.append((base + datetime.timedelta(minutes=rnd.randrange(0, 60 * 24 * 10)), acct, rnd.choice("XY")))
        for _ in range(rnd.randint(0, 5)):
            at = base + datetime.timedelta(minutes=rnd.randrange(0, 60 * 24 * 10))
            changes.append((at, acct, at, rnd.choice(["X", "Y", "Z"])))
        logins += [(acct, base + datetime.timedelta(minutes=rnd.randrange(0, 60 * 24 * 12))) for _ in range(30)]
    signup = spark.createDataFrame(signups, "date timestamp_ntz, account string, plan string")
    change = spark.createDataFrame(
        changes, "date timestamp_ntz, account string, details_change_date timestamp_ntz, details_to string")
    login = spark.createDataFrame(logins, "account string, date timestamp_ntz")
    got = sorted((r.month, r.plan or "", r.accounts) for r in plan_mix.plan_mix_monthly(login, signup, change).collect())

    def plan_at(acct, t):
        cands = [(d, 0, p) for d, a, p in signups if a == acct and d <= t]
        cands += [((cd or d), 1, p) for d, a, cd, p in changes if a == acct and (cd or d) <= t]
        return max(cands)[2] if cands else None

    groups = {}
    for acct, t in logins:
        shifted = t + datetime.timedelta(hours=5)
        key = (datetime.datetime(shifted.year, shifted.month, 1), plan_at(acct, t) or "")
        groups.setdefault(key, set()).add(acct)
    assert got == sorted((m, p, len(a)) for (m, p), a in groups.items())


def test_province_rules_match_plain_python(spark):
    from churnscope.functions.address import exploration_province, warehouse_province

    def warehouse_rule(a):
        n = a.count(" ")
        if n < 2:
            return None
        token = a.split(" ")[n - 2]
        if len(token) > 2:
            parts = token.split(",")
            return parts[1] if len(parts) > 1 else ""
        return token

    def exploration_rule(a):
        fields = a.split(" ")
        if len(fields) < 3:
            return None
        token = fields[-3]
        return token[-2:] if len(token) > 2 else token

    rnd = random.Random(8)
    # Made-up addresses from a small alphabet, so spaces and commas collide often.
    addresses = ["".join(rnd.choice("ab ,ON") for _ in range(rnd.randint(0, 14))) for _ in range(600)]
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    got = {(r[0], r[1], r[2]) for r in
           df.select("address", warehouse_province("address"), exploration_province("address")).collect()}
    assert got == {(a, warehouse_rule(a), exploration_rule(a)) for a in addresses}


def test_time_readings_match_plain_python(spark):
    import datetime

    from churnscope.functions.timefmt import utc_time, wall_time

    rnd = random.Random(13)
    texts, expected = [], []
    for _ in range(400):
        clock = datetime.datetime(2018, 10, 1) + datetime.timedelta(seconds=rnd.randrange(0, 460 * 86400))
        millis = rnd.choice([None, rnd.randrange(0, 1000)])
        offset = rnd.choice([None, "Z", "+00:00", "-05:00", "+0530", "-0330"])
        sep = rnd.choice(["T", " "])
        text = clock.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
        wall = clock
        if millis is not None:
            text += f".{millis:03d}"
            wall = clock + datetime.timedelta(milliseconds=millis)
        shift = datetime.timedelta(0)
        if offset and offset != "Z":
            sign = -1 if offset[0] == "-" else 1
            digits = offset[1:].replace(":", "")
            shift = sign * datetime.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
        text += offset or ""
        texts.append(text)
        expected.append((text, wall, wall - shift))
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = {(r[0], r[1], r[2]) for r in df.select("d", wall_time("d"), utc_time("d")).collect()}
    assert got == set(expected)


def test_plan_mix_tells_plans_of_one_day_apart(spark):
    signup = spark.createDataFrame([("a", "2019-01-30 10:00:00", "X")], "account string, date string, plan string")
    change = spark.createDataFrame([("a", "2019-01-31 12:00:00", "Y"), ("a", "2019-01-31 13:00:00", "Z")],
                                   "account string, date string, details_to string").withColumn("details_change_date", F.lit(None).cast("timestamp_ntz"))
    # No login falls under Y. The last one is in the warehouse's February.
    login = spark.createDataFrame([("a", "2019-01-30 09:59:59"), ("a", "2019-01-31 11:59:59"), ("a", "2019-01-31 13:00:00"),
                                   ("a", "2019-01-31 19:00:00"), (None, "2019-01-31 11:00:00"), ("a", None)], "account string, date string")
    login, signup, change = (df.withColumn("date", F.col("date").cast("timestamp_ntz")) for df in (login, signup, change))
    got = {(r.month.month, r.plan): r.accounts for r in plan_mix.plan_mix_monthly(login, signup, change).collect()}
    assert got == {(1, None): 1, (1, "X"): 1, (1, "Z"): 1, (2, "Z"): 1}
