"""Bronze tables: one typed table per event type.

Each takes parsed events (``sources.events.parse_lines`` rows without a problem) and keeps every
event of its exact, case-sensitive type, repeats included. Times are wall
times: the clock as written, zone ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.timefmt import wall_time
from churnscope.sources.events import LOGIN, PLAN_CHANGE, SIGN_UP, plan_details

SIGNUP_COLUMNS = ("date", "account", "level", "plan", "firstname", "lastname", "address")
LOGIN_COLUMNS = ("date", "account", "level", "details")
PLAN_CHANGE_COLUMNS = ("date", "account", "level", "details_change_date", "details_from", "details_to")


def of_type(parsed: DataFrame, log_type: str) -> DataFrame:
    """Events of one exact event type."""
    return parsed.where(F.col("log_type") == F.lit(log_type))


def _fields(parsed: DataFrame, log_type: str, *names: str) -> DataFrame:
    present = [name for name in names if name in parsed.columns]
    return of_type(parsed, log_type).select(F.col("wall").alias("date"), *present)


def signup(parsed: DataFrame) -> DataFrame:
    """Signup events with their typed fields, as far as ``parsed`` has them."""
    return _fields(parsed, SIGN_UP, *SIGNUP_COLUMNS[1:])


def login(parsed: DataFrame) -> DataFrame:
    """Login events with their typed fields, as far as ``parsed`` has them; ``details`` stays text."""
    return _fields(parsed, LOGIN, *LOGIN_COLUMNS[1:])


def plan_change(parsed: DataFrame) -> DataFrame:
    """Plan changes with their ``details`` object flattened.

    When ``details`` is absent, JSON null or not an object, the three
    flattened columns are NULL.
    """
    d = plan_details()
    return _fields(parsed, PLAN_CHANGE, "account", "level", "details", "details_is_object").select(
        "date", "account", *[c for c in ("level",) if c in parsed.columns],
        wall_time(d["change_date"]).alias("details_change_date"),
        d["from"].alias("details_from"),
        d["to"].alias("details_to"))
