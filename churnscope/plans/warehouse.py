"""The warehouse: raw, bronze, silver and gold tables and the dashboard reports.

The scheduled job reads the whole landed log and rebuilds seven tables in
dependency order:

    logs -> signup, login, plan_change -> churn_event, user_location -> province_by_year

Every table of a run is staged first and the whole set is published only
after every build succeeded, so a failure leaves all published tables as they
were. The dashboard reports then read the published tables.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import bronze, churn, geography, plan_mix, quality, redelivery, sharing, summary
from churnscope.plans import inputs
from churnscope.plans.tables import STAGING_SUFFIX, TableStore, stage_to_folder
from churnscope.session import new_work_location
from churnscope.sources.events import NOT_JSON, checked_lines, event_fields, ingest, parse_lines, quarantine
from churnscope.sources.lines import LINE_COLUMNS

WAREHOUSE_TABLES = ("logs", "signup", "login", "plan_change", "churn_event", "user_location",
                    "province_by_year")
DASHBOARD_REPORTS = ("monthly_churn_count", "monthly_churn_rate", "plan_signups", "plan_transitions",
                     "province_report")
QUARANTINE_TABLE = "quarantine"


def build_warehouse(store: TableStore, lines: DataFrame, gap_days: int = churn.DEFAULT_GAP_DAYS) -> None:
    """Stage all warehouse tables from ``lines``, then publish them together.

    Lines are parsed once into a staging events table; the raw, bronze, silver
    and gold tables are all built from staged tables, and the events staging
    table, made by this run, is dropped once they are published.
    """
    every = store.stage("events", parse_lines(lines))
    valid = every.where(F.col("problem").isNull())
    bronze_tables = store.stage_many({
        QUARANTINE_TABLE: every.where(F.col("problem") == NOT_JSON)
        .select(*LINE_COLUMNS, F.col("problem").alias("reason")),
        "logs": valid.select(*LINE_COLUMNS),
        "signup": bronze.signup(valid),
        "login": bronze.login(valid),
        "plan_change": bronze.plan_change(valid),
    })
    silver = store.stage_many({
        "churn_event": churn.churn_event(bronze_tables["login"], gap_days),
        "user_location": geography.user_location(bronze_tables["signup"]),
    })
    store.stage("province_by_year", geography.province_by_year(silver["user_location"], silver["churn_event"]))
    store.publish((QUARANTINE_TABLE, *WAREHOUSE_TABLES))
    store.drop("events" + STAGING_SUFFIX)


def warehouse_of(spark: SparkSession, folder: str) -> TableStore:
    """The lasting warehouse of a landed log: one database per folder."""
    return TableStore.lasting(spark, f"warehouse_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:32]}")


def refreshed_warehouse(spark: SparkSession, folder: str) -> TableStore:
    """The folder's warehouse as last published, built first where it has never been."""
    store = warehouse_of(spark, folder)
    if not all(store.exists(name) for name in WAREHOUSE_TABLES):
        build_warehouse(store, inputs.lines(spark, folder))
    return store


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the seven tables of the folder's warehouse; one row per table with its row count."""
    store = warehouse_of(spark, folder)
    build_warehouse(store, inputs.lines(spark, folder))
    return store.row_counts(WAREHOUSE_TABLES)


def dashboard_reports_from(store: TableStore) -> DataFrame:
    """Build and save the five dashboard reports from the published tables."""
    login = store.read("login")
    churn_events = store.read("churn_event")
    reports = {
        "monthly_churn_count": churn.monthly_churn_count(churn_events),
        "monthly_churn_rate": churn.monthly_churn_rate(churn.monthly_active_accounts(login),
                                                       churn.monthly_churn_count(churn_events)),
        "plan_signups": plan_mix.plan_signups(store.read("signup")),
        "plan_transitions": plan_mix.plan_transitions(store.read("plan_change"), store.read("signup")),
        "province_report": geography.province_report(store.read("province_by_year")),
    }
    store.replace_many(reports)
    return store.row_counts(DASHBOARD_REPORTS, label="report")


def dashboard_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and save the dashboard reports from the folder's last published refresh.

    The warehouse is refreshed first only where it has never been.
    """
    return dashboard_reports_from(refreshed_warehouse(spark, folder))


def deduplicated_log(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the log by event day with each event as first delivered; one row per kept event with its copies."""
    # Written once, since the events are read both to find repeats and to leave them out.
    events = stage_to_folder(spark, redelivery.identified(inputs.parsed(spark, folder)), "identified")
    kept = redelivery.first_of_identified(events, inputs.listing(spark, folder))
    return (TableStore.fresh(spark, "warehouse").replace_partitioned("deduplicated_log", kept, ["day"])
            .select("source_file", "line_no", "day", "copies"))


def plan_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every stretch of time an account spent on one plan."""
    parsed = inputs.parsed(spark, folder)
    return _publish_one(spark, "plan_history", plan_mix.plan_history(bronze.signup(parsed), bronze.plan_change(parsed)))


def bi_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return active and churned accounts by month, province and plan, with every subtotal."""
    parsed = inputs.staged(spark, folder, "account", "wall", "plan", "address", "details", "details_is_object")
    login, signup = bronze.login(parsed), bronze.signup(parsed)
    cube = summary.bi_summary_cube(login, signup, bronze.plan_change(parsed), churn.churn_event(login), geography.user_location(signup))
    return _publish_one(spark, "bi_summary_cube", cube)


def shareable_events(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Write and return a copy of the log without personal data.

    The same secret gives the same pseudonyms in every run. Without one, a
    random secret is used and forgotten. It is never written with the data,
    but query plans hold it, so keep plan logs of such a run to yourself.
    """
    copy = sharing.shareable_events(inputs.parsed(spark, folder), secret or secrets.token_bytes(32))
    return _publish_one(spark, "shareable_events", copy)


def _publish_one(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return TableStore.fresh(spark, "warehouse").replace(name, df)


def log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every valid line into the logs table; quarantine the rest.

    Lines are checked once and written with what is wrong with them; both tables are made from that.
    """
    store = TableStore.fresh(spark, "warehouse")
    checked = stage_to_folder(spark, checked_lines(inputs.lines(spark, folder)).select(*LINE_COLUMNS, "problem"), "checked")
    store.stage(QUARANTINE_TABLE, checked.where(F.col("problem") == NOT_JSON)
                .select(*LINE_COLUMNS, F.col("problem").alias("reason")))
    store.stage("logs", checked.where(F.col("problem").isNull()).select(*LINE_COLUMNS))
    store.publish((QUARANTINE_TABLE, "logs"))
    return store.read("logs")


def append_file(store: TableStore, lines: DataFrame, file_name: str) -> DataFrame:
    """Append one file's valid lines to the logs table and its invalid lines to the quarantine.

    Like the original loader, appending is not idempotent: appending a file
    twice adds its rows twice.
    """
    mine = lines.where(lines["source_file"] == file_name)
    store.append(QUARANTINE_TABLE, quarantine(mine))
    return store.append("logs", ingest(mine))


def table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the logs table by staged replace, twice: a rerun gives the same table."""
    store = TableStore.fresh(spark, "warehouse")
    lines = inputs.lines(spark, folder)
    store.replace("logs", ingest(lines))
    return store.replace("logs", ingest(lines))


def signup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the signup table."""
    return _publish_one(spark, "signup", inputs.signup(spark, folder))


def login_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the login table."""
    return _publish_one(spark, "login", inputs.login(spark, folder))


def plan_change_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the plan_change table."""
    return _publish_one(spark, "plan_change", inputs.plan_change(spark, folder))


def churn_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the churn_event table."""
    return _publish_one(spark, "churn_event", churn.churn_event(inputs.login(spark, folder)))


def user_location_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the user_location table."""
    return _publish_one(spark, "user_location", geography.user_location(inputs.signup(spark, folder)))


def province_by_year_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build both silver tables, then write and return the province_by_year table."""
    store = TableStore.fresh(spark, "warehouse")
    parsed = inputs.parsed(spark, folder)
    churn_events = store.replace("churn_event", churn.churn_event(bronze.login(parsed)))
    location = store.replace("user_location", geography.user_location(bronze.signup(parsed)))
    return store.replace("province_by_year", geography.province_by_year(location, churn_events))


def line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quarantine report: every problem line and its first reason."""
    return _publish_one(spark, "line_validation", quality.line_validation(inputs.lines(spark, folder)))


def column_names(fields: list[str]) -> dict[str, str]:
    """A column name per field; of fields that differ only in case, later ones get a number."""
    names, taken = {}, {"source_file", "line_no", "log_type", "folder"}
    for field in sorted(fields):
        name, number = field, 2
        while name.lower() in taken:
            name, number = f"{field}_{number}", number + 1
        taken.add(name.lower())
        names[field] = name
    return names


def write_events_by_type(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the events of a lines frame into one folder per event type under ``path``.

    Every top-level field seen in the log becomes a text column; the set of
    field names is collected first (it is bounded by the log's schema, not by
    its size). Folders are ``folder=is <exact text>``, and ``folder=none`` for
    a missing type, so that an empty text has its own. Returns events written
    per folder.
    """
    events = event_fields(lines)
    # Few sets of fields occur, so they are told apart before their names are.
    sets = events.select(F.map_keys("texts").alias("keys")).distinct()
    fields = [r[0] for r in sets.select(F.explode("keys")).distinct().collect()]
    columns = [F.element_at("texts", F.lit(field)).alias(name)
               for field, name in column_names([f for f in fields if f != "log_type"]).items()]
    log_type = F.element_at("texts", F.lit("log_type"))
    folder = F.coalesce(F.concat(F.lit("is "), log_type), F.lit("none"))
    (events.select("source_file", "line_no", log_type.alias("log_type"), *columns, folder.alias("folder"))
     .write.mode("errorifexists").partitionBy("folder").parquet(path))
    return spark.read.parquet(path).groupBy("log_type").agg(F.count("*").alias("events"))


def events_by_type_write(spark: SparkSession, folder: str) -> DataFrame:
    """Split the log into one folder per event type; one row per folder with its events."""
    return write_events_by_type(spark, inputs.lines(spark, folder), new_work_location(spark, "by_type"))
