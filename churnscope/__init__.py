"""churnscope: subscription event-log analytics on Spark.

The package turns folders of JSON-lines account events (signups, logins and
plan changes) into raw, bronze, silver and gold tables and reports on
inactivity-based churn, monthly activity, plan mix and geography.

Layout:
    sources    reading landed log lines, validating and parsing them
    functions  column expressions shared by the analyses (time readings,
               address parsing)
    operators  DataFrame -> DataFrame analyses
    plans      jobs that read a folder, build tables and publish them
    streaming  Structured Streaming versions of the ingest and reports
"""

__version__ = "0.1.0"
