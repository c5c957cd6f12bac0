"""Run one job over a landed log from the command line.

    python -m churnscope warehouse_refresh /data/landed
    python -m churnscope monthly_churn_rate /data/landed --output /data/reports/churn_rate

Without ``--output`` the first rows are printed. ``spark.checkpoint.dir``
must name a shared folder for jobs that write tables or state.
"""

from __future__ import annotations

import argparse
import inspect

from churnscope.plans import exploration, incremental, reports, warehouse
from churnscope.session import build_session

JOB_MODULES = (warehouse, reports, exploration, incremental)


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, folder)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print or write its result."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="churnscope", description="Run one churnscope job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the landed line tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session()
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
