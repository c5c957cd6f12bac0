"""Publishing warehouse tables from plain SQL texts: add a text, get a table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from churnscope.plans.tables import TableStore
from churnscope.plans.warehouse import refreshed_warehouse

PROVINCE_BY_DAY = """
SELECT to_date(date) AS day, province, count(DISTINCT account) AS accounts
FROM user_location GROUP BY 1, 2
"""
# An example of texts that build on each other. The third names a column that user_location lacks:
# its table stays as it was, and the fourth still runs.
EXAMPLE_TEXTS = (
    ("province_by_day", PROVINCE_BY_DAY),
    ("province_peak", "SELECT province, max(accounts) AS accounts FROM province_by_day GROUP BY province"),
    ("province_by_day", "SELECT to_date(date) AS day, region, count(DISTINCT account) AS accounts FROM user_location GROUP BY 1, 2"),
    ("province_peak", "SELECT province, max(accounts) AS accounts FROM province_by_day WHERE province IS NOT NULL GROUP BY province"),
)


@contextmanager
def reading_from(store: TableStore) -> Iterator[None]:
    """Let SQL texts name the store's tables without their database."""
    catalog = store.spark.catalog
    before = catalog.currentDatabase()
    catalog.setCurrentDatabase(store.database)
    try:
        yield
    finally:
        catalog.setCurrentDatabase(before)


def publish_text(store: TableStore, name: str, text: str) -> str | None:
    """Replace the table ``name`` by the result of a query text; the reason if the text fails and the old table stays."""
    try:
        with reading_from(store):
            store.replace(name, store.spark.sql(text))
    except (PySparkException, Py4JJavaError) as error:
        store.recover(name)
        return str(error)
    return None


def publish_texts(store: TableStore, entries: Iterable[tuple[str, str]]) -> DataFrame:
    """Publish (table name, query text) entries in order; one row per entry.

    A text may read every table of the store, those of earlier entries
    included. A failed text leaves its table as it was and later ones still run.
    Columns: position, table_name, published, row_count (null where there is no such table) and error.
    """
    out = []
    for position, (name, text) in enumerate(entries, start=1):
        error = publish_text(store, name, text)
        rows = store.read(name).count() if store.exists(name) else None
        out.append((position, name, error is None, rows, error))
    return store.spark.createDataFrame(out, "position int, table_name string, published boolean, row_count bigint, error string")


def query_text_publish(spark: SparkSession, folder: str, entries: Iterable[tuple[str, str]] = EXAMPLE_TEXTS) -> DataFrame:
    """Publish tables from query texts over the folder's warehouse, refreshed first only where it has never been."""
    return publish_texts(refreshed_warehouse(spark, folder), entries).drop("error")
