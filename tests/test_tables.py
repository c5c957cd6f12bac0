"""Publishing tables: staged replace keeps old rows when a build fails."""

import uuid

import pytest
from pyspark.sql import functions as F

from churnscope.plans.tables import BACKUP_SUFFIX, TableStore


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, f"t_{uuid.uuid4().hex[:8]}", str(tmp_path / "db"))


def test_replace_then_failed_build_keeps_old_rows(spark, store):
    store.replace("t", spark.range(5))
    failing = spark.range(3).select((F.col("id") / F.lit(0)).cast("long").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    store.replace("t", spark.range(2))
    assert store.read("t").count() == 2
    assert not store.exists("t__staging") and not store.exists("t" + BACKUP_SUFFIX)


def test_leftover_backup_is_restored(spark, store):
    store.replace("t", spark.range(4))
    spark.sql(f"ALTER TABLE {store.qualified('t')} RENAME TO {store.qualified('t' + BACKUP_SUFFIX)}")
    assert not store.exists("t")
    store.recover("t")
    assert store.read("t").count() == 4


def test_append_creates_then_appends(spark, store):
    store.append("a", spark.range(2))
    store.append("a", spark.range(2))
    assert store.read("a").count() == 4


def test_failed_refresh_keeps_every_published_table(spark, store, sf_small, monkeypatch):
    from churnscope.plans import inputs, warehouse

    lines = inputs.lines(spark, sf_small)
    warehouse.build_warehouse(store, lines)
    before = {name: store.read(name).count() for name in warehouse.WAREHOUSE_TABLES}

    def failing_churn(login, gap_days=30):
        return login.select("account", (F.lit(1) / F.lit(0)).cast("timestamp_ntz").alias("churn_date"))

    monkeypatch.setattr(warehouse.churn, "churn_event", failing_churn)
    with pytest.raises(Exception):
        warehouse.build_warehouse(store, lines.limit(10))
    assert {name: store.read(name).count() for name in warehouse.WAREHOUSE_TABLES} == before
    monkeypatch.undo()
    warehouse.build_warehouse(store, lines)
    assert {name: store.read(name).count() for name in warehouse.WAREHOUSE_TABLES} == before
    leftovers = [t.name for t in spark.catalog.listTables(store.database) if "__" in t.name]
    assert leftovers == []


def test_refresh_twice_gives_identical_tables(spark, store, sf_small):
    from churnscope.plans import inputs, warehouse

    lines = inputs.lines(spark, sf_small)
    warehouse.build_warehouse(store, lines)
    first = {name: store.read(name).collect() for name in warehouse.WAREHOUSE_TABLES}
    warehouse.build_warehouse(store, lines)
    for name in warehouse.WAREHOUSE_TABLES:
        again = store.read(name).collect()
        assert sorted(map(repr, again)) == sorted(map(repr, first[name]))
