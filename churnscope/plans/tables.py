"""Publishing tables safely in a Spark catalog database.

A table is rebuilt as ``<name>__staging`` and only then swapped in: the live
table is renamed to ``<name>__backup``, the staging table takes the live name
and the backup is dropped. A failed build therefore never touches the live
table. Spark has no multi-table transaction, so a reader can briefly find no
table during the swap; a backup left by an interrupted swap is restored (or
cleared, when the live table exists) before the next build.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import new_work_location, shared_folder

STAGING_SUFFIX = "__staging"
BACKUP_SUFFIX = "__backup"


class TableStore:
    """Tables of one catalog database, written as Parquet and replaced by staged swap."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.versions: dict[str, str] = {}
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    @classmethod
    def lasting(cls, spark: SparkSession, database: str) -> TableStore:
        """The database of this name, made under the shared folder if the catalog has none.

        With a lasting catalog its tables outlive the session.
        """
        if spark.catalog.databaseExists(database):
            return cls(spark, database)
        return cls(spark, database, new_work_location(spark, database))

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> TableStore:
        """A new database for one run, located under the shared folder."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{purpose}_{tag}", f"{shared_folder(spark)}/churnscope/{purpose}_{tag}")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(old)} RENAME TO {self.qualified(new)}")

    def recover(self, name: str) -> None:
        """Undo what an interrupted build or swap of ``name`` left behind."""
        backup = name + BACKUP_SUFFIX
        if self.exists(backup):
            if self.exists(name):
                self.drop(backup)
            else:
                self._rename(backup, name)
        self.drop(name + STAGING_SUFFIX)

    def stage(self, name: str, df: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
        """Write ``df`` as the staging table of ``name`` and return the staged rows."""
        self.recover(name)
        writer = df.write.format("parquet").mode("overwrite")
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.saveAsTable(self.qualified(name + STAGING_SUFFIX))
        return self.read(name + STAGING_SUFFIX)

    def stage_many(self, frames: dict[str, DataFrame], workers: int = 4) -> dict[str, DataFrame]:
        """Stage independent tables concurrently; returns the staged frames by name.

        Each build is its own Spark job, submitted from its own driver thread,
        so the cluster works on several small builds at once instead of idling
        in each one's tail. The first failure is raised after all builds end.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(frames)))) as pool:
            futures = {name: pool.submit(self.stage, name, df) for name, df in frames.items()}
            return {name: future.result() for name, future in futures.items()}

    def replace_many(self, frames: dict[str, DataFrame], workers: int = 4) -> dict[str, DataFrame]:
        """Build independent tables concurrently, then publish them together."""
        self.stage_many(frames, workers)
        self.publish(frames)
        return {name: self.read(name) for name in frames}

    def publish(self, names: Iterable[str]) -> None:
        """Swap each staged table in for its live table."""
        for name in names:
            if self.exists(name):
                self._rename(name, name + BACKUP_SUFFIX)
            self._rename(name + STAGING_SUFFIX, name)
            self.drop(name + BACKUP_SUFFIX)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Build ``name`` from ``df`` and publish it; the old rows survive a failed build.

        Published tables are unpartitioned: renaming keeps their files where
        the catalog expects them. See ``replace_partitioned`` for others.
        """
        self.stage(name, df)
        self.publish([name])
        return self.read(name)

    def replace_partitioned(self, name: str, df: DataFrame, partition_by: Iterable[str]) -> DataFrame:
        """Build ``name`` with one folder per partition value and publish it; the old rows survive a failed build.

        The rows go to a new table of their own, and ``name`` is a view of the
        newest complete one. Readers see the old rows or the new ones, never
        none. A version that this store published before is dropped; those of
        earlier runs stay until their owner drops them.
        """
        cols = list(partition_by)
        version = f"{name}__{uuid.uuid4().hex[:12]}"
        # Adaptive execution splits the rows of a large partition value over several tasks.
        (df.hint("rebalance", *[F.col(c) for c in cols]).write.format("parquet").partitionBy(*cols)
         .saveAsTable(self.qualified(version)))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM {self.qualified(version)}")
        if name in self.versions:
            self.drop(self.versions[name])
        self.versions[name] = version
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to ``name``, creating the table when absent."""
        mode = "append" if self.exists(name) else "overwrite"
        df.write.format("parquet").mode(mode).saveAsTable(self.qualified(name))
        return self.read(name)

    def row_counts(self, names: Iterable[str], label: str = "table_name") -> DataFrame:
        """One row per table: its name and row count."""
        out = None
        for name in names:
            row = self.read(name).groupBy().count().selectExpr(f"'{name}' AS {label}", "count AS row_count")
            out = row if out is None else out.unionByName(row)
        return out


def stage_to_folder(spark: SparkSession, df: DataFrame, purpose: str,
                    partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    Used to cut lineage and to compute an expensive step (such as parsing
    JSON) once for a job whose plan uses it in several branches; the shared
    folder survives the loss of any executor.
    """
    path = new_work_location(spark, purpose)
    writer = df.write.mode("errorifexists")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return spark.read.parquet(path)
