"""Scans of the raw tables and replacement of the result tables.

Raw tables are Parquet datasets named ``<table>.parquet`` under one folder. Result tables are
external Parquet tables on shared storage. Replacing one writes a fresh folder and then points
the catalog entry at it, so a rerun replaces and never appends, and whoever still reads the
earlier result keeps its files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from subscriber_analytics.schemas import RAW_SCHEMAS
from subscriber_analytics.sources.shared import shared_work_dir


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` under ``data_dir`` with its declared all-text schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of one run, scanned lazily from ``data_dir``."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def subscriber_versions(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "subscriber_versions")

    @cached_property
    def status_changes(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "status_changes")

    @cached_property
    def bill_lines(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "bill_lines")

    @cached_property
    def product_orders(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "product_orders")

    @cached_property
    def view_records(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "view_records")


@dataclass(frozen=True)
class TableStore:
    """Where a run's result tables live: a folder on shared storage plus a catalog database.

    ``root`` is a folder URI reachable by every executor (HDFS, S3, a shared mount).
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def for_session(cls, spark: SparkSession, database: str | None = None) -> "TableStore":
        """Store under the session's shared work folder, in a ``tables`` subfolder."""
        return cls(spark, f"{shared_work_dir(spark)}/tables", database)

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`" if self.database else f"`{name}`"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh folder, make it table ``name`` and return it read back.

        The returned frame scans the files of this write, whatever the table name points at
        later, so later steps neither recompute ``df`` nor see another run's rows.
        """
        path = f"{self.path(name)}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        self._point(name, path, written.schema)
        return written

    def _point(self, name: str, path: str, schema: StructType, attempts: int = 5) -> None:
        """Make the catalog entry ``name`` read ``path``; other runs may do the same meanwhile."""
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for attempt in range(attempts):
            try:
                if self.exists(name) and self.read(name).schema == schema:
                    self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
                else:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
                    self.spark.catalog.createTable(self.qualified(name), path, "parquet", schema)
                return
            except AnalysisException as error:
                raced = error.getCondition() in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND")
                if not raced or attempt == attempts - 1:
                    raise

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)
