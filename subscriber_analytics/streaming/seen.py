"""The distinct rows that a job has passed so far, on shared storage.

Rows lie in one folder per batch and month. A repeated delivery carries the same month, so a
batch is compared with its own months only, and nothing has to stay in a state store. Replaying
a batch rewrites its folder from the batches before it, which gives the same rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from subscriber_analytics.streaming.snapshot import matching, read_if_written


@dataclass(frozen=True)
class SeenRows:
    """Rows of ``schema`` under ``root``; the text column ``dated_by`` starts with the month."""

    spark: SparkSession
    root: str
    schema: StructType
    dated_by: str

    def _stored(self) -> DataFrame | None:
        full = StructType(self.schema.fields + [StructField("in_batch", LongType()),
                                                StructField("in_month", StringType())])
        return read_if_written(self.spark.read.schema(full).option("basePath", self.root).parquet, self.root)

    def read(self) -> DataFrame:
        """All distinct rows passed so far."""
        rows = self._stored()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows.select(*self.schema.fieldNames())

    def _earlier(self, batch_id: int, rows: DataFrame) -> DataFrame | None:
        """Rows of batches before ``batch_id`` in the months of ``rows``."""
        stored = self._stored()
        if stored is None:
            return None
        names = self.schema.fieldNames()
        stored = stored.where(F.col("in_batch") < batch_id)
        months = (rows.select(F.substring(self.dated_by, 1, 7).alias("in_month"))
                  .where(F.col("in_month").isNotNull()).distinct())
        # Plain equality lets Spark skip other months; rows without one are few and always read.
        return (stored.join(months, "in_month", "left_semi").select(*names)
                .unionByName(stored.where(F.col("in_month").isNull()).select(*names)))

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Store and return the distinct ``rows`` that no earlier batch has passed."""
        rows = rows.select(*self.schema.fieldNames()).distinct()
        earlier = self._earlier(batch_id, rows)
        new = rows if earlier is None else matching(rows, matching(earlier, rows), anti=True)
        path = f"{self.root}/in_batch={batch_id}"
        # Rows of a month are brought together, or every task would write a file for every month.
        (new.withColumn("in_month", F.substring(self.dated_by, 1, 7)).hint("rebalance", "in_month")
         .write.mode("overwrite").partitionBy("in_month").parquet(path))
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames())
