"""Keyed result tables that streaming and incremental jobs update batch by batch.

The table is plain Parquet. Batch ``n`` joins its changes with the table as batch ``n - 1`` left it
and writes the result to a folder of its own. A batch that is applied again after a failure
starts from the same earlier folder and gives the same table, so nothing is counted twice.
Earlier folders stay readable until the storage's retention rules expire them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_written(read: Callable[[str], DataFrame], path: str) -> DataFrame | None:
    """``read(path)``, or None if nothing is there yet; any other failure is raised."""
    try:
        return read(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def matching(rows: DataFrame, keys: DataFrame, anti: bool = False) -> DataFrame:
    """Rows of ``rows`` whose columns named in ``keys`` equal (NULL-safely) one row of ``keys``;
    with ``anti``, the rows that match none. ``keys`` is renamed first, so the two frames may
    share lineage."""
    renamed = keys.select(*[F.col(c).alias(f"_key_{c}") for c in keys.columns])
    cond = None
    for c in keys.columns:
        eq = rows[c].eqNullSafe(renamed[f"_key_{c}"])
        cond = eq if cond is None else cond & eq
    return rows.join(renamed, cond, "left_anti" if anti else "left_semi")


@dataclass(frozen=True)
class SnapshotTable:
    """A table on shared storage whose rows are replaced by key, in numbered batches.

    A key may have several rows; they are replaced together.
    """

    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    schema: StructType

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def committed_version(self, before: int | None = None) -> int | None:
        """Number of the newest batch (below ``before`` if given), or None."""
        files = read_if_written(self.spark.read.schema(self.schema).parquet, self.root)
        numbers = set() if files is None else {int(n) for f in files.inputFiles() for n in re.findall(r"/batch=(\d+)/", f)[-1:]}
        return max((n for n in numbers if before is None or n < before), default=None)

    def read(self, version: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Rows after batch ``version`` (default: the newest); empty before the first one.

        ``keys`` limits the result to rows whose key columns match one of its rows (NULL
        equal to NULL); its columns must be key columns.
        """
        version = self.committed_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self._folder(version))
        return rows if keys is None else matching(rows, keys)

    def upsert(self, batch_id: int, updates: DataFrame, deleted_keys: DataFrame | None = None,
               changed_keys: DataFrame | None = None) -> None:
        """Write the table after batch ``batch_id``: the one before it, with ``updates`` instead of
        the rows of their keys and without those of ``deleted_keys``.

        ``updates`` holds the new full rows of changed keys; a key in both is updated. Both are
        matched NULL-safely. ``changed_keys``, if given, are all the keys of both; ``updates`` is
        then computed only once.
        """
        updates = updates.select(*self.schema.fieldNames())
        before = self.committed_version(before=batch_id)
        if before is not None:
            changed = (updates if changed_keys is None else changed_keys).select(*self.keys)
            if changed_keys is None and deleted_keys is not None:
                changed = changed.unionByName(deleted_keys.select(*self.keys))
            updates = matching(self.read(before), changed.distinct(), anti=True).unionByName(updates)
        updates.write.mode("overwrite").parquet(self._folder(batch_id))
