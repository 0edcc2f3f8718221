"""Column and row selection shared by the text operators, safe for tables with any columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose id is in the only column of ``ids``."""
    key = unused(df, "wanted_id")
    return df.join(ids.toDF(key), F.col(id_col) == F.col(key), "left_semi")


def without_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose id is not in the only column of ``ids``; rows without an id stay."""
    key = unused(df, "unwanted_id")
    return df.join(ids.toDF(key), F.col(id_col) == F.col(key), "left_anti")
