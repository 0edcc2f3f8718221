"""Folders for intermediate and result data on storage that every executor reaches.

A cluster names that storage in ``spark.checkpoint.dir``. Each write goes to a fresh folder,
so no run overwrites files that another one still reads; expiring old folders is left to the
storage's retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` comes first, then a folder already set on the Spark context. A local
    session without either gets one under the warehouse folder; on a cluster that folder may be
    out of the executors' reach, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        held = spark.sparkContext._jsc.sc().getCheckpointDir()
        if held.isDefined():
            root = held.get()
        elif not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
        else:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared work folder for one run of job ``name``."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back, which cuts its lineage.

    A lost executor costs no recomputation of ``df``, and later steps scan only the columns
    they use. The write's own shuffle files go as soon as it is done.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
