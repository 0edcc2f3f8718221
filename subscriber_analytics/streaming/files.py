"""File streams of raw deliveries.

Raw tables arrive as Parquet files dropped into a landing folder. A stream reads each new
file once, with the table's declared all-text schema (a file stream cannot infer one), and
its checkpoint records which files are done, so a restarted query picks up exactly where
the stopped one left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from subscriber_analytics.schemas import RAW_SCHEMAS


def read_landing(spark: SparkSession, landing_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of raw table ``table`` from files landing in ``landing_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start(writer: DataStreamWriter, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; ``once`` processes what has landed, then stops."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def append_files(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                 once: bool = True) -> StreamingQuery:
    """Append the rows of ``stream`` to Parquet files under ``output_dir``.

    The file sink commits each batch in its own log under ``output_dir``, and readers of the
    folder see committed files only, so a replayed batch is never visible twice.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", output_dir)
    return start(writer, checkpoint_dir, once)
