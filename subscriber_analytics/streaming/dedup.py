"""Repeated deliveries removed as status changes and bill lines stream in.

A row passes if it survives the table's cleaning filter and no equal row (every column
compared, NULL equal to NULL) has passed before, in this batch or any earlier one. The output
folder itself holds what has passed (:class:`SeenRows`), so the comparison spans the whole
history, survives restarts and keeps no growing state; its rows are exactly the batch job's
``distinct`` result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subscriber_analytics.operators import cleaning
from subscriber_analytics.rules import CleaningRules
from subscriber_analytics.schemas import RAW_SCHEMAS
from subscriber_analytics.streaming.files import read_landing, start
from subscriber_analytics.streaming.seen import SeenRows


def passed_status_changes(spark: SparkSession, output_dir: str) -> SeenRows:
    return SeenRows(spark, output_dir, RAW_SCHEMAS["status_changes"], "run_time")


def passed_bill_lines(spark: SparkSession, output_dir: str) -> SeenRows:
    return SeenRows(spark, output_dir, RAW_SCHEMAS["bill_lines"], "bill_month")


def _start(stream: DataFrame, passed: SeenRows, checkpoint_dir: str, once: bool) -> StreamingQuery:
    def append(batch: DataFrame, batch_id: int) -> None:
        passed.add(batch_id, batch)

    return start(stream.writeStream.foreachBatch(append), checkpoint_dir, once)


def start_status_dedup(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                       once: bool = True, rules: CleaningRules = CleaningRules(),
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append first deliveries of status changes with a kept status to ``output_dir``."""
    raw = read_landing(spark, landing_dir, "status_changes", max_files_per_trigger)
    return _start(raw.filter(cleaning.kept_status(rules)), passed_status_changes(spark, output_dir),
                  checkpoint_dir, once)


def start_bill_dedup(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                     once: bool = True, rules: CleaningRules = CleaningRules(),
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append first deliveries of bill lines of ordinary accounts and kept brands to ``output_dir``."""
    raw = read_landing(spark, landing_dir, "bill_lines", max_files_per_trigger)
    return _start(raw.filter(cleaning.not_special_account(rules) & cleaning.kept_brand(rules)),
                  passed_bill_lines(spark, output_dir), checkpoint_dir, once)
