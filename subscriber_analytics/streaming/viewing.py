"""Viewing records as a stream: cleaning, per-subscriber totals and daily totals.

Set-top boxes deliver viewing files continuously, and about one record in fifty arrives days
or weeks after it started. No watermark is set, because a late record must still be counted
in its start day; the aggregates keep their running totals in the state store (RocksDB when
the session uses it), one entry per subscriber or per (day, subscriber).

Running totals leave the stream in ``update`` mode. Each micro-batch upserts the changed
keys into a :class:`SnapshotTable` as version ``batch_id``, built from the one before it, so a
batch replayed after a failure rewrites the same version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from subscriber_analytics.functions.parsing import parse_number
from subscriber_analytics.operators import cleaning
from subscriber_analytics.operators.features import DAYS_PER_YEAR, MS_PER_HOUR
from subscriber_analytics.operators.reports import view_date
from subscriber_analytics.operators.viewing import join_sittings, sittings_within_days, viewing_sessions
from subscriber_analytics.rules import CleaningRules
from subscriber_analytics.streaming.files import append_files, read_landing, start
from subscriber_analytics.streaming.snapshot import SnapshotTable

VIEWING_HOURS_SCHEMA = StructType([
    StructField("phone_no", StringType()), StructField("views", LongType()),
    StructField("avg_daily_hours", DoubleType())])
DAILY_PAIRS_SCHEMA = StructType([
    StructField("view_date", DateType()), StructField("phone_no", StringType()),
    StructField("views", LongType()), StructField("duration_ms", DoubleType())])
DAILY_VIEWERS_SCHEMA = StructType([
    StructField("view_date", DateType()), StructField("views", LongType()),
    StructField("viewers", LongType()), StructField("hours", DoubleType())])

SITTINGS_SCHEMA = StructType([
    StructField("phone_no", StringType()), StructField("started_at", TimestampNTZType()),
    StructField("ended_at", TimestampNTZType()), StructField("sessions", LongType()),
    StructField("duration_ms", DoubleType())])


def clean_view_stream(spark: SparkSession, landing_dir: str, clean_subscribers: DataFrame,
                      rules: CleaningRules = CleaningRules(),
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of clean viewing records; repeated records are kept.

    Row rules run on the stream; the known-subscriber test is a stream-static left semi join
    against the clean subscriber keys, which adaptive execution broadcasts only when their
    measured size allows.
    """
    views = read_landing(spark, landing_dir, "view_records", max_files_per_trigger)
    return cleaning.clean_view_records(views, clean_subscribers, rules)


def start_clean_view_records(spark: SparkSession, landing_dir: str, clean_subscribers: DataFrame,
                             output_dir: str, checkpoint_dir: str, once: bool = True,
                             rules: CleaningRules = CleaningRules(),
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append clean viewing records to Parquet files under ``output_dir``."""
    stream = clean_view_stream(spark, landing_dir, clean_subscribers, rules, max_files_per_trigger)
    return append_files(stream, output_dir, checkpoint_dir, once)


def viewing_hours_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Per-subscriber viewing totals, keyed by ``phone_no``."""
    return SnapshotTable(spark, root, ("phone_no",), VIEWING_HOURS_SCHEMA)


def start_viewing_hours(spark: SparkSession, landing_dir: str, clean_subscribers: DataFrame,
                        table: SnapshotTable, checkpoint_dir: str, once: bool = True,
                        rules: CleaningRules = CleaningRules(),
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``views`` and ``avg_daily_hours`` of every viewing subscriber up to date.

    Durations are whole milliseconds, so their double sums are exact in any order and the
    streamed totals equal the batch ones.
    """
    views = clean_view_stream(spark, landing_dir, clean_subscribers, rules, max_files_per_trigger)
    totals = views.groupBy("phone_no").agg(
        F.count(F.lit(1)).alias("views"), F.sum(parse_number("duration")).alias("duration_ms"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch.select(
            "phone_no", "views",
            (F.col("duration_ms") / F.lit(MS_PER_HOUR) / F.lit(DAYS_PER_YEAR)).alias("avg_daily_hours")))

    return start(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir, once)


def daily_tables(spark: SparkSession, root: str) -> tuple[SnapshotTable, SnapshotTable]:
    """The (day, subscriber) totals behind the distinct viewer counts, and the daily table."""
    pairs = SnapshotTable(spark, f"{root}/pairs", ("view_date", "phone_no"), DAILY_PAIRS_SCHEMA)
    daily = SnapshotTable(spark, f"{root}/daily", ("view_date",), DAILY_VIEWERS_SCHEMA)
    return pairs, daily


def start_daily_viewers(spark: SparkSession, landing_dir: str, clean_subscribers: DataFrame,
                        pairs: SnapshotTable, daily: SnapshotTable, checkpoint_dir: str,
                        once: bool = True, rules: CleaningRules = CleaningRules(),
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep sessions, distinct viewers and hours per day of session start up to date.

    The stream keeps one running total per (day, subscriber). Each batch upserts the changed
    pairs, then re-aggregates only the days it touched from the pair table, so a record
    arriving weeks late updates its own day and no other.
    """
    views = clean_view_stream(spark, landing_dir, clean_subscribers, rules, max_files_per_trigger)
    per_pair = views.groupBy(view_date().alias("view_date"), "phone_no").agg(
        F.count(F.lit(1)).alias("views"), F.sum(parse_number("duration")).alias("duration_ms"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The changed pairs feed two writes; keep them instead of re-running the batch.
        batch = batch.persist()
        try:
            pairs.upsert(batch_id, batch)
            touched = pairs.read(batch_id, batch.select("view_date").distinct())
            daily.upsert(batch_id, touched.groupBy("view_date").agg(
                F.sum("views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("viewers"),
                (F.sum("duration_ms") / F.lit(MS_PER_HOUR)).alias("hours")))
        finally:
            batch.unpersist()

    return start(per_pair.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir, once)


def sittings_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Sittings so far, replaced subscriber by subscriber."""
    return SnapshotTable(spark, root, ("phone_no",), SITTINGS_SCHEMA)


def start_viewing_sittings(spark: SparkSession, landing_dir: str, clean_subscribers: DataFrame,
                           table: SnapshotTable, checkpoint_dir: str, gap_minutes: int = 30, once: bool = True,
                           rules: CleaningRules = CleaningRules(),
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep every subscriber's sittings up to date.

    A batch's sessions are joined with the sittings of the same subscribers, so a late record
    may extend a sitting or join two. Unknown subscribers are left out once sessions are joined
    within days: an account's sessions then never meet in one task.
    """
    views = read_landing(spark, landing_dir, "view_records", max_files_per_trigger)
    sessions = viewing_sessions(views.filter(cleaning.view_row_filter(rules)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The batch's sittings are read several times; keep them instead of re-running the batch.
        new = cleaning.of_subscribers(sittings_within_days(batch, gap_minutes), clean_subscribers).persist()
        try:
            before, touched = table.committed_version(before=batch_id), new.select("phone_no").distinct()
            known = [] if before is None else [table.read(before, touched)]
            table.upsert(batch_id, join_sittings(reduce(DataFrame.unionByName, known, new), gap_minutes),
                         changed_keys=touched)
        finally:
            new.unpersist()

    return start(sessions.writeStream.foreachBatch(upsert), checkpoint_dir, once)


def sittings(table: SnapshotTable) -> DataFrame:
    """All sittings of the newest batch, with their hours."""
    return table.read().select("phone_no", "started_at", "ended_at", "sessions",
                               (F.col("duration_ms") / F.lit(MS_PER_HOUR)).alias("hours"))
