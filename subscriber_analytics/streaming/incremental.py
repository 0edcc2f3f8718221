"""Incremental upkeep of the clean subscriber snapshot and of the wide profile table.

Raw rows arrive in numbered batches of any split. Each batch becomes one committed version
of every keyed :class:`SnapshotTable` it changes, computed from the newest commit before it,
so re-applying a batch (after a failure, or by mistake) gives the same tables.

The profile is kept from per-subscriber state that a batch merges its own rows into, so a
batch never re-reads the raw history:

- the clean subscriber snapshot (latest valid version; a newer valid version replaces it);
- viewing totals of row-valid records per number (counts and durations add up; whether the
  number is a clean subscriber is decided when the profile row is built);
- bill totals per subscriber (line counts and exact net sums add up, the lowest fee code is
  a minimum that remembers a NULL code) over bill lines seen for the first time. Telling
  first deliveries from repeats needs the distinct lines seen so far: that set is scanned
  once per batch and joined with the batch's lines, the small side, which adaptive
  execution broadcasts when its measured size allows;
- the latest valid main order per subscriber (a maximum).

The profile rows of the subscribers a batch touches are then rebuilt from these tables
alone. Tenure and order validity are fixed at the state's ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DecimalType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from subscriber_analytics.functions.parsing import parse_number
from subscriber_analytics.operators import cleaning, features, labels, spend
from subscriber_analytics.plans import profile as profile_plan
from subscriber_analytics.rules import DEFAULT_AS_OF, CleaningRules, LabelRules, ModelRules, PROFILE_LABELS
from subscriber_analytics.schemas import BILL_LINES, RAW_SCHEMAS, SUBSCRIBER_VERSIONS
from subscriber_analytics.sources.shared import written
from subscriber_analytics.streaming.seen import SeenRows
from subscriber_analytics.streaming.snapshot import SnapshotTable

PROFILE_SCHEMA = StructType([StructField("phone_no", StringType())]
                            + [StructField(c, StringType()) for c in PROFILE_LABELS])
# Raw tables whose rows change a subscriber's profile.
PROFILE_INPUTS = ("subscriber_versions", "bill_lines", "product_orders", "view_records")


def subscriber_snapshot(spark: SparkSession, root: str) -> SnapshotTable:
    """Clean subscriber snapshot, one row per ``phone_no`` (a NULL number is one key)."""
    return SnapshotTable(spark, root, ("phone_no",), SUBSCRIBER_VERSIONS)


def merge_subscriber_batch(snapshot: SnapshotTable, batch_id: int, versions: DataFrame,
                           rules: CleaningRules = CleaningRules()) -> None:
    """Merge a batch of raw subscriber versions into the snapshot as version ``batch_id``.

    The batch's valid rows are ranked per subscriber first, so at most one candidate per key
    meets the current row; the winner is the greater ``run_time`` as text, then the greater
    ``record_id``, exactly as the batch cleaning ranks. Invalid rows change nothing, and the
    result is the same whatever the batch split or order.
    """
    candidates = cleaning.clean_subscribers(versions, rules).select(*SUBSCRIBER_VERSIONS.fieldNames())
    _merge(snapshot, batch_id, candidates, lambda contenders: cleaning.latest_per_key(
        contenders, "phone_no", [F.col("run_time").desc_nulls_last(), F.col("record_id").desc_nulls_last()]))


VIEW_TOTALS_SCHEMA = StructType([StructField("phone_no", StringType()),
                                 StructField("views", LongType()),
                                 StructField("duration_ms", DoubleType())])
_TOTAL = DecimalType(28, 4)
BILL_TOTALS_SCHEMA = StructType(
    [StructField("phone_no", StringType())]
    + [StructField(c, _TOTAL if c.endswith("total_net") else LongType()) for c in spend.SPEND_TOTALS]
    + [StructField("has_null_fee", BooleanType()), StructField("min_fee_code", StringType())])
BEST_ORDER_SCHEMA = StructType([StructField("phone_no", StringType()),
                                StructField("record_id", LongType()),
                                StructField("offername", StringType()),
                                StructField("optdate", StringType()),
                                StructField("optdate_ts", TimestampNTZType())])


@dataclass(frozen=True)
class ProfileState:
    """The keyed tables behind an incrementally kept profile, under one folder on shared storage."""

    spark: SparkSession
    root: str

    def _table(self, name: str, keys: tuple[str, ...], schema: StructType) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root.rstrip('/')}/{name}", keys, schema)

    @property
    def subscribers(self) -> SnapshotTable:
        return subscriber_snapshot(self.spark, f"{self.root.rstrip('/')}/subscribers")

    @property
    def view_totals(self) -> SnapshotTable:
        return self._table("view_totals", ("phone_no",), VIEW_TOTALS_SCHEMA)

    @property
    def bill_totals(self) -> SnapshotTable:
        return self._table("bill_totals", ("phone_no",), BILL_TOTALS_SCHEMA)

    @property
    def best_orders(self) -> SnapshotTable:
        return self._table("best_orders", ("phone_no",), BEST_ORDER_SCHEMA)

    @property
    def profiles(self) -> SnapshotTable:
        return self._table("profiles", ("phone_no",), PROFILE_SCHEMA)

    @property
    def bill_lines(self) -> SeenRows:
        """Distinct clean bill lines, which tell first deliveries from repeats."""
        return SeenRows(self.spark, f"{self.root.rstrip('/')}/seen_bill_lines", BILL_LINES, "bill_month")

    def next_batch(self) -> int:
        """Number of the first batch that is not finished; a refresh ends with its profile commit."""
        last = self.profiles.committed_version()
        return 0 if last is None else last + 1


def _touched_rows(table: SnapshotTable, version: int | None, keys: DataFrame) -> DataFrame:
    if version is None:
        return table.spark.createDataFrame([], table.schema)
    return table.read(version, keys.select("phone_no"))


def _merge(table: SnapshotTable, batch_id: int, new: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Upsert what ``combine`` makes of the batch's rows ``new`` and the table's rows of the same subscribers.

    The new rows, few per subscriber, are stored first: they are read several times.
    """
    new = written(new, "batch-rows")
    keys = new.select("phone_no").distinct()
    old = _touched_rows(table, table.committed_version(before=batch_id), keys)
    table.upsert(batch_id, combine(old.unionByName(new)), changed_keys=keys)


def _merge_view_totals(state: ProfileState, batch_id: int, views: DataFrame,
                       rules: CleaningRules) -> None:
    new = (views.filter(cleaning.view_row_filter(rules)).where(F.col("phone_no").isNotNull())
           .groupBy("phone_no").agg(F.count(F.lit(1)).alias("views"),
                                    F.sum(parse_number("duration")).alias("duration_ms")))
    _merge(state.view_totals, batch_id, new, lambda rows: rows.groupBy("phone_no").agg(
        F.sum("views").cast("bigint").alias("views"), F.sum("duration_ms").alias("duration_ms")))


def _bill_totals_of(lines: DataFrame, broadband_brand: str) -> DataFrame:
    totals = spend.spend_summary(lines, broadband_brand).select("phone_no", *spend.SPEND_TOTALS)
    fees = lines.where(F.col("phone_no").isNotNull()).groupBy("phone_no").agg(
        F.bool_or(F.col("fee_code").isNull()).alias("has_null_fee"),
        F.min("fee_code").alias("min_fee_code"))
    return totals.join(fees, "phone_no")


def _merge_bill_totals(state: ProfileState, batch_id: int, bills: DataFrame,
                       cleaning_rules: CleaningRules, label_rules: LabelRules) -> None:
    lines = cleaning.clean_bill_lines(bills, cleaning_rules)
    first_seen = state.bill_lines.add(batch_id, lines)
    new = _bill_totals_of(first_seen, label_rules.broadband_brand)
    _merge(state.bill_totals, batch_id, new, lambda rows: rows.groupBy("phone_no").agg(
        *[F.sum(c).cast(BILL_TOTALS_SCHEMA[c].dataType).alias(c) for c in spend.SPEND_TOTALS],
        F.bool_or("has_null_fee").alias("has_null_fee"), F.min("min_fee_code").alias("min_fee_code")))


def _merge_best_orders(state: ProfileState, batch_id: int, orders: DataFrame, as_of: dt.date,
                       cleaning_rules: CleaningRules, label_rules: LabelRules) -> None:
    valid = (labels.valid_main_orders(cleaning.clean_product_orders(orders, cleaning_rules),
                                      as_of, label_rules)
             .where(F.col("phone_no").isNotNull()).select(*BEST_ORDER_SCHEMA.fieldNames()))
    latest = [F.col("optdate_ts").desc_nulls_last(), F.col("record_id").desc_nulls_last()]
    _merge(state.best_orders, batch_id, valid, lambda rows: cleaning.latest_per_key(rows, "phone_no", latest))


def refresh_profiles(state: ProfileState, batch_id: int, batch: dict[str, DataFrame],
                     as_of: dt.date = DEFAULT_AS_OF,
                     cleaning_rules: CleaningRules = CleaningRules(),
                     label_rules: LabelRules = LabelRules(),
                     model_rules: ModelRules = ModelRules()) -> None:
    """Apply one batch of raw rows to the state and upsert the touched subscribers' profiles.

    ``batch`` maps raw table names to their new rows (missing tables bring none). Every
    profile input is a merge of per-subscriber state, and retention is scored with the fixed
    weights, so a touched subscriber's new row equals the row a full rebuild over all batches
    gives. Touched numbers without a clean subscriber version are deleted.
    """
    spark = state.spark

    def rows(table: str) -> DataFrame:
        df = batch.get(table)
        return spark.createDataFrame([], RAW_SCHEMAS[table]) if df is None else df

    merge_subscriber_batch(state.subscribers, batch_id, rows("subscriber_versions"), cleaning_rules)
    _merge_view_totals(state, batch_id, rows("view_records"), cleaning_rules)
    _merge_bill_totals(state, batch_id, rows("bill_lines"), cleaning_rules, label_rules)
    _merge_best_orders(state, batch_id, rows("product_orders"), as_of, cleaning_rules, label_rules)

    touched = spark.createDataFrame([], "phone_no string")
    for table in PROFILE_INPUTS:
        if table in batch:
            touched = touched.unionByName(batch[table].select("phone_no"))
    touched = touched.distinct().persist()
    try:
        def current(table: SnapshotTable) -> DataFrame:
            return _touched_rows(table, table.committed_version(before=batch_id + 1), touched)

        subs = current(state.subscribers)
        bills = spend.with_spend_means(current(state.bill_totals)).withColumn(
            "fee_code", F.when(~F.col("has_null_fee"), F.col("min_fee_code")))
        hours = current(state.view_totals).select(
            "phone_no", (F.col("duration_ms") / F.lit(features.MS_PER_HOUR)
                         / F.lit(features.DAYS_PER_YEAR)).alias("avg_daily_hours"))
        feats = features.combine_features(subs, bills.select("phone_no", "avg_spend"), hours, as_of)
        preds = profile_plan.fixed_predictions(feats, model_rules)
        best = current(state.best_orders)
        profile_rows = profile_plan.assemble_profile(subs, bills, preds, best, as_of, label_rules)
        state.profiles.upsert(batch_id, profile_rows, deleted_keys=touched, changed_keys=touched)
    finally:
        touched.unpersist()
