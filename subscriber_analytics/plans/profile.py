"""The wide profile table and the nightly job.

The profile is built with four left joins on ``phone_no`` instead of eight: the three bill
labels come from one aggregate and one top-1 window over the clean bill lines, and the
brand and tenure labels are computed on the clean subscriber row itself (one row per key).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.operators import cleaning, features, labels, retention, spend
from subscriber_analytics.rules import DEFAULT_AS_OF, PROFILE_LABELS, CleaningRules, LabelRules, ModelRules
from subscriber_analytics.sources.tables import RawTables, TableStore


def bill_labels(clean_bills: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """``content_label``, ``tv_spend_label`` and ``bb_spend_label`` per billed subscriber.

    A subscriber without TV (or broadband) lines gets NULL here, which the wide table turns
    into its "no row" default.
    """
    return bill_labels_of(bill_summary(clean_bills, rules), rules)


def bill_summary(clean_bills: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Spend totals and means plus the lowest ``fee_code`` of each billed non-NULL subscriber."""
    summary = spend.spend_summary(clean_bills, rules.broadband_brand)
    lowest = spend.lowest_fee_code(clean_bills)
    # Both sides hold exactly the billed non-NULL keys and are hash-partitioned on them.
    return summary.join(lowest, "phone_no", "inner")


def bill_labels_of(summary: DataFrame, rules: LabelRules = LabelRules(), by: tuple[str, ...] = ()) -> DataFrame:
    """The three bill labels from rows of :func:`bill_summary`."""
    return summary.select(
        *by, "phone_no",
        labels.content_label_of(F.col("fee_code"), rules).alias("content_label"),
        F.when(F.col("tv_lines") > 0, labels.tv_spend_label_of(F.col("avg_tv_spend"), rules))
        .alias("tv_spend_label"),
        F.when(F.col("bb_lines") > 0, labels.bb_spend_label_of(F.col("avg_bb_spend"), rules))
        .alias("bb_spend_label"))


def subscriber_labels(clean_subscribers: DataFrame, as_of: dt.date | Column,
                      rules: LabelRules = LabelRules(), by: tuple[str, ...] = ()) -> DataFrame:
    """Brand and tenure labels computed on each clean subscriber row (NULL where no row)."""
    return clean_subscribers.select(
        *by, "phone_no",
        F.when(~F.col("sm_name").isin(list(rules.excluded_brands)),
               labels.brand_label_of(F.col("sm_name"), rules)).alias("brand_label"),
        F.when(labels.is_tv(rules), labels.tv_tenure_label_of("open_time", as_of, rules))
        .alias("tv_tenure_label"),
        F.when(labels.is_active_broadband(rules), labels.bb_tenure_label_of("open_time", as_of, rules))
        .alias("bb_tenure_label"))


def build_profile(clean_subscribers: DataFrame, clean_bills: DataFrame, clean_orders: DataFrame,
                  predictions: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                  rules: LabelRules = LabelRules()) -> DataFrame:
    """One row per distinct clean ``phone_no`` with the eight labels, none NULL.

    A NULL ``phone_no`` matches no label row, so it gets all eight defaults.
    """
    return assemble_profile(clean_subscribers, bill_summary(clean_bills, rules), predictions,
                            labels.latest_valid_order(clean_orders, as_of, rules), as_of, rules)


def assemble_profile(clean_subscribers: DataFrame, bills: DataFrame, predictions: DataFrame,
                     best_orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     rules: LabelRules = LabelRules()) -> DataFrame:
    """The wide profile from per-subscriber parts: ``bills`` rows of :func:`bill_summary`,
    ``(phone_no, label)`` predictions and each subscriber's latest valid main order."""
    retain = labels.retain_label(predictions.where(F.col("phone_no").isNotNull()), rules)
    product = labels.product_label(best_orders)
    wide = (_own_labels(clean_subscribers, as_of, rules).join(_keyed_bill_labels(bills, rules), "phone_no", "left")
            .join(retain, "phone_no", "left").join(product, "phone_no", "left"))
    return _filled(wide, PROFILE_LABELS, rules)


def _own_labels(clean_subscribers: DataFrame, as_of: dt.date, rules: LabelRules) -> DataFrame:
    own = subscriber_labels(clean_subscribers, as_of, rules)
    return own.select("phone_no", *[F.when(F.col("phone_no").isNotNull(), F.col(c)).alias(c)
                                    for c in own.columns if c != "phone_no"])


def _keyed_bill_labels(bills: DataFrame, rules: LabelRules) -> DataFrame:
    return bill_labels_of(bills, rules).where(F.col("phone_no").isNotNull())


def _filled(wide: DataFrame, columns, rules: LabelRules) -> DataFrame:
    return wide.select("phone_no", *[F.coalesce(F.col(c), F.lit(rules.defaults[c])).alias(c) for c in columns])


def subscriber_profile_labels(clean_subscribers: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                              rules: LabelRules = LabelRules()) -> DataFrame:
    """The profile's brand and tenure labels alone, which need no other table."""
    own = _own_labels(clean_subscribers, as_of, rules)
    return _filled(own, own.columns[1:], rules)


def bill_profile_labels(clean_subscribers: DataFrame, bills: DataFrame,
                        rules: LabelRules = LabelRules()) -> DataFrame:
    """The profile's content and spend labels alone, from rows of :func:`bill_summary`."""
    found = _keyed_bill_labels(bills, rules)
    return _filled(clean_subscribers.select("phone_no").join(found, "phone_no", "left"), found.columns[1:], rules)


def fixed_predictions(feature_rows: DataFrame, model_rules: ModelRules = ModelRules()) -> DataFrame:
    """``(phone_no, label)`` of the fixed benchmark scorer for every keyed feature row."""
    return retention.predict_fixed(feature_rows.where(F.col("phone_no").isNotNull()),
                                   model_rules).select("phone_no", F.col("prediction").alias("label"))


@dataclass(frozen=True)
class TableNames:
    """Names of the tables a run writes."""

    subscribers: str = "clean_subscribers"
    status_changes: str = "clean_status_changes"
    bill_lines: str = "clean_bill_lines"
    product_orders: str = "clean_product_orders"
    view_records: str = "clean_view_records"
    audit: str = "cleaning_audit"
    features: str = "subscriber_features"
    metrics: str = "retention_metrics"
    predictions: str = "retention_predictions"
    profile: str = "subscriber_profile"


@dataclass(frozen=True)
class CleanTables:
    subscribers: DataFrame
    status_changes: DataFrame
    bill_lines: DataFrame
    product_orders: DataFrame
    view_records: DataFrame


def replace_clean_tables(raw: RawTables, store: TableStore, names: TableNames = TableNames(),
                         rules: CleaningRules = CleaningRules()) -> CleanTables:
    """Clean all five raw tables and replace their clean tables; viewing reads the written
    clean subscribers."""
    subs = store.replace(cleaning.clean_subscribers(raw.subscriber_versions, rules), names.subscribers)
    events = store.replace(cleaning.clean_status_changes(raw.status_changes, rules), names.status_changes)
    bills = store.replace(cleaning.clean_bill_lines(raw.bill_lines, rules), names.bill_lines)
    orders = store.replace(cleaning.clean_product_orders(raw.product_orders, rules), names.product_orders)
    views = store.replace(cleaning.clean_view_records(raw.view_records, subs, rules), names.view_records)
    return CleanTables(subs, events, bills, orders, views)


def audit_frame(raw: RawTables, clean: CleanTables) -> DataFrame:
    pairs = dict(zip([n for n, _ in cleaning.AUDIT_NAMES],
                     [(raw.subscriber_versions, clean.subscribers),
                      (raw.status_changes, clean.status_changes),
                      (raw.bill_lines, clean.bill_lines),
                      (raw.product_orders, clean.product_orders),
                      (raw.view_records, clean.view_records)]))
    return cleaning.cleaning_audit(pairs)


@dataclass(frozen=True)
class ProfileRun:
    """Everything one nightly run produced, each read back from its written table."""

    audit: DataFrame
    features: DataFrame
    metrics: DataFrame
    predictions: DataFrame
    profile: DataFrame


def run_profile_job(spark: SparkSession, raw: RawTables, store: TableStore,
                    as_of: dt.date | None = None, names: TableNames = TableNames(),
                    cleaning_rules: CleaningRules = CleaningRules(),
                    label_rules: LabelRules = LabelRules(),
                    model_rules: ModelRules = ModelRules()) -> ProfileRun:
    """The whole nightly job, resolving ``as_of`` once (today if not given).

    Clean and replace the five tables, write the audit, write the feature table (which cuts
    the lineage the model's many passes would otherwise recompute), fit on the training split,
    write hold-out metrics, overwrite the predictions and read them back for the retention
    label, and overwrite the profile. Every write replaces, so a rerun never appends.
    """
    as_of = as_of or dt.date.today()
    clean = replace_clean_tables(raw, store, names, cleaning_rules)
    audit = store.replace(audit_frame(raw, clean), names.audit)
    feats = store.replace(features.subscriber_features(clean.subscribers, clean.bill_lines,
                                                       clean.view_records, as_of), names.features)
    split = retention.split_train_test(features.training_labels(feats, model_rules), model_rules)
    model = retention.fit_retention_model(split, model_rules)
    test = retention.score(model, split.where(F.col("split") == "test"))
    metrics = store.replace(retention.holdout_report(test).to_frame(spark), names.metrics)
    preds = store.replace(retention.score_subscribers(model, feats), names.predictions)
    profile = store.replace(build_profile(clean.subscribers, clean.bill_lines, clean.product_orders,
                                          preds, as_of, label_rules), names.profile)
    return ProfileRun(audit, feats, metrics, preds, profile)
