"""Runnable jobs: each takes a session and the folder holding the five raw tables.

Every job reads the raw Parquet tables with their declared schemas, runs its part of the
pipeline and returns a DataFrame. Jobs that produce one of the run's tables replace it in
the session's :class:`TableStore` and return the table read back. ``as_of`` defaults to
2024-02-01, the end of the delivered data, so reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.parsing import parse_timestamp
from subscriber_analytics.operators import (billing, cleaning, drift, features, forecast, history, labels, offers,
                                            outlook, product_use, reach, reports, retention, segments, spend, survival,
                                            transitions, viewing)
from subscriber_analytics.plans import profile as profile_plan
from subscriber_analytics.plans import profile_history as monthly_profiles
from subscriber_analytics.rules import DEFAULT_AS_OF
from subscriber_analytics.sources.shared import written
from subscriber_analytics.sources.tables import RawTables, TableStore

NAMES = profile_plan.TableNames()


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


def _store(spark: SparkSession) -> TableStore:
    return TableStore.for_session(spark)


def _clean_subs(spark, data_dir) -> DataFrame:
    return cleaning.clean_subscribers(_raw(spark, data_dir).subscriber_versions)


def _clean_bills(spark, data_dir) -> DataFrame:
    return cleaning.clean_bill_lines(_raw(spark, data_dir).bill_lines)


def _clean_orders(spark, data_dir) -> DataFrame:
    return cleaning.clean_product_orders(_raw(spark, data_dir).product_orders)


def _clean_views(spark, data_dir) -> DataFrame:
    raw = _raw(spark, data_dir)
    return cleaning.clean_view_records(raw.view_records, cleaning.clean_subscribers(raw.subscriber_versions))


def _view_totals(spark, data_dir, *by) -> DataFrame:
    raw = _raw(spark, data_dir)
    return cleaning.clean_view_totals(raw.view_records, cleaning.clean_subscribers(raw.subscriber_versions), *by)


def _features(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    subs = cleaning.clean_subscribers(raw.subscriber_versions)
    hours = features.daily_hours_of(cleaning.clean_view_totals(raw.view_records, subs))
    bills = spend.spend_summary(cleaning.clean_bill_lines(raw.bill_lines))
    return features.combine_features(subs, bills.select("phone_no", "avg_spend"),
                                     hours.select("phone_no", "avg_daily_hours"), as_of)


def _split(spark, data_dir) -> DataFrame:
    return retention.split_train_test(features.training_labels(_features(spark, data_dir)))


def _profile(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The wide profile. Subscribers are ranked and bills totalled once, and stored, because
    both the features and the labels read them."""
    raw = _raw(spark, data_dir)
    subs = written(cleaning.clean_subscribers(raw.subscriber_versions), "profile-subscribers")
    bills = written(profile_plan.bill_summary(cleaning.clean_bill_lines(raw.bill_lines)), "profile-bills")
    hours = features.daily_hours_of(cleaning.clean_view_totals(raw.view_records, subs))
    feats = features.combine_features(subs, bills.select("phone_no", "avg_spend"),
                                      hours.select("phone_no", "avg_daily_hours"), as_of)
    orders = labels.latest_valid_order(cleaning.clean_product_orders(raw.product_orders), as_of)
    return profile_plan.assemble_profile(subs, bills, profile_plan.fixed_predictions(feats), orders, as_of)


# Cleaning -------------------------------------------------------------------------------------

def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid version per subscriber; replaces the clean subscriber table."""
    return _store(spark).replace(_clean_subs(spark, data_dir), NAMES.subscribers)


def clean_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-status changes without repeated deliveries; replaces the clean status table."""
    return _store(spark).replace(cleaning.clean_status_changes(_raw(spark, data_dir).status_changes),
                                 NAMES.status_changes)


def clean_bill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill lines of ordinary accounts and kept brands, deduplicated; replaces the clean bill table."""
    return _store(spark).replace(_clean_bills(spark, data_dir), NAMES.bill_lines)


def clean_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders, deduplicated; replaces the clean order table."""
    return _store(spark).replace(_clean_orders(spark, data_dir), NAMES.product_orders)


def clean_view_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible views of clean subscribers; writes the clean subscribers first, then replaces
    the clean viewing table."""
    store = _store(spark)
    raw = _raw(spark, data_dir)
    subs = store.replace(cleaning.clean_subscribers(raw.subscriber_versions), NAMES.subscribers)
    return store.replace(cleaning.clean_view_records(raw.view_records, subs), NAMES.view_records)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean row counts and removed share of the five tables."""
    raw = _raw(spark, data_dir)
    subs = cleaning.clean_subscribers(raw.subscriber_versions)
    clean = profile_plan.CleanTables(
        subs, cleaning.clean_status_changes(raw.status_changes), cleaning.clean_bill_lines(raw.bill_lines),
        cleaning.clean_product_orders(raw.product_orders),
        cleaning.clean_view_records(raw.view_records, subs))
    return profile_plan.audit_frame(raw, clean)


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows each cleaning rule rejects on its own."""
    raw = _raw(spark, data_dir)
    tables = {n: getattr(raw, n) for n in ("subscriber_versions", "status_changes", "bill_lines",
                                           "product_orders", "view_records")}
    return cleaning.cleaning_rule_counts(tables, cleaning.clean_subscribers(raw.subscriber_versions))


def unparseable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and unparseable values in the numeric and time columns of the raw tables."""
    raw = _raw(spark, data_dir)
    return reports.unparseable_values_report({n: getattr(raw, n) for n in reports.PARSED_COLUMNS})


# Spend ----------------------------------------------------------------------------------------

def net_pay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean bill line with its parsed due and discount amounts, net pay and service line."""
    return spend.net_pay_lines(_clean_bills(spark, data_dir))


def avg_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean net pay per clean bill line, per billed subscriber."""
    return spend.avg_spend(_clean_bills(spark, data_dir))


def avg_tv_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean net pay per clean TV bill line, per subscriber with TV lines."""
    return spend.avg_tv_spend(_clean_bills(spark, data_dir))


def avg_bb_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean net pay per clean broadband bill line, per subscriber with broadband lines."""
    return spend.avg_bb_spend(_clean_bills(spark, data_dir))


def service_line_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, paid lines, exact total and mean net pay per subscriber and service line."""
    return spend.service_line_spend(spend.net_pay_lines(_clean_bills(spark, data_dir)))


def subscriber_fee_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fee codes billed to each subscriber, with their line counts."""
    return spend.subscriber_fee_codes(_clean_bills(spark, data_dir))


def billed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bill months per subscriber, with the first and last month and the line count."""
    return spend.billed_months(_clean_bills(spark, data_dir))


def lowest_fee_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each billed subscriber's smallest fee code, a NULL code counting as smallest."""
    return spend.lowest_fee_code(_clean_bills(spark, data_dir))


# Features and model ---------------------------------------------------------------------------

def avg_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and average daily viewing hours (total duration over 365.25 days) per subscriber."""
    return features.daily_hours_of(_view_totals(spark, data_dir))


def subscriber_tenure(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Opening time, days and years of tenure at ``as_of`` for each clean subscriber."""
    return features.subscriber_tenure(_clean_subs(spark, data_dir), as_of)


def build_features(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Features of every clean subscriber, written to the feature table for reuse."""
    feats = _store(spark).replace(_features(spark, data_dir, as_of), NAMES.features)
    return feats.select("phone_no", "tenure", "avg_spend", "avg_daily_hours")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with the retention training label, labelled subscribers only."""
    return features.training_labels(_features(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or test split of each labelled subscriber, from a hash of its number."""
    return _split(spark, data_dir).select("phone_no", "label", "split")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered feature list of each labelled subscriber with complete features."""
    return retention.assemble_features(_split(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored features of both splits, using training statistics only."""
    return retention.standardize_features(_split(spark, data_dir))


def _written_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows over the written feature table, so the solver's passes rescan one table."""
    feats = _store(spark).replace(_features(spark, data_dir), NAMES.features)
    return retention.split_train_test(features.training_labels(feats))


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and intercept of the linear SVM fitted on standardized training rows."""
    split = _written_split(spark, data_dir)
    model = retention.train_svm(retention.standardize_features(split))
    return retention.svm_weights(spark, model)


def fit_retention_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fitted parameter of the assembler, scaler and SVM pipeline."""
    model = retention.fit_retention_model(_written_split(spark, data_dir))
    return retention.model_parameters(spark, model)


def retention_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy, AUROC and AUPRC of the model fitted on the training split."""
    split = _written_split(spark, data_dir)
    model = retention.fit_retention_model(split)
    test = retention.score(model, split.where(F.col("split") == "test"))
    return retention.holdout_report(test).to_frame(spark)


def score_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted-model prediction for every keyed subscriber; overwrites the prediction table."""
    store = _store(spark)
    feats = store.replace(_features(spark, data_dir), NAMES.features)
    model = retention.fit_retention_model(retention.split_train_test(features.training_labels(feats)))
    return store.replace(retention.score_subscribers(model, feats), NAMES.predictions)


def predict_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins and predictions of the fixed benchmark scorer on the test split."""
    test = _split(spark, data_dir).where(F.col("split") == "test")
    return retention.predict_fixed(test).select("phone_no", "label", "margin", "prediction")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test subscribers whose fixed-scorer prediction equals their label."""
    return retention.accuracy(predict_fixed_model(spark, data_dir))


def holdout_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of fixed-scorer margins on the test split."""
    return retention.area_under_roc(spark, predict_fixed_model(spark, data_dir))


def holdout_auprc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoid area under the precision-recall curve of fixed-scorer margins."""
    return retention.area_under_pr(spark, predict_fixed_model(spark, data_dir))


# Labels and profile ---------------------------------------------------------------------------

def content_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content category of each billed subscriber's lowest fee code."""
    return labels.content_label(spend.lowest_fee_code(_clean_bills(spark, data_dir)))


def tv_spend_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """TV spend band of each subscriber with TV bill lines."""
    return labels.tv_spend_label(spend.spend_summary(_clean_bills(spark, data_dir)))


def bb_spend_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadband spend band of each subscriber with broadband bill lines."""
    return labels.bb_spend_label(spend.spend_summary(_clean_bills(spark, data_dir)))


def brand_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business brand label of each clean subscriber."""
    return labels.brand_label(_clean_subs(spark, data_dir))


def tv_tenure_label(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Tenure band of each clean TV subscriber."""
    return labels.tv_tenure_label(_clean_subs(spark, data_dir), as_of)


def bb_tenure_label(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Tenure band of each clean subscriber with active broadband."""
    return labels.bb_tenure_label(_clean_subs(spark, data_dir), as_of)


def retain_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain or do-not-retain label from the fixed scorer's prediction."""
    return labels.retain_label(profile_plan.fixed_predictions(_features(spark, data_dir)))


def valid_main_orders(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Clean orders that are paid, named, valid on ``as_of`` and main offers."""
    return labels.valid_main_orders(_clean_orders(spark, data_dir), as_of).select(
        "record_id", "phone_no", "offername", "cost_value", "effdate_ts", "expdate_ts", "optdate_ts")


def latest_valid_order(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each subscriber's latest valid main order."""
    return labels.latest_valid_order(_clean_orders(spark, data_dir), as_of)


def product_label(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Offer name of each subscriber's latest valid main order."""
    return labels.product_label(labels.latest_valid_order(_clean_orders(spark, data_dir), as_of))


def active_broadband_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean subscribers whose broadband is in effect."""
    return _clean_subs(spark, data_dir).where(labels.is_active_broadband()).select(
        "phone_no", "record_id", "open_time")


def build_profile(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Wide profile with fixed-scorer retention labels; overwrites the profile table."""
    return _store(spark).replace(_profile(spark, data_dir, as_of), NAMES.profile)


def run_profile_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The whole nightly job; returns the wide profile table it wrote."""
    return profile_plan.run_profile_job(spark, _raw(spark, data_dir), _store(spark), as_of).profile


# Reports --------------------------------------------------------------------------------------

def viewing_by_res_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly viewing sessions, viewers and hours per resource type."""
    return reports.viewing_by_res_type(
        _view_totals(spark, data_dir, reports.view_month().alias("month"), F.col("res_type")))


def viewing_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewing sessions, viewers and hours per hour of day of session start."""
    return reports.viewing_hour_of_day(_clean_views(spark, data_dir))


def daily_viewing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewing sessions, distinct viewers and hours per day of session start."""
    return reports.daily_viewing_hours(
        _view_totals(spark, data_dir, reports.view_date().alias("view_date")))


def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers per day of session start (HyperLogLog++)."""
    return reports.approx_daily_viewers(_clean_views(spark, data_dir))


def approx_net_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line net pay per brand."""
    return reports.approx_net_pay_quantiles(spend.net_pay_lines(_clean_bills(spark, data_dir)))


def approx_fee_code_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct subscribers billed under each fee code."""
    return reports.approx_fee_code_reach(_clean_bills(spark, data_dir))


def top_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred subscribers with the highest average daily viewing hours."""
    return reports.top_viewers(_features(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred subscribers with the highest mean net pay per bill line."""
    return reports.top_spenders(_features(spark, data_dir))


def tv_spend_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers per TV spend band."""
    return reports.tv_spend_band_counts(tv_spend_label(spark, data_dir))


def brand_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean subscribers per brand and status."""
    return reports.brand_status_counts(_clean_subs(spark, data_dir))


def monthly_billing_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, billed subscribers, unpriced lines and exact net revenue per month and brand."""
    return reports.monthly_billing_by_brand(spend.net_pay_lines(_clean_bills(spark, data_dir)))


def status_change_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes and distinct subscribers per month and new status."""
    return reports.status_change_monthly(cleaning.clean_status_changes(_raw(spark, data_dir).status_changes))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of moves between statuses, from each subscriber's previous clean change."""
    return transitions.status_transitions(
        cleaning.clean_status_changes(_raw(spark, data_dir).status_changes))


def arrears_recovery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrears episodes and subscribers per month of entry and days until the return to normal."""
    return transitions.arrears_recovery_days(
        cleaning.clean_status_changes(_raw(spark, data_dir).status_changes))


def churn_after_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrears episodes per month and brand by outcome, with the share ending in pause or closure."""
    raw = _raw(spark, data_dir)
    return transitions.churn_after_arrears(cleaning.clean_status_changes(raw.status_changes),
                                           cleaning.clean_subscribers(raw.subscriber_versions))


def arrears_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recoveries from arrears per month and brand, with the share of subscribers back in
    arrears within 90 days."""
    raw = _raw(spark, data_dir)
    return transitions.arrears_repeat_rate(cleaning.clean_status_changes(raw.status_changes),
                                           cleaning.clean_subscribers(raw.subscriber_versions))


def arrears_repeat_rate_observed(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recoveries from arrears that have 90 full days of later data, per month and brand, with
    the share of subscribers back in arrears within those days."""
    raw = _raw(spark, data_dir)
    return transitions.arrears_repeat_rate_observed(cleaning.clean_status_changes(raw.status_changes),
                                                    cleaning.clean_subscribers(raw.subscriber_versions), as_of)


def monthly_arpu_by_service_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed subscribers, lines, net revenue and revenue per subscriber per month and service line."""
    return reports.monthly_arpu_by_service_line(spend.net_pay_lines(_clean_bills(spark, data_dir)))


def retention_class_by_tenure_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled subscribers per whole tenure year, by training class."""
    return reports.retention_class_by_tenure_year(features.training_labels(_features(spark, data_dir)))


def profile_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers and share per value of each of the eight profile labels."""
    return reports.profile_label_distribution(_profile(spark, data_dir))


def tenure_band_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows per brand label and the two tenure labels."""
    return reports.tenure_band_by_brand(
        profile_plan.subscriber_profile_labels(_clean_subs(spark, data_dir)))


def content_spend_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows per content label and both spend labels."""
    return reports.content_spend_crosstab(profile_plan.bill_profile_labels(
        _clean_subs(spark, data_dir), profile_plan.bill_summary(_clean_bills(spark, data_dir))))


def retain_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each brand's profile rows in each retention label."""
    return reports.retain_by_brand(_profile(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty offers that are the latest valid main product of the most subscribers."""
    return reports.top_products(product_label(spark, data_dir))


def viewing_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and how each subscriber watches: active days, favourite hour, live and weekend share."""
    return viewing.viewing_habits(_view_totals(spark, data_dir, *viewing.habit_groups()))


def peak_concurrent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most viewing sessions running at once per day and resource type, for capacity planning."""
    return viewing.peak_concurrent_views(_clean_views(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in net revenue by new, returning, growing, shrinking and lost subscribers."""
    return billing.revenue_bridge(spend.net_pay_lines(_clean_bills(spark, data_dir)))


def billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with a paid main product in force for whole months without any bill."""
    return billing.billing_gaps(_clean_orders(spark, data_dir), _raw(spark, data_dir).bill_lines)


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated history of subscriber records; replaces the history table and that of undatable versions."""
    versions = _raw(spark, data_dir).subscriber_versions
    _store(spark).replace(history.undated_versions(versions), "undated_subscriber_versions")
    return _store(spark).replace(history.subscriber_history(versions), "subscriber_history")


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of subscribers active at a past date, and whether they left in the 90 days after."""
    raw = _raw(spark, data_dir)
    return history.churn_training_set(raw.subscriber_versions, raw.status_changes, raw.bill_lines, raw.view_records)


def churn_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Probability of leaving within 90 days for every subscriber active at ``as_of``, learned from
    an earlier date; replaces the forecast table and that of its hold-out measures."""
    raw, store = _raw(spark, data_dir), _store(spark)
    tables = raw.subscriber_versions, raw.status_changes, raw.bill_lines, raw.view_records
    past = written(retention.split_train_test(history.churn_training_set(*tables)), "churn-training")
    model = forecast.fit_leaving(past.where(F.col("split") == "train"))
    test = forecast.leave_probability(model, past.where(F.col("split") == "test"))
    store.replace(forecast.forecast_report(spark, test), "churn_forecast_metrics")
    active = history.churn_training_set(*tables, cutoff=as_of).drop("label")
    return store.replace(forecast.leave_probability(model, active).select("phone_no", "leave_probability"),
                         "churn_forecast")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide profile as it stood at the start of each month; replaces the profile history table."""
    return _store(spark).replace(monthly_profiles.profile_history(_raw(spark, data_dir)), "profile_history")


def profile_label_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers who moved from one label value to another between neighbouring months."""
    return monthly_profiles.label_moves(
        written(monthly_profiles.profile_history(_raw(spark, data_dir)), "profile-history"))


def next_best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five offers per subscriber that people who share an offer with them ordered most."""
    baskets = written(offers.offer_baskets(_clean_orders(spark, data_dir)), "offer-baskets")
    return offers.next_best_offers(baskets, store=lambda df: written(df, "offer-pairs"))


def subscriber_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Segments of similar spend, tenure and viewing; replaces the table with their sizes and means."""
    feats = written(_features(spark, data_dir), "segment-features")
    found = written(segments.subscriber_segments(feats, lambda df: written(df, "standings"), k), "segments")
    _store(spark).replace(segments.segment_report(found, feats), "subscriber_segment_report")
    return found


def viewing_by_product_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, viewers and hours per main product that the subscriber held when a session began."""
    raw = _raw(spark, data_dir)
    starts = cleaning.view_totals(raw.view_records.filter(cleaning.view_row_filter()),
                                  parse_timestamp("origin_time").alias("start"))
    return product_use.viewing_by_product_held(starts, cleaning.clean_subscribers(raw.subscriber_versions),
                                               cleaning.clean_product_orders(raw.product_orders))


def renewal_outcomes(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ended main products per month and brand: renewed, followed by another product or lapsed."""
    return product_use.renewal_outcomes(_clean_orders(spark, data_dir), as_of)


def survival_by_brand(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each brand's subscribers still there after each year since opening."""
    return survival.survival_by_brand(survival.time_with_operator(_raw(spark, data_dir).subscriber_versions, as_of))


def offer_sequences(spark: SparkSession, data_dir: str, min_subscribers: int = 2) -> DataFrame:
    """Offers that subscribers order one after another, with how many go on to the last one."""
    histories = written(offers.order_histories(_clean_orders(spark, data_dir)), "order-histories")
    return offers.offer_sequences(histories, min_subscribers)


def reach_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and approximate viewers of every span of months, from the stored monthly summaries."""
    summaries = _store(spark).replace(reach.monthly_reach(_clean_views(spark, data_dir)), "monthly_reach")
    return reach.span_reach(summaries)


def unusual_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bills far from what the subscriber usually pays."""
    return billing.unusual_bills(spend.net_pay_lines(_clean_bills(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the features the churn forecast learned from and those of each later month."""
    raw = _raw(spark, data_dir)
    tables = raw.subscriber_versions, raw.status_changes, raw.bill_lines, raw.view_records
    base = retention.split_train_test(history.churn_training_set(*tables)).where(F.col("split") == "train")
    cutoffs = [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    current = [history.churn_training_set(*tables, cutoff=c).withColumn("cutoff", F.lit(c)) for c in cutoffs]
    return drift.feature_drift(written(base, "drift-base"), written(
        current[0].unionByName(current[1]).unionByName(current[2]), "drift-rows"), cutoffs)


def viewing_outlook(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, history_days: int = 364,
                    horizon_days: int = 28) -> DataFrame:
    """Expected daily viewing hours per resource type for the next weeks; replaces the table of the
    errors that the forecast would have made in the last weeks."""
    totals = _view_totals(spark, data_dir, F.col("res_type"), reports.view_date().alias("view_date"))
    series = written(outlook.daily_series(totals, as_of, history_days), "daily-hours")
    _store(spark).replace(outlook.outlook_report(series, horizon_days), "viewing_outlook_errors")
    return outlook.viewing_outlook(series, as_of, horizon_days)


def discount_effect(spark: SparkSession, data_dir: str, month: dt.date = dt.date(2023, 10, 1)) -> DataFrame:
    """Share of subscribers who left after a month with and without a discount, plain and between
    similar subscribers; replaces the table of feature means in both groups."""
    raw = _raw(spark, data_dir)
    tables = raw.subscriber_versions, raw.status_changes, raw.bill_lines, raw.view_records
    after = (month + dt.timedelta(days=31)).replace(day=1)
    known = history.churn_training_set(*tables, cutoff=month, lookback_months=9).drop("label")
    left = history.churn_training_set(*tables, cutoff=after).select("phone_no", "label")
    billed = (spend.net_pay_lines(_clean_bills(spark, data_dir))
              .where((F.col("bill_month") == f"{month:%Y-%m}") & F.col("discount").isNotNull())
              .groupBy("phone_no").agg((F.max("discount") > 0).alias("discounted")))
    weighted = written(forecast.with_discount_chance(
        written(known.join(left, "phone_no").join(billed, "phone_no"), "discounts")), "discount-weights")
    _store(spark).replace(forecast.discount_balance(weighted), "discount_balance")
    return forecast.discount_effect(weighted)


def retention_call_list(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Active subscribers whose main product ends within ``days`` with nothing to follow it, the
    greatest expected loss first; replaces the call list table."""
    orders = written(_clean_orders(spark, data_dir), "call-list-orders")
    found = forecast.call_list(
        churn_forecast(spark, data_dir, as_of), labels.latest_valid_order(orders, as_of),
        labels.latest_valid_order(orders, as_of + dt.timedelta(days=days)), labels.valid_main_orders(orders, as_of),
        spend.net_pay_lines(_clean_bills(spark, data_dir)), as_of)
    return _store(spark).replace(found.orderBy(F.desc("at_stake"), "phone_no"), "retention_call_list")
