"""Per-subscriber model features and training labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import service_line, tenure_days
from subscriber_analytics.functions.parsing import parse_timestamp
from subscriber_analytics.operators.cleaning import view_totals
from subscriber_analytics.operators.spend import spend_summary
from subscriber_analytics.rules import BROADBAND_BRAND, DEFAULT_AS_OF, ModelRules

DAYS_PER_YEAR = 365.25
MS_PER_HOUR = 3600000.0


def subscriber_tenure(clean_subscribers: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      broadband_brand: str = BROADBAND_BRAND) -> DataFrame:
    """Opening time, calendar days and years since opening for each clean subscriber."""
    days = tenure_days("open_time", as_of)
    return clean_subscribers.select(
        "phone_no", service_line("sm_name", broadband_brand).alias("service"),
        parse_timestamp("open_time").alias("open_ts"), days.alias("tenure_days"),
        (days / F.lit(DAYS_PER_YEAR)).alias("tenure"))


def avg_daily_hours(clean_views: DataFrame) -> DataFrame:
    """Views and average daily viewing hours per subscriber.

    Total parsed duration (repeats counted) / 3,600,000 / 365.25, whatever period the data
    covers. Partial sums per task keep the hot demo account from skewing the shuffle.
    """
    return daily_hours_of(view_totals(clean_views))


def daily_hours_of(totals: DataFrame) -> DataFrame:
    """:func:`avg_daily_hours` from viewing totals per subscriber."""
    return totals.select("phone_no", "views", (F.col("duration_ms") / F.lit(MS_PER_HOUR) / F.lit(DAYS_PER_YEAR))
                         .alias("avg_daily_hours"))


def subscriber_features(clean_subscribers: DataFrame, clean_bills: DataFrame,
                        clean_views: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Tenure, average spend and average daily hours for every clean subscriber, plus its
    ``run_name``; missing values are 0.0. The NULL ``phone_no`` row, if any, is kept.

    Bills and views are aggregated per subscriber before the joins, so only one row per
    subscriber and side reaches each join.
    """
    spend = spend_summary(clean_bills).select("phone_no", "avg_spend")
    hours = avg_daily_hours(clean_views).where(F.col("phone_no").isNotNull()).select(
        "phone_no", "avg_daily_hours")
    return combine_features(clean_subscribers, spend, hours, as_of)


def combine_features(clean_subscribers: DataFrame, spend: DataFrame, hours: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Features from per-subscriber parts: ``spend`` holds ``(phone_no, avg_spend)`` and
    ``hours`` ``(phone_no, avg_daily_hours)``, each one row per non-NULL key."""
    base = clean_subscribers.select(
        "phone_no", "run_name", (tenure_days("open_time", as_of) / F.lit(DAYS_PER_YEAR)).alias("tenure"))
    return (base.join(spend, "phone_no", "left").join(hours, "phone_no", "left")
            .select("phone_no", "run_name",
                    F.coalesce("tenure", F.lit(0.0)).alias("tenure"),
                    F.coalesce("avg_spend", F.lit(0.0)).alias("avg_spend"),
                    F.coalesce("avg_daily_hours", F.lit(0.0)).alias("avg_daily_hours")))


def training_labels(features: DataFrame, rules: ModelRules = ModelRules()) -> DataFrame:
    """Attach the training label and keep labelled subscribers with a non-NULL key.

    0.0: left (paused or closed by the customer). 1.0: active and watching. Others
    (arrears, active non-viewers) get -1.0 and are removed. Class 1 is not churn risk.
    """
    label = (F.when(F.col("run_name").isin(list(rules.negative_statuses)), F.lit(0.0))
             .when((F.col("run_name") == rules.positive_status) & (F.col("avg_daily_hours") > 0),
                   F.lit(1.0))
             .otherwise(F.lit(-1.0)))
    return (features.where(F.col("phone_no").isNotNull())
            .select("phone_no", "run_name", "tenure", "avg_spend", "avg_daily_hours",
                    label.alias("label"))
            .where(F.col("label") >= 0))
