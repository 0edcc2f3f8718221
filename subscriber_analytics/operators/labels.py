"""The eight descriptive profile labels.

Each function returns ``(phone_no, <label>)`` for the subscribers it has a row for; the wide
table fills a default for the rest. "No row" and "NULL value" are different cases and get
different texts (for example 无电视消费 against 未知).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import (
    band_left_closed,
    band_right_closed,
    map_codes,
    tenure_days,
)
from subscriber_analytics.functions.parsing import parse_number, parse_timestamp
from subscriber_analytics.operators.cleaning import latest_per_key
from subscriber_analytics.operators.features import DAYS_PER_YEAR
from subscriber_analytics.rules import DEFAULT_AS_OF, LabelRules

RULES = LabelRules()


def content_label_of(fee_code: Column, rules: LabelRules = RULES) -> Column:
    return map_codes(fee_code, rules.content_categories, rules.content_other)


def tv_spend_label_of(avg_tv: Column, rules: LabelRules = RULES) -> Column:
    return band_left_closed(avg_tv, rules.tv_spend_edges, rules.tv_spend_names, rules.tv_spend_null)


def bb_spend_label_of(avg_bb: Column, rules: LabelRules = RULES) -> Column:
    return band_right_closed(avg_bb, rules.bb_spend_edges, rules.bb_spend_names, rules.bb_spend_null)


def tenure_years(open_time: Column | str, as_of: dt.date | Column) -> Column:
    return tenure_days(open_time, as_of) / F.lit(DAYS_PER_YEAR)


def is_tv(rules: LabelRules = RULES) -> Column:
    return ~F.col("sm_name").contains(rules.broadband_brand)


def is_active_broadband(rules: LabelRules = RULES) -> Column:
    return (F.col("sm_name").contains(rules.broadband_brand)
            & (F.col("force") == rules.broadband_in_effect)
            & (F.col("sm_code") == rules.broadband_sm_code))


def brand_label_of(sm_name: Column, rules: LabelRules = RULES) -> Column:
    return map_codes(sm_name, [((b,), b) for b in rules.brand_names], rules.brand_other)


def tv_tenure_label_of(open_time: Column | str, as_of: dt.date | Column, rules: LabelRules = RULES) -> Column:
    return band_right_closed(tenure_years(open_time, as_of), rules.tv_tenure_edges,
                             rules.tenure_names, rules.tenure_null)


def bb_tenure_label_of(open_time: Column | str, as_of: dt.date | Column, rules: LabelRules = RULES) -> Column:
    return band_right_closed(tenure_years(open_time, as_of), rules.bb_tenure_edges,
                             rules.tenure_names, rules.tenure_null)


def retain_label_of(prediction: Column, rules: LabelRules = RULES) -> Column:
    yes, no = rules.retain_names
    return (F.when(prediction == 1.0, F.lit(yes)).when(prediction == 0.0, F.lit(no))
            .otherwise(F.lit(rules.retain_unknown)))


def content_label(lowest_codes: DataFrame, rules: LabelRules = RULES) -> DataFrame:
    """Category of each subscriber's lowest fee code (see ``spend.lowest_fee_code``)."""
    return lowest_codes.select("phone_no", content_label_of(F.col("fee_code"), rules).alias("content_label"))


def tv_spend_label(summary: DataFrame, rules: LabelRules = RULES) -> DataFrame:
    """TV spend band of subscribers with TV lines, from ``spend.spend_summary``."""
    return summary.where("tv_lines > 0").select(
        "phone_no", tv_spend_label_of(F.col("avg_tv_spend"), rules).alias("tv_spend_label"))


def bb_spend_label(summary: DataFrame, rules: LabelRules = RULES) -> DataFrame:
    """Broadband spend band of subscribers with broadband lines, from ``spend.spend_summary``."""
    return summary.where("bb_lines > 0").select(
        "phone_no", bb_spend_label_of(F.col("avg_bb_spend"), rules).alias("bb_spend_label"))


def brand_label(clean_subscribers: DataFrame, rules: LabelRules = RULES) -> DataFrame:
    """Brand of each distinct (phone_no, sm_name) outside the excluded brands."""
    return (clean_subscribers.select("phone_no", "sm_name").distinct()
            .where(~F.col("sm_name").isin(list(rules.excluded_brands)))
            .select("phone_no", brand_label_of(F.col("sm_name"), rules).alias("brand_label")))


def tv_tenure_label(clean_subscribers: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                    rules: LabelRules = RULES) -> DataFrame:
    """Tenure band of clean TV subscribers."""
    return clean_subscribers.where(is_tv(rules)).select(
        "phone_no", tv_tenure_label_of("open_time", as_of, rules).alias("tv_tenure_label"))


def bb_tenure_label(clean_subscribers: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                    rules: LabelRules = RULES) -> DataFrame:
    """Tenure band of clean subscribers with broadband in effect."""
    return clean_subscribers.where(is_active_broadband(rules)).select(
        "phone_no", bb_tenure_label_of("open_time", as_of, rules).alias("bb_tenure_label"))


def retain_label(predictions: DataFrame, rules: LabelRules = RULES) -> DataFrame:
    """Retain label of ``(phone_no, label)`` predictions, from any scoring model."""
    return predictions.select("phone_no", retain_label_of(F.col("label"), rules).alias("retain_label"))


def paid_main_orders(clean_orders: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Clean orders that are paid, named and main offers, with parsed cost and dates."""
    parsed = clean_orders.select(
        "*", parse_number("cost").alias("cost_value"),
        parse_timestamp("effdate").alias("effdate_ts"), parse_timestamp("expdate").alias("expdate_ts"),
        parse_timestamp("optdate").alias("optdate_ts"))
    return parsed.where(
        (F.col("cost_value") > 0)
        & F.col("offername").isNotNull() & (F.col("offername") != rules.empty_package)
        & (F.col("mode_time") == rules.main_mode_time)
        & (F.col("offertype") == rules.main_offertype)
        & (F.col("prodstatus") == rules.main_prodstatus))


def valid_main_orders(clean_orders: DataFrame, as_of: dt.date | Column = DEFAULT_AS_OF,
                      rules: LabelRules = RULES) -> DataFrame:
    """Clean orders that are paid, named, valid at midnight of ``as_of`` and main offers.

    A NULL or unparseable validity bound fails; an order ending exactly at midnight passes.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    return paid_main_orders(clean_orders, rules).where((F.col("effdate_ts") <= at) & (F.col("expdate_ts") >= at))


def latest_valid_order(clean_orders: DataFrame, as_of: dt.date | Column = DEFAULT_AS_OF,
                       rules: LabelRules = RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Each subscriber's valid main order with the latest parsed ``optdate`` (NULL last), also per
    value of the columns ``by``; equal times go to the greater ``record_id``."""
    valid = valid_main_orders(clean_orders, as_of, rules).where(F.col("phone_no").isNotNull())
    best = latest_per_key(valid, [*by, "phone_no"], [F.col("optdate_ts").desc_nulls_last(),
                                                       F.col("record_id").desc_nulls_last()])
    return best.select(*by, "phone_no", "record_id", "offername", "optdate")


def product_label(best_orders: DataFrame) -> DataFrame:
    """Offer name of each subscriber's latest valid main order, kept byte for byte."""
    return best_orders.select("phone_no", F.col("offername").alias("product_label"))
