"""The wide profile at the start of each past month, and how labels moved in between.

All months come from one pass over each raw table. Bills and viewing are first totalled per
subscriber and month, and only those totals are repeated for the later months that include them.
So is each month's last version of a subscriber.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions.parsing import parse_timestamp
from subscriber_analytics.operators import cleaning, features, labels, retention, spend
from subscriber_analytics.plans.profile import bill_labels_of, subscriber_labels
from subscriber_analytics.rules import DEFAULT_AS_OF, PROFILE_LABELS, LabelRules
from subscriber_analytics.sources.tables import RawTables

FIRST_MONTH = dt.date(2023, 2, 1)
MONTH = ("as_of",)
KEY = ["as_of", "phone_no"]


def known_since(time: Column, first: dt.date) -> Column:
    """The first month start after ``time``, not before ``first``; ``first`` for unreadable times."""
    return F.greatest(F.lit(first), F.add_months(F.trunc(time, "month"), 1))


def in_each_month(df: DataFrame, last: dt.date) -> DataFrame:
    """Repeat every row for each month start ``as_of`` from its column ``since`` to ``last``."""
    months = F.when(F.col("since") <= F.lit(last), F.sequence("since", F.lit(last), F.expr("INTERVAL 1 MONTH")))
    return df.withColumn("as_of", F.explode(months)).drop("since")


def _bills(raw_bills: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Spend means and lowest fee code per month start and subscriber."""
    month = parse_timestamp(F.concat("bill_month", F.lit("-01")))
    lines = cleaning.clean_bill_lines(raw_bills).withColumn("since", known_since(month, first))
    totals = spend.spend_summary(lines, by=("since",)).select("since", "phone_no", *spend.SPEND_TOTALS)
    sums = in_each_month(totals, last).groupBy(*KEY).agg(*[
        F.sum(c).cast("decimal(28,4)" if c.endswith("total_net") else "bigint").alias(c) for c in spend.SPEND_TOTALS])
    # A missing code is the lowest one; ``min`` alone would skip it.
    lowest = F.min(F.struct(F.col("fee_code").isNotNull().alias("present"), "fee_code")).alias("lowest")
    monthly = lines.where(F.col("phone_no").isNotNull()).groupBy("since", "phone_no").agg(lowest)
    codes = in_each_month(monthly.select("since", "phone_no", "lowest.fee_code"), last).groupBy(*KEY).agg(lowest)
    return spend.with_spend_means(sums).join(codes.select(*KEY, "lowest.fee_code"), KEY)


def _hours(raw_views: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Average daily viewing hours per month start and subscriber, known to be one or not."""
    since = known_since(parse_timestamp("origin_time"), first).alias("since")
    totals = cleaning.view_totals(raw_views.where(cleaning.view_row_filter()), since)
    return in_each_month(totals, last).groupBy(*KEY).agg(
        (F.sum("duration_ms") / F.lit(features.MS_PER_HOUR) / F.lit(features.DAYS_PER_YEAR)).alias("avg_daily_hours"))


def profile_history(raw: RawTables, first: dt.date = FIRST_MONTH, last: dt.date = DEFAULT_AS_OF,
                    rules: LabelRules = LabelRules()) -> DataFrame:
    """The wide profile as of each month start from ``first`` to ``last``, from what was known by then.

    A row is known from the first month start after its date; one without a readable date always
    was. Both bounds must be first days of a month.
    """
    if first.day != 1 or last.day != 1:
        raise ValueError(f"profile history needs first days of a month, not {first} and {last}")
    dated = lambda df, time: df.withColumn("since", known_since(parse_timestamp(time), first))
    at = F.col("as_of")
    # Only a month's last version can be the latest one later on, so only that one is repeated.
    versions = cleaning.clean_subscribers(dated(raw.subscriber_versions, "run_time"), by=("since",))
    subs = cleaning.clean_subscribers(in_each_month(versions, last), by=MONTH)
    own = subscriber_labels(subs.withColumn("tenure", labels.tenure_years("open_time", at)), at, rules,
                            by=(*MONTH, "tenure"))
    bills = _bills(raw.bill_lines, first, last)
    paid = bill_labels_of(bills, rules, by=(*MONTH, "avg_spend"))
    orders = labels.latest_valid_order(
        in_each_month(dated(cleaning.clean_product_orders(raw.product_orders), "optdate"), last), at, rules, by=MONTH)
    wide = (own.join(paid, KEY, "left").join(_hours(raw.view_records, first, last), KEY, "left")
            .join(orders.select(*KEY, F.col("offername").alias("product_label")), KEY, "left")
            .fillna(0.0, list(retention.RULES.feature_columns)))
    scored = retention.predict_fixed(wide).withColumn("retain_label", labels.retain_label_of(F.col("prediction"), rules))
    return scored.select(*KEY, *[
        F.coalesce(F.when(F.col("phone_no").isNotNull(), F.col(c)), F.lit(rules.defaults[c])).alias(c)
        for c in PROFILE_LABELS])


def label_moves(history: DataFrame) -> DataFrame:
    """Subscribers per month, label and pair of earlier and present value.

    ``history`` holds rows of :func:`profile_history`. A subscriber without a profile in one of two
    neighbouring months has NULL for its values there. The first month has nothing before it.
    """
    values = F.struct(*PROFILE_LABELS)
    keyed = history.where(F.col("phone_no").isNotNull())
    span = history.agg(F.min("as_of").alias("first"), F.max("as_of").alias("last"))
    now = keyed.select(*KEY, values.alias("now"))
    before = keyed.select(F.add_months("as_of", 1).alias("as_of"), "phone_no", values.alias("before"))
    # ``span`` is one row.
    both = now.join(before, KEY, "full").join(
        F.broadcast(span), (F.col("as_of") > F.col("first")) & (F.col("as_of") <= F.col("last")))
    moves = F.array(*[F.struct(F.lit(c).alias("label_name"), F.col(f"before.{c}").alias("from_value"),
                               F.col(f"now.{c}").alias("to_value")) for c in PROFILE_LABELS])
    return (both.select("as_of", F.explode(moves).alias("move")).select("as_of", "move.*")
            .groupBy("as_of", "label_name", "from_value", "to_value").agg(F.count(F.lit(1)).alias("subscribers")))
