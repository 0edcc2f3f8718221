"""Bill-line amounts and per-subscriber spend.

Amounts are parsed as exact decimals, summed exactly and divided once at the end, so a mean
never depends on the order rows were added in and band edges such as 26.3 are decided
exactly. All per-subscriber spend measures come out of one aggregate over the clean lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import exact_mean, service_line
from subscriber_analytics.functions.parsing import parse_decimal
from subscriber_analytics.operators.cleaning import latest_per_key
from subscriber_analytics.rules import BROADBAND_BRAND

MONEY = "decimal(18,4)"


def with_net_pay(bills: DataFrame, broadband_brand: str = BROADBAND_BRAND) -> DataFrame:
    """Add ``service``, ``due``, ``discount`` and ``net_pay`` (NULL if either amount is NULL)."""
    due = parse_decimal("should_pay")
    discount = parse_decimal("favour_fee")
    return bills.select(
        "*",
        service_line("sm_name", broadband_brand).alias("service"),
        due.alias("due"), discount.alias("discount"),
        (due - discount).try_cast(MONEY).alias("net_pay"))


def net_pay_lines(clean_bills: DataFrame, broadband_brand: str = BROADBAND_BRAND) -> DataFrame:
    """One row per clean bill line with its parsed amounts, net pay and service line."""
    return with_net_pay(clean_bills, broadband_brand).select(
        "phone_no", "bill_month", "sm_name", "fee_code", "service", "due", "discount", "net_pay")


def _line_measures(prefix: str, in_line: Column | None) -> list[Column]:
    net = F.col("net_pay")
    if in_line is not None:
        net = F.when(in_line, net)
    lines = F.count(F.lit(1)) if in_line is None else F.count_if(in_line)
    return [lines.alias(f"{prefix}lines"), F.count(net).alias(f"{prefix}paid_lines"),
            F.sum(net).alias(f"{prefix}total_net")]


def spend_summary(clean_bills: DataFrame, broadband_brand: str = BROADBAND_BRAND,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Per non-NULL ``phone_no`` (and the columns ``by``): line counts, paid line counts and exact net totals, overall and
    per service line, plus the three exact means ``avg_spend``, ``avg_tv_spend`` and
    ``avg_bb_spend`` (NULL where no line of that kind has a net pay).

    One hash aggregate with map-side partial sums, so a subscriber with very many lines (the
    shared demo account) costs one partial row per task, not a hot shuffle partition.
    """
    lines = with_net_pay(clean_bills, broadband_brand).where(F.col("phone_no").isNotNull())
    is_tv = F.col("service") == "tv"
    is_bb = F.col("service") == "broadband"
    agg = lines.groupBy(*by, "phone_no").agg(
        *_line_measures("", None), *_line_measures("tv_", is_tv), *_line_measures("bb_", is_bb))
    return with_spend_means(agg)


# Per-subscriber line counts and exact net totals, overall and per service line.
SPEND_TOTALS = ("lines", "paid_lines", "total_net", "tv_lines", "tv_paid_lines", "tv_total_net",
                "bb_lines", "bb_paid_lines", "bb_total_net")


def with_spend_means(totals: DataFrame) -> DataFrame:
    """Add ``avg_spend``, ``avg_tv_spend`` and ``avg_bb_spend`` to rows of ``SPEND_TOTALS``."""
    return totals.select(
        "*",
        exact_mean(F.col("total_net"), F.col("paid_lines")).alias("avg_spend"),
        exact_mean(F.col("tv_total_net"), F.col("tv_paid_lines")).alias("avg_tv_spend"),
        exact_mean(F.col("bb_total_net"), F.col("bb_paid_lines")).alias("avg_bb_spend"))


def avg_spend(clean_bills: DataFrame) -> DataFrame:
    return spend_summary(clean_bills).select("phone_no", "avg_spend")


def avg_tv_spend(clean_bills: DataFrame) -> DataFrame:
    return (spend_summary(clean_bills).where("tv_lines > 0")
            .select("phone_no", "tv_lines", "avg_tv_spend"))


def avg_bb_spend(clean_bills: DataFrame) -> DataFrame:
    return (spend_summary(clean_bills).where("bb_lines > 0")
            .select("phone_no", "bb_lines", "avg_bb_spend"))


def service_line_spend(lines: DataFrame) -> DataFrame:
    """Per (phone_no, service) of ``net_pay_lines``: line counts and exact total and mean."""
    agg = lines.groupBy("phone_no", "service").agg(
        F.count(F.lit(1)).alias("lines"), F.count("net_pay").alias("paid_lines"),
        F.sum("net_pay").alias("total_net"))
    return agg.withColumn("avg_net", exact_mean(F.col("total_net"), F.col("paid_lines")))


def subscriber_fee_codes(clean_bills: DataFrame) -> DataFrame:
    """Distinct (phone_no, fee_code) pairs with their line counts; codes compared exactly."""
    return clean_bills.groupBy("phone_no", "fee_code").agg(F.count(F.lit(1)).alias("lines"))


def billed_months(clean_bills: DataFrame) -> DataFrame:
    """Distinct months billed per subscriber, first and last month as text, and line count."""
    return (clean_bills.where(F.col("phone_no").isNotNull()).groupBy("phone_no").agg(
        F.count_distinct("bill_month").alias("months"), F.min("bill_month").alias("first_month"),
        F.max("bill_month").alias("last_month"), F.count(F.lit(1)).alias("lines")))


def lowest_fee_code(clean_bills: DataFrame) -> DataFrame:
    """Smallest fee code per non-NULL subscriber by code point, a NULL code sorting first.

    ``min`` would skip NULL, so this is a top-1 window with NULLs first.
    """
    codes = clean_bills.select("phone_no", "fee_code").where(F.col("phone_no").isNotNull())
    return latest_per_key(codes, "phone_no", [F.col("fee_code").asc_nulls_first()])
