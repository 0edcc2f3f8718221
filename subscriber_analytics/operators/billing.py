"""Revenue from month to month, and months that should have been billed but were not."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.rules import LabelRules
from subscriber_analytics.operators.labels import paid_main_orders

MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
AMOUNT = "decimal(28,4)"
PARTS = ("opening", "new_net", "returned_net", "expansion", "contraction", "lost_net", "closing")
COUNTS = ("new_subscribers", "returned_subscribers", "lost_subscribers")


def month_number(month: Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` text; NULL for any other text."""
    return F.when(month.rlike(MONTH_PATTERN), F.substring(month, 1, 4).try_cast("int") * 12
                  + F.substring(month, 6, 2).try_cast("int") - 1)


def month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """How each month's net revenue follows from the month before.

    ``lines`` are net pay lines. Each subscriber's amount of a month goes into that month's
    closing total and the next one's opening total, and into the part that explains the
    change: new, returned, grown, shrunk or lost. A subscriber has one row per billed month,
    so the comparison with the month before never holds more than that.
    """
    amounts = (lines.where(F.col("net_pay").isNotNull())
               .groupBy("phone_no", month_number(F.col("bill_month")).alias("month"))
               .agg(F.sum("net_pay").cast(AMOUNT).alias("amount")).where(F.col("month").isNotNull()))
    history = Window.partitionBy("phone_no").orderBy("month")
    seen = amounts.select(
        "month", "amount", F.lag("month").over(history).alias("before"), F.lag("amount").over(history).alias("old"),
        F.lead("month").over(history).alias("after"))
    stayed = F.coalesce(F.col("before") == F.col("month") - 1, F.lit(False))
    change = F.col("amount") - F.col("old")
    left = ~F.coalesce(F.col("after") == F.col("month") + 1, F.lit(False))
    now = {"closing": F.col("amount"), "new_net": F.when(F.col("before").isNull(), F.col("amount")),
           "returned_net": F.when(F.col("before").isNotNull() & ~stayed, F.col("amount")),
           "expansion": F.when(stayed & (change > 0), change), "contraction": F.when(stayed & (change < 0), change),
           "new_subscribers": F.when(F.col("before").isNull(), 1),
           "returned_subscribers": F.when(F.col("before").isNotNull() & ~stayed, 1)}
    later = {"opening": F.col("amount"), "lost_net": F.when(left, -F.col("amount")),
             "lost_subscribers": F.when(left, 1)}

    def entry(month: Column, values: dict[str, Column]) -> Column:
        return F.struct(month.alias("month"), *[
            values.get(c, F.lit(None)).cast(AMOUNT if c in PARTS else "bigint").alias(c) for c in PARTS + COUNTS])

    entries = seen.select(F.explode(F.array(entry(F.col("month"), now), entry(F.col("month") + 1, later))).alias("e"))
    totals = entries.select("e.*").groupBy("month").agg(
        *[F.sum(c).cast(AMOUNT if c in PARTS else "bigint").alias(c) for c in PARTS + COUNTS])
    calendar = amounts.agg(F.min("month").alias("a"), F.max("month").alias("b")).where(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b")).alias("month"))
    return calendar.join(totals, "month", "left").select(
        month_text(F.col("month")).alias("bill_month"),
        *[F.coalesce(c, F.lit(0).cast(AMOUNT if c in PARTS else "bigint")).alias(c) for c in PARTS + COUNTS])


def billing_gaps(clean_orders: DataFrame, raw_bills: DataFrame, first_month: str = "2023-01",
                 last_month: str = "2024-01", rules: LabelRules = LabelRules()) -> DataFrame:
    """Runs of whole months in which a paid main order was in force but no bill line exists.

    An order covers a month if it is valid at midnight of each of its days. Any bill line
    counts as a bill, also one that cleaning drops.
    """
    first, last = (F.lit(int(m[:4]) * 12 + int(m[5:]) - 1) for m in (first_month, last_month))
    month_of = lambda at: F.year(at) * 12 + F.month(at) - 1
    # Missing dates are no validity at all; ``greatest`` and ``least`` below would skip them.
    orders = paid_main_orders(clean_orders, rules).where(
        F.col("phone_no").isNotNull() & F.col("effdate_ts").isNotNull() & F.col("expdate_ts").isNotNull())
    starts, ends = F.col("effdate_ts"), F.col("expdate_ts")
    # The first midnight of a month must not lie before the start, its last one not after the end.
    begins_late = (starts > F.date_trunc("month", starts).cast("timestamp_ntz")).cast("int")
    ends_early = (F.to_date(ends) < F.last_day(F.to_date(ends))).cast("int")
    covered = (orders.select("phone_no", "record_id", F.greatest(first, month_of(starts) + begins_late).alias("a"),
                             F.least(last, month_of(ends) - ends_early).alias("b"))
               .where(F.col("a") <= F.col("b"))
               .select("phone_no", "record_id", F.explode(F.sequence("a", "b")).alias("month")).distinct())
    billed = raw_bills.select("phone_no", month_number(F.col("bill_month")).alias("month")).distinct()
    open_months = covered.join(billed, ["phone_no", "month"], "left_anti")
    place = F.dense_rank().over(Window.partitionBy("phone_no").orderBy("month"))
    return (open_months.withColumn("run", F.col("month") - place).groupBy("phone_no", "run").agg(
        month_text(F.min("month")).alias("first_month"), month_text(F.max("month")).alias("last_month"),
        F.count_distinct("month").alias("months"), F.count_distinct("record_id").alias("orders")).drop("run"))


def _median(sorted_values: Column) -> Column:
    """Exact median of a sorted array of decimals."""
    size = F.size(sorted_values)
    half = F.lit(Decimal("0.5"))
    return (F.get(sorted_values, F.floor((size - 1) / 2).cast("int")) + F.get(sorted_values, F.floor(size / 2).cast("int"))) * half


def unusual_bills(lines: DataFrame, spreads: int = 5, share: str = "0.2") -> DataFrame:
    """Monthly bills far from what the subscriber usually pays.

    A bill is the exact sum of a month's net pay. It is unusual if it lies more than ``spreads``
    median deviations and more than ``share`` of the median bill away from the median bill.
    Medians hardly move with a few extreme bills, so one cannot hide another. Only one amount per
    subscriber and month is gathered.
    """
    bills = (lines.where(F.col("phone_no").isNotNull() & F.col("net_pay").isNotNull())
             .groupBy("phone_no", "bill_month").agg(F.sum("net_pay").cast(AMOUNT).alias("net")))
    known = bills.groupBy("phone_no").agg(F.collect_list(F.struct("bill_month", "net")).alias("bills"))
    usual = known.withColumn("usual", _median(F.array_sort(F.transform("bills", lambda b: b["net"]))))
    off = lambda net: F.abs(net - F.col("usual"))
    spread = usual.withColumn("spread", _median(F.array_sort(F.transform("bills", lambda b: off(b["net"])))))
    far = (off(F.col("net")) > spreads * F.col("spread")) & (off(F.col("net")) > F.lit(Decimal(share)) * F.abs("usual"))
    return (spread.select("phone_no", "usual", "spread", F.inline("bills")).where(far)
            .select("phone_no", "bill_month", "net", F.col("usual").cast("decimal(28,6)").alias("usual"),
                    F.col("spread").cast("decimal(28,6)").alias("spread")))
