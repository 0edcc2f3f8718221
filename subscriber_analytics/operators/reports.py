"""Operational reports over the clean tables and the profile.

All are grouped aggregates with map-side partial aggregation. Distinct counts use the
two-phase plan Spark derives for a single ``count(distinct)``; approximate variants use
HyperLogLog++ and the Greenwald-Khanna quantile sketch, whose state per group is fixed in
size however many rows a group holds. Top-k reports sort with ``orderBy().limit()``, which
keeps k rows per task before one merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import exact_mean
from subscriber_analytics.functions.parsing import parse_number, parse_timestamp
from subscriber_analytics.rules import PROFILE_LABELS

MS_PER_HOUR = 3600000.0


def _hours() -> Column:
    return F.sum(parse_number("duration")) / F.lit(MS_PER_HOUR)


def view_month(c: str = "origin_time") -> Column:
    return F.substring(c, 1, 7)


def _viewing_by(totals: DataFrame, *by: str) -> DataFrame:
    """Sessions, viewers and hours per ``by``, from totals per subscriber and ``by``."""
    return totals.groupBy(*by).agg(
        F.sum("views").alias("views"), F.count("phone_no").alias("viewers"),
        (F.sum("duration_ms") / F.lit(MS_PER_HOUR)).alias("hours"))


def viewing_by_res_type(totals: DataFrame) -> DataFrame:
    """Monthly sessions, distinct viewers and hours per resource type, from viewing totals per
    subscriber, ``month`` and ``res_type``."""
    return _viewing_by(totals, "month", "res_type")


def viewing_hour_of_day(clean_views: DataFrame) -> DataFrame:
    """Sessions and hours by the hour of day of the session start (NULL if unparseable)."""
    return (clean_views.withColumn("hour", F.hour(parse_timestamp("origin_time")))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("views"), _hours().alias("hours")))


def view_date(c: str = "origin_time") -> Column:
    return F.to_date(parse_timestamp(c))


def daily_viewing_hours(totals: DataFrame) -> DataFrame:
    """Sessions, distinct viewers and hours per calendar day of session start, from viewing
    totals per subscriber and ``view_date``."""
    return _viewing_by(totals, "view_date")


def approx_daily_viewers(clean_views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sessions and HyperLogLog++ distinct viewers per day of session start."""
    return (clean_views.withColumn("view_date", view_date())
            .groupBy("view_date").agg(
                F.count(F.lit(1)).alias("views"),
                F.approx_count_distinct("phone_no", rsd).alias("approx_viewers")))


def approx_net_pay_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line net pay per brand."""
    paid = lines.where(F.col("net_pay").isNotNull()).withColumn("x", F.col("net_pay").cast("double"))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return (paid.groupBy("sm_name").agg(F.count(F.lit(1)).alias("paid_lines"), q.alias("q"))
            .select("sm_name", "paid_lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_fee_code_reach(clean_bills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and approximate distinct subscribers per fee code."""
    return clean_bills.groupBy("fee_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("phone_no", rsd).alias("approx_subscribers"))


def _top(df: DataFrame, measure: str, k: int) -> DataFrame:
    order = [F.col(measure).desc_nulls_last(), F.col("phone_no").asc()]
    top = df.where(F.col("phone_no").isNotNull()).select("phone_no", measure).orderBy(*order).limit(k)
    # The window runs over the k kept rows only.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "phone_no", measure)


def top_viewers(features: DataFrame, k: int = 100) -> DataFrame:
    return _top(features, "avg_daily_hours", k)


def top_spenders(features: DataFrame, k: int = 100) -> DataFrame:
    return _top(features, "avg_spend", k)


def tv_spend_band_counts(tv_labels: DataFrame) -> DataFrame:
    return tv_labels.groupBy("tv_spend_label").agg(F.count(F.lit(1)).alias("subscribers"))


def profile_label_distribution(profile: DataFrame) -> DataFrame:
    """Subscribers per (label name, label value) of the wide table, with their share.

    The eight label columns are unpivoted into (name, value) pairs and counted in one
    aggregate; each name's total is a window sum over the few count rows, so the profile is
    computed once.
    """
    long = profile.unpivot("phone_no", list(PROFILE_LABELS), "label_name", "label_value")
    counts = long.groupBy("label_name", "label_value").agg(F.count(F.lit(1)).alias("subscribers"))
    total = F.sum("subscribers").over(Window.partitionBy("label_name"))
    return counts.withColumn("share", F.col("subscribers") / total)


def brand_status_counts(clean_subscribers: DataFrame) -> DataFrame:
    return clean_subscribers.groupBy("sm_name", "run_name").agg(F.count(F.lit(1)).alias("subscribers"))


def monthly_billing_by_brand(lines: DataFrame) -> DataFrame:
    """Lines, distinct billed subscribers, unpriced lines and exact net revenue per month and brand."""
    return lines.groupBy("bill_month", "sm_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("phone_no").alias("subscribers"),
        F.count_if(F.col("net_pay").isNull()).alias("unpriced_lines"),
        F.sum("net_pay").alias("net_total"))


def monthly_arpu_by_service_line(lines: DataFrame) -> DataFrame:
    """Per bill month and service line: billed subscribers, lines, exact net revenue and
    average net revenue per billed subscriber (lines without a net pay add nothing)."""
    agg = lines.groupBy("bill_month", "service").agg(
        F.count_distinct("phone_no").alias("subscribers"), F.count(F.lit(1)).alias("lines"),
        F.sum("net_pay").alias("net_total"))
    return agg.select("*", exact_mean(F.col("net_total"), F.col("subscribers")).alias("arpu"))


def retention_class_by_tenure_year(labelled: DataFrame) -> DataFrame:
    """Per whole year of tenure: labelled subscribers, how many are active and watching
    (class 1) or have left (class 0), and the share of class 1."""
    agg = labelled.groupBy(F.floor("tenure").alias("tenure_year")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("label") == 1.0).alias("watching"),
        F.count_if(F.col("label") == 0.0).alias("left"))
    return agg.select("*", (F.col("watching").cast("double") / F.col("subscribers").cast("double"))
                      .alias("watching_share"))


def status_change_monthly(clean_events: DataFrame) -> DataFrame:
    return (clean_events.withColumn("month", F.substring("run_time", 1, 7))
            .groupBy("month", "run_name").agg(
                F.count(F.lit(1)).alias("changes"), F.count_distinct("phone_no").alias("subscribers")))


def tenure_band_by_brand(profile: DataFrame) -> DataFrame:
    return profile.groupBy("brand_label", "tv_tenure_label", "bb_tenure_label").agg(
        F.count(F.lit(1)).alias("subscribers"))


def content_spend_crosstab(profile: DataFrame) -> DataFrame:
    return profile.groupBy("content_label", "tv_spend_label", "bb_spend_label").agg(
        F.count(F.lit(1)).alias("subscribers"))


def top_products(products: DataFrame, k: int = 20) -> DataFrame:
    """The k offer names that are the main valid product of the most subscribers."""
    counts = products.groupBy("product_label").agg(F.count(F.lit(1)).alias("subscribers"))
    order = [F.col("subscribers").desc(), F.col("product_label").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "product_label", "subscribers")


def retain_by_brand(profile: DataFrame) -> DataFrame:
    """Share of each brand's profile rows in each retention label."""
    counts = profile.groupBy("brand_label", "retain_label").agg(F.count(F.lit(1)).alias("subscribers"))
    total = F.sum("subscribers").over(Window.partitionBy("brand_label"))
    return counts.withColumn("share", F.col("subscribers") / total)


# Numeric and time text columns of the raw tables checked by the parse report.
PARSED_COLUMNS = {
    "subscriber_versions": (("open_time", "time"), ("run_time", "time")),
    "bill_lines": (("should_pay", "number"), ("favour_fee", "number")),
    "product_orders": (("cost", "number"), ("effdate", "time"), ("expdate", "time"),
                       ("optdate", "time")),
    "view_records": (("duration", "number"), ("origin_time", "time"), ("end_time", "time")),
}


def unparseable_values_report(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL and unparseable text values per raw table and column; one scan per table."""
    frames = []
    for table, cols in PARSED_COLUMNS.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for name, kind in cols:
            parsed = parse_number(name) if kind == "number" else parse_timestamp(name)
            aggs += [F.count_if(F.col(name).isNull()).alias(f"{name}__null"),
                     F.count_if(F.col(name).isNotNull() & parsed.isNull()).alias(f"{name}__bad")]
        wide = raw[table].agg(*aggs)
        stack = ", ".join(f"'{n}', `{n}__null`, `{n}__bad`" for n, _ in cols)
        frames.append(wide.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(cols)}, {stack}) AS (column_name, null_values, bad_values)", "_rows AS rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "column_name", F.col("rows").cast("bigint"),
                      F.col("null_values").cast("bigint"), F.col("bad_values").cast("bigint"))
