"""Safe parsing, banding, code mapping and exact arithmetic, on odd text values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from subscriber_analytics.functions import (
    band_left_closed,
    band_right_closed,
    exact_mean,
    map_codes,
    parse_decimal,
    parse_number,
    parse_timestamp,
    removed_percent,
    seconds_field,
    service_line,
    tenure_days,
)


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_number_accepts_plain_decimals_only(spark):
    values = ["39", "39.00", " 12.5 ", "-3", "+4.", "1e3", "n/a", "", None, "1,000", "20000.0"]
    assert _one_col(spark, values, parse_number) == [39.0, 39.0, 12.5, -3.0, 4.0, None, None, None,
                                                     None, None, 20000.0]


def test_parse_decimal_is_exact(spark):
    out = _one_col(spark, ["26.30", "0.1", "-0.05", "bad"], parse_decimal)
    assert out == [Decimal("26.3000"), Decimal("0.1000"), Decimal("-0.0500"), None]


def test_parse_timestamp_shapes(spark):
    values = ["2023-05-01 20:00:13", "2023-05-01 20:00:13.0", "2023-05-01", "2023/05/01 20:00:13",
              "n/a", None, "2023-02-30 00:00:00", "2099-12-31 00:00:00"]
    assert _one_col(spark, values, parse_timestamp) == [
        dt.datetime(2023, 5, 1, 20, 0, 13), dt.datetime(2023, 5, 1, 20, 0, 13),
        dt.datetime(2023, 5, 1), None, None, None, None, dt.datetime(2099, 12, 31)]


def test_seconds_field(spark):
    values = ["2023-05-01 20:00:00", "2023-05-01 20:00:13", "2023-05-01 20:00:00.0", None]
    assert _one_col(spark, values, seconds_field) == ["00", "13", "", None]


def test_service_line(spark):
    values = ["珠江宽频", "数字电视", "珠江宽频 ", None]
    assert _one_col(spark, values, lambda c: service_line(c, "珠江宽频")) == [
        "broadband", "tv", "broadband", None]


def test_tenure_days_ignores_time_of_day(spark):
    values = ["2024-01-31 23:59:59", "2024-02-01", "2025-01-01 00:00:00", "n/a", None]
    out = _one_col(spark, values, lambda c: tenure_days(c, dt.date(2024, 2, 1)))
    assert out == [1, 0, -335, None, None]


def test_bands_at_their_edges(spark):
    df = spark.createDataFrame([(x,) for x in [None, 26.29, 26.3, 46.3, 66.29, 66.3, -5.0]], "x double")
    left = band_left_closed(F.col("x"), (26.3, 46.3, 66.3), ("a", "b", "c", "d"), "null")
    assert [r[0] for r in df.select(left).collect()] == ["null", "a", "b", "c", "c", "d", "a"]
    df = spark.createDataFrame([(x,) for x in [None, 29.0, 29.01, 48.0, 48.01]], "x double")
    right = band_right_closed(F.col("x"), (29.0, 48.0), ("low", "mid", "high"), "null")
    assert [r[0] for r in df.select(right).collect()] == ["null", "low", "mid", "mid", "high"]


def test_map_codes_first_match_and_default(spark):
    mapping = ((("0J", "0B"), "live"), (("0J",), "never"), (("0X",), "apps"))
    values = ["0J", "0B", "0X", "0b", " 0J", None]
    assert _one_col(spark, values, lambda c: map_codes(c, mapping, "other")) == [
        "live", "live", "apps", "other", "other", "other"]


def test_exact_mean_does_not_depend_on_order(spark):
    # 0.1 + 0.2 + 0.3 in doubles is not 0.6; the exact decimal sum is.
    df = spark.createDataFrame([("0.1",), ("0.2",), ("0.3",)], "v string")
    out = df.agg(exact_mean(F.sum(parse_decimal("v")), F.count("v")).alias("m")).first()["m"]
    assert out == 0.2
    empty = df.where("false").agg(exact_mean(F.sum(parse_decimal("v")), F.count("v")).alias("m"))
    assert empty.first()["m"] is None


def test_removed_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(100, 100), (100, 0), (3, 2), (8, 7), (0, 0), (200000, 199999)],
                               "raw long, clean long")
    out = [r[0] for r in df.select(removed_percent(F.col("raw"), F.col("clean"))).collect()]
    assert out == ["0.00%", "100.00%", "33.33%", "12.50%", None, "0.00%"]


def test_scale_conf_follows_input_size():
    from subscriber_analytics.session import ADVISORY_PARTITION_BYTES, scale_conf

    assert scale_conf(10)["spark.sql.shuffle.partitions"] == "200"
    hundred_tb = 100 * 1024 ** 4
    assert scale_conf(hundred_tb)["spark.sql.shuffle.partitions"] == str(hundred_tb // ADVISORY_PARTITION_BYTES)
    assert scale_conf(ADVISORY_PARTITION_BYTES * 300 + 1)["spark.sql.shuffle.partitions"] == "301"
