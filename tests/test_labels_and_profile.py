"""Spend, tenure and product labels at their edges, and a golden wide profile."""

from __future__ import annotations

import datetime as dt

from helpers import as_dict, bill, order, raw, sub
from subscriber_analytics.operators import cleaning, features, labels, spend
from subscriber_analytics.plans import profile as profile_plan
from subscriber_analytics.rules import DEFAULT_AS_OF, PROFILE_LABELS

BB = "珠江宽频"


def _bills(spark, rows):
    return cleaning.clean_bill_lines(raw(spark, "bill_lines", rows))


def test_spend_means_are_exact_and_net_of_discounts(spark):
    rows = [bill("1", should_pay="30.00", favour_fee="3.70"), bill("1", should_pay="0.00", bill_month="2023-06"),
            bill("1", should_pay="n/a", bill_month="2023-07"),
            bill("1", sm_name=BB, fee_code="0W", should_pay="29.00", bill_month="2023-05"),
            bill("2", should_pay=None), bill("3", sm_name=BB, should_pay="48.01", favour_fee="0.01")]
    s = as_dict(spend.spend_summary(_bills(spark, rows)))
    assert s["1"]["tv_lines"] == 3 and s["1"]["tv_paid_lines"] == 2
    assert s["1"]["avg_tv_spend"] == 13.15
    assert s["1"]["avg_bb_spend"] == 29.0
    assert s["1"]["avg_spend"] == (26.3 + 0 + 29) / 3
    assert s["2"]["tv_lines"] == 1 and s["2"]["avg_tv_spend"] is None and s["2"]["bb_lines"] == 0
    assert s["3"]["avg_bb_spend"] == 48.0


def test_tv_and_bb_spend_labels_at_band_edges(spark):
    rows = [bill("a", should_pay="26.30"), bill("b", should_pay="26.29"), bill("c", should_pay="66.30"),
            bill("d", should_pay="n/a"),
            bill("e", sm_name=BB, should_pay="29.00"), bill("f", sm_name=BB, should_pay="29.01"),
            bill("g", sm_name=BB, should_pay="48.01"), bill("h", sm_name=BB, should_pay=None)]
    summary = spend.spend_summary(_bills(spark, rows))
    tv = as_dict(labels.tv_spend_label(summary))
    assert tv == {"a": "电视低消费", "b": "电视超低消费", "c": "电视高消费", "d": "未知"}
    bb = as_dict(labels.bb_spend_label(summary))
    assert bb == {"e": "宽带低消费", "f": "宽带中消费", "g": "宽带高消费", "h": "无宽带消费"}


def test_content_label_uses_lowest_code_with_null_first(spark):
    rows = [bill("1", fee_code="0U"), bill("1", fee_code="0J"), bill("2", fee_code="OY"),
            bill("3", fee_code=None), bill("3", fee_code="0J"), bill("4", fee_code="0b"),
            bill("5", fee_code=" 0J"), bill("5", fee_code="0X")]
    lowest = spend.lowest_fee_code(_bills(spark, rows))
    assert as_dict(lowest) == {"1": "0J", "2": "OY", "3": None, "4": "0b", "5": " 0J"}
    assert as_dict(labels.content_label(lowest)) == {
        "1": "直播", "2": "直播", "3": "其他", "4": "其他", "5": "其他"}


def test_tenure_labels_right_closed(spark):
    as_of = DEFAULT_AS_OF

    def opened(years_days):
        return (as_of - dt.timedelta(days=years_days)).isoformat() + " 08:00:00"

    rows = [sub("nine", open_time=opened(int(9 * 365.25))),
            sub("more", open_time=opened(int(9 * 365.25) + 1)),
            sub("old", open_time=opened(int(13 * 365.25) + 1)),
            sub("future", open_time="2030-01-01 00:00:00"), sub("unknown", open_time="n/a"),
            sub("bb", sm_name=BB, force="宽带生效", sm_code="b0", open_time=opened(int(8 * 365.25))),
            sub("bb_off", sm_name=BB, force="宽带失效", sm_code="b0"),
            sub("bb_code", sm_name=BB, force="宽带生效", sm_code="B0")]
    subs = cleaning.clean_subscribers(raw(spark, "subscriber_versions", rows))
    tv = as_dict(labels.tv_tenure_label(subs, as_of))
    assert tv == {"nine": "新用户", "more": "中等用户", "old": "老用户", "future": "新用户", "unknown": "未知"}
    assert as_dict(labels.bb_tenure_label(subs, as_of)) == {"bb": "新用户"}


def test_product_label_picks_latest_valid_main_order(spark):
    at = "2024-02-01 00:00:00"
    rows = [
        order("1", 1, offername="旧包", optdate="2023-01-01 00:00:00"),
        order("1", 2, offername="新包", optdate="2023-06-01 00:00:00"),
        order("1", 3, offername="免费包", cost="0", optdate="2023-12-01 00:00:00"),
        order("2", 4, offername="到期包", expdate=at), order("2", 5, offername="已过期", expdate="2024-01-31 23:59:59"),
        order("3", 6, offername="空包"), order("3", 7, offername=None), order("3", 8, effdate="n/a"),
        order("4", 9, offername="未生效", effdate="2024-02-01 00:00:01"),
        order("5", 10, offername="副包", offertype="1"), order("5", 11, mode_time="y"),
        order("6", 12, offername="甲", optdate=None), order("6", 13, offername="乙", optdate=None),
        order("7", 14, offername="同时甲", optdate="2023-05-05 00:00:00"),
        order("7", 15, offername="同时乙", optdate="2023-05-05 00:00:00"),
    ]
    orders = cleaning.clean_product_orders(raw(spark, "product_orders", rows))
    best = labels.latest_valid_order(orders, DEFAULT_AS_OF)
    assert as_dict(labels.product_label(best)) == {
        "1": "新包", "2": "到期包", "6": "乙", "7": "同时乙"}


def test_retain_label(spark):
    preds = spark.createDataFrame([("1", 1.0), ("2", 0.0), ("3", None)], "phone_no string, label double")
    assert as_dict(labels.retain_label(preds)) == {"1": "挽留用户", "2": "不挽留用户", "3": "未知"}


def test_golden_profile(spark):
    subs_raw = raw(spark, "subscriber_versions", [
        sub("tv", open_time="2010-01-01 00:00:00", run_name="正常"),
        sub("bb", sm_name=BB, force="宽带生效", sm_code="b0", open_time="2020-01-01 00:00:00"),
        sub("quiet", sm_name="甜果电视", open_time=None, run_name="主动暂停"),
        sub("gone", owner_code="09"),
    ])
    bills_raw = raw(spark, "bill_lines", [
        bill("tv", fee_code="0T", should_pay="50.00"), bill("tv", fee_code="0U", should_pay="40.00"),
        bill("bb", sm_name=BB, fee_code="0W", should_pay="60.00"),
        bill("stranger", fee_code="0D", should_pay="10.00")])
    orders_raw = raw(spark, "product_orders", [order("tv", 1, offername="高清包")])
    views_raw = raw(spark, "view_records", [])
    subs = cleaning.clean_subscribers(subs_raw)
    bills = cleaning.clean_bill_lines(bills_raw)
    views = cleaning.clean_view_records(views_raw, subs)
    feats = features.subscriber_features(subs, bills, views, DEFAULT_AS_OF)
    preds = profile_plan.fixed_predictions(feats)
    prof = profile_plan.build_profile(subs, bills, cleaning.clean_product_orders(orders_raw), preds)
    got = {r["phone_no"]: tuple(r[c] for c in PROFILE_LABELS) for r in prof.collect()}
    assert got == {
        # tv: mean 45 -> low band; tenure 14.08 y -> long-standing; margin 0.45+0.70-1.25 < 0.
        "tv": ("付费频道", "电视低消费", "无宽带消费", "数字电视", "老用户", "无宽带", "不挽留用户", "高清包"),
        "bb": ("宽带", "无电视消费", "宽带高消费", "珠江宽频", "未知", "新用户", "不挽留用户", "无有效产品"),
        "quiet": ("无消费", "无电视消费", "无宽带消费", "甜果电视", "未知", "无宽带", "不挽留用户", "无有效产品"),
    }
