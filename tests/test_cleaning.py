"""Cleaning rules at their boundaries, on hand-built rows with odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import bill, order, raw, rows_of, sub, view
from subscriber_analytics.operators import cleaning


def _phones(df):
    return sorted(r["phone_no"] for r in df.select("phone_no").collect())


def test_special_accounts_and_null_owner_fields_are_dropped(spark):
    rows = [
        bill("1", owner_name="EA级"), bill("2", owner_name="EE级"), bill("3", owner_name="EF级"),
        bill("4", owner_name=" EB级"), bill("5", owner_name="ea级"), bill("6", owner_code="02"),
        bill("7", owner_code="2"), bill("8", owner_code=" 02"), bill("9", owner_code="09"),
        bill("10", owner_code="10"), bill("11", owner_name=None), bill("12", owner_code=None),
        bill("13", owner_code=""),
    ]
    kept = cleaning.clean_bill_lines(raw(spark, "bill_lines", rows))
    # The grade pattern is anchored and case-sensitive, codes are compared exactly.
    assert _phones(kept) == sorted(["3", "4", "5", "7", "8", "13"])


def test_brands_and_statuses_are_compared_exactly(spark):
    rows = [sub("1"), sub("2", sm_name="数字电视 "), sub("3", sm_name="模拟有线电视"),
            sub("4", sm_name=None), sub("5", run_name="正常 "), sub("6", run_name="创建"),
            sub("7", run_name=None), sub("8", run_name="欠费暂停"), sub("9", sm_name="珠江宽频")]
    kept = cleaning.clean_subscribers(raw(spark, "subscriber_versions", rows))
    assert _phones(kept) == ["1", "8", "9"]


def test_latest_valid_version_wins(spark):
    rows = [
        # Latest version is invalid, so the latest valid one wins.
        sub("1", 1, run_time="2023-01-01 00:00:00", sm_name="数字电视"),
        sub("1", 2, run_time="2023-06-01 00:00:00", sm_name="模拟有线电视"),
        # Equal run_time: the greater record_id wins.
        sub("2", 10, run_time="2023-03-01 00:00:00", open_time="2010-01-01 00:00:00"),
        sub("2", 11, run_time="2023-03-01 00:00:00", open_time="2011-01-01 00:00:00"),
        # NULL run_time sorts last; text comparison puts '2023/..' after '2023-..'.
        sub("3", 20, run_time=None), sub("3", 21, run_time="2023-01-01 00:00:00"),
        sub("4", 30, run_time="2023/12/01 00:00:00"), sub("4", 31, run_time="2023-12-31 00:00:00"),
        # NULL numbers form one group.
        sub(None, 40, run_time="2023-01-01 00:00:00"), sub(None, 41, run_time="2023-02-01 00:00:00"),
    ]
    kept = cleaning.clean_subscribers(raw(spark, "subscriber_versions", rows))
    got = {r["phone_no"]: r["record_id"] for r in kept.collect()}
    assert got == {"1": 1, "2": 11, "3": 21, "4": 30, None: 41}


def test_repeated_deliveries_removed_but_equal_charges_in_other_months_kept(spark):
    rows = [bill("1", bill_month="2023-05"), bill("1", bill_month="2023-05"),
            bill("1", bill_month="2023-06"), bill("1", favour_fee=None), bill("1", favour_fee=None)]
    kept = cleaning.clean_bill_lines(raw(spark, "bill_lines", rows))
    assert kept.count() == 3
    events = raw(spark, "status_changes", [
        {"phone_no": "1", "run_name": "正常", "run_time": "2023-01-01 00:00:00"},
        {"phone_no": "1", "run_name": "正常", "run_time": "2023-01-01 00:00:00"},
        {"phone_no": "1", "run_name": "创建", "run_time": "2023-01-02 00:00:00"},
        {"phone_no": "1", "run_name": None, "run_time": "2023-01-03 00:00:00"}])
    assert cleaning.clean_status_changes(events).count() == 1


def test_orders_need_ordinary_account_brand_and_status(spark):
    rows = [order("1", 1), order("1", 1), order("2", 2, run_name="创建"),
            order("3", 3, sm_name="番通"), order("4", 4, owner_code="09"), order("5", 5, run_name=None)]
    kept = cleaning.clean_product_orders(raw(spark, "product_orders", rows))
    assert _phones(kept) == ["1"]


def test_viewing_duration_bounds_are_inclusive(spark):
    subs = cleaning.clean_subscribers(raw(spark, "subscriber_versions", [sub("1")]))
    rows = [view("1", duration=d) for d in
            ["19999", "20000", "20000.0", "18000000", "18000001", "n/a", None, "600000.5"]]
    kept = cleaning.clean_view_records(raw(spark, "view_records", rows), subs)
    assert sorted(r["duration"] for r in kept.collect()) == sorted(
        ["20000", "20000.0", "18000000", "600000.5"])


def test_whole_minute_live_sessions_dropped_in_three_valued_logic(spark):
    subs = cleaning.clean_subscribers(raw(spark, "subscriber_versions", [sub("1")]))
    whole_start, whole_end = "2023-05-01 20:00:00", "2023-05-01 20:10:00"
    rows = [
        view("1", res_type="0", origin_time=whole_start, end_time=whole_end),   # dropped
        view("1", res_type="1", origin_time=whole_start, end_time=whole_end),   # kept: not live
        view("1", res_type="0", origin_time="2023-05-01 20:00:07", end_time=whole_end),  # kept
        view("1", res_type=None, origin_time=whole_start, end_time=whole_end),  # NULL: dropped
        view("1", res_type=None, origin_time="2023-05-01 20:00:07", end_time=whole_end),  # kept
        view("1", res_type="0", origin_time=None, end_time=whole_end),          # NULL: dropped
        view("1", res_type="0", origin_time=whole_start + ".0", end_time=whole_end),  # kept
    ]
    kept = cleaning.clean_view_records(raw(spark, "view_records", rows), subs)
    assert kept.count() == 4


def test_views_of_unknown_subscribers_dropped_repeats_kept(spark):
    subs = cleaning.clean_subscribers(raw(spark, "subscriber_versions",
                                          [sub("1"), sub("2", sm_name="番通"), sub(None)]))
    rows = [view("1"), view("1"), view("2"), view("3"), view(None)]
    kept = cleaning.clean_view_records(raw(spark, "view_records", rows), subs)
    assert _phones(kept) == ["1", "1"]


def test_cleaning_is_idempotent_and_never_adds_rows(spark, odd_dir):
    from subscriber_analytics.sources.tables import RawTables

    t = RawTables(spark, odd_dir)
    for clean in (cleaning.clean_bill_lines, cleaning.clean_status_changes,
                  cleaning.clean_product_orders, cleaning.clean_subscribers):
        name = {cleaning.clean_bill_lines: "bill_lines", cleaning.clean_status_changes: "status_changes",
                cleaning.clean_product_orders: "product_orders",
                cleaning.clean_subscribers: "subscriber_versions"}[clean]
        source = getattr(t, name)
        once = clean(source)
        assert once.count() <= source.count()
        assert rows_of(clean(once)) == rows_of(once)
    subs = cleaning.clean_subscribers(t.subscriber_versions)
    views = cleaning.clean_view_records(t.view_records, subs)
    assert rows_of(cleaning.clean_view_records(views, subs)) == rows_of(views)


def test_repartitioning_changes_no_result(spark, odd_dir):
    from subscriber_analytics.sources.tables import RawTables

    t = RawTables(spark, odd_dir)
    a = cleaning.clean_subscribers(t.subscriber_versions)
    b = cleaning.clean_subscribers(t.subscriber_versions.repartition(7, F.rand(3)))
    assert rows_of(a) == rows_of(b)


def test_audit_and_rule_counts(spark):
    subs_raw = raw(spark, "subscriber_versions", [sub("1"), sub("1", 2), sub("2", owner_code="02"),
                                                   sub("3", sm_name=None, run_name=None)])
    subs = cleaning.clean_subscribers(subs_raw)
    views_raw = raw(spark, "view_records", [view("1"), view("9"), view("1", duration="5")])
    views = cleaning.clean_view_records(views_raw, subs)
    audit = cleaning.cleaning_audit({"usermsg": (subs_raw, subs), "media_index": (views_raw, views)})
    assert rows_of(audit) == [("media_index", 3, 1, "66.67%"), ("usermsg", 4, 1, "75.00%")]
    counts = cleaning.cleaning_rule_counts(
        {"subscriber_versions": subs_raw, "view_records": views_raw,
         "status_changes": raw(spark, "status_changes", []),
         "bill_lines": raw(spark, "bill_lines", []), "product_orders": raw(spark, "product_orders", [])},
        subs)
    got = {(r["table_name"], r["rule"]): r["rejected_rows"] for r in counts.collect()}
    assert got[("subscriber_versions", "special_account")] == 1
    assert got[("subscriber_versions", "brand")] == 1
    assert got[("subscriber_versions", "status")] == 1
    assert got[("view_records", "duration")] == 1
    assert got[("view_records", "unknown_subscriber")] == 1
    assert got[("bill_lines", "brand")] == 0
