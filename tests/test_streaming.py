"""Streaming and incremental jobs on small hand-built deliveries.

Each test lands Parquet files in a fresh landing folder, runs the stream until it has
processed what landed (``availableNow``), stops it, lands more and restarts it from its
checkpoint, then compares the output with the batch job over everything delivered.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from helpers import bill, order, raw, rows_of, sorted_rows, sub, view
from subscriber_analytics.operators import cleaning, features, reports
from subscriber_analytics.plans import profile as profile_plan
from subscriber_analytics.schemas import RAW_SCHEMAS
from subscriber_analytics.streaming import dedup, incremental, viewing
from subscriber_analytics.operators.cleaning import view_totals
from subscriber_analytics.sources.shared import new_run_dir
from subscriber_analytics.streaming.snapshot import SnapshotTable


def _land(spark, table, rows, landing):
    raw(spark, table, rows).coalesce(1).write.mode("append").parquet(landing)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_snapshot_replay_gives_the_same_version_and_null_is_a_key(spark):
    root = new_run_dir(spark, "snapshot")
    table = SnapshotTable(spark, root, ("k",), raw(spark, "status_changes", []).select(
        "phone_no", "run_name").withColumnRenamed("phone_no", "k").schema)

    def rows(data):
        return spark.createDataFrame(data, table.schema)

    table.upsert(0, rows([("a", "1"), (None, "n")]))
    table.upsert(1, rows([("a", "2"), ("b", "1")]), deleted_keys=rows([(None, None)]))
    first = _bag(table.read())
    table.upsert(1, rows([("a", "2"), ("b", "1")]), deleted_keys=rows([(None, None)]))
    assert _bag(table.read()) == first == Counter({("a", "2"): 1, ("b", "1"): 1})
    assert _bag(table.read(0)) == Counter({("a", "1"): 1, (None, "n"): 1})


def test_snapshot_versions_match_a_model(spark):
    rng = random.Random(3)
    table = SnapshotTable(spark, new_run_dir(spark, "versions"), ("k",),
                          spark.createDataFrame([], "k string, v bigint").schema)
    model, history = {}, {}
    for batch_id in range(7):
        updates = {rng.choice(["a", "b", "c", None]): batch_id * 10 + i for i in range(2)}
        deleted = {rng.choice(["a", "b", "c", None])}
        for k in deleted - set(updates):
            model.pop(k, None)
        model.update(updates)
        history[batch_id] = dict(model)
        args = (spark.createDataFrame(list(updates.items()), table.schema),
                spark.createDataFrame([(k,) for k in deleted], "k string"))
        table.upsert(batch_id, *args)
        if batch_id == 4:
            table.upsert(batch_id, *args)  # a replayed batch
    for batch_id, want in history.items():
        assert dict(tuple(r) for r in table.read(batch_id).collect()) == want
    some = spark.createDataFrame([("a",), (None,)], "k string")
    want = {k: v for k, v in history[6].items() if k in ("a", None)}
    assert dict(tuple(r) for r in table.read(keys=some).collect()) == want


def test_status_dedup_spans_restarts(spark):
    run = new_run_dir(spark, "status-dedup")
    landing, out, ck = f"{run}/landing", f"{run}/out", f"{run}/ck"
    first = [dict(phone_no="1", run_name="正常", run_time="2023-01-01 00:00:00")] * 2 + [
        dict(phone_no="2", run_name="未知状态", run_time="2023-01-01 00:00:00")]
    second = [dict(phone_no="1", run_name="正常", run_time="2023-01-01 00:00:00"),
              dict(phone_no="1", run_name="欠费暂停", run_time="2023-02-01 00:00:00")]
    _land(spark, "status_changes", first, landing)
    dedup.start_status_dedup(spark, landing, out, ck).awaitTermination()
    _land(spark, "status_changes", second, landing)
    dedup.start_status_dedup(spark, landing, out, ck).awaitTermination()
    got = dedup.passed_status_changes(spark, out).read()
    expect = cleaning.clean_status_changes(raw(spark, "status_changes", first + second))
    assert _bag(got) == _bag(expect)


def test_bill_dedup_keeps_equal_charges_of_other_months(spark):
    run = new_run_dir(spark, "bill-dedup")
    landing, out, ck = f"{run}/landing", f"{run}/out", f"{run}/ck"
    rows = [bill("1"), bill("1"), bill("1", bill_month="2023-06"), bill("2", owner_code="02")]
    _land(spark, "bill_lines", rows[:2], landing)
    dedup.start_bill_dedup(spark, landing, out, ck).awaitTermination()
    _land(spark, "bill_lines", rows[1:], landing)
    dedup.start_bill_dedup(spark, landing, out, ck).awaitTermination()
    got = dedup.passed_bill_lines(spark, out).read()
    assert _bag(got) == _bag(cleaning.clean_bill_lines(raw(spark, "bill_lines", rows)))


def test_viewing_totals_and_late_days_match_batch(spark):
    run = new_run_dir(spark, "viewing")
    landing, ck_hours, ck_daily = f"{run}/landing", f"{run}/ck-hours", f"{run}/ck-daily"
    subs = cleaning.clean_subscribers(raw(spark, "subscriber_versions", [sub("1"), sub("2")]))
    early = [view("1"), view("1"), view("2", duration="10"), view("3")]
    # A record for an earlier day delivered after later ones.
    late = [view("2", origin_time="2023-04-01 08:00:07", end_time="2023-04-01 09:00:07",
                 duration="3600000"), view("1", origin_time="2023-05-02 20:00:13")]
    hours = viewing.viewing_hours_table(spark, f"{run}/hours")
    pairs, daily = viewing.daily_tables(spark, f"{run}/daily")
    for rows in (early, late):
        _land(spark, "view_records", rows, landing)
        viewing.start_viewing_hours(spark, landing, subs, hours, ck_hours).awaitTermination()
        viewing.start_daily_viewers(spark, landing, subs, pairs, daily, ck_daily).awaitTermination()
    views = cleaning.clean_view_records(raw(spark, "view_records", early + late), subs)
    assert _bag(hours.read()) == _bag(features.avg_daily_hours(views))
    assert _bag(daily.read()) == _bag(reports.daily_viewing_hours(
        view_totals(views, reports.view_date().alias("view_date"))))


def test_sittings_do_not_depend_on_arrival(spark):
    rng = random.Random(8)
    subs = cleaning.clean_subscribers(raw(spark, "subscriber_versions", [sub("1"), sub("2")]))
    begin, rows, sessions = dt.datetime(2023, 5, 1, 22), [], []
    for _ in range(120):
        phone, start = rng.choice("12"), begin + dt.timedelta(minutes=rng.randrange(0, 6000))
        minutes = rng.randint(1, 40)
        sessions.append((phone, start, start + dt.timedelta(minutes=minutes)))
        rows.append(view(phone, duration=str(minutes * 60_000), origin_time=f"{start:%Y-%m-%d %H:%M:%S}"))
    rows.append(rows[0])
    sessions.append(sessions[0])
    expected: list[list] = []
    for phone, start, end in sorted(sessions):
        if expected and expected[-1][0] == phone and start <= expected[-1][2] + dt.timedelta(minutes=30):
            expected[-1][2:] = [max(expected[-1][2], end), expected[-1][3] + 1, expected[-1][4] + (end - start).seconds / 3600]
        else:
            expected.append([phone, start, end, 1, (end - start).seconds / 3600])
    run = new_run_dir(spark, "sittings")
    for part in (rows[1::2], rows[::2], [view("1", origin_time="n/a"), view("3")]):
        _land(spark, "view_records", part, f"{run}/landing")
        table = viewing.sittings_table(spark, f"{run}/sittings")
        viewing.start_viewing_sittings(spark, f"{run}/landing", subs, table, f"{run}/checkpoint").awaitTermination()
    assert rows_of(viewing.sittings(table)) == sorted_rows(expected)


def test_incremental_snapshot_is_independent_of_batch_order(spark):
    versions = [sub("1", record_id=1, run_time="2023-01-01 00:00:00"),
                sub("1", record_id=2, run_time="2023-03-01 00:00:00"),
                sub("1", record_id=3, run_time="2023-05-01 00:00:00", owner_code="02"),
                sub("2", record_id=4), sub(None, record_id=5), sub("3", record_id=6, run_name="其他")]
    expect = _bag(cleaning.clean_subscribers(raw(spark, "subscriber_versions", versions)))
    for order in ([[0, 1], [2, 3], [4, 5]], [[5, 4, 3], [2, 1, 0]], [[1], [0], [1]]):
        snap = incremental.subscriber_snapshot(spark, new_run_dir(spark, "subs"))
        for batch_id, picks in enumerate(order):
            incremental.merge_subscriber_batch(
                snap, batch_id, raw(spark, "subscriber_versions", [versions[i] for i in picks]))
        seen = {i for picks in order for i in picks}
        want = expect if len(seen) == len(versions) else _bag(cleaning.clean_subscribers(
            raw(spark, "subscriber_versions", [versions[i] for i in sorted(seen)])))
        assert _bag(snap.read()) == want


def test_profile_refresh_equals_a_full_rebuild(spark):
    batches = [
        {"subscriber_versions": [sub("1"), sub("2", sm_name="珠江宽频", force="宽带生效", sm_code="b0"),
                                 sub("3", owner_code="09")],
         "bill_lines": [bill("1", fee_code="0T", should_pay="50.00")],
         "view_records": [view("1", duration="7200000")]},
        # Subscriber 1 gets a newer invalid version (ignored), more bills and an order;
        # subscriber 4 appears with no bills.
        {"subscriber_versions": [sub("1", record_id=9, run_time="2023-09-01 00:00:00", owner_code="10"),
                                 sub("4", sm_name="甜果电视")],
         "bill_lines": [bill("1", fee_code="0B", should_pay="2.00", bill_month="2023-06"),
                        bill("2", sm_name="珠江宽频", fee_code="0W", should_pay="30.00")],
         "product_orders": [order("1", 1, offername="高清包")]},
        # A repeated delivery of a batch-one bill, a NULL fee code, views of a number with no
        # clean version, a subscriber without a number and a later order for subscriber 1.
        {"subscriber_versions": [sub(None, record_id=11)],
         "bill_lines": [bill("1", fee_code="0T", should_pay="50.00"), bill("4", fee_code=None),
                        bill("4", fee_code="0J", should_pay="12.00")],
         "view_records": [view("3", duration="3600000"), view("1", duration="1800000")],
         "product_orders": [order("1", 2, offername="基本包", optdate="2023-06-01 10:00:00"),
                            order(None, 3)]},
    ]
    run = new_run_dir(spark, "profile-refresh")
    state = incremental.ProfileState(spark, f"{run}/state")
    for batch_id, batch in enumerate(batches):
        incremental.refresh_profiles(state, batch_id,
                                     {t: raw(spark, t, rows) for t, rows in batch.items()})
    # Applying the last batch again changes nothing.
    incremental.refresh_profiles(state, len(batches) - 1,
                                 {t: raw(spark, t, rows) for t, rows in batches[-1].items()})
    every = {t: raw(spark, t, [r for b in batches for r in b.get(t, [])])
             for t in incremental.PROFILE_INPUTS}
    subs = cleaning.clean_subscribers(every["subscriber_versions"])
    bills = cleaning.clean_bill_lines(every["bill_lines"])
    views = cleaning.clean_view_records(every["view_records"], subs)
    preds = profile_plan.fixed_predictions(features.subscriber_features(subs, bills, views))
    full = profile_plan.build_profile(subs, bills, cleaning.clean_product_orders(every["product_orders"]),
                                      preds)
    assert _bag(state.profiles.read()) == _bag(full)
    # Subscriber 1's mean TV bill is (50 + 2) / 2 = 26 (very low); counting the repeated
    # delivery would give 34 (low).
    tv_band = {r["phone_no"]: r["tv_spend_label"] for r in state.profiles.read().collect()}
    assert tv_band["1"] == "电视超低消费"
