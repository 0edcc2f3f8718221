"""Result tables under overlapping runs, the model's objective, and order validity at midnight."""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from helpers import order, raw
from pyspark.sql import functions as F

from subscriber_analytics.functions.expressions import removed_percent
from subscriber_analytics.operators import labels, retention, transitions
from subscriber_analytics.plans import jobs


def test_a_result_survives_the_next_run_on_other_data(spark, sf0001, odd_dir):
    first = jobs.build_features(spark, sf0001)
    expected = jobs._features(spark, sf0001).count()
    other = jobs.build_features(spark, odd_dir)
    assert first.count() == expected != other.count()
    assert spark.table("subscriber_features").count() == other.count()


def test_model_jobs_run_at_the_same_time(spark, sf0001):
    with ThreadPoolExecutor(2) as pool:
        fits = [pool.submit(lambda: jobs.fit_retention_model(spark, sf0001).collect()) for _ in range(2)]
        one, two = (sorted(map(tuple, f.result())) for f in fits)
    assert [r[:2] for r in one] == [r[:2] for r in two]
    assert np.allclose([r[2] for r in one], [r[2] for r in two], atol=1e-6)


def test_nightly_job_replaces_every_table(spark, sf0001):
    profile = jobs.run_profile_job(spark, sf0001)
    names = ["clean_subscribers", "cleaning_audit", "subscriber_features", "retention_metrics",
             "retention_predictions", "subscriber_profile"]
    before = {n: spark.table(n).inputFiles() for n in names}
    counts = {n: spark.table(n).count() for n in names}
    jobs.run_profile_job(spark, sf0001)
    assert profile.count() == counts["subscriber_profile"]
    assert {n: spark.table(n).count() for n in names} == counts
    assert all(set(before[n]).isdisjoint(spark.table(n).inputFiles()) for n in names)


def objective(weights, z, y):
    margin = np.maximum(0, 1 - y * (z @ weights[:-1] + weights[-1]))
    return margin.mean() + 0.005 * (weights[:-1] ** 2).sum()


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_svm_objective_is_near_the_best(spark, data_root, tables):
    folder = str(data_root / tables)
    found = {r["term"]: r["weight"] for r in jobs.train_svm(spark, folder).collect()}
    rows = jobs.standardize_features(spark, folder).where("split = 'train'").select("z", "label").toPandas()
    z, y = np.stack(rows["z"]), 2 * rows["label"].to_numpy() - 1
    weights = np.array([found[t] for t in ("avg_spend", "tenure", "avg_daily_hours", "intercept")])
    # An independent search: averaged subgradient steps from several starts, best value kept.
    best = np.inf
    for start in (np.zeros(4), np.array([0, 0, 0, 1.0]), np.array([0, 0, 1.0, 0])):
        w = start.copy()
        for step in range(1, 2001):
            best = min(best, objective(w, z, y)) if step % 10 == 1 else best
            hit = y * (z @ w[:-1] + w[-1]) < 1
            slope = np.append(-(y[hit, None] * z[hit]).sum(0) / len(y) + 0.01 * w[:-1], -y[hit].sum() / len(y))
            w -= slope / np.sqrt(step)
    assert objective(weights, z, y) <= 1.01 * best


def test_orders_are_judged_at_midnight_in_any_process_time_zone(spark, monkeypatch):
    orders = raw(spark, "product_orders", [
        order("1", 1, expdate="2024-01-31 20:00:00"), order("2", 2, effdate="2024-01-31 20:00:00"),
        order("3", 3, expdate="2024-02-01 00:00:00"), order("4", 4, effdate="2024-02-01 00:00:01")])
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    try:
        valid = labels.valid_main_orders(orders, dt.date(2024, 2, 1))
        assert {r["phone_no"] for r in valid.collect()} == {"2", "3"}
    finally:
        monkeypatch.undo()
        time.tzset()


def test_removed_percent_is_exact_for_huge_counts(spark):
    rows = spark.createDataFrame([(1425557079511, 87457926828), (0, 0), (3, 1)], "raw bigint, clean bigint")
    assert [r[0] for r in rows.select(removed_percent(F.col("raw"), F.col("clean"))).collect()] == [
        "93.86%", None, "66.67%"]


def test_observed_repeats_leave_out_unwatched_recoveries(spark):
    # Invented status histories.
    arrears, normal = transitions.ARREARS_STATUS, transitions.NORMAL_STATUS
    changes = [("1", arrears, "2023-03-01"), ("1", normal, "2023-03-05"), ("1", arrears, "2023-06-03"),
               ("2", arrears, "2023-03-01"), ("2", normal, "2023-03-09"), ("2", arrears, "2023-06-08"),
               ("3", arrears, "2023-11-01"), ("3", normal, "2023-11-03"), ("3", arrears, "2023-11-20"),
               ("4", arrears, "2023-10-30"), ("4", normal, "2023-11-02"), ("4", normal, "2023-11-02"),
               ("4", arrears, "2024-02-01")]
    events = spark.createDataFrame([(p, s, f"{d} 00:00:00") for p, s, d in changes],
                                   "phone_no string, run_name string, run_time string")
    subs = spark.createDataFrame([("1", "A"), ("2", "A"), ("4", "B")], "phone_no string, sm_name string")
    rows = transitions.arrears_repeat_rate_observed(events, subs, dt.date(2024, 2, 1)).collect()
    assert {tuple(r) for r in rows} == {("2023-03", "A", 2, 1, 2, 1, 0.5), ("2023-11", "B", 1, 0, 1, 0, 0.0)}


def hot_account_totals_first(plan: str) -> bool:
    """Whether viewing records are totalled before anything is dealt out by subscriber."""
    scan = plan[:plan.index("view_records")]
    return scan.rfind("partial_sum") > scan.rfind("hashpartitioning(phone_no")


@pytest.mark.parametrize("job", [jobs.avg_daily_hours, jobs.daily_viewing_hours, jobs.viewing_by_res_type])
def test_viewing_is_totalled_before_the_subscriber_join(spark, sf0001, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert hot_account_totals_first(job(spark, sf0001)._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
