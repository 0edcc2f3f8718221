"""Reports and model jobs: written-out answers on a few rows, and exact counts beside estimates."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import bill, order, raw, rows_of, sorted_rows, sub, view
from pyspark.sql import functions as F

from subscriber_analytics.operators import retention
from subscriber_analytics.plans import jobs

KEEP, LET_GO = "挽留用户", "不挽留用户"


@pytest.fixture(scope="module")
def small(spark, work_dir):
    """Two TV subscribers who watch and a broadband one who left."""
    tables = {
        "subscriber_versions": [
            sub("1", 1), sub("2", 2, sm_name="珠江宽频", run_name="主动销户", open_time="2020-02-01 00:00:00"),
            sub("3", 3, open_time="1998-01-01 00:00:00")],
        "status_changes": [],
        "bill_lines": [
            bill("1"), bill("1"), bill("1", "0X", "10.50", "0.50", "2023-06"),
            bill("2", "0W", "50", sm_name="珠江宽频"), bill("2", "0W", "n/a", sm_name="珠江宽频")],
        "product_orders": [order("1", 1), order("2", 2, offername="宽带包"), order("3", 3)],
        "view_records": [
            view("1", "3600000"), view("1", "1800000", "0", "2023-05-02 08:00:13"), view("3", "3600000")],
    }
    for name, rows in tables.items():
        raw(spark, name, rows).write.parquet(f"{work_dir}/small/{name}.parquet")
    return f"{work_dir}/small"


EXPECTED = {
    "billed_months": [("1", 2, "2023-05", "2023-06", 2), ("2", 1, "2023-05", "2023-05", 2)],
    "service_line_spend": [("1", "tv", 2, 2, 40.0, 20.0), ("2", "broadband", 2, 1, 50.0, 50.0)],
    "monthly_billing_by_brand": [("2023-05", "数字电视", 1, 1, 0, 30.0), ("2023-05", "珠江宽频", 2, 1, 1, 50.0),
                                 ("2023-06", "数字电视", 1, 1, 0, 10.0)],
    "monthly_arpu_by_service_line": [("2023-05", "tv", 1, 1, 30.0, 30.0), ("2023-05", "broadband", 1, 2, 50.0, 50.0),
                                     ("2023-06", "tv", 1, 1, 10.0, 10.0)],
    "viewing_by_res_type": [("2023-05", "0", 1, 1, 0.5), ("2023-05", "1", 2, 2, 2.0)],
    "viewing_hour_of_day": [(8, 1, 0.5), (20, 2, 2.0)],
    "top_viewers": [(1, "1", 1.5 / 365.25), (2, "3", 1 / 365.25), (3, "2", 0.0)],
    "top_spenders": [(1, "2", 50.0), (2, "1", 20.0), (3, "3", 0.0)],
    "top_products": [(1, "基本包", 2), (2, "宽带包", 1)],
    "retain_by_brand": [("数字电视", KEEP, 1, 0.5), ("数字电视", LET_GO, 1, 0.5), ("珠江宽频", LET_GO, 1, 1.0)],
    "retention_class_by_tenure_year": [(4, 1, 0, 1, 0.0), (9, 1, 1, 0, 1.0), (26, 1, 1, 0, 1.0)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_on_a_few_rows(spark, small, name):
    assert rows_of(getattr(jobs, name)(spark, small)) == sorted_rows(EXPECTED[name])


def test_label_distribution_and_parse_report_on_a_few_rows(spark, small):
    labels = {tuple(r)[:3] for r in jobs.profile_label_distribution(spark, small).collect()}
    assert {("brand_label", "数字电视", 2), ("brand_label", "珠江宽频", 1), ("content_label", "无消费", 1),
            ("bb_spend_label", "宽带高消费", 1), ("retain_label", KEEP, 1)} <= labels
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.unparseable_values_report(spark, small).collect()}
    assert found["bill_lines", "should_pay"] == (5, 0, 1)
    assert found["view_records", "duration"] == (3, 0, 0)


def test_estimated_viewers_and_reach_are_near_the_exact_counts(spark, sf001):
    exact = {r["view_date"]: (r["views"], r["viewers"]) for r in jobs.daily_viewing_hours(spark, sf001).collect()}
    days = jobs.approx_daily_viewers(spark, sf001).collect()
    assert {r["view_date"]: r["views"] for r in days} == {d: views for d, (views, _) in exact.items()}
    off = [abs(r["approx_viewers"] - exact[r["view_date"]][1]) / exact[r["view_date"]][1] for r in days]
    assert max(off) <= 0.1 and np.mean([o <= 0.05 for o in off]) >= 0.95

    codes = {r["fee_code"]: r for r in jobs.subscriber_fee_codes(spark, sf001).groupBy("fee_code").agg(
        F.sum("lines").alias("lines"), F.count_distinct("phone_no").alias("subscribers")).collect()}
    reach = jobs.approx_fee_code_reach(spark, sf001).collect()
    assert len(reach) == len(codes)
    for r in reach:
        assert r["lines"] == codes[r["fee_code"]]["lines"]
        assert abs(r["approx_subscribers"] / codes[r["fee_code"]]["subscribers"] - 1) <= 0.05


def test_estimated_quantiles_have_nearly_the_exact_rank(spark, sf001):
    paid = jobs.net_pay_lines(spark, sf001).where("net_pay IS NOT NULL").select("sm_name", "net_pay").toPandas()
    values = {brand: np.sort(v.astype(float)) for brand, v in paid.groupby("sm_name")["net_pay"]}
    rows = jobs.approx_net_pay_quantiles(spark, sf001).collect()
    assert {r["sm_name"]: r["paid_lines"] for r in rows} == {b: len(v) for b, v in values.items()}
    for r in rows:
        v = values[r["sm_name"]]
        for q, found in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank, slack = np.ceil(q * len(v)), 0.01 * len(v)
            assert np.searchsorted(v, found, "left") + 1 - slack <= rank <= np.searchsorted(v, found, "right") + slack


def test_measures_of_six_pairs(spark):
    pairs = [(2.0, 1.0), (2.0, 0.0), (1.0, 1.0), (0.0, 0.0), (-1.0, 1.0), (-2.0, 0.0)]
    scored = spark.createDataFrame(pairs, "margin double, label double").withColumn(
        "prediction", (F.col("margin") > 0).cast("double"))
    report = retention.holdout_report(scored)
    assert (report.accuracy, report.auroc, report.auprc) == pytest.approx((0.666667, 0.611111, 0.544444), abs=1e-6)


def test_scores_and_measures_follow_from_the_fitted_parameters(spark, sf001):
    model = {(r["stage"], r["term"]): r["value"] for r in jobs.fit_retention_model(spark, sf001).collect()}
    names = retention.RULES.feature_columns
    part = lambda stage: np.array([model[stage, n] for n in names])

    def predicted(rows) -> np.ndarray:
        z = (rows[list(names)].to_numpy() - part("scale_mean")) / part("scale_sd")
        return (z @ part("svm") + model["svm", "intercept"] > 0).astype(float)

    feats = jobs.build_features(spark, sf001).where("phone_no IS NOT NULL").toPandas()
    found = {r["phone_no"]: r["label"] for r in jobs.score_subscribers(spark, sf001).collect()}
    assert found.keys() == set(feats["phone_no"])
    assert np.mean([found[p] == label for p, label in zip(feats["phone_no"], predicted(feats))]) >= 0.98
    test = retention.split_train_test(jobs.training_labels(spark, sf001)).where("split = 'test'").toPandas()
    report = jobs.retention_model_report(spark, sf001).first()
    assert report["accuracy"] == pytest.approx((predicted(test) == test["label"]).mean(), abs=0.02)
