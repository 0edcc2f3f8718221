"""Retention model: split, scaling, SVM fit, scoring and hold-out metrics."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators import retention
from subscriber_analytics.plans import jobs


def _labelled(spark, n=400, seed=7, separable=True):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = float(i % 2)
        hours = (0.5 + rnd.random()) if label == 1.0 else rnd.random() * 0.3
        if not separable:
            hours = rnd.random()
        rows.append((f"1{i:010d}", label, rnd.uniform(0, 120), rnd.uniform(0, 25), hours))
    return spark.createDataFrame(rows, "phone_no string, label double, avg_spend double, "
                                       "tenure double, avg_daily_hours double")


def test_split_is_reproducible_disjoint_and_complete(spark):
    df = _labelled(spark)
    a = retention.split_train_test(df)
    b = retention.split_train_test(df.repartition(5, F.rand(1)))
    sa = {r["phone_no"]: r["split"] for r in a.collect()}
    sb = {r["phone_no"]: r["split"] for r in b.collect()}
    assert sa == sb
    assert set(sa.values()) == {"train", "test"} and len(sa) == df.count()
    share = sum(v == "train" for v in sa.values()) / len(sa)
    assert 0.7 < share < 0.9


def test_scaler_uses_training_rows_only(spark):
    split = retention.split_train_test(_labelled(spark))
    z = retention.standardize_features(split)
    train = split.where("split = 'train'").toPandas()
    cols = ["avg_spend", "tenure", "avg_daily_hours"]
    mean, sd = train[cols].mean().to_numpy(), train[cols].std(ddof=1).to_numpy()
    got = z.toPandas().set_index("phone_no")
    raw = split.toPandas().set_index("phone_no")
    expect = (raw.loc[got.index, cols].to_numpy() - mean) / sd
    assert np.allclose(np.stack(got["z"].to_numpy()), expect, atol=1e-9)


def test_separable_data_is_classified_and_margins_are_linear(spark):
    split = retention.split_train_test(_labelled(spark))
    model = retention.fit_retention_model(split)
    scored = retention.score(model, split).toPandas()
    assert (scored["prediction"] == scored["label"]).mean() > 0.97
    scaler, svm = model.stages[1], model.stages[2]
    x = scored[["avg_spend", "tenure", "avg_daily_hours"]].to_numpy()
    z = (x - scaler.mean.toArray()) / scaler.std.toArray()
    margin = z @ svm.coefficients.toArray() + svm.intercept
    assert np.allclose(margin, scored["margin"].to_numpy(), atol=1e-9)
    assert ((scored["margin"] > 0) == (scored["prediction"] == 1.0)).all()


def test_one_class_training_set_is_refused(spark):
    df = _labelled(spark).withColumn("label", F.lit(1.0))
    with pytest.raises(retention.DegenerateTrainingSet):
        retention.fit_retention_model(retention.split_train_test(df))


def _brute_auroc(margin, label):
    pos = [m for m, y in zip(margin, label) if y == 1.0]
    neg = [m for m, y in zip(margin, label) if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_auprc(margin, label):
    # Trapezoids through (recall, precision) at each distinct threshold, from (0, first precision).
    order = sorted(set(margin), reverse=True)
    total_pos = sum(1 for y in label if y == 1.0)
    points = []
    for t in order:
        tp = sum(1 for m, y in zip(margin, label) if m >= t and y == 1.0)
        fp = sum(1 for m, y in zip(margin, label) if m >= t and y == 0.0)
        points.append((tp / total_pos, tp / (tp + fp)))
    points.insert(0, (0.0, points[0][1]))
    return sum((r2 - r1) * (p1 + p2) / 2 for (r1, p1), (r2, p2) in zip(points, points[1:]))


def test_metrics_match_an_independent_calculation(spark):
    rnd = random.Random(3)
    # Ties on purpose: margins rounded to one decimal.
    rows = [(f"{i}", float(rnd.random() < 0.4), round(rnd.gauss(0, 1), 1)) for i in range(300)]
    scored = (spark.createDataFrame(rows, "phone_no string, label double, margin double")
              .withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0)))
    margin, label = [r[2] for r in rows], [r[1] for r in rows]
    auroc = retention.area_under_roc(spark, scored).first()["auroc"]
    auprc = retention.area_under_pr(spark, scored).first()["auprc"]
    acc = retention.accuracy(scored).first()["accuracy"]
    assert auroc == pytest.approx(_brute_auroc(margin, label), abs=1e-12)
    assert auprc == pytest.approx(_brute_auprc(margin, label), abs=1e-12)
    assert acc == pytest.approx(np.mean([(m > 0) == (y == 1.0) for m, y in zip(margin, label)]))


def test_fixed_scorer_margin(spark):
    df = spark.createDataFrame([("1", 100.0, 10.0, 0.02), ("2", 0.0, 0.0, 0.0)],
                               "phone_no string, avg_spend double, tenure double, avg_daily_hours double")
    got = {r["phone_no"]: (r["margin"], r["prediction"]) for r in retention.predict_fixed(df).collect()}
    assert got["1"][0] == pytest.approx(1.0 + 0.5 + 0.8 - 1.25) and got["1"][1] == 1.0
    assert got["2"] == (-1.25, 0.0)


def _zero_weights_are_best(z: np.ndarray, label: np.ndarray) -> bool:
    """Whether the hinge loss has its minimum at zero weights and an intercept of 1 (or -1).

    There the larger class lies on the kink of the loss, so each of its rows may pull with any
    strength from 0 to 1. Zero is best if such pulls can balance the smaller class.
    """
    major = label == (label.mean() >= 0.5)
    rows = np.column_stack([z, np.ones(len(z))])
    target, pull = rows[~major].sum(axis=0), np.full(major.sum(), (~major).sum() / major.sum())
    step = 1 / np.linalg.norm(rows[major], 2) ** 2
    for _ in range(20_000):
        off = rows[major].T @ pull - target
        if np.abs(off).max() < 1e-6:
            return True
        pull = np.clip(pull - step * rows[major] @ off, 0, 1)
    return False


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_subscribers_tie_where_no_weights_beat_the_intercept(spark, data_root, name):
    split = jobs._written_split(spark, str(data_root / name))
    train = retention.standardize_features(split).where("split = 'train'").toPandas()
    assert _zero_weights_are_best(np.stack(train["z"]), train["label"].to_numpy())
    model = retention.fit_retention_model(split)
    assert not model.stages[2].coefficients.toArray().any()
    assert model.stages[2].intercept == pytest.approx(1.0, abs=1e-3)
    report = retention.holdout_report(retention.score(model, split.where("split = 'test'")))
    share = split.where("split = 'test'").agg(F.avg("label")).first()[0]
    assert (report.auroc, report.auprc, report.accuracy) == pytest.approx((0.5, share, share))


def test_weights_stay_where_features_tell_classes_apart(spark):
    model = retention.fit_retention_model(retention.split_train_test(_labelled(spark)))
    assert model.stages[2].coefficients[2] > 0.1
