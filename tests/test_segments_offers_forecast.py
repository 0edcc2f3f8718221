"""Segments, offer suggestions and the churn forecast against direct calculations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from helpers import order, raw, rows_of

from subscriber_analytics.operators import cleaning, offers, segments
from subscriber_analytics.plans import jobs
from subscriber_analytics.sources.shared import written
from subscriber_analytics.sources.tables import RawTables


def _suggestions(spark, orders):
    return offers.next_best_offers(offers.offer_baskets(cleaning.clean_product_orders(orders)))


def _direct(held: dict[str, set[str]], most: int = 5) -> list[tuple]:
    together = Counter((a, b) for own in held.values() for a in own for b in own if a != b)
    out = []
    for phone, own in held.items():
        scores = Counter()
        for (a, b), n in together.items():
            if a in own and b not in own:
                scores[b] += n
        ranked = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:most]
        out += [(phone, i, name, n) for i, (name, n) in enumerate(ranked, 1)]
    return sorted(out)


def test_offers_rank_by_shared_holders(spark):
    rows = [order("1", offername="a"), order("1", 2, offername="a"), order("2", offername="a"),
            order("2", 3, offername="b"), order("2", 4, offername=" b"), order("3", offername="b"),
            order("3", 5, offername="空包"), order("4", offername="c"), order("5", offername="a", cost="0"),
            order("5", offername=None)]
    found = _suggestions(spark, raw(spark, "product_orders", rows))
    assert rows_of(found) == [("1", 1, " b", 1), ("1", 2, "b", 1), ("3", 1, " b", 1), ("3", 2, "a", 1)]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_offers_match_a_direct_count(spark, data_root, which):
    source = str(data_root / which)
    held = {r["phone_no"]: set(r["held"]) for r in offers.offer_baskets(
        cleaning.clean_product_orders(RawTables(spark, source).product_orders)).collect()}
    assert sorted(tuple(r) for r in jobs.next_best_offers(spark, source).collect()) == _direct(held)


def test_offers_are_ranked_across_shards_and_blocks(spark):
    rows = [order(str(i), i * 10 + j, offername=f"offer {(i * j + j * j) % 11}") for i in range(40) for j in range(1 + i % 5)]
    baskets = offers.offer_baskets(cleaning.clean_product_orders(raw(spark, "product_orders", rows)))
    found = offers.next_best_offers(baskets, shard_baskets=1, block_pairs=20)
    assert sorted(tuple(r) for r in found.collect()) == _direct({r["phone_no"]: set(r["held"]) for r in baskets.collect()})


def test_standings_halve_ties(spark):
    rows = spark.createDataFrame([("1", 0.0, 5.0, 1.0), ("2", 0.0, 7.0, 1.0), ("3", 9.0, 6.0, 1.0), ("4", 4.0, 1.0, 1.0)],
                                 "phone_no string, tenure double, avg_spend double, avg_daily_hours double")
    found = segments.standings(rows, lambda df: written(df, "standings"))
    assert rows_of(found) == [("1", 0.25, 0.375, 0.5), ("2", 0.25, 0.875, 0.5), ("3", 0.875, 0.625, 0.5),
                              ("4", 0.625, 0.125, 0.5)]


def _lloyd(points: np.ndarray, k: int, tries: int) -> float:
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(tries):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(100):
            near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[near == c].mean(0) if (near == c).any() else centres[c] for c in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_segments_are_as_tight_as_an_independent_search(spark, data_root, which):
    source = str(data_root / which)
    found = {r["phone_no"]: r["segment"] for r in jobs.subscriber_segments(spark, source).collect()}
    feats = [r for r in jobs.build_features(spark, source).collect() if r["phone_no"] is not None]
    assert found.keys() == {r["phone_no"] for r in feats}
    values = np.array([[r[m] for m in segments.MEASURES] for r in feats])
    points = np.stack([[(v < x).sum() + (v == x).sum() / 2 for x in v] for v in values.T], axis=1) / len(values)
    labels = np.array([found[r["phone_no"]] for r in feats])
    spread = sum(((points[labels == s] - points[labels == s].mean(0)) ** 2).sum() for s in set(labels))
    assert spread <= 1.05 * _lloyd(points, 5, 30)
    sizes = [int((labels == s).sum()) for s in range(1, 6)]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0


def test_segments_of_few_different_rows(spark):
    columns = "phone_no string, tenure double, avg_spend double, avg_daily_hours double"
    store = lambda df: written(df, "standings")
    alike = spark.createDataFrame([("1", 1.0, 1.0, 1.0), ("2", 1.0, 1.0, 1.0), ("3", 2.0, 1.0, 1.0), (None, 3.0, 1.0, 1.0)],
                                  columns)
    assert rows_of(segments.subscriber_segments(alike, store)) == [("1", 1), ("2", 1), ("3", 2)]
    assert segments.subscriber_segments(alike.limit(0), store).collect() == []
