"""Sequences, reach, drift, discounts and the call list against direct calculations on small,
made-up rows and on the delivered tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import  order, raw, rows_of, view
from subscriber_analytics.operators import cleaning, offers, reach
from subscriber_analytics.plans import jobs
from subscriber_analytics.sources.tables import TableStore


def test_offer_sequences_equal_a_direct_count(spark):
    draw = random.Random(4)
    rows, number = [], 0
    for phone in range(25):
        for _ in range(draw.randint(1, 6)):
            number += 1
            # Few days, so that some orders share their time.
            rows.append(order(str(phone), number, offername=draw.choice("ABC"), optdate=f"2023-01-0{draw.randint(1, 5)} 10:00:00"))
    histories: dict[str, dict[str, set]] = {}
    for r in rows:
        histories.setdefault(r["phone_no"], {}).setdefault(r["optdate"], set()).add(r["offername"])
    followers: dict[tuple, set] = {}
    for phone, times in histories.items():
        for size in range(1, len(times) + 1):
            for picked in combinations(sorted(times), size):
                found = [()]
                for time in picked:
                    found = [(*f, offer) for f in found for offer in times[time]]
                for f in found:
                    followers.setdefault(f, set()).add(phone)
    expected = {f: (len(p), len(p) / len(followers[f[:-1]]) if len(f) > 1 else None) for f, p in followers.items() if len(p) >= 2}
    repeated = raw(spark, "product_orders", rows + rows[:5] + [order(None, 999), order("1", 998, optdate="n/a")])
    found = offers.offer_sequences(offers.order_histories(cleaning.clean_product_orders(repeated)))
    assert {tuple(r["offers"]): (r["subscribers"], r["follow_share"]) for r in found.collect()} == expected
    assert offers.offer_sequences(offers.order_histories(repeated.limit(0))).count() == 0


def test_reach_is_close_to_exact_counts_in_every_span(spark, sf001):
    rows = [r.asDict() for r in jobs.reach_sketches(spark, sf001).collect()]
    views = jobs._clean_views(spark, sf001).where(F.col("origin_time").rlike("^ *20[0-9]{2}-")).select(
        "res_type", F.substring(F.trim("origin_time"), 1, 7).alias("month"), "phone_no").toPandas()
    errors = []
    for r in rows:
        same = views["res_type"].isna() if r["res_type"] is None else views["res_type"] == r["res_type"]
        span = views[same & views["month"].between(r["first_month"], r["last_month"])]
        assert r["views"] == len(span)
        errors.append(abs(r["approx_viewers"] / span["phone_no"].nunique() - 1))
    assert len(rows) == 4 * 91 and max(errors) <= 0.1 and np.quantile(errors, 0.95) <= 0.05


def test_late_views_change_their_own_month_only(spark):
    month = lambda m, *phones: [view(p, origin_time=f"2023-0{m}-03 20:00:13") for p in phones]
    table = lambda rows: raw(spark, "view_records", rows)
    first, late = month(1, "1", "2") + month(2, "2", "2"), month(1, "1", "3")
    updated = reach.with_late_views(reach.monthly_reach(table(first)), table(late))
    assert rows_of(reach.span_reach(updated)) == rows_of(reach.span_reach(reach.monthly_reach(table(first + late))))
    spans = {(r["first_month"], r["last_month"]): (r["views"], r["approx_viewers"]) for r in reach.span_reach(updated).collect()}
    assert spans["2023-01", "2023-01"] == (4, 3) and spans["2023-02", "2023-02"] == (2, 1) and spans["2023-01", "2023-02"] == (6, 3)


def test_reports_keep_their_side_tables(spark, sf001):
    jobs.discount_effect(spark, sf001)
    jobs.viewing_outlook(spark, sf001)
    store = TableStore.for_session(spark)
    assert store.read("discount_balance").count() == 6
    errors = store.read("viewing_outlook_errors").collect()
    assert len(errors) == 4 and all(r["forecast_error"] > 0 and r["last_week_error"] > 0 for r in errors)
