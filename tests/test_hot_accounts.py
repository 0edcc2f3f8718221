"""Records of one account are totalled before they are matched to subscribers."""

from __future__ import annotations

import pytest
from helpers import raw, sub, view
from pyspark.sql import functions as F

from subscriber_analytics.operators import cleaning, reports, viewing
from subscriber_analytics.plans import jobs


def _plan(df, capsys) -> str:
    df.explain("extended")
    return capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def _totalled_first(plan: str) -> bool:
    """Whether an aggregate stands between the first join and the table it reads."""
    return "Aggregate" in plan[plan.index("Join"):].split("Relation")[0]


@pytest.mark.parametrize("job", [jobs.daily_viewing_hours, jobs.viewing_by_res_type, jobs.viewing_habits])
def test_reports_total_records_before_the_subscriber_join(spark, sf0001, capsys, job):
    assert _totalled_first(_plan(job(spark, sf0001), capsys))


def test_daily_series_total_records_before_the_subscriber_join(spark, capsys):
    totals = cleaning.clean_view_totals(raw(spark, "view_records", [view("1")]), raw(spark, "subscriber_versions", [sub("1")]),
                                        F.col("res_type"), reports.view_date().alias("view_date"))
    plan = _plan(totals, capsys)
    assert "Aggregate" in plan[plan.index("Join"):].split("LogicalRDD")[0]


def test_products_held_are_matched_to_days_not_records(spark, sf0001, capsys):
    assert "LeftSemi" not in _plan(jobs.viewing_by_product_held(spark, sf0001), capsys)


def test_habits_do_not_copy_rows_to_count_days(spark, sf0001, capsys):
    assert "count(distinct" not in _plan(jobs.viewing_habits(spark, sf0001), capsys)


def test_repeated_subscribers_do_not_repeat_totals(spark):
    totals = cleaning.view_totals(raw(spark, "view_records", [view("1"), view("1"), view("2"), view(None)]))
    subs = raw(spark, "subscriber_versions", [sub("1"), sub("1", 2), sub(None, 3)])
    assert [tuple(r) for r in cleaning.of_subscribers(totals, subs).collect()] == [("1", 2, 1200000.0)]


def test_sittings_within_days_join_across_midnight(spark):
    rows = [view("1", "1200000", origin_time="2023-05-01 23:50:00"), view("1", "600000", origin_time="2023-05-02 00:20:00"),
            view("1", "600000", origin_time="2023-05-02 09:00:00")]
    parts = viewing.sittings_within_days(viewing.viewing_sessions(raw(spark, "view_records", rows)))
    assert parts.count() == 3
    assert sorted(r["sessions"] for r in viewing.join_sittings(parts).collect()) == [1, 2]
