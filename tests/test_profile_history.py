"""Monthly profiles against the plain profile job over the rows known by each month start."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from subscriber_analytics.functions.parsing import parse_timestamp
from subscriber_analytics.plans import jobs, profile_history
from subscriber_analytics.sources.tables import RawTables

TIMES = {"subscriber_versions": "run_time", "product_orders": "optdate", "view_records": "origin_time",
         "bill_lines": "bill_month || '-01'"}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_each_month_equals_the_profile_of_what_was_known(spark, data_root, work_dir, which):
    source = str(data_root / which)
    history = jobs.profile_history(spark, source)
    months = [r[0] for r in history.select("as_of").distinct().orderBy("as_of").collect()]
    assert months == [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(1, 14)]
    for as_of in (months[0], months[6], months[-1]):
        known = f"{work_dir}/known-{which}-{as_of}"
        for table, time in TIMES.items():
            date = parse_timestamp(F.expr(time))
            rows = getattr(RawTables(spark, source), table).where(date.isNull() | (date < F.lit(as_of)))
            rows.write.parquet(f"{known}/{table}.parquet")
        assert rows_of(history.where(F.col("as_of") == F.lit(as_of)).drop("as_of")) == rows_of(
            jobs.build_profile(spark, known, as_of))


def test_moves_include_arrivals_and_departures(spark):
    defaults = {"content_label": "直播"}
    def profile(month, phone, brand):
        values = [defaults.get(c, "x") if c != "brand_label" else brand for c in profile_history.PROFILE_LABELS]
        return (dt.date(2023, month, 1), phone, *values)
    columns = ", ".join(f"{c} string" for c in profile_history.PROFILE_LABELS)
    rows = spark.createDataFrame(
        [profile(1, "1", "a"), profile(1, "2", "a"), profile(1, None, "a"),
         profile(2, "1", "b"), profile(2, "3", "b"), profile(2, None, "b")], f"as_of date, phone_no string, {columns}")
    moves = profile_history.label_moves(rows)
    brand = {tuple(r)[2:] for r in moves.where("label_name = 'brand_label'").collect()}
    assert brand == {("a", "b", 1), ("a", None, 1), (None, "b", 1)}
    totals = {r["n"] for r in moves.groupBy("as_of", "label_name").agg(F.sum("subscribers").alias("n")).collect()}
    assert totals == {3}


def test_months_must_start_on_their_first_day(spark, sf0001):
    with pytest.raises(ValueError):
        profile_history.profile_history(RawTables(spark, sf0001), first=dt.date(2023, 2, 2))
