"""Status transitions against a direct per-subscriber scan of generated changes.

The generator gives one subscriber most of the rows, spread over a few days with several
changes a day, equal times with different statuses, unparseable times, NULL keys and
exact repeats, so both the in-day and the across-day predecessor paths are exercised.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from helpers import raw, sub
from subscriber_analytics.operators import cleaning, transitions

STATUSES = ["正常", "主动暂停", "欠费暂停", "主动销户"]


def _changes(seed: int = 7) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2023, 1, 30, 22, 0, 0)
    for i in range(600):
        phone = "hot" if rng.random() < 0.6 else f"p{rng.randrange(20)}"
        at = base + dt.timedelta(hours=rng.randrange(0, 24 * 6), minutes=rng.choice([0, 0, 15]))
        text = at.strftime("%Y-%m-%d %H:%M:%S")
        roll = rng.random()
        if roll < 0.03:
            text = "n/a"
        elif roll < 0.05:
            phone = None
        rows.append(dict(phone_no=phone, run_name=rng.choice(STATUSES + ["其他"]), run_time=text))
    rows += rows[:40]  # exact repeats are removed by cleaning
    return rows


def _expected(rows: list[dict]) -> Counter:
    kept = {(r["phone_no"], r["run_name"], r["run_time"]) for r in rows if r["run_name"] in STATUSES}
    per = defaultdict(list)
    for phone, status, text in kept:
        if phone is None or text == "n/a":
            continue
        per[phone].append((dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), status))
    out = Counter()
    for phone, changes in per.items():
        changes.sort()
        prev = None
        for at, status in changes:
            out[(phone, at, at.strftime("%Y-%m"), prev, status)] += 1
            prev = status
    return out


def test_transition_rows_equal_a_direct_scan(spark):
    rows = _changes()
    events = cleaning.clean_status_changes(raw(spark, "status_changes", rows))
    got = Counter(tuple(r) for r in transitions.status_transition_rows(events).collect())
    assert got == _expected(rows)


def test_monthly_counts(spark):
    rows = [dict(phone_no="a", run_name="正常", run_time="2023-01-31 23:00:00"),
            dict(phone_no="a", run_name="欠费暂停", run_time="2023-02-01 08:00:00"),
            dict(phone_no="a", run_name="正常", run_time="2023-02-01 09:00:00"),
            dict(phone_no="b", run_name="欠费暂停", run_time="2023-02-03 10:00:00"),
            dict(phone_no="b", run_name="正常", run_time="2023-02-10 10:00:00")]
    events = cleaning.clean_status_changes(raw(spark, "status_changes", rows))
    got = {(r["month"], r["from_status"], r["to_status"]): (r["transitions"], r["subscribers"])
           for r in transitions.status_transitions(events).collect()}
    assert got == {("2023-01", None, "正常"): (1, 1), ("2023-02", "正常", "欠费暂停"): (1, 1),
                   ("2023-02", "欠费暂停", "正常"): (2, 2), ("2023-02", None, "欠费暂停"): (1, 1)}


def _expected_recoveries(rows: list[dict]) -> Counter:
    kept = {(r["phone_no"], r["run_name"], r["run_time"]) for r in rows if r["run_name"] in STATUSES}
    per = defaultdict(list)
    for phone, status, text in kept:
        if phone is None or text == "n/a":
            continue
        per[phone].append((dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), status))
    out = Counter()
    for phone, changes in per.items():
        changes.sort()
        for i, (at, status) in enumerate(changes):
            if status == "欠费暂停":
                later = [t for t, s in changes[i + 1:] if s == "正常"]
                out[(phone, at, later[0] if later else None)] += 1
    return out


def test_arrears_recovery_rows_equal_a_direct_scan(spark):
    rows = _changes(seed=11)
    events = cleaning.clean_status_changes(raw(spark, "status_changes", rows))
    got = Counter(tuple(r) for r in transitions.arrears_recovery_rows(events).collect())
    assert got == _expected_recoveries(rows)


def test_arrears_recovery_bands(spark):
    rows = [dict(phone_no="a", run_name="欠费暂停", run_time="2023-01-31 23:00:00"),
            dict(phone_no="a", run_name="正常", run_time="2023-02-07 01:00:00"),
            dict(phone_no="a", run_name="欠费暂停", run_time="2023-03-01 00:00:00"),
            dict(phone_no="a", run_name="主动暂停", run_time="2023-03-02 00:00:00"),
            dict(phone_no="a", run_name="正常", run_time="2023-06-01 00:00:00"),
            dict(phone_no="b", run_name="欠费暂停", run_time="2023-01-05 00:00:00"),
            dict(phone_no="b", run_name="正常", run_time="2023-02-04 00:00:00"),
            dict(phone_no="c", run_name="欠费暂停", run_time="2023-03-10 00:00:00")]
    events = cleaning.clean_status_changes(raw(spark, "status_changes", rows))
    got = {(r["month"], r["recovery_band"]): (r["episodes"], r["subscribers"])
           for r in transitions.arrears_recovery_days(events).collect()}
    assert got == {("2023-01", "0-7"): (1, 1), ("2023-01", "8-30"): (1, 1),
                   ("2023-03", "91+"): (1, 1), ("2023-03", "open"): (1, 1)}


def _expected_outcomes(rows: list[dict]) -> Counter:
    kept = {(r["phone_no"], r["run_name"], r["run_time"]) for r in rows if r["run_name"] in STATUSES}
    per = defaultdict(list)
    for phone, status, text in kept:
        if phone is None or text == "n/a":
            continue
        per[phone].append((dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), status))
    out = Counter()
    for phone, changes in per.items():
        changes.sort()
        for i, (at, status) in enumerate(changes):
            if status == "欠费暂停":
                later = [(t, s) for t, s in changes[i + 1:] if s != "欠费暂停"]
                first = later[0] if later else (None, None)
                out[(phone, at) + first] += 1
    return out


def test_arrears_outcome_rows_equal_a_direct_scan(spark):
    rows = _changes(seed=23)
    events = cleaning.clean_status_changes(raw(spark, "status_changes", rows))
    got = Counter(tuple(r) for r in transitions.arrears_outcome_rows(events).collect())
    assert got == _expected_outcomes(rows)


def test_churn_after_arrears_by_brand(spark):
    rows = [dict(phone_no="a", run_name="欠费暂停", run_time="2023-01-05 00:00:00"),
            dict(phone_no="a", run_name="欠费暂停", run_time="2023-01-06 00:00:00"),
            dict(phone_no="a", run_name="正常", run_time="2023-01-20 00:00:00"),
            dict(phone_no="a", run_name="欠费暂停", run_time="2023-01-25 00:00:00"),
            dict(phone_no="a", run_name="主动销户", run_time="2023-01-26 00:00:00"),
            dict(phone_no="b", run_name="欠费暂停", run_time="2023-01-07 00:00:00"),
            dict(phone_no="b", run_name="主动暂停", run_time="2023-03-01 00:00:00"),
            dict(phone_no="c", run_name="欠费暂停", run_time="2023-02-01 00:00:00"),
            dict(phone_no="d", run_name="欠费暂停", run_time="2023-01-09 00:00:00")]
    events = cleaning.clean_status_changes(raw(spark, "status_changes", rows))
    subs = cleaning.clean_subscribers(raw(spark, "subscriber_versions", [
        sub("a"), sub("b"), sub("c", sm_name="珠江宽频")]))
    got = {(r["month"], r["sm_name"]): tuple(r)[2:] for r in
           transitions.churn_after_arrears(events, subs).collect()}
    # "d" is not in the snapshot, so its episode has no brand.
    assert got == {("2023-01", "数字电视"): (4, 2, 1, 1, 0, 2, 0.5),
                   ("2023-01", None): (1, 0, 0, 0, 1, 1, 0.0),
                   ("2023-02", "珠江宽频"): (1, 0, 0, 0, 1, 1, 0.0)}


def _expected_repeats(rows: list[dict]) -> Counter:
    kept = {(r["phone_no"], r["run_name"], r["run_time"]) for r in rows if r["run_name"] in STATUSES}
    per = defaultdict(list)
    for phone, status, text in kept:
        if phone is None or text == "n/a":
            continue
        per[phone].append((dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), status))
    out = Counter()
    for phone, changes in per.items():
        changes.sort()
        recovered = set()
        for i, (_, status) in enumerate(changes):
            if status == "欠费暂停":
                ahead = [j for j in range(i + 1, len(changes)) if changes[j][1] == "正常"]
                if ahead:
                    recovered.add(ahead[0])
        for j in recovered:
            later = [t for t, s in changes[j + 1:] if s == "欠费暂停"]
            out[(phone, changes[j][0], later[0] if later else None)] += 1
    return out


def test_arrears_repeat_rows_equal_a_direct_scan(spark):
    rows = _changes(seed=31)
    events = cleaning.clean_status_changes(raw(spark, "status_changes", rows))
    got = Counter(tuple(r) for r in transitions.arrears_repeat_rows(events).collect())
    assert got == _expected_repeats(rows)


def test_arrears_repeat_rate_by_brand(spark):
    rows = [dict(phone_no="a", run_name="欠费暂停", run_time="2023-01-05 00:00:00"),
            dict(phone_no="a", run_name="正常", run_time="2023-01-20 00:00:00"),
            dict(phone_no="a", run_name="欠费暂停", run_time="2023-03-01 00:00:00"),
            dict(phone_no="a", run_name="主动暂停", run_time="2023-03-02 00:00:00"),
            dict(phone_no="a", run_name="正常", run_time="2023-03-10 00:00:00"),
            dict(phone_no="a", run_name="正常", run_time="2023-03-11 00:00:00"),
            dict(phone_no="b", run_name="欠费暂停", run_time="2023-01-07 00:00:00"),
            dict(phone_no="b", run_name="正常", run_time="2023-01-08 00:00:00"),
            dict(phone_no="b", run_name="欠费暂停", run_time="2023-06-01 00:00:00"),
            dict(phone_no="b", run_name="正常", run_time="2023-06-02 09:00:00"),
            dict(phone_no="b", run_name="欠费暂停", run_time="2023-06-02 10:00:00"),
            dict(phone_no="c", run_name="欠费暂停", run_time="2023-01-10 00:00:00"),
            dict(phone_no="c", run_name="正常", run_time="2023-01-15 00:00:00"),
            dict(phone_no="c", run_name="欠费暂停", run_time="2023-04-15 00:00:00")]
    events = cleaning.clean_status_changes(raw(spark, "status_changes", rows))
    subs = cleaning.clean_subscribers(raw(spark, "subscriber_versions", [sub("a"), sub("b")]))
    got = {(r["month"], r["sm_name"]): tuple(r)[2:] for r in
           transitions.arrears_repeat_rate(events, subs).collect()}
    # "b" is back in arrears after 144 days from its January recovery (not a repeat) and
    # one hour after its June one; "c" after exactly 90 days (a repeat) and has no brand.
    assert got == {("2023-01", "数字电视"): (2, 1, 2, 1, 0.5),
                   ("2023-03", "数字电视"): (1, 0, 1, 0, 0.0),
                   ("2023-06", "数字电视"): (1, 1, 1, 1, 1.0),
                   ("2023-01", None): (1, 1, 1, 1, 1.0)}
