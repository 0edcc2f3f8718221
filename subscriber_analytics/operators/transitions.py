"""Status transitions and arrears recovery, from each subscriber's ordered status changes.

A change's previous status is the subscriber's latest clean change strictly before it, in
order of parsed ``run_time`` and then status text (so simultaneous changes have a fixed
order). Changes whose time does not parse cannot be placed and are left out.

Finding the previous change is a per-subscriber ordering, and one subscriber (a shared demo
or test account) may hold a large share of all changes. A single window over ``phone_no``
would put that whole history in one task, so the work is split by day:

1. a window over ``(phone_no, day)`` gives each change its predecessor within the day and
   marks the day's first change;
2. the same window, over the whole day, gives the day's last status; one row per
   ``(phone_no, day)`` is then ordered per subscriber to give the last status of the
   previous active day;
3. the day's first change takes that status, joined on ``(phone_no, day)``, the keys the
   first window already partitioned by.

The hot subscriber is then spread over as many tasks as it has active days, and step 2 sees
at most one row per subscriber and day. Arrears recovery looks forward the same way: the
next return to normal within the day, else the first one on a later active day; arrears
outcomes take the first later change out of arrears the same way, and repeat arrears take
the first later change into arrears after each return to normal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.parsing import parse_timestamp
from subscriber_analytics.rules import DEFAULT_AS_OF


# Suspended for arrears, and active: the statuses an arrears episode starts and ends with.
ARREARS_STATUS = "欠费暂停"
NORMAL_STATUS = "正常"
# Upper bounds (inclusive, in days) of the recovery bands, and the band of open episodes.
RECOVERY_BANDS = ((7, "0-7"), (30, "8-30"), (90, "31-90"))
LONG_RECOVERY = "91+"
OPEN_EPISODE = "open"
# Customer pause and customer closure: the outcomes counted as churn after arrears.
PAUSE_STATUS = "主动暂停"
CLOSED_STATUS = "主动销户"
# Calendar days after a recovery within which a new arrears entry counts as a repeat.
REPEAT_WINDOW_DAYS = 90


def _placed(clean_events: DataFrame) -> DataFrame:
    return (clean_events.where(F.col("phone_no").isNotNull())
            .select("phone_no", F.col("run_name").alias("to_status"),
                    parse_timestamp("run_time").alias("ts"))
            .where(F.col("ts").isNotNull())
            .withColumn("day", F.to_date("ts")))


def _in_day() -> Window:
    return Window.partitionBy("phone_no", "day").orderBy("ts", "to_status")


def _later(*keys: str, order: tuple[str, ...]) -> Window:
    """All rows after the current one. Taken in descending order, each row's result extends the
    one before; an ascending frame would go over the rest of the partition for every row."""
    return (Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
            .rowsBetween(Window.unboundedPreceding, -1))


def status_transition_rows(clean_events: DataFrame) -> DataFrame:
    """``(phone_no, ts, month, from_status, to_status)`` for every placeable clean change.

    ``from_status`` is NULL for a subscriber's first change.
    """
    ev = _placed(clean_events)
    in_day = _in_day()
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ev = (ev.withColumn("prev_in_day", F.lag("to_status").over(in_day))
          .withColumn("pos_in_day", F.row_number().over(in_day))
          .withColumn("last_in_day", F.last("to_status").over(whole_day)))
    by_day = Window.partitionBy("phone_no").orderBy("day")
    prev_day = ev.where(F.col("pos_in_day") == 1).select(
        "phone_no", "day", F.lag("last_in_day").over(by_day).alias("prev_day_status"))
    return (ev.join(prev_day, ["phone_no", "day"], "left")
            .select("phone_no", "ts", F.date_format("ts", "yyyy-MM").alias("month"),
                    F.when(F.col("pos_in_day") == 1, F.col("prev_day_status"))
                    .otherwise(F.col("prev_in_day")).alias("from_status"),
                    "to_status"))


def status_transitions(clean_events: DataFrame) -> DataFrame:
    """Per month and ``(from_status, to_status)``: transitions and distinct subscribers."""
    return status_transition_rows(clean_events).groupBy("month", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("phone_no").alias("subscribers"))


def arrears_recovery_rows(clean_events: DataFrame, arrears: str = ARREARS_STATUS,
                          normal: str = NORMAL_STATUS) -> DataFrame:
    """``(phone_no, entry_ts, recovery_ts)`` for every change into ``arrears``.

    ``recovery_ts`` is the time of the subscriber's first later change to ``normal`` (in the
    change order above), NULL while the episode is open.
    """
    ev = _placed(clean_events)
    in_day = _in_day()
    later_in_day = _later("phone_no", "day", order=("ts", "to_status"))
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    normal_ts = F.when(F.col("to_status") == normal, F.col("ts"))
    ev = (ev.withColumn("next_normal_in_day", F.min(normal_ts).over(later_in_day))
          .withColumn("first_normal_of_day", F.min(normal_ts).over(whole_day))
          .withColumn("pos_in_day", F.row_number().over(in_day)))
    later_days = _later("phone_no", order=("day",))
    next_days = ev.where(F.col("pos_in_day") == 1).select(
        "phone_no", "day", F.min("first_normal_of_day").over(later_days).alias("next_normal_later"))
    entries = ev.where(F.col("to_status") == arrears)
    return entries.join(next_days, ["phone_no", "day"], "left").select(
        "phone_no", F.col("ts").alias("entry_ts"),
        F.coalesce("next_normal_in_day", "next_normal_later").alias("recovery_ts"))


def arrears_recovery_days(clean_events: DataFrame) -> DataFrame:
    """Per month of entering arrears and recovery band (calendar days until the return to
    normal, or ``open``): arrears episodes and distinct subscribers."""
    rows = arrears_recovery_rows(clean_events)
    days = F.datediff(F.to_date("recovery_ts"), F.to_date("entry_ts"))
    band = F.when(F.col("recovery_ts").isNull(), F.lit(OPEN_EPISODE))
    for bound, name in RECOVERY_BANDS:
        band = band.when(days <= bound, F.lit(name))
    band = band.otherwise(F.lit(LONG_RECOVERY))
    return (rows.select("phone_no", F.date_format("entry_ts", "yyyy-MM").alias("month"),
                        band.alias("recovery_band"))
            .groupBy("month", "recovery_band").agg(
                F.count(F.lit(1)).alias("episodes"), F.count_distinct("phone_no").alias("subscribers")))


def arrears_outcome_rows(clean_events: DataFrame, arrears: str = ARREARS_STATUS) -> DataFrame:
    """``(phone_no, entry_ts, outcome_ts, outcome)`` for every change into ``arrears``.

    ``outcome`` is the status of the subscriber's first later change to any other status
    (in the change order above); ``outcome_ts`` and ``outcome`` are NULL while the episode
    is open. A struct of ``(ts, to_status)`` orders like the window, so its minimum is the
    first such change.
    """
    ev = _placed(clean_events)
    in_day = _in_day()
    later_in_day = _later("phone_no", "day", order=("ts", "to_status"))
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leaving = F.when(F.col("to_status") != arrears, F.struct("ts", "to_status"))
    ev = (ev.withColumn("next_out_in_day", F.min(leaving).over(later_in_day))
          .withColumn("first_out_of_day", F.min(leaving).over(whole_day))
          .withColumn("pos_in_day", F.row_number().over(in_day)))
    later_days = _later("phone_no", order=("day",))
    next_days = ev.where(F.col("pos_in_day") == 1).select(
        "phone_no", "day", F.min("first_out_of_day").over(later_days).alias("next_out_later"))
    entries = ev.where(F.col("to_status") == arrears)
    out = F.coalesce("next_out_in_day", "next_out_later")
    return entries.join(next_days, ["phone_no", "day"], "left").select(
        "phone_no", F.col("ts").alias("entry_ts"), out["ts"].alias("outcome_ts"),
        out["to_status"].alias("outcome"))


def churn_after_arrears(clean_events: DataFrame, clean_subscribers: DataFrame) -> DataFrame:
    """Per month of entering arrears and brand: episodes, how many ended in a return to
    normal, a customer pause or a customer closure, how many are still open, and the share
    that ended in a pause or closure (``churn_share``).

    Brand is the subscriber's current one from the clean snapshot, NULL for subscribers the
    snapshot does not hold. Episodes are counted per subscriber and month before the join,
    so the join sees at most one row per subscriber and month.
    """
    rows = arrears_outcome_rows(clean_events)
    per_sub = rows.groupBy("phone_no", F.date_format("entry_ts", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if(F.col("outcome") == NORMAL_STATUS).alias("recovered"),
        F.count_if(F.col("outcome") == PAUSE_STATUS).alias("paused"),
        F.count_if(F.col("outcome") == CLOSED_STATUS).alias("closed"),
        F.count_if(F.col("outcome").isNull()).alias("still_open"))
    brands = clean_subscribers.select("phone_no", "sm_name")
    counts = per_sub.join(brands, "phone_no", "left").groupBy("month", "sm_name").agg(
        *[F.sum(c).alias(c) for c in ("episodes", "recovered", "paused", "closed", "still_open")],
        F.count(F.lit(1)).alias("subscribers"))
    return counts.withColumn(
        "churn_share", (F.col("paused") + F.col("closed")).cast("double") / F.col("episodes"))


def arrears_repeat_rows(clean_events: DataFrame) -> DataFrame:
    """``(phone_no, recovery_ts, next_arrears_ts)`` for every recovery from arrears.

    A recovery is a change to normal that ends at least one arrears episode (the first
    return to normal after an arrears entry); ``next_arrears_ts`` is the subscriber's first
    later change into arrears, NULL if there is none yet.

    Both sides come from the same forward look, once from arrears to normal and once from
    normal to arrears, and are reduced to one row per ``(phone_no, ts)`` on the keys they
    are joined by, so the join reuses that partitioning and a hot subscriber is spread by
    time.
    """
    recoveries = (arrears_recovery_rows(clean_events)
                  .select("phone_no", F.col("recovery_ts").alias("ts"))
                  .where(F.col("ts").isNotNull()).distinct())
    next_entry = (arrears_recovery_rows(clean_events, arrears=NORMAL_STATUS, normal=ARREARS_STATUS)
                  .select("phone_no", F.col("entry_ts").alias("ts"),
                          F.col("recovery_ts").alias("next_arrears_ts"))
                  .groupBy("phone_no", "ts").agg(F.min("next_arrears_ts").alias("next_arrears_ts")))
    return recoveries.join(next_entry, ["phone_no", "ts"]).select(
        "phone_no", F.col("ts").alias("recovery_ts"), "next_arrears_ts")


def arrears_repeat_rate(clean_events: DataFrame, clean_subscribers: DataFrame,
                        window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per month of recovery and brand: recoveries from arrears, how many were followed by a
    new arrears entry within ``window_days`` calendar days (``repeats``), subscribers who
    recovered, subscribers with at least one such repeat, and their share
    (``repeat_share``).

    Recoveries in the last ``window_days`` of the data have not been watched for the whole
    window yet, so recent months read low until later changes arrive. Brand is the
    subscriber's current one from the clean snapshot, NULL for subscribers it does not hold.
    Counts are taken per subscriber and month before the brand join.
    """
    rows = arrears_repeat_rows(clean_events)
    repeated = (F.col("next_arrears_ts").isNotNull()
                & (F.datediff(F.to_date("next_arrears_ts"), F.to_date("recovery_ts")) <= window_days))
    per_sub = rows.groupBy("phone_no", F.date_format("recovery_ts", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("recoveries"), F.count_if(repeated).alias("repeats"))
    brands = clean_subscribers.select("phone_no", "sm_name")
    counts = per_sub.join(brands, "phone_no", "left").groupBy("month", "sm_name").agg(
        F.sum("recoveries").alias("recoveries"), F.sum("repeats").alias("repeats"),
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("repeats") > 0).alias("repeat_subscribers"))
    return counts.withColumn(
        "repeat_share", F.col("repeat_subscribers").cast("double") / F.col("subscribers"))


def arrears_repeat_rate_observed(clean_events: DataFrame, clean_subscribers: DataFrame,
                                 as_of: dt.date = DEFAULT_AS_OF,
                                 window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per month of recovery and current brand: recoveries from arrears, those followed by
    arrears within ``window_days``, the subscribers behind both, and their share.

    Only recoveries whose whole window lies before ``as_of`` count, so recent months are not
    biased low; later changes alter nothing. Changes are taken once per subscriber, day and
    status. A recovery is a return to normal whose previous change was into arrears. After
    that reduction a subscriber has at most a few rows per day, however many were delivered.
    """
    changes = (_placed(clean_events).where(F.col("day") < F.lit(as_of))
               .select("phone_no", "day", "to_status", F.datediff("day", F.lit(dt.date(1970, 1, 1))).alias("number"))
               .distinct())
    ordered = Window.partitionBy("phone_no").orderBy("day", "to_status")
    soon = Window.partitionBy("phone_no").orderBy("number").rangeBetween(1, window_days)
    recoveries = (changes.withColumn("before", F.lag("to_status").over(ordered))
                  .withColumn("arrears_soon", F.count_if(F.col("to_status") == ARREARS_STATUS).over(soon))
                  .where((F.col("to_status") == NORMAL_STATUS) & (F.col("before") == ARREARS_STATUS)
                         & (F.date_add("day", window_days) < F.lit(as_of))))
    per_sub = recoveries.groupBy("phone_no", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("recoveries"), F.count_if(F.col("arrears_soon") > 0).alias("repeated"))
    brands = clean_subscribers.select("phone_no", F.col("sm_name").alias("brand"))
    counts = per_sub.join(brands, "phone_no", "left").groupBy("month", "brand").agg(
        F.sum("recoveries").alias("recoveries"), F.sum("repeated").alias("repeated"),
        F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("repeated") > 0).alias("repeat_subscribers"))
    return counts.withColumn("repeat_share", F.col("repeat_subscribers").cast("double") / F.col("subscribers"))
