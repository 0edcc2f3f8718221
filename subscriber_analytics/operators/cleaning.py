"""Cleaning jobs for the five raw tables and their audit.

Filters run before ranking or deduplication, so the winner of a subscriber is its latest
*valid* version. Negated tests are written so that a NULL in the tested column drops the row,
as SQL three-valued logic does. Deduplication compares every column (``distinct``), so equal
charges in different months stay separate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions.parsing import parse_number, seconds_field
from subscriber_analytics.functions.expressions import removed_percent
from subscriber_analytics.rules import CleaningRules

RULES = CleaningRules()


def not_special_account(rules: CleaningRules = RULES) -> Column:
    """True for ordinary accounts; NULL (so dropped by ``filter``) if either owner field is NULL."""
    return (~F.col("owner_name").rlike(rules.special_grade_pattern)) & (
        ~F.col("owner_code").isin(list(rules.special_owner_codes)))


def kept_brand(rules: CleaningRules = RULES) -> Column:
    return F.col("sm_name").isin(list(rules.kept_brands))


def kept_status(rules: CleaningRules = RULES) -> Column:
    return F.col("run_name").isin(list(rules.kept_statuses))


def plausible_duration(rules: CleaningRules = RULES) -> Column:
    """Parsed duration within the plausible range; NULL when it does not parse."""
    return parse_number("duration").between(rules.min_duration_ms, rules.max_duration_ms)


def not_whole_minute_live(rules: CleaningRules = RULES) -> Column:
    """NOT (live TV and start and end both on a whole minute), in three-valued logic.

    The row survives only if at least one part is definitely false; a NULL part with the
    others true leaves the predicate NULL, which drops the row.
    """
    return ~((F.col("res_type") == F.lit(rules.live_res_type))
             & (seconds_field("origin_time") == F.lit("00"))
             & (seconds_field("end_time") == F.lit("00")))


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``key`` under ``order``; all NULL keys form one group.

    ``row_number() == 1`` lets Spark insert a partial top-1 (WindowGroupLimit) before the
    shuffle, so a key with many rows sends one row per map task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def clean_subscribers(raw: DataFrame, rules: CleaningRules = RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Latest valid version of each subscriber (and value of the columns ``by``).

    Valid: an ordinary account, a kept brand and a kept status. Latest: greatest ``run_time``
    compared as text, NULL last; equal times go to the greater ``record_id``.
    """
    valid = raw.filter(not_special_account(rules) & kept_brand(rules) & kept_status(rules))
    return latest_per_key(valid, [*by, "phone_no"],
                          [F.col("run_time").desc_nulls_last(), F.col("record_id").desc_nulls_last()])


def clean_status_changes(raw: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Status changes with a kept status, one copy of each repeated delivery."""
    return raw.filter(kept_status(rules)).distinct()


def clean_bill_lines(raw: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Bill lines of ordinary accounts and kept brands, one copy of each repeated line."""
    return raw.filter(not_special_account(rules) & kept_brand(rules)).distinct()


def clean_product_orders(raw: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Orders of ordinary accounts, kept brands and kept statuses, one copy of each repeat."""
    return raw.filter(not_special_account(rules) & kept_brand(rules) & kept_status(rules)).distinct()


def view_row_filter(rules: CleaningRules = RULES) -> Column:
    """Row-level part of viewing cleaning (everything except the known-subscriber test)."""
    return (not_special_account(rules) & kept_brand(rules) & plausible_duration(rules)
            & not_whole_minute_live(rules))


def clean_view_records(raw: DataFrame, subscribers: DataFrame,
                       rules: CleaningRules = RULES) -> DataFrame:
    """Plausible viewing records of clean subscribers; repeated records are kept.

    ``subscribers`` is the clean subscriber table. The known-subscriber test is a left semi
    join on ``phone_no``, planned after the row filters so that only surviving rows shuffle;
    adaptive execution broadcasts the key side when its measured size allows and splits the
    hot demo-account partition otherwise.
    """
    keys = subscribers.select("phone_no").where(F.col("phone_no").isNotNull())
    return raw.filter(view_row_filter(rules)).join(keys, "phone_no", "left_semi")


def view_totals(views: DataFrame, *by: Column) -> DataFrame:
    """Sessions (``views``) and ``duration_ms`` per ``phone_no`` and the named columns ``by``."""
    return views.groupBy("phone_no", *by).agg(
        F.count(F.lit(1)).alias("views"), F.sum(parse_number("duration")).alias("duration_ms"))


def of_subscribers(totals: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Rows of ``totals`` whose ``phone_no`` is that of one of the ``subscribers``.

    An inner join with distinct numbers, because Spark moves a semi join below the aggregate that
    made the totals, and an account's records would meet in one task before they are totalled.
    """
    return totals.join(subscribers.select("phone_no").where(F.col("phone_no").isNotNull()).distinct(), "phone_no")


def clean_view_totals(raw: DataFrame, subscribers: DataFrame, *by: Column,
                      rules: CleaningRules = RULES) -> DataFrame:
    """:func:`view_totals` of the clean viewing records, straight from the raw ones.

    Totals are taken before the known-subscriber join. An account with a large share of all
    records then sends one row per task and group, where joining records first would bring
    them all into one task.
    """
    return of_subscribers(view_totals(raw.filter(view_row_filter(rules)), *by), subscribers)


AUDIT_NAMES = (
    ("usermsg", "subscriber_versions"),
    ("userevent", "status_changes"),
    ("billevents", "bill_lines"),
    ("order_index", "product_orders"),
    ("media_index", "view_records"),
)


def cleaning_audit(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Raw and clean row counts and removed share, one row per table.

    ``pairs`` maps an audit name to ``(raw, clean)``. Each side is counted once by a global
    aggregate (partial counts per task, one final row), and the five one-row results are
    stacked by name.
    """
    parts = []
    for name, (raw, clean) in pairs.items():
        parts.append(raw.agg(F.count(F.lit(1)).alias("raw_rows"))
                     .select(F.lit(name).alias("table_name"), "raw_rows",
                             F.lit(0).cast("bigint").alias("clean_rows")))
        parts.append(clean.agg(F.count(F.lit(1)).alias("clean_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.lit(0).cast("bigint").alias("raw_rows"), "clean_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.groupBy("table_name").agg(F.sum("raw_rows").cast("bigint").alias("raw_rows"),
                                        F.sum("clean_rows").cast("bigint").alias("clean_rows"))
    return out.withColumn("removed_pct", removed_percent(F.col("raw_rows"), F.col("clean_rows")))


def cleaning_rule_counts(raw: dict[str, DataFrame], clean_subscriber_keys: DataFrame,
                         rules: CleaningRules = RULES) -> DataFrame:
    """Raw rows each cleaning rule rejects on its own, per raw table and rule.

    Each table is scanned once: every rule becomes a ``count_if`` in one aggregate, and the
    wide result is unpivoted. The known-subscriber rule for viewing is a left outer join
    flag against the distinct clean keys.
    """
    def rejected(pred: Column) -> Column:
        # A row is rejected when the keep-predicate is not definitely true.
        return F.count_if(~F.coalesce(pred, F.lit(False)))

    per_table: dict[str, list[tuple[str, Column]]] = {
        "subscriber_versions": [("special_account", not_special_account(rules)),
                                ("brand", kept_brand(rules)), ("status", kept_status(rules))],
        "status_changes": [("status", kept_status(rules))],
        "bill_lines": [("special_account", not_special_account(rules)), ("brand", kept_brand(rules))],
        "product_orders": [("special_account", not_special_account(rules)),
                           ("brand", kept_brand(rules)), ("status", kept_status(rules))],
        "view_records": [("special_account", not_special_account(rules)),
                         ("brand", kept_brand(rules)), ("duration", plausible_duration(rules)),
                         ("whole_minute", not_whole_minute_live(rules)),
                         ("unknown_subscriber", F.col("_known"))],
    }
    keys = (clean_subscriber_keys.select("phone_no").where(F.col("phone_no").isNotNull())
            .distinct().withColumn("_known", F.lit(True)))
    frames = []
    for table, tests in per_table.items():
        df = raw[table]
        if table == "view_records":
            # Pre-aggregate per subscriber (map-side combine collapses the hot demo account),
            # then join the per-subscriber counts, not the raw rows, to the clean keys.
            row_tests = [(rule, pred) for rule, pred in tests if rule != "unknown_subscriber"]
            per_phone = df.groupBy("phone_no").agg(
                F.count(F.lit(1)).alias("_rows"),
                *[rejected(pred).alias(rule) for rule, pred in row_tests])
            wide = per_phone.join(keys, "phone_no", "left").agg(
                *[F.sum(rule).alias(rule) for rule, _ in row_tests],
                F.sum(F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(0))
                .alias("unknown_subscriber"))
        else:
            wide = df.agg(*[rejected(pred).alias(rule) for rule, pred in tests])
        stack = ", ".join(f"'{rule}', bigint(coalesce(`{rule}`, 0))" for rule, _ in tests)
        frames.append(wide.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(tests)}, {stack}) AS (rule, rejected_rows)"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
