"""Text quality rules: whole-text statistics and a learned, readable decision list.

``with_text_statistics`` measures each text once. ``learn_decision_list`` runs sequential
covering over labelled statistics: it grows a conjunction of thresholds on two thirds of the
rows, prunes it on the rest, keeps it if it is precise there, removes the rows it covers and
starts again. ``DecisionList.keep`` turns the ordered rules into one Spark conditional
expression, so applying them costs no Python.

A NULL or blank text has no words, all its statistics are 0, and it fails the base rule on
length. Repeated rows stay repeated. Without labelled low-quality rows the list is empty and
keeps everything the base rule keeps.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from subscriber_analytics.llm.columns import unused

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_marks")
STATISTICS = StructType([StructField(name, LongType()) for name in COUNTS])

#: Ratios that the rules put thresholds on: name, numerator, denominator.
RATIOS = (
    ("symbols_per_word", "n_symbols", "n_words"),
    ("chars_per_word", "word_chars", "n_words"),
    ("repeated_word_share", "n_repeat_words", "n_words"),
    ("duplicate_line_share", "n_dup_lines", "n_lines"),
    ("upper_case_share", "n_upper", "word_chars"),
    ("marks_per_word", "n_marks", "n_words"),
    ("words", "n_words", None),
)

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
NOT_MARKS = bytes(set(range(256)) - set(MARKS))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
#: Upper-case letters, and those of alphabets beyond Latin-1, which may have either case or none.
MAYBE_UPPER = re.compile(r"[^\W\d_a-zß-öø-ÿ]")


def repeated_words(words: list[bytes], n: int = 5) -> int:
    """Words inside ``n``-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(*(words[i:] for i in range(n))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + n - max(start, covered)
            covered = start + n
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    packed = b"".join(words)
    upper = sum(map(str.isupper, MAYBE_UPPER.findall(text))) if words else 0
    return (len(words), len(packed.translate(None, CONTINUATION_BYTES)),
            len(raw.translate(None, NOT_SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), upper, len(raw.translate(None, NOT_MARKS)))


@F.arrow_udf(STATISTICS)
def _statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([text_counts(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], list(COUNTS))


def with_text_statistics(docs: DataFrame, into: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into`` holding the counts of each whole text."""
    return docs.withColumn(into, _statistics(F.col(text_col)))


def ratio(stats: str, numerator: str, denominator: str | None) -> Column:
    """One rule feature from the counts struct ``stats``; 0 where the denominator is 0."""
    top = F.col(f"{stats}.{numerator}").cast("double")
    if denominator is None:
        return top
    return F.coalesce(F.try_divide(top, F.col(f"{stats}.{denominator}").cast("double")), F.lit(0.0))


def base_failed(stats: str, min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    words = F.col(f"{stats}.n_words")
    return (words < min_words) | (100 * F.col(f"{stats}.n_repeat_words") > max_repeat_percent * words)


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or, with ``above`` false, ``feature <= threshold``."""

    feature: int
    above: bool
    threshold: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        above = rows[:, self.feature] > self.threshold
        return above if self.above else ~above


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejecting rules, each a conjunction; a text that matches none is kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def first_match(self, stats: str) -> Column:
        """The 1-based number of the first rule that rejects a row, 0 for none."""
        verdict = None
        for number, rule in enumerate(self.rules, 1):
            holds = F.lit(True)
            for c in rule:
                value = ratio(stats, *RATIOS[c.feature][1:])
                holds = holds & (value > c.threshold if c.above else value <= c.threshold)
            verdict = (F.when(holds, number) if verdict is None else verdict.when(holds, number))
        return F.lit(0) if verdict is None else verdict.otherwise(0)

    def keep(self, stats: str) -> Column:
        return self.first_match(stats) == 0

    def describe(self) -> list[str]:
        return [" and ".join(f"{RATIOS[c.feature][0]} {'>' if c.above else '<='} {c.threshold:.4g}"
                             for c in rule) for rule in self.rules]


def _all_hold(rule: list[Condition], rows: np.ndarray) -> np.ndarray:
    held = np.ones(len(rows), bool)
    for c in rule:
        held &= c.holds(rows)
    return held


def _grow(rows: np.ndarray, bad: np.ndarray, max_conditions: int) -> list[Condition]:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    held = np.ones(len(rows), bool)
    while len(rule) < max_conditions and (~bad[held]).any():
        inside, is_bad = rows[held], bad[held]
        p, n = is_bad.sum(), (~is_bad).sum()
        best, best_gain = None, 1e-9
        for feature in range(rows.shape[1]):
            values = np.unique(np.quantile(inside[:, feature], np.linspace(0, 1, 65)))
            for threshold in (values[:-1] + values[1:]) / 2:
                above = inside[:, feature] > threshold
                for side, cover in ((True, above), (False, ~above)):
                    p1, n1 = (cover & is_bad).sum(), (cover & ~is_bad).sum()
                    if p1 == 0:
                        continue
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                    if gain > best_gain:
                        best, best_gain = Condition(feature, side, float(threshold)), gain
        if best is None:
            break
        rule.append(best)
        held = _all_hold(rule, rows)
    return rule


def learn_decision_list(rows: np.ndarray, bad: np.ndarray, min_precision: float = 0.9,
                        min_covered: int = 5, max_conditions: int = 4, max_rules: int = 12,
                        seed: int = 7) -> DecisionList:
    """Sequential covering of the ``bad`` rows (features in the order of ``RATIOS``).

    A rule is pruned to the prefix with the best balance on the held-back third and accepted
    only if at least ``min_precision`` of the held-back rows it covers are bad.
    """
    order = np.random.default_rng(seed).permutation(len(rows))
    rows, bad = rows[order], bad[order].astype(bool)
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules and bad.sum() >= min_covered:
        cut = len(rows) * 2 // 3
        rule = _grow(rows[:cut], bad[:cut], max_conditions)
        best, best_worth = None, -np.inf
        for size in range(1, len(rule) + 1):
            held = _all_hold(rule[:size], rows[cut:])
            p, n = (held & bad[cut:]).sum(), (held & ~bad[cut:]).sum()
            worth = (p - n) / max(p + n, 1)
            if p >= min_covered / 2 and worth > best_worth and p / (p + n) >= min_precision:
                best, best_worth = rule[:size], worth
        if best is None:
            break
        held = _all_hold(best, rows)
        rules.append(tuple(best))
        rows, bad = rows[~held], bad[~held]
    return DecisionList(tuple(rules))


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = 20_000) -> DecisionList:
    """Learn the list from texts labelled 0 (reject) or 1, at most ``max_labelled`` of them.

    The bound keeps the fit on the driver small at any corpus size; the sample is the labelled
    ids with the smallest hashes. Texts that fail the base rule need no rule and are left out.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    known = (known.where(F.col("_label").isin(0, 1) & F.col("_id").isNotNull())
             .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_labelled))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(known), F.col("id") == F.col("_id")))
    # The base rule is applied after collecting: as a Spark filter it would be moved below the
    # join and measure every text.
    rows = (with_text_statistics(texts, "stats")
            .select(*[ratio("stats", *r[1:]).alias(r[0]) for r in RATIOS], "_label",
                    base_failed("stats").alias("_failed"), F.xxhash64("id").alias("_order"))
            .orderBy("_order", "_label").limit(max_labelled).toPandas())
    rows = rows[~rows["_failed"]]
    return learn_decision_list(rows[[r[0] for r in RATIOS]].to_numpy(float), (rows["_label"] == 0).to_numpy())


def judged(docs: DataFrame, rules: DecisionList, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids, counts and verdicts of all ``docs``: ``base_failed``, ``rule`` (the number of the
    rejecting rule, 0 for none) and ``kept``."""
    measured = with_text_statistics(docs.select(id_col, text_col), "stats", text_col)
    out = measured.select(id_col, "stats.*", base_failed("stats").alias("base_failed"),
                          rules.first_match("stats").alias("rule"))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def keep_good(docs: DataFrame, rules: DecisionList, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base rule and the list, columns unchanged."""
    stats = unused(docs, "stats")
    return (with_text_statistics(docs, stats, text_col)
            .where(~base_failed(stats) & rules.keep(stats)).drop(stats))
