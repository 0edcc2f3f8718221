"""Periodic runs against a direct comparison of all words, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_analytics.llm import periodic_runs as runs


def direct(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by scanning each period on its own."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - i >= max(12, 2 * p):
                found.setdefault((i, end + p), p)
            i = max(end, i + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    texts = []
    for _ in range(count):
        size, kinds = draw.choice([0, 5, 12, 40, 300]), draw.choice([1, 2, 3, 40, 1000])
        words = [f"w{draw.randrange(kinds)}" for _ in range(size)]
        if size and draw.random() < 0.5:
            begin, period = draw.randrange(size), draw.randint(1, max(1, size // 3))
            words = [words[i] if i < begin else words[begin + (i - begin) % period] for i in range(size)]
        texts.append(" \n".join(words))
    return texts


def test_runs_equal_a_direct_search(spark):
    texts = made_up_texts(1, 300) + ["long " * 50_000, " \t\n", "é ß " * 20]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(-1, None)], "id bigint, text string")
    found = {r["id"]: r["found"] for r in rows.select("id", runs.periodic_runs("text").alias("found")).collect()}
    assert tuple(found[-1]) == (0, [], "")
    for i, text in enumerate(texts):
        words = text.encode().split()
        expected = [(0, 50_000, 1)] if text.startswith("long") else direct(words)
        assert [tuple(r) for r in found[i]["runs"]] == expected and found[i]["n_words"] == len(words)
        gone = {j for start, length, period in expected for j in range(start + period, start + length)}
        assert found[i]["collapsed"] == b" ".join(w for j, w in enumerate(words) if j not in gone).decode()


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "id bigint, text string")
    assert none.select(runs.periodic_runs("text").alias("found")).where(F.col("found").isNull()).count() == 0


@pytest.mark.parametrize("kinds", [1, 2, 50])
def test_common_extensions_equal_a_direct_count(kinds):
    draw = np.random.default_rng(kinds)
    symbols = draw.integers(0, kinds, 400)
    symbols[200:380] = symbols[20:200]
    a, b = draw.integers(0, 400, (2, 2000))
    a, b = a[a != b], b[a != b]
    for i, j, length in zip(a, b, runs.CommonExtension(symbols).lengths(a, b)):
        same = symbols[i:i + 400 - max(i, j)] == symbols[j:j + 400 - max(i, j)]
        assert length == (len(same) if same.all() else same.argmin())


def test_the_cover_reaches_every_distance():
    assert {(a - b) % runs.CYCLE for a in runs.COVER for b in runs.COVER} == set(range(runs.CYCLE))
