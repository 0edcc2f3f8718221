"""Attention over passages: gradients, a planted passage, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_analytics.llm import jobs
from subscriber_analytics.llm import passage_attention as attention


def test_gradients_equal_finite_differences():
    texts = [b"one two three " * 40, b"", b"FOUR five " * 90, b"\xc3\xa9 six"]
    passages, firsts = attention.encode_passages(texts)
    passages, labels = passages.astype(float), np.array([1.0, 0.0, 0.0, 1.0])
    model = attention.AttentionModel.initial(3)
    for name, value in vars(model).items():
        setattr(model, name, value.astype(float))

    def loss() -> float:
        chances = attention._sigmoid(model.forward(passages, firsts)["scores"])
        return -np.mean(labels * np.log(chances) + (1 - labels) * np.log(1 - chances))

    busy = int(passages.sum(axis=0).argmax())
    for name, gradient in model.gradients(passages, firsts, labels).items():
        weight = getattr(model, name)
        at = (busy, 1) if name == "encoder" else (0,) * weight.ndim
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        assert gradient[at] == pytest.approx((above - loss()) / 2e-5, abs=1e-7)
        weight[at] += 1e-5


def test_passages_do_not_depend_on_their_neighbours():
    texts = [b"a b c", b"", b"  ", b"word " * 250, b"x" * 500, b"last"]
    together, firsts = attention.encode_passages(texts)
    assert np.diff(np.append(firsts, len(together))).tolist() == [1, 1, 1, 3, 1, 1]
    for text, first in zip(texts, firsts):
        alone = attention.encode_passages([text])[0]
        assert together[first:first + len(alone)] == pytest.approx(alone, abs=1e-6)


def test_attention_finds_the_telling_passage():
    # Texts made up for the test: one passage of symbols spoils a long text.
    draw = random.Random(2)
    prose = lambda words: " ".join("".join(draw.choices("aeinorst", k=5)) for _ in range(words))
    labels = [draw.randint(0, 1) for _ in range(400)]
    texts = [f"{prose(300)} {prose(100) if good else '%%% &&& ' * 50} {prose(300)}".encode() for good in labels]
    model = attention.train(texts[:300], labels[:300])
    assert np.mean((model.probabilities(texts[300:]) >= 0.5) == labels[300:]) >= 0.95
    spoiled = texts[labels.index(0)]
    weights = model.forward(*attention.encode_passages([spoiled]))["weights"]
    assert weights.argmax() in (3, 4) and weights.max() > 1 / len(weights)


def test_held_out_labels_are_predicted(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = jobs.read_table(spark, folder, "labels").select("doc_id", "quality")
    rows = jobs.passage_quality(spark, folder).where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    right = {r["quality"]: r["right"] for r in rows}
    assert right[1] >= 0.99 and right[0] >= 0.95


def test_odd_rows_are_scored(spark):
    texts = [None, "", " \n ", "short", "long " * 300_000, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumns(
        {"content": F.lit("x"), "label": F.lit(1), "labelled_id": F.lit(1), "text_id": F.lit(2)})
    labels = spark.createDataFrame([(3, 1), (4, 0), (99, 1), (0, None)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0)):
        model = attention.fit(docs, known)
        scores = [r[0] for r in docs.orderBy("doc_id").select(attention.score(model, F.col("text"))).collect()]
        assert all(0 <= s <= 1 for s in scores) and len(scores) == 6
        assert scores[0] == pytest.approx(scores[1]) and scores[3] == pytest.approx(scores[5])
    assert docs.limit(0).select(attention.score(model, F.col("text"))).count() == 0
