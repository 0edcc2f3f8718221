"""Document quality by attention over passages, learned from document labels alone.

A document is a bag of passages of 100 words. Each passage is encoded from its pairs of
neighbouring bytes, which show letters, case and symbols in any language, and from how often a
word repeats the one before. A gated
attention layer weighs the passages, and the weighted sum of their codes is scored, so a few
telling passages can decide about a long text (attention-based multiple-instance learning).

The model is fitted on a bounded sample of labelled documents and applied to whole texts of any
length. A NULL, empty or blank text is one passage without content and scored like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

PASSAGE_WORDS = 100
#: Byte pairs are hashed to this many features; three more tell repetition and length.
PAIRS = 1021
CODE, GATE = 32, 16
#: Texts are encoded together up to this size; only a longer text makes a group of its own.
GROUP_BYTES = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Factors of a word's bytes in its hash, by place; they repeat in words of over 64 bytes.
PLACE = np.random.default_rng(0).integers(1, 1 << 40, 64)


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the place of each text's first passage."""
    # A blank after each text keeps words of neighbours apart.
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    begins = np.append(0, np.cumsum([len(t) + 1 for t in texts]))
    blank = SPACE[data]
    starts = ~blank & np.append(True, blank[:-1])
    words = np.append(0, np.cumsum(starts))
    sizes = np.maximum(1, -(-(words[begins[1:]] - words[begins[:-1]]) // PASSAGE_WORDS))
    firsts = np.append(0, np.cumsum(sizes))
    # Position, in all passages, of the one that each byte lies in; blanks follow the word before.
    in_text = np.maximum(words[1:] - np.repeat(words[begins[:-1]], np.diff(begins)) - 1, 0) // PASSAGE_WORDS
    passage = np.repeat(firsts[:-1], np.diff(begins)) + in_text
    pairs = (data[:-1].astype(np.int64) * 257 + data[1:]) * 40503 % 65521 % PAIRS
    inner = np.delete(np.arange(len(pairs)), begins[1:-1] - 1)
    counts = np.bincount(passage[inner] * PAIRS + pairs[inner], minlength=firsts[-1] * PAIRS).reshape(-1, PAIRS)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    shares = counts / total
    extra = [4 * np.sqrt((shares ** 2).sum(axis=1)), np.log(total[:, 0]) / 8, np.zeros(len(total))]
    if starts.any():
        at = np.flatnonzero(starts)
        place = np.arange(len(data)) - np.append(0, at)[words[1:]]
        hashes = np.add.reduceat(np.where(blank, 0, data * PLACE[place % 64]), at)
        again = np.append(False, hashes[1:] == hashes[:-1])
        first_words = words[begins[:-1]]
        again[first_words[first_words < len(at)]] = False
        extra[2] = 4 * np.bincount(passage[at], again, minlength=len(total)) / PASSAGE_WORDS
    return np.hstack([np.sqrt(shares), np.stack(extra, axis=1)]).astype(np.float32), firsts[:-1]


def _groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in turn, in groups small enough to be encoded at once."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sum_bags(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, firsts, axis=0)


@dataclass
class AttentionModel:
    """Weights of the encoder, the two gates, the attention and the final score."""

    encoder: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, seed: int) -> AttentionModel:
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        return cls(normal(PAIRS + 3, CODE) * 4, normal(CODE, GATE), normal(CODE, GATE), normal(GATE), normal(CODE),
                   np.zeros(1, np.float32))

    def forward(self, passages: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        codes = np.tanh(passages @ self.encoder)
        tanh, gate = np.tanh(codes @ self.tanh_gate), _sigmoid(codes @ self.sigmoid_gate)
        # The raw weights lie within the sum of the attention's absolute values, so exp is safe.
        weights = np.exp((tanh * gate) @ self.attention)
        bag = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(passages))))
        weights = weights / _sum_bags(weights, firsts)[bag]
        texts = _sum_bags(weights[:, None] * codes, firsts)
        return dict(codes=codes, tanh=tanh, gate=gate, weights=weights, bag=bag, texts=texts,
                    scores=texts @ self.output + self.bias)

    def gradients(self, passages: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss by weight."""
        f = self.forward(passages, firsts)
        wrong = (_sigmoid(f["scores"]) - labels) / len(labels)
        to_codes = (wrong[:, None] * self.output)[f["bag"]]
        gain = (f["codes"] * to_codes).sum(axis=1)
        to_weights = f["weights"] * (gain - _sum_bags(f["weights"] * gain, firsts)[f["bag"]])
        gated = to_weights[:, None] * self.attention
        to_tanh = gated * f["gate"] * (1 - f["tanh"] ** 2)
        to_gate = gated * f["tanh"] * f["gate"] * (1 - f["gate"])
        to_codes = f["weights"][:, None] * to_codes + to_tanh @ self.tanh_gate.T + to_gate @ self.sigmoid_gate.T
        return dict(encoder=passages.T @ (to_codes * (1 - f["codes"] ** 2)), tanh_gate=f["codes"].T @ to_tanh,
                    sigmoid_gate=f["codes"].T @ to_gate, attention=(f["tanh"] * f["gate"]).T @ to_weights,
                    output=f["texts"].T @ wrong, bias=wrong.sum(keepdims=True))

    def probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        found = [self.forward(*encode_passages(group))["scores"] for group in _groups(texts)]
        return _sigmoid(np.concatenate(found)) if found else np.empty(0)


def train(texts: list[bytes], labels: list[int], epochs: int = 20, batch: int = 64, rate: float = 0.003,
          decay: float = 1e-3, seed: int = 1) -> AttentionModel:
    """Fit a model to labelled texts by Adam with weight decay; the same input gives the same model.

    Without texts, or with labels of one kind only, the score is the smoothed share of label 1.
    """
    model = AttentionModel.initial(seed)
    share = (sum(labels) + 1) / (len(labels) + 2)
    model.bias[:] = np.log(share / (1 - share))
    if len(set(labels)) < 2:
        model.output[:] = 0
        return model
    encoded, sizes = [], []
    for group in _groups(texts):
        found, firsts = encode_passages(group)
        encoded.append(found.astype(np.float16))
        sizes.append(np.diff(np.append(firsts, len(found))))
    passages, sizes = np.concatenate(encoded), np.concatenate(sizes)
    del encoded
    ends, known = np.cumsum(sizes), np.array(labels, np.float32)
    mean, spread = {}, {}
    draw, step = np.random.default_rng(seed), 0
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for i in range(0, len(order), batch):
            picked = order[i:i + batch]
            rows = np.concatenate([np.arange(ends[j] - sizes[j], ends[j]) for j in picked])
            firsts = np.append(0, np.cumsum(sizes[picked][:-1]))
            found = model.gradients(passages[rows].astype(np.float32), firsts, known[picked])
            step += 1
            speed = rate * (1 - epoch / epochs)
            for name, gradient in found.items():
                mean[name] = 0.9 * mean.get(name, 0) + 0.1 * gradient
                spread[name] = 0.999 * spread.get(name, 0) + 0.001 * gradient ** 2
                change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(spread[name] / (1 - 0.999 ** step)) + 1e-8)
                weight = getattr(model, name)
                weight -= speed * (change + decay * weight)
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", max_texts: int = 4_000) -> AttentionModel:
    """Fit on the labelled documents with the smallest id hashes, ``max_texts`` at most.

    Labels other than 0 and 1, and ids without a document, are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("text_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("content"))
    same = F.col("text_id") == F.col("labelled_id")
    order = F.xxhash64("labelled_id"), "labelled_id", "label"
    # Ids are picked first, so only the texts that count are moved.
    few = known.join(texts.select("text_id"), same, "left_semi").orderBy(*order).limit(max_texts)
    picked = (texts.join(F.broadcast(few), same).orderBy(*order, "content").limit(max_texts)
              .select("content", "label").toArrow())
    return train(picked["content"].to_pylist(), picked["label"].to_pylist())


def score(model: AttentionModel, text: Column) -> Column:
    """Probability of label 1 for each text, never NULL."""

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(value.as_py() or b"" for value in texts), pa.float64())

    return scored(text.cast("binary"))
