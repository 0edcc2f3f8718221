"""Toxicity scores from a gapped-subsequence string kernel with Nyström landmarks.

Two words are similar if they share subsequences of characters; gaps are allowed and each
skipped character counts less. So ``id-iot`` and ``idiiot`` stay close to ``idiot``. A sentence is
as close to a landmark as its closest word, which gives every sentence a short feature vector
(the Nyström map). A linear support vector machine is trained on sentences. Labels belong to
whole texts: every sentence of a clean text is clean, while those of a toxic text count as toxic
if the machine trained so far says so, and at least the worst one does. A text is judged by the
margins of its few most toxic sentences, which a logistic curve fitted on texts turns into a
probability.

Every word of a text counts, whatever its length; a NULL or blank text gets the probability of
a text without toxic sentences. Texts alone decide the score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType, StructField, StructType
from subscriber_analytics.llm.columns import unused

#: Characters of a subsequence, weight per character it spans, and characters per piece of a
#: long word (pieces overlap by half).
SUBSEQUENCE, DECAY, PIECE = 3, 0.5, 24
#: Power of the normalised kernel: half-alike words count little beside equal ones.
POWER = 3
#: Spaced-out letters ("a b c") are read as one word from this many on.
SPACED = 4
#: Words after which a sentence without a full stop is cut.
SENTENCE = 40
#: Statistic from which a word's share of toxic texts is no chance among many thousand words,
#: and how many times as common it must be there.
MIN_EVIDENCE, MIN_LIFT = 35.0, 10.0
#: Lengths of word beginnings that are judged too, for insults with many endings.
STEMS = (4, 5, 6)
#: Sentences of a text that count for its score, and the largest margin that any of them has.
WORST, LIMIT = 5, 2.0
EDGE = ".,;:!?\"'()[]{}<>|*#%&$+=~^`/\\"
CLOSING = "\"')]}"


def _codes(words: list[str], pad: int) -> np.ndarray:
    """Character codes with a mark at each end, so that beginnings and endings count too.

    A word that ends in ``*`` is a mere beginning and has no mark at its end.
    """
    words = [f"\x02{word[:-1]}" if word[-1:] == "*" else f"\x02{word}\x03" for word in words]
    width = max(map(len, words), default=0)
    out = np.full((len(words), max(width, 1)), pad, np.int32)
    for row, word in zip(out, words):
        row[:len(word)] = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.int32)
    return out


def subsequence_kernel(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Kernel of words (rows of character codes, padded with -1) with ``others`` (padded with -2).

    Both sides broadcast: (n, 1, length) against (m, length) gives all pairs, equal shapes
    give one value per row.
    """
    shape = np.broadcast_shapes(words.shape[:-1], others.shape[:-1])
    width = others.shape[-1]
    # open_[q][j]: subsequences of q characters, weighted up to the current ends of both words.
    open_ = [[np.ones(shape, np.float32)] * (width + 1)] + [
        [np.zeros(shape, np.float32) for _ in range(width + 1)] for _ in range(SUBSEQUENCE - 1)]
    total = np.zeros(shape, np.float32)
    for i in range(words.shape[-1]):
        same = [(words[..., i] == others[..., j]).astype(np.float32) * np.float32(DECAY ** 2)
                for j in range(width)]
        for j in range(width):
            total += same[j] * open_[SUBSEQUENCE - 1][j]
        for q in range(SUBSEQUENCE - 1, 0, -1):
            ending = np.zeros(shape, np.float32)
            for j in range(width):
                ending = ending * np.float32(DECAY) + same[j] * open_[q - 1][j]
                open_[q][j + 1] = open_[q][j + 1] * np.float32(DECAY) + ending
    return total


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel of every word with every landmark: 1 for equal words."""
    out = np.zeros((len(words), len(landmarks)), np.float32)
    order = np.argsort([len(w) for w in words], kind="stable")
    marks = np.argsort([len(m) for m in landmarks], kind="stable")
    # Words and landmarks of like length go together, which keeps the padding short.
    groups = []
    for chosen in np.array_split(marks, max(1, -(-len(marks) // 8))):
        theirs = [landmarks[i] for i in chosen]
        groups.append((chosen, _codes(theirs, -2), subsequence_kernel(_codes(theirs, -1), _codes(theirs, -2))))
    for first in range(0, len(words), 2048):
        rows = order[first:first + 2048]
        some = [words[i] for i in rows]
        ours = _codes(some, -1)
        norm = subsequence_kernel(ours, _codes(some, -2))
        for chosen, theirs, their_norm in groups:
            shared = subsequence_kernel(ours[:, None, :], theirs)
            out[np.ix_(rows, chosen)] = shared / np.sqrt(np.maximum(np.outer(norm, their_norm), 1e-12))
    return out


def train_svm(rows: np.ndarray, toxic: np.ndarray, cost: float = 10.0, steps: int = 30) -> np.ndarray:
    """Weights (the last is the intercept) of a squared-hinge linear SVM whose classes weigh the same."""
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float64)
    sign = np.where(toxic, 1.0, -1.0)
    share = cost * len(rows) / 2 / np.where(toxic, max(toxic.sum(), 1), max((~toxic).sum(), 1))
    penalty = np.eye(rows.shape[1])
    penalty[-1, -1] = 1e-6
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):  # Newton steps: least squares over the rows inside the margin
        inside = sign * (rows @ weights) < 1
        scaled = rows[inside] * share[inside, None]
        new = np.linalg.solve(penalty + scaled.T @ rows[inside], scaled.T @ sign[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


@dataclass
class ToxicSentences:
    """The fitted model: landmarks, their weights and the curve from margins to probability."""

    landmarks: list[str]
    weights: np.ndarray
    slopes: tuple[float, ...] = (1.0,) + (0.0,) * (WORST - 1)
    offset: float = 0.0


def tokens_of(text: str | None) -> list[str]:
    """Lower-case words of a text with their punctuation, spaced-out letters joined."""
    tokens = (text or "").lower().split()
    if sum(map((1).__eq__, map(len, tokens))) < SPACED:
        return tokens
    out, run = [], []
    for token in [*tokens, ""]:
        if len(token) == 1:
            run.append(token)
            continue
        out += ["".join(run)] if len(run) >= SPACED else run
        run = []
        out.append(token)
    return out[:-1]


class SentenceMap:
    """Turns texts into sentence features; remembers the words that this Python worker has seen."""

    def __init__(self, landmarks: list[str], most: int = 400_000):
        self.landmarks, self.most = landmarks, most
        self.forget()

    def forget(self) -> None:
        # Row 0 belongs to tokens without a word. A code is twice the row, plus one at a sentence's end.
        self.rows: dict[str, int] = {"": 0}
        self.codes: dict[str, int] = {}
        self.near = np.zeros((1024, len(self.landmarks)), np.float32)

    def learn(self, tokens: set[str]) -> None:
        """Compute what is missing to map these tokens."""
        if len(self.codes) > self.most:
            self.forget()
        new = [t for t in tokens if t not in self.codes]
        stripped = [t.strip(EDGE) for t in new]
        words = [w for w in dict.fromkeys(stripped) if w not in self.rows]
        first = len(self.rows)
        self.rows.update(zip(words, range(first, first + len(words))))
        if len(self.rows) > len(self.near):
            self.near = np.concatenate([self.near, np.zeros((len(self.rows), len(self.landmarks)), np.float32)])
        if words:
            self.near[first:first + len(words)] = word_features(words, self.landmarks)
        self.codes.update((t, 2 * self.rows[w] + t.rstrip(CLOSING).endswith((".", "!", "?")))
                          for t, w in zip(new, stripped))

    def sentences(self, tokens: list[str]) -> np.ndarray:
        """One row per sentence: how close its closest word comes to each landmark."""
        if not tokens:
            return np.zeros((0, len(self.landmarks)), np.float32)
        codes = np.fromiter(map(self.codes.__getitem__, tokens), np.int64, len(tokens))
        place = np.arange(len(codes))
        begins = np.append(True, codes[:-1] % 2 == 1)
        since = place - np.maximum.accumulate(np.where(begins, place, 0))
        return np.maximum.reduceat(self.near[codes // 2], np.flatnonzero(since % SENTENCE == 0), axis=0)

    def of_texts(self, texts: pa.Array):
        """Sentence features of each text in turn; few texts' words are held at a time."""
        for first in range(0, len(texts), 256):
            some = [tokens_of(t.as_py()) for t in texts[first:first + 256]]
            self.learn(set().union(*some))
            yield from map(self.sentences, some)


def word_features(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Powered similarity of each word to each landmark; a long word counts by its closest piece."""
    step = PIECE // 2
    pieces, firsts = [], []
    for word in words:
        firsts.append(len(pieces))
        pieces += [word[c:c + PIECE] for c in (range(0, len(word) - step, step) if len(word) > PIECE else (0,))]
    return np.maximum.reduceat(similarities(pieces, landmarks) ** POWER, firsts, axis=0)


def text_margins(model: ToxicSentences):
    """Column function: the margins of each text's most toxic sentences, highest first."""
    mapped = SentenceMap(model.landmarks)

    @F.arrow_udf(ArrayType(DoubleType()))
    def margins(texts: pa.Array) -> pa.Array:
        out = np.full((len(texts), WORST), -LIMIT)
        for row, features in zip(out, mapped.of_texts(texts)):
            worst = np.sort(features @ model.weights[:-1] + model.weights[-1])[::-1][:WORST]
            row[:len(worst)] = np.clip(worst, -LIMIT, LIMIT)
        return pa.array(list(out), pa.list_(pa.float64()))

    return margins


def sentence_features(landmarks: list[str]):
    """Column function: the features of every sentence of each text, each as 32-bit floats in bytes."""
    mapped = SentenceMap(landmarks)

    @F.arrow_udf(ArrayType(BinaryType()))
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([[row.tobytes() for row in f] for f in mapped.of_texts(texts)], pa.list_(pa.binary()))

    return features


def words_in_context(text: str | None) -> set[tuple[str, str]]:
    """Distinct (word, next word) of a text."""
    words = [w.strip(EDGE) for w in (text or "").lower().split()]
    return set(zip(words, [*words[1:], ""])) - {("", "")}


PAIR = StructType([StructField("word", StringType()), StructField("after", StringType())])


@F.arrow_udf(ArrayType(PAIR))
def contexts(texts: pa.Array) -> pa.Array:
    """Column function: :func:`words_in_context` of each text."""
    return pa.array([[{"word": a, "after": b} for a, b in sorted(words_in_context(t.as_py()))] for t in texts],
                    pa.list_(pa.struct([("word", pa.string()), ("after", pa.string())])))


def choose_landmarks(words: list[str], most: int) -> list[str]:
    """Words far from each other: each next one is the least similar to those chosen so far."""
    chosen: list[str] = []
    nearest = np.zeros(len(words), np.float32)
    while len(chosen) < min(most, len(words)) and (nearest < 0.999).any():
        chosen.append(words[int(nearest.argmin())])
        nearest = np.maximum(nearest, similarities(words, chosen[-1:])[:, 0])
    return chosen


def fit_sentences(landmarks: list[str], features: np.ndarray, texts: np.ndarray, toxic: np.ndarray,
                  rounds: int = 10) -> ToxicSentences:
    """Train on sentence ``features`` with the text that each belongs to and that text's label.

    Sentences of toxic texts are toxic at first if a word comes close to a landmark, and in each
    further round if their margin is positive; the worst one of each text always is.
    """
    if not landmarks or toxic.all() or not toxic.any():
        return ToxicSentences(landmarks, np.append(np.zeros(len(landmarks)), -1.0))
    # Nystroem: the inverse root of the landmarks' own kernel turns similarities into features.
    values, vectors = np.linalg.eigh(word_features(landmarks, landmarks).astype(np.float64))
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    clean, suspects = features[~toxic] @ root, features[toxic]
    owners = texts[toxic]
    margins, bad = suspects.max(axis=1) - 0.5, None
    for _ in range(rounds):
        order = np.lexsort((-margins, owners))
        now = margins > 0
        now[order[np.append(True, owners[order][1:] != owners[order][:-1])]] = True
        if bad is not None and np.array_equal(now, bad):
            break
        bad = now
        weights = train_svm(np.concatenate([suspects[bad] @ root, clean]),
                            np.arange(bad.sum() + len(clean)) < bad.sum())
        weights = np.append(root @ weights[:-1], weights[-1])
        margins = suspects @ weights[:-1] + weights[-1]
    return ToxicSentences(landmarks, weights)


def fit_curve(margins: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Slopes, then the offset, of the logistic curve of the labels over rows of margins."""
    rows = np.hstack([margins, np.ones((len(margins), 1))])
    shrink = np.append(np.full(rows.shape[1] - 1, 0.1), 1e-3)
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(shrink)
        step = np.linalg.solve(hessian, rows.T @ (toxic - p) - shrink * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def telling_words(sample: DataFrame, write: Callable[[DataFrame], DataFrame], most: int) -> list[str]:
    """The ``most`` words that tell toxic texts from clean ones best, by likelihood ratio.

    Beginnings of words, written with a ``*``, compete with whole words.
    ``sample`` has columns ``text`` and ``_toxic``. Many near copies of one text are one context:
    without this, all its words would look toxic.
    """
    counts = write(sample.select("_toxic", F.explode(contexts("text")).alias("c")).select("_toxic", "c.*").distinct()
                   .where(F.length("word") >= SUBSEQUENCE)
                   .select("_toxic", F.explode(F.array_compact(F.array("word", *[
                       F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS])))
                       .alias("word")).groupBy("word")
                   .agg(F.sum("_toxic").alias("toxic"), F.sum(1 - F.col("_toxic")).alias("clean")))
    all_toxic, all_clean = counts.agg(*[
        F.sum(F.when(~F.endswith("word", F.lit("*")), F.col(c))) for c in ("toxic", "clean")]).first()
    if not all_toxic or not all_clean:
        return []
    total, share = F.col("toxic") + F.col("clean"), all_toxic / (all_toxic + all_clean)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (total * expected))).otherwise(0.0)
    evidence = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    lift = (F.col("toxic") / all_toxic) / ((F.col("clean") + 0.5) / all_clean)
    best = (counts.withColumn("evidence", evidence).where((F.col("evidence") >= MIN_EVIDENCE) & (lift >= MIN_LIFT))
            .orderBy(F.desc("evidence"), "word").limit(most))
    return [r["word"] for r in best.collect()]


def fit(docs: DataFrame, labels: DataFrame, write: Callable[[DataFrame], DataFrame],
        id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_toxic: int = 3_000, max_clean: int = 5_000,
        max_sentences: int = 150_000, landmarks: int = 24) -> ToxicSentences:
    """Fit on texts labelled 0 or 1, at most ``max_toxic`` and ``max_clean`` of them.

    The machine sees at most ``max_sentences`` of their sentences. The bounds keep the fit small at
    any corpus size; the samples are the ids and sentences with the smallest hashes. The curve is
    fitted with each class weighted as it occurs among all labels.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).where(
        F.col("_toxic").isin(0, 1) & F.col("_id").isNotNull())
    some = lambda label, most: (known.where(F.col("_toxic") == label)
                                .orderBy(F.xxhash64("_id"), "_id").limit(most))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = write(texts.join(some(1, max_toxic).unionByName(some(0, max_clean)), F.col("id") == F.col("_id"))
                   .select("text", "_toxic").distinct())
    sizes = dict(sample.groupBy("_toxic").count().collect())
    marks = choose_landmarks(telling_words(sample, write, 4 * landmarks), landmarks)
    sentences = (sample.select(F.xxhash64("text").alias("of"), "_toxic",
                               F.posexplode(sentence_features(marks)("text")))
                 .orderBy(F.xxhash64("of", "pos"), "of", "pos").limit(max_sentences).drop("pos").toPandas())
    model = fit_sentences(marks, np.frombuffer(b"".join(sentences["col"]), np.float32).reshape(len(sentences), len(marks)),
                          sentences["of"].to_numpy(), sentences["_toxic"].to_numpy() == 1)
    scored = sample.select(text_margins(model)("text").alias("margins"), "_toxic").toPandas()
    if scored["_toxic"].nunique() == 2:
        *slopes, offset = fit_curve(np.stack(scored["margins"]), scored["_toxic"].to_numpy(float)).tolist()
        totals = dict(known.groupBy("_toxic").count().collect())
        # The sample holds more toxic texts than the labels do: move the curve back by the odds.
        model.slopes = tuple(slopes)
        model.offset = offset + float(np.log(totals[1] / totals[0]) - np.log(sizes[1] / sizes[0]))
    else:  # one class, or no labels at all: every text gets the same score
        model.slopes, model.offset = (0.0,) * WORST, 3.0 if sizes.get(1) else -3.0
    return model


def score(docs: DataFrame, model: ToxicSentences, into: str, text_col: str = "text") -> DataFrame:
    """``docs`` with column ``into``, the probability that each text is toxic."""
    margins = unused(docs, "margins")
    total = sum((slope * F.get(margins, F.lit(i)) for i, slope in enumerate(model.slopes)), F.lit(model.offset))
    return docs.withColumn(margins, text_margins(model)(text_col)).withColumn(into, 1 / (1 + F.exp(-total))).drop(margins)
