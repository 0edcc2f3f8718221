"""The toxicity kernel against a direct count, and the learner on sentences made up for the tests."""

from itertools import combinations, product

import pytest

from subscriber_analytics.llm import string_kernel


def direct_kernel(a: str, b: str) -> float:
    """Sum over all pairs of equal three-character subsequences, weighted by what they span."""
    a, b = f"\x02{a}\x03", f"\x02{b}\x03"
    return sum(string_kernel.DECAY ** (i[-1] - i[0] + 1 + j[-1] - j[0] + 1)
               for i, j in product(combinations(range(len(a)), 3), combinations(range(len(b)), 3))
               if [a[k] for k in i] == [b[k] for k in j])


def test_kernel_equals_a_direct_count():
    words = ["banana", "bandana", "ban-ana", "ab", "aaaa", "größe", "x"]
    found = string_kernel.similarities(words, words)
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            norm = (direct_kernel(a, a) * direct_kernel(b, b)) ** 0.5
            assert found[i, j] == pytest.approx(direct_kernel(a, b) / norm, abs=1e-4), (a, b)


def test_sentences_end_at_stops_and_after_many_words():
    mapped = string_kernel.SentenceMap(["rubbish"])
    texts = ["Fine day. What rubbish!", 'He said "no." Then r u b b i s h', "", None, "word " * 90 + "rubbish", "... *** -"]
    tokens = [string_kernel.tokens_of(t) for t in texts]
    mapped.learn(set().union(*tokens))
    found = [mapped.sentences(t)[:, 0].round(3).tolist() for t in tokens]
    assert [len(f) for f in found] == [2, 2, 0, 0, 3, 2]
    assert [f[-1] for f in found[:2]] == [1, 1] and found[4][-1] == 1 and max(found[4][:2]) < 0.1
    assert found[5] == [0, 0]


def test_learns_sentences_from_labels_of_whole_texts(spark, tmp_path):
    # Made-up texts: the toxic ones hold one bad sentence among ordinary ones. The word after the
    # insult varies, because a word counts once per neighbour.
    nouns = ["river", "garden", "letter", "window", "market", "bridge", "summer", "kitchen", "teacher", "village"]
    plain = lambda i: f"The {nouns[i % 10]} near the {nouns[i // 10 % 10]} was {i} years old."
    rows = [(i, " ".join([plain(i), f"You zounderkite, {i} times over!" if i % 4 == 0 else plain(i * 7), plain(i * 3)]), int(i % 4 == 0))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    count = iter(range(9))

    def store(df):
        path = str(tmp_path / str(next(count)))
        df.write.parquet(path)
        return spark.read.parquet(path)

    model = string_kernel.fit(table.drop("toxic"), table.where("doc_id % 3 > 0").drop("text"), store)
    unseen = spark.createDataFrame([
        (1, "A quiet village. What a zounderkite he is!", 1), (2, "One more zounderrkite came by.", 1),
        (3, "The garden was quiet.", 0), (4, "", 0), (5, None, 0), (6, "The zoo is under the kite.", 0)],
        "doc_id bigint, text string, toxic int").unionByName(table.where("doc_id % 3 = 0"))
    wrong = string_kernel.score(unseen, model, "score").where("(score >= 0.5) <> (toxic = 1)")
    assert wrong.collect() == []
