"""Operators and pipeline stages on small rows made up for the test: NULLs, empty and very long
texts, repeated rows, columns named like the operators' own, and tables without rows."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from subscriber_analytics.llm import (components, decision_lists, html_blocks, jobs, merkle, packing,
                                      perspectives, secret_spans, simhash, string_kernel, substring_dedup,
                                      winnowing)
from subscriber_analytics.sources.shared import written

PROSE = " ".join(f"word{i}" for i in range(60))
CLASHING = ["stats", "id", "doc", "_id", "Words", "text_key", "gram", "wanted_id", "Unwanted_ID", "print",
            "count", "component_id", "margins", "base_spans"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def store(df):
    return written(df, "test")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, PROSE), (2, PROSE), (2, PROSE), (3, None), (4, ""), (5, " \n\t "), (6, "short text"),
            (7, "long " * 300_000), (8, None), (9, f"{PROSE} password=made0up0value"), (None, "no id " + PROSE)]
    made = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], SCHEMA)
    return made.withColumns({c: F.lit("x") for c in CLASHING})


@pytest.fixture(scope="module")
def tables(spark, work_dir):
    """A folder with the tables that the stages read besides the documents."""
    folder = f"{work_dir}/odd-rows"
    spark.createDataFrame([(1, 1, 0), (6, 0, 0), (99, None, None)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, None), (2, ""), (None, "nowhere to be found"), (3, "short text")],
                          "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_any_rows(spark, docs, tables, name, stage):
    out = stage(spark, docs, tables)
    assert out.count() > 0
    assert stage(spark, docs.limit(0), tables).count() == 0
    if name != "packing":
        assert out.columns == docs.columns


def test_one_of_each_group_stays(docs):
    kept = [r[0] for r in simhash.keep_one_per_group(docs, store).select("doc_id").collect()]
    assert kept.count(1) == 1 and 2 not in kept  # copies of 1, one of them twice
    assert kept.count(3) == 1 and not {4, 5, 8} & set(kept)  # texts without words are alike
    assert None in kept


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7)], "a bigint, b bigint")
    found = dict(components.connected_components(links, store).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, 51: 50}


def test_crowded_fingerprints_link_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    prints = [0] + [1 << b for b in range(30)] + [0xFFFF0000FFFF]
    rows = spark.createDataFrame(list(enumerate(prints)), "node bigint, print bigint")
    linked = components.connected_components(simhash.near_links(rows), store).collect()
    assert {tuple(r) for r in linked} == {(i, 0) for i in range(1, 31)}


def test_contamination_counts_short_items_whole(docs, tables, spark):
    found = winnowing.contamination(docs, jobs.read_table(spark, tables, "benchmark"), store)
    hits = {r["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect() if r["n_hit"]}
    assert hits == {6: (2, ["3"])}


def test_contamination_of_repetitive_and_greek_texts(spark):
    nine = "one two three four six seven eight nine ten"
    docs = spark.createDataFrame([(1, "again " * 50_000), (2, f"ΟΔΟΣ.{nine}"), (3, f"οδος {nine}")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "Again " * 200), (2, f"ΟΔΟΣ {nine}")], "item_id bigint, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in winnowing.contamination(docs, items, store).collect()}
    # Only A-Z are lower-cased, so the Greek word in small letters is another one.
    assert found == {1: (50_000, 50_000, ["1"]), 2: (10, 10, ["2"]), 3: (10, 0, [])}


def test_contamination_of_documents_without_id(spark, tables):
    rows = [(None, "short text"), (None, PROSE), (6, "short text"), (6, PROSE)]
    odd = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = winnowing.contamination(odd, jobs.read_table(spark, tables, "benchmark"), store)
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"]) for r in found.collect()) == [
        ("6", 2, 2), ("6", 60, 0), ("None", 2, 2), ("None", 60, 0)]
    kept = corpus_pipeline.decontamination(spark, odd, tables).collect()
    assert sorted(map(str, (r["doc_id"] for r in kept))) == ["6", "None"] and {r["text"] for r in kept} == {PROSE}


def test_passages_of_copies_and_repetitive_text_go(docs):
    gone = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in substring_dedup.remove_repeats(docs, store).collect()}
    assert gone[1] == gone[2] == (60, 60)
    assert gone[7] == (300_000, 300_000)
    assert gone[3] == gone[5] == (0, 0)
    assert gone[9] == (61, 60)


def test_crowded_passages_are_searched_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED", 1)
    rows = [(i, f"own{i} {PROSE} end{i}") for i in range(6)]
    removed = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), store)
    assert {(r["n_words"], r["n_removed"]) for r in removed.collect()} == {(62, 60)}


def test_secrets_are_replaced_and_other_texts_untouched(docs):
    out = {r["doc_id"]: r for r in secret_spans.redact(docs, store).collect()}
    assert out[9]["text"] == f"{PROSE} [SECRET]" and out[9]["n_chars"] == len(out[9]["text"])
    assert out[1]["text"] == PROSE and out[3]["text"] is None


def test_markov_models_tell_random_strings_from_identifiers(spark):
    # Strings made up for the test: drawn characters stand for secrets.
    draw = random.Random(1)
    drawn = ["".join(draw.choices(string.ascii_letters + string.digits, k=24)) for _ in range(400)]
    parts = ["customer", "order", "invoice", "number", "shipping", "address", "details", "name", "line", "2", "10"]
    ordinary = ["_".join(draw.choices(parts, k=3)) for _ in range(400)]
    samples = spark.createDataFrame([(v, True) for v in drawn] + [(v, False) for v in ordinary],
                                    "value string, secret boolean")
    model = secret_spans.fit_markov(samples)
    tokens = spark.createDataFrame([("k7P2xV9mQ4zL8wT3",), ("customer_order_number2",)], "t string")
    assert [r[0] for r in tokens.select(model.is_random(F.col("t"))).collect()] == [True, False]


def test_dates_slugs_and_paths_are_no_secrets(spark, sf001):
    documents = jobs.read_table(spark, sf001, "documents")
    model = secret_spans.fit_markov(secret_spans.labelled_samples(secret_spans.scan(documents), documents))
    ordinary = ["src/main/java/Utf8Decoder", "Win32DisplayDriverName", "sha256WithRSAEncryption", "/wiki/Boeing_747-8",
                "base64EncodedStringValue", "getUserNameFromSession2", "AbstractSingletonProxyFactoryBean",
                "iPhone15ProMaxSilver", "OpenStreetMap2020Export", "/usr/local/lib/python3", "2024-01-15T10-30-00Z", "product-catalogue-2023", "IMG_20230415_123456", "INVOICE-2023-000417",
                "en/news/2021/05/12/city-council-approves-budget", "customer_order_number2"]
    # Made up for the test: drawn characters stand for secrets.
    draw = random.Random(1)
    drawn = ["".join(draw.choices(string.ascii_letters + string.digits, k=24)) for _ in range(100)]
    tokens = spark.createDataFrame([(t,) for t in ordinary + drawn], "t string")
    found = {r[0] for r in tokens.where(model.is_random(F.col("t"))).collect()}
    assert not found & set(ordinary) and len(found) >= 98
    # Without digits, too.
    letters = ["".join(draw.choices(string.ascii_letters, k=24)) for _ in range(100)]
    tokens = spark.createDataFrame([(t,) for t in letters], "t string").where(F.col("t").rlike(secret_spans.MIXED))
    assert tokens.where(model.is_random(F.col("t"))).count() >= 95


def test_positions_of_very_many_secrets(spark):
    # Made up for the test.
    values = [f"{i:024x}" for i in range(20_000)]
    text = " é\n".join(values)
    spans = spark.createDataFrame([(text,)], "t string").select(secret_spans.base_spans(F.col("t"))).first()[0]
    assert [(s["start"], s["end"], s["value"]) for s in spans] == [(27 * i, 27 * i + 24, v) for i, v in enumerate(values)]


def test_decision_list_without_labels_keeps_all_but_the_base_rule(docs, spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    rules = decision_lists.fit_on_labels(docs, none)
    kept = {r["doc_id"] for r in decision_lists.keep_good(docs, rules).collect()}
    assert rules.rules == () and kept == {1, 2, 9, None}


def test_toxicity_without_labels_gives_one_score(docs, spark):
    model = string_kernel.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"), store)
    scores = {r["score"] for r in string_kernel.score(docs, model, "score").collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 0.5


def test_kernel_tolerates_gaps():
    near = string_kernel.similarities(["rubbish", "rub-bish", "rubbbish", "elephant"], ["rubbish"])[:, 0]
    assert near[0] == pytest.approx(1, abs=1e-3) and min(near[1:3]) > 0.5 > 0.05 > near[3]


def test_audit_finds_exactly_the_damage(spark):
    rows = [("a", i * 700_000, f"record {i}") for i in range(200)] + [(None, 5, "x"), ("b", None, None), ("b", 9, "y")]
    schema = "file string, offset bigint, content string"
    ours = spark.createDataFrame(rows, schema)
    theirs = spark.createDataFrame([r for r in rows if r[2] not in ("record 3", "record 150")]
                                   + [("a", 3 * 700_000, "changed"), ("c", 1, "new"), ("b", 9, "y")], schema)
    original = merkle.build_manifest(ours, store)
    same = merkle.audit(original, merkle.build_manifest(ours, store, original.levels))
    assert same.count() == 0
    found = merkle.audit(original, merkle.build_manifest(theirs, store, original.levels))
    assert {tuple(r)[:3] for r in found.collect()} == {
        ("a", 2_100_000, "altered"), ("a", 105_000_000, "missing"), ("c", 1, "extra"), ("b", 9, "altered")}


def test_perspectives_mask_exactly_the_speakers_words(spark):
    # Invented chat turns.
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|> all"), (1, 2, "bob", None),
         (1, 3, None, "who am I"), (1, 4, "eve", "Hello"), (2, 0, None, "alone")],
        "conv_id bigint, turn bigint, role string, text string")
    rows = perspectives.rotate_perspectives(turns).collect()
    assert {r["perspective"] for r in rows} == {"ann", "bob", "eve"} and len(rows) == 15
    for r in rows:
        trained = r["segment"][r["mask_start"]:r["mask_start"] + r["mask_length"]]
        if r["speaker"] == r["perspective"]:
            assert r["segment"].startswith("<|im_start|>assistant\n") and trained.endswith("<|im_end|>")
        else:
            assert trained == "" and "assistant" not in r["segment"]
        assert r["segment"].count("<|im_end|>") == 1


def test_pages_lose_everything_around_the_article():
    long = "This is the story of a town and of the people that lived in it for many years, as it was told."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header>Site name</header>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this site, and that is the way it is.</div>
      <article><header><h1>Title &amp; more</h1></header><p>{long}</p><p>Short.</p><script>x("</p>")</script>
      <form>Your mail</form><aside>{long}</aside><div id="comments"><p>{long}</p></div></article><footer>(c)</footer>"""
    assert html_blocks.main_text(page) == f"Title & more\n\n{long}\n\nShort."
    plain = f"<body><ul><li><a>One</a><li><a>Two</a></ul><p>{long}</p><p>End.</p><p>{long}</p><div class=ad>Buy</div>"
    assert html_blocks.main_text(plain) == f"{long}\n\nEnd.\n\n{long}"
    assert html_blocks.main_text(None) == html_blocks.main_text("") == ""


@pytest.mark.parametrize("name", ["elementor-widget", "no-sidebar", "share", "ad", "comments-open"])
def test_articles_stay_whatever_their_wrapper_is_called(name):
    long = "This is the story of a town and of the people that lived in it for many years, as it was told."
    other = "Жители города много лет хранили эту историю и рассказывали её своим детям долгими вечерами."
    assert html_blocks.main_text(f"<nav>Home</nav><div class='{name}'><article><h1>Title</h1><p>{other}</p></article></div>") \
        == f"Title\n\n{other}"
    assert html_blocks.main_text(f"<nav>Home</nav><div id={name}><p>{long}</p><p>Short.</p></div>") == f"{long}\n\nShort."
    assert html_blocks.main_text(f"<main><div class={name}><article><p>{other}</p></article></div></main>") == other


STORY = "This is the story of a town and of the people that lived in it for many years, as it was told."


@pytest.mark.parametrize("page, expected", [
    (f"<form id=app><nav><a>Home</a></nav><div class=ad>Buy now</div><div><h1>Title</h1><p>{STORY}</p><p>Short.</p>"
     f"<p>{STORY}</p></div><footer>(c)</footer></form>", f"Title\n\n{STORY}\n\nShort.\n\n{STORY}"),
    (f"<form><article><h1>Title</h1><p>{STORY}</p></article></form>", f"Title\n\n{STORY}"),
    (f"<div><p>{STORY}</p></div><form><p>Your name</p><input></form>", STORY),
    (f"<div><h1>Title</h1><p>{STORY}</p><p>{STORY}</p></div><article><p>{STORY}</p></article>", f"Title\n\n{STORY}\n\n{STORY}"),
    (f"<article class='post no-comments'><p>{STORY}</p></article><p>{STORY[:80]}</p>", STORY),
    (f"<div class=comments-open><p>{STORY}</p></div><div class=comment-list><p>{STORY}</p></div>", STORY),
    (f"<p>{STORY} When x < 5 holds for all", f"{STORY} When x < 5 holds for all"),
    (f"<p>{STORY}</p><div class='cut of", STORY)])
def test_common_layouts_keep_their_article(page, expected):
    assert html_blocks.main_text(page) == expected


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_every_page_gives_its_whole_article(spark, data_root, name):
    # Each page shows one of the documents under a title.
    folder = str(data_root / name)
    plain = lambda text: " ".join((text or "").split())
    documents = {plain(r["text"]) for r in jobs.read_table(spark, folder, "documents").collect()}
    for row in jobs.page_texts(spark, folder).collect():
        title, _, body = row["text"].partition("\n\n")
        assert plain(body) in documents and title and row["n_chars"] == len(row["text"])


def test_packing_reads_the_end_of_text_mark_as_one_token():
    encoding = packing.load_ranks(jobs.rank_file())
    tokenizer = Tokenizer.from_file(jobs.rank_file().replace(".tiktoken", ".json"))
    for text in ("<|endoftext|>", "One. <|endoftext|> Two<|endoftext|>\n", "<|endoftext|", "<|im_end|>"):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert packing.token_ids(encoding, text).tolist() == [*expected, 0]
    assert packing.token_ids(encoding, "<|endoftext|>").tolist() == [50256, 0]
    assert packing.token_ids(encoding, None).tolist() == [0]


@pytest.mark.parametrize("text", [
    " " * 1_200_001, "\n" * 30_001, f"a{' ' * 20_000}b", f"a{chr(10) * 20_001}b", f"a{chr(10) * 20_001}<|endoftext|>b",
    f"{chr(0x3000) * 10_001}.", f"a{chr(28) * 10_001}b", "a" * 50_000, f"x{' ' * 10_000}{chr(10) * 10_001} 's"])
def test_long_runs_give_the_tokenizers_ids(text):
    encoding = packing.load_ranks(jobs.rank_file())
    tokenizer = Tokenizer.from_file(jobs.rank_file().replace(".tiktoken", ".json"))
    assert packing.token_ids(encoding, text).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_ranking_is_bm25():
    draw = np.random.default_rng(4)
    docs = [draw.zipf(1.5, size=draw.integers(1, 80)) % 200 for _ in range(60)]
    index, mean = packing.Bm25Index(docs), np.mean([len(d) for d in docs])
    for seed in (0, 7, 59):
        expected = np.zeros(len(docs))
        for term in set(docs[seed].tolist()):
            df = sum(term in d for d in docs)
            idf = max(0.0, np.log((len(docs) - df + 0.5) / (df + 0.5)))
            for i, d in enumerate(docs):
                tf = (d == term).sum()
                expected[i] += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(d) / mean))
        assert index.scores(seed) == pytest.approx(expected)


def test_similar_texts_from_different_files_share_sequences(spark):
    # Texts made up for the test: 40 subjects with words of their own, each subject in every input partition.
    draw = random.Random(7)
    word = lambda: "".join(draw.choices(string.ascii_lowercase, k=7))
    subjects = [[word() for _ in range(30)] for _ in range(40)]
    rows = [(100 * copy + i, " ".join(draw.choices(subject, k=60))) for copy in range(8) for i, subject in enumerate(subjects)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8, (F.col("doc_id") / 100).cast("int"))
    pieces = packing.pack(docs, jobs.rank_file(), store).select("doc_id", "sequence_id").toPandas()
    together = pieces.groupby("sequence_id")["doc_id"].agg(lambda ids: ids.mod(100).nunique() / len(ids))
    assert together.mean() < 0.6  # all different would be 1
