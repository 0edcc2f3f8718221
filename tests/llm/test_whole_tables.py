"""Jobs over whole tables against plain Python restatements, on clean tables and on tables with
NULLs and repeated rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from subscriber_analytics.llm import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return str(data_root / request.param)


@pytest.fixture
def documents(spark, data_dir):
    return [(r["doc_id"], r["text"]) for r in jobs.read_table(spark, data_dir, "documents").collect()]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_near_duplicate_groups(spark, data_dir, documents):
    prints = {}
    for _, text in documents:
        w = words(ascii_lower(text))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        ones = [0] * 64
        for s in shingles:
            h = xxhash.xxh64_intdigest(s.encode(), 42)
            for b in range(64):
                ones[b] += h >> b & 1
        prints[text] = sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))
    smallest = {}
    for doc_id, text in documents:
        smallest[prints[text]] = min(doc_id, smallest.get(prints[text], doc_id))
    distinct = list(smallest)
    changed = True
    near = [[q for q in distinct if (p ^ q).bit_count() <= 3] for p in distinct]
    while changed:
        changed = False
        for p, around in zip(distinct, near):
            low = min(smallest[q] for q in around)
            if low < smallest[p]:
                smallest[p], changed = low, True
    expected = Counter((d, f"{prints[t]:016x}", smallest[prints[t]]) for d, t in documents)
    assert Counter(map(tuple, jobs.near_duplicate_groups(spark, data_dir).collect())) == expected


def test_benchmark_contamination(spark, data_dir, documents):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in {tuple(r) for r in jobs.read_table(spark, data_dir, "benchmark").collect()}:
        w = word.findall(ascii_lower(text))
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    expected = Counter()
    for doc_id, text in documents:
        w = word.findall(ascii_lower(text))
        hit, items = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        expected[doc_id, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)] += 1
    assert Counter(map(tuple, jobs.benchmark_contamination(spark, data_dir).collect())) == expected


def test_repeated_passages(spark, data_dir, documents):
    texts = [words(text) for _, text in documents]
    seen = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = Counter()
    for (doc_id, _), w in zip(documents, texts):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))] += 1
    assert Counter(map(tuple, jobs.repeated_passages(spark, data_dir).collect())) == expected


def test_secrets_in_documents(spark, data_dir, documents):
    assigned = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)""")
    expected = {}
    for doc_id, text in documents:
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        expected.setdefault(doc_id, set()).add((*(sum(s[1] == k for s in spans) for k in range(3)), sha(listed)))
    rows = jobs.secrets_in_documents(spark, data_dir).collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert tuple(row)[1:5] in expected[row["doc_id"]]
        base = [s for s in row["spans"].split(",") if s and not s.startswith("random")]
        assert sha(",".join(base)) == row["base_sha256"]


def test_document_quality(spark, data_dir, documents):
    expected = Counter()
    for doc_id, text in documents:
        w = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        grams = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        expected[doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                 len(lines) - len(set(lines)), len(repeated), failed] += 1
    rows = jobs.document_quality(spark, data_dir).collect()
    assert Counter(tuple(r)[:7] for r in rows) == expected
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_packed_sequences(spark, data_dir, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = jobs.packed_sequences(spark, data_dir).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    texts = defaultdict(list)
    for doc_id, text in documents:
        texts[doc_id].append(text)
    for doc_id, own in texts.items():
        if len(own) > 1:  # repeated ids: pieces of equal documents cannot be told apart
            continue
        ids = [*tokenizer.encode(own[0] or "", add_special_tokens=False).ids, 0]
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            raw = b"".join(i.to_bytes(4, "little") for i in ids[at:at + r["length"]])
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(raw))
            at += r["length"]
        assert at == len(ids)
    assert pieces.keys() == texts.keys()
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
        padding += 1024 - at
    assert padding <= 1024


def test_page_texts_are_the_article_without_markup(spark, data_dir):
    pages = {}
    for r in jobs.read_table(spark, data_dir, "pages").collect():
        pages.setdefault(r["page_id"], set()).add(r["html"])
    for row in jobs.page_texts(spark, data_dir).collect():
        assert row["n_chars"] == len(row["text"])
        articles = {"".join((h or "").partition("<article>")[2].partition("</article>")[0].split())
                    for h in pages[row["page_id"]]}
        if articles == {""}:
            assert row["text"] == ""
        else:
            assert row["text"] and "&amp;" not in row["text"] and "<p>" not in row["text"]


def test_toxicity_is_learned(spark, data_root):
    scored = jobs.document_toxicity(spark, str(data_root / "sf0.1"))
    labels = jobs.read_table(spark, str(data_root / "sf0.1"), "labels")
    held = scored.where("held_out").join(labels, "doc_id").select("score", "toxic", "predicted").collect()
    toxic = [r["score"] for r in held if r["toxic"]]
    clean = [r["score"] for r in held if not r["toxic"]]
    wins = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    # Some texts labelled toxic are junk without any insult, so no score can reach 1.
    assert wins / (len(toxic) * len(clean)) > 0.9
    assert sum(r["predicted"] == r["toxic"] for r in held) / len(held) > 0.95
