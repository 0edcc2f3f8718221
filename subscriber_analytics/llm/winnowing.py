"""Benchmark decontamination by winnowing, in Spark expressions only.

Texts become lower-case words. Every 5-word gram is hashed, and of each six consecutive
hashes the smallest is kept as a fingerprint, so any 10 words that a document shares with a
benchmark item share a fingerprint. Documents and items are joined on fingerprints; each hit
fixes how the two texts line up, and is extended in both directions by comparing the words
themselves, which leaves exactly the shared runs of 10 words or more.

Items of fewer than 10 words count only where they occur whole. They are found by joining
grams of their own length, one pass per length that the benchmark has. Items or documents
that are NULL or have no words match nothing; repeated rows are judged one by one. Documents
are told apart by id and text together, so those without an id are judged like all others.

Only documents with hits are split into words again and joined with the items. A small table of
bits tells them from nearly all others during the scan, so clean texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm.columns import unused

GRAM = 5
WINDOW = 10
#: In lower-cased text, all but a-z, digits and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A fingerprint holds a position in its low bits; longer texts wrap and every turn is tried.
POSITION_BITS = 24
TURN = 1 << POSITION_BITS
#: What separates words in text as it is.
COUNTED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bits of the table that marks documents with hits, 64 in each number.
MARK_BITS = 1 << 22
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Fingerprints of the benchmark up to which it is broadcast (16 bytes each).
MAX_BROADCAST = 2_000_000


def words(lowered: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def _coarse_words(text: str) -> Column:
    """Words in full lower case, which is much faster than lower-casing A-Z alone.

    Equal words stay equal, so this only adds hits, which the exact words then refute. That holds
    as no letter depends on its neighbours: the one that does, the Greek final sigma, is undone.
    """
    return words(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")))


def _grams(of: Column, length: int) -> Column:
    """Hash and position of every ``length``-word gram of the word array ``of``."""
    return F.when(F.size(of) >= length, F.transform(
        F.sequence(F.lit(1), F.size(of) - (length - 1)),
        lambda at: F.xxhash64(F.slice(of, at, length)).bitwiseAND(F.lit(-TURN))
        .bitwiseOR((at - 1).cast("long").bitwiseAND(F.lit(TURN - 1)))))


def fingerprints(texts: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and one row per winnowed fingerprint (``gram``, ``at``) of column ``words``."""
    span = WINDOW - GRAM + 1
    grams = (texts.where(F.size("words") >= WINDOW)
             .select(*keep, _grams(F.col("words"), GRAM).alias("grams")))
    least = F.transform(F.sequence(F.lit(1), F.size("grams") - (span - 1)),
                        lambda at: F.array_min(F.slice("grams", at, span)))
    return _placed(grams.select(*keep, F.explode(F.array_distinct(least)).alias("print")), keep)


def _item_fingerprints(items: DataFrame) -> DataFrame:
    """One fingerprint per different window of each item.

    A window that an item repeats covers the same words of a document wherever it is laid, so a
    repetitive item needs no more than its first one.
    """
    each = F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda at: F.slice("words", at, WINDOW))
    windows = (items.where(F.size("words") >= WINDOW).select("item", F.posexplode(each).alias("begin", "window"))
               .groupBy("item", "window").agg(F.min("begin").alias("begin")))
    grams = _grams(F.col("window"), GRAM)
    least = windows.select("item", "begin", F.array_min(grams).alias("print"))
    return (_placed(least, ["item", "begin"])
            .select("item", "gram", (F.col("at") + F.col("begin")).alias("at")).distinct())


def _placed(prints: DataFrame, keep: list[str]) -> DataFrame:
    return prints.select(*keep, F.shiftright("print", POSITION_BITS).alias("gram"),
                         F.col("print").bitwiseAND(F.lit(TURN - 1)).cast("int").alias("at"))


def _whole_grams(texts: DataFrame, keep: list[str], length: int) -> DataFrame:
    return _placed(texts.select(*keep, F.explode(_grams(F.col("words"), length)).alias("print")), keep)


def _hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (document id, text hash, item, alignment) that share a fingerprint."""
    lengths = [r[0] for r in items.where((F.size("words") > 0) & (F.size("words") < WINDOW))
               .select(F.size("words")).distinct().collect()]
    found = None
    for length in [WINDOW, *sorted(lengths)]:
        if length == WINDOW:
            ours, theirs = fingerprints(docs, ["id", "text_key"]), _item_fingerprints(items)
        else:
            ours = _whole_grams(docs, ["id", "text_key"], length)
            theirs = _whole_grams(items.where(F.size("words") == length), ["item"], length)
        theirs = theirs.withColumnsRenamed({"at": "item_at"})
        if theirs.count() <= MAX_BROADCAST:
            theirs = F.broadcast(theirs)
        hits = ours.join(theirs, "gram").select(
            "id", "text_key", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        found = hits if found is None else found.unionByName(hits)
    return found.distinct()


def _shared_runs(doc: Column, item: Column, shift: Column) -> Column:
    """Runs of equal words when ``item`` is laid over ``doc`` at ``shift``: first and last word
    positions in the document (from 0), for runs as long as a window or the whole item."""
    size = F.size(item)
    breaks = F.concat(
        F.array(F.lit(0)),
        F.filter(F.sequence(F.lit(1), size),
                 lambda at: ~F.get(doc, at - 1 + shift).eqNullSafe(F.get(item, at - 1))),
        F.array(size + 1))
    # A one-element transform binds ``breaks`` so that it is computed once.
    runs = F.flatten(F.transform(F.array(breaks), lambda b: F.transform(
        F.sequence(F.lit(1), F.size(b) - 1),
        lambda i: F.struct((F.get(b, i - 1) + shift).alias("first"), (F.get(b, i) - 2 + shift).alias("last")))))
    return F.filter(runs, lambda r: r["last"] - r["first"] + 1 >= F.least(F.lit(WINDOW), size))


def _covered(runs: Column) -> Column:
    """Number of positions inside any of ``runs``."""
    start = F.struct(F.lit(-1).alias("upto"), F.lit(0).alias("total"))
    return F.aggregate(
        F.array_sort(runs), start,
        lambda done, r: F.struct(
            F.greatest(done["upto"], r["last"]).alias("upto"),
            (done["total"] + F.greatest(F.lit(0), r["last"] - F.greatest(done["upto"], r["first"] - 1)))
            .alias("total")),
        lambda done: done["total"].cast("long"))


def _mark(key: Column) -> Column:
    return F.pmod(key, F.lit(MARK_BITS))


def _marked(hits: DataFrame) -> Callable[[Column], Column]:
    """Test of text hashes: true for all in ``hits``, false for nearly all others.

    Its table of bits has the same size whatever the number of hits; with very many, more texts pass.
    """
    table = {r["slot"]: r["bits"] for r in hits.select(_mark(F.col("text_key")).alias("mark"))
             .groupBy(F.shiftright("mark", 6).alias("slot"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("mark") % 64).cast("int"))).alias("bits"))
             .collect()}
    if not table:
        return lambda key: F.lit(False)
    # One text literal, folded to an array once, instead of thousands of expressions.
    bits = F.split(F.lit(",".join(str(table.get(i, 0)) for i in range(MARK_BITS // 64))), ",").cast("array<bigint>")
    return lambda key: F.getbit(F.get(bits, F.shiftright(_mark(key), 6).cast("int")), (_mark(key) % 64).cast("int")) == 1


def contamination(docs: DataFrame, benchmark: DataFrame, write: Callable[[DataFrame], DataFrame],
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Per document its words, those inside passages of the benchmark, the items hit, and the
    hash of its text (``text_key``).

    ``write`` stores a frame and returns it read back; only the hits pass through it.
    """
    ascii_lower = lambda c: F.translate(F.col(c), UPPER, LOWER)
    text_key = F.xxhash64(text_col).alias("text_key")
    coarse = docs.select(F.col(id_col).alias("id"), text_key, _coarse_words(text_col).alias("words"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), item_text_col).distinct()
    hits = write(_hits(coarse, items.select("item", _coarse_words(item_text_col).alias("words"))))

    exact_items = items.select(F.col("item").alias("_item"), words(ascii_lower(item_text_col)).alias("item_words"))
    # A repetitive text lines up with an item in very many ways; the item's words are kept once for all.
    lined_up = (hits.groupBy("id", "text_key", "item").agg(F.collect_list("shift").alias("shifts"))
                .join(exact_items, F.col("item").eqNullSafe(F.col("_item")))
                .groupBy(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"))
                .agg(F.collect_list(F.struct("item", "item_words", "shifts")).alias("hits")))
    turns = F.sequence(F.lit(0), F.floor(F.size("words") / TURN).cast("int"))
    runs_of = lambda h: F.flatten(F.transform(turns, lambda turn: F.flatten(F.transform(
        h["shifts"], lambda shift: _shared_runs(F.col("words"), h["item_words"], shift + turn * TURN)))))
    found = F.filter(F.transform("hits", lambda h: F.struct(h["item"].alias("item"), runs_of(h).alias("runs"))),
                     lambda f: F.size(f["runs"]) > 0)
    marked = (docs.select(F.col(id_col).alias("id"), text_key, F.col(text_col).alias("text"))
              .where(_marked(hits)(F.col("text_key")))
              .select("id", "text_key", words(ascii_lower("text")).alias("words"))
              .join(lined_up, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")))
              .select("id", "text_key", found.alias("found"))
              .where(F.size("found") > 0)
              .select("id", "text_key", _covered(F.flatten(F.transform("found", lambda f: f["runs"]))).alias("n_hit"),
                      F.array_sort(F.array_distinct(F.transform("found", lambda f: f["item"]))).alias("items"))
              .dropDuplicates(["id", "text_key"]))
    n_words = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(COUNTED_WORD))
    sized = docs.select(F.col(id_col), text_key, n_words.cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (sized.join(marked, sized[id_col].eqNullSafe(marked["id"]) & (sized["text_key"] == marked["text_key"]), "left")
            .select(sized[id_col], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"), sized["text_key"]))


def without_leaked(docs: DataFrame, leaked: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose id and text hash are not a row of ``leaked`` (these two columns)."""
    leaked_id, leaked_key = unused(docs, "leaked_id"), unused(docs, "leaked_key")
    return docs.join(leaked.toDF(leaked_id, leaked_key), F.col(id_col).eqNullSafe(F.col(leaked_id))
                     & (F.xxhash64(text_col) == F.col(leaked_key)), "left_anti")
