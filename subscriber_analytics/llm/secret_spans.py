"""Secrets in free text: fixed patterns plus character Markov models, in Spark expressions only.

Three patterns give the base spans (a value assigned to a secret's name, an access key, a long
hex string). Other long tokens that mix cases, or letters and digits, are scored by two character
bigram models, one of random strings and one of ordinary identifiers; a token whose mean
log-likelihood ratio exceeds the threshold is a span of kind ``random``. Both models are
counted by Spark from labelled samples, and the threshold comes from held-out ones.

Positions count code points from 0, ends excluded. A NULL text has no spans. Time grows with
the text and with the square of the number of secrets in one text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm.columns import unused, with_ids

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: Long tokens with letters that are not all of one case, or with letters and digits. Words of one
#: case are left to dictionaries: too many languages write them like random letters.
MIXED = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Z0-9+/_=-]*+[a-z]|[A-Z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z]|[a-z+/_=-]*+[0-9])"
         r"(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: Common parts of names in code, paths and addresses.
NAME_PARTS = (
    "access account action address admin api app array auth base body boot buffer build byte cache call change "
    "class client cloud code command config connection content context control core count data decoder default "
    "delete device display document driver element email encoded encryption engine entry error event export factory "
    "file filter format frame function global group handler history home host http image index info input item java "
    "job key layout level library link list local login main manager map master media member memory menu message "
    "method mobile model module name network node note number object open order output package page parser password "
    "path phone plugin point power print process product profile project property protocol proxy public query queue "
    "reader record remote report request resource result root route sample schema screen search secure select "
    "server service session silver source state status storage stream string style support system table task "
    "template text thread time title token type update upload user value vector version video view web wiki window "
    "wrapper write year zone").split()
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."

#: Matches whose positions are added up together.
BLOCK = 256

SPAN = "struct<start:int,rank:int,end:int,value:string>"


def _located(text: Column, pattern: str, rank: int, value_group: int = 0) -> Column:
    """All matches of ``pattern`` as an array of ``SPAN``, in text order.

    The text between matches gives each match's position: a running sum over the lengths, taken
    within blocks of matches first and over the blocks then, as appending to one long array would
    copy it for every match.
    """
    cells = F.zip_with(
        F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                   lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size"))),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)),
        lambda c, value: F.struct(c["gap"].alias("gap"), c["size"].alias("size"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, cell: Column) -> Column:
        begin = done["at"] + cell["gap"]
        end = begin + cell["size"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        cell["value"].alias("value"))
        return F.when(cell["size"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    def append(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), s["rank"], (s["end"] + done["at"]).alias("end"), s["value"]))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["spans"], moved).alias("spans"))

    def in_blocks(cells: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(cells), F.lit(BLOCK))
        return F.aggregate(F.transform(firsts, lambda first: F.aggregate(F.slice(cells, first, BLOCK), start, add)),
                           start, append, lambda done: done["spans"])

    # A one-element transform binds the matches so that the text is searched once.
    return F.get(F.transform(F.array(cells), in_blocks), F.lit(0))


def base_spans(text: Column) -> Column:
    """The fixed patterns' spans, ordered by start and kind."""
    none = F.array().cast(f"array<{SPAN}>")
    lower = F.lower(text)
    named = F.lit(False)
    for word in ("passw", "secret", "token", "api"):
        named = named | F.contains(lower, F.lit(word))
    assigned = F.filter(_located(text, ASSIGNED, 0, 2), lambda s: F.length(s["value"]) >= 6)
    return F.array_sort(F.concat(
        F.when(named, assigned).otherwise(none),
        F.when(F.contains(text, F.lit("AKIA")), _located(text, ACCESS, 1)).otherwise(none),
        F.when(text.rlike(HEX), _located(text, HEX, 2)).otherwise(none)))


def mixed_tokens(text: Column) -> Column:
    """Tokens that the Markov models may judge, as spans of kind ``random``."""
    return F.when(text.rlike(MIXED), _located(text, MIXED, 3)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


@dataclass(frozen=True)
class MarkovRatio:
    """Log-likelihood ratios of all character pairs: random string over ordinary identifier."""

    ratios: tuple[float, ...]
    threshold: float = 0.0

    def mean_ratio(self, token: Column) -> Column:
        """Mean log-likelihood ratio per character pair of ``token``; 0 below two characters."""
        # One text literal, folded to an array once, instead of thousands of expressions.
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")
        place = lambda at: F.instr(F.lit(ALPHABET), F.substring(token, at, F.lit(1))) - 1
        total = F.aggregate(
            F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
            lambda sum_, i: sum_ + F.coalesce(
                F.get(table, place(i) * len(ALPHABET) + place(i + 1)), F.lit(0.0)))
        return F.when(F.length(token) > 1, total / (F.length(token) - 1)).otherwise(0.0)

    def is_random(self, token: Column) -> Column:
        return self.mean_ratio(token) > self.threshold


def _log_chances(counts: list[list[int]], prior: float = 10.0) -> list[float]:
    """Log chance of each next character, row by row. Rare pairs fall back on how common the
    next character is at all, so a character that a sample hardly has is unlikely everywhere."""
    size = len(counts)
    seen = [sum(row[b] for row in counts) + 0.5 for b in range(size)]
    common = [n / sum(seen) for n in seen]
    return [math.log((n + prior * common[b]) / (sum(row) + prior)) for row in counts for b, n in enumerate(row)]


def fit_markov(samples: DataFrame, value_col: str = "value", secret_col: str = "secret",
               passed: float = 0.999) -> MarkovRatio:
    """Count character pairs of labelled strings; only the pair table reaches the driver.

    A tenth of the strings is held out. The threshold lies halfway between the scores that the share
    ``passed`` of the ordinary ones among them stays below and of the secret ones above.

    Values that are NULL or shorter than two characters, and characters outside the token
    alphabet, count for nothing. Without samples all ratios are 0 and no token is a secret.
    """
    value = F.col(value_col)
    known = samples.where(F.length(value) > 1).select(value.alias("value"), F.col(secret_col).alias("secret"),
                                                      (F.pmod(F.xxhash64(value), F.lit(10)) == 0).alias("held_out"))
    pairs = (known.where(~F.col("held_out"))
             .select("secret", F.explode(F.transform(
                 F.sequence(F.lit(1), F.length("value") - 1),
                 lambda i: F.substring(F.col("value"), i, F.lit(2)))).alias("pair"))
             .where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=.-]{2}$"))
             .groupBy("secret", "pair").count().collect())
    size = len(ALPHABET)
    counts = {kind: [[0] * size for _ in range(size)] for kind in (True, False)}
    for row in pairs:
        if row["secret"] is not None:
            a, b = (ALPHABET.index(c) for c in row["pair"])
            counts[row["secret"]][a][b] += row["count"]
    logs = {kind: _log_chances(table) for kind, table in counts.items()}
    model = MarkovRatio(tuple(x - y for x, y in zip(logs[True], logs[False])))
    tried = known.where(F.col("held_out") & F.col("value").rlike(MIXED)).withColumn("score", model.mean_ratio(F.col("value")))
    limit = lambda secret, share: F.percentile_approx(F.when(F.col("secret") == secret, F.col("score")), share, 10_000)
    ordinary, secret = tried.agg(limit(False, passed), limit(True, 1 - passed)).first()
    return replace(model, threshold=((ordinary or 0.0) + (secret or 0.0)) / 2)


def with_random(base: Column, tokens: Column, model: MarkovRatio) -> Column:
    """``base`` plus the random-looking ``tokens`` that touch no base span, in order."""
    found = F.filter(tokens, lambda t: ~F.exists(
        base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])) & model.is_random(t["value"]))
    return F.array_sort(F.concat(base, found))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _ordinary_forms(word: Column) -> Column:
    """Slugs, paths, dates, names in code and numbered names, around ``word`` and around common
    parts of names; all choices are drawn from the word's hash."""
    drawn = lambda seed, low, high: F.pmod(F.xxhash64(word, F.lit(seed)), F.lit(high - low + 1)) + low
    year, month, day, hour, minute, second = (
        F.lpad(drawn(i, *limits).cast("string"), 2 if i else 4, "0")
        for i, limits in enumerate([(1970, 2039), (1, 12), (1, 31), (0, 23), (0, 59), (0, 59)]))
    number = drawn(6, 1, 9999).cast("string")
    bits = F.get(F.array(*[F.lit(n) for n in ("2", "3", "8", "16", "32", "64", "128", "256", "512")]), drawn(7, 0, 8).cast("int"))
    date, time = F.concat_ws("-", year, month, day), F.concat_ws("-", hour, minute, second)
    small = F.lower(word)
    parts = F.split(F.lit(" ".join(NAME_PARTS)), " ")
    a, b, c, d = (F.get(parts, drawn(seed, 0, len(NAME_PARTS) - 1).cast("int")) for seed in range(8, 12))
    big = F.initcap
    return F.array(
        word, F.concat_ws("-", small, small, year), F.concat_ws("/", small, year, month, day, small),
        F.concat_ws("_", small, small, number), F.concat(big(small), big(small), number),
        F.concat_ws("-", F.upper(word), year, F.lpad(number, 6, "0")), F.concat(small, number, F.lit("-"), small),
        F.concat(date, F.lit("T"), time, F.lit("Z")), F.concat_ws("_", date, time, small),
        F.concat(year, month, day, F.lit("T"), hour, minute, second, F.lit("Z")),
        F.concat(a, big(b), big(c), big(d)), F.concat(big(a), bits, big(b), big(c), big(d)),
        F.concat(a, bits, big(b), F.upper(F.substring(c, 1, 3)), big(d)), F.concat_ws("/", a, b, c, F.concat(big(d), bits, big(a))),
        F.concat(F.lit("/"), a, F.lit("/"), big(b), F.lit("_"), number, F.lit("-"), bits), F.concat_ws("_", F.upper(a), F.upper(b), bits, c))


def labelled_samples(scanned: DataFrame, docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", sample_docs: int = 1_000) -> DataFrame:
    """Labelled strings for :func:`fit_markov`: found secrets, and ordinary identifiers.

    Secrets are the distinct assigned values and access keys in ``scanned`` (its ``base``
    column). As many strings again, and 1,000 more, are drawn from all letters and digits, because
    the found ones may all be of one kind, such as hexadecimal. Ordinary identifiers are the distinct words of the ``sample_docs`` texts with the
    smallest id hash, alone and in the slugs, paths, dates and numbered names that the models
    have to tell from secrets. Those are built, as tokens found in the texts may be secrets.
    """
    secrets = (scanned.select(F.explode("base").alias("s")).where(F.col("s.rank") < 2)
               .select(F.col("s.value").alias("value")).distinct())
    drawn = lambda of: F.base64(F.unhex(F.sha2(of, 256)))
    secrets = (secrets.select(F.explode(F.array("value", drawn("value"))).alias("value"))
               .unionByName(docs.sparkSession.range(1_000).select(drawn(F.col("id").cast("string")).alias("value")))
               .withColumn("secret", F.lit(True)))
    picked = docs.select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample_docs)
    words = (with_ids(docs, picked, id_col)
             .select(F.explode(F.regexp_extract_all(
                 text_col, F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z_]{2,}(?![A-Za-z0-9+/_=-])"), F.lit(0))).alias("word"))
             .distinct().select(F.explode(_ordinary_forms(F.col("word"))).alias("value"))
             .withColumn("secret", F.lit(False)))
    return secrets.unionByName(words)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, base spans and tokens for the models (``base``, ``tokens``)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), base_spans(text).alias("base"), mixed_tokens(text).alias("tokens"))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span (overlapping ones together) replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return (F.when(s["start"] >= done["at"], F.struct(
                    s["end"].alias("at"), F.concat(done["out"], before, F.lit(mark)).alias("out")))
                .otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))


def redact(docs: DataFrame, write: Callable[[DataFrame], DataFrame], id_col: str = "doc_id",
           text_col: str = "text", chars_col: str = "n_chars") -> DataFrame:
    """``docs`` with all secrets in the texts replaced, and ``chars_col``, if present, counted anew."""
    model = fit_markov(labelled_samples(write(scan(docs, id_col, text_col)), docs, id_col, text_col))
    base, tokens, spans = (unused(docs, name) for name in ("base_spans", "mixed_tokens", "secret_spans"))
    found = docs.withColumns({base: base_spans(F.coalesce(F.col(text_col), F.lit(""))),
                              tokens: mixed_tokens(F.coalesce(F.col(text_col), F.lit("")))})
    found = found.withColumn(spans, with_random(F.col(base), F.col(tokens), model)).drop(base, tokens)
    changed = {text_col: redacted(F.col(text_col), F.col(spans))}
    if chars_col in docs.columns:
        changed[chars_col] = F.when(F.size(spans) == 0, F.col(chars_col)).otherwise(
            F.length(redacted(F.col(text_col), F.col(spans)))).cast(docs.schema[chars_col].dataType)
    return found.withColumns(changed).drop(spans)
