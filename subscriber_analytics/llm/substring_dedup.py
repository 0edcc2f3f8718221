"""Removal of long word passages that occur more than once, through sharded FM-indexes.

A window is 35 consecutive words. Documents cannot all be searched in one index, so windows
are dealt out by content: each goes with the smallest hash among its 8-word grams, and the
windows of a document that share it form a passage. Equal windows have equal grams, so they
always meet in the same shard.

Passages whose gram occurs only once need no search. Of the others each distinct one is
indexed once, with its number of occurrences as weight, so exact copies cost one entry.
A shard's index then gives the matching statistics of its passages by backward search, and
the runs of at least 35 words that occur twice are reported for every copy.

A gram with very many distinct passages (a common line in ever new surroundings) is dealt out
again, window by window. NULL texts have no words; repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from subscriber_analytics.llm.fm_index import FmIndex

WINDOW, GRAM = 35, 8
#: Longest passage in windows; longer runs of one gram (repetitive text) are cut.
MAX_WINDOWS = 64
#: Distinct passages of one gram beyond which its windows are dealt out one by one.
CROWDED = 2_000
#: Words of the tiles that rule windows out early.
TILE = 12
#: Words after which a shard is indexed.
SHARD_WORDS = 400_000

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class WordHashes(dict):
    """64-bit hash of each distinct word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class RunHashes:
    """Hash of any run of words, from prefix sums of a polynomial."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, BASE, np.uint64)
        self.inverses = np.full(len(words) + 1, INVERSE, np.uint64)
        powers[0] = self.inverses[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.inverses, out=self.inverses)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[starts + sizes] - self.sums[starts]) * self.inverses[starts]
                      + np.asarray(sizes, np.uint64))


def passages(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, gram hash, content hash and uses of its gram of each passage."""
    windows = len(words) - WINDOW + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    runs = RunHashes(words)
    grams = least = runs.of(np.arange(len(words) - GRAM + 1), GRAM)
    span, wanted = 1, WINDOW - GRAM + 1
    while span < wanted:  # sliding minimum by doubling
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    sizes = np.diff(np.append(new, windows))
    if sizes.max() > MAX_WINDOWS:
        parts = -(-sizes // MAX_WINDOWS)
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(new, parts) + inner * MAX_WINDOWS
        sizes = np.minimum(np.repeat(new + sizes, parts) - starts, MAX_WINDOWS)
        new = starts
    uses = np.ones(len(new), np.int64)
    if len(np.unique(grams)) < len(grams):  # a passage of repetitive text may hold a window twice
        for i, (start, size) in enumerate(zip(new.tolist(), sizes.tolist())):
            uses[i] = (grams[start:start + size + WINDOW - GRAM] == least[start]).sum()
    return new, sizes, least[new], runs.of(new, sizes + (WINDOW - 1)), uses


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


PASSAGES = "doc bigint, text_key bigint, start bigint, windows bigint, gram bigint, content bigint, uses bigint"


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    names = [c.split()[0] for c in PASSAGES.split(", ")]
    for whole in batches:
        for first in range(0, whole.num_rows, 1000):
            batch = whole.slice(first, 1000)
            found = [passages(hashes.of(t.as_py())) for t in batch.column(2)]
            rows = np.repeat(np.arange(batch.num_rows), [len(f[0]) for f in found])
            columns = [np.concatenate([f[i] for f in found]) for i in range(5)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 *map(_signed, columns)], names)


ENTRIES = "key bigint, gram bigint, content bigint, first bigint, copies bigint, words binary"


def _cut_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of the wanted passages of each text (columns: text, wanted)."""
    hashes = WordHashes()
    names = [c.split()[0] for c in ENTRIES.split(", ")]
    for batch in batches:
        rows: list[tuple] = []
        for text, wanted in zip(batch.column(0), batch.column(1)):
            words = hashes.of(text.as_py())
            runs = None
            for p in wanted.as_py():
                start, size = p["start"], p["windows"] + WINDOW - 1
                if not p["crowded"]:
                    rows.append((p["gram"], p["gram"], p["content"], 0, p["copies"], words[start:start + size].tobytes()))
                    continue
                runs = runs or RunHashes(words)
                keys = runs.of(np.arange(start, start + p["windows"]), WINDOW).view(np.int64).tolist()
                rows += [(key, p["gram"], p["content"], i, p["copies"],
                          words[start + i:start + i + WINDOW].tobytes()) for i, key in enumerate(keys)]
            if len(rows) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


FOUND = "gram bigint, content bigint, first bigint, last bigint"


def search_shard(entries: list[tuple]) -> list[tuple]:
    """Repeated runs (``FOUND``) of the entries (``ENTRIES``), by backward search in their index."""
    entries = list({(e[2], e[3]): e for e in entries}.values())
    texts = [np.frombuffer(e[5], np.uint64) for e in entries]
    found = [(e[1], e[2], e[3], e[3] + len(t) - 1) for e, t in zip(entries, texts) if e[4] > 1]
    alone = [i for i, e in enumerate(entries) if e[4] == 1]
    if not alone or len(entries) < 2 and len(texts[0]) == WINDOW:
        return found
    index = FmIndex(texts, np.array([min(e[4], 2) for e in entries]), WINDOW)
    owners = np.repeat(alone, [len(texts[i]) - WINDOW + 1 for i in alone])
    ends = np.concatenate([index.starts[i] + np.arange(WINDOW - 1, len(texts[i])) for i in alone])
    # A window with a unique tile inside cannot repeat. Tiles are far fewer and shorter than
    # windows, so they are searched first.
    tiles = np.concatenate([index.starts[i] + np.arange(TILE - 1, len(texts[i]), TILE) for i in alone])
    unique = np.zeros(len(index.text) + 1, np.int64)
    unique[tiles + 1] = index.repeated_lengths(tiles, TILE) < TILE
    unique = np.cumsum(unique)
    open_ = unique[ends + 1] == unique[ends - WINDOW + TILE]
    owners, ends = owners[open_], ends[open_]
    hit = index.repeated_lengths(ends) >= WINDOW
    owners, ends = owners[hit], ends[hit]
    if not len(ends):
        return found
    new = np.flatnonzero(np.concatenate([[True], (ends[1:] != ends[:-1] + 1) | (owners[1:] != owners[:-1])]))
    last = np.append(new[1:], len(ends)) - 1
    for owner, end, final in zip(owners[new].tolist(), ends[new].tolist(), ends[last].tolist()):
        _, gram, content, first, *_ = entries[owner]
        at = first - int(index.starts[owner])
        found.append((gram, content, at + end - WINDOW + 1, at + final))
    return found


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and search rows that arrive sorted by key, some whole keys at a time."""
    names = [c.split()[0] for c in FOUND.split(", ")]
    shard: list[tuple] = []
    words = 0

    def searched() -> Iterator[pa.RecordBatch]:
        found = search_shard(shard) if shard else []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if words >= SHARD_WORDS and row[0] != shard[-1][0]:
                yield from searched()
                shard, words = [], 0
            shard.append(row)
            words += len(row[5]) // 8
    yield from searched()


def repeated_runs(docs: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Word ranges (``first`` to ``last``) of each text that lie in windows occurring twice.

    ``docs`` has columns ``doc``, ``text_key`` (a hash of the text) and ``text``.
    """
    found = write(docs.select("doc", "text_key", "text").mapInArrow(_find_passages, PASSAGES))
    # Most grams occur once in the whole corpus: their passages cannot repeat and go no further.
    repeated = (found.groupBy("gram").agg(F.sum("uses").alias("uses")).where(F.col("uses") > 1)
                .select(F.col("gram").alias("_gram")))
    contents = write(found.groupBy("gram", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "text_key", "start", "windows")).alias("at"))
        .join(repeated, F.col("gram") == F.col("_gram"), "left_semi"))
    crowded = (contents.groupBy("gram").agg(F.count("*").alias("kinds")).where(F.col("kinds") > CROWDED)
               .select(F.col("gram").alias("_gram")))
    wanted = (contents.join(crowded, F.col("gram") == F.col("_gram"), "left")
              .groupBy(F.col("at.doc").alias("_doc"), F.col("at.text_key").alias("_key"))
              .agg(F.collect_list(F.struct("at.start", "at.windows", "gram", "content", "copies",
                                           F.col("_gram").isNotNull().alias("crowded"))).alias("wanted")))
    entries = (docs.join(wanted, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")))
               .select("text", "wanted").mapInArrow(_cut_entries, ENTRIES))
    entries = write(entries)
    # A crowded gram's windows may be one common passage over and over: each distinct window is
    # searched once, with all its copies, and the answer is joined back to where it stands.
    windows = entries.where(F.col("key") != F.col("gram"))
    merged = windows.groupBy("key").agg(F.sum("copies").alias("copies"), F.min("words").alias("words")).select(
        "key", F.col("key").alias("gram"), F.col("key").alias("content"), F.lit(0).cast("long").alias("first"),
        "copies", "words")
    runs = write(entries.where(F.col("key") == F.col("gram")).unionByName(merged)
                 .repartition("key").sortWithinPartitions("key").mapInArrow(_search_shards, FOUND))
    single = runs.where(F.col("gram") == F.col("content")).select(F.col("gram").alias("_key"))
    runs = runs.where(F.col("gram") != F.col("content")).unionByName(
        windows.join(single, F.col("key") == F.col("_key"), "left_semi")
        .select("gram", "content", "first", (F.col("first") + WINDOW - 1).alias("last")))
    runs = runs.select(F.col("gram").alias("_gram"), F.col("content").alias("_content"), "first", "last")
    return (found.join(runs, (F.col("gram") == F.col("_gram")) & (F.col("content") == F.col("_content")))
            .select("doc", "text_key", (F.col("start") + F.col("first")).alias("first"),
                    (F.col("start") + F.col("last")).alias("last")))


def kept_words(words: list[bytes], runs: list[dict] | None) -> list[bytes]:
    """``words`` without those inside any of ``runs``."""
    kept: list[bytes] = []
    upto = 0
    for run in sorted(runs or [], key=lambda r: r["first"]):
        kept += words[upto:run["first"]]
        upto = max(upto, run["last"] + 1)
    return kept + words[upto:]


REST = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                   StructField("text", StringType())])


@F.arrow_udf(REST)
def without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Column function: numbers of words before and removed, and the kept words joined by spaces."""
    rows = []
    for text, own in zip(texts, runs):
        words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
        kept = kept_words(words, own.as_py())
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.StructArray.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
        ["n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, write: Callable[[DataFrame], DataFrame], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Id, ``n_words``, ``n_removed`` and ``text`` (the kept words) of every row."""
    keyed = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
    runs = (repeated_runs(keyed, write).groupBy(F.col("doc").alias("_doc"), F.col("text_key").alias("_key"))
            .agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    return (keyed.join(runs, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left")
            .select(F.col("doc").alias(id_col), without_runs("text", "runs").alias("rest"))
            .select(id_col, "rest.*"))
