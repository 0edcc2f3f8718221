"""Token sequences of fixed length, filled with lexically similar documents.

Documents are tokenized, closed with id 0 and cut into whole windows. What is left of each is
dealt to shards by content: rests are sorted by their rarest terms, and a shard is a bounded
run of neighbours in that order, wherever the documents came from. Vocabularies number their
tokens by how common they are, so the greatest ids are the rarest terms.

Each shard has an inverted index. An unused rest is the seed of the next window; the index ranks
the other unused rests by BM25, and the best ones fill the window. The last one is cut to fit
and its remainder stays in the index, so only a shard's final sequence can need padding.

A NULL or empty text is the single id 0. Repeated rows are packed once each. Many equal rests are
spread over shards and tasks by a hash of document and text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 1024
#: Marks the end of a text; its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"
#: Rests in a shard.
SHARD_DOCS = 1024
#: BM25 saturation and length normalisation.
K1, B = 1.2, 0.75
#: How the vocabulary cuts a text before merging bytes.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space as the pattern above counts it. Its look-ahead cannot cross runs of a million.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

PIECES = ("doc bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file (a base64 token and its id per line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PRETOKENS, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of the whole text, then id 0. The end-of-text mark in a text is one id.

    Very long runs of white space are encoded on their own, cut where the pattern would cut them:
    before their last character, unless nothing follows it.
    """
    text, at, parts = text or "", 0, []
    for run in LONG_BLANK.finditer(text):
        last = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
        end = run.end() if last else run.end() - 1
        parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special={END_OF_TEXT}),
                  encoding._encode_single_piece(text[run.start():end])]
        at = end
    parts += [encoding.encode_to_numpy(text[at:], allowed_special={END_OF_TEXT}), [0]]
    return np.concatenate(parts).astype("<u4")


def rarest_terms(ids: np.ndarray) -> int:
    """The three greatest different ids, packed so that texts with the same rare terms sort together."""
    key = 0
    for rare in np.unique(ids)[:-4:-1]:
        key = key << 21 | int(rare)
    return key


class Bm25Index:
    """Inverted index over the term ids of a shard's documents."""

    def __init__(self, documents: list[np.ndarray]):
        lengths = np.array([len(d) for d in documents])
        owners = np.repeat(np.arange(len(documents)), lengths)
        pairs, tf = np.unique((np.concatenate(documents).astype(np.int64) << 32) | owners, return_counts=True)
        terms, docs = pairs >> 32, pairs & 0xFFFFFFFF
        _, places, df = np.unique(terms, return_inverse=True, return_counts=True)
        # Terms in more than half of the documents tell none apart and weigh nothing.
        idf = np.maximum(0.0, np.log((len(documents) - df + 0.5) / (df + 0.5)))
        weights = idf[places] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[docs] / lengths.mean()))
        useful = weights > 0
        self.size, self.docs, self.weights = len(documents), docs[useful], weights[useful]
        places = places[useful]
        self.starts = np.searchsorted(places, np.arange(len(df) + 1))
        by_doc = np.argsort(self.docs, kind="stable")
        self.terms_of = np.split(places[by_doc], np.searchsorted(self.docs[by_doc], np.arange(1, self.size)))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for the terms of document ``seed``."""
        terms = self.terms_of[seed]
        first, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        skipped = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) if len(terms) else []
        postings = np.arange(len(skipped)) + np.asarray(skipped, np.int64)
        return np.bincount(self.docs[postings], self.weights[postings], minlength=self.size)


def fill_windows(rests: list[np.ndarray], length: int = LENGTH) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (document, first token, tokens) that use up all ``rests``."""
    index = Bm25Index(rests)
    used = np.zeros(len(rests), np.int64)
    sizes = np.array([len(r) for r in rests])
    for seed in range(len(rests)):
        while used[seed] < sizes[seed]:
            ranks = np.where(used < sizes, index.scores(seed), -1.0)
            window, free, take = [], length, seed
            while free and ranks[take] >= 0:
                tokens = int(min(free, sizes[take] - used[take]))
                window.append((take, int(used[take]), tokens))
                used[take] += tokens
                free -= tokens
                ranks[take] = -1.0
                take = int(ranks.argmax())
            yield window


def pack_shard(rests: list[tuple], numbers: Iterator[int], length: int = LENGTH) -> Iterator[tuple]:
    """Pieces of the shard's rests (document, first token, ids, tokens of the document), as rows of ``PIECES``."""
    for window in fill_windows([ids for _, _, ids, _ in rests], length) if rests else ():
        number, offset = next(numbers), 0
        for rest, first, tokens in window:
            doc_id, begin, ids, doc_tokens = rests[rest]
            yield doc_id, begin + first, tokens, ids[first:first + tokens].tobytes(), doc_tokens, number, offset
            offset += tokens


def _to_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(columns: str) -> pa.Schema:
    types = {"bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(n, types[t]) for n, t in (c.split() for c in columns.split(", "))])


def pack(docs: DataFrame, ranks_path: str, write: Callable[[DataFrame], DataFrame], id_col: str = "doc_id",
         text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Pieces of all documents: where each lies in its document and in its sequence, and its
    ids as little-endian 32-bit numbers.

    ``ranks_path`` is the vocabulary's rank file, readable at the same path on every executor.
    ``write`` stores a frame on shared storage and returns it read back, so texts are tokenized once.
    """
    cut_columns = f"{PIECES}, rare bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole windows get their sequence at once, in even numbers; rests get their rarest terms."""
        encoding = load_ranks(ranks_path)
        numbers = count(TaskContext.get().partitionId() << 33, 2)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    doc_id, ids = doc_id.as_py(), token_ids(encoding, text.as_py())
                    whole = len(ids) // length * length
                    for start in range(0, whole, length):
                        yield doc_id, start, length, ids[start:start + length].tobytes(), len(ids), next(numbers), 0, None
                    if whole < len(ids):
                        rest = ids[whole:]
                        yield doc_id, whole, len(rest), rest.tobytes(), len(ids), None, None, rarest_terms(rest)

        return _to_batches(rows(), _schema(cut_columns))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count((TaskContext.get().partitionId() << 33) + 1, 2)

        def rows() -> Iterator[tuple]:
            shard = []
            for batch in batches:
                for doc_id, start, ids, doc_tokens in zip(*(batch.column(c).to_pylist() for c in range(4))):
                    shard.append((doc_id, start, np.frombuffer(ids, "<u4"), doc_tokens))
                    if len(shard) == SHARD_DOCS:
                        yield from pack_shard(shard, numbers, length)
                        shard = []
            yield from pack_shard(shard, numbers, length)

        return _to_batches(rows(), _schema(PIECES))

    pieces = write(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, cut_columns))
    spread = F.xxhash64("doc", "doc_tokens")
    rests = (pieces.where(F.col("sequence_id").isNull()).select("doc", "start", "ids", "doc_tokens", "rare", spread.alias("spread"))
             .repartitionByRange("rare", "spread").sortWithinPartitions("rare", "spread")
             .select("doc", "start", "ids", "doc_tokens").mapInArrow(pack_partition, PIECES))
    names = [c.split()[0] for c in PIECES.split(", ")]
    whole = pieces.where(F.col("sequence_id").isNotNull()).select(*names)
    return whole.unionByName(rests).withColumnRenamed("doc", id_col)
