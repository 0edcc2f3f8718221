"""Near-duplicate groups by 64-bit SimHash, with candidates pruned by a ring of segments.

A fingerprint is cut into four 16-bit segments placed on a ring. If two fingerprints differ
in at most 3 bits, then from some segment on, every chain of consecutive segments stays within
its share of the 3 bits: 0 differences in the first segment, at most 1 in two, 2 in three and 3
in all four. Fingerprints are therefore only compared if they agree on a whole segment and on
three of the four nibbles of the next one; the chain conditions then prune before the full
distance is taken.

Equal fingerprints are merged before any comparison, so exact copies cost nothing. Crowded
keys are cut into blocks that are compared pairwise, each pair of blocks in a group of its own,
and a group emits at most one link per fingerprint, never all pairs.

A NULL or blank text has fingerprint 0, which links like any other. Rows without an id take
part and get the smallest id of their group, NULL if it has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from subscriber_analytics.llm.columns import with_ids, without_ids
from subscriber_analytics.llm.components import connected_components

MAX_BITS = 3
SEGMENTS, SEGMENT_BITS, NIBBLES = 4, 16, 4
#: Node numbers from here on stand for fingerprints of rows without an id. Dropping two bits of
#: the fingerprint merges only nodes that are linked anyway.
NO_ID = 1 << 62
#: Fingerprints compared with each other in one group.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles, as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    offsets = [0, *accumulate(len(w) + 1 for w in words)]
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    total = len(words) - width + 1
    for first in range(0, total, 1 << 16):
        last = min(first + (1 << 16), total)
        hashes = np.fromiter((digest(joined[a:b - 1], seed) for a, b in
                              zip(offsets[first:last], offsets[first + width:last + width])),
                             np.uint64, last - first)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


@F.arrow_udf(LongType())
def simhash(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each text as a signed 64-bit number."""
    return pa.array(np.array([fingerprint(t.as_py()) for t in texts], np.uint64).view(np.int64))


def _turned(print_: Column, segment: int) -> Column:
    """The fingerprint rotated so that ``segment`` is lowest."""
    bits = segment * SEGMENT_BITS
    if bits == 0:
        return print_
    return F.shiftrightunsigned(print_, bits).bitwiseOR(F.shiftleft(print_, 64 - bits))


def _keys(print_: Column) -> Column:
    """Key and rotated fingerprint for each first segment and each nibble left out of the next."""
    whole = (1 << SEGMENT_BITS) - 1
    keys = []
    for segment in range(SEGMENTS):
        turned = _turned(print_, segment)
        for nibble in range(NIBBLES):
            mask = whole | ((whole & ~(0xF << (4 * nibble))) << SEGMENT_BITS)
            tag = (segment * NIBBLES + nibble) << 32
            keys.append(F.struct(turned.bitwiseAND(F.lit(mask)).bitwiseOR(F.lit(tag)).alias("key"),
                                 turned.alias("turned")))
    return F.array(*keys)


def within_chains(differing: np.ndarray) -> np.ndarray:
    """Whether XORed fingerprints, starting at an equal segment, keep every chain's budget."""
    held = np.ones(len(differing), bool)
    for chain in range(2, SEGMENTS + 1):
        mask = np.uint64((1 << (chain * SEGMENT_BITS)) - 1)
        budget = chain * MAX_BITS // SEGMENTS
        held[held] = np.bitwise_count(differing[held] & mask) <= budget
    return held


def _root(parents: list[int], node: int) -> int:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def links_within(groups: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected inside each group (rows sorted by group).

    Rows are compared with the next row of their group, the one after it, and so on. Links
    between rows already connected are skipped, so there are fewer links than rows.
    """
    parents = list(range(len(groups)))
    labels = np.arange(len(groups))
    rows = np.arange(len(groups))
    step = 1
    while True:
        rows = rows[rows + step < len(groups)]
        rows = rows[groups[rows] == groups[rows + step]]
        if not len(rows):
            break
        apart = rows[labels[rows] != labels[rows + step]]
        near = apart[within_chains(prints[apart] ^ prints[apart + step])]
        for a in near.tolist():
            one, other = _root(parents, a), _root(parents, a + step)
            parents[max(one, other)] = min(one, other)
        if len(near):
            labels = np.asarray(parents)
            while (labels != labels[labels]).any():
                labels = labels[labels]
            parents = labels.tolist()
        step += 1
    linked = np.flatnonzero(labels != np.arange(len(groups)))
    return nodes[labels[linked]], nodes[linked]


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`links_within` to rows that arrive sorted by group, one whole group at least."""
    held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3

    def out(cut: int | None) -> pa.RecordBatch:
        group, turned, node = (c[:cut] for c in held)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in links_within(group, turned.view(np.uint64), node)], ["a", "b"])

    for batch in batches:
        held = [np.concatenate([h, batch.column(i).to_numpy(zero_copy_only=False)]) for i, h in enumerate(held)]
        cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if cut:
            yield out(cut)
            held = [h[cut:] for h in held]
    if len(held[0]):
        yield out(None)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most 3 bits apart.

    ``prints`` has one row per fingerprint: ``print`` and its number ``node``.
    """
    keyed = (prints.select("node", F.explode(_keys(F.col("print"))).alias("k"))
             .select("node", "k.key", "k.turned"))
    crowded = (keyed.groupBy("key").count().where(F.col("count") > BLOCK)
               .select(F.col("key").alias("_key"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    dealt = (keyed.join(crowded, F.col("key") == F.col("_key"), "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("turned"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
                     "turned", "node"))
    return (dealt.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_link_batches, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, write: Callable[[DataFrame], DataFrame], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Id, fingerprint (16 hex digits) and ``component_id``, the smallest id reachable by links."""
    hashed = write(docs.select(F.col(id_col), simhash(text_col).alias("print")))
    prints = write(hashed.groupBy("print").agg(F.min(id_col).alias("first_id"))
                   .withColumn("node", F.coalesce(F.col("first_id").cast("long"), F.shiftrightunsigned("print", 2)
                                                  .bitwiseOR(F.lit(NO_ID)))))
    groups = connected_components(near_links(prints), write)
    named = (prints.join(groups, "node", "left")
             .select(F.col("print").alias("_print"),
                     F.when(F.coalesce("component", "node") < NO_ID, F.coalesce("component", "node"))
                     .alias("component_id")))
    return (hashed.join(named, F.col("print") == F.col("_print"), "left")
            .select(id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, write: Callable[[DataFrame], DataFrame], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates, once; rows without an
    id all stay."""
    groups = near_duplicates(docs, write, id_col, text_col)
    spare = write(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct())
    kept = without_ids(docs, spare, id_col)
    repeated = write(kept.select(F.col(id_col).alias("id")).groupBy("id").agg(F.count("*").alias("n_rows"))
                     .where((F.col("n_rows") > 1) & F.col("id").isNotNull()).select("id"))
    if repeated.isEmpty():
        return kept
    # Only ids that occur on several rows pay for picking one of them.
    return without_ids(kept, repeated, id_col).unionByName(
        with_ids(kept, repeated, id_col).dropDuplicates([id_col]))
