"""Periodic runs in texts: stretches whose words repeat at a fixed distance.

A run of period q is a maximal stretch of words in which every word equals the one q places
before it, at least two periods and :data:`SHORTEST` words long. Runs are found in three steps:

1. For every possible period p, words are compared with the ones p places on, but only on a
   grid as wide as p. A run covers at least two periods, so one grid point lies in it. All
   grids together have n log n points.
2. Each match is extended in both directions by longest-common-extension queries. Only the
   suffixes at positions of a difference cover are sorted. Any two positions reach sorted
   ones within a few words, which are compared one by one; the rest is a range minimum.
3. Of equal stretches found with several periods the smallest period counts.

Texts are processed as they are, in batches of bounded size; only a single longer text makes a
batch of its own. A NULL text has no words and an empty result. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

SHORTEST = 12
#: Every distance modulo 31 is the difference of two of these residues.
CYCLE, COVER = 31, (0, 1, 3, 8, 12, 18)
#: Texts are gathered up to this size before they are searched together.
BATCH_BYTES = 8_000_000
#: Grid matches extended at once.
MATCHES = 1 << 20

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
RESULT = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)),
                     StructField("collapsed", StringType())])


def _cover_shifts() -> np.ndarray:
    """For residues a and b the least d such that a + d and b + d are both in the cover."""
    shifts = np.zeros((CYCLE, CYCLE), np.int64)
    for a in range(CYCLE):
        for b in range(CYCLE):
            shifts[a, b] = next(d for d in range(CYCLE) if {(a + d) % CYCLE, (b + d) % CYCLE} <= set(COVER))
    return shifts


SHIFTS = _cover_shifts()


class RangeMinimum:
    """Sparse table: the minimum of any stretch of ``values`` from two stored ones."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half = 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima over ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            values = self.levels[k]
            out[at] = np.minimum(values[first[at]], values[last[at] + 1 - (1 << int(k))])
        return out


class CommonExtension:
    """How many words agree from two positions of ``symbols`` on (numbers from 0)."""

    def __init__(self, symbols: np.ndarray):
        # Unlike symbols after the end stop every comparison there.
        top = int(symbols.max(initial=0)) + 1
        self.symbols = np.concatenate([symbols, np.arange(top, top + 2 * CYCLE, dtype=symbols.dtype)])
        per_residue = [np.arange(r, len(symbols) + CYCLE, CYCLE) for r in COVER]
        self.first = np.zeros(CYCLE, np.int64)
        self.first[list(COVER)] = np.cumsum([0, *map(len, per_residue[:-1])])
        self._sort(np.concatenate(per_residue))

    def _sort(self, at: np.ndarray) -> None:
        """Rank the suffixes at the sampled positions ``at`` and keep what neighbours share.

        A rank is the first slot of a suffix's group. Groups are split word by word over one
        cycle, then by the rank of the suffix one, two, four ... cycles on, until all are single.
        """
        order, self.rank = np.arange(len(at)), np.zeros(len(at), np.int64)
        shared = np.full(len(at), np.iinfo(np.int32).max, np.int64)
        tied = np.arange(len(at))

        def split(keys: np.ndarray, common) -> np.ndarray:
            members = order[tied]
            joint = (self.rank[members] << 32) | keys
            by = np.argsort(joint, kind="stable")
            members, joint = members[by], joint[by]
            order[tied] = members
            new = np.append(True, joint[1:] != joint[:-1])
            cut = np.flatnonzero(new[1:] & (joint[1:] >> 32 == joint[:-1] >> 32)) + 1
            shared[tied[cut]] = common(members[cut - 1], members[cut])
            self.rank[members] = tied[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            return tied[~(new & np.append(new[1:], True))]

        for word in range(CYCLE):
            if len(tied):
                tied = split(self.symbols[at[order[tied]] + word], lambda a, b: word)
        cycles = 1
        while len(tied):
            rank, least = self.rank.copy(), RangeMinimum(shared)

            def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return cycles * CYCLE + least.between(rank[a + cycles] + 1, rank[b + cycles])

            tied = split(rank[order[tied] + cycles], common)
            cycles *= 2
        self.shared = RangeMinimum(shared)

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from the positions ``a`` and ``b`` (never equal) on."""
        shift = SHIFTS[a % CYCLE, b % CYCLE]
        out, open_ = shift.copy(), np.ones(len(a), bool)
        live = np.arange(len(a))
        for word in range(CYCLE):
            live = live[shift[live] > word]
            if not len(live):
                break
            same = self.symbols[a[live] + word] == self.symbols[b[live] + word]
            out[live[~same]], open_[live[~same]] = word, False
            live = live[same]
        at = np.flatnonzero(open_)
        ranks = [self.rank[self.first[p % CYCLE] + p // CYCLE] for p in (a[at] + shift[at], b[at] + shift[at])]
        out[at] += self.shared.between(np.minimum(*ranks) + 1, np.maximum(*ranks))
        return out


def _smallest_periods(found: np.ndarray) -> np.ndarray:
    """One row (start, end, period) per stretch, with its smallest period, by start and period."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1)) if len(found) else []
    found = found[np.asarray(new, bool)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(symbols: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """(start, end, period) of all runs in texts laid end to end, longest text first.

    No two texts may share a symbol; ``sizes`` are their lengths.
    """
    total, sizes = len(symbols), np.asarray(sizes)
    ends = np.append(0, np.cumsum(sizes))
    found = [np.empty((0, 3), np.int64)]
    if not len(sizes) or sizes[0] < SHORTEST:
        return found[0]
    forward, backward = CommonExtension(symbols), CommonExtension(symbols[::-1])

    def extend(matches: list[np.ndarray], periods: list[int]) -> None:
        at, period = np.concatenate(matches), np.repeat(periods, [len(m) for m in matches])
        for i in range(0, len(at), MATCHES):
            a, p = at[i:i + MATCHES], period[i:i + MATCHES]
            start = a - backward.lengths(total - a, total - a - p)
            end = a + p + forward.lengths(a, a + p)
            long = end - start >= np.maximum(SHORTEST, 2 * p)
            found.append(np.stack([start[long], end[long], p[long]], axis=1))
        found[:] = [_smallest_periods(np.concatenate(found))]

    matches, periods, held = [], [], 0
    longest_first = -sizes
    for p in range(1, int(sizes[0]) // 2 + 1):
        upto = ends[np.searchsorted(longest_first, -max(SHORTEST, 2 * p), "right")]
        grid = max(p, SHORTEST - p)
        hit = np.flatnonzero(symbols[:upto - p:grid] == symbols[p:upto:grid]) * grid
        if len(hit):
            matches.append(hit)
            periods.append(p)
            held += len(hit)
        if held >= MATCHES:
            extend(matches, periods)
            matches, periods, held = [], [], 0
    if held:
        extend(matches, periods)
    return found[0] if len(found) == 1 else _smallest_periods(np.concatenate(found))


def _search(texts: list[bytes | None]) -> Iterator[tuple[int, list[dict], bytes]]:
    """Words, runs and collapsed text of each text, in the order given."""
    # Splitting bytes cuts at exactly the ASCII white space.
    words = [(t or b"").split() for t in texts]
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    symbols, used = [], 0
    for i in order:
        known: dict[bytes, int] = {}
        symbols += [known.setdefault(w, used + len(known)) for w in words[i]]
        used += len(known)
    sizes = [len(words[i]) for i in order]
    runs = find_runs(np.array(symbols, np.int64), sizes)
    begins = np.append(0, np.cumsum(sizes))
    cuts = np.searchsorted(runs[:, 0], begins)
    results: list[tuple] = [()] * len(texts)
    for place, i in enumerate(order):
        mine = runs[cuts[place]:cuts[place + 1]]
        kept = words[i]
        if len(mine):
            start, end, period = (mine - [begins[place], begins[place], 0]).T
            depth = np.zeros(len(kept) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, end, -1)
            kept = [kept[j] for j in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            mine = np.stack([start, end - start, period], axis=1)
        results[i] = (len(words[i]), [dict(zip(RUN.names, r)) for r in mine.tolist()],
                      b" ".join(kept))
    yield from results


@F.arrow_udf(RESULT)
def periodic_runs(texts: pa.Array) -> pa.Array:
    """Column function: each text's number of words, its runs by start and period (``start`` is a
    word number from 0), and the text without any run's words after its first period."""
    rows: list[tuple] = []
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        held.append(text.as_py())
        size += len(held[-1] or b"")
        if size >= BATCH_BYTES:
            rows.extend(_search(held))
            held, size = [], 0
    rows.extend(_search(held))
    run = pa.struct([(name, pa.int64()) for name in RUN.names])
    counts, runs, collapsed = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["n_words", "runs", "collapsed"])
