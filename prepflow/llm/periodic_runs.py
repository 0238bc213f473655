"""Periodic stretches of words, such as a sentence repeated over and over, and their removal.

A run is a stretch of consecutive words in which words ``period`` apart are identical, for the
smallest such period, and which no neighbouring word extends.  Loops of generated or badly
extracted text show up as long runs; keeping only their first period removes the loop and
leaves the sentence.

Each text is searched through its own suffix array.  Two copies of a block that follow each
other directly and are followed by different words are neighbours in the suffix order: they
lie below different children of the interval whose common prefix is the block.  Every run ends
with exactly one such pair, so it is enough to test, for the suffixes of all children but the
largest, whether the suffix one block further or one block before lies in the same interval.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run reported, in words, and how often its period must fit into it.
LEAST_WORDS, LEAST_REPEATS = 24, 3

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"

#: Suffixes of children looked at together.
_PIECE = 1 << 21


def suffix_ranks(ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``ids``, and for k = 1, 2, 4, ... words the rank of every position.

    In the ranks for k words, two positions are equal exactly when the k words from them on are.
    The last ranks are those of the first k at which all positions differ.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    slots, keys = np.arange(n), ids[order]
    rank = np.empty(n, np.int64)
    levels: list[np.ndarray] = []
    while True:
        opens = np.ones(len(slots), bool)
        opens[1:] = keys[1:] != keys[:-1]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(opens, np.arange(len(slots)), 0))]
        levels.append(rank.astype(np.int32 if n < 1 << 31 else np.int64))
        shared = ~opens
        shared[:-1] |= ~opens[1:]
        slots = slots[shared]
        if not len(slots):
            return order, levels
        step = 1 << (len(levels) - 1)
        at = order[slots]
        follows = np.where(at + step < n, rank[np.minimum(at + step, n - 1)] + 1, 0)
        keys = rank[at] * (n + 1) + follows
        sort = np.argsort(keys, kind="stable")
        order[slots], keys = at[sort], keys[sort]


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Words that each suffix shares with the one before it in suffix order, -1 at both ends."""
    n = len(order)
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = np.zeros(n - 1, bool)
        same[inside] = levels[level][a[inside]] == levels[level][b[inside]]
        step = same.astype(np.int64) << level
        shared += step
        a += step
        b += step
    return np.concatenate([[-1], shared, [-1]])


def nearest_before(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each position the nearest earlier one with a smaller (or equal) value.

    The first value must be smaller than all that ask; it points at itself.
    """
    near = np.maximum(np.arange(len(values)) - 1, 0)
    open_ = np.arange(1, len(values))
    while len(open_):
        seen = values[near[open_]]
        open_ = open_[(seen > values[open_] if or_equal else seen >= values[open_]) & (near[open_] > 0)]
        near[open_] = near[near[open_]]
    return near


def nearest_after(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """As ``nearest_before``, towards the end."""
    return len(values) - 1 - nearest_before(values[::-1], or_equal)[::-1]


def _small_children(lcp: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """Children of all intervals but each one's largest: depth, interval borders, own borders."""
    before, after = nearest_before(lcp, False), nearest_after(lcp, False)
    splits = np.flatnonzero((lcp >= 1) & (lcp <= longest))
    first = splits[nearest_before(lcp, True)[splits] == before[splits]]
    of = np.concatenate([splits, first])
    start = np.concatenate([splits, before[first]])
    end = np.concatenate([nearest_after(lcp, True)[splits], first])
    depth, low, high = lcp[of], before[of], after[of]
    by_size = np.lexsort((end - start, depth, low))
    last = np.ones(len(of), bool)
    last[:-1] = (depth[by_size][1:] != depth[by_size][:-1]) | (low[by_size][1:] != low[by_size][:-1])
    keep = by_size[~last]
    return depth[keep], low[keep], high[keep], start[keep], end[keep]


def _last_squares(order: np.ndarray, levels: list[np.ndarray], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and block lengths of all doubled blocks that a different word (or the end) follows."""
    place = levels[-1]
    depth, low, high, start, end = _small_children(common_prefixes(order, levels), longest)
    sizes = end - start
    total = np.cumsum(sizes)
    starts, blocks = [], []
    first = 0
    while first < len(sizes):
        done = total[first - 1] if first else 0
        until = max(first + 1, int(np.searchsorted(total, done + _PIECE, side="right")))
        child = np.repeat(np.arange(first, until), sizes[first:until])
        ranks = np.arange(len(child)) - (total[child] - sizes[child] - done) + start[child]
        at, block = order[ranks], depth[child]
        for other in (at + block, at - block):
            inside = (other >= 0) & (other < len(order))
            a, o, c, b = at[inside], other[inside], child[inside], block[inside]
            r = place[o]
            square = (r >= low[c]) & (r < high[c]) & ((r < start[c]) | (r >= end[c]))
            starts.append(np.minimum(a, o)[square])
            blocks.append(b[square])
        first = until
    return np.concatenate(starts or [np.zeros(0, np.int64)]), np.concatenate(blocks or [np.zeros(0, np.int64)])


def _extends_left(ids: np.ndarray, start: int, period: int) -> int:
    """How many words before ``start`` equal the word one period later, in steps that double."""
    moved, step = 0, period
    while start - moved > 0:
        step = min(step, start - moved)
        left = start - moved
        differ = np.flatnonzero(ids[left - step : left] != ids[left - step + period : left + period])
        if len(differ):
            return moved + step - 1 - int(differ[-1])
        moved += step
        step *= 2
    return moved


def find_runs(ids: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence of word numbers, by start and period.

    A run has at least ``least_words`` words and ``least_repeats`` (two or more) periods.
    """
    n = len(ids)
    if n < max(least_words, least_repeats):
        return []
    order, levels = suffix_ranks(ids)
    # A run repeats all but its first period one period earlier, so without such a repeat there is none.
    if 1 << (len(levels) - 1) <= least_words - least_words // least_repeats:
        return []
    starts, blocks = _last_squares(order, levels, n // least_repeats)
    if least_repeats > 2:
        # The block before must be equal too: compare it by two overlapping stretches of 2^level words.
        level = np.frexp(blocks)[1] - 1
        fits = (starts >= blocks) & (level < len(levels))
        starts, blocks, level = starts[fits], blocks[fits], level[fits]
        equal = np.zeros(len(starts), bool)
        for k in np.unique(level):
            at = level == k
            s, b, ranks = starts[at], blocks[at], levels[k]
            tail = s - (1 << int(k))
            equal[at] = (ranks[s - b] == ranks[s]) & (ranks[tail] == ranks[tail + b])
        starts, blocks = starts[equal], blocks[equal]
    runs: list[tuple[int, int, int]] = []
    ending: dict[int, list[tuple[int, int]]] = {}
    for start, period in sorted(set(zip(starts.tolist(), blocks.tolist())), key=lambda s: s[1]):
        end = start + 2 * period
        # A block that is itself a repetition belongs to the run of the shorter period.
        if any(first <= start and period % shorter == 0 for first, shorter in ending.get(end, ())):
            continue
        start -= _extends_left(ids, start, period)
        ending.setdefault(end, []).append((start, period))
        if end - start >= max(least_words, least_repeats * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def text_runs(text: str | None, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words of a text, its runs, and the text with only the first period of each run."""
    words = text.encode("utf-8").split() if text else []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = find_runs(ids, least_words, least_repeats)
    kept = words
    if runs:
        drop = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            drop[start + period] += 1
            drop[start + length] -= 1
        kept = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
    return len(words), runs, b" ".join(kept).decode("utf-8")


def collapse_runs(
    documents: DataFrame, text_column: str = "text", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to every row, replacing columns of these names.

    Words are what spaces and the controls 09 to 0D separate; they are compared exactly.  ``runs``
    lists ``(start, length, period)`` in words, and ``collapsed`` joins the words that lie in no
    run beyond its first period with single spaces.  NULL and empty texts have no words, no runs
    and an empty ``collapsed``.  Repeated rows are each answered alike.  A text is searched as a
    whole by one task; no rows are exchanged.
    """
    rows = documents.drop("n_words", "runs", "collapsed")
    place = rows.columns.index(text_column)
    added = pa.schema([
        ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_runs(text.as_py(), least_words, least_repeats) for text in batch.column(place)]
            counts, runs, collapsed = zip(*found) if found else ((), (), ())
            as_dicts = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs]
            columns = [pa.array(v, t) for v, t in zip((counts, as_dicts, collapsed), added.types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added.names])

    schema = rows.select("*", F.lit(0).cast("bigint").alias("n_words"), F.lit(None).cast(RUNS_TYPE).alias("runs"), F.lit("").alias("collapsed")).schema
    for field in schema:
        field.nullable = True
    return rows.mapInArrow(run, schema)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row per document: its strongest run, and digests of all runs and of the collapsed text.

    The strongest run repeats its period most often; the earlier, then the shorter period wins a tie.
    """
    better = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    strongest = F.reduce("runs", F.try_element_at("runs", F.lit(1)), better)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = collapsed.select("doc_id", "runs", "collapsed", strongest.alias("best"), F.array_join(lines, "").alias("lines"))
    return rows.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
