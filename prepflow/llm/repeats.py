"""Repeated byte strings across a corpus, from suffix order and longest previous factors.

A string of ``LENGTH`` bytes counts as repeated when it starts at two places or more.  All
strings are covered, but only places that can repeat are sorted:

1. Every string of that length holds an anchor: the ``GRAM`` bytes with the smallest hash in it.
   Equal strings have equal anchors at equal offsets, so only places with equal anchors meet.
2. Around each anchor lies the context of all strings that hold it.  Places whose whole
   contexts are equal are settled by their hashes, which is most of a copied text.
3. The distinct contexts of an anchor are put in suffix order, for each offset from the order
   one byte further right.  Neighbours that share ``LENGTH`` bytes or more form runs.  In a run,
   a suffix with a previous or next smaller position has an earlier match (its longest previous
   factor is long enough), and one with any neighbour has a match somewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.components import block_tasks, by_task, whole_groups
from prepflow.llm.words import mix, power_tables, text_pieces
from prepflow.sources.readers import read_table
from prepflow.workspace import materialize

LENGTH, GRAM = 200, 80

#: Bytes of a context before its anchor, and the strings that hold an anchor.
BEFORE = LENGTH - GRAM
OFFSETS = BEFORE + 1

#: Contexts of one anchor compared in one task.
BLOCK_ROWS = 5_000

_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over all stretches of ``width`` values."""
    have = 1
    while have * 2 <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    return pick(values[: len(values) - (width - have)], values[width - have :]) if have < width else values


def _prefix_hashes(data: np.ndarray) -> np.ndarray:
    up, _ = power_tables(len(data))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)])


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all texts: text, position in it, hashes of the anchor and of its context."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    prefix, (_, down) = _prefix_hashes(data), power_tables(len(data))
    grams = mix((prefix[GRAM:] - prefix[:-GRAM]) * down[: len(data) - GRAM + 1])
    end = np.repeat(offsets[1:], np.diff(offsets))
    grams[np.arange(len(grams)) + GRAM > end[: len(grams)]] = _NEVER
    least = _sliding(grams, OFFSETS, np.minimum)
    least[np.arange(len(least)) + LENGTH > end[: len(least)]] = 0
    around = np.concatenate([np.zeros(BEFORE, np.uint64), least, np.zeros(BEFORE, np.uint64)])
    at = np.flatnonzero((_sliding(around, OFFSETS, np.maximum) == grams) & (grams != _NEVER))
    text = np.searchsorted(offsets, at, side="right") - 1
    start, stop = np.maximum(at - BEFORE, offsets[text]), np.minimum(at + LENGTH, offsets[text + 1])
    context = mix((prefix[stop] - prefix[start]) * down[start] + ((at - start) * 1024 + stop - start).astype(np.uint64))
    return text, at - offsets[text], grams[at].view(np.int64), context.view(np.int64)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for first, _, data, offsets in text_pieces(batch.column("text")):
            text, at, gram, context = find_anchors(data, offsets)
            yield pa.record_batch([pa.array(c) for c in (keys[text + first], at, gram, context)], ["key", "at", "gram", "context"])


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, rows = batch.column("key").to_pylist(), []
        for key, text, anchors in zip(keys, batch.column("text"), batch.column("anchors").to_pylist()):
            text = memoryview(text.as_buffer())
            for anchor in anchors:
                at = anchor["at"]
                piece = bytes(max(0, BEFORE - at)) + bytes(text[max(0, at - BEFORE) : at + LENGTH])
                rows.append((anchor["task"], key, at, len(piece), piece.ljust(BEFORE + LENGTH, b"\0")))
            if len(rows) > 10_000:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], _CONTEXT_COLUMNS)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], _CONTEXT_COLUMNS)


_CONTEXT_COLUMNS = ["task", "key", "at", "end", "bytes"]


def matching_strings(
    contexts: np.ndarray, begins: np.ndarray, ends: np.ndarray, groups: np.ndarray, places: np.ndarray, earlier: bool
) -> np.ndarray:
    """Which strings of each context start elsewhere too (with ``earlier``: at an earlier place).

    ``contexts`` has a row of bytes per context, of which ``begins .. ends`` are text.  Contexts
    meet within ``groups``, and ``places`` order them.  Column ``r`` of the result stands for
    the string that starts ``r`` bytes into the context.
    """
    n, width = contexts.shape
    up, down = power_tables(width)
    prefix = np.zeros((n, width + 1), np.uint64)
    np.cumsum(_VALUES[contexts] * up[:width], axis=1, dtype=np.uint64, out=prefix[:, 1:])
    found = np.zeros((n, OFFSETS), bool)
    suffixes = np.ascontiguousarray(contexts[:, BEFORE:]).view(f"S{width - BEFORE}").ravel()
    order = np.argsort(suffixes, kind="stable")
    order = order[np.argsort(groups[order], kind="stable")]
    for start in range(BEFORE, -1, -1):
        if start < BEFORE:
            order = order[np.argsort(groups[order] * 256 + contexts[order, start], kind="stable")]
        row = order[(begins[order] <= start) & (ends[order] >= start + LENGTH)]
        if len(row) < 2:
            continue
        strings = prefix[row, start + LENGTH] - prefix[row, start]
        first = np.flatnonzero(np.append(True, (strings[1:] != strings[:-1]) | (groups[row[1:]] != groups[row[:-1]])))
        size = np.diff(np.append(first, len(row)))
        if earlier:
            found[row, start] = places[row] > np.repeat(np.minimum.reduceat(places[row], first), size)
        else:
            found[row, start] = np.repeat(size > 1, size)
    return found


def _matched_spans(earlier: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches, "task"):
            keys, at, ends = (table.column(c).to_numpy() for c in ("key", "at", "end"))
            contexts = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8).reshape(-1, BEFORE + LENGTH)
            groups = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
            places = np.empty(len(at), np.int64)
            places[np.lexsort((at, keys))] = np.arange(len(at))
            found = matching_strings(contexts, np.maximum(0, BEFORE - at), ends, groups, places, earlier)
            change = np.diff(found.astype(np.int8), axis=1, prepend=0, append=0)
            (row, begin), (_, end) = np.nonzero(change == 1), np.nonzero(change == -1)
            from_ = at[row] - BEFORE + begin
            yield pa.record_batch([pa.array(c) for c in (keys[row], from_, from_ + end - begin + LENGTH - 1)], ["key", "begin", "end"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
            text = memoryview(text.as_buffer())
            merged: list[list[int]] = []
            for begin, end in sorted((max(0, s["begin"]), min(len(text), s["end"])) for s in found or ()):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([begin, end])
            edges = [0, *(e for span in merged for e in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"begin": a, "end": b} for a, b in merged])
        columns = [batch.column("id"), batch.column("n_bytes"), pa.array(kept, pa.binary()), pa.array(spans, batch.column("spans").type)]
        yield pa.record_batch(columns, ["id", "n_bytes", "kept", "spans"])


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_first: bool = True) -> DataFrame:
    """Cut every string of ``LENGTH`` bytes that the corpus holds more than once.

    With ``keep_first`` the first place of each string stays, in an arbitrary but fixed order of
    documents; otherwise all its places are cut.  Places may overlap and lie in one document, but
    strings never cross documents, and they are judged on the input.  Returns a row per input
    row: the id, ``n_bytes``, ``kept`` (the bytes left, which may not be whole characters) and
    ``spans`` (the maximal stretches cut, as ``begin`` and ``end`` in bytes).

    NULL texts count as empty, and texts under ``LENGTH`` bytes stay whole.  Ids may be NULL or
    repeated.  Rows that repeat both id and text count as copies, and lose the same bytes.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    anchors = rows.select("key", "text").mapInArrow(_anchor_rows, "key long, at long, gram long, context long")
    grams = anchors.groupBy("gram").agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
    grams = materialize(grams.where("n > 1").select("gram", (F.col("low") != F.col("high")).alias("several")), "repeats")
    anchors = materialize(anchors.join(grams, "gram"), "repeats")
    groups = anchors.groupBy("gram", "several", "context").agg(F.min(F.struct("key", "at")).alias("first"), F.count("*").alias("n"))
    groups = materialize(groups, "repeats")
    settled = anchors.join(groups.where("n > 1").select("gram", "context", "first"), ["gram", "context"])
    if keep_first:
        settled = settled.where(F.struct("key", "at") != F.col("first"))
    settled = settled.select("key", (F.col("at") - BEFORE).alias("begin"), (F.col("at") + LENGTH).alias("end"))
    distinct = groups.where("several").select("first.key", "first.at", "gram", F.xxhash64("first").alias("place"))
    met = block_tasks(distinct, "gram", "place", BLOCK_ROWS)
    wanted = met.groupBy("key").agg(F.collect_list(F.struct(F.col("at").cast("int").alias("at"), "task")).alias("anchors"))
    contexts = rows.select("key", "text").join(wanted, "key").mapInArrow(
        _context_rows, "task long, key long, at long, end long, bytes binary"
    )
    matched = by_task(contexts).mapInArrow(_matched_spans(keep_first), "key long, begin long, end long")
    spans = settled.union(matched).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    kind = rows.schema["id"].dataType.simpleString()
    cut = rows.withColumn("n_bytes", F.octet_length("text").cast("long")).join(spans, "key", "left").mapInArrow(
        _cut, f"id {kind}, n_bytes long, kept binary, spans array<struct<begin:long,end:long>>"
    )
    return cut.withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 200-byte strings that start at more than one place."""
    cut = remove_repeats(read_table(spark, folder, "documents"), keep_first=False)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
