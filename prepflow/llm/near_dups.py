"""Near-duplicate documents: one-permutation MinHash with optimal densification.

1. Every text becomes the set of its distinct word shingles.  Texts with equal sets form a
   class, and only one document of each class goes on, so thousands of exact copies cost as
   much as one.
2. One hash per shingle fills the bins of a signature; empty bins borrow from bins picked by a
   fixed random sequence.  Bands of the signature are the keys of buckets.
3. In each bucket the signatures are compared, and documents that look similar enough are tied
   together with star-shaped edges.  This gives families that hold every possible link.
4. In each family the links are confirmed on the full shingle sets.

Steps 3 and 4 never write out pairs: groups are compared inside tasks of bounded size
(``components.block_tasks``), which return only the edges of a spanning forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.components import Forest, block_tasks, by_task, connected_components, whole_groups
from prepflow.llm.words import distinct_by_text, mix, shingle_hashes, text_pieces, word_hashes, word_spans
from prepflow.sources.readers import read_table
from prepflow.workspace import materialize

#: Signature layout.  At similarity 0.85 a pair shares no band with probability 4e-7, at 0.8 with 5e-5.
BANDS, BAND_BINS = 25, 5
BINS = BANDS * BAND_BINS

#: Share of equal bins below which a pair is not looked at again, at a required similarity of 0.8 or more.
LIKELY = 0.6

#: Documents compared with each other in one task.
BLOCK_ROWS = 1000


def signatures(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """One-permutation signatures, 16 bits a bin, of ``n`` sets of hashes ordered by set and hash.

    The upper half of a hash picks its bin, so the first hash of each bin is the smallest.  An
    empty bin takes the value of the first filled bin in a random sequence that depends only on
    the bin; after many fruitless draws, of the next filled bin.  Empty sets stay all zero.
    """
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(hashes), bool)
    first[1:] = (bins[1:] != bins[:-1]) | (owners[1:] != owners[:-1])
    values, filled = np.zeros((n, BINS), np.uint16), np.zeros((n, BINS), bool)
    values[owners[first], bins[first]] = (hashes[first] & np.uint64(0xFFFF)).astype(np.uint16)
    filled[owners[first], bins[first]] = True
    row, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    draw = 0
    while len(row):
        draw += 1
        if draw <= 4 * BINS:
            source = (mix(empty.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(draw)) % np.uint64(BINS)).astype(np.int64)
        else:
            source = (empty + draw) % BINS
        found = filled[row, source]
        values[row[found], empty[found]] = values[row[found], source[found]]
        row, empty = row[~found], empty[~found]
    return values


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text: first text, end, hashes, owners and borders of the texts."""
    for first, end, data, offsets in text_pieces(texts):
        starts, firsts = word_spans(data, offsets)
        hashes, owners = distinct_by_text(*shingle_hashes(word_hashes(data, starts), firsts, size))
        yield first, end, hashes, owners, np.searchsorted(owners, np.arange(end - first + 1))


def _binary_rows(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """A binary value per row from consecutive numbers; ``borders`` count numbers."""
    offsets = pa.py_buffer((borders * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(borders) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _set_sums(hashes: np.ndarray, borders: np.ndarray, salt: int) -> np.ndarray:
    """A fingerprint of each set that does not depend on order."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
    return mix(total[borders[1:]] - total[borders[:-1]]).view(np.int64)


def _sketches(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, owners, borders in _shingle_sets(batch.column(1), size):
                values = signatures(hashes, owners, end - first)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(np.diff(borders)),
                        pa.array(_set_sums(hashes, borders, 1)),
                        pa.array(_set_sums(hashes, borders, 2)),
                        _binary_rows(values, np.arange(end - first + 1) * BINS),
                    ],
                    ["id", "n_shingles", "set_1", "set_2", "signature"],
                )

    return run


def _full_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, _, borders in _shingle_sets(batch.column("text"), size):
                keep = [batch.column(c).slice(first, end - first) for c in ("id", "family", "signature")]
                yield pa.record_batch([*keep, _binary_rows(hashes, borders)], ["id", "family", "signature", "shingles"])

    return run


def _alike(signature_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows whose signatures agree in enough bins, and in how many."""
    found = []
    for x in range(len(signature_rows) - 1):
        equal = np.count_nonzero(signature_rows[x + 1 :] == signature_rows[x], axis=1)
        y = np.flatnonzero(equal >= LIKELY * BINS)
        if len(y):
            found.append((np.full(len(y), x), y + x + 1, equal[y]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(c) for c in zip(*found))


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(edges, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])


def _rows_of(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), dtype) for chunk in column.chunks for v in chunk]


def _likely_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of the pairs with similar signatures in each bucket."""
    for table, borders in whole_groups(batches, "task"):
        ids = table.column("id").to_numpy()
        rows = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, BINS)
        edges = []
        for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if end - start == 2:
                if np.count_nonzero(rows[start] == rows[start + 1]) >= LIKELY * BINS:
                    edges.append((ids[start], ids[start + 1]))
                continue
            forest = Forest(end - start)
            for x, y, _ in zip(*(c.tolist() for c in _alike(rows[start:end]))):
                if forest.merge(x, y):
                    edges.append((ids[start + x], ids[start + y]))
        yield _edge_batch(edges)


def _confirmed_edges(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A spanning forest of the true links in each family: likeliest pairs first, on full sets."""
        for table, borders in whole_groups(batches, "task"):
            ids = table.column("id").to_numpy()
            rows = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, BINS)
            sets = _rows_of(table.column("shingles"), np.uint64)
            edges = []
            for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
                forest = Forest(end - start)
                left, right, equal = _alike(rows[start:end])
                order = np.argsort(-equal, kind="stable")
                for x, y in zip(left[order].tolist(), right[order].tolist()):
                    if forest.root(x) == forest.root(y):
                        continue
                    a, b = sets[start + x], sets[start + y]
                    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                        continue
                    both = np.concatenate([a, b])
                    both.sort()
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    if 100 * shared >= percent * (len(both) - shared):
                        forest.merge(x, y)
                        edges.append((ids[start + x], ids[start + y]))
            yield _edge_batch(edges)

    return run


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, A-Z taken as a-z.  Returns a row
    per input row: the id, ``n_shingles`` (size of its set), ``component_id`` (smallest id that
    can be reached over links, its own included) and ``kept`` (true for that document).

    A text with fewer than ``shingle_words`` words has one shingle, all its words.  NULL, empty
    and blank texts have none and link with nothing.  Ids are integers.  Rows that share an id
    count as one document with all their links; a row without an id keeps a NULL component and
    is kept.  Other columns are ignored, and an empty table gives an empty result.
    ``percent`` must be at least 80, for which the signatures are laid out.
    """
    if percent < 80:
        raise ValueError("the signatures are laid out for a similarity of 80 percent or more")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketched = materialize(
        rows.mapInArrow(_sketches(shingle_words), "id long, n_shingles long, set_1 long, set_2 long, signature binary"),
        "near_dups",
    )
    per_set = ["set_1", "set_2", "n_shingles"]
    classes = materialize(
        sketched.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy(*per_set)
        .agg(F.min("id").alias("first_id"), F.min("signature").alias("signature")),
        "near_dups",
    )
    band = F.expr(
        f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, substring(signature, b * {2 * BAND_BINS} + 1, {2 * BAND_BINS})))"
    )
    firsts = classes.select(F.col("first_id").alias("id"), "signature")
    buckets = firsts.select("id", F.explode(band).alias("bucket"))
    met = by_task(block_tasks(buckets, "bucket", "id", BLOCK_ROWS).join(firsts, "id"))
    families = connected_components(met.mapInArrow(_likely_edges, "a long, b long")).withColumnsRenamed(
        {"node": "id", "component": "family"}
    )
    members = materialize(
        rows.join(families.join(firsts, "id"), "id").mapInArrow(
            _full_sets(shingle_words), "id long, family long, signature binary, shingles binary"
        ),
        "near_dups",
    )
    links = by_task(block_tasks(members, "family", "id", BLOCK_ROWS)).mapInArrow(_confirmed_edges(percent), "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "first_id")
    component = (
        classes.join(linked, "first_id", "left")
        .select(*per_set, F.coalesce("component", "first_id").alias("component_id"))
    )
    found = sketched.drop("signature").join(component, per_set, "left")
    found = found.withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
    return found.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85 on five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
