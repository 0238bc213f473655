"""Near-duplicate vectors, found by search in a robust-pruned neighbour graph.

1. Equal vectors become one, with a count.
2. Vectors are dealt to shards around centres drawn from the data.  Each goes to its home, the
   nearest centre, and as a guest to the next nearest, so shards overlap.
3. Each shard builds a flat graph: a vector's neighbours are pruned so that each kept one is
   much closer to it than to the others kept.  The lists of a vector from all its shards are
   united.
4. Each vector searches its home shard over the united lists: greedily from the medoid, then
   from every vector in range to all of its neighbours.  What is found is verified by the
   cosine in double precision.  A link to a guest whose own home the vector does not visit
   counts for the guest too.
5. Links are counted by brute force for one block of vectors after another, until there are
   enough to judge.  If too few were found, everything is repeated with twice the overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.components import block_tasks, by_task, connected_components, whole_groups
from prepflow.sources.readers import read_table
from prepflow.workspace import materialize

#: Vectors at home in a shard on average, and rows of a block when a shard holds more.  With its
#: guests, a shard of average size still fits one block.
SHARD_ROWS, BLOCK_ROWS = 500, 2500

#: Centres at most, in expectation; beyond that shards grow and are searched in blocks.
CENTRES = 20_000

#: Nearest centres that take in a vector, to begin with.
OVERLAP = 3

#: Graph: candidates and neighbours of a vector, and how strictly neighbours are pruned.
CANDIDATES, NEIGHBOURS, PRUNING = 48, 24, 1.2

#: Greedy search: vectors expanded beyond the best one.  Range search also passes through vectors
#: this much below the threshold.
BEAM, MARGIN = 6, 0.03

#: Vectors audited by brute force at first and at once at most, links that end the audit, and the
#: share of them that must have been found.
AUDITED, AUDITED_AT_ONCE, AUDITED_LINKS, RECALL = 200, 2000, 1000, 0.99


def _plain_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as the bytes of doubles; NULL for those that cannot link."""
    for batch in batches:
        found = []
        for vector in batch.column("vector"):
            values = None
            if vector.is_valid and len(vector.values):
                values = vector.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
                values = values.tobytes() if np.isfinite(values).all() and values.any() else None
            found.append(values)
        yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array(found, pa.binary())], ["id", "label", "vector"])


def unit_vectors(values: list[bytes]) -> np.ndarray:
    """Rows of unit length from the bytes of doubles."""
    rows = np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def build_graph(near: np.ndarray) -> np.ndarray:
    """Pruned neighbour lists from the similarities of all vectors of a shard; -1 fills them up.

    The candidates are the nearest vectors and some at random, which tie distant parts together.
    """
    n = len(near)
    if n == 1:
        return np.full((1, 1), -1)
    nearest = near.copy()
    np.fill_diagonal(nearest, -2)
    count = min(CANDIDATES, n - 1)
    pool = np.argpartition(-nearest, count - 1, axis=1)[:, :count]
    pool = np.hstack([pool, np.random.default_rng(0).integers(0, n, (n, CANDIDATES // 4))])
    row = np.arange(n)[:, None]
    apart = np.sqrt(np.maximum(0, 2 - 2 * near))
    distance = np.where(pool == row, np.inf, apart[row, pool])
    lists = np.full((n, NEIGHBOURS), -1)
    for place in range(NEIGHBOURS):
        best = distance.argmin(axis=1)
        has = np.isfinite(distance[np.arange(n), best])
        if not has.any():
            break
        chosen = pool[np.arange(n), best]
        lists[has, place] = chosen[has]
        pruned = (PRUNING * apart[chosen[:, None], pool] <= apart[row, pool]) | (pool == chosen[:, None])
        distance[pruned | ~has[:, None]] = np.inf
    return lists


def range_search(near: np.ndarray, lists: list[np.ndarray], queries: np.ndarray, threshold: float) -> np.ndarray:
    """All vectors within ``threshold`` that each query reaches over the graph, as a matrix.

    Links are followed both ways, so that no vector is out of reach of its own neighbours.
    """
    n = len(near)
    node = np.repeat(np.arange(n), [len(x) for x in lists])
    other = np.concatenate([np.asarray(x, np.int64) for x in lists])
    source, target = np.concatenate([node, other]), np.concatenate([other, node])
    order = np.argsort(source, kind="stable")
    target, first = target[order], np.searchsorted(source[order], np.arange(n + 1))
    degree = np.diff(first)
    score, rows = near[queries], np.arange(len(queries))
    seen, done = np.zeros((len(queries), n), bool), np.zeros((len(queries), n), bool)

    def expand(query: np.ndarray, node: np.ndarray) -> None:
        done[query, node] = True
        count = degree[node]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        seen[np.repeat(query, count), target[np.repeat(first[node], count) + step]] = True

    seen[:, near.sum(axis=1).argmax()] = True
    active = rows
    while len(active):
        open_ = np.where(seen[active] & ~done[active], score[active], -2)
        best = open_.argmax(axis=1)
        value = open_[np.arange(len(active)), best]
        better = (done[active] & (score[active] > value[:, None])).sum(axis=1)
        going = (value > -2) & (better < BEAM)
        active = active[going]
        expand(active, best[going])
    done[:] = False
    while True:
        query, node = np.nonzero(seen & ~done & (score >= threshold - MARGIN))
        if not len(query):
            return seen & (score >= threshold)
        for start in range(0, len(query), 100_000):
            expand(query[start : start + 100_000], node[start : start + 100_000])


def _graph_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, borders in whole_groups(batches, "task"):
        ids, vectors = table.column("id").to_numpy(), table.column("vector").to_pylist()
        for start, end in zip(borders, borders[1:]):
            units, own = unit_vectors(vectors[start:end]), ids[start:end]
            lists = [own[x[x >= 0]] for x in build_graph(units @ units.T)]
            yield pa.record_batch([pa.array(own), pa.array(lists, pa.list_(pa.int64()))], ["id", "neighbours"])


def _search_rows(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches, "task"):
            vectors, neighbours = table.column("vector").to_pylist(), table.column("neighbours").to_pylist()
            names = ("id", "copies", "home", "block", "partner", "blocks")
            columns = {c: table.column(c).to_numpy() for c in names}
            for start, end in zip(borders, borders[1:]):
                c = {k: v[start:end] for k, v in columns.items()}
                queries = np.flatnonzero(c["home"])
                if not len(queries):
                    continue
                units = unit_vectors(vectors[start:end])
                order = np.argsort(c["id"])
                lists = []
                for x in neighbours[start:end]:
                    place = order[np.minimum(np.searchsorted(c["id"], x, sorter=order), end - start - 1)]
                    lists.append(place[c["id"][place] == np.array(x, np.int64)])
                found = range_search(units @ units.T, lists, queries, threshold)
                found[:, queries] |= found[:, queries].T
                found[np.arange(len(queries)), queries] = True
                centres = pc.list_flatten(table.column("centres").slice(start, end - start)).to_numpy().reshape(end - start, -1)
                searches = np.zeros(found.shape, bool)
                for visited in centres[queries].T:
                    searches |= visited[:, None] == centres[:, 0]
                own, partner, blocks = (c[k][queries] for k in ("block", "partner", "blocks"))
                counted = found & ((c["block"] != own[:, None]) | (partner == (own + 1) % blocks)[:, None])
                counted[np.arange(len(queries)), queries] = False
                local, highest = c["id"].copy(), np.iinfo(np.int64).max
                while True:
                    lower = local.copy()
                    lower[queries] = np.where(found, local, highest).min(axis=1)
                    lower = np.minimum(lower, np.where(found, lower[queries][:, None], highest).min(axis=0))
                    if (lower == local).all():
                        break
                    local = lower
                given = counted & ~searches
                links, partners = c["copies"][queries] @ given, given.sum(axis=0)
                links[queries] += counted @ c["copies"]
                partners[queries] += counted.sum(axis=1)
                met = found.any(axis=0)
                columns_out = [pa.array(x[met]) for x in (c["id"], links, partners, local)]
                yield pa.record_batch(columns_out, ["id", "links", "partners", "least"])

    return run


def _shards(classes: DataFrame, centres: dict[tuple, tuple[np.ndarray, np.ndarray]], overlap: int) -> DataFrame:
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, vectors = batch.column("label").to_pylist(), batch.column("vector").to_pylist()
            groups: dict[tuple, list[int]] = {}
            for i, (label, vector) in enumerate(zip(labels, vectors)):
                groups.setdefault((label, len(vector)), []).append(i)
            row, shard, home, visited = [], [], [], []
            for key, rows in groups.items():
                names, units = shared.value.get(key, (np.array([-1]), None))
                count = min(overlap, len(names))
                near = np.zeros((len(rows), 1)) if units is None else unit_vectors([vectors[i] for i in rows]) @ units.T
                nearest = np.argsort(-near, axis=1, kind="stable")[:, :count]
                row.append(np.repeat(rows, count))
                shard.append(names[nearest].ravel())
                home.append(np.tile(np.arange(count) == 0, len(rows)))
                borders = pa.array(np.arange(len(rows) * count + 1) * count, pa.int32())
                visited.append(pa.ListArray.from_arrays(borders, pa.array(np.repeat(names[nearest], count, axis=0).ravel())))
            row = pa.array(np.concatenate(row))
            kept = [batch.column(c).take(row) for c in ("id", "label", "vector", "copies")]
            columns = [*kept, pa.array(np.concatenate(shard)), pa.array(np.concatenate(home)), pa.concat_arrays(visited)]
            yield pa.record_batch(columns, ["id", "label", "vector", "copies", "centre", "home", "centres"])

    dealt = classes.mapInArrow(run, "id long, label string, vector binary, copies long, centre long, home boolean, centres array<long>")
    return dealt.withColumn("shard", F.xxhash64("label", F.length("vector"), "centre")).drop("label", "centre")


def _true_links(classes: DataFrame, queries: list, threshold: float) -> int:
    """Links of some vectors to all others, by brute force."""
    by_group: dict[tuple, list] = {}
    for q in queries:
        by_group.setdefault((q.label, len(q.vector)), []).append(q)
    targets = {k: (np.array([q.id for q in v]), unit_vectors([bytes(q.vector) for q in v])) for k, v in by_group.items()}
    shared = classes.sparkSession.sparkContext.broadcast(targets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, count = batch.column("id").to_numpy(), batch.column("vector").to_pylist(), 0
            groups: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(batch.column("label").to_pylist(), map(len, vectors))):
                groups.setdefault(key, []).append(i)
            for key in groups.keys() & shared.value.keys():
                (names, units), rows = shared.value[key], groups[key]
                near = units @ unit_vectors([vectors[i] for i in rows]).T >= threshold
                count += int((near & (names[:, None] != ids[rows])).sum())
            yield pa.record_batch([pa.array([count])], ["n"])

    return classes.select("id", "label", "vector").mapInArrow(run, "n long").agg(F.sum("n")).first()[0] or 0


def _audit(classes: DataFrame, found: DataFrame, threshold: float) -> float | None:
    """Share of the true links that the search found; None when no vector has any.

    Blocks of vectors are audited until they have ``AUDITED_LINKS`` links or all are done.
    """
    n, whole = classes.count(), 1 << 40
    place = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(whole))
    true, have, done, size = 0, 0, 0, AUDITED
    while true < AUDITED_LINKS and done < whole:
        upto = min(whole, done + -(-whole * size // max(n, 1)))
        block = (place >= done) & (place < upto)
        true += _true_links(classes, classes.where(block).collect(), threshold)
        have += found.where(block).agg(F.sum("partners")).first()[0] or 0
        done, size = upto, min(2 * size, AUDITED_AT_ONCE)
    return have / true if true else None


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", threshold: float = 0.98
) -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more.

    Returns a row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, its own included) and ``kept`` (true for
    that vector).  Rows without a label, and vectors that are NULL, empty, zero, or hold NULL or
    non-finite components, link with nothing; so do vectors of different lengths.  A row without
    an id links with nothing, keeps a NULL component and is kept.  Ids are integers; repeated ids
    count as one vector in components.  Every pair returned as linked is verified; the search may
    miss pairs, and is repeated with more overlap until an audit finds ``RECALL`` of them.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).alias("vector")
    )
    plain = materialize(rows.mapInArrow(_plain_vectors, "id long, label string, vector binary"), "embedding_dups")
    usable = plain.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    per_vector = ["label", "vector"]
    classes = materialize(usable.groupBy(*per_vector).agg(F.min("id").alias("id"), F.count("*").alias("copies")), "embedding_dups")
    one_in = max(SHARD_ROWS, classes.count() // CENTRES)
    chosen: dict[tuple, list] = {}
    for r in classes.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).select("id", *per_vector).collect():
        chosen.setdefault((r.label, len(r.vector)), []).append((r.id, bytes(r.vector)))
    centres = {k: (np.array([i for i, _ in v]), unit_vectors([x for _, x in v])) for k, v in chosen.items()}
    most = max((len(v) for v in chosen.values()), default=1)
    overlap = OVERLAP
    while True:
        dealt = materialize(_shards(classes, centres, overlap), "embedding_dups")
        graph = by_task(block_tasks(dealt.select("id", "vector", "shard"), "shard", "id", BLOCK_ROWS))
        graph = graph.mapInArrow(_graph_rows, "id long, neighbours array<long>")
        united = graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_set("neighbours"))).alias("neighbours"))
        united = materialize(united, "embedding_dups")
        met = by_task(block_tasks(dealt.join(united, "id"), "shard", "id", BLOCK_ROWS, with_blocks=True))
        found = materialize(met.mapInArrow(_search_rows(threshold), "id long, links long, partners long, least long"), "embedding_dups")
        if overlap >= most:
            break
        recall = _audit(classes, found, threshold)
        if recall is None or recall >= RECALL:
            break
        overlap *= 2
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "id")
    linked = classes.join(links, "id", "left").join(component, "id", "left").select(
        *per_vector, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    result = plain.join(linked, per_vector, "left")
    usable = F.col("id").isNotNull()
    result = result.select(
        F.col("id").alias(id_column),
        F.when(usable, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(usable, F.coalesce("component_id", "id")).alias("component_id"),
    )
    return result.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings of equal label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
