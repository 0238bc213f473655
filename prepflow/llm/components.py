"""Connected components of large link tables, and pairwise work on groups in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepflow.workspace import materialize


def _least_neighbours(links: DataFrame, node: str, other: str) -> DataFrame:
    return links.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` holds pairs ``(a, b)`` of integer nodes; direction, repeats, NULLs and links of a
    node with itself do not matter.  Returns ``(node, component)`` for the nodes with a link to
    another node, an empty table without links.

    The links are rewired in alternating steps (each node's larger neighbours to its smallest
    neighbour, then all its smaller ones) until every component is a star around its smallest
    node.  Each step aggregates before it joins, and its result is written to the shared
    folder, so neither a hub with very many links nor a lost executor holds the job up.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "components",
    )
    state = None
    while True:
        both = edges.select("hi", "lo").union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = _least_neighbours(both, "hi", "lo").select("node", F.least("node", "least").alias("least"))
        edges = (
            both.join(least, both.hi == least.node)
            .where("lo > hi")
            .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
            .distinct()
        )
        least = _least_neighbours(edges, "hi", "lo")
        joined = edges.join(least, edges.hi == least.node)
        edges = materialize(
            joined.select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo"))
            .where("hi <> lo")
            .distinct(),
            "components",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct()
            )
        state = now


def block_tasks(rows: DataFrame, group: str, member: str, block_rows: int, least_rows: int = 2, with_blocks: bool = False) -> DataFrame:
    """Lay out groups for comparison of all their members, in tasks of bounded size.

    Groups with fewer than ``least_rows`` rows are left out.  A group of up to ``block_rows`` rows becomes one
    task.  A larger one is dealt into blocks of about that size, and every two blocks meet in
    one task, so that all members meet although no task holds the whole group.  The result has
    the columns of ``rows`` and ``task``; ``by_task`` brings the rows of a task together.
    ``with_blocks`` adds a row's own ``block``, the ``partner`` it meets there and all ``blocks``.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_rows")).where(F.col("_rows") >= least_rows)
    blocks = F.ceil(F.col("_rows") / block_rows).cast("int")
    dealt = rows.join(sizes, group).withColumn("_blocks", blocks)
    dealt = dealt.withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    others = F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("_blocks") - 1), F.col("_own"))
    )
    task = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    blocks = [F.col("_own").alias("block"), F.col("_other").alias("partner"), F.col("_blocks").alias("blocks")]
    dealt = dealt.withColumn("_other", F.explode(others)).withColumn("task", task)
    return dealt.select(*rows.columns, "task", *(blocks if with_blocks else []))


def by_task(rows: DataFrame) -> DataFrame:
    """Partition and order rows by ``task``, as ``whole_groups`` expects them."""
    return rows.repartition("task").sortWithinPartitions("task")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup ordered record batches so that no group of equal ``key`` is cut.

    Yields tables of whole groups together with the borders of the groups in them.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if held and cut == 0 and held[-1].column(key)[-1].as_py() == keys[0]:
            held.append(batch)
            continue
        held.append(batch.slice(0, cut))
        yield from _bordered(held, key)
        held = [batch.slice(cut)]
    if held:
        yield from _bordered(held, key)


def _bordered(batches: list[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    table = pa.Table.from_batches(batches).combine_chunks()
    if table.num_rows:
        keys = table.column(key).to_numpy()
        yield table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


class Forest:
    """Sets of local rows that are merged link by link."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def merge(self, x: int, y: int) -> bool:
        """Merge the sets of ``x`` and ``y``; False when they were one already."""
        x, y = self.root(x), self.root(y)
        if x == y:
            return False
        self.parent[max(x, y)] = min(x, y)
        return True
