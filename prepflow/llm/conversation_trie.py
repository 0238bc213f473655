"""Prefix trie of conversations: how many share each opening, and how much text the sharing saves.

Every distinct sequence of first turns is a node.  It is known by a digest that grows turn by
turn, so a prefix and its parent can be named without holding the texts.  Nodes are dealt into
shards of whole subtrees.  A shard gives each of its digests a slot by a minimal perfect hash,
keeps counts in flat arrays by slot, and adds them up through the slots of the parents, deepest
nodes first.  The few nodes above all shards form the top of the trie; what the shards found
below them is added up there in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepflow.llm.components import by_task, whole_groups
from prepflow.llm.words import mix
from prepflow.operators.stats import running_sums
from prepflow.workspace import materialize

#: Turns below a node from which on it belongs to the top, and nodes that the top holds at most.
SHARD_TURNS, TOP_NODES = 1 << 10, 1 << 20

_LANES = ["lane0", "lane1", "lane2"]
_WORD = r"[^\x20\x09-\x0D]+"

NODE_TYPE = (
    "a bigint, b bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint"
)


class SlotTable:
    """Minimal perfect hash of distinct 128-bit digests: slots 0 to n - 1, each holding its digest.

    Digests that fall alone into a place of the first level keep it; the others go on to a next,
    smaller level, until none is left.  ``find`` compares the digest in the slot, so digests that
    are not in the table get -1.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.slots = np.empty(len(a), np.int64)
        left, placed = np.arange(len(a)), 0
        while len(left):
            places = np.full(2 * len(left) + 6, -1, np.int64)
            at = self._places(a[left], b[left], len(self.levels), len(places))
            alone = np.bincount(at, minlength=len(places))[at] == 1
            found = left[alone]
            self.slots[found] = np.arange(placed, placed + len(found))
            places[at[alone]] = self.slots[found]
            self.levels.append(places)
            left, placed = left[~alone], placed + len(found)
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self.a[self.slots], self.b[self.slots] = a, b

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = mix(np.array([level + 1], np.uint64))
        return (mix(a.view(np.uint64) ^ mix(b.view(np.uint64) + seed)) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Slot of each digest, -1 for those not in the table."""
        a, b = np.ascontiguousarray(a), np.ascontiguousarray(b)
        slots = np.full(len(a), -1, np.int64)
        left = np.arange(len(a))
        for level, places in enumerate(self.levels):
            slots[left] = places[self._places(a[left], b[left], level, len(places))]
            left = left[slots[left] < 0]
        known = np.flatnonzero(slots >= 0)
        slots[known[(self.a[slots[known]] != a[known]) | (self.b[slots[known]] != b[known])]] = -1
        return slots


def add_up(nodes: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Children, leaves and saved words of nodes, each over its whole subtree, and parents' rows.

    ``nodes`` has digests ``a`` and ``b``, those of the parents ``pa`` and ``pb``, ``depth``,
    ``n_convs`` and ``words``, and what is known to lie below each node already: ``n_children``,
    ``n_leaves`` and ``saved_tokens``.  The parent's row is -1 where the parent is elsewhere.
    """
    table = SlotTable(nodes["a"], nodes["b"])
    row_of = np.argsort(table.slots)
    parent = table.find(nodes["pa"], nodes["pb"])[row_of]
    depth = nodes["depth"][row_of]
    inside = parent >= 0
    children = nodes["n_children"][row_of].copy()
    np.add.at(children, parent[inside], 1)
    leaves = nodes["n_leaves"][row_of] + (children == 0)
    saved = nodes["saved_tokens"][row_of] + (nodes["n_convs"][row_of] - 1) * nodes["words"][row_of]
    deepest_first = np.flatnonzero(inside)
    deepest_first = deepest_first[np.argsort(-depth[deepest_first], kind="stable")]
    borders = np.flatnonzero(np.diff(depth[deepest_first])) + 1
    for level in np.split(deepest_first, borders):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    found = {"n_children": children, "n_leaves": leaves, "saved_tokens": saved}
    parents = np.where(inside, row_of[parent], -1) if len(parent) else parent
    return {name: values[table.slots] for name, values in found.items()}, parents[table.slots]


def _digest(depth: Column, lanes: list[Column]) -> tuple[Column, Column]:
    return F.xxhash64(depth, *lanes), F.xxhash64(*lanes[::-1], depth)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn with the digests of the prefix it ends and of the prefix before it.

    Columns conv_id, depth, a, b, pa, pb, words and ``left``, the turns from this one on.  Positions
    and digests are running sums, so that a conversation of any length spreads over tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = F.struct("turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"), F.monotonically_increasing_id().alias("copy"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", order.alias("at"), F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words"))
    placed = running_sums(rows.withColumn("depth", F.lit(1).cast("bigint")), ["conv_id"], F.col("at"), ["depth"])
    lanes = [F.shiftrightunsigned(F.xxhash64(F.lit(k), "depth_upto", "at.x", "at.y"), 24).alias(c) for k, c in enumerate(_LANES)]
    placed = placed.select("conv_id", F.col("depth_upto").alias("depth"), "words", *lanes)
    summed = running_sums(placed, ["conv_id"], F.col("depth"), _LANES)
    a, b = _digest(F.col("depth"), [F.col(f"{c}_upto") for c in _LANES])
    pa_, pb = _digest(F.col("depth") - 1, [F.col(f"{c}_upto") - F.col(c) for c in _LANES])
    lengths = summed.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    steps = summed.join(lengths, "conv_id")
    return steps.select("conv_id", "depth", a.alias("a"), b.alias("b"), pa_.alias("pa"), pb.alias("pb"), "words", (F.col("turns") - F.col("depth") + 1).alias("left"))


def _arrays(table: pa.Table, names: list[str]) -> dict[str, np.ndarray]:
    return {name: table.column(name).to_numpy() for name in names}


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, shard_turns: int = SHARD_TURNS, top_nodes: int = TOP_NODES) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id bigint, turn, role, text).

    Turns are ordered by ``turn``, NULL first; turns with the same number follow by a hash of role
    and text, and repeated rows are repeated turns.  NULL roles and texts count as empty, and rows
    without a conv_id are left out.  ``members`` may name further conversations (conv_id), which
    have no turns unless ``turns`` has some.  Returns one row per node:

    * ``conv_id``, the smallest conversation through it, and ``depth``; together they are its key;
    * ``parent_conv_id``, the ``conv_id`` of its parent, NULL for the root;
    * ``n_convs`` conversations through it, ``n_children``, and ``n_leaves`` of its subtree;
    * ``saved_tokens``: words of its subtree that need not be stored or read again for each sharer;
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending with commas.

    The root has depth 0; without any conversation the result is empty.
    """
    spark = turns.sparkSession
    steps = materialize(_prefixes(turns), "conversation_trie")
    everyone = steps.where("depth = 1").select("conv_id")
    if members is not None:
        everyone = everyone.union(members.where("conv_id IS NOT NULL").select("conv_id")).distinct()
    everyone = materialize(everyone, "conversation_trie")
    n_convs, smallest = everyone.agg(F.count("*"), F.min("conv_id")).first()
    zero = F.lit(0).cast("bigint")
    root = [c.alias(n) for c, n in zip(_digest(zero, [zero] * 3), "ab")]

    nodes = materialize(
        steps.groupBy("a", "b").agg(
            F.min("pa").alias("pa"), F.min("pb").alias("pb"), F.min("depth").alias("depth"), F.min("words").alias("words"),
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("left").alias("below"),
        ),
        "conversation_trie",
    )
    # Below a node lie at most as many nodes as turns, so larger shards make for fewer nodes above them.
    while nodes.where(F.col("below") > shard_turns).count() >= top_nodes:
        shard_turns *= 2
    top = nodes.where(F.col("below") > shard_turns).drop("below")
    counted = [F.lit(v).cast("bigint").alias(n) for v, n in ((0, "depth"), (0, "words"), (n_convs, "n_convs"), (smallest, "conv_id"))]
    top = top.union(spark.range(1 if n_convs else 0).select(*root, zero.alias("pa"), zero.alias("pb"), *counted)).toPandas()
    top_arrays = {c: top[c].to_numpy(np.int64) for c in top.columns}
    table = SlotTable(top_arrays["a"], top_arrays["b"])
    conv_of_slot = np.empty(len(top), np.int64)
    conv_of_slot[table.slots] = top_arrays["conv_id"]
    shared = spark.sparkContext.broadcast((table, conv_of_slot))

    def shard_tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each conversation the first prefix below the top; it names the shard."""
        top_table, _ = shared.value
        for batch in batches:
            column = {n: batch.column(n).to_numpy() for n in ("a", "b", "pa", "pb")}
            first = (top_table.find(column["a"], column["b"]) < 0) & (top_table.find(column["pa"], column["pb"]) >= 0)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(first)) for c in (batch.column("conv_id"), batch.column("a"))], ["conv_id", "task"])

    def add_up_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_table, convs = shared.value
        names = ["a", "b", "pa", "pb", "depth", "words", "n_convs", "conv_id"]
        for rows, _ in whole_groups(batches, "task"):
            own = _arrays(rows, names)
            found, parent = add_up(own | {n: np.zeros(rows.num_rows, np.int64) for n in ("n_children", "n_leaves", "saved_tokens")})
            above = top_table.find(own["pa"], own["pb"])
            parents = np.where(parent >= 0, own["conv_id"][parent], convs[above])
            columns = [own["a"], own["b"], own["conv_id"], own["depth"], parents, own["n_convs"], *found.values(), own["pa"], own["pb"], parent < 0]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*_NODE_NAMES, "pa", "pb", "is_top"])

    shards = steps.select("conv_id", "a", "b", "pa", "pb").mapInArrow(shard_tops, "conv_id bigint, task bigint")
    dealt = nodes.where(F.col("below") <= shard_turns).drop("below").join(shards, "conv_id")
    lower = materialize(by_task(dealt).mapInArrow(add_up_shards, f"{NODE_TYPE}, pa bigint, pb bigint, is_top boolean"), "conversation_trie")

    below = lower.where("is_top").groupBy("pa", "pb").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).toPandas()
    at = table.find(*(below[c].to_numpy(np.int64) for c in ("pa", "pb")))
    row_of = np.argsort(table.slots)
    for k, name in enumerate(("n_children", "n_leaves", "saved_tokens")):
        top_arrays[name] = np.zeros(len(top), np.int64)
        top_arrays[name][row_of[at]] = below.iloc[:, 2 + k].to_numpy(np.int64)
    found, parent = add_up(top_arrays)
    parents = pa.array([int(top_arrays["conv_id"][p]) if p >= 0 else None for p in parent], pa.int64())
    columns = top_arrays | found | {"parent_conv_id": parents}
    upper = spark.createDataFrame(pa.table({name: columns[name] for name in _NODE_NAMES}))

    turnless = everyone.join(steps.where("depth = 1"), "conv_id", "left_anti").select(*root, "conv_id")
    digests = _end_digests(steps.where("left = 1").select("a", "b", "conv_id").union(turnless))
    result = lower.select(*_NODE_NAMES).union(upper).join(digests, ["a", "b"], "left")
    return result.drop("a", "b").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


_NODE_NAMES = [part.split()[0] for part in NODE_TYPE.split(", ")]


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each node's rows in a batch, with the first id."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (c.to_numpy() for c in batch.columns)
        starts = np.concatenate([[0], np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1, [len(a)]])
        texts = [",".join(map(str, ids[s:e].tolist())) for s, e in zip(starts[:-1], starts[1:])]
        columns = [a[starts[:-1]], b[starts[:-1]], ids[starts[:-1]], texts]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the ordered pieces of each node, one piece in memory at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3)):
            if (a, b) == key:
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.as_py().encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, digest.hexdigest())], ["a", "b", "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids that end at each node.

    Ids are joined in ranges first, so a node where very many conversations end is spread over
    tasks, and the hash reads a few long pieces.
    """
    ranged = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces = ranged.mapInArrow(_join_ids, "a bigint, b bigint, first bigint, ids string")
    ordered = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    return ordered.mapInArrow(_hash_ids, "a bigint, b bigint, ends_sha256 string")
