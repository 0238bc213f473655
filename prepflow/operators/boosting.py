"""Second-order boosted trees, trained on histograms of gradients and Hessians.

Features are cut at quantiles once, so that a row is one byte per feature from then on; rows are
kept in chunks of many.  For each level of a tree every task sums gradients and Hessians per node,
feature and byte, Spark adds these sums up, and the driver picks the splits from them.  Of two
sibling nodes only the smaller is summed; the other is what remains of their parent.  The sums'
size depends on the nodes and features and never on the rows, none of which reaches the driver.

Where features take few values together, such as an hour and a speed, Spark adds up rows with equal
features in one pass; the cuts are found and all trees grow from these sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.operators.stats import exact_quantile_values
from prepflow.workspace import materialize

#: Parts into which quantiles divide a feature; a row's part fits into one byte.
PARTS = 256

#: Rows kept together as one record while trees are trained.
CHUNK_ROWS = 1 << 15

#: Trees after which the rows' scores are written, so that a lost executor costs few trees.
TREES_PER_WRITE = 10

#: Most combinations of feature parts whose sums are kept together.
MOST_COMBINATIONS = 1 << 16

#: Random groups into which rows with equal feature parts fall; a tree draws groups.
DRAW_GROUPS = 16

TREE_SCHEMA = "tree int, node int, feature string, threshold double, gain double, rows bigint, hessian double, value double"

_CHUNK_SCHEMA = "at bigint, cells binary, label binary, score binary"


def quantile_cuts(rows: DataFrame, features: Sequence[str], weight: str | None = None) -> list[np.ndarray]:
    """The distinct k/256 quantiles, k = 1 .. 255, of each feature.

    A quantile is the smallest value with at least that share of the values at or below it.
    Missing values don't count.  With the column ``weight``, each row counts as so many.
    """
    found = exact_quantile_values(rows, features, [k / PARTS for k in range(1, PARTS)], weight)
    return [np.unique([v for v in found[c] if v is not None]) for c in features]


@dataclass
class Tree:
    """Nodes by number: the root is 1, and the children of node n are 2n and 2n + 1."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    nodes: list[tuple] = field(default_factory=list)

    @classmethod
    def empty(cls, depth: int) -> Tree:
        size = 2 << depth
        return cls(np.full(size, -1), np.zeros(size), np.zeros(size))

    def nodes_of(self, cells: np.ndarray, levels: int | None = None) -> np.ndarray:
        """The node that each row reaches, at most ``levels`` below the root.

        ``cells`` has a line per feature and a column per row, in the unit of ``cut``.
        """
        node, row = np.ones(cells.shape[1], np.int64), np.arange(cells.shape[1])
        for _ in range(len(self.feature).bit_length() - 2 if levels is None else levels):
            feature = self.feature[node]
            left = cells[feature, row] < self.cut[node]
            node = np.where(feature >= 0, 2 * node + ~left, node)
        return node


def _parts(batch: pa.RecordBatch, cuts: list[np.ndarray]) -> np.ndarray:
    """The part of its feature in which each value lies; missing values are in the last."""
    columns = (batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(len(cuts)))
    return np.stack([np.searchsorted(c, x, side="right") for c, x in zip(cuts, columns)])


def _chunk(at: int, cells: np.ndarray, label: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([at], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in (cells, label, score))]
    return pa.record_batch(columns, ["at", "cells", "label", "score"])


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at, *packed in zip(*batch.columns):
            cells, label, score = (np.frombuffer(x.as_buffer(), t) for x, t in zip(packed, (np.uint8, float, float)))
            yield at.as_py(), cells.reshape(width, -1), label, score


def _to_chunks(cuts: list[np.ndarray], start: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def packed() -> pa.RecordBatch:
            cells, labels = (np.concatenate(x, axis=-1) for x in list(zip(*waiting))[1:])
            return _chunk(waiting[0][0], cells, labels, np.full(len(labels), start))

        for batch in batches:
            if batch.num_rows:
                waiting.append((batch.column("at")[0].as_py(), _parts(batch, cuts).astype(np.uint8), batch.column("label").to_numpy()))
                size += batch.num_rows
            if size >= CHUNK_ROWS:
                yield packed()
                waiting, size = [], 0
        if waiting:
            yield packed()

    return run


def _add_tree(tree: Tree, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, cells, label, score in _chunks(batches, width):
            yield _chunk(at, cells, label, score + tree.value[tree.nodes_of(cells)])

    return run


def _drawn(at: np.ndarray, tree: int, seed: int, share: float) -> np.ndarray:
    """Which rows a tree learns from: a share of them, by a hash of the row's number."""
    x = at.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree) * 0x9E3779B97F4A7C15 % (1 << 64))
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x >> np.uint64(11)).astype(float) < share * 2.0**53


def _histogram(
    growing: Tree, nodes: np.ndarray, cells: np.ndarray, label: np.ndarray, score: np.ndarray, count: np.ndarray | None, logistic: bool
) -> np.ndarray:
    """Sums of gradients, Hessians and rows per node of ``nodes``, feature and part of the feature.

    With ``count``, each column of ``cells`` stands for so many rows and ``label`` is their sum.
    """
    slot_of = np.full(len(growing.feature), -1)
    slot_of[nodes] = np.arange(len(nodes))
    slot = slot_of[growing.nodes_of(cells, int(nodes[0]).bit_length() - 1)]
    used = slot >= 0
    if count is not None:
        used &= count > 0
        count = count[used]
    cells, slot, score, label = cells[:, used], slot[used] * PARTS, score[used], label[used]
    expected = 1 / (1 + np.exp(-score)) if logistic else score
    hessian = expected * (1 - expected) if logistic else np.ones(len(score))
    gradient = expected - label if count is None else expected * count - label
    hessian = hessian if count is None else hessian * count
    total = np.empty((3, len(nodes), len(cells), PARTS))
    for i, part in enumerate(cells):
        place = slot + part
        for j, weight in enumerate((gradient, hessian, count)):
            total[j, :, i] = np.bincount(place, weight, len(nodes) * PARTS).reshape(-1, PARTS)
    return total


class _Rows:
    """Training rows in chunks, each with its score so far."""

    def __init__(self, inputs: DataFrame, cuts: list[np.ndarray], start: float):
        self.width, self.trees, self.kept = len(cuts), 0, []
        self.state = materialize(inputs.mapInArrow(_to_chunks(cuts, start), _CHUNK_SCHEMA), "boosting")

    def draw(self, tree: int, seed: int, share: float) -> None:
        self.drawn = (tree, seed, share)

    def histogram(self, growing: Tree, nodes: np.ndarray, logistic: bool) -> np.ndarray:
        width, draw, shape = self.width, self.drawn, (3, self.width, PARTS)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((3, len(nodes), width, PARTS))
            for at, cells, label, score in _chunks(batches, width):
                if draw[2] < 1:
                    used = _drawn(at + np.arange(len(label)), *draw)
                    cells, label, score = cells[:, used], label[used], score[used]
                total += _histogram(growing, nodes, cells, label, score, None, logistic)
            yield packed({i: total[:, i] for i in range(len(nodes))})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = {}
            for batch in batches:
                for slot, part in zip(*batch.columns):
                    total[slot.as_py()] = total.get(slot.as_py(), 0) + np.frombuffer(part.as_buffer())
            yield packed(total)

        def packed(total: dict[int, np.ndarray]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["slot", "sums"])

        schema = "slot int, sums binary"
        found = self.state.mapInArrow(sums, schema).repartition("slot").mapInArrow(add, schema).toArrow()
        self.release(1)
        total = np.zeros((3, len(nodes), width, PARTS))
        for slot, part in zip(found["slot"].to_pylist(), found["sums"]):
            total[:, slot] = np.frombuffer(part.as_buffer()).reshape(shape)
        return total

    def add(self, tree: Tree) -> None:
        self.trees += 1
        state = self.state.mapInArrow(_add_tree(tree, self.width), _CHUNK_SCHEMA)
        if self.trees % TREES_PER_WRITE:
            self.state = state.persist()
            self.kept.append(self.state)
        else:
            self.state = materialize(state, "boosting")
            self.release()

    def release(self, newest: int = 0) -> None:
        """Drop kept scores, except the ``newest``."""
        while len(self.kept) > newest:
            self.kept.pop(0).unpersist()


@dataclass
class _Combinations:
    """Sums of the rows in each random group of each combination of feature parts."""

    cells: np.ndarray
    place: np.ndarray
    count: np.ndarray
    label: np.ndarray
    start: float

    def __post_init__(self):
        self.score = np.full(self.cells.shape[1], self.start)

    def draw(self, tree: int, seed: int, share: float) -> None:
        used = _drawn(np.arange(len(self.place)), tree, seed, share)
        self.drawn = [np.bincount(self.place, x * used, len(self.score)) for x in (self.label, self.count)]

    def histogram(self, growing: Tree, nodes: np.ndarray, logistic: bool) -> np.ndarray:
        label, count = self.drawn
        return _histogram(growing, nodes, self.cells, label, self.score, count, logistic)

    def add(self, tree: Tree) -> None:
        self.score = self.score + tree.value[tree.nodes_of(self.cells)]

    def release(self) -> None:
        """Nothing is kept on the cluster."""


def _draw_group(at: pa.Array) -> pa.Array:
    """The random group of each row, by its number."""
    at = at.to_numpy()
    return pa.array(sum((1 << i) * _drawn(at, i, 0, 0.5) for i in range(DRAW_GROUPS.bit_length() - 1)))


def _equal_rows(inputs: DataFrame, width: int, shares: bool) -> DataFrame:
    """Number ``n`` and summed label of the rows with equal features, by random group if trees see ``shares`` of them."""
    drawn = inputs.withColumn("draw", F.arrow_udf(_draw_group, "bigint")("at") if shares else F.lit(0).cast("bigint"))
    sums = drawn.groupBy(*(f"_{i}" for i in range(width)), "draw").agg(F.count("*").alias("n"), F.sum("label").alias("label"))
    return materialize(sums, "boosting")


def _combinations(equal: DataFrame, cuts: list[np.ndarray]) -> tuple | None:
    """The first four fields of :class:`_Combinations`, None where there are too many of them."""
    sizes = [len(c) + 1 for c in cuts]
    if math.prod(sizes) >= 1 << 62:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = pa.array(np.ravel_multi_index(tuple(_parts(batch, cuts)), sizes))
            yield pa.record_batch([code, *(batch.column(c) for c in ("draw", "n", "label"))], ["code", "draw", "n", "label"])

    sums = equal.mapInArrow(run, "code bigint, draw bigint, n bigint, label double").groupBy("code", "draw")
    sums = materialize(sums.agg(F.sum("n").cast("double").alias("n"), F.sum("label").alias("label")), "boosting")
    if sums.select("code").distinct().count() > MOST_COMBINATIONS:
        return None
    found = sums.orderBy("code", "draw").toArrow()
    codes, place = np.unique(found["code"].to_numpy(), return_inverse=True)
    cells = np.stack(np.unravel_index(codes, sizes)).astype(np.uint8)
    return cells, place, found["n"].to_numpy(), found["label"].to_numpy()


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: its features in order, its nodes as a table (``TREE_SCHEMA``), and the score before the first tree."""

    features: list[str]
    nodes: DataFrame
    logistic: bool = True
    start: float = 0.0

    def save(self, path: str) -> None:
        """Write the model to a new folder; it fails where one exists."""
        spark = self.nodes.sparkSession
        self.nodes.coalesce(1).write.parquet(f"{path}/nodes")
        model = spark.createDataFrame([(self.features, self.logistic, self.start)], "features array<string>, logistic boolean, start double")
        model.coalesce(1).write.parquet(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Read a model written by :meth:`save`."""
        model = spark.read.schema("features array<string>, logistic boolean, start double").parquet(f"{path}/model").first()
        return cls(list(model.features), spark.read.schema(TREE_SCHEMA).parquet(f"{path}/nodes"), model.logistic, model.start or 0.0)

    def _trees(self) -> list[Tree]:
        trees: dict[int, Tree] = {}
        rows = self.nodes.orderBy("tree", "node").collect()
        depth = max((r.node for r in rows), default=1).bit_length() - 1
        for r in rows:
            tree = trees.setdefault(r.tree, Tree.empty(depth))
            if r.feature is None:
                tree.value[r.node] = r.value
            else:
                tree.feature[r.node], tree.cut[r.node] = self.features.index(r.feature), r.threshold
        return list(trees.values())

    def _scorer(self) -> Callable[[], Callable[[list[np.ndarray]], np.ndarray]]:
        """Makes a function from feature columns to predictions.

        Values between the same thresholds get equal predictions.  Where thresholds leave few
        combinations, each is taken through the trees once.
        """
        trees, logistic, start = self._trees(), self.logistic, self.start
        cuts = [np.unique([c for t in trees for c in t.cut[t.feature == i]]) for i in range(len(self.features))]
        sizes = [len(c) + 1 for c in cuts]
        few = math.prod(sizes) <= 1 << 22

        def through_trees(cells: np.ndarray) -> np.ndarray:
            score = np.full(cells.shape[1], start)
            for tree in trees:
                score += tree.value[tree.nodes_of(cells)]
            return 1 / (1 + np.exp(-score)) if logistic else score

        def make() -> Callable[[list[np.ndarray]], np.ndarray]:
            if not few:
                return lambda columns: through_trees(np.stack(columns))
            known = np.full(math.prod(sizes), np.nan)
            # A value that stands for each part: the threshold at its lower end.
            lowest = [np.concatenate([[-np.inf], c]) for c in cuts]

            def look_up(columns: list[np.ndarray]) -> np.ndarray:
                codes = np.ravel_multi_index(tuple(np.searchsorted(c, x, side="right") for c, x in zip(cuts, columns)), sizes)
                new = np.unique(codes[np.isnan(known[codes])])
                if len(new):
                    known[new] = through_trees(np.stack([v[i] for v, i in zip(lowest, np.unravel_index(new, sizes))]))
                return known[codes]

            return look_up

        return make

    def with_prediction(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``: a probability, or a number for squared loss.

        A missing feature is on the side of the values that aren't below a threshold.
        """
        make = self._scorer()

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score = make()
            for batch in batches:
                yield pa.array(score([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.flatten()]))

        features = (F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(self.features))
        return rows.withColumn("prediction", F.arrow_udf(run, "double")(F.struct(*features)))

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep`` and ``prediction``, as in :meth:`with_prediction`."""
        return self.with_prediction(rows).select(*keep, "prediction")


class BoostedTreesStage(Transformer, MLReadable, MLWritable):
    """Boosted trees as the last stage of a ``PipelineModel``; it saves and loads with the pipeline."""

    def __init__(self, trees: BoostedTrees | None = None):
        super().__init__()
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.trees.with_prediction(dataset)

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.trees.save(f"{path}/trees")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesStage:
        stage = super().load(path)
        stage.trees = BoostedTrees.load(self.sparkSession, f"{path}/trees")
        return stage


@dataclass
class TrainingRows:
    """Rows cut at their quantiles, from which any number of models can be fitted."""

    spark: SparkSession
    features: list[str]
    cuts: list[np.ndarray]
    start: float
    inputs: DataFrame
    logistic: bool
    combinations: tuple | None

    def open(self) -> _Rows | _Combinations:
        if self.combinations:
            return _Combinations(*self.combinations, self.start)
        return _Rows(self.inputs, self.cuts, self.start)


def training_rows(
    rows: DataFrame, features: Sequence[str], label: str, logistic: bool = True, few_values: bool = False, shares: bool = True
) -> TrainingRows:
    """Prepare the labelled ``rows`` for :func:`fit_boosted_trees`.

    With ``few_values``, the rows are read once: those with equal features are added up, then those whose
    features lie in the same parts, unless there are more than ``MOST_COMBINATIONS`` of these.  They give
    the same trees; only a tree that sees a share of the rows then draws them in random groups.  Without
    ``shares``, every tree must see all rows, and no groups are made.  Squared loss starts at the mean label.
    """
    rows = rows.where(F.col(label).isNotNull())
    inputs = rows.select(
        *(F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(features)),
        F.col(label).cast("double").alias("label"), F.monotonically_increasing_id().alias("at"),
    )
    columns = [f"_{i}" for i in range(len(features))]
    if few_values:
        equal = _equal_rows(inputs, len(columns), shares)
        cuts, mean = quantile_cuts(equal, columns, "n"), F.sum("label") / F.sum("n")
        combinations = _combinations(equal, cuts)
    else:
        equal, cuts, mean, combinations = inputs, quantile_cuts(inputs, columns), F.avg("label"), None
    start = 0.0 if logistic else equal.agg(mean).first()[0] or 0.0
    return TrainingRows(rows.sparkSession, list(features), cuts, start, inputs, logistic, combinations)


def fit_boosted_trees(
    rows: TrainingRows | DataFrame, features: Sequence[str] = (), label: str = "label", rounds: int = 100, logistic: bool = True,
    learning_rate: float = 0.3, max_depth: int = 6, min_child_weight: float = 1.0, reg_lambda: float = 1.0, min_gain: float = 1e-6,
    subsample: float = 1.0, colsample_bytree: float = 1.0, seed: int = 42,
) -> BoostedTrees:
    """Fit boosted trees by second-order boosting, with logistic or squared loss.

    With G and H the sums of first and second derivatives of the loss, a split gains
    GL²/(HL+λ) + GR²/(HR+λ) - G²/(H+λ), and a leaf is worth -learning_rate G/(H+λ).  Each node
    takes the split with the highest gain above ``min_gain`` whose sides both have an H of
    ``min_child_weight`` or more; of equal ones, that of the first feature and lowest threshold.
    Each tree sees a share ``subsample`` of the rows and ``colsample_bytree`` of the features.

    ``features``, ``label`` and ``logistic`` count for a plain table; :func:`training_rows` has them.
    Rows without a label are left out; without any labelled row each tree is a leaf worth 0.
    """
    if isinstance(rows, DataFrame):
        rows = training_rows(rows, features, label, logistic)
    features, cuts, width = rows.features, rows.cuts, len(rows.features)
    rng = np.random.default_rng(seed)
    possible = np.arange(PARTS) < np.array([len(c) for c in cuts])[:, None]
    table, state = [], rows.open()
    for number in range(1, rounds + 1):
        drawn = np.zeros(width, bool)
        drawn[rng.permutation(width)[: max(1, round(colsample_bytree * width))]] = True
        state.draw(number, seed, subsample)
        tree, nodes, parents = Tree.empty(max_depth), np.array([1]), None
        for depth in range(max(1, max_depth)):
            if parents is None:
                histogram = state.histogram(tree, nodes, rows.logistic)
            else:
                left_smaller = sums[2, 0::2] <= sums[2, 1::2]
                smaller = state.histogram(tree, np.where(left_smaller, nodes[0::2], nodes[1::2]), rows.logistic)
                larger = parents - smaller
                larger *= larger[2] > 0
                first = left_smaller[:, None, None]
                histogram = np.stack([np.where(first, smaller, larger), np.where(first, larger, smaller)], axis=2)
                histogram = histogram.reshape(3, len(nodes), width, PARTS)
            split, sums = _grow(tree, nodes, histogram, possible & drawn[:, None] & (depth < max_depth), learning_rate, min_child_weight, reg_lambda, min_gain)
            parents, nodes = histogram[:, split], (2 * nodes[split][:, None] + np.arange(2)).ravel()
            if not len(nodes):
                break
        # The last level has no splits to look for, and its sums are known from the level above.
        _leaves(tree, nodes, sums, learning_rate, reg_lambda)
        for node, feature, cut, gain, n, h, value in sorted(tree.nodes):
            split = feature is not None
            table.append((number, node, features[feature] if split else None, float(cuts[feature][cut]) if split else None, gain, n, h, value))
        if number < rounds:
            state.add(tree)
    state.release()
    return BoostedTrees(features, rows.spark.createDataFrame(table, TREE_SCHEMA), rows.logistic, rows.start)


def _leaves(tree: Tree, nodes: np.ndarray, sums: np.ndarray, learning_rate: float, reg_lambda: float) -> None:
    g, h, n = sums
    tree.value[nodes] = np.where(n > 0, -learning_rate * g / np.where(n > 0, h + reg_lambda, 1), 0.0)
    tree.nodes += [(node, None, None, None, int(c), w, v) for node, c, w, v in zip(nodes.tolist(), n, h.tolist(), tree.value[nodes].tolist())]


def _grow(
    tree: Tree, nodes: np.ndarray, histogram: np.ndarray, allowed: np.ndarray,
    learning_rate: float, min_child_weight: float, reg_lambda: float, min_gain: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Split the ``nodes`` of one level or make them leaves.

    Returns which were split, and the sums of their children: left, right, left, right, ...
    """
    total = histogram[:, :, 0].sum(axis=2)
    left = histogram.cumsum(axis=3)
    right = total[:, :, None, None] - left
    fits = allowed & (left[1] >= min_child_weight) & (right[1] >= min_child_weight)
    with np.errstate(divide="ignore", invalid="ignore"):
        part = lambda sums: sums[0] ** 2 / (sums[1] + reg_lambda)
        gain = np.where(fits, part(left) + part(right) - part(total)[:, None, None], -np.inf).reshape(len(nodes), -1)
    best = gain.max(axis=1)
    split = best > min_gain
    _leaves(tree, nodes[~split], total[:, ~split], learning_rate, reg_lambda)
    # Sums differ in their last digits with the order of addition, so near-equal gains are equal.
    chosen = np.argmax(gain >= best[:, None] * (1 - 1e-9), axis=1)[split]
    feature, cut = np.divmod(chosen, PARTS)
    slot = np.flatnonzero(split)
    tree.feature[nodes[split]], tree.cut[nodes[split]] = feature, cut + 1
    found = zip(nodes[split].tolist(), feature.tolist(), cut.tolist(), gain[slot, chosen].tolist(), total[2, slot], total[1, slot].tolist())
    tree.nodes += [(node, f, c, w, int(n), h, None) for node, f, c, w, n, h in found]
    return split, np.stack([left[:, slot, feature, cut], right[:, slot, feature, cut]], axis=2).reshape(3, -1)
