"""Second-order boosted trees against a plain row-by-row version."""

from __future__ import annotations

import math

import numpy as np
import pytest

from prepflow.operators import boosting
from prepflow.operators.boosting import BoostedTrees, fit_boosted_trees, training_rows
from prepflow.plans import fraud


def plain_trees(rows, labels, rounds, depth, rate=0.3):
    """Node table of boosted trees, trying every threshold on every row."""
    n, width = rows.shape
    cuts = [sorted({sorted(c)[max(1, math.ceil(k * n / 256)) - 1] for k in range(1, 256)}) for c in rows.T]
    score, table = np.zeros(n), []
    for tree in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-score))
        g, h = p - labels, p * (1 - p)
        value = np.zeros(n)
        work = [(1, np.ones(n, bool))]
        while work:
            node, inside = work.pop()
            part = lambda m: g[m].sum() ** 2 / (h[m].sum() + 1)
            best = (1e-6, None, None)
            for f in range(width) if node < 2**depth else ():
                for cut in cuts[f]:
                    left, right = inside & (rows[:, f] < cut), inside & (rows[:, f] >= cut)
                    if h[left].sum() >= 1 and h[right].sum() >= 1:
                        gain = part(left) + part(right) - part(inside)
                        if gain > best[0] * (1 + 1e-9):
                            best = (gain, f, cut)
            if best[1] is None:
                value[inside] = -rate * g[inside].sum() / (h[inside].sum() + 1)
                table.append((tree, node, None, None, None, inside.sum(), h[inside].sum(), value[inside][0]))
            else:
                left = rows[:, best[1]] < best[2]
                table.append((tree, node, f"f{best[1]}", best[2], best[0], inside.sum(), h[inside].sum(), None))
                work += [(2 * node, inside & left), (2 * node + 1, inside & ~left)]
        score += value
    return sorted(table, key=lambda r: r[:2]), 1 / (1 + np.exp(-score))


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(5)
    rows = np.round(rng.normal(size=(400, 3)), 2)
    rows[:, 2] = np.round(rows[:, 2])  # many ties
    labels = (rows[:, 0] + rows[:, 1] * rows[:, 2] + rng.normal(size=400) / 4 > 0).astype(int)
    return rows, labels


def test_equals_the_plain_version(spark, sample, tmp_path):
    rows, labels = sample
    table = [(i, *map(float, r), int(y)) for i, (r, y) in enumerate(zip(rows, labels))]
    df = spark.createDataFrame(table, "id long, f0 double, f1 double, f2 double, y int")
    model = fit_boosted_trees(df, ["f0", "f1", "f2"], "y", rounds=12, max_depth=3)
    want, probability = plain_trees(rows, labels, 12, 3)
    got = [tuple(r) for r in model.nodes.orderBy("tree", "node").collect()]
    assert [r[:3] for r in got] == [r[:3] for r in want]
    for g, w in zip(got, want):
        assert [x is None for x in g] == [x is None for x in w]
        assert [x for x in g[3:] if x is not None] == pytest.approx([float(x) for x in w[3:] if x is not None], abs=1e-9)
    model.save(str(tmp_path / "model"))
    scored = BoostedTrees.load(spark, str(tmp_path / "model")).predict(df, ["id"]).orderBy("id").collect()
    assert [r.prediction for r in scored] == pytest.approx(probability.tolist(), abs=1e-9)


def test_squared_loss_and_shares_of_rows_and_features(spark, sample):
    rows, _ = sample
    df = spark.createDataFrame([(*map(float, r), float(3 * r[0] + 1)) for r in rows], "f0 double, f1 double, f2 double, y double")
    model = fit_boosted_trees(df, ["f0", "f1", "f2"], "y", rounds=30, logistic=False, max_depth=3, subsample=0.7, colsample_bytree=0.67)
    by_tree = {}
    for r in model.nodes.collect():
        by_tree.setdefault(r.tree, []).append(r)
    assert all(len({r.feature for r in nodes} - {None}) <= 2 for nodes in by_tree.values())
    roots = [r.rows for nodes in by_tree.values() for r in nodes if r.node == 1]
    assert all(200 < n < 360 for n in roots) and len(set(roots)) > 5
    errors = [r.y - r.prediction for r in model.predict(df, ["y"]).collect()]
    assert np.std(errors) < 0.2 * np.std(3 * rows[:, 0])


def test_missing_features_labels_and_rows(spark):
    schema = "a double, b double, y int"
    rows = [(None, 1.0, 1), (float("nan"), 1.0, 1), (0.0, None, 0), (0.0, 1.0, None)] * 20
    df = spark.createDataFrame(rows, schema)
    model = fit_boosted_trees(df, ["a", "b"], "y", rounds=2)
    assert model.nodes.where("node = 1").first().rows == 60
    empty = fit_boosted_trees(df.limit(0), ["a", "b"], "y", rounds=2)
    assert [r.value for r in empty.nodes.collect()] == [0.0, 0.0]
    assert {r.prediction for r in empty.predict(df, ["y"]).collect()} == {0.5}


def test_fraud_trees_learn_and_reload(spark, sf001, tmp_path):
    train, test = fraud.labelled_parts(fraud._tx(spark, sf001))
    model = fraud.run_tree_training(train, str(tmp_path / "model"), rounds=10)
    assert model.nodes.where("node = 1").agg({"rows": "min"}).first()[0] == train.count()
    scored = fraud.score_with_trees(str(tmp_path / "model"), test, keep=("id", "Class")).toPandas()
    right = ((scored["probability"] > 0.5) == (scored["Class"] == 1)).mean()
    assert right >= max(scored["Class"].mean(), 1 - scored["Class"].mean()) - 0.005


def test_sums_of_equal_rows_give_the_same_trees(spark):
    rng = np.random.default_rng(3)
    table = [(float(a), float(b), float(a * b + c)) for a, b, c in zip(rng.integers(0, 24, 3000), rng.integers(0, 40, 3000), rng.integers(0, 9, 3000))]
    df = spark.createDataFrame([*table, (None, 3.0, 5.0)], "a double, b double, y double")
    nodes = []
    for few_values in (False, True):
        prepared = training_rows(df, ["a", "b"], "y", logistic=False, few_values=few_values)
        assert (prepared.combinations is not None) == few_values
        nodes.append(fit_boosted_trees(prepared, rounds=3, max_depth=4).nodes.orderBy("tree", "node").collect())
    assert [r[:4] + (r.rows,) for r in nodes[0]] == [r[:4] + (r.rows,) for r in nodes[1]]
    assert [r.value or 0 for r in nodes[0]] == pytest.approx([r.value or 0 for r in nodes[1]])


def test_rows_with_few_values_are_read_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    df = spark.range(6000).selectExpr("cast(id % 24 as double) AS a", "cast(id % 7 as double) AS b", "cast(id % 5 as double) AS y")
    prepared = training_rows(df.mapInArrow(counted, df.schema), ["a", "b"], "y", logistic=False, few_values=True)
    assert seen.value == 6000
    assert prepared.start == 2.0 and [c.tolist() for c in prepared.cuts] == [list(range(24)), list(range(7))]


def test_cuts_are_found_without_writing_all_values(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("a table was written")

    monkeypatch.setattr(boosting, "materialize", refuse)
    df = spark.range(5120).selectExpr("cast(id * 7 % 5120 as double) AS a", "if(id % 2 = 0, NULL, 1.0D) AS b", "cast(NULL as double) AS c")
    a, b, c = boosting.quantile_cuts(df, ["a", "b", "c"])
    assert a.tolist() == [20 * k - 1 for k in range(1, 256)]
    assert b.tolist() == [1.0] and c.tolist() == []
