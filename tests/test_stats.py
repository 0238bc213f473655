"""Statistics operators against brute-force answers on small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepflow.operators import stats
from prepflow.operators.cleaning import constant_columns, keyed_split


def _frame(spark, n=2000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ties = rng.choice([1, 2, 2, 3, 3, 3, 10, 50])
        x = rng.gauss(0, 1) if rng.random() > 0.05 else (float("nan") if rng.random() < 0.5 else None)
        rows.append((i, ties if rng.random() > 0.03 else None, x, None, 5.0))
    return spark.createDataFrame(rows, "id bigint, t int, x double, empty double, const double")


def _valid(values):
    return sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))


def _discrete(values, p):
    v = _valid(values)
    if not v:
        return None
    k = max(1, math.ceil(round(p * len(v), 9)))
    return float(v[min(k, len(v)) - 1])


@pytest.mark.parametrize("probs", [(0.0, 0.01, 0.25, 0.5, 0.99, 1.0)])
def test_exact_quantiles_match_sorting(spark, probs):
    df = _frame(spark)
    rows = df.collect()
    got = stats.exact_quantile_values(df, ["t", "x", "empty"], probs)
    for c in ("t", "x"):
        col = [r[c] for r in rows]
        assert got[c] == [_discrete(col, p) for p in probs]
    assert got["empty"] == [None] * len(probs)


def test_exact_medians_match_numpy(spark):
    df = _frame(spark, n=1001)
    rows = df.collect()
    got = stats.exact_median_values(df, ["t", "x", "const", "empty"])
    for c in ("t", "x", "const"):
        assert got[c] == pytest.approx(float(np.median(_valid([r[c] for r in rows]))))
    assert got["empty"] is None
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert stats.exact_median_values(even, ["v"])["v"] == 2.5


def test_exact_selection_takes_several_rounds(spark, monkeypatch):
    """With a coarse sketch the pivots miss the rank at first, and the result is still exact."""
    monkeypatch.setattr(stats, "PIVOT_ACCURACY", 10)
    df = _frame(spark, n=3000, seed=11)
    rows = df.collect()
    probs = (0.1, 0.5, 0.9)
    got = stats.exact_quantile_values(df, ["x"], probs)
    assert got["x"] == [_discrete([r["x"] for r in rows], p) for p in probs]


def test_exact_selection_reads_the_table_three_times_at_most(spark, monkeypatch):
    monkeypatch.setattr(stats, "PIVOT_ACCURACY", 10)
    evaluated = spark.sparkContext.accumulator(0)

    def value(i):
        evaluated.add(1)
        return float(i * 7919 % 5000)

    df = spark.range(5000).select(F.udf(value, "double")("id").alias("x"))
    probs = [k / 256 for k in range(1, 256)]
    assert stats.exact_quantile_values(df, ["x"], probs)["x"] == [math.ceil(p * 5000) - 1 for p in probs]
    assert evaluated.value <= 3 * 5000


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_exact_medians_with_heavy_ties(spark, monkeypatch, accuracy):
    monkeypatch.setattr(stats, "PIVOT_ACCURACY", accuracy)
    zeros = "CASE WHEN id % 25 = 0 THEN id ELSE 0 END AS mostly_zero"
    df = spark.range(300_000).selectExpr(zeros, "CASE WHEN id < 150000 THEN 1 ELSE 2 END AS two_values")
    assert stats.exact_median_values(df, ["mostly_zero", "two_values"]) == {"mostly_zero": 0.0, "two_values": 1.5}
    assert stats.exact_quantile_values(df, ["mostly_zero"], [0.0, 0.96, 1.0]) == {"mostly_zero": [0.0, 0.0, 299_975.0]}


def test_approx_quantiles_meet_rank_bound(spark):
    df = _frame(spark, n=5000, seed=3)
    vals = _valid([r["x"] for r in df.collect()])
    n = len(vals)
    for e in (0.01, 0.001):
        got = stats.approx_quantile_values(df, ["x"], [0.01, 0.5, 0.99], e)["x"]
        for p, v in zip([0.01, 0.5, 0.99], got):
            positions = [k + 1 for k, w in enumerate(vals) if w == v]
            assert positions, "value must be observed"
            assert min(abs(k - p * n) for k in positions) <= e * n


def test_describe_and_distinct_counts(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (float("nan"), "a"), (None, None), (3.0, "A"), (float("nan"), " a")], "x double, s string"
    )
    d = {r.column_name: r for r in stats.describe_columns(df, ["x"]).collect()}["x"]
    assert (d["count"], d["nulls"], d["nans"], d["mean"], d["min"], d["max"]) == (2, 1, 2, 2.0, 1.0, 3.0)
    assert d["stddev"] == pytest.approx(math.sqrt(2.0))
    counts = {r.column_name: r.distinct_count for r in stats.distinct_counts(df).collect()}
    assert counts == {"x": 4, "s": 4}
    one = spark.createDataFrame([(1.0,)], "x double")
    assert stats.describe_columns(one, ["x"]).first()["stddev"] is None


def test_correlation_matrix_rules(spark):
    rng = random.Random(5)
    rows = [(float(i), 2.0 * i + rng.random(), 7.0, rng.random()) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    m = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(m) == 16
    assert m[("a", "a")] == 1.0 and m[("c", "c")] is None and m[("a", "c")] is None
    assert m[("a", "b")] == pytest.approx(m[("b", "a")])
    assert m[("a", "b")] == pytest.approx(np.corrcoef([r[0] for r in rows], [r[1] for r in rows])[0, 1])


def test_constant_columns(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan"), "x", 2.0), (1, None, float("nan"), "x ", 2.0), (1, None, 1.0, "x", None)],
        "a int, b int, c double, s string, d double",
    )
    flags = {r.column_name: r.is_constant for r in constant_columns(df).collect()}
    assert flags == {"a": True, "b": True, "c": False, "s": False, "d": True}


def test_keyed_split_is_stable_and_complete(spark):
    df = spark.createDataFrame([(i % 700,) for i in range(2000)], "id bigint")
    a = keyed_split(df, "id").collect()
    b = keyed_split(df.repartition(7), "id").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    parts = {}
    for r in a:
        parts.setdefault(r.id, set()).add(r.split)
    assert all(len(s) == 1 for s in parts.values())
    assert all((r.split == "test") == (r.bucket >= 80) for r in a)


@pytest.mark.parametrize("accuracy", [4, 4096])
def test_weighted_quantiles_are_those_of_repeated_rows(spark, monkeypatch, accuracy):
    monkeypatch.setattr(stats, "PIVOT_ACCURACY", accuracy)
    probs = [0.0, 0.1, 0.5, 0.77, 1.0]
    df = spark.range(300).selectExpr("if(id % 10 = 0, NULL, cast(id * 7 % 300 as double)) AS x", "if(id % 3 = 0, double('NaN'), double(id % 50)) AS y", "id % 13 AS n")
    repeated = df.selectExpr("x", "y", "explode(array_repeat(0, cast(n AS int)))")
    assert stats.exact_quantile_values(df, ["x", "y"], probs, "n") == stats.exact_quantile_values(repeated, ["x", "y"], probs)
