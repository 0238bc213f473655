"""Traffic preparation: parsing rules, approximate-statistic bounds, splits, scalers, PCA."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepflow.operators.relational import name_columns
from prepflow.plans import traffic, traffic_models


def _raw(spark, rows):
    return spark.createDataFrame(rows, "_c0 string, _c1 string, _c2 string, _c3 string")


def test_typed_parsing_rules(spark):
    # Made-up sensor lines covering each parsing rule.
    rows = [
        ("2024-01-07 07:00:00", "347", "47.7", "arterial"),
        ("2024-01-07T10:59:00", "347.7", "NaN", " highway"),
        ("", " 12 ", "n/a", "HIGHWAY"),
        ("N/A", "-1", "-5", None),
        ("1970-01-01 00:00:00", "99999999999", "", "local"),
        ("2024-02-30 01:00:00", "x", "180.", "local"),
        (None, None, None, "local"),
        ("2024-01-07 7:00:00", "+5", ".5", "local"),
    ]
    got = traffic.typed_readings(_raw(spark, rows)).collect()
    assert [r.timestamp for r in got] == [
        datetime.datetime(2024, 1, 7, 7), datetime.datetime(2024, 1, 7, 10, 59), None, None,
        datetime.datetime(1970, 1, 1), None, None, None,
    ]
    assert [r.traffic_volume for r in got] == [347, None, 12, -1, None, None, None, 5]
    speeds = [r.speed for r in got]
    assert speeds[0] == pytest.approx(47.7) and math.isnan(speeds[1])
    assert speeds[2:5] == [None, -5.0, None] and speeds[5] == 180.0 and speeds[6] is None and speeds[7] == 0.5
    assert [r.road_type for r in got] == ["arterial", " highway", "HIGHWAY", None, "local", "local", "local", "local"]


def test_column_count_is_checked(spark):
    with pytest.raises(ValueError):
        name_columns(spark.createDataFrame([("a", "b")], "_c0 string, _c1 string"), traffic.READING_COLUMNS)
    short = spark.createDataFrame([("2024-01-07 07:00:00", "1", "2.0")], "_c0 string, _c1 string, _c2 string")
    assert traffic.typed_readings(short, short=True).columns == ["timestamp", "traffic_volume", "speed"]


def test_calendar_and_rush_hours(spark):
    hours = [6, 7, 10, 11, 15, 16, 19, 20]
    rows = [(f"2024-01-07 {h:02d}:59:00", "1", "1", "a") for h in hours] + [("2024-01-13 08:00:00", "1", "1", "a"), (None, "1", "1", "a")]
    cal = traffic.with_calendar(traffic.typed_readings(_raw(spark, rows))).collect()
    assert [r.rush_hour for r in cal] == [0, 1, 1, 0, 0, 1, 1, 0, 1, 0]
    assert cal[0].day_of_week == 1 and cal[8].day_of_week == 7 and cal[9].day_of_week is None


def test_dedupe_collapses_equal_typed_rows(spark):
    rows = [
        ("2024-01-07 07:00:00", "", "NaN", "a"), ("2024-01-07T07:00:00", None, "NaN", "a"),
        ("2024-01-07 07:00:00", "x", "NaN", "a"), ("2024-01-07 07:00:00", "1", "1", "a"),
    ]
    once = traffic.dedupe_readings(traffic.typed_readings(_raw(spark, rows)))
    assert once.count() == 2
    assert traffic.dedupe_readings(once).count() == 2


@pytest.fixture(scope="module")
def deduped(spark, sf001):
    return traffic._deduped_once(spark, sf001)


def _sorted_valid(df, col):
    return sorted(r[0] for r in df.select(F.col(col).cast("double")).collect() if r[0] is not None and not math.isnan(r[0]))


def _rank_ok(values, v, p, e):
    n = len(values)
    positions = [k + 1 for k, w in enumerate(values) if w == v]
    return bool(positions) and min(abs(k - p * n) for k in positions) <= e * n


def test_median_impute_bound(spark, deduped):
    """The fill value is observed and within 1% of n of the median rank; nothing else changes."""
    imputed = traffic.impute_readings(deduped)
    changed = imputed.exceptAll(deduped)
    for col in ("traffic_volume", "speed"):
        missing = deduped.where(F.col(col).isNull() | F.isnan(col)).count()
        fills = {r[0] for r in changed.join(
            deduped.where(F.col(col).isNull() | F.isnan(col)).drop(col),
            [c for c in deduped.columns if c != col], "left_semi").select(F.col(col).cast("double")).collect()}
        assert imputed.where(F.col(col).isNull() | F.isnan(col)).count() == 0
        assert missing == 0 or len(fills) == 1
        if fills:
            assert _rank_ok(_sorted_valid(deduped, col), fills.pop(), 0.5, 0.01)
    assert imputed.count() == deduped.count()


def test_trim_bounds_and_subset(spark, deduped):
    imputed = traffic.impute_readings(deduped)
    trimmed = traffic.trim_readings(imputed)
    vals = _sorted_valid(imputed, "traffic_volume")
    lo, hi = trimmed.agg(F.min("traffic_volume"), F.max("traffic_volume")).first()
    assert _rank_ok(vals, float(lo), 0.01, 1e-4) or lo > vals[0]
    n_in, n_out = imputed.count(), trimmed.count()
    assert trimmed.exceptAll(imputed).count() == 0
    assert n_out >= n_in * (1 - 0.0202) - 2 * vals.count(float(lo)) - 2 * vals.count(float(hi))


def test_train_validation_split(spark, deduped):
    trimmed = traffic.trim_readings(traffic.impute_readings(deduped))
    split = traffic.split_train_validation(trimmed)
    n = trimmed.count()
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["train"] + counts["validation"] == n
    assert abs(counts["validation"] - 0.2 * n) <= max(50, 0.01 * n)
    again = {r.split: r["count"] for r in traffic.split_train_validation(trimmed.repartition(5)).groupBy("split").count().collect()}
    assert again == counts


def test_scalers(spark, sf001):
    mm = np.array([r.features_scaled for r in traffic.traffic_minmax_scale(spark, sf001).collect()])
    assert mm.min() >= 0.0 and mm.max() <= 1.0
    assert np.allclose(mm.min(axis=0), 0.0) and np.allclose(mm.max(axis=0), 1.0)
    st = np.array([r.features_standardized for r in traffic.traffic_standard_scale(spark, sf001).collect()])
    assert np.allclose(st.mean(axis=0), 0.0, atol=1e-9) and np.allclose(st.std(axis=0, ddof=1), 1.0)


def test_pca_invariants(spark, sf001):
    comps = traffic.traffic_pca_components(spark, sf001, k=5).orderBy("component").collect()
    w = np.array([r.loadings for r in comps])
    assert np.allclose(w @ w.T, np.eye(5), atol=1e-9)
    eig = [r.eigenvalue for r in comps]
    assert all(a >= b - 1e-12 for a, b in zip(eig, eig[1:]))
    assert sum(r.explained_share for r in comps) == pytest.approx(1.0)
    for row in w:
        assert row[np.argmax(np.abs(row))] > 0
    st = np.array([r.features_standardized for r in traffic.traffic_standard_scale(spark, sf001).collect()])
    cov = np.cov(st, rowvar=False)
    assert np.allclose(sorted(np.linalg.eigvalsh(cov), reverse=True), eig, atol=1e-8)
    proj = np.array([r.pca_features for r in traffic.traffic_pca_projection(spark, sf001, k=5).collect()])
    assert np.allclose((proj ** 2).sum(axis=1), (st ** 2).sum(axis=1))
    three = traffic.traffic_pca_projection(spark, sf001).first().pca_features
    assert len(three) == 3


def test_onehot_encoders(spark, sf001):
    week = traffic.traffic_weekday_onehot(spark, sf001).collect()
    for r in week:
        if r.day_of_week is None:
            assert r.day_of_week_encoded is None
            continue
        v = r.day_of_week_encoded
        assert len(v) == 7 and v[0] == 0.0
        assert sum(v) == (0.0 if r.day_of_week == 7 else 1.0)
    road = traffic.traffic_road_type_onehot(spark, sf001).collect()
    cats = sorted({r.road_type for r in road if r.road_type is not None})
    for r in road:
        if r.road_type is None:
            assert r.road_type_index is None and r.road_type_encoded is None
        else:
            assert r.road_type_index == cats.index(r.road_type)
            assert len(r.road_type_encoded) == len(cats) - 1


def test_feature_jobs_write_parquet(spark, sf0001):
    pca = traffic_models.traffic_pca_features(spark, sf0001).collect()
    assert pca and all(len(r.pca_features) == 3 for r in pca)
    scaled = traffic_models.traffic_scaled_features(spark, sf0001).collect()
    assert scaled and all(0.0 <= x <= 1.0 for r in scaled for x in r.features_scaled)


def test_categories_are_ranked_by_code_point(spark):
    from prepflow.operators import encoding

    values = ["b", "a", "B", " a", "é", "z", "a", None, "m", "Z", "b"]
    df = spark.createDataFrame([(v,) for v in values], "road_type string")
    index, k = encoding.category_index(df, "road_type", "idx")
    got = {r.road_type: r.idx for r in index.collect()}
    expected = sorted({v for v in values if v is not None})
    assert k == len(expected)
    assert got == {v: i for i, v in enumerate(expected)}
    enc = encoding.one_hot_category(df, "road_type", "idx", "vec").collect()
    for r in enc:
        if r.road_type is None:
            assert r.vec is None
        else:
            assert len(r.vec) == k - 1 and sum(r.vec) == (0.0 if r.idx == k - 1 else 1.0)
