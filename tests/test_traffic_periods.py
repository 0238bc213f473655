"""Daily summaries: correlations against SQL over the rows, quantiles against the sorted values."""

from __future__ import annotations

import datetime

import pytest
from conftest import assert_same

from prepflow.plans import traffic, traffic_periods


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_correlations_match_duckdb_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(traffic_periods.traffic_period_correlations(spark, folder), folder, traffic_periods.TRAFFIC_PERIOD_CORRELATIONS_SQL)


def test_quantiles_keep_their_rank_error(spark, sf001):
    found = traffic_periods.traffic_period_quantiles(spark, sf001).collect()
    rows = traffic.traffic_dedupe(spark, sf001).where("timestamp IS NOT NULL").toPandas()
    days = rows["timestamp"].dt.date
    months = {(d.year, d.month) for d in days}
    assert len(found) == (len(months) + 1) * 2 * 3
    for r in found:
        values = rows[r.column_name][(days >= r.first_day) & (days <= r.last_day)].dropna().astype(float)
        below, upto = (values < r.value).sum(), (values <= r.value).sum()
        assert r.n == len(values) and upto > below
        assert below + 1 <= r.prob * r.n + 0.01 * r.n + 1 and upto >= r.prob * r.n - 0.01 * r.n - 1


def test_a_day_summarised_again_replaces_its_summary(spark, tmp_path):
    # Readings made up for the test; the second day is summarised twice and has no speeds.
    row = lambda day, volume, speed: (datetime.datetime(2024, 3, day, 8), volume, speed, "ring")
    days = {1: [row(1, v, float(v)) for v in (1, 2, 3)], 2: [row(2, v, None) for v in (10, 20)]}
    schema = "timestamp timestamp_ntz, traffic_volume int, speed float, road_type string"
    for day in (1, 2, 2):
        traffic_periods.store_days(traffic_periods.quantile_summaries(spark.createDataFrame(days[day], schema)), f"{tmp_path}/days")
    stored = spark.read.parquet(f"{tmp_path}/days")
    assert stored.count() == 2
    march = [datetime.date(2024, 3, d) for d in (1, 2, 5)]
    asked = traffic_periods.period_quantiles(stored, [0.5], [(march[0], march[1]), (march[1], march[1]), (march[2], march[2])])
    found = {(r.first_day.day, r.column_name): (r.n, r.value) for r in asked.collect()}
    assert found == {
        (1, "traffic_volume"): (5, 3.0), (1, "speed"): (3, 2.0), (2, "traffic_volume"): (2, 10.0),
        (2, "speed"): (0, None), (5, "traffic_volume"): (0, None), (5, "speed"): (0, None),
    }
