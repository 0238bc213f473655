"""Traffic preparation and feature queries against their DuckDB SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same

from prepflow.plans import traffic

CASES = [
    ("traffic_typed_readings", traffic.TRAFFIC_TYPED_READINGS_SQL),
    ("traffic_dedupe", traffic.TRAFFIC_DEDUPE_SQL),
    ("traffic_calendar_features", traffic.TRAFFIC_CALENDAR_FEATURES_SQL),
    ("traffic_log_features", traffic.TRAFFIC_LOG_FEATURES_SQL),
    ("traffic_road_profile", traffic.TRAFFIC_ROAD_PROFILE_SQL),
    ("traffic_constant_columns", traffic.TRAFFIC_CONSTANT_COLUMNS_SQL),
    ("traffic_describe_columns", traffic.TRAFFIC_DESCRIBE_COLUMNS_SQL),
    ("traffic_distinct_counts", traffic.TRAFFIC_DISTINCT_COUNTS_SQL),
    ("traffic_exact_quantiles", traffic.TRAFFIC_EXACT_QUANTILES_SQL),
    ("traffic_volume_mean_stddev", traffic.TRAFFIC_VOLUME_MEAN_STDDEV_SQL),
    ("traffic_volume_zscore", traffic.TRAFFIC_VOLUME_ZSCORE_SQL),
    ("traffic_weekday_onehot", traffic.TRAFFIC_WEEKDAY_ONEHOT_SQL),
    ("traffic_road_type_onehot", traffic.TRAFFIC_ROAD_TYPE_ONEHOT_SQL),
    ("traffic_scaler_statistics", traffic.TRAFFIC_SCALER_STATISTICS_SQL),
    ("traffic_minmax_scale", traffic.TRAFFIC_MINMAX_SCALE_SQL),
    ("traffic_standard_scale", traffic.TRAFFIC_STANDARD_SCALE_SQL),
    ("traffic_correlation_matrix", traffic.TRAFFIC_CORRELATION_MATRIX_SQL),
    ("traffic_correlated_columns", traffic.TRAFFIC_CORRELATED_COLUMNS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf001, name, sql):
    assert_same(getattr(traffic, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(traffic, name)(spark, odd), odd, sql)


def test_calendar_ignores_session_time_zone(spark, sf001):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same(traffic.traffic_calendar_features(spark, sf001), sf001, traffic.TRAFFIC_CALENDAR_FEATURES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
