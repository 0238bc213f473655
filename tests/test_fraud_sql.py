"""Fraud preparation and monitoring queries against their DuckDB SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same

from prepflow.plans import fraud

CASES = [
    ("fraud_keyed_split", fraud.FRAUD_KEYED_SPLIT_SQL),
    ("fraud_column_medians", fraud.FRAUD_COLUMN_MEDIANS_SQL),
    ("fraud_describe_columns", fraud.FRAUD_DESCRIBE_COLUMNS_SQL),
    ("fraud_median_impute", fraud.FRAUD_MEDIAN_IMPUTE_SQL),
    ("fraud_preprocess", fraud.FRAUD_PREPROCESS_SQL),
    ("fraud_prepare_split", fraud.FRAUD_PREPARE_SPLIT_SQL),
    ("fraud_amount_minmax", fraud.FRAUD_AMOUNT_MINMAX_SQL),
    ("fraud_feature_vectors", fraud.FRAUD_FEATURE_VECTORS_SQL),
    ("fraud_correlation_matrix", fraud.FRAUD_CORRELATION_MATRIX_SQL),
    ("fraud_endpoint_accuracy", fraud.FRAUD_ENDPOINT_ACCURACY_SQL),
    ("fraud_endpoint_rmse", fraud.FRAUD_ENDPOINT_RMSE_SQL),
    ("fraud_quality_gate", fraud.FRAUD_QUALITY_GATE_SQL),
    ("fraud_endpoint_daily_accuracy", fraud.FRAUD_ENDPOINT_DAILY_ACCURACY_SQL),
    ("fraud_threshold_curve", fraud.FRAUD_THRESHOLD_CURVE_SQL),
    ("fraud_feature_drift", fraud.FRAUD_FEATURE_DRIFT_SQL),
    ("fraud_version_comparison", fraud.FRAUD_VERSION_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf001, name, sql):
    assert_same(getattr(fraud, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES[:9], ids=[c[0] for c in CASES[:9]])
def test_matches_duckdb_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(fraud, name)(spark, odd), odd, sql)
