"""Plan shape: no query evaluates Python per row, and filters reach the Parquet scans."""

from __future__ import annotations

import pytest

from prepflow.plans import audit, fraud, orders, traffic
from prepflow.streaming import audit_stream

# Queries whose whole plan is built from Spark expressions (model queries use Spark ML,
# whose stages are JVM code as well, but they run minutes of training; they are covered
# by the model tests).
QUERIES = [
    audit.audit_alerts, audit.audit_outcome_counts, audit.audit_bad_records_quarantine,
    audit.audit_alert_actor_counts, audit.audit_first_request_parameter,
    orders.customer_orders_feed, orders.customer_orders_unmatched,
    traffic.traffic_volume_trim, traffic.traffic_exact_quantiles, traffic.traffic_minmax_scale,
    traffic.traffic_pca_projection, traffic.traffic_road_type_onehot, traffic.traffic_weekday_onehot,
    fraud.fraud_prepare_split, fraud.fraud_feature_vectors, fraud.fraud_endpoint_accuracy,
    fraud.fraud_correlation_matrix, audit_stream.audit_alert_stream,
]


@pytest.mark.parametrize("fn", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf0001, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = orders.customer_orders_unmatched(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(CustomerID)" in plan
    assert "ReadSchema: struct<CustomerID:bigint>" in plan
    plan = fraud.fraud_endpoint_accuracy(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,Class:int>" in plan
