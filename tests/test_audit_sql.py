"""Audit alert queries against their DuckDB SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same

from prepflow.plans import audit
from prepflow.streaming import audit_stream

CASES = [
    ("audit_event_archive", audit.AUDIT_EVENT_ARCHIVE_SQL, ()),
    ("audit_explode_records", audit.AUDIT_EXPLODE_RECORDS_SQL, ()),
    ("audit_unwrap_envelope", audit.AUDIT_UNWRAP_ENVELOPE_SQL, ()),
    ("audit_extract_fields", audit.AUDIT_EXTRACT_FIELDS_SQL, ()),
    ("audit_principal_identity", audit.AUDIT_PRINCIPAL_IDENTITY_SQL, ()),
    ("audit_console_agent_flag", audit.AUDIT_CONSOLE_AGENT_FLAG_SQL, ()),
    ("audit_manual_change_flags", audit.AUDIT_MANUAL_CHANGE_FLAGS_SQL, ()),
    ("audit_ignored_events", audit.AUDIT_IGNORED_EVENTS_SQL, ()),
    ("audit_event_time_text", audit.AUDIT_EVENT_TIME_TEXT_SQL, ()),
    ("audit_first_request_parameter", audit.AUDIT_FIRST_REQUEST_PARAMETER_SQL, ()),
    ("audit_suppressed_resources", audit.AUDIT_SUPPRESSED_RESOURCES_SQL, ()),
    ("audit_record_outcomes", audit.AUDIT_RECORD_OUTCOMES_SQL, ()),
    ("audit_outcome_counts", audit.AUDIT_OUTCOME_COUNTS_SQL, ()),
    ("audit_alerts", audit.AUDIT_ALERTS_SQL, ()),
    ("audit_manual_change_alerts", audit.AUDIT_MANUAL_CHANGE_ALERTS_SQL, ()),
    ("audit_bad_records_quarantine", audit.AUDIT_BAD_RECORDS_QUARANTINE_SQL, ()),
    ("alert_outbox_payloads", audit.ALERT_OUTBOX_PAYLOADS_SQL, (3,)),
    ("audit_alert_actor_counts", audit.AUDIT_ALERT_ACTOR_COUNTS_SQL, ()),
    ("audit_change_sessions", audit.AUDIT_CHANGE_SESSIONS_SQL, ()),
    ("audit_unusual_alerts", audit.AUDIT_UNUSUAL_ALERTS_SQL, ()),
]


@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf001, name, sql, json_cols):
    assert_same(getattr(audit, name)(spark, sf001), sf001, sql, json_cols=json_cols)


@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd, name, sql, json_cols):
    assert_same(getattr(audit, name)(spark, odd), odd, sql, json_cols=json_cols)


def test_stream_matches_duckdb_sql(spark, sf001):
    assert_same(audit_stream.audit_alert_stream(spark, sf001), sf001, audit.AUDIT_ALERTS_SQL)


def test_archive_grows_by_new_events_only(spark, sf0001, tmp_path):
    events = audit.audit_events(audit.read_table(spark, sf0001, "audit_batches"))
    archive = f"{tmp_path}/archive"
    for part in ("batch_id % 2 = 0", "batch_id % 2 = 0", "true", "true"):
        audit.archive_events(events.where(part), archive)
    rows = spark.read.schema(audit.ARCHIVE_SCHEMA).parquet(archive)
    whole = audit.audit_event_archive(spark, sf0001)
    assert rows.count() == whole.count()
    assert rows.where("event_id IS NOT NULL").count() == rows.select("event_id").dropna().distinct().count()


def test_sessions_ignore_the_session_time_zone(spark):
    # Two alerts of one person, made up for the test, around the hour that Berlin repeats.
    rows = [(str(i), i, 1, "ann", "arn", f"2024-10-27T{t}:00Z", "Put", False) for i, t in enumerate(["00:50", "01:10"])]
    alerts = spark.createDataFrame(rows, "messageId string, batch_id int, pos int, user_id string, arn string, event_time string, event_name string, is_manual_change boolean")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert [r.alerts for r in audit.change_sessions(alerts).collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
