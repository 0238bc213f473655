"""Hand-made audit events: each changes one thing in a valid manual-change event."""

from __future__ import annotations

import copy
import datetime
import json

import pytest

from prepflow.plans import audit

# A made-up audit event for the tests: a person stops an instance.
BASE = {
    "eventVersion": "1.09",
    "userIdentity": {
        "type": "AssumedRole",
        "principalId": "ROLE:ann@example.com",
        "arn": "arn:aws:sts::111111111111:assumed-role/Admin/session",
        "sessionContext": {"sessionIssuer": {"userName": "Admin"}},
    },
    "eventTime": "2024-01-07T00:02:03Z",
    "eventName": "StopInstances",
    "userAgent": "Mozilla/5.0",
    "requestParameters": {"instanceId": "i-1", "force": True},
}


def _event(**changes):
    e = copy.deepcopy(BASE)
    for path, value in changes.items():
        node = e
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        if value is _DROP:
            node.pop(keys[-1], None)
        else:
            node[keys[-1]] = value
    return json.dumps(e)


_DROP = object()


def _annotate(spark, bodies):
    batch = [(1, datetime.datetime(2024, 1, 7, 1, 0), [(f"m{i}", b) for i, b in enumerate(bodies)])]
    df = spark.createDataFrame(
        batch, "batch_id bigint, received_at timestamp_ntz, Records array<struct<messageId:string,body:string>>"
    )
    return {r.pos: r for r in audit.annotate_records(audit.explode_records(df)).collect()}


CASES = [
    ("unchanged", _event(), dict(outcome="alert", user_id="ann", is_manual_change=True, is_read_only=False)),
    ("read only name", _event(eventName="DescribeInstances"), dict(outcome="alert", is_read_only=True, is_manual_change=False)),
    ("replay issuer", _event(userIdentity__sessionContext__sessionIssuer__userName="ops/replay/job"),
     dict(outcome="alert", is_replay=True, is_manual_change=False)),
    ("top-level replay issuer", _event(sessionContext={"sessionIssuer": {"userName": "ops/replay/x"}}),
     dict(outcome="alert", is_replay=True, is_manual_change=False)),
    ("no colon", _event(userIdentity__principalId="ann@example.com"),
     dict(outcome="alert", user_id="N/A", principal_email=None)),
    ("two colons", _event(userIdentity__principalId="A:b:ann@example.com"),
     dict(outcome="alert", user_id="b", principal_email=None)),
    ("service principal", _event(userIdentity__principalId="ROLE:svc"), dict(outcome="not_human")),
    ("email only in arn", _event(userIdentity__principalId="ROLE:svc", userIdentity__arn="arn:role/x@corp.example"),
     dict(outcome="alert", user_id="svc", is_manual_change=False)),
    ("ignored with bad time", _event(eventName="ConsoleLogin", eventTime="soon"), dict(outcome="ignored_event")),
    ("fractional time", _event(eventTime="2024-01-07T00:02:03.5Z"), dict(outcome="bad_time")),
    ("offset time", _event(eventTime="2024-01-07T00:02:03+00:00"), dict(outcome="bad_time")),
    ("impossible date", _event(eventTime="2024-02-30T00:02:03Z"), dict(outcome="bad_time")),
    ("second sixty", _event(eventTime="2024-01-07T00:02:60Z"), dict(outcome="bad_time")),
    ("short fields", _event(eventTime="2024-1-7T5:2:3Z"),
     dict(outcome="alert", event_time_text="Sunday, January 07, 2024 05:02:03 AM UTC")),
    ("no arn", _event(userIdentity__arn=_DROP), dict(outcome="missing_field")),
    ("null arn", _event(userIdentity__arn=None), dict(outcome="missing_field")),
    ("no name", _event(eventName=_DROP), dict(outcome="missing_field")),
    ("params absent", _event(requestParameters=_DROP), dict(outcome="alert", resource="N/A: N/A", params_ok=True)),
    ("params empty", _event(requestParameters={}), dict(outcome="alert", resource="N/A: N/A")),
    ("params null", _event(requestParameters=None), dict(outcome="bad_request_parameters", params_ok=False)),
    ("params list", _event(requestParameters=[1, 2]), dict(outcome="bad_request_parameters")),
    ("suppressed key", _event(requestParameters={"a-rpy": "x"}), dict(outcome="suppressed_resource")),
    ("later pair ignored", _event(requestParameters={"z": "ok", "a": "x-replay"}), dict(outcome="alert", resource="z: ok")),
    ("object value", _event(requestParameters={"set": {"b": 1, "a": [1, True, None]}}),
     dict(outcome="alert", resource='set: {"b":1,"a":[1,true,null]}')),
    ("null principal", _event(userIdentity__principalId=None), dict(outcome="not_human", principal_id="")),
    ("no agent", _event(userAgent=_DROP), dict(outcome="alert", is_console_agent=False)),
    ("console agent", _event(userAgent="console.amazonaws.com"), dict(is_console_agent=True)),
    ("cli agent", _event(userAgent="aws-cli/2.0"), dict(is_console_agent=False)),
    ("lambda console", _event(userAgent="aws-internal/3 AWSLambdaConsole/1"), dict(is_console_agent=True)),
    ("accented name", _event(userIdentity__principalId="ROLE:zoë.x@corp.example"),
     dict(outcome="alert", user_id="zoë.x", principal_email="zoë.x@corp.example", is_manual_change=True)),
]


@pytest.mark.parametrize("name,body,expected", CASES, ids=[c[0] for c in CASES])
def test_hand_made_event(spark, name, body, expected):
    row = _annotate(spark, [body])[1]
    for key, value in expected.items():
        assert row[key] == value, (key, row[key])


def test_time_text_and_alert_message(spark):
    row = _annotate(spark, [_event()])[1]
    assert row.event_time_text == "Sunday, January 07, 2024 12:02:03 AM UTC"
    assert row.text == (
        "*Manual AWS Change Detected:*\n*User ID:* `ann`\n"
        "*User Identity ARN:* `arn:aws:sts::111111111111:assumed-role/Admin/session`\n"
        "*Event:* StopInstances\n*Time:* :clock1: Sunday, January 07, 2024 12:02:03 AM UTC\n"
        "*Resource Info:* ```instanceId: i-1```\n"
    )


def test_envelopes_and_bad_bodies(spark):
    event = _event()
    bodies = [
        json.dumps({"Type": "Notification", "Message": event}),
        json.dumps({"Message": json.dumps({"Message": event})}),
        json.dumps({"Message": {"eventName": "x"}}),
        json.dumps({"Message": None}),
        "{bad",
        "",
        None,
        "[1, 2]",
        '"just text"',
    ]
    rows = _annotate(spark, bodies)
    assert (rows[1].wrapped, rows[1].valid, rows[1].outcome) == (True, True, "alert")
    assert (rows[2].wrapped, rows[2].valid, rows[2].outcome) == (True, True, "missing_field")
    assert (rows[3].wrapped, rows[3].valid, rows[3].outcome) == (True, False, "bad_json")
    assert (rows[4].wrapped, rows[4].valid) == (True, False)
    for pos in (5, 6, 7, 8, 9):
        assert (rows[pos].wrapped, rows[pos].valid, rows[pos].outcome) == (False, False, "bad_json")


def test_session_time_zone_does_not_shift_text(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = _annotate(spark, [_event(eventTime="2024-03-10T02:30:00Z")])[1]
        assert row.event_time_text == "Sunday, March 10, 2024 02:30:00 AM UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_outcome_counts_add_up(spark, sf0001):
    counts = {r.outcome: r.records for r in audit.audit_outcome_counts(spark, sf0001).collect()}
    assert list(counts) == list(audit.A.OUTCOMES)
    assert sum(counts.values()) == audit.audit_explode_records(spark, sf0001).count()


def test_alert_plan_has_no_python_and_no_shuffle(spark, sf001):
    plan = audit.alerts_from_records(
        audit.annotate_records(audit.explode_records(audit.read_table(spark, sf001, "audit_batches")))
    )._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
