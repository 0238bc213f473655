"""Audit alert job: queue batches of audit events in, chat alerts for human-made changes out.

Every record of every batch is labelled with the first rule that rejects it (or ``alert``),
so a malformed record never stops the rest of its batch.  The whole job is one narrow plan
of built-in expressions per record: no join, no Python, and a shuffle only where a query
counts outcomes (a partial aggregate of eight counters).

The named queries below each expose one step of the job over the whole table, so every
rule can be checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepflow.functions import audit as A
from prepflow.sources.readers import read_if_there, read_table, spread_small_input
from prepflow.sources.sinks import write_outbox_batch, write_parquet
from prepflow.workspace import fresh_dir, materialize

OUTBOX_SCHEMA = "batch_id bigint, pos int, channel string, payload string"

ALERT_COLUMNS = [
    "batch_id", "pos", "user_id", "arn", "event_name", "event_time_text", "resource",
    "is_console_agent", "is_read_only", "is_replay", "is_manual_change", "text",
]


def explode_records(batches: DataFrame) -> DataFrame:
    """One row per element of ``Records``: batch id, receive time, 1-based position, message id, body.

    A batch whose ``Records`` is NULL or empty yields no row; a message delivered twice
    yields two rows.
    """
    return batches.select(
        "batch_id", "received_at", F.posexplode("Records").alias("_pos", "_rec")
    ).select(
        "batch_id",
        "received_at",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_rec.messageId").alias("messageId"),
        F.col("_rec.body").alias("body"),
    )


def annotate_records(records: DataFrame) -> DataFrame:
    """Add every derived column of the alert job to exploded records.

    Columns added: the envelope (``wrapped``, ``valid``, ``event``), the raw event fields,
    the identity (``user_id``, ``principal_email``, ``has_email``), the flags, the rendered
    time and resource, ``outcome`` and, for alerts, ``text``.  Event fields are NULL for
    records that are not valid JSON events.
    """
    env = A.unwrap_envelope(F.col("body"))
    step1 = records.select("*", env.alias("_env")).select(
        *records.columns,
        F.col("_env.wrapped").alias("wrapped"),
        F.col("_env.valid").alias("valid"),
        F.col("_env.event").alias("event"),
        F.col("_env.fields").alias("_fields"),
    )
    fields = F.when(F.col("valid"), A.event_fields(F.col("_fields"), F.col("event")))
    step2 = step1.select("*", fields.alias("_f")).select(
        *[c for c in step1.columns if c != "_fields"],
        *[F.col(f"_f.{c}").alias(c) for c in (
            "user_agent", "principal_id", "arn", "event_name", "event_time",
            "issuer_name", "request_parameters",
        )],
    )
    pid, arn, name = F.col("principal_id"), F.col("arn"), F.col("event_name")
    params = A.first_request_parameter(F.col("request_parameters"))
    step3 = step2.select(
        "*",
        A.principal_user_id(pid).alias("user_id"),
        A.principal_email(pid).alias("principal_email"),
        (A.contains_email(pid) | A.contains_email(arn)).alias("has_email"),
        A.is_console_agent(F.col("user_agent")).alias("is_console_agent"),
        A.is_replay(F.col("issuer_name")).alias("is_replay"),
        A.is_read_only(name).alias("is_read_only"),
        A.is_manual_change(name, F.col("issuer_name"), pid).alias("is_manual_change"),
        A.is_ignored_event(name).alias("ignored"),
        A.event_time_text(F.col("event_time")).alias("event_time_text"),
        params.alias("_params"),
    )
    step4 = step3.select(
        *[c for c in step3.columns if c != "_params"],
        F.col("_params.params_ok").alias("params_ok"),
        F.col("_params.resource").alias("resource"),
    ).withColumn("suppressed", A.is_suppressed_resource(F.col("resource")))
    outcome = (
        F.when(~F.col("valid"), F.lit("bad_json"))
        .when(F.col("arn").isNull() | F.col("event_name").isNull(), F.lit("missing_field"))
        .when(F.col("ignored"), F.lit("ignored_event"))
        .when(F.col("event_time_text").isNull(), F.lit("bad_time"))
        .when(~F.col("params_ok"), F.lit("bad_request_parameters"))
        .when(F.col("suppressed"), F.lit("suppressed_resource"))
        .when(~F.col("has_email"), F.lit("not_human"))
        .otherwise(F.lit("alert"))
    )
    text = A.alert_text(
        F.col("user_id"), F.col("arn"), F.col("event_name"),
        F.col("event_time_text"), F.col("resource"),
    )
    labelled = step4.withColumn("outcome", outcome).withColumn(
        "text", F.when(F.col("outcome") == "alert", text)
    )
    # Emit each annotated record through a generator: Catalyst never pushes a later filter
    # (for example on ``outcome``) below it, so the parsers run once per record, after any
    # spreading of the input, instead of once in the filter and again in the projection.
    return labelled.select(F.inline(F.array(F.struct(*[F.col(c) for c in labelled.columns]))))


def audit_records(batches: DataFrame) -> DataFrame:
    """Explode and annotate queue batches, spreading a few-partition input over the cores first."""
    return annotate_records(spread_small_input(explode_records(batches)))


def alerts_from_records(annotated: DataFrame) -> DataFrame:
    """The alert rows of annotated records, in the alert table's columns."""
    return annotated.where(F.col("outcome") == "alert").select(*ALERT_COLUMNS)


def outbox_payloads(alerts: DataFrame, channel: str) -> DataFrame:
    """One chat payload per alert: JSON ``{"channel": ..., "text": ...}`` with the channel given."""
    payload = F.to_json(F.struct(F.lit(channel).alias("channel"), F.col("text").alias("text")))
    return alerts.select("batch_id", "pos", F.lit(channel).alias("channel"), payload.alias("payload"))


def count_outcomes(annotated: DataFrame) -> DataFrame:
    """Records per outcome, one row for each of the eight outcomes (0 when none).

    One global aggregate of eight counters: each task pre-aggregates its rows, so a
    dominant outcome adds no skew.
    """
    counters = annotated.agg(
        *[F.count_if(F.col("outcome") == o).cast("bigint").alias(o) for o in A.OUTCOMES]
    )
    return counters.unpivot([], list(A.OUTCOMES), "outcome", "records")


def quarantine_from_records(annotated: DataFrame) -> DataFrame:
    """Malformed records with the reason they failed; records filtered by a rule are not included."""
    return annotated.where(F.col("outcome").isin(*A.MALFORMED_OUTCOMES)).select(
        "batch_id", "pos", "messageId", "body", F.col("outcome").alias("reason")
    )


def run_audit_alert_job(
    batches: DataFrame, output_dir: str, channel: str, batch_id: int = 0
) -> dict[str, str]:
    """Run the alert job on one delivery of ``batches`` and write its tables under ``output_dir``.

    Every table gets one sub-folder per delivery, ``<table>/epoch=<batch_id>``, replaced
    when the same delivery is processed again, so a replay never adds copies:

    * ``outcomes``  - every record with its outcome (partitioned by outcome), the side output;
    * ``alerts``    - the alert rows, read from the ``alert`` partition of ``outcomes``;
    * ``quarantine``- malformed records with their reason;
    * ``outbox``    - one chat payload per alert.

    Records are parsed once; the other tables are read back from the written outcomes.
    Returns the root folder of each table.
    """
    root = output_dir.rstrip("/")
    paths = {t: f"{root}/{t}" for t in ("outcomes", "alerts", "quarantine", "outbox")}
    part = f"epoch={int(batch_id)}"
    annotated = audit_records(batches) if not batches.isStreaming else annotate_records(explode_records(batches))
    side = annotated.select(
        "batch_id", "pos", "messageId",
        F.when(F.col("outcome").isin(*A.MALFORMED_OUTCOMES), F.col("body")).alias("body"),
        *[c for c in ALERT_COLUMNS if c not in ("batch_id", "pos")],
        "outcome",
    )
    write_parquet(side, f"{paths['outcomes']}/{part}", partition_by=["outcome"])
    spark = batches.sparkSession
    labelled = spark.read.schema(side.schema).parquet(f"{paths['outcomes']}/{part}")
    write_parquet(alerts_from_records(labelled), f"{paths['alerts']}/{part}")
    write_parquet(quarantine_from_records(labelled), f"{paths['quarantine']}/{part}")
    written = spark.read.schema(alerts_from_records(labelled).schema).parquet(f"{paths['alerts']}/{part}")
    write_outbox_batch(outbox_payloads(written, channel), paths["outbox"], batch_id)
    return paths


def read_job_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All deliveries of one table written by :func:`run_audit_alert_job`."""
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------------------------------
# Named queries over the audit_batches table in a folder of Parquet tables.
# ---------------------------------------------------------------------------------------

def _annotated(spark: SparkSession, folder: str) -> DataFrame:
    return audit_records(read_table(spark, folder, "audit_batches"))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return _annotated(spark, folder).where(F.col("valid"))


def audit_explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per queued record, with its batch, position, message id and body."""
    return explode_records(read_table(spark, folder, "audit_batches"))


def audit_unwrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's event after unwrapping one level of notification envelope."""
    return _annotated(spark, folder).select("batch_id", "pos", "wrapped", "valid", "event")


def audit_extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The raw fields the alert rules read, for every record that is a valid JSON event."""
    return _valid(spark, folder).select(
        "batch_id", "pos", "user_agent", "principal_id", "arn", "event_name",
        "event_time", "issuer_name", "request_parameters",
    )


def audit_principal_identity(spark: SparkSession, folder: str) -> DataFrame:
    """User id and e-mail derived from the principal, and whether a person is named at all."""
    return _valid(spark, folder).select("batch_id", "pos", "user_id", "principal_email", "has_email")


def audit_console_agent_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each event's user agent is a console or browser session."""
    return _valid(spark, folder).select("batch_id", "pos", "user_agent", "is_console_agent")


def audit_manual_change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Replay, read-only and manual-change flags of each event."""
    return _valid(spark, folder).select(
        "batch_id", "pos", "is_replay", "is_read_only", "is_manual_change"
    )


def audit_ignored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each event with an ARN and a name is on the ignore list."""
    return _valid(spark, folder).where(
        F.col("arn").isNotNull() & F.col("event_name").isNotNull()
    ).select("batch_id", "pos", "event_name", "ignored")


def audit_event_time_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each event time, validated and rendered as English text in UTC."""
    return _valid(spark, folder).select("batch_id", "pos", "event_time", "event_time_text")


def audit_first_request_parameter(spark: SparkSession, folder: str) -> DataFrame:
    """The first request parameter of each event as ``key: value`` resource text."""
    return _valid(spark, folder).select("batch_id", "pos", "params_ok", "resource")


def audit_suppressed_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each rendered resource names a forwarder or replay resource."""
    return _valid(spark, folder).where(F.col("resource").isNotNull()).select(
        "batch_id", "pos", "resource", "suppressed"
    )


def audit_record_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every record labelled with the first rule that rejects it, or ``alert``."""
    return _annotated(spark, folder).select("batch_id", "pos", "messageId", "outcome")


def audit_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of records per outcome, all eight outcomes listed."""
    return count_outcomes(_annotated(spark, folder))


def audit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert messages, one per record whose outcome is ``alert``."""
    return alerts_from_records(_annotated(spark, folder))


def audit_manual_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for manual instance or function changes by a named person outside replays."""
    return audit_alerts(spark, folder).where(F.col("is_manual_change")).select(
        "batch_id", "pos", "user_id", "arn", "event_name", "event_time_text", "resource", "text"
    )


def alert_actor_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and manual changes per user id, event name and UTC day of the event.

    A keyed aggregate with partial aggregation on every task, so a busy actor sends one
    partial count per task, not its alerts.
    """
    day = F.to_date(A.event_timestamp(F.col("event_time")))
    return alerts.withColumn("event_day", day).groupBy("user_id", "event_name", "event_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.count_if(F.col("is_manual_change")).cast("bigint").alias("manual_changes"),
    )


def audit_alert_actor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many alerts (and manual changes) each person caused per event name and day."""
    annotated = _annotated(spark, folder).where(F.col("outcome") == "alert")
    return alert_actor_counts(annotated)


def delivered_once(alerts: DataFrame) -> DataFrame:
    """The first delivery of each alert: its place in the queue, actor, time, event name and kind."""
    rows = alerts.select(
        "messageId", F.when(F.col("messageId").isNull(), F.monotonically_increasing_id()).alias("_own"),
        F.struct(
            "batch_id", "pos", F.when(F.col("user_id") == "N/A", F.col("arn")).otherwise(F.col("user_id")).alias("actor"),
            A.event_timestamp(F.col("event_time")).alias("time"), "event_name", "is_manual_change",
        ).alias("alert"),
    )
    return rows.groupBy("messageId", "_own").agg(F.min("alert").alias("alert")).select("alert.*")


def change_sessions(alerts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each person's alerts into sessions that end after ``gap_minutes`` without an alert.

    Of redelivered messages only the first delivery counts; the event's time decides, not its
    arrival.  Alerts of one person in the same slot of ``gap_minutes`` always share a session, so
    they are summed per slot first, and ordering a person's slots stays small however many
    alerts that person causes.
    """
    gap = 60 * gap_minutes
    seconds = lambda c: A.seconds_since_epoch(F.col(c))
    slots = delivered_once(alerts).groupBy("actor", F.floor(seconds("time") / gap).alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("alerts"),
        F.count_if("is_manual_change").alias("manual_changes"), F.collect_set("event_name").alias("names"),
    )
    order = Window.partitionBy("actor").orderBy("slot")
    slots = slots.withColumn("before", F.lag("last").over(order))
    starts = F.coalesce((seconds("first") - seconds("before") > gap).cast("int"), F.lit(0))
    return slots.withColumn("session", F.sum(starts).over(order)).groupBy("actor", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("alerts").alias("alerts"),
        F.sum("manual_changes").alias("manual_changes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("event_names"),
    ).drop("session")


def audit_change_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of alerts of each person, so that one digest can replace many messages."""
    return change_sessions(_annotated(spark, folder).where(F.col("outcome") == "alert"))


def _with_last_time(alerts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the latest earlier time of an alert with the same ``keys``, NULL for the first.

    Alerts are ordered within a day, and days by one row each, so a busy person's alerts are never
    ordered as a whole.
    """
    earlier = Window.partitionBy(*keys, "day").orderBy(A.seconds_since_epoch(F.col("time"))).rangeBetween(Window.unboundedPreceding, -1)
    days = alerts.groupBy(*keys, "day").agg(F.max("time").alias("_last"))
    days = days.withColumn("_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("day")))
    days = days.select(*[F.col(c).alias(f"_{c}") for c in [*keys, "day"]], "_before")
    today = alerts.withColumn("_today", F.max("time").over(earlier))
    same = [today[c].eqNullSafe(days[f"_{c}"]) for c in [*keys, "day"]]
    return today.join(days, same).select(*alerts.columns, F.coalesce("_today", "_before").alias(name))


def unusual_alerts(alerts: DataFrame, days: int = 90) -> DataFrame:
    """Alerts for an event that their actor has not caused in the ``days`` before.

    ``last_time`` is when the actor last did, however long ago, and ``new_actor`` tells that the
    actor had no alert at all in these days.  Event times count, so late delivery changes nothing,
    and alerts at the same second are not earlier than each other.
    """
    once = materialize(delivered_once(alerts).drop("is_manual_change").withColumn("day", F.to_date("time")), "unusual_alerts")
    known = _with_last_time(_with_last_time(once, ["actor", "event_name"], "last_time"), ["actor"], "_actor_time")
    age = lambda c: A.seconds_since_epoch(F.col("time")) - A.seconds_since_epoch(F.col(c))
    lately = lambda c: F.coalesce(age(c) <= days * 86400, F.lit(False))
    return known.where(~lately("last_time")).select(
        "batch_id", "pos", "actor", "event_name", F.col("time").alias("event_time"), "last_time", (~lately("_actor_time")).alias("new_actor")
    )


def audit_unusual_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for things that a person has not done in the 90 days before."""
    return unusual_alerts(_annotated(spark, folder).where(F.col("outcome") == "alert"))


ARCHIVE_SCHEMA = (
    "batch_id bigint, pos int, event_id string, event_time timestamp_ntz, event_name string, event_source string, "
    "aws_region string, source_ip string, user_agent string, arn string, event_day date"
)


def audit_events(batches: DataFrame) -> DataFrame:
    """Every valid audit event of queue batches as typed columns, redeliveries included.

    Fields are NULL when the event lacks them or has JSON null there, and so is a time that is
    not valid.
    """
    envelope = F.inline(F.array(A.unwrap_envelope(F.col("body"))))
    events = spread_small_input(explode_records(batches)).select("batch_id", "pos", envelope).where("valid")
    rows = events.select("*", A.event_fields(F.col("fields"), F.col("event")).alias("f"))
    text = lambda name, key: F.try_element_at("fields", F.lit(key)).alias(name)
    time = A.event_timestamp(F.col("f.event_time"))
    return rows.select(
        "batch_id", "pos", text("event_id", "eventID"), time.alias("event_time"), "f.event_name", text("event_source", "eventSource"),
        text("aws_region", "awsRegion"), text("source_ip", "sourceIPAddress"), "f.user_agent", "f.arn", F.to_date(time).alias("event_day"),
    )


def archive_events(events: DataFrame, archive: str) -> None:
    """Add the events that the archive does not hold yet, partitioned by their day.

    Events with the same ``event_id`` are one event; of those that arrive together the first
    delivery stays.  Events without an id are told apart by their place in the queue.  Events are
    only ever added, all of a run at once, so repeating a run, or one that failed, is safe.
    """
    # What tells two events apart: the id, or the place in the queue where there is none.
    places = [F.when(F.col("event_id").isNull(), F.col(c)).alias(f"_{c}") for c in ("batch_id", "pos")]
    once = events.groupBy("event_id", *places).agg(F.min(F.struct(*events.columns)).alias("event")).select("event.*", "_batch_id", "_pos")
    known = read_if_there(events.sparkSession, archive, ARCHIVE_SCHEMA).select("event_id", *places)
    same = [once[c].eqNullSafe(known[c]) for c in ("event_id", "_batch_id", "_pos")]
    new = once.join(known, same, "left_anti").drop("_batch_id", "_pos")
    new.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(archive)


def audit_event_archive(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Add the events of all queue batches to the archive (a new one unless its path is given) and return it."""
    archive = archive or fresh_dir(spark, "audit_event_archive")
    archive_events(audit_events(read_table(spark, folder, "audit_batches")), archive)
    return read_if_there(spark, archive, ARCHIVE_SCHEMA)


def audit_bad_records_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records set aside with the reason they failed."""
    return quarantine_from_records(_annotated(spark, folder))


def alert_outbox_payloads(
    spark: SparkSession, folder: str, channel: str = "#aws-alerts"
) -> DataFrame:
    """Run the alert job, write its outbox, and return the payloads read back from the outbox."""
    out = fresh_dir(spark, "alert_outbox_payloads")
    paths = run_audit_alert_job(read_table(spark, folder, "audit_batches"), out, channel)
    return spark.read.schema(OUTBOX_SCHEMA).json(paths["outbox"]).select(
        "batch_id", "pos", "channel", "payload"
    )


# ---------------------------------------------------------------------------------------
# DuckDB SQL (over the input tables as views) stating what the queries return, for the tests.
# ---------------------------------------------------------------------------------------

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_EMAIL_RE = A.EMAIL_PATTERN
_AGENT_RE = "|".join(f"(?:{p})" for p in A.CONSOLE_AGENT_PATTERNS)
_TIME_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})Z$"

# Every record with every derived column of the alert job.
_AUDIT_BASE_SQL = f"""
WITH rec AS (
  SELECT batch_id, received_at, CAST(UNNEST(range(1, len(Records) + 1)) AS INTEGER) AS pos,
         UNNEST(Records) AS r
  FROM audit_batches
),
rec2 AS (SELECT batch_id, received_at, pos, r.messageId AS messageId, r.body AS body FROM rec),
env0 AS (
  SELECT *, coalesce(json_valid(body), FALSE) AS body_ok FROM rec2
),
env1 AS (
  SELECT *, CASE WHEN body_ok THEN json_type(body) = 'OBJECT' ELSE FALSE END AS body_obj FROM env0
),
env2 AS (
  SELECT *, CASE WHEN body_obj THEN list_contains(json_keys(body), 'Message') ELSE FALSE END AS wrapped FROM env1
),
env3 AS (
  SELECT *,
         CASE WHEN wrapped THEN json_extract_string(body, '$.Message') ELSE body END AS event,
         CASE WHEN wrapped THEN json_type(body, '$.Message') = 'VARCHAR' ELSE TRUE END AS msg_text
  FROM env2
),
env4 AS (
  SELECT *,
         CASE WHEN wrapped THEN msg_text AND coalesce(json_valid(event), FALSE)
                                AND CASE WHEN coalesce(json_valid(event), FALSE) THEN json_type(event) = 'OBJECT' ELSE FALSE END
              ELSE body_obj END AS valid
  FROM env3
),
f AS (
  SELECT *,
    CASE WHEN valid THEN json_extract_string(event, '$.userAgent') END AS user_agent,
    CASE WHEN valid THEN coalesce(json_extract_string(event, '$.userIdentity.principalId'), '') END AS principal_id,
    CASE WHEN valid THEN json_extract_string(event, '$.userIdentity.arn') END AS arn,
    CASE WHEN valid THEN json_extract_string(event, '$.eventName') END AS event_name,
    CASE WHEN valid THEN json_extract_string(event, '$.eventTime') END AS event_time,
    CASE WHEN valid THEN coalesce(json_extract_string(event, '$.sessionContext.sessionIssuer.userName'),
                                  json_extract_string(event, '$.userIdentity.sessionContext.sessionIssuer.userName'), '') END AS issuer_name,
    CASE WHEN valid THEN CAST(json_extract(event, '$.requestParameters') AS VARCHAR) END AS request_parameters
  FROM env4
),
g AS (
  SELECT *,
    split_part(principal_id, ':', 2) AS segment,
    CASE WHEN request_parameters IS NOT NULL THEN json_type(request_parameters) END AS rp_type,
    regexp_matches(event_time, '{_TIME_RE}') AS time_shape
  FROM f
),
h AS (
  SELECT *,
    CASE WHEN contains(principal_id, ':') THEN split_part(segment, '@', 1) ELSE 'N/A' END AS user_id,
    CASE WHEN contains(principal_id, ':') AND regexp_matches(segment, '{_EMAIL_RE}') THEN segment END AS principal_email,
    coalesce(regexp_matches(principal_id, '{_EMAIL_RE}'), FALSE) OR coalesce(regexp_matches(arn, '{_EMAIL_RE}'), FALSE) AS has_email,
    coalesce(user_agent <> '' AND (user_agent IN ({_sql_list(A.CONSOLE_AGENTS)}) OR regexp_matches(user_agent, '{_AGENT_RE}')), FALSE) AS is_console_agent,
    coalesce(contains(issuer_name, '/replay/'), FALSE) AS is_replay,
    coalesce({' OR '.join(f"starts_with(event_name, '{p}')" for p in A.READ_ONLY_PREFIXES)}, FALSE) AS is_read_only,
    coalesce(event_name IN ({_sql_list(A.IGNORED_EVENT_NAMES)}), FALSE) AS ignored,
    CASE WHEN coalesce(time_shape, FALSE) THEN
      TRY_CAST(regexp_extract(event_time, '{_TIME_RE}', 1) || '-' || lpad(regexp_extract(event_time, '{_TIME_RE}', 2), 2, '0')
               || '-' || lpad(regexp_extract(event_time, '{_TIME_RE}', 3), 2, '0') || ' ' || lpad(regexp_extract(event_time, '{_TIME_RE}', 4), 2, '0')
               || ':' || lpad(regexp_extract(event_time, '{_TIME_RE}', 5), 2, '0') || ':' || lpad(regexp_extract(event_time, '{_TIME_RE}', 6), 2, '0') AS TIMESTAMP) END AS ts,
    CASE WHEN coalesce(time_shape, FALSE) THEN
      CAST(regexp_extract(event_time, '{_TIME_RE}', 4) AS INTEGER) <= 23
      AND CAST(regexp_extract(event_time, '{_TIME_RE}', 5) AS INTEGER) <= 59
      AND CAST(regexp_extract(event_time, '{_TIME_RE}', 6) AS INTEGER) <= 59
      AND CAST(regexp_extract(event_time, '{_TIME_RE}', 1) AS INTEGER) >= 1 END AS clock_ok,
    request_parameters IS NULL OR rp_type = 'OBJECT' AS params_ok,
    CASE WHEN rp_type = 'OBJECT' AND len(json_keys(request_parameters)) > 0 THEN json_keys(request_parameters)[1] END AS k1
  FROM g
),
i AS (
  SELECT *,
    CASE WHEN coalesce(clock_ok, FALSE) AND ts IS NOT NULL THEN strftime(ts, '%A, %B %d, %Y %I:%M:%S %p UTC') END AS event_time_text,
    CASE WHEN request_parameters IS NULL THEN 'N/A: N/A'
         WHEN rp_type <> 'OBJECT' THEN NULL
         WHEN k1 IS NULL THEN 'N/A: N/A'
         ELSE k1 || ': ' || CASE
           WHEN json_type(request_parameters, '/' || replace(replace(k1, '~', '~0'), '/', '~1')) = 'VARCHAR'
             THEN json_extract_string(request_parameters, '/' || replace(replace(k1, '~', '~0'), '/', '~1'))
           ELSE CAST(json_extract(request_parameters, '/' || replace(replace(k1, '~', '~0'), '/', '~1')) AS VARCHAR) END
    END AS resource,
    coalesce(event_name IN ({_sql_list(A.MANUAL_CHANGE_EVENTS)}), FALSE) AND NOT coalesce(contains(issuer_name, '/replay/'), FALSE)
      AND (CASE WHEN contains(principal_id, ':') AND regexp_matches(segment, '{_EMAIL_RE}') THEN segment END) IS NOT NULL AS is_manual_change
  FROM h
),
j AS (
  SELECT *,
    coalesce({' OR '.join(f"contains(resource, '{m}')" for m in A.SUPPRESSED_RESOURCE_MARKERS)}, FALSE) AS suppressed
  FROM i
),
k AS (
  SELECT *,
    CASE WHEN NOT valid THEN 'bad_json'
         WHEN arn IS NULL OR event_name IS NULL THEN 'missing_field'
         WHEN ignored THEN 'ignored_event'
         WHEN event_time_text IS NULL THEN 'bad_time'
         WHEN NOT params_ok THEN 'bad_request_parameters'
         WHEN suppressed THEN 'suppressed_resource'
         WHEN NOT has_email THEN 'not_human'
         ELSE 'alert' END AS outcome
  FROM j
)
SELECT *,
  CASE WHEN outcome = 'alert' THEN
    '*Manual AWS Change Detected:*' || chr(10) || '*User ID:* `' || user_id || '`' || chr(10)
    || '*User Identity ARN:* `' || arn || '`' || chr(10) || '*Event:* ' || event_name || chr(10)
    || '*Time:* :clock1: ' || event_time_text || chr(10) || '*Resource Info:* ```' || resource || '```' || chr(10)
  END AS text
FROM k
"""

AUDIT_EXPLODE_RECORDS_SQL = f"SELECT batch_id, received_at, pos, messageId, body FROM ({_AUDIT_BASE_SQL})"
AUDIT_UNWRAP_ENVELOPE_SQL = f"SELECT batch_id, pos, wrapped, valid, event FROM ({_AUDIT_BASE_SQL})"
AUDIT_EXTRACT_FIELDS_SQL = (
    "SELECT batch_id, pos, user_agent, principal_id, arn, event_name, event_time, issuer_name, "
    f"request_parameters FROM ({_AUDIT_BASE_SQL}) WHERE valid"
)
AUDIT_PRINCIPAL_IDENTITY_SQL = f"SELECT batch_id, pos, user_id, principal_email, has_email FROM ({_AUDIT_BASE_SQL}) WHERE valid"
AUDIT_CONSOLE_AGENT_FLAG_SQL = f"SELECT batch_id, pos, user_agent, is_console_agent FROM ({_AUDIT_BASE_SQL}) WHERE valid"
AUDIT_MANUAL_CHANGE_FLAGS_SQL = f"SELECT batch_id, pos, is_replay, is_read_only, is_manual_change FROM ({_AUDIT_BASE_SQL}) WHERE valid"
AUDIT_IGNORED_EVENTS_SQL = (
    f"SELECT batch_id, pos, event_name, ignored FROM ({_AUDIT_BASE_SQL}) "
    "WHERE valid AND arn IS NOT NULL AND event_name IS NOT NULL"
)
AUDIT_EVENT_TIME_TEXT_SQL = f"SELECT batch_id, pos, event_time, event_time_text FROM ({_AUDIT_BASE_SQL}) WHERE valid"
AUDIT_FIRST_REQUEST_PARAMETER_SQL = f"SELECT batch_id, pos, params_ok, resource FROM ({_AUDIT_BASE_SQL}) WHERE valid"
AUDIT_SUPPRESSED_RESOURCES_SQL = (
    f"SELECT batch_id, pos, resource, suppressed FROM ({_AUDIT_BASE_SQL}) WHERE valid AND resource IS NOT NULL"
)
AUDIT_RECORD_OUTCOMES_SQL = f"SELECT batch_id, pos, messageId, outcome FROM ({_AUDIT_BASE_SQL})"
AUDIT_OUTCOME_COUNTS_SQL = f"""
SELECT o.outcome, coalesce(c.records, 0) AS records
FROM (VALUES {', '.join(f"('{o}')" for o in A.OUTCOMES)}) AS o(outcome)
LEFT JOIN (SELECT outcome, count(*) AS records FROM ({_AUDIT_BASE_SQL}) GROUP BY outcome) c USING (outcome)
"""
AUDIT_ALERTS_SQL = f"SELECT {', '.join(ALERT_COLUMNS)} FROM ({_AUDIT_BASE_SQL}) WHERE outcome = 'alert'"
AUDIT_MANUAL_CHANGE_ALERTS_SQL = (
    "SELECT batch_id, pos, user_id, arn, event_name, event_time_text, resource, text "
    f"FROM ({_AUDIT_BASE_SQL}) WHERE outcome = 'alert' AND is_manual_change"
)
AUDIT_BAD_RECORDS_QUARANTINE_SQL = (
    f"SELECT batch_id, pos, messageId, body, outcome AS reason FROM ({_AUDIT_BASE_SQL}) "
    f"WHERE outcome IN ({_sql_list(A.MALFORMED_OUTCOMES)})"
)
ALERT_OUTBOX_PAYLOADS_SQL = (
    "SELECT batch_id, pos, '#aws-alerts' AS channel, "
    "CAST(json_object('channel', '#aws-alerts', 'text', text) AS VARCHAR) AS payload "
    f"FROM ({_AUDIT_BASE_SQL}) WHERE outcome = 'alert'"
)

# Bursts of alerts of each person with at most 30 minutes between them.
AUDIT_CHANGE_SESSIONS_SQL = f"""
WITH a AS (SELECT *, CASE WHEN user_id = 'N/A' THEN arn ELSE user_id END AS actor,
                  row_number() OVER (PARTITION BY messageId ORDER BY batch_id, pos) AS copy
           FROM ({_AUDIT_BASE_SQL}) WHERE outcome = 'alert'),
b AS (SELECT *, ts - lag(ts) OVER (PARTITION BY actor ORDER BY ts) > INTERVAL 30 MINUTE AS opens
      FROM a WHERE copy = 1 OR messageId IS NULL),
c AS (SELECT *, sum(coalesce(opens, FALSE)::INT) OVER (PARTITION BY actor ORDER BY ts) AS session FROM b)
SELECT actor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS alerts,
       count(*) FILTER (WHERE is_manual_change) AS manual_changes, list_sort(list(DISTINCT event_name)) AS event_names
FROM c GROUP BY actor, session
"""

# Alerts whose actor has no earlier alert of the same event in the 90 days before.
AUDIT_UNUSUAL_ALERTS_SQL = f"""
WITH a AS (SELECT *, CASE WHEN user_id = 'N/A' THEN arn ELSE user_id END AS actor,
                  row_number() OVER (PARTITION BY messageId ORDER BY batch_id, pos) AS copy
           FROM ({_AUDIT_BASE_SQL}) WHERE outcome = 'alert'),
b AS (SELECT *, max(ts) OVER (PARTITION BY actor, event_name ORDER BY ts
                              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS last_time,
             max(ts) OVER (PARTITION BY actor ORDER BY ts
                           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS actor_time
      FROM a WHERE copy = 1 OR messageId IS NULL)
SELECT batch_id, pos, actor, event_name, ts AS event_time, last_time,
       coalesce(ts - actor_time > INTERVAL 90 DAY, TRUE) AS new_actor
FROM b WHERE coalesce(ts - last_time > INTERVAL 90 DAY, TRUE)
"""

# Sessions of the alerts that were received at most 72 hours after their event.
AUDIT_SESSION_STREAM_SQL = AUDIT_CHANGE_SESSIONS_SQL.replace(
    "WHERE outcome = 'alert')", "WHERE outcome = 'alert' AND received_at - ts <= INTERVAL 72 HOUR)"
)

# Every audit event once: the first delivery of each event id, and all events without one.
AUDIT_EVENT_ARCHIVE_SQL = f"""
WITH e AS (SELECT *, json_extract_string(event, '$.eventID') AS event_id, CASE WHEN event_time_text IS NOT NULL THEN ts END AS event_ts
           FROM ({_AUDIT_BASE_SQL}) WHERE valid),
f AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id, pos) AS delivery FROM e)
SELECT batch_id, pos, event_id, event_ts AS event_time, event_name, json_extract_string(event, '$.eventSource') AS event_source,
       json_extract_string(event, '$.awsRegion') AS aws_region, json_extract_string(event, '$.sourceIPAddress') AS source_ip,
       user_agent, arn, CAST(event_ts AS DATE) AS event_day
FROM f WHERE event_id IS NULL OR delivery = 1
"""

# Alerts and manual changes per user id, event name and UTC day.
AUDIT_ALERT_ACTOR_COUNTS_SQL = f"""
SELECT user_id, event_name, CAST(ts AS DATE) AS event_day, count(*) AS alerts,
       count(*) FILTER (WHERE is_manual_change) AS manual_changes
FROM ({_AUDIT_BASE_SQL}) WHERE outcome = 'alert'
GROUP BY user_id, event_name, CAST(ts AS DATE)
"""
