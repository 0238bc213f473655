"""Alert sessions kept up to date while queue batches arrive, late and repeated events included.

An alert is in time when it was received at most some hours (72 by default) after its event.  So once
everything received up to some moment is in, no session that ended longer ago than that can
change any more: it is written as settled.  Only the alerts of the other sessions are carried on,
and because a redelivery in time is always one of those, they are all that repeats are looked up
in.  The state carried on thus covers a fixed stretch of time, however long the stream runs.

Each micro-batch reads the state that the one before it left and writes its own tables, replacing
them when it runs again, so stopping and restarting changes nothing.  Batches are expected in the
order in which they were received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepflow.functions import audit as A
from prepflow.plans.audit import annotate_records, change_sessions, explode_records
from prepflow.sources.readers import read_if_there
from prepflow.sources.sinks import write_parquet
from prepflow.streaming.audit_stream import read_batch_stream
from prepflow.workspace import fresh_dir

ALERTS = (
    "messageId string, batch_id bigint, pos int, received_at timestamp_ntz, user_id string, arn string, "
    "event_time string, event_name string, is_manual_change boolean"
)
SESSIONS = (
    "actor string, session_start timestamp_ntz, session_end timestamp_ntz, alerts bigint, manual_changes bigint, "
    "event_names array<string>"
)
_ALERT_COLUMNS = [column.split()[0] for column in ALERTS.split(", ")]


def _event_seconds() -> Column:
    return A.seconds_since_epoch(A.event_timestamp(F.col("event_time")))


def update_sessions(batches: DataFrame, root: str, epoch: int, late_hours: int = 72, gap_minutes: int = 30) -> None:
    """Take in one micro-batch of queue batches and write, under ``<table>/epoch=<epoch>``:

    * ``late``    - alerts received too long after their event; they belong to no session;
    * ``settled`` - sessions that can no longer change;
    * ``open``    - the alerts of all other sessions;
    * ``seen``    - the time up to which everything was received, written last.
    """
    spark = batches.sparkSession
    earlier = read_if_there(spark, f"{root}/seen", "received bigint, epoch int").where(F.col("epoch") < epoch)
    before = earlier.agg(F.max("epoch").alias("epoch"), F.max("received").alias("received")).first()
    latest = batches.agg(F.max(A.seconds_since_epoch(F.col("received_at")))).first()[0]
    received = max((t for t in (latest, before.received) if t is not None), default=None)

    alerts = annotate_records(explode_records(batches)).where("outcome = 'alert'").select(_ALERT_COLUMNS)
    delay = A.seconds_since_epoch(F.col("received_at")) - _event_seconds()
    write_parquet(alerts.withColumn("is_late", delay > late_hours * 3600), f"{root}/arrived/epoch={epoch}")
    arrived = spark.read.schema(f"{ALERTS}, is_late boolean").parquet(f"{root}/arrived/epoch={epoch}")
    write_parquet(arrived.where("is_late").drop("is_late"), f"{root}/late/epoch={epoch}")

    pending = arrived.where("NOT is_late").drop("is_late")
    if before.epoch is not None:
        pending = pending.union(spark.read.schema(ALERTS).parquet(f"{root}/open/epoch={before.epoch}"))
    sessions = change_sessions(pending, gap_minutes)
    settles = A.seconds_since_epoch(F.col("session_end")) < F.lit(received) - late_hours * 3600 - gap_minutes * 60
    write_parquet(sessions.withColumn("is_settled", F.coalesce(settles, F.lit(False))), f"{root}/sessions/epoch={epoch}")
    sessions = spark.read.schema(f"{SESSIONS}, is_settled boolean").parquet(f"{root}/sessions/epoch={epoch}")
    write_parquet(sessions.where("is_settled").drop("is_settled"), f"{root}/settled/epoch={epoch}")

    # A person's settled sessions all lie before the open ones.
    opened = sessions.where("NOT is_settled").groupBy("actor").agg(F.min("session_start").alias("since"))
    actor = F.when(F.col("user_id") == "N/A", F.col("arn")).otherwise(F.col("user_id"))
    kept = pending.withColumn("actor", actor).join(opened, "actor").where(_event_seconds() >= A.seconds_since_epoch(F.col("since")))
    write_parquet(kept.select(_ALERT_COLUMNS), f"{root}/open/epoch={epoch}")
    write_parquet(spark.createDataFrame([(received,)], "received bigint"), f"{root}/seen/epoch={epoch}")


def read_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """All sessions so far, those still open included."""
    latest = read_if_there(spark, f"{root}/seen", "received bigint, epoch int").agg(F.max("epoch")).first()[0]
    if latest is None:
        return spark.createDataFrame([], SESSIONS)
    still_open = change_sessions(spark.read.schema(ALERTS).parquet(f"{root}/open/epoch={latest}"), gap_minutes)
    settled = spark.read.schema(f"{SESSIONS}, epoch int").parquet(f"{root}/settled").where(F.col("epoch") <= latest)
    return settled.drop("epoch").unionByName(still_open)


def start_session_stream(
    batches: DataFrame, root: str, checkpoint: str, late_hours: int = 72, gap_minutes: int = 30, available_now: bool = True
) -> StreamingQuery:
    """Keep the session tables under ``root`` up to date with a stream of queue batches."""
    def handle(batch: DataFrame, epoch: int) -> None:
        update_sessions(batch, root, epoch, late_hours, gap_minutes)

    writer = batches.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def audit_session_stream(spark: SparkSession, folder: str, late_hours: int = 72) -> DataFrame:
    """Stream all queue batches in ``folder`` and return the sessions of the alerts that came in time."""
    run = fresh_dir(spark, "audit_session_stream")
    start_session_stream(read_batch_stream(spark, folder), f"{run}/sessions", f"{run}/checkpoint", late_hours).awaitTermination()
    return read_sessions(spark, f"{run}/sessions")
