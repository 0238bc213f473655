"""The audit alert job as a Structured Streaming query over arriving queue batches.

Each micro-batch is handled on its own (no state joins batches) by the batch job, through
``foreachBatch``.  Every table the job writes is keyed by the micro-batch id and replaced
when that micro-batch runs again, and the stream's checkpoint records which input each
micro-batch covered.  Stopping the query at any point and restarting it from the
checkpoint therefore gives the same tables as one uninterrupted run: no alert is lost or
repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from prepflow.plans.audit import ALERT_COLUMNS, read_job_table, run_audit_alert_job
from prepflow.sources.readers import stream_table
from prepflow.workspace import fresh_dir

BATCH_SCHEMA = (
    "batch_id bigint, received_at timestamp_ntz, "
    "Records array<struct<messageId:string,body:string>>"
)


def read_batch_stream(
    spark: SparkSession, folder: str, name: str = "audit_batches", files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the queue batches of the table ``name``, new deliveries in new micro-batches."""
    return stream_table(spark, folder, name, BATCH_SCHEMA, files_per_trigger)


def start_alert_stream(
    batches: DataFrame,
    output_dir: str,
    checkpoint: str,
    channel: str = "#aws-alerts",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert job over a stream of queue batches.

    ``available_now`` processes everything that has arrived and stops; otherwise the query
    keeps running and handles batches as they arrive.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        run_audit_alert_job(batch, output_dir, channel, epoch_id)

    writer = batches.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every alert the stream has written so far."""
    return read_job_table(spark, f"{output_dir}/alerts", ALERT_COLUMNS)


def audit_alert_stream(spark: SparkSession, folder: str, channel: str = "#aws-alerts") -> DataFrame:
    """Run the alert stream over the queue batches in ``folder`` until caught up; return its alerts."""
    run = fresh_dir(spark, "audit_alert_stream")
    query = start_alert_stream(read_batch_stream(spark, folder), f"{run}/out", f"{run}/checkpoint", channel)
    query.awaitTermination()
    return stream_alerts(spark, f"{run}/out")
