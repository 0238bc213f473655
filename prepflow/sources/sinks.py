"""Writers: CSV and Parquet folders, message topics and the alert outbox."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.sources.readers import read_if_there


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a CSV folder, with a header row in every file.

    With ``partition_by`` one pass writes a sub-folder per value (``<col>=<value>``).
    Vector columns cannot be written to CSV; unwrap them to doubles first.
    """
    writer = df.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def save_bucketed_table(df: DataFrame, table: str, key: str, buckets: int, path: str) -> None:
    """Save a catalog table whose rows lie in ``buckets`` by ``key``, replacing an earlier one.

    Tables with the same number of buckets join on ``key`` without a shuffle.  The rows of a key
    that holds much of the table are written by several tasks.
    """
    spread = df.hint("rebalance", key)
    spread.write.mode("overwrite").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet folder; with ``partition_by`` one pass writes one sub-folder per value."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_to_topic(
    df: DataFrame,
    topic: str,
    servers: str | None = None,
    sink_format: str = "kafka",
    path: str | None = None,
) -> None:
    """Publish the ``value`` column of ``df`` to ``topic`` as unkeyed messages.

    ``sink_format="kafka"`` writes to the brokers in ``servers``.  Any file format (for
    example ``"parquet"``) writes ``(topic, value)`` rows to ``path`` instead, which is how
    the feed is exercised where no broker is reachable.
    """
    messages = df.select(F.lit(topic).alias("topic"), F.col("value").cast("string"))
    if sink_format == "kafka":
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .save()
        )
        return
    if path is None:
        raise ValueError("a file sink needs a path")
    messages.write.mode("append").format(sink_format).save(path)


TOPIC_SCHEMA = "topic string, value string, run int, attempt string"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Messages ``(topic, value, run)`` of all finished runs of ``publish_new``."""
    finished = read_if_there(spark, f"{path.rstrip('/')}/finished", "run int, attempt string").select("attempt")
    messages = read_if_there(spark, f"{path.rstrip('/')}/messages", TOPIC_SCHEMA)
    return messages.join(finished, "attempt", "left_semi").select("topic", "value", "run")


def publish_new(messages: DataFrame, topic: str, path: str, run: int) -> None:
    """Publish the messages in ``value`` that the file-backed ``topic`` does not hold yet, each once.

    A run's messages appear together: they are written under a new attempt, which counts only once
    a single small file names it as finished.  A run that fails leaves nothing to read, and
    repeating a run adds only what is missing.
    """
    spark, root, attempt = messages.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    known = read_topic(spark, path).where(F.col("topic") == topic).select("value")
    new = messages.select("value").where("value IS NOT NULL").distinct().join(known, "value", "left_anti")
    rows = new.select(F.lit(topic).alias("topic"), "value", F.lit(run).cast("int").alias("run"))
    rows.write.parquet(f"{root}/messages/attempt={attempt}")
    spark.createDataFrame([(run, attempt)], "run int, attempt string").coalesce(1).write.mode("append").parquet(f"{root}/finished")


def write_outbox_batch(payloads: DataFrame, outbox: str, batch_id: int) -> None:
    """Write one batch of chat payloads as JSON lines to ``<outbox>/epoch=<batch_id>``.

    The batch's folder is overwritten, so replaying a batch (after a restart, or a retried
    micro-batch) replaces its payloads instead of adding copies.
    """
    payloads.write.mode("overwrite").json(f"{outbox.rstrip('/')}/epoch={int(batch_id)}")
