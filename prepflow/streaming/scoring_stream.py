"""Fraud scoring as a Structured Streaming query, in place of a hosted prediction endpoint.

The model, with its fitted fill values and scaling, is fitted in batch and applied to the
stream unchanged; nothing is refitted on streamed rows.  The Parquet file sink and the
checkpoint together write every streamed row exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from prepflow.plans.fraud import fit_fraud_model, labelled_parts, score
from prepflow.sources.readers import read_table, stream_table
from prepflow.workspace import fresh_dir


def start_scoring_stream(
    model: PipelineModel, rows: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score streamed transactions with a fitted model into a Parquet folder (append only)."""
    writer = (
        score(model, rows).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def fraud_stream_scoring(spark: SparkSession, folder: str, rounds: int = 100, seed: int = 42) -> DataFrame:
    """Fit the fraud model in batch, score the transactions as a stream, return the scored rows."""
    tx = read_table(spark, folder, "card_transactions")
    train, _ = labelled_parts(tx, seed)
    model = fit_fraud_model(train, rounds, seed)
    run = fresh_dir(spark, "fraud_stream_scoring")
    query = start_scoring_stream(
        model, stream_table(spark, folder, "card_transactions", tx.schema), f"{run}/scores", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/scores").select("id", "probability", "prediction")
