"""Traffic volume predicted for readings as they arrive, with the model that is in use.

The stream asks the registry which model that is when it starts, so accepting a new model takes a
restart and no change to the job.  The Parquet sink and the checkpoint together write each
reading exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepflow.operators.models import live_model_path, load_model, mark_live, register_model, rmse, save_model
from prepflow.operators.stats import approx_quantile_values
from prepflow.plans.traffic import typed_readings
from prepflow.plans.traffic_models import TYPED_COLUMNS, fit_volume_regressor, prepared_parts
from prepflow.sources.readers import read_table, stream_table
from prepflow.workspace import fresh_dir

MODEL_NAME = "traffic-volume-gbt"


def predict_volume(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Type raw readings and add ``prediction``, NULL without a time or with a speed of -1 or less.

    A missing speed counts as the typical one of the training data; the column stays as it is.
    """
    possible = F.col("timestamp").isNotNull() & (F.col("speed").isNull() | (F.col("speed") > -1))
    predicted = model.transform(typed_readings(raw))
    return predicted.select(*TYPED_COLUMNS, F.when(possible, F.col("prediction")).alias("prediction"))


def train_live_model(spark: SparkSession, folder: str, output: str, registry: str, rounds: int = 100, seed: int = 42) -> str:
    """Fit the volume regressor on the readings in ``folder``, register it and put it into use."""
    train, validation = prepared_parts(spark, folder, f"{output}/parts", seed=seed)
    typical_speed = approx_quantile_values(train, ["speed"], [0.5])["speed"][0]
    model = fit_volume_regressor(train, rounds, seed, speed_fill=typical_speed)
    path = save_model(model, f"{output}/model")
    error = rmse(model.transform(validation), "traffic_volume").first()["rmse"]
    register_model(spark, registry, MODEL_NAME, path, "rmse", float("nan") if error is None else error)
    mark_live(spark, registry, MODEL_NAME, path)
    return path


def start_prediction_stream(
    readings: DataFrame, registry: str, output: str, checkpoint: str, name: str = MODEL_NAME, available_now: bool = True
) -> StreamingQuery:
    """Predict streamed raw readings with the model in use under ``name`` into a Parquet folder."""
    path = live_model_path(readings.sparkSession, registry, name)
    if path is None:
        raise LookupError(f"no model is in use under {name!r} in {registry}")
    writer = predict_volume(load_model(path), readings).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def traffic_live_predictions(spark: SparkSession, folder: str, rounds: int = 100, seed: int = 42) -> DataFrame:
    """Put a volume model into use, predict all readings as a stream, and return the written rows."""
    run = fresh_dir(spark, "traffic_live_predictions")
    train_live_model(spark, folder, run, f"{run}/registry", rounds, seed)
    readings = stream_table(spark, folder, "traffic_readings", read_table(spark, folder, "traffic_readings").schema)
    start_prediction_stream(readings, f"{run}/registry", f"{run}/predictions", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/predictions")
