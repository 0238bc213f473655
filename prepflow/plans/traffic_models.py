"""Traffic volume models and the two end-to-end feature jobs.

The regressor predicts ``traffic_volume`` from log speed, hour, rush hour and the speed by
rush-hour interaction (log volume is left out so the label is not a feature).  Feature
derivation and min-max scaling fitted on the train part are one ``SQLTransformer``, so the
saved pipeline takes typed readings and returns predictions.

The feature jobs run the whole preparation and write Parquet.  Their cleaned table is
written once to the shared folder and read back, which cuts the lineage before the several
statistics passes that follow and survives the loss of any executor.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    PCA,
    ElementwiseProduct,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.operators.boosting import BoostedTreesStage, fit_boosted_trees, training_rows
from prepflow.operators.cleaning import correlated_columns, constant_columns
from prepflow.operators.encoding import category_index
from prepflow.operators.relational import skew_split_join
from prepflow.operators.models import (
    SearchSpace,
    best_trial,
    register_model,
    rmse,
    save_model,
    tune_regressor,
)
from prepflow.operators.scaling import fit_feature_stats, minmax_columns
from prepflow.plans.traffic import (
    DERIVED_FEATURES,
    dedupe_readings,
    feature_rows,
    impute_readings,
    split_train_validation,
    trim_readings,
    typed_readings,
    with_calendar,
    with_log_features,
    write_train_validation,
)
from prepflow.sources.readers import read_table, spread_small_input
from prepflow.sources.sinks import write_parquet
from prepflow.workspace import fresh_dir, materialize

# Regressor features, in vector order.
REGRESSOR_FEATURES = ["log_speed", "hour", "rush_hour", "speed_rush_hour_interaction"]
SCALED_FEATURES = [f"scaled_{f}" for f in REGRESSOR_FEATURES]
TYPED_COLUMNS = ["timestamp", "traffic_volume", "speed", "road_type"]


def _sql_double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def volume_feature_stage(train_rows: DataFrame, speed_fill: float | None = None) -> SQLTransformer:
    """Derive the regressor features from typed readings and min-max scale them with
    statistics of ``train_rows``.  A missing or NaN speed counts as ``speed_fill`` if given.  A
    feature that is still missing or NaN takes the train mean of its scaled value, so every
    reading can be scored."""
    speed = "CAST(`speed` AS DOUBLE)"
    if speed_fill is not None:
        speed = f"nanvl(coalesce({speed}, {_sql_double(speed_fill)}), {_sql_double(speed_fill)})"
    derived = feature_rows(with_log_features(with_calendar(train_rows)), REGRESSOR_FEATURES)
    stats = fit_feature_stats(derived, REGRESSOR_FEATURES)
    raw = {
        "log_speed": f"log1p({speed})",
        "hour": "CAST(hour(`timestamp`) AS DOUBLE)",
        "rush_hour": (
            "CAST(CASE WHEN hour(`timestamp`) BETWEEN 7 AND 10 "
            "OR hour(`timestamp`) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS DOUBLE)"
        ),
    }
    raw["speed_rush_hour_interaction"] = f"{speed} * {raw['rush_hour']}"
    parts = []
    for i, f in enumerate(REGRESSOR_FEATURES):
        lo, hi, mu = stats.minimum[i], stats.maximum[i], stats.mean[i]
        x = raw[f]
        if lo is None or hi is None or hi == lo:
            scaled, fill = "0.5", "0.5"
        else:
            scaled = f"(({x}) - {_sql_double(lo)}) / {_sql_double(hi - lo)}"
            fill = _sql_double((mu - lo) / (hi - lo))
        parts.append(
            f"CASE WHEN ({x}) IS NULL OR isnan({x}) THEN {fill} ELSE {scaled} END AS `scaled_{f}`"
        )
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def labelled_volume(rows: DataFrame) -> DataFrame:
    """Rows with ``label`` = traffic volume as double (rows without a volume are dropped)."""
    return rows.where(F.col("traffic_volume").isNotNull()).withColumn(
        "label", F.col("traffic_volume").cast("double")
    )


def fit_volume_regressor(
    train_rows: DataFrame, rounds: int = 100, seed: int = 42, speed_fill: float | None = None, **params
) -> PipelineModel:
    """Fit the feature stage and boosted trees (squared error) on typed train readings."""
    stage = volume_feature_stage(train_rows, speed_fill)
    labelled = stage.transform(labelled_volume(train_rows))
    # All features follow from the hour and the speed, so they take few values together.
    shares = params.get("subsample", 1.0) < 1
    prepared = training_rows(labelled, SCALED_FEATURES, "label", logistic=False, few_values=True, shares=shares)
    trees = fit_boosted_trees(prepared, rounds=rounds, seed=seed, **{"learning_rate": 0.1, "max_depth": 5} | params)
    return PipelineModel([stage, BoostedTreesStage(trees)])


def prepared_parts(spark: SparkSession, folder: str, out: str, share: float = 0.2, seed: int = 42):
    """Write the train and validation parts of the cleaned readings and read them back."""
    raw = spread_small_input(read_table(spark, folder, "traffic_readings"))
    distinct = materialize(dedupe_readings(typed_readings(raw)), "traffic_distinct")
    trimmed = trim_readings(impute_readings(distinct))
    paths = write_train_validation(split_train_validation(trimmed, share, seed), out)
    train = spark.read.parquet(paths["train"]).select(*TYPED_COLUMNS)
    validation = spark.read.parquet(paths["validation"]).select(*TYPED_COLUMNS)
    return train, validation


def traffic_regressor_train(spark: SparkSession, folder: str, rounds: int = 100, seed: int = 42) -> DataFrame:
    """Train the volume regressor on the train part and predict every validation reading."""
    run = fresh_dir(spark, "traffic_regressor_train")
    train, validation = prepared_parts(spark, folder, f"{run}/parts", seed=seed)
    model = fit_volume_regressor(train, rounds, seed)
    return model.transform(validation).select(*TYPED_COLUMNS, "prediction")


def run_tune_and_register(
    spark: SparkSession,
    train: DataFrame,
    validation: DataFrame,
    output_dir: str,
    registry: str,
    name: str = "traffic-volume-gbt",
    trials: int = 10,
    parallelism: int = 2,
    rounds: int = 100,
    seed: int = 42,
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Seeded random search over the boosted-tree space, at most ``parallelism`` fits at a
    time; the lowest validation RMSE wins (ties to the lowest trial).  The winner is saved
    with its feature stage and registered as ``(name, path, 'rmse', value)``, with no gate."""
    stage = volume_feature_stage(train)
    prepped_train, prepped_val = (stage.transform(labelled_volume(part)) for part in (train, validation))
    draws = space.draw(trials, seed)
    rows, models = tune_regressor(prepped_train, prepped_val, SCALED_FEATURES, draws, rounds, seed, parallelism)
    winner = best_trial(rows)
    model_path = save_model(PipelineModel([stage, models[winner]]), f"{output_dir}/best_model")
    best_rmse = next(r["rmse"] for r in rows if r["trial"] == winner)
    register_model(spark, registry, name, model_path, "rmse", best_rmse)
    table = [
        (r["trial"], r["max_depth"], r["learning_rate"], r["min_child_weight"], r["subsample"],
         r["colsample_bytree"], r["rmse"], r["trial"] == winner)
        for r in sorted(rows, key=lambda r: r["trial"])
    ]
    return spark.createDataFrame(
        table,
        "trial int, max_depth int, learning_rate double, min_child_weight int, subsample double, "
        "colsample_bytree double, rmse double, best boolean",
    )


def traffic_tune_and_register(
    spark: SparkSession, folder: str, trials: int = 10, parallelism: int = 2, rounds: int = 100, seed: int = 42
) -> DataFrame:
    """Tune the volume regressor with seeded random trials and register the best one."""
    run = fresh_dir(spark, "traffic_tune_and_register")
    train, validation = prepared_parts(spark, folder, f"{run}/parts", seed=seed)
    return run_tune_and_register(
        spark, train, validation, run, f"{run}/registry", trials=trials,
        parallelism=parallelism, rounds=rounds, seed=seed,
    )


def mean_baseline_rmse(train: DataFrame, validation: DataFrame) -> float:
    """RMSE on ``validation`` of always predicting the train-part mean volume."""
    mean = train.agg(F.avg("traffic_volume")).first()[0]
    scored = validation.where(F.col("traffic_volume").isNotNull()).withColumn("prediction", F.lit(mean))
    return rmse(scored, "traffic_volume", "prediction").first()["rmse"]


# ---------------------------------------------------------------------------------------
# End-to-end feature jobs
# ---------------------------------------------------------------------------------------

def _cleaned(spark: SparkSession, raw: DataFrame, run: str, short: bool) -> DataFrame:
    """Typed, de-duplicated, imputed, calendar-featured and trimmed readings, written once."""
    typed = typed_readings(spread_small_input(raw), short=short)
    distinct = materialize(dedupe_readings(typed), "traffic_distinct")
    cleaned = trim_readings(with_calendar(impute_readings(distinct)))
    write_parquet(cleaned, f"{run}/cleaned")
    return spark.read.parquet(f"{run}/cleaned")


def pca_features_job(spark: SparkSession, raw: DataFrame, output: str, work: str, k: int = 3) -> DataFrame:
    """Standardised log volume, speed, rush hour and one-hot road type projected on ``k``
    principal components, written to ``output`` as ``(pca_features, traffic_volume)``.

    Built from Spark ML vector stages (one-hot encoding, assembly, standard scaling, PCA),
    so the work per row is compact whatever the number of road types.  Constant scalar
    inputs are pruned before assembly; one-hot slots are never constant, because every
    category is seen at least once and, with two or more categories, some row is another
    category.  Readings with a missing input, the road type included, are left out.  Each
    component is signed so that its largest loading is positive.
    """
    cleaned = _cleaned(spark, raw, work, short=False)
    index, n_cats = category_index(cleaned, "road_type", "road_type_index")
    joined = skew_split_join(cleaned, index, "road_type").select(
        "traffic_volume",
        F.log1p(F.col("traffic_volume").cast("double")).alias("traffic_volume_log"),
        F.col("speed").cast("double").alias("speed"),
        F.col("rush_hour").cast("double").alias("rush_hour"),
        F.col("road_type_index").cast("double").alias("road_type_index"),
    )
    # Several fits pass over these five columns, so the join runs once.
    feats = materialize(joined, "traffic_pca_features")
    scalars = ["traffic_volume_log", "speed", "rush_hour"]
    flags = constant_columns(feats, scalars).collect()
    keep = [r["column_name"] for r in flags if not r["is_constant"]]
    kept = feats
    for c in keep:
        kept = kept.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    stages = []
    inputs = list(keep)
    if n_cats > 1:
        stages.append(OneHotEncoder(inputCols=["road_type_index"], outputCols=["road_type_vec"], dropLast=True))
        inputs.append("road_type_vec")
    stages += [
        VectorAssembler(inputCols=inputs, outputCol="features_raw"),
        StandardScaler(inputCol="features_raw", outputCol="features_standardized", withMean=True, withStd=True),
        PCA(k=k, inputCol="features_standardized", outputCol="pca_raw"),
    ]
    fitted = Pipeline(stages=stages).fit(kept)
    pc = fitted.stages[-1].pc.toArray()
    signs = [1.0 if pc[np.argmax(np.abs(pc[:, j])), j] >= 0 else -1.0 for j in range(pc.shape[1])]
    flip = ElementwiseProduct(scalingVec=Vectors.dense(signs), inputCol="pca_raw", outputCol="pca_signed")
    result = flip.transform(fitted.transform(kept)).select(
        vector_to_array("pca_signed").alias("pca_features"), "traffic_volume"
    )
    write_parquet(result, output)
    return spark.read.parquet(output)


def scaled_features_job(
    spark: SparkSession, raw: DataFrame, output: str, work: str, threshold: float = 0.9
) -> DataFrame:
    """Min-max scaled log volume, log speed, hour, rush hour and speed interaction, written
    to ``output`` as ``(features_scaled, traffic_volume)``.

    Features correlating above ``threshold`` with an earlier one are pruned before the
    vector is assembled."""
    cleaned = _cleaned(spark, raw, work, short=True)
    logged = feature_rows(with_log_features(cleaned))
    flags = correlated_columns(logged, DERIVED_FEATURES, threshold)
    features = [f for f, _, dropped in flags if not dropped]
    stats = fit_feature_stats(logged, features)
    result = logged.select(F.array(*minmax_columns(stats)).alias("features_scaled"), "traffic_volume")
    write_parquet(result, output)
    return spark.read.parquet(output)


def traffic_pca_features(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Run the PCA feature job on the raw readings; return the written Parquet."""
    run = fresh_dir(spark, "traffic_pca_features")
    return pca_features_job(spark, read_table(spark, folder, "traffic_readings"), f"{run}/output", run, k)


def traffic_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scaled feature job on the first three raw columns; return the written Parquet."""
    run = fresh_dir(spark, "traffic_scaled_features")
    raw = read_table(spark, folder, "traffic_readings").select("_c0", "_c1", "_c2")
    return scaled_features_job(spark, raw, f"{run}/output", run)
