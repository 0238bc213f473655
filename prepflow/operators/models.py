"""Model operators: fitted preparation stages, boosted-tree training, scoring, metrics,
seeded random-search tuning, model persistence and the append-only model registry.

Classifiers are Spark ML's distributed gradient-boosted trees, regressors those of
:mod:`prepflow.operators.boosting`.  Fitted preparation (fill values, scaling bounds) is stored
as a ``SQLTransformer`` whose statement holds the fitted numbers as literals, so a whole prepared
model is an ordinary ``PipelineModel``: it saves and loads as one and applies unchanged to batch
tables and streams.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.operators.boosting import BoostedTreesStage, fit_boosted_trees, training_rows
from prepflow.sources.readers import read_if_there


def _sql_double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fill_and_scale_stage(
    fills: Mapping[str, float | None],
    types: Mapping[str, str],
    unit_range: Mapping[str, tuple[str, float | None, float | None]] | None = None,
    prefix: str = "prep_",
) -> SQLTransformer:
    """A fitted preparation stage as SQL over ``__THIS__``.

    Adds ``<prefix><col>`` for every column in ``fills``: NULL and NaN take the fill value
    (truncated in integer columns; ``None`` keeps the column as is).  ``unit_range`` maps an
    output name to ``(source column, lo, hi)``: ``(x - lo) / (hi - lo)`` of the *prepared*
    source, 0.5 when ``hi == lo``, NULL when the value is missing.
    """
    parts = []
    for c, value in fills.items():
        src = _quote(c)
        floating = types[c] in ("double", "float")
        missing = f"({src} IS NULL OR isnan({src}))" if floating else f"{src} IS NULL"
        if value is None:
            expr = src
        else:
            expr = f"CASE WHEN {missing} THEN CAST({_sql_double(value)} AS {types[c]}) ELSE {src} END"
        parts.append(f"{expr} AS {_quote(prefix + c)}")
    for out, (src_col, lo, hi) in (unit_range or {}).items():
        x = f"CAST({_quote(prefix + src_col)} AS DOUBLE)"
        valid = f"({x} IS NOT NULL AND NOT isnan({x}))"
        if lo is None or hi is None:
            expr = "CAST(NULL AS DOUBLE)"
        elif hi == lo:
            expr = f"CASE WHEN {valid} THEN 0.5 END"
        else:
            expr = f"CASE WHEN {valid} THEN ({x} - {_sql_double(lo)}) / {_sql_double(hi - lo)} END"
        parts.append(f"{expr} AS {_quote(out)}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col(col))[1]


def classify(probability: Column, threshold: float = 0.5) -> Column:
    """1 when the probability exceeds the threshold, else 0 (exactly 0.5 gives 0)."""
    return F.when(probability > threshold, F.lit(1)).otherwise(F.lit(0))


def boosted_classifier(rounds: int = 100, seed: int = 42, **params) -> GBTClassifier:
    """Gradient-boosted trees with logistic loss for a binary label."""
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds, seed=seed, **params)


def assemble(features: Sequence[str], out: str = "features") -> VectorAssembler:
    """Concatenate feature columns into one vector; a NULL or NaN feature is an error."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def features_and_label(
    df: DataFrame, label: str = "Class", exclude: Sequence[str] = ("id",), out: str = "features"
) -> DataFrame:
    """Every column except the label and ``exclude`` assembled, in order, into ``features``,
    with the label as a double ``label`` column (for Spark ML estimators)."""
    features = [c for c in df.columns if c != label and c not in exclude]
    return assemble(features, out).transform(df).withColumn("label", F.col(label).cast("double"))


def fit_pipeline(train: DataFrame, stages: list) -> PipelineModel:
    """Fit the last stage, an estimator, on what the fitted stages before it make of ``train``.

    Only ``features`` and ``label`` are cached for the fit, not the raw columns.
    """
    *prepared, estimator = stages
    for stage in prepared:
        train = stage.transform(train)
    rows = train.select("features", "label").persist()
    try:
        return PipelineModel([*prepared, estimator.fit(rows)])
    finally:
        rows.unpersist()


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline, replacing any earlier model at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)


# ---------------------------------------------------------------------------------------
# Metrics
# ---------------------------------------------------------------------------------------

def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``(rows, accuracy)``: share of rows predicted correctly."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")).alias("accuracy"),
    )


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``(rows, rmse)``: root mean squared error."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def quality_gate(metrics: DataFrame, metric: str = "accuracy", threshold: float = 0.8) -> DataFrame:
    """Add ``threshold`` and ``passed`` (metric at or above the threshold) to a metrics table."""
    return metrics.withColumn("threshold", F.lit(float(threshold))).withColumn(
        "passed", F.coalesce(F.col(metric) >= F.lit(float(threshold)), F.lit(False))
    )


# ---------------------------------------------------------------------------------------
# Registry
# ---------------------------------------------------------------------------------------

REGISTRY_SCHEMA = "name string, path string, metric string, value double"


def read_registry(spark: SparkSession, registry: str) -> DataFrame:
    """The registry table, empty when it does not exist yet."""
    return read_if_there(spark, registry, REGISTRY_SCHEMA)


def register_model(
    spark: SparkSession, registry: str, name: str, path: str | None, metric: str, value: float
) -> DataFrame:
    """Append ``(name, path, metric, value)`` to the Parquet registry unless ``(name, path)``
    is already there, and return the whole registry.  Earlier rows are never rewritten."""
    existing = read_registry(spark, registry)
    present = existing.where((F.col("name") == name) & F.col("path").eqNullSafe(path)).limit(1).count() > 0
    if not present:
        row = spark.createDataFrame([(name, path, metric, float(value))], REGISTRY_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(registry)
    return read_registry(spark, registry)


def _live_marks(spark: SparkSession, registry: str) -> DataFrame:
    return read_if_there(spark, f"{registry.rstrip('/')}_live", "name string, path string, version bigint")


def mark_live(spark: SparkSession, registry: str, name: str, path: str) -> None:
    """Make the model at ``path`` the one in use under ``name``.

    Marks lie beside the registry and only ever grow; the latest counts.  Each is a single new
    file, so readers see the model before or the model after, and never none.
    """
    latest = _live_marks(spark, registry).where(F.col("name") == name).agg(F.max("version")).first()[0] or 0
    mark = spark.createDataFrame([(name, path, latest + 1)], "name string, path string, version bigint")
    mark.coalesce(1).write.mode("append").parquet(f"{registry.rstrip('/')}_live")


def live_model_path(spark: SparkSession, registry: str, name: str) -> str | None:
    """Where the model in use under ``name`` lies, None before the first."""
    marks = _live_marks(spark, registry).where(F.col("name") == name)
    return marks.agg(F.max_by("path", F.struct("version", "path"))).first()[0]


# ---------------------------------------------------------------------------------------
# Seeded random search
# ---------------------------------------------------------------------------------------

@dataclass(frozen=True)
class SearchSpace:
    """Ranges of the boosted-tree search: integer ranges inclusive, real ranges closed."""

    max_depth: tuple[int, int] = (3, 10)
    learning_rate: tuple[float, float] = (0.01, 0.2)
    min_child_weight: tuple[int, int] = (1, 10)
    subsample: tuple[float, float] = (0.5, 1.0)
    colsample_bytree: tuple[float, float] = (0.5, 1.0)

    def draw(self, trials: int, seed: int) -> list[dict]:
        """``trials`` parameter sets drawn uniformly with a seeded generator."""
        rng = np.random.default_rng(seed)
        out = []
        for t in range(trials):
            out.append({
                "trial": t + 1,
                "max_depth": int(rng.integers(self.max_depth[0], self.max_depth[1] + 1)),
                "learning_rate": float(rng.uniform(*self.learning_rate)),
                "min_child_weight": int(rng.integers(self.min_child_weight[0], self.min_child_weight[1] + 1)),
                "subsample": float(rng.uniform(*self.subsample)),
                "colsample_bytree": float(rng.uniform(*self.colsample_bytree)),
            })
        return out


def tune_regressor(
    train: DataFrame,
    validation: DataFrame,
    features: Sequence[str],
    trials: Sequence[Mapping],
    rounds: int = 100,
    seed: int = 42,
    parallelism: int = 2,
) -> tuple[list[dict], dict[int, BoostedTreesStage]]:
    """Fit one regressor per trial on ``train`` (columns ``features``, ``label``) and measure
    RMSE on the given ``validation`` set, at most ``parallelism`` trials at a time.

    The features should take few values together: ``train`` is then read once for all trials.
    Returns the trial rows (with ``rmse``) and the fitted models by trial number.
    """
    prepared = training_rows(train, features, "label", logistic=False, few_values=True)
    validation = validation.select(*features, "label").persist()

    def run(trial: Mapping):
        settings = {k: v for k, v in trial.items() if k != "trial"}
        model = BoostedTreesStage(fit_boosted_trees(prepared, rounds=rounds, seed=seed, **settings))
        err = rmse(model.transform(validation)).first()["rmse"]
        return dict(trial, rmse=float(err) if err is not None else math.inf), model

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(run, trials))
    finally:
        validation.unpersist()
    rows = [r for r, _ in results]
    models = {r["trial"]: m for r, m in results}
    return rows, models


def best_trial(rows: Sequence[Mapping]) -> int:
    """Trial number with the lowest RMSE; ties go to the lowest trial number."""
    return min(rows, key=lambda r: (r["rmse"], r["trial"]))["trial"]
