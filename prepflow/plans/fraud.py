"""Card-fraud preparation, training, gating, scoring and endpoint monitoring.

Transactions carry ``id``, 28 anonymised features ``V1..V28``, ``Amount`` and the label
``Class``.  Preparation fills missing numbers with exact column medians and scales
``Amount`` to the unit range; the split into train and test parts is a seeded hash of
``id``, so it repeats on any cluster and copies of a transaction share a part.  Models are
Spark ML boosted trees wrapped with their fitted preparation in one ``PipelineModel``.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.functions.features import SCIENTIFIC_NUMBER_PATTERN, parse_decimal_number, parse_whole_number
from prepflow.operators.boosting import BoostedTrees, fit_boosted_trees
from prepflow.operators.cleaning import fill_missing, keyed_split
from prepflow.operators.models import (
    assemble,
    boosted_classifier,
    classify,
    fill_and_scale_stage,
    fit_pipeline,
    live_model_path,
    load_model,
    mark_live,
    positive_probability,
    quality_gate,
    read_registry,
    register_model,
    save_model,
)
from prepflow.operators.stats import (
    column_medians,
    correlation_matrix,
    describe_columns,
    exact_median_values,
    running_sums,
    valid_value,
)
from prepflow.sources.readers import read_csv_named, read_table
from prepflow.sources.sinks import write_csv, write_parquet
from prepflow.workspace import fresh_dir, materialize

logger = logging.getLogger(__name__)

V_COLUMNS = [f"V{i}" for i in range(1, 29)]
# Numeric columns that are filled and profiled (``id`` never is a feature).
NUMERIC_COLUMNS = V_COLUMNS + ["Amount", "Class"]
# Model features, in vector order.
MODEL_FEATURES = ["NormalizedAmount"] + V_COLUMNS
# Columns of the prepared CSV exports.
EXPORT_COLUMNS = ["NormalizedAmount"] + V_COLUMNS + ["Class"]


def amount_bounds(df: DataFrame) -> tuple[float | None, float | None]:
    """Minimum and maximum of the valid (neither NULL nor NaN) amounts."""
    v = valid_value(df, "Amount")
    row = df.agg(F.min(v), F.max(v)).first()
    return row[0], row[1]


def normalized_amount(lo: float | None, hi: float | None, col: str = "Amount") -> Column:
    """``(Amount - lo) / (hi - lo)``, 0.5 when ``hi == lo``; NULL or NaN amounts give NULL."""
    x = F.col(col).cast("double")
    valid = x.isNotNull() & ~F.isnan(x)
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(valid, F.lit(0.5))
    return F.when(valid, (x - F.lit(lo)) / F.lit(hi - lo))


def preprocess(transactions: DataFrame) -> DataFrame:
    """``id, NormalizedAmount, V1..V28, Class``: the amount scaled over all rows, no imputation."""
    lo, hi = amount_bounds(transactions)
    return transactions.select(
        "id", normalized_amount(lo, hi).alias("NormalizedAmount"), *V_COLUMNS,
        F.col("Class").cast("int").alias("Class"),
    )


def median_impute(transactions: DataFrame) -> DataFrame:
    """Every NULL or NaN numeric cell filled with its column's exact median (Class truncated)."""
    return fill_missing(transactions, exact_median_values(transactions, NUMERIC_COLUMNS))


def prepare_split(transactions: DataFrame, seed: int = 42, weights=(0.8, 0.2)) -> DataFrame:
    """Impute and scale over all rows, then tag each row with its keyed part.

    Columns ``id, split, NormalizedAmount, V1..V28, Class``.  Filling with a median never
    moves the amount's minimum or maximum, so both statistics come from the raw column.
    """
    filled = median_impute(transactions)
    lo, hi = amount_bounds(filled)
    scaled = filled.withColumn("NormalizedAmount", normalized_amount(lo, hi))
    split = keyed_split(scaled, "id", weights, seed)
    return split.select("id", "split", "NormalizedAmount", *V_COLUMNS, F.col("Class").cast("int").alias("Class"))


def export_parts(prepared: DataFrame, path: str) -> dict[str, str]:
    """Write the train and test parts as CSV with a header, in one pass partitioned by part."""
    write_csv(prepared.select(*EXPORT_COLUMNS, "split"), path, partition_by=["split"])
    return {"train": f"{path}/split=train", "test": f"{path}/split=test"}


def feature_vectors(prepared: DataFrame, label: str = "Class", carry=("id", "split")) -> tuple[DataFrame, DataFrame]:
    """``(vectors, rejects)``: every column except the label and the carried ids is a feature,
    in input order, as ``features array<double>``, with ``label`` as double.  Rows with a
    missing feature (possible only when a whole column was missing) go to ``rejects``."""
    features = [c for c in prepared.columns if c != label and c not in carry]
    complete = F.lit(True)
    for c in features:
        complete = complete & valid_value(prepared, c).isNotNull()
    tagged = prepared.withColumn("_complete", complete)
    vectors = tagged.where("_complete").select(
        *carry, F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    rejects = tagged.where(~F.col("_complete")).drop("_complete")
    return vectors, rejects


def report_rejects(rejects: DataFrame, path: str) -> int:
    """Write the rows left out for a missing feature to ``path``, log how many there are and return that."""
    write_parquet(rejects, path)
    n = rejects.sparkSession.read.schema(rejects.schema).parquet(path).count()
    logger.info("%d transactions with a missing feature were set aside in %s", n, path)
    return n


def load_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Typed transactions from CSV files that each start with a header, and ``malformed``.

    Columns are matched by name.  Cells that are empty or not a number give NULL, and ``NaN`` gives
    NaN; ``Class`` may be written ``1.0``.  ``malformed`` holds the text of lines with more or fewer
    cells than their header, and is NULL for all others.
    """
    cells = read_csv_named(spark, path, ["id", *V_COLUMNS, "Amount", "Class"])
    number = lambda name: parse_decimal_number(F.col(name), "double", SCIENTIFIC_NUMBER_PATTERN).alias(name)
    return cells.select(
        parse_whole_number(F.col("id"), "bigint").alias("id"), *(number(c) for c in [*V_COLUMNS, "Amount"]),
        number("Class").try_cast("int").alias("Class"), "malformed",
    )


def run_csv_load(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load raw transaction exports and write them as the typed table the fraud jobs start from.

    Every data line gives a row.  Lines with a wrong number of cells are logged as a number, and
    ``malformed`` in the written table shows them.
    """
    write_parquet(load_transactions(spark, path), output)
    table = spark.read.parquet(output)
    logger.info("%d lines of %s have a wrong number of cells", table.where("malformed IS NOT NULL").count(), path)
    return table.drop("malformed")


# ---------------------------------------------------------------------------------------
# The fraud model
# ---------------------------------------------------------------------------------------

def fit_preparation(train: DataFrame) -> SQLTransformer:
    """Fill values and amount scaling fitted on ``train``, to apply to any raw rows."""
    fills = exact_median_values(train, V_COLUMNS + ["Amount"])
    types = {c: "double" for c in V_COLUMNS + ["Amount"]}
    lo, hi = amount_bounds(train)
    return fill_and_scale_stage(fills, types, {"NormalizedAmount": ("Amount", lo, hi)})


def fit_fraud_model(train: DataFrame, rounds: int = 100, seed: int = 42, **gbt_params) -> PipelineModel:
    """Fit fill values and amount scaling on ``train`` and train boosted trees on top.

    ``train`` holds raw transaction rows with a non-NULL ``Class``.  The returned pipeline
    takes raw rows and adds ``probability``; it fills missing features with the train
    medians, so it can score any row.
    """
    prep = fit_preparation(train)
    vector = assemble(["NormalizedAmount"] + [f"prep_{c}" for c in V_COLUMNS])
    labelled = train.withColumn("label", F.col("Class").cast("double"))
    return fit_pipeline(labelled, [prep, vector, boosted_classifier(rounds, seed, **gbt_params)])


def prepared_features(preparation: SQLTransformer, rows: DataFrame, keep=()) -> DataFrame:
    """The model features of raw rows, under their own names, after the columns ``keep``."""
    filled = [F.col(f"prep_{c}").alias(c) for c in V_COLUMNS]
    return preparation.transform(rows).select(*keep, "NormalizedAmount", *filled)


def run_tree_training(train: DataFrame, output: str, rounds: int = 100, **params) -> BoostedTrees:
    """Train second-order boosted trees and save them at ``output`` with their fitted preparation."""
    preparation = fit_preparation(train)
    prepared = materialize(prepared_features(preparation, train, keep=("Class",)), "fraud_trees")
    model = fit_boosted_trees(prepared, MODEL_FEATURES, "Class", rounds, **params)
    preparation.save(f"{output}/preparation")
    model.save(f"{output}/trees")
    return BoostedTrees.load(train.sparkSession, f"{output}/trees")


def score_with_trees(path: str, rows: DataFrame, keep=("id",)) -> DataFrame:
    """``keep`` columns and ``probability`` of raw rows, by a model that :func:`run_tree_training` saved."""
    features = prepared_features(SQLTransformer.load(f"{path}/preparation"), rows, keep)
    model = BoostedTrees.load(rows.sparkSession, f"{path}/trees")
    return model.predict(features, keep).withColumnRenamed("prediction", "probability")


def score(model: PipelineModel, rows: DataFrame, keep=("id",)) -> DataFrame:
    """``keep`` columns with ``probability`` (of class 1) and ``prediction`` (probability > 0.5)."""
    scored = model.transform(rows).select(*keep, positive_probability().alias("probability"))
    return scored.withColumn("prediction", classify(F.col("probability")))


def labelled_parts(transactions: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train and test parts of the rows with a label, by the keyed split."""
    labelled = keyed_split(transactions.where(F.col("Class").isNotNull()), "id", (0.8, 0.2), seed)
    train = labelled.where(F.col("split") == "train").drop("bucket", "split")
    test = labelled.where(F.col("split") == "test").drop("bucket", "split")
    return train, test


def evaluate_classifier(scored: DataFrame, label: str = "Class") -> dict:
    """Test rows, majority-class accuracy and accuracy of scored rows with a label."""
    row = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label).cast("int") == F.col("prediction")).alias("correct"),
    ).first()
    n = int(row["rows"])
    if n == 0:
        return {"test_rows": 0, "majority_accuracy": None, "accuracy": None}
    pos = int(row["positives"])
    return {
        "test_rows": n,
        "majority_accuracy": max(pos, n - pos) / n,
        "accuracy": int(row["correct"]) / n,
    }


def run_train_and_gate(
    spark: SparkSession,
    transactions: DataFrame,
    output_dir: str,
    registry: str,
    model_name: str = "fraud-gbt",
    threshold: float = 0.8,
    rounds: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Train on the train part, gate on held-out accuracy and register when good enough.

    Writes the prepared train and test parts (CSV), saves the fitted pipeline and, only
    when accuracy reaches ``threshold``, appends ``(name, path, 'accuracy', value)`` to the
    registry.  Returns one row: model_name, test_rows, majority_accuracy, accuracy, registered.
    """
    train, test = labelled_parts(transactions, seed)
    model = fit_fraud_model(train, rounds, seed)
    prep = model.stages[0]
    labelled = keyed_split(transactions.where(F.col("Class").isNotNull()), "id", (0.8, 0.2), seed)
    prepared = prep.transform(labelled).select(
        "NormalizedAmount", *[F.col(f"prep_{c}").alias(c) for c in V_COLUMNS],
        F.col("Class").cast("int").alias("Class"), "split",
    )
    export_parts(prepared, f"{output_dir}/parts")
    model_path = save_model(model, f"{output_dir}/model")
    scored = score(load_model(model_path), test, keep=("id", "Class"))
    metrics = evaluate_classifier(scored)
    passed = metrics["accuracy"] is not None and metrics["accuracy"] >= threshold
    if passed:
        register_model(spark, registry, model_name, model_path, "accuracy", metrics["accuracy"])
    return spark.createDataFrame(
        [(model_name, metrics["test_rows"], metrics["majority_accuracy"], metrics["accuracy"], passed)],
        "model_name string, test_rows bigint, majority_accuracy double, accuracy double, registered boolean",
    )


def run_retraining(
    spark: SparkSession, transactions: DataFrame, output: str, registry: str, train_below: int, test_from: int = 80,
    model_name: str = "fraud-gbt", threshold: float = 0.8, rounds: int = 100, seed: int = 42,
) -> dict:
    """Train on the labelled rows with a key bucket below ``train_below``, test on those from ``test_from`` on.

    A model with at least ``threshold`` accuracy is saved at ``output``, registered, and put into
    use; what earlier runs saved and registered stays as it is.  Returns the run's counts, its
    accuracy and the path (None when the model was not accepted).
    """
    labelled = materialize(keyed_split(transactions.where(F.col("Class").isNotNull()), "id", (0.8, 0.2), seed), "fraud_retraining")
    train = labelled.where(F.col("bucket") < train_below).drop("bucket", "split")
    test = labelled.where(F.col("bucket") >= test_from).drop("bucket", "split")
    model = fit_fraud_model(train, rounds, seed)
    metrics = evaluate_classifier(score(model, test, keep=("id", "Class")))
    path = None
    if metrics["accuracy"] is not None and metrics["accuracy"] >= threshold:
        path = save_model(model, output)
        register_model(spark, registry, model_name, path, "accuracy", metrics["accuracy"])
        mark_live(spark, registry, model_name, path)
    return {"train_rows": train.count(), "test_rows": metrics["test_rows"], "accuracy": metrics["accuracy"], "path": path}


# ---------------------------------------------------------------------------------------
# Endpoint monitoring from logged scores
# ---------------------------------------------------------------------------------------

def counted_scores(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Logged calls that count: one per ``score_id``, with a probability and a known label."""
    calls = scores.dropDuplicates(["score_id"]).where(F.col("probability").isNotNull())
    labels = (
        transactions.where(F.col("Class").isNotNull())
        .select("id", "Class")
        .dropDuplicates(["id"])
    )
    return calls.join(labels, "id", "inner")


def endpoint_accuracy(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per model version: scored calls, confusion counts and accuracy (probability > 0.5 is fraud)."""
    counted = counted_scores(scores, transactions).withColumn(
        "pred", classify(F.col("probability"))
    )
    y, p = F.col("Class"), F.col("pred")
    agg = counted.groupBy("model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        F.count_if((p == 1) & (y == 1)).cast("bigint").alias("tp"),
        F.count_if((p == 1) & (y == 0)).cast("bigint").alias("fp"),
        F.count_if((p == 0) & (y == 0)).cast("bigint").alias("tn"),
        F.count_if((p == 0) & (y == 1)).cast("bigint").alias("fn"),
    )
    return agg.withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("scored"))


def endpoint_rmse(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per model version: scored calls and the RMSE between probability and label."""
    counted = counted_scores(scores, transactions)
    err = F.col("Class").cast("double") - F.col("probability")
    return counted.groupBy("model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def endpoint_daily_accuracy(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per model version and day of scoring: counted scores and accuracy, to see drift.

    Same counting rules as :func:`endpoint_accuracy`; a partial aggregate per task keeps a
    dominant version from concentrating in one task.
    """
    counted = counted_scores(scores, transactions).withColumn("pred", classify(F.col("probability")))
    return counted.groupBy("model_version", F.to_date("scored_at").alias("score_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        (F.count_if(F.col("pred") == F.col("Class")) / F.count(F.lit(1))).alias("accuracy"),
    )


def threshold_curve(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Precision and recall of each model version if an alarm is raised from each probability on.

    Same counting rules as :func:`endpoint_accuracy`, without NaN probabilities.  Recall is NULL
    for a version without any fraud among its counted scores.
    """
    counted = counted_scores(scores, transactions).where(~F.isnan("probability") & F.col("model_version").isNotNull())
    steps = counted.groupBy("model_version", F.col("probability").alias("threshold")).agg(
        F.count("*").alias("flagged"), F.count_if(F.col("Class") == 1).alias("tp")
    )
    curve = running_sums(steps, ["model_version"], F.desc("threshold"), ["flagged", "tp"])
    frauds = curve.groupBy("model_version").agg(F.max("tp_upto").alias("frauds"))
    return curve.join(frauds, "model_version").select(
        "model_version", "threshold", F.col("flagged_upto").alias("flagged"), F.col("tp_upto").alias("tp"),
        (F.col("tp_upto") / F.col("flagged_upto")).alias("precision"),
        F.try_divide("tp_upto", "frauds").alias("recall"),
    )


def feature_drift(scores: DataFrame, transactions: DataFrame, seed: int = 42) -> DataFrame:
    """How far each month's scored transactions lie from the train part, feature by feature.

    ``drift`` is the largest distance between the two cumulative distributions (0 to 1, the
    Kolmogorov-Smirnov statistic), NULL when either side has no value.  A transaction counts
    once a month however often it is scored.  The distance can only peak at a scored value or
    just below one, so train values are never repeated for each month.
    """
    features = [*V_COLUMNS, "Amount"]
    once = transactions.dropDuplicates(["id"])
    train = keyed_split(once, "id", (0.8, 0.2), seed).where("split = 'train'")
    calls = scores.where("scored_at IS NOT NULL").select("id", F.trunc("scored_at", "month").alias("score_month")).distinct()
    known = F.col("value").isNotNull() & ~F.isnan("value")
    long = lambda df, *keys: df.select(*keys, *features).unpivot(list(keys), features, "feature", "value")
    scored = materialize(
        long(calls.join(once, "id"), "score_month").withColumn("value", F.when(known, F.col("value")))
        .groupBy("score_month", "feature", "value").agg(F.count("*").alias("scored")),
        "feature_drift",
    )
    values = long(train, "id").where(known).select("feature", "value", F.lit(1).alias("train"))
    marks = values.union(scored.where(known).select("feature", "value", F.lit(0)))
    marks = running_sums(marks.groupBy("feature", "value").agg(F.sum("train").alias("train")), ["feature"], F.asc("value"), ["train"])
    marks = materialize(marks, "feature_drift")
    steps = running_sums(scored.where(known), ["score_month", "feature"], F.asc("value"), ["scored"])
    sizes = scored.groupBy("score_month", "feature").agg(F.sum(F.when(known, F.col("scored")).otherwise(0)).alias("scored_values"))
    sizes = sizes.join(marks.groupBy("feature").agg(F.sum("train").alias("train_values")), "feature", "left")
    sizes = sizes.withColumn("train_values", F.coalesce("train_values", F.lit(0)))
    # One row per feature and calendar month, so small enough to send to every task.
    placed = steps.join(marks, ["feature", "value"]).join(F.broadcast(sizes), ["score_month", "feature"])
    distance = lambda s, t: F.abs(F.try_divide(s, F.col("scored_values")) - F.try_divide(t, F.col("train_values")))
    at = distance(F.col("scored_upto"), F.col("train_upto"))
    below = distance(F.col("scored_upto") - F.col("scored"), F.col("train_upto") - F.col("train"))
    drift = placed.groupBy("score_month", "feature").agg(F.max(F.greatest(at, below)).alias("drift"))
    return sizes.join(drift, ["score_month", "feature"], "left").select("score_month", "feature", "scored_values", "train_values", "drift")


def version_comparison(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """How often each pair of model versions was right on the transactions that both have scored.

    Same counting rules as :func:`endpoint_accuracy`, without NaN probabilities.  Of a version's
    scores for one transaction the latest counts.  Pairs are formed within a transaction, so their
    number depends on the versions and not on how often they were called.
    """
    counted = counted_scores(scores, transactions).where(~F.isnan("probability") & F.col("model_version").isNotNull())
    latest = counted.groupBy("id", "model_version").agg(
        F.max(F.struct("scored_at", "score_id", (classify(F.col("probability")) == F.col("Class")).alias("right"))).alias("last")
    )
    versions = latest.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("model_version", "last.right"))).alias("a"))
    first = versions.select(F.posexplode("a").alias("place", "a"), F.col("a").alias("all"))
    pairs = first.select("a", F.explode(F.expr("slice(all, place + 2, size(all))")).alias("b"))
    a, b = F.col("a.right"), F.col("b.right")
    return pairs.groupBy(F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b")).agg(
        F.count("*").alias("shared"), F.count_if(a & b).alias("both_right"), F.count_if(a & ~b).alias("only_a_right"),
        F.count_if(~a & b).alias("only_b_right"), F.count_if(~a & ~b).alias("both_wrong"),
    )


def run_quality_gate(
    spark: SparkSession,
    scores: DataFrame,
    transactions: DataFrame,
    registry: str,
    threshold: float = 0.8,
    models_root: str | None = None,
) -> DataFrame:
    """Gate every deployed version on its accuracy and register only those that pass,
    as ``(version, <models_root>/<version>, 'accuracy', value)``; the path is NULL for versions
    whose models are not kept under a known folder."""
    gate = quality_gate(endpoint_accuracy(scores, transactions), "accuracy", threshold).select(
        "model_version", "accuracy", "threshold", "passed"
    )
    for r in gate.where("passed").collect():
        register_model(
            spark, registry, r["model_version"], models_root and f"{models_root}/{r['model_version']}",
            "accuracy", r["accuracy"],
        )
    return gate


# ---------------------------------------------------------------------------------------
# Named queries over a folder of Parquet tables.
# ---------------------------------------------------------------------------------------

def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_transactions")


def fraud_keyed_split(spark: SparkSession, folder: str, seed: int = 42, weights=(0.8, 0.2)) -> DataFrame:
    """Each transaction's hash bucket and part (train or test)."""
    return keyed_split(_tx(spark, folder), "id", weights, seed).select("id", "bucket", "split")


def fraud_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with missing numeric cells filled by exact column medians."""
    return median_impute(_tx(spark, folder)).select("id", *NUMERIC_COLUMNS)


def fraud_column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of V1..V28, Amount and Class."""
    return column_medians(_tx(spark, folder), NUMERIC_COLUMNS)


def fraud_describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Typed profile of every numeric transaction column."""
    return describe_columns(_tx(spark, folder), ["id"] + NUMERIC_COLUMNS)


def fraud_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of V1..V28 and Amount."""
    return correlation_matrix(_tx(spark, folder), V_COLUMNS + ["Amount"])


def fraud_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Scale Amount over all rows (no imputation), export the CSV, return the prepared rows."""
    prepared = preprocess(_tx(spark, folder))
    write_csv(prepared.select(*EXPORT_COLUMNS), fresh_dir(spark, "fraud_preprocess"))
    return prepared


def fraud_prepare_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Impute, scale and split; export train and test CSV folders; return the prepared rows."""
    prepared = prepare_split(_tx(spark, folder), seed)
    export_parts(prepared, fresh_dir(spark, "fraud_prepare_split"))
    return prepared


def fraud_amount_minmax(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Amount scaling fitted on the train part only, applied to every transaction."""
    split = keyed_split(_tx(spark, folder), "id", (0.8, 0.2), seed)
    lo, hi = amount_bounds(split.where(F.col("split") == "train"))
    return split.select("id", "split", "Amount", normalized_amount(lo, hi).alias("NormalizedAmount"))


def fraud_feature_vectors(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Prepared transactions as a 29-slot feature vector and a numeric label."""
    vectors, rejects = feature_vectors(prepare_split(_tx(spark, folder), seed))
    report_rejects(rejects, fresh_dir(spark, "fraud_feature_vectors"))
    return vectors


def fraud_classifier_train(
    spark: SparkSession, folder: str, rounds: int = 100, seed: int = 42
) -> DataFrame:
    """Train on the train part and score every labelled test row."""
    train, test = labelled_parts(_tx(spark, folder), seed)
    model = fit_fraud_model(train, rounds, seed)
    return score(model, test, keep=("id", "Class")).select(
        "id", F.col("Class").cast("int").alias("label"), "probability", "prediction"
    )


def fraud_batch_scoring(spark: SparkSession, folder: str, rounds: int = 100, seed: int = 42) -> DataFrame:
    """Score every transaction, labelled or not, with a model trained on the train part."""
    tx = _tx(spark, folder)
    train, _ = labelled_parts(tx, seed)
    return score(fit_fraud_model(train, rounds, seed), tx)


def fraud_model_trees(spark: SparkSession, folder: str, rounds: int = 100, seed: int = 42) -> DataFrame:
    """Train the fraud model by second-order boosting, save it, and return every node of its trees."""
    train, _ = labelled_parts(_tx(spark, folder), seed)
    return run_tree_training(train, fresh_dir(spark, "fraud_model_trees"), rounds).nodes


def model_save_reload(spark: SparkSession, folder: str, rounds: int = 100, seed: int = 42) -> DataFrame:
    """Save the fitted pipeline, load it back and score the test part with both."""
    train, test = labelled_parts(_tx(spark, folder), seed)
    model = fit_fraud_model(train, rounds, seed)
    path = fresh_dir(spark, "model_save_reload")
    save_model(model, path)
    reloaded = load_model(path)
    before = score(model, test, keep=test.columns).withColumnsRenamed(
        {"probability": "probability_before", "prediction": "prediction_before"}
    )
    after = score(reloaded, before, keep=before.columns).withColumnsRenamed(
        {"probability": "probability_after", "prediction": "prediction_after"}
    )
    return after.select(
        "id", "probability_before", "probability_after", "prediction_before", "prediction_after"
    )


def fraud_train_and_gate(
    spark: SparkSession, folder: str, model_name: str = "fraud-gbt", threshold: float = 0.8,
    rounds: int = 100, seed: int = 42,
) -> DataFrame:
    """Train, gate on held-out accuracy and register when it passes."""
    out = fresh_dir(spark, "fraud_train_and_gate")
    return run_train_and_gate(
        spark, _tx(spark, folder), out, f"{out}/registry", model_name, threshold, rounds, seed
    )


def model_registry_append(
    spark: SparkSession, folder: str, model_name: str = "fraud-gbt", threshold: float = 0.8,
    rounds: int = 100, seed: int = 42, registry: str | None = None,
) -> DataFrame:
    """The registry after one train-and-gate run (a new row only when the model passed).

    With the path of a lasting ``registry`` earlier rows stay; without one, a new one is begun.
    """
    out = fresh_dir(spark, "model_registry_append")
    registry = registry or f"{out}/registry"
    run_train_and_gate(spark, _tx(spark, folder), out, registry, model_name, threshold, rounds, seed)
    return read_registry(spark, registry)


def fraud_retrain_registry(
    spark: SparkSession, folder: str, model_name: str = "fraud-gbt", threshold: float = 0.8,
    rounds: int = 100, seed: int = 42, registry: str | None = None,
) -> DataFrame:
    """Train twice as labels grow, on 40 and then 80 of 100 key buckets; both runs share one registry.

    One row per run; ``live`` marks the accepted model that is in use after both.
    """
    out = fresh_dir(spark, "fraud_retrain_registry")
    registry = registry or f"{out}/registry"
    runs = [
        run_retraining(spark, _tx(spark, folder), f"{out}/run={n}", registry, below, 80, model_name, threshold, rounds, seed)
        for n, below in ((1, 40), (2, 80))
    ]
    live = live_model_path(spark, registry, model_name)
    rows = [
        (n, r["train_rows"], r["test_rows"], r["accuracy"], r["path"] is not None, r["path"] is not None and r["path"] == live, r["path"])
        for n, r in enumerate(runs, 1)
    ]
    return spark.createDataFrame(
        rows, "run int, train_rows bigint, test_rows bigint, accuracy double, registered boolean, live boolean, path string"
    )


def fraud_endpoint_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and confusion counts of each deployed model version."""
    return endpoint_accuracy(read_table(spark, folder, "fraud_scores"), _tx(spark, folder))


def fraud_endpoint_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE between logged probabilities and labels, per model version."""
    return endpoint_rmse(read_table(spark, folder, "fraud_scores"), _tx(spark, folder))


def fraud_endpoint_daily_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each deployed model version per day of scoring."""
    return endpoint_daily_accuracy(read_table(spark, folder, "fraud_scores"), _tx(spark, folder))


def fraud_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each deployed model version at every possible alarm threshold."""
    return threshold_curve(read_table(spark, folder, "fraud_scores"), _tx(spark, folder))


def fraud_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Which of two model versions is right more often, on the transactions that both have scored."""
    return version_comparison(read_table(spark, folder, "fraud_scores"), _tx(spark, folder))


def fraud_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the transactions scored each month have moved from the training data."""
    return feature_drift(read_table(spark, folder, "fraud_scores"), _tx(spark, folder))


def fraud_quality_gate(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Which deployed versions pass the accuracy gate; passing versions are registered."""
    out = fresh_dir(spark, "fraud_quality_gate")
    return run_quality_gate(
        spark, read_table(spark, folder, "fraud_scores"), _tx(spark, folder),
        f"{out}/registry", threshold,
    )


# ---------------------------------------------------------------------------------------
# DuckDB SQL (over the input tables as views) stating what the queries return, for the tests.
# ---------------------------------------------------------------------------------------

def _valid_sql(c: str) -> str:
    return f"(t.{c} IS NOT NULL AND NOT isnan(t.{c}))"


def _bucket_sql(key: str = "id", seed: int = 42) -> str:
    return f"CAST((('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % 100) AS INTEGER)"


_DOUBLE_COLUMNS = V_COLUMNS + ["Amount"]
_MEDIANS_SQL = (
    "SELECT "
    + ", ".join(f"median(t.{c}) FILTER (WHERE {_valid_sql(c)}) AS {c}" for c in _DOUBLE_COLUMNS)
    + ", median(CAST(t.Class AS DOUBLE)) FILTER (WHERE t.Class IS NOT NULL) AS Class FROM card_transactions t"
)
_FILLED_SQL = (
    "SELECT t.id, "
    + ", ".join(f"CASE WHEN NOT {_valid_sql(c)} AND m.{c} IS NOT NULL THEN m.{c} ELSE t.{c} END AS {c}" for c in _DOUBLE_COLUMNS)
    + ", CASE WHEN t.Class IS NULL AND m.Class IS NOT NULL THEN CAST(trunc(m.Class) AS INTEGER) ELSE t.Class END AS Class"
    + f" FROM card_transactions t CROSS JOIN ({_MEDIANS_SQL}) m"
)


def _normalized_sql(source: str, bounds_where: str = "TRUE") -> str:
    return f"""
WITH src AS ({source}),
b AS (SELECT min(Amount) FILTER (WHERE Amount IS NOT NULL AND NOT isnan(Amount)) AS lo,
             max(Amount) FILTER (WHERE Amount IS NOT NULL AND NOT isnan(Amount)) AS hi
      FROM src WHERE {bounds_where})
SELECT src.*, CASE WHEN src.Amount IS NULL OR isnan(src.Amount) THEN NULL
                   WHEN b.hi = b.lo THEN 0.5
                   ELSE (src.Amount - b.lo) / (b.hi - b.lo) END AS NormalizedAmount
FROM src CROSS JOIN b"""


# Each transaction's hash bucket and part.
FRAUD_KEYED_SPLIT_SQL = f"""
SELECT id, {_bucket_sql()} AS bucket,
       CASE WHEN {_bucket_sql()} >= 80 THEN 'test' ELSE 'train' END AS split
FROM card_transactions
"""

# Exact median of each numeric column.
FRAUD_COLUMN_MEDIANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, median(CAST(t.{c} AS DOUBLE)) FILTER (WHERE t.{c} IS NOT NULL AND NOT isnan(CAST(t.{c} AS DOUBLE))) AS median FROM card_transactions t"
    for c in NUMERIC_COLUMNS
)

# Typed profile of each numeric column.
FRAUD_DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       count(x) FILTER (WHERE NOT isnan(x)) AS count,
       count(*) FILTER (WHERE x IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(x)) AS nans,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean,
       stddev_samp(x) FILTER (WHERE NOT isnan(x)) AS stddev,
       min(x) FILTER (WHERE NOT isnan(x)) AS min,
       max(x) FILTER (WHERE NOT isnan(x)) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM card_transactions)"""
    for c in ["id"] + NUMERIC_COLUMNS
)

# Transactions with missing numeric cells filled by the exact column medians.
FRAUD_MEDIAN_IMPUTE_SQL = f"SELECT id, {', '.join(NUMERIC_COLUMNS)} FROM ({_FILLED_SQL})"

# Amount scaled over all rows, no imputation.
FRAUD_PREPROCESS_SQL = f"""
SELECT id, NormalizedAmount, {', '.join(V_COLUMNS)}, Class
FROM ({_normalized_sql("SELECT * FROM card_transactions")})
"""

# Imputed, scaled over all rows, then split by key.
FRAUD_PREPARE_SPLIT_SQL = f"""
SELECT id, CASE WHEN {_bucket_sql()} >= 80 THEN 'test' ELSE 'train' END AS split,
       NormalizedAmount, {', '.join(V_COLUMNS)}, Class
FROM ({_normalized_sql(_FILLED_SQL)})
"""

# Amount scaling fitted on the train part only.
FRAUD_AMOUNT_MINMAX_SQL = f"""
SELECT id, split, Amount, NormalizedAmount
FROM ({_normalized_sql(
    f"SELECT *, CASE WHEN {_bucket_sql()} >= 80 THEN 'test' ELSE 'train' END AS split FROM card_transactions",
    "split = 'train'")})
"""

# Prepared rows as a feature list and a numeric label.
FRAUD_FEATURE_VECTORS_SQL = f"""
SELECT id, split, [NormalizedAmount, {', '.join(V_COLUMNS)}] AS features, CAST(Class AS DOUBLE) AS label
FROM ({FRAUD_PREPARE_SPLIT_SQL})
WHERE {' AND '.join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MODEL_FEATURES)}
"""

# Pearson correlation of every ordered pair of the 29 features over complete rows.
FRAUD_CORRELATION_MATRIX_SQL = f"""
WITH kept AS (
  SELECT row_number() OVER () AS rid, {', '.join(_DOUBLE_COLUMNS)} FROM card_transactions
  WHERE {' AND '.join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _DOUBLE_COLUMNS)}),
long AS (UNPIVOT kept ON {', '.join(_DOUBLE_COLUMNS)} INTO NAME col VALUE v)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN CASE WHEN a.col = b.col THEN 1.0 ELSE corr(a.v, b.v) END END AS corr
FROM long a JOIN long b USING (rid)
GROUP BY a.col, b.col
"""

_COUNTED_SQL = """
SELECT id, s.score_id, s.model_version, s.scored_at, s.probability, l.Class,
       CASE WHEN s.probability > 0.5 THEN 1 ELSE 0 END AS pred
FROM (SELECT DISTINCT ON (score_id) * FROM fraud_scores) s
JOIN (SELECT DISTINCT id, Class FROM card_transactions WHERE Class IS NOT NULL) l USING (id)
WHERE s.probability IS NOT NULL
"""

# Per deployed model version: counted scores, confusion counts and accuracy.
FRAUD_ENDPOINT_ACCURACY_SQL = f"""
SELECT model_version, count(*) AS scored,
       count(*) FILTER (WHERE pred = 1 AND Class = 1) AS tp,
       count(*) FILTER (WHERE pred = 1 AND Class = 0) AS fp,
       count(*) FILTER (WHERE pred = 0 AND Class = 0) AS tn,
       count(*) FILTER (WHERE pred = 0 AND Class = 1) AS fn,
       (count(*) FILTER (WHERE pred = Class))::DOUBLE / count(*) AS accuracy
FROM ({_COUNTED_SQL}) GROUP BY model_version
"""

# Per deployed model version: counted scores and RMSE against the label.
FRAUD_ENDPOINT_RMSE_SQL = f"""
SELECT model_version, count(*) AS scored, sqrt(avg(power(Class - probability, 2))) AS rmse
FROM ({_COUNTED_SQL}) GROUP BY model_version
"""

# Per deployed model version: the accuracy gate at 0.8.
FRAUD_QUALITY_GATE_SQL = f"""
SELECT model_version, accuracy, CAST(0.8 AS DOUBLE) AS threshold, accuracy >= 0.8 AS passed
FROM ({FRAUD_ENDPOINT_ACCURACY_SQL})
"""

# Per deployed model version and day of scoring: counted scores and accuracy.
FRAUD_ENDPOINT_DAILY_ACCURACY_SQL = f"""
SELECT model_version, CAST(scored_at AS DATE) AS score_day, count(*) AS scored,
       (count(*) FILTER (WHERE pred = Class))::DOUBLE / count(*) AS accuracy
FROM ({_COUNTED_SQL}) GROUP BY model_version, CAST(scored_at AS DATE)
"""

# Precision and recall of each version at every distinct probability.
FRAUD_THRESHOLD_CURVE_SQL = f"""
WITH s AS (SELECT model_version, probability AS threshold, count(*) AS n, count(*) FILTER (WHERE Class = 1) AS p
           FROM ({_COUNTED_SQL}) WHERE NOT isnan(probability) GROUP BY ALL),
r AS (SELECT model_version, threshold,
             sum(n) OVER w AS flagged, sum(p) OVER w AS tp, sum(p) OVER (PARTITION BY model_version) AS frauds
      FROM s WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC))
SELECT model_version, threshold, CAST(flagged AS BIGINT) AS flagged, CAST(tp AS BIGINT) AS tp,
       tp / flagged AS precision, tp / nullif(frauds, 0) AS recall
FROM r
"""

# Pairs of versions by whether their latest scores of shared transactions are right.
FRAUD_VERSION_COMPARISON_SQL = f"""
WITH s AS (SELECT DISTINCT ON (id, model_version) id, model_version AS v, pred = Class AS r
           FROM ({_COUNTED_SQL}) WHERE NOT isnan(probability) ORDER BY id, model_version, scored_at DESC, score_id DESC)
SELECT a.v AS version_a, b.v AS version_b, count(*) AS shared, count(*) FILTER (WHERE a.r AND b.r) AS both_right,
       count(*) FILTER (WHERE a.r AND NOT b.r) AS only_a_right, count(*) FILTER (WHERE NOT a.r AND b.r) AS only_b_right,
       count(*) FILTER (WHERE NOT a.r AND NOT b.r) AS both_wrong
FROM s a JOIN s b ON a.id = b.id AND a.v < b.v GROUP BY ALL
"""

# Largest distance between the distributions of scored and train values, per month and feature.
FRAUD_FEATURE_DRIFT_SQL = f"""
WITH tx AS (SELECT DISTINCT ON (id) * FROM card_transactions),
calls AS (SELECT DISTINCT id, CAST(date_trunc('month', scored_at) AS DATE) AS score_month FROM fraud_scores),
s AS (SELECT score_month, feature, v FROM (SELECT score_month, {', '.join(_DOUBLE_COLUMNS)} FROM calls JOIN tx USING (id))
      UNPIVOT INCLUDE NULLS (v FOR feature IN ({', '.join(_DOUBLE_COLUMNS)}))),
t AS (UNPIVOT (SELECT {', '.join(_DOUBLE_COLUMNS)} FROM tx WHERE {_bucket_sql()} < 80)
      ON {', '.join(_DOUBLE_COLUMNS)} INTO NAME feature VALUE v),
m AS (SELECT DISTINCT score_month, feature FROM s),
points AS (SELECT score_month, feature, v, 1 AS a, 0 AS b FROM s WHERE v IS NOT NULL AND NOT isnan(v)
           UNION ALL SELECT score_month, feature, v, 0, 1 FROM t JOIN m USING (feature) WHERE NOT isnan(v)),
r AS (SELECT score_month, feature, sum(a) OVER w AS fa, sum(b) OVER w AS fb, sum(a) OVER g AS na, sum(b) OVER g AS nb
      FROM points WINDOW w AS (PARTITION BY score_month, feature ORDER BY v), g AS (PARTITION BY score_month, feature))
SELECT m.score_month, m.feature, CAST(coalesce(max(na), 0) AS BIGINT) AS scored_values,
       CAST(coalesce(max(nb), 0) AS BIGINT) AS train_values, max(abs(fa / nullif(na, 0) - fb / nullif(nb, 0))) AS drift
FROM m LEFT JOIN r USING (score_month, feature) GROUP BY ALL
"""
