"""Training, scoring, persistence, registry and endpoint metrics."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from prepflow.operators import models
from prepflow.plans import fraud, traffic_models

ROUNDS = 20


@pytest.fixture(scope="module")
def fraud_parts(spark, sf001):
    tx = fraud._tx(spark, sf001)
    train, test = fraud.labelled_parts(tx)
    return tx, train, test


@pytest.fixture(scope="module")
def fraud_model(fraud_parts):
    _, train, _ = fraud_parts
    return fraud.fit_fraud_model(train, rounds=ROUNDS)


def test_classifier_learns(fraud_parts, fraud_model):
    _, _, test = fraud_parts
    scored = fraud.score(fraud_model, test, keep=("id", "Class")).collect()
    probs = [r.probability for r in scored]
    assert all(0.0 <= p <= 1.0 for p in probs)
    n = len(scored)
    pos = sum(r.Class for r in scored)
    majority = max(pos, n - pos) / n
    acc = sum(r.Class == r.prediction for r in scored) / n
    assert acc >= majority - 0.005
    mean1 = sum(r.probability for r in scored if r.Class == 1) / max(pos, 1)
    mean0 = sum(r.probability for r in scored if r.Class == 0) / max(n - pos, 1)
    assert mean1 > mean0


def test_scoring_covers_every_row_and_is_deterministic(fraud_parts, fraud_model):
    tx, _, _ = fraud_parts
    scored = fraud.score(fraud_model, tx, keep=tx.columns)
    assert scored.count() == tx.count()
    by_row = scored.groupBy(*tx.columns).agg(F.countDistinct("probability").alias("k"))
    assert by_row.where("k > 1").count() == 0
    assert scored.where(F.col("prediction") != (F.col("probability") > 0.5).cast("int")).count() == 0


def test_save_and_reload_gives_same_scores(spark, fraud_parts, fraud_model, tmp_path):
    _, _, test = fraud_parts
    path = str(tmp_path / "model")
    models.save_model(fraud_model, path)
    models.save_model(fraud_model, path)
    again = models.load_model(path)
    a = {(r.id, r.probability) for r in fraud.score(fraud_model, test).collect()}
    b = {(r.id, r.probability) for r in fraud.score(again, test).collect()}
    assert a == b


def test_registry_appends_once(spark, tmp_path):
    registry = str(tmp_path / "registry")
    models.register_model(spark, registry, "m", "/p1", "accuracy", 0.9)
    models.register_model(spark, registry, "m", "/p1", "accuracy", 0.9)
    rows = models.register_model(spark, registry, "m", "/p2", "accuracy", 0.95).collect()
    assert sorted((r.name, r.path) for r in rows) == [("m", "/p1"), ("m", "/p2")]


def test_gate_registers_only_when_passing(spark, sf001, tmp_path):
    tx = fraud._tx(spark, sf001)
    failed = fraud.run_train_and_gate(spark, tx, str(tmp_path / "a"), str(tmp_path / "reg"), threshold=1.01, rounds=5).first()
    assert failed.registered is False
    assert models.read_registry(spark, str(tmp_path / "reg")).count() == 0
    passed = fraud.run_train_and_gate(spark, tx, str(tmp_path / "b"), str(tmp_path / "reg"), threshold=0.0, rounds=5).first()
    assert passed.registered is True
    reg = models.read_registry(spark, str(tmp_path / "reg")).collect()
    assert [(r.name, r.metric) for r in reg] == [("fraud-gbt", "accuracy")]
    assert reg[0].value == pytest.approx(passed.accuracy)
    assert spark.read.option("header", True).csv(str(tmp_path / "b" / "parts" / "split=train")).columns == fraud.EXPORT_COLUMNS


def test_endpoint_metrics_hand_made(spark):
    # Made-up scoring log: a repeated call, a NULL probability, a tie at 0.5 and an unknown id.
    ts = datetime.datetime(2024, 1, 1)
    scores = spark.createDataFrame(
        [
            (1, 10, "v1", ts, 0.9), (1, 10, "v1", ts, 0.9), (2, 11, "v1", ts, 0.5),
            (3, 12, "v1", ts, None), (4, 99, "v1", ts, 0.2), (5, 11, "v2", ts, 0.7),
        ],
        "score_id bigint, id bigint, model_version string, scored_at timestamp_ntz, probability double",
    )
    tx = spark.createDataFrame([(10, 1), (10, 1), (11, 0), (12, 1), (13, None)], "id bigint, Class int")
    acc = {r.model_version: r for r in fraud.endpoint_accuracy(scores, tx).collect()}
    assert (acc["v1"].scored, acc["v1"].tp, acc["v1"].tn, acc["v1"].fp, acc["v1"].fn) == (2, 1, 1, 0, 0)
    assert acc["v2"].accuracy == 0.0
    err = {r.model_version: r for r in fraud.endpoint_rmse(scores, tx).collect()}
    assert err["v1"].rmse == pytest.approx(math.sqrt((0.1 ** 2 + 0.5 ** 2) / 2))
    gate = {r.model_version: r.passed for r in models.quality_gate(fraud.endpoint_accuracy(scores, tx), threshold=1.0).collect()}
    assert gate == {"v1": True, "v2": False}


def test_regressor_beats_mean(spark, sf001, tmp_path):
    train, validation = traffic_models.prepared_parts(spark, sf001, str(tmp_path / "parts"))
    model = traffic_models.fit_volume_regressor(train, rounds=ROUNDS)
    pred = model.transform(validation)
    assert pred.count() == validation.count()
    got = models.rmse(pred.where(F.col("traffic_volume").isNotNull()), "traffic_volume", "prediction").first()["rmse"]
    assert got < traffic_models.mean_baseline_rmse(train, validation)


def test_tuning_picks_lowest_rmse(spark, sf0001, tmp_path):
    train, validation = traffic_models.prepared_parts(spark, sf0001, str(tmp_path / "parts"))
    out = traffic_models.run_tune_and_register(
        spark, train, validation, str(tmp_path / "run"), str(tmp_path / "reg"), trials=3, rounds=5
    ).collect()
    assert [r.trial for r in out] == [1, 2, 3]
    best = [r for r in out if r.best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in out)
    for r in out:
        assert 3 <= r.max_depth <= 10 and 1 <= r.min_child_weight <= 10
        assert 0.01 <= r.learning_rate <= 0.2 and 0.5 <= r.subsample <= 1.0 and 0.5 <= r.colsample_bytree <= 1.0
    reg = models.read_registry(spark, str(tmp_path / "reg")).collect()
    assert [(r.metric, r.value) for r in reg] == [("rmse", best[0].rmse)]
    reloaded = models.load_model(reg[0].path)
    predicted = reloaded.transform(traffic_models.labelled_volume(validation)).select("label", "prediction")
    assert predicted.count() == validation.where(F.col("traffic_volume").isNotNull()).count()
    assert models.rmse(predicted).first()["rmse"] == pytest.approx(best[0].rmse)


def test_passes_over_the_readings_do_not_grow_with_the_trees(spark, sf0001, tmp_path):
    train, validation = traffic_models.prepared_parts(spark, sf0001, str(tmp_path / "parts"))

    def jobs(name, work):
        spark.sparkContext.setJobGroup(name, name)
        work()
        spark.sparkContext.setJobGroup("other", "other")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    few, many = (jobs(f"fit-{n}", lambda: traffic_models.fit_volume_regressor(train, rounds=n)) for n in (2, 12))
    assert 0 < many <= few + 2


def test_search_reads_the_train_part_once_for_all_trials(spark, sf0001, tmp_path, monkeypatch):
    train, validation = traffic_models.prepared_parts(spark, sf0001, str(tmp_path / "parts"))
    prepared, original = [], models.training_rows
    monkeypatch.setattr(models, "training_rows", lambda *a, **k: prepared.append(original(*a, **k)) or prepared[-1])
    traffic_models.run_tune_and_register(spark, train, validation, str(tmp_path / "run"), str(tmp_path / "reg"), trials=3, rounds=2)
    assert len(prepared) == 1 and prepared[0].combinations is not None


def test_search_space_draws_are_seeded():
    a = models.SearchSpace().draw(10, 42)
    assert a == models.SearchSpace().draw(10, 42)
    assert a != models.SearchSpace().draw(10, 43)


def test_features_and_label(spark):
    df = spark.createDataFrame([(1, 0.5, 2.0, 1), (2, 0.1, 3.0, 0)], "id bigint, a double, b double, Class int")
    out = models.features_and_label(df).collect()
    assert [list(r.features) for r in out] == [[0.5, 2.0], [0.1, 3.0]]
    assert [r.label for r in out] == [1.0, 0.0]


def test_retraining_keeps_earlier_models_and_moves_the_live_mark(spark, sf0001, tmp_path):
    registry, transactions = f"{tmp_path}/registry", spark.read.parquet(f"{sf0001}/card_transactions.parquet")
    first = fraud.run_retraining(spark, transactions, f"{tmp_path}/1", registry, 40, rounds=3)
    assert models.live_model_path(spark, registry, "fraud-gbt") == first["path"]
    refused = fraud.run_retraining(spark, transactions, f"{tmp_path}/2", registry, 80, rounds=3, threshold=1.1)
    assert refused["path"] is None and models.live_model_path(spark, registry, "fraud-gbt") == first["path"]
    second = fraud.run_retraining(spark, transactions, f"{tmp_path}/3", registry, 80, rounds=3)
    assert models.live_model_path(spark, registry, "fraud-gbt") == second["path"]
    assert second["train_rows"] > first["train_rows"] and second["test_rows"] == first["test_rows"]
    rows = {r.path: r.value for r in models.read_registry(spark, registry).collect()}
    assert rows == {r["path"]: r["accuracy"] for r in (first, second)}
    for run in (first, second):
        test = fraud.keyed_split(transactions.dropna(subset=["Class"]), "id", (0.8, 0.2), 42).where("bucket >= 80")
        assert fraud.evaluate_classifier(fraud.score(models.load_model(run["path"]), test, ("id", "Class")))["accuracy"] == run["accuracy"]
