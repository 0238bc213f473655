"""Streaming jobs: stream equals batch, and a restart neither loses nor repeats output."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same
from pyspark.sql import functions as F

from prepflow.operators.models import load_model
from prepflow.plans import audit, fraud
from prepflow.sources.readers import stream_table
from prepflow.streaming import audit_stream, prediction_stream, scoring_stream, session_stream


def _split_batches(spark, folder, out, parts=4):
    """Copy the queue batches into several files, oldest deliveries first."""
    batches = audit.read_table(spark, folder, "audit_batches")
    bounds = batches.approxQuantile("batch_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    files = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("batch_id") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("batch_id") <= edges[i + 1])
        path = os.path.join(out, f"staging_{i}")
        batches.where(cond).coalesce(1).write.parquet(path)
        files.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return files


def test_alert_stream_restart_is_exactly_once(spark, sf001, tmp_path):
    files = _split_batches(spark, sf001, str(tmp_path))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def deliver(i):
        os.link(files[i], inbox / f"audit_batches_{i}.parquet")

    deliver(0)
    deliver(1)
    q = audit_stream.start_alert_stream(audit_stream.read_batch_stream(spark, str(inbox), files_per_trigger=1), out, ck)
    q.awaitTermination()
    first = audit_stream.stream_alerts(spark, out).count()
    deliver(2)
    deliver(3)
    q = audit_stream.start_alert_stream(audit_stream.read_batch_stream(spark, str(inbox), files_per_trigger=1), out, ck)
    q.awaitTermination()
    q = audit_stream.start_alert_stream(audit_stream.read_batch_stream(spark, str(inbox), files_per_trigger=1), out, ck)
    q.awaitTermination()
    streamed = audit_stream.stream_alerts(spark, out)
    batch = audit.audit_alerts(spark, sf001)
    assert 0 < first < streamed.count()
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    payloads = spark.read.json(str(tmp_path / "out" / "outbox"))
    assert payloads.count() == batch.count()


def test_scoring_stream_equals_batch_scoring(spark, sf001, tmp_path):
    tx = fraud._tx(spark, sf001)
    train, _ = fraud.labelled_parts(tx)
    model = fraud.fit_fraud_model(train, rounds=5)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    src = os.path.join(sf001, "card_transactions.parquet")
    os.symlink(src, inbox / "card_transactions.parquet")
    out, ck = str(tmp_path / "scores"), str(tmp_path / "ck")
    stream = stream_table(spark, str(inbox), "card_transactions", tx.schema)
    scoring_stream.start_scoring_stream(model, stream, out, ck).awaitTermination()
    scoring_stream.start_scoring_stream(model, stream, out, ck).awaitTermination()
    streamed = spark.read.parquet(out).select("id", "probability", "prediction")
    batch = fraud.score(model, tx)
    assert streamed.count() == tx.count()
    assert streamed.exceptAll(batch).count() == 0


def test_replayed_delivery_overwrites_its_output(spark, sf0001, tmp_path):
    batches = audit.read_table(spark, sf0001, "audit_batches")
    out = str(tmp_path / "job")
    audit.run_audit_alert_job(batches, out, "#ops", batch_id=3)
    paths = audit.run_audit_alert_job(batches, out, "#ops", batch_id=3)
    alerts = audit.audit_alerts(spark, sf0001).count()
    assert spark.read.json(paths["outbox"]).count() == alerts
    assert spark.read.parquet(paths["alerts"]).count() == alerts
    outcomes = spark.read.parquet(paths["outcomes"])
    assert outcomes.count() == audit.audit_explode_records(spark, sf0001).count()
    quarantine = spark.read.parquet(paths["quarantine"])
    assert quarantine.count() == outcomes.where(F.col("outcome").isin(*audit.A.MALFORMED_OUTCOMES)).count()
    payload = spark.read.json(paths["outbox"]).first()
    assert payload.channel == "#ops"


def test_spread_only_touches_few_partition_inputs(spark):
    from prepflow.sources.readers import spread_small_input

    wide = spark.range(0, 1000, 1, numPartitions=32)
    assert spread_small_input(wide) is wide
    narrow = spark.range(0, 1000, 1, numPartitions=1)
    spread = spread_small_input(narrow)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread.collect()) == list(range(1000))


def _as_folder(spark, source, name, out, parts=3):
    """Store a table as a folder of part files."""
    spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    folder = _as_folder(spark, sf0001, "audit_batches", tmp_path)
    streamed, batch = audit_stream.audit_alert_stream(spark, folder), audit.audit_alerts(spark, sf0001)
    assert streamed.count() == batch.count() > 0 and streamed.exceptAll(batch).isEmpty()
    folder = _as_folder(spark, sf0001, "card_transactions", tmp_path)
    assert scoring_stream.fraud_stream_scoring(spark, folder, rounds=2).count() == spark.read.parquet(f"{folder}/card_transactions.parquet").count()


def test_live_predictions_survive_a_restart(spark, sf0001, tmp_path):
    registry, out, checkpoint = (f"{tmp_path}/{n}" for n in ("registry", "out", "checkpoint"))
    path = prediction_stream.train_live_model(spark, sf0001, f"{tmp_path}/model", registry, rounds=3)
    readings = spark.read.parquet(f"{sf0001}/traffic_readings.parquet")
    for part in readings.randomSplit([0.5, 0.5], seed=1):
        part.write.mode("append").parquet(f"{tmp_path}/inbox/traffic_readings.parquet")
        stream = stream_table(spark, f"{tmp_path}/inbox", "traffic_readings", readings.schema)
        prediction_stream.start_prediction_stream(stream, registry, out, checkpoint).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = prediction_stream.predict_volume(load_model(path), readings)
    assert streamed.count() == batch.count() and streamed.exceptAll(batch).isEmpty()
    assert streamed.where("prediction IS NULL").count() == streamed.where("timestamp IS NULL OR speed <= -1").count()
    assert streamed.groupBy("timestamp", "speed").agg(F.count_distinct("prediction").alias("n")).where("n > 1").isEmpty()


def test_live_model_with_more_trees_takes_no_more_passes(spark, sf0001, tmp_path):
    counts = []
    for rounds in (2, 12):
        spark.sparkContext.setJobGroup(f"live-{rounds}", "train")
        prediction_stream.train_live_model(spark, sf0001, f"{tmp_path}/{rounds}", f"{tmp_path}/registry-{rounds}", rounds)
        counts.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"live-{rounds}")))
    spark.sparkContext.setJobGroup("other", "other")
    assert 0 < counts[1] <= counts[0] + 2


def test_stream_without_a_live_model_is_refused(spark, sf0001, tmp_path):
    readings = spark.read.parquet(f"{sf0001}/traffic_readings.parquet")
    with pytest.raises(LookupError):
        prediction_stream.start_prediction_stream(readings, f"{tmp_path}/none", f"{tmp_path}/out", f"{tmp_path}/checkpoint")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_session_stream_matches_duckdb_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(session_stream.audit_session_stream(spark, folder), folder, audit.AUDIT_SESSION_STREAM_SQL)


@pytest.mark.parametrize("late_hours", [72, 100_000])
def test_sessions_do_not_depend_on_cuts_and_restarts(spark, sf0001, tmp_path, late_hours):
    batches = spark.read.parquet(f"{sf0001}/audit_batches.parquet").orderBy("received_at").toPandas()
    schema = spark.read.parquet(f"{sf0001}/audit_batches.parquet").schema
    root, checkpoint, size = f"{tmp_path}/sessions", f"{tmp_path}/checkpoint", len(batches) // 5 + 1
    for start in range(0, len(batches), size):
        rows = [(r.batch_id, r.received_at.to_pydatetime(), r.Records) for r in batches[start : start + size].itertuples()]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox/audit_batches.parquet")
        stream = audit_stream.read_batch_stream(spark, f"{tmp_path}/inbox")
        session_stream.start_session_stream(stream, root, checkpoint, late_hours).awaitTermination()
    found = session_stream.read_sessions(spark, root)
    whole = session_stream.audit_session_stream(spark, sf0001, late_hours)
    assert found.count() == whole.count() > 0 and found.exceptAll(whole).isEmpty()
    if late_hours > 72:
        assert found.exceptAll(audit.audit_change_sessions(spark, sf0001).select(found.columns)).isEmpty()
    else:
        # The last micro-batch runs again, as after a failure, and carries on from the same state.
        session_stream.update_sessions(spark.createDataFrame(rows, schema), root, 4)
        assert session_stream.read_sessions(spark, root).exceptAll(whole).isEmpty()
        assert sorted(r.epoch for r in spark.read.parquet(f"{root}/seen").collect()) == [0, 1, 2, 3, 4]


def test_late_alerts_have_their_own_table(spark, sf0001, tmp_path):
    batches = spark.read.parquet(f"{sf0001}/audit_batches.parquet")
    session_stream.update_sessions(batches, f"{tmp_path}/sessions", 0, late_hours=-1_000_000)
    assert session_stream.read_sessions(spark, f"{tmp_path}/sessions").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/sessions/late").count() == audit.audit_alerts(spark, sf0001).count() > 0
