"""Inputs as they arrive: odd JSON bodies, deliveries without records, CSV exports, empty columns."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from prepflow.functions import audit as A
from prepflow.plans import fraud, traffic
from prepflow.plans.audit import ALERT_COLUMNS, audit_alerts, read_job_table
from prepflow.streaming.audit_stream import start_alert_stream

BATCH_SCHEMA = "batch_id bigint, received_at timestamp, Records array<struct<messageId:string,body:string>>"


def test_malformed_json_is_not_valid(spark):
    # Bodies made up for the test, the first two well-formed.
    bodies = ['{"a":1}', ' {"a":{"b":[1,2]}} ', '{"a":1} trailing', '{"a":1}}', "{'a':1}", '{"a":1},{"b":2}', "[1]", "", None, '{"a":']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = df.select("i", A.unwrap_envelope(F.col("body"))["valid"].alias("valid")).orderBy("i").collect()
    assert [r.valid for r in got] == [True, True] + [False] * 8


def test_request_parameters_keep_their_json_type(spark):
    values = ['{"k":1}', '"{\\"k\\":1}"', '"text"', "null", "[1]", "{}"]
    rows = [(i, f'{{"eventName":"x","requestParameters":{v}}}') for i, v in enumerate(values)]
    event = spark.createDataFrame(rows, "i int, event string")
    text = A.event_fields(A.json_object(F.col("event")), F.col("event"))["request_parameters"]
    got = event.select("i", text.alias("t"), A.first_request_parameter(text)["params_ok"].alias("ok")).orderBy("i").collect()
    assert [json.loads(r.t) for r in got] == [json.loads(v) for v in values]
    assert [r.ok for r in got] == [True, False, False, False, False, True]


def test_alert_stream_survives_deliveries_without_records(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/audit_batches.parquet").select("batch_id", "received_at", "Records")
    middle = source.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    empty = source.limit(3).withColumn("Records", F.when(F.col("batch_id") % 2 == 0, F.array().cast("array<struct<messageId:string,body:string>>")))
    for part in (source.where(F.col("batch_id") <= middle), empty, source.where(F.col("batch_id") > middle)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/queue")
        stream = spark.readStream.schema(source.schema).parquet(f"{tmp_path}/queue")
        start_alert_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    got = read_job_table(spark, f"{tmp_path}/out/alerts", ALERT_COLUMNS)
    want = audit_alerts(spark, sf0001).select(*ALERT_COLUMNS)
    assert want.count() == got.count() and want.exceptAll(got).isEmpty()


def test_csv_exports_match_the_table(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/card_transactions.parquet")
    halves = table.where("id % 2 = 0"), table.where("id % 2 = 1").select(*reversed(table.columns))
    for half in halves:
        half.write.mode("append").option("header", True).csv(f"{tmp_path}/raw")
    got = fraud.run_csv_load(spark, f"{tmp_path}/raw", f"{tmp_path}/typed")
    same = table.select(*[F.col(c).cast(got.schema[c].dataType) for c in got.columns])
    assert got.count() == table.count() and got.exceptAll(same).isEmpty()


def test_csv_exports_may_differ_in_columns_and_have_broken_lines(spark, tmp_path):
    # Cells made up for the test, some of them not numbers.
    names = ["id", *fraud.V_COLUMNS, "Amount", "Class"]
    files = {
        "extra": (["note", *names], [["x, y", *["1"] * 30, "1.0"], ["x", *["2"] * 29, "NaN", "0"]]),
        "reversed": (names[::-1], [["1", "12d", *["3"] * 29], ["0", "1e-3", *["4"] * 29]]),
        "short": (names[:-1], [["5"] * 30, ["6"] * 4, ["7"] * 33]),
    }
    (tmp_path / "raw").mkdir()
    for name, (header, rows) in files.items():
        lines = [",".join(f'"{c}"' if "," in c else c for c in row) for row in [header, *rows]]
        (tmp_path / "raw" / f"{name}.csv").write_text("\n".join(lines) + "\n")
    rows = {r.id: r for r in fraud.load_transactions(spark, f"{tmp_path}/raw").collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert (rows[1].V28, rows[1].Amount, rows[1].Class) == (1.0, 1.0, 1)
    assert rows[2].Amount != rows[2].Amount and rows[2].Class == 0
    assert (rows[3].Amount, rows[3].V1, rows[3].Class) == (None, 3.0, 1)
    assert rows[4].Amount == 0.001
    assert (rows[5].Amount, rows[5].Class, rows[5].malformed) == (5.0, None, None)
    assert (rows[6].V3, rows[6].V4, rows[6].malformed) == (6.0, None, "6,6,6,6")
    assert rows[7].malformed == ",".join(["7"] * 33)


def test_headerless_readings_keep_every_line(spark, tmp_path):
    # Lines made up for the test: broken ones, quoted cells, and a line break within a cell.
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.csv").write_text('2024-01-02 03:04:05,7,1.5,"main\nroad"\n2024-01-02 03:04:05,7\n,"",, "Ring"\n')
    (tmp_path / "raw" / "b.csv").write_text('x,y,NaN,"say ""hi"""\na,b,c,d,e\n')
    rows = traffic.load_readings(spark, f"{tmp_path}/raw", f"{tmp_path}/typed", f"{tmp_path}/rejects").collect()
    kept = {r.road_type: r for r in rows if not r.rejected}
    assert len(rows) == 5 and set(kept) == {"main\nroad", ' "Ring"', 'say "hi"'}
    assert (kept["main\nroad"].traffic_volume, kept["main\nroad"].speed) == (7, 1.5)
    assert kept[' "Ring"'].timestamp is kept[' "Ring"'].traffic_volume is None
    assert all(r[:4] == (None,) * 4 for r in rows if r.rejected)
    assert {r.line for r in spark.read.parquet(f"{tmp_path}/rejects").collect()} == {"2024-01-02 03:04:05,7", "a,b,c,d,e"}


def test_rows_with_a_missing_feature_are_written_and_counted(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/card_transactions.parquet").withColumn("V3", F.lit(None).cast("double"))
    vectors, rejects = fraud.feature_vectors(fraud.prepare_split(table))
    assert vectors.count() == 0
    assert fraud.report_rejects(rejects, f"{tmp_path}/rejects") == table.count()
    assert spark.read.parquet(f"{tmp_path}/rejects").select("id", "split").count() == table.count()
