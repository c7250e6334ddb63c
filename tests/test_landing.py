"""Landed files whose content would be lost or misread by a careless reader."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_ts
from tillroll.functions.events import extract_event_payload
from tillroll.plans import batch
from tillroll.sources import files

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def land(folder, name, *lines):
    (folder / f"file_key={name}").mkdir(parents=True)
    (folder / f"file_key={name}" / "part.csv").write_text(HEADER + "".join(f"{x}\n" for x in lines))


def test_invoice_times_of_another_layout_are_null(spark):
    texts = ["1/2/2023 9:05", "01/02/2023 09:05:07", "001/2/2023 9:05", "1/2/2023 009:05", "1/2/+12023 9:05", "1/2/23 9:05", "2/30/2023 9:05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_invoice_ts("t").alias("ts"))
    assert [r.ts for r in df.collect()] == [datetime(2023, 1, 2, 9, 5), datetime(2023, 1, 2, 9, 5, 7)] + [None] * 5


def test_text_after_a_json_document_makes_it_invalid(spark):
    # Made-up audit records for the test.
    good = '{"requestParameters": {"eventPayload": {"eventId": "e1"}}}'
    df = spark.createDataFrame([(good,), (good + " x",), (good + good,), (good + "]",), (good + "] x",), (good + "],[1",), (good + "," + good,), (good[:-1],), ("",), (None,)], "t string")
    assert [r.id for r in df.select(extract_event_payload("t")["eventId"].alias("id")).collect()] == ["e1"] + [None] * 9


def test_lines_are_summed_before_triggered_files_are_picked(spark, tmp_path):
    # Made-up lines of two files, one run and its audit record. No table is small enough to be sent to every task.
    rows = [("1", 2, "12/1/2010 8:26", 3.0, 17850, "United Kingdom", "b", f"csv/{i}.csv") for i in (0, 0, 1)]
    at = F.expr("TIMESTAMP_NTZ '2024-01-01 10:00:00'")
    body = '{"requestParameters": {"eventPayload": {"eventId": "e", "eventBody": "{\\"detail\\": {\\"bucket\\": {\\"name\\": \\"b\\"}, \\"object\\": {\\"key\\": \\"csv/0.csv\\"}}}"}}}'
    made = {
        "retail_lines": spark.createDataFrame(rows, "InvoiceNo string, Quantity long, InvoiceDate string, UnitPrice double, CustomerID long, Country string, file_bucket string, file_key string"),
        "workflow_runs": spark.createDataFrame([("w", "r", "[e]")], "name string, run_id string, event_ids string").withColumn("started_at", at),
        "audit_events": spark.createDataFrame([("a", "NotifyEvent", body)], "EventId string, EventName string, CloudTrailEvent string").withColumn("timestamp", at),
    }
    for name, df in made.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = batch.triggered_file_rfm(spark, str(tmp_path))
        picked = got._jdf.queryExecution().optimizedPlan().toString().split("Join LeftSemi")[1]
        assert "Aggregate" in picked.split("Relation")[0]
        assert [(r.run_id, r.CustomerID, float(r.Monetary), r.Frequency) for r in got.collect()] == [("r", 17850, 12.0, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
