"""Tracing runs back to the files that started them."""

from pyspark.sql import functions as F

from tillroll.operators import events

# Made-up audit record for the tests.
BODY = '{"requestParameters": {"eventPayload": {"eventId": "e", "eventBody": "{\\"detail\\": {\\"bucket\\": {\\"name\\": \\"b\\"}, \\"object\\": {\\"key\\": \\"%s\\"}}}"}}}'


def logged(spark, *times):
    rows = [(str(i), "NotifyEvent", at and f"2024-01-01 {at}", BODY % i) for i, at in enumerate(times)]
    made = spark.createDataFrame(rows, "EventId string, EventName string, timestamp string, CloudTrailEvent string")
    return made.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))


def started(spark, *runs):
    made = spark.createDataFrame([(i, "[e]", at and f"2024-01-01 {at}") for i, at in runs], "run_id string, event_ids string, started_at string")
    return made.withColumn("started_at", F.col("started_at").cast("timestamp_ntz"))


def test_records_in_reach_hold_every_match(spark):
    audit = logged(spark, "09:54:59.999999", "09:55:00", "09:58:00", "10:00:00", "10:00:00.000001", "10:20:00", None)
    for runs, reach in [
        ([("r", "10:00:00"), ("r", "10:00:00")], "123"),
        ([("r", "10:00:00"), ("s", "10:20:00"), ("t", None)], "12345"),
        ([("r", None)], ""),
        ([], ""),
    ]:
        given = started(spark, *runs)
        near = events.records_in_reach(audit, given)
        assert "".join(sorted(r.EventId for r in near.collect())) == reach
        assert sorted(events.resolve_trigger_objects(given, near).collect()) == sorted(events.resolve_trigger_objects(given, audit).collect())
