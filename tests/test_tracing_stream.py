"""Runs resolved as they stream in, whichever of run and record comes first."""

import random
from unittest.mock import Mock

from pyspark.sql import Row

from tillroll.operators import events
from tillroll.streaming import tracing

RUNS = "name string, run_id string, event_ids string, started_at timestamp_ntz"
AUDIT = "EventId string, EventName string, timestamp timestamp_ntz, CloudTrailEvent string"


def test_runs_are_resolved_without_later_events(spark, tmp_path):
    # Made-up runs and audit records for the test.
    body = '{{"requestParameters": {{"eventPayload": {{"eventId": "{}", "eventBody": "{{\\"detail\\": {{\\"bucket\\": {{\\"name\\": \\"b\\"}}, \\"object\\": {{\\"key\\": \\"{}\\"}}}}}}"}}}}}}'

    def add(folder, schema, time, rows):
        made = spark.createDataFrame([tuple(r) for r in rows], schema.replace(f"{time} timestamp_ntz", f"{time} string"))
        made.withColumn(time, made[time].cast("timestamp_ntz")).write.mode("append").parquet(str(tmp_path / folder))

    held = []

    def run(runs, audit):
        add("runs", RUNS, "started_at", [("w", i, ids, f"2024-01-01 10:{at}") for i, ids, at in runs])
        add("audit", AUDIT, "timestamp", [(f"{e}{at}", "NotifyEvent", f"2024-01-01 10:{at}", body.format(e, key)) for e, key, at in audit])
        streams = (spark.readStream.schema(s).parquet(str(tmp_path / f)) for f, s in (("runs", RUNS), ("audit", AUDIT)))
        query = tracing.stream_resolve_trigger_objects(spark, *streams, str(tmp_path / "out"), str(tmp_path / "ck"))
        query.awaitTermination()
        got = sorted(map(tuple, tracing.read_resolved_runs(spark, str(tmp_path / "out")).collect()))
        want = events.resolve_trigger_objects(spark.read.parquet(str(tmp_path / "runs")), spark.read.parquet(str(tmp_path / "audit")))
        assert got == sorted(map(tuple, want.collect())) and tracing.late_rows_dropped(query) == 0
        held.append(query.recentProgress[-1].stateOperators[0].numRowsTotal)
        return {r[0]: r[2] for r in got}

    first = run([("r1", "[e1, e2]", "10:00"), ("r2", "[]", "10:00"), ("r3", "[e3]", "10:00")], [("e1", "x", "06:00"), ("e3", "old", "04:59")])
    assert first == {"r1": "x", "r2": None, "r3": None}
    # Late records, a repeated run, and a run that comes after its record.
    later = run([("r1", "[e1, e2]", "10:00"), ("r4", "[e4]", "12:00")], [("e2", "y", "07:00"), ("e3", "z", "10:00"), ("e3", "after", "10:01"), ("e5", "q", "11:00")])
    assert later == {"r1": "y", "r2": None, "r3": "z", "r4": None}
    assert run([("r5", "[e5]", "14:00")], [("e4", "p", "12:00"), ("e4", "o", "12:00")])["r4"] == "p"
    # Hours later nothing can need the old ids any more.
    run([(f"s{i}", f"[f{i}]", "59:00") for i in range(2)], [])
    long_after = [("t", "[g]", "50:00")]
    add("runs", RUNS, "started_at", [("w", i, ids, f"2024-01-02 10:{at}") for i, ids, at in long_after])
    add("audit", AUDIT, "timestamp", [("g", "NotifyEvent", "2024-01-02 10:49:00", body.format("g", "last"))])
    assert run([], [])["t"] == "last" and held[-1] < held[-2]


def test_an_id_costs_few_calls_to_its_state():
    rng, lookback, stored, timers = random.Random(3), 5000, [], set()
    state = Mock(get=lambda: iter(list(stored)), appendList=Mock(side_effect=stored.extend), clear=Mock(side_effect=stored.clear))
    handle = Mock(getListState=Mock(return_value=state), registerTimer=Mock(side_effect=timers.add), deleteTimer=Mock(side_effect=timers.remove))
    tracer = tracing.TriggerTracer(lookback)
    tracer.init(handle)

    def row():
        run, at = rng.choice([None, None, "r1", "r2", "r3", "r4"]), rng.randrange(20_000)
        # A repeated run starts when it did before.
        return Row(run_id=run, at=int(run[1]) * 4000 if run else at, bucket_name=None if run else rng.choice("ab"), object_key=None if run else rng.choice("xy"))

    given, found = [], {}
    for _ in range(40):
        rows = [row() for _ in range(rng.randrange(1, 4))]
        before = dict(found)
        given += rows
        for r in tracer.handleInputRows(("e",), iter(rows), None):
            found[r.run_id] = (r.at, r.bucket_name, r.object_key)
            assert r.event_id == "e" and before.get(r.run_id) != found[r.run_id]
        records = [(r.at, r.bucket_name, r.object_key) for r in given if r.run_id is None]
        starts = {r.run_id: r.at for r in given if r.run_id}
        assert found == {run: max((r for r in records if at - lookback <= r[0] <= at), default=(None,) * 3) for run, at in starts.items()}
        assert timers == {max([r[0] + lookback for r in records] + list(starts.values())) // 1000 + 1}
    handle.reset_mock()
    state.appendList.reset_mock()
    assert not list(tracer.handleInputRows(("e",), iter(given), None))
    assert not state.appendList.called and not handle.method_calls
    assert not list(tracer.handleExpiredTimer(("e",), None, None)) and not stored
    timers.clear()
    assert len(list(tracer.handleInputRows(("e",), iter([Row(run_id="r1", at=1, bucket_name=None, object_key=None)]), None))) == 1
    assert state.appendList.call_count == 1 and [c[0] for c in handle.method_calls] == ["registerTimer"]
