"""Streaming forms of the notification and run tracing in :mod:`tillroll.operators.events`.

``stream_file_arrivals`` keeps one row per landed file as storage
notifications stream in; ``stream_resolve_trigger_objects`` resolves each
workflow run to the file that started it as runs and audit records stream in.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from tillroll.functions.events import run_event_ids
from tillroll.operators import events
from tillroll.streaming import publish
from tillroll.streaming.arrivals import start

ARRIVALS_SCHEMA = "bucket_name string, object_key string, first_seen timestamp_ntz, deliveries bigint"
ARRIVAL_KEYS = ["bucket_name", "object_key"]
TRACED_SCHEMA = "run_id string, event_id string, at bigint, bucket_name string, object_key string"
TRACED_KEYS = ["run_id", "event_id"]
#: The state store that timers and several states per key need.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_LATENESS = "1 hour"


def stream_file_arrivals(
    spark: SparkSession,
    notifications: DataFrame,
    out: str,
    checkpoint: str,
    buckets: Sequence[str],
    sources: Sequence[str] = events.RULE_SOURCES,
    detail_types: Sequence[str] = events.RULE_DETAIL_TYPES,
    prefix: str = events.LANDING_PREFIX,
    once: bool = True,
) -> StreamingQuery:
    """One row per landed file that passes the event rule, kept current as notifications arrive.

    ``notifications`` is a stream of storage notifications.  Per file the
    table holds the earliest notification time and the number of distinct
    notification ids; a repeated delivery of the same notification changes
    neither.  The stream is split in two branches that meet in one stateful
    aggregation keyed by file: all passed rows give the earliest time, and a
    streaming deduplication on (file, id) lets each id count once.  Each
    batch's updated files replace their rows in a versioned table, so a file
    has exactly one row however often it is notified, across restarts too.
    """
    passed = events.filter_object_events(notifications, sources, detail_types, buckets).filter(
        F.col("object_key").startswith(prefix)
    )
    times = passed.select("bucket_name", "object_key", "time", F.lit(0).cast("bigint").alias("d"))
    firsts = passed.dropDuplicates(["bucket_name", "object_key", "id"]).select(
        "bucket_name", "object_key", F.lit(None).cast(passed.schema["time"].dataType).alias("time"),
        F.lit(1).cast("bigint").alias("d"),
    )
    files = (
        times.unionByName(firsts)
        .groupBy("bucket_name", "object_key")
        .agg(F.min("time").alias("first_seen"), F.sum("d").alias("deliveries"))
    )

    current = publish.KeyedTable(spark, out, ARRIVAL_KEYS, ARRIVALS_SCHEMA)
    return start(files.writeStream.outputMode("update").foreachBatch(current.merge), checkpoint, once)


def read_file_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """The current table kept by :func:`stream_file_arrivals`."""
    return publish.KeyedTable(spark, out, ARRIVAL_KEYS, ARRIVALS_SCHEMA).read()


class TriggerTracer(StatefulProcessor):
    """Keeps the runs and records that carry one notification id, and gives each run's best record whenever it changes.

    Times are whole microseconds. A record counts for the runs that start
    within ``lookback`` after it. State goes once no run or record can still
    arrive that would need it.

    Every call to the state is a message to another process, which costs far
    more than the work on an id's few rows. So they lie in one list that is
    read once and only added to, and whatever follows from them, such as the
    time of the timer, is worked out again.
    """

    def __init__(self, lookback: int) -> None:
        self.lookback = lookback

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", "run_id string, at bigint, bucket_name string, object_key string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        held, added = [tuple(r) for r in self.held.get()], []
        runs, records = {r[0]: r[1] for r in held if r[0] is not None}, {r[1:] for r in held if r[0] is None}
        new_runs, new_records = {}, set()
        for r in rows:
            record = (r.at, r.bucket_name, r.object_key)
            if r.run_id is not None and r.run_id not in runs and r.run_id not in new_runs:
                new_runs[r.run_id] = r.at
            elif r.run_id is None and record not in records and record not in new_records:
                new_records.add(record)
            else:
                continue
            added.append((r.run_id, *record))
        if not added:
            return
        self.held.appendList(added)
        records |= new_records
        for run_id, started in (runs | new_runs).items():
            inside = [r for r in records if started - self.lookback <= r[0] <= started]
            best = max(inside, key=lambda r: (r[0], r[1] or "", r[2] or ""), default=(None, None, None))
            if run_id in new_runs or best in new_records:
                yield Row(run_id=run_id, event_id=key[0], at=best[0], bucket_name=best[1], object_key=best[2])
        before, now = self.expiry(held), self.expiry(held + added)
        if before != now:
            if before is not None:
                self.handle.deleteTimer(before)
            self.handle.registerTimer(now)

    def expiry(self, held: Sequence[tuple]) -> int | None:
        """The first millisecond at which nothing can still need the rows; None if there are none."""
        return max(at + self.lookback * (run_id is None) for run_id, at, *_ in held) // 1000 + 1 if held else None

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        self.held.clear()
        return iter(())


def stream_resolve_trigger_objects(
    spark: SparkSession,
    runs: DataFrame,
    audit: DataFrame,
    out: str,
    checkpoint: str,
    minutes: int = events.LOOKBACK_MINUTES,
    lateness: str = DEFAULT_LATENESS,
    once: bool = True,
) -> StreamingQuery:
    """Resolves each streamed run to the file of its latest matching notification.

    A run matches the records with one of its notification ids that were
    logged in [started_at - minutes, started_at]; the latest wins, then the
    greatest bucket, then key.  Runs and records meet by notification id in
    Spark's state, whichever comes first.  A run is listed as soon as it is
    seen, with nulls while nothing matches, and its file is set right in the
    batch that brings a better record, so the table always equals what the
    rows streamed so far give.  Repeated rows change nothing.

    Rows may arrive up to ``lateness`` behind the newest event time; timers
    drop the state of an id once nothing that needs it can still arrive.  Rows
    that arrive later are dropped, and runs that needed them keep the file
    they have. :func:`late_rows_dropped` counts them; if there are any,
    :func:`tillroll.operators.events.resolve_trigger_objects` over the whole
    tables gives the right files.
    """
    # Watermarks need instants; times without a zone are read in the session's zone.
    started = runs.filter(F.col("run_id").isNotNull()).withColumn("time", F.col("started_at").cast("timestamp"))
    ids = started.withWatermark("time", lateness).select("time", "run_id", F.explode_outer(run_event_ids("event_ids")).alias("event_id"))
    # A run without ids has a state of its own.
    ids = ids.withColumns({"event_id": F.coalesce("event_id", F.concat(F.lit("run "), "run_id")), "bucket_name": F.lit(None).cast("string"), "object_key": F.lit(None).cast("string")})
    logged = audit.withColumn("time", F.col("timestamp").cast("timestamp")).withWatermark("time", lateness)
    records = events.trigger_candidates(logged.withColumn("timestamp", F.col("time"))).filter("event_id IS NOT NULL")
    records = records.select(F.col("timestamp").alias("time"), F.lit(None).cast("string").alias("run_id"), "event_id", "bucket_name", "object_key")
    traced = (
        ids.unionByName(records)
        .withColumn("at", F.unix_micros("time"))
        .groupBy("event_id")
        .transformWithState(TriggerTracer(minutes * 60_000_000), TRACED_SCHEMA, "update", "eventTime")
    )
    current = publish.KeyedTable(spark, out, TRACED_KEYS, TRACED_SCHEMA)
    with state_store(spark, ROCKSDB):
        return start(traced.writeStream.outputMode("update").foreachBatch(current.merge), checkpoint, once)


@contextmanager
def state_store(spark: SparkSession, provider: str) -> Iterator[None]:
    """Queries started inside keep their state with the given provider; others are not affected."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def late_rows_dropped(query: StreamingQuery) -> int:
    """Rows that came behind the watermark and were dropped, over the batches whose progress Spark still holds.

    Spark counts a row once in each stateful step that drops it, and after
    partial aggregation, so the number shows whether rows were lost rather
    than exactly how many.
    """
    return sum(step.numRowsDroppedByWatermark for batch in query.recentProgress for step in batch.stateOperators)


def read_resolved_runs(spark: SparkSession, out: str) -> DataFrame:
    """Runs resolved so far by :func:`stream_resolve_trigger_objects`, one row per run."""
    traced = publish.KeyedTable(spark, out, TRACED_KEYS, TRACED_SCHEMA).read()
    best = F.max(F.when(F.col("at").isNotNull(), F.struct("at", "bucket_name", "object_key"))).alias("best")
    return traced.groupBy("run_id").agg(best).select("run_id", "best.bucket_name", "best.object_key")
