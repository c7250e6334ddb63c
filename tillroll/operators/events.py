"""Tracing workflow runs back to the landed file that started them.

A run records the ids of the storage notifications that started it.  The
audit log holds each notification as JSON inside JSON.  Matching the two is an
equi-join on the notification id with the lookback window as an extra join
condition, so every run is resolved at once instead of one lookup per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import lookback_start, parse_invoice_ts
from tillroll.functions.events import extract_event_payload, extract_object_location, run_event_ids

NOTIFY_EVENT = "NotifyEvent"
LOOKBACK_MINUTES = 5
# A run that takes longer than the alert is delayed; one without an end is taken to end at the timeout.
ALERT_MINUTES = 3
TIMEOUT_MINUTES = 180

# The event rule that passes storage notifications on to the workflow.
RULE_SOURCES = ["aws.s3"]
RULE_DETAIL_TYPES = ["Object Created"]
LANDING_PREFIX = "csv/"


def filter_event_name(audit: DataFrame, name: str = NOTIFY_EVENT) -> DataFrame:
    """Keeps one kind of audit record; the name is compared exactly."""
    return audit.filter(F.col("EventName") == F.lit(name))


def filter_recent_events(df: DataFrame, now, minutes: int = LOOKBACK_MINUTES, ts: str = "timestamp") -> DataFrame:
    """Keeps records logged in [now - minutes, now], both ends included."""
    now_col = now if isinstance(now, Column) else F.lit(now)
    return df.filter(F.col(ts).between(lookback_start(now_col, minutes), now_col))


def records_in_reach(audit: DataFrame, runs: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Audit records logged from ``minutes`` before the first of the runs started until the last did.

    No other record can match any of them. Over few runs this spares the scan most of the log.
    """
    first, last = (runs.select(f("started_at")).scalar() for f in (F.min, F.max))
    return audit.filter(F.col("timestamp").between(lookback_start(first, minutes), last))


def recent_notify_events(audit: DataFrame, now=None, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Notification records of the trailing window ending at ``now``.

    Without ``now`` the window ends at the latest notification record, the
    moment a run would look back from; that single value is computed first,
    so the window becomes a plain range filter on the scan.
    """
    notify = filter_event_name(audit)
    if now is None:
        now = notify.agg(F.max("timestamp")).first()[0]
        if now is None:
            return notify.select("EventId", "timestamp", "CloudTrailEvent").limit(0)
    return filter_recent_events(notify, F.lit(now), minutes).select("EventId", "timestamp", "CloudTrailEvent")


def event_payloads(audit: DataFrame) -> DataFrame:
    """The notification id carried by every audit record, whatever its kind."""
    return audit.select("EventId", "EventName", extract_event_payload("CloudTrailEvent")["eventId"].alias("event_id"))


def object_locations(audit: DataFrame) -> DataFrame:
    """Bucket and key from the inner notification document of every audit record."""
    body = extract_event_payload("CloudTrailEvent")["eventBody"]
    return audit.select("EventId", extract_object_location(body).alias("loc")).select(
        "EventId", "loc.bucket_name", "loc.object_key"
    )


def parse_notify_events(audit: DataFrame) -> DataFrame:
    """Unpacks every notification record into its id, bucket and object key."""
    payload = extract_event_payload("CloudTrailEvent")
    return (
        filter_event_name(audit)
        .select("EventId", "timestamp", payload.alias("p"))
        .select(
            "EventId",
            "timestamp",
            F.col("p.eventId").alias("event_id"),
            extract_object_location(F.col("p.eventBody")).alias("loc"),
        )
        .select("EventId", "timestamp", "event_id", "loc.bucket_name", "loc.object_key")
    )


def trigger_candidates(audit: DataFrame) -> DataFrame:
    """Notification records that fully parse: id, bucket and key all present."""
    return parse_notify_events(audit).filter(
        F.col("event_id").isNotNull() & F.col("bucket_name").isNotNull() & F.col("object_key").isNotNull()
    )


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run; repeated listing pages give identical copies."""
    return runs.dropDuplicates(["run_id"])


def run_ids_exploded(runs: DataFrame, keep: Sequence[str] = ("started_at",)) -> DataFrame:
    """One row per (run, notification id); runs without ids give no row."""
    return distinct_runs(runs).select(
        "run_id", *keep, F.explode(run_event_ids("event_ids")).alias("event_id")
    ).dropDuplicates(["run_id", "event_id"])


def run_event_id_rows(runs: DataFrame) -> DataFrame:
    """One row per distinct (run, id); a run with no id gives one row with a null id."""
    return (
        distinct_runs(runs)
        .select("run_id", F.explode_outer(run_event_ids("event_ids")).alias("event_id"))
        .dropDuplicates(["run_id", "event_id"])
    )


def match_run_events(runs: DataFrame, events: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Pairs runs with the parsed notification records carrying one of their ids
    in [started_at - minutes, started_at].  ``events`` comes from
    :func:`parse_notify_events` or :func:`trigger_candidates`."""
    ids = run_ids_exploded(runs).alias("r")
    ev = events.filter(F.col("event_id").isNotNull()).alias("e")
    cond = (F.col("r.event_id") == F.col("e.event_id")) & F.col("e.timestamp").between(
        lookback_start(F.col("r.started_at"), minutes), F.col("r.started_at")
    )
    return ids.join(ev, cond, "inner").select(
        "r.run_id", "e.EventId", "e.event_id", "e.timestamp", "e.bucket_name", "e.object_key"
    )


def last_matching_event(matches: DataFrame) -> DataFrame:
    """Per run, the match with the latest time, then the greatest bucket, then key."""
    best = F.max(F.struct("timestamp", "bucket_name", "object_key")).alias("best")
    return matches.groupBy("run_id").agg(best).select("run_id", "best.bucket_name", "best.object_key")


def resolve_trigger_objects(runs: DataFrame, audit: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Bucket and key of the notification that started each run; nulls when unresolved."""
    best = last_matching_event(match_run_events(runs, trigger_candidates(audit), minutes))
    return distinct_runs(runs).select("run_id").join(best, "run_id", "left")


def unmatched_runs(runs: DataFrame, audit: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Runs whose starting file cannot be traced, with the reason.

    'no_ids': the run records no notification id; 'no_event': none of its ids
    has a parsable notification record anywhere in the log; otherwise the
    records exist but fall outside the lookback window.
    """
    ids, logged = run_ids_exploded(runs).alias("r"), trigger_candidates(audit).alias("e")
    in_window = F.col("e.timestamp").between(lookback_start(F.col("r.started_at"), minutes), F.col("r.started_at"))
    latest = F.max(F.when(in_window, F.struct("e.timestamp", "e.bucket_name", "e.object_key")))
    found = (
        ids.join(logged, F.col("r.event_id") == F.col("e.event_id"))
        .groupBy("r.run_id")
        .agg(latest["object_key"].alias("object_key"), F.lit(True).alias("has_event"))
    )
    reason = F.when(F.size(run_event_ids("event_ids")) == 0, "no_ids").when(F.col("has_event").isNull(), "no_event")
    return (
        distinct_runs(runs)
        .join(found, "run_id", "left")
        .filter(F.col("object_key").isNull())
        .select("run_id", "name", "started_at", "status", reason.otherwise("out_of_window").alias("reason"))
    )


def run_trigger_latency(runs: DataFrame, audit: DataFrame) -> DataFrame:
    """Seconds from each notification's first record to the start of the run that names it."""
    first_logged = (
        parse_notify_events(audit)
        .filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min("timestamp").alias("notified"))
    )
    pairs = run_ids_exploded(runs).join(first_logged, "event_id")
    micros = F.timestamp_diff("MICROSECOND", F.col("notified"), F.col("started_at"))
    return pairs.select(
        "run_id",
        "event_id",
        "notified",
        "started_at",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def lookup_workflow_ids(lookup: DataFrame, name: str = "rfm_workflow") -> DataFrame:
    """The notification ids recorded for one workflow name, repeats kept."""
    return lookup.filter(F.col("name") == F.lit(name)).select("id", "written_at")


def first_workflow_id(lookup: DataFrame) -> DataFrame:
    """Per workflow name, the id of its earliest written entry (ties: smallest id)."""
    first = F.min(F.struct("written_at", "id")).alias("first")
    return (
        lookup.filter(F.col("id").isNotNull())
        .groupBy("name")
        .agg(first)
        .select("name", "first.id", "first.written_at")
    )


def filter_object_events(
    events: DataFrame,
    sources: Sequence[str] = RULE_SOURCES,
    detail_types: Sequence[str] = RULE_DETAIL_TYPES,
    buckets: Sequence[str] = (),
) -> DataFrame:
    """Storage notifications that pass the event rule, repeats kept.

    Source, kind and bucket must each be in their list, compared exactly; a
    null in any of them drops the row.
    """
    return events.filter(
        F.col("source").isin(list(sources))
        & F.col("detail_type").isin(list(detail_types))
        & F.col("detail.bucket.name").isin(list(buckets))
    ).select("id", "time", F.col("detail.bucket.name").alias("bucket_name"), F.col("detail.object.key").alias("object_key"))


def landed_files(
    events: DataFrame,
    buckets: Sequence[str],
    sources: Sequence[str] = RULE_SOURCES,
    detail_types: Sequence[str] = RULE_DETAIL_TYPES,
    prefix: str = LANDING_PREFIX,
) -> DataFrame:
    """One row per landed file passing the rule: first notification time and distinct deliveries."""
    passed = filter_object_events(events, sources, detail_types, buckets).filter(
        F.col("object_key").startswith(prefix)
    )
    per_id = passed.groupBy("bucket_name", "object_key", "id").agg(F.min("time").alias("t"))
    return per_id.groupBy("bucket_name", "object_key").agg(
        F.min("t").alias("first_seen"), F.count(F.lit(1)).alias("deliveries")
    )


def select_triggered_rows(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Keeps the lines of the given (bucket_name, object_key) files, each line once."""
    wanted = objects.filter(F.col("object_key").isNotNull() & F.col("bucket_name").isNotNull()).select(
        "bucket_name", "object_key"
    ).distinct()
    cond = (F.col("file_bucket") == F.col("bucket_name")) & (F.col("file_key") == F.col("object_key"))
    return lines.join(wanted, cond, "left_semi")


def files_to_reprocess(
    object_events: DataFrame,
    runs: DataFrame,
    audit: DataFrame,
    buckets: Sequence[str],
    minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Landed files that no successful run was traced to, with the count of runs traced to them."""
    files = landed_files(object_events, buckets).select("bucket_name", "object_key", "first_seen")
    resolved = resolve_trigger_objects(runs, audit, minutes).filter(F.col("object_key").isNotNull())
    status = distinct_runs(runs).select("run_id", "status")
    traced = resolved.join(status, "run_id").groupBy("bucket_name", "object_key").agg(
        F.count_distinct("run_id").alias("runs"),
        F.max((F.col("status") == F.lit("SUCCEEDED")).cast("int")).alias("served"),
    )
    return (
        files.join(traced, ["bucket_name", "object_key"], "left")
        .filter(F.coalesce(F.col("served"), F.lit(0)) == 0)
        .select("bucket_name", "object_key", "first_seen", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"))
    )


def late_files(lines: DataFrame, object_events: DataFrame, days: int = 3) -> DataFrame:
    """Files whose newest invoice time is more than ``days`` before the file's arrival."""
    arrivals = (
        object_events.filter(F.col("detail_type") == F.lit("Object Created"))
        .select(F.col("detail.bucket.name").alias("file_bucket"), F.col("detail.object.key").alias("file_key"), "time")
        .groupBy("file_bucket", "file_key")
        .agg(F.min("time").alias("arrival"))
    )
    per_file = lines.groupBy("file_bucket", "file_key").agg(
        F.max(parse_invoice_ts("InvoiceDate")).alias("newest"), F.count(F.lit(1)).alias("lines")
    )
    late = F.col("arrival") > F.col("newest").cast("timestamp_ntz") + F.make_dt_interval(days=F.lit(days))
    return per_file.join(arrivals, ["file_bucket", "file_key"]).filter(late)


def late_file_report(lines: DataFrame, object_events: DataFrame, days: int = 3) -> DataFrame:
    """Late files with their arrival, newest invoice time and number of lines."""
    return late_files(lines, object_events, days).select("file_key", "arrival", "newest", "lines")


def reconcile_landed_files(
    lines: DataFrame, object_events: DataFrame, audit: DataFrame, bucket: str, prefix: str = LANDING_PREFIX
) -> DataFrame:
    """Files that are missing from the landed lines, the storage notifications or the audit log, but not from all.

    Each source shrinks to one row per file first; then one grouping shows
    where a file is missing: ``lines`` is 0 or a time is null.
    """
    file, none = ["bucket_name", "object_key"], F.lit(None).cast("timestamp_ntz")
    landed = lines.groupBy(F.col("file_bucket").alias("bucket_name"), F.col("file_key").alias("object_key")).agg(F.count(F.lit(1)).alias("lines"))
    logged = parse_notify_events(audit).groupBy(*file).agg(F.min("timestamp").alias("first_logged"))
    notified = landed_files(object_events, [bucket], prefix=prefix)
    sources = [
        landed.select(*file, "lines", none.alias("first_seen"), none.alias("first_logged")),
        notified.select(*file, F.lit(0).cast("long").alias("lines"), "first_seen", none.alias("first_logged")),
        logged.select(*file, F.lit(0).cast("long").alias("lines"), none.alias("first_seen"), "first_logged"),
    ]
    files = sources[0].unionByName(sources[1]).unionByName(sources[2])
    files = files.filter((F.col("bucket_name") == bucket) & F.col("object_key").startswith(prefix))
    found = files.groupBy(*file).agg(F.sum("lines").alias("lines"), F.min("first_seen").alias("first_seen"), F.min("first_logged").alias("first_logged"))
    return found.filter("lines = 0 OR first_seen IS NULL OR first_logged IS NULL")


def workflow_run_health(runs: DataFrame, alert: int = ALERT_MINUTES, timeout: int = TIMEOUT_MINUTES) -> DataFrame:
    """Per workflow and day, how many runs started, succeeded, were delayed, or overlapped an earlier run.

    A run overlaps if any earlier one ends after its start.  The latest end
    of the earlier days comes from one row per day, so that no task sorts
    more than one day's runs of a workflow.
    """
    end = F.coalesce(F.col("completed_at"), F.col("started_at") + F.make_dt_interval(mins=F.lit(timeout)))
    each = distinct_runs(runs).select("name", "run_id", "started_at", "status", end.alias("end"), F.to_date("started_at").alias("day"))
    days = each.groupBy("name", "day").agg(F.max("end").alias("last_end"))
    earlier_days = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("name", "day", F.max("last_end").over(earlier_days).alias("before"))
    same_day = Window.partitionBy("name", "day").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    open_until = F.greatest("before", F.max("end").over(same_day))
    each = each.join(days, ["name", "day"]).withColumn("overlaps", open_until > F.col("started_at"))
    late = F.col("end") > F.col("started_at") + F.make_dt_interval(mins=F.lit(alert))
    return each.groupBy("name", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(late).alias("delayed"),
        F.count_if("overlaps").alias("overlapping"),
    )
