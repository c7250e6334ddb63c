"""Replaying successful runs: the final state against reference SQL, and every
snapshot against a recompute over the files added up to that run."""

import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tillroll.operators import events, replay, rfm
from tillroll.sources import tables


def all_snapshots_recomputed(spark, root, replayed):
    """Brute force: for every run, RFM over the lines of the files added by it and the runs before it."""
    at = replayed.select("run_id", replay.step().alias("at"))
    added = replayed.filter(F.col("object_key").isNotNull()).select(
        replay.step().alias("added_at"), "bucket_name", "object_key"
    )
    seen = at.join(added, F.col("added_at") <= F.col("at")).select("run_id", "bucket_name", "object_key").distinct()
    cond = (F.col("file_bucket") == F.col("bucket_name")) & (F.col("file_key") == F.col("object_key"))
    lines = tables.retail_lines(spark, root).join(seen, cond)
    return rfm.customer_rfm(lines, "United Kingdom", "2024-07-01", extra_keys=("run_id",)).select(
        "run_id", "CustomerID", "Monetary", "Frequency", "Recency"
    )


def all_snapshots_from_history(history, replayed):
    """Each run's published snapshot: the versions valid at that run."""
    at = replayed.select(F.col("run_id").alias("at_run"), replay.step().alias("at"))
    valid = (replay.step() <= F.col("at")) & (
        F.col("until_run_id").isNull() | (replay.step("until_started_at", "until_run_id") > F.col("at"))
    )
    return history.join(at, valid).select(F.col("at_run").alias("run_id"), "CustomerID", "Monetary", "Frequency", "Recency")


def test_many_split_invoices_whose_later_part_is_older(spark):
    # Made-up invoices of one customer: the later file of each holds an older line.
    pick, first = random.Random(3), datetime(2024, 1, 1)
    lines, days = [], {}
    for i in range(300):
        for file in sorted(pick.sample(range(400), 2)):
            day = date(2023, 12, 31) - timedelta(days=pick.randint(0, 700) + (0 if (i, "a") not in days else 700))
            days[i, "a" if (i, "a") not in days else "b"] = (file, day)
            lines.append((str(i), 1, f"{day.month}/{day.day}/{day.year} 9:05", 2.0, 7, "United Kingdom", "b", str(file)))
    columns = "InvoiceNo string, Quantity long, InvoiceDate string, UnitPrice double, CustomerID long, Country string, file_bucket string, file_key string"
    runs = spark.createDataFrame([(f"r{i:03}", first + timedelta(hours=i), "b", str(i)) for i in range(400)], "run_id string, started_at timestamp_ntz, bucket_name string, object_key string")
    history = replay.rfm_history(spark.createDataFrame(lines, columns), runs, as_of="2024-07-01").collect()
    assert len(history) == len({f for f, _ in days.values()})
    for version in history:
        seen = {}
        for (i, _), (file, day) in days.items():
            if file <= int(version.run_id[1:]):
                seen[i] = min(day, seen.get(i, day))
        assert version.Recency == (date(2024, 7, 1) - max(seen.values())).days
        assert version.Frequency == len(seen)


def test_days_that_hold_for_a_while(spark):
    pick = random.Random(4)
    spans = [(c, date(2024, 1, 1) + timedelta(days=pick.randint(0, 900)), a, a + pick.randint(1, 90)) for c in (1, 2) for a in pick.sample(range(1, 60), 20)]
    steps = [(c, r) for c in (1, 2, 3) for r in range(1, 150)]
    got = replay.latest_of_spans(spark.createDataFrame(steps, "CustomerID long, rank int"), spark.createDataFrame(spans, "CustomerID long, day date, rank int, rank_until int"))
    held = {(c, r): max((d for k, d, a, b in spans if k == c and a <= r < b), default=None) for c, r in steps}
    assert {(x.CustomerID, x.rank): x.bounded_day for x in got.collect()} == {k: d for k, d in held.items() if d}
