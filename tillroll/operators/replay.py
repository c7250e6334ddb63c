"""Replaying successful workflow runs to rebuild the published RFM history.

Runs are replayed in start order (``started_at``, then ``run_id``); each
adds the file it was traced to, once, to the lines seen so far, and the RFM
published after run *i* is the RFM of the files added by runs 1..*i*.

Rather than recompute every customer after every run, the history is kept
as versions: one row per customer and run that changed that customer, valid
from that run until the customer's next change.  The snapshot published
after any run is the set of versions valid at that run, so every snapshot is
kept exactly while the history grows with the changes, not with runs times
customers.  All steps are keyed windows and joins over customers; no step
orders the runs in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_of_date, parse_invoice_ts
from tillroll.operators import events
from tillroll.operators.cleaning import DEFAULT_COUNTRY, clean_lines
from tillroll.operators.rfm import by_date_text

SUCCEEDED = "SUCCEEDED"
HISTORY_COLUMNS = (
    "CustomerID",
    "run_id",
    "started_at",
    "until_run_id",
    "until_started_at",
    "Monetary",
    "Frequency",
    "Recency",
)


def step(started_at: str = "started_at", run_id: str = "run_id") -> Column:
    """The replay position of a run: its start, ties broken by run id."""
    return F.struct(F.col(started_at).alias("started_at"), F.col(run_id).alias("run_id"))


def replayed_runs(runs: DataFrame, audit: DataFrame, minutes: int = events.LOOKBACK_MINUTES) -> DataFrame:
    """Distinct successful runs with their start and the file each was traced to (null if none)."""
    ok = events.distinct_runs(runs.filter(F.col("status") == F.lit(SUCCEEDED)))
    resolved = events.resolve_trigger_objects(ok, audit, minutes)
    return ok.select("run_id", "started_at").join(resolved, "run_id", "left")


def file_first_steps(replayed: DataFrame) -> DataFrame:
    """Per traced file, the earliest run that adds it; later runs of the same file add nothing."""
    traced = replayed.filter(F.col("bucket_name").isNotNull() & F.col("object_key").isNotNull())
    return traced.groupBy("bucket_name", "object_key").agg(F.min(step()).alias("step"))


def invoice_steps(lines: DataFrame, first_steps: DataFrame, country: str | None) -> DataFrame:
    """Invoice parts per step: the kept lines each run adds, summed per invoice.

    Lines are summed per file, invoice and time text before the join, so the
    join moves about one row per invoice and file instead of every line.
    Lines of files no successful run added are left out by the inner join.
    """
    per_file = by_date_text(clean_lines(lines, country), ["file_bucket", "file_key", "CustomerID", "InvoiceNo"], "TotalPrice")
    cond = (F.col("file_bucket") == F.col("bucket_name")) & (F.col("file_key") == F.col("object_key"))
    added = per_file.join(first_steps, cond, "inner")
    return added.groupBy("CustomerID", "InvoiceNo", "step").agg(
        F.sum("TotalPrice").alias("total"),
        F.min(parse_invoice_ts("InvoiceDate")).alias("first_ts"),
    )


def latest_of_spans(steps: DataFrame, spans: DataFrame) -> DataFrame:
    """The latest day that holds at each step: CustomerID, rank, bounded_day.

    ``spans`` has days that hold from a customer's step number ``rank`` to
    before ``rank_until``.  Rather than matching a span to every step in it,
    both are cut into blocks of 1, 2, 4, ... steps: a span consists of at most
    two blocks of each size, and a step lies in one.  So the work grows with
    the logarithm of a span's length.
    """
    # Blocks of 2^k steps inside the span run from number ``low`` to before ``high``. Larger
    # blocks hold all of them but for an odd one at either end.
    blocks = """flatten(transform(sequence(0, 31), k -> transform(
        array(named_struct('low', shiftright(rank + shiftleft(1L, k) - 1, k), 'high', shiftright(rank_until, k))),
        b -> array(IF(b.low < b.high AND b.low % 2 = 1, named_struct('size', k, 'block', b.low), NULL),
                   IF(b.low < b.high AND b.high % 2 = 1, named_struct('size', k, 'block', b.high - 1), NULL)))))"""
    held = spans.withColumns({"rank": F.col("rank").cast("long"), "rank_until": F.col("rank_until").cast("long")})
    held = held.select("CustomerID", "day", F.explode(F.array_compact(F.flatten(F.expr(blocks)))).alias("b"))
    held = held.groupBy("CustomerID", "b.size", "b.block").agg(F.max("day").alias("day"))
    largest = held.groupBy("CustomerID").agg(F.max("size").alias("largest"))
    inside = steps.join(largest, "CustomerID").select("CustomerID", "rank", F.explode(F.sequence(F.lit(0), "largest")).alias("size"))
    inside = inside.withColumn("block", F.expr("shiftright(CAST(rank AS BIGINT), size)"))
    return inside.join(held, ["CustomerID", "size", "block"]).groupBy("CustomerID", "rank").agg(F.max("day").alias("bounded_day"))


def rfm_history(
    lines: DataFrame,
    replayed: DataFrame,
    country: str | None = DEFAULT_COUNTRY,
    as_of=None,
) -> DataFrame:
    """Versions of each customer's RFM over the replay, one per run that changed the customer.

    Monetary is the running sum of kept line totals, Frequency the running
    count of invoice numbers by the step each invoice first appears, and
    Recency the days from the latest invoice date to ``as_of``.  An invoice's
    date is the earliest of its lines seen so far, so a later file can move
    it back; its value then holds only until that step.  Values that hold
    from their step on enter a running maximum; values that hold only until
    a later step (rare: split invoices whose later part is older) are matched
    to the customer's steps inside their span.
    """
    parts = invoice_steps(lines, file_first_steps(replayed), country)
    per_invoice = Window.partitionBy("CustomerID", "InvoiceNo").orderBy("step")
    tracked = parts.select(
        "CustomerID",
        "InvoiceNo",
        "step",
        "total",
        (F.row_number().over(per_invoice) == 1).alias("first_seen"),
        F.to_date(F.min("first_ts").over(per_invoice.rowsBetween(Window.unboundedPreceding, 0))).alias("day"),
    )
    # Keep the steps where the invoice's date changes; each holds until the next such step.
    changes = tracked.filter(F.col("day").isNotNull()).select(
        "CustomerID",
        "InvoiceNo",
        "step",
        "day",
        F.lag("day").over(per_invoice).alias("prev_day"),
    ).filter(F.col("prev_day").isNull() | (F.col("day") != F.col("prev_day")))
    spans = changes.select(
        "CustomerID",
        "step",
        "day",
        F.lead("step").over(Window.partitionBy("CustomerID", "InvoiceNo").orderBy("step")).alias("until"),
    )

    per_step = tracked.groupBy("CustomerID", "step").agg(
        F.sum("total").alias("d_monetary"),
        F.count(F.when(F.col("first_seen"), F.col("InvoiceNo"))).alias("d_frequency"),
    )
    by_customer = Window.partitionBy("CustomerID").orderBy("step")
    ranked = per_step.withColumn("rank", F.row_number().over(by_customer))
    open_days = spans.filter(F.col("until").isNull()).groupBy("CustomerID", "step").agg(F.max("day").alias("open_day"))
    # A bounded value covers the customer's steps from its own up to, not including, its end;
    # both are steps of the customer, so their ranks give the covered steps exactly.
    rank_of = ranked.select("CustomerID", "step", "rank")
    rank_until = rank_of.withColumnsRenamed({"step": "until", "rank": "rank_until"})
    bounded = spans.filter(F.col("until").isNotNull()).join(rank_of, ["CustomerID", "step"]).join(rank_until, ["CustomerID", "until"])
    bounded_days = latest_of_spans(rank_of, bounded.select("CustomerID", "day", "rank", "rank_until"))

    running = by_customer.rowsBetween(Window.unboundedPreceding, 0)
    versions = (
        ranked.join(open_days, ["CustomerID", "step"], "left")
        .join(bounded_days, ["CustomerID", "rank"], "left")
        .select(
            "CustomerID",
            "step",
            F.sum("d_monetary").over(running).alias("Monetary"),
            F.sum("d_frequency").over(running).alias("Frequency"),
            F.greatest(F.max("open_day").over(running), F.col("bounded_day")).alias("latest"),
            F.lead("step").over(by_customer).alias("until"),
        )
    )
    return versions.select(
        "CustomerID",
        F.col("step.run_id").alias("run_id"),
        F.col("step.started_at").alias("started_at"),
        F.col("until.run_id").alias("until_run_id"),
        F.col("until.started_at").alias("until_started_at"),
        F.col("Monetary").cast("decimal(38,4)").alias("Monetary"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        F.datediff(as_of_date(as_of), F.col("latest")).alias("Recency"),
    )


def snapshot_at(history: DataFrame, replayed: DataFrame, run_id: str) -> DataFrame:
    """The RFM published after the given run: each customer's version valid at that run."""
    row = replayed.filter(F.col("run_id") == F.lit(run_id)).select("started_at").first()
    if row is None:
        raise ValueError(f"run {run_id!r} was not replayed")
    at = F.struct(F.lit(row["started_at"]).alias("started_at"), F.lit(run_id).alias("run_id"))
    valid = (step() <= at) & (
        F.col("until_run_id").isNull() | (step("until_started_at", "until_run_id") > at)
    )
    return history.filter(valid).select("CustomerID", "Monetary", "Frequency", "Recency")


def final_state(history: DataFrame) -> DataFrame:
    """The RFM after the last replayed run: each customer's open version."""
    return history.filter(F.col("until_run_id").isNull()).select("CustomerID", "Monetary", "Frequency", "Recency")
