"""Recency, Frequency and Monetary measures.

Lines roll up in two grouping steps.  The first groups lines into invoices,
an invoice being an (InvoiceNo, CustomerID) pair; the second groups invoices
into customers.  Both steps aggregate partially on the map side, so the first
shuffle carries at most one row per invoice and task, and the second at most
one row per customer and task: a customer holding a large share of all lines
never concentrates raw lines in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_of_date, parse_invoice_ts
from tillroll.operators.cleaning import DEFAULT_COUNTRY, clean_lines

INVOICE_KEYS = ("InvoiceNo", "CustomerID")

# The first and last day of the published monthly snapshots.
FIRST_SNAPSHOT = "2022-02-01"
LAST_SNAPSHOT = "2024-07-01"


def invoice_first_date() -> Column:
    """The earliest parsed line time of an invoice; unreadable times are ignored."""
    return F.min(parse_invoice_ts("InvoiceDate"))


def invoice_totals(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sums kept lines to ``TotalBill`` per invoice, with the invoice's first time.

    ``lines`` must carry ``TotalPrice`` (see :func:`clean_lines`).  A null
    InvoiceNo forms an invoice of its own, and lines of one invoice spread over
    several files form one row.
    """
    keys = [*extra_keys, *INVOICE_KEYS]
    return by_date_text(lines, keys, "TotalPrice").groupBy(*keys).agg(
        invoice_first_date().alias("InvoiceDate"),
        F.sum("TotalPrice").alias("TotalBill"),
    )


def by_date_text(lines: DataFrame, keys: Sequence[str], total: str) -> DataFrame:
    """Sums ``total`` per key and InvoiceDate text, so each text is parsed once per invoice.

    The lines of an invoice nearly always share one time text; parsing after
    this partial sum turns one parse per line into one per invoice and text,
    and the sum of the partial sums is the sum of the lines.
    """
    return lines.groupBy(*keys, "InvoiceDate").agg(F.sum(total).alias(total))


def dedupe_invoices(df: DataFrame, keys: Sequence[str] = INVOICE_KEYS) -> DataFrame:
    """Keeps one row per key; nulls compare equal."""
    return df.dropDuplicates(list(keys))


def monetary() -> Column:
    """Sum of a customer's invoice totals."""
    return F.sum("TotalBill").alias("Monetary")


def frequency() -> Column:
    """Number of a customer's invoices with an invoice number.

    Each invoice row is unique per (InvoiceNo, CustomerID), so counting
    non-null numbers equals a distinct count over the lines.
    """
    return F.count("InvoiceNo").alias("Frequency")


def recency(as_of=None) -> Column:
    """Whole days from the customer's latest invoice date to the reference day."""
    return F.datediff(as_of_date(as_of), F.max(F.to_date("InvoiceDate"))).alias("Recency")


def customer_monetary(invoices: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    return invoices.groupBy(*extra_keys, "CustomerID").agg(monetary())


def customer_frequency(invoices: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    return invoices.groupBy(*extra_keys, "CustomerID").agg(frequency())


def customer_recency(invoices: DataFrame, as_of=None, extra_keys: Sequence[str] = ()) -> DataFrame:
    return invoices.groupBy(*extra_keys, "CustomerID").agg(recency(as_of))


def customer_fm(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monetary and Frequency per customer of one country."""
    invoices = invoice_totals(clean_lines(lines, country))
    return invoices.groupBy("CustomerID").agg(monetary(), frequency())


def customer_rfm(
    lines: DataFrame,
    country: str | None = DEFAULT_COUNTRY,
    as_of=None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Recency, Frequency and Monetary per customer.

    ``country=None`` keeps every country; pass ``extra_keys=("Country",)`` to
    keep the countries apart.  ``extra_keys`` also scopes the measures, for
    example to one landed file with ``("file_bucket", "file_key")``.
    """
    invoices = invoice_totals(clean_lines(lines, country), extra_keys)
    return invoices.groupBy(*extra_keys, "CustomerID").agg(monetary(), frequency(), recency(as_of))


def customer_purchase_span(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """First and last purchase day, the days between them and the invoice count."""
    invoices = invoice_totals(clean_lines(lines, country)).withColumn("day", F.to_date("InvoiceDate"))
    spans = invoices.groupBy("CustomerID").agg(
        F.min("day").alias("first_purchase"),
        F.max("day").alias("last_purchase"),
        F.count("InvoiceNo").alias("invoices"),
    )
    return spans.filter(F.col("first_purchase").isNotNull()).select(
        "CustomerID",
        "first_purchase",
        "last_purchase",
        F.datediff("last_purchase", "first_purchase").alias("span_days"),
        "invoices",
    )


def daily_revenue(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Revenue, invoices and buying customers per invoice day."""
    invoices = invoice_totals(clean_lines(lines, country))
    dated = invoices.filter(F.col("InvoiceNo").isNotNull() & F.col("InvoiceDate").isNotNull())
    return dated.groupBy(F.to_date("InvoiceDate").alias("invoice_date")).agg(
        F.sum("TotalBill").alias("revenue"),
        F.count(F.lit(1)).alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def rfm_monthly_snapshots(
    lines: DataFrame,
    country: str = DEFAULT_COUNTRY,
    first: str = FIRST_SNAPSHOT,
    last: str = LAST_SNAPSHOT,
) -> DataFrame:
    """RFM per customer as of the first day of each month from ``first`` to ``last``.

    Snapshot ``s`` uses the invoices dated before ``s``.  Invoices are first
    summed per customer and month, so the running totals are a window over at
    most one row per customer and month; each running state is then copied to
    the snapshots it stays valid for.
    """
    first_c, last_c = F.lit(first).cast("date"), F.lit(last).cast("date")
    invoices = invoice_totals(clean_lines(lines, country)).withColumn("day", F.to_date("InvoiceDate"))
    # The first snapshot that sees an invoice: the month after it, or the first snapshot.
    invoices = invoices.filter(F.col("day").isNotNull()).withColumn(
        "snap", F.greatest(F.add_months(F.trunc("day", "month"), 1), first_c)
    )
    monthly = (
        invoices.filter(F.col("snap") <= last_c)
        .groupBy("CustomerID", "snap")
        .agg(
            F.sum("TotalBill").alias("m"),
            F.count("InvoiceNo").alias("f"),
            F.max("day").alias("latest"),
        )
    )
    w = Window.partitionBy("CustomerID").orderBy("snap")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = monthly.select(
        "CustomerID",
        "snap",
        F.sum("m").over(running).alias("Monetary"),
        F.sum("f").over(running).alias("Frequency"),
        F.max("latest").over(running).alias("latest"),
        F.lead("snap").over(w).alias("next_snap"),
    )
    until = F.coalesce(F.add_months(F.col("next_snap"), -1), last_c)
    snaps = states.withColumn("as_of", F.explode(F.sequence("snap", until, F.expr("INTERVAL 1 MONTH"))))
    return snaps.select(
        "as_of",
        "CustomerID",
        F.col("Monetary").cast("decimal(38,4)").alias("Monetary"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        F.datediff("as_of", "latest").alias("Recency"),
    )


def merge_invoice_partials(partials: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Combines invoice rows computed over separate parts of the lines into one row per invoice.

    ``partials`` has the columns of :func:`invoice_totals`; an invoice whose
    lines were summed in several parts gets the sum of its parts and the
    earliest of their times, which equals summing its lines at once.
    """
    return partials.groupBy(*extra_keys, *INVOICE_KEYS).agg(
        F.min("InvoiceDate").alias("InvoiceDate"),
        F.sum("TotalBill").alias("TotalBill"),
    )


def customer_rfm_from_invoices(invoices: DataFrame, as_of=None, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Recency, Frequency and Monetary per customer from one row per invoice."""
    return invoices.groupBy(*extra_keys, "CustomerID").agg(monetary(), frequency(), recency(as_of))


def late_file_rfm_impact(
    lines: DataFrame,
    late: DataFrame,
    country: str = DEFAULT_COUNTRY,
    first: str = FIRST_SNAPSHOT,
    last: str = LAST_SNAPSHOT,
) -> DataFrame:
    """What each late file changes in the monthly snapshots published before it arrived.

    ``late`` names files by file_bucket and file_key with their ``arrival``.
    Every kept line adds money, so a file changes a customer's snapshots from
    the first one that sees an invoice it has lines of, and all later ones.
    That makes it enough to compare each invoice with itself less the file's
    lines; no snapshot is computed twice.
    """
    file, first_c, last_c = ["file_bucket", "file_key"], F.lit(first).cast("date"), F.lit(last).cast("date")

    def snapshot(ts):
        return F.when(ts.isNotNull(), F.greatest(F.add_months(F.trunc(ts, "month"), 1), first_c))

    parts = invoice_totals(clean_lines(lines, country), file)
    invoice = Window.partitionBy(*INVOICE_KEYS)
    by_time = invoice.orderBy(F.col("InvoiceDate").asc_nulls_last(), *file)
    earliest = F.min("InvoiceDate").over(invoice)
    others = F.when(F.row_number().over(by_time) == 1, F.lead("InvoiceDate").over(by_time)).otherwise(earliest)
    total = F.sum("TotalBill").over(invoice)
    touched = parts.select(
        *file,
        "CustomerID",
        snapshot(earliest).alias("seen"),
        total.alias("total"),
        snapshot(others).alias("seen_without"),
        (total - F.col("TotalBill")).alias("total_without"),
    )
    published = late.select(*file, F.least(F.to_date(F.trunc("arrival", "month")), last_c).alias("latest"))
    changed = touched.join(published, file).filter(F.col("seen") <= F.col("latest"))
    without = F.when(F.col("seen_without") <= F.col("latest"), F.col("total_without")).otherwise(0)
    customers = changed.groupBy(*file, "CustomerID", "latest").agg(
        F.min("seen").alias("seen"), F.sum(F.col("total") - without).alias("money")
    )
    impact = customers.groupBy(*file, "latest").agg(
        F.min("seen").alias("seen"), F.count("*").alias("customers"), F.sum("money").alias("money")
    )
    return published.join(impact.drop("latest"), file, "left").select(
        *file,
        F.coalesce(F.months_between("latest", "seen").cast("bigint") + 1, F.lit(0)).alias("snapshots"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("money", F.lit(0)).cast("decimal(38,4)").alias("monetary_change"),
    )
