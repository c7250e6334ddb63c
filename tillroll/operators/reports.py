"""Data-quality and sizing reports over the landed invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_date, parse_invoice_ts
from tillroll.operators.cleaning import DEFAULT_COUNTRY, drop_reason
from tillroll.operators.rfm import customer_fm

CONTENT_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]


def line_quality_report(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per file and drop reason, the number of lines; kept lines also count unreadable dates."""
    reason = drop_reason(country)
    tagged = lines.select("file_key", reason.alias("reason"), "InvoiceDate")
    bad = ((F.col("reason") == "kept") & parse_invoice_ts("InvoiceDate").isNull()).cast("long")
    return tagged.groupBy("file_key", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(bad).alias("bad_date")
    )


def maybe_repeated(rows: DataFrame, columns: Sequence[str], words: int = 1 << 20) -> DataFrame:
    """The rows whose values in ``columns`` occur more than once, and a few others.

    Only hashes of the values are counted across the cluster.  Those that
    repeat set a bit each in a filter of ``words`` numbers of 64 bits, which
    is small enough to send to every task whatever the table's size, and rows
    whose bit isn't set are dropped where they are read.  The more values
    repeat, the more other rows pass; repeated ones always do.
    """
    value = F.xxhash64(*columns)
    word, bit = F.pmod(F.col("_hash"), F.lit(words)), F.expr("shiftleft(1L, CAST(shiftrightunsigned(_hash, 58) AS INT))")
    repeated = rows.select(value.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marks = F.broadcast(repeated.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    marked = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return rows.withColumn("_hash", value).join(marks, marked, "left_semi").drop("_hash")


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Line contents that occur more than once, with their copies and the files holding them.

    Most lines are unique and never leave the task that reads them.  The rest
    is counted in two steps (per content and file, then per content), so the
    distinct file count needs no separate distinct aggregation and one line's
    many copies are counted where they are read.
    """
    per_file = maybe_repeated(lines.select(*CONTENT_COLUMNS, "file_key"), CONTENT_COLUMNS)
    per_file = per_file.groupBy(*CONTENT_COLUMNS, "file_key").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy(*CONTENT_COLUMNS)
        .agg(F.sum("n").alias("copies"), F.count("file_key").alias("files"))
        .filter(F.col("copies") >= 2)
    )


def customer_country_variants(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Customers whose lines carry more than one spelling of country (null counts as one)."""
    per_value = (
        lines.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID", "Country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    kept = F.when(F.col("Country") == F.lit(country), F.col("n")).otherwise(F.lit(0))
    return (
        per_value.groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("lines"), F.sum(kept).alias("kept"))
        .filter(F.col("variants") >= 2)
        .select("CustomerID", "variants", "lines", (F.col("kept") / F.col("lines")).cast("double").alias("kept_share"))
    )


def split_invoices(lines: DataFrame) -> DataFrame:
    """Invoices whose lines landed in more than one file."""
    per_file = (
        lines.filter(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo", "CustomerID", "file_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_file.groupBy("InvoiceNo", "CustomerID")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("lines"))
        .filter(F.col("files") >= 2)
    )


def invoice_date_parse(lines: DataFrame) -> DataFrame:
    """Every distinct invoice time text with the timestamp and date it stands for."""
    texts = lines.filter(F.col("InvoiceDate").isNotNull()).select("InvoiceDate").distinct()
    return texts.select(
        "InvoiceDate",
        parse_invoice_ts("InvoiceDate").alias("invoice_ts"),
        parse_invoice_date("InvoiceDate").alias("invoice_date"),
    )


def approx_distinct_customers_by_country(lines: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct customers per country: a HyperLogLog estimate, made exact for small counts.

    One pass estimates every country with HyperLogLog; countries whose
    estimate is below ``exact_below`` are then counted exactly from their
    distinct (country, customer) pairs, which are few by construction.
    """
    known = lines.filter(F.col("CustomerID").isNotNull()).select("Country", "CustomerID")
    estimate = known.groupBy("Country").agg(F.approx_count_distinct("CustomerID", rsd).alias("estimate"))
    small = estimate.filter(F.col("estimate") < exact_below).select("Country")
    exact = (
        known.join(small, known["Country"].eqNullSafe(small["Country"]), "left_semi")
        .distinct()
        .groupBy("Country")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    joined = estimate.join(exact, estimate["Country"].eqNullSafe(exact["Country"]), "left")
    return joined.select(
        estimate["Country"], F.coalesce(F.col("exact"), F.col("estimate")).cast("bigint").alias("customers")
    )


QUANTILE_PROBS = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def approx_monetary_quantiles(
    lines: DataFrame, country: str = DEFAULT_COUNTRY, probs=QUANTILE_PROBS, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of customer Monetary value (rank error about 1/accuracy of n)."""
    monetary = customer_fm(lines, country).select(F.col("Monetary").cast("double").alias("m"))
    values = monetary.agg(F.percentile_approx("m", list(probs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("q")).select(
        F.col("q.p").alias("p"), F.col("q.value").cast("double").alias("value")
    )
