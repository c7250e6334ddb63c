"""Line filters and the cleaned line set that every RFM measure aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_total

DEFAULT_COUNTRY = "United Kingdom"


def filter_country(df: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Exact, case- and space-sensitive country match; a null country is dropped."""
    return df.filter(F.col("Country") == F.lit(country))


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Drops anonymous lines, which carry no customer number."""
    return df.filter(F.col("CustomerID").isNotNull())


def with_line_total(df: DataFrame, name: str = "TotalPrice") -> DataFrame:
    """Adds the exact line total: the price rounded to four places times the quantity."""
    return df.withColumn(name, line_total("UnitPrice", "Quantity"))


def filter_positive_total(df: DataFrame, name: str = "TotalPrice") -> DataFrame:
    """Keeps lines whose total is above zero; returns and null totals are dropped, not netted."""
    return df.filter(F.col(name) > 0)


def clean_lines(lines: DataFrame, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """The line set the RFM measures aggregate.

    One country (or every country when ``country`` is None), known customers,
    positive line totals, with ``TotalPrice`` added.  Repeated lines are kept:
    they count as often as they occur.
    """
    df = lines if country is None else filter_country(lines, country)
    return filter_positive_total(with_line_total(filter_known_customers(df)))


def drop_reason(country: str = DEFAULT_COUNTRY):
    """The first reason a line is left out of the RFM measures, or 'kept'."""
    price_missing = F.col("UnitPrice").isNull() | F.isnan(F.col("UnitPrice"))
    return (
        F.when(~F.coalesce(F.col("Country") == F.lit(country), F.lit(False)), F.lit("other_country"))
        .when(F.col("CustomerID").isNull(), F.lit("no_customer"))
        .when(price_missing | F.col("Quantity").isNull(), F.lit("no_total"))
        .when(~F.coalesce(line_total() > 0, F.lit(False)), F.lit("not_positive"))
        .otherwise(F.lit("kept"))
    )
