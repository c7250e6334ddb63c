"""The input tables of a data folder, each stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RETAIL_LINES = "retail_lines"
OBJECT_EVENTS = "object_events"
AUDIT_EVENTS = "audit_events"
WORKFLOW_RUNS = "workflow_runs"
WORKFLOW_LOOKUP = "workflow_lookup"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one input table; the scan keeps only the columns and rows the plan uses."""
    return spark.read.parquet(table_path(root, name))


def retail_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RETAIL_LINES)


def object_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, OBJECT_EVENTS)


def audit_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, AUDIT_EVENTS)


def workflow_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORKFLOW_RUNS)


def workflow_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORKFLOW_LOOKUP)
