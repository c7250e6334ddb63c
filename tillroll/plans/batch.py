"""Batch queries over the input tables of a data folder.

Every function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.  Parameters default to the published
reporting settings: the home country, the landing bucket and the reporting day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, events, learning, ranking, reports, rfm, shopping
from tillroll.session import stored
from tillroll.sources import tables

COUNTRY = cleaning.DEFAULT_COUNTRY
# The day the published RFM reports are computed for.
REPORT_DAY = "2024-07-01"
# The landing bucket whose new objects start the workflow.
LANDING_BUCKET = "raw-retail-landing-k7q2"
WORKFLOW_NAME = "rfm_workflow"


def customer_rfm(spark: SparkSession, root: str, country: str = COUNTRY, as_of: str = REPORT_DAY) -> DataFrame:
    return rfm.customer_rfm(tables.retail_lines(spark, root), country, as_of)


def customer_fm(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return rfm.customer_fm(tables.retail_lines(spark, root), country)


def invoice_totals(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    lines = cleaning.clean_lines(tables.retail_lines(spark, root), country)
    return rfm.invoice_totals(lines).select("InvoiceNo", "CustomerID", "InvoiceDate", "TotalBill")


def _invoices(spark: SparkSession, root: str, country: str) -> DataFrame:
    return rfm.invoice_totals(cleaning.clean_lines(tables.retail_lines(spark, root), country))


def customer_monetary(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return rfm.customer_monetary(_invoices(spark, root, country))


def customer_frequency(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return rfm.customer_frequency(_invoices(spark, root, country))


def customer_recency(spark: SparkSession, root: str, country: str = COUNTRY, as_of: str = REPORT_DAY) -> DataFrame:
    return rfm.customer_recency(_invoices(spark, root, country), as_of)


def dedupe_invoices(spark: SparkSession, root: str) -> DataFrame:
    return rfm.dedupe_invoices(tables.retail_lines(spark, root))


def clean_uk_lines(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return cleaning.clean_lines(tables.retail_lines(spark, root), country)


def invoice_date_parse(spark: SparkSession, root: str) -> DataFrame:
    return reports.invoice_date_parse(tables.retail_lines(spark, root))


def customer_rfm_by_country(spark: SparkSession, root: str, as_of: str = REPORT_DAY) -> DataFrame:
    return rfm.customer_rfm(tables.retail_lines(spark, root), None, as_of, extra_keys=("Country",))


def customer_rfm_per_file(spark: SparkSession, root: str, country: str = COUNTRY, as_of: str = REPORT_DAY) -> DataFrame:
    return rfm.customer_rfm(tables.retail_lines(spark, root), country, as_of, extra_keys=("file_bucket", "file_key"))


def rfm_monthly_snapshots(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return rfm.rfm_monthly_snapshots(tables.retail_lines(spark, root), country)


def rfm_scores(spark: SparkSession, root: str, country: str = COUNTRY, as_of: str = REPORT_DAY) -> DataFrame:
    return ranking.quintile_scores(customer_rfm(spark, root, country, as_of))


def rfm_code_migration(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return ranking.rfm_code_migration(rfm_monthly_snapshots(spark, root, country))


def daily_revenue(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return rfm.daily_revenue(tables.retail_lines(spark, root), country)


def top_customers_by_monetary(spark: SparkSession, root: str, country: str = COUNTRY, k: int = 100) -> DataFrame:
    fm = customer_fm(spark, root, country)
    order = [F.col("Monetary").desc(), F.col("CustomerID").asc()]
    return ranking.top_k(fm, order, k).select("rank", "CustomerID", "Monetary", "Frequency")


def customer_purchase_span(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return rfm.customer_purchase_span(tables.retail_lines(spark, root), country)


def line_quality_report(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return reports.line_quality_report(tables.retail_lines(spark, root), country)


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_lines_report(tables.retail_lines(spark, root))


def customer_country_variants(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return reports.customer_country_variants(tables.retail_lines(spark, root), country)


def split_invoices(spark: SparkSession, root: str) -> DataFrame:
    return reports.split_invoices(tables.retail_lines(spark, root))


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_customers_by_country(tables.retail_lines(spark, root))


def approx_monetary_quantiles(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return reports.approx_monetary_quantiles(tables.retail_lines(spark, root), country)


def customer_cohort_retention(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return shopping.customer_cohort_retention(tables.retail_lines(spark, root), country)


def match_returns_to_sales(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return shopping.match_returns_to_sales(tables.retail_lines(spark, root), country)


def products_bought_together(spark: SparkSession, root: str, country: str = COUNTRY, min_support: float = 0.01) -> DataFrame:
    return shopping.products_bought_together(tables.retail_lines(spark, root), country, min_support)


def customer_recommendations(spark: SparkSession, root: str, country: str = COUNTRY, min_support: float = 0.01, k: int = 10) -> DataFrame:
    return shopping.customer_recommendations(tables.retail_lines(spark, root), country, min_support, k)


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return shopping.product_demand_forecast(tables.retail_lines(spark, root))


def late_file_report(spark: SparkSession, root: str, days: int = 3) -> DataFrame:
    return events.late_file_report(tables.retail_lines(spark, root), tables.object_events(spark, root), days)


def late_file_rfm_impact(spark: SparkSession, root: str, country: str = COUNTRY, days: int = 3) -> DataFrame:
    lines = tables.retail_lines(spark, root)
    return rfm.late_file_rfm_impact(lines, events.late_files(lines, tables.object_events(spark, root), days), country)


# Event tracing


def parse_notify_events(spark: SparkSession, root: str) -> DataFrame:
    return events.parse_notify_events(tables.audit_events(spark, root))


def extract_event_payload(spark: SparkSession, root: str) -> DataFrame:
    return events.event_payloads(tables.audit_events(spark, root))


def extract_object_location(spark: SparkSession, root: str) -> DataFrame:
    return events.object_locations(tables.audit_events(spark, root))


def run_event_ids(spark: SparkSession, root: str) -> DataFrame:
    return events.run_event_id_rows(tables.workflow_runs(spark, root))


def lookup_workflow_ids(spark: SparkSession, root: str, name: str = WORKFLOW_NAME) -> DataFrame:
    return events.lookup_workflow_ids(tables.workflow_lookup(spark, root), name)


def first_workflow_id(spark: SparkSession, root: str) -> DataFrame:
    return events.first_workflow_id(tables.workflow_lookup(spark, root))


def match_run_events(spark: SparkSession, root: str, minutes: int = events.LOOKBACK_MINUTES) -> DataFrame:
    audit = tables.audit_events(spark, root)
    return events.match_run_events(tables.workflow_runs(spark, root), events.parse_notify_events(audit), minutes)


def recent_notify_events(spark: SparkSession, root: str, minutes: int = events.LOOKBACK_MINUTES) -> DataFrame:
    return events.recent_notify_events(tables.audit_events(spark, root), None, minutes)


def filter_object_events(spark: SparkSession, root: str, bucket: str = LANDING_BUCKET) -> DataFrame:
    return events.filter_object_events(tables.object_events(spark, root), buckets=[bucket])


def resolve_trigger_objects(spark: SparkSession, root: str, minutes: int = events.LOOKBACK_MINUTES) -> DataFrame:
    return events.resolve_trigger_objects(tables.workflow_runs(spark, root), tables.audit_events(spark, root), minutes)


def triggered_lines(spark: SparkSession, root: str, minutes: int = events.LOOKBACK_MINUTES) -> DataFrame:
    resolved = resolve_trigger_objects(spark, root, minutes)
    return events.select_triggered_rows(tables.retail_lines(spark, root), resolved)


def unmatched_runs(spark: SparkSession, root: str, minutes: int = events.LOOKBACK_MINUTES) -> DataFrame:
    return events.unmatched_runs(tables.workflow_runs(spark, root), tables.audit_events(spark, root), minutes)


def run_trigger_latency(spark: SparkSession, root: str) -> DataFrame:
    return events.run_trigger_latency(tables.workflow_runs(spark, root), tables.audit_events(spark, root))


def files_to_reprocess(spark: SparkSession, root: str, bucket: str = LANDING_BUCKET) -> DataFrame:
    return events.files_to_reprocess(
        tables.object_events(spark, root),
        tables.workflow_runs(spark, root),
        tables.audit_events(spark, root),
        buckets=[bucket],
    )


def reconcile_landed_files(spark: SparkSession, root: str, bucket: str = LANDING_BUCKET) -> DataFrame:
    return events.reconcile_landed_files(
        tables.retail_lines(spark, root), tables.object_events(spark, root), tables.audit_events(spark, root), bucket
    )


def workflow_run_health(spark: SparkSession, root: str) -> DataFrame:
    return events.workflow_run_health(tables.workflow_runs(spark, root))


def triggered_file_rfm(
    spark: SparkSession, root: str, country: str = COUNTRY, as_of: str = REPORT_DAY, minutes: int = events.LOOKBACK_MINUTES
) -> DataFrame:
    """RFM of each run's own triggering file, one row per (run, customer).

    Each resolved file is aggregated once, however many runs name it, and the
    per-file results are then joined to the runs.  The resolved runs, one row
    each, are stored first, so the audit log is parsed once.  Lines are summed
    to invoices before the triggered files are picked: with many files that
    join sorts its rows, and there are far fewer invoices than lines.
    """
    resolved = stored(resolve_trigger_objects(spark, root, minutes).filter(F.col("object_key").isNotNull()))
    file = ("file_bucket", "file_key")
    invoices = rfm.invoice_totals(cleaning.clean_lines(tables.retail_lines(spark, root), country), file)
    per_file = rfm.customer_rfm_from_invoices(events.select_triggered_rows(invoices, resolved), as_of, file)
    cond = (per_file["file_bucket"] == resolved["bucket_name"]) & (per_file["file_key"] == resolved["object_key"])
    return per_file.join(resolved, cond).select("run_id", "CustomerID", "Monetary", "Frequency", "Recency")


# Learned segments and scores


def rfm_kmeans_segments(spark: SparkSession, root: str, country: str = COUNTRY, as_of: str = REPORT_DAY) -> DataFrame:
    return learning.rfm_segments(customer_rfm(spark, root, country, as_of))


def next_purchase_model(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    return learning.next_purchase_scores(tables.retail_lines(spark, root), country)
