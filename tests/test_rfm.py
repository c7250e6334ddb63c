"""RFM measures on hand-written lines: the golden case, laws and plan shape."""

import datetime as dt

from pyspark.sql import functions as F

from tests.golden import AS_OF, EXPECTED_A, EXPECTED_ALL, EXPECTED_B, D, as_dict, lines_df
from tillroll.operators import cleaning, rfm


def test_golden_all_files(spark):
    got = rfm.customer_rfm(lines_df(spark), as_of=AS_OF).collect()
    assert as_dict(got) == EXPECTED_ALL


def test_golden_per_file_scope(spark):
    got = rfm.customer_rfm(lines_df(spark), as_of=AS_OF, extra_keys=("file_key",)).collect()
    per_file = {"a.csv": {}, "b.csv": {}}
    for r in got:
        per_file[r["file_key"]][r["CustomerID"]] = (D(r["Monetary"]), r["Frequency"], r["Recency"])
    assert per_file == {"a.csv": EXPECTED_A, "b.csv": EXPECTED_B}


def test_single_file_equals_file_scope(spark):
    got = rfm.customer_rfm(lines_df(spark, ["a.csv"]), as_of=AS_OF).collect()
    assert as_dict(got) == EXPECTED_A


def test_fm_equals_rfm_without_recency(spark):
    fm = {r["CustomerID"]: (D(r["Monetary"]), r["Frequency"]) for r in rfm.customer_fm(lines_df(spark)).collect()}
    assert fm == {k: v[:2] for k, v in EXPECTED_ALL.items()}


def test_single_measures_agree_with_combined(spark):
    invoices = rfm.invoice_totals(cleaning.clean_lines(lines_df(spark)))
    m = {r[0]: D(r[1]) for r in rfm.customer_monetary(invoices).collect()}
    f = dict(rfm.customer_frequency(invoices).collect())
    r = dict(rfm.customer_recency(invoices, AS_OF).collect())
    assert {k: (m[k], f[k], r[k]) for k in m} == EXPECTED_ALL


def test_result_ignores_row_order_and_partitioning(spark):
    lines = lines_df(spark)
    base = as_dict(rfm.customer_rfm(lines, as_of=AS_OF).collect())
    shuffled = lines.orderBy(F.rand(7)).repartition(5)
    assert as_dict(rfm.customer_rfm(shuffled, as_of=AS_OF).collect()) == base


def test_moving_as_of_moves_recency(spark):
    lines = lines_df(spark)
    base = as_dict(rfm.customer_rfm(lines, as_of=AS_OF).collect())
    later = as_dict(rfm.customer_rfm(lines, as_of=AS_OF + dt.timedelta(days=30)).collect())
    for k, (m, f, r) in base.items():
        assert later[k] == (m, f, None if r is None else r + 30)


def test_total_monetary_equals_sum_of_kept_lines(spark):
    lines = lines_df(spark)
    kept = cleaning.clean_lines(lines).agg(F.sum("TotalPrice")).first()[0]
    total = rfm.customer_rfm(lines, as_of=AS_OF).agg(F.sum("Monetary")).first()[0]
    assert D(kept) == D(total) == D("90.001")


def test_dedupe_keeps_one_line_per_invoice(spark):
    out = rfm.dedupe_invoices(lines_df(spark))
    keys = out.select("InvoiceNo", "CustomerID").collect()
    assert len(keys) == len(set(keys))
    assert len(keys) == lines_df(spark).select("InvoiceNo", "CustomerID").distinct().count()


def test_plan_is_jvm_only_and_hash_aggregated(spark):
    plan = rfm.customer_rfm(lines_df(spark), as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
