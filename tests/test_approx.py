"""Approximate aggregates against their exact values."""

import os

from pyspark.sql import functions as F

from tillroll.operators import rfm
from tillroll.operators.reports import maybe_repeated
from tillroll.plans import batch
from tillroll.sources import tables


def test_distinct_customers_within_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["Country"]: r["customers"] for r in batch.approx_distinct_customers_by_country(spark, root).collect()}
    lines = tables.retail_lines(spark, root).filter(F.col("CustomerID").isNotNull())
    exact = {r[0]: r[1] for r in lines.groupBy("Country").agg(F.count_distinct("CustomerID")).collect()}
    assert got.keys() == exact.keys()
    for country, n in exact.items():
        if n < 100:
            assert got[country] == n, country
        else:
            assert abs(got[country] - n) <= 0.05 * n, country


def test_monetary_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["p"]: r["value"] for r in batch.approx_monetary_quantiles(spark, root).collect()}
    values = sorted(float(r[0]) for r in rfm.customer_fm(tables.retail_lines(spark, root)).select("Monetary").collect())
    n = len(values)
    assert sorted(got) == [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]
    for p, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, p
        assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks), p


def test_top_customers_is_a_prefix_of_the_full_order(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    top = batch.top_customers_by_monetary(spark, root, k=10).orderBy("rank").collect()
    full = rfm.customer_fm(tables.retail_lines(spark, root)).collect()
    full.sort(key=lambda r: (-r["Monetary"], r["CustomerID"]))
    assert [r["CustomerID"] for r in top] == [r["CustomerID"] for r in full[:10]]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_quintile_scores_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    scores = {r["CustomerID"]: r for r in batch.rfm_scores(spark, root).collect()}
    base = [r for r in batch.customer_rfm(spark, root).collect() if r["Recency"] is not None]
    n = len(base)

    def groups(order):
        size, rem = divmod(n, 5)
        out, pos = {}, 0
        for g in range(5):
            take = size + (1 if g < rem else 0)
            for r in order[pos : pos + take]:
                out[r["CustomerID"]] = 5 - g
            pos += take
        return out

    r_s = groups(sorted(base, key=lambda r: (r["Recency"], r["CustomerID"])))
    f_s = groups(sorted(base, key=lambda r: (-r["Frequency"], r["CustomerID"])))
    m_s = groups(sorted(base, key=lambda r: (-r["Monetary"], r["CustomerID"])))
    assert set(scores) == set(r_s)
    for c, row in scores.items():
        assert (row["r_score"], row["f_score"], row["m_score"]) == (r_s[c], f_s[c], m_s[c])
        assert row["rfm_code"] == f"{r_s[c]}{f_s[c]}{m_s[c]}"


def test_repeated_rows_always_pass_the_filter(spark):
    # Made-up rows for the test: pairs with nulls, NaN and both zeros, and many unique ones.
    nan = float("nan")
    rows = [(None, "a", nan)] * 2 + [("a", None, nan)] * 2 + [("z", "z", 0.0), ("z", "z", -0.0)] + [(str(i), None, float(i)) for i in range(1, 3000)]
    table = spark.createDataFrame(rows, "a string, b string, c double").repartition(5)
    left = [tuple(r) for r in maybe_repeated(table, ["a", "b", "c"]).collect()]
    assert sum(r[0] is None for r in left) == 2 and sum(r[0] == "a" for r in left) == 2 and sum(r[0] == "z" for r in left) == 2
    assert len(left) < 20
    assert 6 <= maybe_repeated(table, ["a", "b", "c"], words=1).count() <= len(rows)
