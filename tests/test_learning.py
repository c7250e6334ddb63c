"""Segments against a brute-force nearest-centre search, and the next-purchase
model by its accuracy on customers held out of training."""

import datetime as dt
import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, learning, rfm
from tillroll.plans import batch
from tillroll.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_every_customer_gets_its_nearest_segment(spark, folder):
    measures = batch.customer_rfm(spark, folder)
    model = learning.fit_segments(measures)
    centers = np.array(model.stages[-1].clusterCenters())
    scaler = model.stages[1]
    mean, std = np.array(scaler.mean.toArray()), np.array(scaler.std.toArray())
    got = {r["CustomerID"]: r for r in learning.rfm_segments(measures).collect()}
    assert len(got) == measures.count()
    for row in measures.collect():
        seg = got[row["CustomerID"]]
        if row["Recency"] is None:
            assert seg["segment"] is None
            continue
        x = np.array([row["Recency"], np.log1p(row["Frequency"]), np.log1p(float(row["Monetary"]))])
        d = (((x - mean) / std - centers) ** 2).sum(axis=1)
        assert seg["segment"] == int(np.argmin(d))
        assert seg["distance"] == pytest.approx(float(d.min()), rel=1e-6, abs=1e-9)


def test_profiles_cover_the_placed_customers(spark, folder):
    segments = learning.rfm_segments(batch.customer_rfm(spark, folder))
    profiles = learning.segment_profiles(segments).collect()
    assert 1 <= len(profiles) <= learning.SEGMENTS
    assert sum(p["customers"] for p in profiles) == segments.filter(F.col("segment").isNotNull()).count()


def test_labels_follow_the_horizon(spark, folder):
    invoices = rfm.invoice_totals(cleaning.clean_lines(tables.retail_lines(spark, folder)))
    cutoff = dt.date(2024, 1, 1)
    examples = {r["CustomerID"]: r["label"] for r in learning.purchase_examples(invoices, cutoff, 90).collect()}
    before, after = set(), set()
    for inv in invoices.collect():
        if inv["InvoiceDate"] is None:
            continue
        day = inv["InvoiceDate"].date()
        if day < cutoff:
            before.add(inv["CustomerID"])
        elif day < cutoff + dt.timedelta(days=90):
            after.add(inv["CustomerID"])
    assert set(examples) == before
    assert {c for c, label in examples.items() if label == 1.0} == before & after


def test_model_beats_chance_on_held_out_customers(spark, folder):
    invoices = rfm.invoice_totals(cleaning.clean_lines(tables.retail_lines(spark, folder)))
    cutoff = learning.latest_invoice_day(invoices) - dt.timedelta(days=learning.HORIZON_DAYS)
    examples = learning.purchase_examples(invoices, cutoff)
    model = learning.fit_next_purchase(examples)
    assert learning.held_out_auc(model, examples) > 0.6


def test_every_customer_is_scored(spark, folder):
    scores = batch.next_purchase_model(spark, folder)
    rows = scores.collect()
    assert len(rows) == batch.customer_rfm(spark, folder).count() == len({r["CustomerID"] for r in rows})
    for r in rows:
        if r["Recency"] is None:
            assert r["buy_probability"] is None
        else:
            assert 0.0 <= r["buy_probability"] <= 1.0


def test_forecasts_beat_the_last_period_and_zero(spark, data_dir):
    for scale in ("sf0.001", "sf0.01"):
        rows = batch.product_demand_forecast(spark, os.path.join(data_dir, scale)).collect()
        units = {(r.StockCode, r.cutoff): r.actual_units for r in rows}
        # Only rows whose preceding period is a row too can be compared with it.
        known = [(r, units[key]) for r in rows if (key := (r.StockCode, r.cutoff - timedelta(days=28))) in units]
        error = sum((r.predicted_units - r.actual_units) ** 2 for r, _ in known)
        assert error < sum((last - r.actual_units) ** 2 for r, last in known)
        assert sum((r.predicted_units - r.actual_units) ** 2 for r in rows) < sum(r.actual_units**2 for r in rows)
