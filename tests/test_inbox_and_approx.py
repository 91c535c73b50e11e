"""Loading uploaded files, and approximate distinct counts against exact ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tillroll.operators import trends
from tillroll.plans import feed_queries


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_approximate_counts_within_five_percent(spark, data_root, scale):
    tx = feed_queries.clean_table(spark, os.path.join(data_root, scale)).cache()
    exact = {r["batch_id"]: r for r in trends.weekly_trend(tx).collect()}
    products = {r["batch_id"]: r["n"] for r in tx.groupBy("batch_id").agg(F.countDistinct("product_id").alias("n")).collect()}
    for r in trends.approx_weekly_reach(tx).collect():
        e = exact[r["batch_id"]]
        assert abs(r["approx_orders"] - e["orders"]) <= 0.05 * e["orders"]
        assert abs(r["approx_customers"] - e["customers"]) <= 0.05 * e["customers"]
        assert abs(r["approx_products"] - products[r["batch_id"]]) <= 0.05 * products[r["batch_id"]]
    totals = trends.historical_totals(tx).first()
    approx = trends.approx_historical_totals(tx).first()
    assert abs(approx["approx_orders"] - totals["total_orders"]) <= 0.05 * totals["total_orders"]
    assert abs(approx["approx_customers"] - totals["total_customers"]) <= 0.05 * totals["total_customers"]
    assert abs(approx["approx_products"] - totals["total_products"]) <= 0.05 * totals["total_products"]
