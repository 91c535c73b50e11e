"""Retention, recommendations per customer and category forecasts on small rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets, customers, forecasts
from tillroll.plans.feed_queries import forecast_category_sales

W = [f"2026-W{n:02d}" for n in range(1, 21)]


def test_retention_counts_loaded_weeks_only(spark):
    rows = [("C1", W[0]), ("C1", W[0]), ("C2", W[0]), ("C3", W[2]), ("C1", W[4]), ("C3", W[4])]
    got = customers.customer_retention(spark.createDataFrame(rows, "customer_id string, batch_id string")).collect()
    assert sorted(map(tuple, got)) == [
        (W[0], W[0], 0, 2, 2, 100.0),
        (W[0], W[2], 1, 2, 0, 0.0),
        (W[0], W[4], 2, 2, 1, 50.0),
        (W[2], W[2], 0, 1, 1, 100.0),
        (W[2], W[4], 1, 1, 1, 100.0),
    ]


def test_recommendations_name_the_best_unowned_product(spark):
    orders = {"O1": ("C1", "AB"), "O2": ("C2", "ABC"), "O3": ("C3", "A"), "O4": ("C4", "D")}
    rows = [(W[0], order, who, product) for order, (who, basket) in orders.items() for product in basket]
    tx = spark.createDataFrame(rows, "batch_id string, order_id string, customer_id string, product_id string")
    items = baskets.basket_items(tx)
    rules = baskets.qualified_rules(baskets.pair_counts(items), baskets.product_order_counts(items))
    got = sorted(tuple(r)[1:] for r in customers.recommend_to_customers(tx, rules).collect())
    # C1 holds A and B: C follows B in 1 of 2 orders, A in 1 of 3. C2 holds all; D goes with nothing.
    assert got == [("C1", 1, "C", "B", 1, 0.5), ("C3", 1, "B", "A", 2, 0.6667), ("C3", 2, "C", "A", 1, 0.3333)]
    assert customers.recommend_to_customers(tx, rules, k=1).count() == 2
    with pytest.raises(ValueError):
        customers.recommend_to_customers(tx, rules, k=0)


def test_forecast_looks_back_only(spark):
    trend = spark.createDataFrame([(w, "Tech", 100.0 * (i + 1)) for i, w in enumerate(W)] + [(W[8], "Toys", 90.0)], "batch_id string, category string, sales double")
    got = {(r["origin_batch"], r["category"]): (r["forecast_sales"], r["actual_sales"]) for r in forecasts.forecast_category_sales(trend).collect()}
    assert len(got) == 13 + 12
    assert got[W[7], "Tech"] == (450.0, 900.0)  # the mean of 100 to 800
    assert got[W[19], "Tech"] == (1400.0, None)  # the mean of 800 to 2000
    assert got[W[8], "Toys"] == (10.0, 0.0)
    cut = forecasts.forecast_category_sales(trend.where(F.col("batch_id") <= W[11])).collect()
    assert all(r["forecast_sales"] == got[r["origin_batch"], r["category"]][0] for r in cut)
    assert forecasts.forecast_category_sales(trend.where(F.col("batch_id") < W[7])).count() == 0


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    rows = forecast_category_sales(spark, os.path.join(data_root, "sf0.01")).toPandas().sort_values(["category", "origin_batch"])
    rows["repeated"] = rows.groupby("category")["actual_sales"].shift(1)
    known = rows.dropna()
    error = (known["forecast_sales"] - known["actual_sales"]).abs().sum()
    assert error <= 0.9 * (known["repeated"] - known["actual_sales"]).abs().sum()
    assert abs(known["forecast_sales"].sum() / known["actual_sales"].sum() - 1) < 0.15
