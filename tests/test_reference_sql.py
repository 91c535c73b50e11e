"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duckdb_result
from tillroll.plans import basket_queries
from tillroll.plans.sql import reference_sql


def test_rules_with_higher_thresholds_match_sql(spark, data_root):
    # Products held by fewer orders than min_pair_count are pruned before pairing.
    folder = os.path.join(data_root, "sf0.001")
    got = basket_queries.association_rules(spark, folder, min_pair_count=2, min_confidence=0.2).toPandas()
    sql = reference_sql("association_rules").replace(
        "WHERE pair_count >= 1 AND pair_count / o.orders_a >= 0.10", "WHERE pair_count >= 2 AND pair_count / o.orders_a >= 0.2"
    )
    assert diff(got, duckdb_result(sql, folder)) == ""
