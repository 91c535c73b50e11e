"""Pair counts against brute force, with baskets split into blocks."""

from __future__ import annotations

import itertools
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tillroll.operators import baskets

ITEMS = st.lists(
    st.tuples(st.sampled_from(["W1", "W2"]), st.sampled_from([f"O{i}" for i in range(6)]), st.sampled_from([f"P{i}" for i in range(9)])),
    min_size=0,
    max_size=60,
)


def brute(rows):
    baskets_ = {}
    for b, o, p in set(rows):
        baskets_.setdefault((b, o), set()).add(p)
    counts = Counter()
    for (b, _), items in baskets_.items():
        for x, y in itertools.permutations(sorted(items), 2):
            counts[(b, x, y)] += 1
    return dict(counts)


@settings(max_examples=12, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ITEMS, st.sampled_from([1, 2, 3, 1024]))
def test_pair_counts_match_brute_force(spark, rows, block):
    items = spark.createDataFrame(sorted(set(rows)) or [], "batch_id string, order_id string, product_id string")
    got = {(r["batch_id"], r["product_a_id"], r["product_b_id"]): r["pair_count"] for r in baskets.pair_counts(items, block).collect()}
    assert got == brute(rows)
    for (b, x, y), n in got.items():
        assert got[(b, y, x)] == n


def test_large_basket_is_split(spark):
    rows = [("W1", "BIG", f"P{i}") for i in range(40)] + [("W1", "O2", "P1"), ("W1", "O2", "P2")]
    items = spark.createDataFrame(rows, "batch_id string, order_id string, product_id string")
    got = {(r["product_a_id"], r["product_b_id"]): r["pair_count"] for r in baskets.pair_counts(items, block=7).collect()}
    assert len(got) == 40 * 39 and got[("P1", "P2")] == 2 and got[("P3", "P4")] == 1


def test_single_item_orders_give_typed_empty_rules(spark):
    from tests.feeds import feed_from_rows
    from tillroll.plans.cleaned import CleanedFeed

    rows = [("/in/2026-W01/a.csv", i + 2, f"O{i}", f"T{i}", "C", "2026-01-01", f"P{i}", "n", "c", "1", "1", "1", "", "", "", "", "", "") for i in range(5)]
    tx = CleanedFeed(feed_from_rows(spark, rows)).clean
    rules = baskets.association_rules(tx)
    assert rules.count() == 0
    assert [f.name for f in rules.schema.fields] == [
        "batch_id", "product_a_id", "product_a_name", "product_b_id", "product_b_name", "pair_count", "support", "confidence"
    ]


def test_items_move_once_to_list_the_pairs_of_ordinary_orders(spark):
    """Only orders larger than a block are shuffled again for their pairs."""
    tx = spark.createDataFrame([("W1", "O1", "P1", "Pen"), ("W1", "O1", "P2", "Ink")], "batch_id string, order_id string, product_id string, product_name string")
    pairs = baskets.co_occurrences(baskets.basket_items(tx, with_names=True), ["product_id", "product_name"])
    assert [tuple(r) for r in pairs.collect()] == [("W1", "O1", "P1", "Pen", "P2", "Ink")]
    final = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning(batch_id") == 1 and "Join" not in final
