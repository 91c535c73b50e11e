"""Half-up rounding of ratios and exact money sums."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.numbers import average_half_up, exact_sum, money_sum, ratio_half_up, round_half_up


def expected_ratio(n: int, d: int, places: int, scale: int) -> float:
    if d <= 0:
        return 0.0
    value = Decimal(n) * scale / Decimal(d)
    step = Decimal(1).scaleb(-places)
    sign = -1 if value < 0 else 1
    return float(sign * abs(value).quantize(step, rounding=ROUND_HALF_UP))


@settings(max_examples=12, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(-10**12, 10**12), st.integers(-5, 10**9), st.sampled_from([1, 2, 4]), st.sampled_from([1, 100])),
        min_size=1,
        max_size=40,
    )
)
def test_ratio_half_up_is_exact(spark, cases):
    df = spark.createDataFrame([(n, d) for n, d, _, _ in cases], "n long, d long")
    cols = [ratio_half_up(df["n"], df["d"], p, scale=s).alias(f"r{i}") for i, (_, _, p, s) in enumerate(cases)]
    row = df.select(*cols).collect()
    for i, (n, d, p, s) in enumerate(cases):
        assert row[i][f"r{i}"] == expected_ratio(n, d, p, s)


def test_exact_halves(spark):
    df = spark.createDataFrame([(1, 8, 1), (1, 16, 1), (3, 20, 1), (1, 113, 4), (5, 1000, 2)], "n long, d long, k int")
    got = [r[0] for r in df.select(ratio_half_up(df["n"], df["d"], 2, scale=100)).collect()]
    assert got == [12.5, 6.25, 15.0, 0.88, 0.5]


def test_money_sum_does_not_depend_on_order(spark):
    values = [0.1] * 10 + [1.005, 2.675, 955.49, 1e-2]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    a = df.repartition(7).agg(money_sum("x")).first()[0]
    b = df.coalesce(1).agg(money_sum("x")).first()[0]
    assert a == b == float(sum(Decimal(str(v)) for v in values).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_amounts_with_many_decimals_are_rounded_once(spark):
    """1.0049999 is below the half, and amounts of 10^16 and more still count."""
    rows = spark.createDataFrame([("a", 1.0049999), ("b", 1.005), ("c", 3e17), ("c", 1.0)], "k string, x double").groupBy("k").agg(exact_sum("x").alias("s"), F.count("*").alias("n"))
    found = {r["k"]: (r["total"], r["average"]) for r in rows.select("k", round_half_up(F.col("s"), 2).alias("total"), average_half_up(F.col("s"), F.col("n"), 2).alias("average")).collect()}
    assert found == {"a": (1.0, 1.0), "b": (1.01, 1.01), "c": (3e17, 1.5e17)}
