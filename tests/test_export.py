"""CSV reports read back to exactly the rows written."""

from __future__ import annotations

from tillroll.operators.reports import CATEGORY_ORDER
from tillroll.sinks.files import export_csv_by_batch, list_partitions, read_csv
from tillroll.plans.run_queries import CATEGORY_CSV_SCHEMA


def test_round_trip_keeps_text_byte_for_byte(spark, scratch):
    # Made-up categories with commas, quotes, line breaks, accents and spaces.
    names = ["Books, rare", 'He said "hi"', "two\nlines", "Café ", "  spaced", "", "चाय", "😀", "a\r\nb"]
    rows = [("2026-W01", n, i, float(i) + 0.5, i, i) for i, n in enumerate(names)]
    rows += [("2026-W02", "x", 1, 10.0, 1, 1)]
    df = spark.createDataFrame(rows, "batch_id string, category string, quantity long, sales double, order_count long, transaction_count long")
    path = f"{scratch}/category_summary"
    export_csv_by_batch(df, path, CATEGORY_ORDER[1:], ["sales"])
    back = read_csv(spark, path, CATEGORY_CSV_SCHEMA).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    # One file per batch folder, with a header and two-decimal money.
    files = [f for f in __import__("os").listdir(f"{path}/batch_id=2026-W02") if f.endswith(".csv")]
    assert len(files) == 1
    text = open(f"{path}/batch_id=2026-W02/{files[0]}", encoding="utf-8").read()
    assert text.splitlines()[0] == "category,quantity,sales,order_count,transaction_count" and "10.00" in text
    # Writing again replaces the earlier files.
    export_csv_by_batch(df.where("batch_id = '2026-W02'"), path, CATEGORY_ORDER[1:], ["sales"])
    assert list_partitions(spark, path) == ["2026-W01", "2026-W02"]
    assert read_csv(spark, path, CATEGORY_CSV_SCHEMA).count() == len(rows)
