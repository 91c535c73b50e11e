"""Batch ids from landed file paths."""

from __future__ import annotations

import pytest

from tillroll.functions.batch import batch_id_from_path

CASES = [
    ("/raw/2026-W05/t.csv", "2026-W05"),
    ("/raw/2026_w5/t.csv", "2026-W05"),
    ("/raw/2026W05.csv", "2026-W05"),
    ("/raw/2026-W05/2026-W5.csv", "2026-W05"),
    ("/raw/_test/2026-W98/t.csv", "2026-W98"),
    ("/data/landing/2025-W31/resend_p000/2025-W32.csv", None),
    ("/raw/2026-W100/t.csv", None),
    ("/raw/2026-W104/t.csv", None),
    ("/raw/prefix_2026-W01/t.csv", None),
    ("/raw/2026-W05/2026-W06.csv", None),
    ("/raw/2026-W05/2027-W05.csv", None),
    ("/raw/t.csv", None),
    ("/raw/2026-W00/t.csv", "2026-W00"),
    ("/raw/2026W7.tar.gz", None),
    ("2026-W07", "2026-W07"),
    ("/raw/12026-W07/t.csv", None),
]


@pytest.mark.parametrize("path,expected", CASES)
def test_batch_id(spark, path, expected):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(batch_id_from_path(df["p"])).first()[0] == expected
