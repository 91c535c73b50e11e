"""Passages that repeat themselves, against a plain search of all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Brute force: every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(min_length, 2 * period):
                found.setdefault((at - period, end), period)
            at = max(end, at + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_words(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice((1, 2, 2, 3, 5, 30))) for _ in range(rng.randrange(90))]
    if words and rng.random() < 0.5:
        first = rng.randrange(len(words))
        period = 1 + rng.randrange(1 + (len(words) - first) // 2)
        words[first:] = [words[first + i % period] for i in range(len(words) - first)]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for _ in range(1_500):
        words = made_up_words(rng)
        assert find_runs(np.array(words, np.int64)) == all_runs(words)


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{w}" for w in made_up_words(rng)) for _ in range(300)]
    texts += [None, "", " \t\n", "one", "a " * 5_000, "x y z\x0bq " * 9, " ".join(["é", "中文"] * 40), texts[0], texts[0]]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3).select("id", periodic_runs(F.col("text")).alias("found")).collect()
    assert len(rows) == len(texts)
    for number, found in rows:
        words = (texts[number] or "").encode().split()
        runs = all_runs(words) if len(words) < 1_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in found["runs"]] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in repeated)


def test_no_texts_and_too_short_runs(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs(F.col("text"))).count() == 0
    with pytest.raises(ValueError):
        find_runs(np.arange(3), min_length=4)
