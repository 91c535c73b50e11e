"""Small tables that the tests of the training data operators build themselves."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and to in is that for it was on are as with his they at be this from".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", "s", "ing", str(rng.randrange(40)))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text, source) made up at random, with nulls, empty and repeated texts, odd characters and one long text."""
    rng = random.Random(7)
    made = [(3 * k, sentence(rng, rng.randrange(1, 120)), f"s{k % 3}") for k in range(120)]
    made += [(1000 + k, made[5][1], "s0") for k in range(40)]
    made += [(2000 + k, made[6][1] + f" end{k}", None) for k in range(10)]
    odd = [None, "", "  \t\n ", "one", "É ß 中文 😀 ١٢", "a  b\r\nc\x1cd\xa0e", "x." * 50, "<|endoftext|> ▁ &amp;", sentence(rng, 9_000)]
    return made + [(3000 + k, text, "odd") for k, text in enumerate(odd)] + [(None, "no id here", "s1")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with extra columns whose names the operators use themselves."""
    made = [(*row, "kept", 1) for row in rows]
    return spark.createDataFrame(made, "doc_id long, text string, source string, shard string, taken int").repartition(5)
