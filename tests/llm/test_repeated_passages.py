"""Passages that stand in earlier documents, against a plain search for every string of 50 bytes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.conftest import sentence
from tillroll.llm.repeated_passages import shared_strings, sorted_suffixes, suffix_order, without_repeats


def plain_removal(rows: list[tuple], length: int = 50) -> list[tuple]:
    """Brute force: (doc_id, spans, kept) of each row."""

    def order(i):
        return float("inf") if i is None else i

    first: dict[bytes, float] = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - length + 1):
            string = text[at : at + length]
            first[string] = min(first.get(string, order(i)), order(i))
    found = []
    for i, text in texts:
        goes = bytearray(len(text) + 1)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < order(i):
                goes[at : at + length] = b"\x01" * length
        edges = [at for at in range(len(text) + 1) if goes[at] != (goes[at - 1] if at else 0)]
        found.append((i, list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, goes) if not g)))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def copied(rows) -> list[tuple]:
    """Texts that share whole texts, passages with other words around them, and repetitions."""
    rng = random.Random(3)
    passage = sentence(rng, 60)
    made = [(i, t) for i, t, _ in rows]
    for k in range(60):
        a, b = sorted(rng.sample(range(len(passage)), 2))
        made.append((5_000 + k if k % 7 else None, f"{sentence(rng, rng.randrange(9))} {passage[a:b]} {sentence(rng, 5)}"))
    made += [(4_900, "ab" * 200), (4_901, "x" + "ab" * 90), (4_902, "é" * 80), (4_903, "\0" * 70), (4_904, "\0" * 60 + "é" * 30), (5_003, passage), (5_003, passage + "!")]
    return made


@pytest.mark.parametrize("chunk_bytes, common", [(4 << 20, 20_000), (9_000, 20_000), (9_000, 3)])
def test_exactly_the_earlier_passages_go(spark, copied, chunk_bytes, common):
    table = spark.createDataFrame([(*row, 1) for row in copied], "doc_id long, text string, chunk int").repartition(6)
    found = without_repeats(table, chunk_bytes=chunk_bytes, common=common).collect()
    assert all(row["n_bytes"] == len(row["kept"]) + sum(s["end"] - s["start"] for s in row["spans"]) for row in found)
    assert sorted(((r["doc_id"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in found), key=str) == plain_removal(copied)


def test_suffixes_are_sorted_and_share_what_they_should():
    rng = random.Random(4)
    for _ in range(300):
        text = bytes(rng.choice(b"\0ab") for _ in range(rng.randrange(1, 60))) + b"\xff"
        data = np.frombuffer(text, np.uint8)
        suffixes = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_order(data).tolist() == suffixes
        order, new = shared_strings(data, 5)
        assert order.tolist() == [len(text), *suffixes]
        assert new.tolist()[1:] == [a == len(text) or len(text) - max(a, b) < 5 or text[a : a + 5] != text[b : b + 5] for a, b in zip(order, order[1:])]


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        without_repeats(spark.createDataFrame([], "doc_id long, text string"), min_bytes=10)


def test_common_prefixes_are_known_from_sorting():
    """Only the bytes beyond those compared while sorting are left to extend by, whatever ends or repeats in the text."""
    rng = random.Random(5)
    for _ in range(200):
        words = [bytes(rng.choice(b"\0a") for _ in range(rng.randrange(1, 30))) for _ in range(3)]
        text = b"\xff".join(rng.choices(words, k=8)) + b"\xff"
        for length, compared in ((7, 1), (20, 16), (33, 32)):
            order, apart, shared = sorted_suffixes(np.frombuffer(text, np.uint8), length)
            assert shared <= compared
            assert apart.tolist()[1:] == [len(text) - max(a, b) < shared or text[a : a + shared] != text[b : b + shared] for a, b in zip(order, order[1:])]
            order, new = shared_strings(np.frombuffer(text, np.uint8), length)
            assert new.tolist()[1:] == [len(text) - max(a, b) < length or text[a : a + length] != text[b : b + length] for a, b in zip(order, order[1:])]
