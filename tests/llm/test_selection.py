"""Mixing, sharding, near duplicates and languages on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language, mixing, sharding, simhash
from tillroll.llm.components import connected
from tillroll.llm.shared import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_each_source_gives_its_budget_to_the_word(docs, rows):
    found = mixing.mix_sources(docs.withColumn("size", word_count(F.col("text"))), range_rows=20).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for row in found:
        assert row["taken"] <= 2 * row["size"]
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert sum(sizes.values()) == sum(len(WORD.findall(text or "")) for _, text, _ in rows)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.5
        assert target <= 2 * sizes[source]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    free = {s: t for s, t in targets.items() if t < 2 * sizes[s] - 1e-6}
    weights = dict(zip(["odd", "s0", "s1", "s2", None], (3, 1, 2, 3, 1)))
    assert len({round(t / weights[s], 6) for s, t in free.items()}) == 1


def test_a_mix_repeats_documents_and_keeps_each_whole(docs, rows):
    mixed = mixing.mixed_documents(docs, range_rows=20)
    assert mixed.columns == docs.columns
    texts = {doc_id: text for doc_id, text, _ in rows}
    copies = Counter()
    for row in mixed.collect():
        assert (row["text"], row["shard"], row["taken"]) == (texts[row["doc_id"]], "kept", 1)
        copies[row["doc_id"]] += 1
    sources = defaultdict(list)
    for row in mixing.mix_sources(docs.withColumn("size", word_count(F.col("text"))), range_rows=20).collect():
        sources[row["source"]].append(row)
    in_part = 0
    for found in sources.values():
        border = [r["size"] for r in found if r["size"] and r["taken"] % r["size"]]
        assert len(border) <= 1
        in_part += len(border)
        assert all(abs(copies[r["doc_id"]] * r["size"] - r["taken"]) <= r["size"] / 2 for r in found)
        assert abs(sum(copies[r["doc_id"]] * r["size"] for r in found) - found[0]["target"]) <= 0.5 + sum(border) / 2
    assert in_part
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards_hold_every_row_once_and_grow_into_the_new_one(docs, rows, scratch):
    written = sharding.write_shards(docs, f"{scratch}/shards", 4, bucket_bytes=2_000)
    found = sharding.with_slots(written).withColumn("grown", sharding.shard_of(F.col("doc_id"), 5)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(r[:2] for r in rows)
    places = defaultdict(list)
    for row in found:
        places[row["shard"]].append(row["slot"])
        assert row["grown"] in (row["shard"], 4)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert written.select("bucket").distinct().count() > 4
    assert sharding.write_shards(docs.limit(0), f"{scratch}/none", 4).count() == 0


def test_the_order_of_a_shard_does_not_follow_the_input(docs, scratch):
    orders = []
    for parts in (1, 7):
        written = sharding.write_shards(docs.repartition(parts), f"{scratch}/{parts}", 3, bucket_bytes=4_000)
        orders.append(sorted((r["shard"], r["slot"], r["doc_id"] or -1, r["text"] or "") for r in sharding.with_slots(written).collect()))
    assert orders[0] == orders[1]
    ids = [doc_id for shard, _, doc_id, _ in orders[0] if shard == 0]
    assert ids != sorted(ids)


def test_a_row_repeated_without_end_fills_many_buckets(spark, scratch):
    crowd = spark.range(3_000).select(F.lit(7).alias("doc_id"), F.lit("the same again").alias("text"))
    written = sharding.write_shards(crowd, f"{scratch}/crowd", 2, bucket_bytes=1_000)
    sizes = [r["count"] for r in written.groupBy("shard", "bucket").count().collect()]
    assert sum(sizes) == 3_000 and len(sizes) >= 40 and max(sizes) < 130


def reachable(values: list[int], distance: int) -> dict[int, int]:
    """Brute force: the smallest value that links lead to."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


@pytest.mark.parametrize("crowd", [5, 2_000])
def test_links_connect_all_close_fingerprints(spark, crowd):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 62, 60)
    values = {int(c) for c in centres} | {0, 1}
    for c in centres[:12]:  # crowds of close fingerprints, and chains
        for _ in range(25):
            c = int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(1, 5), replace=False))
            values.add(c)
    values = sorted(values)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = dict(connected(simhash.fingerprint_links(table, crowd=crowd)).collect())
    assert {v: roots.get(v, v) for v in values} == reachable(values, 3)


def test_a_large_place_is_linked_without_all_pairs():
    import pyarrow as pa

    prints = np.unique(np.random.default_rng(1).integers(0, 1 << 11, 3_000))
    n = len(prints)
    assert n > 1_000
    batch = pa.RecordBatch.from_pydict({"place": np.zeros(n, np.int64), "fingerprint": prints, "asks": np.ones(n, bool), "answers": np.ones(n, bool)})
    links = pa.Table.from_batches(simhash.verified(3)(iter([batch])))
    assert links.num_rows == n - 1


def test_thresholds_are_the_cheapest_that_add_up():
    from itertools import product

    costs = [np.random.default_rng(k).random((4, 30)).cumsum(0) for k in range(4)]
    chosen = simhash.allocate(costs, 0)
    assert (chosen.sum(1) == 0).all()
    for n in range(30):
        price = lambda ts: sum(c[t + 1, n] for c, t in zip(costs, ts))
        assert price(chosen[n]) == pytest.approx(min(price(ts) for ts in product(range(-1, 3), repeat=4) if sum(ts) == 0))


def test_one_document_of_each_group_stays(docs, rows):
    prints = {(doc_id, text): simhash.text_fingerprint(text) for doc_id, text, _ in rows}
    roots, smallest = reachable(sorted(set(prints.values())), 3), {}
    for (doc_id, _), value in prints.items():
        if doc_id is not None:
            smallest[roots[value]] = min(doc_id, smallest.get(roots[value], doc_id))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r[0]), r[1] % (1 << 64), r[2]) for r in found) == sorted((str(i), p, smallest.get(roots[p])) for (i, _), p in prints.items())
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*smallest.values(), None}
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_languages_of_documents_not_seen_before(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    new = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn(docs.where(~new), texts_per_language=100, landmarks=30)
    told = docs.where(new & F.col("text").isNotNull()).select("lang", language.language_of(model)(F.col("text"))["language"].alias("told"))
    assert told.where("lang = told").count() >= 0.97 * told.count()


def test_repeated_documents_count_once_in_the_sample(spark, monkeypatch):
    made = [(k % 4, f"text {k % 4}", "en") for k in range(80)] + [(9, None, "de"), (9, "ein text", "de")]
    labelled = spark.createDataFrame(made, "doc_id long, text string, lang string")
    monkeypatch.setattr(language, "fit", lambda texts, languages, landmarks: list(zip(languages, texts)))
    sample = language.learn(labelled, texts_per_language=3)
    assert len(set(sample)) == len(sample) == 4
    assert Counter(lang for lang, _ in sample) == {"en": 3, "de": 1}


def test_texts_without_letters_have_no_language(docs, rows):
    labelled = docs.withColumn("lang", F.when(F.col("source") == "s1", "de").otherwise("en"))
    kept = language.in_known_language(docs, language.learn(labelled))
    assert kept.columns == docs.columns
    assert kept.count() == sum(language.has_letter(text) for _, text, _ in rows)
    nothing = language.learn(labelled.limit(0))
    assert nothing.predict(["word", None, "12"])[0] == ["und"] * 3


def test_shards_depend_on_the_key_alone(spark):
    keys = spark.range(2_000).select(sharding.shard_of(F.col("id"), 16).alias("s")).groupBy("s").count().collect()
    assert len(keys) == 16 and max(k["count"] for k in keys) < 190
