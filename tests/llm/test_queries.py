"""Each column of the training data queries against plain Python, on tables that the tests write."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import tempfile
import zlib
from collections import Counter

import pytest
import sentencepiece
import tokenizers
import xxhash

import corpus_pipeline
from tillroll.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(rows) -> dict[int, str | None]:
    return {doc_id: text for doc_id, text, _ in rows if doc_id is not None}


@pytest.fixture(scope="module")
def folder(spark, texts) -> str:
    """documents and embeddings; the sources and languages are made up for the test."""
    path = tempfile.mkdtemp(prefix="tillroll-test-")
    docs = [(doc_id, text, f"s{doc_id % 3}", "en" if doc_id % 5 else None, len(text or "")) for doc_id, text in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars int").repartition(4).write.parquet(f"{path}/documents.parquet")
    rng = random.Random(3)
    vectors = [(k, [rng.uniform(-1, 1) for _ in range(5)]) for k in range(200)]
    vectors += [(200, None), (220, [0.5, None, 0.1, 0.1, 0.1]), (240, [math.nan] * 5), (241, [math.inf] * 5), (260, vectors[7][1]), (261, vectors[7][1])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_fingerprints_of_edited_texts(spark, folder, texts):
    found = {r["doc_id"]: r for r in queries.document_fingerprints(spark, folder).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found, reverse=True) == order
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, other, row = texts[doc_id] or "", texts[following] or "", found[doc_id]
        replaced = len(text) // 3
        edited = text[: len(text) - replaced] + other[:replaced]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edited))
        assert 0 <= row["near_edited"] <= 1
        assert row["near_next"] == 1 or row["fingerprint"] != found[following]["fingerprint"]
        assert edited != text or row["fingerprint"] == row["edited_fingerprint"]


def test_nearest_vectors_in_whole_steps(spark, folder):
    usable = {}
    for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if row["embedding"] and all(x is not None and math.isfinite(x) for x in row["embedding"]):
            usable[row["vec_id"]] = [math.floor(64 * x) for x in row["embedding"]]
    expected = set()
    for query in (k for k in usable if k % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[query], v)), k) for k, v in usable.items() if k != query)
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(scores[:20], 1)}
    found = queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_digests_of_sharded_documents(spark, folder, texts):
    found = queries.sharded_documents(spark, folder).collect()
    digest = lambda text: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {k: digest(t) for k, t in texts.items()}
    assert len(found) == len(texts) and all(r["law"] == "key" and r["grown_shard"] in (r["shard"], 16) for r in found)


def test_digests_of_pieces(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = set()
    for doc_id, text in texts.items():
        ids = library.encode(text or "")
        expected.add((doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids))))
    assert {tuple(r) for r in queries.piece_round_trip(spark, folder).collect()} == expected


def test_positions_and_checksums_of_tokens(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = set(), 0
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        expected.add((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert {tuple(r) for r in queries.token_store(spark, folder).collect()} == expected


def test_sizes_in_the_source_mix(spark, folder, texts):
    found = queries.source_mix(spark, folder).collect()
    sizes = {doc_id: len(WORD.findall(text or "")) for doc_id, text in texts.items()}
    by_source = Counter()
    for doc_id, size in sizes.items():
        by_source[doc_id % 3] += size
    assert {r["doc_id"]: (r["size"], r["source_size"]) for r in found} == {k: (n, by_source[k % 3]) for k, n in sizes.items()}


def test_held_out_documents_are_told_apart(spark, folder, texts):
    found = {r["doc_id"]: r for r in queries.document_languages(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["lang_pred"] == ("en" if any(c.isalpha() for c in texts[doc_id] or "") else "und")
        assert 0 <= row["score"] <= 1


def simhash(text: str | None) -> int:
    """Bit by bit: set where over half of the shingles' hashes have it."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(texts: dict[int, str | None]) -> dict[int, tuple[str, int]]:
    """All pairs: each document's fingerprint and the smallest id that links of at most three bits lead to."""
    prints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    group = {}
    for first in sorted(prints):
        reached = [] if first in group else [first]
        while reached:
            at = reached.pop()
            group[at] = first
            reached += [k for k in prints if k not in group and k not in reached and (prints[k] ^ prints[at]).bit_count() <= 3]
    return {k: (f"{prints[k]:016x}", group[k]) for k in prints}


def test_groups_of_near_duplicates(spark, folder, texts):
    found = queries.near_duplicate_groups(spark, folder).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == components(texts)


def test_earlier_passages_go(spark, folder, texts):
    seen, expected = set(), set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        starts = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {at for k, passage in enumerate(starts) if passage in seen for at in range(k, k + 50)}
        seen.update(starts)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        expected.add((doc_id, len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in queries.unrepeated_documents(spark, folder).collect()} == expected


def test_the_corpus_is_told_thinned_mixed_and_encoded(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and all(r["token_ids"] == library.encode(texts[r["doc_id"]]) and r["source"] == f"s{r['doc_id'] % 3}" for r in found)
    spoken = {k: t for k, t in texts.items() if any(c.isalpha() for c in t or "")}
    groups = {k: group for k, (_, group) in components(spoken).items()}
    ids = {r["doc_id"] for r in found}
    assert ids <= spoken.keys() and len({groups[k] for k in ids}) == len(ids)
    copies = Counter(r["doc_id"] for r in found)
    assert max(copies.values()) <= 2
