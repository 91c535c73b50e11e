"""Exact search for the vectors with the largest inner products.

The vectors are dealt to shards. Each shard puts its own into a ball tree and
answers all queries by branch and bound: a node with centre c and radius r can't
hold a vector whose product with q exceeds q.c + |q| r, so nodes are visited in
the order of that bound and left out once it is below the query's k-th best
score so far. A first round searches one shard for each query; its k-th score is
then the starting bound in every other shard.

Queries go through the tree together in blocks, so the products at the leaves
are matrix products.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import staged

SHARD_ROWS = 10_000
#: Queries that one task answers for one shard, and that go through its tree together.
TASK_QUERIES = 20_000
QUERY_BLOCK = 1_000
LEAF_ROWS = 512
_EXACT = float(1 << 53)
_FOUND = "query_id long, query_row long, vec_id long, score long"


@dataclass
class Node:
    """A ball around the vectors rows; a leaf has no halves."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[Node, Node] | None = None


def ball_tree(vectors: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Node:
    """Split the rows between two far points until at most leaf_rows are left or all are equal."""
    own = vectors[rows].astype(float)
    centre = own.mean(0)
    apart = np.linalg.norm(own - centre, axis=1)
    node = Node(rows, centre, float(apart.max()))
    if len(rows) > leaf_rows and node.radius > 0:
        one = own[apart.argmax()]
        other = own[np.linalg.norm(own - one, axis=1).argmax()]
        order = np.argsort(own @ (other - one), kind="stable")
        half = len(rows) // 2
        node.halves = (ball_tree(vectors, rows[order[:half]], leaf_rows), ball_tree(vectors, rows[order[half:]], leaf_rows))
    return node


def search(tree: Node, vectors: np.ndarray, ids: np.ndarray, numbers: np.ndarray, queries: np.ndarray, query_numbers: np.ndarray, k: int, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the rows and scores of its k best vectors that reach bounds, the query's own row left out.

    Ties go to the smaller id.
    """
    exact = max(1.0, np.abs(vectors).max(initial=0)) * max(1.0, np.abs(queries).max(initial=0)) * vectors.shape[1] < _EXACT
    data, asked = (vectors.astype(float), queries.astype(float)) if exact else (vectors, queries)
    lengths = np.linalg.norm(queries.astype(float), axis=1)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
    kth = bounds.astype(float)

    def reach(node: Node, who: np.ndarray) -> np.ndarray:
        bound = queries[who] @ node.centre + lengths[who] * node.radius
        return bound + 1e-6 * (1 + np.abs(bound) + lengths[who] * np.linalg.norm(node.centre))

    everyone = np.arange(len(queries))
    waiting = [(0.0, 0, tree, everyone, reach(tree, everyone))]
    made = 0
    while waiting:
        _, _, node, who, bound = heapq.heappop(waiting)
        who = who[bound >= kth[who]]
        if not len(who):
            continue
        if node.halves:
            for half in node.halves:
                made += 1
                above = reach(half, who)
                heapq.heappush(waiting, (-float(above.max()), made, half, who, above))
            continue
        scores = np.rint(asked[who] @ data[node.rows].T).astype(np.int64)
        same = query_numbers[who][:, None] == numbers[node.rows]
        good = (scores >= kth[who][:, None]) & ~same
        for at in np.flatnonzero(good.any(1)):
            q = who[at]
            rows = np.concatenate([found[q][0], node.rows[good[at]]])
            score = np.concatenate([found[q][1], scores[at][good[at]]])
            best = np.lexsort((ids[rows], -score))[:k]
            found[q] = rows[best], score[best]
            if len(best) == k:
                kth[q] = max(kth[q], score[best[-1]])
    return found


def shard_search(k: int, leaf_rows: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function from one shard's vectors and a block of queries to each query's best in the shard."""

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(queries):
            data, ids, numbers = np.stack(vectors["vector"]), vectors["vec_id"].to_numpy(), vectors["number"].to_numpy()
            tree = ball_tree(data, np.arange(len(data)), leaf_rows)
            for start in range(0, len(queries), QUERY_BLOCK):
                block = queries.iloc[start : start + QUERY_BLOCK]
                best = search(tree, data, ids, numbers, np.stack(block["vector"]), block["number"].to_numpy(), k, block["bound"].to_numpy())
                for query, number, (rows, scores) in zip(block["vec_id"], block["number"], best):
                    out.append(pd.DataFrame({"query_id": query, "query_row": number, "vec_id": ids[rows], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({c.split()[0]: np.empty(0, np.int64) for c in _FOUND.split(", ")})

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k largest inner products.

    vectors has vec_id, number (different for each row) and vector,
    array<long> of one length; queries are some of its rows, and no row is an
    answer to itself. All answers, if there are fewer than k; ties go to the
    smaller vec_id. Scores must fit 64 bits. Both are read several times.
    """
    shards, blocks = (max(1, -(-rows.count() // most)) for rows, most in ((vectors, shard_rows), (queries, TASK_QUERIES)))
    home, block = F.pmod("number", F.lit(shards)), F.pmod(F.xxhash64("number"), F.lit(blocks)).alias("block")
    stored = vectors.select("*", home.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"))

    def searched(asked: DataFrame) -> DataFrame:
        fresh = stored.select([F.col(c).alias(c) for c in stored.columns])  # or it would be taken for the queries' own table
        return fresh.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(shard_search(k, leaf_rows), _FOUND)

    anything = F.lit(-float("inf"))
    found = searched(queries.select("*", home.alias("shard"), block, anything.alias("bound")))
    if shards > 1:
        found = staged(found, "home-answers")
        bounds = found.groupBy(F.col("query_row").alias("number")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("bound"))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"), lambda s: s != home)
        rest = queries.join(bounds, "number", "left").select(*queries.columns, F.explode(others).alias("shard"), block, F.coalesce("bound", anything).alias("bound"))
        found = found.unionByName(searched(rest))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
