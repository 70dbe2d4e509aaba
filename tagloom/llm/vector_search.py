"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards of bounded size. Each shard is a KD-tree: nodes are split at the
median of their widest dimension and know the tight box around their vectors. No
vector in a box can score higher with a query than the box's best corner, so a search
visits the most promising boxes first and stops when none can beat the k-th best score. That
score is first found in one shard for each query and then handed on to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
LEAF = 256
_FOUND = "query_id long, vec_id long, score double"


class Tree:
    """A KD-tree over the rows of ``vectors``; ``ids`` break ties, smaller first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high, self.least, self.children, self.rows = [], [], [], [], []
        if len(ids):
            self._add(np.arange(len(ids)))

    def _add(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        node = len(self.rows)
        low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.least.append(int(self.ids[rows[0]]))
        self.children.append(())
        self.rows.append(None)
        if len(rows) <= LEAF or not (high > low).any():
            self.rows[node] = rows
            return node
        # Ranks instead of values, so that equal values are split too.
        order = np.argsort(own[:, int(np.argmax(high - low))], kind="stable")
        half = len(rows) // 2
        self.children[node] = (self._add(np.sort(rows[order[:half]])), self._add(np.sort(rows[order[half:]])))
        return node

    def search(self, query_id: int, query: np.ndarray, k: int, floor: float = -np.inf) -> list[tuple[float, int]]:
        """Up to k (score, id) with scores of at least ``floor``, best first, without ``query_id`` itself."""
        if not self.rows:
            return []
        best: list[tuple[float, int]] = []  # a heap with the worst on top; ids negated

        def bound(node: int) -> float:
            return float(np.maximum(query * self.low[node], query * self.high[node]).sum())

        waiting = [(-bound(0), self.least[0], 0)]
        while waiting:
            limit, least, node = heapq.heappop(waiting)
            worst = best[0] if len(best) == k else (floor, -np.inf)
            if -limit < worst[0]:
                break
            if (-limit, -least) < worst:
                continue
            if self.rows[node] is None:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bound(child), self.least[child], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            near = np.flatnonzero(scores >= worst[0])
            # At most k + 1 rows of a leaf can matter, one of which may be the query; rows are in id order.
            near = near[np.argsort(-scores[near], kind="stable")[:k + 1]]
            for score, vec_id in zip(scores[near].tolist(), self.ids[rows[near]].tolist(), strict=True):
                if vec_id != query_id:
                    if len(best) < k:
                        heapq.heappush(best, (score, -vec_id))
                    elif (score, -vec_id) > best[0]:
                        heapq.heapreplace(best, (score, -vec_id))
        return [(score, -negated) for score, negated in sorted(best, reverse=True)]


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows of ``size`` numbers; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def _search_shard(k: int):
    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        size = max([0, *map(len, queries["vector"]), *map(len, shard["vector"])])
        tree = Tree(shard["vec_id"].to_numpy(np.int64), _matrix(shard["vector"], size))
        rows = []
        for query_id, query, floor in zip(queries["query_id"].tolist(), _matrix(queries["vector"], size),
                                          queries["floor"].tolist(), strict=True):
            rows += [(query_id, vec_id, score) for score, vec_id in tree.search(query_id, query, k, floor)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k rows of ``vectors`` (vec_id, vector) with the highest inner product for every row of ``queries``.

    query_id, rank (from 1), vec_id and score; equal scores go to the smaller vec_id, and a query
    doesn't find vectors of its own id. Vectors that are null, or hold a null or a number that isn't
    finite, take no part, nor do rows without an id. Rows that repeat an id count once.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.transform("vector", lambda x: x.cast("double"))
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
                .filter(F.col("vec_id").isNotNull() & sound).dropDuplicates(["vec_id"]))

    vectors = stage(usable(vectors), "vectors")
    queries = stage(usable(queries), "queries")
    shards = vectors.count() // SHARD_VECTORS + 1
    blocks = queries.count() // BLOCK_QUERIES + 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    held = vectors.select(shard.alias("shard"), "vec_id", "vector",
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector", shard.alias("home"), block.alias("block"))

    def search(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
                .applyInPandas(_search_shard(k), _FOUND))

    first = stage(search(asked.select(F.col("home").alias("shard"), "block", "query_id", "vector",
                                      F.lit(float("-inf")).alias("floor"))), "home-shard-matches")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = (asked.join(floors, "query_id", "left")
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
              .filter("shard <> home")
              .select("shard", "block", "query_id", "vector",
                      F.coalesce("floor", F.lit(float("-inf"))).alias("floor")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(search(others)).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
