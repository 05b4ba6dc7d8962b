"""Exact top-k search by inner product: a ball tree per shard, searched by branch and bound.

Every ball has a centre c and a radius r, so a query q scores at most q.c + |q| r inside it. A search starts at the root
ball, always opens the ball with the highest bound next, and stops once that bound lies below the k-th best score so far.
In the first pass every query searches one shard. Its k-th score is shared with the second pass over all other shards,
which rules out many of their balls, and whole shards by their root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.session import cut_lineage

SHARD_ROWS = 16_384
QUERY_BLOCK = 4_096
LEAF_ROWS = 128
_FOUND = "query_id long, vec_id long, score double"


class BallTree:
    """Vectors halved along the direction of their farthest one until at most ``LEAF_ROWS`` are left.

    Node 0 is the root. ``children`` holds the numbers of both halves of each node, or zeros for the nodes in ``leaves``.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.leaves: dict[int, np.ndarray] = {}
        balls: list[tuple[np.ndarray, float]] = []
        nodes, children = [np.arange(len(ids))], []
        for node, rows in enumerate(nodes):  # grows as nodes are split
            centre = vectors[rows].mean(axis=0)
            away = vectors[rows] - centre
            distances = (away**2).sum(axis=1)
            balls.append((centre, float(np.sqrt(distances.max()))))
            if len(rows) <= LEAF_ROWS:
                self.leaves[node] = rows
                children.append((0, 0))
                continue
            order = np.argsort(away @ away[distances.argmax()], kind="stable")
            children.append((len(nodes), len(nodes) + 1))
            nodes += np.array_split(rows[order], 2)
        self.centres, self.radii = np.array([c for c, _ in balls]), np.array([r for _, r in balls])
        self.children, self.bounds_taken = np.array(children), 0

    def _bounds(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """The highest score that each query can have in the balls of its row of ``nodes``."""
        self.bounds_taken += nodes.size
        bounds = np.einsum("qd,qnd->qn", queries, self.centres[nodes]) + np.linalg.norm(queries, axis=1)[:, None] * self.radii[nodes]
        return bounds + 1e-9 * (1 + np.abs(bounds))  # rounding must not rule a ball out

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> Iterator[tuple]:
        """For each query the (score, vec_id) pairs that can be among its k best; ``floor``: a k-th score known before."""
        best_scores = np.full((len(queries), k), -np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        waiting = np.full((len(queries), len(self.radii)), -np.inf)  # bounds of the balls that a query can open next
        waiting[:, [0]] = self._bounds(np.zeros((len(queries), 1), int), queries)
        active = np.arange(len(queries))
        while True:
            nodes = waiting[active].argmax(axis=1)
            bounds = waiting[active, nodes]
            going = (bounds > -np.inf) & (bounds >= np.maximum(best_scores[active, -1], floor[active]))
            active, nodes = active[going], nodes[going]
            if not len(active):
                break
            inner = self.children[nodes, 0] > 0
            if inner.any():  # the others wait, so that more queries share a leaf
                who, halves = active[inner], self.children[nodes[inner]]
                waiting[who, nodes[inner]] = -np.inf
                waiting[who[:, None], halves] = self._bounds(halves, queries[who])
                continue
            waiting[active, nodes] = -np.inf
            order = np.argsort(nodes, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1):
                who, rows = active[at], self.leaves[int(nodes[at[0]])]
                scores = queries[who] @ self.vectors[rows].T
                scores[self.ids[rows] == query_ids[who, None]] = -np.inf
                better = scores.max(axis=1) >= np.maximum(best_scores[who, -1], floor[who])
                who, scores = who[better], scores[better]
                ids = np.broadcast_to(self.ids[rows], scores.shape)
                scores = np.hstack([best_scores[who], scores])
                ids = np.hstack([best_ids[who], ids])
                top = np.lexsort((ids, -scores), axis=1)[:, :k]
                best_scores[who], best_ids[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)
        keep = np.isfinite(best_scores) & (best_scores >= floor[:, None])
        for i in np.flatnonzero(keep.any(axis=1)):
            yield query_ids[i], best_ids[i][keep[i]], best_scores[i][keep[i]]


def _search(shards: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Every (shard, block) group of queries against its shard's rows."""

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = BallTree(rows["vec_id"].to_numpy(), np.array(rows["vector"].tolist(), np.float64))
        found = list(tree.search(queries["query_id"].to_numpy(), np.array(queries["vector"].tolist(), np.float64), k,
                                 queries["floor"].to_numpy()))
        return pd.DataFrame({"query_id": np.repeat([q for q, *_ in found], [len(i) for _, i, _ in found]).astype(np.int64),
                             "vec_id": np.concatenate([i for _, i, _ in found] or [np.empty(0, np.int64)]),
                             "score": np.concatenate([s for *_, s in found] or [np.empty(0)])})

    return shards.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, _FOUND)


def top_k(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both tables have (vec_id, vector). Ties go to the smaller vec_id, and a query's own row is no candidate. Vectors that
    are null, empty, or hold a null or non-finite component take no part; all others have one length. Each vec_id names one
    row: of rows that share one, the queries' results are ranked together.
    """
    finite = F.expr("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    rows = cut_lineage(rows.select("vec_id", F.col("vector").cast("array<double>")).filter(finite))
    queries = cut_lineage(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").cast("array<double>")).filter(finite))
    shard_count, query_count = -(-rows.count() // SHARD_ROWS) or 1, queries.count()
    placed = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shard_count)).cast("int"))
    homes = queries.withColumn("home", F.pmod(F.xxhash64("query_id"), F.lit(shard_count)).cast("int"))

    def search(asked: DataFrame, queries_a_shard: int) -> DataFrame:
        """Search the shards in blocks of queries; a shard's rows go to each of its blocks."""
        blocks = -(-queries_a_shard // QUERY_BLOCK) or 1
        block = F.pmod(F.xxhash64("query_id", F.lit("block")), F.lit(blocks)).cast("int")
        copies = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return _search(copies, asked.withColumn("block", block), k)

    first = cut_lineage(search(homes.withColumnRenamed("home", "shard").withColumn("floor", F.lit(float("-inf"))), query_count // shard_count))
    floors = first.groupBy("query_id").agg(F.min("score").alias("low"), F.count("*").alias("n"))
    floor = F.when(F.col("n") >= k, F.col("low")).otherwise(float("-inf")).alias("floor")
    known = homes.join(floors, "query_id", "left").select("query_id", "vector", "home", floor)
    others = known.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1)))).filter("shard <> home").drop("home")
    found = first.unionByName(search(others, query_count))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
