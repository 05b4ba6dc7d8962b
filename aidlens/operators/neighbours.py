"""The nearest other rows of every row, by Euclidean distance, compared block by block."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def nearest(points: DataFrame, key: str, features: Sequence[str], k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(key, peer, rank) with the ``k`` nearest other rows of each row, fewer if there are no more; equal distances by peer.

    Keys are unique text and features are never null. Each task compares one block of rows with another, so memory is bounded
    by the block size, and a row leaves a task with ``k`` candidates at most.
    """
    blocks = -(-points.count() // block_rows) or 1
    own = points.select(F.col(key).alias("key"), F.array(*[F.col(c).cast("double") for c in features]).alias("at"),
                        F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = own.select("key", "at", F.col("block").alias("a"), every.alias("b"))
    others = own.select("key", "at", every.alias("a"), F.col("block").alias("b"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"key": [], "peer": [], "distance": []}).astype({"key": str, "peer": str})
        right = right.sort_values("key")
        x, y = np.array(left["at"].tolist()), np.array(right["at"].tolist())
        distance = sum((x[:, i, None] - y[None, :, i]) ** 2 for i in range(x.shape[1]))
        distance[left["key"].to_numpy()[:, None] == right["key"].to_numpy()[None, :]] = np.inf
        best = np.argsort(distance, axis=1, kind="stable")[:, :k]
        out = pd.DataFrame({"key": np.repeat(left["key"].to_numpy(), best.shape[1]), "peer": right["key"].to_numpy()[best.ravel()],
                            "distance": np.take_along_axis(distance, best, axis=1).ravel()})
        return out[np.isfinite(out["distance"])]

    found = rows.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInPandas(compare, "key string, peer string, distance double")
    rank = F.row_number().over(Window.partitionBy("key").orderBy("distance", "peer"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("key").alias(key), "peer", "rank")
