"""Regression on one predictor in a complete three-way grid, with an intercept for every pair of its keys.

In a grid without gaps the three sets of intercepts can be taken out one after the other: each step subtracts the mean over
one key, and no step undoes an earlier one. What remains is reduced to two sums per cluster, from which both the slope and its
clustered error follow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.operators.special import t_two_sided_p
from aidlens.session import cut_lineage

# What rounding leaves of a predictor that the intercepts determine, as a share of its sum of squares.
_ROUNDING = 1e-20


def fit_balanced_three_way(rows: DataFrame, model: str, models: Sequence[int], keys: Sequence[str], x: str, y: str) -> DataFrame:
    """One row per entry of ``models``: its number, estimate, std_error, t_value, p_value, n_obs, n_countries.

    Each model's rows must hold every combination of the values of its three ``keys`` once. Errors are clustered by the first
    key. All tests are null if the intercepts determine ``x``, and all but the estimate with fewer than three clusters.
    """
    net = rows.select(model, *keys, F.col(x).alias("x"), F.col(y).alias("y"), (F.col(x) * F.col(x)).alias("square"))
    for key in keys:
        others = [model, *[k for k in keys if k != key]]
        means = net.groupBy(*others).agg(F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"))
        net = cut_lineage(net.join(means, others).select(
            model, *keys, (F.col("x") - F.col("mean_x")).alias("x"), (F.col("y") - F.col("mean_y")).alias("y"), "square"))
    clusters = cut_lineage(net.groupBy(model, keys[0]).agg(
        F.count("*").alias("n"), F.sum("square").alias("square"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy")))
    totals = clusters.groupBy(model).agg(F.sum("n").alias("n"), F.count("*").alias("clusters"), F.sum("square").alias("square"),
                                         F.sum("xx").alias("total_xx"), F.try_divide(F.sum("xy"), F.sum("xx")).alias("slope"))
    score = F.col("xy") - F.col("slope") * F.col("xx")
    found = {row[model]: row for row in clusters.select(model, "xx", "xy").join(totals, model).groupBy(
        model, "n", "clusters", "square", "total_xx", "slope").agg(F.sum(score * score).alias("scores")).collect()}  # one per model

    out = []
    for m in models:
        row, tests = found.get(m), [None] * 4
        if row and row.total_xx > _ROUNDING * row.square:
            tests[0], count = row.slope, row.clusters
            if count > 2:
                tests[1] = error = math.sqrt(row.scores * count / (count - 1)) / row.total_xx
                if error > 0:
                    tests[2:] = row.slope / error, t_two_sided_p(row.slope / error, count - 1)
        out.append((m, *tests, row.n if row else 0, row.clusters if row else 0))
    return rows.sparkSession.createDataFrame(
        out, f"{model} int, estimate double, std_error double, t_value double, p_value double, n_obs long, n_countries long")
