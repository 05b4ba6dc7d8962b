"""Panel regressions with an intercept per group and per period, and standard errors clustered by group.

Group intercepts vanish when every variable is taken as its difference from the group's mean. Period intercepts stay as
indicator variables, which are few and are centred in the same way; this holds for unbalanced panels too. Each group is then
reduced to its sums of products. Their total gives the estimates, and because a group's part of the clustered errors is a
product of the same sums with the solution, no second pass over the rows is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.operators.ols import ALIAS_TOLERANCE, ModelSpec
from aidlens.operators.special import t_two_sided_p
from aidlens.session import cut_lineage

_RESULT = "model string, term string, estimate double, std_error double, t_value double, p_value double, n_obs long, n_countries long"


def _square(upper: Sequence[float], size: int) -> np.ndarray:
    out = np.zeros((size, size))
    out[np.triu_indices(size)] = upper
    return out + np.triu(out, 1).T


def _solve(total: np.ndarray, periods: int) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """From the summed products of [period indicators, predictors, response]: the predictors that stay, their estimates,
    how each follows from the variables net of the periods (columns), and how the residual does."""
    size = len(total)
    scale = np.sqrt(np.diag(total).clip(0))
    unit = total / np.outer(np.where(scale > 0, scale, 1), np.where(scale > 0, scale, 1))
    kept: list[int] = []
    for i in range(size - 1):
        left = unit[i, i] - (unit[i, kept] @ np.linalg.solve(unit[np.ix_(kept, kept)], unit[kept, i]) if kept else 0)
        if scale[i] > 0 and left > ALIAS_TOLERANCE:
            kept.append(i)
    dummies, terms = [i for i in kept if i < periods], [i for i in kept if i >= periods]

    def less(target: int, by: list[int]) -> np.ndarray:
        """The weights that give ``target`` less its regression on ``by``."""
        out = np.eye(size)[target]
        if by and scale[target] > 0:
            out[by] -= np.linalg.solve(unit[np.ix_(by, by)], unit[by, target]) * scale[target] / scale[by]
        return out

    residual = less(size - 1, kept)
    net = np.array([less(i, dummies) for i in terms]).reshape(len(terms), size).T
    return terms, -residual[terms], net, residual


def fit_two_way(specs: Sequence[ModelSpec], group: str, period: str, periods: Sequence[int]) -> DataFrame:
    """One row per model and predictor: model, term, estimate, std_error, t_value, p_value, n_obs, n_countries.

    Models have the same number of predictors. Rows with a null in a model variable do not count. A term that the
    intercepts and earlier terms determine has nulls, as do all terms of a model without rows.
    """
    width, count = len(specs[0].predictors) + 1, len(periods)
    size = count + width
    stacked = reduce(DataFrame.unionByName, [
        spec.data.dropna(subset=[spec.response, *spec.predictors]).select(
            F.lit(spec.model).alias("model"), F.col(group).alias("group"),
            *[(F.col(period) == p).cast("double").alias(f"v{i}") for i, p in enumerate(periods)],
            *[F.col(c).cast("double").alias(f"v{count + i}") for i, c in enumerate([*spec.predictors, spec.response])])
        for spec in specs])
    own = Window.partitionBy("model", "group")
    centred = stacked.select("model", "group", *[(F.col(f"v{i}") - F.avg(f"v{i}").over(own)).alias(f"v{i}") for i in range(size)])
    products = [F.sum(F.col(f"v{i}") * F.col(f"v{j}")) for i in range(size) for j in range(i, size)]
    groups = cut_lineage(centred.groupBy("model", "group").agg(F.count("*").alias("n"), F.array(*products).alias("products")))
    cells = size * (size + 1) // 2
    totals = groups.groupBy("model").agg(F.sum("n").alias("n"), F.count("*").alias("groups"),
                                         F.array(*[F.sum(F.col("products")[i]) for i in range(cells)]).alias("products"))
    found = {row.model: row for row in totals.collect()}  # one row per model
    solved = {model: _solve(_square(row.products, size), count) for model, row in found.items()}

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums over groups of the products of their scores, by model and pair of terms."""
        sums = {model: np.zeros((len(terms), len(terms))) for model, (terms, *_) in solved.items()}
        for batch in batches:
            for model, upper in zip(batch["model"], batch["products"]):
                _, _, net, residual = solved[model]
                score = net.T @ _square(upper, size) @ residual
                sums[model] += np.outer(score, score)
        yield pd.DataFrame([(model, i, j, v) for model, part in sums.items() for (i, j), v in np.ndenumerate(part)],
                           columns=["model", "i", "j", "value"])

    meat = {model: np.zeros((len(terms), len(terms))) for model, (terms, *_) in solved.items()}
    for row in groups.select("model", "products").mapInPandas(scores, "model string, i int, j int, value double").groupBy(
            "model", "i", "j").agg(F.sum("value").alias("value")).collect():
        meat[row.model][row.i, row.j] = row.value

    out = []
    for spec in specs:
        row = found.get(spec.model)
        n, clusters = (row.n, row.groups) if row else (0, 0)
        tests = {}
        if row:
            terms, estimates, net, _ = solved[spec.model]
            cross = net.T @ _square(row.products, size) @ net
            scale = np.sqrt(np.diag(cross))
            inverse = np.linalg.inv(cross / np.outer(scale, scale)) / np.outer(scale, scale)
            variance = np.diag(inverse @ meat[spec.model] @ inverse)
            for i, estimate, v in zip(terms, estimates, variance):
                error = math.sqrt(v * clusters / (clusters - 1)) if clusters > 1 else None
                t = float(estimate) / error if error else None
                tests[i - count] = (float(estimate), error, t, None if t is None else t_two_sided_p(t, clusters - 1))
        out += [(spec.model, term, *tests.get(i, (None,) * 4), n, clusters) for i, term in enumerate(spec.predictors)]
    return groups.sparkSession.createDataFrame(out, _RESULT)
