"""One regression refitted with every subset of its controls, from a single pass over the rows.

Which rows a subset can use depends only on which controls they lack. Rows are therefore summed per pattern of missing
controls: their count, sums and sums of products, all taken from the same centre. A subset's moments are the total of the
patterns that have all its controls, so hundreds of fits cost no more passes than one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.operators.ols import ModelSpec, solve_moments

_RESULT = ("model string, controls string, n_controls int, n_obs long, estimate double, std_error double, t_value double, "
           "p_value double")
# Variation below these shares of a variable's squared distance to the centre, and of its squared mean, is rounding.
_ROUNDING, _ROUNDING_OF_MEAN = 1e-13, 1e-28


def fit_subsets(specs: Sequence[ModelSpec]) -> DataFrame:
    """Tests of each model's first predictor, for every subset of the other predictors.

    One row per model and subset: model, controls (names joined by ``+``), n_controls, n_obs, estimate, std_error, t_value,
    p_value. A fit uses the rows without a null in the response, the first predictor and the subset. Models must have the same
    number of predictors. The tests are null where the first predictor doesn't vary, or no row is left.
    """
    size = len(specs[0].predictors) + 1
    names = {spec.model: spec.predictors for spec in specs}
    rows = reduce(DataFrame.unionByName, [
        spec.data.dropna(subset=[spec.response, spec.predictors[0]]).select(F.lit(spec.model).alias("model"), *[
            F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate([spec.response, *spec.predictors])]) for spec in specs])
    centres = rows.groupBy("model").agg(*[F.coalesce(F.avg(f"v{i}"), F.lit(0.0)).alias(f"m{i}") for i in range(size)])
    missing = sum((F.when(F.col(f"v{i}").isNull(), 1 << (i - 2)).otherwise(0) for i in range(2, size)), F.lit(0))
    away = rows.join(F.broadcast(centres), "model").select(  # one centre per model
        "model", missing.alias("missing"), *[F.coalesce(F.col(f"v{i}") - F.col(f"m{i}"), F.lit(0.0)).alias(f"d{i}") for i in range(size)])
    patterns = away.groupBy("model", "missing").agg(
        F.count("*").alias("n"), F.array(*[F.sum(f"d{i}") for i in range(size)]).alias("sums"),
        F.array(*[F.sum(F.col(f"d{i}") * F.col(f"d{j}")) for i in range(size) for j in range(size)]).alias("products"))
    every = rows.sparkSession.createDataFrame([(model,) for model in names], "model string")
    patterns = every.join(patterns, "model", "left").join(
        centres.select("model", F.array(*[f"m{i}" for i in range(size)]).alias("centre")), "model", "left")

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        model = frame["model"].iloc[0]
        first, *controls = names[model]
        frame = frame.dropna(subset=["n"])
        lacking, counts = frame["missing"].to_numpy(int), frame["n"].to_numpy(int)
        sums = np.array(frame["sums"].tolist()).reshape(-1, size)
        products = np.array(frame["products"].tolist()).reshape(-1, size, size)
        out = []
        for chosen in (c for k in range(len(controls) + 1) for c in combinations(range(len(controls)), k)):
            use = (lacking & sum(1 << i for i in chosen)) == 0
            n, test = int(counts[use].sum()), {}
            if n:
                at = [0, 1, *[i + 2 for i in chosen]]
                total, raw = sums[use].sum(axis=0)[at], products[use].sum(axis=0)[np.ix_(at, at)]
                means = np.array(frame["centre"].iloc[0])[at] + total / n
                cross = raw - np.outer(total, total) / n
                still = np.diag(cross) <= np.maximum(_ROUNDING * np.diag(raw), _ROUNDING_OF_MEAN * n * means**2)
                still[0] = False
                cross[still, :] = cross[:, still] = 0
                test = solve_moments({"model": model, "predictors": [first, *[controls[i] for i in chosen]], "n_all": n, "n": n,
                                      "means": means, "cov_upper": cross[np.triu_indices(len(at))] / n})[1]
            out.append((model, "+".join(controls[i] for i in chosen), len(chosen), n,
                        *[test.get(c) for c in ("estimate", "std_error", "t_value", "p_value")]))
        return pd.DataFrame(out, columns=[field.split()[0] for field in _RESULT.split(", ")])

    # At most one row per pattern of missing controls and model.
    return patterns.groupBy("model").applyInPandas(solve, _RESULT)
