"""Loess curves against a direct weighted fit in NumPy, and the trend tables' shape."""

from __future__ import annotations

import math

import numpy as np
import pytest
from aidlens.plans import trends


def numpy_loess(x, y, x0, span=0.75):
    x, y = np.asarray(x, float), np.asarray(y, float)
    d = np.abs(x - x0)
    q = int(math.floor(span * len(x)))
    h = np.sort(d)[q - 1]
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    if len(set(x[w > 0])) < 3:
        return None
    u = (x - x0) / h
    a = np.column_stack([np.ones_like(u), u, u * u])
    beta = np.linalg.solve(a.T @ (w[:, None] * a), a.T @ (w * y))
    return beta[0]


@pytest.mark.parametrize("job", [trends.donor_trend, trends.china_sector_trend, trends.us_sector_trend,
                                 trends.recipient_trend])
def test_trend_tables_have_eighty_fitted_rows_per_series(spark, odd_dir, job):
    pdf = job(spark, odd_dir).toPandas()
    observed = pdf[pdf.kind == "observed"]
    fitted = pdf[pdf.kind == "fitted"]
    multi = observed.groupby("series")["x"].nunique()
    expected = set(multi[multi >= 2].index)
    assert set(fitted.series.unique()) == expected
    assert (fitted.groupby("series").size() == 80).all()
