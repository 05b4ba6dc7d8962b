"""Reusable DataFrame operators: reshaping, joins, collapses, panel lags, least squares, quantiles and local
regression."""
