"""Reusable DataFrame operators.

series (positions, interpolation, prior maxima), resample, profile, stats,
distribution, quantiles, ranking, joins, reshape, quality, merge, columns and
timeseries. Each takes and returns DataFrames and adds no Python UDF.
"""
