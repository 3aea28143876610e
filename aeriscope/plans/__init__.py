"""The named analyses over the environmental tables.

sensor (cleaning, quality, positions, resampling, distributions), indoor
(correlations and the derived daily table), health, energy, global_air,
combined (cross-table joins and checks) and reports. Each analysis is a
function of (spark, folder of tables); most have beside them a DuckDB SQL
statement of what they return, used by the tests.
"""
