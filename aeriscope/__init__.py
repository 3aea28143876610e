"""aeriscope: environmental-data analytics on Spark DataFrames.

The package turns raw exports of indoor air sensors, health-impact records,
building energy meters and city air quality into clean series, profiles,
statistics and reports. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code runs on a laptop
and on a cluster.

Layout:

- ``functions``: column expressions (parsing, sentinels, labels, noise).
- ``sources``: CSV reading, table catalogs and required-input checks.
- ``operators``: reusable DataFrame operators (profiles, statistics,
  ordered-series work, resampling, ranking, joins, data quality, merges).
- ``plans``: the named analyses over the environmental tables.
- ``streaming``: Structured Streaming ingest and incremental aggregates.
"""

__version__ = "0.1.0"
