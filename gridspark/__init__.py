"""gridspark: Spark analytics for a wholesale electricity market and its grid-scale batteries.

Layers:

* ``gridspark.functions`` -- Column expressions (market time, service groups, display labels,
  per-day array reducers).
* ``gridspark.sources`` -- raw table reads with declared schemas, range reads, CSV and ZIP folder scans.
* ``gridspark.operators`` -- lazy ``DataFrame -> DataFrame`` measures: price statistics, grid
  balances, the revenue index, fleet capacity as of a date.
* ``gridspark.plans`` -- jobs over a folder of raw tables: curation, KPI reports, chart tables.
* ``gridspark.streaming`` -- Structured Streaming versions of the price and net-load jobs.
"""

__version__ = "0.1.0"
