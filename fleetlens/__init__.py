"""fleetlens: Spark jobs that validate, store and report on the logs of a server fleet.

The library is organised by what a data team runs:

* ``fleetlens.sources``   reading raw deliveries with declared schemas, and the
  server-partitioned Parquet store (append, scan, upsert).
* ``fleetlens.functions`` column helpers: zone-free wall-clock arithmetic on
  ``timestamp_ntz`` values and text normalisation.
* ``fleetlens.operators`` DataFrame-in, DataFrame-out building blocks: row
  validation and key enforcement, health, traffic, session, error and security
  reports, data-quality audits and detector scoring.
* ``fleetlens.plans``     runnable jobs of ``(spark, source_dir)`` that read a
  delivery and produce one report or maintain one stored table.
* ``fleetlens.streaming`` Structured Streaming versions of the maintenance jobs.
"""

__version__ = "0.1.0"
