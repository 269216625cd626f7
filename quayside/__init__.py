"""quayside: batch and incremental data jobs expressed as Spark DataFrame plans.

The package is organised by layer:

* ``sources``   readers and writers (CSV, JSON, Parquet, catalog tables, HTTP, JDBC)
* ``functions`` column expressions (JSON payloads, timestamps, CSV text, Unicode keys)
* ``operators`` DataFrame -> DataFrame building blocks (filters, gates, keyed tables,
  dense serials, upserts, gap finding)
* ``streaming`` Structured Streaming jobs (file arrival, windowed state, latest-per-key)
* ``plans``     end-to-end jobs over named tables, each a function ``(spark, root)``

Every job reads its inputs from ``root`` (a folder of ``<table>.parquet`` datasets) and
keeps any files it writes under the session's shared checkpoint folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
