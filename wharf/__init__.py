"""wharf: a PySpark toolkit for landing, cleaning, loading and reporting on messy feeds.

Everything is a plain function over Spark DataFrames and Columns:

* ``wharf.sources`` / ``wharf.sinks``: delimited files, staging folders, catalog tables,
  JDBC, file inventories, partitioned and bucketed loads, upserts.
* ``wharf.functions``: column-level cleaning (dates, numbers, codes, JSON, tags).
* ``wharf.operators``: relational helpers, statistics, data-quality profiles, text counts
  and a versioned cell store kept as a long Parquet table.
* ``wharf.plans``: end-to-end jobs (workforce integration, hospital-stay warehouse,
  hospital-quality mart, store sales, landing-folder ingestion).
* ``wharf.streaming``: Structured Streaming jobs over topic archives and watched folders.
"""

__version__ = "0.1.0"
