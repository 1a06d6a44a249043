"""wardflow: hospital analytics on Apache Spark, from landed files to gold tables.

Layers:

* ``sources``   landing, ingestion and table sinks (CSV, JSON Lines, Parquet tables)
* ``functions`` column expressions shared by every job (risk band, stay, audit fields)
* ``operators`` reusable DataFrame operators (dedup, quality rules, keyed scans, quantiles)
* ``plans``     the batch jobs: silver cleaning, gold marts, audit reports, finance
* ``streaming`` the incremental jobs built on Structured Streaming
"""

__version__ = "0.1.0"
