"""ingot: a Spark-native warehouse for precious-metal trading orders.

The package turns an append-only landing table of orders into a star schema
with gapless surrogate keys, daily reports, type 2 histories and data-quality
checks.  Every operation is a function from DataFrames to DataFrames, so the
same code serves a one-day refresh, a full rebuild and a streaming driver.

Sub-packages:

* ``sources``   -- reading and writing the landing table, the source table,
  the provider registry and JDBC databases with declared schemas.
* ``functions`` -- column expressions: labels, safe ratios, position rules.
* ``operators`` -- reusable building blocks: deduplication, gapless keys,
  upserts and schema evolution, type 2 history, row checks.
* ``plans``     -- the warehouse models built from those blocks: staging,
  dimensions, fact, reports, histories, quality suite, maintenance.
* ``streaming`` -- Structured Streaming forms of ingest, deduplication and
  reports, and the micro-batch warehouse refresh.
* ``jobs``      -- one entry point per published query, taking a Spark
  session and the folder holding the tables.
"""

__version__ = "0.1.0"
