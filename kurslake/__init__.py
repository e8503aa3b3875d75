"""kurslake: daily stock-market ingest and analysis as Spark DataFrame jobs.

The library turns raw inputs of a stock-market ingest -- fetched listing and
detail pages, replies of a price-chart service, price files kept on disk and
rows scraped off price-history pages -- into typed tables of instruments,
bars and dividends, and computes closing-price statistics and rankings for
every symbol at once.

Layout:

* ``sources``   -- reading and writing tables and stored files
* ``functions`` -- column expressions and small per-row helpers
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs composed from operators
* ``streaming`` -- Structured Streaming versions of the chart jobs
* ``jobs``      -- one entry point per job, taking ``(spark, tables_dir)``
"""

__all__ = ["session"]
