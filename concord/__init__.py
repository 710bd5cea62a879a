"""concord: reconcile a bulk company-register snapshot against a live profile feed on Spark.

The package loads raw register lines into a typed register table, rebuilds a
live table from landed profile responses, and compares the two on status,
industry (SIC) code and name.  Every step is a DataFrame plan that Spark
partitions and shuffles; only bounded summaries (totals, top-ten lists) ever
reach the driver.

Layout:

- ``functions``  column expressions: text cleaning, type conversion, JSON access, formatting
- ``sources``    readers for the stored tables and raw deliveries (CSV archives)
- ``sinks``      the versioned table store and the semicolon-separated reports
- ``operators``  DataFrame-to-DataFrame building blocks (conform, classify, pair, check)
- ``plans``      end-to-end jobs (load, refresh, reconcile) and their query entry points
- ``streaming``  Structured Streaming upkeep of the live table and the status check
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
