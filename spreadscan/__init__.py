"""spreadscan: cross-exchange price analytics on Spark.

The package loads end-of-day and intraday price bars from a market-data REST API,
stores them in a Parquet lake or a JDBC table, moves them over message topics,
converts prices to one currency and reports cross-exchange spreads, in batch and
with Structured Streaming.

Subpackages:

* ``functions``  column expressions (time parsing, windows, JSON checks, message codecs)
* ``sources``    readers and writers (topic store, lake, JDBC, CSV lookups, API fetch)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read a folder of input tables
* ``streaming``  Structured Streaming versions of the quote jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
