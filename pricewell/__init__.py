"""Spark-native warehouse and analytics for periodic price statistics.

The library lands raw feeds of consumer price indices and retail fuel prices,
cleans and deduplicates them, models them as a star schema, and derives
year-over-year growth, monthly averages, rankings, correlations, data-quality
checks and CSV extracts. Every step is a DataFrame transformation, so Spark's
optimizer plans it and the work spreads over a cluster.

Subpackages:

* ``functions``  column expressions (rounding, growth, trimming, exact means)
* ``operators``  reusable DataFrame operators (dedupe, growth, ranking, gaps)
* ``sources``    feed readers, delivery validation, snapshots, CSV and tables
* ``plans``      the warehouse models, analytics, checks and extracts
* ``streaming``  continuous landing and cleaning with Structured Streaming
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
