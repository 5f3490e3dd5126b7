"""adpulse: Spark DataFrame jobs for advertising event logs.

The package turns raw comma-separated ad logs into a typed log, reports the
request -> bid -> win -> impression -> click funnel, maps coordinates to
business districts through geohash cells, merges device identifiers into
users and builds tag profiles per user.

Layout:
  schema        the fixed 85-column log layout
  session       SparkSession and scratch-folder helpers
  sources/      readers and writers (text, Parquet, dictionaries, JDBC, key-value push)
  functions/    column expressions (number parsing, metrics, geohash, ids, tags, JSONP)
  operators/    DataFrame -> DataFrame building blocks (funnel, joins, graph, tagging)
  plans/        the named queries and path-to-path jobs built from the operators
  streaming/    Structured Streaming versions of ingest, the area funnel and profiles
"""

__all__ = ["schema"]
