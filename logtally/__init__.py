"""logtally: event-log analytics on Spark DataFrames, SQL and Structured Streaming.

Turns raw topic archives and text logs into phone top-up reports, ad-click
rankings and keyed word counts, in batch and as streams.

Subpackages:
  functions  column expressions (splitting, compact time codes, buckets, rates)
  sources    readers for topic archives, line files, replayable streams
  operators  DataFrame -> DataFrame building blocks (parsing, measures, counts)
  plans      whole jobs over a data folder: one function per report
  streaming  Structured Streaming jobs with idempotent sinks
  sinks      table, counter, snapshot, merge, JDBC and console writers
"""

__version__ = "0.1.0"
