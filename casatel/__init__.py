"""casatel: Spark-native smart-home sensor telemetry.

Temperature, humidity and motion readings arrive as raw JSON batches or as
message-broker records. The library decodes and validates them, quarantines
bad records, stores the rest in month-partitioned tables, and computes window
statistics, trends, latest state, location activity, alerts, data quality and
ingest health as DataFrame and Structured Streaming jobs.

Layout:
  sources/    table schemas, readers and the month-partitioned table store
  functions/  Column-expression helpers (JSON decoding, time parsing, exact means)
  operators/  DataFrame -> DataFrame operators
  plans/      whole jobs taking (spark, root): read the tables, run operators, write
  streaming/  Structured Streaming forms of the ingest, analytics and state jobs
"""

__version__ = "0.1.0"
