"""tidemark: daily price and web-session data work as Spark DataFrame jobs.

The package turns quote-API payloads, one-day column batches and staged CSV
files into typed, validated tables; loads them repeatably (keyed upsert, full
refresh, one-day replacement, file-once append); summarises web sessions; and
fits per-symbol random-walk-with-drift forecasts with prediction intervals.

Layout:
  functions/  Column-level helpers (dates, number and CSV text rules).
  sources/    Readers and parsers: tables, quote payloads, column batches, CSV lines.
  operators/  DataFrame-in, DataFrame-out building blocks.
  sinks/      Writers with staging so a failed job leaves the target unchanged.
  plans/      End-to-end queries and jobs, each callable as f(spark, tables_dir).
  streaming/  Incremental versions of the loads on Structured Streaming.
"""

__version__ = "0.1.0"
