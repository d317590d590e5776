"""Incremental loads on Structured Streaming.

Each stream reads new source files as they land, and applies every
micro-batch with ``foreachBatch`` through the same idempotent writers as the
batch jobs: a micro-batch that is replayed after a failure rewrites exactly
the partitions it wrote before, so the checkpoint plus the writers give
exactly-once results across stops and restarts.
"""
