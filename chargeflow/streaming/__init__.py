"""Structured Streaming jobs over a live message log.

Each job reads the log as a stream of Parquet files (``readStream``), keeps its progress in a
checkpoint folder so a restart resumes where it stopped, and writes through an exactly-once
sink: Spark's file sink for append-only tables, or ``foreachBatch`` into versioned tables
whose per-batch writes are idempotent when a batch is replayed.
"""
