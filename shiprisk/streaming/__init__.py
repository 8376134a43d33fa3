"""Structured Streaming versions of ingestion, deduplication, scoring and hourly
monitoring.  Every query writes through an exactly-once sink (the file sink
with its commit log, or an idempotent foreachBatch merge) and keeps its
progress in a checkpoint folder, so it resumes after a stop without loss or
duplicates."""
