"""Structured Streaming versions of the continuous jobs.

Each job reads landed Parquet files as a stream with a declared schema and
writes through a checkpointed sink, so a restart resumes from the last
committed micro-batch.  Sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers that are idempotent per batch (a replayed batch
rewrites the same folder or upserts the same rows).
"""
