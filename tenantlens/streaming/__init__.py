"""Structured Streaming jobs over Parquet file sources.

A watermark bounds state by dropping late rows, which is unacceptable for an audit trail. These jobs
instead merge each micro-batch into stored tables in idempotent steps: memory stays bounded, late
data is never dropped, and replaying a batch after a restart is a no-op. The live traffic feed is
the one exception, trading completeness for latency.
"""
