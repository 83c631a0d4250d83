"""Structured Streaming jobs over arriving manifests and the live transfer log.

Each job reads a streaming DataFrame (any file or message source the caller
opens), keeps its progress in a checkpoint folder, and writes a table that a
restart never double counts: file sinks (exactly once through their commit
log) or idempotent upserts into a stored table from ``foreachBatch``.
"""
