"""Structured Streaming variants: ingest, running counts, rule refresh and scoring.

Every stream keeps its progress in a checkpoint folder and writes through an
exactly-once file sink or an idempotent ``foreachBatch`` (a replayed batch
rewrites the same output), so a stopped query resumes without losing or
repeating input.
"""
