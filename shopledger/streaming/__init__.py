"""Structured Streaming versions of the continuous jobs.

Each stream reads a folder (or file) of Parquet feed files with the feed's
fixed schema and keeps its progress in a checkpoint below the shared folder, so
a restart resumes without loss or double counting. Sinks are idempotent per
micro-batch: each run of a batch writes a new attempt folder and records it, and
readers use only the recorded attempt, so nothing is counted twice and nothing
earlier is overwritten.
"""
