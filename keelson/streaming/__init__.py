"""Structured Streaming jobs: incremental scoring, loading and histograms.

Each job reads a table as a file stream, keeps exactly-once results through
the file sink's commit log or idempotent per-batch writes, and checkpoints
its progress so that a stopped job resumes where it left off.
"""
