"""Structured Streaming forms of the incremental jobs.

Deliveries arrive as files in a landing folder, one ``file_date=<date>`` folder
per delivery. Each stream keeps its progress in a checkpoint folder, so a
restart resumes after the last finished micro-batch, and every batch write is
idempotent, so a batch replayed after a failure changes nothing more.
"""
