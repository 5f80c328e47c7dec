"""pitwall: racing-results analytics on stock Apache Spark.

The package loads dated deliveries of eight racing feeds into typed tables, keeps
them current with keyed upserts, versions changeable tables, and computes race
results, season standings and era-neutral rankings as DataFrame functions.

Layout:
    sources    feed schemas, readers of delivered tables and raw files, writers of raw files
    functions  column expressions (timestamps, lap-time text, names, month names)
    operators  reusable DataFrame operators: dedupe, upsert, merge, versioned tables, graph
    plans      the jobs: ingestion, presentation tables, analyses, audits, models
    streaming  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
