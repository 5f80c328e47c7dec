"""The jobs: ingestion, presentation tables, analyses, audits and models.

Each module holds pure DataFrame functions plus ``*_job(spark, source_dir, ...)``
entry points that read the delivered feed tables from a folder and return the
result as a DataFrame.
"""
