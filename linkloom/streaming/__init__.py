"""Structured Streaming jobs: change feed to link table, daily churn, edge-file ingest.

Each job is a ``readStream`` source handed in by the caller, a
``foreachBatch`` sink that upserts only the table partitions a micro-batch
touches, and a Spark checkpoint folder that records which input was done.
Every batch write is idempotent (dynamic partition overwrite keyed by the
batch or by the touched partitions), so a batch re-run after a failure or a
restart leaves the same tables as a single run.
"""
