"""Structured Streaming versions of the ingest, bronze split and running reports.

Each job reads a landing folder of JSON-lines files as a file stream, keeps
its progress and state in a checkpoint folder, and writes its results with
``foreachBatch`` into batch-partitioned Parquet folders (replaying a batch
after a restart overwrites the same partitions, so nothing is counted twice).
``run_*`` functions process everything that has landed and return; calling
them again after more files land resumes from the checkpoint.
"""
