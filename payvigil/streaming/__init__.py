"""Structured Streaming jobs: ingest, label join, features on arrival and scoring.

Each job consumes a file stream with ``foreachBatch`` and keeps its state in
tables under a root folder, with the query's checkpoint next to them. State
updates are idempotent, so a micro-batch replayed after a restart leaves the
same tables, and a restart resumes from the last committed batch.
"""
