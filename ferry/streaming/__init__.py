"""Structured Streaming jobs: replication from change files, live status, change volumes."""
