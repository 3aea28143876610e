"""Structured Streaming jobs: exactly-once ingest of sensor rows with a
quarantine, and per-station means kept current from micro-batches."""
