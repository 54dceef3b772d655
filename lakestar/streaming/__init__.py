"""Incremental ingest and table-to-table streams with checkpoints."""
