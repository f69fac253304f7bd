"""Composed jobs: ingest, the per-window report, and the named queries that
run them over a folder of tables."""
