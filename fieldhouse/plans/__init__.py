"""Batch jobs: load, merge, delete, export, publish, replicate and full refresh."""
