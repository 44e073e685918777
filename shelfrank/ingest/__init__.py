"""Batch jobs that keep stored tables up to date. Each is safe to interrupt and rerun."""
