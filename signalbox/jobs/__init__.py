"""Batch jobs that maintain tables in a store. Each is safe to interrupt and rerun."""
