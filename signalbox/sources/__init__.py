"""Readers for feed files, polls and Parquet tables, and the store that jobs write to."""
