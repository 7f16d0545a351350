"""Batch jobs: read raw data, apply operators and write to a warehouse."""
