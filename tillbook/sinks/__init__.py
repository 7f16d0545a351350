"""Idempotent sinks for output tables and report pages, so an interrupted job can safely be rerun."""
