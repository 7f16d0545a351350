"""Readers and decoders for raw tables, saved API responses and stored report pages."""
