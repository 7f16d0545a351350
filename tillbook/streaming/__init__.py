"""Structured Streaming jobs whose results do not depend on batch boundaries or restarts."""
