"""Continuous statement import with Structured Streaming."""
