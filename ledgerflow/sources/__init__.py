"""Readers for stored tables and raw statement files, and writers for results."""
