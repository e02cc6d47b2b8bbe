"""Ledger analytics on Spark.

Statement ingest with fingerprint deduplication, prioritized rule categorization,
bulk label edits and cash-flow reports, written as DataFrame operators.
"""

__version__ = "0.1.0"
