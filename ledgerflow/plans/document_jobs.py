"""Jobs that load saved JSON documents, for users who move existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import saved_documents as D
from ledgerflow.operators.edits import max_id
from ledgerflow.operators.rules import valid_rules
from ledgerflow.sources.sinks import materialize, new_run_dir
from ledgerflow.sources.tables import Tables


def load_records(spark: SparkSession, root: str) -> DataFrame:
    """Saved import records as typed rows; unreadable documents go to quarantine."""
    rows, bad = D.load_records(Tables(spark, root).saved_documents)
    bad.write.parquet(f"{new_run_dir(spark, 'load_records')}/quarantine")
    return rows


def load_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Saved label edits as override rows; unreadable documents and keys go to quarantine."""
    rows, bad = D.load_overrides(Tables(spark, root).saved_documents)
    bad.write.parquet(f"{new_run_dir(spark, 'load_overrides')}/quarantine")
    return rows


def import_rule_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored rules after merging all saved rule documents.

    Writes the new rules table, the added and updated counts of each document and the quarantine.
    """
    t, out = Tables(spark, root), new_run_dir(spark, "import_rule_documents")
    merged = D.merge_rule_documents(valid_rules(t.category_rules), t.saved_documents, max_id(t.category_rules))
    merged.rejected.write.parquet(f"{out}/quarantine")
    merged.counts.write.parquet(f"{out}/document_counts")
    return materialize(merged.rules, f"{out}/category_rules")
