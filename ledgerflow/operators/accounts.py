"""Bulk changes to accounts and import audit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.edits import max_id, next_ids

ACCOUNT_FIELDS = ["name", "bank", "currency", "iban", "is_active"]


def upsert_accounts(accounts: DataFrame, updates: DataFrame, inserts: DataFrame) -> DataFrame:
    """Apply account updates (``id`` plus new values, null = keep) and inserts (``seq`` plus fields).

    Soft deletes are updates of ``is_active``; nothing is removed. New accounts get
    ids above every stored id in ``seq`` order.
    """
    u = updates.groupBy("id").agg(*[F.max(c).alias(f"_n_{c}") for c in ACCOUNT_FIELDS if c in updates.columns])
    j = accounts.join(u, "id", "left")
    cols = [F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c) if f"_n_{c}" in j.columns else F.col(c) for c in ACCOUNT_FIELDS]
    updated = j.select("id", *cols, "created_at")
    added = next_ids(inserts, [F.col("seq")], max_id(accounts)).select(
        "id", *[F.col(c) if c in inserts.columns else F.lit(None).cast("string").alias(c) for c in ACCOUNT_FIELDS],
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    return updated.unionByName(added)


def missing_accounts(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct ledger account ids that have no account row."""
    used = ledger.select("account_id").distinct()
    return used.join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_anti")


def unlink_imports(import_log: DataFrame, ledger: DataFrame, deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete audit rows by id and detach their transactions, which stay in the ledger."""
    gone = deleted.select(F.col("id").alias("_gone")).distinct()
    log = import_log.join(gone, import_log["id"] == gone["_gone"], "left_anti")
    j = ledger.join(gone, ledger["import_session_id"] == gone["_gone"], "left")
    new_ledger = j.withColumn(
        "import_session_id", F.when(F.col("_gone").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("import_session_id"))
    ).drop("_gone")
    return log, new_ledger
