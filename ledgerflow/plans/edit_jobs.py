"""Bulk edit jobs driven by the stored label edit requests.

Each job writes its new tables to a fresh run folder and returns the result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import edits as E
from ledgerflow.operators.overlay import effective_ledger as overlay
from ledgerflow.schemas import LEDGER, OVERRIDES
from ledgerflow.sources.sinks import materialize, new_run_dir
from ledgerflow.sources.tables import Tables

_LATEST_SQL = """
{name} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY edited_at DESC, edit_id DESC) AS k
                         FROM label_edits WHERE action = '{action}') WHERE k = 1)"""


def set_categories(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stored category corrections; writes and returns the new override table."""
    t = Tables(spark, root)
    out = E.set_categories(t.ledger_overrides, t.label_edits)
    return materialize(out, f"{new_run_dir(spark, 'set_categories')}/overrides", OVERRIDES)


SET_CATEGORIES_SQL = "WITH " + _LATEST_SQL.format(name="w", action="set_category") + """
SELECT coalesce(o.id, w.transaction_id) AS id,
       CASE WHEN w.transaction_id IS NOT NULL THEN w.category ELSE o.category END AS category,
       CASE WHEN w.transaction_id IS NOT NULL THEN true ELSE o.is_categorized END AS is_categorized,
       CASE WHEN w.transaction_id IS NOT NULL THEN coalesce(w.category_source, 'manual') ELSE o.category_source END AS category_source,
       o.is_transfer, o.transfer_account_id
FROM ledger_overrides o FULL JOIN w ON w.transaction_id = o.id"""


def mark_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stored transfer markings; writes and returns the new override table."""
    t = Tables(spark, root)
    out = E.mark_transfers(t.ledger_overrides, t.label_edits)
    return materialize(out, f"{new_run_dir(spark, 'mark_transfers')}/overrides", OVERRIDES)


MARK_TRANSFERS_SQL = "WITH " + _LATEST_SQL.format(name="w", action="mark_transfer") + """
SELECT coalesce(o.id, w.transaction_id) AS id, o.category, o.is_categorized, o.category_source,
       CASE WHEN w.transaction_id IS NOT NULL THEN true ELSE o.is_transfer END AS is_transfer,
       CASE WHEN w.transaction_id IS NOT NULL THEN w.transfer_account_id ELSE o.transfer_account_id END AS transfer_account_id
FROM ledger_overrides o FULL JOIN w ON w.transaction_id = o.id"""


def update_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stored rewrites; writes the new ledger and overrides, returns the effective ledger."""
    t = Tables(spark, root)
    ledger, overrides = E.update_transactions(t.ledger, t.ledger_overrides, t.label_edits)
    run = new_run_dir(spark, "update_transactions")
    ledger = materialize(ledger, f"{run}/ledger", LEDGER)
    overrides = materialize(overrides, f"{run}/overrides", OVERRIDES)
    return overlay(ledger, overrides).select(
        "id", "account_id", "date", "payee", "notes", "amount", "category", "is_categorized",
        "is_transfer", "transfer_account_id", "imported_id", "category_source",
    )


UPDATE_TRANSACTIONS_SQL = "WITH " + _LATEST_SQL.format(name="w", action="rewrite") + """
SELECT l.id,
       CASE WHEN w.k IS NULL THEN l.account_id ELSE w.new_account_id END AS account_id,
       CASE WHEN w.k IS NULL THEN l.date ELSE w.new_date END AS date,
       CASE WHEN w.k IS NULL THEN l.payee ELSE w.new_payee END AS payee,
       CASE WHEN w.k IS NULL THEN l.notes ELSE w.new_notes END AS notes,
       CASE WHEN w.k IS NULL THEN l.amount ELSE w.new_amount END AS amount,
       coalesce(CASE WHEN w.k IS NULL THEN o.category ELSE w.category END, l.category) AS category,
       coalesce(CASE WHEN w.k IS NULL THEN o.is_categorized ELSE w.is_categorized END, l.is_categorized) AS is_categorized,
       coalesce(CASE WHEN w.k IS NULL THEN o.is_transfer ELSE w.is_transfer END, l.is_transfer) AS is_transfer,
       coalesce(CASE WHEN w.k IS NULL THEN o.transfer_account_id ELSE w.transfer_account_id END, l.transfer_account_id) AS transfer_account_id,
       l.imported_id, o.category_source
FROM ledger l LEFT JOIN ledger_overrides o ON o.id = l.id LEFT JOIN w ON w.transaction_id = l.id"""


def delete_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Delete the transactions named by stored delete requests, with their overrides."""
    t = Tables(spark, root)
    ids = t.label_edits.where(F.col("action") == "delete").select(F.col("transaction_id").alias("id"))
    ledger, overrides = E.delete_transactions(t.ledger, t.ledger_overrides, ids)
    run = new_run_dir(spark, "delete_transactions")
    ledger = materialize(ledger, f"{run}/ledger", LEDGER)
    overrides = materialize(overrides, f"{run}/overrides", OVERRIDES)
    return ledger.select(F.lit("ledger").alias("kind"), "id").unionByName(
        overrides.select(F.lit("override").alias("kind"), "id")
    )


DELETE_TRANSACTIONS_SQL = """WITH d AS (SELECT DISTINCT transaction_id AS id FROM label_edits WHERE action = 'delete')
SELECT 'ledger' AS kind, id FROM ledger WHERE id NOT IN (SELECT id FROM d)
UNION ALL SELECT 'override', id FROM ledger_overrides WHERE id NOT IN (SELECT id FROM d)"""


def apply_label_edits(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole stream of stored edits in time order; returns the corrected effective ledger."""
    t = Tables(spark, root)
    ledger, overrides = E.apply_label_edits(t.ledger, t.ledger_overrides, t.label_edits)
    run = new_run_dir(spark, "apply_label_edits")
    ledger = materialize(ledger, f"{run}/ledger", LEDGER)
    overrides = materialize(overrides, f"{run}/overrides", OVERRIDES)
    return overlay(ledger, overrides).select(
        "id", "account_id", "date", "payee", "notes", "amount", "category", "is_categorized",
        "category_source", "is_transfer", "transfer_account_id",
    )
