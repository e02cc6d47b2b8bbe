"""Reference SQL building blocks: the effective ledger as a SQL common table expression.

The statements in the plan modules are written for DuckDB over views named like
the stored tables; tests compare each job with its statement.
"""

EFFECTIVE_LEDGER_CTE = """
eff AS (
  SELECT l.id, l.account_id, l.date, l.payee, l.notes, l.amount,
         coalesce(o.category, l.category) AS category,
         coalesce(o.is_categorized, l.is_categorized) AS is_categorized,
         coalesce(o.is_transfer, l.is_transfer) AS is_transfer,
         coalesce(o.transfer_account_id, l.transfer_account_id) AS transfer_account_id,
         l.imported_id, l.import_session_id, o.category_source
  FROM ledger l LEFT JOIN ledger_overrides o ON o.id = l.id
)"""
