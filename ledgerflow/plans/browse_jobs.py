"""Transaction list jobs: the paged account view, search, slices and queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import browse as B
from ledgerflow.operators.common import with_positions
from ledgerflow.operators.overlay import effective_ledger as overlay, with_account
from ledgerflow.plans.sql import EFFECTIVE_LEDGER_CTE
from ledgerflow.sources.tables import Tables


def transaction_list(spark: SparkSession, root: str, account_id: int = 7, start: str = "2024-01-01",
                     end: str = "2024-12-31", text: str = "markt", page_size: int = 50, offset: int = 0) -> DataFrame:
    """One page of an account's transactions in a period matching a search text, newest first.

    Import provenance is joined to the page only, after the top-k.
    """
    t = Tables(spark, root)
    rows = B.search(B.period_slice(overlay(t.ledger, t.ledger_overrides), start, end, [account_id]), text)
    rows, total = B.page(rows, B.newest_first(), page_size, offset)
    rows = B.with_provenance(rows, t.import_log)
    return rows.select(
        "id", "position", "date", "payee", "notes", "amount", "category", "is_categorized",
        "import_filename", "import_date",
        F.lit(total).cast("bigint").alias("total_count"),
        F.lit(B.page_count(total, page_size)).cast("bigint").alias("pages"),
    )


TRANSACTION_LIST_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE},
s AS (SELECT * FROM eff WHERE account_id = 7 AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND (contains(lower(coalesce(payee, '')), 'markt') OR contains(lower(coalesce(notes, '')), 'markt')
           OR contains(lower(coalesce(category, '')), 'markt'))),
p AS (SELECT *, CAST(row_number() OVER (ORDER BY date DESC, id DESC) AS INTEGER) AS position,
             count(*) OVER () AS total_count FROM s)
SELECT p.id, p.position, p.date, p.payee, p.notes, p.amount, p.category, p.is_categorized,
       i.filename AS import_filename, i.import_date, p.total_count,
       CAST(greatest(1, ceil(p.total_count / 50.0)) AS BIGINT) AS pages
FROM p LEFT JOIN import_log i ON i.id = p.import_session_id WHERE p.position <= 50"""


def search_transactions(spark: SparkSession, root: str, text: str = "Bäckerei") -> DataFrame:
    """Every transaction whose payee, notes or category contains a text, ignoring case."""
    t = Tables(spark, root)
    return B.search(overlay(t.ledger, t.ledger_overrides), text).select("id", "payee", "notes", "category")


SEARCH_TRANSACTIONS_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE}
SELECT id, payee, notes, category FROM eff
WHERE contains(lower(coalesce(payee, '')), lower('Bäckerei')) OR contains(lower(coalesce(notes, '')), lower('Bäckerei'))
   OR contains(lower(coalesce(category, '')), lower('Bäckerei'))"""


def period_slice(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-03-31",
                 account_ids: tuple[int, ...] = (1, 2, 7)) -> DataFrame:
    """Chosen accounts' transactions in a closed date range, with the account name."""
    t = Tables(spark, root)
    rows = B.period_slice(overlay(t.ledger, t.ledger_overrides), start, end, list(account_ids))
    return with_account(rows, t.bank_accounts).select(
        "id", "account_id", "account_name", "date", "payee", "notes", "amount", "category",
        "is_categorized", "is_transfer",
    )


PERIOD_SLICE_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE}
SELECT e.id, e.account_id, a.name AS account_name, e.date, e.payee, e.notes, e.amount, e.category,
       e.is_categorized, e.is_transfer
FROM eff e LEFT JOIN bank_accounts a ON a.id = e.account_id
WHERE e.date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' AND e.account_id IN (1, 2, 7)"""


def category_detail(spark: SparkSession, root: str, category: str = "Groceries", start: str = "2024-01-01",
                    end: str = "2024-12-31") -> DataFrame:
    """One category's transactions in a period, newest first, with its signed total."""
    t = Tables(spark, root)
    rows = B.period_slice(overlay(t.ledger, t.ledger_overrides), start, end)
    return B.category_detail(rows, category).select(
        "id", F.col("position").cast("int"), "date", "payee", "amount", "notes", "category_total"
    )


CATEGORY_DETAIL_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE},
s AS (SELECT * FROM eff WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND category = 'Groceries')
SELECT id, CAST(row_number() OVER (ORDER BY date DESC, id DESC) AS INTEGER) AS position, date, payee, amount, notes,
       CAST(sum(amount) OVER () AS DECIMAL(18,2)) AS category_total FROM s"""


def import_rows(spark: SparkSession, root: str) -> DataFrame:
    """For every recorded import, the transactions still linked to it."""
    t = Tables(spark, root)
    eff = overlay(t.ledger, t.ledger_overrides)
    log = t.import_log.select(F.col("id").alias("import_id"), "filename")
    rows = eff.join(log, eff["import_session_id"] == log["import_id"])
    return with_account(rows, t.bank_accounts).select(
        "id", "import_id", "filename", "account_name", "date", "payee", "amount", "category"
    )


IMPORT_ROWS_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE}
SELECT e.id, i.id AS import_id, i.filename, a.name AS account_name, e.date, e.payee, e.amount, e.category
FROM eff e JOIN import_log i ON i.id = e.import_session_id LEFT JOIN bank_accounts a ON a.id = e.account_id"""


def review_queue(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The newest uncategorized transactions with the number still uncategorized."""
    t = Tables(spark, root)
    rows, total = B.review_queue(overlay(t.ledger, t.ledger_overrides), limit)
    return rows.select("id", "position", "date", "payee", "notes", "amount",
                       F.lit(total).cast("bigint").alias("uncategorized_total"))


REVIEW_QUEUE_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE},
s AS (SELECT *, CAST(row_number() OVER (ORDER BY date DESC, id DESC) AS INTEGER) AS position,
             count(*) OVER () AS uncategorized_total FROM eff WHERE is_categorized = false)
SELECT id, position, date, payee, notes, amount, uncategorized_total FROM s WHERE position <= 100"""


def filter_transactions(spark: SparkSession, root: str, sort: str = "amount", descending: bool = False, category: str | None = "Groceries",
                        lowest: str | None = "-500.00", highest: str | None = "-5.00", start: str | None = "2020-01-01",
                        end: str | None = "2025-12-31", categorized: bool | None = True, account_ids: tuple[int, ...] = (),
                        text: str | None = None) -> DataFrame:
    """All transactions that pass the filters, numbered in order of amount or date."""
    t = Tables(spark, root)
    rows = B.filter_transactions(overlay(t.ledger, t.ledger_overrides), category, lowest, highest, start, end, categorized,
                                 list(account_ids), text)
    return with_positions(rows, B.sorted_by(sort, descending)).select(
        "id", "position", "account_id", "date", "payee", "notes", "amount", "category")


FILTER_TRANSACTIONS_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE}
SELECT id, row_number() OVER (ORDER BY amount, id DESC) AS position, account_id, date, payee, notes, amount, category FROM eff
WHERE category = 'Groceries' AND amount BETWEEN -500 AND -5 AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31' AND is_categorized"""
