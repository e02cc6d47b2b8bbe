"""The effective ledger: stored transactions with their sparse label edits laid over.

Every report and rule run reads this view. A non-null override field wins over
the stored value; a null override field never clears one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.common import small_side

LABEL_COLUMNS = ["category", "is_categorized", "is_transfer", "transfer_account_id"]

EFFECTIVE_COLUMNS = [
    "id", "account_id", "date", "payee", "notes", "amount", "category", "is_categorized",
    "is_transfer", "transfer_account_id", "imported_id", "import_session_id", "category_source",
]


def effective_ledger(ledger: DataFrame, overrides: DataFrame) -> DataFrame:
    """One row per ledger row with overrides applied; unmatched overrides are ignored.

    This is a left join on ``id``. Filters on ledger columns (date, account,
    amount) placed after it are pushed below the join to the ledger scan.
    """
    o = overrides.select(
        "id",
        *[F.col(c).alias(f"_o_{c}") for c in LABEL_COLUMNS],
        F.col("category_source").alias("_o_category_source"),
    )
    joined = ledger.join(o, "id", "left")
    labels = [F.coalesce(F.col(f"_o_{c}"), F.col(c)).alias(c) for c in LABEL_COLUMNS]
    return joined.select(
        "id", "account_id", "date", "payee", "notes", "amount", *labels,
        "imported_id", "import_session_id",
        F.col("_o_category_source").alias("category_source"),
        "created_at",
    )


def with_account(df: DataFrame, accounts: DataFrame, name_col: str = "account_name",
                 bank_col: str | None = None, unknown: str | None = None) -> DataFrame:
    """Attach the account name (and bank) by ``account_id``; inactive accounts match.

    An unknown account gets ``unknown`` (null by default) as its name.
    """
    cols = [F.col("id").alias("_acc_id"), F.col("name").alias(name_col)]
    if bank_col:
        cols.append(F.col("bank").alias(bank_col))
    dims = small_side(accounts.select(*cols))
    out = df.join(dims, df["account_id"] == dims["_acc_id"], "left").drop("_acc_id")
    if unknown is not None:
        out = out.withColumn(name_col, F.coalesce(F.col(name_col), F.lit(unknown)))
    return out
