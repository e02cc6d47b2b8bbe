"""Bulk edits: a table of changes applied to a table in one join.

Label corrections go to the override table; rewrites and deletions go to the
ledger. Where one transaction is edited many times, the latest edit wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


OVERRIDE_FIELDS = ["category", "is_categorized", "category_source", "is_transfer", "transfer_account_id"]
CORE_FIELDS = ["account_id", "date", "payee", "notes", "amount"]


def upsert_overrides(overrides: DataFrame, changes: DataFrame,
                     fields: Iterable[str] | Mapping[str, str | None]) -> DataFrame:
    """Upsert ``changes`` (one row per ``id``) into the override table.

    ``fields`` names the override columns the changes set, nulls included; a
    mapping gives per field a boolean column of ``changes`` that says whether that
    row sets it. Other fields keep their values; ids new to the table get a row.
    """
    if not isinstance(fields, Mapping):
        fields = {f: None for f in fields}
    flags = {f: flag for f, flag in fields.items()}
    c = changes.select(
        "id",
        F.lit(True).alias("_hit"),
        *[F.col(f).alias(f"_new_{f}") for f in flags],
        *[F.col(flag).alias(f"_flag_{f}") for f, flag in flags.items() if flag],
    )
    j = overrides.join(c, "id", "full")
    cols = []
    for f in OVERRIDE_FIELDS:
        if f in flags:
            sets = F.coalesce(F.col("_hit"), F.lit(False))
            if flags[f]:
                sets = sets & F.coalesce(F.col(f"_flag_{f}"), F.lit(False))
            cols.append(F.when(sets, F.col(f"_new_{f}")).otherwise(F.col(f)).alias(f))
        else:
            cols.append(F.col(f))
    return j.select("id", *cols)


def latest_edits(edits: DataFrame, action: str) -> DataFrame:
    """The winning edit of ``action`` per transaction: latest ``edited_at``, then largest ``edit_id``.

    Exact resubmitted copies share an ``edit_id`` and count once.
    """
    rows = edits.where(F.col("action") == action)
    order = F.struct("edited_at", "edit_id")
    return rows.groupBy("transaction_id").agg(F.max_by(F.struct(*edits.columns), order).alias("e")).select("e.*")


def set_categories(overrides: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply category corrections; the latest per transaction wins.

    The winner sets category (null included), ``is_categorized`` true and its source,
    ``manual`` when none is given. Transfer fields stay.
    """
    win = latest_edits(edits, "set_category").select(
        F.col("transaction_id").alias("id"),
        "category",
        F.lit(True).alias("is_categorized"),
        F.coalesce(F.col("category_source"), F.lit("manual")).alias("category_source"),
    )
    return upsert_overrides(overrides, win, ["category", "is_categorized", "category_source"])


def mark_transfers(overrides: DataFrame, edits: DataFrame) -> DataFrame:
    """Mark transactions as transfers to another account; the latest edit per transaction wins."""
    win = latest_edits(edits, "mark_transfer").select(
        F.col("transaction_id").alias("id"), F.lit(True).alias("is_transfer"), "transfer_account_id"
    )
    return upsert_overrides(overrides, win, ["is_transfer", "transfer_account_id"])


def update_transactions(ledger: DataFrame, overrides: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rewrite transactions from full replacement records; the latest per transaction wins.

    Core fields are replaced in the ledger (a null note included) and the four label
    fields in the overrides, nulls included. Edits for unknown ids change nothing.
    Returns the new ledger and override tables.
    """
    win = latest_edits(edits, "rewrite")
    known = win.join(ledger.select(F.col("id").alias("transaction_id")), "transaction_id", "left_semi")
    new = known.select(
        F.col("transaction_id").alias("id"), F.lit(True).alias("_hit"),
        *[F.col(f"new_{f}").alias(f"_new_{f}") for f in CORE_FIELDS],
    )
    j = ledger.join(new, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new_ledger = j.select(
        *[
            F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in CORE_FIELDS else F.col(c)
            for c in ledger.columns
        ]
    )
    labels = known.select(
        F.col("transaction_id").alias("id"), "category", "is_categorized", "is_transfer", "transfer_account_id"
    )
    new_overrides = upsert_overrides(overrides, labels, ["category", "is_categorized", "is_transfer", "transfer_account_id"])
    return new_ledger, new_overrides


def delete_transactions(ledger: DataFrame, overrides: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the listed ids from the ledger and the overrides."""
    gone = ids.select("id").distinct()
    return ledger.join(gone, "id", "left_anti"), overrides.join(gone, "id", "left_anti")


def next_ids(df: DataFrame, order: list[Column], base: int, name: str = "id") -> DataFrame:
    """Number new rows ``base + 1, + 2, ...`` in ``order``, where ``base`` is the largest stored id."""
    from ledgerflow.operators.common import with_positions

    numbered = with_positions(df, order, "_seq")
    return numbered.withColumn(name, (F.lit(base) + F.col("_seq")).cast("bigint")).drop("_seq")


def max_id(df: DataFrame, col: str = "id") -> int:
    """The largest value of ``col``, 0 for an empty table."""
    return df.agg(F.max(col)).first()[0] or 0


def insert_transactions(ledger: DataFrame, new_rows: DataFrame, order: list[Column]) -> DataFrame:
    """Hand-entered rows with fresh ids above every stored id, in ``order``; no dedup, no rules.

    ``new_rows`` holds ``account_id, date, payee, notes, amount``.
    """
    numbered = next_ids(new_rows, order, max_id(ledger))
    return numbered.select(
        "id", "account_id", "date", "payee", "notes", "amount",
        F.lit(None).cast("string").alias("category"),
        F.lit(False).alias("is_categorized"),
        F.lit(False).alias("is_transfer"),
        F.lit(None).cast("bigint").alias("transfer_account_id"),
        F.lit(None).cast("string").alias("imported_id"),
        F.lit(None).cast("bigint").alias("import_session_id"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )


def apply_label_edits(ledger: DataFrame, overrides: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay every edit in order of ``edited_at``, then ``edit_id``, as if one at a time.

    Per transaction and field the last edit that sets it wins, so the replay is a
    grouped aggregate instead of a loop: ``set_category`` sets the category fields,
    ``mark_transfer`` the transfer fields, ``rewrite`` the core fields and four label
    fields, and a ``delete`` removes the row and hides every edit after it.
    Unknown ids change nothing. Returns the new ledger and override tables.
    """
    e = edits.dropDuplicates(["edit_id"])
    known = e.join(ledger.select(F.col("id").alias("transaction_id")), "transaction_id", "left_semi")
    order = F.struct("edited_at", "edit_id")
    deleted_at = known.where(F.col("action") == "delete").groupBy("transaction_id").agg(F.min(order).alias("_del"))
    live = known.join(deleted_at, "transaction_id", "left").where(F.col("_del").isNull() | (order < F.col("_del")))

    def last(action: Iterable[str], value: Column) -> Column:
        return F.max_by(F.struct(F.lit(True).alias("set"), value.alias("v")),
                        F.when(F.col("action").isin(*action), order))

    is_cat = F.col("action") == "set_category"
    per_id = live.groupBy("transaction_id").agg(
        last(["set_category", "rewrite"], F.col("category")).alias("category"),
        last(["set_category", "rewrite"],
             F.when(is_cat, F.lit(True)).otherwise(F.col("is_categorized"))).alias("is_categorized"),
        last(["set_category"], F.coalesce(F.col("category_source"), F.lit("manual"))).alias("category_source"),
        last(["mark_transfer", "rewrite"],
             F.when(F.col("action") == "mark_transfer", F.lit(True)).otherwise(F.col("is_transfer"))).alias("is_transfer"),
        last(["mark_transfer", "rewrite"], F.col("transfer_account_id")).alias("transfer_account_id"),
        last(["rewrite"], F.struct(*[F.col(f"new_{f}").alias(f) for f in CORE_FIELDS])).alias("core"),
    )
    changes = per_id.select(
        F.col("transaction_id").alias("id"),
        *[F.col(f"{f}.v").alias(f) for f in OVERRIDE_FIELDS],
        *[F.coalesce(F.col(f"{f}.set"), F.lit(False)).alias(f"_set_{f}") for f in OVERRIDE_FIELDS],
    )
    new_overrides = upsert_overrides(overrides, changes, {f: f"_set_{f}" for f in OVERRIDE_FIELDS})
    core = per_id.where(F.col("core.set")).select(F.col("transaction_id").alias("id"), F.col("core.v").alias("_core"))
    j = ledger.join(core, "id", "left")
    new_ledger = j.select(
        *[
            F.when(F.col("_core").isNotNull(), F.col(f"_core.{c}")).otherwise(F.col(c)).alias(c) if c in CORE_FIELDS
            else F.col(c)
            for c in ledger.columns
        ]
    )
    gone = deleted_at.select(F.col("transaction_id").alias("id"))
    return new_ledger.join(gone, "id", "left_anti"), new_overrides.join(gone, "id", "left_anti")
