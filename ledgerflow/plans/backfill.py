"""Loading years of history from large bank exports into a ledger stored by month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import money_sum
from ledgerflow.operators.common import with_positions
from ledgerflow.operators.edits import max_id
from ledgerflow.operators.ingest import fingerprint_rows, split_duplicates
from ledgerflow.sources.exports import read_exports
from ledgerflow.sources.month_store import append_months, read_months
from ledgerflow.sources.sinks import materialize


def backfill_exports(spark: SparkSession, folder: str, accounts: DataFrame, names: Mapping[str, str], store: str, out: str) -> DataFrame:
    """Import the exports below ``folder`` into the monthly ledger ``store``, in order of their ids.

    ``accounts`` gives each export's ``file_id`` and target ``account_id``; see ``read_exports`` for
    ``names`` and the folder. A row that its account already holds, in the store or from an earlier export,
    is a duplicate; true repeats within an export are kept. New rows get ids above every stored
    one and are appended to their months. An export without header, or with a date or amount that is empty or can't be
    read, is rejected whole and quarantined below ``out``. Running again imports nothing.

    Returns ``file_id, month, row_count, duplicate_count, imported_count, imported_amount``.
    """
    ids = sorted(r.file_id for r in accounts.select("file_id").distinct().collect())  # one small row for each file
    rows, headless = read_exports(spark, folder, ids, names)
    rows = materialize(rows, f"{out}/records")
    reason = F.when(F.max(F.col("date").isNull()), "bad_date").when(F.max(F.col("amount").isNull()), "bad_amount")
    bad = rows.groupBy("file_id").agg(reason.alias("reason")).where("reason is not null")
    missing = spark.createDataFrame([(i, "missing_header") for i in headless], "file_id long, reason string")
    bad = materialize(bad.union(missing), f"{out}/quarantine")

    good = rows.drop("date_text", "amount_text").join(bad, "file_id", "left_anti").join(accounts, "file_id")
    numbered = fingerprint_rows(good.withColumn("row_pos", F.lit(0)))  # equal rows are interchangeable
    order = accounts.select("file_id", F.lit(None).cast("timestamp_ntz").alias("received_at"))
    stored = read_months(spark, store)
    split = materialize(split_duplicates(numbered, order, stored), f"{out}/rows")

    new = with_positions(split.where("not is_duplicate"), [F.col("file_id"), F.col("date"), F.col("imported_id"), F.col("occurrence")], "_n")
    flags = {"is_categorized": F.lit(False), "is_transfer": F.lit(False), "created_at": F.localtimestamp()}
    new = new.withColumns({"id": F.lit(max_id(stored)) + F.col("_n"), "notes": F.coalesce("notes", F.lit("")), **flags})
    append_months(new, store)

    fresh = ~F.col("is_duplicate")
    return split.groupBy("file_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("row_count"), F.count_if("is_duplicate").alias("duplicate_count"), F.count_if(fresh).alias("imported_count"),
        money_sum(F.when(fresh, F.col("amount"))).alias("imported_amount"))
