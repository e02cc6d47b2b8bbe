"""Transaction lists: search, paging, slices and review queues."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import money_sum
from ledgerflow.functions.text import contains_ci
from ledgerflow.operators.common import in_period, top_positions, with_positions
from ledgerflow.schemas import MONEY


def newest_first() -> list[Column]:
    """Newest first: date descending, then id descending."""
    return [F.col("date").desc(), F.col("id").desc()]


def search(df: DataFrame, text: str) -> DataFrame:
    """Rows whose payee, notes or category contains ``text``, ignoring case; literal match."""
    q = F.lit(text)
    return df.where(contains_ci(F.col("payee"), q) | contains_ci(F.col("notes"), q) | contains_ci(F.col("category"), q))


def page(df: DataFrame, order: list[Column], page_size: int = 50, offset: int = 0) -> tuple[DataFrame, int]:
    """One page of ``df`` in ``order`` with positions, and the total row count before paging."""
    total = df.count()
    rows = top_positions(df, order, offset + page_size)
    return rows.where(F.col("position") > offset), total


def page_count(total: int, page_size: int = 50) -> int:
    return max(1, math.ceil(total / page_size))


def with_provenance(df: DataFrame, import_log: DataFrame) -> DataFrame:
    """Attach ``import_filename`` and ``import_date`` of the row's import session."""
    log = import_log.select(
        F.col("id").alias("_sid"), F.col("filename").alias("import_filename"), F.col("import_date")
    )
    return df.join(log, df["import_session_id"] == F.col("_sid"), "left").drop("_sid")


def period_slice(effective: DataFrame, start: str | None, end: str | None, account_ids: list[int] | None = None) -> DataFrame:
    """Rows in a closed date range and, unless the list is empty, of the listed accounts."""
    rows = effective.where(in_period(F.col("date"), start, end))
    if account_ids:
        rows = rows.where(F.col("account_id").isin(*account_ids))
    return rows


def filter_transactions(effective: DataFrame, category: str | None = None, lowest: Decimal | str | None = None,
                        highest: Decimal | str | None = None, start: str | None = None, end: str | None = None,
                        categorized: bool | None = None, account_ids: list[int] | None = None,
                        text: str | None = None) -> DataFrame:
    """Rows that pass every filter given; a filter left out lets all rows pass.

    ``category`` is compared exactly, amounts are signed, all bounds are inclusive, and
    ``text`` is searched for as in ``search``. A null field fails its filter.
    """
    rows = period_slice(effective, start, end, account_ids)
    if category is not None:
        rows = rows.where(F.col("category") == F.lit(category))
    if lowest is not None:
        rows = rows.where(F.col("amount") >= F.lit(lowest).cast(MONEY))
    if highest is not None:
        rows = rows.where(F.col("amount") <= F.lit(highest).cast(MONEY))
    if categorized is not None:
        rows = rows.where(F.col("is_categorized") == F.lit(categorized))
    return rows if text is None else search(rows, text)


def sorted_by(field: str, descending: bool = False) -> list[Column]:
    """The order of a list sorted by ``date`` or ``amount``; of equal rows the highest id comes first."""
    if field not in ("date", "amount"):
        raise ValueError(f"transactions are sorted by date or amount, not by {field}")
    return [F.desc(field) if descending else F.asc(field), F.desc("id")]


def category_detail(slice_df: DataFrame, category: str) -> DataFrame:
    """A category's rows, newest first with positions, and the category's signed total on every row.

    Children are not included. Positions are assigned without gathering the rows
    in one task, and the total is one small aggregate joined back by category.
    """
    rows = slice_df.where(F.col("category") == F.lit(category))
    total = rows.groupBy("category").agg(money_sum(F.col("amount")).alias("category_total"))
    numbered = with_positions(rows, newest_first())
    return numbered.join(F.broadcast(total), "category")


def review_queue(effective: DataFrame, limit: int = 100) -> tuple[DataFrame, int]:
    """The newest uncategorized rows and the number of all uncategorized rows."""
    rows = effective.where(F.col("is_categorized") == F.lit(False))
    return top_positions(rows, newest_first(), limit), rows.count()


def similar_transactions(ledger: DataFrame, probes: DataFrame, days: int = 0) -> DataFrame:
    """Stored rows that look like probe rows: equal amount, date within ``days``, payee containing the probe's.

    Probes hold ``probe_id, date, amount, payee``. Each probe is expanded to the
    days of its window so that the match is an equi-join on (amount, date) with the
    payee test as a residual, never a comparison of all pairs.
    """
    window = probes.select(
        "probe_id", "amount", F.lower(F.col("payee")).alias("_probe_payee"),
        F.explode(F.sequence(F.date_sub("date", days), F.date_add("date", days))).alias("date"),
    )
    stored = ledger.select("id", "date", "amount", F.lower(F.col("payee")).alias("_payee"))
    return stored.join(window, ["amount", "date"]).where(F.contains(F.col("_payee"), F.col("_probe_payee"))).select(
        "probe_id", "id"
    )
