"""Reports that follow the ledger through its months: balances, yearly tables and budgets.

Each starts with one aggregate by day or month, so what is sorted, joined and shuffled
after it grows with the calendar and the number of accounts or categories, not with the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import money_sum
from ledgerflow.operators.categories import parents_by_name
from ledgerflow.operators.common import small_side
from ledgerflow.schemas import MONEY


def balance_history(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's change, closing balance and lowest end-of-day balance, for every month with ledger rows.

    Accounts start at 0. Months without a row of the account carry its balance on. The lowest
    balance counts all days of the month, so also the balance that it opened with unless the
    account has a row on the first day. Rows of unknown accounts only make their months count.
    """
    daily = ledger.groupBy("account_id", "date").agg(F.sum("amount").alias("amount"))
    running = F.sum("amount").over(Window.partitionBy("account_id").orderBy("date"))
    monthly = daily.withColumn("balance", running).groupBy("account_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("amount").alias("change"), F.max_by("balance", "date").alias("closing"), F.min("balance").alias("least"),
        F.min("date").alias("first"))
    # One value for each calendar month.
    months = [row[0] for row in ledger.select(F.trunc("date", "month")).distinct().collect()]
    grid = accounts.select(F.col("id").alias("account_id"), F.explode(F.array(*map(F.lit, months)).cast("array<date>")).alias("month"))
    so_far = Window.partitionBy("account_id").orderBy("month")
    rows = grid.join(monthly, ["account_id", "month"], "left")
    rows = rows.withColumn("balance", F.coalesce(F.last("closing", ignorenulls=True).over(so_far), F.lit(0)))
    opening = F.lag("balance", 1, 0).over(so_far)
    opened = F.when(F.col("first").isNull() | (F.col("first") > F.col("month")), opening)
    return rows.select("account_id", "month", F.coalesce("change", F.lit(0)).cast(MONEY).alias("change"),
                       F.col("balance").cast(MONEY).alias("balance"), F.least("least", opened).cast(MONEY).alias("lowest_balance"))


def _with_parent(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach ``parent``: the category's parent by name, or the category itself if it has none."""
    parents = small_side(parents_by_name(categories).where("parent <> ''").toDF("category", "parent"))
    return rows.join(parents, "category", "left").withColumn("parent", F.coalesce("parent", "category"))


def yearly_report(effective: DataFrame, categories: DataFrame) -> DataFrame:
    """Each year as a table of categories by month, with subtotals for parents and a total.

    Rows without a category count as ``Uncategorized``. A subtotal has the empty text as its
    category; the year's total has it as its parent too.
    """
    name = F.when(F.col("category") != "", F.col("category")).otherwise("Uncategorized").alias("category")
    months = effective.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), name).agg(
        F.sum("amount").alias("amount"), F.count("*").alias("n"))
    levels = F.array(F.struct("parent", "category"), F.struct("parent", F.lit("").alias("category")),
                     F.struct(F.lit("").alias("parent"), F.lit("").alias("category")))
    rows = _with_parent(months, categories).select("year", "month", "amount", "n", F.inline(levels))
    by_month = [money_sum(F.when(F.col("month") == m, F.col("amount"))).alias(f"m{m:02d}") for m in range(1, 13)]
    return rows.groupBy("year", "parent", "category").agg(
        *by_month, money_sum(F.col("amount")).alias("total"), F.sum("n").alias("transaction_count"))


def daily_spending(effective: DataFrame, categories: DataFrame) -> DataFrame:
    """``(category, date, spent)``: expenses by day, counted for their category and for its parent.

    Rows without a category are left out.
    """
    spent = effective.where("amount < 0 and category <> ''").groupBy("category", "date").agg(F.sum(-F.col("amount")).alias("spent"))
    names = F.explode(F.array_distinct(F.array("category", "parent"))).alias("category")
    return _with_parent(spent, categories).select(names, "date", "spent").groupBy("category", "date").agg(F.sum("spent").alias("spent"))


def average_limits(spending: DataFrame, year: int) -> DataFrame:
    """``(category, monthly_limit)``: what was spent in a month of ``year`` on average, rounded to cents."""
    return spending.where(F.year("date") == year).groupBy("category").agg(
        F.round(F.sum("spent") / 12, 2).cast(MONEY).alias("monthly_limit"))


def budget_report(spending: DataFrame, limits: DataFrame, year: int) -> DataFrame:
    """Each limit against every month of ``year``: what was spent, what remains, and the day it was exceeded.

    ``spending`` comes from ``daily_spending``; ``limits`` holds ``category, monthly_limit``, once for each category.
    """
    month = F.trunc("date", "month").alias("month")
    rows = spending.where(F.year("date") == year).select("category", month, "date", "spent").join(limits, "category")
    so_far = F.sum("spent").over(Window.partitionBy("category", "month").orderBy("date"))
    months = rows.withColumn("so_far", so_far).groupBy("category", "month").agg(
        F.sum("spent").alias("spent"), F.min(F.when(F.col("so_far") > F.col("monthly_limit"), F.col("date"))).alias("exceeded_on"))
    calendar = F.explode(F.array(*[F.make_date(F.lit(year), F.lit(m), F.lit(1)) for m in range(1, 13)])).alias("month")
    spent = F.coalesce("spent", F.lit(0)).cast(MONEY)
    return limits.select("category", "monthly_limit", calendar).join(months, ["category", "month"], "left").select(
        "category", "month", "monthly_limit", spent.alias("spent"), (F.col("monthly_limit") - spent).cast(MONEY).alias("remaining"), "exceeded_on")
