"""Cash-flow reports over a ledger slice: balances, flows, trends and the money-flow graph.

All are grouped or global aggregates, which Spark runs as a map-side partial
aggregate followed by one shuffle of the (small) partial results.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import expense, income, money_sum
from ledgerflow.schemas import MONEY


def account_balances(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account, inactive ones too, with its all-time balance and row count.

    Ledger rows are aggregated per account before the join, so only one row per
    account crosses the shuffle.
    """
    per_account = ledger.groupBy("account_id").agg(
        F.sum("amount").alias("_balance"), F.count(F.lit(1)).alias("_n")
    )
    return accounts.join(per_account, accounts["id"] == per_account["account_id"], "left").select(
        accounts["id"].alias("account_id"),
        "name",
        "is_active",
        F.coalesce(F.col("_balance"), F.lit(0)).cast(MONEY).alias("balance"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("transaction_count"),
    )


def category_spending(effective: DataFrame, categories: DataFrame) -> DataFrame:
    """Every category with the absolute money moved under its exact name, and a row count.

    Income counts too, and parents do not include their children.
    """
    per_name = (
        effective.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum(F.abs("amount")).alias("_total"), F.count(F.lit(1)).alias("_n"))
    )
    return categories.join(per_name, categories["name"] == per_name["category"], "left").select(
        F.col("id").alias("category_id"),
        "name",
        "parent_category",
        F.coalesce(F.col("_total"), F.lit(0)).cast(MONEY).alias("total_spending"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("transaction_count"),
    )


def available_months(ledger: DataFrame) -> DataFrame:
    """Each calendar month holding rows, with its row count."""
    return ledger.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.count(F.lit(1)).alias("transaction_count"))


def flow_by_category(slice_df: DataFrame) -> DataFrame:
    """Signed total and row count per non-null category."""
    return (
        slice_df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(money_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("count"))
    )


def flow_by_account(slice_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Signed total and row count per account present in the slice, with its name."""
    from ledgerflow.operators.overlay import with_account

    per_account = slice_df.groupBy("account_id").agg(
        money_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("count")
    )
    return with_account(per_account, accounts).select("account_id", "account_name", "total", "count")


def income_expense(slice_df: DataFrame) -> DataFrame:
    """One row: income, expense (as a positive number) and net; all 0 for no rows."""
    totals = slice_df.agg(income(F.col("amount")).alias("income"), expense(F.col("amount")).alias("expense"))
    return totals.select("income", "expense", (F.col("income") - F.col("expense")).cast(MONEY).alias("net"))


TREND_BUCKETS = {"day": None, "week": "week", "month": "month"}


def spending_trend(slice_df: DataFrame, frequency: str = "day") -> DataFrame:
    """Income and expense per day, Monday-based week, or month; empty buckets are absent."""
    unit = TREND_BUCKETS.get(frequency)
    bucket = F.col("date") if unit is None else F.trunc("date", unit)
    return slice_df.groupBy(bucket.alias("bucket")).agg(
        income(F.col("amount")).alias("income"), expense(F.col("amount")).alias("expense")
    )


def top_spending(slice_df: DataFrame, limit: int = 10) -> DataFrame:
    """Categories ranked by expenses, largest first, ties by name; the first ``limit``."""
    per_category = (
        slice_df.where((F.col("amount") < 0) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.abs(F.sum("amount")).cast(MONEY).alias("total_spent"), F.count(F.lit(1)).alias("transaction_count"))
    )
    order = [F.col("total_spent").desc(), F.col("category").asc()]
    top = per_category.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category", "total_spent", "transaction_count",
    )


def monthly_summary(effective: DataFrame) -> DataFrame:
    """Per calendar month: income, expense, net, row count and per-category flows.

    Rows are aggregated once per (month, category); month totals and the nested,
    sorted category list are built from those partial rows.
    """
    per_category = effective.groupBy(
        F.trunc("date", "month").alias("_month"), F.col("category")
    ).agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("_inc"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("_exp"),
        F.sum("amount").alias("_total"),
        F.count(F.lit(1)).alias("_n"),
    )
    entry = F.when(
        F.col("category").isNotNull(),
        F.struct(
            (-F.col("_total")).alias("k"),
            F.col("category").alias("category"),
            F.col("_total").cast(MONEY).alias("total"),
            F.col("_n").alias("count"),
        ),
    )
    per_month = per_category.groupBy("_month").agg(
        money_sum(F.col("_inc")).alias("income"),
        F.abs(money_sum(F.col("_exp"))).cast(MONEY).alias("expense"),
        F.sum("_n").cast("bigint").alias("transaction_count"),
        F.sort_array(F.collect_list(entry)).alias("_cats"),
    )
    return per_month.select(
        F.date_format("_month", "yyyy-MM").alias("period"),
        "income",
        "expense",
        (F.col("income") - F.col("expense")).cast(MONEY).alias("net"),
        "transaction_count",
        F.transform(
            "_cats", lambda c: F.struct(c["category"].alias("category"), c["total"].alias("total"), c["count"].alias("count"))
        ).alias("categories"),
    )


def facets(ledger: DataFrame, period_slice: DataFrame) -> DataFrame:
    """Filter choices: month names and years holding rows, and the slice's categories."""
    months = ledger.select(F.month("date").alias("m")).distinct()
    month_rows = months.select(
        F.lit("month").alias("kind"),
        F.date_format(F.make_date(F.lit(2000), F.col("m"), F.lit(1)), "MMMM").alias("value"),
        F.row_number().over(Window.orderBy("m")).cast("int").alias("position"),
    )
    years = ledger.select(F.year("date").alias("y")).distinct()
    year_rows = years.select(
        F.lit("year").alias("kind"),
        F.col("y").cast("string").alias("value"),
        F.row_number().over(Window.orderBy(F.col("y").desc())).cast("int").alias("position"),
    )
    cats = period_slice.where(F.col("category").isNotNull()).select("category").distinct()
    cat_rows = cats.select(
        F.lit("category").alias("kind"),
        F.col("category").alias("value"),
        F.row_number().over(Window.orderBy("category")).cast("int").alias("position"),
    )
    return month_rows.unionByName(year_rows).unionByName(cat_rows)


def money_flow_links(slice_df: DataFrame) -> DataFrame:
    """Links of the money-flow graph with the money moved along each.

    ``slice_df`` carries ``account_name``, ``category`` and ``amount``. Per account
    name and category, income gives ``inc_<category> -> acc_<account>`` and expense
    gives ``acc_<account> -> exp_<category>``; the two signs are never netted.
    """
    flows = (
        slice_df.where(F.col("category").isNotNull() & (F.col("amount") != 0))
        .groupBy("account_name", "category", (F.col("amount") > 0).alias("_in"))
        .agg(F.sum("amount").alias("_sum"))
    )
    acc = F.concat(F.lit("acc_"), F.col("account_name"))
    return flows.select(
        F.when(F.col("_in"), F.concat(F.lit("inc_"), F.col("category"))).otherwise(acc).alias("source"),
        F.when(F.col("_in"), acc).otherwise(F.concat(F.lit("exp_"), F.col("category"))).alias("target"),
        F.abs(F.col("_sum")).cast(MONEY).alias("value"),
    )


def money_flow_nodes(slice_df: DataFrame) -> DataFrame:
    """Nodes of the money-flow graph, numbered from 0 by tier and then label.

    Tier 0 holds income categories, tier 1 the account names (zero amounts
    included), tier 2 expense categories. The numbering runs on the distinct
    labels only, which are few.
    """
    rows = slice_df.where(F.col("category").isNotNull())
    labels = rows.groupBy("account_name", "category").agg(
        F.max(F.col("amount") > 0).alias("_pos"), F.max(F.col("amount") < 0).alias("_neg")
    )
    inc = labels.where("_pos").select(F.lit(0).alias("tier"), F.col("category").alias("label")).distinct()
    acc = labels.select(F.lit(1).alias("tier"), F.col("account_name").alias("label")).distinct()
    exp = labels.where("_neg").select(F.lit(2).alias("tier"), F.col("category").alias("label")).distinct()
    nodes = inc.unionByName(acc).unionByName(exp)
    prefix = F.element_at(F.array(F.lit("inc_"), F.lit("acc_"), F.lit("exp_")), F.col("tier") + 1)
    return nodes.select(
        F.concat(prefix, F.col("label")).alias("key"),
        (F.row_number().over(Window.orderBy("tier", "label")) - 1).cast("bigint").alias("node_index"),
        F.col("tier").cast("int").alias("tier"),
        "label",
    )


def index_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach node indexes to links for the graph's ``source`` and ``target``."""
    keys = F.broadcast(nodes.select("key", "node_index"))
    s = keys.select(F.col("key").alias("source"), F.col("node_index").alias("source_index"))
    t = keys.select(F.col("key").alias("target"), F.col("node_index").alias("target_index"))
    return links.join(s, "source", "left").join(t, "target", "left").select(
        "source", "target", "source_index", "target_index", "value"
    )


def resolve_period(ledger: DataFrame, today: date) -> DataFrame:
    """The dashboard's default period and preset ranges, from today and the months with data.

    The default is today's month if it holds rows, else the latest month with rows,
    else today's month. Presets span today minus 30, 90 or 365 days to today.
    """
    month_start = today.replace(day=1)
    probe = ledger.agg(
        F.max(F.when(F.trunc("date", "month") == F.lit(month_start), F.lit(True))).alias("_here"),
        F.max("date").alias("_latest"),
    )
    start = F.when(F.col("_here") | F.col("_latest").isNull(), F.lit(month_start)).otherwise(
        F.trunc("_latest", "month")
    )
    rows = [F.struct(F.lit("default").alias("preset"), start.alias("start_date"), F.last_day(start).alias("end_date"))]
    for days in (30, 90, 365):
        rows.append(
            F.struct(
                F.lit(f"last_{days}").alias("preset"),
                F.lit(today - timedelta(days=days)).alias("start_date"),
                F.lit(today).alias("end_date"),
            )
        )
    return probe.select(F.inline(F.array(*rows)))


def default_period(ledger: DataFrame, today: date) -> DataFrame:
    return resolve_period(ledger, today).where(F.col("preset") == "default").select("start_date", "end_date")


def excluding_categories(df: DataFrame, excluded: list[str]) -> DataFrame:
    """Drop rows of the listed categories; rows without a category stay."""
    if not excluded:
        return df
    return df.where(F.col("category").isNull() | ~F.col("category").isin(*excluded))
