"""Patterns across transactions: what recurs every month, and which rows are two sides of a transfer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import squeeze_spaces


def recurring_transactions(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` months in each of which a payee and amount occur.

    Payees count as equal but for case and spaces; rows without payee or amount don't count.
    A series of equal payee and signed amount is first reduced to one row a month, so the window
    that finds unbroken runs never holds more rows than there are months.
    """
    rows = ledger.select(F.lower(squeeze_spaces(F.col("payee"))).alias("payee_key"), "amount", F.trunc("date", "month").alias("month"))
    series = ["payee_key", "amount"]
    months = rows.where("payee_key <> '' and amount <> 0").groupBy(*series, "month").agg(F.count("*").alias("rows"))
    number = F.year("month") * 12 + F.month("month")
    place = F.row_number().over(Window.partitionBy(*series).orderBy("month"))
    runs = months.withColumn("_run", number - place).groupBy(*series, "_run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count("*").cast("int").alias("month_count"), F.sum("rows").alias("transaction_count"))
    return runs.where(F.col("month_count") >= min_months).drop("_run")


def link_transfers(rows: DataFrame, max_days: int = 3) -> DataFrame:
    """Pairs of an outflow and the inflow in another account that mirrors it, each the other's best partner.

    A partner has the opposite amount and a date at most ``max_days`` away; the best one is the
    nearest by date, then has the smallest id. For each side, amount and day only two rows can be
    anyone's best partner: the one with the smallest id, and the one with the smallest id in
    any other account. So each row meets a handful of candidates, however many rows share its amount.
    """
    side = rows.where("amount <> 0").select(
        "id", "account_id", "date", F.abs("amount").alias("size"), (F.col("amount") > 0).alias("inflow"))
    by_account = side.groupBy("inflow", "size", "date", "account_id").agg(F.min("id").alias("id"))
    by_id = Window.partitionBy("inflow", "size", "date").orderBy("id")
    leading = by_account.withColumn("_rank", F.row_number().over(by_id)).where("_rank <= 2")

    # Each day with rows of an amount sees the leading rows of the days around it; two offers are enough for all its rows.
    lead = F.struct("date", "id", "account_id")
    days = leading.groupBy("size", "date").agg(F.collect_list(F.when(F.col("inflow"), lead)).alias("inflows"),
                                               F.collect_list(F.when(~F.col("inflow"), lead)).alias("outflows"))
    around = Window.partitionBy("size").orderBy(F.unix_date("date")).rangeBetween(-max_days, max_days)

    def offers(column: str) -> Column:
        near = F.transform(F.flatten(F.collect_list(column).over(around)), lambda o: F.struct(
            F.abs(F.date_diff(o["date"], F.col("date"))).alias("days"), o["id"].alias("partner"), o["account_id"].alias("account")))
        return F.sort_array(F.filter(near, lambda o: o["account"].isNotNull()))

    sides = F.array(F.struct(F.lit(True).alias("inflow"), F.col("to_inflows").alias("offers")),
                    F.struct(F.lit(False).alias("inflow"), F.col("to_outflows").alias("offers")))
    offered = days.select("size", "date", offers("outflows").alias("to_inflows"), offers("inflows").alias("to_outflows"))
    first = F.get("offers", F.lit(0))
    offered = offered.select("size", "date", F.inline(sides)).where(F.size("offers") > 0).withColumn("first", first)
    other = F.get(F.filter("offers", lambda o: o["account"] != F.col("first.account")), F.lit(0))
    met = side.join(offered.withColumn("other", other).drop("offers"), ["inflow", "size", "date"])
    best = F.when(F.col("first.account") != F.col("account_id"), F.col("first.partner")).when(
        F.col("other.account") != F.col("account_id"), F.col("other.partner"))
    chosen = met.select("id", "date", "size", "inflow", best.alias("partner")).where("partner is not null")

    out = chosen.where("not inflow").select(F.col("id").alias("outflow_id"), F.col("partner").alias("inflow_id"), F.col("date").alias("_left"))
    into = chosen.where("inflow").select(F.col("id").alias("inflow_id"), F.col("partner").alias("outflow_id"), "size", F.col("date").alias("_came"))
    return out.join(into, ["outflow_id", "inflow_id"]).select(
        "outflow_id", "inflow_id", F.col("size").cast("decimal(18,2)").alias("amount"), F.date_diff("_came", "_left").alias("days"))
