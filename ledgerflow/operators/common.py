"""Helpers shared by the operators: checked broadcasts, positions, one-row frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.sinks import materialize, new_run_dir

# Dimension tables (accounts, categories, rules) up to this many rows are broadcast;
# larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for ``df`` only once its row count is checked to be small.

    Larger inputs are returned unhinted and joined by shuffle. The count runs on a
    dimension table, so it is cheap.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def in_period(date: Column, start: str | None, end: str | None) -> Column:
    """Closed date range; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (date >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (date <= F.lit(end).cast("date"))
    return cond


def top_positions(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    The limit runs as a distributed top-k; only those ``n`` rows are then numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_running_total(df: DataFrame, order: list[Column], value: Column, name: str,
                       partitions: int | None = None) -> DataFrame:
    """The sum of ``value`` over each row and all before it in ``order``, without gathering rows in one task.

    Rows are range-partitioned on the order, summed within each range, and offset
    by the sums of the ranges before it. ``order`` must be a total order
    (end it with a unique key) so that ranges split evenly and totals are stable.
    Range borders come from a sample and differ between runs of a plan, so the ranged
    rows are written once, then summed from there.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = df.withColumn("_value", value).repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, new_run_dir(spark, "positions"))
    sums = ranged.groupBy("_range").agg(F.sum("_value").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.sum("_value").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (
        ranged.join(F.broadcast(offsets), "_range")  # one row for each range
        .withColumn(name, local + F.col("_offset"))
        .drop("_range", "_offset", "_value")
    )


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in ``order``, a total order; see ``with_running_total``."""
    return with_running_total(df, order, F.lit(1), name, partitions)
