"""A ledger stored by month: one Parquet folder for each calendar month of booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.common import in_period
from ledgerflow.schemas import LEDGER
from ledgerflow.sources.tables import conform, read_parquet

STORED = T.StructType([*LEDGER.fields, T.StructField("month", T.DateType())])


def append_months(rows: DataFrame, path: str) -> None:
    """Append ledger rows; only folders of months that gain rows are touched, and no stored file is rewritten.

    Rows are rebalanced by month first: small months become one file each, large ones are split over many tasks.
    """
    stored = conform(rows, LEDGER).withColumn("month", F.trunc("date", "month"))
    stored.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(path)


def read_months(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The stored ledger, or its rows from ``start`` to ``end``; other months' folders are then not read."""
    first, last = (None if day is None else day[:7] + "-01" for day in (start, end))
    rows = read_parquet(spark, path, STORED)
    return rows.where(in_period(F.col("month"), first, last) & in_period(F.col("date"), start, end)).drop("month")
