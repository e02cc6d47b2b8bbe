"""Numbering of large inputs, wide statement files, faithful CSV files. All rows are made up for the tests."""

import csv
import datetime as dt
import glob

from pyspark.sql import functions as F

from ledgerflow.operators.common import with_positions
from ledgerflow.sources.sinks import write_csv


def test_positions_of_many_rows_from_a_joined_plan(spark):
    left = spark.range(400_000).select(F.col("id"), (F.xxhash64("id") % 1000).alias("k"))
    right = spark.range(-1000, 1000).select(F.col("id").alias("k")).where("k % 7 <> 0")
    numbered = with_positions(left.join(right, "k"), [F.col("k"), F.col("id")])
    n, different, low, high = numbered.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert (different, low, high) == (n, 1, n)


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    rows = [("  outer spaces ", 'a "quote", a comma', ""), ("b", "line\\n", "x")]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string").coalesce(1), f"{tmp_path}/out")
    with open(glob.glob(f"{tmp_path}/out/part-*.csv")[0], encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [["a", "b", "c"], *map(list, rows)]
