"""Reading large bank exports: single CSV files whose records never span lines.

Spark splits such a file over many tasks, so one of many gigabytes is read as fast as
many small ones. Files with the same header are read together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import MONEY
from ledgerflow.sources.statements import FORMATS

CSV = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}
EMPTY = "file_id long, date_text string, payee string, notes string, amount_text string"


def read_exports(spark: SparkSession, folder: str, ids: list[int], names: Mapping[str, str]) -> tuple[DataFrame, list[int]]:
    """The records of the exports ``<folder>/file_id=<id>`` with typed columns, and the exports without a usable header.

    ``names`` maps ``date``, ``payee``, ``amount`` and, if there are any, ``notes`` to header names; columns
    may come in any order, others are ignored and the notes may be missing. Dates are ISO dates,
    amounts have a decimal point. Empty fields are null, as are dates and amounts that can't be
    read, with their text beside them.
    """
    layouts, headless = defaultdict(list), []
    for i in ids:
        path = f"{folder}/file_id={i}"
        header = tuple(spark.read.options(**CSV).csv(path).columns)
        if all(names[c] in header for c in ("date", "payee", "amount")):
            layouts[header].append(path)
        else:
            headless.append(i)

    def filled(header: tuple[str, ...], column: str):
        value = F.col(f"`{names[column]}`") if names.get(column) in header else F.lit(None).cast("string")
        return F.when(value != "", value)

    parts = [spark.createDataFrame([], EMPTY)]
    for header, paths in layouts.items():
        schema = ", ".join(f"`{c}` string" for c in header)
        rows = spark.read.schema(schema).options(**CSV, basePath=folder).csv(paths)
        parts.append(rows.select(F.col("file_id").cast("long"), filled(header, "date").alias("date_text"), filled(header, "payee").alias("payee"),
                                 filled(header, "notes").alias("notes"), filled(header, "amount").alias("amount_text")))
    day = F.when(F.col("date_text").rlike(FORMATS["standard"].date_pattern), F.try_to_date("date_text", "yyyy-MM-dd"))
    return reduce(DataFrame.unionByName, parts).withColumns({"date": day, "amount": F.col("amount_text").try_cast(MONEY)}), headless
