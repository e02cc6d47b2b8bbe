"""Reading stored tables into their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas


def table_path(root: str, name: str) -> str:
    """Location of a stored table below a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _cast(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return col
    if isinstance(source, T.StringType) and isinstance(target, T.DateType):
        return F.try_to_date(col)
    return col.try_cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the declared columns, casting where types differ.

    Columns the input lacks come back as typed nulls; surplus columns are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_cast(F.col(field.name), present[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read a Parquet file or dataset and conform it; a missing path reads as no rows."""
    paths = [path] if isinstance(path, str) else list(path)
    try:
        df = spark.read.parquet(*paths)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty(spark, schema)
        raise
    return conform(df, schema)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the stored tables (``ledger``, ``bank_accounts``, ...) from a data folder."""
    return read_parquet(spark, table_path(root, name), schemas.TABLES[name])


class Tables:
    """Lazy access to the stored tables of one data folder, each read once per use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
