"""Where jobs write their results, and how they cut long lineages.

Outputs go below the shared checkpoint folder the session names in
``spark.checkpoint.dir``; a fresh folder is taken per job run, so no job ever
removes data it did not write itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.sources.tables import read_parquet


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private temporary folder; a
    cluster session must name a shared folder, as executors write there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ledgerflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"


def write_csv(df: DataFrame, path: str, *partitions: str) -> None:
    """Write text just as it is: outer spaces stay, quotes are doubled, empty text is an empty field."""
    writer = df.write.partitionBy(*partitions) if partitions else df.write
    writer.options(header=True, quote='"', escape='"', emptyValue="", ignoreLeadingWhiteSpace=False,
                   ignoreTrailingWhiteSpace=False).csv(path)


def materialize(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` to a new folder and read it back, cutting its lineage.

    Unlike ``localCheckpoint`` the rows survive the loss of an executor, and
    later reads see a fixed result even where the plan is not deterministic.
    """
    df.write.mode("errorifexists").parquet(path)
    spark = df.sparkSession
    if schema is None:
        return spark.read.parquet(path)
    return read_parquet(spark, path, schema)
