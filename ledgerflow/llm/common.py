"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.sinks import materialize, new_run_dir
from ledgerflow.sources.tables import table_path


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """One of the corpus tables (``documents``, ``labels``, ``pages``) of a data folder."""
    return spark.read.parquet(table_path(root, name))


def whole(text: str | Column) -> Column:
    """The text as the operators see it: a missing text is an empty one."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def fix(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back."""
    return materialize(df, new_run_dir(df.sparkSession, job))


def distinct_sample(rows: DataFrame, most: int, text: str = "text") -> DataFrame:
    """One row for each of at most ``most`` different texts, those with the smallest hash, kept in ``_h``.

    The hashes are chosen first, so only the texts of the sample are moved.
    """
    keyed = rows.withColumn("_h", F.xxhash64(text))
    last = keyed.select("_h").distinct().orderBy("_h").limit(most).agg(F.max("_h")).first()[0]
    return keyed.where(F.col("_h") <= F.lit(last).cast("long")).dropDuplicates(["_h"])


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` different texts that have a 0/1 ``label``, those with the smallest hash.

    Documents of the part that is held out for measuring are left out. The sample is chosen by
    id and hash alone; only its own texts are then fetched, with a broadcast of at most ``most`` ids.
    """
    known = labels.where(~held_out("doc_id") & F.col(label).isin(0, 1)).select("doc_id", label)
    keys = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("_h")).join(known, "doc_id")
    chosen = keys.groupBy("_h").agg(F.min(F.struct("doc_id", label)).alias("_one")).orderBy("_h").limit(most)
    chosen = fix(chosen.select("_h", "_one.*"), "labelled-ids")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("_h"))
    return fix(texts.drop("_h"), "labelled-texts")


_memories: dict[str, Callable[[], object]] = {}


def own_memory(owner: str, drop: Callable[[], object] = dict) -> None:
    """Called when an operator starts to work in a Python worker: others' memories are dropped.

    Spark reuses its workers, so what one operator remembers for speed would else stay in the
    executor's memory while the next one fills its own. ``drop`` forgets what ``owner`` remembers.
    """
    for name in [name for name in _memories if name != owner]:
        _memories.pop(name)()
    _memories[owner] = drop


def held_out(doc_id: str | Column, part: int = 2, parts: int = 4) -> Column:
    """Whether a document belongs to the part that no model is fitted on."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % parts == part, F.lit(False))
