"""From raw documents to training sequences: filter, deduplicate, remove personal data, pack."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import quality, toxicity
from ledgerflow.llm.bpe import vocabulary
from ledgerflow.llm.common import fix, labelled_documents, read_corpus
from ledgerflow.llm.near_duplicates import near_duplicate_classes, text_node
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.personal_data import find_personal_data, redact

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def labelled(spark: SparkSession, root: str, label: str, most: int) -> DataFrame:
    """The labels' own texts, from the stored documents: earlier stages may have dropped some."""
    return labelled_documents(read_corpus(spark, root), read_corpus(spark, root, "labels"), label, most)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity is under 0.3."""
    lexicon = toxicity.learn_lexicon(labelled(spark, root, "toxic", toxicity.MAX_DOCUMENTS))
    return docs.where(toxicity.toxicity("text", lexicon) < 0.3).select(COLUMNS)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    field = quality.learn_lines(labelled(spark, root, "quality", quality.MAX_DOCUMENTS))
    return docs.where(quality.judge("text", field)["kept"]).select(COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest ``doc_id``.

    Of rows that share that id, one with the smallest text hash stays.
    """
    rows = docs.select(*COLUMNS, text_node("text").alias("_node"))
    classes = near_duplicate_classes(docs).select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    ids = rows.select("_node", "doc_id").join(classes, "_node", "left").withColumn("_root", F.coalesce("_root", "_node"))
    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_node")
    stay = ids.groupBy("_root").agg(F.min(first).alias("_s")).select(F.col("_s.doc_id").alias("_id"), F.col("_s._node").alias("_of"))
    kept = rows.join(stay, (F.col("_node") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_node"]).select(COLUMNS)


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    text = redact("text", "spans")
    found = find_personal_data(docs.select(COLUMNS)).withColumn("text", text)
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 2048 tokens, as pieces of documents with their token ids."""
    return pack_documents(docs, vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; each result is written and read again."""
    docs = read_corpus(spark, root)
    for name, stage in STAGES:
        docs = fix(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
