"""Choosing documents that read like a target collection, by importance resampling.

Words and pairs of words are hashed to a fixed number of buckets. The bucket frequencies of
the target texts and of the whole corpus are two generative models; the log ratio of a
document's probabilities under them, taken for each n-gram, is its log importance: by the plain
sum, length alone would decide. With Gumbel noise added, the highest keys are a draw without
replacement in proportion to ``exp(log importance / temperature)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import distinct_sample, fix, held_out, labelled_documents, own_memory, read_corpus, whole
from ledgerflow.llm.near_duplicates import U, mix, slices, word_hashes

BUCKETS = 1 << 16
RANKS = 1 << 16


def ngram_buckets(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and of every pair of neighbouring words."""
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    codes = words.view(U)
    inner = text[1:] == text[:-1]
    pairs = mix(codes[:-1] * U(0x9E3779B97F4A7C15) + codes[1:])[inner]
    buckets = np.concatenate([mix(codes), pairs]) % U(BUCKETS)
    return np.concatenate([text, text[1:][inner]]), buckets.astype(np.int64)


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, words, ends in slices(batch.column("words")):
                counts += np.bincount(ngram_buckets(words, ends)[1], minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    words = texts.select(word_hashes(whole(text)).alias("words"))
    table = words.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[table["bucket"]] = table["n"]
    return counts


def importance(text: str | Column, target: np.ndarray, corpus: np.ndarray) -> Column:
    """Log ratio for each n-gram, on average, that a text has under the two models; 0 without words."""
    ratio = np.log((target + 0.5) / (target.sum() + 0.5 * BUCKETS)) - np.log((corpus + 0.5) / (corpus.sum() + 0.5 * BUCKETS))

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own_memory("importance")
        for column in batches:
            out = np.zeros(len(column))
            for start, stop, words, ends in slices(column):
                text, bucket = ngram_buckets(words, ends)
                sums = np.bincount(text, ratio[bucket], minlength=stop - start)
                out[start:stop] = sums / np.maximum(1, np.bincount(text, minlength=stop - start))
            yield pa.array(out)

    return run(word_hashes(whole(text)))


def gumbel_top(rows: DataFrame, weight: str, share: float, seed_columns: list[str], temperature: float = 0.01) -> DataFrame:
    """``rows`` with ``sample_key`` (log weight and Gumbel noise times ``temperature``) and ``selected`` for the top share.

    Rows are drawn in proportion to ``exp(weight / temperature)``: near 0 the best always win, a
    high temperature draws evenly. The noise depends on the seed columns only, so a rerun draws the same rows. The limit is
    found by counting keys in fixed ranges and sorting only the range in which it lies; rows
    that tie with the last selected one are selected too.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(*seed_columns, F.lit("gumbel")), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    keyed = fix(rows.withColumn("sample_key", F.col(weight) - F.lit(temperature) * F.ln(-F.ln(uniform))), "importance")
    low, high, n = keyed.agg(F.min("sample_key"), F.max("sample_key"), F.count("*")).first()
    wanted = round(share * n)
    if not wanted:
        return keyed.withColumn("selected", F.lit(False))
    rank = F.floor((F.col("sample_key") - F.lit(low)) / F.lit(max(high - low, 1e-300)) * F.lit(RANKS))
    counts = sorted(((r["rank"], r["count"]) for r in keyed.groupBy(rank.alias("rank")).count().collect()), reverse=True)
    for at, count in counts:
        if count >= wanted:
            break
        wanted -= count
    last = keyed.where(rank == at).select("sample_key").orderBy(F.desc("sample_key")).limit(wanted).agg(F.min("sample_key")).first()[0]
    return keyed.withColumn("selected", F.col("sample_key") >= F.lit(last))


def resampled_documents(spark: SparkSession, root: str, max_targets: int = 20_000) -> DataFrame:
    """Importance of every document for a corpus like the texts labelled good, and whether it is drawn.

    The target model is fitted on at most ``max_targets`` different labelled texts. The share drawn is the
    share of good texts among the labelled ones (all, if there are no labels).
    """
    docs = read_corpus(spark, root)
    labels = read_corpus(spark, root, "labels")
    share = labels.where(~held_out("doc_id") & F.col("quality").isin(0, 1)).agg(F.avg("quality")).first()[0]
    good = distinct_sample(labelled_documents(docs, labels.where("quality = 1"), "quality", max_targets), max_targets)
    weighed = docs.select("doc_id", importance("text", bucket_counts(good), bucket_counts(docs)).alias("log_weight"))
    return gumbel_top(weighed, "log_weight", 1.0 if share is None else share, ["doc_id"])
