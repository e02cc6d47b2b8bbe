"""Vectors as short codes: each part of a vector is named by the nearest entry of a codebook.

Nearest entries come from one matrix product for each part, as ``|x - c|**2`` differs from
``|c|**2 - 2 x.c`` only by a term that is the same for all entries. To be exact, integers are
broken into limbs so short that floating-point products and their sums stay below 2**53; the
partial products are then put together as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import fix, read_corpus
from ledgerflow.llm.vectors import integer_vectors, joined, matrix
from ledgerflow.operators.common import small_side


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as floats ``x0 + x1 * 2**bits + ...``, each limb but the last from 0 to below ``2**bits``.

    The last limb has the sign and is at most ``2**bits`` in size.
    """
    parts = []
    while np.abs(numbers).max(initial=0) >= 1 << bits:
        parts.append((numbers & (1 << bits) - 1).astype(np.float64))
        numbers = numbers >> bits
    return [*parts, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers by floating-point matrix products; the result must fit 64 bits."""
    bits = (52 - max(1, a.shape[1]).bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            out += (x @ y.T).astype(np.int64) << bits * (i + j)
    return out


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part the nearest entry (of equal ones the first), and the squared distances summed.

    ``books`` has the shape (parts, entries, part length).
    """
    parts, _, width = books.shape
    codes, error = np.empty((len(vectors), parts), np.int64), np.zeros(len(vectors), np.int64)
    for k in range(parts):
        part = vectors[:, k * width:(k + 1) * width]
        away = (books[k] ** 2).sum(axis=1) - 2 * exact_products(part, books[k])
        codes[:, k] = away.argmin(axis=1)
        error += np.take_along_axis(away, codes[:, k:k + 1], axis=1)[:, 0] + (part ** 2).sum(axis=1)
    return codes, error


def _sums(vectors: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component sums and number of the parts that each entry is nearest to, added up in each task first."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            values = matrix(batch.column(0), parts * width)
            codes, _ = nearest(values, books)
            ones = np.ones((len(values), parts, 1), np.int64)
            np.add.at(sums, (np.arange(parts), codes), np.concatenate([values.reshape(-1, parts, width), ones], axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    rows = vectors.select("vector").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    table, sums = rows.toPandas(), np.zeros((parts, entries, width + 1), np.int64)
    sums.ravel()[table["place"].to_numpy()] = table["total"].to_numpy()
    return sums[..., :-1], sums[..., -1:]


def compress_vectors(rows: DataFrame, *more: str, key: str = "vec_id", vector: str = "embedding", dims: int = 64, parts: int = 16,
                     entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``(key, *more, code, error)`` for each usable vector, and the codebooks.

    Vectors of ``dims`` components are cut into ``parts`` equal ones. Each part's codebook starts
    as that part of the ``entries`` vectors with the smallest keys (fewer, if there are fewer).
    A round moves each entry to the floor of the mean of the parts nearest to it; unused ones
    stay. ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance of
    the vector to what its code stands for. Which vectors are usable says ``integer_vectors``;
    without any the result is empty. Rows with equal or null keys are coded each for themselves,
    and of other columns only ``more`` are read.
    """
    if dims % parts or entries > 256:
        raise ValueError("parts must divide dims, and a code has at most 256 entries")
    named = integer_vectors(rows, key, vector, dims, *more)
    start = [r.vector for r in named.orderBy("key", "vector").where("key is not null").limit(entries).select("vector").collect()]
    start = start or [[0] * dims]
    books = np.array(start, np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        sums, sizes = _sums(named, books)
        books = np.where(sizes > 0, sums // np.maximum(sizes, 1), books)

    @F.arrow_udf("code string, error long")
    def coded(column: pa.Array) -> pa.Array:
        codes, error = nearest(matrix(column, dims), books)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)], pa.string()), pa.array(error)],
                                          ["code", "error"])

    found = named.select(F.col("key").alias(key), *more, coded("vector").alias("_coded"))
    return found.select(key, *more, "_coded.code", "_coded.error"), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code and error, the error of all embeddings with its label, and a digest of the codebooks."""
    found, books = compress_vectors(read_corpus(spark, root, "embeddings"), "label")
    found = fix(found, "codes")
    labels = small_side(found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(joined(books).encode()).hexdigest()
    return found.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
