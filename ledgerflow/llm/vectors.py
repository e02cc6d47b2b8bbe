"""Embeddings as whole numbers, so that distances are exact and ties break alike on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components must stay below this, so that squared distances of up to 512 of them fit 64 bits.
LIMIT = 1 << 26


def integer_vectors(rows: DataFrame, key: str, vector: str, dims: int, *more: str, scale: int = 256) -> DataFrame:
    """``(key, vector, *more)`` with each component x as the integer ``floor(scale * x)``.

    Left out are vectors that are null, have another number of components than ``dims``, or hold
    a null, a value that isn't finite or one whose integer is ``LIMIT`` or more in size.
    """
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double") * scale) < LIMIT))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.where((F.size(vector) == dims) & F.coalesce(ok, F.lit(False))).select(
        F.col(key).alias("key"), whole.alias("vector"), *more)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A batch's vectors as a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)


def joined(numbers: np.ndarray) -> str:
    """Integers in decimal, joined by commas."""
    return ",".join(map(str, numbers.ravel().tolist()))
