"""Contiguous shards of near-equal size that keep equal texts together.

Documents are ordered by a hash of their text and fall into a fixed number of cells by
it, so equal texts always share a cell. The cells are the atomic groups: a binary search
finds the smallest shard capacity for which cutting greedily along the order needs no more
than the given number of shards, and the cuts are made under it. Only the sizes of the
cells, whose number is fixed, come to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import fix, read_corpus, whole

CELLS = 1 << 16
#: Rows of one cell are numbered in so many parts, as one text may make up much of a corpus.
PARTS = 64


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of each shard, so that the largest shard is as small as it can be.

    ``sizes`` are those of the ordered groups. Among the cuts with that largest size,
    each shard ends as near to an equal share of what is left as the rest allows.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    n, total = len(sizes), int(ends[-1])

    def reach(start: int, capacity: int) -> int:
        """The group after the last that still fits."""
        return int(np.searchsorted(ends, ends[start] + capacity, "right")) - 1

    def feasible(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at >= n

    low, high = max(int(np.max(sizes, initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    # The earliest end of each shard after which the greedy cut still fits the rest.
    earliest, at = [n], n
    for _ in range(shards - 1):
        at = int(np.searchsorted(ends, ends[at] - low, "left"))
        earliest.append(at)
    earliest.reverse()
    cuts, at = [0], 0
    for k in range(shards - 1):
        target = ends[at] + (total - ends[at]) / (shards - k)
        near = int(np.searchsorted(ends, target))
        if near > at and target - ends[near - 1] < ends[min(near, n)] - target:
            near -= 1
        at = min(max(near, earliest[k], at), reach(at, low))
        cuts.append(at)
    return np.asarray(cuts)


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes.

    Gives the key, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard, counted from 0 without gaps in the order of
    cells. Null and empty texts are equal. Repeated rows each have a slot. A shard may stay
    empty if there are fewer different texts than shards.
    """
    value = whole(text)
    rows = docs.select(
        F.col(key).alias("key"), (F.octet_length(value) + 1).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"), F.pmod(F.xxhash64(value), F.lit(CELLS)).cast("int").alias("cell"),
    ).withColumn("part", F.pmod(F.xxhash64("key", F.lit("part")), F.lit(PARTS)).cast("int"))
    counted = fix(rows.groupBy("cell", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "shard-cells")
    cells = counted.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).toPandas()
    sizes, numbers = np.zeros(CELLS, np.int64), np.zeros(CELLS, np.int64)
    sizes[cells["cell"]], numbers[cells["cell"]] = cells["bytes"], cells["n"]
    cuts = minimax_cuts(sizes, shards)
    before = np.cumsum(numbers) - numbers
    before = np.append(before, numbers.sum())
    starts = F.array(*[F.lit(int(c)) for c in cuts])
    taken = F.array(*[F.lit(int(before[c])) for c in cuts])
    spark = docs.sparkSession
    # One row a cell at most: a fixed bound, safe to broadcast.
    offsets = spark.createDataFrame([(int(c), int(before[c])) for c in cells["cell"]], "cell int, cell_start long")
    earlier = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.select("cell", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    place = F.row_number().over(Window.partitionBy("cell", "part").orderBy("key", "text_crc32")) - 1
    shard = F.size(F.filter(starts, lambda s: s <= F.col("cell"))) - 1
    return (
        rows.withColumn("place", place).join(parts, ["cell", "part"]).join(F.broadcast(offsets), "cell")
        .withColumn("shard", shard)
        .select(F.col("key").alias(key), "size", "text_crc32", "shard",
                (F.col("cell_start") + F.col("part_start") + F.col("place") - taken[F.col("shard")]).alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, for 16 shards of near-equal bytes."""
    return assign_shards(read_corpus(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
