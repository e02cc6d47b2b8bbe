"""Exact similarity join of documents by Jaccard similarity, in the metric space of shingle sets.

Jaccard distance (1 - similarity) obeys the triangle inequality, which lets most pairs go
uncompared:

1. Sets of similar size are cut into one part more than two linked sets can differ in, so
   linked sets have a whole part in common. Sets that share none with others are done.
2. Each shared part gets a pivot, the set that shares most parts with others. A pivot's region
   holds all sets that share a part with it; each member's distance to it is computed, and
   members near enough are linked.
3. Where a region still has sets that aren't connected, it is cut into windows of distance to
   the pivot. Linked sets lie in the same window or in neighbouring ones, so each set also
   goes to the next window. Windows with too many sets get pivots of their own: each set
   joins the cell of its nearest pivot and all cells whose pivot is at most twice the
   threshold farther away. Cells that don't get smaller that way are compared in blocks.
4. In a window, cell or pair of blocks all sets are compared by one matrix product.

No pair of documents is ever a row; links join a set to a representative.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.common import fix, own_memory, read_corpus, whole
from ledgerflow.llm.compare import block_pairs, common_members, leaders
from ledgerflow.llm.components import components
from ledgerflow.llm.near_duplicates import U, mix, shingle_sets, slices, word_hashes

#: Parts beyond those that differences can touch: sets with at most so many empty parts needn't share one.
SPARE = 2
#: Most sets, and most shingles, that are compared in one task at a time.
MOST_SETS, MOST_SHINGLES = 512, 1 << 22
PIVOTS, LEVELS = 8, 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def part_counts(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest size of each size class, and the number of parts for sets of that class and the next.

    Linked sets are in the same class or in neighbouring ones. The number is 0 where only equal sets can link.
    """
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    differences = np.array([(after - 1) * (100 - percent) // percent for after in starts[1:]])
    return np.array(starts[:-1]), np.where(differences > 0, differences + 1 + SPARE, 0)


def part_keys(text: np.ndarray, shingle: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of consecutive sets, and how many each set has; equal parts have equal keys."""
    starts, parts = part_counts(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(starts, sizes, "right") - 1
    schemes = np.stack([own, own - 1])
    numbers = np.where((schemes >= 0) & (sizes > 0), parts[np.maximum(schemes, 0)], 0)
    base = np.cumsum(numbers.T.ravel()) - numbers.T.ravel()
    base = base.reshape(-1, 2).T
    total = int(numbers.sum())
    sums, filled = np.zeros(total, U), np.zeros(total, np.int64)
    for scheme in range(2):
        used = numbers[scheme][text] > 0
        one = text[used]
        at = base[scheme][one] + (shingle[used] % numbers[scheme][one].astype(U)).astype(np.int64)
        np.add.at(sums, at, mix(shingle[used] + U(0x9E3779B97F4A7C15)))
        filled += np.bincount(at, minlength=total)
    order = np.repeat(np.arange(numbers.size), numbers.T.ravel())  # set and scheme of each part
    place = np.arange(total) - base.T.ravel()[order]
    name = (schemes.T.ravel()[order] + 1).astype(U) << U(32) | place.astype(U)
    empty = np.bincount(order, filled == 0, minlength=numbers.size)
    keep = (filled > 0) | (empty[order] > SPARE)
    return mix(sums + mix(name))[keep], np.bincount(order[keep] // 2, minlength=len(sizes))


def shingled(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """``(key, text, n_shingles, node, parts)`` for each row, with hashes of its text and of its set (null without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_memory("jaccard join")
        for batch in batches:
            for start, stop, words, ends in slices(batch.column("words")):
                number, shingle, _ = shingle_sets(words, ends, size)
                sizes = np.bincount(number, minlength=stop - start)
                node = np.zeros(stop - start, U)
                np.add.at(node, number, mix(shingle + U(0xD1342543DE82EF95)))
                keys, counts = part_keys(number, shingle, sizes, percent)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), keys.view(np.int64))
                nodes = pa.array(mix(node).view(np.int64), mask=sizes == 0)
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(start, stop - start), batch.column("text").slice(start, stop - start),
                                                  pa.array(sizes), nodes, lists], ["key", "text", "n_shingles", "node", "parts"])

    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text"), words_of(text).alias("words"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, text long, n_shingles long, node long, parts array<long>")


def words_of(text: str) -> Column:
    """Hashes of the words between white space, with A to Z in lower case."""
    return word_hashes(F.translate(whole(text), UPPER, LOWER))


def sets_of(texts: DataFrame, size: int) -> DataFrame:
    """``(node, shingles)``, the whole sorted sets of the texts ``(node, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words, ends in slices(batch.column("words")):
                number, shingle, _ = shingle_sets(words, ends, size)
                offsets = np.searchsorted(number, np.arange(stop - start + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(start, stop - start),
                                                  pa.ListArray.from_arrays(offsets, shingle.view(np.int64))], ["node", "shingles"])

    return texts.select("node", words_of("text").alias("words")).mapInArrow(run, "node long, shingles array<long>")


@F.arrow_udf(T.DoubleType())
def distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard distance of two sorted sets."""
    out = []
    for x, y in zip(a, b):
        x, y = x.values.to_numpy(), y.values.to_numpy()
        common = len(x) + len(y) - len(np.union1d(x, y))
        out.append(1 - common / (len(x) + len(y) - common))
    return pa.array(out, pa.float64())


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first set that each one is connected to, by links among the given sets (itself, if it comes first)."""
    sizes, common = np.array([len(s) for s in sets]), common_members(sets)
    return leaders(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))


def _compare(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` among the sets of each group ``(part, node)``."""

    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        leader = linked_sets([s.values.to_numpy() for chunk in table.column("shingles").chunks for s in chunk], percent)
        other = np.flatnonzero(leader != np.arange(len(nodes)))
        return pa.table({"a": nodes[other], "b": nodes[leader[other]]})

    return groups.join(sets, "node").groupBy("part").applyInArrow(run, "a long, b long")


def _open(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Groups whose sets are not all connected yet, each once, with their number of sets and shingles."""
    placed = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    stats = placed.groupBy("part").agg(F.count("*").alias("sets"), F.sum("size").alias("shingles"), F.min("root").alias("_l"),
                                       F.max("root").alias("_h"), F.bit_xor(F.xxhash64("node")).alias("_same"))
    stats = stats.where("_l < _h").groupBy("_same", "sets").agg(F.min("part").alias("part"), F.max("shingles").alias("shingles"))
    return groups.join(stats.drop("_same"), "part")


def _cells(groups: DataFrame, sets: DataFrame, limit: float, level: int) -> DataFrame:
    """``(part, node, size, cells)``: the pivots within the group whose cells each set belongs to."""
    drawn = F.struct(F.xxhash64("node", F.lit(level)).alias("h"), "node")
    pivots = groups.groupBy("part", F.pmod(F.xxhash64(F.lit(level), "node"), F.lit(PIVOTS)).alias("slot")).agg(F.min(drawn)["node"].alias("node"))
    centres = pivots.join(sets, "node").groupBy("part").agg(F.collect_list(F.struct("node", "shingles")).alias("centres"))

    @F.arrow_udf("array<long>")
    def near(own: pa.Array, centres: pa.Array) -> pa.Array:
        out = []
        for x, pivots in zip(own, centres):
            x, found = x.values.to_numpy(), []
            for pivot in pivots:
                y = pivot["shingles"].values.to_numpy()
                union = len(np.union1d(x, y))
                found.append((1 - (len(x) + len(y) - union) / union, pivot["node"].as_py()))
            out.append([node for away, node in found if away <= min(found)[0] + 2 * limit])
        return pa.array(out, pa.list_(pa.int64()))

    return groups.join(sets, "node").join(centres, "part").select("part", "node", "size", near("shingles", "centres").alias("cells"))


def linked_classes(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(node, root)`` for the sets connected to others, from ``(node, n_shingles, parts)`` and the sets of shared parts."""
    limit = (100 - percent) / 100 + 1e-9
    central = rows.groupBy("node").agg(F.count("*").alias("company"))
    pivots = rows.join(central, "node").groupBy("part").agg(F.max_by("node", F.struct("company", "node")).alias("pivot"))
    regions = rows.join(pivots, "part").select("pivot", "node").distinct()
    far = regions.join(sets, "node").join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("other")), "pivot")
    far = far.select("pivot", "node", F.size("shingles").alias("size"), distance("shingles", "other").alias("away"))
    regions = fix(far, "jaccard-regions")
    links = regions.where((F.col("node") != F.col("pivot")) & (F.col("away") <= limit)).select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    roots = components(links)

    window = F.floor(F.col("away") / limit)
    groups = regions.withColumn("window", F.explode(F.array(window, window + 1)))
    groups = groups.select(F.xxhash64("pivot", "window").alias("part"), "node", "size")
    ready = []
    for level in range(LEVELS + 1):
        groups = fix(_open(groups, roots), "jaccard-groups")
        crowded = (F.col("sets") > MOST_SETS) | (F.col("shingles") > MOST_SHINGLES)
        ready.append(groups.where(~crowded).select("part", "node"))
        groups = groups.where(crowded)
        if groups.isEmpty():
            break
        blocks = groups
        if level < LEVELS:
            cells = fix(_cells(groups.select("part", "node", "size"), sets, limit, level), "jaccard-cells")
            spread = cells.groupBy("part").agg(F.avg(F.size("cells")).alias("copies"))
            apart = spread.where("copies <= 1.5").select("part")
            blocks = groups.join(apart, "part", "left_anti")
            groups = cells.join(apart, "part", "left_semi").withColumn("cell", F.explode("cells"))
            groups = groups.select(F.xxhash64("part", "cell").alias("part"), "node", "size")
        share = F.greatest(F.col("sets") / MOST_SETS, F.col("shingles") / MOST_SHINGLES)
        ready.append(block_pairs(blocks, F.col("part"), share, 1))
        if level == LEVELS:
            break
    for part in ready:
        links = links.union(fix(_compare(part, sets, percent), "jaccard-links"))
    return components(links)


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """``(key, n_shingles, component_id)``: documents connected by links, named by the smallest key among them.

    A document's set holds its distinct shingles of ``size`` words (letters A to Z in lower case);
    with fewer words the whole sequence is one. Two documents link if their sets' similarity is
    at least ``percent`` / 100, decided in integers. Without words, or with a null text, the set
    is empty and the document is its own component. Rows with a null key take part, but name no
    component unless all its rows have none. Repeated rows link with each other. Sets are told
    apart by a 64-bit hash. Only the key and the text are read.
    """
    found = fix(shingled(docs, key, text, size, percent), "jaccard-parts")
    parts = found.select("node", F.col("n_shingles").alias("size"), F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("node").alias("_l"), F.max("node").alias("_h")).where("_l < _h").select("part")
    met = fix(parts.join(shared, "part").distinct(), "jaccard-met")
    one = F.min(F.struct("text", "key"))  # a single row stands for all copies
    chosen = found.join(met.select("node").distinct(), "node", "left_semi").groupBy("node").agg(one.alias("_one"))
    chosen = chosen.select("node", F.col("_one.text").alias("_text"), F.col("_one.key").alias("_key"))
    texts = docs.select(F.col(key).alias("_own"), F.col(text).alias("text"), F.xxhash64(text).alias("_text"))
    texts = texts.join(chosen, "_text").where(F.col("_own").eqNullSafe(F.col("_key"))).dropDuplicates(["node"])
    classes = linked_classes(met, fix(sets_of(texts, size), "jaccard-sets"), percent)

    names = found.where("node is not null").groupBy("node").agg(F.min("key").alias("least")).join(classes, "node", "left")
    names = names.withColumn("root", F.coalesce("root", "node"))
    least = names.groupBy("root").agg(F.min("least").alias("component_id"))
    names = names.join(least, "root").select("node", "component_id")
    return found.select("key", "n_shingles", "node").join(names, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of three-word shingles and the component that links of 0.9 or more put it in."""
    return jaccard_components(read_corpus(spark, root))
