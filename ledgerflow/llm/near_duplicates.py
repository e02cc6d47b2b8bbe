"""Near-duplicate classes of documents by consistent weighted sampling.

Texts become weighted sets of word shingles (term frequency times a damped inverse document
frequency). Improved consistent weighted sampling draws shingles so that two texts draw the
same one with a probability equal to their weighted Jaccard similarity. Texts that agree on
all draws of a band are candidates, which are then compared as whole texts: first with one text
of each band, then, where a band still holds texts of different classes, all with each other
by matrix products in groups of a bounded size.

Document frequencies are counted over all documents in a fixed number of slots that
shingles are hashed to, so the table that every task needs never grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import fix, own_memory, read_corpus, whole
from ledgerflow.llm.compare import block_pairs, common_members, leaders
from ledgerflow.llm.components import components

SLOTS = 1 << 17
BANDS, ROWS = 32, 6
#: Most texts in a group that is compared at once, and most words in it.
MOST_TEXTS, MOST_WORDS = 512, 1 << 21
#: Bits that hold the shingle in a sorted (document, shingle) number; the rest hold the document.
BITS = 50
CHUNK_WORDS, CHUNK_TEXTS = 1 << 20, 1 << 13
U = np.uint64


def word_hashes(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def shingle_sets(words: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of consecutive texts: text number, shingle, count, sorted by the first two.

    ``ends`` are the ends of the texts in ``words``. A text of fewer words than ``size`` is
    one shingle, one without words has none.
    """
    lengths = np.diff(ends, prepend=0)
    numbers = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    text = np.repeat(np.arange(len(ends)), numbers)
    first = np.arange(len(text)) - np.repeat(np.cumsum(numbers) - numbers, numbers) + (ends - lengths)[text]
    padded = np.concatenate([words.view(U), np.zeros(size, U)])
    short, code = first + size > ends[text], np.zeros(len(text), U)
    for k in range(size):
        word = padded[first + k]
        word[short & (first + k >= ends[text])] = 0
        code = code * U(0x9E3779B97F4A7C15) + word
    keys = np.sort(text.astype(U) << U(BITS) | mix(code) >> U(64 - BITS))
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return (keys[starts] >> U(BITS)).astype(np.int64), keys[starts] & U((1 << BITS) - 1), np.diff(starts, append=len(keys))


def slices(column: pa.ListArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of a column of word hashes of a bounded number of words: from, to, words, ends."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    words, start = column.values.to_numpy(zero_copy_only=False), 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + CHUNK_WORDS, "right")) - 1
        stop = min(max(stop, start + 1), start + CHUNK_TEXTS, len(column))
        yield start, stop, words[offsets[start]:offsets[stop]], offsets[start + 1:stop + 1] - offsets[start]
        start = stop


def shingle_weights(words: DataFrame, size: int) -> np.ndarray:
    """Weight of each slot: 1 for what under 1 % of the documents have, down to 0.5 for 10 % and more.

    The damping keeps the members of a large group of near copies alike: what they share
    is frequent just because they are many.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_memory("near duplicates")
        counts, texts = np.zeros(SLOTS + 1, np.int64), 0
        for batch in batches:
            for start, stop, codes, ends in slices(batch.column("words")):
                text, shingle, _ = shingle_sets(codes, ends, size)
                counts[:SLOTS] += np.bincount((shingle % U(SLOTS)).astype(np.int64), minlength=SLOTS)
                counts[SLOTS] += stop - start
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    counted = words.select("words").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    counts = np.zeros(SLOTS + 1)
    counts[table["slot"]] = table["n"]
    share = np.maximum(counts[:SLOTS], 1) / max(1, counts[SLOTS])
    return np.clip(-np.log10(np.minimum(share, 1)) / 2, 0.5, 1).astype(np.float32)


def draws(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, seed: int) -> np.ndarray:
    """One consistent weighted sample for each text and band, of the shingles hashed to that band.

    For a shingle of weight w with r, c ~ Gamma(2, 1) and b ~ U(0, 1) from its hash:
    t = floor(ln w / r + b), ln a = ln c - r (t - b) - r; the sample is the (shingle, t)
    with the least a. A band without shingles takes the sample of the next one that has some.
    """
    one = mix(shingle + U((2 * seed + 1) * 0xD1342543DE82EF95 & 0xFFFFFFFFFFFFFFFF))
    two = mix(one + U(0x9E3779B97F4A7C15))

    def uniform(x: np.ndarray, shift: int) -> np.ndarray:
        return ((x >> U(shift) & U(0x1FFFFF)).astype(np.float64) + 0.5) / 0x200000

    r = -np.log(uniform(one, 0) * uniform(one, 21))
    c = -np.log(uniform(one, 42) * uniform(two, 0))
    b = uniform(two, 21)
    t = np.floor(np.log(weight) / r + b)
    a = np.log(c) - r * (t - b) - r
    cell = text * BANDS + (two >> U(59)).astype(np.int64)
    least = np.full(texts * BANDS, np.inf)
    np.minimum.at(least, cell, a)
    won = a == least[cell]
    out = np.zeros(texts * BANDS, U)
    out[cell[won]] = mix(shingle[won] + t[won].astype(np.int64).view(U) * U(0xA24BAED4963EE407)) | U(1)
    out = out.reshape(texts, BANDS)
    twice = np.concatenate([out, out], axis=1)
    at = np.where(twice != 0, np.arange(2 * BANDS), 2 * BANDS - 1)
    at = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :BANDS]
    away = (at - np.arange(BANDS)).astype(U)
    return np.take_along_axis(twice, at, axis=1) + away * U(0x9FB21C651E98DF25)


def occurrences(shingle: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle as often as it occurs: its place in ``shingle``, and a number of its own for each occurrence.

    Drawn one by one, repeated shingles spread over all bands by their weight.
    """
    at = np.repeat(np.arange(len(shingle)), count)
    before = (np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)).astype(U)
    return at, np.where(before == 0, shingle[at], mix(shingle[at] + before * U(0xD6E8FEB86659FD93)))


def band_keys(words: DataFrame, weights: np.ndarray, size: int) -> DataFrame:
    """``(node, bands)`` for each text with words: keys under which near copies meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            for start, stop, codes, ends in slices(batch.column("words")):
                text, shingle, count = shingle_sets(codes, ends, size)
                at, single = occurrences(shingle, count)
                text, weight = text[at], weights[(shingle % U(SLOTS)).astype(np.int64)].astype(np.float64)[at]
                keys = np.broadcast_to(np.arange(BANDS, dtype=U), (stop - start, BANDS))
                for row in range(ROWS):
                    drawn = draws(text, single, weight, stop - start, row)
                    keys = mix(keys * U(0x9E3779B97F4A7C15) + drawn)
                full = np.flatnonzero(np.diff(ends, prepend=0) > 0)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(keys[full].ravel().view(np.int64)), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[start:stop][full]), lists.cast(pa.list_(pa.int64()))], ["node", "bands"])

    return words.mapInArrow(run, "node long, bands array<long>")


def similarities(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, size: int) -> DataFrame:
    """Weighted Jaccard similarity of the whole texts of each pair ``(a, b)``.

    Where the damped weights make it smaller than the plain frequencies do, those count:
    copies are not less alike because there are many of them.
    """
    one = texts.select(F.col("node").alias("a"), F.col("words").alias("a_words"))
    two = texts.select(F.col("node").alias("b"), F.col("words").alias("b_words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(batch.num_rows):
                sets = []
                for side in ("a_words", "b_words"):
                    codes = batch.column(side)[k].values.to_numpy(zero_copy_only=False)
                    _, shingle, count = shingle_sets(codes, np.array([len(codes)]), size)
                    damped = count * weights[(shingle % U(SLOTS)).astype(np.int64)].astype(np.float64)
                    sets.append((shingle, np.stack([damped, count])))
                (x, x_weight), (y, y_weight) = sets
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                shared = np.minimum(x_weight[:, i], y_weight[:, j]).sum(axis=1)
                found.append(float((shared / (x_weight.sum(axis=1) + y_weight.sum(axis=1) - shared)).max()))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())],
                                             ["a", "b", "similarity"])

    return pairs.join(one, "a").join(two, "b").mapInArrow(run, "a long, b long, similarity double")


def links_within(groups: DataFrame, texts: DataFrame, weights: np.ndarray, size: int, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect the alike texts of each group ``(part, node)``, all of which are compared.

    The similarity is that of ``similarities``: a repeated shingle counts as so many members, each with its weight.
    """

    def run(table: pa.Table) -> pa.Table:
        nodes, members, damped = table.column("node").to_numpy(), [], []
        for codes in (words.values.to_numpy(zero_copy_only=False) for chunk in table.column("words").chunks for words in chunk):
            _, shingle, count = shingle_sets(codes, np.array([len(codes)]), size)
            at, single = occurrences(shingle, count)
            members.append(single)
            damped.append(weights[(shingle % U(SLOTS)).astype(np.int64)].astype(np.float64)[at])
        links = np.zeros((len(nodes), len(nodes)), bool)
        for of, whole_size in ((None, [len(m) for m in members]), (damped, [w.sum() for w in damped])):
            common, sizes = common_members(members, of), np.array(whole_size)
            links |= common / (sizes[:, None] + sizes[None, :] - common) >= similarity
        leader = leaders(links)
        other = np.flatnonzero(leader != np.arange(len(nodes)))
        return pa.table({"a": nodes[other], "b": nodes[leader[other]]})

    return groups.join(texts, "node").groupBy("part").applyInArrow(run, "a long, b long")


def near_duplicate_classes(docs: DataFrame, text: str = "text", similarity: float = 0.8, size: int = 5) -> DataFrame:
    """``(node, root)`` for every text that has near copies; equal texts are one node.

    A node is the 64-bit hash of a text (see ``text_node``), the root stands for its class:
    texts linked, directly or through others, by a weighted Jaccard similarity of at least
    ``similarity``. Texts without words, and texts unlike all others, are left out. First
    each text is checked against one that leads most of its bands; a band is led by the text
    that meets most others, such as the original of many edited copies. So large groups are
    tied together with one link for each member. Then the texts of each band that
    still holds different classes are all compared with each other.
    """
    words = docs.select(text_node(text).alias("node"), word_hashes(whole(text)).alias("words"))
    weights = shingle_weights(words, size)
    keys = fix(band_keys(words, weights, size), "near-bands")
    met = keys.dropDuplicates(["node"]).select("node", F.explode("bands").alias("band"))
    shared = met.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = fix(met.join(shared, "band"), "near-met")
    central = met.groupBy("node").agg(F.sum("n").alias("company"))
    first = met.join(central, "node").groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("a"))
    met = met.join(first, "band").select("band", "node", "a")
    texts = fix(words.join(met.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "near-texts")
    best = met.where("a <> node").groupBy("node", "a").count()
    best = best.groupBy("node").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
    tested = fix(similarities(best.select("a", F.col("node").alias("b")), texts, weights, size), "near-links")
    links = tested.where(F.col("similarity") >= similarity)
    root = components(links)

    lengths = texts.select("node", F.size("words").alias("length"))
    placed = met.select("band", "node").join(root, "node", "left").join(lengths, "node").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("_l"), F.max("root").alias("_h"), F.count("*").alias("texts"),
                                       F.sum("length").alias("words"), F.bit_xor(F.xxhash64("node")).alias("_same")).where("_l < _h")
    mixed = mixed.groupBy("_same", "texts", "words").agg(F.min("band").alias("band"))  # bands of the same texts once
    share = F.greatest(F.col("texts") / MOST_TEXTS, F.col("words") / MOST_WORDS)
    groups = fix(block_pairs(placed.join(mixed, "band"), F.col("band"), share, 1), "near-groups")
    more = fix(links_within(groups, texts, weights, size, similarity), "near-more")
    return components(links.select("a", "b").union(more))


def text_node(text: str | Column) -> Column:
    return F.xxhash64(whole(text))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of its near copies, named by the smallest ``doc_id`` in it."""
    docs = read_corpus(spark, root)
    classes = near_duplicate_classes(docs)
    rows = docs.select("doc_id", text_node("text").alias("node")).join(classes, "node", "left")
    rows = rows.withColumn("root", F.coalesce("root", "node"))
    names = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(names, "root").select("doc_id", "class_id", "class_size")
