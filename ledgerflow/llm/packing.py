"""Harmonic packing of token streams into training sequences.

A sequence of ``capacity`` tokens is shared by a fixed number of equal pieces: class
``k`` holds ``k`` pieces of ``capacity // k`` tokens. Each document is cut into full
sequences and then, again and again, into the longest class length that still fits in
what is left, which takes about three pieces. A class needs no search for free space:
its open sequence takes the next piece until it has its fixed number. So every worker
fills its own sequences without hearing of the others, and nothing is shuffled.

What is in sequences still open when a worker ends (less than one sequence per class)
is laid end to end and cut into full sequences; the last tokens go to sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import codec, vocabulary
from ledgerflow.llm.common import read_corpus, whole

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Documents whose pieces a worker holds before it hands them on.
FRAME_DOCUMENTS = 500


class HarmonicPacker:
    """Packs the documents of one worker; ``add`` and ``finish`` give finished pieces.

    A piece is ``(key, start, ids, doc_tokens, sequence, offset)`` with ``ids`` as
    little-endian unsigned 32-bit numbers.
    """

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list] = {}
        fits = [0] * (capacity + 1)
        for size in {capacity // k for k in range(1, capacity + 1)}:
            fits[size] = size
        for size in range(1, capacity + 1):  # the longest class length up to each size
            fits[size] = fits[size] or fits[size - 1]
        self.fits = fits

    def _sequence(self) -> int:
        self.next += 1
        return self.next - 1

    def add(self, key, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        while start < total:
            size = self.fits[min(self.capacity, total - start)]
            piece = (key, start, ids[4 * start:4 * (start + size)], total)
            start += size
            waiting = self.open.setdefault(size, [])
            waiting.append(piece)
            if len(waiting) == self.capacity // size:
                sequence = self._sequence()
                for k, done in enumerate(waiting):
                    yield *done, sequence, k * size
                waiting.clear()

    def finish(self) -> Iterator[tuple]:
        left = [piece for size in sorted(self.open, reverse=True) for piece in self.open[size]]
        tokens = sum(len(piece[2]) // 4 for piece in left)
        sizes = [self.capacity] * (tokens // self.capacity)
        sizes += [1 << k for k in reversed(range(self.capacity.bit_length())) if tokens % self.capacity >> k & 1]
        room, offset, sequence, sizes = 0, 0, -1, iter(sizes)
        for key, start, ids, total in left:
            while ids:
                if not room:
                    room, offset, sequence = next(sizes), 0, self._sequence()
                part, ids = ids[:4 * room], ids[4 * room:]
                size = len(part) // 4
                yield key, start, part, total, sequence, offset
                start, offset, room = start + size, offset + size, room - size
        self.open.clear()


def pack_documents(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``capacity`` tokens.

    Gives a row per piece: the key, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Each document ends in ``end_id``, so
    a null or empty text is one token. Repeated rows are packed each for itself. Only
    the key and the text are read; an empty table gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = codec(spec)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 36)
        end = np.array([end_id], "<u4").tobytes()
        names = ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"]

        def frame(pieces: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(pieces, columns=names)
            out["length"] = out["ids"].map(len) // 4
            return out[["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]

        for batch in batches:
            for first in range(0, len(batch), FRAME_DOCUMENTS):
                part, pieces = batch.iloc[first:first + FRAME_DOCUMENTS], []
                for doc, value in zip(part["key"], part["text"]):
                    pieces += packer.add(doc, words.encode_bytes(value) + end)
                yield frame(pieces)
        yield frame(list(packer.finish()))

    rows = docs.select(F.col(key).alias("key"), whole(text).alias("text"))
    return rows.mapInPandas(run, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its tokens."""
    pieces = pack_documents(read_corpus(spark, root), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
