"""Exact byte-pair encoding by dynamic programming over the prefixes of a word.

Merging pairs by rank gives every prefix of a word one encoding, and the encoding
of a prefix ends in one definite token. So it is enough to store that last token
for each prefix: among the vocabulary tokens that end at a position (found by one
pass of an Aho-Corasick automaton, which follows suffix links), it is the one that
can stand next to the last token of the prefix before it. Following the stored
tokens backwards from the end of the word gives the ids.

Two tokens can stand side by side if no merge across their border would have
happened before the tokens themselves were complete.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import own_memory, read_corpus, whole

WORD_END = "</w>"
NEVER = 1 << 60


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Memory(dict):
    """Remembers what ``make`` gives for a key; beyond ``most`` keys it starts anew."""

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


class WordCodec:
    """Encodes and decodes text with a word-level BPE vocabulary in ``tokenizers`` JSON.

    Supports the layout of vocabularies whose words end in ``</w>``: NFC, white space
    as a separator, lower case, byte-level symbols. Other layouts raise ``ValueError``.
    """

    #: Words kept with their ids in each Python worker; beyond that the memory starts anew.
    CACHE_WORDS = 200_000

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("the vocabulary is not a BPE vocabulary with word ends")
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        if len(model["vocab"]) > 1 << 16:
            raise ValueError("vocabularies over 65,536 tokens are not supported")
        if any(ch.isspace() for s in self.special for ch in s):
            raise ValueError("special tokens with white space are not supported")
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # White space is the Unicode property here; the controls 1C to 1F are symbols.
        self._pieces = regex.compile(split.replace(r"\s", r"\p{White_Space}")).findall
        vocab: dict[str, int] = model["vocab"]
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in chain(vocab.items(), self.special.items()):
            self.tokens[i] = token
        self._build(vocab, [m if isinstance(m, list) else m.split(" ") for m in model["merges"]])
        self._known = Memory(self._piece, self.CACHE_WORDS)
        self._words = Memory(self._chunk, self.CACHE_WORDS)

    def _build(self, vocab: dict[str, int], merges: list[list[str]]) -> None:
        self._rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        #: Tokens at the left and right edge while a token forms, each with the rank that ends it.
        self._left = {i: [(i, NEVER)] for i in vocab.values()}
        self._right = {i: [(i, NEVER)] for i in vocab.values()}
        self._fits = Memory(lambda pair: self._apart(pair >> 16, pair & 0xFFFF), self.CACHE_WORDS)
        usable = {i for t, i in vocab.items() if len(t.removesuffix(WORD_END)) == 1}
        for (a, b), rank in self._rank.items():
            whole_token = vocab[self.tokens[a] + self.tokens[b]]
            if a in usable and b in usable and whole_token not in usable and self._apart(a, b, rank):
                usable.add(whole_token)
                self._left[whole_token] += [(t, min(end, rank)) for t, end in self._left[a]]
                self._right[whole_token] += [(t, min(end, rank)) for t, end in self._right[b]]
        symbols = byte_symbols()
        self._ends = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i in usable:
                stem = token.removesuffix(WORD_END)
                codes = [symbols[ch] for ch in stem]
                if stem != token:
                    codes[-1] += 256  # the last byte of a word is a symbol of its own
                self._ends.add_word("".join(map(chr, codes)), (i, len(codes)))
        self._ends.make_automaton()

    def _apart(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether no merge crosses the border of ``a`` and ``b`` before rank ``until``."""
        for x, x_ends in self._right[a]:
            for y, y_ends in self._left[b]:
                rank = self._rank.get((x, y))
                # Of equal ranks the leftmost pair merges first.
                if rank is not None and rank < min(x_ends, until) and rank <= y_ends:
                    return False
        return True

    def _piece(self, piece: str) -> bytes:
        coded = piece if piece.isascii() else piece.encode("utf-8", "replace").decode("latin-1")
        coded = coded[:-1] + chr(ord(coded[-1]) + 256)
        fits, last, back, done = self._fits, [-1] * len(coded), [-1] * len(coded), -1
        for end, (token, size) in self._ends.iter(coded):
            if end != done:
                start = end - size
                if start < 0 or (before := last[start]) >= 0 and fits[before << 16 | token]:
                    last[end], back[end], done = token, start, end
        ids, at = [], len(coded) - 1
        while at >= 0:
            ids.append(last[at])
            at = back[at]
        return pack(f"<{len(ids)}I", *reversed(ids))

    def _chunk(self, chunk: str) -> bytes:
        if not (self._special and self._special.search(chunk)):
            return self._plain(chunk)
        parts = self._special.split(chunk)
        return b"".join(pack("<I", self.special[x]) if x in self.special else self._plain(x) for x in parts)

    def _plain(self, part: str) -> bytes:
        if not part.isascii():
            # Character by character: no special form for a sigma at a word's end.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
        known = self._known
        return b"".join([known[piece] for piece in self._pieces(part.lower())])

    def encode_bytes(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers.

        Stretches between spaces or line breaks are looked up whole; no token crosses those.
        """
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_bytes(text), "<u4").tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens with their word ends, joined by spaces, as the vocabulary has no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(spec: str) -> WordCodec:
    return WordCodec(spec)


def codec(spec: str) -> WordCodec:
    """One codec in each Python worker, so that its word memory serves many batches.

    It goes when another operator starts to work in the same worker.
    """
    own_memory("bpe", _codec.cache_clear)
    return _codec(spec)


def vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(text: str | Column, spec: str) -> Column:
    """Token ids of each whole text, an ``array<int>``; a null or empty text has none.

    ``spec`` is the text of the vocabulary file (see ``vocabulary``); it has a fixed
    size and travels with the function.
    """

    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(codec(spec).encode)

    return run(whole(text))


def decode(ids: str | Column, spec: str) -> Column:
    """The text that an ``array<int>`` of token ids stands for; null ids give an empty text."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield rows.map(lambda x: "" if x is None else codec(spec).decode(x))

    return run(F.col(ids) if isinstance(ids, str) else ids)


def round_trip(text: str | Column, spec: str) -> Column:
    """Number of tokens and SHA-256 digests of the ids and of the text decoded from them.

    Compares corpora between tokenizer releases without storing ids. The ids count as
    decimal numbers joined by spaces. A null or empty text has no tokens.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = codec(spec)
        numbers = [str(i) for i in range(len(words.tokens))]
        for texts in batches:
            rows = []
            for value in texts:
                ids = words.encode(value)
                listed = " ".join(map(numbers.__getitem__, ids))
                rows.append((len(ids), sha256(listed.encode()).hexdigest(),
                             sha256(words.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return run(whole(text))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = read_corpus(spark, root)
    return docs.select("doc_id", round_trip("text", vocabulary()).alias("_t")).select("doc_id", "_t.*")
