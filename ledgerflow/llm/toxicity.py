"""Toxicity scores from a weighted lexicon learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and digits or
signs that stand for letters become plain letters, everything else a space. Lexicon
entries are whole words or beginnings of words, each with a weight; one Aho-Corasick
automaton finds them all in a single pass. Exception phrases (a lexicon word beside a
word with which it is harmless) cancel what they cover. The sum of the weights is
taken by text length and turned into a probability.
"""

from __future__ import annotations

import math
import string
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import Memory
from ledgerflow.llm.common import distinct_sample, fix, held_out, labelled_documents, own_memory, read_corpus, whole

#: Letters of other scripts that look like a Latin letter, and that letter.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁһӏνοαρτυικ", "aeopcyxijsdhlvoaptuik")
#: Digits and signs written for letters.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
SPACES = str.maketrans({ch: " " for ch in string.punctuation + string.whitespace + "\x00«»“”„‘’…–—·¡¿"})
STEM_LENGTHS = range(4, 9)
#: Most labelled texts that a lexicon is learned from.
MAX_DOCUMENTS = 20_000
#: Words that a worker remembers its findings for while it learns.
REMEMBERED = 200_000


def fold(text: str) -> str:
    """Folded words of a text, one space before and after each.

    Digits stand for letters only inside words that have letters.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOK_ALIKES)
    if any(ch in text for ch in "013457@$"):
        text = " ".join([w if w.isalpha() or not any(map(str.isalpha, w)) else w.translate(SUBSTITUTES)
                         for w in text.split()])
    return f" {' '.join(text.translate(SPACES).split())} "


@dataclass(frozen=True)
class Lexicon:
    """``entries``: folded text that starts at a word's start, with its weight; an entry that
    ends in a space is a whole word. ``exceptions``: phrases in which entries don't count."""

    entries: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = 0.0
    automaton: list = field(default_factory=list, compare=False, repr=False)

    def weigh(self, folded: str) -> tuple[float, int]:
        """Sum of the weights in a folded text, the heaviest entry for each word; number of words."""
        words = folded.count(" ") - 1
        if not self.entries:
            return 0.0, words
        if not self.automaton:
            made = ahocorasick.Automaton()
            for entry, weight in self.entries.items():
                made.add_word(" " + entry, (len(entry), weight))
            for phrase in self.exceptions:
                made.add_word(f" {phrase} ", (len(phrase) + 1, None))
            made.make_automaton()
            self.automaton.append(made)
        found: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (size, weight) in self.automaton[0].iter(folded):
            start = end - size
            if weight is None:
                harmless.append((start, end))
            elif weight > found.get(start, 0.0):
                found[start] = weight
        for start, end in harmless:
            for at in [at for at in found if start <= at < end]:
                del found[at]
        return sum(found.values()), words

    def score(self, text: str) -> float:
        total, words = self.weigh(fold(text))
        return 1 / (1 + math.exp(-(self.slope * density(total, words) + self.offset)))


def density(total: float, words: int) -> float:
    """Weight by length; long texts count as if they were shorter, as a few insults suffice."""
    return math.log1p(100 * total / (words + 100))


def _terms(word: str) -> list[str]:
    """Every possible entry that matches a word."""
    return [word + " ", *(word[:size] for size in STEM_LENGTHS if len(word) >= size)]


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton's method."""
    design, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-design @ w))
        w += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.05,
                             design.T @ (y - p) - 0.05 * w)
    return float(w[0]), float(w[1])


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic", max_documents: int = MAX_DOCUMENTS,
                  min_support: int = 4, min_weight: float = 3.0) -> Lexicon:
    """Learn entries, exceptions and the scale of scores from rows with a 0/1 label.

    At most ``max_documents`` different texts are used, those with the smallest hash; more
    rows hardly change a lexicon. An entry needs ``min_support`` toxic texts in which it
    stands after different words (so copies of one passage don't count again) and must be
    ``e ** min_weight`` times as frequent in toxic texts as in others. An exception is an
    entry with a neighbour that three harmless texts and no toxic one have. Rows without a
    label or text are left out. Without any toxic row the lexicon is empty and every score low.
    """
    known = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull())
    known = known.select(F.col(text).alias("text"), F.col(label).alias("toxic"))
    rows = distinct_sample(known, max_documents).repartition(16, "_h")
    folded = F.pandas_udf(lambda texts: texts.map(fold), "string")
    rows = fix(rows.select(folded("text").alias("folded"), "toxic"), "toxicity-sample")

    def toxic_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [x.split() for x in batch["folded"]]
            found = {(t, b) for words in texts for b, w in set(zip(["", *words], words)) for t in _terms(w)}
            yield pd.DataFrame(list(found), columns=["term", "before"])

    support = rows.where("toxic = 1").mapInPandas(toxic_terms, "term string, before string")
    support = support.groupBy("term").agg(F.countDistinct("before").alias("n")).where(F.col("n") >= min_support)
    terms = {r.term for r in support.select("term").toLocalIterator()}

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, known_terms = Counter(), Memory(lambda word: [t for t in _terms(word) if t in terms], REMEMBERED)
        for batch in batches:
            for value, toxic in zip(batch["folded"], batch["toxic"]):
                found = set(chain.from_iterable(map(known_terms.__getitem__, set(value.split()))))
                counts.update((t, toxic) for t in found)
                counts["", toxic] += 1
        yield pd.DataFrame([(t, k, n) for (t, k), n in counts.items()], columns=["term", "toxic", "n"])

    counts = rows.mapInPandas(count_terms, "term string, toxic int, n long")
    counted = {(r.term, r.toxic): r.n for r in counts.groupBy("term", "toxic").agg(F.sum("n").alias("n")).collect()}
    toxic, harmless = counted.get(("", 1), 0), counted.get(("", 0), 0)
    entries = {}
    for term in terms:
        weight = math.log((counted.get((term, 1), 0) + 0.1) / (toxic + 0.2)
                          / ((counted.get((term, 0), 0) + 0.1) / (harmless + 0.2)))
        if weight >= min_weight:
            entries[term] = round(weight, 4)
    plain = Lexicon(entries)

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = Memory(lambda word: plain.weigh(f" {word} ")[0] > 0, REMEMBERED)
        for batch in batches:
            for value, toxic in zip(batch["folded"], batch["toxic"]):
                words = value.split()
                hits = [k for k, w in enumerate(words) if listed[w]]
                pairs = {" ".join(words[k:k + 2]) for h in hits for k in (h - 1, h) if 0 <= k < len(words) - 1}
                total, length = plain.weigh(value)
                yield pd.DataFrame([(p, toxic, 0.0) for p in pairs] + [(None, toxic, density(total, length))],
                                   columns=["phrase", "toxic", "x"])

    seen = fix(rows.mapInPandas(neighbours, "phrase string, toxic int, x double"), "toxicity-fit")
    phrases = seen.where("phrase is not null").groupBy("phrase").agg(F.max("toxic").alias("toxic"), F.count("*").alias("n"))
    exceptions = sorted(r.phrase for r in phrases.where("toxic = 0 and n >= 3").collect())
    points = seen.where("phrase is null").select("x", "toxic").toPandas()
    slope, offset = _logistic(points["x"].to_numpy(), points["toxic"].to_numpy(float)) if toxic else (1.0, -6.0)
    return Lexicon(entries, tuple(exceptions), slope, offset)


@lru_cache(maxsize=4)
def _ready(entries: tuple, exceptions: tuple, slope: float, offset: float) -> Lexicon:
    return Lexicon(dict(entries), exceptions, slope, offset)


def toxicity(text: str | Column, lexicon: Lexicon) -> Column:
    """Probability from 0 to 1 that a text is toxic; a null text counts as an empty one."""
    parts = tuple(sorted(lexicon.entries.items())), lexicon.exceptions, lexicon.slope, lexicon.offset

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own_memory("toxicity", _ready.cache_clear)
        ready = _ready(*parts)
        for texts in batches:
            yield texts.map(ready.score).astype("float64")

    return run(whole(text))


def toxicity_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels that are not held out."""
    docs = read_corpus(spark, root)
    lexicon = learn_lexicon(labelled_documents(docs, read_corpus(spark, root, "labels"), "toxic", MAX_DOCUMENTS))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
