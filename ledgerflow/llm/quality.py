"""Quality rules: counts over words and lines, and a line labeller that tells content from boilerplate.

The lines of a text are a sequence, and neighbours mostly are of the same kind. A
linear-chain conditional random field scores each line by its look (symbols, capitals,
repeated words, repeated lines) and each pair of neighbours by whether they agree; Viterbi
decoding finds the best labels for the whole text. A text is kept if enough of its
characters are in content lines.
"""

from __future__ import annotations

import math
import operator
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import distinct_sample, labelled_documents, own_memory, read_corpus, whole

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
SYMBOLS = re.compile(r"[#*$%&|<>]").findall
FEATURES = ("bias", "log_words", "symbols", "marks", "capitals", "digits", "stutter", "closed", "repeated", "word_length")
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Most labelled texts that the line labeller is fitted on.
MAX_DOCUMENTS = 5_000


def line_features(lines: list[str]) -> list[list[float]]:
    """The look of each line; a line without words gives zeros besides the bias."""
    seen: set[str] = set()
    out = []
    for line in lines:
        words = WORDS(line)
        n = len(words)
        if not n:
            out.append([1.0] + [0.0] * (len(FEATURES) - 1))
            continue
        out.append([
            1.0,
            math.log1p(n) / 4,
            min(2.0, len(SYMBOLS(line)) / n),
            min(2.0, (line.count("!") + line.count("?")) / n),
            sum(map(str.isupper, words)) / n,
            sum(map(str.isdigit, words)) / n,
            sum(map(operator.eq, words, words[1:])) / n,
            float(words[-1][-1] in ".!?:;\"'"),
            float(line in seen),
            min(2.0, len(line) / n / 10),
        ])
        seen.add(line)
    return out


@dataclass(frozen=True)
class LineField:
    """``content``: weight of each feature for a content line; ``agree``: for neighbours of one kind."""

    content: tuple[float, ...]
    agree: float

    def label(self, features: list[list[float]]) -> list[bool]:
        """The likeliest labels of a text's lines (True: content), by Viterbi decoding."""
        scores = (np.asarray(features) @ np.asarray(self.content)).tolist()
        junk, good, back = 0.0, 0.0, []
        for k, score in enumerate(scores):
            agree = self.agree if k else 0.0
            from_junk = (junk + agree >= good, junk >= good + agree)  # best line before, for junk and for content
            junk, good = max(junk + agree, good), max(junk, good + agree) + score
            back.append(from_junk)
        labels, state = [], good >= junk
        for from_junk in reversed(back):
            labels.append(state)
            state = not from_junk[state]
        return labels[::-1]


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 0.1, x.T @ (y - p) - 0.1 * w)
    return w


def learn_lines(labelled: DataFrame, text: str = "text", label: str = "quality", max_documents: int = MAX_DOCUMENTS) -> LineField:
    """Fit the line labeller on texts marked 1 (good) or 0 (poor).

    All lines of at most ``max_documents`` different texts, those with the smallest hash, are
    used. Lines start with the label of their text. As good lines
    also stand in poor texts, lines of poor texts that look like content are then
    relabelled, and the weight of agreeing neighbours is fitted by pseudo-likelihood.
    Without texts of both kinds every line counts as content.
    """
    known = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull())
    rows = distinct_sample(known.select(F.col(text).alias("text"), F.col(label).alias("good")), max_documents)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(float(k == 0), float(good), *f) for value, good in zip(batch["text"], batch["good"])
                   for k, f in enumerate(line_features(value.split("\n")))]
            yield pd.DataFrame(out, columns=["first", "good", *FEATURES], dtype="float64")

    schema = ", ".join(f"{c} double" for c in ("first", "good", *FEATURES))
    data = rows.select("text", "good").mapInPandas(features, schema).toPandas().to_numpy()
    if len(data) == 0 or len(set(data[:, 1])) < 2:
        return LineField((1.0,) + (0.0,) * (len(FEATURES) - 1), 0.0)
    first, y, x = data[:, 0], data[:, 1], data[:, 2:]
    y = np.where((y == 0) & (x @ _fit(x, y) > 0), 1.0, y)
    same = np.concatenate([first[1:] == 0, [False]])
    signs = 2 * y - 1
    after = np.where(same, np.roll(signs, -1), 0)
    before = np.where(np.roll(same, 1), np.roll(signs, 1), 0)
    w = _fit(np.column_stack([x, before + after]), y)
    return LineField(tuple(w[:-1].tolist()), max(0.0, float(w[-1])))


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated three-word windows."""
    words = WORDS(text)
    lines = [line for line in text.split("\n") if WORDS(line)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for k, window in enumerate(windows):
            if counts[window] > 1:
                repeated += k + 3 - max(k, covered)
                covered = k + 3
    return len(words), sum(map(len, words)), len(SYMBOLS(text)), len(lines) - len(set(lines)), repeated


VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
           "content_lines array<boolean>, content_share double, kept boolean")


def judge(text: str | Column, field: LineField, min_share: float = 0.5) -> Column:
    """Counts, line labels and verdict of each whole text.

    ``kept`` is false for texts of under 50 words or with over half of their words in
    repeated windows, else true if content lines hold ``min_share`` of the characters in
    words. A null text counts as an empty one and is not kept.
    """
    names = [c.strip().split(" ")[0] for c in VERDICT.split(",")]

    @F.pandas_udf(VERDICT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own_memory("quality")
        for texts in batches:
            out = []
            for value in texts:
                counts = text_counts(value)
                failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEAT_PERCENT * counts[0]
                lines = value.split("\n")
                labels = field.label(line_features(lines))
                share = sum(len(x) for x, good in zip(lines, labels) if good) / max(1, sum(map(len, lines)))
                out.append((*counts, failed, labels, share, not failed and share >= min_share))
            yield pd.DataFrame(out, columns=names)

    return run(whole(text))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = read_corpus(spark, root)
    field = learn_lines(labelled_documents(docs, read_corpus(spark, root, "labels"), "quality", MAX_DOCUMENTS))
    judged = docs.select("doc_id", judge("text", field).alias("_v"))
    return judged.select("doc_id", "_v.n_words", "_v.word_chars", "_v.n_symbols", "_v.n_dup_lines", "_v.n_repeat_words",
                         "_v.base_failed", "_v.kept", "_v.content_share")
