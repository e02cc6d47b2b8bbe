"""The Jaccard join against comparing all pairs, on texts made up for the tests."""

import random

import numpy as np
import pytest

from ledgerflow.llm import compare, jaccard_join

VOCABULARY = [a + b for a in "bdgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "er", "il")]


def prose(pick, n):
    return [pick.choice(VOCABULARY) + pick.choice(VOCABULARY) for _ in range(n)]


def family(pick, size, copies, edits):
    """A text and copies of it with some words exchanged."""
    base = prose(pick, size)
    for _ in range(copies):
        words = list(base)
        for _ in range(pick.randrange(edits + 1)):
            words[pick.randrange(len(words))] = pick.choice(VOCABULARY)
        yield " ".join(words)


def texts():
    pick = random.Random(8)
    yield from [None, "", " \n\t", "one", "ONE", "one two", "one two three", "One  two\tthree", "one two three"]
    for size, copies, edits in ((12, 30, 2), (40, 40, 3), (150, 60, 9), (700, 30, 40), (9000, 4, 300)):
        yield from family(pick, size, copies, edits)
    yield from (" ".join(prose(pick, pick.randrange(5, 90))) for _ in range(100))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def plain_components(rows):
    """Smallest id that each row reaches by links, found by comparing all pairs."""
    sets, least = [shingles(t) for _, t in rows], {k: k for k in range(len(rows))}

    def top(k):
        while least[k] != k:
            k = least[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                least[y] = x
    return [(rows[k][0], len(sets[k]), rows[top(k)][0]) for k in range(len(rows))]


@pytest.mark.parametrize("most", [jaccard_join.MOST_SETS, 16])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, most):
    """Also where so few sets may be compared at once that regions are cut into cells and blocks."""
    monkeypatch.setattr(jaccard_join, "MOST_SETS", most)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, node int, part string")
    found = jaccard_join.jaccard_components(docs.repartition(4))
    assert sorted(map(tuple, found.collect())) == plain_components(rows)


def test_links_at_the_limit():
    base = np.arange(100)
    assert jaccard_join.linked_sets([base[:90], base, base[:89], np.arange(200, 210)], 90).tolist() == [0, 0, 0, 3]
    assert jaccard_join.linked_sets([base, base[:89]], 90).tolist() == [0, 1]


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "x"), (4, "x"), (None, None)], "doc_id long, text string")
    found = jaccard_join.jaccard_components(docs).collect()
    assert len(found) == 5
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(None, 2, 4), (4, 2, 4), (4, 1, 4), (None, 0, None)}
    assert jaccard_join.jaccard_components(docs.limit(0)).count() == 0


def test_weighted_members_in_common(monkeypatch):
    monkeypatch.setattr(compare, "COLUMNS", 8)
    pick = np.random.default_rng(3)
    sets = [pick.choice(50, 20, replace=False) for _ in range(9)]
    weight = pick.random(50)
    plain = [[np.intersect1d(a, b) for b in sets] for a in sets]
    off = ~np.eye(9, dtype=bool)
    assert (compare.common_members(sets)[off] == np.array([[len(x) for x in row] for row in plain])[off]).all()
    found = compare.common_members(sets, [weight[s] for s in sets])
    assert np.allclose(found[off], np.array([[weight[x].sum() for x in row] for row in plain])[off])
