"""Rules that match the same many rows: what is stored on the way stays far below the number of pairs."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow import schemas
from ledgerflow.operators import rules as RU

ROWS, RULES = 60, 20


@pytest.fixture
def tables(spark):
    """Every rule matches every row: half by the payee alone, half by payee and amount."""
    rows = [(i, 1, dt.date(2023, 4, 1), "Bäckerei Mohn", "", Decimal(-i), None, False, False, None, None, None, None)
            for i in range(1, ROWS + 1)]
    payee = {"field": "payee", "operator": "contains"}
    rules = [(i, f"r{i}", i, True, "all", [payee | {"value": "bäckerei mohn"[:i + 3]}]
              + [{"field": "amount", "operator": "<", "value": str(i)}] * (i % 2),
              [{"action_type": "set_category", "value": f"c{i}"}], None, None, None) for i in range(RULES)]
    return spark.createDataFrame(rows, schemas.LEDGER), spark.createDataFrame(rules, schemas.RULES)


@pytest.fixture
def stored(monkeypatch):
    """The row counts of everything that the rule run stores."""
    counts, store = [], RU.materialize

    def counting(df, *args):
        out = store(df, *args)
        counts.append(out.count())
        return out

    monkeypatch.setattr(RU, "materialize", counting)
    return counts


def test_labels_are_found_without_storing_all_pairs(tables, stored):
    won = RU.winners(tables[0], RU.valid_rules(tables[1])).collect()
    assert {(r.id, r.category) for r in won} == {(i, f"c{RULES - 1}") for i in range(1, ROWS + 1)}
    assert max(stored) <= 3 * ROWS


def test_matches_are_counted_without_storing_all_pairs(tables, stored):
    counts = RU.rule_match_counts(*tables).collect()
    assert {(r.rule_id, r.match_count) for r in counts} == {(i, ROWS) for i in range(RULES)}
    assert max(stored) <= 3 * ROWS


def test_pairs_are_listed_without_storing_them(tables, stored):
    pairs = RU.match_pairs(tables[0], RU.valid_rules(tables[1])).collect()
    assert sorted(map(tuple, pairs)) == [(i, rule) for i in range(1, ROWS + 1) for rule in range(RULES)]
    assert max(stored) <= 3 * ROWS
