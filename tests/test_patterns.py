"""Recurring transactions and linked transfers against plain versions, on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from ledgerflow.operators import patterns


def test_runs_of_months(spark):
    months = {"Rent ": [1, 2, 3, 4, 8, 9, 10], "gym": [1, 2, 4, 5], "": [1, 2, 3], None: [1, 2, 3]}
    rows = [(p, Decimal("-9.50"), dt.date(2024, m, 3)) for p, ms in months.items() for m in ms]
    rows += [("RENT", Decimal("-9.50"), dt.date(2024, 2, 28)), ("rent", Decimal("9.50"), dt.date(2024, 5, 1))]
    rows += [("gym", Decimal("0.00"), dt.date(2024, m, 1)) for m in (6, 7, 8)]
    rows += [("year", Decimal("1.00"), dt.date(2023 + m // 12, m % 12 + 1, 1)) for m in (10, 11, 12)]
    found = patterns.recurring_transactions(spark.createDataFrame(rows, "payee string, amount decimal(18,2), date date"))
    assert {(r.payee_key, r.first_month, r.last_month, r.month_count, r.transaction_count) for r in found.collect()} == {
        ("rent", dt.date(2024, 1, 1), dt.date(2024, 4, 1), 4, 5), ("rent", dt.date(2024, 8, 1), dt.date(2024, 10, 1), 3, 3),
        ("year", dt.date(2023, 11, 1), dt.date(2024, 1, 1), 3, 3)}


def best_partner(row, rows):
    near = [(abs((o[2] - row[2]).days), o[0]) for o in rows if o[3] == -row[3] and o[1] != row[1] and abs((o[2] - row[2]).days) <= 3]
    return min(near)[1] if near else None


def test_transfers_are_mutual_best_partners(spark):
    """One amount is shared by most rows."""
    pick = random.Random(2)
    rows = [(i - 150, pick.randrange(4), dt.date(2024, 3, 1) + dt.timedelta(days=pick.randrange(25)),
             pick.choice([Decimal("5.00")] * 4 + [Decimal("7.25"), Decimal("0.00")]) * pick.choice([1, -1])) for i in range(300)]
    best = {r[0]: best_partner(r, rows) for r in rows if r[3]}
    by_id = {r[0]: r for r in rows}
    want = {(a, b, by_id[b][3], (by_id[b][2] - by_id[a][2]).days) for a, b in best.items() if b is not None and best[b] == a and by_id[a][3] < 0}
    found = patterns.link_transfers(spark.createDataFrame(rows, "id long, account_id long, date date, amount decimal(18,2)"))
    assert {tuple(r) for r in found.collect()} == want and len(want) > 20


def test_transfers_are_linked_without_a_copy_of_each_row_for_every_day(spark, capsys):
    patterns.link_transfers(spark.createDataFrame([], "id long, account_id long, date date, amount decimal(18,2)")
                            .union(spark.sql("SELECT id, id, current_date(), 1.00BD FROM range(9)"))).explain()
    assert "Generate explode(" not in capsys.readouterr().out
