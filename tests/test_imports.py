"""Imports from storage, into months, and their counts; all statements are made up for the tests."""

import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal

import pytest

from ledgerflow import schemas as S
from ledgerflow.plans.backfill import backfill_exports
from ledgerflow.sources.month_store import append_months, read_months

NAMES = {"date": "Day", "payee": "Who", "amount": "Sum", "notes": "Why"}
EXPORTS = {
    1: 'Day,Who,Why,Sum\n2024-01-05,"Pipe 5"" long, grey",x,-1.50,extra\n2024-01-05,Boat,,-2\n2024-01-05,Boat,,-2\n\n2024-03-01,,"a ""b""",7.25\n',
    2: "Sum,Who,Day\n-2,Boat,2024-01-05\n3,Pipe 5\" long,2024-02-29\n",
    3: "Day,Who,Why,Sum\n2024-01-05,Boat,,-2\n2024-02-30,Boat,,-2\n",
    4: "Day,Who\n2024-01-05,Boat\n",
    5: "Day,Who,Why,Sum\n2024-01-06,Boat,,\n",
}


@pytest.fixture
def folder(tmp_path):
    for i, text in EXPORTS.items():
        os.makedirs(tmp_path / "exports" / f"file_id={i}")
        (tmp_path / "exports" / f"file_id={i}" / "export.csv").write_text(text, encoding="utf-8")
    return tmp_path


def test_backfill_appends_to_months(spark, folder):
    store = f"{folder}/ledger"
    old = [(7, 1, dt.date(2023, 12, 1), "Old", "", Decimal("1.00"), None, False, False, None, None, None, None),
           (8, 1, dt.date(2024, 1, 5), "Boat", "", Decimal("-2.00"), None, False, False, None, None, None, None)]
    append_months(spark.createDataFrame(old, S.LEDGER), store)
    before = {p: os.stat(p).st_mtime_ns for p in map(str, folder.glob("ledger/month=*/*.parquet"))}
    accounts = spark.createDataFrame([(i, 1 if i < 3 else i) for i in EXPORTS], "file_id long, account_id long")

    def run(name):
        found = backfill_exports(spark, f"{folder}/exports", accounts, NAMES, store, f"{folder}/{name}").collect()
        return {(r.file_id, str(r.month)[:7]): (r.row_count, r.duplicate_count, r.imported_count, str(r.imported_amount)) for r in found}

    assert run("one") == {(1, "2024-01"): (3, 0, 3, "-5.50"), (1, "2024-03"): (1, 0, 1, "7.25"),
                          (2, "2024-01"): (1, 1, 0, "0.00"), (2, "2024-02"): (1, 0, 1, "3.00")}
    bad = spark.read.parquet(f"{folder}/one/quarantine").collect()
    assert {(r.file_id, r.reason) for r in bad} == {(3, "bad_date"), (4, "missing_header"), (5, "bad_amount")}
    rows = {r.id: (r.payee, r.notes) for r in read_months(spark, store).collect()}
    assert sorted(rows) == [7, 8, 9, 10, 11, 12, 13]
    assert {('Pipe 5" long, grey', "x"), (None, 'a "b"'), ('Pipe 5" long', "")} <= set(rows.values())
    assert all(os.stat(p).st_mtime_ns == t for p, t in before.items())
    assert not list(folder.glob("ledger/month=2023-12-01/*.parquet"))[1:]
    assert {k: v[2] for k, v in run("two").items()} == dict.fromkeys([(1, "2024-01"), (1, "2024-03"), (2, "2024-01"), (2, "2024-02")], 0)
    assert read_months(spark, store).count() == 7


def test_a_period_reads_only_its_months(spark, folder):
    rows = [(i, 1, dt.date(2024, i, 10), "x", "", Decimal("1.00"), None, False, False, None, None, None, None) for i in range(1, 7)]
    append_months(spark.createDataFrame(rows, S.LEDGER), f"{folder}/months")
    part = read_months(spark, f"{folder}/months", "2024-02-11", "2024-04-10")
    assert sorted(r.id for r in part.collect()) == [3, 4]
    assert "PartitionFilters: [isnotnull(month" in part._jdf.queryExecution().toString()


def files(spark, *rows):
    made = [(i, f"{i}.csv", 1, label, dt.datetime(2024, 6, i), bytearray(text.encode())) for i, (label, text) in enumerate(rows, 1)]
    return spark.createDataFrame(made, S.STATEMENT_FILES)
