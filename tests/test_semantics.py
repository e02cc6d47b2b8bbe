"""Edge cases of the operators on small rows built by the tests."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from ledgerflow import schemas
from ledgerflow.functions.amounts import amount_text
from ledgerflow.operators import edits as E
from ledgerflow.operators import rules as RU
from ledgerflow.operators.overlay import effective_ledger
from ledgerflow.sources.tables import Tables
from plain_rules import match_pairs_by_expression


def D(x):
    return Decimal(x)


def test_amount_text_matches_float_text(spark):
    values = ["-45.50", "3000.00", "0.00", "12.34", "-0.10", "9999999.99", "100.00"]
    df = spark.createDataFrame([(D(v),) for v in values], "a decimal(18,2)")
    got = [r[0] for r in df.select(amount_text(F.col("a"))).collect()]
    assert got == [str(float(v)) for v in values]


def _ledger(spark, rows):
    full = [(i, 1, d, p, n, D(a), None, False, False, None, None, None, None) for i, d, p, n, a in rows]
    return spark.createDataFrame(full, schemas.LEDGER)


def _rules(spark, rules):
    rows = [(rid, f"r{rid}", prio, active, mt, conds, acts, None, None, None) for rid, prio, active, mt, conds, acts in rules]
    return spark.createDataFrame(rows, schemas.RULES)


def _cond(field, op, value):
    return {"field": field, "operator": op, "value": value}


def _set(cat):
    return [{"action_type": "set_category", "value": cat}]


@pytest.fixture(scope="module")
def kiosk_rows(spark):
    return _ledger(spark, [
        (11, dt.date(2022, 5, 9), "STRASSE 9, Kiosk", "Beleg #7 (50% off)", "-0.05"),
        (12, dt.date(2022, 5, 9), None, "zum kiosk", "1200.00"),
        (13, dt.date(2022, 6, 1), "KIOSK_9", None, "-12.30"),
        (14, dt.date(2022, 6, 2), "", "", "0.00"),
    ])


def _pairs(spark, rows, rules):
    eff = effective_ledger(rows, spark.createDataFrame([], schemas.OVERRIDES))
    norm = RU.valid_rules(_rules(spark, rules))
    a = sorted(tuple(r) for r in RU.match_pairs(eff, norm).collect())
    b = sorted(tuple(r) for r in match_pairs_by_expression(eff, norm).collect())
    assert a == b
    return a


#: Match type, conditions (field, operator, value), and the rows that they match.
CASES = [
    ("any", [("payee", "contains", "kIOSK")], {11, 13}),
    ("any", [("notes", "contains", "kiosk")], {12}),
    ("any", [("payee", "contains", "k_9")], {13}),
    ("any", [("notes", "contains", "50% o")], {11}),
    ("any", [("payee", "contains", "")], {11, 12, 13, 14}),
    ("any", [("payee", "equals", "")], {12, 14}),
    ("any", [("payee", "equals", "kiosk_9")], {13}),
    ("any", [("payee", "equals", "kiosk")], set()),
    ("any", [("amount", "equals", "-12.3")], {13}),
    ("any", [("amount", "equals", "-12.30")], set()),
    ("any", [("amount", "contains", "00.0")], {12}),
    ("any", [("amount", "<", " -1.2e1 ")], {13}),
    ("any", [("amount", ">", "-.05")], {12, 14}),
    ("any", [("amount", ">", "nothing")], set()),
    ("any", [("payee", "Contains", "kiosk")], set()),
    ("any", [("date", "contains", "2022")], set()),
    ("any", [], set()),
    ("all", [], set()),
    ("any", [("amount", "<", "-10"), ("notes", "contains", "kiosk")], {12, 13}),
    ("all", [("amount", "<", "-10"), ("payee", "contains", "kiosk")], {13}),
    ("Any", [("amount", "<", "-10"), ("notes", "contains", "kiosk")], set()),
]


def test_each_condition_matches_its_rows(spark, kiosk_rows):
    rules = [(i, 0, i % 2 == 0, kind, [_cond(*c) for c in conditions], _set("Any")) for i, (kind, conditions, _) in enumerate(CASES)]
    found = _pairs(spark, kiosk_rows, rules)
    assert found == sorted((row, i) for i, (_, _, rows) in enumerate(CASES) for row in rows)


def test_the_first_active_rule_labels_a_row(spark, kiosk_rows):
    """Rule 5 wins row 13 though it sets no category, and rule 8 has the smaller id of two equal ones."""
    rules = [
        (9, 3, True, "any", [_cond("payee", "contains", "9")], _set("Later")),
        (8, 3, True, "any", [_cond("payee", "contains", "9")], _set("Snacks")),
        (5, 4, True, "any", [_cond("payee", "contains", "_9")], [{"action_type": "mark_transfer", "value": "31"}]),
        (1, 7, False, "any", [_cond("payee", "contains", "9")], _set("Switched off")),
    ]
    eff = effective_ledger(kiosk_rows, spark.createDataFrame([], schemas.OVERRIDES))
    won = {(r.id, r.rule_id, r.category, r.transfer_account_id) for r in RU.categorize_uncategorized(eff, _rules(spark, rules)).collect()}
    assert won == {(11, 8, "Snacks", None), (13, 5, None, 31)}


def test_rule_plans_agree_on_stored_tables(spark):
    t = Tables(spark, data_dir("sf0.001"))
    eff = effective_ledger(t.ledger, t.ledger_overrides)
    rules = RU.valid_rules(t.category_rules)
    a = sorted(tuple(r) for r in RU.match_pairs(eff, rules).collect())
    b = sorted(tuple(r) for r in match_pairs_by_expression(eff, rules).collect())
    assert a == b and a


def _files(spark, files):
    rows = [(i + 1, f"inbox/{i}.csv", 1, fmt, dt.datetime(2024, 1, 1, 0, i), body) for i, (fmt, body) in enumerate(files)]
    return spark.createDataFrame(rows, schemas.STATEMENT_FILES)


# Made-up statement files in the three layouts.
DB_PREAMBLE = "Umsätze Girokonto\nZeitraum\n\nKonto;1\nKontostand;1,00;EUR\n\nVorgemerkt;0\n"
DB_HEADER = "Buchungstag;Wert;Umsatzart;Begünstigter / Auftraggeber;Verwendungszweck;Betrag;Währung\n"
ING_PREAMBLE = "".join(f"Zeile {i}\r\n" for i in range(13))
ING_HEADER = "Buchung;Wertstellungsdatum;Auftraggeber/Empfänger;Buchungstext;Verwendungszweck;Saldo;Währung;Betrag;Währung\r\n"


def _replay(ledger_rows, override_rows, edits):
    """Apply edits one at a time, the plain way, for comparison."""
    ledger = {r["id"]: dict(r.asDict()) for r in ledger_rows}
    over = {r["id"]: dict(r.asDict()) for r in override_rows}
    seen = set()
    for e in sorted(edits, key=lambda e: (e["edited_at"], e["edit_id"])):
        if e["edit_id"] in seen:
            continue
        seen.add(e["edit_id"])
        i = e["transaction_id"]
        if i not in ledger:
            continue
        o = over.setdefault(i, {"id": i, "category": None, "is_categorized": None, "category_source": None,
                                "is_transfer": None, "transfer_account_id": None})
        if e["action"] == "set_category":
            o.update(category=e["category"], is_categorized=True, category_source=e["category_source"] or "manual")
        elif e["action"] == "mark_transfer":
            o.update(is_transfer=True, transfer_account_id=e["transfer_account_id"])
        elif e["action"] == "rewrite":
            ledger[i].update(account_id=e["new_account_id"], date=e["new_date"], payee=e["new_payee"],
                             notes=e["new_notes"], amount=e["new_amount"])
            o.update(category=e["category"], is_categorized=e["is_categorized"], is_transfer=e["is_transfer"],
                     transfer_account_id=e["transfer_account_id"])
        elif e["action"] == "delete":
            del ledger[i]
            over.pop(i, None)
    out = []
    for i, r in ledger.items():
        o = over.get(i, {})
        pick = lambda f: o.get(f) if o.get(f) is not None else r[f]
        out.append((i, r["account_id"], r["date"], r["payee"], r["notes"], r["amount"], pick("category"),
                    pick("is_categorized"), o.get("category_source"), pick("is_transfer"), pick("transfer_account_id")))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_label_edit_replay_matches_one_at_a_time(spark, scale):
    t = Tables(spark, data_dir(scale))
    ledger, overrides = E.apply_label_edits(t.ledger, t.ledger_overrides, t.label_edits)
    got = effective_ledger(ledger, overrides).select(
        "id", "account_id", "date", "payee", "notes", "amount", "category", "is_categorized", "category_source",
        "is_transfer", "transfer_account_id",
    )
    want = _replay(t.ledger.collect(), t.ledger_overrides.collect(), t.label_edits.collect())
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want


def test_clean_names_match_plain_rules(spark):
    from ledgerflow.operators.quality import clean_names

    t = Tables(spark, data_dir("odd"))
    got = {(r["kind"], r["id"]): r["value"] for r in clean_names(t.ledger, t.category_tree).collect()}
    for r in t.ledger.select("id", "payee").collect():
        assert got[("payee", r["id"])] == (None if r["payee"] is None else " ".join(r["payee"].split()))
    for r in t.category_tree.select("id", "name").collect():
        assert got[("category", r["id"])] == " ".join(r["name"].split()).title()
