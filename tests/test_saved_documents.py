"""Loading saved JSON documents; all documents and rules are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerflow.functions.strict_json import json_array
from ledgerflow.operators import rules as R
from ledgerflow.operators import saved_documents as D
from ledgerflow.schemas import CONDITION, RULES, SAVED_DOCUMENTS

DAY = dt.datetime(2024, 5, 1)


def documents(spark, *bodies, kind="rules"):
    rows = [(i, kind, DAY + dt.timedelta(days=i // 2), b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SAVED_DOCUMENTS)


def test_a_json_array_counts_as_a_whole(spark):
    good = '[{"field": "payee", "operator": "contains", "value": "x"}]'
    texts = [good, f" {good}\n", "[]", f"{good} thanks!", f"{good}]", good[:-1], good.replace('"', "'"), f"{good},{good}", "{}", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = rows.select("id", F.size(json_array(F.col("text"), CONDITION)).alias("n"), json_array(F.col("text"), CONDITION).isNull().alias("bad"))
    assert [(r.n, r.bad) for r in found.orderBy("id").collect()][:3] == [(1, False), (1, False), (0, False)]
    assert all(r.bad for r in found.where("id > 2").collect())


def test_stored_rules_with_text_after_their_list_are_invalid(spark):
    conditions = '[{"field": "payee", "operator": "contains", "value": "x"}]'
    rows = [(i, "r", 0, True, "any", None, None, c, "[]", None) for i, c in enumerate([conditions, conditions + " and more"])]
    assert [r.id for r in R.valid_rules(spark.createDataFrame(rows, RULES)).collect()] == [0]


def test_records(spark):
    record = {"id": 1, "filename": "Umsätze.csv", "import_date": "2024-04-03T08:27:07.466480", "total_count": 5, "odd": [1]}
    docs = documents(spark, [record, 7, None, {}, dict(record, id=None)], json.dumps([record])[:-3], record, "[] []", kind="import_history")
    rows, bad = D.load_records(docs)
    found = {(r.doc_id, r.position): r for r in rows.collect()}
    assert set(found) == {(0, 0), (0, 3), (0, 4)}
    first = found[0, 0]
    assert (first.id, first.filename, first.total_count, first.file_hash) == (1, "Umsätze.csv", 5, None)
    assert first.import_date == dt.datetime(2024, 4, 3, 8, 27, 7, 466480) and found[0, 4].id is None
    assert {r.doc_id for r in bad.collect()} == {1, 3}


def test_overrides(spark):
    body = '{"5": {"category": "A"}, "x1": {}, "6": {}, "5": {"category": null, "is_transfer": true, "transfer_account_id": 9}, "7": 3}'
    rows, bad = D.load_overrides(documents(spark, body, "[]", body[:-1], kind="transaction_overrides"))
    assert {tuple(r) for r in rows.collect()} == {(0, 5, None, None, None, True, 9), (0, 6, None, None, None, None, None)}
    assert {(r.doc_id, r.key, r.reason) for r in bad.collect()} == {
        (0, "x1", "key_is_no_number"), (0, "7", "value_is_no_object"), (2, None, "invalid_json")}


def replay(rules, bodies, base):
    """The documents merged one after another, as the operator's rows must come out."""
    rules, counts = {r["id"]: r for r in rules}, {}
    for doc, body in enumerate(bodies):
        before = {}
        for i in sorted(rules):
            before[rules[i]["name"]] = i
        added, updated = 0, set()
        for element in body:
            name = element.get("name") if isinstance(element, dict) else None
            if name is None:
                continue
            values = {"name": name, "priority": element.get("priority", 0), "source": doc}
            if name in before:
                rules[before[name]].update(values)
                updated.add(name)
            else:
                base, added = base + 1, added + 1
                rules[base] = {"id": base, **values}
        counts[doc] = (added, len(updated))
    return {(r["id"], r["name"], r["priority"], r["source"]) for r in rules.values()}, counts


def test_rule_documents_merge_as_if_one_after_another(spark):
    stored = [{"id": i, "name": n, "priority": i, "source": None} for i, n in ((3, "a"), (5, "a"), (6, "b"), (7, "z"))]
    bodies = [[{"name": "new", "priority": 1}, {"name": "new", "priority": 2}, {"priority": 9}, 4],
              [{"name": "a", "priority": 11}, {"name": "a"}, {"name": None}], [{"name": "new", "priority": 3}, {"name": "other"}],
              [{"name": "new", "priority": 4}, {"name": "b", "priority": 12}, {"name": "new", "priority": 5}]]
    rules = spark.createDataFrame([(r["id"], r["name"], r["priority"], True, "any", [], [], None, None, None) for r in stored], RULES)
    merged = D.merge_rule_documents(R.valid_rules(rules), documents(spark, *bodies, "{}", "[{]"), base_id=20)
    want, counts = replay(stored, bodies, 20)
    assert {(r.id, r.name, r.priority, r.source_doc) for r in merged.rules.collect()} == want
    assert {r.doc_id: (r.added, r.updated) for r in merged.counts.collect()} == counts
    assert [r.doc_id for r in merged.rejected.collect()] == [5]
