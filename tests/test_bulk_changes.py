"""Bulk changes to rules, categories and accounts, and checked suggestions. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import accounts, browse, categories, rules

RULE = "name string, priority int, is_active boolean, match_type string, conditions array<struct<field:string,operator:string,value:string>>, actions array<struct<action_type:string,value:string>>"


def payee(text):
    return ("payee", "contains", text)


def rule(name, texts, target, priority=0, active=True):
    return (name, priority, active, "any", [payee(t) for t in texts], [("set_category", target)])


@pytest.fixture(scope="module")
def stored(spark):
    rows = [(2, *rule("Tram", ["tram", "metro"], "Travel", 1)), (5, *rule("Rail", ["rail", "tram"], "Travel", 4, False)),
            (9, *rule("Tea", ["tea"], "Drinks"))]
    return spark.createDataFrame(rows, f"id long, {RULE}").withColumn("created_at", F.lit("2020-01-01").cast("timestamp_ntz"))


def by_id(df, *cols):
    return {r.id: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def texts(conditions):
    return [c.value for c in conditions]


def test_rules_with_one_target_become_one(spark, stored):
    as_stored = stored.withColumn("conditions_json", F.lit(None).cast("string")).withColumn("actions_json", F.lit(None).cast("string"))
    merged, merges = rules.consolidate_rules(as_stored.select(schemas.RULES.fieldNames()))
    assert merges == 1 and {r.id: (r.name, r.priority, r.is_active, *texts(r.conditions)) for r in merged.collect()} == {
        2: ("Travel", 4, True, "tram", "metro", "rail"), 9: ("Drinks", 0, True, "tea")}


def tree(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], "id long, name string, parent_category string, color string, created_at timestamp_ntz")


def test_taxonomy_gets_two_levels_and_usable_colors(spark):
    rows = [(1, "Home", None, "#AbCdEf"), (2, "Rent", "Home", "#12345"), (3, "Garage", "Rent", "#123456\n"), (4, "Lost", "Nowhere", None),
            (5, "Blank", "", "#000000"), (6, "Bike", "Garage", "#000000")]
    edited = categories.edit_categories(tree(spark, rows), categories.two_level_changes(tree(spark, rows)))
    default = categories.DEFAULT_COLOR
    assert by_id(edited, "parent_category", "color", "changed") == {
        1: (None, "#AbCdEf", False), 2: ("Home", default, True), 3: ("Home", default, True), 4: (None, default, True),
        5: (None, "#000000", True), 6: ("Rent", "#000000", True)}


def test_a_rename_reaches_children_and_labels(spark):
    labels = spark.createDataFrame([(7, "Home", True, "manual", None, None), (8, "Rent", True, "manual", None, None)], schemas.OVERRIDES)
    renames = spark.createDataFrame([(1, "House")], "id long, new_name string")
    tables = categories.rename_categories(tree(spark, [(1, "Home", None, ""), (2, "Rent", "Home", "")]), labels, renames)
    assert by_id(tables[0], "name", "parent_category") == {1: ("House", None), 2: ("Rent", "House")}
    assert by_id(tables[1], "category") == {7: "House", 8: "Rent"}


def test_accounts_are_changed_and_added(spark):
    stored = spark.createDataFrame([(3, "Giro ", "B", "EUR", None, True), (4, "Cash", "", "EUR", None, True)],
                                   "id long, name string, bank string, currency string, iban string, is_active boolean")
    stored = stored.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    updates = spark.createDataFrame([(3, "Giro", None), (4, None, False)], "id long, name string, is_active boolean")
    added = spark.createDataFrame([(1, "Depot", "B", "EUR", True)], "seq int, name string, bank string, currency string, is_active boolean")
    assert by_id(accounts.upsert_accounts(stored, updates, added), "name", "is_active") == {3: ("Giro", True), 4: ("Cash", False), 5: ("Depot", True)}


@pytest.mark.parametrize("chosen,left", [
    ({}, {1, 2, 3, 4}), ({"category": "Tea"}, {1, 3}), ({"lowest": "-5.00"}, {1, 2, 4}), ({"highest": "-5.00"}, {1, 3}), ({"start": "2024-02-01"}, {2, 3, 4}),
    ({"end": "2024-02-01"}, {1, 2}), ({"categorized": False}, {2, 4}), ({"account_ids": [8]}, {4}), ({"text": "KIOSK"}, {2})])
def test_each_filter_alone(spark, chosen, left):
    rows = [(1, 7, dt.date(2024, 1, 31), "a", None, Decimal("-5.00"), "Tea", True), (2, 7, dt.date(2024, 2, 1), "kiosk", None, Decimal("9.00"), "tea", False),
            (3, 7, dt.date(2024, 3, 1), None, "n", Decimal("-5.01"), "Tea", True), (4, 8, dt.date(2024, 4, 1), "b", None, Decimal("0.00"), None, False)]
    rows = spark.createDataFrame(rows, "id long, account_id long, date date, payee string, notes string, amount decimal(18,2), category string, is_categorized boolean")
    found = browse.filter_transactions(rows, **chosen)
    assert {r.id for r in found.collect()} == left
    assert [r.id for r in found.orderBy(*browse.sorted_by("date", descending=True)).collect()] == sorted(left, reverse=True)
