"""Prioritized rule categorization.

A rule holds conditions on a transaction's payee, notes or amount text and
actions that label it. A ledger repeats its texts, so rules are matched on the
distinct payees, notes and amounts, and the hits are joined back to the rows by text.
Every rule condition becomes an *anchor*: the exact lower-cased text it equals, or a
three-character piece of the text it contains, is looked up by key; only numeric
comparisons and very short substrings are tested on every distinct text of their field.
A rule that needs several conditions is found by its most selective one and then
checked in full against the rows found. Labels and counts come from what was found for
each text, so they never list all pairs of row and rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import amount_text, read_number
from ledgerflow.functions.strict_json import json_array
from ledgerflow.operators.common import small_side, with_positions
from ledgerflow.schemas import ACTION, ACTIONS, CONDITION
from ledgerflow.sources.sinks import materialize, new_run_dir

FIELDS = ("payee", "notes", "amount")
GRAM = 3

RULE_COLUMNS = ["id", "name", "priority", "is_active", "match_type", "conditions", "actions"]


# ---------------------------------------------------------------- normal form

def normalize_rules(rules: DataFrame) -> DataFrame:
    """Rules in one typed form, whether stored as lists or as JSON text.

    ``valid`` is false when a needed JSON text is missing or not an array of
    objects; the unreadable list is then null. Defaults: match type ``any``,
    priority 0, active.
    """
    conds = F.coalesce(F.col("conditions"), json_array(F.col("conditions_json"), CONDITION))
    acts = F.coalesce(F.col("actions"), json_array(F.col("actions_json"), ACTION))
    return rules.select(
        "id",
        "name",
        F.coalesce(F.col("priority"), F.lit(0)).cast("int").alias("priority"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        F.coalesce(F.col("match_type"), F.lit("any")).alias("match_type"),
        conds.alias("conditions"),
        acts.alias("actions"),
        (conds.isNotNull() & acts.isNotNull()).alias("valid"),
        "created_at",
    )


def valid_rules(rules: DataFrame) -> DataFrame:
    return normalize_rules(rules).where("valid").drop("valid")


def quarantined_rules(rules: DataFrame) -> DataFrame:
    """Rules whose conditions or actions could not be read, with the reason."""
    n = normalize_rules(rules).where(~F.col("valid"))
    reason = F.when(F.col("conditions").isNull(), F.lit("unreadable conditions")).otherwise(
        F.lit("unreadable actions")
    )
    return n.join(rules.select("id", "conditions_json", "actions_json"), "id").select(
        "id", "name", reason.alias("reason"), "conditions_json", "actions_json"
    )


# ---------------------------------------------------------------- conditions

def with_match_texts(df: DataFrame) -> DataFrame:
    """Add the lower-cased texts rules compare: payee, notes (null as '') and amount."""
    return df.withColumns(
        {
            "_t_payee": F.lower(F.coalesce(F.col("payee"), F.lit(""))),
            "_t_notes": F.lower(F.coalesce(F.col("notes"), F.lit(""))),
            "_t_amount": amount_text(F.col("amount")),
        }
    )


def condition_holds(c: Column) -> Column:
    """Whether one condition struct holds for the row's match texts; never null."""
    field, op, value = c["field"], c["operator"], c["value"]
    text = (
        F.when(field == "payee", F.col("_t_payee"))
        .when(field == "notes", F.col("_t_notes"))
        .when(field == "amount", F.col("_t_amount"))
    )
    result = (
        F.when(op == "contains", F.contains(text, F.lower(value)))
        .when(op == "equals", text == F.lower(value))
        .when(op == "<", read_number(text) < read_number(value))
        .when(op == ">", read_number(text) > read_number(value))
    )
    return F.coalesce(result, F.lit(False))


# Characters from most to least common in payee and notes text; a rarer piece of a
# pattern finds fewer candidate rows.
_COMMON = " enisratdhulcgmobwfkzvpüäößjyxq"


def _rarest_piece(lv: Column) -> Column:
    """The three-character piece of ``lv`` made of the least common characters."""
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.length(lv) - (GRAM - 1), F.lit(1))),
                         lambda i: F.substring(lv, i, GRAM))
    scored = F.transform(
        pieces,
        lambda g: F.struct(
            F.aggregate(F.split(g, ""), F.lit(0),
                        lambda acc, ch: acc + F.when(F.instr(F.lit(_COMMON), ch) == 0, F.lit(40))
                        .otherwise(F.instr(F.lit(_COMMON), ch))).alias("score"),
            g.alias("piece"),
        ),
    )
    return F.array_max(scored)["piece"]


def _anchors(rules: DataFrame) -> DataFrame:
    """One row per condition a rule can be found by; ``rule_id`` and ``pos`` name it.

    ``kind`` says how: ``exact`` and ``piece`` look up ``key``, ``scan`` tests every text.
    For an ``any`` rule every usable condition is an anchor. Any other rule gets one, its
    most selective condition; a rule with an unusable condition can never match and gets none.

    ``others`` are the conditions still to be tested on a row found, if ``partial``. They must
    all hold, but for an ``any`` rule none of them may: they are its less selective conditions,
    which find the row themselves. So a row and a rule meet by one anchor only.
    """
    c = rules.select(F.col("id").alias("rule_id"), (F.col("match_type") == "any").alias("is_any"), F.posexplode("conditions").alias("pos", "c"))
    op, value, lowered = F.col("c.operator"), F.col("c.value"), F.lower("c.value")
    kind = (
        F.when(~F.col("c.field").isin(*FIELDS) | value.isNull(), F.lit(None))
        .when(op == "equals", F.lit("exact"))
        .when(op == "contains", F.when(F.length(lowered) >= GRAM, F.lit("piece")).otherwise(F.lit("scan")))
        .when(op.isin("<", ">") & read_number(value).isNotNull(), F.lit("scan"))
    )
    # Lower rank = more selective: exact text, then longer substrings, then scans.
    rank = F.when(F.col("kind") == "exact", 0).when(F.col("kind") == "piece", 100_000 - F.length("value")).otherwise(200_000)
    flat = c.select(
        "rule_id", "is_any", "pos", "c", F.col("c.field").alias("field"), op.alias("operator"), kind.alias("kind"),
        lowered.alias("value"), read_number(value).alias("number"),
    )
    rule = Window.partitionBy("rule_id")
    wider = rule.orderBy(rank.desc(), F.col("pos").desc()).rowsBetween(Window.unboundedPreceding, -1)
    chosen = flat.withColumns({
        "_first": F.row_number().over(rule.orderBy(rank, "pos")) == 1,
        "_blocked": F.max(F.col("kind").isNull()).over(rule),
        "_all": F.collect_list("c").over(rule),
        "_wider": F.collect_list(F.when(F.col("kind").isNotNull(), F.col("c"))).over(wider),
    }).where(F.col("kind").isNotNull() & (F.col("is_any") | F.col("_first") & ~F.col("_blocked")))
    key = F.when(F.col("kind") == "exact", F.col("value")).when(F.col("kind") == "piece", _rarest_piece(F.col("value")))
    partial = F.when(F.col("is_any"), F.size("_wider") > 0).otherwise(F.size("_all") > 1)
    return chosen.select("rule_id", "pos", "is_any", "field", "kind", key.alias("key"), "operator", "value", "number",
                         F.when(F.col("is_any"), F.col("_wider")).otherwise(F.col("_all")).alias("others"), partial.alias("partial"))


# Every overlapping three-character piece of a text, in one regular-expression pass.
_PIECES = "(?s)(?=(.{%d}))" % GRAM
HIT = ["rule_id", "pos", "partial"]


def _looked_up(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """The rows of ``texts`` (``field, text`` and more) with each anchor found by key that holds for them."""
    def of(kind: str) -> DataFrame:
        return small_side(anchors.where(F.col("kind") == kind).select("field", "key", "value", *HIT))

    exact = texts.withColumn("key", F.col("text")).join(of("exact"), ["field", "key"])
    piece = texts.withColumn("key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_PIECES), 1))))
    piece = piece.join(of("piece"), ["field", "key"]).where(F.contains("text", "value"))
    return exact.select(*texts.columns, *HIT).unionByName(piece.select(*texts.columns, *HIT))


def _scanned(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """The rows of ``texts`` with each anchor that holds for them, of those that are tested on every text."""
    scans = small_side(anchors.where(F.col("kind") == "scan").select("field", "operator", "value", "number", *HIT))
    holds = (
        F.when(F.col("operator") == "<", F.col("_number") < F.col("number"))
        .when(F.col("operator") == ">", F.col("_number") > F.col("number"))
        .otherwise(F.contains("text", "value"))
    )
    numbered = texts.withColumn("_number", read_number(F.col("text")))
    return numbered.join(scans, "field").where(holds).select(*texts.columns, *HIT)


def _by_field(whole: DataFrame) -> DataFrame:
    """Three rows for each row with match texts: its payee, notes and amount as ``field, text``."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_t_{f}").alias("text")) for f in FIELDS])
    return whole.select("*", F.inline(fields))


def _rows_with(whole: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows that hold the texts of ``hits``, with the anchors found there."""
    found = [whole.join(small_side(hits.where(F.col("field") == f).select(F.col("text").alias(f"_t_{f}"), *HIT)), f"_t_{f}")
             for f in FIELDS]
    return found[0].unionByName(found[1]).unionByName(found[2])


def _confirmed(found: DataFrame, anchors: DataFrame) -> DataFrame:
    """``(id, rule_id)`` of the rows found for which the rule's other conditions allow the match, each pair once."""
    checks = small_side(anchors.where("partial").select("rule_id", "pos", "is_any", "others"))
    allowed = F.when(F.col("is_any"), ~F.exists("others", condition_holds)).otherwise(F.forall("others", condition_holds))
    return found.join(checks, ["rule_id", "pos"], "left").where(~F.col("partial") | allowed).select("id", "rule_id")


def _alike(rules: DataFrame) -> DataFrame:
    """The rules with ``like``, the smallest id of a rule with the same conditions: both match the same rows."""
    tests = F.transform("conditions", lambda c: F.struct(c["field"], c["operator"], F.lower(c["value"])))
    return rules.withColumn("like", F.min("id").over(Window.partitionBy(F.col("match_type") == "any", tests)))


def _stored_anchors(rules: DataFrame) -> DataFrame:
    return materialize(_anchors(rules), new_run_dir(rules.sparkSession, "rule-anchors"))


def match_pairs(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (row ``id``, ``rule_id``) pair where the rule's conditions hold for the row.

    ``rows`` needs ``id, payee, notes, amount``; ``rules`` is in normal form. Priority
    and activity play no part here, nor do overrides: they leave the texts alone. The pairs
    can far outnumber rows and rules, so they are made last and never stored or shuffled here.
    """
    alike = _alike(rules)
    anchors = _stored_anchors(alike.where("id = like"))
    whole = with_match_texts(rows.select("id", "payee", "notes", "amount"))
    hits = _looked_up(_by_field(whole).select("field", "text").distinct(), anchors)
    hits = materialize(hits, new_run_dir(rows.sparkSession, "rule-hits"))
    found = _rows_with(whole, hits)
    pairs = _confirmed(found.unionByName(_scanned(_by_field(whole), anchors).select(found.columns)), anchors)
    members = small_side(alike.select("like", F.col("id").alias("_member")))
    return pairs.join(members, pairs["rule_id"] == members["like"]).select("id", F.col("_member").alias("rule_id"))


def match_counts(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """``(rule_id, match_count)`` of every rule that matches a row; see ``match_pairs``.

    Where one condition decides, the rows of each distinct text are counted at once.
    """
    alike = _alike(rules)
    anchors = _stored_anchors(alike.where("id = like"))
    whole = with_match_texts(rows.select("id", "payee", "notes", "amount"))
    texts = _by_field(whole).groupBy("field", "text").agg(F.count(F.lit(1)).alias("_rows"))
    texts = materialize(texts, new_run_dir(rows.sparkSession, "rule-texts"))
    sure, partial = anchors.where(~F.col("partial")), anchors.where("partial")
    decided = _looked_up(texts, sure).unionByName(_scanned(texts, sure)).groupBy("rule_id").agg(F.sum("_rows").alias("_n"))
    hits = materialize(_looked_up(texts, partial).unionByName(_scanned(texts, partial)), new_run_dir(rows.sparkSession, "rule-hits"))
    checked = _confirmed(_rows_with(whole, hits), partial).groupBy("rule_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = decided.unionByName(checked).groupBy(F.col("rule_id").alias("like")).agg(F.sum("_n").alias("match_count"))
    return alike.select("like", F.col("id").alias("rule_id")).join(counts, "like").select("rule_id", "match_count")


# ---------------------------------------------------------------- categorize

def last_action_value(actions: Column, action_type: str) -> Column:
    return F.try_element_at(F.filter(actions, lambda a: a["action_type"] == action_type), F.lit(-1))["value"]


def winners(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """For each candidate row, the first matching active rule by priority, then id.

    Returns ``id, rule_id, category, is_transfer, transfer_account_id`` and whether the
    winner sets a category. A winner without a category action still wins and
    blocks lower rules.
    """
    spark = rules.sparkSession
    rows = materialize(candidates.select("id", "payee", "notes", "amount"), new_run_dir(spark, "rule-candidates"))
    placed = with_positions(rules.where("is_active"), [F.col("priority").desc(), F.col("id")], "place")
    anchors = _stored_anchors(placed.withColumn("id", F.col("place")))  # the smallest place wins
    whole = with_match_texts(rows)
    texts = materialize(_by_field(whole).select("field", "text").distinct(), new_run_dir(spark, "rule-texts"))

    # Of the rules that a text decides alone only the first can win, and of the others those before it.
    sure, partial = anchors.where(~F.col("partial")), anchors.where("partial")
    first = _looked_up(texts, sure).unionByName(_scanned(texts, sure)).groupBy("field", "text").agg(F.min("rule_id").alias("rule_id"))
    first = materialize(first, new_run_dir(spark, "rule-firsts"))
    before = _looked_up(texts, partial).unionByName(_scanned(texts, partial)).join(
        first.withColumnRenamed("rule_id", "_first"), ["field", "text"], "left").where("_first is null or rule_id < _first").drop("_first")
    first = first.withColumns({"pos": F.lit(0), "partial": F.lit(False)})
    hits = materialize(first.unionByName(before), new_run_dir(spark, "rule-hits"))
    best = _confirmed(_rows_with(whole, hits), partial).groupBy("id").agg(F.min("rule_id").alias("place"))
    chosen = best.join(small_side(placed.select("place", F.col("id").alias("rule_id"), "actions")), "place")
    transfer = last_action_value(F.col("actions"), "mark_transfer").try_cast("bigint")
    return chosen.select(
        "id",
        "rule_id",
        last_action_value(F.col("actions"), "set_category").alias("category"),
        transfer.isNotNull().alias("is_transfer"),
        transfer.alias("transfer_account_id"),
        F.exists("actions", lambda a: a["action_type"] == "set_category").alias("sets_category"),
    )


def categorize_uncategorized(effective: DataFrame, rules: DataFrame) -> DataFrame:
    """Winning rule labels for every row with ``is_categorized = false``."""
    candidates = effective.where(F.col("is_categorized") == F.lit(False))
    return winners(candidates, valid_rules(rules))


def rule_label_changes(won: DataFrame) -> DataFrame:
    """Override changes from winners: the category with source ``rule``, and transfers."""
    return won.select(
        "id",
        F.col("category"),
        F.lit(True).alias("is_categorized"),
        F.lit("rule").alias("category_source"),
        F.col("is_transfer"),
        F.col("transfer_account_id"),
        F.col("sets_category").alias("_set_category"),
        F.col("is_transfer").alias("_set_transfer"),
    )


def upsert_rule_labels(overrides: DataFrame, won: DataFrame) -> DataFrame:
    """The override table with the winners' labels upserted."""
    from ledgerflow.operators.edits import upsert_overrides

    changes = rule_label_changes(won)
    return upsert_overrides(
        overrides,
        changes,
        {
            "category": "_set_category",
            "is_categorized": "_set_category",
            "category_source": "_set_category",
            "is_transfer": "_set_transfer",
            "transfer_account_id": "_set_transfer",
        },
    )


def recategorize_all(ledger: DataFrame, overrides: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Re-run every rule over the whole ledger: rule labels beat manual ones.

    Override labels are cleared (transfer fields stay), rules run on the rows that
    are then uncategorized, and manual labels return where no rule set a category.
    Returns the new override table and the winners.
    """
    from ledgerflow.operators.edits import upsert_overrides
    from ledgerflow.operators.overlay import effective_ledger

    cleared = overrides.select(
        "id",
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("boolean").alias("is_categorized"),
        F.lit(None).cast("string").alias("category_source"),
        "is_transfer",
        "transfer_account_id",
    )
    won = categorize_uncategorized(effective_ledger(ledger, cleared), rules)
    won = materialize(won, new_run_dir(ledger.sparkSession, "rule-winners"))  # read three times from here on
    relabeled = upsert_rule_labels(cleared, won)
    manual = overrides.where((F.col("category_source") == "manual") & F.col("category").isNotNull())
    rule_set = won.where("sets_category").select("id")
    restore = manual.join(rule_set, "id", "left_anti").select(
        "id", "category", F.lit(True).alias("is_categorized"), F.lit("manual").alias("category_source")
    )
    final = upsert_overrides(relabeled, restore, ["category", "is_categorized", "category_source"])
    return final, won


# ---------------------------------------------------------------- rule reports

def rule_match_counts(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows each valid rule matches, ignoring priority, activity and current labels."""
    valid = valid_rules(rules)
    return valid.select(F.col("id").alias("rule_id")).join(match_counts(ledger, valid), "rule_id", "left").select(
        "rule_id", F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint").alias("match_count")
    )


def dry_run_rules(effective: DataFrame, rules: DataFrame, limit: int | None = 100) -> DataFrame:
    """What each valid rule, active or not, matches among the newest ``limit`` rows."""
    sample = effective
    if limit is not None:
        sample = effective.orderBy(F.col("date").desc(), F.col("id").desc()).limit(limit)
    return match_pairs(sample, valid_rules(rules)).select("rule_id", "id")


def list_rules(rules: DataFrame) -> DataFrame:
    """Active rules (null counts as active) in the order they are tried."""
    prio = F.coalesce(F.col("priority"), F.lit(0))
    active = rules.where(F.coalesce(F.col("is_active"), F.lit(True)))
    return active.select(
        F.col("id").alias("rule_id"),
        F.row_number().over(Window.orderBy(prio.desc(), F.col("id").asc())).cast("bigint").alias("position"),
        "name",
        "priority",
    )


def first_action_target(actions: Column) -> Column:
    return F.try_element_at(actions, F.lit(1))["value"]


def rule_for_category(categories: DataFrame, rules: DataFrame) -> DataFrame:
    """Per distinct category name, the smallest id of a valid rule whose first action targets it."""
    targets = valid_rules(rules).select(first_action_target(F.col("actions")).alias("category"), "id")
    best = targets.groupBy("category").agg(F.min("id").alias("rule_id"))
    names = categories.select(F.col("name").alias("category")).distinct()
    return names.join(best, "category", "left").select("category", "rule_id")


def conditions_text(conditions: Column) -> Column:
    """``field op 'value'`` per condition, joined by `` OR ``."""
    return F.array_join(
        F.transform(conditions, lambda c: F.concat(c["field"], F.lit(" "), c["operator"], F.lit(" '"), c["value"], F.lit("'"))),
        " OR ",
    )


def rule_coverage(categories: DataFrame, rules: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per category: its rule, the rule's conditions as text and how many rows they match.

    A category's rule is the last, by priority descending then id, of the valid
    rules whose first action targets it. Matches count with match type ``any``,
    whatever the rule says.
    """
    from ledgerflow.operators.categories import with_category_path

    valid = valid_rules(rules).withColumn("_target", first_action_target(F.col("actions")))
    chosen = valid.groupBy("_target").agg(
        F.max_by(F.struct("id", "conditions", "is_active", "priority"),
                 F.struct((-F.col("priority")).alias("p"), F.col("id").alias("i"))).alias("r")
    ).select(F.col("_target").alias("name"), "r.*")
    as_any = chosen.select("id", "name", "priority", F.lit(True).alias("is_active"), F.lit("any").alias("match_type"),
                           "conditions", F.array().cast(ACTIONS).alias("actions"))
    counts = match_counts(ledger, as_any)
    paths = with_category_path(categories.select(F.col("name").alias("category")).distinct(), categories)
    cats = categories.select(F.col("id").alias("category_id"), "name")
    out = (
        cats.join(chosen, "name", "left")
        .join(counts, chosen["id"] == counts["rule_id"], "left")
        .join(paths.select(F.col("category").alias("name"), F.col("category_path").alias("path")), "name", "left")
    )
    has_rule = chosen["id"].isNotNull()
    out = out.select(
        "category_id",
        "path",
        F.coalesce(chosen["id"], F.lit(0)).cast("bigint").alias("rule_id"),
        F.when(has_rule, F.size("conditions")).otherwise(F.lit(0)).cast("int").alias("condition_count"),
        F.when(has_rule, conditions_text(F.col("conditions"))).otherwise(F.lit("")).alias("conditions_text"),
        F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint").alias("match_count"),
        F.when(has_rule, chosen["is_active"]).otherwise(F.lit(True)).alias("is_active"),
        F.when(has_rule, chosen["priority"]).otherwise(F.lit(0)).cast("int").alias("priority"),
    )
    order = [(F.col("condition_count") > 0).desc(), F.col("match_count").desc(), F.col("path").asc(),
             F.col("category_id").asc()]
    return out.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def consolidate_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Merge rules that target the same category into one rule per category.

    A rule's target is its first action's value; rules without one are dropped.
    The merged rule keeps the first rule's id and creation time, the top priority,
    any active flag and the distinct conditions in first-seen order. When no
    target has two rules the table is returned unchanged. Also returns the number
    of merges.
    """
    valid = valid_rules(rules).withColumn("_target", first_action_target(F.col("actions")))
    targeted = valid.where(F.col("_target").isNotNull() & (F.col("_target") != ""))
    groups = targeted.groupBy("_target").agg(
        F.min("id").alias("id"),
        F.count(F.lit(1)).alias("_n"),
        F.max("priority").alias("priority"),
        F.bool_or("is_active").alias("is_active"),
        F.sort_array(F.collect_list(F.struct("id", "conditions"))).alias("_lists"),
    )
    merges = groups.agg(F.sum(F.col("_n") - 1).alias("m")).first()["m"] or 0
    if merges == 0:
        return valid.select(*RULE_COLUMNS, "created_at").withColumn("merges", F.lit(0).cast("bigint")), 0
    created = valid.select("id", "created_at")
    merged = groups.join(created, "id", "left").select(
        "id",
        F.col("_target").alias("name"),
        "priority",
        "is_active",
        F.lit("any").alias("match_type"),
        F.array_distinct(F.flatten(F.transform("_lists", lambda s: s["conditions"]))).alias("conditions"),
        F.array(F.struct(F.lit("set_category").alias("action_type"), F.col("_target").alias("value"))).alias("actions"),
        "created_at",
        F.lit(merges).cast("bigint").alias("merges"),
    )
    return merged, int(merges)


# ---------------------------------------------------------------- rule packs

PACK_COLUMNS = ["name", "priority", "is_active", "match_type", "conditions", "actions"]


def export_rules(rules: DataFrame) -> DataFrame:
    """Valid rules as a portable pack, numbered by id, without ids or creation times."""
    valid = valid_rules(rules)
    return with_positions(valid, [F.col("id")]).select(F.col("position").cast("bigint"), *PACK_COLUMNS)


def rule_pack_document(pack: DataFrame) -> DataFrame:
    """The pack as one JSON array, in position order, in a single text row."""
    entries = F.sort_array(F.collect_list(F.struct("position", F.struct(*PACK_COLUMNS).alias("rule"))))
    return pack.agg(F.to_json(F.transform(entries, lambda e: e["rule"])).alias("value"))
