"""Loading what a finance app saved as JSON documents: import records, label edits and rules.

Documents are ``(doc_id, kind, saved_at, body)``. A body is read as a whole or not at all; one
that isn't valid JSON is quarantined, one of another JSON kind than expected has no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.strict_json import is_other_json, json_array, json_object
from ledgerflow.operators.common import with_positions
from ledgerflow.schemas import ACTIONS, CONDITIONS, IMPORT_LOG, OVERRIDES

RULE_FIELDS = ["priority", "is_active", "match_type", "conditions", "actions"]


def _field(record: str, name: str, kind: T.DataType) -> Column:
    """A typed field of a JSON object; null if missing, null or of another type."""
    if isinstance(kind, T.TimestampNTZType):  # JSON has no timestamps, only their text
        return F.try_variant_get(record, f"$.{name}", "string").try_cast(kind)
    return F.try_variant_get(record, f"$.{name}", kind.simpleString())


def _is_object(value: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _elements(documents: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """The objects in the arrays of all documents of one kind with their ``position``, and the unreadable documents."""
    own = documents.where(F.col("kind") == kind)
    parsed = own.withColumn("_list", json_array(F.col("body"), T.VariantType()))
    bad = own.where(json_array(F.col("body"), T.VariantType()).isNull() & ~is_other_json(F.col("body"), "["))
    rows = parsed.select("doc_id", "saved_at", F.posexplode("_list").alias("position", "record")).where(_is_object("record"))
    return rows, bad.select("doc_id", "kind", F.lit("invalid_json").alias("reason"))


def load_records(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Saved import records as typed rows with their document and position, and the quarantined documents."""
    rows, bad = _elements(documents, "import_history")
    fields = [_field("record", f.name, f.dataType).alias(f.name) for f in IMPORT_LOG.fields]
    return rows.select("doc_id", "position", *fields), bad


def load_overrides(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Saved label edits as override rows, one for each document and transaction id, and what is quarantined.

    A document maps ids to partial override rows. Of repeated ids the last one counts. Keys
    that aren't whole numbers, and keys whose value is no object, are quarantined one by one.
    """
    own = documents.where(F.col("kind") == "transaction_overrides")
    fields = json_object(F.col("body"), T.VariantType())
    bad = own.where(fields.isNull() & ~is_other_json(F.col("body"), "{"))
    rows = own.select("doc_id", "kind", F.posexplode(F.map_entries(fields)).alias("position", "entry"))
    rows = rows.select("doc_id", "kind", "position", F.col("entry.key").alias("key"), F.col("entry.value").alias("record"))
    rows = rows.withColumn("id", F.when(F.col("key").rlike(r"^-?[0-9]+$"), F.col("key").try_cast("bigint")))
    good = F.col("id").isNotNull() & _is_object("record")
    values = F.struct(*[_field("record", f.name, f.dataType).alias(f.name) for f in OVERRIDES.fields[1:]])
    last = rows.where(good).groupBy("doc_id", "id").agg(F.max_by(values, "position").alias("_v"))
    reason = F.when(F.col("id").isNull(), "key_is_no_number").otherwise("value_is_no_object")
    quarantine = bad.select("doc_id", "kind", F.lit(None).cast("string").alias("key"), F.lit("invalid_json").alias("reason"))
    return last.select("doc_id", "id", "_v.*"), quarantine.union(rows.where(~good).select("doc_id", "kind", "key", reason))


@dataclass
class MergedRules:
    """The rules after all documents, what each document did, and the unreadable documents."""

    rules: DataFrame
    counts: DataFrame
    rejected: DataFrame


def merge_rule_documents(rules: DataFrame, documents: DataFrame, base_id: int) -> MergedRules:
    """Merge saved rule documents into ``rules``, one after another by ``saved_at``, then ``doc_id``.

    An element replaces the rule that had exactly its name before its document (of several, that
    with the largest id); of several such elements in a document the last wins. All others are
    added with ids above ``base_id``. So a name that is new is added by the first document that
    has it, as often as it occurs there, and later documents only replace the last of these rules.
    What a rule ends as then depends on its name's first document and last element alone,
    and all documents are merged at once. Elements without a name are skipped.
    """
    elements, bad = _elements(documents, "rules")
    defaults = {"priority": F.lit(0), "is_active": F.lit(True), "match_type": F.lit("any"),
                "conditions": F.array().cast(CONDITIONS), "actions": F.array().cast(ACTIONS)}
    kinds = {"priority": T.IntegerType(), "is_active": T.BooleanType(), "match_type": T.StringType(),
             "conditions": CONDITIONS, "actions": ACTIONS}
    named = elements.select("doc_id", "saved_at", "position", _field("record", "name", T.StringType()).alias("name"),
                            *[F.coalesce(_field("record", f, kinds[f]), defaults[f]).alias(f) for f in RULE_FIELDS])
    named = named.where("name is not null").withColumn("_doc", F.struct("saved_at", "doc_id"))
    last = F.struct(*RULE_FIELDS, F.col("doc_id").alias("source_doc"))
    names = named.groupBy("name").agg(F.min("_doc").alias("_first"), F.max_by(last, F.struct("_doc", "position")).alias("_last"))
    known = rules.groupBy("name").agg(F.max("id").alias("_target"))
    names = names.join(known, "name", "left")

    none = F.lit(None).cast("bigint")
    replaced = names.where("_target is not null").select(F.col("_target").alias("id"), "_last")
    kept = rules.join(replaced, "id", "left").select(
        "id", "name", *[F.when(F.col("_last").isNull(), F.col(f)).otherwise(F.col(f"_last.{f}")).alias(f) for f in RULE_FIELDS],
        F.coalesce(F.col("_last.source_doc"), none).alias("source_doc"))

    placed = named.join(names, "name")
    new = placed.where(F.col("_target").isNull() & (F.col("_doc") == F.col("_first")))
    final = new.groupBy("name").agg(F.max("position").alias("_final"))
    new = with_positions(new.join(final, "name"), [F.col("saved_at"), F.col("doc_id"), F.col("position")], "_n")
    is_final = F.col("position") == F.col("_final")
    added = new.select(
        (F.lit(base_id) + F.col("_n")).cast("bigint").alias("id"), "name",
        *[F.when(is_final, F.col(f"_last.{f}")).otherwise(F.col(f)).alias(f) for f in RULE_FIELDS],
        F.when(is_final, F.col("_last.source_doc")).otherwise(F.col("doc_id")).alias("source_doc"))

    adds = F.col("_target").isNull() & (F.col("_doc") == F.col("_first"))
    counts = placed.groupBy("doc_id").agg(F.count_if(adds).alias("added"), F.count_distinct(F.when(~adds, F.col("name"))).alias("updated"))
    return MergedRules(kept.unionByName(added), counts, bad)
