"""The plain definition of a rule match: every rule tested on every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.rules import condition_holds, with_match_texts


def rule_holds(conditions: Column, match_type: Column) -> Column:
    """A rule's verdict: ``any`` needs one true condition, other types all; empty never."""
    nonempty = F.coalesce(F.size(conditions) > 0, F.lit(False))
    verdict = F.when(match_type == "any", F.exists(conditions, condition_holds)).otherwise(
        F.forall(conditions, condition_holds)
    )
    return nonempty & F.coalesce(verdict, F.lit(False))


def match_pairs_by_expression(rows: DataFrame, rules: DataFrame) -> DataFrame:
    r = F.broadcast(rules.select(F.col("id").alias("rule_id"), "conditions", "match_type"))
    texts = with_match_texts(rows.select("id", "payee", "notes", "amount"))
    return texts.join(r, rule_holds(F.col("conditions"), F.col("match_type"))).select("id", "rule_id")
