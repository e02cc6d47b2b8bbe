"""Data-quality jobs: record validation, name clean-up and the display export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import quality as Q
from ledgerflow.operators.rules import valid_rules
from ledgerflow.sources.sinks import new_run_dir, write_csv
from ledgerflow.sources.tables import Tables


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Records failing format checks; the failure count per check is written beside."""
    t = Tables(spark, root)
    failures = Q.validate_records(t.bank_accounts, valid_rules(t.category_rules)).cache()
    Q.failure_counts(failures).write.parquet(f"{new_run_dir(spark, 'validate_records')}/counts")
    return failures


VALIDATE_RECORDS_SQL = """WITH nr AS (
  SELECT id, coalesce(conditions, CASE WHEN json_valid(conditions_json) AND starts_with(trim(conditions_json), '[')
              THEN from_json(conditions_json, '[{"field":"VARCHAR","operator":"VARCHAR","value":"VARCHAR"}]') END) AS conditions,
         coalesce(actions, CASE WHEN json_valid(actions_json) AND starts_with(trim(actions_json), '[')
              THEN from_json(actions_json, '[{"action_type":"VARCHAR","value":"VARCHAR"}]') END) AS actions
  FROM category_rules),
c AS (SELECT id, unnest(conditions) AS c, generate_subscripts(conditions, 1) - 1 AS position
      FROM nr WHERE conditions IS NOT NULL AND actions IS NOT NULL)
SELECT 'bank_accounts' AS source, id AS record_id, 'iban' AS "check", 0 AS position, iban AS value
FROM bank_accounts
WHERE iban IS NOT NULL AND NOT (length(upper(replace(iban, ' ', ''))) BETWEEN 15 AND 34
      AND regexp_full_match(upper(replace(iban, ' ', '')), '[A-Z]{2}[0-9]{2}[A-Z0-9]+'))
UNION ALL
SELECT 'category_rules', id, 'amount', CAST(position AS INTEGER), c.value FROM c
WHERE c.field = 'amount' AND c.operator IN ('<', '>')
  AND (c.value IS NULL OR NOT regexp_full_match(c.value, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*'))"""


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Payee and category names with tidied white space; category names title-cased."""
    t = Tables(spark, root)
    return Q.clean_names(t.ledger, t.category_tree)


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """The ledger as display text; also written as CSV to the run folder."""
    t = Tables(spark, root)
    report = Q.format_report(t.ledger, t.bank_accounts)
    write_csv(report, f"{new_run_dir(spark, 'format_report')}/report")
    return report


FORMAT_REPORT_SQL = """SELECT l.id, strftime(l.date, '%Y-%m-%d') AS date_text,
       CASE WHEN length(l.payee) > 50 THEN substr(l.payee, 1, 47) || '...' ELSE l.payee END AS payee_text,
       CASE coalesce(a.currency, 'EUR') WHEN 'EUR' THEN '€' WHEN 'USD' THEN '$' ELSE coalesce(a.currency, 'EUR') || ' ' END
         || format('{:,.2f}', l.amount) AS amount_text
FROM ledger l LEFT JOIN bank_accounts a ON a.id = l.account_id"""
