"""Jobs that look for patterns across the whole ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import patterns as P
from ledgerflow.sources.tables import Tables


def recurring_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions, rent, salary: the same payee and amount for three months or more without a gap."""
    return P.recurring_transactions(Tables(spark, root).ledger)


RECURRING_TRANSACTIONS_SQL = r"""WITH r AS (
  SELECT lower(trim(regexp_replace(payee, '\s+', ' ', 'g'))) AS payee_key, amount, date_trunc('month', date)::DATE AS month
  FROM ledger WHERE amount <> 0),
m AS (SELECT payee_key, amount, month, count(*) AS n FROM r WHERE payee_key <> '' GROUP BY ALL),
g AS (SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY payee_key, amount ORDER BY month) AS run FROM m)
SELECT payee_key, amount, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS month_count, sum(n)::BIGINT AS transaction_count
FROM g GROUP BY payee_key, amount, run HAVING count(*) >= 3"""
