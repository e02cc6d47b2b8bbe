"""Jobs that follow the ledger through its months: balances, yearly tables and budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import periods as P
from ledgerflow.operators.overlay import effective_ledger as overlay
from ledgerflow.plans.sql import EFFECTIVE_LEDGER_CTE
from ledgerflow.sources.sinks import materialize, new_run_dir, write_csv
from ledgerflow.sources.tables import Tables

_PARENTS_CTE = "p AS (SELECT name, arg_min_null(parent_category, id) AS parent FROM category_tree GROUP BY name)"


def balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Every account's balance at the end of each month, and its lowest within the month."""
    t = Tables(spark, root)
    return P.balance_history(t.ledger, t.bank_accounts)


BALANCE_HISTORY_SQL = """WITH d AS (SELECT account_id, date, sum(amount) AS amount FROM ledger GROUP BY ALL),
m AS (SELECT DISTINCT date_trunc('month', date)::DATE AS month FROM ledger),
g AS (SELECT month, unnest(generate_series(month, month + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM m),
r AS (SELECT b.id AS account_id, g.month, g.day, coalesce(d.amount, 0) AS amount
      FROM bank_accounts b CROSS JOIN g LEFT JOIN d ON d.account_id = b.id AND d.date = g.day),
s AS (SELECT *, sum(amount) OVER (PARTITION BY account_id ORDER BY day) AS balance FROM r)
SELECT account_id, month, sum(amount)::DECIMAL(18,2) AS change, arg_max(balance, day)::DECIMAL(18,2) AS balance,
       min(balance)::DECIMAL(18,2) AS lowest_balance FROM s GROUP BY ALL"""


def yearly_report(spark: SparkSession, root: str) -> DataFrame:
    """Every year as a table of categories by month; also written as one CSV file for each year."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "yearly_report")
    report = materialize(P.yearly_report(overlay(t.ledger, t.ledger_overrides), t.category_tree), f"{out}/rows")
    write_csv(report.repartition("year").sortWithinPartitions("year", "parent", "category"), f"{out}/csv", "year")
    return report


YEARLY_REPORT_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE}, {_PARENTS_CTE},
r AS (SELECT year(date)::INT AS year, month(date) AS month, amount, coalesce(nullif(category, ''), 'Uncategorized') AS category FROM eff),
q AS (SELECT r.*, coalesce(nullif(p.parent, ''), r.category) AS parent FROM r LEFT JOIN p ON p.name = r.category)
SELECT year, coalesce(parent, '') AS parent, coalesce(category, '') AS category,
       {", ".join(f"coalesce(sum(amount) FILTER (month = {m}), 0)::DECIMAL(18,2) AS m{m:02d}" for m in range(1, 13))},
       sum(amount)::DECIMAL(18,2) AS total, count(*) AS transaction_count
FROM q GROUP BY GROUPING SETS ((year, parent, category), (year, parent), (year))"""


def budget_report(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Spending of ``year`` against monthly limits, which are the averages of the year before."""
    t = Tables(spark, root)
    spending = P.daily_spending(overlay(t.ledger, t.ledger_overrides), t.category_tree)
    spending = materialize(spending, f"{new_run_dir(spark, 'budget_report')}/spending")
    return P.budget_report(spending, P.average_limits(spending, year - 1), year)


BUDGET_REPORT_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE}, {_PARENTS_CTE},
x AS (SELECT e.category, date, -amount AS spent FROM eff e WHERE amount < 0 AND category <> ''
      UNION ALL SELECT p.parent, date, -amount FROM eff e JOIN p ON p.name = e.category
      WHERE amount < 0 AND category <> '' AND p.parent <> '' AND p.parent <> e.category),
b AS (SELECT category, CAST(floor((sum(spent) * 100 * 2 + 12) / 24) / 100 AS DECIMAL(18,2)) AS monthly_limit FROM x WHERE year(date) = 2024 GROUP BY category),
g AS (SELECT category, monthly_limit, make_date(2025, unnest(range(1, 13)), 1) AS month FROM b),
s AS (SELECT category, date_trunc('month', date)::DATE AS month, date, spent,
             sum(spent) OVER (PARTITION BY category, date_trunc('month', date) ORDER BY date) AS so_far FROM x WHERE year(date) = 2025)
SELECT g.category, g.month, g.monthly_limit, coalesce(sum(s.spent), 0)::DECIMAL(18,2) AS spent,
       (g.monthly_limit - coalesce(sum(s.spent), 0))::DECIMAL(18,2) AS remaining, min(s.date) FILTER (s.so_far > g.monthly_limit) AS exceeded_on
FROM g LEFT JOIN s ON s.category = g.category AND s.month = g.month GROUP BY g.category, g.month, g.monthly_limit"""
