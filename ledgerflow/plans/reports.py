"""Report jobs over the effective ledger: balances, flows, trends, graph and dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import reports as R
from ledgerflow.operators.common import in_period
from ledgerflow.operators.overlay import EFFECTIVE_COLUMNS, effective_ledger as overlay, with_account
from ledgerflow.operators.rules import categorize_uncategorized as rule_winners, upsert_rule_labels
from ledgerflow.plans.sql import EFFECTIVE_LEDGER_CTE
from ledgerflow.sources.sinks import materialize, new_run_dir
from ledgerflow.sources.tables import Tables
from ledgerflow.functions.amounts import expense as expense_of, income as income_of
from ledgerflow.schemas import MONEY, OVERRIDES

# The reporting year of the standard report pack.
YEAR_START = "2024-01-01"
YEAR_END = "2024-12-31"
# The day the dashboard is resolved for.
TODAY = date(2026, 6, 15)


def _effective(t: Tables) -> DataFrame:
    return overlay(t.ledger, t.ledger_overrides)


def effective_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The stored transactions with their label overrides applied."""
    return _effective(Tables(spark, root)).select(*EFFECTIVE_COLUMNS)


EFFECTIVE_LEDGER_SQL = f"WITH {EFFECTIVE_LEDGER_CTE} SELECT * FROM eff"


def _graph_slice(t: Tables, start: str | None, end: str | None, effective: DataFrame | None = None) -> DataFrame:
    eff = effective if effective is not None else _effective(t)
    rows = eff.where(in_period(F.col("date"), start, end))
    return with_account(rows.select("account_id", "category", "amount"), t.bank_accounts, unknown="Unknown")


_GRAPH_SLICE_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE},
s AS (SELECT coalesce(a.name, 'Unknown') AS account_name, e.category, e.amount
      FROM eff e LEFT JOIN bank_accounts a ON a.id = e.account_id
      WHERE e.date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND e.category IS NOT NULL)"""


def money_flow_links(spark: SparkSession, root: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Money-flow links of a period: income categories into accounts, accounts into expenses."""
    return R.money_flow_links(_graph_slice(Tables(spark, root), start, end))


MONEY_FLOW_LINKS_SQL = _GRAPH_SLICE_SQL + """
SELECT CASE WHEN amount > 0 THEN 'inc_' || category ELSE 'acc_' || account_name END AS source,
       CASE WHEN amount > 0 THEN 'acc_' || account_name ELSE 'exp_' || category END AS target,
       CAST(abs(sum(amount)) AS DECIMAL(18,2)) AS value
FROM s WHERE amount <> 0
GROUP BY account_name, category, amount > 0"""


def money_flow_nodes(spark: SparkSession, root: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Numbered nodes of the money-flow graph of a period."""
    return R.money_flow_nodes(_graph_slice(Tables(spark, root), start, end))


MONEY_FLOW_NODES_SQL = _GRAPH_SLICE_SQL + """,
n AS (SELECT DISTINCT 0 AS tier, category AS label FROM s WHERE amount > 0
      UNION SELECT DISTINCT 1, account_name FROM s
      UNION SELECT DISTINCT 2, category FROM s WHERE amount < 0)
SELECT CASE tier WHEN 0 THEN 'inc_' WHEN 1 THEN 'acc_' ELSE 'exp_' END || label AS key,
       CAST(row_number() OVER (ORDER BY tier, label) - 1 AS BIGINT) AS node_index,
       CAST(tier AS INTEGER) AS tier, label
FROM n"""


def money_flow_graph(spark: SparkSession, root: str) -> DataFrame:
    """Where money came from and went, after categorizing uncategorized rows by rule.

    Rule labels are upserted into a new override table, written to the job's run
    folder, and the graph over all dates is built from that table.
    """
    t = Tables(spark, root)
    won = rule_winners(_effective(t), t.category_rules)
    labeled = materialize(upsert_rule_labels(t.ledger_overrides, won), f"{new_run_dir(spark, 'money_flow_graph')}/overrides", OVERRIDES)
    rows = _graph_slice(t, None, None, overlay(t.ledger, labeled)).cache()
    links = R.money_flow_links(rows)
    nodes = R.money_flow_nodes(rows)
    return R.index_links(links, nodes)


def spending_trend_daily(spark: SparkSession, root: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Daily income and expense of a period."""
    return _trend(spark, root, "day", start, end)


def spending_trend_weekly(spark: SparkSession, root: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Weekly (Monday-based) income and expense of a period."""
    return _trend(spark, root, "week", start, end)


def spending_trend_monthly(spark: SparkSession, root: str, start: str = "2019-01-01", end: str = "2026-12-31") -> DataFrame:
    """Monthly income and expense of a period."""
    return _trend(spark, root, "month", start, end)


def _trend(spark: SparkSession, root: str, unit: str, start: str, end: str) -> DataFrame:
    ledger = Tables(spark, root).ledger
    return R.spending_trend(ledger.where(in_period(F.col("date"), start, end)), unit)


def _trend_sql(bucket: str, start: str, end: str) -> str:
    return f"""SELECT {bucket} AS bucket,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(18,2)) AS income,
       CAST(abs(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)) AS DECIMAL(18,2)) AS expense
FROM ledger WHERE date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1"""


SPENDING_TREND_DAILY_SQL = _trend_sql("date", YEAR_START, YEAR_END)
SPENDING_TREND_WEEKLY_SQL = _trend_sql("CAST(date_trunc('week', date) AS DATE)", YEAR_START, YEAR_END)
SPENDING_TREND_MONTHLY_SQL = _trend_sql("CAST(date_trunc('month', date) AS DATE)", "2019-01-01", "2026-12-31")


def facets(spark: SparkSession, root: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Filter choices: month names and years with data, and the period's categories."""
    t = Tables(spark, root)
    period = _effective(t).where(in_period(F.col("date"), start, end))
    return R.facets(t.ledger, period)


FACETS_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE},
m AS (SELECT DISTINCT month(date) AS m FROM ledger),
y AS (SELECT DISTINCT year(date) AS y FROM ledger),
c AS (SELECT DISTINCT category FROM eff
      WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND category IS NOT NULL)
SELECT 'month' AS kind, strftime(make_date(2000, m, 1), '%B') AS value,
       CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS position FROM m
UNION ALL
SELECT 'year', CAST(y AS VARCHAR), CAST(row_number() OVER (ORDER BY y DESC) AS INTEGER) FROM y
UNION ALL
SELECT 'category', category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) FROM c"""


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every account's all-time balance and number of transactions."""
    t = Tables(spark, root)
    return R.account_balances(t.ledger, t.bank_accounts)


ACCOUNT_BALANCES_SQL = """SELECT a.id AS account_id, a.name, a.is_active,
       CAST(coalesce(s.balance, 0) AS DECIMAL(18,2)) AS balance,
       CAST(coalesce(s.n, 0) AS BIGINT) AS transaction_count
FROM bank_accounts a
LEFT JOIN (SELECT account_id, sum(amount) AS balance, count(*) AS n FROM ledger GROUP BY account_id) s
  ON s.account_id = a.id"""


def category_spending(spark: SparkSession, root: str) -> DataFrame:
    """Every category's absolute money moved and number of transactions, without roll-up."""
    t = Tables(spark, root)
    return R.category_spending(_effective(t), t.category_tree)


CATEGORY_SPENDING_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE},
s AS (SELECT category, sum(abs(amount)) AS total, count(*) AS n FROM eff
      WHERE category IS NOT NULL GROUP BY category)
SELECT c.id AS category_id, c.name, c.parent_category,
       CAST(coalesce(s.total, 0) AS DECIMAL(18,2)) AS total_spending,
       CAST(coalesce(s.n, 0) AS BIGINT) AS transaction_count
FROM category_tree c LEFT JOIN s ON s.category = c.name"""


def import_history(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded import with its account and the transactions still linked to it."""
    t = Tables(spark, root)
    remaining = t.ledger.where(F.col("import_session_id").isNotNull()).groupBy(
        F.col("import_session_id").alias("id")
    ).agg(F.count(F.lit(1)).alias("_n"))
    log = with_account(t.import_log, t.bank_accounts, "account_name", "account_bank")
    return log.join(remaining, "id", "left").select(
        "id", "filename", "account_id", "account_name", "account_bank", "bank_format", "import_date",
        "total_count", "imported_count", "duplicate_count", "categorized_count", "file_hash",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("remaining_count"),
    )


IMPORT_HISTORY_SQL = """SELECT i.id, i.filename, i.account_id, a.name AS account_name, a.bank AS account_bank,
       i.bank_format, i.import_date, i.total_count, i.imported_count, i.duplicate_count,
       i.categorized_count, i.file_hash, CAST(coalesce(r.n, 0) AS BIGINT) AS remaining_count
FROM import_log i
LEFT JOIN bank_accounts a ON a.id = i.account_id
LEFT JOIN (SELECT import_session_id, count(*) AS n FROM ledger GROUP BY import_session_id) r
  ON r.import_session_id = i.id"""


def available_months(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar month holding transactions, with its number of transactions."""
    return R.available_months(Tables(spark, root).ledger)


AVAILABLE_MONTHS_SQL = """SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS transaction_count FROM ledger GROUP BY 1, 2"""


def _year_slice(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    return _effective(Tables(spark, root)).where(in_period(F.col("date"), start, end))


def flow_by_category(spark: SparkSession, root: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Signed money flow and row count per category over a period."""
    return R.flow_by_category(_year_slice(spark, root, start, end))


_YEAR_SQL = f"WITH {EFFECTIVE_LEDGER_CTE}, y AS (SELECT * FROM eff WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')"

FLOW_BY_CATEGORY_SQL = _YEAR_SQL + """
SELECT category, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS count
FROM y WHERE category IS NOT NULL GROUP BY category"""


def flow_by_account(spark: SparkSession, root: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Signed money flow and row count per account over a period."""
    return R.flow_by_account(_year_slice(spark, root, start, end), Tables(spark, root).bank_accounts)


FLOW_BY_ACCOUNT_SQL = _YEAR_SQL + """
SELECT y.account_id, a.name AS account_name, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS count
FROM y LEFT JOIN bank_accounts a ON a.id = y.account_id GROUP BY y.account_id, a.name"""


def income_expense(spark: SparkSession, root: str, start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Total income, expense and net of a period."""
    return R.income_expense(_year_slice(spark, root, start, end))


INCOME_EXPENSE_SQL = _YEAR_SQL + """,
t AS (SELECT CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(18,2)) AS income,
             CAST(abs(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)) AS DECIMAL(18,2)) AS expense FROM y)
SELECT income, expense, CAST(income - expense AS DECIMAL(18,2)) AS net FROM t"""


def top_spending(spark: SparkSession, root: str, start: str = YEAR_START, end: str = YEAR_END, limit: int = 10) -> DataFrame:
    """The categories with the largest expenses in a period, top ten."""
    return R.top_spending(_year_slice(spark, root, start, end), limit)


TOP_SPENDING_SQL = _YEAR_SQL + """,
c AS (SELECT category, CAST(abs(sum(amount)) AS DECIMAL(18,2)) AS total_spent, count(*) AS transaction_count
      FROM y WHERE amount < 0 AND category IS NOT NULL GROUP BY category),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, category) AS INTEGER) AS rank, * FROM c)
SELECT * FROM r WHERE rank <= 10"""


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar month's income, expense, net, row count and per-category flows."""
    return R.monthly_summary(_effective(Tables(spark, root)))


MONTHLY_SUMMARY_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE},
c AS (SELECT strftime(date, '%Y-%m') AS period, category, sum(amount) AS total, count(*) AS n
      FROM eff GROUP BY 1, 2),
m AS (SELECT strftime(date, '%Y-%m') AS period,
             CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(18,2)) AS income,
             CAST(abs(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)) AS DECIMAL(18,2)) AS expense,
             count(*) AS transaction_count FROM eff GROUP BY 1)
SELECT m.period, m.income, m.expense, CAST(m.income - m.expense AS DECIMAL(18,2)) AS net, m.transaction_count,
       coalesce((SELECT list({{'category': c.category, 'total': CAST(c.total AS DECIMAL(18,2)), 'count': c.n}}
                              ORDER BY c.total DESC, c.category)
                 FROM c WHERE c.period = m.period AND c.category IS NOT NULL), []) AS categories
FROM m"""


def resolve_period(spark: SparkSession, root: str, today: date = TODAY) -> DataFrame:
    """The dashboard's default period and preset ranges for ``today``."""
    return R.resolve_period(Tables(spark, root).ledger, today)


RESOLVE_PERIOD_SQL = """WITH p AS (
  SELECT CASE WHEN count(*) FILTER (WHERE date_trunc('month', date) = DATE '2026-06-01') > 0 OR max(date) IS NULL
              THEN DATE '2026-06-01' ELSE CAST(date_trunc('month', max(date)) AS DATE) END AS s FROM ledger)
SELECT 'default' AS preset, s AS start_date, CAST(last_day(s) AS DATE) AS end_date FROM p
UNION ALL SELECT 'last_30', DATE '2026-05-16', DATE '2026-06-15'
UNION ALL SELECT 'last_90', DATE '2026-03-17', DATE '2026-06-15'
UNION ALL SELECT 'last_365', DATE '2025-06-15', DATE '2026-06-15'"""


def uncategorized_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of transactions that still need a category."""
    eff = _effective(Tables(spark, root))
    return eff.agg(F.count_if(F.col("is_categorized") == F.lit(False)).alias("uncategorized_count"))


UNCATEGORIZED_COUNT_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE}
SELECT count(*) FILTER (WHERE is_categorized = false) AS uncategorized_count FROM eff"""


def dashboard(spark: SparkSession, root: str, today: date = TODAY,
              excluded: tuple[str, ...] = ("Transfers", "Savings")) -> dict[str, DataFrame]:
    """The dashboard for the default period: key figures, money-flow graph and daily trend.

    The period is resolved first (one small aggregate), so the slice's date range
    reaches the ledger scan as a pushed filter. The slice is cached and feeds every
    figure.
    """
    t = Tables(spark, root)
    period = R.default_period(t.ledger, today).first()
    start, end = period["start_date"].isoformat(), period["end_date"].isoformat()
    eff = _effective(t)
    rows = R.excluding_categories(eff.where(in_period(F.col("date"), start, end)), list(excluded))
    rows = with_account(rows.select("account_id", "date", "category", "amount"), t.bank_accounts, unknown="Unknown").cache()
    unc = eff.agg(F.count_if(F.col("is_categorized") == F.lit(False))).first()[0]
    totals = rows.agg(
        income_of(F.col("amount")).alias("income"), expense_of(F.col("amount")).alias("expense"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    summary = totals.select(
        F.lit(period["start_date"]).alias("period_start"), F.lit(period["end_date"]).alias("period_end"),
        "income", "expense", (F.col("income") - F.col("expense")).cast(MONEY).alias("net"),
        "transaction_count", F.lit(unc).cast("bigint").alias("uncategorized_count"),
    )
    return {
        "summary": summary,
        "links": R.money_flow_links(rows),
        "nodes": R.money_flow_nodes(rows),
        "trend": R.spending_trend(rows, "day"),
    }


def dashboard_summary(spark: SparkSession, root: str, today: date = TODAY,
                      excluded: tuple[str, ...] = ("Transfers", "Savings")) -> DataFrame:
    """The dashboard's key figures; its graph and daily trend are written to the run folder."""
    parts = dashboard(spark, root, today, excluded)
    out = new_run_dir(spark, "dashboard")
    for name in ("links", "nodes", "trend"):
        parts[name].write.parquet(f"{out}/{name}")
    return parts["summary"]


DASHBOARD_SUMMARY_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE},
p AS (SELECT CASE WHEN count(*) FILTER (WHERE date_trunc('month', date) = DATE '2026-06-01') > 0 OR max(date) IS NULL
                  THEN DATE '2026-06-01' ELSE CAST(date_trunc('month', max(date)) AS DATE) END AS s FROM ledger),
s AS (SELECT e.* FROM eff e, p WHERE e.date BETWEEN p.s AND last_day(p.s)
      AND (e.category IS NULL OR e.category NOT IN ('Transfers', 'Savings'))),
t AS (SELECT CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(18,2)) AS income,
             CAST(abs(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)) AS DECIMAL(18,2)) AS expense,
             count(*) AS transaction_count FROM s)
SELECT p.s AS period_start, CAST(last_day(p.s) AS DATE) AS period_end, t.income, t.expense,
       CAST(t.income - t.expense AS DECIMAL(18,2)) AS net, t.transaction_count,
       (SELECT count(*) FILTER (WHERE is_categorized = false) FROM eff) AS uncategorized_count
FROM p, t"""
