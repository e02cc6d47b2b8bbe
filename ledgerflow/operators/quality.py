"""Data-quality checks, clean-up and display exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import read_number
from ledgerflow.functions.display import currency_text, shorten
from ledgerflow.functions.text import squeeze_spaces, title_case
from ledgerflow.operators.overlay import with_account

# An IBAN after removing spaces and upper-casing: country, check digits, account part.
IBAN_PATTERN = r"^[A-Z]{2}[0-9]{2}[A-Z0-9]+$"


def iban_failures(accounts: DataFrame) -> DataFrame:
    """Accounts whose non-null IBAN is malformed (15-34 characters and the pattern; no checksum)."""
    compact = F.upper(F.regexp_replace(F.col("iban"), " ", ""))
    ok = (F.length(compact) >= 15) & (F.length(compact) <= 34) & compact.rlike(IBAN_PATTERN)
    return accounts.where(F.col("iban").isNotNull() & ~ok).select(
        F.lit("bank_accounts").alias("source"), F.col("id").alias("record_id"), F.lit("iban").alias("check"),
        F.lit(0).alias("position"), F.col("iban").alias("value"),
    )


def amount_value_failures(valid_rules: DataFrame) -> DataFrame:
    """Amount comparisons in rule conditions whose value is not a decimal number."""
    flat = valid_rules.select("id", F.posexplode("conditions").alias("position", "c"))
    bad = (F.col("c.field") == "amount") & F.col("c.operator").isin("<", ">") & read_number(F.col("c.value")).isNull()
    return flat.where(bad).select(
        F.lit("category_rules").alias("source"), F.col("id").alias("record_id"), F.lit("amount").alias("check"),
        F.col("position").cast("int"), F.col("c.value").alias("value"),
    )


def validate_records(accounts: DataFrame, valid_rules: DataFrame) -> DataFrame:
    """One row per failed check: malformed IBANs and non-numeric amount values in rules."""
    return iban_failures(accounts).unionByName(amount_value_failures(valid_rules))


def failure_counts(failures: DataFrame) -> DataFrame:
    return failures.groupBy("check").agg(F.count(F.lit(1)).alias("failures"))


def clean_names(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Payees with white space tidied, and category names tidied and title-cased."""
    payees = ledger.select(F.lit("payee").alias("kind"), "id", squeeze_spaces(F.col("payee")).alias("value"))
    names = categories.select(F.lit("category").alias("kind"), "id", title_case(squeeze_spaces(F.col("name"))).alias("value"))
    return payees.unionByName(names)


def format_report(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """The ledger as display text: currency amounts, ISO dates and shortened payees."""
    rows = with_account(ledger.select("id", "account_id", "date", "payee", "amount"),
                        accounts.select("id", F.col("currency").alias("name")), "_currency")
    currency = F.coalesce(F.col("_currency"), F.lit("EUR"))
    return rows.select(
        "id",
        F.date_format("date", "yyyy-MM-dd").alias("date_text"),
        shorten(F.col("payee"), 50).alias("payee_text"),
        currency_text(F.col("amount"), currency).alias("amount_text"),
    )
