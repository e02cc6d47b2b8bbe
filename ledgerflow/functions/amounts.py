"""Money as text and numbers read from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import MONEY

# A decimal number: optional sign, digits with an optional point, optional exponent,
# surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def amount_text(amount: Column) -> Column:
    """The amount as the shortest decimal text with at least one fractional digit.

    ``-45.50`` gives ``-45.5``, ``3000`` gives ``3000.0`` and ``0`` gives ``0.0``: the
    text a float prints, which fingerprints and rule conditions compare against.
    """
    text = amount.cast(MONEY).cast("string")
    return F.regexp_replace(text, r"(\.\d)0$", "$1")


def read_number(text: Column) -> Column:
    """Text read as a decimal number (as a double), or null if it is not one."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def money_sum(col: Column) -> Column:
    """Sum of money, 0 when no row qualifies, typed as money."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def income(amount: Column) -> Column:
    return money_sum(F.when(amount > 0, amount))


def expense(amount: Column) -> Column:
    """Absolute value of the sum of negative amounts."""
    return F.abs(money_sum(F.when(amount < 0, amount))).cast(MONEY)
