"""Display text for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency_text(amount: Column, currency: Column) -> Column:
    """``€-1,234.50`` for EUR, ``$1,234.50`` for USD, else the code and a space."""
    number = F.format_number(amount, 2)
    return (
        F.when(currency == "EUR", F.concat(F.lit("€"), number))
        .when(currency == "USD", F.concat(F.lit("$"), number))
        .otherwise(F.concat(currency, F.lit(" "), number))
    )


def shorten(text: Column, max_length: int = 50) -> Column:
    """Text of at most ``max_length`` characters, cut ones ending in ``...``."""
    return F.when(
        F.length(text) > max_length, F.concat(F.substring(text, 1, max_length - 3), F.lit("..."))
    ).otherwise(text)
