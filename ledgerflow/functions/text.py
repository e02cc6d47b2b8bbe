"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of cased letters (upper, lower, title case) and runs of everything else.
_CASED_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"


def squeeze_spaces(text: Column) -> Column:
    """Trim, and make every inner run of Unicode white space one space; null stays null."""
    collapsed = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def title_case(text: Column) -> Column:
    """Upper-case each letter that follows no cased letter, lower-case the others.

    ``kfz-wartung`` gives ``Kfz-Wartung``; plain ``initcap`` only starts words after
    white space. Each run of cased letters is given an initial capital on its own.
    """
    runs = F.regexp_extract_all(text, F.lit(_CASED_RUNS), 0)
    styled = F.transform(
        runs, lambda r: F.when(r.rlike(r"^[\p{Lu}\p{Ll}\p{Lt}]"), F.initcap(r)).otherwise(r)
    )
    return F.when(text.isNotNull(), F.array_join(styled, ""))


def contains_ci(text: Column, needle: Column) -> Column:
    """Literal, case-insensitive substring test; a null text reads as empty."""
    return F.contains(F.lower(F.coalesce(text, F.lit(""))), F.lower(needle))
