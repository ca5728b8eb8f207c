"""Money: decimal(18,2) amounts, rounded half up, and their report format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from conciliar.functions.text import _col

MONEY = "decimal(18,2)"
# Width of a formatted amount in the reports.
MONEY_WIDTH = 14


def money(c) -> Column:
    """A double or decimal amount rounded half up to cents, as decimal(18,2)."""
    c = _col(c)
    return F.round(c.cast("decimal(38,10)"), 2).cast(MONEY)


def sum_money(c) -> Column:
    """Exact sum of a money column, kept as decimal(18,2)."""
    return F.sum(_col(c)).cast(MONEY)


def format_money(c) -> Column:
    """'1,234.50', '.00', '-.50': cents, thousands commas, no zero before the
    point, left-padded with blanks to 14 characters (longer text is kept whole).
    """
    rounded = money(c)
    text = F.format_number(rounded, 2)
    text = F.regexp_replace(text, r"^(-?)0\.", "$1.")
    return F.when(rounded.isNull(), F.lit(None).cast("string")).when(
        F.length(text) >= MONEY_WIDTH, text).otherwise(F.lpad(text, MONEY_WIDTH, " "))
