"""Lenient number parsing: bad text gives null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from conciliar.functions.text import _col, trim_blanks

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _numeric_text(c) -> Column:
    """Trimmed text with thousands commas removed."""
    return F.regexp_replace(trim_blanks(_col(c).cast("string")), ",", "")


def lenient_long(c, allow_commas: bool = False) -> Column:
    """Whole number written as text; fractions and other text give null."""
    text = _numeric_text(c) if allow_commas else trim_blanks(_col(c).cast("string"))
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def lenient_double(c, allow_commas: bool = False) -> Column:
    """Decimal number written as text; other text gives null."""
    text = _numeric_text(c) if allow_commas else trim_blanks(_col(c).cast("string"))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def lenient_truncated_int(c) -> Column:
    """Integer, truncating a fraction ('12.7' gives 12); other text gives null."""
    return lenient_double(c).try_cast("int")


def lenient_money(c, allow_commas: bool = False) -> Column:
    """Amount written as text, rounded half up to cents; other text gives null."""
    text = _numeric_text(c) if allow_commas else trim_blanks(_col(c).cast("string"))
    return F.when(text.rlike(_NUMBER),
                  F.round(text.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)"))
