"""Text cleaning for spreadsheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as blanks at either end of a cell: space, tab, CR, LF.
BLANKS = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c) -> Column:
    """Remove spaces, tabs and line breaks at both ends (``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(BLANKS))


def blank_to_null(c) -> Column:
    """Null for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def clean_text(c) -> Column:
    """Trimmed text; empty becomes null. Case and accents are kept."""
    return blank_to_null(trim_blanks(c))


def text_after_tag(c, tag: str) -> Column:
    """Text after the first ``tag``, skipping exactly one more character; null without the tag."""
    c = _col(c)
    pos = F.instr(c, tag)
    start = pos + F.lit(len(tag) + 1)
    return F.when(pos > 0, c.substr(start, F.lit(1 << 30)))
