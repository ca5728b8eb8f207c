"""Lenient date parsing for the several ways dates are typed into workbooks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from conciliar.functions.text import _col, trim_blanks

# Accepted layouts: name -> (shape of the text, Spark pattern used to read it).
DATE_FORMATS = {
    "dd/mm/yyyy": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "d/M/yyyy"),
    "d/m/yyyy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    "dd-mm-yyyy": (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "d-M-yyyy"),
    "d-m-yyyy": (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    "yyyy-mm-dd": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-M-d"),
}

# The layouts each kind of file accepts.
DETAIL_DATES = ("dd/mm/yyyy", "d/m/yyyy", "d-m-yyyy", "yyyy-mm-dd")
ROSTER_DATES = ("dd/mm/yyyy", "d/m/yyyy", "dd-mm-yyyy", "d-m-yyyy", "yyyy-mm-dd")
CHEQUE_DATES = ("dd/mm/yyyy", "d-m-yyyy")
STATEMENT_DATES = ("dd/mm/yyyy",)
ISO_DATES = ("yyyy-mm-dd",)

# Spreadsheets count days from this date.
SERIAL_EPOCH = "1899-12-30"


def lenient_date(c, formats=DETAIL_DATES) -> Column:
    """Date from text in one of ``formats``; impossible dates and other text give null."""
    text = trim_blanks(_col(c).cast("string"))
    result = None
    for name in formats:
        shape, pattern = DATE_FORMATS[name]
        parsed = F.when(text.rlike(shape), F.try_to_date(text, pattern))
        result = parsed if result is None else F.coalesce(result, parsed)
    return result


def serial_or_date(c, formats=("dd/mm/yyyy",)) -> Column:
    """Date from text in ``formats`` or a spreadsheet day serial (days since 1899-12-30)."""
    text = trim_blanks(_col(c).cast("string"))
    serial = F.when(text.rlike(r"^[0-9]{1,6}(\.[0-9]+)?$"),
                    F.date_add(F.lit(SERIAL_EPOCH).cast("date"),
                               text.try_cast("double").cast("int")))
    return F.coalesce(lenient_date(text, formats), serial)
