"""Business codes derived from text: movement codes, cheque numbers, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from conciliar.functions.numbers import lenient_long
from conciliar.functions.text import _col, trim_blanks

# Bank movement codes, as the bank reports them.
CODE_SETTLEMENT = "880"        # ABONO LIQUIDACION
CODE_CLEARING_CASHED = "875"   # debit, cheque cashed through clearing (Camara)
CODE_OWN_CASHED = "439"        # debit, own-bank cheque cashed (Propio)
CODE_RETURNED = "874"          # credit, cheque returned (Devolucion)
CODE_OWN_RETURNED = "438"      # credit, own-bank cheque reversed (Propio)
CASHED_CODES = (CODE_CLEARING_CASHED, CODE_OWN_CASHED)
RETURNED_CODES = (CODE_RETURNED, CODE_OWN_RETURNED)
PAYEE_DETAIL_CODES = ("212", "213")  # transfers whose payee follows on extra lines

# Payroll types.
REGULAR = "Compuesta"
OFFCYCLE = "Extraordinarios"
TERMINATION = "Finiquitos"
CONTRACTOR = "Honorarios"
PAYROLL_TYPE_ORDER = (REGULAR, OFFCYCLE, TERMINATION, CONTRACTOR)


def classify_movement(concepto, cargo, abono) -> Column:
    """Bank code of a movement from its trimmed text, case-sensitive.

    'ABONO LIQUIDACION' is 880; otherwise only texts with a colon carry a code:
    a debit mentioning Camara 875, a debit mentioning Propio 439, a credit
    mentioning Devolucion 874, a credit mentioning Propio 438; else ''.
    """
    text = trim_blanks(_col(concepto))
    debit = _col(cargo) > 0
    credit = ~debit & _col(abono).isNotNull()
    has_colon = text.contains(":")
    return (F.when(text.contains("ABONO LIQUIDACION"), F.lit(CODE_SETTLEMENT))
            .when(has_colon & debit & text.contains("Camara"), F.lit(CODE_CLEARING_CASHED))
            .when(has_colon & debit & text.contains("Propio"), F.lit(CODE_OWN_CASHED))
            .when(has_colon & credit & text.contains("Devolucion"), F.lit(CODE_RETURNED))
            .when(has_colon & credit & text.contains("Propio"), F.lit(CODE_OWN_RETURNED))
            .otherwise(F.lit("")))


def cheque_number(concepto) -> Column:
    """Cheque number in a movement text: 0 without a colon or without a text, else the
    trimmed text after the first colon as an integer (null when it is not one)."""
    text = trim_blanks(_col(concepto))
    pos = F.instr(text, ":")
    after = text.substr(pos + F.lit(1), F.lit(1 << 30))
    return (F.when(text.isNull() | (pos == 0), F.lit(0).cast("bigint"))
            .otherwise(lenient_long(after)))


def payroll_label(payroll_type, group_name) -> Column:
    """Label of a payroll line: the trimmed group name for regular payrolls,
    the payroll type otherwise."""
    return F.when(_col(payroll_type) == REGULAR, trim_blanks(_col(group_name))).otherwise(
        _col(payroll_type))


def payment_method(account, cheque) -> Column:
    """How a payee was paid: the cheque number when paid both ways, 'TRF' for a
    transfer, 'CHE' for a cheque, 'SIN REF' when neither is on record."""
    acct = trim_blanks(_col(account))
    has_acct = acct.isNotNull() & (acct != "")
    has_cheque = _col(cheque).isNotNull()
    return (F.when(has_acct & has_cheque, _col(cheque).cast("string"))
            .when(has_acct, F.lit("TRF"))
            .when(has_cheque, F.lit("CHE"))
            .otherwise(F.lit("SIN REF")))


def month_of_period(quincena) -> Column:
    """Two-digit month of a half-month period: '01' and '02' are month '01'."""
    q = _col(quincena).try_cast("int")
    return F.lpad(((q + 1) / 2).cast("int").cast("string"), 2, "0")
