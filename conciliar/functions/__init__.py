"""Column expressions applied to whole tables (all JVM-side, codegen friendly)."""

from conciliar.functions.codes import (classify_movement, cheque_number, month_of_period,
                                       payment_method, payroll_label)
from conciliar.functions.dates import DATE_FORMATS, lenient_date, serial_or_date
from conciliar.functions.money import format_money, money, sum_money
from conciliar.functions.numbers import (lenient_double, lenient_long, lenient_truncated_int,
                                         lenient_money)
from conciliar.functions.text import blank_to_null, clean_text, text_after_tag, trim_blanks

__all__ = [
    "DATE_FORMATS", "blank_to_null", "cheque_number", "classify_movement", "clean_text",
    "format_money", "lenient_date", "lenient_double", "lenient_long", "lenient_money",
    "lenient_truncated_int", "money", "month_of_period", "payment_method", "payroll_label",
    "serial_or_date", "sum_money", "text_after_tag", "trim_blanks",
]
