"""Pay totals and detail lines of loaded payrolls, and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.functions import clean_text, lenient_date, money, sum_money, trim_blanks
from conciliar.functions.codes import OFFCYCLE
from conciliar.functions.dates import DETAIL_DATES
from conciliar.operators.ledger import attach_batch, committed_batches
from conciliar.operators.numbering import number_rows, range_of
from conciliar.operators.roster import first_row_per_id
from conciliar.schemas import PROGRAM_FIELDS

ERR_PAY_DATE_TAKEN = 721
ERR_NO_TOTALS = 707
ERR_UNKNOWN_EARNING = 708
ERR_UNKNOWN_DEDUCTION = 709

TOTAL_COLUMNS = ("ctrl_idx", "key_quincena", "anio", "quincena", "id_empleado", "percepciones",
                 "deducciones", "liquido", "fec_pago", *PROGRAM_FIELDS, "pago_trf", "referencia")


def first_detail_line(pay_lines: DataFrame) -> DataFrame:
    """Per detail file and employee, the lowest-row line's pay date and program fields."""
    lines = pay_lines.filter(F.col("id_empleado").isNotNull()).select(
        "anio", "quincena", "nomina", "id_empleado", "row_no",
        lenient_date("fec_pago", DETAIL_DATES).alias("fec_pago"),
        *[clean_text(f).alias(f) for f in PROGRAM_FIELDS])
    firsts = lines.groupBy("anio", "quincena", "nomina", "id_empleado").agg(
        F.min(F.struct("row_no", "fec_pago", *PROGRAM_FIELDS)).alias("_first"))
    return firsts.select("anio", "quincena", "nomina", "id_empleado",
                         *[F.col(f"_first.{c}").alias(c) for c in ("fec_pago", *PROGRAM_FIELDS)])


def pay_amounts(typed: DataFrame, batches: DataFrame, committed_only: bool = True) -> DataFrame:
    """Net pay per batch and employee from the roster's first row of each id.

    This is all that reconciliation needs; the pay date and program fields of
    the detail lines are added by ``build_pay_totals`` only where a job
    reports them, so most plans never touch the detail lines.
    """
    files = attach_batch(typed.select("source_file", "row_no", "anio", "quincena", "nomina",
                                      "id_empleado", "percepciones", "deducciones", "liquido"),
                         batches, committed_only=committed_only)
    return first_row_per_id(files.drop("batch_fec_pago"),
                            keys=("source_file", "ctrl_idx", "committed"))


def build_pay_totals(amounts: DataFrame, pay_lines: DataFrame, with_key: bool = True) -> DataFrame:
    """One pay total per batch and employee, as stored.

    The detail file's first line of each id gives the pay date and program
    fields; key_quincena numbers the batch's rows in id order.
    """
    detail = first_detail_line(pay_lines)
    totals = amounts.join(detail, ["anio", "quincena", "nomina", "id_empleado"], "left")
    if with_key:
        totals = number_rows(totals, ["id_empleado"], ["ctrl_idx"],
                             slices=[range_of("id_empleado")], name="key_quincena")
    else:
        totals = totals.withColumn("key_quincena", F.lit(None).cast("bigint"))
    return totals.select(
        "ctrl_idx", "key_quincena", "anio", "quincena", "id_empleado", "percepciones",
        "deducciones", "liquido", "fec_pago", *PROGRAM_FIELDS,
        F.lit(False).alias("pago_trf"), F.lit(None).cast("string").alias("referencia"),
        "nomina", "committed")


def committed_pay_rows(totals_any_state: DataFrame, batches: DataFrame, anio=2024,
                       quincena=None, mes="03") -> DataFrame:
    """Pay totals of committed batches in scope: a year and either a period or
    the month of the ledger pay date."""
    ledger = committed_batches(batches).select("ctrl_idx", F.col("fec_pago").alias("_ledger_pago"))
    rows = totals_any_state.filter(F.col("committed")).join(ledger, "ctrl_idx", "inner")
    rows = rows.filter(F.col("anio") == F.lit(anio))
    if quincena is not None:
        rows = rows.filter(F.col("quincena") == F.lit(quincena))
    else:
        rows = rows.filter((F.year("_ledger_pago") == F.lit(anio))
                           & (F.month("_ledger_pago") == F.lit(int(mes))))
    return rows.select("ctrl_idx", "id_empleado", "liquido", "fec_pago")


def detail_lines(pay_lines: DataFrame, totals: DataFrame, batches: DataFrame) -> DataFrame:
    """Every line of a committed batch's detail file, typed, with its pay key.

    Repeats and null concepts stay; key_quincena is null when the employee has
    no pay total in the batch.
    """
    lines = attach_batch(pay_lines, batches)
    keys = totals.select("ctrl_idx", "id_empleado", "key_quincena")
    lines = lines.join(keys, ["ctrl_idx", "id_empleado"], "left")
    return lines.select(
        "source_file", "row_no", "anio", "quincena", "nomina", "ctrl_idx", "key_quincena",
        "id_empleado", "no_linea", "id_concepto", money("valor").alias("valor"),
        "id_concepto1", money("valor1").alias("valor1"),
        clean_text("id_tipo_prestamo").alias("id_tipo_prestamo"),
        clean_text("id_subtipo_prestamo").alias("id_subtipo_prestamo"),
        *[lenient_date(c, DETAIL_DATES).alias(c) for c in ("fec_inicio_p", "fec_fin_p",
                                                             "fec_imputacion")])


def earnings_lines(lines: DataFrame) -> DataFrame:
    return lines.select("ctrl_idx", "key_quincena", "id_empleado", "id_concepto", "no_linea",
                        "valor", "fec_inicio_p", "fec_fin_p", "fec_imputacion")


def deduction_lines(lines: DataFrame) -> DataFrame:
    return lines.select("ctrl_idx", "key_quincena", "id_empleado", "id_concepto1", "no_linea",
                        "valor1", "id_tipo_prestamo", "id_subtipo_prestamo", "fec_inicio_p",
                        "fec_fin_p", "fec_imputacion")


def discover_concepts(pay_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Concept ids used in detail lines but missing from the catalogue, with the
    name to add: the first candidate, earnings before deductions, then in file
    order."""
    order = ["anio", "quincena", "source_file", "row_no"]
    earning = pay_lines.select(F.col("id_concepto").alias("id"),
                               trim_blanks("nombre_concepto").alias("nombre"),
                               F.lit(0).alias("side"), *order)
    deduction = pay_lines.select(F.col("id_concepto1").alias("id"),
                                 trim_blanks("nombre_concepto1").alias("nombre"),
                                 F.lit(1).alias("side"), *order)
    candidates = (earning.unionByName(deduction)
                  .filter(F.col("id").isNotNull() & F.col("nombre").isNotNull()
                          & (F.col("nombre") != ""))
                  .join(catalog.select(F.col("id_concepto").alias("id")), "id", "left_anti"))
    firsts = candidates.groupBy("id").agg(
        F.min(F.struct("side", *order, "nombre")).alias("_first"))
    return firsts.select(F.col("id").alias("id_concepto"),
                         F.col("_first.nombre").alias("nombre_concepto"))


def check_concepts(pay_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unknown concept ids per detail file: 708 on the earning side, 709 on the deduction side."""
    known = catalog.select(F.col("id_concepto").alias("id"))
    earning = pay_lines.select("source_file", F.lit("earning").alias("side"),
                               F.col("id_concepto").alias("id"), F.lit(ERR_UNKNOWN_EARNING).alias("codigoerror"))
    deduction = pay_lines.select("source_file", F.lit("deduction").alias("side"),
                                 F.col("id_concepto1").alias("id"),
                                 F.lit(ERR_UNKNOWN_DEDUCTION).alias("codigoerror"))
    used = earning.unionByName(deduction).filter(F.col("id").isNotNull()).distinct()
    return used.join(known, "id", "left_anti").select(
        "source_file", "side", F.col("id").alias("id_concepto"), "codigoerror")


def file_pay_dates(pay_lines: DataFrame) -> DataFrame:
    """Per detail file, the pay date of its lowest-row line."""
    firsts = pay_lines.groupBy("source_file", "anio", "quincena", "nomina").agg(
        F.min(F.struct("row_no", "fec_pago")).alias("_first"))
    return firsts.select("source_file", "anio", "quincena", "nomina",
                         lenient_date("_first.fec_pago", DETAIL_DATES).alias("fec_pago"))


def pay_date_check(pay_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Detail files whose pay date is the ledger pay date of another committed batch."""
    files = attach_batch(file_pay_dates(pay_lines), batches)
    others = committed_batches(batches).select(F.col("ctrl_idx").alias("other_ctrl_idx"),
                                               F.col("fec_pago").alias("_other_pago"))
    clash = files.join(others, (files["fec_pago"] == others["_other_pago"])
                       & (files["ctrl_idx"] != others["other_ctrl_idx"]), "inner")
    return clash.select("source_file", "ctrl_idx", "fec_pago", "other_ctrl_idx",
                        F.lit(ERR_PAY_DATE_TAKEN).alias("codigoerror"))


def describe_offcycle(pay_lines: DataFrame, batches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Committed off-cycle batches named by the catalogue name of their first line's concept."""
    offcycle = pay_lines.filter(F.col("nomina") == OFFCYCLE)
    firsts = offcycle.groupBy("source_file", "anio", "quincena", "nomina").agg(
        F.min(F.struct("row_no", "id_concepto")).alias("_first"))
    firsts = firsts.select("anio", "quincena", "nomina", F.col("_first.id_concepto").alias("id_concepto"))
    files = attach_batch(firsts, batches)
    named = files.join(catalog, "id_concepto", "left")
    return named.select("ctrl_idx", F.col("nombre_concepto").alias("desc_extraor"))


def detail_vs_totals(totals: DataFrame, lines: DataFrame) -> DataFrame:
    """Per batch and employee, roster earnings and deductions against the sums of
    the detail lines; either side may be missing and counts as 0."""
    sums = (lines.filter(F.col("id_empleado").isNotNull())
            .groupBy("ctrl_idx", "id_empleado")
            .agg(sum_money("valor").alias("sum_valor"), sum_money("valor1").alias("sum_valor1")))
    both = totals.select("ctrl_idx", "id_empleado", "percepciones", "deducciones").join(
        sums, ["ctrl_idx", "id_empleado"], "full_outer")
    zero = F.lit(0).cast("decimal(18,2)")
    sv = F.coalesce("sum_valor", zero)
    sv1 = F.coalesce("sum_valor1", zero)
    return both.select(
        "ctrl_idx", "id_empleado", "percepciones", sv.alias("sum_valor"),
        (F.coalesce("percepciones", zero) - sv).cast("decimal(18,2)").alias("diff_percepciones"),
        "deducciones", sv1.alias("sum_valor1"),
        (F.coalesce("deducciones", zero) - sv1).cast("decimal(18,2)").alias("diff_deducciones"))
