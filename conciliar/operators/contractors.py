"""Contractor fee workbooks: two sheets paired by contractor id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.functions import format_money, lenient_long, lenient_money, serial_or_date, trim_blanks
from conciliar.functions.codes import CONTRACTOR
from conciliar.operators.ledger import attach_batch
from conciliar.schemas import ANNEX_SHEET, FEES_HEADER_ROW, FEES_HEADER_WIDTH, FEES_SHEET

ERR_SHEET_SIZES = 714

FEE_COLUMNS = ("ctrl_idx", "identificador", "unidad_administrativa", "subprograma",
               "nombre_empleado", "nombre_puesto", "folio", "fecha_pago", "concepto_1_id",
               "valor_concepto_1", "concepto_2_id", "valor_concepto_2", "desc_concepto1",
               "desc_concepto2", "percepciones", "deducciones", "liquido", "pago_trf",
               "referencia")


def fee_data_rows(fee_rows: DataFrame) -> DataFrame:
    """Rows below the header whose contractor id cell is not empty."""
    return fee_rows.filter((F.col("row_no") > FEES_HEADER_ROW)
                           & (F.length(trim_blanks("c03")) > 0))


def pair_fee_sheets(fee_rows: DataFrame) -> DataFrame:
    """Each POSTNOMINA data row joined to each ANEXO I data row of the same workbook
    with the same trimmed contractor id (repeats multiply), typed."""
    data = fee_data_rows(fee_rows).withColumn("_id", trim_blanks("c03"))
    fees = data.filter(F.col("sheet") == FEES_SHEET).select(
        "source_file", "anio", "quincena", "_id",
        F.col("_id").alias("identificador"),
        trim_blanks("c01").alias("unidad_administrativa"),
        trim_blanks("c02").alias("subprograma"),
        trim_blanks("c04").alias("nombre_empleado"),
        trim_blanks("c05").alias("nombre_puesto"),
        lenient_long("c06").alias("folio"),
        serial_or_date("c07").alias("fecha_pago"),
        lenient_long("c08").alias("concepto_1_id"),
        trim_blanks("c09").alias("desc_concepto1"),
        lenient_money("c10").alias("valor_concepto_1"),
        lenient_long("c11").alias("concepto_2_id"),
        trim_blanks("c12").alias("desc_concepto2"),
        lenient_money("c13").alias("valor_concepto_2"))
    annex = data.filter(F.col("sheet") == ANNEX_SHEET).select(
        "source_file", "_id",
        lenient_money("c10").alias("percepciones"),
        lenient_money("c11").alias("deducciones"),
        lenient_money("c12").alias("liquido"))
    return fees.join(annex, ["source_file", "_id"], "inner").drop("_id")


def contractor_pay(fee_rows: DataFrame, batches: DataFrame, committed_only: bool = True) -> DataFrame:
    """Fee rows of contractor workbooks with a batch (committed, or any state)."""
    paired = pair_fee_sheets(fee_rows).withColumn("nomina", F.lit(CONTRACTOR))
    with_batch = attach_batch(paired, batches, committed_only=committed_only)
    return with_batch.select(
        "ctrl_idx", "identificador", "unidad_administrativa", "subprograma", "nombre_empleado",
        "nombre_puesto", "folio", "fecha_pago", "concepto_1_id", "valor_concepto_1",
        "concepto_2_id", "valor_concepto_2", "desc_concepto1", "desc_concepto2",
        "percepciones", "deducciones", "liquido", F.lit(False).alias("pago_trf"),
        F.lit(None).cast("string").alias("referencia"), "anio", "quincena")


def sheet_row_counts(fee_rows: DataFrame) -> DataFrame:
    """Data rows per workbook and sheet: (source_file, anio, quincena, n_fees, n_annex)."""
    data = fee_data_rows(fee_rows)
    return data.groupBy("source_file", "anio", "quincena").agg(
        F.count(F.when(F.col("sheet") == FEES_SHEET, 1)).alias("n_fees"),
        F.count(F.when(F.col("sheet") == ANNEX_SHEET, 1)).alias("n_annex"))


def fee_header_warnings(fee_rows: DataFrame) -> DataFrame:
    """Sheets whose header row does not have the expected number of filled cells."""
    cells = [F.col(f"c{i:02d}") for i in range(1, 21)]
    filled = sum((F.when(F.length(trim_blanks(c)) > 0, 1).otherwise(0) for c in cells), F.lit(0))
    headers = fee_rows.filter(F.col("row_no") == FEES_HEADER_ROW).select(
        "source_file", "sheet", filled.alias("width"))
    expected = (F.when(F.col("sheet") == FEES_SHEET, F.lit(FEES_HEADER_WIDTH[FEES_SHEET]))
                .when(F.col("sheet") == ANNEX_SHEET, F.lit(FEES_HEADER_WIDTH[ANNEX_SHEET])))
    return headers.filter(F.col("width") != expected).select("source_file", "sheet").distinct()


def contractor_listing(fees: DataFrame, anio=None, quincena=None) -> DataFrame:
    """Fee lines with formatted amounts, ordered by contractor name."""
    rows = fees
    if anio is not None:
        rows = rows.filter(F.col("anio") == F.lit(anio))
    if quincena is not None:
        rows = rows.filter(F.col("quincena") == F.lit(quincena))
    return rows.select(
        F.concat(F.lit(" "), F.lpad(F.col("anio").cast("string"), 4, "0")).alias("anio_txt"),
        "quincena", "unidad_administrativa", "nombre_empleado", "nombre_puesto", "fecha_pago",
        "concepto_1_id", "desc_concepto1",
        format_money("valor_concepto_1").alias("percepciones"),
        "concepto_2_id", "desc_concepto2",
        format_money("valor_concepto_2").alias("deducciones"),
        format_money("liquido").alias("liquido")).orderBy(F.asc_nulls_last("nombre_empleado"))
