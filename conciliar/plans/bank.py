"""Jobs over transfer files, bank statements and the deposits that fund payrolls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conciliar.operators import reconcile as rec
from conciliar.operators import statements as stm
from conciliar.operators import transfers as trf
from conciliar.plans.context import Payroll
from conciliar.sources.tables import TableFolder

# Reference SQL (DuckDB) used by the tests.
TRANSFER_ROWS_CLEAN_SQL = """
SELECT source_file, row_no, anio, quincena, id_empleado, num_cuenta,
       coalesce(round(CAST(monto AS DECIMAL(38,10)), 2), 0)::DECIMAL(18,2) AS monto,
       coalesce(nota_desc, 'NO DESC') AS nota_desc, emp_nombre
FROM transfer_rows WHERE n_cols IN (5, 6) AND num_cuenta IS NOT NULL
"""

TRANSFER_CONTROL_TOTALS_SQL = """
WITH c AS (""" + TRANSFER_ROWS_CLEAN_SQL + """),
s AS (SELECT c.*, id_empleado IN (SELECT id_empleado FROM staff WHERE activo) AS known FROM c)
SELECT source_file,
       count(*) FILTER (WHERE known) AS total_empleados,
       coalesce(sum(monto) FILTER (WHERE known), 0)::DECIMAL(18,2) AS total_monto,
       count(DISTINCT nota_desc) AS total_descs,
       count(*) FILTER (WHERE NOT known OR known IS NULL) AS total_no_emp,
       coalesce(sum(monto) FILTER (WHERE NOT known OR known IS NULL), 0)::DECIMAL(18,2) AS monto_no_emp
FROM s GROUP BY source_file
"""

SHORT_STATEMENT_MOVEMENTS_SQL = """
WITH s AS (
  SELECT source_file, row_no, numero_cuenta,
         CASE WHEN regexp_full_match(trim(fecha_operacion), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN TRY_STRPTIME(trim(fecha_operacion), '%d/%m/%Y')::DATE END AS fecha_op,
         CASE WHEN regexp_full_match(trim(fecha_aplicacion), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN TRY_STRPTIME(trim(fecha_aplicacion), '%d/%m/%Y')::DATE END AS fecha_val,
         movimiento AS movto, concepto, trim(concepto, ' ' || chr(9) || chr(13) || chr(10)) AS t,
         round(CAST(CAST(importe AS VARCHAR) AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS imp,
         round(CAST(CAST(saldo AS VARCHAR) AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS saldo
  FROM statement_rows)
SELECT source_file, row_no, numero_cuenta, fecha_op, fecha_val, movto, concepto,
       CASE WHEN imp < 0 THEN -imp ELSE 0 END::DECIMAL(18,2) AS cargo,
       CASE WHEN imp >= 0 THEN imp ELSE 0 END::DECIMAL(18,2) AS abono, saldo,
       CASE WHEN contains(t, 'ABONO LIQUIDACION') THEN '880'
            WHEN contains(t, ':') AND imp < 0 AND contains(t, 'Camara') THEN '875'
            WHEN contains(t, ':') AND imp < 0 AND contains(t, 'Propio') THEN '439'
            WHEN contains(t, ':') AND imp >= 0 AND contains(t, 'Devolucion') THEN '874'
            WHEN contains(t, ':') AND imp >= 0 AND contains(t, 'Propio') THEN '438'
            ELSE '' END AS codigo,
       CASE WHEN t IS NULL OR NOT contains(t, ':') THEN 0
            WHEN regexp_full_match(trim(substr(t, strpos(t, ':') + 1), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(substr(t, strpos(t, ':') + 1), ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT)
       END AS cheque
FROM s WHERE fecha_op IS NOT NULL
"""


def transfer_rows_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer rows of well-formed files with an account, amounts and notes defaulted."""
    return Payroll(spark, tables_dir).clean_transfers


def transfer_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned transfer rows flagged as paying an active employee or not."""
    return Payroll(spark, tables_dir).split.select("source_file", "row_no", "id_empleado",
                                                   "monto", "known")


def transfer_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transfer file: known and other payees' counts and amounts, distinct notes."""
    return trf.control_totals(Payroll(spark, tables_dir).split)


def transfer_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing check of each well-formed transfer file."""
    t = TableFolder(spark, tables_dir)
    return trf.transfer_load_check(t.transfer_rows, t.staff, t.payroll_batches)


def latest_transfer_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control row of the last accepted transfer file."""
    t = TableFolder(spark, tables_dir)
    return trf.latest_accepted_control(
        trf.decide_transfer_files(t.transfer_rows, t.staff, t.payroll_batches))


def mark_transferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed regular and contractor pay rows flagged as paid by transfer."""
    p = Payroll(spark, tables_dir)
    return trf.mark_transferred(p.amounts, p.fees, p.split)


def payment_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed regular pay rows whose net pay transfers do not match exactly."""
    p = Payroll(spark, tables_dir)
    return trf.payment_differences(p.amounts, p.clean_transfers)


def payees_without_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed regular pay rows with no transfer of the same id and period."""
    p = Payroll(spark, tables_dir)
    return trf.payees_without_transfer(p.amounts, p.clean_transfers)


def distinct_payees_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct payees and accounts paid by transfer per month."""
    return trf.distinct_payees(Payroll(spark, tables_dir).clean_transfers)


def short_statement_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short-statement rows as movements with debit, credit, code and cheque number."""
    return Payroll(spark, tables_dir).short_movements


def long_statement_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements assembled from fixed-width Latin-1 statement lines."""
    return Payroll(spark, tables_dir).long_movements


def new_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short-statement movements not already stored by earlier files."""
    return Payroll(spark, tables_dir).new_short


def movement_pay_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new movement with the pay period holding its value date."""
    p = Payroll(spark, tables_dir)
    placed = stm.movement_pay_period(p.new_short, p.t.pay_periods)
    return placed.select("source_file", "row_no", "movto", "fecha_val", "anio", "quincena")


def funding_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net pay per committed batch and label: what deposits must fund."""
    return Payroll(spark, tables_dir).funding


def deposit_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement credits tagged with the payroll batch and label they fund."""
    return Payroll(spark, tables_dir).tagged.select(
        "source_file", "row_no", "movto", "fecha_val", "abono", "ctrl_idx", "etiqueta")


def deposit_references(spark: SparkSession, tables_dir: str, anio: int = 2024) -> DataFrame:
    """Per month, batch and label: concepts of the funding deposits in movement order."""
    return rec.deposit_references(Payroll(spark, tables_dir).tagged, anio)


def net_pay_quantiles_approx(spark: SparkSession, tables_dir: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate net-pay quartiles per committed batch and label (mergeable
    quantile sketches, rank error about 1/accuracy)."""
    lab = Payroll(spark, tables_dir).labelled
    q = F.percentile_approx(F.col("liquido").cast("double"), [0.25, 0.5, 0.75], accuracy)
    agg = lab.groupBy("ctrl_idx", "etiqueta").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("ctrl_idx", "etiqueta", "n",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                        for i, name in enumerate(("q25", "q50", "q75"))])
