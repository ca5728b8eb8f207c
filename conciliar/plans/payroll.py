"""Jobs over the payroll ledger, rosters, detail lines and contractor workbooks."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conciliar.functions.codes import CONTRACTOR, REGULAR, TERMINATION
from conciliar.operators import contractors as con
from conciliar.operators import ledger as led
from conciliar.operators import payroll as pay
from conciliar.operators import roster as ros
from conciliar.operators.ledger import attach_batch
from conciliar.plans.context import Payroll
from conciliar.sources.tables import TableFolder

# Reference SQL (DuckDB) for the simplest ledger query, used by the tests.
FIND_BATCHES_SQL = """
SELECT ctrl_idx, anio, quincena, nombre_nomina,
       CASE WHEN carga_completa THEN 'completa' ELSE 'pendiente' END AS estado, fec_pago
FROM payroll_batches WHERE NOT reg_cancelado
"""

ROSTER_SIZE_SQL = """
SELECT source_file, TRY_CAST(trim(id_empleado) AS BIGINT) AS id_empleado,
       count(*) AS n_rows, 706 AS codigoerror
FROM roster_rows
WHERE regexp_full_match(trim(id_empleado, ' \t\r\n'), '[+-]?[0-9]+')
GROUP BY ALL HAVING count(*) > 1
"""

CONCEPT_CHECK_SQL = """
SELECT DISTINCT source_file, side, id_concepto, codigoerror FROM (
  SELECT source_file, 'earning' AS side, id_concepto, 708 AS codigoerror FROM pay_lines
  UNION ALL
  SELECT source_file, 'deduction', id_concepto1, 709 FROM pay_lines)
WHERE id_concepto IS NOT NULL
  AND id_concepto NOT IN (SELECT id_concepto FROM concept_catalog)
"""

REHIRE_CHECK_SQL = """
SELECT DISTINCT r.source_file, s.id_empleado, s.fecha_baja, 704 AS codigoerror
FROM roster_rows r JOIN staff s
  ON s.id_empleado = CASE WHEN regexp_full_match(trim(r.id_empleado, ' ' || chr(9) || chr(13) || chr(10)),
                                                 '[+-]?[0-9]+')
                          THEN TRY_CAST(trim(r.id_empleado, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END
WHERE r.nomina IN ('Compuesta', 'Extraordinarios') AND NOT s.activo
"""

ACTIVE_STAFF_ON_DATE_SQL = """
SELECT id_empleado, activo, fecha_baja FROM staff
WHERE activo OR (fecha_baja IS NOT NULL AND fecha_baja >= DATE '2024-06-30')
"""


def find_batches(spark: SparkSession, tables_dir: str, anio=None, quincena=None,
                 nombre_nomina=None) -> DataFrame:
    """Uncancelled ledger batches with their load state ('completa' or 'pendiente')."""
    return led.find_batches(TableFolder(spark, tables_dir).payroll_batches, anio, quincena,
                            nombre_nomina)


def committed_pay_rows(spark: SparkSession, tables_dir: str, anio: int = 2024,
                       quincena: str | None = None, mes: str = "03") -> DataFrame:
    """Pay totals of committed batches for a year and a period or pay-date month."""
    p = Payroll(spark, tables_dir, pay_year=anio)
    return pay.committed_pay_rows(p.totals_any_state, p.t.payroll_batches, anio, quincena, mes)


def roster_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster row typed: integer id, dates, numbers, trimmed text, money."""
    return Payroll(spark, tables_dir).typed


def pay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net-pay total per employee and committed batch."""
    return Payroll(spark, tables_dir).totals.select(*pay.TOTAL_COLUMNS)


def earnings_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earning side of every detail line of committed batches, with its pay key."""
    return pay.earnings_lines(Payroll(spark, tables_dir).lines)


def deduction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduction side of every detail line of committed batches, with loan type and pay key."""
    return pay.deduction_lines(Payroll(spark, tables_dir).lines)


def concept_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concept ids used in detail lines and missing from the catalogue, with their name."""
    t = TableFolder(spark, tables_dir)
    return pay.discover_concepts(t.pay_lines, t.concept_catalog)


def concept_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown earning (708) and deduction (709) concepts per detail file."""
    t = TableFolder(spark, tables_dir)
    return pay.check_concepts(t.pay_lines, t.concept_catalog)


def offcycle_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed off-cycle batches described by their first line's concept name."""
    t = TableFolder(spark, tables_dir)
    return pay.describe_offcycle(t.pay_lines, t.payroll_batches, t.concept_catalog)


def pay_date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail files whose pay date already belongs to another committed batch (721)."""
    t = TableFolder(spark, tables_dir)
    return pay.pay_date_check(t.pay_lines, t.payroll_batches)


def detail_vs_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster earnings and deductions against the sums of their detail lines."""
    p = Payroll(spark, tables_dir)
    return pay.detail_vs_totals(p.amounts, p.lines)


def new_hires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees first seen in a committed regular roster and not active in the master."""
    return Payroll(spark, tables_dir).hires.select(
        "id_empleado", "anio", "quincena", "nombre", "apellido_1", "apellido_2", "curp",
        "fec_alta_empleado", "id_universo", "id_banco", "num_cuenta")


def change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level differences between roster rows and the master, per batch."""
    p = Payroll(spark, tables_dir)
    return ros.change_audit(p.typed, p.t.staff, p.hires, p.t.payroll_batches)


def apply_changes(spark: SparkSession, tables_dir: str, enabled: bool = False) -> DataFrame:
    """The master with audited changes written in (opt-in: unchanged when disabled)."""
    p = Payroll(spark, tables_dir)
    if not enabled:
        return p.t.staff
    return ros.apply_changes(p.t.staff, p.typed, p.t.payroll_batches)


def terminations(spark: SparkSession, tables_dir: str, today=None) -> DataFrame:
    """Staff of committed termination rosters, inactive from their period's end."""
    p = Payroll(spark, tables_dir)
    return ros.terminations(p.typed, p.t.staff, p.hires, p.t.payroll_batches, p.t.pay_periods,
                            today or datetime.date.today())


def unknown_employee_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Termination (703) and off-cycle (705) roster ids missing from the active master."""
    p = Payroll(spark, tables_dir)
    return ros.unknown_employee_check(p.typed, p.t.staff)


def rehire_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular and off-cycle roster ids of inactive former staff (704)."""
    p = Payroll(spark, tables_dir)
    return ros.rehire_check(p.typed, p.t.staff)


def roster_size_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster files where an id appears on more than one row (706)."""
    return ros.roster_size_check(Payroll(spark, tables_dir).typed)


def active_staff_on_date(spark: SparkSession, tables_dir: str, as_of="2024-06-30",
                         active: bool = True) -> DataFrame:
    """Staff active (or inactive) on a date."""
    staff = TableFolder(spark, tables_dir).staff
    return ros.staff_as_of(staff, as_of, active).select("id_empleado", "activo", "fecha_baja")


def active_assignments(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Post, unit, group and bank data of active staff, optionally on a date."""
    return ros.active_assignments(TableFolder(spark, tables_dir).staff, as_of)


def assignment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's service record: spans of periods in the same unit, group, post and salary level."""
    p = Payroll(spark, tables_dir)
    return ros.assignment_history(p.typed, p.t.payroll_batches)


def staff_master_snapshots(spark: SparkSession, tables_dir: str, anio: int = 2024) -> DataFrame:
    """The employee master after each period of the year's committed loads."""
    p = Payroll(spark, tables_dir)
    return ros.master_snapshots(p.typed, p.t.staff, p.t.payroll_batches, p.t.pay_periods, anio)


def contractor_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee rows of committed contractor workbooks, sheets paired by contractor id."""
    return Payroll(spark, tables_dir).fees.select(*con.FEE_COLUMNS)


def contractor_listing(spark: SparkSession, tables_dir: str, anio=None, quincena=None) -> DataFrame:
    """Contractor fee lines with formatted amounts, by contractor name (any ledger state)."""
    t = TableFolder(spark, tables_dir)
    fees = con.contractor_pay(t.fee_workbook_rows, t.payroll_batches, committed_only=False)
    return con.contractor_listing(fees, anio, quincena)


def payroll_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed batch with files: stored totals, net pay and detail line counts."""
    p = Payroll(spark, tables_dir)
    zero = F.lit(0).cast("decimal(18,2)")
    emp = p.amounts.groupBy("ctrl_idx").agg(F.count(F.lit(1)).alias("n_totals"),
                                           F.sum("liquido").alias("liquido_total"))
    fees = p.fees.groupBy("ctrl_idx").agg(F.count(F.lit(1)).alias("n_totals"),
                                          F.sum("liquido").alias("liquido_total"))
    lines = p.lines.groupBy("ctrl_idx").agg(F.count(F.lit(1)).alias("n_earnings"))
    summary = emp.unionByName(fees).join(lines, "ctrl_idx", "full_outer")
    names = p.t.payroll_batches.select("ctrl_idx", "nombre_nomina")
    out = summary.join(names, "ctrl_idx", "left")
    return out.select(
        "ctrl_idx", "nombre_nomina", F.coalesce("n_totals", F.lit(0)).cast("bigint").alias("n_totals"),
        F.coalesce(F.col("liquido_total").cast("decimal(18,2)"), zero).alias("liquido_total"),
        F.coalesce("n_earnings", F.lit(0)).cast("bigint").alias("n_earnings"),
        F.coalesce("n_earnings", F.lit(0)).cast("bigint").alias("n_deductions"))


def input_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected input files of every uncancelled batch that are missing (701)."""
    t = TableFolder(spark, tables_dir)
    batches = t.payroll_batches.filter(~F.col("reg_cancelado")).select(
        "anio", "quincena", F.col("nombre_nomina").alias("nomina")).distinct()
    is_fee = F.col("nomina") == CONTRACTOR
    expected = (batches.select("anio", "quincena", "nomina",
                               F.explode(F.when(is_fee, F.array(F.lit("fees")))
                                         .otherwise(F.array(F.lit("roster"), F.lit("detail"))))
                               .alias("kind"))
                .unionByName(batches.filter(F.col("nomina") == REGULAR).select(
                    "anio", "quincena", "nomina", F.lit("transfer").alias("kind"))))
    have = (t.roster_rows.select("anio", "quincena", "nomina", F.lit("roster").alias("kind"))
            .unionByName(t.pay_lines.select("anio", "quincena", "nomina", F.lit("detail").alias("kind")))
            .unionByName(t.fee_workbook_rows.select("anio", "quincena", F.lit(CONTRACTOR).alias("nomina"),
                                                    F.lit("fees").alias("kind")))
            .unionByName(t.transfer_rows.select("anio", "quincena", F.lit(REGULAR).alias("nomina"),
                                                F.lit("transfer").alias("kind")))
            .distinct())
    return expected.join(have, ["anio", "quincena", "nomina", "kind"], "left_anti").select(
        "anio", "quincena", "nomina", "kind", F.lit(701).alias("codigoerror"))


def layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose layout cannot be loaded (errors) or only warns."""
    t = TableFolder(spark, tables_dir)
    transfer = (t.transfer_rows.groupBy("source_file").agg(F.first("n_cols").alias("n_cols"))
                .filter(~F.col("n_cols").isin(5, 6))
                .select("source_file", F.lit("transfer").alias("check"), F.lit(718).alias("codigoerror"),
                        F.lit("error").alias("severity"), F.lit(None).cast("string").alias("detail")))
    roster = ros.missing_roster_columns(t.roster_rows).select(
        "source_file", F.lit("roster").alias("check"), F.lit(ros.ERR_MISSING_COLUMN).alias("codigoerror"),
        F.lit("error").alias("severity"), F.array_join("missing", ",").alias("detail"))
    fees = con.fee_header_warnings(t.fee_workbook_rows).select(
        "source_file", F.lit("fees").alias("check"), F.lit(0).alias("codigoerror"),
        F.lit("warning").alias("severity"), F.col("sheet").alias("detail"))
    return transfer.unionByName(roster).unionByName(fees)


def batch_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed payroll file sets the ledger admits as new batches."""
    t = TableFolder(spark, tables_dir)
    requests = (t.roster_rows.select("anio", "quincena", "nomina")
                .unionByName(t.fee_workbook_rows.select("anio", "quincena",
                                                        F.lit(CONTRACTOR).alias("nomina")))
                .distinct())
    return led.admit_batches(requests, t.payroll_batches, t.pay_periods)
