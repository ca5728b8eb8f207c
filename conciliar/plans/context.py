"""Shared derived tables of one folder, built lazily and at most once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conciliar.operators import cheques as chq
from conciliar.operators import contractors as con
from conciliar.operators import payroll as pay
from conciliar.operators import reconcile as rec
from conciliar.operators import roster as ros
from conciliar.operators import statements as stm
from conciliar.operators import transfers as trf
from conciliar.sources.tables import TableFolder


class Payroll:
    """Typed and derived payroll and bank tables of one folder.

    Each property is a lazy DataFrame; properties used by several steps of a
    job are defined once here so that the plan shares them.  ``pay_year`` narrows the
    pay amounts to the files of one year before anything is aggregated, so that the scan
    leaves other years out; hires still come from all years.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, pay_year: int | None = None):
        self.spark = spark
        self.pay_year = pay_year
        self.t = TableFolder(spark, tables_dir)

    # payroll side
    @cached_property
    def typed(self) -> DataFrame:
        return ros.type_roster(self.t.roster_rows)

    @cached_property
    def paid_rosters(self) -> DataFrame:
        return self.typed if self.pay_year is None else self.typed.filter(F.col("anio") == self.pay_year)

    @cached_property
    def names(self) -> DataFrame:
        """Surnames and first name of every employee, new hires included."""
        fields = ("apellido_1", "apellido_2", "nombre")
        return ros.assignments(self.t.staff, ros.new_hires(self.typed, self.t.staff, self.t.payroll_batches, fields), fields)

    @cached_property
    def hires(self) -> DataFrame:
        return ros.new_hires(self.typed, self.t.staff, self.t.payroll_batches)

    @cached_property
    def assignment(self) -> DataFrame:
        """Group and bank of every employee (the only assignment fields the
        reconciliation reads), so the roster scan stays narrow."""
        fields = ("id_universo", "id_banco")
        hires = ros.new_hires(self.typed, self.t.staff, self.t.payroll_batches, fields)
        return ros.assignments(self.t.staff, hires, fields)

    @cached_property
    def amounts(self) -> DataFrame:
        """Net pay per committed batch and employee (no detail lines needed)."""
        return pay.pay_amounts(self.paid_rosters, self.t.payroll_batches)

    @cached_property
    def totals(self) -> DataFrame:
        """Stored pay totals: amounts, pay date, program fields and pay key."""
        return pay.build_pay_totals(self.amounts, self.t.pay_lines)

    @cached_property
    def totals_dated(self) -> DataFrame:
        """Pay totals with pay date and program fields, without the pay key."""
        return pay.build_pay_totals(self.amounts, self.t.pay_lines, with_key=False)

    @cached_property
    def totals_any_state(self) -> DataFrame:
        amounts = pay.pay_amounts(self.paid_rosters, self.t.payroll_batches, committed_only=False)
        return pay.build_pay_totals(amounts, self.t.pay_lines, with_key=False)

    @cached_property
    def lines(self) -> DataFrame:
        return pay.detail_lines(self.t.pay_lines, self.totals, self.t.payroll_batches)

    @cached_property
    def fees(self) -> DataFrame:
        return con.contractor_pay(self.t.fee_workbook_rows, self.t.payroll_batches)

    @cached_property
    def labelled(self) -> DataFrame:
        return rec.labelled_pay(self.amounts, self.assignment, self.t.pay_groups)

    # transfers
    @cached_property
    def clean_transfers(self) -> DataFrame:
        return trf.clean_transfers(self.t.transfer_rows)

    @cached_property
    def split(self) -> DataFrame:
        return trf.split_transfers(self.clean_transfers, self.t.staff)

    # statements
    @cached_property
    def short_movements(self) -> DataFrame:
        return stm.short_statement_movements(self.t.statement_rows)

    @cached_property
    def new_short(self) -> DataFrame:
        return stm.new_movements(self.short_movements)

    @cached_property
    def long_movements(self) -> DataFrame:
        return stm.long_statement_movements(self.t.statement_lines)

    # cheques
    @cached_property
    def cheques_clean(self) -> DataFrame:
        return chq.clean_cheque_register(self.t.cheque_register)

    @cached_property
    def without_bank(self) -> DataFrame:
        return chq.payees_without_bank(self.amounts, self.assignment)

    def issued(self, start: int = 1000, today=None) -> DataFrame:
        import datetime
        return chq.issue_cheques(self.without_bank, start, today or datetime.date.today())

    # reconciliation
    @cached_property
    def funding(self) -> DataFrame:
        return rec.funding_totals(self.amounts, self.assignment, self.t.pay_groups, self.fees,
                                  self.t.payroll_batches)

    @cached_property
    def tagged(self) -> DataFrame:
        return rec.match_deposits(self.new_short, self.funding)
