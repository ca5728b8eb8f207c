"""Funding totals and the bank deposits that fund them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.functions import money, payroll_label, sum_money, trim_blanks

EMPLOYEES = "employees"
CONTRACTORS = "contractors"
# A deposit may arrive up to this many days before and after the pay date.
DAYS_BEFORE = 15
DAYS_AFTER = 5
# A month's deposits include value dates up to this many days after month end.
MONTH_GRACE_DAYS = 5


def labelled_pay(totals: DataFrame, assignment: DataFrame, groups: DataFrame) -> DataFrame:
    """Employee pay rows with their payroll label; rows without an assignment or
    payroll group are dropped."""
    asg = assignment.select("id_empleado", "id_universo")
    grp = groups.select("id_universo", F.col("nombre_nomina").alias("_grupo"))
    rows = totals.join(asg, "id_empleado", "inner").join(grp, "id_universo", "inner")
    return rows.withColumn("etiqueta", payroll_label(F.col("nomina"), F.col("_grupo")))


def funding_totals(totals: DataFrame, assignment: DataFrame, groups: DataFrame,
                   fees: DataFrame, batches: DataFrame) -> DataFrame:
    """Net pay per committed batch and label: the amounts bank deposits must fund."""
    ledger = batches.select("ctrl_idx", "fec_pago")
    emp = (labelled_pay(totals, assignment, groups)
           .groupBy("ctrl_idx", "etiqueta").agg(sum_money("liquido").alias("total"))
           .withColumn("kind", F.lit(EMPLOYEES)))
    con = (fees.withColumn("etiqueta", trim_blanks("subprograma"))
           .groupBy("ctrl_idx", "etiqueta").agg(sum_money("liquido").alias("total"))
           .withColumn("kind", F.lit(CONTRACTORS)))
    both = emp.unionByName(con).join(ledger, "ctrl_idx", "left")
    return both.select("ctrl_idx", "kind", "etiqueta", "fec_pago", money("total").alias("total"))


def match_deposits(movements: DataFrame, funding: DataFrame) -> DataFrame:
    """Credits that fund a payroll: equal to a funding total and valued from 15
    days before to 5 days after its pay date.  Each movement takes its first
    match (employees first, then lower ctrl_idx, then label); a total may fund
    several movements.

    Candidates are distinct (amount, value date) pairs, so repeated deposits
    are matched once; the amount is the equi-join key and the date band a
    filter, then the winner per pair is an aggregate and the tags are joined
    back to the movement rows.
    """
    eligible = movements.filter((F.col("cheque") == 0) & F.col("abono").isNotNull()
                                & F.col("fecha_val").isNotNull())
    keys = eligible.select("abono", "fecha_val").distinct()
    fund = funding.filter(F.col("fec_pago").isNotNull()).select(
        F.col("total").alias("abono"), "fec_pago", "ctrl_idx", "etiqueta",
        F.when(F.col("kind") == EMPLOYEES, 0).otherwise(1).alias("_kind_rank"))
    pairs = keys.join(fund, "abono").filter(
        (F.col("fecha_val") >= F.date_sub("fec_pago", DAYS_BEFORE))
        & (F.col("fecha_val") <= F.date_add("fec_pago", DAYS_AFTER)))
    winners = pairs.groupBy("abono", "fecha_val").agg(
        F.min(F.struct("_kind_rank", "ctrl_idx", "etiqueta")).alias("w"))
    tagged = eligible.join(winners, ["abono", "fecha_val"], "inner")
    return tagged.select(*movements.columns, F.col("w.ctrl_idx").alias("ctrl_idx"),
                         F.col("w.etiqueta").alias("etiqueta"),
                         F.when(F.col("w._kind_rank") == 0, F.lit(EMPLOYEES))
                         .otherwise(F.lit(CONTRACTORS)).alias("kind"))


def deposit_references(tagged: DataFrame, anio: int = 2024) -> DataFrame:
    """Per month, batch and label: trimmed concepts of the funding deposits valued
    from the month's first day to 5 days after its end, in movement order."""
    months = F.array_distinct(F.array(F.trunc("fecha_val", "month"),
                                      F.trunc(F.date_sub("fecha_val", MONTH_GRACE_DAYS), "month")))
    rows = tagged.select("*", F.explode(months).alias("_month"))
    rows = rows.filter((F.year("_month") == F.lit(anio))
                       & (F.col("fecha_val") <= F.date_add(F.last_day("_month"), MONTH_GRACE_DAYS)))
    grouped = rows.groupBy(F.date_format("_month", "MM").alias("mes"), "ctrl_idx", "etiqueta").agg(
        F.array_sort(F.collect_list(F.struct("movto", "source_file", "row_no",
                                             trim_blanks("concepto").alias("c")))).alias("_items"))
    return grouped.select("mes", "ctrl_idx", "etiqueta",
                          F.array_join(F.transform("_items", lambda x: x["c"]), ", ").alias("n_conceptos"))
