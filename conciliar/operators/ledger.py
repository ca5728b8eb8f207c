"""The payroll load ledger: which batches count, admitting and closing loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.functions.codes import PAYROLL_TYPE_ORDER
from conciliar.operators.numbering import number_rows

# Error codes of payroll loads.
ERR_PERIOD_UNKNOWN = 724
ERR_ALREADY_LOADED = 716

TRIPLE = ("anio", "quincena", "nombre_nomina")


def is_committed() -> F.Column:
    """A batch counts only when its load completed and was not cancelled."""
    return F.col("carga_completa") & ~F.col("reg_cancelado")


def committed_batches(batches: DataFrame) -> DataFrame:
    """Ledger rows of complete, uncancelled batches."""
    return batches.filter(is_committed())


def type_rank(col="nombre_nomina") -> F.Column:
    """Load order of payroll types: regular, off-cycle, termination, contractors."""
    expr = F.lit(len(PAYROLL_TYPE_ORDER))
    for rank, name in reversed(list(enumerate(PAYROLL_TYPE_ORDER))):
        expr = F.when(F.col(col) == name, F.lit(rank)).otherwise(expr)
    return expr


def batch_of_triple(batches: DataFrame, committed_only: bool = True) -> DataFrame:
    """One ledger row per (anio, quincena, nombre_nomina): the highest ctrl_idx.

    With ``committed_only`` the highest among committed batches; otherwise the
    highest of all rows, committed or not (callers test ``committed``).
    """
    rows = committed_batches(batches) if committed_only else batches
    best = rows.groupBy(*TRIPLE).agg(F.max_by(
        F.struct("ctrl_idx", "fec_pago", "carga_completa", "reg_cancelado"),
        F.col("ctrl_idx")).alias("b"))
    return best.select(*TRIPLE, "b.ctrl_idx", "b.fec_pago",
                       (F.col("b.carga_completa") & ~F.col("b.reg_cancelado")).alias("committed"))


def attach_batch(files: DataFrame, batches: DataFrame, type_col: str = "nomina",
                 committed_only: bool = True, how: str = "inner") -> DataFrame:
    """Give rows of landed files the ctrl_idx (and ledger pay date) of their batch.

    A file belongs to the batch of the same year, period and payroll type; rows
    of files without one are dropped (``how='inner'``).  The ledger side is one
    row per triple, a small table that adaptive execution broadcasts when its
    measured size allows.
    """
    keys = batch_of_triple(batches, committed_only).withColumnRenamed(
        "fec_pago", "batch_fec_pago").withColumnRenamed("nombre_nomina", type_col)
    return files.join(keys, ["anio", "quincena", type_col], how)


def find_batches(batches: DataFrame, anio=None, quincena=None, nombre_nomina=None) -> DataFrame:
    """Uncancelled ledger rows matching the given year, period and type, with their state."""
    rows = batches.filter(~F.col("reg_cancelado"))
    if anio is not None:
        rows = rows.filter(F.col("anio") == F.lit(anio))
    if quincena is not None:
        rows = rows.filter(F.col("quincena") == F.lit(quincena))
    if nombre_nomina is not None:
        rows = rows.filter(F.col("nombre_nomina") == F.lit(nombre_nomina))
    return rows.select(
        "ctrl_idx", "anio", "quincena", "nombre_nomina",
        F.when(F.col("carga_completa"), F.lit("completa")).otherwise(F.lit("pendiente")).alias("estado"),
        "fec_pago")


def admit_batches(requests: DataFrame, batches: DataFrame, periods: DataFrame) -> DataFrame:
    """Decide which load requests (anio, quincena, nomina) become new ledger rows.

    724 when the period is not in the calendar; else 716 when an uncancelled
    ledger row of the same triple exists (complete or not); else admitted with
    a new ctrl_idx above every existing one, numbered in load order.
    Requests are distinct triples, so the run itself never adds a clash.
    """
    known_periods = periods.select("anio", "quincena").distinct().withColumn("_period", F.lit(True))
    open_rows = (batches.filter(~F.col("reg_cancelado"))
                 .select("anio", "quincena", F.col("nombre_nomina").alias("nomina"))
                 .distinct().withColumn("_open", F.lit(True)))
    checked = (requests.join(known_periods, ["anio", "quincena"], "left")
               .join(open_rows, ["anio", "quincena", "nomina"], "left"))
    checked = checked.withColumn(
        "codigoerror",
        F.when(F.col("_period").isNull(), F.lit(ERR_PERIOD_UNKNOWN))
        .when(F.col("_open").isNotNull(), F.lit(ERR_ALREADY_LOADED))
        .otherwise(F.lit(0))).drop("_period", "_open")
    highest = batches.agg(F.max("ctrl_idx")).first()[0] or 0
    admitted = checked.filter(F.col("codigoerror") == 0).withColumn("_rank", type_rank("nomina"))
    numbered = number_rows(admitted, ["anio", "quincena", "_rank"], name="ctrl_idx",
                           slices=[F.col("anio"), F.col("quincena")],
                           start=highest + 1)
    numbered = numbered.select("anio", "quincena", "nomina", "ctrl_idx")
    return (checked.join(numbered, ["anio", "quincena", "nomina"], "left")
            .select("anio", "quincena", "nomina", (F.col("codigoerror") == 0).alias("admitted"),
                    "codigoerror", "ctrl_idx"))


def close_batches(batches: DataFrame, admitted: DataFrame, outcomes: DataFrame,
                  pay_dates: DataFrame, now) -> DataFrame:
    """Ledger after a load: existing rows unchanged, then one row per admitted request.

    ``admitted``: (ctrl_idx, anio, quincena, nomina); ``outcomes``: (ctrl_idx,
    codigoerror); ``pay_dates``: (ctrl_idx, fec_pago) of the stored totals.
    Success closes the row complete with its earliest pay date; failure
    cancels it with the code.  ``now`` is the run clock.
    """
    new_rows = (admitted.join(outcomes, "ctrl_idx", "left").join(pay_dates, "ctrl_idx", "left")
                .select("ctrl_idx", "anio", "quincena", F.col("nomina").alias("nombre_nomina"),
                        F.coalesce("codigoerror", F.lit(0)).alias("codigoerror"), "fec_pago"))
    ok = F.col("codigoerror") == 0
    new_rows = new_rows.select(
        "ctrl_idx", "anio", "quincena", "nombre_nomina", ok.alias("carga_completa"),
        (~ok).alias("reg_cancelado"), F.when(ok, F.col("fec_pago")).alias("fec_pago"),
        F.lit(now).cast("timestamp_ntz").alias("fin_carga"), "codigoerror")
    old_rows = batches.select("ctrl_idx", "anio", "quincena", "nombre_nomina", "carga_completa",
                              "reg_cancelado", "fec_pago",
                              F.col("fin_carga").cast("timestamp_ntz").alias("fin_carga"),
                              "codigoerror")
    return old_rows.unionByName(new_rows)


def record_bank_loads(outcomes: DataFrame, user: str, now) -> DataFrame:
    """One bank-load ledger row per attempt: (nombre_archivo, tipo_carga, codigoerror)."""
    ok = F.col("codigoerror") == 0
    return outcomes.select(
        "nombre_archivo", "tipo_carga", F.lit(user).alias("user_carga"),
        F.col("codigoerror").cast("int").alias("codigoerror"), ok.alias("carga_completa"),
        (~ok).alias("reg_cancelado"), F.lit(now).cast("timestamp_ntz").alias("fecha_carga"))
