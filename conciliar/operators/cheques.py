"""Cheques: registers, issuing, states from bank movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conciliar.functions import lenient_date, money, trim_blanks
from conciliar.functions.codes import CASHED_CODES, REGULAR, RETURNED_CODES
from conciliar.functions.dates import CHEQUE_DATES
from conciliar.operators.numbering import number_rows, range_of

ERR_BAD_CHEQUE_DATE = 726

CREATED = "creado"
CASHED = "cobrado"
RETURNED = "devuelto"
CANCELLED = "cancelado"

# Signature lines at the foot of a register: names holding these patterns
# (a dot stands for any character), ignoring case.
SIGNATURE_PATTERN = r"(?i)(J.U.D.|JEFE)"

CHEQUE_COLUMNS = ("source_file", "row_no", "fec_cheque", "id_empleado", "num_cheque",
                  "num_poliza", "monto")


def clean_cheque_register(register: DataFrame) -> DataFrame:
    """Register rows with an index and a date that are not signature lines;
    missing employee and voucher become 0."""
    rows = register.filter(F.col("idx").isNotNull() & F.col("fec_cheque").isNotNull()
                           & F.col("nombre").isNotNull() & ~F.col("nombre").rlike(SIGNATURE_PATTERN))
    return rows.select(
        "source_file", "row_no",
        lenient_date("fec_cheque", CHEQUE_DATES).alias("fec_cheque"),
        F.coalesce("id_empleado", F.lit(0)).cast("bigint").alias("id_empleado"),
        "num_cheque",
        F.coalesce("num_poliza", F.lit(0)).cast("bigint").alias("num_poliza"),
        money("monto").alias("monto"))


def new_cheques(clean: DataFrame) -> DataFrame:
    """Dated cheques whose (date, number) no earlier register file holds.

    The first file of each pair is found by an aggregate (partial aggregation
    collapses a repeated pair map-side), then joined back.
    """
    dated = clean.filter(F.col("fec_cheque").isNotNull())
    first = dated.groupBy("fec_cheque", "num_cheque").agg(F.min("source_file").alias("_first"))
    first = first.select(F.col("fec_cheque").alias("_f"), F.col("num_cheque").alias("_n"), "_first")
    joined = dated.join(first, (F.col("fec_cheque") == F.col("_f"))
                        & F.col("num_cheque").eqNullSafe(F.col("_n")))
    return joined.filter(F.col("source_file") == F.col("_first")).select(*CHEQUE_COLUMNS)


def register_load(register: DataFrame, clean: DataFrame) -> DataFrame:
    """Per register file: 726 when an indexed row has an unreadable date, rows
    kept, and cheques new against earlier accepted files."""
    bad = (register.filter(F.col("idx").isNotNull() & F.col("fec_cheque").isNotNull())
           .withColumn("_d", lenient_date("fec_cheque", CHEQUE_DATES))
           .groupBy("source_file").agg(F.max(F.col("_d").isNull().cast("int")).alias("_bad")))
    files = register.select("source_file").distinct().join(bad, "source_file", "left").select(
        "source_file", F.when(F.col("_bad") == 1, F.lit(ERR_BAD_CHEQUE_DATE))
        .otherwise(F.lit(0)).alias("codigoerror"))
    with_code = clean.join(files, "source_file")
    accepted = with_code.filter((F.col("codigoerror") == 0) & F.col("fec_cheque").isNotNull())
    first_acc = accepted.groupBy("fec_cheque", "num_cheque").agg(
        F.min("source_file").alias("_first_acc"))
    judged = with_code.join(first_acc, ["fec_cheque", "num_cheque"], "left")
    is_new = F.col("_first_acc").isNull() | (F.col("_first_acc") >= F.col("source_file"))
    counts = judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_kept"), F.count(F.when(is_new, 1)).alias("new_cheques"))
    return files.join(counts, "source_file", "left").select(
        "source_file", "codigoerror",
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
        F.coalesce("new_cheques", F.lit(0)).cast("bigint").alias("new_cheques"))


def cheque_movements(movements: DataFrame) -> DataFrame:
    """Movements that cash or return a cheque, with the state they set."""
    rows = movements.filter(F.col("codigo").isin(*CASHED_CODES, *RETURNED_CODES)
                            & F.col("cheque").isNotNull())
    return rows.withColumn("estado", F.when(F.col("codigo").isin(*CASHED_CODES), F.lit(CASHED))
                           .otherwise(F.lit(RETURNED)))


def cheque_status(clean: DataFrame, movements: DataFrame) -> DataFrame:
    """State of each registered cheque: the movement with the highest movto (then
    latest file and row) decides; without one the cheque stays 'creado'."""
    cheques = clean.select("num_cheque").filter(F.col("num_cheque").isNotNull()).distinct()
    deciding = (cheque_movements(movements)
                .groupBy(F.col("cheque").alias("num_cheque"))
                .agg(F.max_by(F.struct("estado", "movto"),
                              F.struct("movto", "source_file", "row_no")).alias("d")))
    return cheques.join(deciding, "num_cheque", "left").select(
        "num_cheque", F.coalesce("d.estado", F.lit(CREATED)).alias("estado"),
        F.col("d.movto").alias("movto"))


def cheque_state_history(clean: DataFrame, movements: DataFrame) -> DataFrame:
    """Each cheque's state after every statement file that changes its deciding movement."""
    cheques = clean.select(F.col("num_cheque").alias("cheque")).filter(
        F.col("cheque").isNotNull()).distinct()
    moves = cheque_movements(movements).join(cheques, "cheque", "left_semi")
    per_file = moves.groupBy("cheque", "source_file").agg(
        F.max_by(F.struct("estado", "movto"), F.struct("movto", "row_no")).alias("best"))
    w = Window.partitionBy("cheque").orderBy("source_file").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = per_file.withColumn("_prev_max", F.max("best.movto").over(w))
    changed = ranked.filter(F.col("_prev_max").isNull() | (F.col("best.movto") >= F.col("_prev_max")))
    return changed.select(F.col("cheque").alias("num_cheque"), "source_file",
                          F.col("best.estado").alias("estado"), F.col("best.movto").alias("movto"))


def outstanding_cheques(clean: DataFrame, status: DataFrame, as_of) -> DataFrame:
    """Cheques not cashed ('creado' or 'devuelto') with their first register row and age."""
    first = clean.filter(F.col("num_cheque").isNotNull()).groupBy("num_cheque").agg(
        F.min(F.struct("source_file", "row_no", "fec_cheque", "id_empleado", "monto")).alias("f"))
    open_ = status.filter(F.col("estado").isin(CREATED, RETURNED))
    joined = open_.join(first, "num_cheque", "left")
    return joined.select(
        "num_cheque", "estado", F.col("f.fec_cheque").alias("fec_cheque"),
        F.col("f.id_empleado").alias("id_empleado"), F.col("f.monto").alias("monto"),
        F.datediff(F.lit(as_of).cast("date"), F.col("f.fec_cheque")).alias("dias"))


def payees_without_bank(totals: DataFrame, assignment: DataFrame) -> DataFrame:
    """Committed regular pay rows whose employee's assignment has no bank."""
    regular = totals.filter(F.col("nomina") == REGULAR)
    no_bank = assignment.filter(F.col("id_banco").isNull() | (trim_blanks("id_banco") == "")).select(
        "id_empleado")
    return regular.join(no_bank, "id_empleado", "left_semi").select(
        "ctrl_idx", "id_empleado", "liquido")


def issue_cheques(payees: DataFrame, start: int, today) -> DataFrame:
    """Consecutive cheque numbers from ``start`` in (ctrl_idx, id_empleado) order."""
    numbered = number_rows(payees, ["ctrl_idx", "id_empleado"], name="num_cheque", start=start,
                           slices=[F.col("ctrl_idx"), range_of("id_empleado")])
    return numbered.select(
        "num_cheque", "ctrl_idx", "id_empleado", F.col("num_cheque").alias("num_poliza"),
        F.lit(0).cast("bigint").alias("id_honorarios"), F.col("liquido").alias("monto"),
        F.lit(CREATED).alias("estado"), F.lit(today).cast("date").alias("fec_cheque"))


def cheque_range_clash(clean: DataFrame, start: int, count: int) -> DataFrame:
    """Register cheque numbers inside the requested range start .. start+count-1."""
    end = start + count - 1
    return (clean.filter((F.col("num_cheque") >= start) & (F.col("num_cheque") <= end))
            .select("num_cheque").distinct())
