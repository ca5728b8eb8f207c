"""Bank transfer files: cleaning, known payees, control totals and load decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.functions import money, sum_money, trim_blanks
from conciliar.functions.codes import CONTRACTOR, REGULAR, month_of_period
from conciliar.operators.ledger import committed_batches
from conciliar.operators.numbering import number_rows
from conciliar.schemas import TRANSFER_WIDTHS
from conciliar.session import cut_lineage

ERR_BAD_WIDTH = 718
ERR_NO_PAYROLL = 726
ERR_PERIOD_LOADED = 727
ERR_TOO_MANY_KNOWN = 717
ERR_SAME_TOTALS = 720

NO_NOTE = "NO DESC"
TOTALS = ("total_empleados", "total_monto", "total_no_emp", "monto_no_emp")


def clean_transfers(transfer_rows: DataFrame) -> DataFrame:
    """Rows of 5- or 6-wide files with an account; missing amount 0.00, missing note 'NO DESC'."""
    rows = transfer_rows.filter(F.col("n_cols").isin(*TRANSFER_WIDTHS)
                                & F.col("num_cuenta").isNotNull())
    return rows.select(
        "source_file", "row_no", "anio", "quincena", "id_empleado", "num_cuenta",
        F.coalesce(money("monto"), F.lit(0).cast("decimal(18,2)")).alias("monto"),
        F.coalesce(F.col("nota_desc"), F.lit(NO_NOTE)).alias("nota_desc"), "emp_nombre")


def split_transfers(clean: DataFrame, staff: DataFrame) -> DataFrame:
    """Flag rows paying an active employee (``known``); the others are kept too."""
    active = staff.filter(F.col("activo")).select("id_empleado").distinct().withColumn(
        "_known", F.lit(True))
    return clean.join(active, "id_empleado", "left").withColumn(
        "known", F.coalesce(F.col("_known"), F.lit(False))).drop("_known")


def control_totals(split: DataFrame) -> DataFrame:
    """Per file: count and amount for known and for other payees, and distinct notes."""
    zero = F.lit(0).cast("decimal(18,2)")
    return split.groupBy("source_file").agg(
        F.count(F.when(F.col("known"), 1)).alias("total_empleados"),
        F.coalesce(sum_money(F.when(F.col("known"), F.col("monto"))), zero).alias("total_monto"),
        F.count_distinct("nota_desc").alias("total_descs"),
        F.count(F.when(~F.col("known"), 1)).alias("total_no_emp"),
        F.coalesce(sum_money(F.when(~F.col("known"), F.col("monto"))), zero).alias("monto_no_emp"))


def _file_facts(transfer_rows: DataFrame, staff: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per transfer file: width, period, static checks and totals (0 when empty)."""
    files = transfer_rows.groupBy("source_file").agg(
        F.first("anio").alias("anio"), F.first("quincena").alias("quincena"),
        F.first("n_cols").alias("n_cols"))
    totals = control_totals(split_transfers(clean_transfers(transfer_rows), staff))
    regular = (committed_batches(batches).filter(F.col("nombre_nomina") == REGULAR)
               .select("anio", "quincena").distinct().withColumn("_payroll", F.lit(True)))
    n_active = staff.filter(F.col("activo")).count()
    facts = (files.join(totals, "source_file", "left").join(regular, ["anio", "quincena"], "left")
             .withColumn("_active", F.lit(n_active)))
    zero = F.lit(0).cast("decimal(18,2)")
    return facts.select(
        "source_file", "anio", "quincena", "n_cols",
        F.coalesce("total_empleados", F.lit(0)).alias("total_empleados"),
        F.coalesce("total_monto", zero).alias("total_monto"),
        F.coalesce("total_descs", F.lit(0)).alias("total_descs"),
        F.coalesce("total_no_emp", F.lit(0)).alias("total_no_emp"),
        F.coalesce("monto_no_emp", zero).alias("monto_no_emp"),
        (~F.col("n_cols").isin(*TRANSFER_WIDTHS)).alias("bad_width"),
        F.col("_payroll").isNull().alias("no_payroll"),
        (F.coalesce("total_empleados", F.lit(0)) > F.col("_active")).alias("too_many"))


def transfer_load_check(transfer_rows: DataFrame, staff: DataFrame, batches: DataFrame) -> DataFrame:
    """Every failing check of each well-formed transfer file, judged against all
    earlier files (source_file order)."""
    facts = _file_facts(transfer_rows, staff, batches).filter(~F.col("bad_width"))
    first_of_period = facts.groupBy("anio", "quincena").agg(F.min("source_file").alias("_p_first"))
    first_of_totals = facts.groupBy(*TOTALS).agg(F.min("source_file").alias("_t_first"))
    judged = (facts.join(first_of_period, ["anio", "quincena"])
              .join(first_of_totals, list(TOTALS)))
    codes = F.array(
        F.when(F.col("no_payroll"), F.lit(ERR_NO_PAYROLL)),
        F.when(F.col("_p_first") < F.col("source_file"), F.lit(ERR_PERIOD_LOADED)),
        F.when(F.col("too_many"), F.lit(ERR_TOO_MANY_KNOWN)),
        F.when(F.col("_t_first") < F.col("source_file"), F.lit(ERR_SAME_TOTALS)))
    return judged.select("source_file", F.explode(F.array_compact(codes)).alias("codigoerror"))


def decide_transfer_files(transfer_rows: DataFrame, staff: DataFrame, batches: DataFrame,
                          controls: DataFrame | None = None) -> DataFrame:
    """Load decision of each transfer file, taken in (anio, quincena, source_file) order.

    A file is accepted when it passes the width, payroll and head-count checks
    and no earlier *accepted* file has its period (727) or its four totals
    (720).  Acceptance depends on earlier acceptances, so it is resolved by
    rounds over the file table: a file is decided once every earlier eligible
    file sharing its period or totals is decided.  Each round aggregates per
    period and per totals (no pairwise comparison) and the earliest undecided
    file is always decided, so the rounds end; in practice after two or three.

    ``controls`` (anio, quincena and the four totals) holds files accepted by earlier
    runs; they precede all others and are not returned.
    """
    facts = _file_facts(transfer_rows, staff, batches)
    facts = number_rows(facts, ["anio", "quincena", "source_file"], name="_pos",
                        slices=[F.col("anio"), F.col("quincena")])
    eligible = ~(F.col("bad_width") | F.col("no_payroll") | F.col("too_many"))
    # state: 1 accepted, 0 rejected, null undecided (only eligible files start undecided).
    state = facts.withColumn("_state", F.when(eligible, F.lit(None)).otherwise(F.lit(0)))
    if controls is not None:
        stored = controls.select("anio", "quincena", *TOTALS, F.lit(0).cast("long").alias("_pos"), F.lit(1).alias("_state"),
                                 *[F.lit(False).alias(c) for c in ("bad_width", "no_payroll", "too_many")])
        state = state.unionByName(stored, allowMissingColumns=True)
    state = cut_lineage(state)
    while state.filter(F.col("_state").isNull()).limit(1).count() > 0:
        elig = state.filter(eligible)
        by_period = elig.groupBy("anio", "quincena").agg(
            F.min(F.when(F.col("_state") == 1, F.col("_pos"))).alias("_p_acc"),
            F.min(F.when(F.col("_state").isNull(), F.col("_pos"))).alias("_p_open"))
        by_totals = elig.groupBy(*TOTALS).agg(
            F.min(F.when(F.col("_state") == 1, F.col("_pos"))).alias("_t_acc"),
            F.min(F.when(F.col("_state").isNull(), F.col("_pos"))).alias("_t_open"))
        joined = state.join(by_period, ["anio", "quincena"], "left").join(by_totals, list(TOTALS), "left")
        blocked = (F.coalesce(F.col("_p_acc") < F.col("_pos"), F.lit(False))
                   | F.coalesce(F.col("_t_acc") < F.col("_pos"), F.lit(False)))
        waiting = ((F.col("_p_open") < F.col("_pos")) | (F.col("_t_open") < F.col("_pos")))
        new_state = (F.when(F.col("_state").isNotNull(), F.col("_state"))
                     .when(blocked, F.lit(0))
                     .when(F.coalesce(waiting, F.lit(False)), F.lit(None))
                     .otherwise(F.lit(1)))
        state = cut_lineage(joined.select(*facts.columns, new_state.alias("_state")))
    elig = state.filter(F.col("_state") == 1)
    acc_period = elig.groupBy("anio", "quincena").agg(F.min("_pos").alias("_p_acc"))
    acc_totals = elig.groupBy(*TOTALS).agg(F.min("_pos").alias("_t_acc"))
    final = state.join(acc_period, ["anio", "quincena"], "left").join(acc_totals, list(TOTALS), "left")
    code = (F.when(F.col("bad_width"), F.lit(ERR_BAD_WIDTH))
            .when(F.col("no_payroll"), F.lit(ERR_NO_PAYROLL))
            .when(F.col("_p_acc") < F.col("_pos"), F.lit(ERR_PERIOD_LOADED))
            .when(F.col("too_many"), F.lit(ERR_TOO_MANY_KNOWN))
            .when(F.col("_t_acc") < F.col("_pos"), F.lit(ERR_SAME_TOTALS))
            .otherwise(F.lit(0)))
    return final.filter(F.col("_pos") > 0).select(
                        "source_file", "anio", "quincena", code.alias("codigoerror"),
                        "total_empleados", "total_monto", "total_descs", "total_no_emp",
                        "monto_no_emp")


def latest_accepted_control(decisions: DataFrame) -> DataFrame:
    """The control row of the last accepted file (highest anio, quincena, source_file)."""
    accepted = decisions.filter(F.col("codigoerror") == 0)
    latest = accepted.agg(F.max_by(F.struct("source_file", "total_empleados", "total_monto",
                                            "total_descs", "total_no_emp", "monto_no_emp"),
                                   F.struct("anio", "quincena", "source_file")).alias("c"))
    return latest.select("c.*").filter(F.col("source_file").isNotNull())


def mark_transferred(totals: DataFrame, fees: DataFrame, split: DataFrame) -> DataFrame:
    """Pay rows of committed regular and contractor batches flagged as paid by a
    transfer of the same period, with the paying account of the latest matching row."""
    order = F.struct("source_file", "row_no")
    known = (split.filter(F.col("known") & F.col("id_empleado").isNotNull())
             .groupBy("anio", "quincena", F.col("id_empleado").cast("string").alias("payee"))
             .agg(F.max_by("num_cuenta", order).alias("referencia")))
    anyone = (split.filter(F.col("id_empleado").isNotNull())
              .groupBy("anio", "quincena", F.col("id_empleado").cast("string").alias("payee"))
              .agg(F.max_by("num_cuenta", order).alias("referencia")))
    employees = totals.filter(F.col("nomina") == REGULAR).select(
        "ctrl_idx", "anio", "quincena", F.col("id_empleado").cast("string").alias("payee"))
    contractors = fees.select("ctrl_idx", "anio", "quincena",
                              trim_blanks("identificador").alias("payee"))
    emp = employees.join(known, ["anio", "quincena", "payee"], "left")
    con = contractors.join(anyone, ["anio", "quincena", "payee"], "left")
    both = emp.unionByName(con)
    return both.select("ctrl_idx", "payee", F.col("referencia").isNotNull().alias("pago_trf"),
                       "referencia")


def transfers_by_payee(clean: DataFrame) -> DataFrame:
    """Per (anio, quincena, id): amount transferred and number of transfer rows."""
    return (clean.filter(F.col("id_empleado").isNotNull())
            .groupBy("anio", "quincena", "id_empleado")
            .agg(sum_money("monto").alias("transferido"), F.count(F.lit(1)).alias("n_transfers")))


def payment_differences(totals: DataFrame, clean: DataFrame) -> DataFrame:
    """Committed regular pay rows whose net pay differs from what transfers paid."""
    regular = totals.filter(F.col("nomina") == REGULAR)
    paid = transfers_by_payee(clean)
    joined = regular.join(paid, ["anio", "quincena", "id_empleado"], "left")
    zero = F.lit(0).cast("decimal(18,2)")
    out = joined.select("ctrl_idx", "id_empleado", "liquido",
                        F.coalesce("transferido", zero).alias("transferido"),
                        F.coalesce("n_transfers", F.lit(0)).cast("bigint").alias("n_transfers"))
    return out.filter(F.col("liquido") != F.col("transferido")).withColumn(
        "diferencia", (F.col("liquido") - F.col("transferido")).cast("decimal(18,2)"))


def payees_without_transfer(totals: DataFrame, clean: DataFrame) -> DataFrame:
    """Committed regular pay rows with no transfer row of the same id and period."""
    regular = totals.filter(F.col("nomina") == REGULAR)
    paid = clean.select("anio", "quincena", "id_empleado").filter(F.col("id_empleado").isNotNull())
    return regular.join(paid, ["anio", "quincena", "id_empleado"], "left_anti").select(
        "ctrl_idx", "id_empleado", "liquido")


def distinct_payees(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct payees and accounts per month (HyperLogLog++ sketches,
    so partial aggregates merge across partitions and files)."""
    return (clean.withColumn("mes", month_of_period("quincena"))
            .groupBy("anio", "mes")
            .agg(F.approx_count_distinct("id_empleado", relative_error).alias("payees"),
                 F.approx_count_distinct(trim_blanks("num_cuenta"), relative_error).alias("accounts")))
