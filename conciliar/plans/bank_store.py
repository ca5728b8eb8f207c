"""The bank's side kept over successive runs: movements, transfers, cheques and load attempts.

A run sees its own files and what earlier runs stored, nothing else.  Movements lie in parts
by their number, so looking for repeats reads only the parts that the new numbers fall
into.  Everything a run stores, its attempt log included, counts at once when it is published.
"""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conciliar.functions import sum_money
from conciliar.operators import cheques as chq
from conciliar.operators import ledger as led
from conciliar.operators import reconcile as rec
from conciliar.operators import statements as stm
from conciliar.operators import transfers as trf
from conciliar.plans import loads
from conciliar.plans.context import Payroll
from conciliar.session import cut_lineage, scratch_folder
from conciliar.sources.store import Run, Store, hashed_part

SHORT, LONG = "movements", "long_movements"
TAGS, TRANSFERS, CONTROLS, PAID = "deposit_tags", "transfers", "transfer_controls", "paid_rows"
CHEQUES, STATES, ATTEMPTS = "cheques", "cheque_states", "bank_loads"
#: The landed tables, with the order in which their files are loaded.
FILES = {"statement_rows": ["source_file"], "statement_lines": ["source_file"],
         "transfer_rows": ["anio", "quincena", "source_file"], "cheque_register": ["source_file"]}


class Outcome(NamedTuple):
    """Files handled by a load: source_file and codigoerror."""

    kind: str
    files: DataFrame


def _attempts(store: Store) -> DataFrame:
    """One row per file and run that handled it."""
    columns = "nombre_archivo string, tipo_carga string, codigoerror int"
    log = led.record_bank_loads(store.spark.createDataFrame([], columns), "", datetime.datetime.now())
    return store.read(ATTEMPTS, log.schema)


def _movements(store: Store, run: Run, table: str, files: DataFrame, movements: DataFrame) -> tuple[Outcome, DataFrame]:
    """Store the movements that neither an earlier run nor an earlier file holds.

    A file loaded before adds nothing, not even its movements without a number.
    """
    loaded = _attempts(store).filter("codigoerror = 0").select(F.col("nombre_archivo").alias("source_file"))
    movements = movements.join(loaded, "source_file", "left_anti").select(*movements.columns)
    part = F.coalesce(hashed_part("movto"), F.lit(0))
    history = store.read(table, movements.schema, movements.select(part.alias("part")))
    kept = cut_lineage(stm.new_movements(movements, history.select("movto", "fecha_val")))
    run.write(table, kept, part)
    counts = kept.groupBy("source_file").agg(F.count("*").alias("n"))
    outcome = files.join(counts, "source_file", "left").select(
        "source_file", F.when(F.col("n").isNull(), stm.ERR_NOTHING_NEW).otherwise(0).alias("codigoerror"))
    return Outcome(loads.STATEMENTS, outcome), kept


def _tag_deposits(store: Store, run: Run, fresh: DataFrame, funding: DataFrame) -> None:
    """Tag the credits that fund a payroll, those that earlier runs stored untagged included."""
    place = ["source_file", "row_no"]
    tag_columns = [*place, "ctrl_idx", "etiqueta"]
    found = lambda movements: rec.match_deposits(movements, funding).select(*tag_columns).distinct()
    schema = found(fresh).schema
    untagged = store.read(SHORT, fresh.schema).join(store.read(TAGS, schema), place, "left_anti")
    run.write(TAGS, found(fresh.unionByName(untagged)), F.lit(0))


def _update_cheque_states(store: Store, run: Run, cheques: DataFrame, movements: DataFrame) -> None:
    """Give new cheques their state, and stored ones that a new movement cashes or returns."""
    moved = chq.cheque_movements(movements).select(F.col("cheque").alias("num_cheque"))
    stored = store.read(CHEQUES, cheques.schema).select("num_cheque").join(moved, "num_cheque", "left_semi")
    touched = cheques.select("num_cheque").unionByName(stored)
    history = store.read(SHORT, movements.schema).unionByName(movements)
    run.upsert(STATES, cut_lineage(chq.cheque_status(touched, history)), ["num_cheque"])


def load(store: Store, p: Payroll, label: str, user: str = "batch", now=None) -> None:
    """Load the bank files of ``p`` as one run, unless a run of this name is complete."""
    if store.is_done(label):
        return
    run, t = store.begin(label), p.t
    names = lambda rows: rows.select("source_file").distinct()
    short, movements = _movements(store, run, SHORT, names(t.statement_rows), p.short_movements)
    long, _ = _movements(store, run, LONG, names(t.statement_lines), p.long_movements)
    _tag_deposits(store, run, movements, p.funding)

    columns = "source_file string, anio int, quincena string, total_empleados long, total_monto decimal(18,2), " \
              "total_descs long, total_no_emp long, monto_no_emp decimal(18,2)"
    controls = store.spark.createDataFrame([], columns)
    decided = cut_lineage(trf.decide_transfer_files(t.transfer_rows, t.staff, t.payroll_batches, store.read(CONTROLS, controls.schema)))
    accepted = decided.filter("codigoerror = 0")
    run.write(CONTROLS, accepted.select(*controls.columns), F.lit(0))
    transfers = p.split.join(accepted.select("source_file"), "source_file", "left_semi")
    run.write(TRANSFERS, transfers, F.col("anio") * 100 + F.col("quincena").cast("int"))
    paid = trf.mark_transferred(p.amounts, p.fees, transfers).filter("pago_trf")
    run.upsert(PAID, cut_lineage(paid), ["ctrl_idx", "payee"])

    registers = cut_lineage(chq.register_load(t.cheque_register, p.cheques_clean).select("source_file", "codigoerror"))
    clean = p.cheques_clean.join(registers.filter("codigoerror = 0"), "source_file", "left_semi")
    known = store.read(CHEQUES, clean.schema).select(F.col("fec_cheque").alias("_date"), F.col("num_cheque").alias("_number"))
    cheques = cut_lineage(chq.new_cheques(clean).join(
        known, (F.col("fec_cheque") == F.col("_date")) & F.col("num_cheque").eqNullSafe(F.col("_number")), "left_anti"))
    run.write(CHEQUES, cheques.select(*clean.columns), F.lit(0))
    _update_cheque_states(store, run, cheques, movements)

    handled = [short, long, Outcome(loads.TRANSFERS, decided), Outcome(loads.CHEQUES, registers)]
    attempts = None
    for kind, files in handled:
        rows = files.select(F.col("source_file").alias("nombre_archivo"), F.lit(kind).alias("tipo_carga"), "codigoerror")
        attempts = rows if attempts is None else attempts.unionByName(rows)
    run.write(ATTEMPTS, led.record_bank_loads(attempts, user, now or datetime.datetime.now()), F.lit(0))
    run.publish()


def load_landed(spark: SparkSession, tables_dir: str, store_dir: str, table: str) -> None:
    """Load the files of one landed table; files loaded before add nothing."""
    p = Payroll(spark, tables_dir)
    for other in FILES:
        if other != table:
            p.t.put(other, getattr(p.t, other).limit(0))
    load(Store(spark, store_dir), p, f"{table} {datetime.datetime.now().isoformat()}")


def contents(store: Store, p: Payroll) -> DataFrame:
    """What is stored from every bank file that a run has handled."""
    # A file that was loaded once stays loaded, whatever offering it again gives.
    files = _attempts(store).groupBy(F.col("nombre_archivo").alias("source_file"), "tipo_carga").agg(
        F.when(F.min("codigoerror") == 0, 0).otherwise(F.max_by("codigoerror", "fecha_carga")).alias("codigoerror"))
    stored = []
    for table, rows, amount in ((SHORT, p.short_movements, "cargo + abono"), (LONG, p.long_movements, "cargo + abono"),
                                (TRANSFERS, p.split, "monto"), (CHEQUES, p.cheques_clean, "monto")):
        value = F.expr(" + ".join(f"coalesce({c}, 0)" for c in amount.split(" + "))).alias("value")
        stored.append(store.read(table, rows.schema).select("source_file", value))
    sums = stored[0].unionByName(stored[1]).unionByName(stored[2]).unionByName(stored[3]).groupBy("source_file").agg(
        F.count("*").alias("n_filas"), sum_money("value").alias("importe"))
    tags = store.read(TAGS, store.spark.createDataFrame([], "source_file string, row_no long, ctrl_idx long, etiqueta string").schema)
    deposits = store.read(SHORT, p.short_movements.schema).join(tags, ["source_file", "row_no"], "left_semi").groupBy("source_file").agg(
        F.count("*").alias("n_depositos"))
    return (files.join(sums, "source_file", "left").join(deposits, "source_file", "left").select(
        "source_file", "tipo_carga", F.col("codigoerror").cast("int").alias("codigoerror"),
        F.coalesce("n_filas", F.lit(0).cast("long")).alias("n_filas"), F.coalesce("importe", F.lit(0)).cast("decimal(18,2)").alias("importe"),
        F.coalesce("n_depositos", F.lit(0).cast("long")).alias("n_depositos")))


def bank_store_contents(spark: SparkSession, tables_dir: str, runs: int = 4, store_dir: str | None = None) -> DataFrame:
    """Load all bank files in ``runs`` runs, each against what earlier ones stored, and report what is stored."""
    store = Store(spark, store_dir or scratch_folder(spark, "bank-store"))
    whole = Payroll(spark, tables_dir)
    turn = {}
    for table, order in FILES.items():
        # One row per file: the list grows with the number of periods only.
        files = getattr(whole.t, table).groupBy("source_file").agg(*[F.first(c).alias(c) for c in order if c != "source_file"], F.lit(0))
        turn[table] = cut_lineage(files.select("source_file", F.ntile(runs).over(Window.orderBy(*order)).alias("turn")))
    for number in range(1, runs + 1):
        p = Payroll(spark, tables_dir)
        for table in FILES:
            mine = turn[table].filter(F.col("turn") == number).select("source_file")
            p.t.put(table, getattr(whole.t, table).join(mine, "source_file", "left_semi"))
        load(store, p, f"bank {number} of {runs}")
    return contents(store, whole)
