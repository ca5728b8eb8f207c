"""Jobs over cheque registers, issued cheques and their states."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conciliar.functions.codes import REGULAR
from conciliar.operators import cheques as chq
from conciliar.operators import transfers as trf
from conciliar.operators.ledger import committed_batches
from conciliar.plans.context import Payroll
from conciliar.session import cut_lineage
from conciliar.sources.store import Store

#: The stored table of issued cheques.
ISSUED = "issued_cheques"

CHEQUE_REGISTER_CLEAN_SQL = """
SELECT source_file, row_no,
       coalesce(
         CASE WHEN regexp_full_match(trim(fec_cheque), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN TRY_STRPTIME(trim(fec_cheque), '%d/%m/%Y') END,
         CASE WHEN regexp_full_match(trim(fec_cheque), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN TRY_STRPTIME(trim(fec_cheque), '%d-%m-%Y') END)::DATE AS fec_cheque,
       coalesce(id_empleado, 0) AS id_empleado, num_cheque, coalesce(num_poliza, 0) AS num_poliza,
       round(CAST(monto AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS monto
FROM cheque_register
WHERE idx IS NOT NULL AND fec_cheque IS NOT NULL AND nombre IS NOT NULL
  AND NOT regexp_matches(nombre, '(?i)(J.U.D.|JEFE)')
"""

NEW_CHEQUES_SQL = """
WITH c AS (""" + CHEQUE_REGISTER_CLEAN_SQL + """)
SELECT * FROM c
WHERE fec_cheque IS NOT NULL AND source_file = (
  SELECT min(source_file) FROM c AS e
  WHERE e.fec_cheque = c.fec_cheque AND e.num_cheque IS NOT DISTINCT FROM c.num_cheque)
"""


def cheque_register_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows without signature or incomplete rows, typed."""
    return Payroll(spark, tables_dir).cheques_clean


def new_cheques(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered cheques not held by an earlier register file."""
    return chq.new_cheques(Payroll(spark, tables_dir).cheques_clean)


def cheque_status_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered cheque's state from the movements that cash or return it."""
    p = Payroll(spark, tables_dir)
    return chq.cheque_status(p.cheques_clean, p.new_short)


def cheque_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cheque's state after every statement file that changes it."""
    p = Payroll(spark, tables_dir)
    return chq.cheque_state_history(p.cheques_clean, p.new_short)


def outstanding_cheques(spark: SparkSession, tables_dir: str, as_of="2024-12-31") -> DataFrame:
    """Registered cheques not yet cashed, with age in days."""
    p = Payroll(spark, tables_dir)
    status = chq.cheque_status(p.cheques_clean, p.new_short)
    return chq.outstanding_cheques(p.cheques_clean, status, as_of)


def payees_without_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed regular payees with no bank on record: paid by cheque."""
    return Payroll(spark, tables_dir).without_bank


def cheques_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed regular batch: payees without a bank and payees without a transfer."""
    p = Payroll(spark, tables_dir)
    batches = committed_batches(p.t.payroll_batches).filter(
        F.col("nombre_nomina") == REGULAR).select("ctrl_idx", "anio", "quincena")
    no_bank = p.without_bank.groupBy("ctrl_idx").agg(F.count(F.lit(1)).alias("n_without_bank"))
    no_trf = trf.payees_without_transfer(p.amounts, p.clean_transfers).groupBy("ctrl_idx").agg(
        F.count(F.lit(1)).alias("n_without_transfer"))
    out = batches.join(no_bank, "ctrl_idx", "left").join(no_trf, "ctrl_idx", "left")
    return out.select("ctrl_idx", "anio", "quincena",
                      F.coalesce("n_without_bank", F.lit(0)).cast("bigint").alias("n_without_bank"),
                      F.coalesce("n_without_transfer", F.lit(0)).cast("bigint").alias("n_without_transfer"))


def cheque_issue(spark: SparkSession, tables_dir: str, start: int = 1000, today=None,
                 store_dir: str | None = None) -> DataFrame:
    """Cheques numbered consecutively for payees without a bank.

    Given ``store_dir``, they are stored there once, however often the same start is asked
    for.  A request that needs a number of a registered or stored cheque is refused whole.
    """
    p = Payroll(spark, tables_dir)
    issued = p.issued(start, today or datetime.date.today())
    if store_dir is None:
        return issued
    store, label = Store(spark, store_dir), f"cheques from {start}"
    if not store.is_done(label):
        issued = cut_lineage(issued)
        stored = store.read(ISSUED, issued.schema).filter(F.col("estado") != chq.CANCELLED)
        used = p.cheques_clean.select("num_cheque").unionByName(stored.select("num_cheque"))
        clash = chq.cheque_range_clash(used, start, issued.count()).agg(F.min("num_cheque"), F.max("num_cheque")).first()
        if clash[0] is not None:
            raise ValueError(f"cheque numbers from {clash[0]} to {clash[1]} are in use")
        run = store.begin(label)
        run.write(ISSUED, issued, F.lit(start))
        run.publish()
    return store.read(ISSUED, issued.schema, spark.range(start, start + 1).withColumnRenamed("id", "part"))


def cheque_range_check(spark: SparkSession, tables_dir: str, start: int = 1000) -> DataFrame:
    """Requested cheque numbers already used in the registers."""
    p = Payroll(spark, tables_dir)
    count = p.without_bank.count()
    return chq.cheque_range_clash(p.cheques_clean, start, count)
