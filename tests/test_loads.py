"""Load jobs that write: reruns after a stop, one ledger for all loads, tags without repeats."""

import os

import pytest

from conciliar.operators import roster as ros
from conciliar.plans import cheques
from conciliar.plans.context import Payroll
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def tables_without(spark, folder, target, **kept):
    """The tables of ``folder`` below ``target``; of the named ones only the rows that fit their condition."""
    for name in os.listdir(folder):
        table = name.removesuffix(".parquet")
        if table in kept:
            spark.read.parquet(f"{folder}/{name}").where(kept[table]).write.parquet(f"{target}/{name}")
        else:
            os.symlink(f"{folder}/{name}", f"{target}/{name}")
    return str(target)


def test_cheques_are_issued_once_and_only_with_free_numbers(spark, small, tmp_path):
    issue = lambda start: cheques.cheque_issue(spark, small, start, store_dir=str(tmp_path))
    taken = Payroll(spark, small).cheques_clean.selectExpr("min(num_cheque)").first()[0]
    with pytest.raises(ValueError, match=f"from {taken} to"):
        issue(taken)
    free = 10**9
    first = rows_of(issue(free))
    assert first and [r[0] for r in first] == list(range(free, free + len(first)))
    assert rows_of(issue(free)) == first
    with pytest.raises(ValueError, match=f"from {free + len(first) - 1} to"):
        issue(free + len(first) - 1)
    assert spark.read.parquet(f"{tmp_path}/{cheques.ISSUED}").count() == len(first)


def test_change_taken_back_leaves_the_master_as_it_was(spark, small):
    p = Payroll(spark, small)
    first = p.t.staff.limit(1).collect()[0]
    rows = [(f"f{q}", q, 2024, f"{q:02}", "Compuesta", first.id_empleado, post) for q, post in ((1, "B"), (2, first.id_puesto))]
    given = spark.createDataFrame(rows, "source_file string, row_no long, anio int, quincena string, nomina string, "
                                        "id_empleado long, id_puesto string")
    typed = p.typed.limit(0).unionByName(given, allowMissingColumns=True)
    batches = spark.sql("SELECT id ctrl_idx, 2024 anio, lpad(id, 2, '0') quincena, 'Compuesta' nombre_nomina, true carga_completa, "
                        "false reg_cancelado, date'2024-01-15' fec_pago FROM range(1, 3)")
    back = ros.apply_changes(p.t.staff, typed, batches).where(f"id_empleado = {first.id_empleado}").first()
    assert back == first
    once = ros.apply_changes(p.t.staff, typed, batches.where("ctrl_idx = 1")).where(f"id_empleado = {first.id_empleado}").first()
    assert once.id_puesto == "B"
