"""Roster operators on small hand-built tables (names and values are made up for the tests)."""

import datetime
import random

from pyspark.sql import functions as F

from conciliar.operators import payroll as pay
from conciliar.operators import roster as ros
from conciliar.schemas import AMOUNT_FIELDS, ASSIGNMENT_FIELDS, PERSONAL_FIELDS

D = datetime.date
ROSTER_COLS = ["source_file", "row_no", "anio", "quincena", "nomina", "id_empleado",
               *PERSONAL_FIELDS, *ASSIGNMENT_FIELDS]


def roster(spark, rows):
    """rows: (file, row_no, quincena, nomina, id, {field: text})."""
    data = []
    for f, r, q, nomina, ident, values in rows:
        data.append((f, r, 2024, q, nomina, ident,
                     *[values.get(c) for c in (*PERSONAL_FIELDS, *ASSIGNMENT_FIELDS)],
                     100.0, 20.0, 80.0))
    schema = ", ".join([f"{c} string" if c not in ("row_no", "anio") else f"{c} {'long' if c == 'row_no' else 'int'}"
                        for c in ROSTER_COLS] + [f"{a} double" for a in AMOUNT_FIELDS])
    return ros.type_roster(spark.createDataFrame(data, schema))


def staff(spark, rows):
    """rows: (id, activo, fecha_baja, {field: value})."""
    typed = {"fec_nac": "date", "fec_alta_empleado": "date", "fec_antiguedad": "date",
             "dias_lab": "int", "ahorr_soli_porc": "double"}
    cols = ["id_empleado", *PERSONAL_FIELDS, "activo", "fecha_baja", *ASSIGNMENT_FIELDS]
    schema = ", ".join(["id_empleado long"] + [f"{c} {typed.get(c, 'string')}" for c in PERSONAL_FIELDS]
                       + ["activo boolean", "fecha_baja date"]
                       + [f"{c} string" for c in ASSIGNMENT_FIELDS])
    data = [(i, *[v.get(c) for c in PERSONAL_FIELDS], a, b, *[v.get(c) for c in ASSIGNMENT_FIELDS])
            for i, a, b, v in rows]
    return spark.createDataFrame(data, schema).select(*cols)


def batches(spark, rows):
    return spark.createDataFrame(
        [(idx, 2024, q, t, True, False, D(2024, 1, 15)) for idx, q, t in rows],
        "ctrl_idx long, anio int, quincena string, nombre_nomina string, carga_completa boolean,"
        " reg_cancelado boolean, fec_pago date")


def test_audit_ignores_nulls_on_either_side(spark):
    st = staff(spark, [(1, True, None, {"calle": "A", "curp": "X", "nombre": "ANA "})])
    ro = roster(spark, [("f", 2, "01", "Compuesta", "1",
                         {"calle": "B", "colonia": "C", "curp": None, "nombre": "ANA"})])
    hires = ros.new_hires(ro, st, batches(spark, [(10, "01", "Compuesta")]))
    got = ros.change_audit(ro, st, hires, batches(spark, [(10, "01", "Compuesta")])).collect()
    assert [(r["campo"], r["valor_inicial"], r["valor_final"], r["ctrl_idx"]) for r in got] == [
        ("calle", "A", "B", 10)]


def test_audit_compares_former_staff_with_the_row_they_came_back_with(spark):
    st = staff(spark, [(1, False, D(2023, 5, 1), {"calle": "OLD"})])
    ro = roster(spark, [("f", 2, "01", "Compuesta", "1", {"calle": "A"}), ("g", 2, "02", "Compuesta", "1", {"calle": "B"})])
    b = batches(spark, [(10, "01", "Compuesta"), (11, "02", "Compuesta")])
    got = ros.change_audit(ro, st, ros.new_hires(ro, st, b), b).collect()
    assert [(r.ctrl_idx, r.campo, r.valor_inicial, r.valor_final) for r in got] == [(11, "calle", "A", "B")]


def test_assignment_history_equals_a_plain_replay(spark):
    rng = random.Random(4)
    rows = [(f"f{q:02}", r, f"{q:02}", "Compuesta", str(rng.randrange(8)),
             {"id_puesto": rng.choice(["A", "A", "B", None]), "n_puesto": rng.choice(["X", "X", None])})
            for q in (1, 2, 3, 5, 6, 7, 8) for r in range(2, 9)]
    rows += [("f04", 2, "04", "Compuesta", "1", {"id_puesto": "Z"})]  # never committed, so no period
    b = batches(spark, [(q, f"{q:02}", "Compuesta") for q in (1, 2, 3, 5, 6, 7, 8, 9)])
    spans, last, value = [], {}, {}
    for n, q in enumerate(("01", "02", "03", "05", "06", "07", "08")):
        first = {}
        for row in rows:
            if row[2] == q:
                first.setdefault(int(row[4]), row[5])
        for i, fields in first.items():
            post = tuple(fields[f] or value.get((i, f)) for f in ("id_puesto", "n_puesto"))
            value.update({(i, "id_puesto"): post[0], (i, "n_puesto"): post[1]})
            if i in last and last[i][0] == n - 1 and last[i][1][3:] == list(post):
                last[i][1][1:3] = [q, last[i][1][2] + 1]
                last[i] = (n, last[i][1])
            else:
                last[i] = (n, [q, q, 1, *post])
                spans.append((i, last[i][1]))
    got = ros.assignment_history(roster(spark, rows), b).collect()
    assert sorted(((r.id_empleado, r.desde[5:], r.hasta[5:], r.n_periodos, r.id_puesto, r.n_puesto) for r in got), key=repr) == sorted(
        ((i, *s) for i, s in spans), key=repr)


def test_master_changes_in_one_run_or_period_by_period(spark):
    st = staff(spark, [(1, True, None, {"calle": "A "}), (2, False, D(2023, 5, 1), {"calle": "B"}), (3, True, None, {})])
    ro = roster(spark, [("a", 2, "01", "Compuesta", "1", {"calle": "N"}), ("a", 3, "01", "Compuesta", "2", {"calle": "C"}),
                        ("a", 4, "01", "Compuesta", "4", {"calle": "D"}), ("a", 5, "01", "Compuesta", "4", {"calle": "E"}),
                        ("t", 2, "01", "Finiquitos", "4", {}), ("t", 3, "01", "Finiquitos", "3", {}), ("t", 4, "01", "Finiquitos", "9", {}),
                        ("b", 2, "02", "Compuesta", "4", {"calle": "F"}), ("b", 3, "02", "Compuesta", "2", {"calle": "G"})])
    periods = spark.createDataFrame([(2024, "01", D(2024, 1, 15)), (2024, "02", D(2024, 1, 31))], "anio int, quincena string, fecha_fin date")
    b = batches(spark, [(1, "01", "Compuesta"), (2, "01", "Finiquitos"), (3, "02", "Compuesta")])
    state = lambda df: {r.id_empleado: (r.activo, r.fecha_baja, r.calle) for r in df.collect()}

    def merged(master, quincenas):
        changes = ros.master_changes(ro.filter(F.col("quincena").isin(quincenas)), master, b, periods)
        return master.join(changes, "id_empleado", "left_anti").unionByName(changes)

    expected = {1: (True, None, "A "), 2: (True, None, "C"), 3: (False, D(2024, 1, 15), None), 4: (True, None, "F")}
    assert state(merged(st, ["01", "02"])) == expected
    assert state(merged(merged(st, ["01"]), ["02"])) == expected


def test_rehire_only_on_a_matching_inactive_id(spark):
    st = staff(spark, [(9, False, D(2023, 5, 1), {}), (1, True, None, {})])
    ro = roster(spark, [("f", 2, "01", "Compuesta", "10", {}), ("f", 3, "01", "Compuesta", "1", {})])
    assert ros.rehire_check(ro, st).count() == 0
    ro9 = roster(spark, [("f", 2, "01", "Compuesta", " 9", {})])
    got = ros.rehire_check(ro9, st).first()
    assert (got["id_empleado"], got["codigoerror"], got["fecha_baja"]) == (9, 704, D(2023, 5, 1))


def test_termination_ends_at_period_end(spark):
    st = staff(spark, [(5, True, None, {})])
    ro = roster(spark, [("t", 2, "02", "Finiquitos", "5", {}), ("t", 3, "02", "Finiquitos", "77", {})])
    periods = spark.createDataFrame([(2024, "02", "01", D(2024, 1, 16), D(2024, 1, 31))],
                                    "anio int, quincena string, mes string, fecha_ini date, fecha_fin date")
    b = batches(spark, [(11, "02", "Finiquitos")])
    hires = ros.new_hires(ro, st, b)
    got = [tuple(r) for r in ros.terminations(ro, st, hires, b, periods, D(2024, 3, 1)).collect()]
    assert got == [(5, False, D(2024, 1, 31))]


def test_concept_discovery_prefers_earning_name(spark):
    lines = spark.createDataFrame(
        [("f", 1, 2024, "01", 7, " BONO ", 7, "OTRO"), ("f", 2, 2024, "01", 1, "SUELDO", None, None),
         ("f", 3, 2024, "01", 8, "  ", 8, "Nuevo")],
        "source_file string, row_no long, anio int, quincena string, id_concepto long,"
        " nombre_concepto string, id_concepto1 long, nombre_concepto1 string")
    catalog = spark.createDataFrame([(1, "SUELDO")], "id_concepto long, nombre_concepto string")
    got = sorted(tuple(r) for r in pay.discover_concepts(lines, catalog).collect())
    assert got == [(7, "BONO"), (8, "Nuevo")]


def test_roster_size_counts_identical_rows(spark):
    ro = roster(spark, [("f", 2, "01", "Compuesta", "3", {}), ("f", 3, "01", "Compuesta", "3", {}),
                        ("f", 4, "01", "Compuesta", "", {}), ("f", 5, "01", "Compuesta", "", {})])
    got = [tuple(r) for r in ros.roster_size_check(ro).collect()]
    assert got == [("f", 3, 2, 706)]
