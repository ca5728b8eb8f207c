"""Operators on small hand-built tables (the values are made up for the tests)."""

import datetime

from pyspark.sql import functions as F

from conciliar.operators import cheques as chq
from conciliar.operators import reconcile as rec
from conciliar.functions import cheque_number
from conciliar.operators import statements as stm
from conciliar.operators import transfers as trf
from conciliar.operators.numbering import forward_fill, number_rows, range_of

D = datetime.date


def test_number_rows_is_whole_over_many_partitions(spark):
    df = spark.range(0, 2_000_000, numPartitions=16).select((F.col("id") % 2).alias("g"), "id")
    df = df.repartition(16)
    got = number_rows(df, ["id"], ["g"], slices=[range_of("id")], name="n", start=5)
    wrong = (F.col("n") != F.floor(F.col("id") / 2) + 5).cast("int")
    assert got.agg(F.count("*"), F.sum(wrong), F.countDistinct("g", "n")).first() == (2_000_000, 0, 2_000_000)


def test_forward_fill_is_whole_over_many_partitions(spark):
    step = 150_001  # longer than a slice, so values are carried across empty slices
    df = spark.range(0, 1_000_000, numPartitions=16).select(
        F.lit("f").alias("g"), "id", F.when(F.col("id") % step == 5, F.col("id")).alias("v")).repartition(16)
    got = forward_fill(df, ["g"], ["id"], "v", "f", slices=[range_of("id")])
    last = F.when(F.col("id") >= 5, F.col("id") - F.pmod(F.col("id") - 5, F.lit(step)))
    assert got.count() == 1_000_000
    assert got.filter(~F.col("f").eqNullSafe(last)).count() == 0


def test_null_text_has_cheque_number_zero(spark):
    df = spark.createDataFrame([(None,), ("DEPOSITO",), ("Cheque Propio: 12",)], "c string")
    assert [r[0] for r in df.select(cheque_number("c")).collect()] == [0, 0, 12]


def _movements(spark, rows):
    return spark.createDataFrame(rows, "source_file string, row_no long, movto long, fecha_val date")


def _brute_new(rows):
    kept, hist = [], []
    for f in sorted({r[0] for r in rows}):
        part = [r for r in rows if r[0] == f]
        dates = [r[3] for r in part if r[3] is not None]
        lo, hi = (min(dates), max(dates)) if dates else (None, None)
        keep = [r for r in part if not (r[2] is not None and lo is not None and any(
            m == r[2] and lo <= d <= hi for m, d in hist))]
        kept += keep
        hist += [(r[2], r[3]) for r in keep if r[2] is not None and r[3] is not None]
    return sorted((r[0], r[1]) for r in kept)


def test_new_movements_uses_kept_history_only(spark):
    rows = [
        ("a", 1, 5, D(2024, 1, 1)), ("a", 2, 6, D(2024, 1, 7)),
        ("b", 1, 5, D(2024, 1, 3)), ("b", 2, 7, D(2024, 1, 5)), ("b", 3, 7, D(2024, 1, 5)),
        ("c", 1, 5, D(2024, 1, 3)), ("c", 2, 5, D(2024, 1, 9)),
        ("d", 1, None, D(2024, 1, 2)), ("d", 2, 6, None), ("e", 1, 6, D(2024, 1, 7)),
    ]
    got = stm.new_movements(_movements(spark, rows)).select("source_file", "row_no").collect()
    assert sorted((r[0], r[1]) for r in got) == _brute_new(rows)


def test_new_movements_random_against_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for f in range(8):
        for i in range(12):
            day = rnd.choice([None] + list(range(1, 20)))
            rows.append((f"f{f}", i, rnd.choice([None, 1, 2, 3, 4]),
                         None if day is None else D(2024, 1, day)))
    got = stm.new_movements(_movements(spark, rows)).select("source_file", "row_no").collect()
    assert sorted((r[0], r[1]) for r in got) == _brute_new(rows)


def test_control_totals_hand_case(spark):
    rows = spark.createDataFrame(
        [("f", 1, 2024, "01", 5, 1, "A1", 100.0, None, None, "x"),
         ("f", 2, 2024, "01", 5, 1, "A1", None, "N", None, "x"),
         ("f", 3, 2024, "01", 5, 9, "A9", 30.0, "N", None, "y"),
         ("f", 4, 2024, "01", 5, 1, None, 5.0, "M", None, "x")],
        "source_file string, row_no long, anio int, quincena string, n_cols int, id_empleado long,"
        " num_cuenta string, monto double, nota_desc string, id_emp long, emp_nombre string")
    staff = spark.createDataFrame([(1, True), (9, False)], "id_empleado long, activo boolean")
    got = trf.control_totals(trf.split_transfers(trf.clean_transfers(rows), staff)).first()
    assert (got["total_empleados"], str(got["total_monto"]), got["total_no_emp"],
            str(got["monto_no_emp"]), got["total_descs"]) == (2, "100.00", 1, "30.00", 2)


def test_deposit_band_edges_and_first_total_wins(spark):
    funding = spark.createDataFrame(
        [(1, "employees", "A", D(2024, 1, 31), 500.0), (2, "employees", "A", D(2024, 1, 31), 500.0)],
        "ctrl_idx long, kind string, etiqueta string, fec_pago date, total double"
    ).withColumn("total", F.col("total").cast("decimal(18,2)"))
    mv = spark.createDataFrame(
        [("s", i, 10 + i, d, 500.0, 0) for i, d in enumerate(
            [D(2024, 1, 15), D(2024, 1, 16), D(2024, 2, 5), D(2024, 2, 6)])],
        "source_file string, row_no long, movto long, fecha_val date, abono double, cheque long"
    ).withColumn("abono", F.col("abono").cast("decimal(18,2)"))
    got = rec.match_deposits(mv, funding).select("fecha_val", "ctrl_idx").collect()
    assert sorted((r[0], r[1]) for r in got) == [(D(2024, 1, 16), 1), (D(2024, 2, 5), 1)]


def test_cheque_issue_numbers_in_employee_order(spark):
    payees = spark.createDataFrame([(1, 30, 1.0), (1, 10, 2.0), (1, 20, 3.0), (2, 5, 4.0)],
                                   "ctrl_idx long, id_empleado long, liquido double")
    got = chq.issue_cheques(payees, 100, D(2024, 1, 1)).select("id_empleado", "num_cheque").collect()
    assert sorted((r[0], r[1]) for r in got) == [(5, 103), (10, 100), (20, 101), (30, 102)]


def test_cheque_status_latest_movement_wins(spark):
    clean = spark.createDataFrame([("r", 1, 123), ("r", 2, 124)],
                                  "source_file string, row_no long, num_cheque long")
    mv = spark.createDataFrame([("s1", 1, 1, "875", 123), ("s2", 1, 2, "874", 123)],
                               "source_file string, row_no long, movto long, codigo string, cheque long")
    got = {r["num_cheque"]: (r["estado"], r["movto"]) for r in chq.cheque_status(clean, mv).collect()}
    assert got == {123: ("devuelto", 2), 124: ("creado", None)}
    hist = chq.cheque_state_history(clean, mv).orderBy("source_file").collect()
    assert [(r["source_file"], r["estado"]) for r in hist] == [("s1", "cobrado"), ("s2", "devuelto")]
