"""Column expressions on small hand-built rows, odd values included."""

from pyspark.sql import functions as F

from conciliar import functions as X
from conciliar.functions.dates import CHEQUE_DATES, ROSTER_DATES


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_format_money(spark):
    rows = spark.createDataFrame([(1234.5,), (0.0,), (-0.5,), (None,), (123456789012.0,)], "v double")
    got = [r["r"] for r in rows.select(X.format_money("v").alias("r")).collect()]
    assert got == ["      1,234.50", "           .00", "          -.50", None, "123,456,789,012.00"]


def test_money_rounds_half_up(spark):
    assert str(one(spark, X.money("v"), 1.005, "v double")) == "1.01"
    assert str(one(spark, X.money("v"), 2.675, "v double")) == "2.68"


def test_lenient_numbers(spark):
    assert one(spark, X.lenient_long("v"), " 200001") == 200001
    assert one(spark, X.lenient_long("v"), "20.5") is None
    assert one(spark, X.lenient_long("v"), "") is None
    assert one(spark, X.lenient_truncated_int("v"), "12.7") == 12
    assert one(spark, X.lenient_truncated_int("v"), "abc") is None
    assert str(one(spark, X.lenient_money("v", allow_commas=True), "1,234.567")) == "1234.57"


def test_lenient_dates(spark):
    import datetime
    assert one(spark, X.lenient_date("v", ROSTER_DATES), "05/06/2024") == datetime.date(2024, 6, 5)
    assert one(spark, X.lenient_date("v", ROSTER_DATES), "5-6-2024") == datetime.date(2024, 6, 5)
    assert one(spark, X.lenient_date("v", ROSTER_DATES), "2024-06-05") == datetime.date(2024, 6, 5)
    assert one(spark, X.lenient_date("v", ROSTER_DATES), "31/02/2024") is None
    assert one(spark, X.lenient_date("v", ROSTER_DATES), "5/6/2024 x") is None
    assert one(spark, X.lenient_date("v", CHEQUE_DATES), "5/6/2024") is None
    assert one(spark, X.serial_or_date("v"), "45303") == datetime.date(2024, 1, 12)


def test_movement_codes_and_cheques(spark):
    rows = spark.createDataFrame(
        [("Cheque Camara:0123", 50.0, 0.0), ("Devolucion Propio:123", 0.0, 50.0),
         ("ABONO LIQUIDACION", 0.0, 10.0), ("REF:ABC", 0.0, 10.0), ("Cheque Propio:77", 5.0, 0.0),
         ("cheque camara:9", 5.0, 0.0), ("COMISION", 3.0, 0.0)],
        "c string, cargo double, abono double")
    got = [(r["code"], r["chq"]) for r in rows.select(
        X.classify_movement("c", "cargo", "abono").alias("code"),
        X.cheque_number("c").alias("chq")).collect()]
    assert got == [("875", 123), ("874", 123), ("880", 0), ("", None), ("439", 77), ("", 9), ("", 0)]


def test_payment_method(spark):
    rows = spark.createDataFrame([("001", None), (None, 7), ("001", 7), (None, None), ("  ", None)],
                                 "a string, c long")
    got = [r["m"] for r in rows.select(X.payment_method("a", "c").alias("m")).collect()]
    assert got == ["TRF", "CHE", "7", "SIN REF", "SIN REF"]


def test_text_after_tag(spark):
    assert one(spark, X.text_after_tag("v", "CONCEPTO:"), "NOM BENEF: PEÑA  CONCEPTO: PAGO") == "PAGO"
    assert one(spark, X.text_after_tag("v", "CUENTA:"), "NOM BENEF: X") is None


def test_month_of_period(spark):
    assert one(spark, X.month_of_period("v"), "01") == "01"
    assert one(spark, X.month_of_period("v"), "24") == "12"
