"""Bank statements: short workbooks and fixed-width Latin-1 text, and which
movements are new."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conciliar.functions import (cheque_number, classify_movement, lenient_date, lenient_long,
                                 lenient_money, money, text_after_tag, trim_blanks)
from conciliar.functions.codes import PAYEE_DETAIL_CODES
from conciliar.functions.dates import ISO_DATES, STATEMENT_DATES
from conciliar.operators.numbering import forward_fill, range_of
from conciliar.schemas import LONG_STATEMENT_FIELDS, MOVEMENT_COLUMNS

ERR_NOTHING_NEW = 722
LATIN_1 = "ISO-8859-1"


def short_statement_movements(statement_rows: DataFrame) -> DataFrame:
    """Dated statement rows as movements: signed amount split into debit and
    credit, bank code and cheque number.  Repeated rows are all kept."""
    zero = F.lit(0).cast("decimal(18,2)")
    importe = money("importe")
    rows = statement_rows.select(
        "source_file", "row_no", "numero_cuenta",
        lenient_date("fecha_operacion", STATEMENT_DATES).alias("fecha_op"),
        lenient_date("fecha_aplicacion", STATEMENT_DATES).alias("fecha_val"),
        F.col("movimiento").alias("movto"), "concepto",
        F.when(importe < 0, -importe).otherwise(zero).alias("cargo"),
        F.when(importe >= 0, importe).otherwise(zero).alias("abono"),
        money("saldo").alias("saldo"),
        importe.alias("_importe"))
    rows = rows.filter(F.col("fecha_op").isNotNull())
    return rows.select(
        *[c for c in MOVEMENT_COLUMNS if c not in ("codigo", "cheque")],
        classify_movement("concepto", F.col("cargo"), F.col("_importe")).alias("codigo"),
        cheque_number("concepto").alias("cheque")).select(*MOVEMENT_COLUMNS)


def _cut(line, start: int, width: int):
    return trim_blanks(F.substring(line, start, width))


def long_statement_movements(statement_lines: DataFrame) -> DataFrame:
    """Movements assembled from fixed-width Latin-1 statement lines.

    A line whose first field is an ISO date opens a movement.  For transfer
    codes 212 and 213 the concept field of the undated lines up to the next movement
    carries the payee account ('CUENTA:') and name ('NOM BENEF:'; for 213 'CONCEPTO:'
    wins on the same line); the last value wins.  Text beyond that field and other
    undated lines are ignored.  Each line is tied to its movement by a distributed forward fill
    of the opening line number, so a large file is not scanned by one task.
    """
    text = statement_lines.select(
        "source_file", "line_no",
        F.rtrim(F.decode(F.col("line"), LATIN_1)).alias("text"))
    fields = {name: _cut(F.col("text"), start, width)
              for name, start, width in LONG_STATEMENT_FIELDS}
    opening = lenient_date(fields["fecha_op"], ISO_DATES)
    lines = text.withColumn("_fecha_op", opening).withColumn(
        "_opens", F.when(F.col("_fecha_op").isNotNull(), F.col("line_no")))
    lines = forward_fill(lines, ["source_file"], ["line_no"], "_opens", "_movement",
                         slices=[range_of("line_no")])

    def amount(c):
        return F.coalesce(lenient_money(F.when(c != "", c), allow_commas=True),
                          F.when(c == "", F.lit(0).cast("decimal(18,2)")))

    heads = lines.filter(F.col("_opens").isNotNull()).select(
        "source_file", "line_no",
        F.col("_fecha_op").alias("fecha_op"),
        lenient_date(fields["fecha_val"], ISO_DATES).alias("fecha_val"),
        F.when(fields["movto"] == "", F.lit(0).cast("bigint"))
        .otherwise(lenient_long(fields["movto"], allow_commas=True)).alias("movto"),
        fields["codigo"].alias("codigo"),
        fields["concepto"].alias("concepto"),
        amount(fields["cargo"]).alias("cargo"),
        amount(fields["abono"]).alias("abono"),
        lenient_money(fields["saldo"], allow_commas=True).alias("saldo"))
    heads = heads.withColumn("cheque", cheque_number("concepto"))

    extra = lines.filter(F.col("_opens").isNull() & F.col("_movement").isNotNull()).select(
        "source_file", "line_no", F.col("_movement").alias("line_no_head"),
        trim_blanks(text_after_tag(fields["concepto"], "CUENTA:")).alias("_cuenta"),
        trim_blanks(text_after_tag(fields["concepto"], "NOM BENEF:")).alias("_benef"),
        trim_blanks(text_after_tag(fields["concepto"], "CONCEPTO:")).alias("_concepto"))
    codes = heads.select("source_file", F.col("line_no").alias("line_no_head"), "codigo")
    extra = extra.join(codes, ["source_file", "line_no_head"]).filter(
        F.col("codigo").isin(*PAYEE_DETAIL_CODES))
    name = F.when(F.col("codigo") == "213", F.coalesce("_concepto", "_benef")).otherwise(F.col("_benef"))
    details = extra.groupBy("source_file", "line_no_head").agg(
        F.max_by("_cuenta", F.when(F.col("_cuenta").isNotNull(), F.col("line_no"))).alias("cuenta_pago"),
        F.max_by(name, F.when(name.isNotNull(), F.col("line_no"))).alias("nombre_benef"))
    details = details.withColumnRenamed("line_no_head", "line_no")
    out = heads.join(details, ["source_file", "line_no"], "left")
    return out.select(
        "source_file", "line_no", "fecha_op", "fecha_val", "movto", "codigo", "concepto",
        "cargo", "abono", "saldo", "cheque",
        F.coalesce("cuenta_pago", F.lit("")).alias("cuenta_pago"),
        F.coalesce("nombre_benef", F.lit("")).alias("nombre_benef"))


def new_movements(movements: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Movements not already stored, files taken in source_file order.

    History is the movements kept from earlier files; a movement is dropped
    when history holds its number with a value date inside this file's
    minimum-to-maximum value dates.  Repeats inside one file all stay.

    Whether a row is kept depends only on (movement number, file), so rows are
    first reduced to one entry per number and file with its distinct value
    dates (repeats collapse map-side, before any shuffle of rows).  Each
    number's entries are then walked in file order by a higher-order
    ``aggregate`` that carries the value dates of the files kept so far; this
    runs in the JVM, with no Python.  The decisions are joined back to the rows.

    ``history`` (movto, fecha_val) holds movements stored by earlier runs; its
    files all precede the files of ``movements``.  Only the numbers present in
    ``movements`` are looked up, so an incremental load reads little history.
    """
    windows = movements.groupBy("source_file").agg(
        F.min("fecha_val").alias("lo"), F.max("fecha_val").alias("hi"))
    per_file = (movements.filter(F.col("movto").isNotNull())
                .groupBy("movto", "source_file")
                .agg(F.collect_set("fecha_val").alias("dates")))
    compact = per_file.join(windows, "source_file", "left")
    walked = compact.groupBy("movto").agg(F.array_sort(F.collect_list(
        F.struct("source_file", "lo", "hi", "dates"))).alias("files"))
    if history is not None:
        prior = (history.filter(F.col("movto").isNotNull() & F.col("fecha_val").isNotNull())
                 .join(walked.select("movto"), "movto", "left_semi")
                 .groupBy("movto").agg(F.collect_set("fecha_val").alias("_prior")))
        walked = walked.join(prior, "movto", "left")
        prior_dates = F.coalesce(F.col("_prior"), F.array().cast("array<date>"))
    else:
        prior_dates = F.array().cast("array<date>")
    start = F.struct(prior_dates.alias("kept"), F.array().cast("array<string>").alias("keepers"))

    def step(acc, f):
        clash = F.exists(acc["kept"], lambda d: (d >= f["lo"]) & (d <= f["hi"]))
        return F.when(F.coalesce(clash, F.lit(False)), acc).otherwise(F.struct(
            F.concat(acc["kept"], f["dates"]).alias("kept"),
            F.concat(acc["keepers"], F.array(f["source_file"])).alias("keepers")))

    kept_keys = walked.select("movto", F.explode(
        F.aggregate("files", start, step)["keepers"]).alias("source_file"))
    with_number = movements.filter(F.col("movto").isNotNull()).join(
        kept_keys, ["movto", "source_file"], "left_semi")
    return with_number.unionByName(movements.filter(F.col("movto").isNull()))


def file_outcomes(movements: DataFrame, kept: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per statement file: new movements and code 722 when there are none."""
    files = movements.select(file_col).distinct()
    counts = kept.groupBy(file_col).agg(F.count(F.lit(1)).alias("new_movements"))
    out = files.join(counts, file_col, "left").select(
        file_col, F.coalesce("new_movements", F.lit(0)).cast("bigint").alias("new_movements"))
    return out.select(file_col, F.when(F.col("new_movements") == 0, F.lit(ERR_NOTHING_NEW))
                      .otherwise(F.lit(0)).alias("codigoerror"), "new_movements")


def movement_pay_period(movements: DataFrame, periods: DataFrame) -> DataFrame:
    """Each movement with the pay period whose range, in the same year, holds its value date.

    The calendar has 24 rows a year, a bound that does not grow with the
    movements, so it is broadcast; a sort-merge join on the year would put a
    whole year of movements in one task.
    """
    calendar = periods.select(F.col("anio").alias("_anio"), F.col("quincena").alias("_quincena"),
                              "fecha_ini", "fecha_fin").distinct()
    cond = ((F.year(F.col("fecha_val")) == F.col("_anio"))
            & (F.col("fecha_val") >= F.col("fecha_ini")) & (F.col("fecha_val") <= F.col("fecha_fin")))
    joined = movements.join(F.broadcast(calendar), cond, "left")
    return joined.select(*movements.columns, F.col("_anio").alias("anio"),
                         F.col("_quincena").alias("quincena"))
