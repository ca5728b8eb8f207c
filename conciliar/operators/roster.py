"""Roster workbooks: typing, the employee master, hires, audit and terminations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conciliar.functions import clean_text, lenient_date, lenient_double, lenient_long
from conciliar.functions import lenient_truncated_int, money, trim_blanks
from conciliar.functions.codes import OFFCYCLE, REGULAR, TERMINATION
from conciliar.functions.dates import ROSTER_DATES
from conciliar.operators.ledger import attach_batch
from conciliar.schemas import (AMOUNT_FIELDS, ASSIGNMENT_FIELDS, PERSONAL_FIELDS,
                               ROSTER_DATE_FIELDS, ROSTER_DOUBLE_FIELDS, ROSTER_INT_FIELDS)

FILE_COLUMNS = ("source_file", "row_no", "anio", "quincena", "nomina")
AUDITED_FIELDS = PERSONAL_FIELDS + ASSIGNMENT_FIELDS

# Error codes of roster checks.
ERR_UNKNOWN_TERMINATION = 703
ERR_REHIRE = 704
ERR_UNKNOWN_OFFCYCLE = 705
ERR_REPEATED_ID = 706
ERR_MISSING_COLUMN = 702


def type_roster(roster_rows: DataFrame) -> DataFrame:
    """Type every landed roster row; repeats included.

    Integer id (fractions and other text give null), day-first or ISO dates,
    truncated day count, numeric percentage, trimmed text with empty as null,
    amounts rounded half up to cents.
    """
    cols = [F.col(c) for c in FILE_COLUMNS]
    cols.append(lenient_long("id_empleado").alias("id_empleado"))
    for field in AUDITED_FIELDS:
        if field in ROSTER_DATE_FIELDS:
            cols.append(lenient_date(field, ROSTER_DATES).alias(field))
        elif field in ROSTER_INT_FIELDS:
            cols.append(lenient_truncated_int(field).alias(field))
        elif field in ROSTER_DOUBLE_FIELDS:
            cols.append(lenient_double(field).alias(field))
        else:
            cols.append(clean_text(field).alias(field))
    for field in AMOUNT_FIELDS:
        cols.append(money(field).alias(field))
    return roster_rows.select(*cols)


def first_row_per_id(typed: DataFrame, keys=("source_file",), order=("row_no",)) -> DataFrame:
    """The first row (lowest ``order``) of each non-null id within ``keys``.

    An aggregate (min of a struct led by the order columns) rather than a
    window, so map-side partial aggregation shrinks a repeated id before the
    shuffle.
    """
    payload = [c for c in typed.columns if c not in (*keys, "id_empleado")]
    ordered = [*order, *[c for c in payload if c not in order]]
    firsts = (typed.filter(F.col("id_empleado").isNotNull())
              .groupBy(*keys, "id_empleado")
              .agg(F.min(F.struct(*ordered)).alias("_first")))
    return firsts.select(*keys, "id_empleado", *[F.col(f"_first.{c}").alias(c) for c in payload])


def active_master_ids(staff: DataFrame) -> DataFrame:
    return staff.filter(F.col("activo")).select("id_empleado")


def new_hires(typed: DataFrame, staff: DataFrame, batches: DataFrame,
              fields: tuple | None = None) -> DataFrame:
    """Employees first seen in a committed regular roster and not active in the master.

    Taken at their first appearance (lowest year, period, then row); every
    typed roster field is kept, ready to append to the master.  Former staff
    recorded as inactive appear too.  ``fields`` narrows the carried columns
    (the scan then reads only those).
    """
    if fields is not None:
        typed = typed.select(*FILE_COLUMNS, "id_empleado", *fields)
    regular = attach_batch(typed.filter(F.col("nomina") == REGULAR), batches)
    regular = regular.drop("ctrl_idx", "batch_fec_pago", "committed")
    candidates = regular.filter(F.col("id_empleado").isNotNull()).join(
        active_master_ids(staff), "id_empleado", "left_anti")
    return first_row_per_id(candidates, keys=(), order=("anio", "quincena", "row_no", "source_file"))


def assignments(staff: DataFrame, hires: DataFrame, fields=ASSIGNMENT_FIELDS) -> DataFrame:
    """Each employee's assignment: the master row, or the new-hire row for ids
    not in the master."""
    cols = ["id_empleado", *fields]
    from_hires = hires.select(*cols).join(staff.select("id_empleado"), "id_empleado", "left_anti")
    return staff.select(*cols).unionByName(from_hires)


def _render(field: str, c) -> F.Column:
    """Text form of a typed value: ISO dates, numbers in shortest form, trimmed text."""
    if field in ROSTER_DATE_FIELDS:
        return F.date_format(c, "yyyy-MM-dd")
    if field in ROSTER_INT_FIELDS:
        return c.cast("string")
    if field in ROSTER_DOUBLE_FIELDS:
        return F.regexp_replace(c.cast("string"), r"\.0$", "")
    return clean_text(c)


def change_audit(typed: DataFrame, staff: DataFrame, hires: DataFrame,
                 batches: DataFrame) -> DataFrame:
    """One row per field whose roster value differs from the reference value.

    Files: committed regular and off-cycle rosters; the first row of each id.
    Reference: the master row of active staff, and the row that a hire entered with, of
    former staff too; the master is not updated, so a change stays visible in later periods.
    A null or empty value on either side is never a change.
    """
    files = attach_batch(typed.filter(F.col("nomina").isin(REGULAR, OFFCYCLE)), batches)
    firsts = first_row_per_id(files.drop("batch_fec_pago", "committed"),
                              keys=("source_file", "ctrl_idx"))
    reference = staff.filter("activo").select("id_empleado", *AUDITED_FIELDS).unionByName(
        hires.select("id_empleado", *AUDITED_FIELDS))
    ref = reference.select("id_empleado", *[F.col(f).alias(f"_ref_{f}") for f in AUDITED_FIELDS])
    joined = firsts.join(ref, "id_empleado", "inner")
    pairs = F.array(*[F.struct(F.lit(f).alias("campo"),
                               _render(f, F.col(f"_ref_{f}")).alias("valor_inicial"),
                               _render(f, F.col(f)).alias("valor_final"))
                      for f in AUDITED_FIELDS])
    long = joined.select("ctrl_idx", "id_empleado", F.inline(pairs))
    return long.filter(F.col("valor_inicial").isNotNull() & F.col("valor_final").isNotNull()
                       & (F.col("valor_inicial") != F.col("valor_final")))


def apply_changes(staff: DataFrame, typed: DataFrame, batches: DataFrame) -> DataFrame:
    """Master as of the last committed period: each audited field takes its latest
    roster value, so a change that was taken back leaves no trace.  Null and empty
    roster values change nothing."""
    files = attach_batch(typed.filter(F.col("nomina").isin(REGULAR, OFFCYCLE)), batches)
    firsts = first_row_per_id(files.drop("batch_fec_pago", "committed"), keys=("source_file", "ctrl_idx"))
    period = F.struct("anio", "quincena", "ctrl_idx")
    given = {f: F.coalesce(_render(f, F.col(f)), F.lit("")) != "" for f in AUDITED_FIELDS}
    latest = firsts.groupBy("id_empleado").agg(
        *[F.max_by(f, F.when(given[f], period)).alias(f"_new_{f}") for f in AUDITED_FIELDS])
    merged = staff.join(latest, "id_empleado", "left")
    types = dict(staff.dtypes)

    def value(field: str) -> F.Column:
        new, old = F.col(f"_new_{field}"), F.col(field)
        changed = new.isNotNull() & ~_render(field, new).eqNullSafe(_render(field, old))
        return F.when(changed, new.cast(types[field])).otherwise(old).alias(field)

    return merged.select(*[value(c) if c in AUDITED_FIELDS else F.col(c) for c in staff.columns])


def terminations(typed: DataFrame, staff: DataFrame, hires: DataFrame, batches: DataFrame,
                 periods: DataFrame, today) -> DataFrame:
    """Staff listed in committed termination rosters: inactive from the end of the
    period they left in (the run date when the period is not in the calendar);
    with several files the latest period wins."""
    files = attach_batch(typed.filter(F.col("nomina") == TERMINATION), batches)
    known = staff.select("id_empleado").unionByName(hires.select("id_empleado")).distinct()
    leavers = files.filter(F.col("id_empleado").isNotNull()).join(known, "id_empleado", "left_semi")
    ends = periods.groupBy("anio", "quincena").agg(F.max("fecha_fin").alias("fecha_fin"))
    dated = leavers.join(ends, ["anio", "quincena"], "left").select(
        "id_empleado", "anio", "quincena",
        F.coalesce(F.col("fecha_fin"), F.lit(today).cast("date")).alias("fecha_baja"))
    latest = dated.groupBy("id_empleado").agg(
        F.max_by("fecha_baja", F.struct("anio", "quincena")).alias("fecha_baja"))
    return latest.select("id_empleado", F.lit(False).alias("activo"), "fecha_baja")


def unknown_employee_check(typed: DataFrame, staff: DataFrame) -> DataFrame:
    """Ids of termination and off-cycle rosters missing from the active master.

    The active master at a period: active staff, plus ids of regular rosters of
    that or earlier periods, less ids of termination rosters of earlier periods.
    Each id needs only its first regular and first termination period, so the
    test is an equi-join on the id with per-id bounds.
    """
    period = F.struct("anio", "quincena")
    firsts = typed.filter(F.col("id_empleado").isNotNull()).groupBy("id_empleado").agg(
        F.min(F.when(F.col("nomina") == REGULAR, period)).alias("_first_regular"),
        F.min(F.when(F.col("nomina") == TERMINATION, period)).alias("_first_termination"))
    active = active_master_ids(staff).withColumn("_active", F.lit(True))
    checked = (typed.filter(F.col("nomina").isin(TERMINATION, OFFCYCLE))
               .select("source_file", "anio", "quincena", "nomina", "id_empleado").distinct()
               .join(firsts, "id_empleado", "left").join(active, "id_empleado", "left"))
    here = period
    in_master = ((F.col("_active").isNotNull() | (F.col("_first_regular") <= here))
                 & ~F.coalesce(F.col("_first_termination") < here, F.lit(False)))
    missing = checked.filter(F.col("id_empleado").isNull() | ~F.coalesce(in_master, F.lit(False)))
    return missing.select(
        "source_file", "anio", "quincena", "nomina", "id_empleado",
        F.when(F.col("nomina") == TERMINATION, F.lit(ERR_UNKNOWN_TERMINATION))
        .otherwise(F.lit(ERR_UNKNOWN_OFFCYCLE)).alias("codigoerror"))


def rehire_check(typed: DataFrame, staff: DataFrame) -> DataFrame:
    """Ids of regular and off-cycle rosters that belong to inactive former staff."""
    former = staff.filter(~F.col("activo")).select("id_empleado", "fecha_baja")
    ids = (typed.filter(F.col("nomina").isin(REGULAR, OFFCYCLE) & F.col("id_empleado").isNotNull())
           .select("source_file", "id_empleado").distinct())
    return ids.join(former, "id_empleado", "inner").select(
        "source_file", "id_empleado", "fecha_baja", F.lit(ERR_REHIRE).alias("codigoerror"))


def roster_size_check(typed: DataFrame) -> DataFrame:
    """(file, id) pairs with more than one roster row."""
    return (typed.filter(F.col("id_empleado").isNotNull())
            .groupBy("source_file", "id_empleado").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .withColumn("codigoerror", F.lit(ERR_REPEATED_ID)))


def missing_roster_columns(roster_rows: DataFrame) -> DataFrame:
    """Roster files where a required column has no value at all: (source_file, missing list)."""
    required = sorted({"id_empleado", *PERSONAL_FIELDS, *ASSIGNMENT_FIELDS})
    counts = roster_rows.groupBy("source_file").agg(
        *[F.count(F.col(c)).alias(c) for c in required])
    missing = F.array_compact(F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in required]))
    return (counts.select("source_file", missing.alias("missing"))
            .filter(F.size("missing") > 0))


def staff_as_of(staff: DataFrame, as_of, active: bool = True) -> DataFrame:
    """Staff active on a date (active, or left on or after it), or inactive on it
    (inactive and left before it)."""
    day = F.lit(as_of).cast("date")
    if active:
        cond = F.col("activo") | (F.col("fecha_baja").isNotNull() & (F.col("fecha_baja") >= day))
    else:
        cond = ~F.col("activo") & (F.col("fecha_baja") < day)
    return staff.filter(cond)


def active_assignments(staff: DataFrame, as_of=None) -> DataFrame:
    """Assignment fields of active staff, or staff active on ``as_of``."""
    if as_of is None:
        rows = staff.filter(F.col("activo"))
    else:
        rows = staff.filter(F.col("activo") | (F.col("fecha_baja") >= F.lit(as_of).cast("date")))
    return rows.select("id_empleado", "id_unidad_adm", "id_universo", "id_puesto", "id_banco",
                       "num_cuenta", "sit_plaza_emp")


SERVICE_FIELDS = ("id_unidad_adm", "id_universo", "id_puesto", "n_puesto", "id_nivel_salarial")


def assignment_history(typed: DataFrame, batches: DataFrame) -> DataFrame:
    """Unbroken spans of committed regular periods that each employee spent in one assignment.

    A field left empty keeps the employee's last value.  A span ends when a field changes or
    the employee misses a period that has a roster.
    """
    files = attach_batch(typed.filter(F.col("nomina") == REGULAR), batches)
    files = files.select("anio", "quincena", "row_no", "source_file", "id_empleado", *SERVICE_FIELDS)
    # 24 periods a year: the only table that one task numbers.
    periods = files.select("anio", "quincena").distinct().withColumn("_n", F.row_number().over(Window.orderBy("anio", "quincena")))
    rows = first_row_per_id(files, keys=("anio", "quincena"), order=("row_no", "source_file")).join(periods, ["anio", "quincena"])
    order = Window.partitionBy("id_empleado").orderBy("_n")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("id_empleado", "_n", F.concat_ws("-", "anio", "quincena").alias("_period"),
                       F.struct(*[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in SERVICE_FIELDS]).alias("_post"))
    goes_on = (F.lag("_n").over(order) == F.col("_n") - 1) & F.lag("_post").over(order).eqNullSafe(F.col("_post"))
    rows = rows.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    spans = rows.withColumn("_span", F.sum("_starts").over(so_far)).groupBy("id_empleado", "_span", "_post").agg(
        F.min("_period").alias("desde"), F.max("_period").alias("hasta"), F.count("*").alias("n_periodos"))
    return spans.select("id_empleado", "desde", "hasta", "n_periodos", "_post.*")


def master_changes(typed: DataFrame, staff: DataFrame, batches: DataFrame, periods: DataFrame,
                   today=None) -> DataFrame:
    """Master rows that committed regular and termination rosters add or change, whole.

    An id of a regular roster that is not active enters, or comes back, with the values of
    its first row there; an id of a termination roster leaves at the period's end (on
    ``today`` where the calendar lacks the period) once it is in the master.  Staff who stay
    active keep their row.  Several periods may come at once: an employee's events follow
    each other in period order, hires before terminations.
    """
    files = attach_batch(typed.filter(F.col("nomina").isin(REGULAR, TERMINATION)), batches)
    events = first_row_per_id(files.select("anio", "quincena", "nomina", "row_no", "source_file", "id_empleado"),
                              keys=("anio", "quincena", "nomina"), order=("row_no", "source_file"))
    leaves = F.col("nomina") == TERMINATION
    events = events.join(staff.select("id_empleado", F.col("activo").alias("_was_active")), "id_empleado", "left")
    order = Window.partitionBy("id_empleado").orderBy("anio", "quincena", leaves)
    hired_before = F.max(~leaves).over(order.rowsBetween(Window.unboundedPreceding, 0))
    events = events.withColumn("_known", F.col("_was_active").isNotNull() | hired_before).filter("_known")
    before = F.coalesce(~F.lag(leaves).over(order), F.col("_was_active"), F.lit(False))
    moment = F.struct("anio", "quincena", leaves.alias("leaves"))
    last = events.withColumn("_enters", ~leaves & ~before).groupBy("id_empleado").agg(
        F.max(moment).alias("_last"),
        F.max_by(F.struct("source_file", "row_no"), F.when(F.col("_enters"), moment)).alias("_row"))
    ends = periods.groupBy("anio", "quincena").agg(F.max("fecha_fin").alias("_end"))
    last = (last.filter(F.col("_row").isNotNull() | F.col("_last.leaves"))
            .select("id_empleado", "_row.*", "_last.*").join(ends, ["anio", "quincena"], "left")
            .select("id_empleado", "source_file", "row_no", (~F.col("leaves")).alias("_active"),
                    F.when(F.col("leaves"), F.coalesce("_end", F.lit(today).cast("date"))).alias("_left")))
    state = {"activo": "_active", "fecha_baja": "_left"}
    values = [f"cast(`{state.get(c, c)}` as {t}) as `{c}`" for c, t in staff.dtypes]
    entered = typed.join(last, ["source_file", "row_no", "id_empleado"]).selectExpr(*values).dropDuplicates(["id_empleado"])
    left = staff.join(last.filter(F.col("row_no").isNull()).drop("source_file", "row_no"), "id_empleado").selectExpr(*values)
    return entered.unionByName(left)


def master_snapshots(typed: DataFrame, staff: DataFrame, batches: DataFrame,
                     periods: DataFrame, anio: int) -> DataFrame:
    """The employee master after each period of ``anio``: hires, then terminations.

    Hires (regular roster ids not active in the master) become active with
    the group of their first row; terminations (termination roster ids in the
    master) become inactive from the period's end.  Each event sets the state
    outright, so the state before an event is the previous event's: the
    replay is a window over each employee's few events, with no loop over
    periods.  One row per period and master id.
    """
    cal = (periods.filter(F.col("anio") == F.lit(anio)).select("quincena", "fecha_fin")
           .groupBy("quincena").agg(F.max("fecha_fin").alias("fecha_fin"))
           .withColumn("_p", F.col("quincena").cast("int")))
    files = attach_batch(typed.filter((F.col("anio") == F.lit(anio))
                                      & F.col("nomina").isin(REGULAR, TERMINATION)
                                      & F.col("id_empleado").isNotNull()), batches)
    firsts = first_row_per_id(files.select("source_file", "nomina", "quincena", "row_no",
                                           "id_empleado", "id_universo"),
                              keys=("source_file", "nomina", "quincena"))
    events = firsts.join(F.broadcast(cal), "quincena").select(
        "id_empleado", "_p",
        F.when(F.col("nomina") == REGULAR, 0).otherwise(1).alias("_seq"),
        "id_universo", "fecha_fin")
    base = staff.select("id_empleado", F.col("activo").alias("_s_activo"),
                        F.col("fecha_baja").alias("_s_baja"),
                        F.col("id_universo").alias("_s_universo"))
    ev = events.join(base, "id_empleado", "left")
    w = Window.partitionBy("id_empleado").orderBy("_p", "_seq")
    first_hire = F.min(F.when(F.col("_seq") == 0, F.struct("_p", "_seq"))).over(
        Window.partitionBy("id_empleado"))
    # A termination counts only once the id is in the master.
    ev = ev.withColumn("_first_hire", first_hire).filter(
        (F.col("_seq") == 0) | F.col("_s_activo").isNotNull()
        | (F.col("_first_hire") <= F.struct("_p", "_seq")))
    ev = ev.withColumn("_prev", F.lag("_seq").over(w))
    activating = (F.col("_seq") == 0) & (
        (F.col("_prev") == 1) | (F.col("_prev").isNull() & ~F.coalesce("_s_activo", F.lit(False))))
    ev = ev.select("id_empleado", "_p", "_seq",
                   F.when(activating, F.struct("id_universo")).alias("_set_universo"),
                   activating.alias("_activating"),
                   F.when(F.col("_seq") == 1, F.col("fecha_fin")).alias("_baja"))
    # Skeleton: every period from the id's entry into the master.
    entry = (ev.filter(F.col("_seq") == 0).groupBy("id_empleado").agg(F.min("_p").alias("_from"))
             .join(base.select("id_empleado"), "id_empleado", "left_anti")
             .unionByName(base.select("id_empleado", F.lit(1).alias("_from"))))
    last_p = cal.agg(F.max("_p")).first()[0] or 0
    skeleton = entry.select("id_empleado", F.explode(F.sequence("_from", F.lit(last_p))).alias("_p"))
    skeleton = skeleton.join(F.broadcast(cal.select("_p")), "_p", "left_semi").select(
        "id_empleado", "_p", F.lit(2).alias("_seq"), F.lit(None).cast("struct<id_universo: string>").alias("_set_universo"),
        F.lit(None).cast("boolean").alias("_activating"), F.lit(None).cast("date").alias("_baja"))
    both = ev.unionByName(skeleton)
    fill = w.rowsBetween(Window.unboundedPreceding, 0)
    last_event = F.last(F.when(F.col("_seq") < 2, F.struct("_seq", "_baja")), ignorenulls=True).over(fill)
    universo = F.last("_set_universo", ignorenulls=True).over(fill)
    any_activation = F.max(F.col("_activating").cast("int")).over(fill)
    state = both.select("id_empleado", "_p", "_seq", last_event.alias("_ev"),
                        universo.alias("_universo"), any_activation.alias("_act"))
    state = state.filter(F.col("_seq") == 2).join(base, "id_empleado", "left")
    activo = F.when(F.col("_ev").isNull(), F.col("_s_activo")).otherwise(F.col("_ev._seq") == 0)
    baja = (F.when(F.col("_ev").isNull(), F.col("_s_baja"))
            .when(F.col("_ev._seq") == 1, F.col("_ev._baja"))
            .when(F.coalesce(F.col("_act"), F.lit(0)) == 1, F.lit(None).cast("date"))
            .otherwise(F.col("_s_baja")))
    out = state.join(F.broadcast(cal.select("_p", "quincena")), "_p")
    return out.select(F.lit(anio).cast("int").alias("anio"), "quincena", "id_empleado",
                      activo.alias("activo"), baja.alias("fecha_baja"),
                      F.when(F.col("_universo").isNotNull(), F.col("_universo.id_universo"))
                      .otherwise(F.col("_s_universo")).alias("id_universo"))
