"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each query reads the tables registered as views under their own names.  The
tests run them over the same Parquet files and compare with the Spark jobs.
"""

# Characters trimmed from both ends of a cell: space, tab, CR, LF.
_BLANKS = "' ' || chr(9) || chr(13) || chr(10)"


def _money(expr: str) -> str:
    """Round a double half up to cents through its shortest decimal text."""
    return f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,10)), 2)::DECIMAL(18,2)"


def _fmt(expr: str) -> str:
    """'1,234.50' with no zero before the point, left-padded to 14."""
    text = f"regexp_replace(format('{{:,.2f}}', {expr}), '^(-?)0\\.', '\\1.')"
    return f"CASE WHEN length({text}) >= 14 THEN {text} ELSE lpad({text}, 14, ' ') END"


COMMITTED_TOTALS_CTE = f"""
b AS (
  SELECT anio, quincena, nombre_nomina AS nomina, max(ctrl_idx) AS ctrl_idx
  FROM payroll_batches WHERE carga_completa AND NOT reg_cancelado GROUP BY ALL),
r AS (
  SELECT source_file, row_no, anio, quincena, nomina,
         CASE WHEN regexp_full_match(trim(id_empleado, {_BLANKS}), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(id_empleado, {_BLANKS}) AS BIGINT) END AS id_empleado,
         NULLIF(trim(id_universo, {_BLANKS}), '') AS id_universo,
         {_money('liquido')} AS liquido
  FROM roster_rows),
rb AS (SELECT r.*, b.ctrl_idx FROM r JOIN b USING (anio, quincena, nomina)
       WHERE r.id_empleado IS NOT NULL),
totals AS (
  SELECT * FROM (
    SELECT rb.*, row_number() OVER (PARTITION BY source_file, ctrl_idx, id_empleado
                                    ORDER BY row_no) AS rn FROM rb) WHERE rn = 1),
hires AS (
  SELECT id_empleado, id_universo FROM (
    SELECT rb.*, row_number() OVER (PARTITION BY id_empleado
                                    ORDER BY anio, quincena, row_no, source_file) AS rn
    FROM rb WHERE nomina = 'Compuesta'
      AND id_empleado NOT IN (SELECT id_empleado FROM staff WHERE activo)) WHERE rn = 1),
asg AS (
  SELECT id_empleado, id_universo FROM staff
  UNION ALL
  SELECT id_empleado, id_universo FROM hires
  WHERE id_empleado NOT IN (SELECT id_empleado FROM staff)),
labelled AS (
  SELECT t.*, CASE WHEN t.nomina = 'Compuesta' THEN trim(g.nombre_nomina, {_BLANKS})
                   ELSE t.nomina END AS etiqueta
  FROM totals t JOIN asg a USING (id_empleado) JOIN pay_groups g ON g.id_universo = a.id_universo),
clean AS (
  SELECT anio, quincena, id_empleado, num_cuenta,
         coalesce({_money('monto')}, 0)::DECIMAL(18,2) AS monto
  FROM transfer_rows WHERE n_cols IN (5, 6) AND num_cuenta IS NOT NULL)
"""

PAYROLL_VS_TRANSFERS_SQL = f"""
WITH {COMMITTED_TOTALS_CTE},
j AS (SELECT l.quincena, l.etiqueta, l.liquido, c.monto
      FROM labelled l JOIN clean c USING (anio, quincena, id_empleado) WHERE l.anio = 2024),
g AS (SELECT quincena, etiqueta AS nomina, count(*) AS empleados,
             coalesce(sum(liquido), 0) AS liq, coalesce(sum(monto), 0) AS pag
      FROM j GROUP BY GROUPING SETS ((quincena, etiqueta), (quincena)))
SELECT quincena, nomina, empleados, {_fmt('liq')} AS liquido, {_fmt('pag')} AS pagado,
       {_fmt('liq - pag')} AS diferencia
FROM g
"""

UNTRANSFERRED_ROLLUP_SQL = f"""
WITH {COMMITTED_TOTALS_CTE},
j AS (SELECT l.quincena, l.etiqueta, l.liquido FROM labelled l
      WHERE l.anio = 2024 AND NOT EXISTS (
        SELECT 1 FROM clean c WHERE c.anio = l.anio AND c.quincena = l.quincena
                                AND c.id_empleado = l.id_empleado)),
g AS (SELECT quincena, etiqueta AS nomina, count(*) AS empleados,
             coalesce(sum(liquido), 0) AS liq
      FROM j GROUP BY GROUPING SETS ((quincena, etiqueta), (quincena)))
SELECT quincena, nomina, empleados, {_fmt('liq')} AS liquido, {_fmt('0::DECIMAL(18,2)')} AS pagado,
       {_fmt('liq')} AS diferencia
FROM g
"""

PAYEES_WITHOUT_TRANSFER_SQL = f"""
WITH {COMMITTED_TOTALS_CTE}
SELECT ctrl_idx, id_empleado, liquido FROM totals t
WHERE nomina = 'Compuesta' AND NOT EXISTS (
  SELECT 1 FROM clean c WHERE c.anio = t.anio AND c.quincena = t.quincena
                          AND c.id_empleado = t.id_empleado)
"""

PAYMENT_DIFFERENCES_SQL = f"""
WITH {COMMITTED_TOTALS_CTE},
paid AS (SELECT anio, quincena, id_empleado, sum(monto) AS transferido, count(*) AS n
         FROM clean WHERE id_empleado IS NOT NULL GROUP BY ALL)
SELECT t.ctrl_idx, t.id_empleado, t.liquido,
       coalesce(p.transferido, 0)::DECIMAL(18,2) AS transferido,
       coalesce(p.n, 0) AS n_transfers,
       (t.liquido - coalesce(p.transferido, 0))::DECIMAL(18,2) AS diferencia
FROM totals t LEFT JOIN paid p USING (anio, quincena, id_empleado)
WHERE t.nomina = 'Compuesta' AND t.liquido <> coalesce(p.transferido, 0)
"""

FUNDING_TOTALS_EMPLOYEES_SQL = f"""
WITH {COMMITTED_TOTALS_CTE}
SELECT l.ctrl_idx, 'employees' AS kind, l.etiqueta, p.fec_pago, sum(l.liquido)::DECIMAL(18,2) AS total
FROM labelled l JOIN payroll_batches p USING (ctrl_idx)
GROUP BY ALL
"""
