import datetime
import decimal

import duckdb

TABLES = ("payroll_batches", "roster_rows", "staff", "pay_groups", "transfer_rows", "pay_lines",
          "pay_periods", "cheque_register", "statement_rows", "statement_lines",
          "fee_workbook_rows", "concept_catalog")


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return str(v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(folder, sql, cols):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(norm(row[i]) for i in idx) for row in cur.fetchall()), key=repr)
