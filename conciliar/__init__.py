"""Payroll loading and bank reconciliation on Apache Spark.

The package turns landed payroll workbooks, bank transfer files, cheque
registers and bank statements into DataFrames, validates every load the way
the payroll office does, matches bank deposits to the payrolls they fund and
reports who was paid, how, and what does not balance.

Layout:

* ``functions`` - column expressions (lenient parsing, money, codes).
* ``sources``   - readers and writers for tables, workbooks and text files.
* ``operators`` - DataFrame -> DataFrame steps (the data work).
* ``plans``     - end-to-end jobs that read a folder of tables and return
  one result each; the public entry points.
* ``streaming`` - Structured Streaming versions of the bank-file loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
