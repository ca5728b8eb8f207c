"""Stored and landed tables, one Parquet dataset per table.

``TableFolder`` opens the tables of one folder lazily: nothing is read until a
plan needs it, and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Catalogues and ledgers (small, bounded by calendar years and code lists).
CATALOGUES = ("pay_periods", "payroll_batches", "concept_catalog", "pay_groups")
# The employee master.
MASTER = ("staff",)
# Landed files: one row per spreadsheet row or text line.
LANDED = ("roster_rows", "pay_lines", "fee_workbook_rows", "transfer_rows",
          "cheque_register", "statement_rows", "statement_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at ``path``, on whatever file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether a complete write has left partition folders at ``path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and any("=" in f.getPath().getName() for f in files.listStatus(target))


class TableFolder:
    """Lazy access to the tables of one folder: ``TableFolder(spark, path).staff``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def put(self, name: str, df: DataFrame) -> None:
        """Use ``df`` in place of the stored table ``name``."""
        self._cache[name] = df
