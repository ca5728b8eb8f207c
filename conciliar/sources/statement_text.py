"""Fixed-width Latin-1 statement files as ordered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LATIN_1 = "ISO-8859-1"


def read_statement_lines(spark: SparkSession, path_glob: str, root: str | None = None) -> DataFrame:
    """Land text statements as (source_file, line_no, line): one row per line,
    numbered from 1 in file order, bytes kept as read.

    ``read.text`` drops line order and the encoding, so each file is read
    whole (``binaryFile``; a statement is one account-month) and split in
    the JVM.  Files are read in parallel; ``root`` is removed from the paths.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    text = F.decode(F.col("content"), LATIN_1)
    # A final line break does not open an extra empty line.
    total = F.size(F.split(text, r"\r?\n"))
    lines = files.select("path", total.alias("_n"), F.posexplode(F.split(text, r"\r?\n")).alias("pos", "text"))
    lines = lines.filter(~((F.col("pos") == F.col("_n") - 1) & (F.col("text") == "")))
    source = F.col("path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        source = F.regexp_replace(F.regexp_replace(source, "^file:", ""), "^" + _quote(prefix), "")
    return lines.select(source.alias("source_file"), (F.col("pos") + 1).cast("bigint").alias("line_no"),
                        F.encode(F.col("text"), LATIN_1).alias("line"))


def _quote(text: str) -> str:
    import re
    return re.escape(text)
