"""CSV output of reports: one file per month, header, nulls written NA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conciliar.operators.reports import REPORT_COLUMNS


def write_monthly_csv(spark: SparkSession, report: DataFrame, target: str,
                      months: list[str]) -> DataFrame:
    """Write ``report`` (with a ``mes`` column) as ``{target}/mes={mm}/part-*.csv``.

    All months are written by one job.  Each month's rows go to one task so
    that its file is a single CSV in report order (pay date, then surname,
    nulls last); a month holds at most two pay periods of one agency.  Months
    without rows get a file holding only the header.  Returns one row per
    month with the number of data lines written, counted from the files.
    """
    ordered = (report.select("mes", *REPORT_COLUMNS)
               .repartition(len(months), "mes")
               .sortWithinPartitions("mes", F.asc_nulls_last("fec_pago"),
                                     F.asc_nulls_last("apellido_1")))
    (ordered.write.mode("overwrite").partitionBy("mes").option("header", True)
     .option("nullValue", "NA").option("emptyValue", "").csv(target))
    written = spark.read.option("header", True).csv(target)
    counts = written.groupBy("mes").agg(F.count(F.lit(1)).alias("n_rows"))
    found = {row["mes"] for row in counts.select(F.lpad(F.col("mes").cast("string"), 2, "0")
                                                 .alias("mes")).collect()}
    for mes in months:
        if mes not in found:
            empty = spark.createDataFrame([], report.select(*REPORT_COLUMNS).schema)
            (empty.coalesce(1).write.mode("overwrite").option("header", True)
             .option("nullValue", "NA").csv(f"{target}/mes={mes}"))
    all_months = spark.createDataFrame([(m,) for m in months], "mes string")
    counts = counts.select(F.lpad(F.col("mes").cast("string"), 2, "0").alias("mes"), "n_rows")
    return all_months.join(counts, "mes", "left").select(
        "mes", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")).orderBy("mes")
