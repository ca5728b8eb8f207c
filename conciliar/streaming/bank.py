"""Streams over landed statement and transfer files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conciliar.operators import reconcile as rec
from conciliar.operators import statements as stm
from conciliar.operators import transfers as trf
from conciliar.sources.tables import has_partitions

MOVEMENTS = "movements"
TAGS = "deposit_tags"
TRANSFER_PARTIALS = "transfer_partials"
TRANSFER_NOTES = "transfer_notes"


def _path(store_dir: str, table: str) -> str:
    return f"{store_dir.rstrip('/')}/{table}"


def _read_stored(spark: SparkSession, store_dir: str, table: str) -> DataFrame | None:
    """The stored table, or None before its first complete write; any other failure is raised."""
    path = _path(store_dir, table)
    return spark.read.parquet(path) if has_partitions(spark, path) else None


def _replace_partitions(df: DataFrame, store_dir: str, table: str, partition_by: list[str]) -> None:
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(_path(store_dir, table))


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_statements(stream: DataFrame, store_dir: str, checkpoint: str,
                      funding: DataFrame | None = None) -> None:
    """Append the new movements of arriving short-statement files to the store.

    Files arrive in source_file order.  In each micro-batch the arriving
    files are walked in name order against the stored movements of the same
    numbers (earlier files), exactly as the batch job does.  With ``funding``,
    credits are tagged with the batch they fund: the batch's new movements
    and earlier untagged ones, so a deposit that arrived before its totals is
    tagged once they exist; a tag once written stays.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        movements = stm.short_statement_movements(batch)
        arriving = batch.select("source_file").distinct()
        stored = _read_stored(spark, store_dir, MOVEMENTS)
        history = None
        if stored is not None:
            # A replayed batch must not see its own earlier attempt as history.
            history = stored.join(arriving, "source_file", "left_anti").select("movto", "fecha_val")
        kept = stm.new_movements(movements, history)
        _replace_partitions(kept, store_dir, MOVEMENTS, ["source_file"])
        if funding is not None:
            tags = _read_stored(spark, store_dir, TAGS)
            pool = spark.read.parquet(_path(store_dir, MOVEMENTS))
            if tags is not None:
                earlier = tags.filter(F.col("batch_id") < F.lit(batch_id))
                pool = pool.join(earlier.select("source_file", "row_no"),
                                 ["source_file", "row_no"], "left_anti")
            fresh = rec.match_deposits(pool, funding).select(
                "source_file", "row_no", "movto", "fecha_val", "abono", "ctrl_idx", "etiqueta")
            _replace_partitions(fresh.withColumn("batch_id", F.lit(batch_id)), store_dir, TAGS,
                                ["batch_id"])

    _run(stream, process, checkpoint)


def stream_transfer_controls(stream: DataFrame, staff: DataFrame, store_dir: str,
                             checkpoint: str) -> None:
    """Keep per-file control partials as transfer rows arrive.

    Counts and sums are additive, so each micro-batch stores its partial per
    file (keyed by batch id, replaced on replay); distinct notes are kept as
    a (file, note) set.  ``transfer_controls`` merges them into the totals.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        split = trf.split_transfers(trf.clean_transfers(batch), staff)
        zero = F.lit(0).cast("decimal(18,2)")
        partial = split.groupBy("source_file").agg(
            F.count(F.when(F.col("known"), 1)).alias("total_empleados"),
            F.coalesce(F.sum(F.when(F.col("known"), F.col("monto"))), zero).alias("total_monto"),
            F.count(F.when(~F.col("known"), 1)).alias("total_no_emp"),
            F.coalesce(F.sum(F.when(~F.col("known"), F.col("monto"))), zero).alias("monto_no_emp"))
        _replace_partitions(partial.withColumn("batch_id", F.lit(batch_id)), store_dir,
                            TRANSFER_PARTIALS, ["batch_id"])
        notes = split.select("source_file", "nota_desc").distinct()
        _replace_partitions(notes.withColumn("batch_id", F.lit(batch_id)), store_dir,
                            TRANSFER_NOTES, ["batch_id"])

    _run(stream, process, checkpoint)


def transfer_controls(spark: SparkSession, store_dir: str) -> DataFrame:
    """Control totals per transfer file from the stored stream partials."""
    partials = spark.read.parquet(_path(store_dir, TRANSFER_PARTIALS))
    notes = spark.read.parquet(_path(store_dir, TRANSFER_NOTES))
    sums = partials.groupBy("source_file").agg(
        F.sum("total_empleados").cast("bigint").alias("total_empleados"),
        F.sum("total_monto").cast("decimal(18,2)").alias("total_monto"),
        F.sum("total_no_emp").cast("bigint").alias("total_no_emp"),
        F.sum("monto_no_emp").cast("decimal(18,2)").alias("monto_no_emp"))
    descs = notes.groupBy("source_file").agg(F.count_distinct("nota_desc").alias("total_descs"))
    return sums.join(descs, "source_file", "left").select(
        "source_file", "total_empleados", "total_monto", "total_descs", "total_no_emp",
        "monto_no_emp")


def stored_movements(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(_path(store_dir, MOVEMENTS))


def stored_tags(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(_path(store_dir, TAGS)).drop("batch_id")
