"""Spark session settings the jobs rely on.

The jobs never pick physical strategies by hand: adaptive query execution
re-plans joins at run time (broadcasting a side only when its measured size is
under the threshold, splitting skewed partitions otherwise) and coalesces
small shuffle partitions.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SCALE_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.showConsoleProgress": "false",
}

#: Rows of a few numbers that are worth a file of their own.
ROWS_PER_FILE = 50_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "conciliar") -> SparkSession:
    """Create (or reuse) a session with the settings used by the jobs."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in SCALE_CONFIG.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as named by ``spark.checkpoint.dir``.

    On a cluster the setting names a shared folder (HDFS, object store).  Only
    when the session has none, as in local tests, a fresh local folder is used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = tempfile.mkdtemp(prefix="conciliar-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let jobs run inside drop their shuffle files as soon as they end.

    For jobs whose result is written: nothing reads their shuffles again, and long jobs
    of many steps would otherwise fill the executors' disks.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def in_few_files(df: DataFrame, most_rows: int | None) -> DataFrame:
    """``df`` in no more partitions than ``most_rows`` short rows need; as it is when their number isn't known.

    Every partition becomes a file, and where Hadoop has no native library, an executor starts two
    or three processes per file to set permissions.  Each counts as large as the executor for a moment.
    """
    return df if most_rows is None else df.coalesce(1 + most_rows // ROWS_PER_FILE)


def cut_lineage(df: DataFrame, most_rows: int | None = None) -> DataFrame:
    """Materialise ``df``, of ``most_rows`` short rows at most, in the reliable checkpoint folder.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint instead of from the start of a long lineage.
    """
    checkpoint_dir(df.sparkSession)
    df = in_few_files(df, most_rows)
    with freeing_shuffles(df.sparkSession):
        return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    if "://" in base:
        import uuid
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)
