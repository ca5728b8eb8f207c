"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conciliar.session import freeing_shuffles, in_few_files, scratch_folder

#: Ids, 8 bytes each, whose list may be sent to every executor.
LISTED = 3_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later stages then read columns they need from finished files, and a lost
    executor costs only its own tasks.
    """
    return _written(df, scratch_folder(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    with freeing_shuffles(df.sparkSession):
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """``stored`` for tables that only jobs inside the block read: they are removed at its end.

    A third argument tells how many rows a table of short rows has at most.
    """
    folders = []

    def keep(df: DataFrame, name: str, most_rows: int | None = None) -> DataFrame:
        folders.append(scratch_folder(spark, name))
        return _written(in_few_files(df, most_rows), folders[-1])

    try:
        yield keep
    finally:
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def listed(ids: DataFrame) -> DataFrame:
    """The materialised ``ids``, for a join with texts: while they are few, the texts needn't be shuffled."""
    return F.broadcast(ids) if ids.count() <= LISTED else ids
