"""Order-dependent steps spread over slices of a group instead of one task.

Numbering rows and carrying a value forward are prefix scans.  Written as a plain
window over a group, one hot group (a whole batch, a whole statement file) would
be sorted by a single task.  Here the caller cuts each group into ``slices``, fixed
functions of the order columns such as a range of ids.  Rows are scanned inside
their slice and fixed up with what the group's earlier slices hold.  A row's slice
depends on its values only, so the result never depends on how Spark partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ids or line numbers in one slice.
SLICE_WIDTH = 100_000


def range_of(column: str) -> Column:
    """Slice of an integer column: ranges of SLICE_WIDTH consecutive values."""
    return F.floor(F.col(column) / F.lit(SLICE_WIDTH))


def _sliced(df: DataFrame, slices: list[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"_slice{i}" for i in range(len(slices))]
    return df.select("*", *[s.alias(n) for s, n in zip(slices, names)]), names


def _join_slices(rows: DataFrame, slices: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-slice values back to the rows; keys may be null."""
    renamed = slices.select(*[F.col(c).alias(f"_k_{c}") for c in keys], *[c for c in slices.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys])
    return rows.join(renamed, cond)


def number_rows(df: DataFrame, order_by: list[str], partition_by: list[str] | tuple = (), *,
                slices: list[Column], name: str = "n", start=1) -> DataFrame:
    """Add ``name`` = start, start+1, ... within each ``partition_by`` group, in ``order_by`` order.

    ``order_by`` must be a total order inside a group, and ``slices`` must not
    decrease along it.
    """
    rows, names = _sliced(df, slices)
    keys = [*partition_by, *names]
    rows = rows.withColumn("_inside", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)))
    before = (Window.partitionBy(*(partition_by or [F.lit(1)])).orderBy(*names)
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = (_sliced(df, slices)[0].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    first = F.lit(start) if isinstance(start, (int, float)) else start
    return _join_slices(rows, counts, keys).select(
        *df.columns, (first + F.col("_before") + F.col("_inside") - 1).cast("bigint").alias(name))


def forward_fill(df: DataFrame, partition_by: list[str], order_by: list[str], value: str, name: str, *,
                 slices: list[Column]) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row, within
    ``partition_by`` in ``order_by`` order; ``slices`` must not decrease along it."""
    rows, names = _sliced(df, slices)
    keys = [*partition_by, *names]
    inside = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(inside))
    place = F.when(F.col(value).isNotNull(), F.struct(*order_by))
    before = Window.partitionBy(*partition_by).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    carried = (_sliced(df, slices)[0].groupBy(*keys).agg(F.max_by(F.col(value), place).alias("_tail"))
               .withColumn("_before", F.last("_tail", ignorenulls=True).over(before)).drop("_tail"))
    return _join_slices(rows, carried, keys).select(*df.columns, F.coalesce("_local", "_before").alias(name))
