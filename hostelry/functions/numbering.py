"""Row numbering without funnelling every row (or every row of a group)
through one task.

An unpartitioned window (``ntile``, ``row_number`` with no ``partitionBy``)
sends the whole input to a single task.  Here rows are range-partitioned on
the sort key, numbered inside each partition in sorted order, and shifted by
the row counts of the partitions before them.  The per-partition counts form
a table with one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.session import ensure_checkpoint_dir


def with_position(df: DataFrame, order: list[Column], partitions: int | None = None,
                  by: list[str] | None = None) -> DataFrame:
    """Add ``_pos`` (0-based place in ``order``) and ``_total`` (number of
    rows), counted within each ``by`` group when ``by`` is given.

    ``order`` must be a total order within a group (end it with a unique
    key) and ``by`` columns must not be NULL.  Rows are range-partitioned on
    ``by`` then ``order``, so a large group spreads over many partitions; a
    row's place is its place inside its partition plus the rows of its group
    in earlier partitions.  The range-partitioned rows are checkpointed so
    that the layout, which depends on a sample, is fixed before it is used
    twice.
    """
    by = list(by or [])
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    pid = F.spark_partition_id().cast("long")
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", pid)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    before = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_pid", *by, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )
    # Without groups the offsets have one row per partition: a bounded
    # broadcast.  With groups Spark sizes the join itself.
    offsets = offsets if by else F.broadcast(offsets)
    return (
        ranged.join(offsets, ["_pid", *by])
        .withColumn("_pos", F.col("_offset") + F.col("_local") - F.col("_first"))
        .drop("_pid", "_local", "_offset", "_first")
    )


def tile_of(pos: Column, total: Column, buckets: int) -> Column:
    """The 1-based tile of a 0-based position when ``total`` rows fill
    ``buckets`` tiles, the first ``total mod buckets`` tiles one row larger."""
    q = _ldiv(total, F.lit(buckets))
    r = (total % buckets).cast("long")
    big = r * (q + 1)
    return F.when(pos < big, _ldiv(pos, q + 1) + 1).otherwise(
        r + _ldiv(pos - big, F.when(q > 0, q)) + 1
    ).cast("int")


def _ldiv(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs; the quotient of an exact multiple is exact."""
    return ((a - a % b) / b).cast("long")
