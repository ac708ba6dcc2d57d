"""``lead`` within groups that may be very large.

``lead().over(Window.partitionBy(g).orderBy(o))`` puts every row of a group in
one task; a room or guest holding a third of all rows would then run alone.
``next_in_group`` range-partitions on ``(g, o)`` instead, so a large group is
split over many tasks, takes the next row inside each range, and fetches the
next row across a range boundary from a table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostelry.session import ensure_checkpoint_dir


def next_in_group(df: DataFrame, by: list[str], order: list[str], carry: list[str],
                  partitions: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: its value on the following
    row of the same ``by`` group in ascending ``order`` (NULL on a group's last
    row).  ``order`` must be a total order within each group and ``by``
    columns must not be NULL.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by + order]
    # The range boundaries come from a sample; checkpointing fixes the layout
    # before it is read twice (rows and per-range first rows).
    ranged = (df.repartitionByRange(n, *keys)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    head = F.struct(*[F.col(c).alias(c) for c in by + carry])
    within = Window.partitionBy("_pid").orderBy(*keys)
    rows = ranged.withColumn("_next", F.lead(head).over(within))
    firsts = ranged.groupBy("_pid").agg(F.min_by(head, F.struct(*keys)).alias("_first"))
    following = firsts.select(
        "_pid", F.lead("_first").over(Window.orderBy("_pid")).alias("_following"))
    # ``following`` has one row per range partition: a bounded broadcast.
    joined = rows.join(F.broadcast(following), "_pid", "left")
    nxt = F.coalesce(F.col("_next"), F.col("_following"))
    same = None
    for c in by:
        cond = nxt[c] == F.col(c)
        same = cond if same is None else same & cond
    out = joined
    for c in carry:
        out = out.withColumn(f"next_{c}", F.when(same, nxt[c]))
    return out.drop("_pid", "_next", "_following")


def running_max(df: DataFrame, by: list[str], order: list[str], value: str, out: str,
                include_current: bool = True, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` over the rows of the same ``by`` group
    that come before (and, with ``include_current``, at) this row in
    ascending ``order``; NULL when there are none.  ``order`` must be a total
    order within each group.

    Like ``next_in_group``, a large group is range-split over many tasks: each
    range computes its own running maximum and adds the maximum of the same
    group over earlier ranges, taken from a table with one row per range and
    group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by + order]
    ranged = (df.repartitionByRange(n, *keys)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    last = Window.currentRow if include_current else -1
    within = (Window.partitionBy("_pid", *by).orderBy(*[F.col(c) for c in order])
              .rowsBetween(Window.unboundedPreceding, last))
    local = ranged.withColumn("_local", F.max(value).over(within))
    summary = ranged.groupBy("_pid", *by).agg(F.max(value).alias("_part"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_pid", *by, F.max("_part").over(earlier).alias("_carry"))
    return (local.join(carry, ["_pid", *by])
            .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
            .drop("_pid", "_local", "_carry"))
