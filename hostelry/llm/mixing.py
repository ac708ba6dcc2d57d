"""A training mix whose sources have given weights.

Sources are leaves of a tree (domain, language, source).  The token budget
runs down the tree by weight.  A node never gets more than its documents can
give in the allowed number of epochs; what it can't use goes to its siblings
first, and only what a whole subtree can't use reaches the parent's siblings.
Each leaf then takes whole epochs of its documents and the first part of one
more, in an order drawn from a seed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.session import saved


def mix_sources(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
                budget: float = 1.0, epochs: int = 4, seed: int = 0) -> DataFrame:
    """``(doc_id, <levels>, tokens, copies)`` for every row of ``documents``.

    ``levels`` names the tree's levels from the root and says how to compute
    them; ``weights`` has the weight of a value among its siblings (1 if
    absent).  ``budget`` is a multiple of the tokens there are; tokens are
    runs of non-blank characters.  NULL levels form a leaf of their own.  A
    document without tokens costs nothing and has as many copies as its leaf
    has whole epochs, at least one where the leaf gets anything.
    """
    names = list(levels)
    order = F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1)).alias("order")
    rows = saved(documents.select("doc_id", *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()),
                                  F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
                                  order), "tokens")
    leaves = saved(_leaf_budgets(rows, names, weights, budget, epochs), "budgets")
    # About as many bands of the order as documents in a band, so neither is large.
    bits = max(1, rows.count().bit_length() // 2)
    banded = rows.withColumn("band", F.shiftright("order", 63 - bits))
    bands = banded.groupBy(*names, "band").agg(F.sum("tokens").alias("held"))
    before = Window.partitionBy(*names).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    placed = (bands.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0))).join(leaves, names)
              .select(*names, "band", "held", "before", "whole", "part"))
    inside = banded.join(placed, [*names, "band"])
    cut = (F.col("before") <= F.col("part")) & (F.col("before") + F.col("held") > F.col("part"))
    running = Window.partitionBy(*names, "band").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    split = inside.where(cut).withColumn("reached", F.col("before") + F.sum("tokens").over(running))
    clear = inside.where(~cut).withColumn("reached", F.col("before") + F.col("held"))
    taken = ((F.col("part") > 0) & (F.col("reached") <= F.col("part"))).cast("int")
    return split.unionByName(clear).select("doc_id", *names, "tokens", (F.col("whole") + taken).cast("int").alias("copies"))


def _leaf_budgets(rows: DataFrame, names: list[str], weights: Mapping[str, Mapping[str, float]],
                  budget: float, epochs: int) -> DataFrame:
    """Whole epochs of each leaf, and the tokens to take from one more."""
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("total"))
    nodes = leaves.groupBy().agg((F.sum("total") * budget).alias("share"))
    for depth, name in enumerate(names):
        weight = F.lit(1.0)
        for value, w in weights.get(name, {}).items():
            weight = F.when(F.col(name) == value, F.lit(float(w))).otherwise(weight)
        path, parent = names[:depth + 1], names[:depth]
        children = leaves.groupBy(*path).agg((F.sum("total") * epochs).cast("double").alias("most")).withColumn("weight", weight)
        children = children.join(nodes, parent) if parent else children.crossJoin(nodes)
        nodes = _shared_out(children, parent, name).select(*path, "share")
    whole = F.when(F.col("total") > 0, F.floor(F.col("share") / F.col("total"))).otherwise(0)
    return (leaves.join(nodes, names).withColumn("whole", whole)
            .withColumn("part", F.floor(F.col("share") - F.col("whole") * F.col("total"))))


def _shared_out(children: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Each child's ``share`` of its parent's: by weight, up to ``most``, the
    rest going to siblings that have room.  With children in the order in
    which they fill up, the common level is the highest that any of them
    would set if all before it were full."""
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    ordered = family.orderBy(F.col("most") / F.col("weight"), name)
    full = F.coalesce(F.sum("most").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return (children.where("weight > 0").withColumn("level", (F.col("share") - full) / open_weight)
            .withColumn("share", F.least("most", F.col("weight") * F.max("level").over(family))))
