"""Nearest neighbours by largest inner product, to a measured recall.

Vectors are dealt into blocks by the pivot whose direction is nearest, and a
query is compared with whole blocks, those of its nearest pivots first.  How
many blocks that takes depends on the data: a bounded set of queries is
compared with every block, and the place of the blocks that hold their true
neighbours says how far all queries have to go.  Where vectors have no
structure that can be all blocks, and the result is exact.

Of equal vectors only the first ``k + 1`` can appear in a result, and equal
queries are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostelry.session import saved

CELL_ROWS = 4096  # larger blocks are compared in several cells
MEASURED_QUERIES = 256
_CHUNK = 1000
_USABLE = """size(embedding) > 0 AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"""


def nearest(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.99) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows
    of every row of ``vectors`` (``vec_id, embedding``) that fulfils the SQL
    condition ``is_query``, ties to the smaller id.  Of the true neighbours of
    the measured queries at least the share ``recall`` is found; 1 compares
    them all.  NULL, zero and non-finite vectors take no part; other columns
    play none."""
    usable = vectors.where(_USABLE).select("vec_id", "embedding").withColumn("same", F.xxhash64("embedding"))
    copies = Window.partitionBy("same").orderBy("vec_id")
    nodes = saved(usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "vectors")
    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "same")
    starts = saved(nodes.where("copy = 1").join(queries.select("same").distinct(), "same", "left_semi")
                   .select("same", "embedding"), "starts")

    pivots = _pivots(nodes)
    blocks = saved(_ranked(nodes.select("vec_id", "embedding"), pivots, 1)
                   .select("vec_id", "embedding", F.col("blocks")[0].alias("block")), "blocks")
    depth = len(pivots)
    if recall < 1:
        measured = starts.orderBy(F.xxhash64("same", F.lit("measured"))).limit(MEASURED_QUERIES)
        depth = _depth(_search(measured, blocks, pivots, depth, k + 1), k, recall)
    best = _search(starts, blocks, pivots, depth, k + 1)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "near"))
    return (queries.join(best, "same").where("query_id != near").withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("near").alias("vec_id"), "score"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _pivots(nodes: DataFrame) -> np.ndarray:
    """Directions of about as many vectors as there are vectors to each."""
    distinct = nodes.where("copy = 1")
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(max(1, isqrt(distinct.count()))).select("embedding").toArrow()
    if not sample.num_rows:
        return np.empty((0, 1))
    x = _matrix(sample["embedding"].combine_chunks())
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _ranked(rows: DataFrame, pivots: np.ndarray, most: int) -> DataFrame:
    """``rows`` with the ``most`` nearest ``blocks`` of their ``embedding``, nearest first."""
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _CHUNK):
                batch = whole.slice(at, _CHUNK)
                scores = -(_matrix(batch.column("embedding")) @ shared.value.T)
                order = scores.argmin(axis=1)[:, None] if most == 1 else scores.argsort(axis=1, kind="stable")[:, :most]
                ends = np.arange(len(order) + 1, dtype=np.int32) * order.shape[1]
                ranked = pa.ListArray.from_arrays(pa.array(ends), pa.array(order.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, ranked], [*batch.schema.names, "blocks"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(rank, f"{fields}, blocks array<int>")


def _depth(found: DataFrame, k: int, recall: float) -> int:
    """How many blocks hold the share ``recall`` of the neighbours in ``found``.
    A query finds itself too, which doesn't count."""
    turns = np.sort(found.select("turn").toArrow()["turn"].to_numpy())
    missed = int((1 - recall) * len(turns) * k / (k + 1))
    return int(turns[len(turns) - 1 - missed]) + 1 if len(turns) else 1


def _search(starts: DataFrame, blocks: DataFrame, pivots: np.ndarray, depth: int, most: int) -> DataFrame:
    """``(same, near, score, turn)``: the ``most`` nearest vectors of each query
    in its ``depth`` nearest blocks; ``turn`` is the place of the vector's block."""
    cells = F.broadcast(blocks.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("parts")))
    cell = F.col("part") * len(pivots) + F.col("block")
    held = (blocks.join(cells, "block").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
            .select(cell.alias("cell"), F.lit(-1).alias("turn"), F.col("vec_id").alias("id"), "embedding",
                    F.lit(None).cast("double").alias("bar")))
    asked = (_ranked(starts, pivots, depth).select("same", "embedding", F.posexplode("blocks").alias("turn", "block"))
             .join(cells, "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select(cell.alias("cell"), "turn", F.col("same").alias("id"), "embedding"))
    # The nearest blocks set a bar that few vectors of the others reach.
    near = isqrt(depth)
    first = saved(_best(_compared(held, asked.where(F.col("turn") < near).withColumn("bar", F.lit(None).cast("double")), most),
                        most), "found")
    if near >= depth:
        return first
    bars = first.groupBy(F.col("same").alias("id")).agg(F.when(F.count(F.lit(1)) >= most, F.min("score")).alias("bar"))
    rest = _compared(held, asked.where(F.col("turn") >= near).join(bars, "id", "left").select(*held.columns), most)
    return saved(_best(first.union(rest), most), "found")


def _best(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest of each query."""
    order = Window.partitionBy("same").orderBy(F.desc("score"), "near")
    return found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most).drop("_place")


def _compared(held: DataFrame, asked: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest vectors of each query in each cell, if they reach its bar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The vectors of a cell come first, then the queries that ask for it.
        at, ids, vectors = None, [], []
        for batch in batches:
            cell, turn = batch.column("cell").to_numpy(), batch.column("turn").to_numpy()
            changes = np.flatnonzero((np.diff(cell) != 0) | (np.diff(turn < 0) != 0)) + 1
            for start, end in zip([0, *changes], [*changes, len(cell)]):
                if cell[start] != at:
                    at, ids, vectors = cell[start], [], []
                if turn[start] < 0:
                    rows = batch.slice(start, end - start)
                    ids.append(rows.column("id").to_numpy())
                    vectors.append(_matrix(rows.column("embedding")))
                    continue
                ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                for low in range(start, end, _CHUNK):
                    yield _nearest_in(batch.slice(low, min(_CHUNK, end - low)), ids[0], vectors[0], most)

    rows = held.union(asked).repartition("cell").sortWithinPartitions("cell", "turn")
    return rows.mapInArrow(compare, "same long, near long, score double, turn int")


def _nearest_in(queries: pa.RecordBatch, ids: np.ndarray, x: np.ndarray, most: int) -> pa.RecordBatch:
    q = _matrix(queries.column("embedding"))
    scores = q @ x.T
    most = min(most, len(ids))
    bar = queries.column("bar").fill_null(-np.inf).to_numpy()
    least = np.maximum(np.partition(scores, len(ids) - most, axis=1)[:, len(ids) - most], bar)
    # Products of whole matrices may differ in their last bits, so ties are settled by products of single rows.
    row, col = np.nonzero(scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
    exact = np.einsum("ij,ij->i", q[row], x[col])
    order = np.lexsort((ids[col], -exact, row))
    row, col, exact = row[order], col[order], exact[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    row = row[kept]
    return pa.RecordBatch.from_arrays(
        [queries.column("id").take(pa.array(row)), pa.array(ids[col[kept]]), pa.array(exact[kept]), queries.column("turn").take(pa.array(row))],
        ["same", "near", "score", "turn"])
