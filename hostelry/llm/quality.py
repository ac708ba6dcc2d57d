"""Text quality from how well known good and known bad text compress a text.

One zstandard dictionary is built from good labelled texts and one from bad
ones.  A text is compressed with either in short segments, so that the
dictionary counts as much at its end as at its start.  The difference of the
two sizes over their sum, and the share of the text that remains with the
good dictionary, become a score between 0 and 1 by a logistic fit on labelled
texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 1024
LEVEL = 3
DICTIONARY_BYTES = 1 << 16


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of bad and good text, and the weights of the logistic fit."""
    bad: bytes
    good: bytes
    weights: tuple[float, float, float, float]


def train_quality(labelled: DataFrame) -> CompressionModel:
    """Fit on ``(doc_id, text, label)`` rows, a bounded sample: half of them
    build the dictionaries, half the logistic fit.  A class without texts
    gets an empty dictionary; without any rows every score is 0.5."""
    half = F.xxhash64("doc_id", F.lit("half")) % 2 == 0

    def dictionary(rows: pa.Table) -> pa.Table:
        texts = [t.encode() for t in rows.sort_by("doc_id")["text"].to_pylist()]
        return pa.table({"label": rows["label"][:1], "content": pa.array([_dictionary(texts)], pa.binary())})

    built = labelled.where(half).groupBy("label").applyInArrow(dictionary, "label int, content binary").collect()
    content = {r["label"]: bytes(r["content"]) for r in built}
    model = CompressionModel(content.get(0, b""), content.get(1, b""), (0.0, 0.0, 0.0, 0.0))
    unseen = labelled.where(~half)
    fitted = _measured(unseen, model, "label int").select("difference", "share", "label").toPandas()
    return CompressionModel(model.bad, model.good, _fit(fitted.to_numpy(float)))


def score_quality(documents: DataFrame, model: CompressionModel, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents``; other
    columns play no part.  Empty and NULL texts compress alike either way and
    get the score of a difference and share of zero."""
    a, b, c, d = model.weights
    x = F.lit(a) + b * F.col("difference") + c * F.col("share") + d * F.col("difference") * F.col("share")
    return (_measured(documents, model).withColumn("score", 1 / (1 + F.exp(-x)))
            .select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def _measured(documents: DataFrame, model: CompressionModel, more: str = "") -> DataFrame:
    """``difference`` and ``share`` of each text, and the column ``more`` declares."""
    names = ["doc_id", *more.split()[:1]]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = _compressor(shared.value.bad), _compressor(shared.value.good)
        for batch in batches:
            sizes = np.zeros((batch.num_rows, 3))
            for i, text in enumerate(batch.column("text")):
                data = (text.as_py() or "").encode()
                for at in range(0, len(data), SEGMENT):
                    piece = data[at:at + SEGMENT]
                    sizes[i] += len(bad.compress(piece)), len(good.compress(piece)), len(piece)
            difference = (sizes[:, 0] - sizes[:, 1]) / np.maximum(sizes[:, 0] + sizes[:, 1], 1)
            share = sizes[:, 1] / np.maximum(sizes[:, 2], 1)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(difference), pa.array(share)],
                                             [*names, "difference", "share"])

    schema = ", ".join(["doc_id long", *([more] if more else []), "difference double", "share double"])
    return documents.select(*names, "text").mapInArrow(measure, schema)


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    pieces = [t[at:at + 2 * SEGMENT] for t in texts for at in range(0, len(t), 2 * SEGMENT)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    plain = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(**plain)
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=content, **plain)


def _fit(rows: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> tuple[float, float, float, float]:
    """Logistic weights of (1, difference, share, their product) by Newton steps."""
    if not len(rows):
        return 0.0, 0.0, 0.0, 0.0
    x = np.column_stack([np.ones(len(rows)), rows[:, 0], rows[:, 1], rows[:, 0] * rows[:, 1]])
    w = np.zeros(4)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (p - rows[:, 2]) + ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(4)
        w = w - np.clip(np.linalg.solve(bend, slope), -20, 20)
    return tuple(map(float, w))
