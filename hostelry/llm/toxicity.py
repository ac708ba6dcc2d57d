"""Toxicity scores from a sparse linear model over hashed word features.

A text's features are its words, pairs of neighbouring words and pairs with
one word between them, hashed to ``2 ** BITS`` places and counted once per
text.  The model is a logistic regression learnt with FTRL-proximal: every
place has its own learning rate, and an L1 penalty keeps most weights at
zero, so that the model is a short list of places and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.llm.words import ALPHANUMERIC, mix, slices, split_words

BITS = 20
BIAS = -1
_SKIP = np.uint64(0xD6E8FEB86659FD93)
_NEXT = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class SparseModel:
    """Places with a weight other than zero, their weights, and the bias."""
    places: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text row and hashed place of every word, pair and skip pair."""
    w = split_words(texts, ALPHANUMERIC)
    h, doc = w.hash, w.doc
    near, apart = doc[1:] == doc[:-1], doc[2:] == doc[:-2]
    hashed = np.concatenate([h, mix(h[:-1] * _NEXT + h[1:])[near], mix(h[:-2] * _SKIP + h[2:])[apart]])
    return np.concatenate([doc, doc[:-1][near], doc[:-2][apart]]), (hashed >> np.uint64(64 - BITS)).astype(np.int64)


def train_toxicity(labelled: DataFrame, shards: int = 2, epochs: int = 6, alpha: float = 5.0,
                   beta: float = 1.0, l1: float = 20.0, toxic_weight: float = 8.0,
                   least_texts: int = 5) -> SparseModel:
    """Fit on ``(doc_id, text, label)`` rows, a bounded sample.  Each shard
    learns on its own rows in a fixed order, from features that at least
    ``least_texts`` of them have; weights are the shards' means.  An error on
    a toxic text, of which there are few, counts ``toxic_weight`` times.
    Without rows the model is empty and scores every text 0.5."""

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        labels = rows["label"].to_numpy()
        places = []
        for text in rows["text"].combine_chunks():
            places.append(np.unique(word_features(pa.array([text.as_py()], pa.large_string()))[1]))
        texts = np.bincount(np.concatenate(places), minlength=1 << BITS)
        places = [found[texts[found] >= least_texts] for found in places]
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        penalty = np.full(len(z), l1)
        penalty[BIAS] = 0

        def weights(at: np.ndarray | slice) -> np.ndarray:
            shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
            return -shrunk / ((beta + np.sqrt(n[at])) / alpha)

        for _ in range(epochs):
            for found, label in zip(places, labels):
                at = np.append(found, BIAS)
                w = weights(at)
                error = (_sigmoid(w.sum()) - label) * (toxic_weight if label else 1)
                root = np.sqrt(n[at])
                n[at] += error * error
                z[at] += error - (np.sqrt(n[at]) - root) / alpha * w
        w = weights(slice(None))
        kept = np.flatnonzero(w[:BIAS])
        return pa.table({"place": np.append(kept, BIAS), "weight": np.append(w[kept], w[BIAS])})

    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")
    learnt = (labelled.select(shard, "doc_id", "text", "label").groupBy("shard")
              .applyInArrow(learn, "place long, weight double")
              .groupBy("place").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("shards"))
              .toPandas())
    bias = learnt[learnt["place"] == BIAS]
    if bias.empty:
        return SparseModel(np.empty(0, np.int64), np.empty(0), 0.0)
    taught = float(bias["shards"].iloc[0])
    rest = learnt[learnt["place"] != BIAS]
    return SparseModel(rest["place"].to_numpy(np.int64), rest["weight"].to_numpy(float) / taught,
                       float(bias["weight"].iloc[0]) / taught)


def score_toxicity(documents: DataFrame, model: SparseModel, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents``; other
    columns play no part.  Empty and NULL texts get the score of no words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << BITS)
        dense[shared.value.places] = shared.value.weights
        for batch in batches:
            for part in slices(batch, "text"):
                doc, place = word_features(part.column("text"))
                telling = np.flatnonzero(dense[place])
                once = np.unique(doc[telling] << BITS | place[telling])
                total = np.bincount(once >> BITS, dense[once & ((1 << BITS) - 1)], part.num_rows)
                p = _sigmoid(total + shared.value.bias)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
