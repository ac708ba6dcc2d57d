"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRAIN = 1_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third that is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    rows: int, seed: int = 0) -> DataFrame:
    """``(doc_id, text, label)`` of about ``rows`` labelled documents at most,
    chosen by a hash of the id.  Rows without id, label or text are left out,
    and so are held-out documents.  ``rows`` bounds the sample and with it
    the broadcast of its labels."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out()).select(
        "doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_GRAIN)) < int(share * _GRAIN))
    return documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
