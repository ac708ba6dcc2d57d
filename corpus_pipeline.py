"""A corpus made ready for training, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents again; the last one says how often each goes into the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.decontamination import contamination
from hostelry.llm.jaccard_join import jaccard_components
from hostelry.llm.labelled import labelled_sample
from hostelry.llm.line_dedup import drop_repeated_lines
from hostelry.llm.quality import score_quality, train_quality
from hostelry.llm.queries import QUALITY_SAMPLE, mix_documents
from hostelry.session import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = score_quality(docs, train_quality(labelled_sample(docs, labels, "quality", QUALITY_SAMPLE)))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one.  Those of which no
    word is left go: all they said is said elsewhere."""
    return drop_repeated_lines(docs).where(F.col("text").rlike(r"\S"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    copies = jaccard_components(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("n_hit > 0").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that go into the mix, with their number of ``tokens`` and
    ``copies``; columns of these names are replaced."""
    copies = mix_documents(docs).where("copies > 0").select("doc_id", "tokens", "copies")
    return docs.drop("tokens", "copies").join(copies, "doc_id")


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
