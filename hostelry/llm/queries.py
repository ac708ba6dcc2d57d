"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and
applies one operator with its production settings to every row."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.decontamination import contamination
from hostelry.llm.jaccard_join import jaccard_components
from hostelry.llm.labelled import held_out, labelled_sample
from hostelry.llm.license_scan import scan_licenses
from hostelry.llm.line_dedup import drop_repeated_lines
from hostelry.llm.mixing import mix_sources
from hostelry.llm.neighbours import nearest
from hostelry.llm.passage_dedup import drop_repeated_passages
from hostelry.llm.quality import score_quality, train_quality
from hostelry.llm.substring_dedup import drop_repeated_strings
from hostelry.llm.toxicity import score_toxicity, train_toxicity
from hostelry.llm.vector_codes import encode_vectors
from hostelry.session import saved

TOXICITY_SAMPLE = 16_000
QUALITY_SAMPLE = 12_000


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled documents
    that are not held out."""
    documents = _read(spark, folder, "documents")
    model = train_toxicity(labelled_sample(documents, _read(spark, folder, "labels"), "toxic", TOXICITY_SAMPLE))
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents
    that are not held out."""
    documents = _read(spark, folder, "documents")
    model = train_quality(labelled_sample(documents, _read(spark, folder, "labels"), "quality", QUALITY_SAMPLE))
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's set of four-word shingles and the group of
    documents that it shares at least 85 percent with, directly or in a chain."""
    return jaccard_components(_read(spark, folder, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words or more of a benchmark
    item, and a digest of the items."""
    found = contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly
    or but for one word."""
    return drop_repeated_lines(_read(spark, folder, "documents"))


# The mix that is asked for: what kind of source each is, and the weights.
DOMAINS = {"web": ["src0", "src1", "src2", "src3", "src4"], "books": ["src5", "src6", "src7", "src8", "src9"]}
WEIGHTS = {"domain": {"web": 2.0, "books": 3.0, "other": 1.0}, "lang": {"en": 2.0}}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a training mix with set weights for
    domains, languages and sources."""
    return mix_documents(_read(spark, folder, "documents"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The copies of each document under the weights above."""
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return mix_sources(documents, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, WEIGHTS)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry a known licence notice."""
    return scan_licenses(_read(spark, folder, "documents"))


def repeated_strings_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is covered by strings of 400 bytes that
    occur elsewhere, and a digest of the rest."""
    found = drop_repeated_strings(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(_read(spark, folder, "embeddings"), "vec_id % 20 = 0")


def repeated_passages_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are covered by runs of 35 words that
    occur elsewhere, and a digest of the rest."""
    found = drop_repeated_passages(_read(spark, folder, "documents"), words=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as 16 codebook entries, its squared error, the errors of
    its label together, and a digest of the codebooks."""
    coded, codebooks = encode_vectors(_read(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = saved(coded.select("vec_id", "label", "code", "error"), "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
