"""From raw documents to packed training sequences.

The stages run in order, each on all that the one before kept. Every stage's
result is written as Parquet to shared storage before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries.llm.jaccard_join import jaccard_classes
from wardseries.llm.language import accepted_documents, fit_language_model
from wardseries.llm.line_dedup import without_repeated_lines
from wardseries.llm.mixing import fair_mix
from wardseries.llm.packing import pack_documents
from wardseries.llm.storage import read_table, settle


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach."""
    return accepted_documents(docs, fit_language_model(docs))


def with_own_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename all columns but doc_id and text, so that none clashes with what an operator adds; also returns the way back."""
    names = {c: c if c in ("doc_id", "text") else f"own_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def restored(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*[F.col(own).alias(name) for name, own in names.items()])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line's first occurrence, and drop documents that have nothing else."""
    own, names = with_own_names(docs)
    cleaned = without_repeated_lines(own).where((F.col("removed") == 0) | F.col("text").rlike(r"\S"))
    return restored(cleaned, names).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    kept = jaccard_classes(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share; a document taken twice is there twice."""
    own, names = with_own_names(docs)
    copies = fair_mix(docs).where("copies > 0").select("doc_id", F.sequence(F.lit(1), F.col("copies")).alias("copies"))
    return restored(own.join(copies, "doc_id").withColumn("copies", F.explode("copies")), names)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence of at most 2,048 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
