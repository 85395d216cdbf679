"""Exact token counts for every context limit, from one histogram of encoded lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardseries.llm.storage import read_table
from wardseries.llm.tokens import piece_encoder


def token_lengths(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document; a null or empty text has 0 tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_dir)
        for batch in batches:
            counts = pa.array(encoder.count(batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What holds at each encoded length that occurs, from suffix sums over the histogram.

    Returns for each ``n_tokens``: ``documents`` of that length, ``longer_documents``,
    ``longer_tokens`` (all tokens of the longer ones), ``truncated_tokens`` (the
    total if every document is cut at this length) and ``share_up_to`` (documents
    no longer than this). Only the histogram is windowed: it has at most one row
    for each length, however many documents there are. No documents, no rows.
    """
    histogram = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    above = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    longer = F.coalesce(F.sum("documents").over(above), F.lit(0))
    longer_tokens = F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(above), F.lit(0))
    tokens = F.sum(F.col("documents") * F.col("n_tokens")).over(everywhere)
    documents = F.sum("documents").over(everywhere)
    return histogram.select(
        "n_tokens", "documents", longer.alias("longer_documents"), longer_tokens.alias("longer_tokens"),
        (tokens - longer_tokens + longer * F.col("n_tokens")).alias("truncated_tokens"),
        (1 - longer / documents).alias("share_up_to"))


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left if every document is cut at ``limit``, for any limit of 0 or more."""
    kept = F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("documents"))
    return histogram.agg(kept).first()[0] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed; None without documents."""
    return histogram.where(F.col("share_up_to") >= share).agg(F.min("n_tokens")).first()[0]


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The length histogram of all ``documents``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return length_histogram(token_lengths(read_table(spark, folder, "documents"), tokenizer_dir))
