"""Drawing documents that resemble a target collection, by importance resampling.

Every run of consecutive words is hashed to one of a fixed number of buckets. The
corpus and the target collection are each summed up by their bucket counts, and a
document's weight is the logarithm of how much likelier its features are in the
target. Noise that depends on the document's id alone turns the highest scores into
a random draw in proportion to these weights, which reruns repeat.

Texts are handled many at a time: joined with separators between them, one regular
expression pass finds all words, and a search among the texts' offsets tells which
runs of words would reach from one text into the next.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardseries.llm.storage import read_table, settle

#: Digits, a-z and everything beyond ASCII; capitals are lower-cased first.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = "\n"
#: About this much text is joined at a time; one longer text is handled by itself.
JOINED_BYTES = 1 << 20


def joined_texts(column: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """Texts joined with a separator after each, A-Z lower-cased, and the offset at which each one starts."""
    column = pc.fill_null(column, "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + JOINED_BYTES, "right")))
        texts = column.slice(first, last - first).to_pylist()
        yield SEPARATOR.join([*texts, ""]).encode().lower(), np.append(0, ends[first:last - 1] - before)
        first = last


def bucketed_features(column: pa.Array, most_words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each joined run of texts: every feature's text and bucket, and the number of words in each text.

    A feature is 1 to ``most_words`` consecutive words of one text, joined by single
    spaces. Its bucket is the CRC-32 of its UTF-8 bytes modulo ``buckets``.
    """
    for data, offsets in joined_texts(column):
        found = list(WORD.finditer(data))
        words = [match[0] for match in found]
        owner = np.searchsorted(offsets, np.fromiter(map(re.Match.start, found), np.int64, len(found)), "right") - 1
        sums, owners, hashed = list(map(crc32, words)), [owner], []
        hashed.append(np.fromiter(sums, np.int64, len(sums)))
        for more in range(1, most_words):
            # The checksum of a longer run continues that of the run without its last word.
            sums = list(map(crc32, words[more:], map(crc32, repeat(b" "), sums)))
            within = owner[more:] == owner[:len(sums)]
            hashed.append(np.fromiter(sums, np.int64, len(sums))[within])
            owners.append(owner[more:][within])
        yield np.concatenate(owners), np.concatenate(hashed) % buckets, np.bincount(owner, minlength=len(offsets))


def bucket_counts(texts: DataFrame, most_words: int, buckets: int) -> np.ndarray:
    """How often the features of all ``texts`` (column ``text``) fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, hashed, _ in bucketed_features(batch.column(0), most_words, buckets):
                counts += np.bincount(hashed, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "features"])

    rows = (texts.select("text").mapInArrow(run, "bucket bigint, features bigint")
            .groupBy("bucket").agg(F.sum("features").alias("features")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["features"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1,000 times the logarithm of how much likelier it is in the target, rounded down.

    Every bucket counts once more than it occurs, so that none has probability zero.
    """
    corpus_size, target_size = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_size / ((s + 1) * target_size)))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def resampling_noise(doc_id: int, seed: int) -> int:
    """1,000 times a draw from the Gumbel distribution, rounded down; it depends on seed and id alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def ranked(rows: DataFrame, order: list, most: int) -> DataFrame:
    """The first ``most`` rows by ``order`` with their ``rank`` from 1; needs an order without ties.

    Rows are sorted into ranges across the cluster and numbered range by range, so
    they never come together in one task. Only range sizes are summed in one place.
    """
    ranges = settle(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")).where(F.col("_before") < most))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.join(starts, "_range").withColumn("rank", (F.col("_before") + place).cast("bigint"))
            .where(F.col("rank") <= most).drop("_range", "_before"))


def resample(documents: DataFrame, target: DataFrame, most_words: int = 2, buckets: int = 10_000, percent: int = 10,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Score all ``documents`` by likeness to ``target`` and rank the drawn ones.

    ``documents`` needs ``doc_id`` (bigint, unique) and ``text``, ``target`` needs
    ``text``; other columns don't matter. Returns ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank``, all bigint. ``percent`` of the documents with
    ``least_words`` or more are drawn, those with the highest scores, ties to the
    smaller id; the others have a null rank. Null and empty texts have no features and
    weight 0. With an empty target every bucket is judged as if the target were uniform.
    """
    gains = bucket_gains(bucket_counts(documents, most_words, buckets), bucket_counts(target, most_words, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weights, words = [], [], []
            for owners, hashed, sizes in bucketed_features(batch.column(1), most_words, buckets):
                features.append(np.bincount(owners, minlength=len(sizes)))
                # Sums of whole numbers stay exact in doubles up to 2**53.
                weights.append(np.bincount(owners, gains[hashed], len(sizes)).astype(np.int64))
                words.append(sizes)
            ids = batch.column(0).to_pylist()
            noise = np.array([resampling_noise(i, seed) for i in ids], np.int64)
            features, weights, words = (np.concatenate([np.empty(0, np.int64), *part]) for part in (features, weights, words))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (features, weights, weights + noise, words))],
                                             ["doc_id", "n_features", "weight", "score", "words"])

    scored = settle(documents.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, n_features bigint, weight bigint, score bigint, words bigint"), "scores")
    eligible = scored.where(F.col("words") >= least_words).select("doc_id", "score")
    drawn = ranked(eligible, [F.desc("score"), F.asc("doc_id")], eligible.count() * percent // 100)
    return (scored.join(drawn.select("doc_id", "rank"), "doc_id", "left")
            .select("doc_id", "n_features", "weight", "score", "rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` scored by the single words they share with ``benchmark``; a tenth is drawn."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), most_words=1)
