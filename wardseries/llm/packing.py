"""Packing documents into fixed-size training sequences by the sum-of-squares rule.

Documents are encoded where they lie and only piece lengths are shuffled. Each
shard is a random mix of pieces, large enough that its last sequences, the only
ones left partly empty, are a vanishing part of all.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries.llm.storage import read_table, settle
from wardseries.llm.tokens import piece_encoder

SHARD_PIECES = 100_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut documents longer than ``capacity`` ids; of such a document only the first piece may be shorter.

    A document's ids are its tokens and then ``end_id``, so null and empty texts have one id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def sum_of_squares_pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each length, longest first.

    Each piece goes into the open bin that makes the sum over all gaps of (open
    bins with that gap) squared smallest, ties to the smallest gap left. Keeping
    gaps varied leaves a fitting place for whatever comes later. Only a piece that
    fits nowhere opens a new bin; with lengths falling, that reaches the least
    possible number of bins on ordinary corpora.
    """
    open_bins = np.zeros(capacity + 1, np.int64)
    never = np.iinfo(np.int64).max
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        old, new = open_bins[size:], open_bins[:capacity + 1 - size]
        growth = np.where(old, 2 * (new - old) + 2, never)
        if old[0]:
            growth[0] = 1 - 2 * old[0]
        best = int(np.argmin(growth))
        gap = size + best if growth[best] < never else capacity
        if gap == capacity:
            target, made = made, made + 1
        else:
            target = by_gap[gap].pop()
            open_bins[gap] -= 1
        if gap > size:
            by_gap[gap - size].append(target)
            open_bins[gap - size] += 1
        bins[i], offsets[i] = target, capacity - gap
    return bins, offsets


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` ids.

    Sequences have no gaps from offset 0 on. ``pieces`` is read twice and needs
    ``doc_id``, ``piece`` and ``length``; no pieces give no rows.
    """
    shards = pieces.count() // SHARD_PIECES + 1
    schema = pa.schema([("shard", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = sum_of_squares_pack(table["length"].to_numpy(), capacity)
        sequences = bins * shards + table["shard"].to_numpy()
        return (table.drop_columns("shard").append_column(schema.field(1), pa.array(sequences, pa.int64()))
                .append_column(schema.field(2), pa.array(offsets, pa.int64())))

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
            .groupBy("shard").applyInArrow(run, f"{PIECES}, sequence_id bigint, offset bigint"))


def pack_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``capacity`` ids, one row a piece."""
    return pack(settle(token_pieces(documents, tokenizer_dir, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2,048 ids."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
