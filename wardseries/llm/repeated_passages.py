"""Removing passages that an earlier document already has, by blockwise suffix sorting.

Two texts share a passage when some of their suffixes begin alike, so sorted suffixes
put repeats side by side. All suffixes of a corpus fit nowhere; they are sorted one
bucket at a time with the help of a difference cover.

The cover is a set of residues modulo ``PERIOD`` that has, for any two positions, a
distance below ``PERIOD`` that takes both to covered positions. Only suffixes at
covered positions are ranked. Any other suffix starts fewer than ``PERIOD`` bytes
before one, so it is sorted by these few bytes and, where they tie, by that rank.

1. Covered positions are dealt to buckets by hashes of their first bytes; those that
   no other document shares are left out at once.
2. The others are sorted with the bytes around them, a bucket at a time, which finds
   every repeat that spans them.
3. The repeated spans return to their documents.

A string that very many documents have is reduced to its first document wherever
texts are read together, so it never fills a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries.llm.spans import SubstringHashes, mix, text_blocks
from wardseries.llm.storage import read_table, settle

#: Any difference modulo 31 is the difference of two of these residues.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Covered positions, and positions with the bytes around them, that one task sorts at a time.
BUCKET_ENTRIES, BUCKET_CONTEXTS = 1_000_000, 100_000
#: Entries that are compared where they are read, before they go to their buckets.
HELD_ENTRIES = 2_000_000
#: A string in more texts than this among those read together is taken as repeated without asking its bucket.
COMMON = 64

_PLACE = np.full(PERIOD, -1, np.int64)
_PLACE[list(COVER)] = np.arange(len(COVER))


def covered_positions(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Covered positions with ``width`` bytes of their text ahead, for runs of rows.

    Yields the first row, the bytes, the row offsets, and for each position its row
    (from 0), its place among the bytes and a key: a hash of the ``width`` bytes with
    the position's residue in the lowest three bits.
    """
    for first, buf, offsets in text_blocks(column):
        lengths = np.diff(offsets)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        places = _PLACE[(np.arange(offsets[-1]) - offsets[rows]) % PERIOD]
        at = np.flatnonzero((places >= 0) & (np.arange(offsets[-1]) + width <= offsets[rows + 1]))
        hashes = SubstringHashes(buf).of(at, np.full(len(at), width))
        yield first, buf, offsets, rows[at], at, (hashes & ~np.uint64(7)) | places[at].astype(np.uint64)


def useful_keys(keys: np.ndarray, owners: np.ndarray, common: int | None = None) -> np.ndarray:
    """Which entries may lie in a repeated passage; ``keys`` must be sorted.

    Copies that are shifted against each other share a string at two different
    residues. Those that are not share it at every residue, so one residue stands for
    all. With ``common``, strings of more entries than that count as well.
    """
    strings = keys >> np.uint64(3)
    starts = np.flatnonzero(np.append(True, strings[1:] != strings[:-1])) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(starts, append=len(keys))
    last = starts + sizes - 1
    useful = (keys[starts] != keys[last]) | ((keys[starts] & np.uint64(7)) == 0)
    if len(starts):
        useful &= np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
    if common:
        useful |= sizes > common
    return np.repeat(useful, sizes)


def _dealt(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Pack entries by bucket: the bucket and the bytes of each column's part."""
    # Numbers of 16 bits are sorted in one pass; few inputs need more buckets.
    order = np.argsort(bucket.astype(np.uint16) if 0 <= bucket.min(initial=0) <= bucket.max(initial=0) < 1 << 16 else bucket, kind="stable")
    ordered = bucket[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    present = ordered[starts]
    columns = [column[order] for column in columns]
    for number, a, b in zip(present.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]):
        yield number, *(column[a:b].tobytes() for column in columns)


def _by_owner(owners: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, bytes]]:
    yield from _dealt(owners, values)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(schema), schema.types)],
                                      schema=schema)


_ENTRIES = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("owners", pa.binary()), ("keys", pa.binary())])


def _sample(buckets: int, width: int) -> Callable:
    """Deal the keys of covered positions to buckets; those known as repeated at once go straight back to their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settled(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
            order = np.argsort(keys)
            sorted_keys, sorted_owners = keys[order], owners[order]
            known = useful_keys(sorted_keys, sorted_owners, COMMON)
            first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
            asked = np.sort(order[first | ~known])  # in the order of the texts, where owners repeat and compress well
            back = order[known]
            rows = [(_own_bucket(owner, buckets), owner, None, values) for owner, values in _by_owner(owners[back], _short(keys[back]))]
            bucket = (mix(keys[asked] >> np.uint64(3)) % np.uint64(buckets)).astype(np.int64)
            rows += [(number, None, zstandard.compress(o, 1), k) for number, o, k in _dealt(bucket, owners[asked], _short(keys[asked]))]
            return _batch(rows, _ENTRIES)

        held_keys, held_owners, held = [], [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, _, rows, _, keys in covered_positions(batch.column(1), width):
                held_keys.append(keys)
                held_owners.append(ids[first + rows])
                held += len(keys)
                if held > HELD_ENTRIES:
                    yield settled(np.concatenate(held_keys), np.concatenate(held_owners))
                    held_keys, held_owners, held = [], [], 0
        if held:
            yield settled(np.concatenate(held_keys), np.concatenate(held_owners))

    return run


def _own_bucket(owner: int, buckets: int) -> int:
    """A bucket below zero for answers that are known already and only return to their document."""
    return -1 - owner % buckets


def _short(keys: np.ndarray) -> np.ndarray:
    """Half of a key. Different strings that agree in it cost some needless comparisons, no wrong results."""
    return ((keys >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFF8)) | (keys & np.uint64(7)).astype(np.uint32)


def _unpacked(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, column.to_pylist())), dtype)


def _repeated_keys(table: pa.Table) -> pa.Table:
    """The keys in a bucket that may lie in repeated passages, for each document."""
    if table["bucket"][0].as_py() < 0:
        return table.select(["doc_id", "keys"])
    keys, owners = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32), _unpacked(table["owners"], np.int64)
    order = np.argsort(keys)
    order = order[useful_keys(keys[order].astype(np.uint64), owners[order])]
    return pa.Table.from_batches([_batch(list(_by_owner(owners[order], keys[order])),
                                         pa.schema([("doc_id", pa.int64()), ("keys", pa.binary())]))])


def _context_type(length: int) -> np.dtype:
    """A covered position of a document, and the bytes around it that a repeat through it can touch."""
    return np.dtype([("owner", "<i8"), ("at", "<i4"), ("before", "u1"), ("after", "<i4"),
                     ("left", "u1", PERIOD - 1), ("right", "u1", length)])


def _words(bytes_: np.ndarray) -> np.ndarray:
    """Rows of bytes as big-endian 64-bit numbers, so that comparing them compares the bytes."""
    padded = np.zeros((len(bytes_), -(-bytes_.shape[1] // 8) * 8), np.uint8)
    padded[:, :bytes_.shape[1]] = bytes_
    return padded.view(">u8").astype(np.uint64)


def sorted_ranks(bytes_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes; the order, and how many leading bytes each row in it shares with the one before."""
    words = _words(bytes_)
    order = np.lexsort(words.T[::-1])
    ordered = bytes_[order]
    differs = ordered[1:] != ordered[:-1]
    common = np.where(differs.any(1), differs.argmax(1), bytes_.shape[1])
    return order, np.append(0, common)


def repeated_spans(contexts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context, the start and end of the repeats through it; equal where there are none.

    A repeat is a string of ``length`` bytes that also starts in a document with a
    smaller id. Suffixes at the covered positions are sorted once. Those that start
    ``back`` bytes earlier are then told apart by these bytes and, where they tie, by
    the rank of the covered position.
    """
    n = len(contexts)
    right_order, right_common = sorted_ranks(contexts["right"])
    left_order, left_common = sorted_ranks(contexts["left"][:, ::-1])
    # The most bytes that each context shares with any other, to either side.
    ahead, behind = np.empty(n, np.int64), np.empty(n, np.int64)
    ahead[right_order] = np.maximum(right_common, np.append(right_common[1:], 0))
    behind[left_order] = np.maximum(left_common, np.append(left_common[1:], 0))
    ahead, behind = np.minimum(ahead, contexts["after"]), np.minimum(behind, contexts["before"])
    least, most = np.full(n, PERIOD), np.full(n, -1)
    rank, left_rank = np.empty(n, np.int64), np.empty(n, np.int64)
    for back in range(PERIOD):
        rank[right_order] = np.cumsum(right_common < length - back)
        left_rank[left_order] = np.cumsum(left_common < back) if back else 0
        fits = np.flatnonzero((behind >= back) & (ahead >= length - back))
        suffix = left_rank[fits] * (n + 1) + rank[fits]
        order = np.argsort(suffix)
        suffix, members = suffix[order], fits[order]
        starts = np.flatnonzero(np.append(True, suffix[1:] != suffix[:-1])) if len(fits) else fits
        if not len(starts):
            continue
        owners = contexts["owner"][members]
        first = np.repeat(np.minimum.reduceat(owners, starts), np.diff(starts, append=len(members)))
        hit = members[owners > first]
        least[hit] = np.minimum(least[hit], back)
        most[hit] = back
    found = most >= 0
    return np.where(found, contexts["at"] - most, 0), np.where(found, contexts["at"] - least + length, 0)


_SPANS = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("entries", pa.binary())])


def _span_rows(owners: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, bytes]]:
    found = ends > starts
    yield from _by_owner(owners[found], np.column_stack((starts, ends))[found].astype(np.int32))


def _surroundings(buckets: int, width: int, length: int) -> Callable:
    """Deal the covered positions with useful keys to buckets, each with the bytes around it.

    Where texts read together have equal bytes there, only the first document's need a
    comparison with others; the rest are repeats already.
    """
    kind = _context_type(length)

    def settled(contexts: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        around = np.column_stack((contexts["left"], contexts["right"], contexts["before"],
                                  contexts["after"] >> 8, contexts["after"] & 255)).astype(np.uint8)
        words = _words(around)
        order = np.argsort(mix(words * np.arange(1, 2 * words.shape[1], 2, np.uint64)).sum(1))
        ordered = words[order]
        # Equal bytes have equal hashes. Should others share the hash, they only end a group early.
        starts = np.flatnonzero(np.append(True, (ordered[1:] != ordered[:-1]).any(1)))
        owners = contexts["owner"][order]
        first = np.repeat(np.minimum.reduceat(owners, starts), np.diff(starts, append=len(order)))
        later = order[owners > first]
        before, after = contexts["before"][later].astype(np.int64), contexts["after"][later].astype(np.int64)
        whole = before + after >= length
        at = contexts["at"][later]
        rows = [(_own_bucket(owner, buckets), owner, entries) for owner, entries in
                _span_rows(contexts["owner"][later], np.where(whole, at - before, 0), np.where(whole, at + after, 0))]
        asked = np.sort(order[owners == first])
        bucket = (mix(keys[asked] >> np.uint64(3)) % np.uint64(buckets)).astype(np.int64)
        return _batch(rows + [(number, None, zstandard.compress(entries, 3)) for number, entries in _dealt(bucket, contexts[asked])], _SPANS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_contexts, held_keys, held = [], [], 0
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(2)))
            ids = batch.column(0).to_numpy()
            wanted = [np.frombuffer(b"".join(parts), np.uint32) for parts in batch.column(2).to_pylist()]
            for first, buf, offsets, rows, at, keys in covered_positions(batch.column(1), width):
                here = wanted[first:first + len(offsets) - 1]
                pairs = np.concatenate([np.uint64(i) << np.uint64(32) | part.astype(np.uint64) for i, part in enumerate(here)])
                chosen = np.isin(rows.astype(np.uint64) << np.uint64(32) | _short(keys).astype(np.uint64), pairs)
                rows, at, keys = rows[chosen], at[chosen], keys[chosen]
                contexts = np.zeros(len(at), kind)
                contexts["owner"], contexts["at"] = ids[first + rows], at - offsets[rows]
                contexts["before"] = np.minimum(at - offsets[rows], PERIOD - 1)
                contexts["after"] = np.minimum(offsets[rows + 1] - at, length)
                padded = np.concatenate((np.zeros(PERIOD - 1, np.uint8), buf, np.zeros(length, np.uint8)))
                windows = np.lib.stride_tricks.sliding_window_view(padded, PERIOD - 1 + length)[at]
                reach = np.arange(PERIOD - 1)[::-1]
                contexts["left"] = np.where(reach < contexts["before"][:, None], windows[:, :PERIOD - 1], 0)
                contexts["right"] = np.where(np.arange(length) < contexts["after"][:, None], windows[:, PERIOD - 1:], 0)
                held_contexts.append(contexts)
                held_keys.append(keys)
                held += len(at)
                if held > HELD_ENTRIES // 8:
                    yield settled(np.concatenate(held_contexts), np.concatenate(held_keys))
                    held_contexts, held_keys, held = [], [], 0
        if held:
            yield settled(np.concatenate(held_contexts), np.concatenate(held_keys))

    return run


def _sort_bucket(length: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table.select(["doc_id", "entries"])
        contexts = _unpacked(table["entries"], _context_type(length))
        starts, ends = repeated_spans(contexts, length)
        return pa.Table.from_batches([_batch(list(_span_rows(contexts["owner"], starts, ends)),
                                             pa.schema([("doc_id", pa.int64()), ("entries", pa.binary())]))])
    return run


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching (start, end) rows as one, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.column_stack((spans[opens, 0], reach[np.append(opens[1:], len(spans)) - 1]))


def repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Where each document repeats strings of ``length`` bytes that a document with a smaller id has.

    ``documents`` needs ``doc_id`` (bigint, unique) and ``text``; other columns don't
    matter. Texts count as UTF-8 bytes and strings never reach across documents. Returns
    ``doc_id`` and ``spans``, an array of structs of ``start`` and ``end`` (bytes, end
    excluded) that neither overlap nor touch; documents without repeats have no row.
    """
    width = length - PERIOD + 1
    if width < 8:
        raise ValueError(f"length must be at least {PERIOD + 7}")
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    wanted = settle(texts.mapInArrow(_sample(size * len(COVER) // PERIOD // BUCKET_ENTRIES + 1, width),
                                     "bucket bigint, doc_id bigint, owners binary, keys binary")
                    .groupBy("bucket").applyInArrow(_repeated_keys, "doc_id bigint, keys binary"), "repeated-suffixes")
    positions = (wanted.agg(F.sum(F.octet_length("keys").cast("bigint"))).first()[0] or 0) // 4

    # A left join keeps the shuffled texts free of filters, so that one that follows can use them again.
    per_document = wanted.groupBy("doc_id").agg(F.collect_list("keys").alias("keys"))
    found = (texts.join(per_document.hint("merge"), "doc_id", "left").select("doc_id", "text", "keys")
             .mapInArrow(_surroundings(positions // BUCKET_CONTEXTS + 1, width, length), "bucket bigint, doc_id bigint, entries binary")
             .groupBy("bucket").applyInArrow(_sort_bucket(length), "doc_id bigint, entries binary"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [merged_spans(np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2)) for parts in batch.column(1).to_pylist()]
            flat = np.concatenate([np.empty((0, 2), np.int32), *spans]).astype(np.int64)
            pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["start", "end"])
            ends = np.cumsum([0, *map(len, spans)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pairs)], ["doc_id", "spans"])

    return (found.groupBy("doc_id").agg(F.collect_list("entries").alias("entries"))
            .mapInArrow(merge, "doc_id bigint, spans array<struct<start: bigint, end: bigint>>"))


def without_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """What is left of every document once its repeated passages are cut out.

    Returns ``doc_id``, ``kept`` (binary, as a cut may fall within a character; empty for
    null), ``n_bytes`` (before), ``n_removed`` and ``n_spans``. Ids, copies and short
    texts are treated as in ``repeated_passages``.
    """
    spans = repeated_passages(documents, length).hint("merge")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(pc.fill_null(batch.column(1), "").cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                edges = [0, *(edge for span in found or () for edge in (span["start"], span["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(text) - len(kept[-1]))
            counts = pc.fill_null(pc.list_value_length(batch.column(2)), 0).cast(pa.int64())
            sizes = pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), sizes, pa.array(removed, pa.int64()), counts],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (documents.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"))


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` repeats 50 bytes of an earlier one, and a digest of the rest."""
    return (without_passages(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
