"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents with equal shingle sets are one class, and classes are joined by a
T-occurrence search: two similar sets must share most of their shingles, so a
partner occurs in many of a document's inverted lists. The search runs in three
steps, none of which loses a pair:

1. Order all shingles by hash. Similar sets share a known number of shingles
   within a leading part of both, so only classes with that many repeated
   leading shingles go on.
2. Count each remaining shingle exactly and order them from rare to common. Two
   similar sets now share one of their rarest shingles and are of similar size;
   classes for which both is true form a group.
3. Within a group, merge each document's short inverted lists (by sorting their
   entries), probe the long ones by binary search (DivideSkip), and keep partners
   that reach the overlap.

Shingles travel as packed arrays split by hash range, so one very common shingle
is a long array in one range, never a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries.llm.components import connected_components
from wardseries.llm.spans import DEALT, dealt_to_ranges, mix, text_shingles
from wardseries.llm.storage import meeting_blocks, read_table, settle

RANGE_ENTRIES = 400_000
BLOCK_DOCUMENTS = 2_000
EXTRA_PERCENT = 10


def least_overlap(size, percent: int):
    """Shingles that a set of ``size`` must share with any set similar to it."""
    return -(-percent * size // 100)


def _signatures(percent: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, leading = [], [], []
            for own in text_shingles(batch.column(1), width):
                n = len(own)
                sizes.append(n)
                with np.errstate(over="ignore"):
                    keys.append(int(mix(np.array([mix(own + np.uint64(n)).sum()]))[0].astype(np.int64)) if n else None)
                leading.append(own[:n - least_overlap(n, percent) + EXTRA_PERCENT * n // 100 + 1].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(leading, pa.binary())],
                ["id", "size", "key", "shingles"])
    return run


def _by_range(ranges: int):
    """Deal the packed shingles of (owner, shingles) rows out to hash ranges, owner beside shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            hashes = np.frombuffer(b"".join(own.values()), np.uint64)
            owners = np.repeat(np.fromiter(own, np.int64, len(own)), [len(x) // 8 for x in own.values()])
            yield dealt_to_ranges(hashes, owners, ranges)
    return run


def _packed_by_owner(parts: int, listed: bool):
    """Count each shingle's owners within a hash range and deal the result out by owner.

    With ``listed``, an owner gets each shingle that others have too, with the
    number of its owners, and one entry that counts those it has alone (shingle 0,
    count negative). Otherwise it only gets how many it shares.
    """
    def run(table: pa.Table) -> pa.Table:
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
        order = np.lexsort((owners, hashes))
        owners, hashes = owners[order], hashes[order]
        fresh = np.ones(len(owners), bool)
        fresh[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
        owners, hashes = owners[fresh], hashes[fresh]
        _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        counts = counts[which]
        shared = counts > 1
        if listed:
            single, times = np.unique(owners[~shared], return_counts=True)
            owners, hashes, counts = (np.concatenate(x) for x in (
                (owners[shared], single), (hashes[shared], np.zeros(len(single), np.uint64)), (counts[shared], -times)))
        else:
            owners, counts = np.unique(owners[shared], return_counts=True)
            hashes = np.empty(0, np.uint64)
        to = (mix(owners.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(to, kind="stable")
        present = np.unique(to)
        cuts = np.append(np.searchsorted(to[order], present), len(to))
        pieces = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table({"part": pa.array(present, pa.int32()), **{
            name: pa.array([values[piece].tobytes() if len(values) else b"" for piece in pieces], pa.binary())
            for name, values in (("owners", owners), ("hashes", hashes), ("counts", counts))}})
    return run


def _sum_shared(table: pa.Table) -> pa.Table:
    keys, which = np.unique(np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64), return_inverse=True)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64)
    return pa.table({"key": keys, "repeated": np.bincount(which, counts, len(keys)).astype(np.int64)})


def _rarest(percent: int):
    """(shingle, id, size) for the shared shingles among each owner's rarest, of which similar sets have one in common."""
    def run(table: pa.Table) -> pa.Table:
        owners, hashes, counts = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (
            ("owners", np.int64), ("hashes", np.uint64), ("counts", np.int64)))
        order = np.lexsort((hashes, counts, owners))
        owners, hashes, counts = owners[order], hashes[order], counts[order]
        _, starts, which = np.unique(owners, return_index=True, return_inverse=True)
        alone = np.bincount(which, np.where(counts < 0, -counts, 0)).astype(np.int64)
        entries = np.bincount(which, counts < 0).astype(np.int64)
        shared = np.bincount(which, counts > 0).astype(np.int64)
        leading = alone + shared - least_overlap(alone + shared, percent) + 1 - alone
        rank = np.arange(len(owners)) - starts[which] - entries[which]
        chosen = (counts > 0) & (rank < leading[which])
        return pa.table({"shingle": hashes[chosen].view(np.int64), "id": owners[chosen], "size": (alone + shared)[which][chosen]})
    return run


def divide_skip_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join every two similar sets, directly or through others; see the module's step 3."""
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    by_token = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[by_token], owners[by_token]
    group = np.arange(len(sets))
    links = []
    for q in range(1, len(sets)):
        own = sets[q]
        need = least_overlap(len(own), percent)
        begin, end = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
        by_length = np.argsort(end - begin, kind="stable")
        short, long = by_length[:len(own) - need + 1], own[by_length[len(own) - need + 1:]]
        merged = np.concatenate([owners[begin[i]:end[i]] for i in short])
        merged = merged[(merged < q) & (sizes[merged] >= need) & (group[merged] != group[q])]
        merged.sort(kind="stable")
        partners, seen = np.unique(merged, return_counts=True)
        for partner, overlap in zip(partners.tolist(), seen.tolist()):
            if group[partner] == group[q]:
                continue
            other = sets[partner]
            at = np.minimum(np.searchsorted(other, long), len(other) - 1)
            overlap += int((other[at] == long).sum())
            if 100 * overlap >= percent * (len(own) + len(other) - overlap):
                links.append((ids[q], ids[partner]))
                group[group == group[partner]] = group[q]
    return links


def _search(percent: int):
    def run(table: pa.Table) -> pa.Table:
        links = divide_skip_links(table["id"].to_pylist(),
                                  [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        return pa.table({"u": pa.array([a for a, _ in links], pa.int64()), "v": pa.array([b for _, b in links], pa.int64())})
    return run


def rare_links(rare: DataFrame, percent: int) -> DataFrame:
    """Links that join any two sets with a common rare shingle, unless their sizes rule out that they are similar.

    Sizes fall into bands of the largest possible ratio, a trifle more for rounding, so
    similar sets lie in one band or two adjacent ones.
    """
    band = F.floor(F.log("size") / (F.log(F.lit(100 / percent)) * 1.001)) if percent < 100 else F.col("size")
    placed = rare.select("shingle", "id", F.explode(F.array(band, band + 1)).alias("band"))
    first = placed.groupBy("shingle", "band").agg(F.min("id").alias("v"))
    return placed.join(first, ["shingle", "band"]).select(F.col("id").alias("u"), "v")


def _ranges(shingles: DataFrame) -> int:
    entries = shingles.agg(F.sum(F.octet_length("shingles")) / 8).first()[0] or 0
    return int(entries // RANGE_ENTRIES) + 1


def jaccard_classes(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a shingle is ``width`` words, or the whole text if that is
    shorter. Needs ``doc_id`` (bigint, unique) and ``text``. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.
    Null, empty and blank texts have no shingles and only themselves as component.
    """
    signed = settle(documents.select("doc_id", "text").mapInArrow(
        _signatures(percent, width), "id bigint, size bigint, key bigint, shingles binary"), "signatures")
    classes = signed.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.min("size").alias("size"))

    packed = "part int, owners binary, hashes binary, counts binary"
    ranges = _ranges(signed)
    repeated = (signed.where("key is not null").select("key", "shingles").mapInArrow(_by_range(ranges), DEALT)
                .groupBy("range").applyInArrow(_packed_by_owner(ranges, listed=False), packed)
                .groupBy("part").applyInArrow(_sum_shared, "key bigint, repeated bigint"))
    fewest = F.floor(F.ceil(F.col("size") * percent / 100) * EXTRA_PERCENT / 100) + 1
    chosen = repeated.join(classes, "key").where(F.col("repeated") >= fewest).select(F.col("id").alias("doc_id"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(text_shingles(batch.column(1), width))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "size", "shingles"])

    sets = settle(documents.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(
        full_sets, "id bigint, size bigint, shingles binary"), "shingle-sets")
    ranges = _ranges(sets)
    rare = (sets.select("id", "shingles").mapInArrow(_by_range(ranges), DEALT)
            .groupBy("range").applyInArrow(_packed_by_owner(ranges, listed=True), packed)
            .groupBy("part").applyInArrow(_rarest(percent), "shingle bigint, id bigint, size bigint"))
    rare = settle(rare, "rare-shingles")
    groups = connected_components(rare_links(rare, percent))

    blocks = meeting_blocks(groups.withColumnRenamed("node", "id"), "component", "id", BLOCK_DOCUMENTS)
    links = (blocks.join(sets, "id").select("component", "block_a", "block_b", "id", "shingles")
             .groupBy("component", "block_a", "block_b").applyInArrow(_search(percent), "u bigint, v bigint"))
    linked = connected_components(links).select(F.col("node").alias("id"), "component")
    found = classes.join(linked, "id", "left").select("key", F.coalesce("component", "id").alias("component_id"))
    return (signed.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "key")
            .join(found, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The classes of all ``documents``: four-word shingles, similarity 85 percent."""
    return jaccard_classes(read_table(spark, folder, "documents"), width=4, percent=85)
