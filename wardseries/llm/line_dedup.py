"""Removing lines that repeat, exactly or but for a few edits, across all documents.

Equal lines are found by hash. For the others, a line is cut into one segment more
than the allowed edits, so a line within that many edits has one segment
unchanged, and at nearly the same place. Each line looks up the few substrings
that can be such a segment of a line of its own or a smaller length; lines that
meet are compared by a banded bit-parallel edit distance.

Lines made from one template, such as dated notices, all share a segment. An edit
changes only a few short substrings (grams), so lines within the allowed edits also
share one of their rarest grams, which lie where such lines differ. Lines with a
common segment therefore only meet if they share a rare gram too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wardseries.llm.edit_distance import within_edits
from wardseries.llm.spans import DEALT, SubstringHashes, dealt_to_ranges, hash_spans, mix, text_blocks, white_bytes
from wardseries.llm.storage import meeting_blocks, read_table, settle

RANGE_ENTRIES = 400_000
BLOCK_LINES = 1_000
TASK_LINES = 20_000
PAIRS_AT_ONCE = 100_000
SLOTS = 1 << 24
GRAM = 3
GRAM_SLOTS = 1 << 18
WHITE = " \t\n\x0b\x0c\r"


def line_spans(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, length, row and number within the row of every line; a last, empty line may be missing."""
    size = int(offsets[-1])
    breaks = np.flatnonzero(buf[:size] == 0x0A)
    begins = np.zeros(size + 1, bool)
    begins[breaks + 1] = True
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins[:size])
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, size)[np.searchsorted(breaks, starts)], offsets[1:][rows])
    return starts, ends - starts, rows, np.arange(len(starts)) - np.searchsorted(starts, offsets[:-1])[rows]


def segment_keys(buf: np.ndarray, starts: np.ndarray, lengths: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (lines, keys): each line's own segments (odd keys) and the substrings it looks up (even keys)."""
    hashes = SubstringHashes(buf)
    for shorter in range(edits + 1):
        base = (lengths - shorter) // (edits + 1)
        for k in range(edits + 1):
            size = base if k < edits else lengths - shorter - edits * base
            for shift in range(max(-k, shorter - (edits - k)), min(k, shorter + edits - k) + 1):
                at = k * base + shift
                lines = np.flatnonzero((at >= 0) & (at + size <= lengths) & (size > 0))
                keys = hashes.of(starts[lines] + at[lines], size[lines])
                keys = mix(keys + (lengths[lines] - shorter).astype(np.uint64) * np.uint64(64) + np.uint64(k))
                own = np.uint64(shorter == 0 and shift == 0)
                yield lines, keys & ~np.uint64(1) | own


def _first_lines(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, buf, offsets in text_blocks(batch.column(1)):
                starts, lengths, rows, numbers = (x for x in line_spans(buf, offsets))
                solid = np.concatenate(([0], np.cumsum(~white_bytes(buf))))
                used = (lengths >= shortest) | (solid[starts + lengths] > solid[starts])
                starts, lengths, docs, numbers = starts[used], lengths[used], ids[first + rows[used]], numbers[used]
                lines = hash_spans(buf, starts, lengths).view(np.int64)
                order = np.lexsort((numbers, docs, lines))
                order = order[np.concatenate(([True], np.diff(lines[order]) != 0))] if len(order) else order
                yield pa.RecordBatch.from_arrays([pa.array(x[order], pa.int64()) for x in (lines, docs, numbers)],
                                                 ["line", "doc_id", "number"])
    return run


def _segments(shortest: int, edits: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, buf, offsets in text_blocks(batch.column(0)):
                starts, lengths, _, _ = line_spans(buf, offsets)
                starts, lengths = starts[lengths >= shortest], lengths[lengths >= shortest]
                lines, once = np.unique(hash_spans(buf, starts, lengths), return_index=True)
                found = list(segment_keys(buf, starts[once], lengths[once], edits))
                yield dealt_to_ranges(np.concatenate([keys for _, keys in found]),
                                      lines[np.concatenate([at for at, _ in found])].view(np.int64), ranges)
    return run


def _meetings(table: pa.Table) -> pa.Table:
    """Lines that meet another line at a segment of one of them."""
    owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    order = np.lexsort((owners, hashes >> np.uint64(1)))
    owners, keys, own = owners[order], hashes[order] >> np.uint64(1), hashes[order] & np.uint64(1)
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    group = np.cumsum(fresh) - 1
    new = fresh.copy()
    new[1:] |= owners[1:] != owners[:-1]
    useful = (np.bincount(group, new) > 1) & (np.bincount(group, own) > 0)
    kept = useful[group] & new
    return pa.table({"segment": keys[kept].astype(np.int64), "line": owners[kept]})


def _marked_slots(lines: DataFrame) -> np.ndarray:
    """A bit for each hash slot that one of ``lines`` has; its size is fixed, whatever the number of lines."""
    slot = F.pmod("line", F.lit(SLOTS))
    words = (lines.groupBy(F.floor(slot / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(line, {SLOTS}) % 64 as int))")).alias("bits")).toArrow())
    marked = np.zeros(SLOTS // 64, np.int64)
    marked[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marked


def _line_texts(shortest: int, marked: np.ndarray):
    """Lines with a marked slot: all that are wanted and a few others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, buf, offsets in text_blocks(batch.column(0)):
                starts, lengths, _, _ = line_spans(buf, offsets)
                starts, lengths = starts[lengths >= shortest], lengths[lengths >= shortest]
                lines, once = np.unique(hash_spans(buf, starts, lengths).view(np.int64), return_index=True)
                slots = lines % SLOTS
                found = np.flatnonzero(marked[slots // 64] >> (slots % 64) & 1)
                raw, begins, ends = buf.tobytes(), starts[once[found]].tolist(), (starts + lengths)[once[found]].tolist()
                yield pa.RecordBatch.from_arrays([pa.array(lines[found], pa.int64()), pa.array(
                    [raw[a:b] for a, b in zip(begins, ends)], pa.binary())], ["line", "content"])
    return run


def _grams(content: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All grams of each line with the line's place in ``content``; repeats within a line are numbered and so differ."""
    lengths = np.fromiter(map(len, content), np.int64, len(content))
    buf = np.frombuffer(b"".join(content), np.uint8)
    counts = np.maximum(lengths - GRAM + 1, 0)
    owners = np.repeat(np.arange(len(content)), counts)
    at = np.arange(len(owners)) + np.repeat(np.cumsum(lengths) - lengths - np.cumsum(counts) + counts, counts)
    codes = sum(buf[at + i].astype(np.uint64) << np.uint64(8 * i) for i in range(GRAM))
    codes = codes[np.lexsort((codes, owners))]
    fresh = np.ones(len(codes), bool)
    fresh[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
    repeat = np.arange(len(codes)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    return owners, mix(codes | repeat.astype(np.uint64) << np.uint64(8 * GRAM))


def _gram_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, counts = np.unique(_grams(batch["content"].to_pylist())[1] % np.uint64(GRAM_SLOTS), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(counts)], ["slot", "n"])


def _rarest_grams(edits: int, counts: np.ndarray):
    """Each line's rarest grams, one more than ``edits`` can change; lines with too few to be sure also get gram 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch["line"].to_numpy()
            owners, grams = _grams(batch["content"].to_pylist())
            order = np.lexsort((grams, counts[grams % np.uint64(GRAM_SLOTS)], owners))
            owners, grams = owners[order], grams[order]
            totals = np.bincount(owners, minlength=len(lines))
            rare = np.arange(len(owners)) - (np.cumsum(totals) - totals)[owners] <= GRAM * edits
            few = lines[totals <= GRAM * edits]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((lines[owners[rare]], few))),
                pa.array(np.concatenate((grams[rare].view(np.int64), np.zeros(len(few), np.int64))))], ["line", "gram"])
    return run


def split_common_segments(meetings: DataFrame, contents: DataFrame, edits: int) -> DataFrame:
    """Replace each segment of more than ``BLOCK_LINES`` lines by smaller groups, one for each rare gram.

    ``meetings`` has ``segment`` and ``line``, ``contents`` has ``line`` and
    ``content``; both are read several times. Two lines of a segment that are within
    ``edits`` of each other still meet. Any fixed order of grams gives that, so their
    counts may be kept in a table of fixed size.
    """
    sizes = meetings.groupBy("segment").agg((F.count("*") > BLOCK_LINES).alias("_common"))
    sized = meetings.join(sizes, "segment")
    common = settle(sized.where("_common").drop("_common"), "common-segments")
    if common.isEmpty():
        return meetings
    texts = contents.join(common.select("line").distinct(), "line", "left_semi").select("line", "content")
    found = texts.mapInArrow(_gram_slots, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(GRAM_SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    grams = texts.mapInArrow(_rarest_grams(edits, counts), "line bigint, gram bigint")
    finer = settle(common.join(grams, "line").select(F.xxhash64("segment", "gram").alias("segment"), "line"), "rare-grams")
    several = finer.groupBy("segment").agg(F.count("*").alias("_n")).where("_n > 1").select("segment")
    return settle(sized.where("not _common").drop("_common").unionByName(finer.join(several, "segment", "left_semi")), "meetings")


def _later_lines(edits: int):
    """Of the lines in each block, those within ``edits`` of an earlier one."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("segment", "block_a", "block_b", "doc_id", "number")])
        lines = table["line"].to_numpy()
        content = table["content"].to_pylist()
        lengths = np.fromiter(map(len, content), np.int64, len(content))
        starts = np.cumsum(lengths) - lengths
        buf = np.frombuffer(b"".join(content) + bytes(8), np.uint8)
        blocks = np.stack([table[c].to_numpy() for c in ("segment", "block_a", "block_b")])
        last = np.append(np.flatnonzero((np.diff(blocks) != 0).any(0)), len(lines) - 1)
        ends = last[np.searchsorted(last, np.arange(len(lines)))]
        bytes_of = np.repeat(np.arange(len(lines)) * 32, lengths) + (buf[:len(buf) - 8] & 31)
        letters = np.bincount(bytes_of, minlength=32 * len(lines)).reshape(-1, 32).astype(np.int32)
        gone = np.zeros(len(lines), bool)
        partners = ends - np.arange(len(lines))
        total = np.cumsum(partners)
        first = 0
        while first < len(lines):
            before = total[first] - partners[first]
            stop = max(first + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE)))
            begin = total[first:stop] - partners[first:stop] - before
            earlier = np.repeat(np.arange(first, stop), partners[first:stop])
            later = earlier + 1 + np.arange(len(earlier)) - np.repeat(begin, partners[first:stop])
            # An edit changes the counts of letters by two at most, which rules out most pairs.
            possible = ~gone[later] & (np.abs(letters[earlier] - letters[later]).sum(1) <= 2 * edits)
            earlier, later = earlier[possible], later[possible]
            near = within_edits(buf, starts[earlier], lengths[earlier], starts[later], lengths[later], edits)
            gone[later[near]] = True
            first = stop
        return pa.table({"line": np.unique(lines[gone])})
    return run


def _without(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, kept in zip(batch["text"].to_pylist(), batch["_kept"].to_pylist()):
                lines, kept = text.split("\n") if text else [], set(kept or ())
                left = [x for i, x in enumerate(lines) if i in kept or len(x) < shortest and not x.strip(WHITE)]
                texts.append("\n".join(left) if text else text)
                counts.append(len(lines))
                removed.append(len(lines) - len(left))
            batch = batch.drop_columns(["_kept"])
            yield (batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
                   .append_column("lines", pa.array(counts, pa.int32())).append_column("removed", pa.array(removed, pa.int32())))
    return run


def without_repeated_lines(documents: DataFrame, edits: int = 2, shortest: int = 20) -> DataFrame:
    """Keep only the first of all lines that are equal or within ``edits`` of an earlier line.

    Order is by doc_id, then by place in the text. Lengths and edits count UTF-8
    bytes. Lines under ``shortest`` bytes only go if they are equal to an earlier one,
    and blank ones among them (of ASCII white space) always stay.
    Needs ``doc_id`` (bigint, unique) and ``text``. Returns every document with all
    its columns, ``text`` without the lines that go, and the new columns ``lines``
    (how many it had) and ``removed``, which replace any of these names. Null texts
    stay null and have 0 lines.
    """
    documents = documents.drop("lines", "removed", "_kept")
    texts = documents.select("doc_id", "text")
    firsts = settle(texts.mapInArrow(_first_lines(shortest), "line bigint, doc_id bigint, number bigint")
                    .groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("at")).select("line", "at.*"), "lines")
    ranges = firsts.count() * 2 * (edits + 1) ** 2 // RANGE_ENTRIES + 1
    meetings = settle(texts.select("text").mapInArrow(_segments(shortest, edits, ranges), DEALT)
                      .groupBy("range").applyInArrow(_meetings, "segment bigint, line bigint"), "meetings")
    wanted = meetings.select("line").distinct()
    contents = (texts.select("text").mapInArrow(_line_texts(shortest, _marked_slots(wanted)), "line bigint, content binary")
                .groupBy("line").agg(F.min("content").alias("content")))
    contents = settle(firsts.join(wanted, "line").join(contents, "line"), "line-texts")
    meetings = split_common_segments(meetings, contents, edits)
    tasks = meetings.count() // TASK_LINES + 1
    near = (meeting_blocks(meetings, "segment", "line", BLOCK_LINES).drop("chunk").join(contents, "line")
            .groupBy(F.pmod(F.xxhash64("segment", "block_a", "block_b"), F.lit(tasks)))
            .applyInArrow(_later_lines(edits), "line bigint").distinct())
    kept = firsts.join(near, "line", "left_anti").groupBy("doc_id").agg(F.collect_list("number").alias("_kept"))
    marked = documents.join(kept.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")
    schema = StructType([*documents.schema, StructField("lines", IntegerType()), StructField("removed", IntegerType())])
    return marked.mapInArrow(_without(shortest), schema)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without their repeated and nearly repeated lines."""
    return without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
