"""How far the sources of each language differ in the words they use.

A source's share of a term depends only on how often it has the term, so sources are
compared by count levels: one bitmap of terms for each source and count. The AND of
two bitmaps and its number of set bits tell how many terms one source has c times and
the other d times; that number times the difference of the two shares adds up to the
sources' distance. Terms that a source lacks are what its bitmaps leave over.

Terms are counted where the texts lie. Bitmaps cover a block of terms and a few
sources at a time, so neither a large vocabulary nor many sources meet in one task.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardseries.llm.storage import meeting_blocks, read_table, settle

#: Letters a-z and everything beyond ASCII; capitals are lower-cased first.
TERM = re.compile(rb"[^\x00-\x60\x7B-\x7F]+")
#: Counts held by a task before it passes them on.
HELD_TERMS = 500_000
TERM_BLOCK = 4_096
SOURCE_BLOCK = 32
SCALE = 1_000_000_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by lang and source, summed over as many texts as memory allows.

    A row with a null term stands for the group itself, which may have no terms.
    """
    counts: dict = defaultdict(Counter)
    holders: dict = defaultdict(Counter)

    def flush() -> pa.RecordBatch:
        groups, terms, occurrences, documents = list(counts), [], [], []
        for group in groups:
            own = list(counts[group])
            terms += [*own, None]
            occurrences += [*counts[group].values(), 0]
            documents += [*map(holders[group].__getitem__, own), 0]
        of = pa.array(np.repeat(np.arange(len(groups)), [len(counts[group]) + 1 for group in groups]), pa.int64())
        columns = [pa.array([group[i] for group in groups], pa.string()).take(of) for i in (0, 1)]
        columns += [pa.array(terms, pa.binary()).cast(pa.string()), pa.array(occurrences, pa.int64()), pa.array(documents, pa.int64())]
        counts.clear()
        holders.clear()
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "occurrences", "holders"])

    for batch in batches:
        held = 0
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = TERM.findall(text.encode().lower())
            counts[lang, source].update(terms)
            holders[lang, source].update(set(terms))
            held += len(terms)
            if held > HELD_TERMS:
                held = 0
                if sum(map(len, counts.values())) > HELD_TERMS:
                    yield flush()
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield flush()
    yield flush()


def _share(count: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """One more than the smoothed share of a term in billionths, rounded down; exact for any counts. Null without terms."""
    above = (count + smoothing).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + terms * smoothing).cast("decimal(19,0)")
    return F.when(below != 0, 1 + F.call_function("div", above, below))


def _levels(ids: list[int], counts: list[int], shares: list[int]) -> list[tuple[int, int, int]]:
    """For each count with which a source has terms: their bitmap, their number and the share that the count gives."""
    terms, share_of = defaultdict(list), dict(zip(counts, shares))
    for i, count in zip(ids, counts):
        terms[count].append(i)
    levels = []
    for count, members in terms.items():
        bits = bytearray(max(members) // 8 + 1)
        for i in members:
            bits[i >> 3] |= 1 << (i & 7)
        levels.append((int.from_bytes(bits, "little"), len(members), share_of[count]))
    return levels


def joint_distance(left: list[tuple[int, int, int]], right: list[tuple[int, int, int]], left_zero: int, right_zero: int,
                   terms: int) -> int:
    """Sum of the differences of two sources' shares over ``terms`` terms, from their count levels.

    ``left_zero`` and ``right_zero`` are the shares of terms that a source lacks.
    """
    total, lacking = 0, terms
    unmatched = [size for _, size, _ in right]
    for bits, rest, share in left:
        lacking -= rest
        for i, (other_bits, _, other_share) in enumerate(right):
            if not rest:
                break
            joint = (bits & other_bits).bit_count()
            if joint:
                total += joint * abs(share - other_share)
                unmatched[i] -= joint
                rest -= joint
        total += rest * abs(share - right_zero)
    for rest, (_, _, other_share) in zip(unmatched, right):
        total += rest * abs(left_zero - other_share)
    return total + (lacking - sum(unmatched)) * abs(left_zero - right_zero)


def _distances(table: pa.Table) -> pa.Table:
    """Distances over one block of terms between the sources that meet in one block of sources."""
    rows = table.to_pylist()
    for row in rows:
        row["levels"] = _levels(row["ids"] or [], row["counts"] or [], row["shares"] or [])
    found = [(a["lang"], a["source"], b["source"], joint_distance(a["levels"], b["levels"], a["zero"], b["zero"], a["terms"]))
             for a in rows for b in rows
             if a["source"] < b["source"] and (a["block_a"] == a["block_b"] or a["chunk"] != b["chunk"])]
    columns = list(zip(*found)) or [[]] * 4
    return pa.table({name: pa.array(column, pa.int64() if name == "value" else pa.string())
                     for name, column in zip(("lang", "source", "other", "value"), columns)})


def source_divergence(documents: DataFrame, least_documents: int = 30, smoothing: int = 5, most_terms: int = 50) -> DataFrame:
    """Compare the term shares of every lang's sources with each other and with the whole lang.

    ``documents`` needs ``text``, ``lang`` and ``source``; null counts as ''. A lang keeps
    the terms that at least ``least_documents`` of its documents have. A share is in
    billionths, with ``smoothing`` added to each term's count. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has a row for
    each other source of the lang and the summed difference of shares (0 without kept
    terms); part ``term`` has the ``most_terms`` terms that the source uses most beyond
    the lang's share. Ties go by the item's UTF-8 bytes.
    """
    counted = settle(
        documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
        .mapInArrow(_counted, "lang string, source string, term string, occurrences bigint, holders bigint")
        .groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("count"), F.sum("holders").alias("holders")), "terms")
    groups = counted.where("term is null").select("lang", "source")

    kept = settle(counted.where("term is not null").groupBy("lang", "term")
                  .agg(F.sum("count").alias("lang_count"), F.sum("holders").alias("holders"))
                  .where(F.col("holders") >= least_documents).drop("holders"), "kept-terms")
    langs = (groups.select("lang").distinct()
             .join(kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_count").alias("lang_total")), "lang", "left")
             .na.fill(0).withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("kept") / TERM_BLOCK))))
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    # Numbered by one column: rows that a join left sorted by lang alone would all count as in place already.
    place = F.row_number().over(Window.partitionBy("group").orderBy("term")) - 1
    numbered = (kept.join(langs, "lang").withColumn("block", block).withColumn("group", F.struct("lang", "block"))
                .withColumn("id", place).drop("group"))
    uses = settle(counted.drop("holders").join(numbered, ["lang", "term"]), "uses")

    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    totals = settle(groups.join(langs, "lang").join(totals, ["lang", "source"], "left").na.fill(0, ["total"]), "totals")
    shares = uses.join(totals.select("lang", "source", "total"), ["lang", "source"]).withColumn(
        "share", _share(F.col("count"), F.col("total"), F.col("kept"), smoothing))

    per_block = shares.groupBy("lang", "source", "block").agg(
        F.collect_list(F.struct("id", "count", "share")).alias("_terms"))
    sizes = uses.groupBy("lang", "block").agg(F.countDistinct("id").alias("terms"))
    blocks = (totals.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
              .withColumn("zero", F.coalesce(_share(F.lit(0), F.col("total"), F.col("kept"), smoothing), F.lit(0)))
              .join(sizes, ["lang", "block"], "left").join(per_block, ["lang", "source", "block"], "left")
              .select("lang", "source", "zero", F.coalesce("terms", F.lit(0)).alias("terms"), F.struct("lang", "block").alias("group"),
                      F.col("_terms.id").alias("ids"), F.col("_terms.count").alias("counts"), F.col("_terms.share").alias("shares")))
    one_way = (meeting_blocks(blocks, "group", "source", SOURCE_BLOCK).groupBy("group", "block_a", "block_b")
               .applyInArrow(_distances, "lang string, source string, other string, value bigint")
               .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))
    pairs = one_way.select("lang", F.explode(F.array(
        F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
        .alias("ends"), "value").select("lang", "ends.source", F.lit("pair").alias("part"), "ends.item", "value")

    excess = F.col("share") - _share(F.col("lang_count"), F.col("lang_total"), F.col("kept"), smoothing)
    terms = (shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))
             .where("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= most_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Word use compared among the sources of each language in ``documents``."""
    return source_divergence(read_table(spark, folder, "documents"))
