"""Operators on vectors, sources, links and URL lists against brute force, on small made-up rows."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardseries.llm import mixing, near_vectors, neighbours
from wardseries.llm.components import connected_components
from wardseries.llm.mixing import fair_mix
from wardseries.llm.near_vectors import near_vector_groups
from wardseries.llm.neighbours import nearest_neighbours
from wardseries.llm.storage import facing_blocks, meeting_blocks
from wardseries.llm.url_history import filter_captures, url_keys

ODD_VECTORS = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] * 8, [1.0, 2.0]]


@pytest.fixture(params=["usual", "tiny"])
def sizes(request, monkeypatch):
    """Run a test twice: as configured, and with cells, buckets and blocks so small that every group is split."""
    if request.param == "tiny":
        for module, values in {near_vectors: {"CELL_ROWS": 5, "BLOCK_ROWS": 4}, neighbours: {"BLOCK_ROWS": 6},
                               mixing: {"BUCKET_ROWS": 7}}.items():
            for name, value in values.items():
                monkeypatch.setattr(module, name, value)


def vector_rows(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(40, 8))
    values = np.concatenate([values, values[:20] + rng.normal(scale=0.07, size=(20, 8)), np.repeat(values[:1], 15, 0)])
    rows = [(i, v.tolist(), None if i % 11 == 0 else i % 2) for i, v in enumerate(values)]
    rows += [(100 + i, v, 0) for i, v in enumerate(ODD_VECTORS)]
    return values, rows, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i + 1, i) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (100, 101)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u bigint, v bigint")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "u bigint, v bigint")).count() == 0


def test_blocks_bring_all_members_together_once(spark):
    members = spark.createDataFrame([(g, i) for g, n in ((1, 23), (2, 3)) for i in range(n)], "g int, id bigint")
    met = {}
    for r in meeting_blocks(members, "g", "id", 5).collect():
        met.setdefault((r.g, r.block_a, r.block_b), []).append((r.id, r.chunk))
    pairs = [(g, x, y) for (g, a, b), own in met.items() for x, p in own for y, q in own if x < y and (p != q or a == b)]
    assert len(pairs) == len(set(pairs)) == 23 * 22 // 2 + 3
    faced = {}
    for r in facing_blocks(members, members.where("id % 2 = 0"), ["g"], "id", 5).collect():
        faced.setdefault((r.g, r.block_a, r.block_b), []).append((r.id, r.is_left))
    pairs = [(g, x, y) for (g, _, _), own in faced.items() for x, p in own for y, q in own if p and not q]
    assert len(pairs) == len(set(pairs)) == 23 * 12 + 3 * 2


def test_vector_links_against_all_pairs(spark, sizes):
    values, rows, vectors = vector_rows(spark)
    units = values / np.linalg.norm(values, axis=1)[:, None]
    labels = np.array([-1 if r[2] is None else r[2] for r in rows[:len(values)]])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels) & (labels != -1) & ~np.eye(len(values), dtype=bool)
    root = np.arange(len(values))
    for _ in values:
        root = np.minimum(root, np.where(linked, root, 999).min(1))
    found = near_vector_groups(vectors).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [*zip(linked.sum(1), root), *((0, 100 + i) for i in range(len(ODD_VECTORS)))]
    assert linked.sum() > 50 and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_vector_groups(vectors.limit(0)).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 2.0, 3.0], 0), (2, [2.0, 4.0, 6.0], 0), (3, [5.0, 1.0, 0.0], 0), (4, [1.0, 2.0], 0), (5, [1.0, 2.0], 0),
            (6, [1.0, 2.0, 0.0], 0)]
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6}


def test_neighbours_are_complete_ranked_and_exact(spark, sizes):
    values, _, vectors = vector_rows(spark)
    found = nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, count=5).collect()
    hits = 0
    for q in range(0, len(values), 10):
        distances = np.sqrt(((values - values[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(len(values)), distances)) if i != q][:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(r.score == distances[r.vec_id] for r in own)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 5 * len(range(0, len(values), 10)) and {r.query_id for r in found} == set(range(0, len(values), 10))
    few = nearest_neighbours(vectors.where("vec_id in (0, 1, 2, 100)"), F.lit(True), count=5)
    assert few.count() == 6 and nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_clustered_vectors_meet_few_others(spark):
    """Recall is high although a query meets less than a tenth of all rows."""
    rng = np.random.default_rng(8)
    values = (rng.normal(size=(100, 1, 16)) * 5 + rng.normal(size=(100, 40, 16))).reshape(-1, 16)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id bigint, embedding array<double>")
    pilots = values[rng.permutation(len(values))[:64]]
    hashes = neighbours.fitting_hashes(pilots, *neighbours.pilot_neighbours(vectors, pilots, 10), 4, 4, 20, 0.97)
    queries, met = np.arange(0, len(values), 50), 0
    for table in range(4):
        own = hashes.buckets(values, table, 1)[:, 0]
        met = met | (hashes.buckets(values[queries], table, 20)[:, :, None] == own).any(1)
    assert met.mean() < 0.1
    found = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()
    best = {(q, i) for q in queries.tolist() for i in np.argsort(np.linalg.norm(values - values[q], axis=1))[1:11].tolist()}
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)


def test_mix_reaches_its_targets(spark, sizes):
    rng = random.Random(4)
    sources = {"a": 400, "b": 50, "é": 300, None: 200}
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), s) for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    rows += [(10_000, None, "a"), (10_001, " ", "empty")]
    found = fair_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id: r.size for r in found} == {i: len((t or "").split()) for i, t, _ in rows}
    sizes = {s: sum(r.size for r in found if r.source == s) for s in [*sources, "empty"]}
    weights, targets = dict(zip(["a", "b", "empty", "é", None], [3, 1, 2, 3, 1])), {}
    while True:  # fill sources up until no one gets more than twice its size
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in shares if shares[s] > 2 * sizes[s]]
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        weights = {s: w for s, w in weights.items() if s not in full}
    targets |= shares
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r.size
    for source, target in targets.items():
        assert abs(sum(r.taken for r in found if r.source == source) - target) <= 60
    assert fair_mix(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0


def test_captures_meet_the_list_of_their_day(spark):
    def day(n):
        return datetime.datetime(2024, 1, n)

    entries = [("b.example", "spam", day(5), True), ("b.example", "spam", day(10), False), ("b.example", "spam", day(20), True),
               ("A.b.example/x", "malware", day(6), True), (None, "spam", day(1), True), ("c.example", "spam", None, True)]
    captures = [("https://a.b.example/x/y?q", day(4)), ("https://a.b.example/x/y?q", day(6)), ("http://b.example", day(10)),
                ("http://u@B.example:80/#f", day(25)), ("http://bb.example", day(6)), (None, day(6)), ("http://b.example", None),
                ("http://c.example", day(9))]
    found = filter_captures(
        spark.createDataFrame([(i, *c) for i, c in enumerate(captures)], "page_id bigint, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "entry string, category string, changed_at timestamp, listed boolean")).orderBy("page_id").collect()
    assert [(r.blocked, r.matches, r.entry) for r in found] == [
        (False, 0, None), (True, 2, "a.b.example/x"), (False, 0, None), (True, 1, "b.example"), *[(False, 0, None)] * 4]
    paths = spark.createDataFrame([(i, f"https://b.example/{p}/x", day(6)) for i, p in enumerate(["Spam", "spam"])],
                                  "page_id bigint, url string, fetched_at timestamp")
    listed = spark.createDataFrame([("B.example/Spam/", "spam", day(5), True)],
                                   "entry string, category string, changed_at timestamp, listed boolean")
    assert [r.entry for r in filter_captures(paths, listed).orderBy("page_id").collect()] == ["b.example/Spam", None]
    keys = spark.range(1).select(url_keys(F.lit("https://u@A.b.org:80/x//y?q#z"))).first()[0]
    assert keys == ["a.b.org", "b.org", "org", "a.b.org/x", "a.b.org/x/y"]
