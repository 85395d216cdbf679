"""Importance resampling and source divergence against brute force."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from wardseries.llm import importance_sampling, source_divergence

# Made-up texts for the test: blanks, digits, capitals beyond ASCII, and repeats.
TEXTS = ["The cat sat. The CAT ran 12 times", "", None, " .. ", "Über den Wolken, ÜBER allem x\x00y", "cat\ncat cat dog " * 40,
         "alpha beta gamma delta " * 6, "alpha beta gamma delta " * 6, "den den wolken the cat " * 7]


def brute_features(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("most_words,joined", [(1, 1 << 20), (3, 1 << 20), (2, 16)])
def test_resampling_equals_brute_force(spark, monkeypatch, most_words, joined):
    monkeypatch.setattr(importance_sampling, "JOINED_BYTES", joined)
    docs = [(i * 7, TEXTS[i % len(TEXTS)], "extra") for i in range(60)]
    target = ["the cat and the dog", None, "wolken 12"]
    got = importance_sampling.resample(
        spark.createDataFrame(docs, "doc_id bigint, text string, rank string"), spark.createDataFrame([(t,) for t in target], "text string"),
        most_words, buckets=97, percent=30, least_words=20).collect()

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 97

    s = Counter(bucket(f) for _, text, _ in docs for f in brute_features(text, most_words)[1])
    t = Counter(bucket(f) for text in target for f in brute_features(text, most_words)[1])
    want, eligible = {}, []
    for doc_id, text, _ in docs:
        words, features = brute_features(text, most_words)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + 97) / ((s[b] + 1) * (t.total() + 97))))
                     for b in map(bucket, features))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[doc_id] = [len(features), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[:30 * len(eligible) // 100], 1):
        want[doc_id][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == want
    assert len(got) == len(docs)


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    assert importance_sampling.resample(none, some).count() == 0
    assert {r["rank"] for r in importance_sampling.resample(some, none).collect()} == {None}


def brute_divergence(docs, least, smoothing, most):
    langs, groups = defaultdict(list), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        langs[lang or ""].append(terms)
        groups[lang or "", source or ""].update(terms)
    rows = set()
    for lang, texts in langs.items():
        holders = Counter(t for terms in texts for t in set(terms))
        kept = [t for t, n in holders.items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + smoothing) // (total + smoothing * len(kept)) for t in kept}

        q = shares(sum((Counter(t) for t in texts), Counter()))
        own = {source: shares(counts) for (name, source), counts in groups.items() if name == lang}
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - r[t]) for t in kept), other) for other, r in own.items() if other != source]
            terms = [(q[t] - p[t], t) for t in kept if groups[lang, source][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))),
                                ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:most])):
                rows |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


@pytest.mark.parametrize("term_block,source_block,held", [(4096, 32, 500_000), (3, 2, 5)])
def test_divergence_equals_brute_force(spark, monkeypatch, term_block, source_block, held):
    for name, value in (("TERM_BLOCK", term_block), ("SOURCE_BLOCK", source_block), ("HELD_TERMS", held)):
        monkeypatch.setattr(source_divergence, name, value)
    words = "the of Über wolken cat é zebra dog ran alpha beta x".split()
    docs = [(None if i % 17 == 0 else " ".join(words[(i * k + k * k) % len(words)] for k in range(1, i % 9 + 2)),
             [None, "en", "de", "empty"][i % 4] if i % 5 else "en", [None, "web", "Books", "ü", "news", "wiki"][i % 6]) for i in range(240)]
    docs = [(("" if lang == "empty" else text), lang, source) for text, lang, source in docs]
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, value int")
    got = source_divergence.source_divergence(table, least_documents=8, most_terms=3).collect()
    assert {tuple(r) for r in got} == brute_divergence(docs, 8, 5, 3)
    assert len(got) == len({tuple(r) for r in got})


def test_divergence_of_an_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
