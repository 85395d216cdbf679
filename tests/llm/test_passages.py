"""Repeated passages against brute force."""

import random

import pytest

from wardseries.llm import repeated_passages


def brute_force(docs, length):
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i:i + length]] = min(first.get(data[i:i + length], doc_id), doc_id)
    want = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc_id:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        want[doc_id] = bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs
    return want


def made_up_texts():
    """Random letters that share passages at shifted and at equal places, and odd texts."""
    dice = random.Random(5)

    def letters(n, of="abcdefgh é"):
        return "".join(dice.choices(of, k=n))

    passages = [letters(n) for n in (40, 49, 50, 51, 77, 200, 900)]
    docs = [None, "", "a" * 49, "a" * 50, "a" * 400, "b" + "a" * 120, "\x00" * 90, "\x00" * 60 + "x" + "\x00" * 55]
    docs += [letters(dice.randrange(60)) + dice.choice(passages) + letters(dice.randrange(90)) + dice.choice(passages) for _ in range(150)]
    docs += [passages[-1]] * 20 + [passages[-1][:500] + "X" + passages[-1][500:]] * 5 + [letters(20_000, "ab")] + [letters(300, "ab")] * 2
    ids = dice.sample(range(-1000, 1000), len(docs))
    return list(zip(ids, docs))


@pytest.mark.parametrize("length,small", [(50, False), (50, True), (38, True)])
def test_passages_equal_brute_force(spark, monkeypatch, length, small):
    if small:
        for name, value in (("BUCKET_ENTRIES", 2_000), ("BUCKET_CONTEXTS", 50), ("HELD_ENTRIES", 1_600), ("COMMON", 2)):
            monkeypatch.setattr(repeated_passages, name, value)
    docs = made_up_texts()
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, spans int").repartition(3)
    got = repeated_passages.without_passages(table, length).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == brute_force(docs, length)
    assert len(got) == len(docs)


def test_passages_of_an_empty_table(spark):
    assert repeated_passages.without_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
