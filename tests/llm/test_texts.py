"""Text operators against brute force, on small rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardseries.llm import jaccard_join, line_dedup
from wardseries.llm.edit_distance import within_edits
from wardseries.llm.jaccard_join import jaccard_classes
from wardseries.llm.language import UNKNOWN, fit_language_model, identify_languages
from wardseries.llm.line_dedup import without_repeated_lines
from wardseries.llm.packing import pack_documents, sum_of_squares_pack
from wardseries.llm.page_text import main_texts
from wardseries.llm.spans import hash_spans, text_shingles
from wardseries.llm.token_counts import length_histogram, length_quantile, token_lengths, truncated_total
from wardseries.llm.tokens import PieceEncoder

ODD_TEXTS = [None, "", " ", "\n\n", "a", "A b", "  a  b ", "x  y  z", "don't I'll 12 34a", "中文 字",
             "\U0001f642 \U0001f642\U0001f642", "<|endoftext|> a", "a" * 30_000, "\t\r\n \x0b x", "\x85 x  \x1cz",
             "end <|endoftext|> of", "end  <|endoftext|>  of<|endoftext|><|endoftext|>", "x  ", "y", "<|endoftext|>", "<|endoftext|"]


@pytest.fixture(params=["usual", "tiny"])
def sizes(request, monkeypatch):
    """Run a test twice: as configured, and with ranges and blocks so small that every group is split."""
    if request.param == "tiny":
        for module, values in {line_dedup: {"RANGE_ENTRIES": 500, "BLOCK_LINES": 3, "TASK_LINES": 20, "PAIRS_AT_ONCE": 5, "SLOTS": 128},
                               jaccard_join: {"RANGE_ENTRIES": 100, "BLOCK_DOCUMENTS": 3}}.items():
            for name, value in values.items():
                monkeypatch.setattr(module, name, value)


def documents(spark, texts, **columns):
    rows = [(i, t, *(v[i] for v in columns.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id bigint", "text string", *(f"{c} string" for c in columns)]))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance_of_random_pairs(edits):
    rng = random.Random(edits)
    words = [bytes(rng.choices(b"abc", k=rng.randint(0, 9))) for _ in range(600)]
    starts = np.cumsum([0, *map(len, words)])[:-1]
    lengths = np.array([len(w) for w in words])
    buf = np.frombuffer(b"".join(words) + bytes(8), np.uint8)
    found = within_edits(buf, starts[::2], lengths[::2], starts[1::2], lengths[1::2], edits)
    assert found.tolist() == [edit_distance(a, b) <= edits for a, b in zip(words[::2], words[1::2])]


def test_span_hashes_depend_on_the_bytes_alone():
    base = bytes(random.Random(5).choices(range(256), k=70_000))
    lengths = [0, 1, 8, 9, 255, 256, 257, 512, 513, 8_192, 8_193, 70_000]
    spans = [base[:n] for n in lengths] + [base[:n - 1] + bytes([base[n - 1] ^ 1]) for n in lengths[1:]]
    buf = np.frombuffer(b"".join(spans) + bytes(8), np.uint8)
    sizes = np.array([len(s) for s in spans])
    together = hash_spans(buf, np.cumsum(sizes) - sizes, sizes)
    alone = [hash_spans(np.frombuffer(b"?" + s + b"restrest", np.uint8), np.array([1]), np.array([len(s)]))[0] for s in spans]
    assert together.tolist() == alone and len(set(alone)) == len(spans)


def test_repeated_lines_against_all_pairs(spark, sizes):
    rng = random.Random(0)
    lines = ["".join(rng.choices("abcd efghé", k=rng.randint(15, 40))) for _ in range(12)]
    texts = [None, "", "\n", "short\nshort\n \n \n\u00e9", "short\n\n\u00e9\nshorn"]
    for _ in range(40):
        own = []
        for line in rng.choices(lines, k=rng.randint(1, 5)):
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(["", "z", "zz"]) + line[at + rng.randint(0, 1):]
            own.append(line)
        texts.append("\n".join(own))
    seen, expected = [], []
    for text in texts:
        left = []
        for line in (text or "").split("\n"):
            raw = line.encode()
            if len(raw) < 20:
                repeated = line.strip() and raw in seen
            else:
                repeated = any(len(o) >= 20 and abs(len(raw) - len(o)) <= 2 and edit_distance(raw, o) <= 2 for o in seen)
            if not repeated:
                left.append(line)
            seen.append(raw)
        expected.append(text and "\n".join(left))
    rows = without_repeated_lines(documents(spark, texts, lines=["x"] * len(texts))).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected
    assert [r.lines - r.removed for r in rows] == [len(t.split("\n")) if t else 0 for t in expected] or any(
        t == "" and r.lines for t, r in zip(expected, rows))
    assert rows[0].lines == 0 and rows[3].removed == 1 and rows[4].text == "\nshorn"


def test_lines_of_one_template_meet_in_small_groups(spark):
    rng = random.Random(4)
    lines = [f"Notice {rng.randrange(10**8):08} was posted on the board of the town hall" for _ in range(4_000)]  # made up
    lines += [line[:9] + "x" + line[10:] for line in lines[:50]]
    contents = spark.createDataFrame([(i, bytearray(line.encode())) for i, line in enumerate(lines)], "line bigint, content binary")
    groups = line_dedup.split_common_segments(contents.select(F.lit(1).cast("bigint").alias("segment"), "line"), contents, 2)
    met = {}
    for row in groups.collect():
        met.setdefault(row.segment, set()).add(row.line)
    assert sum(len(g) * (len(g) - 1) // 2 for g in met.values()) < 800_000  # of 8 million
    assert all(any({i, 4_000 + i} <= g for g in met.values()) for i in range(50))

    texts = ["\n".join(lines[i:i + 50]) for i in range(0, len(lines), 50)]
    kept = [x for r in without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect() for x in r.text.split("\n") if x]
    numbers = np.array([[*line[7:15].encode()] for line in lines], np.uint8)
    # Equal lengths and random digits: a shifted number needs an insertion and a deletion.
    repeated = [False] * len(lines)
    for i in range(1, len(lines)):
        near = (numbers[:i] != numbers[i]).sum(1) <= 2
        for a in range(8):
            for b in range(8):
                if a != b:
                    rest, own = np.delete(numbers[:i], a, 1), np.delete(numbers[i], b)
                    near |= (rest == own).all(1)
        repeated[i] = bool(near.any())
    assert kept == [line for line, gone in zip(lines, repeated) if not gone]


def test_similar_documents_against_all_pairs(spark, sizes):
    rng = random.Random(1)
    bases = [[f"w{rng.randrange(500)}" for _ in range(rng.randint(20, 90))] for _ in range(6)]
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", *(" ".join(b) for b in bases)]
    for _ in range(50):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10_000)}"
        texts.append(" ".join(words))
    sets = [set(s.tolist()) for s in text_shingles(pa.array(texts, pa.string()), 5)]
    root = components(range(len(texts)), lambda a, b: sets[a] and sets[b]
                      and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = jaccard_classes(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), root[i]) for i, s in enumerate(sets)]
    assert len(set(root.values())) < len(texts) - 10


def test_shingles_are_words_of_ascii_white_space():
    sets = list(text_shingles(pa.array(["a b c d", "A\tB\x0bc  d\n", "a b c d", "É b c d", "é b c d", "a b c"]), 4))
    keys = [s.tolist() for s in sets]
    assert keys[0] == keys[1] and all(len(k) == 1 for k in keys)
    assert len({k[0] for k in keys}) == 5


def test_ids_equal_the_tokenizers_library(spark):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected = [reference.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    encoder = PieceEncoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    assert [x.tolist() for x in encoder.encode(pa.array(ODD_TEXTS))] == expected
    assert list(encoder.count(pa.array(ODD_TEXTS))) == [len(x) for x in expected]

    rows = pack_documents(documents(spark, ODD_TEXTS), folder, capacity=64).orderBy("doc_id", "piece").collect()
    for doc_id, ids in enumerate(expected):
        ids, own = np.array([*ids, 0], "<u4"), [r for r in rows if r.doc_id == doc_id]
        assert sum(r.length for r in own) == len(ids) and [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 64


def test_packing_leaves_almost_no_room():
    lengths = np.random.default_rng(0).integers(1, 2049, 5_000)
    bins, offsets = sum_of_squares_pack(lengths, 2048)
    filled = np.bincount(bins, lengths)
    assert filled.max() <= 2048 and len(filled) <= 1.02 * lengths.sum() / 2048 + 1
    assert sum_of_squares_pack(np.array([], int), 2048)[0].size == 0


def test_length_histogram_answers_every_limit(spark):
    counts = [0, 0, 3, 3, 7, 20]
    lengths = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "doc_id bigint, n_tokens bigint")
    histogram = length_histogram(lengths)
    for row in histogram.collect():
        assert row.documents == counts.count(row.n_tokens)
        assert row.longer_tokens == sum(n for n in counts if n > row.n_tokens)
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in counts)
    assert [truncated_total(histogram, limit) for limit in (0, 5, 99)] == [sum(min(n, x) for n in counts) for x in (0, 5, 99)]
    assert [length_quantile(histogram, share) for share in (0.3, 0.5, 1.0)] == [0, 3, 20]
    assert length_histogram(lengths.limit(0)).collect() == [] and length_quantile(histogram.limit(0), 0.5) is None
    assert token_lengths(documents(spark, [None, ""]), os.environ["TOKENIZER_DIR"]).agg({"n_tokens": "sum"}).first()[0] == 0


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    words = {"xa": ["lorka", "mishto", "pelun", "darvi"], "xb": ["thung", "grewk", "ostrim", "blenk"]}
    labels = ["xa", "xb"] * 60 + [None] * 5
    texts = [" ".join(rng.choices(words[x], k=rng.randint(3, 30))) if x else t for x, t in zip(labels, [*[0] * 120, *ODD_TEXTS])]
    rows = documents(spark, texts, lang=labels)
    model = fit_language_model(rows.where("doc_id < 80 or lang is null"))
    found = {r.doc_id: r for r in identify_languages(rows, model).collect()}
    assert sum(found[i].lang_pred == labels[i] and found[i].accepted for i in range(80, 120)) >= 39
    assert all(found[i].lang_pred == UNKNOWN and found[i].score == 0 and not found[i].accepted for i in range(120, 124))
    assert fit_language_model(rows.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(rows, None).collect()} == {UNKNOWN}


@pytest.mark.parametrize("learned", [["xa"], ["xa", "xb"]])
def test_languages_that_were_not_learned_are_rejected(spark, learned):
    rng = random.Random(3)
    words = {"xa": ["lorka", "mishto", "pelun", "darvi"], "xb": ["thung", "grewk", "ostrim", "blenk"],  # made up
             "xc": ["zuqqy", "vawwo", "juffix", "cybbu"]}
    labels = [x for x in [*learned, "xc"] for _ in range(100)]
    rows = documents(spark, [" ".join(rng.choices(words[x], k=rng.randint(10, 30))) for x in labels], lang=labels)
    found = identify_languages(rows, fit_language_model(rows.where("lang != 'xc'"))).orderBy("doc_id").collect()
    assert {r.lang_pred for r in found} == set(learned)
    accepted = {x: sum(r.accepted for r, label in zip(found, labels) if label == x) for x in set(labels)}
    assert accepted.pop("xc") <= 5 and min(accepted.values()) >= 95


def test_main_text_of_a_template_without_article_element(spark):
    def page(n):  # a made-up site without semantic elements
        return (f"<html><head><title>T</title></head><body><div class=top><a href=/>Home {n}</a></div><div id='wrap'>"
                f"<div class='post'><h1>Title {n}</h1><p>Some long text {n} &amp; more&nbsp;of <b>it</b> here.</p>"
                f"<div class=ad>buy</div><form>mail <input></form><p>End   of\n {n}</p></div><div id=side-bar>Links {n}</div>"
                f"<section id=comments><p>nice {n}</p></section></div><script>if (a<b) x('</p>')</script></body></html>")

    pages = [("http://a.example/1", page(1)), ("http://A.example/2", page(2)), ("http://a.example/3", page(3)),
             ("http://a.example/4", None), (None, "plain <b>bo</b>ld < 5 text"), ("x", ""),
             ("//b.example", "<nav>menu</nav><article><h1>A</h1><p>b<br>c<p>d</article><footer>f</footer>")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id bigint, url string, html string")
    found = [r.text for r in main_texts(rows).orderBy("page_id").collect()]
    assert found == [*(f"Title {n}\nSome long text {n} & more of it here.\nEnd of {n}" for n in (1, 2, 3)), "",
                     "plain bold < 5 text", "", "A\nb\nc\nd"]
    assert main_texts(rows.limit(0)).count() == 0


@pytest.mark.parametrize("around", ["<body class='single has-sidebar'>{}", "<body><form action=/>{}</form>",
                                    "<body><div id=share-layout>{}</div>", "<head><meta charset=utf-8><body>{}"])
@pytest.mark.parametrize("slot", ["article", "div"])
def test_main_text_within_elements_named_like_asides(spark, around, slot):
    rows = [(n, f"http://a.example/{n}", "<html>" + around.format(  # made-up pages
        f"<nav>Home</nav><{slot}><h1>Title {n}</h1><p>A longer text about {n}.</p><div class=share>Send</div></{slot}>"
        "<div class=sidebar><p>Other things to read</p></div>")) for n in range(3)]
    found = main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Title {n}\nA longer text about {n}." for n in range(3)]


def test_main_text_on_a_host_with_a_front_page(spark):
    def page(*titles):  # made-up pages
        articles = "<article><figure></figure>" + "</article><article>".join(  # only the first has a figure
            f"<h2>{t}</h2><p>Text of {t}.</p>" for t in titles) + "</article>"
        return f"<body><div class=top>Daily</div><div class=teasers>Read this too</div>{articles}<p>Printed in town</p></body>"

    pages = [page("one", "two", "three"), *(page(t) for t in ("one", "two", "three", "four"))]
    rows = spark.createDataFrame([(i, "http://a.example/", p) for i, p in enumerate(pages)], "page_id bigint, url string, html string")
    found = [r.text for r in main_texts(rows).orderBy("page_id").collect()]
    assert found[1:] == [f"{t}\nText of {t}." for t in ("one", "two", "three", "four")]
    assert found[0] == "\n".join(found[1:4])


def test_main_text_without_notices_of_the_template(spark):
    def page(n):  # made-up pages
        return (f"<body><article><h1>Title {n}</h1><p>All rights are kept by us.</p><p>First part of {n}.</p><div>Buy a boat</div>"
                f"<p>{'Second part.' if n < 3 else f'Other part of {n}.'}</p></article></body>")

    copies = [("http://b.example/", page(0))] * 5 + [("http://b.example/", page(9))]
    rows = [(i, *p) for i, p in enumerate([*(("http://a.example/", page(n)) for n in range(8)), *copies])]
    found = [r.text for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).orderBy("page_id").collect()]
    assert found[:8] == [f"Title {n}\nFirst part of {n}.\n" + ("Second part." if n < 3 else f"Other part of {n}.") for n in range(8)]
    assert all("First part of 0." in text for text in found[8:13])


@pytest.mark.parametrize("pages", [2, 8, 70])
def test_recurring_headings_and_list_entries_stay(spark, pages):
    # Made-up recipe pages: equal headings and some equal ingredients, and one notice in the text of each.
    names = [f"Soup number {chr(97 + i % 26)}{i}" for i in range(pages)]
    html = [f"<html><body><nav>Home</nav><article><h1>{n}</h1><h2>Ingredients</h2><ul><li>Salt</li><li>{n} stock</li></ul>"
            f"<p>Win a new kitchen in our summer draw!</p><h2>Method</h2><p>Boil the {n} slowly.</p><h2>Share</h2></article></body></html>"
            for n in names]
    rows = [(i, f"https://food.example/{i}", page) for i, page in enumerate(html)]
    found = [r.text for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).orderBy("page_id").collect()]
    assert found == [f"{n}\nIngredients\nSalt\n{n} stock\nMethod\nBoil the {n} slowly." for n in names]
