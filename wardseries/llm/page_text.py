"""Main text of web pages, found by deducing the template that a site's pages share.

Pages of one host mostly come from one template. Elements and texts that occur
equally often on every page of the host form an equivalence class; classes whose
elements nest in one another make up the template, and what varies between pages
fills its slots. The slot that holds the article is chosen once for each host and
then read from each of its pages, without the texts that belong to the template.

Occurrences are compared by hashes summed over pages, so a host with a third of
all pages is still aggregated before its few template elements come together.
"""

from __future__ import annotations

import heapq
import html
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries.llm.spans import mix
from wardseries.llm.storage import read_table, settle

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article body center div form html main section table tbody td tr".split())
# Elements whose content is never read.
UNREAD = frozenset("audio button canvas dialog head iframe noscript object select svg template video".split())
# Elements that hold no main text, unless they lie around all of it.
ASIDE_ELEMENTS = frozenset("aside fieldset footer form menu nav search".split())
# Words in class, id or role that mark menus, adverts, notices, forms, comments and the like.
ASIDE_WORDS = frozenset("ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
                        "consent contentinfo cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar "
                        "navigation newsletter notice notification pagination popup promo promoted promotion related replies "
                        "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
HEADER_WORDS = frozenset({"header", "banner", "masthead"})
#: A template element occurs on at least this share of its host's pages.
SUPPORT = 0.5
#: An element of the frame occurs just once on at least this share of the pages that have it.
SINGLE = 2 / 3
#: An element named like an aside, without the page's title, needs this many times the text outside to be taken for a wrapper.
OUTWEIGHS = 4
#: A text in the slot belongs to the template if at least this share of its host's pages have it at the same place.
CONSTANT = 0.9
# Elements that name the text below them, and elements that list an article's facts.
HEADINGS = frozenset("caption dt figcaption h1 h2 h3 h4 h5 h6 legend summary th".split())
ITEMS = frozenset("dd li td".split())
TEXT = "#text"


def read_page(page: str) -> tuple[Counter, dict[int, tuple[int, str, bool]], list[tuple[tuple[int, ...], str]]]:
    """Count a page's block elements by path and list its text blocks.

    Returns how often each path occurs; each path's parent, element name and whether
    its name marks an aside; and (paths around it, text) for each block. The paths
    reach outwards to the nearest aside, so its text counts for what lies in it but
    not for what lies around it. A path is a hash of the elements' names, classes and
    ids from the root down, numbers left out.
    """
    counts, known, blocks, parts = Counter({0: 1}), {0: (0, "body", False)}, [], []
    stack = [("", 0, False, False, 0)]  # element, path, unread, within article, depth of the nearest aside

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((tuple(dict.fromkeys(path for _, path, *_ in stack[stack[-1][4]:])), text))

    at = 0
    for found in _MARKUP.finditer(page):
        if not stack[-1][2]:
            parts.append(page[at:found.start()])
        at = found.end()
        name = (found[3] or found[6] or "").lower()
        if not name or name in INLINE:
            continue
        if parts:
            flush()
        if found[2] or found[5]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name in EMPTY:
            continue
        if name not in ("p", "li") or stack[-1][0] == name:
            while len(stack) > 1 and (stack[-1][0] == "p" or stack[-1][0] == name == "li"):
                stack.pop()
        if stack[-1][0] == "head" and name not in UNREAD:  # its end tag may be missing
            stack.pop()
        _, path, unread, inside, nearest = stack[-1]
        attributes = found[4] or found[7] or ""
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
        words = {w.lower() for w in _NAME_PART.findall(names)} if names else set()
        own = zlib.crc32(f"{name} {' '.join(sorted(words))}".encode(), path & 0xFFFFFFFF) | (path * 31 + 7 & 0x7FFFFFFF) << 32
        unread = unread or name in UNREAD
        if not unread:
            aside = name not in ("html", "body") and (
                name in ASIDE_ELEMENTS or bool(words & (ASIDE_WORDS - HEADER_WORDS if inside else ASIDE_WORDS | HEADER_WORDS))
                or name == "header" and not inside)
            nearest = len(stack) if aside else nearest
            counts[own] += 1
            known[own] = path, name, aside
        stack.append((name, own, unread, inside or name in ("article", "main") or "main" in words, nearest))
    if not stack[-1][2]:
        parts.append(page[at:])
    flush()
    return counts, known, blocks


def text_token(path: int, text: str) -> int:
    """A text block's own path, below that of the element it stands in."""
    return zlib.crc32(text.encode(), path & 0xFFFFFFFF) | (path * 31 + 11 & 0x7FFFFFFF) << 32


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host and path of a batch: pages, pages with it once, hash of its occurrences, text within, contents.

    ``contents`` has one of 64 bits for the longest texts of each page, so that copies of a page count as one.
    """
    for batch in batches:
        totals: dict = defaultdict(lambda: [0, 0, 0, 0, 0])
        origin = {}
        for host, page_id, page in zip(*(c.to_pylist() for c in batch.columns)):
            counts, known, blocks = read_page(page or "")
            within = Counter()
            for around, text in blocks:
                token = text_token(around[-1], text)
                counts[token] += 1
                known[token] = around[-1], TEXT, False
                for path in (*around, token):
                    within[path] += len(text)
            longest = heapq.nlargest(3, {text for _, text in blocks}, key=lambda text: (len(text), text))
            content = 1 << zlib.crc32("\n".join(longest).encode()) % 64
            paths = np.fromiter(counts, np.int64, len(counts)).view(np.uint64)
            times = np.fromiter(counts.values(), np.uint64, len(counts))
            own = mix(np.array([page_id], np.int64).view(np.uint64))
            marks = mix(times + own).view(np.int64).tolist()
            for path, mark in zip(counts, marks):
                total = totals[host, path]
                total[0] += 1
                total[1] += counts[path] == 1
                total[2] ^= mark
                total[3] += within[path]
                total[4] |= content
                origin[path] = known[path]
        keys = list(totals)
        columns = [[h for h, _ in keys], [p for _, p in keys], *([origin[p][i] for _, p in keys] for i in range(3)),
                   *([totals[k][i] for k in keys] for i in range(4)), np.array([totals[k][4] for k in keys], np.uint64).view(np.int64)]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_()] + [pa.int64()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["host", "path", "parent", "element", "aside", "pages", "once", "occurrences", "text_size",
                                          "contents"])


def template_paths(elements: list[dict]) -> set[int]:
    """The paths of all template elements and texts, from those that most pages of a host have.

    Elements with equal occurrences are a class. A class is valid if each of its
    elements lies in one of a valid class.
    """
    classes = defaultdict(list)
    for e in elements:
        classes[e["occurrences"]].append(e)
    valid = {0}
    growing = True
    while growing:
        new = {e["path"] for members in classes.values() if all(e["parent"] in valid or any(
            e["parent"] == other["path"] for other in members) for e in members) for e in members}
        if new <= valid:  # elements out of place hold up a class; the others needn't wait for them
            new = {e["path"] for e in elements if e["parent"] in valid and e["once"] >= SINGLE * e["pages"]}
        growing = not new <= valid
        valid |= new
    return valid


def deduce_slot(elements: list[dict], valid: set[int]) -> int:
    """The path of the template slot that holds the article.

    The template's elements that most pages have just once are its frame, though a
    front page may repeat them. An ``article`` or ``main`` in the frame is the slot.
    Otherwise follow the frame inwards while one container has two thirds of the text
    and the one around it has no heading of its own. What is named like an aside, or
    lies in one, only counts if it holds the page's title or far more text than there
    is outside.
    """
    by_path = {e["path"]: e for e in elements}
    frame = [e for e in elements if e["path"] in valid and e["path"] and e["once"] >= SINGLE * e["pages"]]
    titled, asides = set(), set()
    for e in frame:
        around = [e["path"]]
        while around[-1] in by_path and around[-1]:
            around.append(by_path[around[-1]]["parent"])
        if e["element"] == "h1":
            titled.update(around)
        if any(by_path[path]["aside"] for path in around if path in by_path):
            asides.add(e["path"])

    def outweighs(e: dict, outside: int) -> bool:
        return e["path"] in titled or e["text_size"] > OUTWEIGHS * by_path[outside]["text_size"]

    named = [e for e in frame if e["element"] in ("article", "main") and (e["path"] not in asides or outweighs(e, 0))]
    if named:
        return max(named, key=lambda e: (e["text_size"], e["element"] == "main", e["path"]))["path"]
    slot = 0
    while slot in by_path:
        inner = [e for e in frame if e["parent"] == slot]
        if any(re.fullmatch("h[1-3]", e["element"]) for e in inner):
            break
        best = max((e for e in inner if e["element"] in CONTAINERS and (not e["aside"] or outweighs(e, slot))), default=None,
                   key=lambda e: (e["text_size"], e["path"]))
        if best is None or 3 * best["text_size"] < 2 * (by_path[slot]["text_size"] + best["aside"] * best["text_size"]):
            break
        slot = best["path"]
    return slot


def _own_slot(counts: Counter, known: dict, blocks: list) -> int:
    """The slot of a page that lacks its host's, from this page alone."""
    within = Counter()
    for paths, text in blocks:
        for path in paths:
            within[path] += len(text)
    elements = [{"path": path, "parent": known[path][0], "element": known[path][1], "aside": known[path][2], "pages": 1,
                 "once": int(times == 1), "occurrences": times, "text_size": within[path]} for path, times in counts.items()]
    return deduce_slot(elements, template_paths(elements))


def template_texts(elements: list[dict], valid: set[int], slot: int) -> list[int]:
    """The template's texts within the slot: those that nearly all pages have at one place, whatever else these say.

    Pages that are copies of each other count once. Entries of lists and tables are
    never template, as articles of one kind share many.
    """
    by_path = {e["path"]: e for e in elements}
    variety = {e["path"]: (e["contents"] & (1 << 64) - 1).bit_count() for e in elements}
    found = []
    for e in elements:
        if (e["element"] == TEXT and e["path"] in valid and by_path.get(e["parent"], e)["element"] not in ITEMS
                and e["pages"] >= CONSTANT * by_path[0]["pages"] and variety[e["path"]] >= max(2, CONSTANT * variety[0])):
            around = e["parent"]
            while around != slot and around in by_path and around:
                around = by_path[around]["parent"]
            if around == slot:
                found.append(e["path"])
    return found


def own_texts(inside: list[tuple[int, str]], known: dict, template: set[int]) -> list[str]:
    """The texts of a slot that aren't the template's. A heading stays if the page has text of its own below it."""
    kept, below = [], False
    for path, text in reversed(inside):
        own = text_token(path, text) not in template
        if own or below and known[path][1] in HEADINGS:
            kept.append(text)
        below |= own
    return kept[::-1]


def _deduce(table: pa.Table) -> pa.Table:
    elements = table.to_pylist()
    valid = template_paths(elements)
    slot = deduce_slot(elements, valid)
    return pa.table({"host": table["host"][:1], "slot": pa.array([slot], pa.int64()),
                     "template": pa.array([template_texts(elements, valid, slot)], pa.list_(pa.int64()))})


def _main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, slot, template in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
            counts, known, blocks = read_page(page or "")
            slot = slot if slot in known else _own_slot(counts, known, blocks)
            inside = [(paths[-1], text) for paths, text in blocks if slot in paths]
            own = own_texts(inside, known, set(template)) if template else []
            texts.append("\n".join(own or [text for _, text in inside]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Needs ``page_id`` (bigint), ``url`` and ``html``. Text within a block has single
    spaces, and a line break parts the blocks. Pages whose url is null or has no host
    share one template. A page that repeats its host's slot, as a list of articles does,
    gives the text of each. A page without its host's slot is read by its own elements
    alone; null or empty html gives an empty text. Texts that nearly all of a host's pages
    have at the same place are left out, except headings of a page's own text and unless
    a page has nothing else.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html").withColumn("host", host)
    elements = settle(pages.select("host", "page_id", "html").mapInArrow(
        _elements, "host string, path bigint, parent bigint, element string, aside boolean, pages bigint, once bigint, occurrences bigint, "
        "text_size bigint, contents bigint")
        # A path has one parent, element and aside; as keys they leave only numbers to aggregate, which needs no sorting.
        .groupBy("host", "path", "parent", "element", "aside")
        .agg(F.sum("pages").alias("pages"), F.sum("once").alias("once"), F.bit_xor("occurrences").alias("occurrences"),
             F.sum("text_size").alias("text_size"), F.bit_or("contents").alias("contents"))
        .where((F.col("element") != TEXT) | (F.col("pages") > 1)), "elements")
    sizes = elements.where("path = 0").select("host", F.col("pages").alias("host_pages"))
    slots = settle(elements.join(sizes, "host").where(F.col("pages") >= F.col("host_pages") * SUPPORT).drop("host_pages")
                   .groupBy("host").applyInArrow(_deduce, "host string, slot bigint, template array<bigint>"), "slots")
    return (pages.join(slots, "host", "left").select("page_id", "url", "html", "slot", "template")
            .mapInArrow(_main_texts, "page_id bigint, url string, text string, n_chars bigint"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return main_texts(read_table(spark, folder, "pages"))
