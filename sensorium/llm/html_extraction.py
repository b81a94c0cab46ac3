"""Main text of web pages by template deduction over the pages of a host.

Pages of a host are made from a template filled with data.  Their tokens show it: the
containers, named by the tags and classes on the way to them, and the blocks of text.

1. Tokens with the same occurrence vector over the host's pages form an equivalence
   class.  A vector is kept as a sum over page hashes, so it needs one partial
   aggregation and no list of pages.
2. Classes found on most pages are valid, and their containers nest into the template.
   Text in the class of a container comes with it on every page.  A container with no
   other text is part of the template, such as a notice, an advert or a call to subscribe.
3. What is left are the slots that each page fills anew.  The content slot is the
   template's article, or else the innermost slot that keeps most of the text.  Its
   text is extracted, without the template's own.

HTML's own elements for menus, footers, sidebars and forms are no content.  Class names
only hint at such a role, and an element that holds the page's title or article has none.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.tables import staged
from sensorium.llm.text import text_batches
from sensorium.plans.storage import bounded_broadcast

# Part of a host's pages on which a class must occur to belong to the template.
SUPPORT = 0.5
# Part of the text that a slot must keep to replace the slot around it.
KEPT_TEXT = 0.6
# Pages that a host must have before the same text on all of them counts as its template's.
# Where it is most of a page's content, the pages are copies, and the text stays.
FIXED_PAGES = 4
FIXED_TEXT = 0.5
BROADCAST_HOSTS = 100_000

# Quotes count only behind an equals sign, and no part is tried twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')|["'=])*+)>""", re.S)
CLASS = re.compile(r"""(?:^|\s)(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is no text, and elements that never hold any.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "svg", "title"}
EMPTY = {"br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
# Elements that structure a page, and those that begin a new block of text.
SIDE_TAGS = {"nav", "footer", "aside", "head", "button", "select", "dialog", "menu"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "header", "form", "table"} | SIDE_TAGS
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "tr", "td", "th", "thead", "tbody", "blockquote",
          "pre", "figure", "figcaption", "address", "details", "summary", "fieldset", "hr"}
# Names that hint at adverts, notices, menus and reader comments.
SIDE_NAME = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|login|menu|modal|navigation|newsletter|notice|pagination|"
    r"popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[-_](?:area|bar|box|links?|list|notice|posts|section|thread))?", re.I)


@dataclass(slots=True)
class Element:
    """A container on a page; its path stands for the tags and classes on the way to it."""
    parent: int
    tag: str
    path: int
    hint: bool = False
    inside: bool = False  # in an article
    title: bool = False  # is or holds an article or a main heading
    size: int = 0  # characters of text in it
    side: bool = False


def _signed(value: int) -> int:
    return (value & 0xFFFFFFFFFFFFFFFF) - (1 << 63)


def _step(path: int, label: str) -> int:
    return _signed((path + (1 << 63)) * 0x9E3779B97F4A7C15 + zlib.crc32(label.encode("utf-8", "replace")) + 1)


ROOT = _step(0, "")


def parsed(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The containers of a page in order, the page itself first, and its blocks of text with their container.

    Takes time in proportion to the page.
    """
    elements, blocks, parts = [Element(0, "", ROOT)], [], []
    stack, opened, unclosed = [0], Counter(), set()

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append((stack[-1], text))
            elements[stack[-1]].size += len(text)
        parts.clear()

    at, end = 0, page.rfind(">") + 1  # behind the last mark there are no tags
    while match := TAG.search(page, at, end):
        if match.start() > at:
            parts.append(page[at : match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if name in CONTAINERS:
            close()
            if match[1]:
                if opened[name]:
                    while True:
                        last = elements[stack.pop()].tag
                        opened[last] -= 1
                        if last == name:
                            break
                continue
            # Ids and names with digits tell pages apart, not templates.
            names = [n for found in CLASS.findall(match[3]) for n in "".join(found).split() if not any(map(str.isdigit, n))]
            above = elements[stack[-1]]
            label = name if name in ("html", "body") else ".".join([name, *sorted(names)])
            hint, content = any(map(SIDE_NAME.fullmatch, names)), name in ("article", "main")
            elements.append(Element(stack[-1], name, _step(above.path, label), hint, above.inside or above.tag in ("article", "main"), content and not hint))
            stack.append(len(elements) - 1)
            opened[name] += 1
        elif name in BLOCKS:
            close()
            elements[stack[-1]].title |= name == "h1"
        elif name in RAW and not match[1] and name not in unclosed:
            stop = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            if stop:
                at = stop.end()
            elif name in ("script", "style", "title", "textarea"):
                at = end = len(page)
            else:
                unclosed.add(name)
        elif name in EMPTY:
            parts.append(" ")
    # A tag that the page's end cuts off is no text.
    parts.append(re.split(r"<[/!?a-zA-Z]", page[at:], maxsplit=1)[0])
    close()
    for element in reversed(elements[1:]):
        above = elements[element.parent]
        above.size += element.size
        above.title |= element.title and element.tag not in SIDE_TAGS
    for element in elements[1:]:
        element.side = elements[element.parent].side or _is_side(element, elements[0].size)
    return elements, blocks


def _is_side(element: Element, page_size: int) -> bool:
    """Whether the element is a menu, header, advert, notice, form or the like."""
    if element.tag in SIDE_TAGS:
        return True
    if element.tag == "header":
        return not element.inside
    if element.tag == "form":
        return not element.title and element.size < KEPT_TEXT * page_size
    return element.hint and not element.title


def _text_token(path: int, text: str) -> int:
    digest = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()
    return _signed(int.from_bytes(digest) ^ (path + (1 << 63)))


def tokens(page: str) -> dict[int, list]:
    """Content tokens of a page with how often they occur: `[times, tag, parent, size]`, for text without the last three."""
    elements, blocks = parsed(page)
    found: dict[int, list] = {}
    for element in elements:
        if not element.side:
            seen = found.setdefault(element.path, [0, element.tag, elements[element.parent].path, 0])
            seen[0] += 1
            seen[3] += element.size
    for container, text in blocks:
        if not elements[container].side:
            found.setdefault(_text_token(elements[container].path, text), [0, None, None, None])[0] += 1
    return found


def _filled(elements: list[Element], blocks: list[tuple[int, str]], fixed: frozenset[int]) -> list[bool]:
    """Whether each container has text of this page, and not only such `fixed` text as the template puts there."""
    own = [0] * len(elements)
    for container, text in blocks:
        own[container] += len(text) * (_text_token(elements[container].path, text) not in fixed)
    for i in range(len(elements) - 1, 0, -1):
        own[elements[i].parent] += own[i]
    return [n > 0 or element.title for n, element in zip(own, elements)]


def extract(page: str, slot: int = ROOT, fixed: frozenset[int] = frozenset()) -> str:
    """The blocks of text in the page's content slot, with an empty line between them.

    Side content stays out, and so do containers that hold nothing but `fixed` text.  A
    page that lacks the slot gives its own article, or else all of its content.
    """
    elements, blocks = parsed(page)
    filled = _filled(elements, blocks, fixed) if fixed else None

    def within(chosen, filled=None) -> list[str]:
        inner = [False] * len(elements)
        for i, element in enumerate(elements):
            inner[i] = not element.side and (chosen(element) or (inner[element.parent] and (not filled or filled[i])))
        return [text for i, text in blocks if inner[i]]

    for chosen in (lambda e: e.path == slot, lambda e: e.tag == "article", lambda e: e.tag == "main", lambda e: e.path == ROOT):
        if texts := within(chosen):
            own = within(chosen, filled) if filled else texts
            return "\n\n".join(own if sum(map(len, own)) > (1 - FIXED_TEXT) * sum(map(len, texts)) else texts)
    return ""


def _content_slot(containers: list[dict]) -> int:
    """The path of a host's content slot, from its template's containers `(token, tag, parent, size, times, pages)`."""
    rows = [row for row in containers if row["times"] < 1.5 * row["pages"]]
    for tag in ("article", "main"):
        named = [row for row in rows if row["tag"] == tag and row["size"]]
        if named:
            return max(named, key=lambda row: (row["size"], row["token"]))["token"]
    sizes, inner = {row["token"]: row["size"] for row in rows}, {}
    for row in rows:
        if row["token"] != ROOT and row["size"] > sizes.get(inner.get(row["parent"]), -1):
            inner[row["parent"]] = row["token"]
    slot = ROOT
    while slot in inner and sizes[inner[slot]] >= KEPT_TEXT * max(1, sizes.get(slot, 0)):
        slot = inner[slot]
    return slot


def page_templates(pages: DataFrame) -> DataFrame:
    """`(host, slot, fixed)`: the content slot and the template's own texts of each host in `pages(host, html)`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 40
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        names = ["host", "token", "vector", "times", "tag", "parent", "size"]
        for batch in text_batches(batches, 1 << 22):
            rows = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                number += 1
                rows += [(host, token, _step(number, str(times)), times, *rest) for token, (times, *rest) in tokens(page or "").items()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    found = pages.select("host", "html").mapInArrow(
        read, "host string, token long, vector long, times long, tag string, parent long, size long")
    found = found.groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.bit_xor("vector").alias("vector"), F.sum("times").alias("times"),
        F.max("tag").alias("tag"), F.max("parent").alias("parent"), F.sum("size").alias("size"))
    # Text on one page only belongs to no template, so most tokens end here.
    found = staged(found.where("pages > 1 or tag is not null"), "page-tokens")
    totals = found.where(F.col("token") == ROOT).select("host", F.col("pages").alias("total"))
    common = found.join(bounded_broadcast(totals, BROADCAST_HOSTS), "host").where(F.col("pages") >= SUPPORT * F.col("total"))

    def nest(table: pa.Table) -> pa.Table:
        """A host's template; it has at most as many tokens as two of its pages."""
        rows = table.to_pylist()
        containers = [row for row in rows if row["tag"] is not None]
        classes = {(row["vector"], row["pages"]) for row in containers}
        fixed = [row["token"] for row in rows if row["tag"] is None and (row["vector"], row["pages"]) in classes and row["total"] >= FIXED_PAGES]
        return pa.table({"host": [rows[0]["host"]], "slot": [_content_slot(containers)], "fixed": pa.array([fixed], pa.list_(pa.int64()))})

    return common.groupBy("host").applyInArrow(nest, "host string, slot long, fixed array<long>")


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every row of `pages(page_id, url, html)`: `page_id, url, text`.

    White space inside a block becomes one space, character references are decoded
    and blocks are joined by an empty line.  A null or empty page has an empty text.
    Pages without a readable host share one template.  Repeated rows are pages of their
    own.  Adverts that change from page to page are only known by an element's name.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    known = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string").alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1 << 22):
            texts = [extract(page or "", slot, frozenset(fixed)) for slot, fixed, page in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    templates = staged(page_templates(known), "page-templates")
    joined = known.join(bounded_broadcast(templates, BROADCAST_HOSTS), "host", "left").select("page_id", "url", "slot", "fixed", "html")
    return joined.mapInArrow(read, "page_id long, url string, text string")


def main_texts_job(spark, data_dir: str) -> DataFrame:
    """Main texts of the `pages` table and their lengths in characters."""
    found = main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
