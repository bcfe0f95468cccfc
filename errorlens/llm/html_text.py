"""Extract the main text of web pages by deducing the template of their host.

A page's markup is a sequence of tokens, each a tag with its path. Over the pages
of a host every token has an occurrence vector: how often it stands in each page.
Tokens with equal vectors form a class; classes of tokens that come in a fixed
number on nearly all pages are the host's template, and nest by their paths. What
lies between template tokens are slots. A slot is boilerplate if its element is
one by meaning (menu, footer, advert, form), if it lies outside of the main
element, or if it belongs to a box in which pages repeat every text word for word.
A repeated heading above text of the page's own stays. Where no element is marked
as the main one, it is the one that holds nearly all of the page's own text.
Vectors are compared by their sums of page hashes, so that no host's pages ever
have to be gathered.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorlens.llm.stages import small_side, stored
from errorlens.llm.urls import url_parts

#: A class belongs to the template if this share of at least so many pages has its tokens.
TEMPLATE_SHARE = 0.9
MIN_PAGES = 5
#: A slot is boilerplate if one text fills it on this share of the host's pages.
REPEATED_SHARE = 0.5
#: Without a marked main element, the innermost one with this share of the page's own text is the main element.
MAIN_SHARE = 0.8

_INSIDE = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select|title)\b" + _INSIDE +
    r">.*?(?:</(?P=raw)\s*+>|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>" + _INSIDE + ")>", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph.
_ENDS_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
                    "h6 header hr main menu nav ol p pre section table ul".split())
_ENDS_SAME = frozenset("li dt dd tr td th option".split())
#: Elements that set texts apart from those around them.
_BOXES = frozenset("article blockquote body details div fieldset figure main section".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements, and whole names in class, id, role or aria-label, that mark what is not main text.
_SIDE_ELEMENTS = frozenset("nav footer aside form head button dialog menu".split())
_SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comment-list comment-form "
    "comment-respond comments-area complementary contentinfo cookie cookies cookie-banner cookie-bar cookie-consent "
    "cookie-notice consent copyright disqus disqus_thread footer footer-widgets gdpr header main-menu main-nav "
    "main-navigation masthead menu modal nav nav-links nav-menu navbar navigation newsletter notice notices page-footer "
    "page-header pagination popup post-navigation primary-menu privacy promo promoted promotion related related-posts "
    "replies reply respond search search-form share share-buttons sharing sidebar signup site-footer site-header skip "
    "skip-link social social-links social-share sponsor sponsored subscribe tag-cloud tagcloud toolbar widget "
    "widget-area".split())


class Element(NamedTuple):
    """An element: its path (as a hash), the number of the one around it, and whether it or one around it is a side or main."""

    name: str
    path: str
    above: int
    side: bool
    main: bool


class Block(NamedTuple):
    """The text of one block in the element it stands in, and that element's number."""

    number: int
    element: Element
    text: str


def _opened(name: str, rest: str, number: int, above: Element) -> Element:
    """An element with side as its own marks say; `number` is that of the element above."""
    marks = {}
    for key, *values in _ATTRIBUTE.findall(rest) if "=" in rest else ():
        marks[key.lower()] = next(filter(None, values), "").lower()
    names = {marks.get("id"), marks.get("aria-label"), *marks.get("class", "").split(), *marks.get("role", "").split()}
    main = name in ("article", "main") or marks.get("role") == "main" or marks.get("itemprop") == "articlebody"
    side = name in _SIDE_ELEMENTS or bool(names & _SIDE_NAMES) or name == "header" and not above.main
    if name in ("html", "body") or main and not above.main:  # an article inside another can be a comment
        side = False
    label = f"{name}.{marks['class']}" if marks.get("class") else name
    return Element(name, f"{_hash(above.path, label):x}", number, side, above.main or main)


def _placed(elements: list[Element]) -> list[Element]:
    """The elements with side and main as those around them say, too.

    What holds the main element is no side. That element is the one with the fewest
    sides around it, so an article in a sidebar is the main element only without a better one.
    """
    sides, outermost = [0], []
    for i, e in enumerate(elements[1:], 1):
        sides.append(sides[e.above] + e.side)
        if e.main and not elements[e.above].main:
            outermost.append(i)
    fewest = min((sides[i] for i in outermost), default=0)
    holders: set[int] = set()
    for i in outermost if fewest else ():
        at = elements[i].above
        while sides[i] == fewest and at and at not in holders:
            holders.add(at)
            at = elements[at].above
    placed = elements[:1]
    for i, e in enumerate(elements[1:], 1):
        above = placed[e.above]
        side = above.side or e.side and i not in holders
        placed.append(e._replace(side=side, main=above.main or e.main and not side))
    return placed


def read_page(page: str) -> tuple[list[Block], list[Element]]:
    """The text blocks of a page in order, and all its elements after a first one that stands for the page."""
    elements = [Element("", "", 0, False, False)]
    stack, blocks = [0], []  # numbers of the open elements; number and text of each block
    text: list[str] = []

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append((stack[-1], words))
        text.clear()

    at = 0
    for tag in _MARKUP.finditer(page):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:  # stays inside its block
            if name == "br":
                text.append(" ")
            continue
        flush()
        if tag["close"]:
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].name == name:
                    del stack[depth:]
                    break
            continue
        last = elements[stack[-1]].name
        if name in _ENDS_P and last == "p" or name in _ENDS_SAME and last == name or name == "body" and last == "head":
            stack.pop()
        elements.append(_opened(name, tag["rest"], stack[-1], elements[stack[-1]]))
        if name not in _VOID and not tag["rest"].endswith("/"):
            stack.append(len(elements) - 1)
    text.append(page[at:])
    flush()
    elements = _placed(elements)
    return [Block(i, elements[i], words) for i, words in blocks], elements


def _hash(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) >> 1


def _text_id(block: Block) -> int:
    return _hash(block.element.path, block.text)


def page_tokens(pages: DataFrame) -> DataFrame:
    """host, slot, content, pages and vector: the tokens of all pages, summed up by host.

    `pages` has host, html and share, what the page counts for. `content` is 0 for an
    element. For a text outside of any side element it identifies the text in its
    slot. `vector` is the sum of the token's hashes with each page and
    its count there, so tokens with the same occurrence vector have the same sum.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, str, int], list[float]] = {}
            for host, page, share in zip(*[batch[c].to_pylist() for c in ("host", "html", "share")]):
                blocks, elements = read_page(page or "")
                seen = Counter((e.path, 0) for e in elements[1:])
                seen.update((b.element.path, _text_id(b)) for b in blocks if not b.element.side)
                name = _hash(page or "")
                for (path, content), n in seen.items():
                    entry = sums.setdefault((host, path, content), [0.0, 0])
                    entry[0] += share
                    entry[1] += _hash(str(name), str(n)) >> 24  # sums of 2**24 pages still fit
            hosts, slots, contents = zip(*sums) if sums else ((), (), ())
            n, vector = zip(*sums.values()) if sums else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(slots, pa.string()),
                 pa.array(contents, pa.int64()), pa.array(n, pa.float64()), pa.array(vector, pa.int64())],
                ["host", "slot", "content", "pages", "vector"])

    return (pages.mapInArrow(count, "host string, slot string, content long, pages double, vector long")
            .groupBy("host", "slot", "content").agg(F.round(F.sum("pages"), 6).alias("pages"), F.sum("vector").alias("vector")))


def template_texts(pages: DataFrame) -> DataFrame:
    """host and fixed, for hosts with enough pages: the texts (hashes of path and text) of the host's template.

    The class of the page's outermost element gives the number of pages. A class of
    tokens on nearly all pages is valid; its texts are fixed if they stand in an
    element of a valid class. Exact copies of a page count as one page together, as
    what they repeat is no template.
    """
    own = F.xxhash64("html")
    copies = stored(pages.groupBy("host", own.alias("own")).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"),
                    "page-copies")
    shared = pages.withColumn("own", own).join(small_side(copies, copies.count(), 64), ["host", "own"], "left").select(
        "host", "html", (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    # Rarer tokens are in no template.
    tokens = stored(page_tokens(shared).filter((F.col("content") == 0) | (F.col("pages") >= REPEATED_SHARE * MIN_PAGES)),
                    "page-tokens")
    hosts = tokens.filter("content = 0").groupBy("host").agg(F.max("pages").alias("all")).filter(F.col("all") >= MIN_PAGES)
    classes = tokens.groupBy("host", "vector").agg(F.max("pages").alias("pages"), F.collect_set("slot").alias("slots"))
    valid = classes.join(hosts, "host").filter(F.col("pages") >= TEMPLATE_SHARE * F.col("all"))
    inside = valid.select("host", F.explode("slots").alias("slot")).distinct()
    repeated = tokens.filter("content != 0").join(hosts, "host").filter(F.col("pages") >= REPEATED_SHARE * F.col("all"))
    fixed = repeated.join(inside, ["host", "slot"]).groupBy("host").agg(F.collect_set("content").alias("fixed"))
    return hosts.join(fixed, "host", "left").select(
        "host", F.coalesce("fixed", F.expr("cast(array() as array<bigint>)")).alias("fixed"))


def _without_boilerplate(blocks: list[Block], elements: list[Element], known: set[int]) -> list[Block]:
    """The blocks but for template texts outside of the main element and in boxes without text of the page's own."""
    repeated = [_text_id(b) in known for b in blocks]
    if not any(repeated):
        return blocks
    own, prose = [0] * len(elements), [False] * len(elements)  # of each element: characters not repeated; more than headings
    for block, again in zip(blocks, repeated):
        own[block.number] += 0 if again else len(block.text)
        prose[block.number] |= block.element.name not in _HEADINGS
    for i in range(len(elements) - 1, 0, -1):  # elements follow the one they stand in
        own[elements[i].above] += own[i]
        prose[elements[i].above] |= prose[i]
    marked = any(b.element.main for b in blocks)
    if not own[0]:
        return blocks if marked else []
    main = 0 if marked else max(i for i, n in enumerate(own) if n >= MAIN_SHARE * own[0])
    inside, box = [main == 0], [0]  # of each element: whether it is in the main one; the box around it
    for i, e in enumerate(elements[1:], 1):
        inside.append(i == main or inside[e.above])
        box.append(e.above if elements[e.above].name in _BOXES else box[e.above])
    return [b for b, again in zip(blocks, repeated)
            if not again or inside[b.number] and (own[box[b.number]] or not prose[box[b.number]])]


def main_text(page: str | None, fixed: list[int] | None = None) -> str:
    """The main element's blocks, or all without one, but for side elements and the boilerplate among `fixed` texts."""
    blocks, elements = read_page(page or "")
    marked = any(e.main for e in elements)
    kept = [b for b in blocks if not b.element.side and (b.element.main or not marked)]
    if fixed:
        kept = _without_boilerplate(kept, elements, set(fixed))
    return "\n\n".join(b.text for b in kept)


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """record (a struct of all columns of pages) and text (the main text, empty if none) of every row.

    Null and empty pages have no text. Pages without a host share one template.
    Repeated rows each give a row, and an empty table gives none. Time is in
    proportion to a page's length.
    Character references are decoded, white space within a block is one space,
    and an empty line parts the blocks.
    """
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("record"),
                        url_parts(F.col(f"`{url}`"))[0].alias("host"), F.col(f"`{page}`").alias("html"))
    fixed = stored(template_texts(rows.select("host", "html")), "template-texts")
    size = fixed.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("fixed")).alias("texts")).first()

    @F.arrow_udf("string")
    def text(found: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array(map(main_text, found.to_pylist(), fixed.to_pylist()), pa.string())

    joined = rows.join(small_side(fixed, size["n"] + (size["texts"] or 0), 64), "host", "left")
    return joined.select("record", text("html", "fixed").alias("text"))


def extracted_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return found.select("record.page_id", "record.url", "text", F.length("text").cast("long").alias("n_chars"))
