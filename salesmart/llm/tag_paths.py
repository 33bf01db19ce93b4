"""Main text of web pages, found by comparing the tag paths that lead to text.

A page is read as a row of text blocks, each with the path of block elements above it.
Paths that carry an article hold long blocks with much punctuation and few links; those
of menus and notices don't. For each path, the mean text length and the mean number of
punctuation marks of its blocks are taken, smoothed over neighbouring blocks and fused
into one weight. Paths above a share of the highest weight are content, and the element
that holds nearly all of their text is the article. It also gives the short blocks
between, such as headings. Elements that are something else by their tag or role, such
as nav, are left out before, and so are those that a class name or id calls comments,
adverts or notices and nothing else. Other names that sound like it only lower the
weight of the path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import slices, texts_of

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SENTENCE_END = re.compile(r"[.!?…。！？]")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

# Elements whose content is not text of the page.
RAW = frozenset("script style noscript template title svg math iframe object canvas audio video textarea select".split())

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements inside a line of text. All others end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split())

# Elements that end when one of these begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}

# Elements and roles that hold something other than the article.
FURNITURE = frozenset("nav aside form footer menu dialog button fieldset".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())

# Parts of class names and ids that hint at the same.
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    notices notification pagination popup promo promotion recommended related replies reply respond share sharing sidebar signup skip
    social sponsor sponsored subscribe tags toolbar widget""".split())

# Those of text that readers, advertisers or the site add, which can look just like an article.
ADDED_NAMES = frozenset("""ad ads advert adverts advertisement advertising adsense comment comments consent cookie cookies disqus gdpr
    newsletter notice notices notification popup promo promotion replies reply respond signup sponsor sponsored subscribe""".split())

# Words that may stand beside them in a name without telling more: "comment-list", but not "related-work".
PLAIN_NAMES = frozenset("""area bar block body bottom box button buttons container content form group inner item items left link links
    list message outer panel reader readers right section site text thread top user users wrap wrapper""".split())

# Elements that can hold an article, and headings, which belong to it even if they stand above the element.
HOLDERS = frozenset("body main article section div td center".split())
HEADINGS = (("h1",), ("h2",), ("h3",))

# Share of the highest weight from which a path is content, and share of that text that the article must hold.
CONTENT, HELD = 0.2, 0.8

# What is left of a path's weight for each element in it whose name hints at furniture.
HINTED = 0.1

# Weights of a block and its neighbours on either side when paths are smoothed.
SMOOTHING = np.array([0.1, 0.2, 0.4, 0.2, 0.1])


@dataclass
class Block:
    """A run of text without a block element in between, and the elements above it."""

    above: tuple[int, ...]
    path: tuple[str, ...]
    hinted: tuple[int, ...] = ()  # those whose names hint at furniture
    called: tuple[int, ...] = ()  # those whose names say nothing else
    added: tuple[int, ...] = ()  # those of them called comments, adverts or notices
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _is_furniture(name: str, attributes: str, inside_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not inside_article:
        return True
    if not attributes or name in ("body", "html", "article", "main"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value.lower() in FURNITURE_ROLES:
            return True
        if key == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
    return False


def _hints_at_furniture(name: str, attributes: str) -> bool:
    return name not in ("body", "html", "article", "main") and any(
        part.lower() in FURNITURE_NAMES for key, *values in ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id")
        for part in NAME_PART.findall("".join(values)))


def _called(name: str, attributes: str) -> set[str]:
    """Words of class names and ids that call the element furniture, and nothing else. Headings are named after their text."""
    if not attributes or name in ("body", "html", "main", "h1", "h2", "h3", "h4", "h5", "h6"):
        return set()
    names = [{part.lower() for part in NAME_PART.findall(one)} for key, *values in ATTRIBUTE.findall(attributes)
             if key.lower() in ("class", "id") for one in "".join(values).split()]
    return {part for parts in names if parts <= FURNITURE_NAMES | PLAIN_NAMES for part in parts & FURNITURE_NAMES}


def without_furniture(blocks: list[Block]) -> list[Block]:
    """The blocks outside elements that are called comments, adverts or notices, or other furniture without a sentence.

    An element that holds the page's title or main part is neither, whatever its name, and all blocks stay if no sentence would.
    """
    def is_sentence(block: Block) -> bool:
        return bool(SENTENCE_END.search(block.text)) and block.linked * 2 < sum(map(len, block.parts))

    spoken = {n for b in blocks if b.called and is_sentence(b) for n in b.called}
    holding = set()
    for block in blocks:
        inner = max((i for i, (n, name) in enumerate(zip(block.above, block.path))
                     if name in ("h1", "main") or name == "article" and n not in block.added), default=0)
        holding.update(block.above[:inner])
    left = [b for b in blocks if not any(n not in holding and (n in b.added or n not in spoken) for n in b.called)]
    return left if any(map(is_sentence, left)) else blocks


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order, without those of furniture."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, bool]] = []  # name, number and whether it is furniture, of open block elements
    hinted: set[int] = set()
    called: dict[int, set[str]] = {}
    current: Block | None = None
    position = number = 0
    linked = False

    def add(text: str) -> None:
        nonlocal current
        if not text or stack and stack[-1][2]:
            return
        if current is None:
            above = tuple(n for _, n, _ in stack)
            current = Block(above, tuple(name for name, _, _ in stack), tuple(n for n in above if n in hinted),
                            tuple(n for n in above if n in called), tuple(n for n in above if called.get(n, set()) & ADDED_NAMES))
            blocks.append(current)
        current.parts.append(text)
        current.linked += linked * len(text)

    while position < len(page):
        tag = MARKUP.search(page, position)
        if not tag:
            add(page[position:])
            break
        add(page[position:tag.start()])
        position = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        closes = bool(tag[1] or tag[4])
        if not name:
            continue
        if name in RAW and not closes:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, position)
            position = end.end() if end else len(page)
            continue
        if name == "a":
            linked = not closes
        if name in INLINE:
            if not closes and name != "a" and name not in VOID and _is_furniture(name, tag[3] or tag[6] or "", True):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, position)
                position = end.end() if end else position
            continue
        current = None
        if name in VOID:
            continue
        names = [n for n, _, _ in stack]
        if closes:
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name):]
            continue
        if stack and (names[-1] == "p" or name in ENDED_BY.get(names[-1], ())):
            stack.pop()
        number += 1
        other = bool(stack and stack[-1][2]) or _is_furniture(name, tag[3] or tag[6] or "", "article" in names or "main" in names)
        stack.append((name, number, other))
        if _hints_at_furniture(name, tag[3] or tag[6] or ""):
            hinted.add(number)
        if words := _called(name, tag[3] or tag[6] or ""):
            called[number] = words
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    return [b for b in blocks if b.text]


def main_text(page: str) -> str:
    """The article of a page, its blocks joined by single spaces; empty if there is none."""
    blocks = without_furniture(blocks_of(page))
    if not blocks:
        return ""
    sizes = np.array([len(b.text) for b in blocks], dtype=float)
    own = np.array([max(0.0, 1 - b.linked / max(1, sum(map(len, b.parts)))) for b in blocks])
    marks = np.array([len(PUNCTUATION.findall(b.text)) for b in blocks], dtype=float)
    numbers: dict[tuple[tuple[str, ...], int], int] = {}
    path = np.array([numbers.setdefault((b.path, len(b.hinted)), len(numbers)) for b in blocks])
    count = np.bincount(path)
    fused = np.ones(len(blocks))
    for feature in (sizes * own, marks * own):
        ratio = (np.bincount(path, feature) / count)[path]
        padded = np.pad(ratio, 2, mode="edge")
        fused *= 1 + np.convolve(padded, SMOOTHING, mode="valid")
    weight = (np.bincount(path, np.sqrt(fused) * own) / count)[path] * HINTED ** np.array([len(b.hinted) for b in blocks])
    content = weight >= CONTENT * weight.max()
    held: dict[tuple[int, str], float] = {(0, "body"): 0}
    for block, size, chosen in zip(blocks, sizes, content):
        for element in zip(block.above, block.path) if chosen else ():
            if element[1] in HOLDERS:
                held[element] = held.get(element, 0) + size
    number, name = max((e for e, size in held.items() if size >= HELD * sizes[content].sum()), default=(0, "body"))
    above = next((dict(zip(b.above, b.path)) for b in blocks if number in b.above), {})
    named = [n for n, kind in above.items() if kind in ("article", "main") and n <= number]
    if named:  # all of it is the article, the title above the element with the text too
        return " ".join(b.text for b in blocks if named[-1] in b.above)
    whole_page = name == "body"
    around = {n for b, chosen in zip(blocks, content) if chosen for n in b.hinted}  # elements that hold content in spite of their names
    return " ".join(b.text for b, chosen, unlinked in zip(blocks, content, own)
                    if (whole_page or number in b.above) and (chosen or unlinked > 0.5 and not whole_page)
                    or b.path[-1:] in HEADINGS[:3 if whole_page else 1] and around.issuperset(set(b.hinted) - {b.above[-1]}))


def extract_texts(pages: DataFrame, key: str = "page_id", markup: str = "html") -> DataFrame:
    """The main text of each page: its key and ``text``.

    A missing page counts as empty and gives an empty text. Rows are treated one by one:
    repeated rows and missing keys come back as they are, and other columns are left out.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = pa.array([main_text(page) for page in texts_of(batch, "html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*batch.schema.names[:-1], "text"])

    rows = pages.select(F.col(key), F.col(markup).alias("html"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its address and length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_texts(keyed, "page").select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
