"""Main text of web pages by wrappers inferred from all pages of the same host.

A wrapper knows a host's text slots by the containers around them, and for each
slot the text that never changes there, such as a notice under every article.
It is made of counts, so that parts from any number of tasks add up to one
wrapper and no page is left out, however many a host has.

Each page is matched against its host's wrapper: what the host repeats is dropped,
and of the text left the names of the containers choose the article where there is
one, else everything outside menus, headers, footers, sidebars, adverts, forms,
notices and comments.  Slots that only one page has are judged in the same way.
Names of the whole page, or of a container that holds the article, exclude nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.texts import stored, table

LEAST_PAGES = 5  # different pages that must have a slot before text can count as fixed there
FIXED_SHARE = 0.9  # of the pages with a slot; a few pages of another kind do not hide a notice

# Outside quotes a tag ends at the next "<" at the latest, so broken markup is read once only.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^<>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)(?P<more>(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/<>]*+)[^<>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that stay within a line of text; every other tag ends a block.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
           "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that say where a text stands; the rest only shape it.
_CONTAINERS = {"html", "head", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "menu",
               "dialog", "button", "select", "ul", "ol", "dl", "table", "figure", "fieldset", "details"}
_SIDE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "fieldset"}
_SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "adsense", "banner", "sponsor", "sponsored", "promo", "nav", "navbar",
               "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "header", "masthead", "cookie", "cookies", "consent",
               "notice", "notices", "newsletter", "subscribe", "popup", "modal", "comment", "comments", "disqus", "replies", "share",
               "sharing", "social", "related", "widget", "widgets", "pagination", "toolbar", "search", "login", "complementary", "contentinfo"}
# Of these, names such as "social-policy" or "search-results-2026" speak of a subject, unless they go on like the second list.
_LOOSE_WORDS = {"banner", "notice", "notices", "promo", "related", "search", "share", "sharing", "social", "menu", "login", "subscribe"}
_LAYOUT_WORDS = {"area", "bar", "block", "box", "buttons", "container", "form", "icons", "inner", "items", "links", "list", "section", "widget", "wrap", "wrapper"}
_NEGATIONS = {"has", "hide", "no", "not", "with", "without"}
_MAIN_WORDS = {"article", "main", "content", "post", "entry", "story"}

Text = tuple[str, str]  # the containers around a block, and its text


def page_blocks(page: str) -> Iterator[Text]:
    """Blocks of text with their containers, in page order."""
    stack: list[str] = []
    parts: list[str] = []
    at = 0

    def block() -> Iterator[Text]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield "/".join(stack), text

    for found in _TOKEN.finditer(page):
        parts.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or found["tag2"] or "").lower()
        if not tag or tag in _INLINE:
            continue
        yield from block()
        closing = found["end"] or found["end2"]
        if tag in _VOID:
            continue
        if not closing:
            # The end tags of paragraphs and list items may be missing.
            while stack and (open_tag := stack[-1].split(" ", 1)[0]) in ("p", "li") and (open_tag == tag or open_tag == "p"):
                stack.pop()
            if tag not in _CONTAINERS and not _is_side(found["more"] or ""):
                continue
            said = [(k.lower(), a or b or c) for k, a, b, c in _ATTRIBUTE.findall(found["more"] or "")]
            stack.append(" ".join([tag, *(re.sub(r"\d+", "0", v.lower()) for _, v in sorted(said))]).replace("/", " "))
        else:
            for k in range(len(stack) - 1, -1, -1):  # a missing end tag closes with its parent
                if stack[k].split(" ", 1)[0] == tag:
                    del stack[k:]
                    break
    parts.append(page[at:])
    yield from block()


def _side_name(name: str) -> bool:
    """Whether a class name such as ``left-sidebar`` or ``ad0`` is that of a side part."""
    parts = [p for p in re.split(r"[^a-z]+", name) if p]
    if not parts or parts[0] in _NEGATIONS or (parts[-1] == "header" and _MAIN_WORDS.intersection(parts)):
        return False  # "no-sidebar" has none, and an "entry-header" is the article's own
    for i, part in enumerate(parts):
        if part in _SIDE_WORDS and (part not in _LOOSE_WORDS or i == len(parts) - 1 or parts[i + 1] in _LAYOUT_WORDS):
            return True
    return False


@lru_cache(1 << 14)
def _is_side(attributes: str) -> bool:
    return any(_side_name(name) for _, a, b, c in _ATTRIBUTE.findall(attributes) for name in (a or b or c).lower().split())


@lru_cache(1 << 14)
def _kinds(place: str) -> tuple[str, ...]:
    """``side``, ``main`` or ``other`` for each container around a text by its own names."""
    found = []
    for element in place.split("/"):
        tag, *names = element.split() or [""]
        words = {w for n in names for w in re.split(r"[^a-z]+", n)}
        if tag in ("html", "body"):  # their names describe the whole page
            found.append("other")
        # An article's own header holds its headline.
        elif tag in _SIDE_TAGS or any(map(_side_name, names)) or (tag == "header" and "main" not in found and not _MAIN_WORDS & words):
            found.append("side")
        else:
            found.append("main" if tag in ("article", "main") or _MAIN_WORDS & words else "other")
    return tuple(found)


def role(place: str, around: str = "") -> str:
    """``side``, ``main`` or ``other`` by the containers of a text; those ``around`` the article make nothing a side part."""
    kinds = _kinds(place)
    if "side" in kinds and around:
        shared = 0
        for a, b in zip(place.split("/"), around.split("/"), strict=False):
            if a != b:
                break
            shared += 1
        kinds = (*(k for k in kinds[:shared] if k != "side"), *kinds[shared:])
    return "side" if "side" in kinds else "main" if "main" in kinds else "other"


@lru_cache(1 << 14)
def _outside(place: str) -> str:
    """The containers down to the last side part if an article begins only inside it, else nothing."""
    kinds = _kinds(place)
    if "side" not in kinds:
        return ""
    last = len(kinds) - kinds[::-1].index("side")
    return "/".join(place.split("/")[:last]) if "main" in kinds[last:] and "main" not in kinds[:last] else ""


def around_article(blocks: list[Text]) -> str:
    """The containers named like a side part that hold the article, by holding most of the text; usually none."""
    sizes: Counter[str] = Counter()
    for place, text in blocks:
        outside = _outside(place)
        if outside or role(place) != "side":
            sizes[outside] += len(text)
    most = max(sizes, key=sizes.__getitem__, default="")
    return most if 2 * sizes[most] > sizes.total() else ""


def choose(blocks: list[Text]) -> str:
    """The text of the article's blocks or, without an article, of those outside side parts."""
    around = around_article(blocks)
    usual = [(role(place, around), text) for place, text in blocks]
    return " ".join([t for r, t in usual if r == "main"] or [t for r, t in usual if r == "other"])


def _key(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode(), digest_size=8).digest(), "little", signed=True)


def main_text(page: str, fixed: set[int]) -> str:
    """The page's main text without the host's ``fixed`` text; a page with nothing else keeps that."""
    blocks = list(page_blocks(page))
    return (choose([b for b in blocks if _key(*b) not in fixed]) if fixed else "") or choose(blocks)


def host(url: Column) -> Column:
    """The host part of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def wrappers(pages: DataFrame) -> DataFrame:
    """``(host, fixed)``: a hash of each host with fixed text, and the keys of that text in its slots.

    Pages with the same main text count once, so that copies do not make an article fixed.
    """
    named = pages.select(host(F.col("url")).alias("host"), "html").where("host != '' AND html IS NOT NULL")

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for of, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                blocks = list(page_blocks(page))
                places, same = {place: _key(place) for place, _ in blocks}, _key(choose(blocks))
                rows += [(of, slot, None, same) for slot in places.values()]  # the slot itself
                rows += [(of, places[b[0]], _key(*b), same) for b in set(blocks)]
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "slot", "text", "page"])

    found = named.select(F.xxhash64("host").alias("host"), "html").mapInArrow(seen, "host long, slot long, text long, page long")
    counts = found.groupBy("host", "slot", "text").agg(F.countDistinct("page").alias("n")).where(F.col("n") >= LEAST_PAGES)
    counts = stored(counts, "wrappers")
    slots = counts.where("text IS NULL").select("host", "slot", F.col("n").alias("pages"))
    fixed = counts.where("text IS NOT NULL").join(slots, ["host", "slot"]).where(F.col("n") >= FIXED_SHARE * F.col("pages"))
    return fixed.groupBy("host").agg(F.collect_list("text").alias("fixed"))


def extract(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every page and its main ``text``; null pages give an empty text.

    ``pages`` has ``url`` and ``html``.  Pages of hosts without fixed text, and pages
    without a URL, go by the names of their containers alone.
    """
    known = stored(wrappers(pages), "wrappers").select(F.col("host").alias("_host"), F.col("fixed").alias("_fixed"))
    rows = pages.select(*dict.fromkeys([*keep, "url", "html"])).join(known, F.xxhash64(host(F.col("url"))) == F.col("_host"), "left")
    schema = ", ".join([*(f"`{k}` {pages.schema[k].dataType.simpleString()}" for k in keep), "text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("html").to_pylist(), batch.column("_fixed").to_pylist()
            texts = [main_text(page or "", set(fixed or ())) for page, fixed in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(texts, pa.string())], names=[*keep, "text"])

    return rows.select(*dict.fromkeys([*keep, "html", "_fixed"])).mapInArrow(run, schema)


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of a data folder: ``page_id, url, text, n_chars``."""
    return extract(table(spark, data_dir, "pages"), ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
