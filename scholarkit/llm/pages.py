"""Main text of web pages: the article without the furniture around it.

Markup decides first.  Scripts, menus, forms, adverts, comments and the like go by
their element, role, class or id, and where a page marks its article, only that
counts.  What a host repeats on its pages decides the rest.  The words of a
host's pages are joined to one stream, and a suffix array over it, built by
prefix doubling, finds long runs of words that many of the pages share.  Such runs
are cut, and the runs that are the page's own stay.  Pages with the same words
count as one, so copies of a page do not make its article furniture.  A marked
article is never cut for being repeated.

A large host is divided into groups of pages by a hash; furniture shows in each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small
from .batches import arrow_batch, rows
from .urls import url_host

# Pages of one host compared with each other, on average.
GROUP_PAGES = 256
# Words in a row that count as a long run.
RUN_WORDS = 8
# A run is furniture from so many different pages and such a share of the group's different pages on.
MIN_PAGES, MIN_SHARE = 3, 0.2
MAX_BROADCAST_HOSTS = 500_000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style template noscript iframe textarea title svg annotation annotation-xml".split())
# What may stand in the head of a page; anything else ends it, as its end tag may be left out.
HEAD_PARTS = set("base link meta noscript script style template title".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
FURNITURE = set("nav footer aside form menu dialog button select head object canvas".split())
# Names in class, id and role attributes that mark furniture.  Only whole names count: "has-sidebar" is no sidebar.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer contentinfo complementary cookie cookies consent notice notices popup modal overlay "
    "newsletter subscribe signup login search social share sharing related recommended comment comments disqus respond "
    "pagination pager toolbar widget copyright skip "
    "site-footer page-footer main-footer global-footer site-nav site-navigation main-nav main-navigation main-menu nav-menu nav-bar "
    "side-bar cookie-banner cookie-notice cookie-consent cookie-bar ad-container ad-banner ad-slot social-share social-links "
    "share-buttons share-links related-posts related-articles related-links comment-list comments-area comment-form comment-respond "
    "newsletter-signup search-form login-form skip-link".split()
)
# These are furniture of the page, but title and summary of an article.
HEADERS = {"header", "masthead", "site-header", "page-header"}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"<]*"|'[^'<]*'|[^>])*+)(?:>|\Z)""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag in HEADERS and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    named = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    marks = set(" ".join(named.get(name, "") for name in ("class", "id", "role")).lower().replace("_", "-").split())
    hidden = "hidden" in named or _NOT_SHOWN.search(named.get("style", ""))
    return bool(marks & FURNITURE_WORDS or (marks & HEADERS and not in_article) or hidden)


def blocks(html: str | None) -> tuple[list[list[str]], bool]:
    """Words of each text block that markup does not rule out, and whether the page marks its article.

    Of a page with a marked article, only the article's blocks are returned.  A
    ``main`` element counts wherever it stands.  An ``article`` inside furniture
    counts if there is no other and it is longer than all text outside.
    """
    html = html or ""
    found: list[tuple[list[str], bool, int]] = []
    text: list[str] = []
    # Element, whether it is furniture, whether it is in an article, and where that began if furniture surrounds it.
    stack: list[tuple[str, bool, bool, int]] = []
    furniture = in_article = False
    at = enclosed = 0

    def close_block() -> None:
        words = unescape("".join(text)).split()
        if words:
            found.append((words, in_article, enclosed))
        text.clear()

    def pop(depth: int) -> None:
        nonlocal furniture, in_article, enclosed
        del stack[depth:]
        furniture, in_article, enclosed = stack[-1][1:] if stack else (False, False, 0)

    while tag := _TAG.search(html, at):
        if not furniture:
            text.append(html[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if stack and stack[-1][0] == "head" and not closing and name not in HEAD_PARTS:
            pop(len(stack) - 1)
        if name in BLOCKS:
            close_block()
        elif name == "br":
            text.append(" ")
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    pop(depth)
                    break
        elif name == "svg" and attributes.endswith("/"):
            continue
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:
            if stack and stack[-1][0] in ("p", "li", "dt", "dd") and name in BLOCKS and (name == stack[-1][0] or stack[-1][0] == "p"):
                pop(len(stack) - 1)
            here = furniture or _is_furniture(name, attributes, in_article)
            # Inline elements matter only if they are furniture themselves.
            if name in BLOCKS or here != furniture:
                if here and name == "main":
                    here, enclosed = False, 0
                elif here and name == "article" and not in_article:
                    here, enclosed = False, at
                in_article = in_article or (name in ("article", "main") and not here)
                furniture = here
                stack.append((name, furniture, in_article, enclosed))
    if not furniture:
        text.append(html[at:])
    close_block()
    lengths: dict[int, int] = {0: 0}
    for words, _, start in found:
        lengths[start] = lengths.get(start, 0) + len(words)
    marked = any(inside and not start for _, inside, start in found)
    chosen = 0 if marked else max(lengths, key=lengths.__getitem__)
    marked = marked or chosen > 0
    return [words for words, inside, start in found if start == chosen and (inside or not marked)], marked


def shared_runs(pages: list[list[str]], run: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word of the pages' joined stream: how many pages share the widest shared run over it, and its page.

    The stream has one more place after each page, which ends its runs.
    """
    known: dict[str, int] = {}
    stream = [known.setdefault(w, len(known)) for page in pages for w in [*page, None]]
    ranks = np.array(stream, dtype=np.int64)
    ends = np.cumsum([len(p) + 1 for p in pages]) - 1
    ranks[ends] = len(known) + np.arange(len(pages))
    page_of = np.repeat(np.arange(len(pages)), [len(p) + 1 for p in pages])
    size = 1
    while size < run:
        step = min(size, run - size)
        following = np.full(len(ranks), -1)
        following[: max(0, len(ranks) - step)] = ranks[step:]
        ranks = np.unique(ranks * (ranks.max() + 2) + following + 1, return_inverse=True)[1]
        size += step
    seen = np.unique(ranks * len(pages) + page_of)
    n_pages = np.bincount(seen // len(pages), minlength=ranks.max() + 1)[ranks]
    widest = n_pages.copy()
    for back in range(1, run):
        np.maximum(widest[back:], n_pages[:-back], out=widest[back:])
    return widest, page_of


def own_text(pages: list[tuple[str, bool]]) -> list[str]:
    """The text of each page of a group: all of a marked article, else what the group's pages do not share."""
    if all(marked for _, marked in pages):
        return [text for text, _ in pages]
    different = [text.split(" ") for text in dict.fromkeys(text for text, _ in pages)]
    widest, _ = shared_runs(different, RUN_WORDS)
    least = max(MIN_PAGES, MIN_SHARE * len(different))
    own, at = {}, 0
    for words in different:
        counts = widest[at : at + len(words)].tolist()
        own[" ".join(words)] = " ".join(w for w, n in zip(words, counts, strict=True) if n < least)
        at += len(words) + 1
    return [text if marked else own[text] for text, marked in pages]


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page: its main text, each run of white space as one space.

    Null and empty pages have an empty text.  Pages without a host form one host.
    Repeated rows are pages of their own.  Other columns are not read.
    """
    parsed_schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("group", pa.int64()), ("text", pa.string()), ("marked", pa.bool_())]
    )
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page_id, url, group, html in rows(batch, "page_id", "url", "group", "html"):
                found, marked = blocks(html)
                out.append((page_id, url, group, " ".join(w for b in found for w in b), marked))
            if out:
                yield arrow_batch(parsed_schema, list(zip(*out, strict=True)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = (row for batch in batches for row in rows(batch, "group", "page_id", "url", "text", "marked"))
        for _, group in groupby(parsed, key=lambda row: row[0]):
            _, ids, urls, texts, marked = zip(*group, strict=True)
            yield arrow_batch(schema, [ids, urls, own_text(list(zip(texts, marked, strict=True)))])

    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", url_host(F.col("url")).alias("host"))
    hosts = pages.groupBy(url_host(F.col("url")).alias("host")).agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).alias("n"))
    part = F.pmod(F.xxhash64("page_id", "url"), F.col("n"))
    grouped = keyed.join(broadcast_if_small(hosts, MAX_BROADCAST_HOSTS), "host").select(
        "page_id", "url", "html", F.xxhash64("host", part).alias("group")
    )
    return (
        grouped.mapInArrow(parse, "page_id long, url string, group long, text string, marked boolean")
        .repartition("group")
        .sortWithinPartitions("group", "page_id", "url")
        .mapInArrow(compare, "page_id long, url string, text string")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = main_text(spark.read.parquet(f"{root}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
